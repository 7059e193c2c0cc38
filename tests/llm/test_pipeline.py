"""The stages one after the other on a small made-up corpus."""

import random

import corpus_pipeline
from paperlens.session import materialize


def test_pipeline(spark, tmp_dir):
    rng = random.Random(8)
    words = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n))
    good = {i: "\n".join(words(30) for _ in range(6)) for i in range(40)}
    bad = {i: " ".join(f"{w.upper()}!!" for w in words(90).split()) for i in range(100, 120)}
    leak = words(15)
    docs = {**good, **bad, 200: good[3], 201: good[4].replace(good[4].split()[7], "zzz", 1), 202: words(40) + " " + leak}
    spark.createDataFrame([(i, t, "en", "s", len(t), f"x{i}", i + 1, i + 2, i + 3) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, "
                          "_id string, row long, leaky long, first_id long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in docs if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tmp_dir), "pipeline-test")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            # Columns whose names the stages also use keep their values.
            assert all(r[5:] == (f"x{r[0]}", r[0] + 1, r[0] + 2, r[0] + 3) for r in docs.collect())
    assert kept["quality classifier"] == {*good, 200, 201, 202}
    assert kept["line dedup"] == kept["quality classifier"]
    assert {*good} <= kept["SimHash near-dedup"]
    assert kept["benchmark decontamination"] == kept["SimHash near-dedup"] - {202}
    assert kept["BPE encoding and decoding"] == kept["benchmark decontamination"]
    assert docs.filter("size(ids) = 0").count() == 0
