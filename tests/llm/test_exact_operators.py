"""Operators whose results are stated exactly, against plain Python."""

import os
from collections import Counter

import numpy as np
import plain_versions as plain
import pytest
from pyspark.sql import functions as F

from paperlens.llm import bpe, decontamination, quality_rules, simhash, substring_dedup

ITEMS = "item_id long, text string, doc_id long"


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_simhash_groups(docs, texts):
    found = by_id(simhash.near_duplicates(docs).withColumn("f", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))), "f", "component_id")
    assert found == plain.near_groups(texts.items())


def test_trie_join_links_every_near_pair():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**40, 30, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 5), replace=False)) for _ in range(600)], dtype=np.uint64)
    keys = np.unique(rng.choice(centres, 600) ^ flips)
    a, b = simhash.join_tries(keys, 40, np.array([0, len(keys)]), 3, frontier=64)
    near = np.bitwise_count(keys[:, None] ^ keys[None]) <= 3
    group = np.arange(len(keys))
    for _ in range(len(keys)):
        group = np.array([group[row].min() for row in near])
    joined = simhash.local_components(np.arange(len(keys)), a, b)
    assert (joined == group).all()


def test_any_near_pair_shares_a_trie():
    masks = simhash.trie_masks(3)
    rng = np.random.default_rng(5)
    for _ in range(2000):
        bits = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(bits & m == 0 for m in masks)


def test_rule_counts(docs, texts):
    found = by_id(quality_rules.judge_documents(docs), *quality_rules.COUNTS, "base_failed")
    assert found == {i: plain.rule_counts(t) for i, t in texts.items()}


def test_hosts_that_always_fail_lose_all_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 40 == 0 or i >= 200 else "short", "bad" if i < 200 else f"h{i % 5}") for i in range(400)]
    rows += [(1000, good, None), (1001, "short", "small")]
    found = by_id(quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")),
                  "base_failed", "kept", "host_failed")
    assert found[0] == (False, False, True)
    assert found[200] == (False, True, False)
    assert found[1000] == (False, True, False)


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages(docs, texts, window):
    found = by_id(substring_dedup.remove_repeated_passages(docs, window), "n_words", "n_removed", "text")
    assert found == plain.without_repeats(texts.items(), window)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_leaks(spark, docs, texts, block_bytes):
    words = texts[8].split()
    items = [(1, " ".join(words[2:14])), (2, "Two, words!"), (3, None), (4, "?!"), (10, texts[111]), (11, texts[112][:90]),
             (12, texts[3] + " x"), (13, "w1 w2 w3"), (13, "one")]
    table = spark.createDataFrame([(*x, 0) for x in items], ITEMS)
    found = decontamination.find_contamination(docs, table, block_bytes=block_bytes)
    found = by_id(found, "n_words", decontamination.count_covered(F.col("hits")).alias("n"), "items")
    assert found == plain.leaks(texts.items(), items)


def test_bpe_matches_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    found = by_id(bpe.encode_documents(docs, path), "ids", "decoded")
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False)), i


def test_bpe_of_special_and_unusual_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        model = bpe.BpeModel(f.read(), cache_entries=50)
    texts = ["<|endoftext|> a<|startoftext|>B", "ΑΣ ΟΔΟΣ é İstanbul", "a" * 3000, "the" * 999, "#" * 2000, "\0 a\0b", "日本語テスト ا ل 12ab34"]
    rng = np.random.default_rng(1)
    texts += ["".join(rng.choice(list("abcdeinorsth'!#. ñéä1"), 300)) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(model.encode(text)[0], np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def operators(spark):
    items = spark.createDataFrame([(1, "w1 w2 w3", 0)], ITEMS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return [simhash.near_duplicates, quality_rules.judge_documents, substring_dedup.remove_repeated_passages,
            lambda d: decontamination.find_contamination(d, items),
            lambda d: decontamination.find_contamination(d, items.limit(0)),
            lambda d: decontamination.find_contamination(d, items.union(items), block_bytes=5),
            lambda d: bpe.encode_documents(d, path)]


@pytest.mark.parametrize("k", range(7))
def test_empty_tables_and_repeated_rows(spark, docs, no_docs, repeated_docs, k):
    operator = operators(spark)[k]
    assert operator(no_docs).count() == 0
    once = Counter(map(repr, operator(docs).drop("kept", "host_failed").collect()))
    twice = Counter(map(repr, operator(repeated_docs).filter("doc_id is not null").drop("kept", "host_failed").collect()))
    assert twice == Counter({row: 2 * n for row, n in once.items()})
    assert operator(repeated_docs).filter("doc_id is null").count() == 2
