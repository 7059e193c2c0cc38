"""From raw documents to token ids, in five filtering and cleaning stages.

Each stage takes (spark, docs, root) and returns the documents that the next one
works on; ``root`` is the folder of tables, for labels and benchmark. ``run``
stores every stage's result under the shared checkpoint folder, so that a failure
costs one stage and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm import bpe, decontamination, line_dedup, quality_classifier, simhash
from paperlens.llm.jobs import GOOD_SCORE
from paperlens.session import materialize
from paperlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_classifier.score_documents(docs, read_table(spark, root, "labels"))
    return scored.filter(F.col("quality_score") >= GOOD_SCORE).select(*docs.columns)


def drop_repeated_chunks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without chunks of lines that an earlier one holds."""
    return line_dedup.remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each SimHash group."""
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    first = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark."""
    key = F.xxhash64("doc_id", "text")  # also tells rows without a doc_id apart
    found = decontamination.find_contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    leaky = found.filter(F.size("hits") > 0).select(F.col("doc_id").alias("leaky"))
    return docs.join(leaky, key == leaky["leaky"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_chunks),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` after all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-").lower())
    return docs
