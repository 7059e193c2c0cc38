"""The operators over the document tables of a folder, with production parameters.

Each job takes (spark, root) and returns one row per document or page; texts,
spans and ids are reduced to counts and digests for comparing runs. Call the
operators themselves for the full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm import (
    bpe, decontamination, html_text, lexical_search, license_scan, line_dedup, quality_classifier, quality_rules, sentence_pieces, simhash,
    substring_dedup, url_filter,
)
from paperlens.sources.tables import read_table


def sha256(text: Column) -> Column:
    """Lower-case hex digest of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


#: Sites to take or leave, as (host, beginning of the path, verdict).
SITE_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
#: Documents of this quality score or more are good.
GOOD_SCORE = 0.7


def repeated_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the multi-line chunks that stand elsewhere before."""
    found = line_dedup.remove_repeated_chunks(read_table(spark, root, "documents"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and those its lines name."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document. A quarter of the doc_ids is held out:
    their labels are never learnt from, so they measure the scores."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, root, "labels").filter(~held_out)
    found = quality_classifier.score_documents(read_table(spark, root, "documents").select("doc_id", "text"), labels)
    return found.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document; its host is the source column."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"), host="source")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-word passages that earlier documents hold."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, root, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", sha256(F.col("text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold ten-word passages of the benchmark."""
    found = decontamination.find_contamination(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window_words=10)
    n_hit = decontamination.count_covered(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), SITE_RULES)


def encoding_digests(found: DataFrame) -> DataFrame:
    """Token count of every encoded document, with digests of its ids and decoded text."""
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        sha256(F.col("decoded")).alias("decoded_sha256"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoding_digests(bpe.encode_documents(read_table(spark, root, "documents"), vocabulary))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """The same for the tokens of a SentencePiece model."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(sentence_pieces.encode_documents(read_table(spark, root, "documents"), model))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that each benchmark item's words lead to."""
    found = lexical_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
    return found.select("item_id", "rank", "doc_id", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
