"""Licence detection by digests of canonical text.

A text is brought to a canonical form (case, punctuation, white space, copyright
lines and equivalent spellings no longer matter) and its digest is joined to the
digests of known licences. What is compared is always an entire text: the whole
document, for licence files, and each of its lines, for notices. Everything here
is DataFrame expressions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.llm.license_texts import NOTICES, TEXTS

#: Spellings that licence comparisons treat as equal, in canonical text.
EQUAL_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "copyright owner": "copyright holder",
    "favour": "favor", "fulfil": "fulfill", "organisation": "organization",
    "per cent": "percent", "whilst": "while", "acknowledgement": "acknowledgment", "judgement": "judgment", "v2": "version 2",
    "v3": "version 3", "https": "http",
}
_COPYRIGHT_LINE = r"(?im)^\W*(copyright|\(c\)|©)\W*((c|copyright)\W+)?\d{4}.*$"


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, _COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " "))
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for a, b in EQUAL_WORDS.items():
        words = F.replace(words, F.lit(f" {a} "), F.lit(f" {b} "))
    return F.trim(words)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices this package knows."""
    rows = [*TEXTS.items(), *((name, text) for name, texts in NOTICES.items() for text in texts)]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, license, notices) for every row of ``docs``.

    ``license`` is the licence whose text the whole document is, else null (the
    first by name, should two be alike); ``notices`` are the licences that single
    lines name, sorted and each once. ``known`` has license and text. Null, empty
    and purely symbolic texts match nothing. Repeated rows are returned each;
    other columns are ignored.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    known = known.select("license", canonical(F.col("text").cast("string")).alias("words")).filter("words != ''")
    known = known.groupBy(F.sha2("words", 256).alias("digest")).agg(F.min("license").alias("found"), F.max(F.length("words")).alias("longest"))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    # The whole text comes first; a text of one line is both.
    parts = F.concat(F.array(F.col("text")), F.split("text", "\n", -1))
    parts = texts.select("doc_id", "text_hash", F.posexplode(parts).alias("part", "text"))
    parts = parts.select("doc_id", "text_hash", (F.col("part") == 0).alias("whole"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    found = parts.join(known, "digest").groupBy("doc_id", "text_hash").agg(
        F.min(F.when(F.col("whole"), F.col("found"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("notices"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    rows = texts.select("doc_id", "text_hash").join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    return rows.select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
