"""Removal of multi-line chunks that the corpus has seen before.

Chunk boundaries depend on the text around them only: a line begins a new chunk
if the rolling hash of it and the lines before it falls into a fixed class. Lines
inserted or removed elsewhere therefore do not shift the chunks of a shared
passage. Everything here is DataFrame expressions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before each line while chunks are cut. No line holds a line feed, so
#: neither mark can occur in a text.
_NEW, _SAME = "\nB", "\nL"
#: Rows without a doc_id count as the last ones.
_LAST = 2 ** 63 - 1


def chunks_of(text: Column, mean_lines: int) -> Column:
    """The text cut into chunks of about ``mean_lines`` lines; joined by line
    feeds they give the text again."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    before = F.concat(F.array(F.lit(0).cast("long")), F.slice(hashes, F.lit(1), F.size(lines) - 1))
    rolling = F.zip_with(hashes, before, lambda a, b: F.xxhash64(a, b))
    marked = F.zip_with(lines, rolling, lambda line, h: F.concat(
        F.when(F.pmod(h, F.lit(mean_lines)) == 0, _NEW).otherwise(_SAME), line))
    cut = F.split(F.substring(F.array_join(marked, ""), 3, 2 ** 31 - 1), _NEW, -1)
    return F.transform(cut, lambda chunk: F.replace(chunk, F.lit(_SAME), F.lit("\n")))


def remove_repeated_chunks(docs: DataFrame, mean_lines: int = 3, min_chars: int = 40) -> DataFrame:
    """``docs`` with ``text`` freed of repeated chunks; other columns are kept.

    A chunk is repeated if it has two lines or more, at least ``min_chars``
    characters with a word among them, and a document with a smaller doc_id, or
    the same document further up, holds the same bytes. The first one stays.
    Single lines are never removed. A text that consists of repeated chunks
    becomes empty; null stays null. Rows with equal doc_id count as one document,
    rows without one come last. No row is dropped or added.
    """
    # The given columns travel as one, so their names never meet those used here.
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("text").cast("string").alias("_text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_id"))
    keyed = keyed.withColumn("_hash", F.xxhash64("_text"))
    chunks = keyed.select("_id", "_hash", F.posexplode(chunks_of(F.col("_text"), mean_lines)).alias("_no", "chunk"))
    chunks = chunks.filter((F.instr("chunk", "\n") > 0) & (F.length("chunk") >= min_chars) & F.col("chunk").rlike(r"\S"))
    # One number orders all chunks of the corpus: a plain aggregate can take its minimum.
    place = F.col("_id").cast("decimal(19,0)") * F.lit(10 ** 10).cast("decimal(11,0)") + F.col("_no")
    chunks = chunks.select("_id", "_hash", "_no", place.cast("decimal(38,0)").alias("place"), "chunk",
                           F.xxhash64("chunk").alias("h1"), F.xxhash64(F.lit(1), "chunk").alias("h2"))

    # Grouping by the chunk itself compares bytes. Later steps name it by its
    # digests, unless different chunks share them.
    equal = chunks.groupBy("h1", "h2", "chunk").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeated = (equal.groupBy("h1", "h2").agg(F.count("*").alias("kinds"), F.min("first").alias("first"), F.sum("n").alias("n"))
                .filter("kinds = 1 and n > 1").select("h1", "h2", "first"))
    later = (chunks.drop("chunk").join(repeated, ["h1", "h2"]).filter("place > first")
             .groupBy("_id", "_hash").agg(F.collect_set("_no").alias("_gone")))

    kept = F.filter(chunks_of(F.col("_text"), mean_lines), lambda chunk, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    joined = keyed.join(later, ["_id", "_hash"], "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
