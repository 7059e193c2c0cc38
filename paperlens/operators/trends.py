"""Keyword extraction by n-grams and keyword counting per group.

The n-gram keywords of a text are computed row by row with array functions
(letters only, long words, lexicon tagging, sliding n-grams), then exploded and
counted with a hash aggregate. Partial aggregation runs before the shuffle, so
the exchange carries one row per (group, keyword, task), not one per occurrence,
and a hot keyword or year costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlens.functions import text as T
from paperlens.operators.pos import PosFilter
from paperlens.operators.ranking import rank_within, top_k_per_group


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a thinly partitioned input over the cluster before heavy row work.

    A large archive is read as many file splits and is left alone (no shuffle);
    a small file read as one or two splits is re-dealt round-robin so every core
    gets a share of the text processing.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    have = df.rdd.getNumPartitions()
    return df.repartition(want) if have < want else df


def ngram_keywords(df: DataFrame, text: str, keep: Sequence[str], pos: PosFilter,
                   n: int, key: str = "record_id", min_len: int = 3,
                   letters: bool = True) -> DataFrame:
    """One row per n-gram occurrence: ``keep`` columns plus ``keyword``.

    Words are the white-space words (after deleting non-letters when ``letters``)
    of at least ``min_len`` characters, lower-cased, that the POS filter keeps.
    N-grams run over the kept sequence, so they span removed words.
    """
    source = T.letters_only(text) if letters else F.col(text)
    words = df.select(*dict.fromkeys([key, *keep]), T.long_words(source, min_len).alias("_words"))
    kept = pos.filter_array(words, "_words", "_kept")
    return kept.select(*keep, F.explode(T.ngrams("_kept", n)).alias("keyword"))


def word_ngram_keywords(df: DataFrame, tokens: Column, keep: Sequence[str], pos: PosFilter,
                        n: int, key: str = "record_id") -> DataFrame:
    """As ``ngram_keywords`` but over a ready token array (no length filter)."""
    words = df.select(key, *keep, tokens.alias("_words"))
    kept = pos.filter_array(words, "_words", "_kept")
    return kept.select(*keep, F.explode(T.ngrams("_kept", n)).alias("keyword"))


def keyword_counts(occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Occurrences per group and keyword, as ``n``."""
    return occurrences.groupBy(*by, "keyword").agg(F.count(F.lit(1)).alias("n"))


def drop_keywords(occurrences: DataFrame, blocklist: Iterable[str]) -> DataFrame:
    """Remove keyword occurrences equal to a blocklist entry (exact match)."""
    block = sorted(set(blocklist))
    return occurrences.where(~F.col("keyword").isin(block)) if block else occurrences


def top_keywords(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The k keywords of each group with the highest n, ties by keyword; ``rank`` from 1."""
    return (top_k_per_group(counts, list(by), [F.desc("n"), F.asc("keyword")], k)
            .select(*by, "keyword", "n", F.col("rank").cast("int").alias("rank")))


def rank_keywords(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """All keywords of each group ranked by n descending, then keyword."""
    return (rank_within(counts, list(by), [F.desc("n"), F.asc("keyword")])
            .select(*by, "keyword", "n", F.col("rank").cast("int").alias("rank")))
