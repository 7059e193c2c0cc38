"""Small relational building blocks over paper tables.

Each is a thin, lazy DataFrame transformation so that jobs compose them with
``DataFrame.transform`` and Catalyst sees the whole plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlens.operators.grouping import first_per_group

LEGACY_INDEX_COLUMN = "Unnamed: 0"


def project_papers(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Pick columns, drop a leftover CSV index column and repair header names
    that end in a carriage return (a header written on Windows)."""
    repaired = {c: c.rstrip("\r") for c in df.columns if c != c.rstrip("\r")}
    out = df.withColumnsRenamed(repaired) if repaired else df
    out = out.drop(LEGACY_INDEX_COLUMN, *drop)
    return out.select(*keep) if keep else out


def filter_year(df: DataFrame, year: int, col: str = "year") -> DataFrame:
    """The rows of one listing year (null years never match)."""
    return df.where(F.col(col) == year)


def lookup_papers(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col(column) == F.lit(value))


def stamp_columns(df: DataFrame, **values) -> DataFrame:
    """Overwrite columns with constants, e.g. ``subjects='cs'``."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def explode_keywords(df: DataFrame, keywords: str, by: Sequence[str] = ("year",), sep: str | None = None) -> DataFrame:
    """One ``(by..., keyword)`` row per keyword occurrence; a string column is
    split on ``sep`` first. Empty keywords give no row."""
    col = F.split(F.col(keywords), sep) if sep is not None else F.col(keywords)
    return df.select(*by, F.explode(col).alias("keyword")).where(F.col("keyword") != "")


def count_papers(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("papers"))


def distinct_years(df: DataFrame, col: str = "year") -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def sort_keywords(counts: DataFrame, by: str = "year") -> DataFrame:
    """Group ascending, count descending, keyword ascending (a total order)."""
    return counts.orderBy(by, F.desc("n"), "keyword")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of batches with the same columns, matched by name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def append_queries(papers: DataFrame, queries: DataFrame, text: str = "abstract") -> DataFrame:
    """Papers plus query texts as extra rows marked ``is_query``; other columns null."""
    q = queries.select(F.col("query_id").alias("record_id"), F.col("query_text").alias(text),
                       F.lit(True).alias("is_query"))
    return papers.withColumn("is_query", F.lit(False)).unionByName(q, allowMissingColumns=True)


def attach_papers(hits: DataFrame, papers: DataFrame, key: str = "paper_id",
                  fields: Iterable[str] = ("title", "abstract")) -> DataFrame:
    """Search hits with the matched papers' fields; the papers are joined, so a
    large archive is scanned once and only the hit rows move."""
    p = papers.select(F.col("record_id").alias(key), *fields)
    return hits.join(p, key)


def dedup_papers(df: DataFrame, key: str = "title", order_by: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order_by``;
    rows with a null key are all kept (they are never duplicates)."""
    keyed = first_per_group(df.where(F.col(key).isNotNull()), [key], list(order_by))
    return keyed.unionByName(df.where(F.col(key).isNull()))
