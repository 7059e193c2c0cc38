"""Paper-table cleaning: labels, tokens and stop words, and metadata normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlens.functions import text as T


def clean_text(c: Column) -> Column:
    """Lower-case, carriage returns to spaces, ASCII punctuation/space tokens,
    stop words removed, re-joined with single spaces. Null stays null."""
    tokens = T.remove_stop_words(T.tokenize(T.normalize_text(c)))
    return F.when(c.isNotNull(), F.array_join(tokens, " "))


def clean_papers(df: DataFrame) -> DataFrame:
    """The cleaning job on a flat paper table: labels stripped anywhere in the
    value; title and abstract tokenized, lower-cased and freed of stop words."""
    title = T.remove_all("title", T.TITLE_LABEL)
    abstract = T.remove_all("abstract", *T.ABSTRACT_LABELS)
    return df.select(
        "record_id", "year", "month",
        T.remove_all("authors", T.AUTHORS_LABEL).alias("authors"),
        "subjects",
        clean_text(title).alias("clean_title"),
        clean_text(abstract).alias("clean_abstract"),
    )


def normalize_metadata(df: DataFrame, subject: str = "cs") -> DataFrame:
    """Legacy metadata: labels removed from abstract and authors, the date cut at
    its first ';' and trimmed, and every row stamped with ``subject``."""
    return df.select(
        "record_id", "title",
        T.remove_all("authors", T.AUTHORS_LABEL).alias("authors"),
        F.lit(subject).alias("subjects"),
        T.remove_all("abstract", "Abstract : ").alias("abstract"),
        T.first_date_segment("date").alias("date"),
    )


def invalid_reason(df: DataFrame, first_year: int = 2013, last_year: int = 2023) -> Column:
    """The first failed validation rule of a record, or null when it is valid."""
    year, month = F.col("year"), F.col("month")
    abstract = T.strip_space("abstract")
    return (F.when(year.isNull() | (year < first_year) | (year > last_year), F.lit("bad_year"))
            .when(month.isNull() | (month < 1) | (month > 12), F.lit("bad_month"))
            .when(T.title_key("title").isNull(), F.lit("no_title"))
            .when(abstract.isNull() | (abstract == "") | (abstract == "NaN"), F.lit("no_abstract")))
