"""Corpus preparation jobs: cleaning, normalization, selection and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlens.functions import text as T
from paperlens.operators.cleaning import clean_papers, normalize_metadata
from paperlens.operators.trends import spread
from paperlens.plans.ingest import listings_to_papers
from paperlens.sources import tables
from paperlens.sources.csv_io import scan_archive, stored_by_year, write_by_year


def clean_paper_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every archived record with labels stripped and title/abstract cleaned,
    written as one folder per year."""
    return stored_by_year(clean_papers(spread(tables.paper_records(spark, root))), "clean_corpus")


def import_archive(spark: SparkSession, source_root: str, report_path: str) -> DataFrame:
    """The crawl archive from its tree of CSV files, one row per record. Files that
    cannot be read are listed with path and size in a JSON report at ``report_path``."""
    papers, unreadable = scan_archive(spark, source_root, tables.PAPER_RECORDS_SCHEMA)
    unreadable.write.mode("overwrite").json(report_path)
    return papers.drop("file")


def clean_corpus_files(spark: SparkSession, source_root: str, out_root: str, report_path: str) -> None:
    """Clean a CSV tree of raw papers into one folder of CSV files per year (and one
    for papers without a year) under ``out_root``. A rerun replaces only the years
    it writes; unreadable files are reported as by ``import_archive``."""
    cleaned = clean_papers(import_archive(spark, source_root, report_path))
    write_by_year(cleaned, out_root, fmt="csv", folder_col="listing_year")


def normalize_legacy_metadata(spark: SparkSession, root: str, subject: str = "cs") -> DataFrame:
    return normalize_metadata(tables.paper_records(spark, root), subject)


def year_from_source_path(spark: SparkSession, root: str) -> DataFrame:
    """Each record's year read from its source folder, and whether it agrees."""
    df = tables.paper_records(spark, root).select("record_id", "year", T.year_from_path("source_file")
                                                  .alias("path_year"))
    agrees = F.when(F.col("year").isNotNull() & F.col("path_year").isNotNull(),
                    F.col("year") == F.col("path_year"))
    return df.select("record_id", "year", "path_year", agrees.alias("agrees"))


def papers_of_year(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    return (tables.paper_records(spark, root).where(F.col("year") == year)
            .select("record_id", "month", "title", "authors", "subjects", "abstract"))


def lookup_papers_by_title(spark: SparkSession, root: str, value: str = T.MISSING_TITLE) -> DataFrame:
    """Records whose title equals ``value`` exactly (nothing trimmed or folded)."""
    return (tables.paper_records(spark, root).where(F.col("title") == F.lit(value))
            .select("record_id", "year", "month", "title"))


def preview_papers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n records with the smallest record_id; a top-n, planned as TakeOrderedAndProject."""
    first = tables.paper_records(spark, root).select("record_id", "year", "month", "title") \
        .orderBy("record_id").limit(n)
    # At most n rows: a window over them needs no partitioning.
    return first.select(F.row_number().over(Window.orderBy("record_id")).cast("int").alias("rank"),
                        "record_id", "year", "month", "title")


def titles_by_year(spark: SparkSession, root: str, sep: str = ", ") -> DataFrame:
    """Per year, its titles joined in record_id order, and how many there are.

    The joined text is one value per year by definition (an export for tools
    that read a year as one document); it is built by sorted aggregation.
    """
    df = tables.paper_records(spark, root).where(F.col("year").isNotNull())
    agg = df.groupBy("year").agg(
        F.sort_array(F.collect_list(F.when(F.col("title").isNotNull(),
                                           F.struct("record_id", "title")))).alias("_t"))
    return agg.select("year", F.size("_t").cast("long").alias("n"),
                      F.array_join(F.transform("_t", lambda s: s["title"]), sep).alias("titles"))


def conform_paper_variants(spark: SparkSession, root: str) -> DataFrame:
    """Flat and nested crawler outputs as one typed paper table, one row per input row."""
    flat = tables.paper_records(spark, root).select(
        F.lit("flat").alias("origin"), F.col("record_id").alias("paper_id"), "year", "month",
        "title", "authors", "subjects", "abstract", "date")

    def joined(c: str, sep: str):
        return F.when(F.size(c) > 0, F.array_join(c, sep))

    nested = tables.nested_papers(spark, root).select(
        F.lit("nested").alias("origin"), F.col("entry_id").alias("paper_id"), "year", "month",
        "title", joined("authors", ", ").alias("authors"), joined("subjects", "; ").alias("subjects"),
        "abstract", F.lit(None).cast("string").alias("date"))
    return flat.unionByName(nested)


def corpus_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row: record count, the years present, and distinct titles as stored."""
    df = tables.paper_records(spark, root)
    return df.agg(F.count(F.lit(1)).alias("papers"),
                  F.sort_array(F.collect_set("year")).alias("years"),
                  F.count_distinct("title").alias("distinct_titles"))


def unified_paper_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per title over the archive, the second crawler's papers and the
    listing pages, each gap filled from the first copy that has a value.

    Copies count in this order: archive by (crawled_at, record_id), second crawler by
    entry_id, listing pages by (page_id, entry_no). The catalog is written as one
    folder per year.
    """
    def trimmed(c: F.Column) -> F.Column:
        return F.btrim(c, F.lit(" \t\r\n"))

    def listed(items: F.Column) -> F.Column:
        kept = F.filter(F.transform(items, trimmed), lambda x: x.isNotNull() & (x != ""))
        return F.when(F.size(kept) > 0, kept)

    def copies(papers: DataFrame, source: int, crawled_at: F.Column, number: str, entry: F.Column) -> DataFrame:
        lists = dict(papers.dtypes)["authors"].startswith("array")
        items = lambda c, label, sep: F.col(c) if lists else F.split(T.remove_all(c, label), sep)
        abstract = trimmed(T.remove_all("abstract", *T.ABSTRACT_LABELS))
        return papers.select(
            T.title_key("title").alias("title"), "year", "month",
            listed(items("authors", T.AUTHORS_LABEL, ",")).alias("authors"),
            listed(items("subjects", "Subjects: ", ";")).alias("subjects"),
            F.when(~abstract.isin("", "NaN"), abstract).alias("abstract"),
            F.struct(F.lit(source).alias("source"), crawled_at.cast("timestamp").alias("crawled_at"),
                     F.col(number).alias("number"), entry.cast("int").alias("entry")).alias("_order"))

    none = F.lit(None)
    rows = (copies(tables.paper_records(spark, root), 1, F.col("crawled_at"), "record_id", none)
            .unionByName(copies(tables.nested_papers(spark, root), 2, none, "entry_id", none))
            .unionByName(copies(listings_to_papers(spark, root), 3, none, "page_id", F.col("entry_no"))))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c)
    month = F.when(F.col("year").isNotNull() & F.col("month").isNotNull(), F.struct("year", "month"))
    catalog = rows.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.min(month).alias("_m"), first("authors"), first("subjects"), first("abstract"), F.count("*").alias("copies"))
    return stored_by_year(catalog.select("title", "_m.year", "_m.month", "authors", "subjects", "abstract", "copies"),
                          "paper_catalog")
