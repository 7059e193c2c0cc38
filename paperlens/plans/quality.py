"""Data-quality jobs over the archive, the crawl log and the vector store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from paperlens.functions import text as T
from paperlens.operators.cleaning import invalid_reason
from paperlens.operators.grouping import group_positions
from paperlens.session import materialize, work_dir
from paperlens.sources import tables
from paperlens.sources.csv_io import write_by_year
from paperlens.sources.fetch import crawl_manifest

# Vector length each encoder model produces; rows of other models are unusable.
EXPECTED_DIMS = {"enc-mini-64": 64, "enc-tiny-32": 32}


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null cells and cells holding the text 'NaN', per column of the archive."""
    df = tables.paper_records(spark, root)
    aggs = []
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, Ty.StringType):
            aggs.append(F.count_if(F.col(f.name) == "NaN").alias(f"x__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x__{f.name}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `x__{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, nulls, nan_text)")


def record_repeats(records: DataFrame) -> DataFrame:
    """Records with a non-null title and their position among the records of that
    exact title in (crawled_at, record_id) order, plus the first such record."""
    titled = records.where(F.col("title").isNotNull())
    return group_positions(titled, ["title"], ["crawled_at", "record_id"], "record_id",
                           pos="occurrence", first="first_record_id")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every record that repeats a title already seen earlier, with the first record."""
    records = tables.paper_records(spark, root).select("record_id", "title", "crawled_at")
    return (record_repeats(records).where(F.col("occurrence") >= 2)
            .select("record_id", "title", "occurrence", "first_record_id"))


def repeated_title_review(spark: SparkSession, root: str) -> DataFrame:
    """All records that share their exact title with another one, the first
    included, numbered by (crawled_at, record_id), with the number of records and
    of distinct abstracts of that title: 0 or 1 means that no two abstracts differ."""
    records = tables.paper_records(spark, root)
    titled = records.where(F.col("title").isNotNull())
    # Counting distinct abstracts in two steps keeps a title with many records
    # from meeting in one task.
    per_title = (titled.groupBy("title", F.xxhash64("abstract").alias("_h"), "abstract").agg(F.count("*").alias("_n"))
                 .groupBy("title").agg(F.sum("_n").alias("copies"), F.count("abstract").alias("abstracts"))
                 .where("copies > 1"))
    numbered = record_repeats(records.select("record_id", "title", "crawled_at"))
    return numbered.join(per_title, "title").select(
        "record_id", "title", F.col("occurrence").cast("int").alias("copy_no"), "copies", "abstracts")


def crawl_backlog(spark: SparkSession, root: str, start: str = "2013-01-01", end: str = "2023-11-30") -> DataFrame:
    """Every day of the crawl calendar without a stored listing page, with the URL
    to request and the number of attempts so far."""
    stored = (F.col("status") == 200) & F.col("html").isNotNull()
    fetched = tables.listing_pages(spark, root).groupBy("year", "month", "day").agg(
        F.count("*").alias("attempts"), F.count_if(stored).alias("_stored"))
    calendar = crawl_manifest(spark, start, end, page_size=1500)
    return (calendar.join(fetched, ["year", "month", "day"], "left")
            .where(F.coalesce("_stored", F.lit(0)) == 0)
            .select(F.col("day_date").alias("day"), "url", F.coalesce("attempts", F.lit(0)).alias("attempts")))


def paper_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing titles, missing abstracts and repeated titles per archive folder."""
    records = tables.paper_records(spark, root).select("record_id", "title", "abstract", "crawled_at",
                                                       "source_file")
    repeats = (record_repeats(records.select("record_id", "title", "crawled_at"))
               .where(F.col("occurrence") >= 2).select("record_id", F.lit(1).alias("_rep")))
    trimmed = T.strip_space("abstract")
    flagged = records.join(repeats, "record_id", "left").select(
        T.folder_of("source_file").alias("folder"),
        T.title_key("title").isNull().alias("_no_title"),
        (F.col("abstract").isNull() | (trimmed == "") | (F.col("abstract") == "NaN")).alias("_no_abs"),
        F.col("_rep").isNotNull().alias("_rep"))
    return flagged.groupBy("folder").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_no_title").alias("no_title"),
        F.count_if("_no_abs").alias("no_abstract"), F.count_if("_rep").alias("repeated_title"))


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record with ``valid`` and the first failed rule as ``reason``. Valid
    records are written to a paper table, the others to a quarantine folder."""
    out = work_dir(spark, "validated_records")
    checked = write_validated(tables.paper_records(spark, root), f"{out}/papers", f"{out}/quarantine")
    return checked.select("record_id", F.col("reason").isNull().alias("valid"), "reason")


def write_validated(records: DataFrame, papers_out: str, quarantine_out: str) -> DataFrame:
    """Write valid records to the paper table (one folder per year) and rejected
    ones, unchanged with their reason, to the quarantine folder. A rerun replaces
    both. Returns all records with their reason."""
    checked = materialize(records.withColumn("reason", invalid_reason(records)), "checked_records")
    write_by_year(checked.where(F.col("reason").isNull()).drop("reason"), papers_out)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_out)
    return checked


def all_zero(vector: str = "vector") -> F.Column:
    return F.forall(F.col(vector), lambda x: x == 0)


def vector_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per encoder model: rows, exact repeats, null, wrong-length and zero vectors,
    papers covered by a usable vector, and archive records without one."""
    vec = tables.paper_vectors(spark, root)
    dims = F.create_map(*[x for k, v in EXPECTED_DIMS.items() for x in (F.lit(k), F.lit(v))])
    expected = dims[F.col("model_id")]
    right_len = F.col("vector").isNotNull() & expected.isNotNull() & (F.size("vector") == expected)
    per_row = vec.select(
        "model_id", "paper_id",
        F.col("vector").isNull().alias("_null"),
        (F.col("vector").isNotNull() & ~right_len).alias("_bad"),
        (right_len & all_zero()).alias("_zero"),
        (right_len & ~all_zero()).alias("_usable"))
    stats = per_row.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_null").alias("null_vectors"),
        F.count_if("_bad").alias("bad_length"),
        F.count_if("_zero").alias("zero_vectors"))
    distinct_rows = (vec.groupBy("model_id", "paper_id", "encoded_at", "vector").count()
                     .groupBy("model_id").agg(F.sum(F.col("count") - 1).alias("repeats")))
    usable = per_row.where("_usable").select("model_id", "paper_id").distinct()
    papers = usable.groupBy("model_id").agg(F.count(F.lit(1)).alias("papers"))
    records = tables.paper_records(spark, root).select(F.col("record_id").alias("paper_id"))
    n_records = records.agg(F.count(F.lit(1))).scalar()
    covered = (usable.join(records, "paper_id", "left_semi")
               .groupBy("model_id").agg(F.count(F.lit(1)).alias("_covered")))
    out = (stats.join(distinct_rows, "model_id", "left").join(papers, "model_id", "left")
           .join(covered, "model_id", "left"))
    return out.select(
        "model_id", "rows", F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        "null_vectors", "bad_length", "zero_vectors",
        F.coalesce("papers", F.lit(0)).cast("long").alias("papers"),
        (n_records - F.coalesce("_covered", F.lit(0))).cast("long").alias("missing"))


def fetch_status_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per listing year: urls requested, fetches, successes, HTTP failures, exceptions
    and urls that never delivered a page."""
    pages = tables.listing_pages(spark, root).select("year", "url", "status",
                                                     F.col("html").isNotNull().alias("_has_html"))
    ok = (F.col("status") == 200) & F.col("_has_html")
    per_url = pages.groupBy("year", "url").agg(
        F.count(F.lit(1)).alias("_fetches"),
        F.count_if(ok).alias("_ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("_http"),
        F.count_if(F.col("status").isNull()).alias("_raised"))
    return per_url.groupBy("year").agg(
        F.count(F.lit(1)).alias("urls"), F.sum("_fetches").alias("fetches"), F.sum("_ok").alias("ok"),
        F.sum("_http").alias("http_failed"), F.sum("_raised").alias("raised"),
        F.count_if(F.col("_ok") == 0).alias("days_without_page"))


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """Per url: its latest fetch (greatest fetched_at, then page_id) and the attempt count."""
    latest = F.max(F.struct("fetched_at", "page_id", "status", "error",
                            F.col("html").isNotNull().alias("has_html"), "year", "month", "day"))
    return pages.groupBy("url").agg(latest.alias("last"), F.count(F.lit(1)).alias("attempts"))


def refetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Urls whose latest fetch did not deliver a page: what a restart must fetch."""
    per_url = latest_fetch_per_url(tables.listing_pages(spark, root)
                                   .select("url", "fetched_at", "page_id", "status", "error", "html",
                                           "year", "month", "day"))
    failed = ~((F.col("last.status") == 200) & F.col("last.has_html"))
    return per_url.where(F.coalesce(failed, F.lit(True))).select(
        "url", F.col("last.year").alias("year"), F.col("last.month").alias("month"),
        F.col("last.day").alias("day"), F.col("last.status").alias("last_status"),
        F.col("last.error").alias("last_error"), "attempts")
