"""The archive tables, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under a root. The readers
return lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAPER_RECORDS = "paper_records"
LISTING_PAGES = "listing_pages"
NESTED_PAPERS = "nested_papers"
PAPER_VECTORS = "paper_vectors"
SEARCH_QUERIES = "search_queries"
WORD_VECTOR_LINES = "word_vector_lines"
POS_LEXICON = "pos_lexicon"

PAPER_RECORDS_SCHEMA = (
    "record_id bigint, source_file string, year int, month int, title string, authors string, "
    "subjects string, primary_subject string, abstract string, date string, crawled_at timestamp"
)
LISTING_PAGES_SCHEMA = (
    "page_id bigint, url string, year int, month int, day int, fetched_at timestamp, "
    "status int, error string, html string"
)
PAPER_VECTORS_SCHEMA = "paper_id bigint, model_id string, vector array<float>, encoded_at timestamp"
SEARCH_QUERIES_SCHEMA = "query_id bigint, asked_at timestamp, query_text string, index_name string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing was written yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_stamp(spark: SparkSession, root: str, name: str) -> str:
    """A text that changes when a file of the table is added, removed or rewritten."""
    files = read_table(spark, root, name).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("_f"))
    stamp = files.distinct().agg(F.hex(F.coalesce(F.bit_xor("_f"), F.lit(0)))).first()[0]
    return f"{name}-{stamp.lower()}"


def paper_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAPER_RECORDS)


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTING_PAGES)


def nested_papers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, NESTED_PAPERS)


def paper_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PAPER_VECTORS)


def search_queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEARCH_QUERIES)


def word_vector_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORD_VECTOR_LINES)


def pos_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POS_LEXICON)
