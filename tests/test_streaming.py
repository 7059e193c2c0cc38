"""Streaming and incremental jobs: any batching, and a stop and restart, give the
batch job's result. The archive is split into several files in crawled_at
order, fed one file per micro-batch."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from testdata_paths import sf_dir
from pyspark.sql import Window

from oracle import spark_rows
from paperlens.streaming.bucketed import BucketedTable


def split_table(spark, src_root, name, out_root, order, parts):
    """Copy a table into ``parts`` files cut along ``order`` (late rows included)."""
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    target = os.path.join(out_root, f"{name}.parquet")
    # Test input is small: one ordered window is fine here.
    bucketed = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    for b in range(1, parts + 1):
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(target)
    for other in ("pos_lexicon", "search_queries", "paper_records", "listing_pages", "paper_vectors"):
        if other != name and not os.path.exists(os.path.join(out_root, f"{other}.parquet")):
            os.symlink(os.path.join(src_root, f"{other}.parquet"), os.path.join(out_root, f"{other}.parquet"))
    return out_root


def same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb and ra == rb


@pytest.fixture(scope="module")
def split_records(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("records"))
    return split_table(spark, sf_dir("sf0.01"), "paper_records", root, "crawled_at", 4)


def test_readers_see_whole_batches_only(spark, tmp_dir):
    from pyspark.sql import functions as F

    from paperlens.streaming.bucketed import BucketedTable
    table = BucketedTable(spark, tmp_dir, lambda: F.col("k"), 4)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k int, v string")
    found = lambda: sorted(tuple(r) for r in table.read().collect())
    table.replace(0, rows((1, "a"), (2, "b")))
    # A write that stopped before its marker.
    rows((1, "half")).withColumn("bucket", table.bucket()).write.partitionBy("bucket").parquet(f"{tmp_dir}/data/version=1")
    assert found() == [(1, "a"), (2, "b")] and table.last_committed() == 0
    table.replace(1, table.read().where("k = 1").withColumn("v", F.lit("c")), range(4))
    assert found() == [(1, "c")] and table.last_committed() == 1
