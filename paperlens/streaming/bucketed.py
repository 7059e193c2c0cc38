"""A table kept as hash buckets, replaced bucket by bucket.

Rows carry ``bucket = pmod(xxhash64(key), buckets)``. An update reads only the
buckets it touches (partition pruning) and writes their new content as a new version
beside the old one; a marker written last names the batch and the buckets that the
version replaces. Readers follow the markers, so they see a batch whole or not at all,
also while it is written or after a write that stopped midway. On restart, batches up
to the last marker are skipped and a batch without a marker is applied again, which
must therefore be idempotent. Replaced versions stay on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlens.sources.tables import read_if_present


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, key: Callable[[], Column], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key()), F.lit(self.buckets)).cast("int")

    def _versions(self) -> dict[int, list[int]]:
        """The committed versions still in use, each with the buckets to read from it."""
        commits = read_if_present(self.spark, f"{self.path}/commits")
        current: dict[int, list[int]] = {}
        if commits is not None:
            # At most one row per bucket.
            for row in commits.groupBy("bucket").agg(F.max("version").alias("version")).collect():
                current.setdefault(row["version"], []).append(row["bucket"])
        return current

    def read(self) -> DataFrame | None:
        return self.read_buckets(range(self.buckets))

    def read_buckets(self, buckets: Sequence[int]) -> DataFrame | None:
        data = read_if_present(self.spark, f"{self.path}/data")
        versions = self._versions()
        if data is None or not versions:
            return None
        wanted = [(F.col("version") == v) & F.col("bucket").isin([b for b in own if b in set(buckets)])
                  for v, own in versions.items()]
        return data.where(reduce(or_, wanted)).drop("version", "bucket")

    def last_committed(self) -> int:
        commits = read_if_present(self.spark, f"{self.path}/commits")
        return -1 if commits is None else commits.agg(F.max("batch")).first()[0]

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of ``rows`` (at most ``buckets`` values)."""
        return [r[0] for r in rows.select(self.bucket().alias("b")).distinct().collect()]

    def replace(self, batch_id: int, content: DataFrame, buckets: Sequence[int] = ()) -> None:
        """Make ``content`` the new rows of ``buckets`` (and of any bucket it has
        rows for) and commit ``batch_id``."""
        version = max(self._versions(), default=-1) + 1
        folder = f"{self.path}/data/version={version}"
        (content.withColumn("bucket", self.bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(folder))
        written = read_if_present(self.spark, folder)
        present = {r[0] for r in written.select("bucket").distinct().collect()} if written is not None else set()
        # Bucket -1 marks the batch itself, also one without rows.
        replaced = [(batch_id, b) for b in sorted({-1, *buckets, *present})]
        (self.spark.createDataFrame(replaced, "batch long, bucket int").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/commits/version={version}"))
