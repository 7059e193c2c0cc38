"""Per-group first rows and positions that stay balanced when one key is hot.

A crawl archive re-lists popular papers many times, so one title may own a large
share of all rows. Operators here never send a whole group to one task:

* ``first_per_group`` is an aggregate (``min`` over a struct of the order
  columns), so partial aggregation collapses a hot key before the shuffle.
* ``group_positions`` numbers the rows of each group. Rows are range-partitioned
  on (group, order), which splits a hot group over several tasks; each task
  numbers its own slice, and a small table of slice sizes (one row per task and
  group slice) supplies the offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlens.session import materialize

#: The words of so many abstracts, one row each, are sorted within the memory of one task.
TEXTS_PER_TASK = 5000


def dealt_by_key(texts: DataFrame, *keys: str, per_task: int = TEXTS_PER_TASK) -> DataFrame:
    """``texts`` dealt to tasks by key, so that steps per key need no further shuffle.
    More texts make more tasks, not larger ones."""
    least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(max(least, math.ceil(texts.count() / per_task)), *keys)


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple in each group (order must be unique)."""
    others = [c for c in df.columns if c not in group]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_v_{c}") for c in others])
    best = df.groupBy(*group).agg(F.min(packed).alias("_best"))
    return best.select(*group, *[F.col(f"_best._v_{c}").alias(c) for c in others]).select(*df.columns)


def _numbered_slices(df: DataFrame, parts: int, order: list[str]) -> DataFrame:
    """``df`` in ranges of ``order``, with the range number as ``_slice``. The
    ranges are drawn from a sample, so another run could cut elsewhere: they are
    stored once and every later step reads the same slices."""
    ranged = df.repartitionByRange(parts, *order).withColumn("_slice", F.spark_partition_id())
    return materialize(ranged, "numbered-slices")


def group_positions(df: DataFrame, group: Sequence[str], order: Sequence[str], first_of: str,
                    pos: str = "position", first: str = "first") -> DataFrame:
    """Add ``pos`` (1-based position of the row in its group by ``order``) and
    ``first`` (the ``first_of`` value of the group's first row).

    ``order`` must be unique within a group.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group, order = list(group), list(order)
    ranged = _numbered_slices(df, parts, [*group, *order])
    w = Window.partitionBy("_slice", *group).orderBy(*order)
    local = (ranged.withColumn("_lpos", F.row_number().over(w))
             .withColumn("_lfirst", F.first(first_of).over(w)))
    slices = (local.where(F.col("_lpos") == 1)
              .select("_slice", *group, F.col("_lfirst").alias("_sfirst"))
              .join(local.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n")),
                    ["_slice", *group]))
    ws = Window.partitionBy(*group).orderBy("_slice")
    offsets = slices.select(
        "_slice", *group,
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.first("_sfirst").over(ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_gfirst"))
    out = local.join(offsets, ["_slice", *group])
    return (out.withColumn(pos, (F.col("_lpos") + F.col("_off")).cast("int"))
            .withColumn(first, F.col("_gfirst"))
            .drop("_slice", "_lpos", "_lfirst", "_off", "_gfirst"))


def group_running_sum(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                      out: str = "running") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its
    group (``order`` ascending, unique within a group), computed on
    range-partitioned slices plus slice offsets like ``group_positions``."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group, order = list(group), list(order)
    ranged = _numbered_slices(df, parts, [*group, *order])
    w = Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_lsum", F.coalesce(F.sum(value).over(w), F.lit(0)))
    totals = local.groupBy("_slice", *group).agg(F.sum(value).alias("_t"))
    ws = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *group, F.coalesce(F.sum("_t").over(ws), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_slice", *group])
            .withColumn(out, F.col("_lsum") + F.col("_off"))
            .drop("_slice", "_lsum", "_off"))
