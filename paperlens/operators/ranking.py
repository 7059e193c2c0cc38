"""Ranking, top-k and paging over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str] | Column | str) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column | str],
                name: str = "rank") -> DataFrame:
    """Number rows from 1 inside each group, in the given total order."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column | str],
                    k: int, name: str = "rank") -> DataFrame:
    """The first k rows of each group with their rank.

    ``row_number() <= k`` over a window is planned as a partial limit before the
    exchange and a final one after it, so each task ships at most k rows per group
    and a group with billions of candidate rows never reaches one task whole.
    """
    return rank_within(df, by, order, name).where(F.col(name) <= k)


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in a total order, without a single-task window.

    The rows are range-partitioned and sorted within partitions; each row's number
    is its partition's offset (the sizes of the partitions before it, a table with
    one row per partition) plus its position in the partition. ``order`` must be a
    total order (unique keys) for the numbering to be deterministic.
    """
    from paperlens.session import materialize

    order_cols = _cols(order)
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Stored once: the positions must not be recomputed for the offsets table.
    sorted_df = materialize(df.repartitionByRange(int(n), *order_cols)
                            .sortWithinPartitions(*order_cols)
                            .withColumn("_part", F.spark_partition_id())
                            # monotonically_increasing_id packs (partition << 33) + position.
                            .withColumn("_pos", F.monotonically_increasing_id()
                                        - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
                            "row_numbers")
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a bounded broadcast.
    numbered = sorted_df.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
            .drop("_part", "_pos", "_offset"))
