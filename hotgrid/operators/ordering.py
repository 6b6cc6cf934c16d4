"""Consecutive row numbers in sort order, without a single-partition window.

``row_number()`` over a window with no partitioning moves every row to one
task. Here the rows are range-partitioned by the sort, each partition counts
its rows, and a partition's numbers start after the counts of the partitions
before it: only the per-partition counts (one row per partition) meet in one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """Append ``name`` = 1, 2, ... following ``order`` (ties keep a stable,
    arbitrary order). The sorted rows are checkpointed so that the partition
    ids and positions the numbers derive from stay fixed."""
    pid, pos = "_hg_pid", "_hg_pos"
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias(pid), F.monotonically_increasing_id().alias(pos)).checkpoint()
    sizes = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("n"), F.min(pos).alias("first"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(pid, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = tagged.join(F.broadcast(sizes), pid)
    value = (F.col("offset") + F.col(pos) - F.col("first") + 1).cast("bigint")
    return numbered.withColumn(name, value).drop(pid, pos, "first", "offset")


def max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Append ``name``: the largest ``value`` over rows whose ``order`` is
    strictly smaller (null for the smallest), without a one-partition window.

    The rows are range-partitioned by ``order``, which keeps equal values
    together, and each partition reports its largest value. A row's result
    combines the partitions before it with the smaller rows of its own.
    """
    pid, best, carry = "_hg_pid", "_hg_best", "_hg_carry"
    tagged = df.repartitionByRange(order).withColumn(pid, F.spark_partition_id()).checkpoint()
    tops = tagged.groupBy(pid).agg(F.max(value).alias("_hg_top"))
    earlier_parts = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(pid, F.max("_hg_top").over(earlier_parts).alias(carry))
    earlier_rows = Window.partitionBy(pid).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # Of rows with equal order, only the first has no equals before it; its result, null or not, is the smallest.
    ranked = tagged.withColumn(best, F.struct(F.max(value).over(earlier_rows).alias("v")))
    ranked = ranked.withColumn(best, F.min(best).over(Window.partitionBy(pid, order))["v"]).join(F.broadcast(tops), pid)
    return ranked.withColumn(name, F.when(F.col(order).isNotNull(), F.greatest(carry, best))).drop(pid, best, carry)
