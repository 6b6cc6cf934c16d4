"""Stored summaries that tell how many different trips a zone saw in any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A HyperLogLog sketch has 2**14 registers: a standard error of 0.8%, in at most 16 KB.
LOG_REGISTERS = 14


def add_daily_sketches(events: DataFrame, key: str, day: str, counted: str, path: str) -> None:
    """Add to the table at ``path`` one sketch of the ``counted`` values per key and day.

    Only new events are read. Late ones for a stored day add a second sketch to it; values
    that several sketches hold count once, so storing the same events again changes nothing.
    """
    daily = events.groupBy(F.col(key).alias("key"), F.col(day).alias("day")).agg(F.hll_sketch_agg(counted, LOG_REGISTERS).alias("sketch"))
    daily.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def distinct_between(sketches: DataFrame, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Estimated distinct values from ``first`` to ``last``, both included: (key, estimate) per key, and (estimate) over all keys."""
    days = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return days.groupBy("key").agg(estimate.alias("estimate")), days.agg(F.coalesce(estimate, F.lit(0.0)).alias("estimate"))
