"""The next event in the same place: a join in time order.

Starts and events are sorted together, place by place, from late to early, and
each start takes the last event passed. A busy place is cut into slices of time.
Every slice is sorted on its own; what follows after its end comes from the heads of
the later slices, two rows for each, so no task holds a place's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in a slice.
SLICE = 600


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970 on the clock that a TIMESTAMP_NTZ shows, in every session time zone alike."""
    return F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def next_events(starts: DataFrame, events: DataFrame, key: str, ts: str, place: list[str], slice_seconds: int = SLICE) -> DataFrame:
    """Append to each of ``starts`` the earliest of ``events`` in its place at or after its time, under another key.

    Both have the key, unique in each, the time and the place columns. Appends
    next_key and next_ts, null where nothing follows; ties go to the smaller key.
    """
    event = F.struct(F.col(ts).alias("at"), F.col(key).alias("key"))
    both = starts.withColumn("event", F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType)).unionByName(
        events.select(*place, key, ts).withColumn("event", event), allowMissingColumns=True)
    both = both.withColumn("slice", F.floor(wall_seconds(F.col(ts)) / slice_seconds))

    # From late to early; events before starts of the same time, since they still count.
    passed = Window.partitionBy(*place, "slice").orderBy(F.desc(ts), F.col("event").isNull(), F.desc(key)).rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("after", F.last("event", ignorenulls=True).over(passed))
    # Of the two events that follow, one at most is the start's own.
    pair = F.when(F.col("event").isNotNull(), F.struct(F.col("event").alias("first"), F.col("after").alias("second")))
    both = both.withColumn("pair", pair).withColumn("here", F.last("pair", ignorenulls=True).over(passed))

    later = Window.partitionBy(*place).orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    heads = both.groupBy(*place, "slice").agg(F.min("pair").alias("head"))
    heads = heads.withColumn("rest", F.last(F.col("head.first"), ignorenulls=True).over(later)).withColumn(
        "head", F.when(F.col("head").isNotNull(), F.struct(F.col("head.first").alias("first"), F.coalesce("head.second", "rest").alias("second"))))
    heads = heads.select(*place, "slice", F.last("head", ignorenulls=True).over(later).alias("there"))

    following = F.filter(F.array("here.first", "here.second", "there.first", "there.second"), lambda e: e.isNotNull() & (e["key"] != F.col(key)))
    found = both.where("event is null").join(heads, [*place, "slice"]).withColumn("next", F.get(following, 0))
    return found.select(*starts.columns, F.col("next.key").alias("next_key"), F.col("next.at").alias("next_ts"))
