"""Expected counts per hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Points that the common weekly pattern is worth beside a key's own count in a slot.
PATTERN_POINTS = 10.0


def weekly_forecast(keys: DataFrame, hourly: DataFrame, key: str, history_start: dt.date, start: dt.date, pattern_points: float = PATTERN_POINTS) -> DataFrame:
    """(key, hour_start, n_points, forecast) for every key and each of the 168 hours from ``start``.

    ``hourly`` has the key, hour_start and n_points, hours without points left out. A week has 168 slots, one per weekday and hour.
    A slot is expected to hold the key's mean over all hours times the pattern that all keys share. The forecast joins that to the
    key's own count there as if ``pattern_points`` more points had come at the expected rate: a key with few points follows the pattern,
    and one with many can differ. Only hours from ``history_start`` to ``start`` are looked at.
    """
    spark = keys.sparkSession
    n_days = (start - history_start).days
    slot = (F.weekday("hour_start") * 24 + F.hour("hour_start")).alias("slot")
    # One row per hour of the week: how often its slot occurred before.
    first = dt.datetime.combine(start, dt.time())
    hours = [first + dt.timedelta(hours=h) for h in range(168)]
    seen = [0] * 7
    for i in range(n_days):
        seen[(history_start + dt.timedelta(days=i)).weekday()] += 1
    week = spark.createDataFrame([(h, h.weekday() * 24 + h.hour, seen[h.weekday()]) for h in hours], "hour_start timestamp_ntz, slot int, seen int")

    past = hourly.where((F.col("hour_start") >= F.lit(history_start)) & (F.col("hour_start") < F.lit(start))).groupBy(key, slot).agg(
        F.sum("n_points").alias("n")).checkpoint()
    means = past.groupBy(key).agg((F.sum("n") / (n_days * 24)).alias("mean"))
    pattern = past.groupBy("slot").agg(F.sum("n").alias("of_all"))
    overall = past.agg((F.sum("n") / (n_days * 24)).alias("overall"))
    week = week.join(pattern, "slot", "left").join(F.broadcast(overall)).select(  # 168 rows and one
        "hour_start", "slot", "seen", F.when(F.col("seen") == 0, 1.0).otherwise(
            F.coalesce(F.try_divide(F.col("of_all"), F.col("seen") * F.col("overall")), F.lit(0.0))).alias("factor"))

    slots = keys.join(F.broadcast(week)).join(means, key, "left").join(past, [key, "slot"], "left")
    expected = F.coalesce("mean", F.lit(0.0)) * F.col("factor")
    forecast = F.when(expected > 0, (F.coalesce("n", F.lit(0)) + pattern_points) / (F.col("seen") + pattern_points / expected)).otherwise(0.0)
    counts = hourly.where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(start + dt.timedelta(days=7))))
    return slots.withColumn("forecast", forecast).join(counts.select(key, "hour_start", "n_points"), [key, "hour_start"], "left").select(
        key, "hour_start", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "forecast")
