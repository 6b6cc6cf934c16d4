"""Jobs on how hot zones are used: where cabs end up, where pickups lie, distinct trips, demand of the coming week."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import demand, hulls, sketches, visits
from hotgrid.operators import spatial as sp
from hotgrid.plans import inputs, spatial

SKETCH_DAYS = (dt.date(2009, 1, 15), dt.date(2009, 2, 14))
#: First day of the history, first day of the week to forecast.
HISTORY_START, FORECAST_START = dt.date(2009, 1, 1), dt.date(2009, 3, 25)
_CORNERS = ("xmin", "ymin", "xmax", "ymax")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rectangle, xmin, ymin, xmax, ymax), each readable text once."""
    return inputs.zones(spark, tables_dir).select("rectangle", *_CORNERS).dropDuplicates(["rectangle"])


def zone_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a cab ends up in each zone after many trips from zone to zone: zone_id, score.

    Zones with the same text are one place, visited by the number of its rows, and share its score.
    """
    zones = inputs.zones(spark, tables_dir).select("zone_id", "rectangle")
    places = zones.groupBy("rectangle").agg(F.min("zone_id").alias("place"), F.count("*").alias("weight")).checkpoint()
    flows = spatial.zone_flows(spark, tables_dir)
    moves = flows.join(places.select(F.col("place").alias("pickup_zone_id")), "pickup_zone_id").join(
        places.select(F.col("place").alias("dropoff_zone_id"), "weight"), "dropoff_zone_id").select(
        F.col("pickup_zone_id").alias("src"), F.col("dropoff_zone_id").alias("dst"), (F.col("n_trips") * F.col("weight")).alias("n"))
    shares = visits.visit_shares(places.select("place", "weight"), moves)
    return zones.join(places, "rectangle").join(shares, "place").select("zone_id", (F.col("share") / F.col("weight")).alias("score"))


def zone_pickup_hulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest convex outline around each zone's pickups: zone_id, n_points, outline, area."""
    pickups = inputs.trips(spark, tables_dir, need_time=False).select("x", "y")
    found = hulls.convex_outlines(sp.range_join(_texts(spark, tables_dir), pickups), "rectangle")
    return inputs.zones(spark, tables_dir).select("zone_id", "rectangle").join(found, "rectangle").drop("rectangle")


def store_trip_sketches(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Add the trips of a folder of tables to the stored summaries at ``path``: one per zone text and pickup date."""
    trips = inputs.trips(spark, tables_dir).select("trip_id", "x", "y", F.to_date("pickup_ts").alias("pickup_date"))
    sketches.add_daily_sketches(sp.range_join(_texts(spark, tables_dir), trips), "rectangle", "pickup_date", "trip_id", path)


def distinct_trips(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct trips per zone text, and in ``all`` zones together, from stored summaries alone: rectangle, est_trips."""
    stored = spark.read.schema("key string, sketch binary, day date").parquet(path)
    each, together = sketches.distinct_between(stored, first, last)
    return each.unionByName(together.withColumn("key", F.lit("all"))).select(F.col("key").alias("rectangle"), F.col("estimate").alias("est_trips"))


def distinct_trip_sketches(spark: SparkSession, tables_dir: str, days: tuple[dt.date, dt.date] = SKETCH_DAYS, path: str | None = None) -> DataFrame:
    """Store the summaries of all trips, in a new folder unless ``path`` names one, and answer a range of days from them."""
    path = path or f"{inputs.output_dir(spark, 'distinct_trip_sketches')}/{uuid.uuid4().hex}"
    store_trip_sketches(spark, tables_dir, path)
    return distinct_trips(spark, path, *days)


def zone_demand_forecast(spark: SparkSession, tables_dir: str, history_start: dt.date = HISTORY_START, start: dt.date = FORECAST_START) -> DataFrame:
    """Pickups of each zone text in each hour of the week from ``start``, and what earlier trips let expect:
    rectangle, hour_start, n_points, forecast."""
    zones = _texts(spark, tables_dir)
    trips = inputs.trips(spark, tables_dir).select("x", "y", F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz").alias("hour_start"))
    hourly = sp.count_points_in_rects(zones, trips, "rectangle", point_keys=("hour_start",))
    return demand.weekly_forecast(zones.select("rectangle"), hourly, "rectangle", history_start, start)
