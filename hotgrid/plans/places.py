"""Jobs on how places lie to each other: nearest points, overlapping and covering boxes, regions, busiest boxes, next pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID
from hotgrid.operators import boxes as bx
from hotgrid.operators import coverage, following, nearest, volumes
from hotgrid.plans import hotspots, inputs
from hotgrid.sources.tables import load_table, parse_trips

NEIGHBORS = 5
REGION_PICKUPS = 1_000
REGION_LEVELS = 20
#: The longest sides of the busiest box: cells in x, in y, and days.
BOX_SIDES = (10, 10, 7)


def knn_join(spark: SparkSession, tables_dir: str, k: int = NEIGHBORS) -> DataFrame:
    """The k other landmark points nearest to each one: point_id, rank, neighbor_id, distance."""
    return nearest.knn_join(inputs.points(spark, tables_dir), "point_id", k)


def box_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of bounding boxes that have a point in common: box_id, box_id_right, overlap_area."""
    return bx.overlapping_pairs(inputs.boxes(spark, tables_dir), "box_id")


def covered_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area inside at least one bounding box, each place counted once: covered_area."""
    return spark.createDataFrame([(coverage.covered_area(inputs.boxes(spark, tables_dir)),)], "covered_area double")


def adaptive_regions(spark: SparkSession, tables_dir: str, max_points: int = REGION_PICKUPS, max_level: int = REGION_LEVELS) -> DataFrame:
    """The map in regions of at most ``max_points`` pickups, small where they are dense: level, qx, qy, n_points."""
    pickups = inputs.trips(spark, tables_dir, need_time=False).select("x", "y")
    return bx.adaptive_regions(bx.region_cells(pickups, bx.WORLD, max_level), max_points, max_level)


def hottest_box(spark: SparkSession, tables_dir: str, sides: tuple[int, int, int] = BOX_SIDES) -> DataFrame:
    """The block of space-time cells with the most trips above expectation: its bounds, n_points, excess."""
    return volumes.hottest_box(hotspots.cell_counts(spark, tables_dir), tuple(sides), NYC_GRID)


def next_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each dropoff the next pickup by another trip in the same cell, and the wait for it: trip_id, cx, cy,
    dropoff_ts, next_trip_id, next_pickup_ts, wait_seconds."""
    raw = load_table(spark, tables_dir, inputs.TRIPS)

    def ends(which: str) -> DataFrame:
        found = parse_trips(raw, time_col=f"{which}_datetime", point_col=f"{which}_point").select(
            "trip_id", F.col("pickup_ts").alias("ts"), NYC_GRID.cell_x(F.col("x")).alias("cx"), NYC_GRID.cell_y(F.col("y")).alias("cy"))
        inside = NYC_GRID.inside(F.col("cx"), F.col("cy"), F.lit(NYC_GRID.z_lo))
        return found.where(inside).dropDuplicates(["trip_id"])

    found = following.next_events(ends("dropoff"), ends("pickup"), "trip_id", "ts", ["cx", "cy"])
    wait = following.wall_seconds(F.col("next_ts")) - following.wall_seconds(F.col("ts"))
    return found.select("trip_id", "cx", "cy", F.col("ts").alias("dropoff_ts"), F.col("next_key").alias("next_trip_id"),
                        F.col("next_ts").alias("next_pickup_ts"), wait.alias("wait_seconds"))
