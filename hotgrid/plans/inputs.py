"""The named input tables, parsed, and where jobs write their files.

A folder of tables holds one Parquet file per table: ``taxi_trips``,
``taxi_zones``, ``area_points``, ``area_boxes`` and ``job_requests``. Every job
in ``hotgrid.plans`` takes that folder and reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotgrid.sources.tables import load_table, parse_points, parse_rectangles, parse_trips

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
POINTS = "area_points"
BOXES = "area_boxes"
REQUESTS = "job_requests"

# Session setting naming the shared folder for result files. When unset,
# results go below the session's checkpoint folder.
OUTPUT_DIR_CONF = "spark.hotgrid.outputDir"


def trips(spark: SparkSession, tables_dir: str, need_time: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """(trip_id, pickup_ts, x, y, *keep) of readable trips; repeated rows stay."""
    return parse_trips(load_table(spark, tables_dir, TRIPS), keep=keep, need_time=need_time)


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(point_id, x, y) of landmark points with a readable location."""
    return parse_points(load_table(spark, tables_dir, POINTS), "point_id", "location")


def boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(box_id, bounds, xmin, ymin, xmax, ymax) of readable bounding boxes."""
    return parse_rectangles(load_table(spark, tables_dir, BOXES), "box_id", "bounds")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(zone_id, rectangle, xmin, ymin, xmax, ymax) of readable hot-zone rectangles."""
    return parse_rectangles(load_table(spark, tables_dir, ZONES), "zone_id", "rectangle")


def output_dir(spark: SparkSession, name: str) -> str:
    """Shared folder for the files of job ``name``.

    Taken from ``spark.hotgrid.outputDir``, else from ``spark.checkpoint.dir``;
    both name storage every executor can reach.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        checkpoints = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoints:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        root = f"{checkpoints.rstrip('/')}/hotgrid-output"
    return f"{root.rstrip('/')}/{name}"


def checkpoint_dir(spark: SparkSession, name: str) -> str:
    """Folder below ``spark.checkpoint.dir`` for state of job ``name``."""
    checkpoints = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoints:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return f"{checkpoints.rstrip('/')}/hotgrid-state/{name}"
