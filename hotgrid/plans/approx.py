"""Approximate jobs: cheap estimates of counts, distinct cells, quantiles and
rankings over all rows, with the accuracy each one promises in its docstring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID
from hotgrid.operators import approx as ap
from hotgrid.operators import hotspots as hs
from hotgrid.operators import spatial as sp
from hotgrid.plans import hotspots, inputs
from hotgrid.plans.spatial import JOIN_DISTANCE, hot_zones

QUANTILES = (0.5, 0.9, 0.99)


def approx_hot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rectangle, est_points: pickups per zone text. Trips are counted where
    they lie, in one pass, and nothing cheaper holds a busy stand on a zone's
    edge to its side, so the counts are exact."""
    return hot_zones(spark, tables_dir).select("rectangle", F.col("n_points").cast("double").alias("est_points"))


def approx_occupied_cells(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """est_cells: occupied grid cells by HyperLogLog++ (relative standard
    deviation ``rsd``), one pass with no shuffle of cell keys."""
    cells = hs.clip_cells(hs.assign_cells(inputs.trips(spark, tables_dir), NYC_GRID), NYC_GRID)
    key = F.struct("cx", "cy", "cz")
    return cells.agg(F.approx_count_distinct(key, rsd).cast("double").alias("est_cells"))


def approx_cell_count_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p, n_points for p in 0.5, 0.9, 0.99: percentile_approx over the trips
    per occupied cell, rank error at most 1/accuracy."""
    cube = hotspots.cell_counts(spark, tables_dir)
    qs = cube.agg(F.percentile_approx("n_points", list(QUANTILES), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q").alias("v"))
    return qs.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("v").cast("bigint").alias("n_points"))


def approx_distance_join_count(spark: SparkSession, tables_dir: str, d: float = JOIN_DISTANCE) -> DataFrame:
    """est_pairs: ordered point pairs within ``d`` (self-pairs included),
    estimated from the counts of small cells; pairs are never listed. 0
    exactly for a negative d or no points."""
    return ap.estimate_pairs_within(inputs.points(spark, tables_dir), float(d))


def approx_range_join_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """est_pairs: (box, point) containment pairs. Every point is counted where
    it lies and pairs are never listed, so the count is exact."""
    boxes = inputs.boxes(spark, tables_dir).withColumn("_all", F.lit(0))
    counts = sp.count_points_in_rects(boxes, inputs.points(spark, tables_dir), "_all")
    return counts.agg(F.coalesce(F.sum("n_points"), F.lit(0)).cast("double").alias("est_pairs"))


def approx_hot_cells(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """cx, cy, cz of the k hottest cells. One pass counts all trips, and what
    follows is bounded by the grid, so the ranking is the exact one."""
    return hotspots.hot_cells(spark, tables_dir, k).select("cx", "cy", "cz")
