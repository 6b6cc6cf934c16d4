"""Space-time hot-spot jobs over taxi pickups: cells, Gi* scores, rankings.

All of them start from the readable trips (pickup time and point both
valid, repeated rows counted each time) and the default grid: 0.01-degree
cells over New York City and the day of month, 102,951 cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, NYC_GRID_DAY_OF_YEAR, Grid
from hotgrid.operators import components
from hotgrid.operators import hotspots as hs
from hotgrid.operators import spatial as sp
from hotgrid.plans import inputs
from hotgrid.sources.tables import load_table, trip_fault, with_trip_fields
from hotgrid.sources.text import write_lines

TOP_CELLS = 50
SIGNIFICANCE = 1.96  # two-sided 5% level of a standard normal score

_SCORED = ["rank", "cx", "cy", "cz", "g_score"]


def _cube(spark: SparkSession, tables_dir: str, grid: Grid = NYC_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    trips = inputs.trips(spark, tables_dir)
    if "month" in by:
        trips = trips.withColumn("month", F.date_format("pickup_ts", "yyyy-MM"))
    return hs.cell_counts(hs.clip_cells(hs.assign_cells(trips, grid), grid), by)


def _scored(spark: SparkSession, tables_dir: str, weights: str = hs.GI_STAR, grid: Grid = NYC_GRID) -> DataFrame:
    return hs.getis_ord(_cube(spark, tables_dir, grid), grid, weights)


# -- cells --------------------------------------------------------------------


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable trip with its cell (day of month), none clipped:
    trip_id, pickup_ts, x, y, cx, cy, cz."""
    return hs.assign_cells(inputs.trips(spark, tables_dir), NYC_GRID)


def assign_cells_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable trip with its cell, day of year as time index."""
    return hs.assign_cells(inputs.trips(spark, tables_dir), NYC_GRID_DAY_OF_YEAR)


def clip_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable trips whose cell lies inside the grid."""
    return hs.clip_cells(assign_cells(spark, tables_dir), NYC_GRID)


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per occupied grid cell: cx, cy, cz, n_points."""
    return _cube(spark, tables_dir)


def grid_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n_cells, total, mean, stddev of trips per grid cell, empty cells as 0."""
    return hs.grid_moments(_cube(spark, tables_dir), NYC_GRID)


def neighborhood_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell: cx, cy, cz, n_points, local_sum, n_occupied."""
    return hs.neighborhood_sum(_cube(spark, tables_dir))


def neighbor_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell: cx, cy, cz, n_points, local_sum, weight (grid cells
    of the 3x3x3 block)."""
    sums = hs.neighbor_weights(hs.neighborhood_sum(_cube(spark, tables_dir)), NYC_GRID, hs.GI_STAR)
    return sums.select("cx", "cy", "cz", "n_points", "local_sum", "weight")


# -- scores -------------------------------------------------------------------


def getis_ord(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* of every occupied cell, the cell itself weighted."""
    return _scored(spark, tables_dir, hs.GI_STAR)


def getis_ord_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* with the weight counting only the other cells of the block."""
    return _scored(spark, tables_dir, hs.NEIGHBORS)


def getis_ord_occupied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* with the weight counting the occupied cells of the block."""
    return _scored(spark, tables_dir, hs.OCCUPIED)


def significant_cells(spark: SparkSession, tables_dir: str, z: float = SIGNIFICANCE) -> DataFrame:
    """Occupied cells with g_score >= z: cx, cy, cz, n_points, g_score."""
    scored = _scored(spark, tables_dir)
    return scored.where(F.col("g_score") >= F.lit(float(z))).select("cx", "cy", "cz", "n_points", "g_score")


# -- rankings -----------------------------------------------------------------


def hot_cells(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """The k highest Gi* cells in rank order, score omitted: rank, cx, cy, cz."""
    return hs.top_cells(_scored(spark, tables_dir), k).select("rank", "cx", "cy", "cz")


def hot_cells_with_score(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """The k highest Gi* cells with their score: rank, cx, cy, cz, g_score."""
    return hs.top_cells(_scored(spark, tables_dir), k).select(*_SCORED)


def hot_cells_neighbors(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """Top cells when the weight leaves the cell itself out."""
    return hs.top_cells(_scored(spark, tables_dir, hs.NEIGHBORS), k).select(*_SCORED)


def hot_cells_occupied(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """Top cells when the weight counts the occupied cells of the block."""
    return hs.top_cells(_scored(spark, tables_dir, hs.OCCUPIED), k).select(*_SCORED)


def cold_cells(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """The k occupied cells with the lowest Gi*: busy cells among quiet ones."""
    scored = _scored(spark, tables_dir).where(F.col("g_score").isNotNull())
    return hs.top_cells(scored, k, ascending=True).select(*_SCORED)


def hot_cells_day_of_year(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """Top cells with the day of year as time axis (1,215,486 grid cells)."""
    return hs.top_cells(_scored(spark, tables_dir, grid=NYC_GRID_DAY_OF_YEAR), k).select(*_SCORED)


def hot_cells_per_month(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """Top cells of each pickup month ('YYYY-MM') scored on its own:
    month, rank, cx, cy, cz, g_score."""
    by = ("month",)
    scored = hs.getis_ord(_cube(spark, tables_dir, NYC_GRID, by), NYC_GRID, hs.GI_STAR, by)
    return hs.top_cells(scored, k, by=by).select("month", *_SCORED)


def hot_cell_trend(spark: SparkSession, tables_dir: str, z: float = SIGNIFICANCE) -> DataFrame:
    """Gi* of every cell in each calendar month, side by side: cx, cy, cz,
    months_hot (months with g_score >= z), scores (month, g_score; null where
    the cell is empty)."""
    by = ("month",)
    scored = hs.getis_ord(_cube(spark, tables_dir, NYC_GRID, by), NYC_GRID, hs.GI_STAR, by)
    months = scored.agg(F.array_sort(F.collect_set("month")).alias("months"))
    cells = scored.groupBy("cx", "cy", "cz").agg(F.map_from_entries(F.collect_list(F.struct("month", "g_score"))).alias("own"))
    scores = F.transform("months", lambda m: F.struct(m.alias("month"), F.try_element_at("own", m).alias("g_score")))
    found = cells.crossJoin(F.broadcast(months)).select("cx", "cy", "cz", scores.alias("scores"))
    hot = F.size(F.filter("scores", lambda s: F.coalesce(s["g_score"] >= F.lit(float(z)), F.lit(False))))
    return found.select("cx", "cy", "cz", hot.alias("months_hot"), "scores")


def zone_hot_cell_share(spark: SparkSession, tables_dir: str, z: float = SIGNIFICANCE) -> DataFrame:
    """Share of each zone's pickups that lie in significantly hot cells:
    rectangle, n_points, n_hot, hot_share. The hot cells are at most the grid,
    so trips look them up where they are."""
    hot = _scored(spark, tables_dir).where(F.col("g_score") >= F.lit(float(z))).select(
        "cx", "cy", "cz", F.lit(1).alias("hot"))
    trips = hs.assign_cells(inputs.trips(spark, tables_dir), NYC_GRID).join(F.broadcast(hot), ["cx", "cy", "cz"], "left")
    counts = sp.count_points_in_rects(
        inputs.zones(spark, tables_dir), trips.withColumn("hot", F.coalesce("hot", F.lit(0))), "rectangle", point_keys=("hot",))
    sums = counts.groupBy("rectangle").agg(
        F.sum("n_points").alias("n_points"), F.sum(F.col("n_points") * F.col("hot")).alias("n_hot"))
    return sums.withColumn("hot_share", F.col("n_hot") / F.col("n_points"))


def hot_cell_zones(spark: SparkSession, tables_dir: str, k: int = TOP_CELLS) -> DataFrame:
    """Zones containing the centre of each top cell: rank, cx, cy, cz, zone_id."""
    top = hot_cells(spark, tables_dir, k)
    step = NYC_GRID.step
    centres = top.withColumns({
        "x": (F.col("cx") + F.lit(0.5)) * F.lit(step),
        "y": (F.col("cy") + F.lit(0.5)) * F.lit(step),
    })
    zones = inputs.zones(spark, tables_dir).select("zone_id", "xmin", "ymin", "xmax", "ymax")
    return sp.range_join(zones, centres).select("rank", "cx", "cy", "cz", "zone_id")


def hot_cell_lines(top: DataFrame) -> DataFrame:
    """'cx,cy,cz' lines in rank order: line_no, line."""
    return top.select(
        F.col("rank").cast("bigint").alias("line_no"),
        F.concat_ws(",", F.col("cx").cast("string"), F.col("cy").cast("string"), F.col("cz").cast("string")).alias(
            "line"
        ),
    )


def hot_cell_report(spark: SparkSession, tables_dir: str, path: str | None = None, k: int = TOP_CELLS) -> DataFrame:
    """Write the hot-cell file ('cx,cy,cz' per line, best first) and return its
    lines: line_no, line. ``path`` defaults to the job's output folder."""
    lines = hot_cell_lines(hot_cells(spark, tables_dir, k)).checkpoint()
    write_lines(lines, path or inputs.output_dir(spark, "hot_cell_report"))
    return lines


# -- trip table quality and ingestion -----------------------------------------


def trip_quality_report(spark: SparkSession, tables_dir: str, grid: Grid = NYC_GRID) -> DataFrame:
    """Per source file: n_rows, n_ids, n_bad_time, n_bad_point, n_valid, n_outside."""
    raw = load_table(spark, tables_dir, inputs.TRIPS).select("source_file", "trip_id", "pickup_datetime",
                                                              "pickup_point")
    df = hs.assign_cells(with_trip_fields(raw), grid)
    bad_time = F.col("pickup_ts").isNull()
    bad_point = F.col("x").isNull()
    valid = ~bad_time & ~bad_point
    outside = valid & ~F.coalesce(grid.inside(F.col("cx"), F.col("cy"), F.col("cz")), F.lit(False))

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("trip_id").cast("bigint").alias("n_ids"),
        n(bad_time).alias("n_bad_time"),
        n(bad_point).alias("n_bad_point"),
        n(valid).alias("n_valid"),
        n(outside).alias("n_outside"),
    )


INGEST_COLUMNS = ["trip_id", "pickup_ts", "x", "y", "source_file", "ingest_ts"]


def parsed_trip_rows(raw: DataFrame) -> DataFrame:
    """Raw trip rows with pickup_ts, x, y and ``reason`` (null when valid)."""
    df = with_trip_fields(raw.select("trip_id", "pickup_datetime", "pickup_point", "source_file", "ingest_ts"))
    return df.withColumn("reason", trip_fault())


def trip_ingest_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Parse the raw trips once and write, in one pass, the readable ones as a
    table partitioned by pickup date (``<path>/rows/kind=trips``) and the
    unreadable ones with their fault (``<path>/rows/kind=quarantine``).
    Rows of a date are brought together first, so a date has few files.
    Overwrite mode makes a rerun leave the same tables. Returns the trip
    table: trip_id, pickup_ts, x, y, source_file, ingest_ts."""
    root = path or inputs.output_dir(spark, "trip_ingest_table")
    rows = parsed_trip_rows(load_table(spark, tables_dir, inputs.TRIPS))
    valid = F.col("reason").isNull()
    out = rows.select(
        F.when(valid, F.lit("trips")).otherwise(F.lit("quarantine")).alias("kind"),
        *INGEST_COLUMNS,
        F.when(~valid, F.col("pickup_datetime")).alias("pickup_datetime"),
        F.when(~valid, F.col("pickup_point")).alias("pickup_point"),
        "reason",
        F.when(valid, F.to_date("pickup_ts")).alias("pickup_date"),
    )
    out = out.hint("rebalance", "kind", "pickup_date")
    out.write.mode("overwrite").partitionBy("kind", "pickup_date").parquet(f"{root}/rows")
    return read_ingested(spark, root)


_INGESTED = (
    "trip_id long, pickup_ts timestamp_ntz, x double, y double, source_file string, ingest_ts timestamp_ntz, "
    "pickup_datetime string, pickup_point string, reason string, kind string, pickup_date date")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The trip table written by :func:`trip_ingest_table` under ``root``."""
    return spark.read.schema(_INGESTED).parquet(f"{root}/rows").where("kind = 'trips'").select(*INGEST_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written by :func:`trip_ingest_table` under ``root``."""
    return spark.read.schema(_INGESTED).parquet(f"{root}/rows").where("kind = 'quarantine'").select(
        "trip_id", "pickup_datetime", "pickup_point", "source_file", "ingest_ts", "reason")


# -- regions --------------------------------------------------------------------

# Cells pack into one long per cell, 21 bits per axis, in (cx, cy, cz) order,
# so the smallest packed id of a region is its smallest cell.
_BITS = 21
_BIAS = 1 << (_BITS - 1)


def _pack(cx, cy, cz):
    return ((cx + _BIAS).cast("bigint") * (1 << (2 * _BITS)) + (cy + _BIAS).cast("bigint") * (1 << _BITS)
            + (cz + _BIAS).cast("bigint"))


def _unpack(col, axis: int):
    shift = (2 - axis) * _BITS
    return (F.shiftright(col, shift).bitwiseAND((1 << _BITS) - 1) - _BIAS).cast("int")


# Half of the 26 neighbour offsets; each link is found once from its smaller end.
_FORWARD = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) if (i, j, k) > (0, 0, 0)]


def hot_spot_regions(spark: SparkSession, tables_dir: str, z: float = SIGNIFICANCE) -> DataFrame:
    """Cells with g_score >= z grouped into regions of cells touching on a
    face, edge or corner: cx, cy, cz, g_score, region_cx, region_cy,
    region_cz (the region's smallest cell), region_size."""
    hot = _scored(spark, tables_dir).where(F.col("g_score") >= F.lit(float(z))).select(
        "cx", "cy", "cz", "g_score", _pack(F.col("cx"), F.col("cy"), F.col("cz")).alias("node")).checkpoint()
    offsets = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                                  for i, j, k in _FORWARD]))
    probes = hot.select("node", "cx", "cy", "cz", offsets.alias("o")).select(
        F.col("node").alias("src"),
        _pack(F.col("cx") + F.col("o.i"), F.col("cy") + F.col("o.j"), F.col("cz") + F.col("o.k")).alias("dst"))
    links = probes.join(hot.select(F.col("node").alias("dst")), "dst")
    comps = components.connected_components(links, "src", "dst")
    labelled = components.label_nodes(hot, "node", comps)
    sizes = labelled.groupBy("root").agg(F.count(F.lit(1)).alias("region_size"))
    return labelled.join(sizes, "root").select(
        "cx", "cy", "cz", "g_score",
        _unpack(F.col("root"), 0).alias("region_cx"), _unpack(F.col("root"), 1).alias("region_cy"),
        _unpack(F.col("root"), 2).alias("region_cz"), F.col("region_size").cast("bigint"))
