"""Point, box and zone jobs: readers, quarantines, filters, joins and zone counts.

Each function takes the session and the folder of input tables (plus query
parameters with defaults) and returns a lazy DataFrame; the jobs that
produce files write them before returning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.geometry import bucket_index, contains, parse_point_text, parse_rect_text, within
from hotgrid.functions.sql import CONTAINS_JOIN_SQL, WITHIN_JOIN_SQL, spatial_sql
from hotgrid.operators import components
from hotgrid.operators.ordering import number_rows
from hotgrid.operators import spatial as sp
from hotgrid.plans import inputs
from hotgrid.sources.tables import load_table, point_quarantine as _point_quarantine
from hotgrid.sources.tables import rect_quarantine, trip_quarantine as _trip_quarantine, with_point
from hotgrid.sources.text import write_count_report, write_lines, write_many

# Default query parameters. Landmark queries use a rectangle and a centre in
# central Illinois; trip queries use a rectangle and a centre in midtown
# Manhattan. Distances are in coordinate units (degrees).
POINT_RECT = "-89.590237,39.915050,-88.700513,40.402518"
POINT_CENTER = "-89.110793,40.275855"
POINT_DISTANCE = 0.5
JOIN_DISTANCE = 0.1
NEAREST_CENTER = "-88.331492,32.324142"
TRIP_RECT = "-74.0,40.70,-73.95,40.76"
TRIP_CENTER = "-73.985,40.75"
TRIP_DISTANCE = 0.02
TOP_ZONES = 10


# -- readers and quarantines ------------------------------------------------


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark points with a readable 'x,y' location: point_id, x, y."""
    return inputs.points(spark, tables_dir)


def read_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding boxes with readable corners: box_id, bounds, xmin, ymin, xmax, ymax."""
    return inputs.boxes(spark, tables_dir)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-zone rectangles with readable corners: zone_id, rectangle, box."""
    return inputs.zones(spark, tables_dir)


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a readable pickup time and point: trip_id, pickup_ts, x, y."""
    return inputs.trips(spark, tables_dir)


def point_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark rows whose location cannot be read: point_id, location."""
    return _point_quarantine(load_table(spark, tables_dir, inputs.POINTS), "point_id", "location")


def box_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding-box rows whose corners cannot be read: box_id, bounds."""
    return rect_quarantine(load_table(spark, tables_dir, inputs.BOXES), "box_id", "bounds")


def trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with an unreadable pickup time or point, with the fault found."""
    return _trip_quarantine(load_table(spark, tables_dir, inputs.TRIPS))


# -- filters ------------------------------------------------------------------


def range_query(spark: SparkSession, tables_dir: str, rect: str = POINT_RECT) -> DataFrame:
    """Landmark points inside rectangle text ``rect``: point_id, x, y.
    An unreadable rectangle fails before any work starts."""
    return sp.range_query(inputs.points(spark, tables_dir), parse_rect_text(rect))


def distance_query(
    spark: SparkSession, tables_dir: str, center: str = POINT_CENTER, d: float = POINT_DISTANCE
) -> DataFrame:
    """Landmark points within ``d`` of ``center`` ('x,y'): point_id, x, y."""
    return sp.distance_query(inputs.points(spark, tables_dir), parse_point_text(center), float(d))


def trip_range_query(spark: SparkSession, tables_dir: str, rect: str = TRIP_RECT) -> DataFrame:
    """Trip rows whose pickup point lies in ``rect``: trip_id, x, y.
    Pickup time is not needed."""
    trips = inputs.trips(spark, tables_dir, need_time=False)
    return sp.range_query(trips, parse_rect_text(rect)).select("trip_id", "x", "y")


def trip_distance_query(
    spark: SparkSession, tables_dir: str, center: str = TRIP_CENTER, d: float = TRIP_DISTANCE
) -> DataFrame:
    """Trip rows whose pickup point lies within ``d`` of ``center``: trip_id, x, y."""
    trips = inputs.trips(spark, tables_dir, need_time=False)
    return sp.distance_query(trips, parse_point_text(center), float(d)).select("trip_id", "x", "y")


# -- joins --------------------------------------------------------------------


def range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (box, landmark point) with the point in the box: box_id, point_id."""
    boxes = inputs.boxes(spark, tables_dir).select("box_id", "xmin", "ymin", "xmax", "ymax")
    return sp.range_join(boxes, inputs.points(spark, tables_dir)).select("box_id", "point_id")


def distance_join(spark: SparkSession, tables_dir: str, d: float = JOIN_DISTANCE) -> DataFrame:
    """Every ordered pair of landmark points within ``d``, self-pairs included:
    point_id, point_id_right."""
    pts = inputs.points(spark, tables_dir)
    return sp.distance_join(pts, pts, float(d)).select("point_id", "point_id_right")


def zone_trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (zone row, trip row) with the pickup in the zone: zone_id, trip_id."""
    zones = inputs.zones(spark, tables_dir).select("zone_id", "xmin", "ymin", "xmax", "ymax")
    trips = inputs.trips(spark, tables_dir, need_time=False).select("trip_id", "x", "y")
    return sp.range_join(zones, trips).select("zone_id", "trip_id")


def box_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark points per readable box, zero included: box_id, n_points."""
    boxes = inputs.boxes(spark, tables_dir)
    counts = sp.count_points_in_rects(boxes, inputs.points(spark, tables_dir), "box_id")
    return (
        boxes.select("box_id")
        .join(counts, "box_id", "left")
        .select("box_id", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))
    )


def point_box_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable boxes over each readable landmark point, zero included:
    point_id, n_boxes."""
    pts = inputs.points(spark, tables_dir)
    counts = sp.count_rects_over_points(pts, inputs.boxes(spark, tables_dir), "point_id")
    return (
        pts.select("point_id")
        .join(counts, "point_id", "left")
        .select("point_id", F.coalesce("n_rects", F.lit(0)).cast("bigint").alias("n_boxes"))
    )


# -- hot zones ------------------------------------------------------------------


def zone_counts(spark: SparkSession, tables_dir: str, point_keys: tuple[str, ...] = (), need_time: bool = False):
    """(rectangle, *point_keys, n_points) for zone texts holding a pickup."""
    zones = inputs.zones(spark, tables_dir)
    trips = inputs.trips(spark, tables_dir, need_time=need_time)
    if "pickup_date" in point_keys:
        trips = trips.withColumn("pickup_date", F.to_date("pickup_ts"))
    return sp.count_points_in_rects(zones, trips, "rectangle", point_keys=point_keys)


def hot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone text holding at least one, bytewise by text:
    rectangle, n_points. A text on two zone rows counts twice."""
    trips = inputs.trips(spark, tables_dir, need_time=False)
    return sp.hot_zones(trips, inputs.zones(spark, tables_dir))


def hot_zones_include_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per readable zone text, empty ones with 0: rectangle, n_points."""
    trips = inputs.trips(spark, tables_dir, need_time=False)
    return sp.hot_zones(trips, inputs.zones(spark, tables_dir), include_empty=True)


def hot_zones_top_k(spark: SparkSession, tables_dir: str, k: int = TOP_ZONES) -> DataFrame:
    """The k zone texts with most pickups, ties by text: rank, rectangle, n_points."""
    order = [F.col("n_points").desc(), F.col("rectangle").asc()]
    best = zone_counts(spark, tables_dir).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "rectangle", "n_points")


def zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone text and pickup date: rectangle, pickup_date, n_points."""
    return zone_counts(spark, tables_dir, point_keys=("pickup_date",), need_time=True).select(
        "rectangle", "pickup_date", "n_points"
    )


def trips_outside_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows with a readable point, and those in no zone: n_valid, n_outside."""
    trips = inputs.trips(spark, tables_dir, need_time=False)
    counts = sp.count_points_in_any_rect(inputs.zones(spark, tables_dir), trips)
    return counts.select(
        F.col("n_points").alias("n_valid"), (F.col("n_points") - F.col("n_inside")).cast("bigint").alias("n_outside")
    )


# -- reports ------------------------------------------------------------------


def hot_zone_lines(counts: DataFrame) -> DataFrame:
    """'"<rectangle>",<n>' lines numbered in bytewise text order: line_no, line."""
    line = F.concat(F.lit('"'), F.col("rectangle"), F.lit('",'), F.col("n_points").cast("string"))
    numbered = number_rows(counts, ["rectangle"], "line_no")
    return numbered.select("line_no", line.alias("line"))


def hot_zone_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the hot-zone file (quoted text, count; sorted by text) and return
    its lines: line_no, line. ``path`` defaults to the job's output folder."""
    lines = hot_zone_lines(zone_counts(spark, tables_dir))
    write_lines(lines, path or inputs.output_dir(spark, "hot_zone_report"))
    return lines


def spatial_counts(
    spark: SparkSession,
    tables_dir: str,
    rect: str = POINT_RECT,
    center: str = POINT_CENTER,
    d1: float = POINT_DISTANCE,
    d2: float = JOIN_DISTANCE,
) -> DataFrame:
    """Row counts of the four point queries: query, n_rows."""
    pts = inputs.points(spark, tables_dir)
    boxes = inputs.boxes(spark, tables_dir)
    xmin, ymin, xmax, ymax = parse_rect_text(rect)
    px, py = parse_point_text(center)
    in_rect = contains(F.lit(xmin), F.lit(ymin), F.lit(xmax), F.lit(ymax), F.col("x"), F.col("y"))
    near = within(F.col("x"), F.col("y"), F.lit(px), F.lit(py), F.lit(float(d1))) & F.lit(float(d1) >= 0)
    single = pts.agg(F.count_if(in_rect).alias("r"), F.count_if(near).alias("d"))
    parts = [
        single.select(F.lit("rangequery").alias("query"), F.col("r").alias("n_rows")),
        sp.count_points_in_rects(boxes.withColumn("_all", F.lit(0)), pts, "_all").select(
            F.lit("rangejoinquery").alias("query"), F.col("n_points").alias("n_rows")),
        single.select(F.lit("distancequery").alias("query"), F.col("d").alias("n_rows")),
        sp.count_pairs_within(pts, pts, float(d2)).select(
            F.lit("distancejoinquery").alias("query"), F.col("n_pairs").alias("n_rows")),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # A range join with no pairs yields no group row; report it as zero.
    names = spark.range(1).select(F.explode(F.array(*[F.lit(q) for q in
                                  ("rangequery", "rangejoinquery", "distancequery", "distancejoinquery")])).alias("query"))
    return names.join(counts, "query", "left").select(
        "query", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def spatial_count_report(
    spark: SparkSession,
    tables_dir: str,
    rect: str = POINT_RECT,
    center: str = POINT_CENTER,
    d1: float = POINT_DISTANCE,
    d2: float = JOIN_DISTANCE,
    path: str | None = None,
) -> DataFrame:
    """Count the four point queries, write each as a two-line report (name,
    count) to its own folder, and return query, n_rows."""
    counts = spatial_counts(spark, tables_dir, rect, center, d1, d2).checkpoint()
    root = path or inputs.output_dir(spark, "spatial_count_report")
    names = ("rangequery", "rangejoinquery", "distancequery", "distancejoinquery")
    write_many([[(counts.where(F.col("query") == n), f"{root}/{n}")] for n in names], writer=write_count_report)
    return counts


# -- hand-written SQL ------------------------------------------------------------


def _sql_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in (inputs.POINTS, inputs.BOXES)}


def spatial_sql_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boxes and points paired in SQL through ST_Contains on their raw texts:
    box_id, point_id. Every box has cells of its own scale, so a huge box
    leaves the cells of the others as they are."""
    return spatial_sql(spark, CONTAINS_JOIN_SQL, **_sql_tables(spark, tables_dir))


def spatial_sql_within(spark: SparkSession, tables_dir: str, d: float = JOIN_DISTANCE) -> DataFrame:
    """Ordered pairs of points within ``d`` in SQL through ST_Within on their
    raw texts: point_id, point_id_right."""
    args = {"cell": sp.bucket_width(d), "d": float(d)}
    return spatial_sql(spark, WITHIN_JOIN_SQL, args, **_sql_tables(spark, tables_dir))


# -- clusters -------------------------------------------------------------------

CLUSTER_DISTANCE = 0.01
# Below this linking distance, cells of side d / sqrt(2) would be so small
# that rounding in x / side matters; clusters then start from exact locations.
MIN_CELL_DISTANCE = 1e-6


def _location_clusters(pts: DataFrame, d: float) -> DataFrame:
    """Clusters from exact locations linked by the distance join (for tiny or
    negative d; a negative d links nothing, so every location stands alone)."""
    locs = pts.groupBy("x", "y").agg(F.min("point_id").alias("loc"))
    links = sp.distance_join(locs, locs, float(d)).where(F.col("loc") < F.col("loc_right"))
    comps = components.connected_components(links, "loc", "loc_right")
    labelled = components.label_nodes(locs, "loc", comps)
    rows = pts.join(labelled.select("x", "y", "root"), ["x", "y"])
    sizes = rows.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"))
    return rows.join(sizes, "root").select(
        "point_id", F.col("root").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def _join_few(many: DataFrame, few: DataFrame, keys: list[str], salt_rows: int, by: list[str]) -> DataFrame:
    """Join in which keys with more than ``salt_rows`` rows of ``many`` are split, each row by its values in ``by``."""
    many, few, on = sp.salt_hot_keys(many, few, keys, salt_rows, by)
    return many.join(few, on).drop(on[-1])


def point_clusters(spark: SparkSession, tables_dir: str, d: float = CLUSTER_DISTANCE, salt_rows: int = sp.SALT_ROWS) -> DataFrame:
    """Single-linkage clusters of landmark points linked within ``d``:
    point_id, cluster_id (smallest point_id of the cluster), cluster_size.

    Points are grouped into square cells of side just under d / sqrt(2): any
    two points of one cell are within d, so a cell is one node and no pair
    inside it is ever compared. Cells link when some pair of their points,
    in cells at most two apart on each axis, lies within d; each pair of
    cells is examined once, from the smaller cell. The clusters are the
    connected components of the cell links. Cells and clusters with more than
    ``salt_rows`` points are split wherever they are joined.
    """
    pts = inputs.points(spark, tables_dir)
    if d < MIN_CELL_DISTANCE:
        return _location_clusters(pts, d)
    side = float(d) / math.sqrt(2.0) * (1 - 1e-6)
    located = pts.withColumns({"gx": bucket_index(F.col("x"), side), "gy": bucket_index(F.col("y"), side)})
    cells = located.groupBy("gx", "gy").agg(F.min("point_id").alias("node"))
    locs = _join_few(located.select("gx", "gy", "x", "y").distinct(), cells, ["gx", "gy"], salt_rows, ["x", "y"])
    forward = [(i, j) for i in range(-2, 3) for j in range(-2, 3) if (i, j) > (0, 0)]
    offsets = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in forward]))
    probes = locs.select(
        F.col("node").alias("src"), F.col("x").alias("sx"), F.col("y").alias("sy"),
        offsets.alias("o"), "gx", "gy",
    ).select("src", "sx", "sy", (F.col("gx") + F.col("o.i")).alias("gx"), (F.col("gy") + F.col("o.j")).alias("gy"))
    near = _join_few(locs.withColumnRenamed("node", "dst"), probes, ["gx", "gy"], salt_rows, ["x", "y"]).where(
        within(F.col("sx"), F.col("sy"), F.col("x"), F.col("y"), F.lit(float(d))))
    links = near.select("src", "dst").distinct()
    comps = components.connected_components(links, "src", "dst")
    labelled = components.label_nodes(cells, "node", comps)
    rows = _join_few(located, labelled.select("gx", "gy", "root"), ["gx", "gy"], salt_rows, ["point_id"])
    sizes = rows.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size"))
    return _join_few(rows, sizes, ["root"], salt_rows, ["point_id"]).select(
        "point_id", F.col("root").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def knn_query(spark: SparkSession, tables_dir: str, center: str = NEAREST_CENTER, k: int = 10) -> DataFrame:
    """The k landmark points nearest to ``center`` ('x,y'), ties by id: rank,
    point_id, x, y, distance. Every task keeps only its own k nearest."""
    px, py = parse_point_text(center)
    dx, dy = F.col("x") - F.lit(px), F.col("y") - F.lit(py)
    near = inputs.points(spark, tables_dir).withColumn("distance", F.sqrt(dx * dx + dy * dy))
    near = near.orderBy("distance", "point_id").limit(k)
    rank = F.row_number().over(Window.orderBy("distance", "point_id"))  # over k rows
    return near.select(rank.alias("rank"), "point_id", "x", "y", "distance")


def zone_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from zone to zone: pickup_zone_id, dropoff_zone_id, n_trips.
    A trip in overlapping zones counts for every pair of them."""
    raw = load_table(spark, tables_dir, inputs.TRIPS).select("pickup_point", "dropoff_point")
    trips = with_point(raw, "pickup_point", strip_parens=True).where("x is not null")
    trips = with_point(trips, "dropoff_point", "to_x", "to_y", strip_parens=True).where("to_x is not null")
    zones = inputs.zones(spark, tables_dir)
    corners = ("xmin", "ymin", "xmax", "ymax")
    left = sp.range_join(zones.select(F.col("zone_id").alias("pickup_zone_id"), *corners), trips.select("x", "y", "to_x", "to_y"))
    return sp.count_points_in_rects(
        zones.select(F.col("zone_id").alias("dropoff_zone_id"), *corners), left, "dropoff_zone_id",
        x="to_x", y="to_y", point_keys=("pickup_zone_id",),
    ).select("pickup_zone_id", "dropoff_zone_id", F.col("n_points").alias("n_trips"))
