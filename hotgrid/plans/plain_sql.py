"""Plain SQL statements of what each job in this package returns (DuckDB dialect).

Each statement states what a job returns in the plainest form: naive theta
joins (no buckets), a 27-way band self-join for neighbourhoods, and window
ranks. They run over the raw tables registered as views under their table
names and share no code with the Spark jobs, so the tests can hold one
against the other. Parameters are the jobs' defaults.
"""

from __future__ import annotations

# A decimal number (sign, fraction, exponent); the whole trimmed field must match.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _num(field: str) -> str:
    t = f"trim({field})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _fields(text: str) -> str:
    return f"string_split(trim({text}), ',')"


_POINTS = f"""
pt_raw AS (SELECT point_id, location, {_fields('location')} AS f FROM area_points),
pt_num AS (SELECT point_id, location,
    CASE WHEN len(f) = 2 THEN {_num('f[1]')} END AS x,
    CASE WHEN len(f) = 2 THEN {_num('f[2]')} END AS y FROM pt_raw),
pts AS (SELECT point_id, x, y FROM pt_num WHERE x IS NOT NULL AND y IS NOT NULL)"""


def _rects(table: str, id_col: str, text_col: str, name: str) -> str:
    return f"""
{name}_raw AS (SELECT {id_col}, {text_col}, {_fields(text_col)} AS f FROM {table}),
{name}_num AS (SELECT {id_col}, {text_col},
    CASE WHEN len(f) = 4 THEN {_num('f[1]')} END AS a, CASE WHEN len(f) = 4 THEN {_num('f[2]')} END AS b,
    CASE WHEN len(f) = 4 THEN {_num('f[3]')} END AS c, CASE WHEN len(f) = 4 THEN {_num('f[4]')} END AS d
    FROM {name}_raw),
{name} AS (SELECT {id_col}, {text_col}, least(a, c) AS xmin, least(b, d) AS ymin,
    greatest(a, c) AS xmax, greatest(b, d) AS ymax FROM {name}_num
    WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL)"""


_BOXES = _rects("area_boxes", "box_id", "bounds", "bxs")
_ZONES = _rects("taxi_zones", "zone_id", "rectangle", "zns")

_TRIPS = f"""
tr_raw AS (SELECT trip_id, pickup_datetime, pickup_point, source_file, ingest_ts,
    string_split(trim(replace(replace(pickup_point, '(', ''), ')', '')), ',') AS f,
    CASE WHEN regexp_full_match(trim(pickup_datetime), '{_STAMP}')
         THEN TRY_STRPTIME(trim(pickup_datetime), '%Y-%m-%d %H:%M:%S') END AS pickup_ts FROM taxi_trips),
tr_num AS (SELECT trip_id, pickup_datetime, pickup_point, source_file, ingest_ts, pickup_ts,
    CASE WHEN len(f) = 2 THEN {_num('f[1]')} END AS x0,
    CASE WHEN len(f) = 2 THEN {_num('f[2]')} END AS y0 FROM tr_raw),
tr_all AS (SELECT *, CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN x0 END AS x,
    CASE WHEN x0 IS NOT NULL AND y0 IS NOT NULL THEN y0 END AS y FROM tr_num),
tps AS (SELECT trip_id, x, y FROM tr_all WHERE x IS NOT NULL),
trips AS (SELECT trip_id, pickup_ts, x, y FROM tr_all WHERE x IS NOT NULL AND pickup_ts IS NOT NULL)"""


def _cells(time_index: str = "day(pickup_ts)") -> str:
    return f"""
cells AS (SELECT trip_id, pickup_ts, x, y, CAST(floor(x / 1e-2) AS INTEGER) AS cx,
    CAST(floor(y / 1e-2) AS INTEGER) AS cy, CAST({time_index} AS INTEGER) AS cz FROM trips)"""


# The default analysis grid: cx -7450..-7370, cy 4050..4090, cz 1..31.
_N_CELLS = 81 * 41 * 31
_IN_GRID = "cx BETWEEN -7450 AND -7370 AND cy BETWEEN 4050 AND 4090 AND cz BETWEEN 1 AND 31"

_CUBE = f"""
cube AS (SELECT cx, cy, cz, count(*) AS n_points FROM cells WHERE {_IN_GRID} GROUP BY cx, cy, cz),
moments AS (SELECT {_N_CELLS}::BIGINT AS n, CAST(sum(n_points) AS DOUBLE) / {_N_CELLS} AS mean,
    sqrt(greatest(CAST(sum(n_points * n_points) AS DOUBLE) / {_N_CELLS}
         - (CAST(sum(n_points) AS DOUBLE) / {_N_CELLS}) * (CAST(sum(n_points) AS DOUBLE) / {_N_CELLS}), 0)) AS sd
    FROM cube),
block AS (SELECT a.cx, a.cy, a.cz, a.n_points, sum(b.n_points) AS local_sum, count(*) AS n_occupied,
    (least(a.cx + 1, -7370) - greatest(a.cx - 1, -7450) + 1)
      * (least(a.cy + 1, 4090) - greatest(a.cy - 1, 4050) + 1)
      * (least(a.cz + 1, 31) - greatest(a.cz - 1, 1) + 1) AS block_cells
    FROM cube a JOIN cube b ON abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 AND abs(a.cz - b.cz) <= 1
    GROUP BY a.cx, a.cy, a.cz, a.n_points)"""


def _scored(weight: str) -> str:
    return f"""
weighted AS (SELECT cx, cy, cz, n_points, local_sum, n_occupied, CAST({weight} AS INTEGER) AS weight FROM block),
scored AS (SELECT cx, cy, cz, CAST(n_points AS BIGINT) AS n_points, CAST(local_sum AS BIGINT) AS local_sum, weight,
    CASE WHEN sd * sqrt((CAST(n AS DOUBLE) * weight - CAST(weight AS DOUBLE) * weight) / (n - 1)) > 0
         THEN (local_sum - mean * weight) / (sd * sqrt((CAST(n AS DOUBLE) * weight - CAST(weight AS DOUBLE) * weight)
              / (n - 1))) END AS g_score
    FROM weighted, moments)"""


_RANKED = """
ranked AS (SELECT CAST(row_number() OVER (ORDER BY g_score DESC NULLS LAST, cx, cy, cz) AS INTEGER) AS rank,
    cx, cy, cz, g_score FROM scored)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


# -- readers and quarantines ------------------------------------------------

READ_POINTS_SQL = _with(_POINTS) + "SELECT point_id, x, y FROM pts"

READ_RECTANGLES_SQL = _with(_BOXES) + "SELECT box_id, bounds, xmin, ymin, xmax, ymax FROM bxs"

READ_ZONES_SQL = _with(_ZONES) + "SELECT zone_id, rectangle, xmin, ymin, xmax, ymax FROM zns"

READ_TRIPS_SQL = _with(_TRIPS) + "SELECT trip_id, pickup_ts, x, y FROM trips"

POINT_QUARANTINE_SQL = _with(_POINTS) + "SELECT point_id, location FROM pt_num WHERE x IS NULL OR y IS NULL"

BOX_QUARANTINE_SQL = _with(_BOXES) + "SELECT box_id, bounds FROM area_boxes WHERE box_id NOT IN (SELECT box_id FROM bxs)"

TRIP_QUARANTINE_SQL = _with(_TRIPS) + """SELECT trip_id, pickup_datetime, pickup_point,
    CASE WHEN pickup_ts IS NULL THEN 'bad_time' ELSE 'bad_point' END AS reason
FROM tr_all WHERE pickup_ts IS NULL OR x IS NULL"""

# -- filters and joins --------------------------------------------------------

RANGE_QUERY_SQL = _with(_POINTS) + """SELECT point_id, x, y FROM pts
WHERE x BETWEEN -89.590237 AND -88.700513 AND y BETWEEN 39.915050 AND 40.402518"""

DISTANCE_QUERY_SQL = _with(_POINTS) + """SELECT point_id, x, y FROM pts
WHERE sqrt((x - -89.110793) * (x - -89.110793) + (y - 40.275855) * (y - 40.275855)) <= 0.5"""

TRIP_RANGE_QUERY_SQL = _with(_TRIPS) + """SELECT trip_id, x, y FROM tps
WHERE x BETWEEN -74.0 AND -73.95 AND y BETWEEN 40.70 AND 40.76"""

TRIP_DISTANCE_QUERY_SQL = _with(_TRIPS) + """SELECT trip_id, x, y FROM tps
WHERE sqrt((x - -73.985) * (x - -73.985) + (y - 40.75) * (y - 40.75)) <= 0.02"""

RANGE_JOIN_SQL = _with(_POINTS, _BOXES) + """SELECT b.box_id, p.point_id FROM bxs b, pts p
WHERE p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax"""

DISTANCE_JOIN_SQL = _with(_POINTS) + """SELECT a.point_id, b.point_id AS point_id_right FROM pts a, pts b
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.1"""

ZONE_TRIP_PAIRS_SQL = _with(_TRIPS, _ZONES) + """SELECT z.zone_id, t.trip_id FROM zns z, tps t
WHERE t.x BETWEEN z.xmin AND z.xmax AND t.y BETWEEN z.ymin AND z.ymax"""

BOX_POINT_COUNTS_SQL = _with(_POINTS, _BOXES) + """SELECT b.box_id, count(p.point_id)::BIGINT AS n_points
FROM bxs b LEFT JOIN pts p ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax
GROUP BY b.box_id"""

POINT_BOX_COUNTS_SQL = _with(_POINTS, _BOXES) + """SELECT p.point_id, count(b.box_id)::BIGINT AS n_boxes
FROM pts p LEFT JOIN bxs b ON p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax
GROUP BY p.point_id"""

# -- zones --------------------------------------------------------------------

_ZONE_COUNTS = """
zone_counts AS (SELECT z.rectangle, count(*)::BIGINT AS n_points FROM zns z, tps t
    WHERE t.x BETWEEN z.xmin AND z.xmax AND t.y BETWEEN z.ymin AND z.ymax GROUP BY z.rectangle)"""

HOT_ZONES_SQL = _with(_TRIPS, _ZONES, _ZONE_COUNTS) + "SELECT rectangle, n_points FROM zone_counts ORDER BY rectangle"

HOT_ZONES_INCLUDE_EMPTY_SQL = _with(_TRIPS, _ZONES, _ZONE_COUNTS) + """SELECT r.rectangle,
    coalesce(c.n_points, 0)::BIGINT AS n_points
FROM (SELECT DISTINCT rectangle FROM zns) r LEFT JOIN zone_counts c USING (rectangle) ORDER BY r.rectangle"""

HOT_ZONES_TOP_K_SQL = _with(_TRIPS, _ZONES, _ZONE_COUNTS) + """SELECT rank, rectangle, n_points FROM (
    SELECT CAST(row_number() OVER (ORDER BY n_points DESC, rectangle) AS INTEGER) AS rank, rectangle, n_points
    FROM zone_counts) WHERE rank <= 10"""

ZONE_DAILY_COUNTS_SQL = _with(_TRIPS, _ZONES) + """SELECT z.rectangle, CAST(t.pickup_ts AS DATE) AS pickup_date,
    count(*)::BIGINT AS n_points
FROM zns z, trips t WHERE t.x BETWEEN z.xmin AND z.xmax AND t.y BETWEEN z.ymin AND z.ymax
GROUP BY z.rectangle, CAST(t.pickup_ts AS DATE)"""

TRIPS_OUTSIDE_ZONES_SQL = _with(_TRIPS, _ZONES) + """SELECT count(*)::BIGINT AS n_valid,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM zns z
        WHERE t.x BETWEEN z.xmin AND z.xmax AND t.y BETWEEN z.ymin AND z.ymax))::BIGINT AS n_outside
FROM tps t"""

HOT_ZONE_REPORT_SQL = _with(_TRIPS, _ZONES, _ZONE_COUNTS) + """SELECT
    row_number() OVER (ORDER BY rectangle)::BIGINT AS line_no,
    '"' || rectangle || '",' || CAST(n_points AS VARCHAR) AS line FROM zone_counts"""

SPATIAL_COUNT_REPORT_SQL = _with(_POINTS, _BOXES) + """
SELECT 'rangequery' AS query, count(*)::BIGINT AS n_rows FROM pts
    WHERE x BETWEEN -89.590237 AND -88.700513 AND y BETWEEN 39.915050 AND 40.402518
UNION ALL SELECT 'rangejoinquery', count(*)::BIGINT FROM bxs b, pts p
    WHERE p.x BETWEEN b.xmin AND b.xmax AND p.y BETWEEN b.ymin AND b.ymax
UNION ALL SELECT 'distancequery', count(*)::BIGINT FROM pts
    WHERE sqrt((x - -89.110793) * (x - -89.110793) + (y - 40.275855) * (y - 40.275855)) <= 0.5
UNION ALL SELECT 'distancejoinquery', count(*)::BIGINT FROM pts a, pts b
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.1"""

# -- cells and scores ---------------------------------------------------------

ASSIGN_CELLS_SQL = _with(_TRIPS, _cells()) + "SELECT trip_id, pickup_ts, x, y, cx, cy, cz FROM cells"

ASSIGN_CELLS_DAY_OF_YEAR_SQL = _with(_TRIPS, _cells("dayofyear(pickup_ts)")) + (
    "SELECT trip_id, pickup_ts, x, y, cx, cy, cz FROM cells")

CLIP_CELLS_SQL = _with(_TRIPS, _cells()) + f"SELECT trip_id, pickup_ts, x, y, cx, cy, cz FROM cells WHERE {_IN_GRID}"

CELL_COUNTS_SQL = _with(_TRIPS, _cells(), _CUBE) + "SELECT cx, cy, cz, n_points::BIGINT AS n_points FROM cube"

GRID_MOMENTS_SQL = _with(_TRIPS, _cells(), _CUBE) + f"""SELECT {_N_CELLS}::BIGINT AS n_cells,
    coalesce(sum(n_points), 0)::BIGINT AS total,
    coalesce(sum(n_points), 0) / {_N_CELLS}.0 AS mean,
    sqrt(greatest(coalesce(sum(n_points * n_points), 0) / {_N_CELLS}.0
         - (coalesce(sum(n_points), 0) / {_N_CELLS}.0) * (coalesce(sum(n_points), 0) / {_N_CELLS}.0), 0)) AS stddev
FROM cube"""

NEIGHBORHOOD_SUM_SQL = _with(_TRIPS, _cells(), _CUBE) + """SELECT cx, cy, cz, n_points::BIGINT AS n_points,
    local_sum::BIGINT AS local_sum, n_occupied::INTEGER AS n_occupied FROM block"""

NEIGHBOR_WEIGHTS_SQL = _with(_TRIPS, _cells(), _CUBE) + """SELECT cx, cy, cz, n_points::BIGINT AS n_points,
    local_sum::BIGINT AS local_sum, block_cells::INTEGER AS weight FROM block"""

GETIS_ORD_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells")) + "SELECT * FROM scored"

GETIS_ORD_NEIGHBORS_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells - 1")) + "SELECT * FROM scored"

GETIS_ORD_OCCUPIED_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("n_occupied")) + "SELECT * FROM scored"

SIGNIFICANT_CELLS_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells")) + (
    "SELECT cx, cy, cz, n_points, g_score FROM scored WHERE g_score >= 1.96")

HOT_CELLS_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells"), _RANKED) + (
    "SELECT rank, cx, cy, cz FROM ranked WHERE rank <= 50")

HOT_CELLS_WITH_SCORE_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells"), _RANKED) + (
    "SELECT rank, cx, cy, cz, g_score FROM ranked WHERE rank <= 50")

HOT_CELLS_NEIGHBORS_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells - 1"), _RANKED) + (
    "SELECT rank, cx, cy, cz, g_score FROM ranked WHERE rank <= 50")

HOT_CELLS_OCCUPIED_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("n_occupied"), _RANKED) + (
    "SELECT rank, cx, cy, cz, g_score FROM ranked WHERE rank <= 50")

COLD_CELLS_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells")) + """SELECT rank, cx, cy, cz, g_score FROM (
    SELECT CAST(row_number() OVER (ORDER BY g_score, cx, cy, cz) AS INTEGER) AS rank, cx, cy, cz, g_score
    FROM scored WHERE g_score IS NOT NULL) WHERE rank <= 50"""

HOT_CELL_REPORT_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells"), _RANKED) + """SELECT
    rank::BIGINT AS line_no, CAST(cx AS VARCHAR) || ',' || CAST(cy AS VARCHAR) || ',' || CAST(cz AS VARCHAR) AS line
FROM ranked WHERE rank <= 50"""

HOT_CELL_ZONES_SQL = _with(_TRIPS, _cells(), _CUBE, _scored("block_cells"), _RANKED, _ZONES) + """SELECT
    r.rank, r.cx, r.cy, r.cz, z.zone_id
FROM ranked r, zns z
WHERE r.rank <= 50 AND (r.cx + 0.5) * 1e-2 BETWEEN z.xmin AND z.xmax AND (r.cy + 0.5) * 1e-2 BETWEEN z.ymin AND z.ymax"""

TRIP_QUALITY_REPORT_SQL = _with(_TRIPS) + f"""SELECT source_file, count(*)::BIGINT AS n_rows,
    count(DISTINCT trip_id)::BIGINT AS n_ids,
    count(*) FILTER (WHERE pickup_ts IS NULL)::BIGINT AS n_bad_time,
    count(*) FILTER (WHERE x IS NULL)::BIGINT AS n_bad_point,
    count(*) FILTER (WHERE pickup_ts IS NOT NULL AND x IS NOT NULL)::BIGINT AS n_valid,
    count(*) FILTER (WHERE pickup_ts IS NOT NULL AND x IS NOT NULL AND NOT (
        floor(x / 1e-2) BETWEEN -7450 AND -7370 AND floor(y / 1e-2) BETWEEN 4050 AND 4090
        AND day(pickup_ts) BETWEEN 1 AND 31))::BIGINT AS n_outside
FROM tr_all GROUP BY source_file"""

TRIP_INGEST_TABLE_SQL = _with(_TRIPS) + """SELECT trip_id, pickup_ts, x, y, source_file, ingest_ts
FROM tr_all WHERE x IS NOT NULL AND pickup_ts IS NOT NULL"""

# -- clusters and regions (transitive closure by a recursive CTE) -------------

POINT_CLUSTERS_SQL = "WITH RECURSIVE " + _with(_POINTS)[len("WITH "):].rstrip("\n") + """,
links AS (SELECT a.point_id AS s, b.point_id AS t FROM pts a, pts b
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.01),
reach(s, t) AS (SELECT s, t FROM links UNION SELECT r.s, l.t FROM reach r JOIN links l ON r.t = l.s)
SELECT s AS point_id, min(t) AS cluster_id, count(DISTINCT t)::BIGINT AS cluster_size FROM reach GROUP BY s"""

HOT_SPOT_REGIONS_SQL = "WITH RECURSIVE " + _with(_TRIPS, _cells(), _CUBE, _scored("block_cells"))[len("WITH "):].rstrip(
    "\n") + """,
hot AS (SELECT cx, cy, cz, g_score FROM scored WHERE g_score >= 1.96),
links AS (SELECT a.cx AS sx, a.cy AS sy, a.cz AS sz, b.cx AS tx, b.cy AS ty, b.cz AS tz FROM hot a, hot b
    WHERE abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 AND abs(a.cz - b.cz) <= 1),
reach(sx, sy, sz, tx, ty, tz) AS (SELECT * FROM links UNION
    SELECT r.sx, r.sy, r.sz, l.tx, l.ty, l.tz FROM reach r JOIN links l ON r.tx = l.sx AND r.ty = l.sy AND r.tz = l.sz),
region AS (SELECT sx, sy, sz, count(*)::BIGINT AS region_size,
    arg_min(tx, (tx, ty, tz)) AS rx, arg_min(ty, (tx, ty, tz)) AS ry, arg_min(tz, (tx, ty, tz)) AS rz
    FROM reach GROUP BY sx, sy, sz)
SELECT h.cx, h.cy, h.cz, h.g_score, r.rx AS region_cx, r.ry AS region_cy, r.rz AS region_cz, r.region_size
FROM hot h JOIN region r ON h.cx = r.sx AND h.cy = r.sy AND h.cz = r.sz"""

# -- other time axes ----------------------------------------------------------


def _cube_by(key: str, z_hi: int, time_index: str) -> str:
    """Cube, moments and blocks per value of ``key`` on a grid with cz 1..z_hi."""
    n = 81 * 41 * z_hi
    return f"""
kcells AS (SELECT {key} AS k, CAST(floor(x / 1e-2) AS INTEGER) AS cx, CAST(floor(y / 1e-2) AS INTEGER) AS cy,
    CAST({time_index} AS INTEGER) AS cz FROM trips),
kcube AS (SELECT k, cx, cy, cz, count(*) AS n_points FROM kcells
    WHERE cx BETWEEN -7450 AND -7370 AND cy BETWEEN 4050 AND 4090 AND cz BETWEEN 1 AND {z_hi}
    GROUP BY k, cx, cy, cz),
kmoments AS (SELECT k, {n}::BIGINT AS n, CAST(sum(n_points) AS DOUBLE) / {n} AS mean,
    sqrt(greatest(CAST(sum(n_points * n_points) AS DOUBLE) / {n}
         - (CAST(sum(n_points) AS DOUBLE) / {n}) * (CAST(sum(n_points) AS DOUBLE) / {n}), 0)) AS sd
    FROM kcube GROUP BY k),
kblock AS (SELECT a.k, a.cx, a.cy, a.cz, sum(b.n_points) AS local_sum,
    (least(a.cx + 1, -7370) - greatest(a.cx - 1, -7450) + 1)
      * (least(a.cy + 1, 4090) - greatest(a.cy - 1, 4050) + 1)
      * (least(a.cz + 1, {z_hi}) - greatest(a.cz - 1, 1) + 1) AS weight
    FROM kcube a JOIN kcube b ON a.k = b.k AND abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1
      AND abs(a.cz - b.cz) <= 1
    GROUP BY a.k, a.cx, a.cy, a.cz),
kscored AS (SELECT b.k, b.cx, b.cy, b.cz,
    CASE WHEN sd * sqrt((CAST(n AS DOUBLE) * weight - CAST(weight AS DOUBLE) * weight) / (n - 1)) > 0
         THEN (local_sum - mean * weight) / (sd * sqrt((CAST(n AS DOUBLE) * weight - CAST(weight AS DOUBLE) * weight)
              / (n - 1))) END AS g_score
    FROM kblock b JOIN kmoments m USING (k)),
kranked AS (SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY g_score DESC NULLS LAST, cx, cy, cz)
    AS INTEGER) AS rank, cx, cy, cz, g_score FROM kscored)"""


HOT_CELLS_DAY_OF_YEAR_SQL = _with(_TRIPS, _cube_by("0", 366, "dayofyear(pickup_ts)")) + (
    "SELECT rank, cx, cy, cz, g_score FROM kranked WHERE rank <= 50")

HOT_CELLS_PER_MONTH_SQL = _with(_TRIPS, _cube_by("strftime(pickup_ts, '%Y-%m')", 31, "day(pickup_ts)")) + (
    "SELECT k AS month, rank, cx, cy, cz, g_score FROM kranked WHERE rank <= 50")

KNN_JOIN_SQL = f"""WITH {_POINTS},
near AS (SELECT a.point_id, b.point_id AS neighbor_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM pts a JOIN pts b ON a.point_id <> b.point_id),
ranked AS (SELECT point_id, CAST(row_number() OVER (PARTITION BY point_id ORDER BY distance, neighbor_id) AS INT) AS rank,
    neighbor_id, distance FROM near)
SELECT point_id, rank, neighbor_id, distance FROM ranked WHERE rank <= 5"""

BOX_OVERLAPS_SQL = f"""WITH {_BOXES}
SELECT a.box_id, b.box_id AS box_id_right,
    (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin)) * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin)) AS overlap_area
FROM bxs a JOIN bxs b ON a.box_id < b.box_id AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"""

#: Dropoffs, read by the same rules as pickups.
_DROPOFFS = _TRIPS
for _a, _b in (("pickup_", "dropoff_"), ("tr_", "dr_"), ("tps AS", "dps AS"), ("trips AS", "drops AS")):
    _DROPOFFS = _DROPOFFS.replace(_a, _b)


def _placed(name: str, trips: str, ts: str) -> str:
    return f"""
{name} AS (SELECT DISTINCT trip_id, {ts} AS ts, CAST(floor(x / 1e-2) AS INTEGER) AS cx, CAST(floor(y / 1e-2) AS INTEGER) AS cy FROM {trips}
    WHERE floor(x / 1e-2) BETWEEN -7450 AND -7370 AND floor(y / 1e-2) BETWEEN 4050 AND 4090)"""


NEXT_PICKUP_SQL = f"""WITH {_TRIPS}, {_DROPOFFS}, {_placed("p", "trips", "pickup_ts")}, {_placed("d", "drops", "dropoff_ts")},
found AS (SELECT d.trip_id, d.cx, d.cy, d.ts AS dropoff_ts, p.trip_id AS next_trip_id, p.ts AS next_pickup_ts,
    date_diff('second', d.ts, p.ts) AS wait_seconds, row_number() OVER (PARTITION BY d.trip_id ORDER BY p.ts, p.trip_id) AS nth
    FROM d LEFT JOIN p ON p.cx = d.cx AND p.cy = d.cy AND p.ts >= d.ts AND p.trip_id <> d.trip_id)
SELECT * EXCLUDE (nth) FROM found WHERE nth = 1"""

PLAIN_SQL = {
    "next_pickup": NEXT_PICKUP_SQL,
    "knn_join": KNN_JOIN_SQL,
    "box_overlaps": BOX_OVERLAPS_SQL,
    "read_points": READ_POINTS_SQL,
    "read_rectangles": READ_RECTANGLES_SQL,
    "read_zones": READ_ZONES_SQL,
    "read_trips": READ_TRIPS_SQL,
    "point_quarantine": POINT_QUARANTINE_SQL,
    "box_quarantine": BOX_QUARANTINE_SQL,
    "trip_quarantine": TRIP_QUARANTINE_SQL,
    "range_query": RANGE_QUERY_SQL,
    "distance_query": DISTANCE_QUERY_SQL,
    "trip_range_query": TRIP_RANGE_QUERY_SQL,
    "trip_distance_query": TRIP_DISTANCE_QUERY_SQL,
    "range_join": RANGE_JOIN_SQL,
    "distance_join": DISTANCE_JOIN_SQL,
    "zone_trip_pairs": ZONE_TRIP_PAIRS_SQL,
    "spatial_sql_contains": RANGE_JOIN_SQL,
    "spatial_sql_within": DISTANCE_JOIN_SQL,
    "box_point_counts": BOX_POINT_COUNTS_SQL,
    "point_box_counts": POINT_BOX_COUNTS_SQL,
    "hot_zones": HOT_ZONES_SQL,
    "hot_zones_include_empty": HOT_ZONES_INCLUDE_EMPTY_SQL,
    "hot_zones_top_k": HOT_ZONES_TOP_K_SQL,
    "zone_daily_counts": ZONE_DAILY_COUNTS_SQL,
    "trips_outside_zones": TRIPS_OUTSIDE_ZONES_SQL,
    "hot_zone_report": HOT_ZONE_REPORT_SQL,
    "spatial_count_report": SPATIAL_COUNT_REPORT_SQL,
    "assign_cells": ASSIGN_CELLS_SQL,
    "assign_cells_day_of_year": ASSIGN_CELLS_DAY_OF_YEAR_SQL,
    "clip_cells": CLIP_CELLS_SQL,
    "cell_counts": CELL_COUNTS_SQL,
    "grid_moments": GRID_MOMENTS_SQL,
    "neighborhood_sum": NEIGHBORHOOD_SUM_SQL,
    "neighbor_weights": NEIGHBOR_WEIGHTS_SQL,
    "getis_ord": GETIS_ORD_SQL,
    "getis_ord_neighbors": GETIS_ORD_NEIGHBORS_SQL,
    "getis_ord_occupied": GETIS_ORD_OCCUPIED_SQL,
    "significant_cells": SIGNIFICANT_CELLS_SQL,
    "hot_cells": HOT_CELLS_SQL,
    "hot_cells_with_score": HOT_CELLS_WITH_SCORE_SQL,
    "hot_cells_neighbors": HOT_CELLS_NEIGHBORS_SQL,
    "hot_cells_occupied": HOT_CELLS_OCCUPIED_SQL,
    "cold_cells": COLD_CELLS_SQL,
    "hot_cell_report": HOT_CELL_REPORT_SQL,
    "hot_cell_zones": HOT_CELL_ZONES_SQL,
    "trip_quality_report": TRIP_QUALITY_REPORT_SQL,
    "trip_ingest_table": TRIP_INGEST_TABLE_SQL,
    "hot_cells_day_of_year": HOT_CELLS_DAY_OF_YEAR_SQL,
    "hot_cells_per_month": HOT_CELLS_PER_MONTH_SQL,
    "point_clusters": POINT_CLUSTERS_SQL,
    "hot_spot_regions": HOT_SPOT_REGIONS_SQL,
}
