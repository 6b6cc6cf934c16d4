"""Joins and divisions of boxes: which boxes overlap, and regions of at most n points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.spatial import SALT_ROWS, LevelPlan, _cell, plan_levels, rect_buckets, salt_hot_keys

_CORNERS = ("xmin", "ymin", "xmax", "ymax")
_BUCKET = ["_hg_level", "_hg_bx", "_hg_by"]


def _guests(boxes: DataFrame, plan: LevelPlan) -> DataFrame:
    """Each box in the buckets it touches at its own level and at every coarser one, with ``_hg_own``, its own level."""
    own = rect_buckets(boxes, plan).drop("_hg_bx", "_hg_by").withColumnRenamed("_hg_level", "_hg_own").distinct()
    levels = F.filter(F.array(*[F.lit(k) for k in plan.levels]), lambda k: k >= F.col("_hg_own"))
    df = own.withColumn("_hg_level", F.explode(levels))
    w = plan.width_of(F.col("_hg_level"))
    df = df.withColumn("_hg_bx", F.explode(F.sequence(_cell(F.col("xmin"), w), _cell(F.col("xmax"), w))))
    return df.withColumn("_hg_by", F.explode(F.sequence(_cell(F.col("ymin"), w), _cell(F.col("ymax"), w))))


def overlap_join(left: DataFrame, right: DataFrame, left_id: str, right_id: str, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Every pair of boxes with a point in common, edges included: all left columns, then all right ones, ``r_`` before their names.

    Both sides have xmin, ymin, xmax, ymax and an id of their own for every row.
    A box lies on the grid level that fits its size, so a huge box leaves the cells
    of the others as they are; two boxes meet on the level of the larger one. They
    may share several cells there and are paired in the one that holds the lower
    left corner of their overlap.
    """
    corners = left.select(left_id, *_CORNERS).withColumnRenamed(left_id, "id").unionByName(
        right.select(right_id, *_CORNERS).withColumnRenamed(right_id, "id"))
    plan = plan_levels(corners)
    names = {c: f"r_{c}" for c in right.columns}

    def met(small: DataFrame, large: DataFrame, small_is_left: bool) -> DataFrame:
        guests, hosts = _guests(small.select(*_CORNERS, small.columns[0]), plan), rect_buckets(large.select(*_CORNERS, large.columns[0]), plan)
        a, b = ("", "r_") if small_is_left else ("r_", "")
        guests = guests.withColumnsRenamed({c: a + c for c in (*_CORNERS, small.columns[0])})
        hosts = hosts.withColumnsRenamed({c: b + c for c in (*_CORNERS, large.columns[0])})
        if not small_is_left:  # boxes of equal level have met already
            guests = guests.where("_hg_own < _hg_level")
        guests, hosts, keys = salt_hot_keys(guests, hosts, _BUCKET, salt_rows)
        x, y = F.greatest("xmin", "r_xmin"), F.greatest("ymin", "r_ymin")
        w = plan.width_of(F.col("_hg_level"))
        return guests.join(hosts, keys).where(
            (x <= F.least("xmax", "r_xmax")) & (y <= F.least("ymax", "r_ymax"))
            & (_cell(x, w) == F.col("_hg_bx")) & (_cell(y, w) == F.col("_hg_by"))
        ).select(left_id, *_CORNERS, f"r_{right_id}", *[f"r_{c}" for c in _CORNERS])

    left = left.select(left_id, *[c for c in left.columns if c != left_id])
    right = right.select(right_id, *[c for c in right.columns if c != right_id])
    pairs = met(left, right, True).unionByName(met(right, left, False))
    more_left, more_right = ([c for c in df.columns[1:] if c not in _CORNERS] for df in (left, right))
    if more_left:
        pairs = pairs.join(left.select(left_id, *more_left), left_id)
    if more_right:
        pairs = pairs.join(right.select(right_id, *more_right).withColumnsRenamed(names), f"r_{right_id}")
    return pairs.select(*left.columns, *names.values())


def overlapping_pairs(boxes: DataFrame, key: str) -> DataFrame:
    """(key, key_right, overlap_area): each unordered pair of different rows whose boxes have a point in common."""
    boxes = boxes.select(key, *_CORNERS)
    width = F.least("xmax", "r_xmax") - F.greatest("xmin", "r_xmin")
    height = F.least("ymax", "r_ymax") - F.greatest("ymin", "r_ymin")
    return overlap_join(boxes, boxes, key, key).where(F.col(key) < F.col(f"r_{key}")).select(
        key, F.col(f"r_{key}").alias(f"{key}_right"), (width * height).alias("overlap_area"))


#: (xmin, ymin, width, height) of the map in degrees.
WORLD = (-180.0, -90.0, 360.0, 180.0)


def _slot(value: Column, low: float, size: float, level: int) -> Column:
    """Which of 2**level equal parts holds a value; lower edges belong to a part. Exact where rounding would cross an edge."""
    w = size / 2**level
    q = F.floor((value - low) / w)
    return q - F.when(value < low + q * w, 1).otherwise(0) + F.when(value >= low + (q + 1) * w, 1).otherwise(0)


def region_cells(points: DataFrame, box: tuple[float, float, float, float], max_level: int) -> DataFrame:
    """Append qx and qy, the smallest region of ``box`` that holds each point; points outside are left out."""
    x, y, width, height = box
    inside = (F.col("x") >= x) & (F.col("x") < x + width) & (F.col("y") >= y) & (F.col("y") < y + height)
    return points.where(inside).withColumns({
        "qx": _slot(F.col("x"), x, width, max_level), "qy": _slot(F.col("y"), y, height, max_level)})


def adaptive_regions(cells: DataFrame, max_points: int, max_level: int) -> DataFrame:
    """(level, qx, qy, n_points): ``box`` cut into quarters until no region holds over ``max_points``, empty ones included.

    ``cells`` comes from :func:`region_cells`. Only counts are compared: one
    aggregation gives those of all levels. Regions of ``max_level`` are not cut
    further, so many points in one place may exceed the limit there.
    """
    finest = cells.groupBy("qx", "qy").agg(F.count("*").alias("n"))
    up = F.sequence(F.lit(0), F.lit(max_level))
    nodes = finest.select("n", "qx", "qy", F.explode(up).alias("level")).groupBy(
        "level", F.expr(f"shiftright(qx, {max_level} - level)").alias("qx"), F.expr(f"shiftright(qy, {max_level} - level)").alias("qy")
    ).agg(F.sum("n").alias("n_points"))
    cut = (F.col("n_points") > max_points) & (F.col("level") < max_level)
    quarters = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])
    children = nodes.where(cut).select((F.col("level") + 1).alias("level"), "qx", "qy", F.inline(quarters)).select(
        "level", (F.col("qx") * 2 + F.col("i")).alias("qx"), (F.col("qy") * 2 + F.col("j")).alias("qy"))
    root = cells.sparkSession.range(1).select(F.lit(0).alias("level"), F.lit(0).cast("long").alias("qx"), F.lit(0).cast("long").alias("qy"))
    found = root.unionByName(children).join(nodes, ["level", "qx", "qy"], "left").withColumn("n_points", F.coalesce("n_points", F.lit(0).cast("long")))
    return found.where(~cut)
