"""Spatial filters and joins over typed point and rectangle DataFrames.

Catalyst has no spatial join strategy: a join whose only condition is
"point in box" or "within distance d" becomes a nested loop over all pairs.
These operators turn the predicate into an equi-join on grid buckets and keep
the exact predicate as a residual filter, so Spark can hash-partition (or
broadcast) on the bucket and compare only pairs that share one.

* Range join: a point has one bucket per grid level; a rectangle expands to
  every bucket it covers at its level. Levels are powers of ``FANOUT`` of a
  base cell, and each rectangle sits at the finest level where it covers a
  few buckets per axis, so one huge rectangle cannot explode into millions of
  rows. A pair meets in exactly one bucket, so no de-duplication is needed
  and bag semantics hold.
* Distance join: buckets slightly wider than d; the smaller side expands to its 3x3
  neighbourhood (a small self join to half of it, emitting both orders).

The smaller side is broadcast after its expanded rows and bytes were held
against a limit. Beyond it both sides are hash-partitioned on the bucket (a range
join first gives up levels with few rectangles, since each copies all points), and
buckets holding more than ``SALT_ROWS`` point rows are split into salted
sub-buckets (the other side's rows of that bucket are copied to each), so a
bucket with a third of all rows is spread over many tasks; AQE's skew-join
handling remains as a second line.
Counting operators collapse repeated coordinates before the join, so a hot
location is one weighted row rather than millions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.geometry import bucket_index, contains, within
from hotgrid.operators.near_pairs import weight_within

# Rows and bytes of an expanded side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20

# Range-join levels grow by this factor; a rectangle goes to the finest level
# where its larger side spans at most MAX_SPAN cells.
FANOUT = 8
MAX_SPAN = 4.0

# Smallest bucket width. Widths are padded by WIDTH_PAD relative so that
# floating-point division can never put two points within d more than one
# bucket apart, for coordinates up to several hundred thousand units.
MIN_WIDTH = 1e-4
WIDTH_PAD = 1e-6

_B = "_hg_"  # prefix of internal columns


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row: eight for a plain value, the text or JSON length for others."""
    total = F.lit(0).cast("bigint")
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            total += F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
        elif kind in ("array", "map", "struct"):
            total += F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0))
        else:
            total += 8
    return total


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) by one aggregate that sends a single row per task."""
    one = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("size")).first()
    return one["n"], one["size"]


def _fits(size: tuple[int, int], copies: int, max_rows: int) -> bool:
    """Whether ``copies`` of every measured row may be broadcast."""
    return size[0] * copies <= max_rows and size[1] * copies <= BROADCAST_MAX_BYTES


def _suffix_clashes(left: DataFrame, right: DataFrame, suffix: str) -> DataFrame:
    taken = set(left.columns)
    renames = {c: f"{c}{suffix}" for c in right.columns if c in taken}
    return right.withColumnsRenamed(renames) if renames else right


# A bucket holding more point rows than this on the shuffle path is split
# into ceil(rows / SALT_ROWS) salted sub-buckets, and the
# rectangle or neighbour rows of that bucket are copied to each.
SALT_ROWS = 2_000_000


def salt_hot_keys(
    many: DataFrame, few: DataFrame, keys: list[str], salt_rows: int = SALT_ROWS, by: list[str] | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split join keys that hold too many rows of ``many`` across salted copies.

    One aggregate counts ``many`` per key (partial aggregation keeps the
    shuffle to one row per key and task); keys above ``salt_rows`` form the
    hot list, which has at most count / salt_rows rows and is broadcast. A
    row of ``many`` in a hot key takes salt hash(row position) mod f, where f
    is the key's number of copies, so retried tasks put it in the same place;
    where ``many`` comes out of a shuffle, and so in any order, name columns
    ``by`` whose values to hash instead;
    each row of ``few`` in that key is repeated once per salt. Other keys get
    salt 0. Returns both sides and the join keys with the salt added.
    """
    salt, factor, pos = f"{_B}salt", f"{_B}factor", f"{_B}pos"
    hot = (
        many.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > salt_rows)
        .select(*keys, F.ceil(F.col("n") / salt_rows).cast("int").alias(factor))
    )
    hot = F.broadcast(hot)
    m = many.withColumn(pos, F.xxhash64(*by) if by else F.monotonically_increasing_id()).join(hot, keys, "left")
    m = m.withColumn(salt, F.coalesce(F.pmod(F.xxhash64(pos), F.col(factor)), F.lit(0)).cast("int")).drop(pos, factor)
    f = few.join(hot, keys, "left").withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(factor), F.lit(1)) - 1))).drop(factor)
    return m, f, [*keys, salt]


# --------------------------------------------------------------------------
# Filters against one geometry
# --------------------------------------------------------------------------


def range_query(points: DataFrame, rect: tuple[float, float, float, float], x: str = "x", y: str = "y") -> DataFrame:
    """Points inside the closed box ``rect`` = (xmin, ymin, xmax, ymax).

    Plain comparisons against literals, so the bounds reach the Parquet scan
    as pushed filters when the coordinates are stored columns.
    """
    xmin, ymin, xmax, ymax = rect
    return points.where(contains(F.lit(xmin), F.lit(ymin), F.lit(xmax), F.lit(ymax), F.col(x), F.col(y)))


def distance_query(points: DataFrame, center: tuple[float, float], d: float, x: str = "x", y: str = "y") -> DataFrame:
    """Points within planar distance ``d`` of ``center``, boundary included.

    A padded bounding box goes first so that it can be pushed to the scan;
    the exact sqrt test decides. A negative ``d`` matches nothing.
    """
    px, py = center
    if d < 0 or math.isnan(d):
        return points.where(F.lit(False))
    pad = d * (1 + WIDTH_PAD) + 1e-12
    box = contains(F.lit(px - pad), F.lit(py - pad), F.lit(px + pad), F.lit(py + pad), F.col(x), F.col(y))
    return points.where(box & within(F.col(x), F.col(y), F.lit(px), F.lit(py), F.lit(float(d))))


# --------------------------------------------------------------------------
# Range join
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class LevelPlan:
    """Bucket widths per level, the level of each size bin, the levels that
    hold rectangles, upper bounds on the (rectangle, bucket) rows and their bytes,
    the number of rectangles above the finest level, and that of each size bin."""

    widths: tuple[float, ...]
    levels: tuple[int, ...]
    n_bucket_rows: int
    bin_levels: tuple[tuple[int, int], ...] = ()
    n_bytes: int = 0
    n_large: int = 0
    bin_rects: tuple[int, ...] = ()

    def fits(self, max_rows: int) -> bool:
        return self.n_bucket_rows <= max_rows and self.n_bytes <= BROADCAST_MAX_BYTES

    def width_of(self, level: Column) -> Column:
        return F.element_at(F.array(*[F.lit(w) for w in self.widths]), level + 1)


# Rectangle sizes are binned in quarter octaves for planning: at most a few
# thousand bins over the whole double range, so the histogram is small.
BINS_PER_OCTAVE = 4


def _bin_edge(b: int) -> float:
    """Upper edge of a size bin."""
    return 2.0 ** min((b + 1) / BINS_PER_OCTAVE, 1023)


def plan_levels(rects: DataFrame, cell_size: float | None = None) -> LevelPlan:
    """Choose the base cell and the levels for a set of rectangles in one job.

    A histogram of the rectangles' larger side over quarter-octave bins
    (bounded by the exponent range of a double) comes back to the driver.
    The base cell, unless given, is the upper edge of the median bin; the
    levels in use are those any bin can reach; and the expanded row count is
    bounded from above per bin, so the broadcast decision errs on the side
    of not broadcasting.
    """
    binned = rects.select(size_bin(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")).alias("bin"),
                          _row_bytes(rects).alias("size"))
    found = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()
    counts = {r["bin"]: r["n"] for r in found}
    width = {r["bin"]: r["size"] / r["n"] + 24 for r in found}  # with the bucket's key
    zero = counts.pop(None, 0)
    bins = sorted(counts.items())
    total = zero + sum(n for _, n in bins)

    edge = _bin_edge
    largest = edge(bins[-1][0]) if bins else 0.0
    if cell_size is None:
        cell_size = 1.0 if not bins else largest / 64
        seen = zero
        for b, n in bins:
            seen += n
            if seen * 2 >= total:
                cell_size = edge(b) if seen - n > 0 or zero * 2 < total else cell_size
                break
    cell_size = max(float(cell_size), MIN_WIDTH)
    top = 0
    while cell_size * float(FANOUT) ** top * MAX_SPAN < largest and top < 400:
        top += 1
    widths = tuple(cell_size * float(FANOUT) ** k for k in range(top + 1))

    def level_of(e: float) -> int:
        return next((k for k, w in enumerate(widths) if e <= w * MAX_SPAN), len(widths) - 1)

    # Every rectangle of a bin takes the level of the bin's upper edge, so the
    # levels in use and the row bound follow from the histogram exactly.
    bin_levels = tuple((b, level_of(edge(b))) for b, _ in bins)
    levels = {0} if zero else set()
    rows, size = zero, zero * width.get(None, 0)
    for (b, n), (_, level) in zip(bins, bin_levels):
        levels.add(level)
        own = n * (math.floor(edge(b) / widths[level]) + 2) ** 2
        rows += own
        size += own * width[b]
    n_large = sum(n for (_, n), (_, level) in zip(bins, bin_levels) if level)
    return LevelPlan(widths, tuple(sorted(levels)) or (0,), rows, bin_levels, int(size), n_large, tuple(n for _, n in bins))


# Large rectangles may add so many times the planned bucket rows to the finest level. The
# added rows repeat the same rectangle, so they compress far better than copies of points.
ADDED_ROWS = 2


def merge_levels(plan: LevelPlan) -> LevelPlan:
    """Move few large rectangles to the finest level in use, cut into more buckets.

    Every level in use costs a copy of all points. Levels are given up from the
    smaller rectangles to the larger, as long as ``ADDED_ROWS`` allows; a huge
    rectangle so keeps a level of its own.
    """
    finest, spare, moved = plan.levels[0], plan.n_bucket_rows * ADDED_ROWS, set()
    for k in plan.levels[1:]:
        sides = [(n, _bin_edge(b) / plan.widths[finest] + 2) for (b, level), n in zip(plan.bin_levels, plan.bin_rects) if level == k]
        spare -= sum(n * side * side for n, side in sides)
        if spare < 0:
            break
        moved.add(k)
    levels = tuple(k for k in plan.levels if k not in moved)
    bin_levels = tuple((b, finest if level in moved else level) for b, level in plan.bin_levels)
    return replace(plan, widths=plan.widths[:levels[-1] + 1], levels=levels, bin_levels=bin_levels)


def size_bin(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Quarter-octave bin of a rectangle's larger side; null for zero size."""
    extent = F.greatest(xmax - xmin, ymax - ymin)
    return F.when(extent > 0, F.floor(F.log2(extent) * BINS_PER_OCTAVE))


def _cell(value: Column, width: Column) -> Column:
    """Bucket of a coordinate at a level: the same monotone expression on both
    sides of the join, clamped so absurd coordinates cannot overflow a long."""
    return F.floor(F.least(F.greatest(value / width, F.lit(-1e15)), F.lit(1e15)))


def _rect_level(plan: LevelPlan) -> Column:
    """The level of the rectangle's size bin (zero-size rectangles: level 0)."""
    if not plan.bin_levels:
        return F.lit(0)
    table = F.create_map(*[F.lit(v) for pair in plan.bin_levels for v in pair])
    level = F.try_element_at(table, size_bin(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")))
    return F.coalesce(level, F.lit(0))


def rect_buckets(rects: DataFrame, plan: LevelPlan) -> DataFrame:
    """One row per (rectangle, covered bucket): adds _hg_level, _hg_bx, _hg_by."""
    level = f"{_B}level"
    df = rects.withColumn(level, _rect_level(plan) if len(plan.widths) > 1 else F.lit(0))
    w = plan.width_of(F.col(level))
    df = df.withColumn(f"{_B}bx", F.explode(F.sequence(_cell(F.col("xmin"), w), _cell(F.col("xmax"), w))))
    return df.withColumn(f"{_B}by", F.explode(F.sequence(_cell(F.col("ymin"), w), _cell(F.col("ymax"), w))))


def point_buckets(points: DataFrame, plan: LevelPlan, x: str = "x", y: str = "y") -> DataFrame:
    """One row per (point, level in use): adds _hg_level, _hg_bx, _hg_by."""
    level = f"{_B}level"
    if len(plan.levels) == 1:
        df = points.withColumn(level, F.lit(plan.levels[0]))
    else:
        df = points.withColumn(level, F.explode(F.array(*[F.lit(k) for k in plan.levels])))
    w = plan.width_of(F.col(level))
    return df.withColumns({f"{_B}bx": _cell(F.col(x), w), f"{_B}by": _cell(F.col(y), w)})


def range_join(
    rects: DataFrame,
    points: DataFrame,
    cell_size: float | None = None,
    x: str = "x",
    y: str = "y",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    suffix: str = "_right",
    salt_rows: int | None = SALT_ROWS,
) -> DataFrame:
    """Every (rectangle row, point row) with the point in the closed box.

    ``rects`` needs xmin, ymin, xmax, ymax; ``points`` needs ``x`` and ``y``.
    Output: all rectangle columns, then all point columns (clashing names get
    ``suffix``). A point inside several rectangles pairs with each; repeated
    rows pair repeatedly.
    """
    plan = plan_levels(rects, cell_size)
    points = _suffix_clashes(rects, points, suffix)
    x = x if x not in rects.columns else f"{x}{suffix}"
    y = y if y not in rects.columns else f"{y}{suffix}"
    fits = plan.fits(broadcast_max_rows)
    if not fits:
        plan = merge_levels(plan)
    rb = rect_buckets(rects, plan)
    pb = point_buckets(points, plan, x, y)
    keys = [f"{_B}level", f"{_B}bx", f"{_B}by"]
    if fits:
        rb = F.broadcast(rb)
    elif salt_rows:
        pb, rb, keys = salt_hot_keys(pb, rb, keys, salt_rows)
    joined = rb.join(pb, keys, "inner")
    residual = contains(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col(x), F.col(y))
    return joined.where(residual).select(*rects.columns, *points.columns)


# Up to so many large rectangles, holding every point against each of them costs
# a fixed amount per point, less than adding up cells does.
FEW_LARGE = 200

# A border cell with more locations than this is looked at in parts.
LEAF_LOCATIONS = 64


def cover_cells(rects: DataFrame, located: DataFrame, plan: LevelPlan, leaf: int = LEAF_LOCATIONS) -> DataFrame:
    """The occupied cells under each rectangle: its columns, the bucket, ``_hg_whole`` and ``_hg_total``.

    ``located`` holds weighted locations in the buckets of every level. A cell
    strictly between those of a rectangle's corners is whole: every point in it
    lies inside, so its total can stand for them. A border cell with many locations
    is replaced by its occupied parts on the next finer level.
    """
    level, bx, by, whole = (f"{_B}{c}" for c in ("level", "bx", "by", "whole"))
    totals = located.groupBy(level, bx, by).agg(F.sum(f"{_B}w").alias(f"{_B}total"), F.count(F.lit(1)).alias(f"{_B}places"))
    buckets, carried, done = rect_buckets(rects, plan), None, []
    for k in reversed(range(len(plan.widths))):
        if k not in plan.levels and carried is None:
            continue
        at = buckets.where(F.col(level) == k)
        at = (at if carried is None else at.unionByName(carried)).join(totals.where(F.col(level) == k), [level, bx, by])
        w = F.lit(plan.widths[k])
        inner = [(F.col(b) > _cell(F.col(f"{c}min"), w)) & (F.col(b) < _cell(F.col(f"{c}max"), w)) for b, c in ((bx, "x"), (by, "y"))]
        at = at.withColumn(whole, inner[0] & inner[1])
        split = ~F.col(whole) & (F.col(f"{_B}places") > leaf) & F.lit(k > 0)
        done.append(at.where(~split))
        if k > 0:
            w, carried = F.lit(plan.widths[k - 1]), at.where(split).select(*rects.columns, bx, by)
            for b, c in ((bx, "x"), (by, "y")):
                parts = F.sequence(F.greatest(F.col(b) * FANOUT, _cell(F.col(f"{c}min"), w)), F.least(F.col(b) * FANOUT + FANOUT - 1, _cell(F.col(f"{c}max"), w)))
                carried = carried.withColumn(b, F.explode(parts))
            carried = carried.withColumn(level, F.lit(k - 1))
    return reduce(DataFrame.unionByName, done).select(*rects.columns, level, bx, by, whole, f"{_B}total")


def _count_by_cells(rects: DataFrame, points: DataFrame, keys: list[str], plan: LevelPlan, salt_rows: int) -> DataFrame:
    """(keys..., n_points) from cell totals; single points are tested only along the borders of rectangles."""
    w, on = f"{_B}w", [f"{_B}level", f"{_B}bx", f"{_B}by"]
    locations = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias(w))
    located = point_buckets(locations, replace(plan, levels=tuple(range(len(plan.widths)))))
    cells = cover_cells(rects, located, plan)
    whole = cells.where(f"{_B}whole").select(*keys, F.col(f"{_B}total").alias(w))
    located, border, on = salt_hot_keys(located, cells.where(f"not {_B}whole"), on, salt_rows)
    tested = border.join(located, on).where(
        contains(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col("x"), F.col("y"))).select(*keys, w)
    return whole.unionByName(tested).groupBy(*keys).agg(F.sum(w).cast("bigint").alias("n_points"))


def count_points_in_rects(
    rects: DataFrame,
    points: DataFrame,
    key: str | list[str],
    x: str = "x",
    y: str = "y",
    point_keys: tuple[str, ...] = (),
    cell_size: float | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    collapse: bool = True,
    salt_rows: int = SALT_ROWS,
    few_large: int = FEW_LARGE,
) -> DataFrame:
    """(key..., point_keys..., n_points): (rectangle row, point row) pairs per key.

    Only keys with at least one point appear. Where there are more than
    ``few_large`` large rectangles, cells inside a rectangle are added up as totals and only those on its
    border are tested point by point. Otherwise, when the expanded rectangles
    fit a broadcast, points are joined where they lie and never shuffled.
    Otherwise rows with equal coordinates (and point keys) are collapsed into
    one weighted row first; partial aggregation merges a hot location inside
    each map task, so even a location holding a third of all rows shuffles as
    one row per task. ``collapse=False`` skips that step, for streaming inputs
    where a second aggregation is not allowed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    plan = plan_levels(rects, cell_size)
    if plan.n_large > few_large and collapse and not point_keys:
        return _count_by_cells(rects.select(*keys, "xmin", "ymin", "xmax", "ymax"), points.select(
            F.col(x).alias("x"), F.col(y).alias("y")), keys, plan, salt_rows)
    rb = rect_buckets(rects.select(*keys, "xmin", "ymin", "xmax", "ymax"), plan)
    w = f"{_B}w"
    fits = plan.fits(broadcast_max_rows)
    if fits:
        rb = F.broadcast(rb)
    if fits or not collapse:
        pts = points.select(F.col(x).alias("x"), F.col(y).alias("y"), *point_keys, F.lit(1).cast("bigint").alias(w))
    else:
        pts = points.groupBy(F.col(x).alias("x"), F.col(y).alias("y"), *point_keys).agg(F.count(F.lit(1)).alias(w))
    pb = point_buckets(pts, plan)
    on = [f"{_B}level", f"{_B}bx", f"{_B}by"]
    if not fits and collapse:
        pb, rb, on = salt_hot_keys(pb, rb, on, salt_rows)
    joined = rb.join(pb, on, "inner").where(
        contains(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col("x"), F.col("y"))
    )
    return joined.groupBy(*keys, *point_keys).agg(F.sum(w).cast("bigint").alias("n_points"))


def count_points_in_any_rect(
    rects: DataFrame,
    points: DataFrame,
    x: str = "x",
    y: str = "y",
    cell_size: float | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_rows: int = SALT_ROWS,
) -> DataFrame:
    """One row (n_points, n_inside): point rows, and those inside at least one
    rectangle.

    Rectangles that fit a broadcast are sent as one row per bucket, holding
    the boxes that reach into it; every point looks up its bucket and is
    counted where it lies, in a single pass. Otherwise distinct locations are
    joined with the buckets, so that a location is counted once.
    """
    plan = plan_levels(rects, cell_size)
    corners = ("xmin", "ymin", "xmax", "ymax")
    rb = rect_buckets(rects.select(*corners), plan)
    if plan.fits(broadcast_max_rows):
        marked, inside = points.select(F.col(x).alias("x"), F.col(y).alias("y")), F.lit(False)
        for k in plan.levels:
            bx, by, boxes = f"{_B}bx{k}", f"{_B}by{k}", f"{_B}boxes{k}"
            own = rb.where(F.col(f"{_B}level") == k).groupBy(F.col(f"{_B}bx").alias(bx), F.col(f"{_B}by").alias(by))
            cells = own.agg(F.collect_set(F.struct(*corners)).alias(boxes))
            width = F.lit(plan.widths[k])
            marked = marked.withColumns({bx: _cell(F.col("x"), width), by: _cell(F.col("y"), width)}).join(
                F.broadcast(cells), [bx, by], "left")
            found = F.exists(boxes, lambda r: contains(*[r[c] for c in corners], F.col("x"), F.col("y")))
            inside = inside | F.coalesce(found, F.lit(False))
        return marked.agg(F.count(F.lit(1)).alias("n_points"), F.count_if(inside).alias("n_inside"))
    w = f"{_B}w"
    locs = points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias(w))
    pb, rb, on = salt_hot_keys(point_buckets(locs, plan), rb, [f"{_B}level", f"{_B}bx", f"{_B}by"], salt_rows)
    hits = pb.join(rb, on).where(contains(*[F.col(c) for c in corners], F.col("x"), F.col("y")))
    inside = hits.groupBy("x", "y").agg(F.max(w).alias(w))
    total = locs.agg(F.coalesce(F.sum(w), F.lit(0)).alias("n_points"))
    return total.crossJoin(inside.agg(F.coalesce(F.sum(w), F.lit(0)).alias("n_inside")))  # one row each


def _count_over_cells(boxes: DataFrame, points: DataFrame, keys: list[str], plan: LevelPlan, salt_rows: int) -> DataFrame:
    """(keys..., n_rects): boxes that hold a whole cell are counted once per cell, the others are tested location by location."""
    w, x, y, on = f"{_B}w", f"{_B}x", f"{_B}y", [f"{_B}level", f"{_B}bx", f"{_B}by"]
    locations = points.groupBy(x, y).agg(F.count(F.lit(1)).alias(f"{_B}n"))
    located = point_buckets(locations, replace(plan, levels=tuple(range(len(plan.widths)))), x, y)
    cells = cover_cells(boxes.withColumnRenamed(w, f"{_B}boxes"), located.withColumn(w, F.col(f"{_B}n")), plan)
    whole = cells.where(f"{_B}whole").groupBy(*on).agg(F.sum(f"{_B}boxes").alias(w))
    inside = located.join(whole, on).select(x, y, w)
    located, border, on = salt_hot_keys(located, cells.where(f"not {_B}whole"), on, salt_rows)
    tested = border.join(located, on).where(
        contains(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col(x), F.col(y))).select(x, y, F.col(f"{_B}boxes").alias(w))
    found = inside.unionByName(tested).groupBy(x, y).agg(F.sum(w).alias(w))
    points, found, on = salt_hot_keys(points, found, [x, y], salt_rows)
    return points.join(found, on).groupBy(*keys).agg(F.sum(w).cast("bigint").alias("n_rects"))


def count_rects_over_points(
    points: DataFrame,
    rects: DataFrame,
    key: str | list[str],
    x: str = "x",
    y: str = "y",
    cell_size: float | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_rows: int = SALT_ROWS,
    few_large: int = FEW_LARGE,
) -> DataFrame:
    """(key..., n_rects): for each point key, how many rectangle rows contain it.

    Repeated boxes are collapsed into one weighted box before the join. Only
    points inside at least one rectangle appear.
    """
    keys = [key] if isinstance(key, str) else list(key)
    boxes = rects.groupBy("xmin", "ymin", "xmax", "ymax").agg(F.count(F.lit(1)).alias(f"{_B}w"))
    plan = plan_levels(boxes, cell_size)
    own = points.select(*keys, F.col(x).alias(f"{_B}x"), F.col(y).alias(f"{_B}y"))
    if plan.n_large > few_large:
        return _count_over_cells(boxes, own, keys, plan, salt_rows)
    rb = rect_buckets(boxes, plan)
    pb = point_buckets(own, plan, f"{_B}x", f"{_B}y")
    on = [f"{_B}level", f"{_B}bx", f"{_B}by"]
    if plan.fits(broadcast_max_rows):
        rb = F.broadcast(rb)
    else:
        pb, rb, on = salt_hot_keys(pb, rb, on, salt_rows)
    joined = rb.join(pb, on, "inner").where(
        contains(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col(f"{_B}x"), F.col(f"{_B}y"))
    )
    return joined.groupBy(*keys).agg(F.sum(f"{_B}w").cast("bigint").alias("n_rects"))


# --------------------------------------------------------------------------
# Distance join
# --------------------------------------------------------------------------


def bucket_width(d: float) -> float:
    """Bucket width for distance ``d``: at least d, padded against rounding."""
    return max(float(d), MIN_WIDTH) * (1 + WIDTH_PAD)


_NEIGHBOURS = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]


def _neighbour_buckets(df: DataFrame, x: str, y: str, width: float) -> DataFrame:
    offsets = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _NEIGHBOURS]))
    return (
        df.withColumn(f"{_B}o", offsets)
        .withColumn(f"{_B}bx", bucket_index(F.col(x), width) + F.col(f"{_B}o.i"))
        .withColumn(f"{_B}by", bucket_index(F.col(y), width) + F.col(f"{_B}o.j"))
        .drop(f"{_B}o")
    )


def _own_bucket(df: DataFrame, x: str, y: str, width: float) -> DataFrame:
    return df.withColumns({f"{_B}bx": bucket_index(F.col(x), width), f"{_B}by": bucket_index(F.col(y), width)})


# The own bucket and the four "forward" neighbours: every unordered pair of
# adjacent buckets appears exactly once among these offsets.
_HALF = [(0, 0), (1, -1), (1, 0), (1, 1), (0, 1)]


# A self join of more rows than this is shuffled by bucket: it has many pairs for its
# size, and a broadcast would leave them to the few tasks that read the rows.
SELF_BROADCAST_ROWS = 50_000

# On the shuffle path of a distance join, a bucket with more rows than this is split.
NEAR_SALT_ROWS = 10_000


def _self_distance_join(df: DataFrame, d: float, x: str, y: str, suffix: str) -> DataFrame:
    """Self join within d over half of the 3x3 neighbourhood.

    Pairs in the same bucket come out in both orders by themselves; a pair
    found through a forward neighbour is emitted in both orders with one
    inline(), so the join runs once and each ordered pair appears once.
    """
    width = bucket_width(d)
    right = df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns})
    rx, ry = f"{x}{suffix}", f"{y}{suffix}"
    offsets = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _HALF]))
    expanded = (
        right.withColumn(f"{_B}o", offsets)
        .withColumn(f"{_B}same", (F.col(f"{_B}o.i") == 0) & (F.col(f"{_B}o.j") == 0))
        .withColumn(f"{_B}bx", bucket_index(F.col(rx), width) + F.col(f"{_B}o.i"))
        .withColumn(f"{_B}by", bucket_index(F.col(ry), width) + F.col(f"{_B}o.j"))
        .drop(f"{_B}o")
    )
    own = _own_bucket(df, x, y, width)
    joined = own.join(F.broadcast(expanded), [f"{_B}bx", f"{_B}by"], "inner").where(within(F.col(x), F.col(y), F.col(rx), F.col(ry), F.lit(float(d))))
    left_cols = [F.col(c) for c in df.columns]
    right_cols = [F.col(f"{c}{suffix}") for c in df.columns]
    forward = F.struct(*[c.alias(f"l{i}") for i, c in enumerate(left_cols)],
                       *[c.alias(f"r{i}") for i, c in enumerate(right_cols)])
    backward = F.struct(*[c.alias(f"l{i}") for i, c in enumerate(right_cols)],
                        *[c.alias(f"r{i}") for i, c in enumerate(left_cols)])
    both = F.when(F.col(f"{_B}same"), F.array(forward)).otherwise(F.array(forward, backward))
    return joined.select(F.inline(both)).select(
        *[F.col(f"l{i}").alias(c) for i, c in enumerate(df.columns)],
        *[F.col(f"r{i}").alias(f"{c}{suffix}") for i, c in enumerate(df.columns)],
    )


def distance_join(
    left: DataFrame,
    right: DataFrame,
    d: float,
    x: str = "x",
    y: str = "y",
    suffix: str = "_right",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    salt_rows: int | None = NEAR_SALT_ROWS,
) -> DataFrame:
    """Every (left row, right row) within planar distance ``d``, boundary included.

    Output: all left columns, then all right columns (clashing names get
    ``suffix``). Joining a DataFrame with itself keeps (a, a), (a, b) and
    (b, a); passing the same small DataFrame object twice takes the half-
    neighbourhood plan. A negative ``d`` gives no rows.

    On the shuffle path all pairs of a left row come out together, so that a
    column of left values stays small when the pairs are written.
    """
    itself = left is right
    if itself and d >= 0:
        size = measure(left)
        if size[0] <= SELF_BROADCAST_ROWS and _fits(size, len(_HALF), broadcast_max_rows):
            return _self_distance_join(left, float(d), x, y, suffix)
    right = _suffix_clashes(left, right, suffix)
    rx = x if x not in left.columns else f"{x}{suffix}"
    ry = y if y not in left.columns else f"{y}{suffix}"
    if d < 0 or math.isnan(d):
        return left.join(right, F.lit(False), "inner").select(*left.columns, *right.columns)
    width = bucket_width(d)
    left_size, right_size = (size, size) if itself else (measure(left), measure(right))
    small, large = ((left, x, y), (right, rx, ry)) if left_size < right_size else ((right, rx, ry), (left, x, y))
    expanded = _neighbour_buckets(*small, width)
    own = _own_bucket(*large, width)
    keys = [f"{_B}bx", f"{_B}by"]
    if not itself and _fits(min(left_size, right_size), len(_NEIGHBOURS), broadcast_max_rows):
        expanded = F.broadcast(expanded)
    else:
        if salt_rows:
            own, expanded, keys = salt_hot_keys(own, expanded, keys, salt_rows)
        n_tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        own, expanded = own.repartition(n_tasks, *keys), expanded.repartition(n_tasks, *keys).hint("merge")
    joined = own.join(expanded, keys, "inner")
    residual = within(F.col(x), F.col(y), F.col(rx), F.col(ry), F.lit(float(d)))
    return joined.where(residual).select(*left.columns, *right.columns)


# Pairs are counted tile by tile. A tile is at least TILE_DISTANCES distances and MIN_TILE units wide, and
# one task holds at most about TILE_LOCATIONS locations of either side of it.
TILE_DISTANCES = 8
MIN_TILE = 0.5
TILE_LOCATIONS = 100_000


# Up to so many pairs of locations in the same or adjacent cells are simply compared.
COMPARED_PAIRS = 100_000_000


def _weighted_locations(points: DataFrame, x: str, y: str) -> DataFrame:
    return points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias(f"{_B}w"))


def _few_pairs(left: DataFrame, right: DataFrame, d: float, limit: int) -> bool:
    """Whether a distance join compares at most about ``limit`` pairs; by the mean square of both sides' cells."""
    total = 0.0
    for side in (left,) if left is right else (left, right):
        cells = _own_bucket(side, "x", "y", bucket_width(d)).groupBy(f"{_B}bx", f"{_B}by").agg(F.count(F.lit(1)).cast("double").alias("n"))
        total = max(total, cells.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0.0)).alias("n")).first()["n"])
    return total * len(_NEIGHBOURS) <= limit


def _pair_counts(left: DataFrame, right: DataFrame, distances: list[float], tile_locations: int, compared: int) -> DataFrame:
    """(d, n_pairs) in parts: ordered pairs of weighted locations within each distance.

    Few pairs are compared one by one. For many, a left location belongs to one tile, a right one to every tile it is near
    enough to. Tiles with too many locations are split on both sides.
    """
    if _few_pairs(left, right, max(distances), compared):
        w, wide_enough = f"{_B}w", F.filter(F.array(*[F.lit(d) for d in distances]), lambda d: within(
            F.col("x"), F.col("y"), F.col("x_right"), F.col("y_right"), d))
        return distance_join(left, right, max(distances)).select(
            F.explode(wide_enough).alias("d"), (F.col(w) * F.col(f"{w}_right")).alias("n_pairs"))
    width = min(bucket_width(max(distances)), 1e200)
    tile = max(width * TILE_DISTANCES, MIN_TILE)
    bx, by, w, salt = f"{_B}bx", f"{_B}by", f"{_B}w", f"{_B}salt"
    own, around = _own_bucket(left, "x", "y", tile), right.select(*[F.col(c).alias(c) for c in right.columns])
    for b, c in ((bx, "x"), (by, "y")):
        reached = F.sequence(bucket_index(F.col(c) - width, tile), bucket_index(F.col(c) + width, tile))
        around = around.withColumn(b, F.explode(reached))
    own, around, _ = salt_hot_keys(own, around, [bx, by], tile_locations, ["x", "y"])
    own, around = (side.withColumnRenamed(salt, f"{_B}part") for side in (own, around))
    around, own, keys = salt_hot_keys(around, own, [bx, by, f"{_B}part"], tile_locations, ["x", "y"])

    def count(a: pa.Table, b: pa.Table) -> pa.Table:
        places = [np.column_stack([t["x"], t["y"]]) for t in (a, b)]
        weights = [t[w].to_numpy() for t in (a, b)]
        found = [weight_within(places[0], weights[0], places[1], weights[1], d) for d in distances]
        return pa.table({"d": pa.array(distances, pa.float64()), "n_pairs": pa.array(found, pa.int64())})

    return own.groupBy(*keys).cogroup(around.groupBy(*keys)).applyInArrow(count, "d double, n_pairs long")


def count_pairs_within(
    left: DataFrame, right: DataFrame, d: float, x: str = "x", y: str = "y", tile_locations: int = TILE_LOCATIONS,
    compared: int = COMPARED_PAIRS,
) -> DataFrame:
    """One row, n_pairs: the number of rows :func:`distance_join` would give.

    Each side is first collapsed to distinct locations with their counts. Beyond
    ``compared`` pairs, locations well inside the distance are added up in runs.
    """
    if d < 0 or math.isnan(d):
        return left.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n_pairs"))
    lw = _weighted_locations(left, x, y)
    rw = lw if left is right else _weighted_locations(right, x, y)
    found = _pair_counts(lw, rw, [float(d)], tile_locations, compared)
    return found.agg(F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"))


def count_pairs_within_each(points: DataFrame, distances: list[float], x: str = "x", y: str = "y") -> DataFrame:
    """(d, n_pairs): ordered pairs of ``points`` within each of the distances, all from one pass over the tiles."""
    locations = _weighted_locations(points, x, y)
    found = _pair_counts(locations, locations, [float(d) for d in distances], TILE_LOCATIONS, COMPARED_PAIRS).where("n_pairs > 0")
    return found.groupBy("d").agg(F.sum("n_pairs").cast("bigint").alias("n_pairs"))


# --------------------------------------------------------------------------
# Counts and zone summaries
# --------------------------------------------------------------------------


def count_matches(df: DataFrame, name: str) -> DataFrame:
    """One row (query, n_rows): the row count of a query result under a name."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("query"), "n_rows")


def hot_zones(
    points: DataFrame,
    zones: DataFrame,
    include_empty: bool = False,
    text_col: str = "rectangle",
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """(rectangle, n_points) per zone text, bytewise by text.

    n_points counts (zone row, point row) pairs with the point in the box, so
    a text on two zone rows counts twice. Texts without points are left out
    unless ``include_empty``, which lists every text with 0.
    """
    counts = count_points_in_rects(zones, points, text_col, x, y)
    if include_empty:
        texts = zones.select(text_col).distinct()
        counts = texts.join(counts, text_col, "left").select(
            text_col, F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))
    return counts.select(text_col, "n_points").orderBy(text_col)
