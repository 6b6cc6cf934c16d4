"""Space-time cells and the Getis-Ord Gi* hot-spot statistic.

Pipeline: parsed trips -> ``assign_cells`` -> ``clip_cells`` -> ``cell_counts``
(the sparse cube: one row per occupied cell) -> ``neighborhood_sum`` and
``grid_moments`` -> ``getis_ord`` -> ``top_cells``.

The only step that touches every trip is the first aggregation, which Spark
runs with map-side partial aggregation; everything after it works on the
cube, whose size is bounded by the grid (102,951 cells for the default grid)
no matter how many trips there are. The 3x3x3 neighbourhood is a scatter:
every occupied cell sends its count to its 27 neighbours and one aggregation
sums what each cell received, 27 rows per occupied cell instead of a
band self-join.

Every operator takes ``by``: extra key columns (for example a month) that
split the analysis into independent grids scored separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid

GI_STAR = "gi_star"  # Gi*: grid cells of the block, the cell itself included
NEIGHBORS = "neighbors"  # grid cells of the block other than the cell itself
OCCUPIED = "occupied"  # occupied cells of the block, the cell itself included
WEIGHTS = (GI_STAR, NEIGHBORS, OCCUPIED)

CELL = ["cx", "cy", "cz"]


def assign_cells(trips: DataFrame, grid: Grid = NYC_GRID, ts: str = "pickup_ts", x: str = "x", y: str = "y") -> DataFrame:
    """Append cx, cy, cz: the trip's cell; cells outside the grid are kept."""
    return trips.withColumns({"cx": grid.cell_x(F.col(x)), "cy": grid.cell_y(F.col(y)), "cz": grid.cell_z(F.col(ts))})


def clip_cells(cells: DataFrame, grid: Grid = NYC_GRID) -> DataFrame:
    """Keep rows whose cell lies inside the grid, bounds inclusive."""
    return cells.where(grid.inside(F.col("cx"), F.col("cy"), F.col("cz")))


def cell_counts(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The sparse cube: (by..., cx, cy, cz, n_points) for occupied cells."""
    return cells.groupBy(*by, *CELL).agg(F.count(F.lit(1)).alias("n_points"))


def grid_moments(cube: DataFrame, grid: Grid = NYC_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., n_cells, total, mean, stddev) over all grid cells, empty ones as 0.

    avg and stddev_pop over the cube would skip the empty cells, so the sums
    are divided by the grid size instead. Squares are summed as decimals, so
    billions of trips in a cell do not overflow. An empty cube totals 0.
    """
    n = F.lit(grid.n_cells).cast("bigint")
    v = F.col("n_points").cast("decimal(19,0)")
    agg = cube.groupBy(*by).agg(
        F.coalesce(F.sum(v), F.lit(0)).alias("total"),
        F.coalesce(F.sum((v * v).cast("decimal(38,0)")), F.lit(0)).alias("sum_sq"))
    mean = F.col("total").cast("double") / n.cast("double")
    var = F.col("sum_sq").cast("double") / n.cast("double") - mean * mean
    return agg.select(
        *by,
        n.alias("n_cells"),
        F.col("total").cast("bigint").alias("total"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev"),
    )


_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def neighborhood_sum(cube: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., cx, cy, cz, n_points, local_sum, n_occupied) per occupied cell.

    local_sum adds the counts of the 3x3x3 block, the cell itself included;
    n_occupied counts the occupied cells of that block. Targets that did not
    receive their own count are empty (or off the cube) and are dropped.
    """
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i, j, k in _OFFSETS])
    scattered = cube.select(*by, *CELL, "n_points", F.explode(offsets).alias("o")).select(
        *by,
        (F.col("cx") + F.col("o.i")).alias("cx"),
        (F.col("cy") + F.col("o.j")).alias("cy"),
        (F.col("cz") + F.col("o.k")).alias("cz"),
        F.col("n_points").alias("v"),
        ((F.col("o.i") == 0) & (F.col("o.j") == 0) & (F.col("o.k") == 0)).alias("own"),
    )
    sums = scattered.groupBy(*by, *CELL).agg(
        F.max(F.when(F.col("own"), F.col("v"))).alias("n_points"),
        F.sum("v").alias("local_sum"),
        F.count(F.lit(1)).cast("int").alias("n_occupied"),
    )
    return sums.where(F.col("n_points").isNotNull()).select(
        *by, *CELL, F.col("n_points").cast("bigint"), F.col("local_sum").cast("bigint"), "n_occupied"
    )


def block_size(grid: Grid = NYC_GRID) -> Column:
    """Grid cells in the 3x3x3 block around (cx, cy, cz): 27 inside, 18 on a
    face, 12 on an edge, 8 at a corner."""

    def extent(c: str, lo: int, hi: int) -> Column:
        return F.least(F.col(c) + 1, F.lit(hi)) - F.greatest(F.col(c) - 1, F.lit(lo)) + 1

    return (
        extent("cx", grid.x_lo, grid.x_hi) * extent("cy", grid.y_lo, grid.y_hi) * extent("cz", grid.z_lo, grid.z_hi)
    ).cast("int")


def neighbor_weights(sums: DataFrame, grid: Grid = NYC_GRID, weights: str = GI_STAR) -> DataFrame:
    """Append ``weight`` to neighbourhood sums.

    gi_star: grid cells of the block (the published Gi* statistic);
    neighbors: the same minus the cell itself (the original code's count);
    occupied: occupied cells of the block, itself included.
    """
    if weights == GI_STAR:
        w = block_size(grid)
    elif weights == NEIGHBORS:
        w = block_size(grid) - 1
    elif weights == OCCUPIED:
        w = F.col("n_occupied")
    else:
        raise ValueError(f"weights must be one of {WEIGHTS}, not {weights!r}")
    return sums.withColumn("weight", w.cast("int"))


def gi_score(local_sum: Column, weight: Column, n: Column, mean: Column, stddev: Column) -> Column:
    """G = (L - mean*W) / (S * sqrt((n*W - W^2) / (n - 1))); null when the
    denominator is zero (S = 0, W = 0, W = n or n = 1)."""
    w = weight.cast("double")
    nn = n.cast("double")
    spread = F.sqrt(F.try_divide(nn * w - w * w, nn - 1))
    denom = stddev * spread
    return F.when(denom > 0, F.try_divide(local_sum.cast("double") - mean * w, denom))


def getis_ord(cube: DataFrame, grid: Grid = NYC_GRID, weights: str = GI_STAR, by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., cx, cy, cz, n_points, local_sum, weight, g_score) per occupied cell.

    The moments are one row per ``by`` key, joined by broadcast: their size
    is the number of keys, not the number of cells.
    """
    sums = neighbor_weights(neighborhood_sum(cube, by), grid, weights)
    moments = grid_moments(cube, grid, by)
    if by:
        scored = sums.join(F.broadcast(moments), list(by), "inner")
    else:
        key = "_hg_grid"
        scored = sums.withColumn(key, F.lit(0)).join(F.broadcast(moments.withColumn(key, F.lit(0))), key).drop(key)
    g = gi_score(F.col("local_sum"), F.col("weight"), F.col("n_cells"), F.col("mean"), F.col("stddev"))
    return scored.select(*by, *CELL, "n_points", "local_sum", "weight", g.alias("g_score"))


def rank_order(score: str = "g_score", ascending: bool = False) -> list[Column]:
    """Highest (or lowest) score first, null scores last, ties by cell."""
    first = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    return [first, F.col("cx").asc(), F.col("cy").asc(), F.col("cz").asc()]


def top_cells(
    scored: DataFrame, k: int = 50, score: str = "g_score", ascending: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """The k best cells (per ``by`` key) with ``rank`` 1..k.

    Without ``by`` this is a top-k (TakeOrderedAndProject: each task keeps
    its k best, one task merges them). With ``by``, a window ranks cells per
    key; a key's rows are bounded by the grid size.
    """
    order = rank_order(score, ascending)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
        return ranked.where(F.col("rank") <= k)
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hot_cells(
    trips: DataFrame,
    grid: Grid = NYC_GRID,
    k: int = 50,
    weights: str = GI_STAR,
    with_score: bool = False,
) -> DataFrame:
    """The k highest-scoring occupied cells of parsed trips: rank, cx, cy, cz
    (and g_score with ``with_score``)."""
    cube = cell_counts(clip_cells(assign_cells(trips, grid), grid))
    top = top_cells(getis_ord(cube, grid, weights), k)
    cols = ["rank", *CELL] + (["g_score"] if with_score else [])
    return top.select(*cols)
