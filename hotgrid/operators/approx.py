"""Estimated pair counts from a grid of point counts.

Every point is counted, but only cells are compared: the work after the first
aggregation is bounded by the occupied area, not by the number of points. Pairs
of cells that the distance cuts through are estimated as if points were spread
evenly. Where a single such pair could weigh in the total, its cells are cut into
parts, and a part's mean position stands for its points.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.geometry import within

# Cells per distance. Only cell pairs that the distance cuts through are
# estimated; smaller cells mean fewer of them and more cells.
PARTS = 6

#: A pair of cells is looked at closer if it may hold more than this share of all pairs; so there are at most 1 / HEAVY.
HEAVY = 1e-4
#: Parts of a heavy cell along each side.
FINER = 8


def near_shares(parts: int = PARTS, steps: int = 24) -> list[tuple[int, int, float]]:
    """(i, j, share): for cells i columns and j rows apart, the share of point
    pairs within ``parts`` cell widths of each other when the points are
    spread evenly. Each unordered pair of offsets appears once."""
    t = (np.arange(-steps, steps) + 0.5) / steps
    weight = (1 - np.abs(t)) / (1 - np.abs(t)).sum()
    shares = []
    for i in range(parts + 2):
        for j in range(-parts - 1, parts + 2):
            if (i, j) >= (0, 0):
                near = (i + t[:, None]) ** 2 + (j + t) ** 2 <= parts**2
                shares.append((i, j, float(weight @ near @ weight)))
    return [s for s in shares if s[2] > 0]


def estimate_pairs_within(points: DataFrame, d: float, parts: int = PARTS) -> DataFrame:
    """One row, est_pairs: ordered pairs of points (x, y) within ``d``, each
    point paired with itself included. Exact for d = 0 and for a negative d."""
    total = F.coalesce(F.sum("pairs"), F.lit(0.0)).alias("est_pairs")
    if not d >= 0:
        return points.limit(0).select(F.lit(0.0).alias("pairs")).agg(total)
    n = F.count(F.lit(1)).cast("double").alias("n")
    if d == 0:
        return points.groupBy("x", "y").agg(n).select((F.col("n") * F.col("n")).alias("pairs")).agg(total)
    width = F.lit(d / parts)
    cells = points.groupBy(F.floor(F.col("x") / width).alias("i"), F.floor(F.col("y") / width).alias("j")).agg(n)
    offsets = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(s).alias("share"), F.lit(1 if i == j == 0 else 2).alias("orders"))
        for i, j, s in near_shares(parts)]))
    cells = cells.checkpoint()
    pairs = cells.select(F.col("i").alias("ai"), F.col("j").alias("aj"), F.col("n").alias("m"), offsets.alias("o")).select(
        "ai", "aj", "m", (F.col("ai") + F.col("o.i")).alias("i"), (F.col("aj") + F.col("o.j")).alias("j"), "o.share", "o.orders")
    pairs = pairs.join(cells, ["i", "j"]).withColumn("most", F.col("m") * F.col("n") * F.col("orders"))
    all_pairs = pairs.agg(F.sum("most")).first()[0] or 0.0
    heavy = (F.col("share") < 1) & (F.col("most") > HEAVY * all_pairs)
    even = pairs.where(~heavy).select((F.col("most") * F.col("share")).alias("pairs"))

    cut = pairs.where(heavy).select("ai", "aj", "i", "j", "orders").checkpoint()
    chosen = cut.select("i", "j").union(cut.select("ai", "aj")).distinct()
    finer = F.lit(d / parts / FINER)
    placed = points.select("x", "y", F.floor(F.col("x") / width).alias("i"), F.floor(F.col("y") / width).alias("j"))
    spots = placed.join(F.broadcast(chosen), ["i", "j"]).groupBy(
        "i", "j", F.floor(F.col("x") / finer), F.floor(F.col("y") / finer)).agg(n, F.avg("x").alias("x"), F.avg("y").alias("y")).select("i", "j", "n", "x", "y")
    other = spots.select(F.col("i").alias("ai"), F.col("j").alias("aj"), F.col("n").alias("m"), F.col("x").alias("ax"), F.col("y").alias("ay"))
    # Means may be off by rounding, so a distance of exactly d still counts.
    close = within(F.col("x"), F.col("y"), F.col("ax"), F.col("ay"), F.lit(d * (1 + 1e-9)))
    exact = cut.join(spots, ["i", "j"]).join(other, ["ai", "aj"]).where(close).select((F.col("m") * F.col("n") * F.col("orders")).alias("pairs"))
    return even.unionByName(exact).agg(total)
