"""The area that boxes cover together, however many of them lie over a place."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CORNERS = ("xmin", "ymin", "xmax", "ymax")
_CELL = ("x0", "y0", "x1", "y1")

#: Boxes that one task sweeps at a time.
LEAF_BOXES = 1_000
#: Slices into which a fuller cell is cut.
SLICES = 8


def union_area(boxes: np.ndarray) -> float:
    """Area of the union of (n, 4) boxes: their edges make a grid, and each of its fields is covered or not."""
    x0, y0, x1, y1 = boxes.T
    xs, ys = np.unique([x0, x1]), np.unique([y0, y1])
    left, right, low, high = np.searchsorted(xs, x0), np.searchsorted(xs, x1), np.searchsorted(ys, y0), np.searchsorted(ys, y1)
    steps = np.zeros((len(xs), len(ys)), np.int32)
    for i, j, sign in ((left, low, 1), (right, high, 1), (left, high, -1), (right, low, -1)):
        np.add.at(steps, (i, j), sign)
    covered = steps.cumsum(0).cumsum(1)[:-1, :-1] > 0
    return float(np.diff(xs) @ (covered @ np.diff(ys)))


def _sweep(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"area": [union_area(rows[list(_CORNERS)].to_numpy())]})


def _cells(boxes: DataFrame) -> DataFrame:
    """Per cell its boxes ``n``, whether one covers it ``full``, and where to cut it: ``along_x`` and ``cuts``."""
    inside = {
        "xmin": F.when(F.col("xmin") > F.col("x0"), F.col("xmin")), "xmax": F.when(F.col("xmax") < F.col("x1"), F.col("xmax")),
        "ymin": F.when(F.col("ymin") > F.col("y0"), F.col("ymin")), "ymax": F.when(F.col("ymax") < F.col("y1"), F.col("ymax"))}
    shares = [i / SLICES for i in range(1, SLICES)]
    found = boxes.groupBy(*_CELL).agg(
        F.count("*").alias("n"), F.max(F.coalesce(*inside.values()).isNull()).alias("full"),
        *[F.count(edge).alias(f"n_{name}") for name, edge in inside.items()],
        *[F.percentile_approx(edge, shares, 200).alias(f"at_{name}") for name, edge in inside.items()])
    most = F.greatest(*[f"n_{name}" for name in inside])
    cuts = F.coalesce(*[F.when(F.col(f"n_{name}") == most, F.col(f"at_{name}")) for name in inside])
    return found.select(*_CELL, "n", "full", F.greatest("n_xmin", "n_xmax").eqNullSafe(most).alias("along_x"), F.array_distinct(cuts).alias("cuts"))


def _cut(boxes: DataFrame) -> DataFrame:
    """The parts of each box in the slices of its cell."""
    x = F.col("along_x")
    low, high = F.when(x, F.col("xmin")).otherwise(F.col("ymin")), F.when(x, F.col("xmax")).otherwise(F.col("ymax"))
    starts = F.concat(F.array(F.when(x, F.col("x0")).otherwise(F.col("y0"))), F.col("cuts"))
    ends = F.concat(F.col("cuts"), F.array(F.when(x, F.col("x1")).otherwise(F.col("y1"))))
    parts = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    df = boxes.withColumns({"low": low, "high": high}).withColumn("part", F.explode(F.filter(parts, lambda s: (s["a"] < F.col("high")) & (s["b"] > F.col("low")))))
    a, b = F.col("part.a"), F.col("part.b")
    return df.select(
        F.when(x, a).otherwise(F.col("x0")).alias("x0"), F.when(x, F.col("y0")).otherwise(a).alias("y0"),
        F.when(x, b).otherwise(F.col("x1")).alias("x1"), F.when(x, F.col("y1")).otherwise(b).alias("y1"),
        F.when(x, F.greatest("xmin", a)).otherwise(F.col("xmin")).alias("xmin"), F.when(x, F.col("ymin")).otherwise(F.greatest("ymin", a)).alias("ymin"),
        F.when(x, F.least("xmax", b)).otherwise(F.col("xmax")).alias("xmax"), F.when(x, F.col("ymax")).otherwise(F.least("ymax", b)).alias("ymax"))


def covered_area(boxes: DataFrame, leaf: int = LEAF_BOXES) -> float:
    """Area of all points that lie in at least one box; boxes need xmin, ymin, xmax, ymax.

    The map starts as one cell. A cell with more than ``leaf`` boxes is cut into slices at
    quantiles of the kind of edge it holds most of, and its boxes are cut with it. A cell
    that one box covers counts whole, and the others' boxes are swept by one task each. Each
    cut leaves a slice a fraction of those edges, so the rounds grow with the logarithm of
    the boxes, and no task holds more than ``leaf`` of them, however they lie.
    """
    todo = boxes.select(*_CORNERS).where("xmin < xmax and ymin < ymax").distinct().checkpoint()
    bounds = todo.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    if bounds[0] is None:
        return 0.0
    todo = todo.withColumns({name: F.lit(value) for name, value in zip(_CELL, bounds)})
    area = 0.0
    while True:
        cells = _cells(todo).checkpoint()
        # Few cells hold many boxes each or many cells hold few: the join broadcasts the first kind and shuffles the second.
        rest = todo.join(cells.where("not full"), list(_CELL))
        swept = rest.where(F.col("n") <= leaf).groupBy(*_CELL).applyInPandas(_sweep, "area double")
        whole = cells.where("full").select(((F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))).alias("area"))
        area += swept.unionByName(whole).agg(F.coalesce(F.sum("area"), F.lit(0.0))).first()[0]
        if cells.where(~F.col("full") & (F.col("n") > leaf)).isEmpty():
            return area
        todo = _cut(rest.where(F.col("n") > leaf)).checkpoint()
