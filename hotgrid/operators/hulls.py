"""Convex outlines of groups of points.

The outline of a group follows from the outlines of its parts. Each task replaces the
points it reads by the corners of their outline, so only corners are shuffled, and a
group with a third of all points costs its merging task no more than another.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A point this close to the line between two corners is on it: far above the rounding of coordinates in degrees.
ON_LINE = 1e-12
#: Rows that a task holds before it reduces them to corners.
HELD_ROWS = 200_000
#: Tasks whose corners are merged together before the last step.
MERGED_TASKS = 1_000


def corners(points: Iterable[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the convex outline, counter-clockwise from the smallest x, then y; one for a point, two for a line."""
    points = sorted(set(points))

    def chain(ordered):
        kept = []
        for x, y in ordered:
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > ON_LINE * math.hypot(x - ax, y - ay):
                    break
                kept.pop()
            kept.append((x, y))
        return kept

    return chain(points)[:-1] + chain(reversed(points))[:-1] or points


def area(outline: list[tuple[float, float]]) -> float:
    """Area inside an outline, measured from its first corner so that far-off coordinates cost no digits."""
    x0, y0 = outline[0]
    moved = [(x - x0, y - y0) for x, y in outline]
    return sum(ax * by - bx * ay for (ax, ay), (bx, by) in zip(moved, moved[1:])) / 2


def _reduced(rows: pd.DataFrame, key: str) -> pd.DataFrame:
    """Only the corners of each group; the first one carries the group's number of points."""
    out = []
    for value, group in rows.groupby(key, sort=False):
        found = corners(zip(group["x"].tolist(), group["y"].tolist()))
        out += [(value, x, y, 0) for x, y in found]
        out[-len(found)] = (*out[-len(found)][:3], int(group["n"].sum()))
    return pd.DataFrame(out, columns=[key, "x", "y", "n"])


def convex_outlines(points: DataFrame, key: str) -> DataFrame:
    """(key, n_points, outline, area) per key: ``outline`` lists the corners of the smallest convex shape around its points.

    ``points`` needs the key and x, y, none of them null. Repeated points count each time in n_points.
    """
    points = points.select(key, "x", "y", F.lit(1).cast("long").alias("n"))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD_ROWS:
                held = [_reduced(pd.concat(held), key)]
                if len(held[0]) > HELD_ROWS // 2:  # many groups: pass them on instead
                    yield held.pop()
        if held:
            yield _reduced(pd.concat(held), key)

    def outline(rows: pd.DataFrame) -> pd.DataFrame:
        found = corners(zip(rows["x"].tolist(), rows["y"].tolist()))
        return pd.DataFrame({key: rows[key].iloc[:1], "n_points": [int(rows["n"].sum())],
                             "outline": [[{"x": x, "y": y} for x, y in found]], "area": [area(found)]})

    names = points.select(key).schema[key].dataType.simpleString()
    parts = points.mapInPandas(reduce, points.schema).withColumn("part", F.floor(F.spark_partition_id() / MERGED_TASKS))
    merged = parts.repartition(key, "part").drop("part").mapInPandas(reduce, points.schema)
    return merged.groupBy(key).applyInPandas(
        outline, f"`{key}` {names}, n_points long, outline array<struct<x: double, y: double>>, area double")
