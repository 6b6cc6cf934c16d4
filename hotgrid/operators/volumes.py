"""Counts of trips in boxes of cells, from a summed-volume table of the grid.

The table holds, for every cell, the trips in the box from the grid's first cell
up to it. The count of any box is then a sum of eight of its values, whatever the
size of the box.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.cells import NYC_GRID, Grid


def summed_volume(cube: DataFrame, grid: Grid = NYC_GRID) -> np.ndarray:
    """Trips in the cells below each corner (x, y, z) of the grid, from the sparse ``cube``.

    The cube has at most one row per grid cell, so the table is as large as the grid, not as the trips.
    """
    counts = np.zeros((grid.x_hi - grid.x_lo + 2, grid.y_hi - grid.y_lo + 2, grid.z_hi - grid.z_lo + 2), np.int64)
    rows = cube.select("cx", "cy", "cz", "n_points").toArrow()
    places = [rows[c].to_numpy() - low + 1 for c, low in (("cx", grid.x_lo), ("cy", grid.y_lo), ("cz", grid.z_lo))]
    counts[tuple(places)] = rows["n_points"].to_numpy()
    return counts.cumsum(0).cumsum(1).cumsum(2)


def box_counts(table: np.ndarray, dx: int, dy: int, dz: int) -> np.ndarray:
    """Trips in every box of dx * dy * dz cells, by its first cell."""
    x = table[dx:] - table[:-dx]
    y = x[:, dy:] - x[:, :-dy]
    return y[:, :, dz:] - y[:, :, :-dz]


def hottest_box(cube: DataFrame, sides: tuple[int, int, int], grid: Grid = NYC_GRID) -> DataFrame:
    """The box of cells, no side longer than ``sides``, with the most trips above the grid's mean.

    One row (cx_min, cx_max, cy_min, cy_max, cz_min, cz_max, n_points, excess), or
    none without trips. Excesses are compared as whole numbers; ties go to the
    smallest first, then last cell. Every size of box is a row of its own, so tasks share them.
    """
    spark = cube.sparkSession
    table = summed_volume(cube, grid)
    total, n_cells = int(table[-1, -1, -1]), grid.n_cells
    shared = spark.sparkContext.broadcast(table)
    x, y, z = (min(side, n - 1) for side, n in zip(sides, table.shape, strict=True))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for size in batch["id"].to_pylist():
                dx, dy, dz = size // (y * z) + 1, size // z % y + 1, size % z + 1
                counts = box_counts(shared.value, dx, dy, dz)
                at = np.unravel_index(counts.argmax(), counts.shape)  # the first of equals
                cx, cy, cz = (int(i) + low for i, low in zip(at, (grid.x_lo, grid.y_lo, grid.z_lo), strict=True))
                rows.append((cx, cx + dx - 1, cy, cy + dy - 1, cz, cz + dz - 1, int(counts[at]), dx * dy * dz))
        if rows:
            rows = [min(rows, key=lambda r: (total * r[7] - r[6] * n_cells, r[0], r[2], r[4], r[1], r[3], r[5]))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int32() if i < 6 else pa.int64()) for i in range(8)], [*_BOX, "n_points", "cells"])

    found = spark.range(x * y * z if total else 0).mapInArrow(best, ", ".join(f"{c} int" for c in _BOX) + ", n_points long, cells long")
    whole = F.col("n_points").cast("decimal(38,0)") * n_cells - F.col("cells").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
    return found.orderBy(whole.desc(), "cx_min", "cy_min", "cz_min", "cx_max", "cy_max", "cz_max").limit(1).select(
        *_BOX, "n_points", (F.col("n_points") - F.lit(total / n_cells) * F.col("cells")).alias("excess"))


_BOX = ("cx_min", "cx_max", "cy_min", "cy_max", "cz_min", "cz_max")
