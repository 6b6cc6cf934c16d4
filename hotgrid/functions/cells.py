"""The space-time grid of the hot-spot analysis and its cell expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_OF_MONTH = "day_of_month"
DAY_OF_YEAR = "day_of_year"


@dataclass(frozen=True)
class Grid:
    """An inclusive box of integer cell indices.

    x and y cells are floor(coordinate / step) in double arithmetic; the time
    index is the day of month (months merge) or the day of year. The default
    is the New York City grid of the hot-cell analysis: 81 x 41 x 31 cells.
    """

    step: float = 0.01
    x_lo: int = -7450
    x_hi: int = -7370
    y_lo: int = 4050
    y_hi: int = 4090
    z_lo: int = 1
    z_hi: int = 31
    time_axis: str = DAY_OF_MONTH

    def __post_init__(self):
        if self.step <= 0:
            raise ValueError("grid step must be positive")
        if self.x_lo > self.x_hi or self.y_lo > self.y_hi or self.z_lo > self.z_hi:
            raise ValueError("grid bounds are empty")
        if self.time_axis not in (DAY_OF_MONTH, DAY_OF_YEAR):
            raise ValueError(f"unknown time axis {self.time_axis!r}")

    @property
    def n_cells(self) -> int:
        return (self.x_hi - self.x_lo + 1) * (self.y_hi - self.y_lo + 1) * (self.z_hi - self.z_lo + 1)

    def cell_x(self, x: Column) -> Column:
        return cell_index(x, self.step)

    def cell_y(self, y: Column) -> Column:
        return cell_index(y, self.step)

    def cell_z(self, ts: Column) -> Column:
        return F.dayofmonth(ts) if self.time_axis == DAY_OF_MONTH else F.dayofyear(ts)

    def inside(self, cx: Column, cy: Column, cz: Column) -> Column:
        return (
            cx.between(self.x_lo, self.x_hi)
            & cy.between(self.y_lo, self.y_hi)
            & cz.between(self.z_lo, self.z_hi)
        )


# The grid of the published hot-cell analysis.
NYC_GRID = Grid()

# Same box with the day of year as time axis, so months stay apart.
NYC_GRID_DAY_OF_YEAR = Grid(z_lo=1, z_hi=366, time_axis=DAY_OF_YEAR)


def cell_index(coord: Column, step: float) -> Column:
    """floor(coord / step) as INT; null when it does not fit an INT.

    The division is done in doubles on purpose: floor(40.51 / 0.01) is 4050
    in binary floating point, and that is the cell the analysis defines.
    """
    return F.floor(coord / F.lit(float(step))).try_cast("int")
