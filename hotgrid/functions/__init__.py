"""Spark column expressions shared by the operators: parsers, predicates, cells."""

from hotgrid.functions.cells import NYC_GRID, NYC_GRID_DAY_OF_YEAR, Grid, cell_index
from hotgrid.functions.geometry import (
    bucket_index,
    contains,
    parse_number,
    parse_wallclock,
    planar_distance,
    point_fields,
    rect_fields,
    within,
)

__all__ = [
    "Grid",
    "NYC_GRID",
    "NYC_GRID_DAY_OF_YEAR",
    "bucket_index",
    "cell_index",
    "contains",
    "parse_number",
    "parse_wallclock",
    "planar_distance",
    "point_fields",
    "rect_fields",
    "within",
]
