"""Readers and writers: Parquet tables of raw text, delimited files, result files."""

from hotgrid.sources.tables import (
    load_table,
    parse_points,
    parse_rectangles,
    parse_trips,
    point_quarantine,
    rect_quarantine,
    table_path,
    trip_fault,
    trip_quarantine,
    with_point,
    with_rect,
    with_trip_fields,
)
from hotgrid.sources.text import (
    count_report_lines,
    read_delimited,
    read_points,
    read_rectangles,
    read_trips,
    write_count_report,
    write_report,
    write_lines,
    write_result,
)

__all__ = [
    "count_report_lines",
    "load_table",
    "parse_points",
    "parse_rectangles",
    "parse_trips",
    "point_quarantine",
    "read_delimited",
    "read_points",
    "read_rectangles",
    "read_trips",
    "rect_quarantine",
    "table_path",
    "trip_fault",
    "trip_quarantine",
    "with_point",
    "with_rect",
    "with_trip_fields",
    "write_count_report",
    "write_report",
    "write_lines",
    "write_result",
]
