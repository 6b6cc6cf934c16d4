"""Parsing rules for coordinate, rectangle and time text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.geometry import parse_point_text, parse_rect_text
from hotgrid.sources.tables import parse_points, parse_rectangles, parse_trips, trip_quarantine


def test_point_text_rules(spark):
    rows = [
        (1, "-73.9,40.7"),
        (2, " -73.9 , 40.7 "),
        (3, "1"),
        (4, "a,b"),
        (5, "NaN,NaN"),
        (6, "inf,32.0"),
        (7, ""),
        (8, None),
        (9, "1;2"),
        (10, "1,2,"),
        (11, "1,2,3"),
        (12, "1d,2"),
        (13, "0x1p3,2"),
        (14, "1e400,2"),
        (15, "+1.5e2,.5"),
        (16, "-74.123456789012,40.1"),
    ]
    df = spark.createDataFrame(rows, "point_id long, location string")
    got = {r.point_id: (r.x, r.y) for r in parse_points(df).collect()}
    assert got == {1: (-73.9, 40.7), 2: (-73.9, 40.7), 15: (150.0, 0.5), 16: (-74.123456789012, 40.1)}


def test_rectangle_text_rules(spark):
    rows = [(1, "2,2,0,0"), (2, "0,2,2,0"), (3, "0,0,2"), (4, "0, 0, 2, 2"), (5, "1,1,1,1"),
            (6, "0,0,2,2,3"), (7, "0 0 2 2"), (8, None), (9, "NaN,0,1,1")]
    df = spark.createDataFrame(rows, "box_id long, bounds string")
    got = {r.box_id: (r.xmin, r.ymin, r.xmax, r.ymax) for r in parse_rectangles(df).collect()}
    assert got == {1: (0.0, 0.0, 2.0, 2.0), 2: (0.0, 0.0, 2.0, 2.0), 4: (0.0, 0.0, 2.0, 2.0), 5: (1.0, 1.0, 1.0, 1.0)}


def test_trip_time_and_point_rules(spark):
    rows = [
        (1, "2009-01-15 00:10:00", "(-73.98,40.75)"),
        (2, " 2009-01-15 12:10:00 ", "( -73.98 , 40.75 )"),
        (3, "2009-01-15 13:10:00", "-73.98,40.75"),
        (4, "2009-02-30 01:00:00", "(-73.98,40.75)"),
        (5, "2009-02-29 01:00:00", "(-73.98,40.75)"),
        (6, "01/15/2009 01:05 PM", "(-73.98,40.75)"),
        (7, "2009-01-15T01:05:00", "(-73.98,40.75)"),
        (8, "2009-1-5 01:05:00", "(-73.98,40.75)"),
        (9, "NULL", "(-73.98,40.75)"),
        (10, None, "(-73.98,40.75)"),
        (11, "2009-01-15 01:05:00", "(,)"),
        (12, "2009-01-15 01:05:00", "(NaN,NaN)"),
        (13, "2009-01-15 01:05:00", None),
        (14, "2009-01-15 24:00:00", "(-73.98,40.75)"),
    ]
    raw = spark.createDataFrame(rows, "trip_id long, pickup_datetime string, pickup_point string")
    got = {r.trip_id: r.pickup_ts for r in parse_trips(raw).collect()}
    assert sorted(got) == [1, 2, 3]
    assert {v.date() for v in got.values()} == {dt.date(2009, 1, 15)}
    assert got[3] == dt.datetime(2009, 1, 15, 13, 10)
    reasons = {r.trip_id: r.reason for r in trip_quarantine(raw).collect()}
    assert reasons == {4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "bad_time", 8: "bad_time", 9: "bad_time",
                       10: "bad_time", 11: "bad_point", 12: "bad_point", 13: "bad_point", 14: "bad_time"}


def test_fail_mode_raises(spark):
    df = spark.createDataFrame([(1, "1,2"), (2, "a,b")], "point_id long, location string")
    with pytest.raises(Exception, match="unreadable point"):
        parse_points(df, on_error="fail").collect()
    assert parse_points(df.where(F.col("point_id") == 1), on_error="fail").count() == 1


def test_parameter_text():
    assert parse_rect_text("2,2,0,0") == (0.0, 0.0, 2.0, 2.0)
    assert parse_point_text(" 1 , 2 ") == (1.0, 2.0)
    for bad in ("1,2,3", "a,b,c,d", "NaN,0,1,1", "1d,0,1,1", "", None):
        with pytest.raises(ValueError):
            parse_rect_text(bad)
