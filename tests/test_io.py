"""Delimited readers and result writers: round trips through files."""

import os

import pytest
from pyspark.sql import functions as F

from hotgrid.plans import hotspots
from hotgrid.sources.text import (
    read_points,
    read_rectangles,
    read_trips,
    write_count_report,
    write_report,
    write_lines,
    write_result,
)


def _write_text(spark, lines, path):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_tab_separated_points_and_rectangles(spark, scratch):
    _write_text(spark, ["-88.331492,32.324142\tsome name", "1,2", "a,b", "", " 3 , 4 \tx"], f"{scratch}/p")
    got = sorted((r.x, r.y) for r in read_points(spark, f"{scratch}/p").collect())
    assert got == [(-88.331492, 32.324142), (1.0, 2.0), (3.0, 4.0)]
    _write_text(spark, ["2,2,0,0", "0,0,2", "-155.940114,19.081331,-155.618917,19.5307\textra"], f"{scratch}/r")
    got = sorted((r.xmin, r.ymin, r.xmax, r.ymax) for r in read_rectangles(spark, f"{scratch}/r").collect())
    assert got == [(-155.940114, 19.081331, -155.618917, 19.5307), (0.0, 0.0, 2.0, 2.0)]
    with pytest.raises(Exception, match="unreadable rectangle"):
        read_rectangles(spark, f"{scratch}/r", on_error="fail").collect()


def test_semicolon_trips(spark, scratch):
    # made-up trip records in the semicolon layout: time in field 1, point in field 5
    _write_text(spark, [
        "a;2009-01-15 13:05:00;b;c;d;(-73.985,40.755)",
        "a;2009-02-30 13:05:00;b;c;d;(-73.985,40.755)",
        "a;2009-01-15 13:05:00;b;c;d;(NaN,NaN)",
        "a;2009-01-15 13:05:00",
    ], f"{scratch}/t")
    rows = read_trips(spark, f"{scratch}/t").collect()
    assert [(str(r.pickup_ts), r.x, r.y) for r in rows] == [("2009-01-15 13:05:00", -73.985, 40.755)]


def test_result_files(spark, scratch):
    df = spark.createDataFrame([(" -73.9, 40.7, -73.8, 40.8 ", 5), ("-74.1,40.6,-74.0,40.7", 2)],
                               "rectangle string, n_points long")
    write_result(df, f"{scratch}/zones")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/zones").collect())
    assert lines == ['" -73.9, 40.7, -73.8, 40.8 ",5', '"-74.1,40.6,-74.0,40.7",2']
    write_count_report(spark.createDataFrame([("rangequery", 4)], "query string, n_rows long"), f"{scratch}/c")
    assert [r.value for r in spark.read.text(f"{scratch}/c").collect()] == ["rangequery", "4"]
    many = spark.range(1, 2001).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("line"))
    write_lines(many.repartition(7), f"{scratch}/l")
    parts = sorted(f for f in os.listdir(f"{scratch}/l") if f.startswith("part-"))
    read = [line.strip() for f in parts for line in open(f"{scratch}/l/{f}")]
    assert read == [str(i) for i in range(1, 2001)]


def test_ingest_is_one_pass_and_rerunnable(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    first = hotspots.trip_ingest_table(spark, tables, path=scratch).count()
    again = hotspots.trip_ingest_table(spark, tables, path=scratch)
    assert again.count() == first
    bad = hotspots.read_ingest_quarantine(spark, scratch)
    raw = spark.read.parquet(f"{tables}/taxi_trips.parquet").count()
    assert first + bad.count() == raw
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"bad_time", "bad_point"}


def test_known_counts_replace_earlier_reports(spark, scratch):
    for count in (7, 12):
        write_report(spark, "rangequery", count, f"{scratch}/r")
        assert [r.value for r in spark.read.text(f"{scratch}/r").collect()] == ["rangequery", str(count)]
