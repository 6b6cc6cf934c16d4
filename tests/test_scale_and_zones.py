"""Huge counts, joins that pick their smaller side, giant components, and the
jobs on nearest points, zone flows and monthly trends, against plain Python."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from hotgrid.functions.cells import NYC_GRID
from hotgrid.operators import hotspots as hs
from hotgrid.operators import spatial as sp
from hotgrid.operators.components import connected_components
from hotgrid.plans import hotspots, inputs, spatial
from hotgrid.plans.hotspots import read_ingest_quarantine, trip_ingest_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_billions_of_trips_in_a_cell(spark):
    n = 3_200_000_000
    cube = spark.createDataFrame([(-7400, 4075, d, n) for d in range(1, 32)], "cx int, cy int, cz int, n_points long")
    one = hs.grid_moments(cube, NYC_GRID).first()
    mean = 31 * n / NYC_GRID.n_cells
    assert one.total == 31 * n
    assert one.stddev == pytest.approx(math.sqrt(31 * n * n / NYC_GRID.n_cells - mean * mean))
    assert hs.getis_ord(cube, NYC_GRID).where("g_score > 0").count() == 31


def test_empty_cube_totals_zero(spark):
    one = hs.grid_moments(spark.createDataFrame([], "cx int, cy int, cz int, n_points long"), NYC_GRID).first()
    assert (one.total, one["mean"], one.stddev) == (0, 0.0, 0.0)


def test_distance_join_broadcasts_the_smaller_side(spark):
    small = spark.createDataFrame([(1, 0.5, 0.5)], "a int, x double, y double")
    large = spark.range(2000).selectExpr("id b", "id / 1000 x", "0.5D y")
    for left, right in ((small, large), (large, small)):
        joined = sp.distance_join(left, right, 0.1)
        assert {(r.a, r.b) for r in joined.collect()} == {(1, b) for b in range(2000) if abs(b / 1000 - 0.5) <= 0.1}
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SinglePartition" not in plan
        assert plan.index("_hg_o") > 0


def test_counting_join_with_a_hot_bucket(spark):
    rects = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 5.0, 5.0, 6.0, 6.0), (3, 0.0, 0.0, 1e308, 1e308)],
                                  "k int, xmin double, ymin double, xmax double, ymax double")
    points = spark.range(3000).selectExpr("if(id % 3 = 0, id / 3000, 5 + id / 3000) x", "if(id % 3 = 0, 0.5D, 5.5D) y")
    for limits in ({}, {"broadcast_max_rows": 0, "salt_rows": 100}):
        got = {r.k: r.n_points for r in sp.count_points_in_rects(rects, points, "k", cell_size=1.0, **limits).collect()}
        assert got == {1: 1000, 2: 2000, 3: 3000}
        one = sp.count_points_in_any_rect(rects.where("k = 1"), points, **limits).first()
        assert (one.n_points, one.n_inside) == (3000, 1000)


def test_component_with_a_hot_centre(spark):
    star = spark.range(1, 500).selectExpr("0L src", "id dst").union(spark.range(600, 640).selectExpr("id src", "id + 1 dst"))
    for limit in (10, 1_000_000):
        roots = Counter(r.root for r in connected_components(star, hot_degree=limit).collect())
        assert roots == {0: 500, 600: 41}


def test_ingest_without_valid_or_invalid_rows(spark, scratch):
    columns = "trip_id long, pickup_datetime string, pickup_point string, source_file string, ingest_ts timestamp_ntz"
    good, bad = (1, "2009-01-05 10:00:00", "(-73.9,40.7)", "f", None), (2, "never", "(1,2)", "f", None)
    for name, rows, expected in (("bad", [bad], (0, 1)), ("good", [good], (1, 0)), ("none", [], (0, 0))):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{name}/taxi_trips.parquet")
        table = trip_ingest_table(spark, f"{scratch}/{name}", f"{scratch}/{name}/out")
        assert (table.count(), read_ingest_quarantine(spark, f"{scratch}/{name}/out").count()) == expected


def test_nearest_points(spark, tables):
    points = [tuple(r) for r in inputs.points(spark, tables).select("point_id", "x", "y").collect()]
    want = sorted((math.sqrt((x + 88.331492) ** 2 + (y - 32.324142) ** 2), i) for i, x, y in points)[:10]
    got = spatial.knn_query(spark, tables).orderBy("rank").collect()
    assert [r.point_id for r in got] == [i for _, i in want] and [r["rank"] for r in got] == list(range(1, 11))


def test_zone_flows_and_hot_share(spark, tables):
    zones = inputs.zones(spark, tables).collect()
    flows = {(r.pickup_zone_id, r.dropoff_zone_id): r.n_trips for r in spatial.zone_flows(spark, tables).collect()}
    pickups = Counter()
    for (start, _), n in flows.items():
        pickups[start] += n
    assert flows and set(pickups) <= {z.zone_id for z in zones}
    shares = {r.rectangle: r for r in hotspots.zone_hot_cell_share(spark, tables).collect()}
    trips = inputs.trips(spark, tables).toPandas()
    hot = {(r.cx, r.cy, r.cz) for r in hotspots.significant_cells(spark, tables).collect()}
    cells = hotspots.assign_cells(spark, tables).toPandas()
    is_hot = np.array([c in hot for c in zip(cells.cx, cells.cy, cells.cz)])
    for z in zones[:20]:
        inside = cells.x.between(z.xmin, z.xmax) & cells.y.between(z.ymin, z.ymax)
        times = sum(1 for other in zones if other.rectangle == z.rectangle)
        if inside.any():
            assert shares[z.rectangle].n_points == times * inside.sum()
            assert shares[z.rectangle].n_hot == times * (inside & is_hot).sum()
    assert len(trips) == len(cells)


def test_monthly_trend_agrees_with_monthly_ranking(spark, tables):
    trend = {(r.cx, r.cy, r.cz): r for r in hotspots.hot_cell_trend(spark, tables).collect()}
    months = {tuple(s.month for s in r.scores) for r in trend.values()}
    assert len(months) == 1 and list(*months) == sorted(*months)
    for r in hotspots.hot_cells_per_month(spark, tables).collect():
        scores = {s.month: s.g_score for s in trend[r.cx, r.cy, r.cz].scores}
        assert scores[r.month] == pytest.approx(r.g_score)
    assert all(r.months_hot == sum(1 for s in r.scores if s.g_score is not None and s.g_score >= 1.96) for r in trend.values())
