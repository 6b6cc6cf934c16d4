"""Approximate jobs against the exact jobs, and the argument-list runners
against the single queries they dispatch to."""

import os

import pytest
from pyspark.sql import functions as F

from hotgrid.functions.geometry import parse_point_text, parse_rect_text
from hotgrid.operators import spatial as sp
from hotgrid.operators.approx import estimate_pairs_within
from hotgrid.plans import approx, hotspots, inputs, runs, spatial
from hotgrid.sources.text import write_many


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_estimates_from_all_rows_stay_close(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    exact = spatial.distance_join(spark, tables).count()
    assert abs(approx.approx_distance_join_count(spark, tables).first().est_pairs - exact) <= 0.1 * exact
    exact = spatial.range_join(spark, tables).count()
    assert abs(approx.approx_range_join_count(spark, tables).first().est_pairs - exact) <= 0.05 * exact
    exact = {r.rectangle: r.n_points for r in spatial.hot_zones(spark, tables).collect()}
    est = {r.rectangle: r.est_points for r in approx.approx_hot_zones(spark, tables).collect()}
    busy = inputs.trips(spark, tables, need_time=False).count() / 100
    assert not est.keys() - exact.keys()
    assert all(abs(est.get(zone, 0) - n) <= 0.1 * n for zone, n in exact.items() if n >= busy)


def test_estimates_of_cells_and_edge_distances(spark, tables):
    cells = hotspots.cell_counts(spark, tables).count()
    est_cells = approx.approx_occupied_cells(spark, tables).first().est_cells
    assert abs(est_cells - cells) <= 0.05 * cells
    assert approx.approx_distance_join_count(spark, tables, d=-1.0).first().est_pairs == 0
    points = inputs.points(spark, tables)
    same = sum(r["count"] ** 2 for r in points.groupBy("x", "y").count().collect())
    assert approx.approx_distance_join_count(spark, tables, d=0.0).first().est_pairs == same


def test_estimate_of_crowded_spots_near_the_distance(spark):
    """Two spots hold all points, just within the distance or just beyond it."""
    for apart, pairs in ((0.0999, 1_000_000), (0.1001, 500_000)):
        spots = spark.range(1000).select((F.col("id") % 2 * apart).alias("x"), F.lit(0.05).alias("y"))
        assert abs(estimate_pairs_within(spots, 0.1).first().est_pairs - pairs) <= 0.1 * pairs


def test_quantiles_within_one_percent_of_rank(spark, tables):
    counts = sorted(r.n_points for r in hotspots.cell_counts(spark, tables).collect())
    n = len(counts)
    for row in approx.approx_cell_count_quantiles(spark, tables).collect():
        share = sum(1 for c in counts if c <= row.n_points) / n
        exact = counts[max(0, int(-(-row.p * n // 1)) - 1)]
        assert row.n_points in counts
        assert abs(share - row.p) <= 0.01 or row.n_points == exact


def test_approx_hot_cells_agree(spark, tables):
    got = {tuple(r) for r in approx.approx_hot_cells(spark, tables).collect()}
    want = {(r.cx, r.cy, r.cz) for r in hotspots.hot_cells(spark, tables).collect()}
    assert len(got) == 50 and len(got & want) >= 45


def test_spatial_query_run_matches_single_queries(spark, tables, scratch):
    result = runs.spatial_query_run(spark, tables, root=scratch).collect()
    pts = inputs.points(spark, tables)
    tasks = {(r.request_id, r.task_index): r for r in
             runs.spatial_tasks(spark.read.parquet(f"{tables}/job_requests.parquet")).collect()}
    assert result and all(r.status in ("ok", "error") for r in result)
    for r in result:
        if r.status == "error":
            assert r.n_rows is None
            continue
        p = tasks[(r.request_id, r.task_index)].params
        if r.task == "rangequery":
            want = sp.range_query(pts, parse_rect_text(p[1])).count()
        elif r.task == "distancequery":
            want = sp.distance_query(pts, parse_point_text(p[1]), float(p[2])).count()
        elif r.task == "rangejoinquery":
            want = spatial.range_join(spark, tables).count()
        else:
            want = sp.distance_join(pts, pts, float(p[2])).count()
        assert r.n_rows == want, r
        lines = spark.read.text(f"{scratch}/{r.output_path}").collect()
        assert [x.value for x in lines] == [r.task, str(want)]
    # a run stops at its first failing task
    by_request = {}
    for r in result:
        by_request.setdefault(r.request_id, []).append(r)
    for rows in by_request.values():
        rows.sort(key=lambda r: r.task_index)
        statuses = [r.status for r in rows]
        assert "error" not in statuses[:-1]
        assert [r.task_index for r in rows] == list(range(len(rows)))


def test_hotspot_run_writes_reports(spark, tables, scratch):
    result = runs.hotspot_run(spark, tables, root=scratch).where(F.col("status") == "ok").collect()
    zones = [r.line for r in spatial.hot_zone_report(spark, tables, path=f"{scratch}/zones").orderBy("line_no").collect()]
    cells = [r.line for r in hotspots.hot_cell_report(spark, tables, path=f"{scratch}/cells").orderBy("line_no").collect()]
    for r in result:
        written = [x.value for x in spark.read.text(f"{scratch}/{r.output_path}").collect()]
        assert written == (zones if r.task == "hotzoneanalysis" else cells)
        assert r.n_rows == len(written)


def test_failed_write_ends_its_run_only(spark, scratch):
    line = spark.createDataFrame([(1, "a")], "line_no long, line string")
    written = []

    def write(_, path):
        if path == "bad":
            raise OSError(path)
        written.append(path)

    with pytest.raises(OSError):
        write_many([[(line, "a"), (line, "bad"), (line, "never")], [(line, "b"), (line, "c")]], write)
    assert sorted(written) == ["a", "b", "c"]
