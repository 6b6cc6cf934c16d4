"""Plan shapes: spatial joins run as hash joins on buckets, never as nested
loops or Cartesian products, and no plan evaluates Python per row."""

import contextlib
import io
import math
import os
import random

import pytest
from hotgrid.plans import approx, hotspots, spatial

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_LOOPS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


JOINS = {
    "range_join": spatial.range_join,
    "distance_join": spatial.distance_join,
    "zone_trip_pairs": spatial.zone_trip_pairs,
    "hot_zones": spatial.hot_zones,
    "box_point_counts": spatial.box_point_counts,
    "point_box_counts": spatial.point_box_counts,
    "spatial_sql_contains": spatial.spatial_sql_contains,
    "spatial_sql_within": spatial.spatial_sql_within,
    "zone_daily_counts": spatial.zone_daily_counts,
}


@pytest.mark.parametrize("name", sorted(JOINS))
def test_spatial_joins_hash_on_buckets(spark, tables, name):
    plan = _plan(JOINS[name](spark, tables))
    assert not any(node in plan for node in PAIR_LOOPS), plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_hot_cells_plan(spark, tables):
    plan = _plan(hotspots.hot_cells_with_score(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan
    # the only nested loop joins the one-row grid moments
    assert plan.count("BroadcastNestedLoopJoin") <= 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_python_in_approximate_plans(spark, tables):
    for job in (approx.approx_hot_zones, approx.approx_occupied_cells, approx.approx_range_join_count):
        assert not any(node in _plan(job(spark, tables)) for node in PYTHON_NODES)
