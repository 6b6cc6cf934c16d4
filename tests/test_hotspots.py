"""Cells, grid moments, neighbourhoods and Gi* scores on small hand-made cubes."""

import datetime as dt
import math

import pytest

from hotgrid.functions.cells import NYC_GRID, NYC_GRID_DAY_OF_YEAR, Grid
from hotgrid.operators import hotspots as hs

SMALL = Grid(step=1.0, x_lo=0, x_hi=3, y_lo=0, y_hi=3, z_lo=0, z_hi=3)


def _cube(spark, rows):
    return spark.createDataFrame(rows, "cx int, cy int, cz int, n_points long")


def test_worked_score_example(spark):
    cube = _cube(spark, [(0, 0, 0, 4), (1, 1, 1, 8), (3, 3, 3, 4)])
    want = {
        hs.GI_STAR: {(0, 0, 0): (8, 3.127716), (1, 1, 1): (27, 1.099621), (3, 3, 3): (8, 0.625543)},
        hs.NEIGHBORS: {(0, 0, 0): (7, 3.397064), (1, 1, 1): (26, 1.158379), (3, 3, 3): (7, 0.745697)},
        hs.OCCUPIED: {(0, 0, 0): (2, 6.836807), (1, 1, 1): (2, 6.836807), (3, 3, 3): (1, 3.127716)},
    }
    for weights, expected in want.items():
        got = {(r.cx, r.cy, r.cz): (r.weight, r.g_score, r.local_sum) for r in
               hs.getis_ord(cube, SMALL, weights).collect()}
        assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
        for k, (_, g) in expected.items():
            assert got[k][1] == pytest.approx(g, abs=1e-6)
        assert got[(0, 0, 0)][2] == 12 and got[(3, 3, 3)][2] == 4
    m = hs.grid_moments(cube, SMALL).first()
    assert (m.n_cells, m.total) == (64, 16)
    assert m.mean == pytest.approx(0.25)
    assert m.stddev == pytest.approx(math.sqrt(1.4375))


def test_boundary_weights(spark):
    cells = [(1, 1, 1), (0, 1, 1), (3, 1, 1), (1, 0, 1), (1, 3, 1), (1, 1, 0), (1, 1, 3), (0, 0, 1), (0, 0, 0)]
    cube = _cube(spark, [(x, y, z, 1) for x, y, z in cells])
    sums = hs.neighborhood_sum(cube)
    star = {(r.cx, r.cy, r.cz): r.weight for r in hs.neighbor_weights(sums, SMALL, hs.GI_STAR).collect()}
    code = {(r.cx, r.cy, r.cz): r.weight for r in hs.neighbor_weights(sums, SMALL, hs.NEIGHBORS).collect()}
    assert star[(1, 1, 1)] == 27 and code[(1, 1, 1)] == 26
    for face in cells[1:7]:
        assert star[face] == 18 and code[face] == 17
    assert star[(0, 0, 1)] == 12 and code[(0, 0, 1)] == 11
    assert star[(0, 0, 0)] == 8 and code[(0, 0, 0)] == 7


def test_cells_clipping_rounding_and_time_axes(spark):
    rows = [
        (1, dt.datetime(2009, 1, 31, 10), -73.695, 40.75),
        (2, dt.datetime(2009, 2, 5, 10), -74.505, 40.75),
        (3, dt.datetime(2009, 1, 31, 10), -73.985, 40.51),
    ]
    trips = spark.createDataFrame(rows, "trip_id long, pickup_ts timestamp_ntz, x double, y double")
    cells = {r.trip_id: (r.cx, r.cy, r.cz) for r in hs.assign_cells(trips, NYC_GRID).collect()}
    assert cells == {1: (-7370, 4075, 31), 2: (-7451, 4075, 5), 3: (-7399, 4050, 31)}
    assert {r.trip_id for r in hs.clip_cells(hs.assign_cells(trips, NYC_GRID), NYC_GRID).collect()} == {1, 3}
    doy = {r.trip_id: r.cz for r in hs.assign_cells(trips, NYC_GRID_DAY_OF_YEAR).collect()}
    assert doy == {1: 31, 2: 36, 3: 31}


def test_large_counts_do_not_overflow(spark):
    cube = _cube(spark, [(0, 0, 0, 50_000)])
    m = hs.grid_moments(cube, SMALL).first()
    assert m.total == 50_000
    assert m.stddev == pytest.approx(math.sqrt(2_500_000_000 / 64 - (50_000 / 64) ** 2))


def test_degenerate_grid_gives_null_scores(spark):
    one = Grid(step=1.0, x_lo=0, x_hi=0, y_lo=0, y_hi=0, z_lo=0, z_hi=0)
    scored = hs.getis_ord(_cube(spark, [(0, 0, 0, 5)]), one).collect()
    assert [r.g_score for r in scored] == [None]
    flat = Grid(step=1.0, x_lo=0, x_hi=1, y_lo=0, y_hi=0, z_lo=0, z_hi=0)
    scored = hs.getis_ord(_cube(spark, [(0, 0, 0, 5), (1, 0, 0, 5)]), flat).collect()
    assert [r.g_score for r in scored] == [None, None]
    empty = spark.createDataFrame([], "cx int, cy int, cz int, n_points long")
    assert hs.getis_ord(empty, SMALL).count() == 0


def test_ties_rank_by_cell(spark):
    cube = _cube(spark, [(3, 0, 0, 2), (0, 0, 3, 2), (0, 3, 0, 2)])
    big = Grid(step=1.0, x_lo=-5, x_hi=8, y_lo=-5, y_hi=8, z_lo=-5, z_hi=8)
    ranked = [(r.rank, r.cx, r.cy, r.cz) for r in hs.top_cells(hs.getis_ord(cube, big), 3).orderBy("rank").collect()]
    assert ranked == [(1, 0, 0, 3), (2, 0, 3, 0), (3, 3, 0, 0)]


def test_hot_cells_operator_ranks_and_columns(spark):
    # made-up pickups: a busy cell, a quieter neighbour and a lone cell far away
    rows = []
    for i in range(30):
        rows.append((i, dt.datetime(2009, 1, 10, 8), -73.985, 40.755))
    for i in range(30, 40):
        rows.append((i, dt.datetime(2009, 1, 10, 9), -73.975, 40.755))
    rows.append((99, dt.datetime(2009, 1, 20, 9), -73.805, 40.605))
    trips = spark.createDataFrame(rows, "trip_id long, pickup_ts timestamp_ntz, x double, y double")
    plain = hs.hot_cells(trips, NYC_GRID, k=2)
    assert plain.columns == ["rank", "cx", "cy", "cz"]
    assert [tuple(r) for r in plain.orderBy("rank").collect()] == [(1, -7399, 4075, 10), (2, -7398, 4075, 10)]
    scored = hs.hot_cells(trips, NYC_GRID, k=5, weights=hs.NEIGHBORS, with_score=True).orderBy("rank").collect()
    assert [r.rank for r in scored] == [1, 2, 3]
    # the two neighbours share one block sum, so they tie and rank by cx
    assert scored[0].g_score == scored[1].g_score > scored[2].g_score
    assert scored[0].cx < scored[1].cx
