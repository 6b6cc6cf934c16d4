"""Nearest points, overlapping boxes, regions, busiest boxes and next events against brute force."""

import datetime as dt
import itertools
import math
import random

from hotgrid.functions import Grid
from hotgrid.operators import boxes, following, nearest, volumes

BOX = "box_id long, xmin double, ymin double, xmax double, ymax double"


def _brute_nearest(rows, k):
    out = []
    for i, x, y in rows:
        others = sorted((math.sqrt((x - a) ** 2 + (y - b) ** 2), j) for j, a, b in rows if j != i)[:k]
        out += [(i, r + 1, j, d) for r, (d, j) in enumerate(others)]
    return sorted(out)


def test_nearest_neighbours_of_crowds_lone_points_and_ties(spark):
    rng = random.Random(4)
    places = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(250)]  # a crowd
    places += [(5 + i % 8, 5 + i // 8) for i in range(64)]  # a lattice, full of ties
    places += [(0.5, 0.25)] * 130  # one location with a quarter of all points
    places += [(100.0, -50.0), (-90.0, 80.0), (2.0001, 1.9)]  # lone points
    rng.shuffle(places)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(places)]
    points = spark.createDataFrame(rows, "point_id long, x double, y double")
    got = sorted(tuple(r) for r in nearest.knn_join(points, "point_id", 5, region=12, salt_rows=40).collect())
    assert got == _brute_nearest(rows, 5)


def test_nearest_neighbours_of_few_points(spark):
    for rows in ([], [(1, 0.0, 0.0)], [(1, 0.0, 0.0), (2, 0.0, 0.0), (9, 3.0, 4.0)]):
        points = spark.createDataFrame(rows, "point_id long, x double, y double")
        assert sorted(tuple(r) for r in nearest.knn_join(points, "point_id", 5).collect()) == _brute_nearest(rows, 5)


def test_overlapping_boxes_of_all_sizes(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        x, y, w = rng.uniform(-9, 9), rng.uniform(-9, 9), rng.choice([0, 0.1, 0.5, 0.5, 2]) * rng.random()
        rows.append((i, x, y, x + w, y + w * rng.random()))
    rows += [(400, -500.0, -500.0, 500.0, 500.0), (401, 1.0, 1.0, 2.0, 2.0), (402, 2.0, 2.0, 3.0, 3.0), (403, 2.0, 2.0, 2.0, 2.0), (404, 1.0, 1.0, 2.0, 2.0)]
    got = sorted(tuple(r) for r in boxes.overlapping_pairs(spark.createDataFrame(rows, BOX), "box_id").collect())
    want = []
    for a in rows:
        for b in rows:
            w, h = min(a[3], b[3]) - max(a[1], b[1]), min(a[4], b[4]) - max(a[2], b[2])
            if a[0] < b[0] and w >= 0 and h >= 0:
                want.append((a[0], b[0], w * h))
    assert got == sorted(want)


def test_regions_tile_the_map_and_keep_the_limit(spark):
    rng = random.Random(2)
    rows = [(rng.gauss(10, 5), rng.gauss(20, 1)) for _ in range(2000)] + [(45.0, 45.0)] * 50 + [(180.0, 0.0), (-180.0, -90.0), (0.0, 0.0)]
    cells = boxes.region_cells(spark.createDataFrame(rows, "x double, y double"), boxes.WORLD, 12)
    got = [tuple(r) for r in boxes.adaptive_regions(cells, 40, 12).collect()]
    assert sum(4.0**-level for level, *_ in got) == 1
    for level, qx, qy, n in got:
        w, h = 360 / 2**level, 180 / 2**level
        assert n == sum(-180 + qx * w <= x < -180 + (qx + 1) * w and -90 + qy * h <= y < -90 + (qy + 1) * h for x, y in rows)
        assert n <= 40 or level == 12
    parents = {(level - 1, qx // 2, qy // 2) for level, qx, qy, _ in got if level}
    for level, qx, qy in parents:
        assert sum(n for k, a, b, n in got if k > level and a >> k - level == qx and b >> k - level == qy) > 40
    empty = boxes.region_cells(spark.createDataFrame([], "x double, y double"), boxes.WORLD, 12)
    assert [tuple(r) for r in boxes.adaptive_regions(empty, 40, 12).collect()] == [(0, 0, 0, 0)]


def test_busiest_box_of_all_boxes(spark):
    rng = random.Random(3)
    grid = Grid(x_lo=-3, x_hi=3, y_lo=5, y_hi=9, z_lo=1, z_hi=4)
    for n in (0, 1, 40):
        cube = {(rng.randint(-3, 3), rng.randint(5, 9), rng.randint(1, 4)): rng.randint(1, 5) for _ in range(n)}
        rows = spark.createDataFrame([(*c, v) for c, v in cube.items()], "cx int, cy int, cz int, n_points long")
        got = [tuple(r) for r in volumes.hottest_box(rows, (3, 2, 9), grid).collect()]
        spans = [[(a, b) for a in range(lo, hi + 1) for b in range(a, min(hi, a + side - 1) + 1)] for lo, hi, side in ((-3, 3, 3), (5, 9, 2), (1, 4, 9))]
        best = []
        for (a, b), (c, d), (e, f) in itertools.product(*spans):
            inside = sum(v for (x, y, z), v in cube.items() if a <= x <= b and c <= y <= d and e <= z <= f)
            cells = (b - a + 1) * (d - c + 1) * (f - e + 1)
            best.append((sum(cube.values()) * cells - inside * grid.n_cells, a, c, e, b, d, f, inside))
        worst, a, c, e, b, d, f, inside = min(best)
        assert [r[:7] for r in got] == ([(a, b, c, d, e, f, inside)] if n else [])
        assert not n or math.isclose(got[0][7], -worst / grid.n_cells)


def test_next_event_of_another_key(spark):
    """A third of all events lie in one place, and slices are short, so that most answers come from later ones."""
    rng = random.Random(9)
    moment = lambda: dt.datetime(2009, 3, 7, 23) + dt.timedelta(seconds=rng.randrange(9_000))
    place = lambda: rng.choice([0, 0, 0, rng.randrange(9), rng.randrange(99)])
    starts = [(i, place(), moment()) for i in range(600)]
    events = [(i, starts[i][1] if i % 7 == 0 else place(), starts[i][2] if i % 14 == 0 else moment()) for i in range(0, 600, 2)]
    schema = "id long, place int, ts timestamp_ntz"
    for seconds in (60, 100_000):
        got = following.next_events(spark.createDataFrame(starts, schema), spark.createDataFrame(events, schema), "id", "ts", ["place"], seconds)
        want = []
        for i, p, t in starts:
            after = min(((b, j) for j, q, b in events if q == p and b >= t and j != i), default=(None, None))
            want.append((i, p, t, after[1], after[0]))
        assert sorted(map(tuple, got.collect())) == want
