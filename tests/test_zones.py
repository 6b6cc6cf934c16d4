"""Covered area, outlines, long-run visits, stored sketches and forecasts against brute force."""

import datetime as dt
import random

import numpy as np
import pytest

from hotgrid.operators import coverage, demand, hulls, sketches, visits
from hotgrid.plans import inputs, spatial, zones


def test_covered_area_counts_every_place_once(spark):
    """Whole-number boxes, so that covered unit squares can be counted: many strips, nested, touching, repeated and flat ones."""
    rng = random.Random(5)
    rows = []
    for _ in range(250):
        x, y = rng.randrange(200), rng.randrange(200)
        w, h = rng.choice([(rng.randrange(6), rng.randrange(6)), (60, 1), (1, 60)])
        rows.append((x, y, x + w, y + h))
    rows += [(300, 300, 340, 340)] * 40 + [(301 + i, 301 + i, 339 - i, 339 - i) for i in range(15)] + [(340, 300, 350, 340)]
    squares = {(x, y) for a, b, c, d in rows for x in range(a, c) for y in range(b, d)}
    boxes = spark.createDataFrame([tuple(map(float, r)) for r in rows], "xmin double, ymin double, xmax double, ymax double")
    assert coverage.covered_area(boxes, leaf=30) == len(squares)
    assert coverage.covered_area(boxes) == len(squares)
    assert coverage.covered_area(boxes.where("xmin = xmax")) == 0


def _plain_corners(points):
    """Ends of every line with all points on its left or between its ends."""
    points = set(points)
    if len(points) == 1:
        return points
    ends = set()
    for a in points:
        for b in points - {a}:
            turns = [((b[0] - a[0]) * (q[1] - a[1]) - (b[1] - a[1]) * (q[0] - a[0]), q) for q in points]
            if all(t > 0 or t == 0 and min(a, b) <= q <= max(a, b) for t, q in turns):
                ends |= {a, b}
    return ends


def test_outlines_of_groups(spark, monkeypatch):
    monkeypatch.setattr(hulls, "MERGED_TASKS", 2)
    rng = random.Random(6)
    groups = {"one": [(3, 4)] * 5, "line": [(i, 2 * i) for i in range(9)], "two": [(1, 1), (1, 0)]}
    groups |= {f"cloud {i}": [(rng.randrange(12), rng.randrange(12)) for _ in range(40)] for i in range(4)}
    rows = [(k, float(x), float(y)) for k, g in groups.items() for x, y in g]
    rng.shuffle(rows)
    got = {r["k"]: r for r in hulls.convex_outlines(spark.createDataFrame(rows, "k string, x double, y double").repartition(7), "k").collect()}
    assert got.keys() == groups.keys()
    for k, points in groups.items():
        outline = [(p["x"], p["y"]) for p in got[k]["outline"]]
        assert got[k]["n_points"] == len(points) and len(outline) == len(set(outline))
        assert set(outline) == _plain_corners(points) and outline[0] == min(points)
        area = sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(outline, outline[1:] + outline[:1])) / 2
        assert got[k]["area"] == pytest.approx(area) and area >= 0


def _solved(n, counts, weights, follow=0.85):
    jump = weights / weights.sum()
    step = np.array([follow * row / row.sum() + (1 - follow) * jump if row.sum() else jump for row in counts])
    share = np.linalg.solve(np.vstack([(step.T - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])
    return share


def test_visit_shares_solve_the_walk(spark):
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 9, (12, 12)) * (rng.random((12, 12)) < 0.3)
    counts[[2, 7]] = 0  # places that nobody was seen to leave
    weights = rng.integers(1, 4, 12)
    places = spark.createDataFrame([(i, int(w)) for i, w in enumerate(weights)], "place int, weight int")
    moves = spark.createDataFrame([(i, j, n) for i, row in enumerate(counts.tolist()) for j, n in enumerate(row) if n], "src int, dst int, n int")
    got = dict(map(tuple, visits.visit_shares(places, moves).collect()))
    assert [got[i] for i in range(12)] == pytest.approx(_solved(12, counts, weights), rel=1e-8)
    alone = dict(map(tuple, visits.visit_shares(places, moves.limit(0)).collect()))
    assert [alone[i] for i in range(12)] == pytest.approx(weights / weights.sum())
    assert visits.visit_shares(places.limit(0), moves.limit(0)).isEmpty()


def test_zone_rank_over_zone_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ids = sorted(r[0] for r in inputs.zones(spark, folder).select("zone_id").collect())
    at = {z: i for i, z in enumerate(ids)}
    counts = np.zeros((len(ids), len(ids)))
    for a, b, n in spatial.zone_flows(spark, folder).collect():
        counts[at[a], at[b]] = n
    got = dict(map(tuple, zones.zone_rank(spark, folder).collect()))
    assert [got[z] for z in ids] == pytest.approx(_solved(len(ids), counts, np.ones(len(ids))), rel=1e-7)


def test_sketches_of_any_days_and_late_events(spark, scratch):
    path, day = f"{scratch}/sketches", dt.date(2009, 1, 1)
    rows = [("a" if i % 3 else "b", day + dt.timedelta(days=i % 5), i % 4000) for i in range(20_000)]
    events = spark.createDataFrame(rows, "zone string, day date, trip long")
    late = [("b", day, 9_999_999)]
    for batch in (events, events, spark.createDataFrame(late, events.schema)):
        sketches.add_daily_sketches(batch, "zone", "day", "trip", path)
    stored = spark.read.schema("key string, sketch binary, day date").parquet(path)
    for first, last in ((0, 4), (0, 0), (2, 3)):
        first, last = day + dt.timedelta(days=first), day + dt.timedelta(days=last)
        each, together = sketches.distinct_between(stored, first, last)
        inside = [r for r in rows + late if first <= r[1] <= last]
        assert dict(map(tuple, each.collect())) == {z: pytest.approx(len({t for y, _, t in inside if y == z}), rel=0.05) for z in "ab"}
        assert together.first()[0] == pytest.approx(len({t for *_, t in inside}), rel=0.05)
    each, together = sketches.distinct_between(stored, dt.date(2010, 1, 1), dt.date(2010, 1, 2))
    assert each.isEmpty() and together.first()[0] == 0


def test_forecast_follows_the_week_and_ignores_what_comes_later(spark):
    start = dt.datetime(2009, 3, 2)
    history = [(k, start - dt.timedelta(hours=h), n) for h in range(1, 6 * 168 + 1) for k, n in (("busy", 900 if (start - dt.timedelta(hours=h)).hour == 8 else 90),) ]
    history += [("rare", start - dt.timedelta(hours=16), 1), ("busy", start - dt.timedelta(days=300), 10**6)]
    keys = spark.createDataFrame([("busy",), ("rare",), ("never",)], "k string")
    schema = "k string, hour_start timestamp_ntz, n_points long"

    def forecast(rows):
        found = demand.weekly_forecast(keys, spark.createDataFrame(rows, schema), "k", dt.date(2009, 1, 19), start.date()).collect()
        assert len(found) == 3 * 168
        return {(r["k"], r["hour_start"]): (r["n_points"], r["forecast"]) for r in found}

    before = forecast(history)
    after = forecast(history + [("never", start, 7), ("busy", start + dt.timedelta(hours=167), 3), ("busy", start + dt.timedelta(hours=168), 5)])
    assert {k: f for k, (_, f) in before.items()} == {k: f for k, (_, f) in after.items()}
    assert sum(n for n, _ in before.values()) == 0 and sum(n for n, _ in after.values()) == 10
    assert before["busy", start + dt.timedelta(hours=8)][1] == pytest.approx(900) and before["busy", start][1] == pytest.approx(90)
    rare = [before["rare", start + dt.timedelta(hours=h)][1] for h in (7, 8)]
    assert 0 < rare[0] < rare[1] < 0.1 and before["never", start][1] == 0


def test_zone_jobs_over_the_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    pairs = spatial.zone_trip_pairs(spark, folder).groupBy("zone_id").count()
    outlines = zones.zone_pickup_hulls(spark, folder)
    assert sorted(map(tuple, outlines.select("zone_id", "n_points").collect())) == sorted(map(tuple, pairs.collect()))

    got = zones.zone_demand_forecast(spark, folder).toPandas()
    hours = (zones.FORECAST_START - zones.HISTORY_START).days * 24
    daily = spatial.zone_daily_counts(spark, folder).toPandas().merge(inputs.zones(spark, folder).groupBy("rectangle").count().toPandas())
    daily["n"] = daily["n_points"] / daily["count"]  # a text on two rows counts twice there
    past = daily[(daily["pickup_date"] >= zones.HISTORY_START) & (daily["pickup_date"] < zones.FORECAST_START)]
    mean = got["rectangle"].map(past.groupby("rectangle")["n"].sum() / hours).fillna(0)
    assert got["n_points"].sum() == daily[(daily["pickup_date"] >= zones.FORECAST_START) & (daily["pickup_date"] < dt.date(2009, 4, 1))]["n"].sum()
    assert ((got["forecast"] - got["n_points"]) ** 2).sum() < ((mean - got["n_points"]) ** 2).sum()

    found = {r[0]: r[1] for r in zones.distinct_trip_sketches(spark, folder, path=f"{scratch}/trips").collect()}
    trips = inputs.trips(spark, folder).where(f"to_date(pickup_ts) between '{zones.SKETCH_DAYS[0]}' and '{zones.SKETCH_DAYS[1]}'")
    held = spatial.sp.range_join(inputs.zones(spark, folder).select("rectangle", "xmin", "ymin", "xmax", "ymax"), trips).select("rectangle", "trip_id").toPandas()
    assert {k: v for k, v in found.items() if k != "all"} == {k: pytest.approx(v, rel=0.05) for k, v in held.groupby("rectangle")["trip_id"].nunique().items()}
    assert found["all"] == pytest.approx(held["trip_id"].nunique(), rel=0.05)
