"""Spatial filters and joins: edge cases and agreement with brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotgrid.operators import spatial as sp
from hotgrid.operators.ordering import max_before


def _points(spark, rows, id_col="point_id"):
    return spark.createDataFrame(rows, f"{id_col} long, x double, y double")


def _rects(spark, rows):
    return spark.createDataFrame(rows, "box_id long, xmin double, ymin double, xmax double, ymax double")


def test_closed_rectangle_and_corner_order(spark):
    pts = _points(spark, [(1, 0.0, 0.0), (2, 2.0, 1.0), (3, 1.0, 1.0), (4, 2.000001, 1.0)])
    got = {r.point_id for r in sp.range_query(pts, (0.0, 0.0, 2.0, 2.0)).collect()}
    assert got == {1, 2, 3}


def test_zero_size_rectangle(spark):
    pts = _points(spark, [(1, 1.0, 1.0), (2, 1.0, 1.0000001)])
    boxes = _rects(spark, [(7, 1.0, 1.0, 1.0, 1.0)])
    got = [(r.box_id, r.point_id) for r in sp.range_join(boxes, pts).collect()]
    assert got == [(7, 1)]


def test_inclusive_distance(spark):
    pts = _points(spark, [(1, 3.0, 4.0)])
    assert sp.distance_query(pts, (0.0, 0.0), 5.0).count() == 1
    assert sp.distance_query(pts, (0.0, 0.0), 4.999999).count() == 0
    assert sp.distance_query(pts, (0.0, 0.0), -1.0).count() == 0


def test_self_join_counts(spark):
    pts = _points(spark, [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 3.0, 4.0)])
    assert sp.distance_join(pts, pts, 0.0).count() == 5
    assert sp.distance_join(pts, pts, 5.0).count() == 9
    assert sp.distance_join(pts, pts, -1.0).count() == 0


def test_bucket_padding(spark):
    a = _points(spark, [(1, -1e-20, 0.0)])
    b = _points(spark, [(2, 0.1, 0.0)])
    assert sp.distance_join(a, b, 0.1).count() == 1
    assert sp.distance_join(a, b, 0.1, broadcast_max_rows=0).count() == 1


def _brute_range(points, rects):
    return sorted((r[0], p[0]) for r in rects for p in points
                  if r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4])


def _brute_distance(points, d):
    return sorted((a[0], b[0]) for a in points for b in points
                  if math.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) <= d)


def _random_points(rng, n, hot=None):
    rows = []
    for i in range(n):
        if hot is not None and i % 3 == 0:
            x, y = hot  # a third of the rows on one location
        else:
            x, y = round(rng.uniform(-1, 1), 3), round(rng.uniform(-1, 1), 3)
        rows.append((i, x, y))
    return rows


def _random_rects(rng, n):
    rows = []
    for i in range(n):
        x, y = rng.uniform(-1, 1), rng.uniform(-1, 1)
        w = rng.choice([0.0, 0.01, 0.05, 0.2, 1.5])  # zero size up to a huge box
        h = rng.choice([0.0, 0.02, 0.1, 0.3])
        rows.append((1000 + i, x, y, x + w, y + h))
    return rows


def test_range_join_matches_brute_force(spark):
    rng = random.Random(7)
    points = _random_points(rng, 400, hot=(0.1, 0.1))
    rects = _random_rects(rng, 60) + [(5000, 0.1, 0.1, 0.1, 0.1)]
    want = _brute_range(points, rects)
    pdf, rdf = _points(spark, points), _rects(spark, rects)
    for cell in (None, 0.01, 0.3):
        for limit in (sp.BROADCAST_MAX_ROWS, 0):
            got = sorted((r.box_id, r.point_id) for r in
                         sp.range_join(rdf, pdf, cell_size=cell, broadcast_max_rows=limit).collect())
            assert got == want, (cell, limit)


def test_range_counts_match_brute_force(spark):
    rng = random.Random(11)
    points = _random_points(rng, 300, hot=(0.2, -0.2))
    rects = _random_rects(rng, 40)
    pairs = _brute_range(points, rects)
    pdf, rdf = _points(spark, points), _rects(spark, rects)
    want_box = {}
    for b, _ in pairs:
        want_box[b] = want_box.get(b, 0) + 1
    for limit in (sp.BROADCAST_MAX_ROWS, 0):
        got = {r.box_id: r.n_points for r in
               sp.count_points_in_rects(rdf, pdf, "box_id", broadcast_max_rows=limit).collect()}
        assert got == want_box
    want_pt = {}
    for _, p in pairs:
        want_pt[p] = want_pt.get(p, 0) + 1
    got = {r.point_id: r.n_rects for r in sp.count_rects_over_points(pdf, rdf, "point_id").collect()}
    assert got == want_pt
    inside = len({p for _, p in pairs})
    row = sp.count_points_in_any_rect(rdf, pdf).first()
    assert (row.n_points, row.n_inside) == (len(points), inside)


def test_distance_join_matches_brute_force(spark):
    rng = random.Random(3)
    points = _random_points(rng, 250, hot=(0.5, 0.5))
    pdf = _points(spark, points)
    for d in (0.0, 0.05, 0.3):
        want = _brute_distance(points, d)
        for limit in (sp.BROADCAST_MAX_ROWS, 0):
            got = sorted((r.point_id, r.point_id_right) for r in
                         sp.distance_join(pdf, pdf, d, broadcast_max_rows=limit).collect())
            assert got == want, (d, limit)
        assert sp.count_pairs_within(pdf, pdf, d).first().n_pairs == len(want)


def test_join_keeps_payload_and_suffixes(spark):
    a = spark.createDataFrame([(1, 0.0, 0.0, "a")], "id long, x double, y double, tag string")
    joined = sp.distance_join(a, a, 1.0)
    assert joined.columns == ["id", "x", "y", "tag", "id_right", "x_right", "y_right", "tag_right"]
    assert joined.where(F.col("tag_right") == "a").count() == 1


def test_salted_shuffle_joins_match_brute_force(spark):
    rng = random.Random(5)
    points = _random_points(rng, 300, hot=(0.25, 0.25))
    rects = _random_rects(rng, 30) + [(7000, 0.2, 0.2, 0.3, 0.3)]
    pdf, rdf = _points(spark, points), _rects(spark, rects)
    got = sorted((r.box_id, r.point_id) for r in
                 sp.range_join(rdf, pdf, broadcast_max_rows=0, salt_rows=10).collect())
    assert got == _brute_range(points, rects)
    got = sorted((r.point_id, r.point_id_right) for r in
                 sp.distance_join(pdf, pdf, 0.05, broadcast_max_rows=0, salt_rows=10).collect())
    assert got == _brute_distance(points, 0.05)


def test_shuffled_range_join_copies_points_for_few_levels(spark):
    rng = random.Random(21)
    points = [(i // 2, *spot) for i, spot in enumerate((rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(400))]
    rects = []
    for i in range(300):
        x, y, w = rng.uniform(-5, 5), rng.uniform(-5, 5), 3.0 if i < 5 else 0.2
        rects.append((i, x, y, x + w, y + w))
    rects += [rects[0], (900, -1e300, -1e300, 1e300, 1e300), (901, 0.5, 0.5, 0.5, 0.5)]
    boxes, pts = _rects(spark, rects), _points(spark, [*points, (901, 0.5, 0.5), (902, None, 0.5)])
    plan = sp.plan_levels(boxes)
    merged = sp.merge_levels(plan)
    assert len(plan.levels) == 3 and merged.levels == (plan.levels[0], plan.levels[-1])  # the huge one stays apart
    assert sp.point_buckets(pts, merged).count() == 2 * pts.count()
    got = sorted((r.box_id, r.point_id) for r in sp.range_join(boxes, pts, broadcast_max_rows=0).collect())
    assert got == _brute_range([*points, (901, 0.5, 0.5)], rects)


def test_counts_zones_and_text_order(spark):
    pts = _points(spark, [(1, 1.0, 1.0)])
    zones = spark.createDataFrame(
        [(1, "0,0,2,2", 0.0, 0.0, 2.0, 2.0), (2, "0,0,2,2", 0.0, 0.0, 2.0, 2.0), (3, "5,5,6,6", 5.0, 5.0, 6.0, 6.0)],
        "zone_id long, rectangle string, xmin double, ymin double, xmax double, ymax double")
    assert [tuple(r) for r in sp.hot_zones(pts, zones).collect()] == [("0,0,2,2", 2)]
    assert [tuple(r) for r in sp.hot_zones(pts, zones, include_empty=True).collect()] == [("0,0,2,2", 2), ("5,5,6,6", 0)]
    texts = spark.createDataFrame(
        [(1, "-74.1,40.6,-73.0,40.8", -74.1, 40.6, -73.0, 40.8), (2, "-73.9,40.6,-73.0,40.8", -73.9, 40.6, -73.0, 40.8)],
        "zone_id long, rectangle string, xmin double, ymin double, xmax double, ymax double")
    inside = _points(spark, [(1, -73.5, 40.7)])
    assert [r.rectangle for r in sp.hot_zones(inside, texts).collect()] == ["-73.9,40.6,-73.0,40.8",
                                                                            "-74.1,40.6,-73.0,40.8"]
    assert [tuple(r) for r in sp.count_matches(inside, "rangequery").collect()] == [("rangequery", 1)]


def test_number_rows_is_consecutive_in_order(spark):
    from hotgrid.operators.ordering import number_rows

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(9)
    rows = number_rows(df, ["k"], "n").collect()
    assert sorted((r.n, r.k) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_point_clusters_match_brute_force(spark, scratch):
    from hotgrid.plans.spatial import point_clusters

    rng = random.Random(13)  # made-up clustered points, plus a repeated location and an unreadable row
    rows, pid = [], 1
    for cx, cy in [(0.0, 0.0), (0.3, 0.3), (1.0, -1.0)]:
        for _ in range(60):
            rows.append((pid, f"{cx + rng.uniform(-0.02, 0.02):.6f},{cy + rng.uniform(-0.02, 0.02):.6f}"))
            pid += 1
    rows += [(pid, "0.000000,0.000000"), (pid + 1, "0.000000,0.000000"), (pid + 2, "bad")]
    spark.createDataFrame(rows, "point_id long, location string").write.mode("overwrite").parquet(
        f"{scratch}/area_points.parquet")
    pts = [(i, *map(float, t.split(","))) for i, t in rows if t != "bad"]
    for d in (0.0, 0.003, 0.01):
        parent = {i: i for i, _, _ in pts}

        def find(a):
            while parent[a] != a:
                parent[a] = parent[parent[a]]
                a = parent[a]
            return a

        for i, ax, ay in pts:
            for j, bx, by in pts:
                if math.sqrt((ax - bx) ** 2 + (ay - by) ** 2) <= d:
                    ra, rb = find(i), find(j)
                    parent[max(ra, rb)] = min(ra, rb)
        roots = {i: find(i) for i, _, _ in pts}
        members = {}
        for i, r in roots.items():
            members.setdefault(r, []).append(i)
        want = {i: (min(members[r]), len(members[r])) for i, r in roots.items()}
        for salt_rows in (2_000_000, 25) if d == 0.01 else (2_000_000,):  # whole cells and clusters, then split ones
            got = {r.point_id: (r.cluster_id, r.cluster_size) for r in point_clusters(spark, scratch, d, salt_rows).collect()}
            assert got == want, (d, salt_rows)


def test_max_before_matches_brute_force(spark):
    from hotgrid.operators.ordering import max_before

    rng = random.Random(17)
    rows = [(rng.randint(0, 300), rng.randint(0, 10_000)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "t long, v long").repartition(7)
    got = sorted((r.t, r.v, r.m) for r in max_before(df, "t", "v", "m").collect())
    want = sorted((t, v, max((w for s, w in rows if s < t), default=None)) for t, v in rows)
    assert got == want


def test_large_boxes_are_counted_by_cells(spark):
    """A box over all points, boxes of every size, and a location with a third of all points."""
    rng = random.Random(12)
    points = [(i, rng.gauss(0, 3), rng.gauss(0, 3)) for i in range(1500)] + [(i, 0.5, 0.5) for i in range(1500, 2250)]
    rects = [(-1, -99.0, -99.0, 99.0, 99.0), (-2, 0.5, 0.5, 0.5, 0.5), (-3, -40.0, 0.5, 40.0, 90.0)]
    for i in range(300):
        x, y, w = rng.gauss(0, 3), rng.gauss(0, 3), rng.choice([0.05, 0.05, 0.05, 1, 20]) * rng.random()
        rects.append((i, x, y, x + w, y + w))
    pairs = _brute_range(points, rects)
    pts, boxes = _points(spark, points), _rects(spark, rects)
    for salt in (50, sp.SALT_ROWS):
        inside = {r.box_id: r.n_points for r in sp.count_points_in_rects(boxes, pts, "box_id", salt_rows=salt, few_large=0).collect()}
        over = {r.point_id: r.n_rects for r in sp.count_rects_over_points(pts, boxes, "point_id", salt_rows=salt, few_large=0).collect()}
        assert inside == Counter(b for b, _ in pairs) and over == Counter(p for _, p in pairs)

    plan = sp.plan_levels(boxes)
    locations = pts.groupBy("x", "y").agg(F.count("*").alias("_hg_w"))
    located = sp.point_buckets(locations, sp.replace(plan, levels=tuple(range(len(plan.widths)))))
    largest = sp.cover_cells(boxes.where("box_id = -1"), located, plan).collect()
    assert sum(r._hg_total for r in largest) == len(points)
    assert sum(r._hg_total for r in largest if not r._hg_whole) < 0.1 * len(points)  # only these are tested


@pytest.mark.parametrize("d", [0.0, 0.05, 1.0, 50.0])
def test_pairs_counted_in_runs_match_brute_force(spark, d):
    rng = np.random.default_rng(8)
    spots = np.round(np.concatenate([rng.normal(0, 0.3, (250, 2)), rng.uniform(-20, 20, (150, 2))]), 2)
    spots = np.concatenate([spots, spots[:40]])  # repeated locations
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in spots], "x double, y double")
    gaps = spots[:, None] - spots[None]
    want = int((np.sqrt(gaps[..., 0] ** 2 + gaps[..., 1] ** 2) <= d).sum())
    assert sp.count_pairs_within(pts, pts, d, tile_locations=60, compared=0).first().n_pairs == want


def test_many_rows_joined_with_themselves_are_shuffled(spark):
    pts = spark.range(sp.SELF_BROADCAST_ROWS + 1).select("id", (F.col("id") / 7).alias("x"), F.lit(0.0).alias("y"))
    joined = sp.distance_join(pts, pts, 0.01)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == pts.count()


def test_earlier_maximum_does_not_join_the_rows_again(spark):
    rows = spark.createDataFrame([(1, 5), (1, 9), (2, 3), (3, 1)], "k long, v long")
    found = max_before(rows, "k", "v", "prior")
    assert "hashpartitioning(k" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.k, r.v, r.prior) for r in found.collect() if r.prior) == [(2, 3, 9), (3, 1, 9)]
