"""The k nearest neighbours of every point.

The map is cut into regions of few locations. Each region finds the neighbours
of its points among its own locations. A point whose neighbours may lie across
the border, because the circle around it that reaches the k-th one leaves the
region, then asks the other regions in that circle. A point that finds fewer than
k neighbours at home first learns from the regions' counts how far it must look. So
lone points look far and points in a crowd stay at home, and no two regions are
compared unless a circle joins them.

A location takes part once, however many points lie there, with the smallest ids:
no more can be neighbours of any one point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.boxes import adaptive_regions, overlap_join, region_cells
from hotgrid.operators.spatial import SALT_ROWS, salt_hot_keys

#: Locations in a region, unless they lie closer than 2**-MAX_LEVEL of the map.
REGION = 500
MAX_LEVEL = 24
#: Locations of one region that search at a time.
STEP = 1_000

_FOUND = "place long, x double, y double, near array<struct<distance: double, id: long>>"


def _search(who: pa.Table, among: pa.Table, k: int) -> pa.Table:
    """For every location in ``who``, the k nearest ids ``among`` others, by distance and then id."""
    ax, ay = among["x"].to_numpy(), among["y"].to_numpy()
    counts, ids = pc.list_value_length(among["ids"]).to_numpy(), pc.list_flatten(among["ids"]).to_numpy()
    first = np.cumsum(counts) - counts
    sizes, distances, found = [np.zeros(1, np.int64)], [], []
    for at in range(0, len(who), STEP):
        part = who.slice(at, STEP)
        dx, dy = part["x"].to_numpy()[:, None] - ax, part["y"].to_numpy()[:, None] - ay
        distance = np.sqrt(dx * dx + dy * dy)
        limit = np.partition(distance, k - 1, 1)[:, k - 1] if len(ax) > k else np.full(len(part), np.inf)
        row, place = np.nonzero(distance <= limit[:, None])
        # Every location stands for all its ids.
        each = np.repeat(np.arange(len(row)), counts[place])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(counts[place]) - counts[place], counts[place])
        own, d, i = row[each], distance[row, place][each], ids[first[place][each] + nth]
        order = np.lexsort((i, d, own))
        own, d, i = own[order], d[order], i[order]
        best = np.arange(len(own)) - np.searchsorted(own, own) < k
        sizes.append(np.bincount(own[best], minlength=len(part)))
        distances.append(d[best])
        found.append(i[best])
    near = pa.StructArray.from_arrays([pa.array(np.concatenate([*distances, np.empty(0)])), pa.array(np.concatenate([*found, np.empty(0, np.int64)]))], ["distance", "id"])
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), near)
    return pa.table({"place": who["place"], "x": who["x"], "y": who["y"], "near": lists})


def knn_join(points: DataFrame, key: str, k: int, region: int = REGION, salt_rows: int = SALT_ROWS) -> DataFrame:
    """(key, rank, neighbor_id, distance): for each row of ``points`` (key, x, y) the k other rows nearest to it.

    Ties go to the smaller id. Every row has k neighbours, or all others if there are fewer.
    """
    smallest = Window.partitionBy("x", "y").orderBy(key)
    most = k + 1  # one of them may be the point itself
    places = (
        points.select(key, "x", "y").withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= most)
        .groupBy("x", "y").agg(F.sort_array(F.collect_list(key)).alias("ids"))
    )
    edges = points.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "xy" for f in (F.min, F.max)]).first()
    if edges["min_x"] is None:
        return points.select(key, F.lit(1).alias("rank"), F.col(key).alias("neighbor_id"), F.lit(0.0).alias("distance")).where("false")
    # A square a little larger than the data: its upper edges belong to no region.
    size = 1.001 * max(edges["max_x"] - edges["min_x"], edges["max_y"] - edges["min_y"]) or 1.0
    box = (edges["min_x"], edges["min_y"], size, size)
    cells = region_cells(places, box, MAX_LEVEL).withColumn("place", F.xxhash64("x", "y")).checkpoint()
    regions = adaptive_regions(cells, max(region, most), MAX_LEVEL).where("n_points > 0").checkpoint()
    levels = [r["level"] for r in regions.select("level").distinct().collect()]
    side = F.lit(size) / F.pow(F.lit(2.0), F.col("level"))
    corners = {"xmin": box[0] + F.col("qx") * side, "ymin": box[1] + F.col("qy") * side}
    regions = regions.withColumn("region", F.xxhash64("level", "qx", "qy")).withColumns(corners).withColumns(
        {"xmax": F.col("xmin") + side, "ymax": F.col("ymin") + side})

    at_level = cells.withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels]))).select(
        "place", "x", "y", "ids", "level", F.expr(f"shiftright(qx, {MAX_LEVEL} - level)").alias("qx"), F.expr(f"shiftright(qy, {MAX_LEVEL} - level)").alias("qy"))
    homes = at_level.join(regions.select("level", "qx", "qy", "region", *corners, "xmax", "ymax"), ["level", "qx", "qy"]).checkpoint()
    own = homes.select("region", "place", "x", "y", "ids")
    at_home = own.groupBy("region").applyInArrow(lambda block: _search(block, block, most), _FOUND).checkpoint()

    # How far a point must look: to its last neighbour at home, or to where other regions surely hold enough.
    reach = at_home.select("place", "x", "y", F.when(F.size("near") == most, F.element_at("near", -1)["distance"]).alias("reach"))
    known = reach.where("reach is not null")
    lone = reach.where("reach is null").join(homes.select("place", side.alias("side")), "place")
    # The region above a lone point's own holds enough, unless there is none.
    lone = _circles(lone.withColumn("reach", 3 * F.col("side")))
    counted = overlap_join(lone, regions.select("region", *corners, "xmax", "ymax", "n_points"), "place", "region")
    farthest = F.sqrt(F.pow(F.greatest(F.abs(F.col("x") - F.col("r_xmin")), F.abs(F.col("x") - F.col("r_xmax"))), 2.0)
                      + F.pow(F.greatest(F.abs(F.col("y") - F.col("r_ymin")), F.abs(F.col("y") - F.col("r_ymax"))), 2.0))
    enough = Window.partitionBy("place").orderBy("farthest", "r_region")
    lone = (
        counted.withColumn("farthest", farthest).withColumn("seen", F.sum("r_n_points").over(enough))
        .groupBy("place", "x", "y").agg(F.coalesce(F.min(F.when(F.col("seen") >= most, F.col("farthest"))), F.max("reach")).alias("reach")))

    visits = overlap_join(
        _circles(known.unionByName(lone)).join(homes.select("place", F.col("region").alias("home"), *[F.col(c).alias(f"home_{c}") for c in ("xmin", "ymin", "xmax", "ymax")]), "place")
        .where("xmin <= home_xmin or ymin <= home_ymin or xmax >= home_xmax or ymax >= home_ymax")
        .select("place", "x", "y", "home", "reach", "xmin", "ymin", "xmax", "ymax"),
        regions.select("region", *corners, "xmax", "ymax"), "place", "region")
    gap_x = F.greatest(F.col("r_xmin") - F.col("x"), F.col("x") - F.col("r_xmax"), F.lit(0.0))
    gap_y = F.greatest(F.col("r_ymin") - F.col("y"), F.col("y") - F.col("r_ymax"), F.lit(0.0))
    visits = visits.where((F.col("home") != F.col("r_region")) & (F.sqrt(gap_x * gap_x + gap_y * gap_y) <= F.col("reach") * (1 + 1e-9) + 1e-12)).select(
        F.col("r_region").alias("region"), "place", "x", "y")
    abroad = visits.groupBy("region").cogroup(own.groupBy("region")).applyInArrow(lambda who, block: _search(who, block, most), _FOUND)

    found = at_home.unionByName(abroad).groupBy("x", "y").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, most).alias("near"))
    rows, found, keys = salt_hot_keys(points.select(key, "x", "y"), found, ["x", "y"], salt_rows)
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col(key)), 1, k)
    return rows.join(found, keys).select(key, F.posexplode(others)).select(
        key, (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("neighbor_id"), F.col("col.distance").alias("distance"))


def _circles(places: DataFrame) -> DataFrame:
    """Append the box around each circle of radius ``reach``."""
    pad = F.col("reach") * (1 + 1e-9) + 1e-12
    return places.select("place", "x", "y", "reach", (F.col("x") - pad).alias("xmin"), (F.col("y") - pad).alias("ymin"),
                         (F.col("x") + pad).alias("xmax"), (F.col("y") + pad).alias("ymax"))
