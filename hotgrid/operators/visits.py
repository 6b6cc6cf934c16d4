"""Where a walker ends up who moves from place to place for a long time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the moves that follow the observed ones; the others go anywhere.
FOLLOW = 0.85
#: Moves in one Spark job, between two looks at the change.
STEPS = 4


def visit_shares(places: DataFrame, moves: DataFrame, follow: float = FOLLOW, tolerance: float = 1e-10, steps: int = STEPS) -> DataFrame:
    """(place, share): the long-run share of moves that end in each place.

    ``places`` has place, unique, and weight, above 0. ``moves`` has src, dst, both of them places, and n, above 0.
    With probability ``follow`` a walker leaves a place as the moves seen from there did; otherwise, and always where none
    were seen, it goes to any place by weight.

    A place's visits are its jumps from anywhere plus those passed on by other places: one join and one sum a step, over
    pairs of places. What places without moves lose is made up for after every job by scaling all visits alike, so that the
    steps needed depend on how fast walkers mix, not on those places. Ends when no share changes by more than ``tolerance`` of itself.
    """
    total = places.agg(F.sum("weight")).first()[0]
    if total is None:
        return places.select("place", F.lit(0.0).alias("share"))
    left = moves.groupBy("src").agg(F.sum("n").alias("left"))
    moves = moves.join(left, "src").select("src", "dst", (F.col("n") / F.col("left") * follow).alias("passed")).checkpoint()
    places = places.join(left, places["place"] == left["src"], "left").select(
        "place", (F.col("weight") / total).alias("jumps"), F.col("left").isNotNull().alias("leads_on")).checkpoint()
    jumps = places.select("place", F.col("jumps").alias("visits"))

    visits = jumps
    while True:
        after = visits
        for _ in range(steps):
            passed = moves.join(after.withColumnRenamed("place", "src"), "src").select(
                F.col("dst").alias("place"), (F.col("passed") * F.col("visits")).alias("visits"))
            after = passed.unionByName(jumps).groupBy("place").agg(F.sum("visits").alias("visits"))
        after = after.join(visits.withColumnRenamed("visits", "before"), "place").join(places, "place").checkpoint()
        every, passing = after.agg(F.sum("visits"), F.sum(F.when(F.col("leads_on"), F.col("visits")).otherwise(0.0))).first()
        scale = 1 / (every - follow * passing)  # now the jumps sum to 1, as they must
        change = after.agg(F.max(F.abs(F.col("visits") * scale / F.col("before") - 1))).first()[0]
        if change <= tolerance:
            return after.select("place", (F.col("visits") / every).alias("share"))
        visits = after.select("place", (F.col("visits") * scale).alias("visits"))
