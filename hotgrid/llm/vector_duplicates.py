"""Near-duplicate embeddings: every vector is compared with all others of its label.

The vectors of a label are dealt out into blocks of bounded size, and every two
blocks meet in one task, so a label of any size spreads over the cluster and no
link is missed. A task returns the number of links of each vector, and of the
links themselves only what holds the linked vectors together: one per vector,
however many near-identical vectors there are. Those are united into components.

The number of comparisons grows with the square of a label's size. Orderings by
random hashes need fewer, but lose more and more links as a label grows.

Vectors that are null, empty, zero or hold null or non-finite components, and
those with a null label or id, have no links and form their own component.
Vectors of different length are never linked. Rows that repeat an id share
its component and count as other vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.components import connected_components
from hotgrid.operators.spatial import salt_hot_keys
from hotgrid.sources import load_table

MIN_COSINE = 0.93
#: Vectors in a block, on average. Each vector is sent once for every block of its label.
BLOCK = 8192
#: Vectors of a block compared at a time with all of another.
STRIP = 256


def _units(column: pa.Array | pd.Series, size: int) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    x = np.array([np.frombuffer(v, np.float64) for v in column]).reshape(-1, size)
    x = x / np.abs(x).max(1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _to_binary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        vectors = [np.array(v, np.float64) for v in b["embedding"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            b["vec_id"], b["label"], pa.array([len(v) for v in vectors], pa.int32()),
            pa.array([v.tobytes() for v in vectors], pa.binary())], ["vec_id", "label", "size", "vector"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, size, vector): rows that can have links, the vector as bytes of doubles."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where("vec_id is not null and label is not null").where(
        x.isNotNull() & finite & F.exists(x, lambda c: c != 0)
    ).select("vec_id", F.col("label").cast("string").alias("label"), "embedding").mapInArrow(
        _to_binary, "vec_id long, label string, size int, vector binary")


def merge_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare_blocks(min_cosine: float):
    """Links of the vectors of two blocks, or within one: their number for each row, and a vector it is united with."""

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values("own", ignore_index=True)
        units, ids = _units(pair["vector"], int(pair["size"].iloc[0])), pair["vec_id"].to_numpy()
        one_block = pair["i"].iloc[0] == pair["j"].iloc[0]
        first = len(pair) if one_block else int((pair["own"] == pair["i"]).sum())
        others = 0 if one_block else first
        n, root = np.zeros(len(pair), np.int64), np.arange(len(pair))
        for start in range(0, first, STRIP):
            strip = np.arange(start, min(start + STRIP, first))
            linked = units[strip] @ units[others:].T >= min_cosine
            if one_block:
                linked[strip - start, strip] = False
            else:
                n[others:] += linked.sum(0)
            n[strip] += linked.sum(1)
            a, b = np.nonzero(linked)
            a, b = root[a + start], root[b + others]
            apart = a != b
            if apart.any():
                root = merge_links(len(pair), a[apart], b[apart])[root]
        found = np.flatnonzero(n)
        return pd.DataFrame({"row": pair["row"].to_numpy()[found], "n": n[found], "src": ids[found], "dst": ids[root[found]]})
    return run


def compare_all(usable: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """(row, n, src, dst) for every linked row of ``usable`` and each pair of blocks that it has links in.

    ``n``: its links there; ``src``: its vec_id; ``dst``: a vec_id of the same component.
    """
    blocks = usable.groupBy("label", "size").agg(F.ceil(F.count("vec_id") / block).cast("int").alias("blocks"))
    many, few, keys = salt_hot_keys(usable, blocks, ["label", "size"])
    dealt = many.join(few, keys).withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")).select(
        "row", "vec_id", "label", "size", "vector", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).groupBy(
        "label", "size", "i", "j").applyInPandas(_compare_blocks(min_cosine), "row long, n long, src long, dst long")


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    ``n_links``: other vectors of the same label with at least ``min_cosine``;
    ``component_id``: smallest vec_id reachable over links; ``kept``: the row
    represents its component.
    """
    usable = usable_vectors(vectors).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = compare_all(usable, min_cosine, block).checkpoint()
    components = connected_components(found.select("src", "dst")).withColumnRenamed("node", "vec_id")
    counted = found.groupBy("row").agg(F.first("src").alias("vec_id"), F.sum("n").alias("n_links")).groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"))
    return vectors.select("vec_id").join(counted, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of a label: vec_id, n_links, component_id, kept."""
    return link_vectors(load_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
