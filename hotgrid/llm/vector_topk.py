"""Exact top-k inner-product search with a vector-approximation file.

Vectors are packed into blocks. A block holds, for every vector, one small cell
number per dimension, and beside them the exact integers. A query first scans
the cell numbers, which bound its score with every vector from below and above.
It then reads exact vectors from the highest upper bound down, and stops as
soon as no bound left can reach the k-th score found. Every block returns its
own k best; a ranking over those few rows gives the result, so no query ever
gathers more than k rows from a block.

Vectors that are null, empty or hold null or non-finite components take no
part. Vectors of another length than the query's are not comparable and are
passed over. Equal scores rank by smaller id. A query never returns its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.sources import load_table

SCALE = 1024
CELLS = 64
K = 10
QUERIES_PER_BLOCK = 512
#: Exact vectors read at a time while the k-th score is still uncertain.
STEP = 32

_BLOCK = "size int, ids binary, exact binary, least binary, width binary, cells binary"


def _narrow(whole: np.ndarray) -> bytes:
    """Whole numbers in the smallest type that holds them all."""
    most = np.abs(whole).max()
    return whole.astype(np.int16 if most < 2**15 else np.int32 if most < 2**31 else np.float64).tobytes()


def _wide(raw: bytes, n: int, size: int) -> np.ndarray:
    """The ``n`` vectors of ``size`` components that :func:`_narrow` stored."""
    kind = {2: np.int16, 4: np.int32, 8: np.float64}[len(raw) // (n * size)]
    return np.frombuffer(raw, kind).reshape(n, size).astype(np.float64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector length in a batch: ids, exact integers and their cells."""
    for b in batches:
        lengths = np.array([len(v) for v in b["vector"].to_pylist()])
        for size in np.unique(lengths).tolist():
            own = b.filter(pa.array(lengths == size))
            exact = np.array(own["vector"].to_pylist(), np.float64).reshape(-1, size)
            least = exact.min(0)
            width = np.floor((exact.max(0) - least) / CELLS) + 1
            cells = ((exact - least) // width).astype(np.uint8)
            ids = np.array(own["vec_id"], np.int64)
            yield pa.RecordBatch.from_pylist([{
                "size": size, "ids": ids.tobytes(), "exact": _narrow(exact), "least": least.tobytes(),
                "width": width.tobytes(), "cells": cells.tobytes()}], own_schema())


def own_schema() -> pa.Schema:
    return pa.schema([("size", pa.int32()), *[(c, pa.binary()) for c in ("ids", "exact", "least", "width", "cells")]])


def best_in_block(
    query: np.ndarray, own_id: int, ids: np.ndarray, exact: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best vectors of a block, given bounds on every score."""
    open_ = np.flatnonzero(ids != own_id)
    if len(open_) > k:  # at least k scores reach the k-th lower bound
        open_ = open_[upper[open_] >= np.partition(lower[open_], -k)[-k]]
    open_ = open_[np.argsort(-upper[open_], kind="stable")]
    scores, read = np.empty(0), 0
    while read < len(open_) and (read < k or upper[open_[read]] >= np.partition(scores, -k)[-k]):
        scores = np.append(scores, exact[open_[read : read + STEP]] @ query)
        read += STEP
    found = open_[: len(scores)]
    best = np.lexsort((ids[found], -scores))[:k]
    return ids[found[best]], scores[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                d = r["size"]
                ids, query_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["q_ids"], np.int64)
                exact, queries = _wide(r["exact"], len(ids), d), _wide(r["q_exact"], len(query_ids), d)
                least, width = np.frombuffer(r["least"]), np.frombuffer(r["width"])
                cells = np.frombuffer(r["cells"], np.uint8).reshape(-1, d).astype(np.float64)
                # A component lies in [corner, corner + width - 1]; the side that counts depends on the query's sign.
                corner = (queries * width) @ cells.T + (queries @ least)[:, None]
                lower = corner + (np.minimum(queries, 0) @ (width - 1))[:, None]
                upper = corner + (np.maximum(queries, 0) @ (width - 1))[:, None]
                out = [best_in_block(q, i, ids, exact, lo, up, k)
                       for q, i, lo, up in zip(queries, query_ids.tolist(), lower, upper, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, [len(x) for x, _ in out])),
                    pa.array(np.concatenate([x for x, _ in out])),
                    pa.array(np.concatenate([s for _, s in out]).astype(np.int64)),
                ], ["query_id", "vec_id", "score"])
    return run


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down; unusable vectors left out."""
    x = F.col("embedding")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where("vec_id is not null").where(x.isNotNull() & (F.size(x) > 0) & usable).select(
        "vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("vector"))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Both inputs are (vec_id, vector) with whole-number components, small enough
    that inner products stay below 2^53, where sums of doubles are exact. Of
    queries with the same id, the one with the smallest vector is asked.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = vectors.mapInArrow(_pack, _BLOCK)
    n = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    asked = queries.repartition(n).mapInArrow(_pack, _BLOCK).select(
        F.col("size").alias("q_size"), F.col("ids").alias("q_ids"), F.col("exact").alias("q_exact"))
    # The stated queries meet all rows block by block. Every task takes a share of the blocks and all queries of their length.
    # Both sides are shuffled: a broadcast would gather the queries of all tasks in the driver.
    n_tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = asked.withColumn("q_task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1))))
    blocks = blocks.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(n_tasks)).cast("int"))
    meeting = blocks.join(asked.hint("merge"), (F.col("task") == F.col("q_task")) & (F.col("size") == F.col("q_size")))
    found = meeting.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every embedding whose id is divisible by 100: query_id, rank, vec_id, score."""
    vectors = whole_components(load_table(spark, tables_dir, "embeddings"))
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
