"""A Merkle manifest of a document table: one root, and a proof for every row.

Each row is a leaf. The leaves of a source stand in order of their ids, and
every three neighbours become one node of the next level until one is left, the
source's subroot. The subroots, in order of their sources, become the root of
the table in the same way. A row's proof lists the digests that stood left and
right of its own on the way up, so whoever holds the root can check a single
row without the others.

Nodes carry the interval of leaf ranks that they cover. ``LEVELS`` levels form a
bucket: a node and its ancestors within the bucket lie in the same block of
``FAN ** LEVELS`` nodes, so joining nodes and the block above them on that block
attaches all ancestors at once. The siblings of a node are what its parent's
interval holds besides its own. A block has a fixed size, so a source may hold
any share of the rows.

Rows without a source form a source of their own, which comes first; so does a
row without an id within its source. Repeated rows are leaves of their own.
Null, empty and very long texts are digested like any other, and a table
without rows has no result. Columns other than those named are left out.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

FAN = 3
#: Levels in a bucket; a block has FAN ** LEVELS nodes.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: One step up: the digests to the left of a node's own, joined, and those to the right.
_PROOF = "array<struct<left: string, right: string>>"


def digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's level to the root's, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _climb(block: pa.Table, width: int, levels: int) -> list[list[tuple[int, int, str]]]:
    """All levels (low, high, digest) over neighbouring nodes of one block, up to the block's top or the tree's."""
    size = block["size"][0].as_py()
    level = [(lo, min(lo + width, size), d) for lo, d in zip(block["lo"].to_pylist(), block["digest"].to_pylist(), strict=True)]
    found = [level]
    while len(found) <= levels and level[0][:2] != (0, size):
        runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
        level = [(run[0][0], run[-1][1], sha256("".join(n[2] for n in run).encode()).hexdigest()) for run in runs]
        found.append(level)
    return found


def _block(width: int, levels: int) -> Column:
    return F.floor(F.col("lo") / (width * FAN**levels))


def _tops(nodes: DataFrame, width: int, levels: int) -> DataFrame:
    """The top node of every block of ``nodes``: tree, lo, size, digest."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("lo")
        return block.slice(0, 1).set_column(3, "digest", pa.array([_climb(block, width, levels)[-1][0][2]]))

    nodes = nodes.select("tree", "lo", "size", "digest")
    return nodes.groupBy("tree", _block(width, levels)).applyInArrow(top, nodes.schema).checkpoint()


def _attach(nodes: DataFrame, above: DataFrame, width: int, levels: int) -> DataFrame:
    """Append subroot, root and proof to ``nodes``; ``above`` has them for the top of every block."""

    def join(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("lo")
        # Each level's siblings: the parent's interval without the node's own.
        left, right, places, first = [], [], [], 0
        own = np.arange(len(block))
        for level in _climb(block, width, levels)[:-1]:
            for i, node in enumerate(level):
                parent = level[i - i % FAN : i - i % FAN + FAN]
                left.append("".join(n[2] for n in parent if n[1] <= node[0]))
                right.append("".join(n[2] for n in parent if n[0] >= node[1]))
            places.append(first + own)
            own, first = own // FAN, first + len(level)
        rest = top["proof"][0].as_py()
        left += [s["left"] for s in rest]
        right += [s["right"] for s in rest]
        places += [np.full(len(block), first + k) for k in range(len(rest))]
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        chosen = np.stack(places, 1).ravel() if places else np.array([], np.int64)
        offsets = np.arange(len(block) + 1, dtype=np.int32) * len(places)
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([top[name][0].as_py()] * len(block), pa.string()))
        return block.append_column("proof", pa.ListArray.from_arrays(pa.array(offsets), steps.take(pa.array(chosen))))

    schema = StructType([*nodes.schema, StructField("subroot", above.schema["subroot"].dataType),
                         StructField("root", above.schema["root"].dataType), StructField("proof", _parse_datatype_string(_PROOF))])
    block = _block(width, levels)
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", block)).applyInArrow(join, schema)


def _rank(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Append lo, a leaf's rank in its tree from 0, and size, the tree's number of leaves.

    Leaves are sorted over all tasks at once. A tree's leaves in one task are
    counted together, and those counts place them among the tree's other tasks.
    """
    placed = leaves.orderBy("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos")).checkpoint()
    parts = placed.groupBy(F.col("tree").alias("of"), F.col("part").alias("at")).agg(F.count("*").alias("n"), F.min("pos").alias("first"))
    tree = Window.partitionBy("of")
    earlier = tree.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of", "at", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size"))
    joined = placed.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.withColumn("lo", F.col("pos") - F.col("first") + F.col("before")).select("tree", "lo", "size", *[c for c in leaves.columns if c != "tree"])


def _prove(leaves: DataFrame, order: list[str], levels: int, one_tree: bool = False) -> DataFrame:
    """Append subroot, root and proof to leaves (tree, digest, ...)."""
    leaves = _rank(leaves, order)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = {1: leaves}
    width = 1
    while width * FAN**levels < largest:
        nodes[width * FAN**levels] = _tops(nodes[width], width, levels)
        width *= FAN**levels
    tops = _tops(nodes[width], width, levels)
    if one_tree:
        above = tops.select("tree", "lo", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    else:
        sources = _prove(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest"), ["source"], levels, True)
        above = sources.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("lo"), F.col("digest").alias("subroot"), "root", "proof")
    for width in reversed(nodes):
        above = _attach(nodes[width], above, width, levels)
    return above


def prove_documents(docs: DataFrame, received: str = "received", levels: int = LEVELS) -> DataFrame:
    """Root and proof of every row of ``docs``, and whether the text received later still fits them.

    ``docs`` has the columns of ``FIELDS`` and one more, named by ``received``,
    with the text to be checked. Returns doc_id, leaf, subroot, root, proof,
    folded_root (from the received text and the proof) and verified.
    """
    as_received = [F.col(received if f == "text" else f) for f in FIELDS]
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", digest(*map(F.col, FIELDS)).alias("digest"), digest(*as_received).alias("found"))
    proven = _prove(leaves, ["doc_id", "digest"], levels).withColumn("folded_root", fold(F.col("found"), F.col("proof")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(docs: DataFrame, received: str = "received", levels: int = LEVELS) -> DataFrame:
    """As :func:`prove_documents`, with the digest of each proof instead of the proof."""
    return prove_documents(docs, received, levels).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", "verified")
