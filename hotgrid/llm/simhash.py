"""Near-duplicate documents by SimHash, found by hashing balls that meet in the middle.

A fingerprint bit is the majority over the XXH64 hashes of a text's word
shingles. Two fingerprints that differ in at most ``max_bits`` bits share a
value that lies within half that many flips of both. So every fingerprint
emits the values around it, and fingerprints that meet in one are compared.

The ball around a 64-bit fingerprint is large (2,081 values for two flips), and
most fingerprints have no neighbour at all. A first pass therefore leaves out
one third of the bits at a time. Of ``max_bits`` differences at most two thirds
are left in one of the three views, where a much smaller ball (44 values for
one flip) suffices:

* two fingerprints alone in a cell are compared directly;
* those in a fuller cell emit their whole ball. Any two that meet there
  are surely linked, so each is chained to the next and no list of pairs, which
  would grow with the square of a group, is ever made.

Equal fingerprints are merged before all this, so thousands of copies cost as
much as one, and a cell can never hold more than its few free bits allow. Null and wordless texts have fingerprint 0 and are linked like any
other. A row whose id is null keeps a fingerprint but never names a component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.text import per_text
from hotgrid.operators.components import connected_components
from hotgrid.operators.spatial import SALT_ROWS, salt_hot_keys
from hotgrid.sources import load_table

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: The three runs of bits of which one is left out at a time.
_PARTS = ((0, 21), (21, 42), (42, 64))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8) * 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a whole text; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[: 1 - shingle_words or None].tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    # Count each byte value at each of the eight places, then the bits set in them.
    places = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8) + _PLACES
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Every pattern of at most ``most`` of the given bits."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(str(values)), "array<long>")


def _views(left_out_flips: int) -> list[tuple[int, int, list[int]]]:
    """(number, mask, flips) of each view of the fingerprints."""
    views = []
    for number, (low, high) in enumerate(_PARTS):
        bits = [b for b in range(64) if not low <= b < high]
        views.append((number, _signed(sum(1 << b for b in bits)), _flips(bits, left_out_flips)))
    return views


def _around(value: Column, patterns: list[int], view: int) -> Column:
    """(view, cell) structs: ``value`` under each flip pattern."""
    return F.transform(_longs(patterns), lambda flip: F.struct(
        F.lit(view).alias("view"), value.bitwiseXOR(flip).alias("cell")))


def _in_views(fingerprints: DataFrame, flips: int) -> DataFrame:
    """(fp, view, cell): every fingerprint in every view, with at most ``flips`` bits flipped."""
    cells = [_around(F.col("fp").bitwiseAND(F.lit(mask)), patterns, n) for n, mask, patterns in _views(flips)]
    return fingerprints.select("fp", F.inline(F.concat(*cells)))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct longs ``fp`` at most ``max_bits`` (an even number) bits apart.

    Fingerprints within reach of each other are connected by a chain of links,
    each of them at most ``max_bits`` long; not every pair is listed.
    """
    if max_bits % 2 or not 0 < max_bits < 64:
        raise ValueError("max_bits must be even and between 2 and 62")
    flips = (max_bits * 2 // 3 + 1) // 2
    # Each fingerprint becomes over a hundred rows, so the few bytes they take now are no measure of the tasks needed.
    n_tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = fingerprints.repartition(n_tasks)
    cell = Window.partitionBy("view", "cell")
    shared = (
        _in_views(fingerprints, flips)
        .select(F.count("fp").over(cell).alias("n"), F.lag("fp").over(cell.orderBy("fp")).alias("src"), F.col("fp").alias("dst"))
        .where("n > 1").checkpoint()
    )
    pairs = shared.where((F.col("n") == 2) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
    crowded = shared.where("n > 2").select(F.col("dst").alias("fp")).distinct()
    ball = crowded.select("fp", F.explode(_longs(_flips(list(range(64)), max_bits // 2))).alias("flip"))
    meeting = Window.partitionBy("value").orderBy("fp")
    chained = ball.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).select(
        F.lag("fp").over(meeting).alias("src"), F.col("fp").alias("dst")).where("src is not null")
    return pairs.select("src", "dst").unionByName(chained).distinct()


def link_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, salt_rows: int = SALT_ROWS
) -> DataFrame:
    """(doc_id, fp, component_id) of every row of ``docs`` (``doc_id, text``).

    component_id is the smallest doc_id among the documents reachable over
    links, the document's own included.
    """
    rows = docs.select(
        "doc_id", per_text("text", lambda: lambda t: simhash(t, shingle_words), "long").alias("fp")).checkpoint()
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = connected_components(fingerprint_links(nodes.select("fp"), max_bits))
    found = nodes.join(linked.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")).checkpoint()
    # A group may hold a third of all rows, under one root or one fingerprint.
    found, smallest, keys = salt_hot_keys(found, found.groupBy("root").agg(F.min("first").alias("component_id")), ["root"], salt_rows)
    named = found.join(smallest, keys).select("fp", "component_id")
    rows, named, keys = salt_hot_keys(rows, named, ["fp"], salt_rows)
    return rows.join(named, keys).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, once if its row is repeated.

    Rows with a null id cannot be named as a copy and stay, repeated ones once.
    """
    linked = link_near_duplicates(docs, shingle_words, max_bits)
    copies = linked.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (hexadecimal), component_id."""
    linked = link_near_duplicates(load_table(spark, tables_dir, "documents"))
    return linked.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
