"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one text. Every word that lies
in a window whose words also stand anywhere else, in another text or further on in
the same one, is removed. Windows are judged on the texts as given.

A count-min sketch comes first. Each window is counted through its anchor: among
the shorter runs of words in it, the one with the smallest hash. Equal windows have
equal anchors, so an anchor is counted at least as often as any window around it,
and there are about twelve times fewer anchors than windows. Every task counts its own
anchors, the partial sketches are added up, and one bit per cell remains: counted
once, or more often. That takes 32 MB, whatever the size of the corpus. A second pass
looks up every window and compares those estimated to repeat by 128-bit
fingerprints. Where a corpus outgrows the sketch, more windows are compared and none is lost.

For the comparison texts are dealt into blocks and fingerprints into shards. A
block sends each of its fingerprints once, however often it occurs there, so a
passage that stands in a third of all texts burdens no task.

Null, empty and short texts have no windows and lose nothing. Very long texts are
treated whole, repeated rows are copies of each other, and rows without an id count like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hotgrid.sources import load_table

WINDOW = 35
ANCHOR = 12
#: The sketch has two rows of 2**27 cells, held in pages of 2**18.
CELL_BITS = 27
PAGE_BITS = 18
#: Bytes of text in a block, and those whose fingerprints one shard takes.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
#: Words hashed at a time, and anchors that a task gathers before it sends them on.
SLICE = 1 << 18
MAX_ANCHORS = 1 << 20
#: Words whose hashes a task remembers.
MAX_KNOWN = 1 << 20
#: Odd multipliers of the two fingerprints.
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN:
            self.clear()
        self[word] = found = xxh3_64_intdigest(word)
        return found


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_FACTORS[1])
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_FACTORS[0])
    return x ^ (x >> np.uint64(32))


@cache
def _powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, factor, np.uint64))


def _rolling(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, from prefix sums modulo 2**64."""
    n = SLICE + WINDOW + size if len(words) <= SLICE + WINDOW else len(words)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(factor, n)[: len(words)])])
    sums = total[size:] - total[:-size]
    return _mix(sums * _powers(pow(factor, -1, 1 << 64), n)[: len(sums)])


def _over(choose: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        x = choose(x[:-width], x[width:])
        width *= 2
    return choose(x[: len(x) - size + width], x[size - width :])


def _cells(anchors: np.ndarray) -> list[np.ndarray]:
    """The cell of each anchor in both rows of the sketch."""
    shift = np.uint64(64 - CELL_BITS)
    return [anchors >> shift, (_mix(anchors) >> shift) + np.uint64(1 << CELL_BITS)]


class _Texts:
    """The words of several texts in a row, and their hashes."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array, known: _WordHashes, window: int):
        self.words = [(t.as_py() or b"").split() for t in texts]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        n = int(self.sizes.sum())
        self.hashes = np.fromiter((known[w] for words in self.words for w in words), np.uint64, n)
        #: Whether a whole window starts at a word.
        self.starts = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(n) >= window
        self.window = window

    def anchors(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """By slices: the first word, the hashes of short runs, the anchor of each window, and which windows are whole."""
        for first in range(0, len(self.hashes) - self.window + 1, SLICE):
            hashes = self.hashes[first : first + SLICE + self.window - 1]
            runs = _rolling(hashes, min(ANCHOR, self.window), _FACTORS[0])
            around = _over(np.minimum, runs, self.window - min(ANCHOR, self.window) + 1)
            yield first, runs, around, self.starts[first : first + len(around)]

    def anchor_values(self) -> Iterator[np.ndarray]:
        """The hash at every place that is the anchor of some window."""
        for _, runs, around, whole in self.anchors():
            reach = self.window - min(ANCHOR, self.window)
            edge = np.zeros(reach, np.uint64)
            seen = _over(np.maximum, np.concatenate([edge, np.where(whole, around, 0), edge]), reach + 1)
            yield runs[seen == runs]

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct fingerprints (two halves, sorted) of windows that the sketch lets through, and each word's: -1 for none."""
        places, halves = [], []
        for first, _, around, whole in self.anchors():
            for cells in _cells(around):
                whole = whole & ((repeated[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1) == 1)
            at = np.flatnonzero(whole)
            places.append(at + first)
            part = self.hashes[first : first + len(around) + self.window - 1]
            if len(at):
                halves.append([_rolling(part, self.window, _FACTORS[0])[at], _rolling(_mix(part), self.window, _FACTORS[1])[at]])
        which = np.full(len(self.hashes), -1)
        if not halves:
            return np.empty(0, np.uint64), np.empty(0, np.uint64), which
        high, low = (np.concatenate([h[i] for h in halves]) for i in (0, 1))
        order = np.lexsort((low, high))
        new = _first_of_equals(high[order], low[order])
        which[np.concatenate(places)[order]] = np.cumsum(new) - 1
        return high[order][new], low[order][new], which


def _first_of_equals(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return new


def sketch_repeats(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """One bit per cell of the sketch over all texts: whether it counted more than one anchor."""

    def send(cells: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate([np.empty(0, np.uint64), *cells])).astype(np.uint32)
        thrice = np.zeros(len(found), bool)
        thrice[2:] = found[2:] == found[:-2]  # more than two of a kind tell nothing new
        found = found[~thrice]
        pages, first = np.unique(found >> PAGE_BITS, return_index=True)
        offsets = pa.array(np.append(first, len(found)).astype(np.int32) * 4)
        data = pa.BinaryArray.from_buffers(pa.binary(), len(pages), [None, offsets.buffers()[1], pa.py_buffer(found.tobytes())])
        return pa.RecordBatch.from_arrays([pa.array(pages.astype(np.int32)), data], ["page", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gathered, n = _WordHashes(), [], 0
        for batch in batches:
            for anchors in _Texts(batch["text"], known, window).anchor_values():
                gathered += _cells(anchors)
                n += len(anchors)
                if n >= MAX_ANCHORS:
                    yield send(gathered)
                    gathered, n = [], 0
        yield send(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, cells in zip(batch["page"].to_pylist(), batch["cells"], strict=True):
                own = counts.setdefault(page, np.zeros(1 << PAGE_BITS, np.uint8))
                cells = np.frombuffer(cells.as_buffer(), np.uint32) & ((1 << PAGE_BITS) - 1)
                own[cells] = np.minimum(own[cells] + 1, 2)
                own[cells[1:][cells[1:] == cells[:-1]]] = 2
        for page, own in counts.items():
            if own.max() > 1:
                yield pa.RecordBatch.from_pydict({"page": pa.array([page], pa.int32()), "cells": [np.packbits(own > 1, bitorder="little").tobytes()]})

    repeated = np.zeros(2 << CELL_BITS >> 3, np.uint8)
    schema = "page int, cells binary"
    partial = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, schema)
    for page, bits in partial.repartition("page").mapInArrow(merge, schema).collect():
        repeated[page << PAGE_BITS >> 3 : (page + 1) << PAGE_BITS >> 3] = np.frombuffer(bits, np.uint8)
    return repeated


def _compare(shard: pa.Table) -> pa.Table:
    """For each block's fingerprints in a shard, one bit each: whether another block has it, or its own has it twice."""
    high, low = (np.frombuffer(b"".join(shard[c].to_pylist()), np.uint64) for c in ("high", "low"))
    sizes = [len(h) // 8 for h in shard["high"].to_pylist()]
    edges = np.cumsum([0, *sizes])
    twice = np.concatenate([np.unpackbits(np.frombuffer(t, np.uint8), count=n) for t, n in zip(shard["twice"].to_pylist(), sizes, strict=True)])
    order = np.lexsort((low, high))
    group = np.cumsum(_first_of_equals(high[order], low[order])) - 1
    repeated = np.empty(len(high), bool)
    repeated[order] = (np.bincount(group, 1 + twice[order]) > 1)[group]
    bits = [np.packbits(repeated[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({"block": shard["block"], "shard": shard["shard"], "n": pa.array(sizes, pa.int32()), "repeated": pa.array(bits, pa.binary())})


def _removed(texts: _Texts, which: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Whether each word lies in a repeated window."""
    starts = np.flatnonzero(np.append(repeated, False)[which])
    change = np.zeros(len(which) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + texts.window, 1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (``doc_id, text``); kept words are joined by one space."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_shards = size // BLOCK_BYTES + 1, size // SHARD_BYTES + 1
    sketch = spark.sparkContext.broadcast(sketch_repeats(docs, window))
    # Equal rows go to different blocks if different tasks read them; a task that runs again deals its rows as before.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_blocks)).alias("block"))

    def fingerprints(block: pa.Table) -> pa.Table:
        own = _Texts(block["text"], _WordHashes(), window)
        high, low, which = own.candidates(sketch.value)
        twice = np.bincount(which[which >= 0], minlength=len(high)) > 1
        shards = (high >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        found, first = np.unique(shards, return_index=True)
        cuts = [slice(a, b) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(high)])] if len(found) else []
        return pa.table({
            "shard": pa.array(found.astype(np.int64)), "block": pa.array([block["block"][0].as_py()] * len(found), pa.int64()),
            "high": pa.array([high[c].tobytes() for c in cuts], pa.binary()), "low": pa.array([low[c].tobytes() for c in cuts], pa.binary()),
            "twice": pa.array([np.packbits(twice[c]).tobytes() for c in cuts], pa.binary())})

    def clean(block: pa.Table, verdicts: pa.Table) -> pa.Table:
        own = _Texts(block["text"], _WordHashes(), window)
        verdicts = verdicts.sort_by("shard")
        repeated = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                    for bits, n in zip(verdicts["repeated"].to_pylist(), verdicts["n"].to_pylist(), strict=True)]
        gone = np.zeros(len(own.hashes), bool)
        if repeated:
            gone = _removed(own, own.candidates(sketch.value)[2], np.concatenate(repeated))
        ends = np.cumsum(own.sizes)
        kept, removed = [], []
        for words, end in zip(own.words, ends.tolist(), strict=True):
            here = gone[end - len(words) : end]
            removed.append(int(here.sum()))
            kept.append(b" ".join([w for w, g in zip(words, here.tolist(), strict=True) if not g] if removed[-1] else words))
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(own.sizes), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())})

    verdicts = (
        texts.groupBy("block").applyInArrow(fingerprints, "shard long, block long, high binary, low binary, twice binary")
        .groupBy("shard").applyInArrow(_compare, "block long, shard long, n int, repeated binary"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(verdicts.groupBy("block")).applyInArrow(
        clean, f"doc_id {id_type}, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them stand in repeated passages, and a digest of the rest."""
    cleaned = remove_repeats(load_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
