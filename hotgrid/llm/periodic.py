"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a longest stretch of consecutive words with a smallest period q that
holds at least ``REPEATS`` of them. Periods are searched by scale. For those from
B to 2B - 1 the words are cut into blocks of B. Each block is laid over the
words that follow it, and the sum of squared differences between word numbers is
0 exactly where the block comes again. A number-theoretic transform gives these
sums for all distances at once, in whole numbers modulo a prime. A run holds at
least two neighbouring blocks that come again at distance q, so such pairs seed
the runs: each is extended to both sides, word by word, and compared again, which
also weeds out sums that are another multiple of the prime.

Seeds inside a run of a smaller period are dropped: there q is a multiple of that
period. What is left is so few that all extensions together take time in
proportion to the text. Texts of an Arrow batch are searched together, divided by
words that occur nowhere else.

A null text, an empty one and one without words have no runs. Very long texts are
searched whole. Repeated rows each get their own, equal result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often, and at least so many words.
REPEATS = 4
MIN_WORDS = 6
#: 15 * 2**27 + 1, a prime with roots of unity for every power of two up to 2**27, enough for a text of 2**29 words;
#: 31 generates all its residues. Four times it, times a residue, still fits in 64 bits.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
#: Values transformed at a time, unless a single block has more.
MAX_VALUES = 1 << 16
#: Words searched together, unless a single text has more.
MAX_WORDS = 1 << 17


def _mod(values: np.ndarray) -> np.ndarray:
    """Remainder by PRIME; numpy divides by a constant faster than it takes remainders."""
    return values - values // np.uint64(PRIME) * np.uint64(PRIME)


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _mod(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers[:, None]


@cache
def _mirror(size: int) -> np.ndarray:
    """Where frequency -k stands for every frequency k, in bit-reversed order."""
    runs = [np.arange(2 * low - 1, low - 1, -1) for low in (1 << i for i in range(size.bit_length() - 1))]
    return np.concatenate([[0], *runs])


def transform(blocks: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every column followed by as many zeros; frequencies in bit-reversed order.

    Columns are a power of two long. Sums are reduced only when they reach four times the prime.
    """
    width, n = blocks.shape
    size, most = 2 * width, 1
    values = np.stack([blocks, _mod(blocks * _roots(size, False))])
    while width > 1:
        parts = values.reshape(size // width, 2, width // 2, n)
        a, b = parts[:, 0], parts[:, 1]
        values = np.empty_like(parts)
        values[:, 1] = _mod((a + np.uint64(most * PRIME) - b) * _roots(width, False))
        most = most % 2 + 1
        values[:, 0] = a + b if most == 2 else _mod(a + b)
        width //= 2
    return _mod(values.reshape(size, n))


def restore(values: np.ndarray, factor: int = 1) -> np.ndarray:
    """The columns, times ``factor``, whose transforms are ``values``."""
    size, n = values.shape
    width, most = 2, 1
    while width <= size:
        parts = values.reshape(size // width, 2, width // 2, n)
        a, b = parts[:, 0], _mod(parts[:, 1] * _roots(width, True))
        if most == 3:
            a, most = _mod(a), 1
        values = np.empty_like(parts)
        np.add(a, b, out=values[:, 0])
        np.subtract(a + np.uint64(PRIME), b, out=values[:, 1])
        width, most = width * 2, most + 1
    return _mod(_mod(values.reshape(size, n)) * np.uint64(factor * pow(size, -1, PRIME) % PRIME))


def recurrences(words: np.ndarray, block: int) -> np.ndarray:
    """Whether each block of ``words`` comes again at each distance from ``block`` to 2 * block - 1.

    One column per block that has two more after it. ``words`` are numbers below PRIME.
    """
    n = max(0, len(words) // block - 2)
    found = np.empty((block, n), bool)
    words = words.astype(np.uint64)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mod(words * words))])
    squares = _mod(squares[block:] - squares[:-block])  # of the words from here to a block's length on
    step = max(1, MAX_VALUES // (2 * block))
    for first in range(0, n, step):
        m = min(step, n - first)
        at = first * block
        waves = transform(np.ascontiguousarray(words[at : at + (m + 2) * block].reshape(-1, block).T))
        # The two blocks that follow, as one: moving the second by half the length turns the sign of odd frequencies.
        after, second = waves[:, 1:-1].copy(), waves[:, 2:]
        after[:block] += second[:block]
        after[block:] += np.uint64(PRIME) - second[block:]
        products = restore(_mod(after * waves[_mirror(2 * block), :-2]), 2)[:block]
        sums = squares[at : at + m * block : block] + squares[at + block : at + (m + 1) * block].reshape(-1, block).T
        found[:, first : first + m] = (sums == products) | (sums == products + np.uint64(PRIME))
    return found


def _stretch(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int] | None:
    """The longest stretch with ``period`` that holds the words from start to end, or None if they lack it."""
    if not np.array_equal(words[start : end - period], words[start + period : end]):
        return None
    step = period
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 2
    step = period
    while end < len(words):
        high = min(len(words), end + step)
        differ = np.flatnonzero(words[end:high] != words[end - period : high - period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = high, step * 2
    return start, end


def find_runs(words: np.ndarray, longest: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """All (start, length, period) with length >= REPEATS * period, by start, then period.

    ``longest[i]`` is the size of the longest text from word i on; from where it is too short for a scale, none is searched.
    """
    runs: list[tuple[int, int, int]] = []
    reach = np.zeros(len(words) + 1, np.int64)  # the furthest end of any run that starts here or before
    block = 1
    while len(words) >= REPEATS * block:
        if longest is not None:
            words = words[: np.searchsorted(-longest, -REPEATS * block, "right")]
        # Blocks near the end are laid over numbers that no word has.
        padded = np.concatenate([words, np.full(3 * block, words.max(initial=0) + 1)])
        again = recurrences(padded, block)
        before = np.zeros_like(again)
        before[:, 1:] = again[:, :-1]
        distance, first = np.nonzero(again & ~before)
        after = np.zeros_like(again)
        after[:, :-1] = again[:, 1:]
        last = np.nonzero(again & ~after)[1]
        start, end = first * block, (last + 1) * block + distance + block
        new = (last > first) & (end <= len(words))
        new[new] = reach[start[new]] < end[new]
        found = {}
        for s, e, d in zip(start[new].tolist(), end[new].tolist(), distance[new].tolist(), strict=True):
            stretch = _stretch(words, s, e, block + d)
            if stretch and stretch[1] - stretch[0] >= REPEATS * (block + d):
                found[stretch[0], stretch[1] - stretch[0], block + d] = None
        runs += found
        for s, length, _ in found:
            reach[s] = max(reach[s], s + length)
        reach = np.maximum.accumulate(reach)
        block *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, searched together."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    numbers: dict[bytes | int, int] = defaultdict(count().__next__)
    joined, sizes = [], []
    for i in order:
        joined += map(numbers.__getitem__, texts[i])
        joined.append(numbers[i])  # no word is a whole number
        sizes += [len(texts[i])] * (len(texts[i]) + 1)
    starts = np.cumsum([0] + [len(texts[i]) + 1 for i in order])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(np.array(joined, np.int64), np.array(sizes, np.int64)):
        if length >= MIN_WORDS:
            k = int(np.searchsorted(starts, start, "right")) - 1
            found[order[k]].append((start - int(starts[k]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the words that any run repeats after its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, strongest, collapsed) for every row of ``docs`` (``doc_id, text``).

    runs: every run as start, length and period, counted in words. strongest: the
    one that holds its period most often, the first of equals; null without runs.
    collapsed: the text with each run cut down to its first period.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def portions(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
        first, texts, n = 0, [], 0
        for i, text in enumerate(batch["text"]):
            texts.append((text.as_py() or b"").split())
            n += len(texts[-1])
            if n >= MAX_WORDS:
                yield first, texts
                first, texts, n = i + 1, [], 0
        yield first, texts

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in portions(batch):
                runs = _search(texts)
                strongest = [min(own, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if own else None for own in runs]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, len(texts)), pa.array(runs, pa.list_(run_type)), pa.array(strongest, run_type),
                    pa.array(list(map(collapse, texts, runs)), pa.binary())], ["doc_id", "runs", "strongest", "collapsed"])

    run = "struct<start: long, length: long, period: long>"
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{run}>, strongest {run}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return find_periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
