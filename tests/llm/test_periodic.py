"""Periodic runs against a word-by-word search, on small made-up texts."""

import random
from hashlib import sha256

import numpy as np

from hotgrid.llm import periodic


def plain_runs(words, repeats=4, least=6):
    runs = set()
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                stretch = words[start : i + q]
                smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
                if len(stretch) >= max(least, repeats * q) and not smaller:
                    runs.add((start, len(stretch), q))
                start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up(seed):
    """Words for the test only: chance words, repeated phrases, and phrases repeated within phrases."""
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randrange(6)):
        phrase = [rng.choice("abcde") for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.3:
            phrase = phrase * rng.randrange(1, 6) + ["x"]
        words += (phrase * rng.randrange(1, 9))[rng.randrange(3) :]
        words += [rng.choice("abcdefgh") for _ in range(rng.randrange(9))]
    return words


def test_transform_convolves_exactly():
    rng = np.random.default_rng(1)
    for size in (1, 2, 8, 64):
        a, b = rng.integers(0, periodic.PRIME, (2, size, 3), np.uint64)
        assert (periodic.restore(periodic.transform(a))[:size] == a).all()
        got = periodic.restore(periodic._mod(periodic.transform(a) * periodic.transform(b)))
        for k in range(3):
            want = [sum(int(a[i, k]) * int(b[j - i, k]) for i in range(size) if 0 <= j - i < size) % periodic.PRIME for j in range(2 * size)]
            assert got[:, k].tolist() == want


def test_runs_match_a_word_by_word_search():
    texts = [made_up(seed) for seed in range(150)] + [["a"] * 90, ["a", "b"] * 60, [], ["a"] * 5, ["a"] * 6]
    got = periodic._search([[w.encode() for w in t] for t in texts])
    assert got == [plain_runs(t) for t in texts]
    assert sum(map(len, got)) > 150


def test_long_periods_and_block_edges():
    rng = random.Random(3)
    for q in (63, 64, 65, 127, 500):
        phrase = [str(rng.random()) for _ in range(q)]
        words = ["x", "y"] * 2 + (phrase * 5)[: 4 * q + q % 3] + ["z"]
        assert periodic._search([[w.encode() for w in words]]) == [[(4, 4 * q + q % 3, q)]]


def test_table_with_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "so " * 9 + "it goes"), (4, "so " * 9 + "it goes"), (None, "one\x85two one"), (5, "la " * 200_000)]
    rows += [(i, " ".join(made_up(i))) for i in range(10, 60)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, runs int")
    got = sorted((tuple(r) for r in periodic.document_runs(docs).collect()), key=str)
    want = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if i != 5 else [(0, 200_000, 1)]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        want.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     sha256(lines.encode()).hexdigest(), sha256(b" ".join(kept)).hexdigest()))
    assert got == sorted(want, key=str)
    assert periodic.document_runs(docs.limit(0)).count() == 0
