"""Repeated passages against a plain count of all windows, on small made-up texts."""

import random
from collections import Counter

import pytest

from hotgrid.llm import repeats


def plain(rows, window):
    texts = [(t or "").encode().split() for _, t in rows]
    counts = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts, strict=True):
        gone = {k for i in range(len(t) - window + 1) if counts[tuple(t[i : i + window])] > 1 for k in range(i, i + window)}
        out.append((doc_id, len(t), len(gone), b" ".join(w for k, w in enumerate(t) if k not in gone).decode()))
    return sorted(out, key=str)


def made_up():
    """Rows for the test only: chance words, passages shared by many texts, loops, and odd texts."""
    rng = random.Random(5)
    passages = [[rng.choice("abcdefghij") for _ in range(rng.randrange(20, 90))] for _ in range(9)]
    rows = []
    for i in range(300):
        words = [rng.choice("abcdefghijklm") * rng.randrange(1, 4) for _ in range(rng.randrange(80))]
        for p in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p
        rows.append((i, (" " if i % 2 else "\n ").join(words)))
    once = [str(i) for i in range(35)]
    return rows + [(300, None), (301, ""), (302, " "), (303, "x " * 36), (304, "x " * 20), (None, " ".join(once)), (305, " ".join([*once, "a"])),
                   (306, " ".join(map(str, range(100, 135)))), (307, "y " * 35), (308, rows[0][1]), (308, rows[0][1]), (309, "z\x85z " * 300 + "end")]


@pytest.mark.parametrize("window", [35, 8])
def test_removed_words_match_a_plain_count(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 9_000)  # several blocks and shards
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int").repartition(5)
    got = [tuple(r) for r in repeats.remove_repeats(docs, window).collect()]
    assert sorted(got, key=str) == plain(rows, window)
    assert repeats.remove_repeats(docs.limit(0), window).count() == 0


def test_only_repeated_windows_mark_the_sketch(spark):
    """Chance words hardly repeat, so nearly no cell is marked, unless every text is there twice."""
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(str(rng.randrange(5_000)) for _ in range(400))) for i in range(500)], "doc_id long, text string")
    assert repeats.np.unpackbits(repeats.sketch_repeats(docs)).sum() < 20
    assert repeats.np.unpackbits(repeats.sketch_repeats(docs.union(docs))).sum() > 20_000


def test_long_texts_are_hashed_by_slices(monkeypatch):
    rng = random.Random(7)
    words = [str(rng.randrange(9)).encode() for _ in range(3_000)] * 2

    class Text:
        def as_py(self):
            return b" ".join(words)

    def windows():
        repeats._powers.cache_clear()
        texts = repeats._Texts([Text()], repeats._WordHashes(), 35)
        everything = repeats.np.full(2 << repeats.CELL_BITS >> 3, 255, repeats.np.uint8)
        return [part.tolist() for part in texts.candidates(everything)], {a for v in texts.anchor_values() for a in v.tolist()}

    whole = windows()
    monkeypatch.setattr(repeats, "SLICE", 512)
    assert windows() == whole
