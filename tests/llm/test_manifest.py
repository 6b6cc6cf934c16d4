"""The manifest against a plain construction of the same trees, on small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hotgrid.llm import manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, tree string, received string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes):
    """(root, siblings of every node on the way up)"""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for m in members[i]:
                    paths[m].append(([nodes[k] for k in run if k < i], [nodes[k] for k in run if k > i]))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def plain(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees.append((own, *climb([leaf(r, r[4]) for r in own])))
    root, above = climb([t[1] for t in trees])
    out = []
    for (own, subroot, paths), rest in zip(trees, above, strict=True):
        for r, path in zip(own, paths, strict=True):
            folded = leaf(r, r[6])
            for left, right in path + rest:
                folded = h(*left, folded, *right)
            proof = h(*[d for left, right in path + rest for d in left + right])
            out.append((r[0], leaf(r, r[4]), subroot, root, proof, folded, folded == root))
    return out


def made_up(n):
    """Rows for the test only: one large source, a few small ones, null and repeated values."""
    rows = [(i, "big" if i % 3 else None if i % 2 else f"é{i % 5}", "en", i, f"text {i}\n", "x", f"text {i}" if i % 4 == 0 else f"text {i}\n") for i in range(n)]
    rows += [(None, "big", None, None, None, None, None), (5, "big", "en", 1, "", None, ""), (5, "big", "en", 1, "", None, "")]
    return rows + [(7, "lone", "en", 1, "漢字 " * 50_000, None, "漢字 " * 50_000)]


@pytest.mark.parametrize("levels", [1, 6])
def test_proofs_match_a_plain_construction(spark, levels):
    rows = made_up(100)
    got = [tuple(r) for r in manifest.document_proofs(spark.createDataFrame(rows, ROWS), levels=levels).collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)
    assert 0 < sum(r[6] for r in got) < len(got)


def test_one_row_and_no_rows(spark):
    one = [(1, None, None, None, None, None, None)]
    frame = spark.createDataFrame(one, ROWS)
    assert [tuple(r) for r in manifest.document_proofs(frame).collect()] == plain(one)
    assert manifest.document_proofs(frame.where(F.lit(False))).count() == 0
