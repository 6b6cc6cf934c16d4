"""Vector operators against brute force, with unusable, repeated and tied rows."""

import numpy as np
import pytest

from hotgrid.llm import vector_duplicates, vector_topk

ROWS = "vec_id long, embedding array<float>, label int"
ODD = [
    (9001, None, 1), (9002, [], 1), (9003, [0.0] * 8, 1), (9004, [float("nan")] + [1.0] * 7, 1), (9005, [None] + [1.0] * 7, 1),
    (9006, [float("inf")] + [1.0] * 7, 1), (9007, [1.0] * 8, None), (9008, [1.0] * 3, 1), (None, [1.0] * 8, 1),
]


@pytest.fixture(scope="module")
def vectors():
    """Clusters of several widths around common centres, some with equal rows."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 8))
    noise = np.repeat([0.0, 0.03, 0.12, 0.2], 3)
    x = np.concatenate([c + s * rng.standard_normal((60, 8)) for c, s in zip(centres, noise)]).astype(np.float32)
    return [(i, v.tolist(), i % 2) for i, v in enumerate(x)]


def test_links_and_components_match_all_pairs(spark, vectors):
    got = {r.vec_id: r for r in vector_duplicates.link_vectors(spark.createDataFrame(vectors + ODD, ROWS)).collect()}
    x = np.array([v for _, v, _ in vectors], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([y for _, _, y in vectors])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    n = np.array([got[i].n_links for i in range(len(vectors))])
    assert (n == linked.sum(1)).all()
    for i in range(len(vectors)):
        assert got[i].kept == (got[i].component_id == i)
        assert linked[i].any() or got[i].component_id == i
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, *_ in ODD if i is not None)
    assert vector_duplicates.link_vectors(spark.createDataFrame([], ROWS)).count() == 0


@pytest.mark.parametrize("block", [vector_duplicates.BLOCK, 50_000])
def test_no_link_is_lost_in_a_large_label(spark, block):
    """20,000 vectors on one topic (cosine about 0.8), every hundredth with a near copy (about 0.95)."""
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x = unit(2 * unit(rng.standard_normal((1, 64))) + unit(rng.standard_normal((20_000, 64))))
    x[100::200] = unit(x[::200] + 0.33 * unit(rng.standard_normal((100, 64))))
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    got = vector_duplicates.link_vectors(rows, block=block).toPandas().sort_values("vec_id")
    linked = np.concatenate([np.argwhere(x[i : i + 1000] @ x.T >= 0.93) + [i, 0] for i in range(0, len(x), 1000)])
    linked = linked[linked[:, 0] != linked[:, 1]]
    assert len(linked) >= 200
    assert got["n_links"].tolist() == np.bincount(linked[:, 0], minlength=len(x)).tolist()
    assert got["component_id"].tolist() == vector_duplicates.merge_links(len(x), *linked.T).tolist()


def test_queries_reach_the_blocks_without_the_driver(spark, vectors):
    docs = vector_topk.whole_components(spark.createDataFrame(vectors, ROWS))
    found = vector_topk.exact_top_k(docs, docs.where("vec_id % 50 = 0"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("most", [900.0, 70_000.0, 2.0**33])
def test_packed_components_keep_their_values(most):
    whole = np.array([[most, -most, 0.0], [1.0, -2.0, 3.0]])
    assert (vector_topk._wide(vector_topk._narrow(whole), 2, 3) == whole).all()


def test_top_k_matches_all_scores(spark, vectors):
    docs = vector_topk.whole_components(spark.createDataFrame(vectors + ODD, ROWS))
    rows = vector_topk.exact_top_k(docs, docs.where("vec_id % 50 = 0"), k=7).collect()
    whole = np.floor(np.array([v for _, v, _ in vectors], np.float64) * 1024)
    for q in range(0, len(vectors), 50):
        scores = whole @ whole[q]
        order = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:7]
        own = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == q)
        assert own == [(k, i, scores[i]) for k, i in enumerate(order, 1)]
    asked = docs.where("vec_id = 50")
    repeated = vector_topk.exact_top_k(docs, asked.union(asked), k=7).collect()
    assert sorted(repeated) == sorted(r for r in rows if r.query_id == 50)
    few = docs.where("vec_id < 3")
    assert vector_topk.exact_top_k(few, few.where("vec_id = 0")).count() == 2
    assert vector_topk.exact_top_k(few.limit(0), few.limit(0)).count() == 0


def test_search_is_spread_over_tasks(spark, vectors):
    blocks = spark.createDataFrame(vectors, ROWS).repartition(24)
    whole = vector_topk.whole_components(blocks)
    found = vector_topk.exact_top_k(whole, whole.where("vec_id % 100 = 0"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        want = found.collect()
        for k, v in zip(old, ("-1", "false")):
            spark.conf.set(k, v)
        found = vector_topk.exact_top_k(whole, whole.where("vec_id % 100 = 0"))
        assert sorted(found.collect()) == sorted(want)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(task" in plan
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
