"""Links between near copies against a comparison of all pairs."""

import os

import numpy as np

from ludotheque.llm import cover_tree

from .test_ngram_join import roots


def expected(rows, least=0.93):
    """rows: (vec_id, embedding, label)."""
    def valid(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {i: 0 for i, _, _ in rows}
    pairs = []
    by = {}
    for i, v, label in rows:
        if label is not None and valid(v):
            by.setdefault((label, len(v)), []).append((i, np.array(v, float)))
    for own in by.values():
        ids, m = [i for i, _ in own], np.array([v for _, v in own])
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        for x, y in zip(*np.nonzero(m @ m.T >= least)):
            if x != y:
                links[ids[x]] += 1
                pairs.append((ids[x], ids[y]))
    root = roots(pairs, list(links))
    return {i: (n, root[i], root[i] == i) for i, n in links.items()}


def result(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


def test_corpus(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet")).select("vec_id", "embedding", "label")
    copies = vectors.where("vec_id % 3 = 0").selectExpr(  # made near copies: the table has none at this size
        "vec_id + 100000 as vec_id", "transform(embedding, (x, i) -> cast(x * (1 + i % 3 * 0.1) as float)) as embedding", "label")
    vectors = vectors.unionAll(copies).unionAll(vectors.where("vec_id < 9").withColumn("vec_id", vectors["vec_id"] + 200000))
    want = expected([tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()])
    assert result(cover_tree.near_copies(vectors)) == want
    assert any(n for n, _, _ in want.values())


def test_clusters_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    points = centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 6)) * rng.choice([0, 0.05, 0.4], 700)[:, None]
    rows = [(int(i), [float(x) for x in np.float32(p)], int(k)) for i, p, k in zip(rng.permutation(700), points, rng.integers(0, 2, 700))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    assert result(cover_tree.near_copies(vectors)) == expected(rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [None, 1.0], 1), (9, [float("inf"), 1.0], 1), (10, [1.0, 0.0, 0.0], 1),
            (11, [1.0, 0.0], 2), (12, [1.0, 0.0], 1), (13, [1e-30, 0.0], 1), (14, [-1.0, 0.0], 1), (15, [3e38, 1e38], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    found = cover_tree.near_copies(vectors)
    assert found.count() == len(rows)
    assert result(found) == expected([(i, v and [x if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows])
    assert cover_tree.near_copies(vectors.where("false")).count() == 0
