"""Targets against serial sharing, and the mix that comes near them."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from ludotheque.llm import mixing, queries


def serial_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, still = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-6 and still:
        unit = left / sum(weight[s] for s in still)
        for s in still:
            target[s] += unit * weight[s]
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        for s in names:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                still.discard(s)
    return target


def check(docs, near, **options):
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    rows = mixing.mix(docs, **options).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows if r["doc_id"] is not None) == \
        sorted((r["doc_id"], size(r["text"])) for r in docs.collect() if r["doc_id"] is not None)
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r["copies"] <= 2 and len(r["shards"]) == r["copies"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(target[s] - t) < 1e-6 * t + 1e-6 for s, t in serial_targets(sizes).items())
    assert all(abs(taken[s] - target[s]) <= near * target[s] + 1 for s in sizes)
    return rows


def test_corpus(spark, data_root):
    docs = queries.documents(spark, os.path.join(data_root, "sf0.01"))
    rows = check(docs, 0.02, block_words=10_000)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5), block_words=10_000).collect()))
    shards = np.bincount([s for r in rows for s in r["shards"]], minlength=16)
    assert len(shards) == 16 and shards.max() < 3 * shards.min() + 30


def test_odd_rows(spark, odd_docs):
    check(odd_docs, 1.0)
    mixed = mixing.mixture(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == mixing.mix(odd_docs).agg(F.sum("copies")).first()[0]
    assert mixing.mixture(odd_docs.where("false")).count() == 0


def test_splits_follow_the_hypergeometric_distribution(spark):
    draws = spark.range(4000).select(mixing._hypergeometric(
        F.lit(50), F.lit(20), F.lit(25), (F.col("id") + 0.5) / 4000).alias("x")).toPandas()["x"]
    drawn = np.random.default_rng(1).hypergeometric(20, 30, 25, 200_000)
    assert abs(draws.mean() - drawn.mean()) < 0.02 and abs(draws.std() - drawn.std()) < 0.02


def test_columns_that_the_mix_uses_too_are_kept(spark):
    rows = [(i, "some words " * (i + 1), "a", 1000 + i, -i, "x", i) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target long, shards string, copies long")
    mixed = mixing.mixture(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() >= 4


def test_shards_follow_the_size_of_the_mix(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    rows = mixing.mix(odd_docs, block_words=10).select("size", "copies", "shards").collect()
    words = sum(r["size"] * r["copies"] for r in rows)
    assert 16 < words / 1000 and 16 <= max(s for r in rows for s in r["shards"]) < 4 * words / 1000
