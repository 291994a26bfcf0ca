"""Exact duplicates against a plain grouping, and the filters on their own."""

import os
from collections import defaultdict

import numpy as np

from ludotheque.llm import exact_dedup, queries


def test_filter_holds_its_keys_and_few_others():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 100, 30_000):
        keys = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        own = (len(keys), *exact_dedup.build_filter(keys))
        assert exact_dedup.may_hold(keys, *own).all()
        assert exact_dedup.may_hold(rng.integers(0, 2**63, 20_000, dtype=np.uint64), *own).mean() < 0.01 + (n < 10)
    assert len(own[2]) < 1.3 * n


def check(found, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == sorted(want, key=str)


def test_corpus(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    check(queries.identical_texts(spark, base), [(r["doc_id"], r["text"]) for r in queries.documents(spark, base).collect()])


def test_odd_texts(spark, odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    for rule in ("doc_id % 2 = 0", "false", "true"):
        old = odd_docs.where(f"coalesce({rule}, false)")
        new = odd_docs.where(f"not coalesce({rule}, false)")
        snapshot = exact_dedup.build_snapshot(old, bucket_rows=4)
        check(exact_dedup.exact_duplicates(new, old, snapshot), rows)
