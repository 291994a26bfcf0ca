"""Similar documents against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ludotheque.llm import ngram_join, queries
from ludotheque.llm.components import components


def n_grams(text, width):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def roots(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(rows, width, percent):
    sets = {i: n_grams(t, width) for i, t in rows}
    links, ids = [], sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[:x]:
            a, b = sets[i], sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                inner = len(a & b)
                if 100 * inner >= percent * (len(a) + len(b) - inner):
                    links.append((i, j))
    root = roots(links, ids)
    return {i: (len(sets[i]), root[i]) for i in ids}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for percent in (80, 85, 95):
        for size in (1, 5, 6, 7, 12, 13, 40, 200, 1500):
            for _ in range(60):
                whole = np.unique(rng.integers(0, 2**63, size * 2, dtype=np.uint64))
                gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
                own = rng.permutation(whole)
                a, b = np.sort(own[:size]), np.sort(own[rng.integers(0, gone + 1):size + gone // 3])
                inner = len(np.intersect1d(a, b))
                if inner < size and 100 * inner >= percent * (len(a) + len(b) - inner) and len(a) + len(b) > 2 * inner:
                    (own, need), (other, other_need) = ngram_join.signatures(a, percent), ngram_join.signatures(b, percent)
                    shared = np.isin(own, other)
                    assert shared.sum() >= min(need[shared].min(), other_need[np.isin(other, own)].min()) >= 1
                    sketches = [np.frombuffer(ngram_join.sketch(x), np.uint8) for x in (a, b)]
                    assert ngram_join.may_link(*sketches, len(a) + len(b), percent)


def test_copies_are_signed_once():
    text = " ".join(f"w{i}" for i in range(60))
    one, many = (pa.RecordBatch.from_pydict({"doc_id": [*range(n)], "text": [text] * n}) for n in (1, 500))
    assert sum(b.num_rows for b in ngram_join.signed_sets(iter([many, many]), 5, 80)) == \
        sum(b.num_rows for b in ngram_join.signed_sets(iter([one]), 5, 80)) > 0


def test_corpus(spark, data_root):
    docs = queries.documents(spark, os.path.join(data_root, "sf0.01"))
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], 4, 85)
    assert result(ngram_join.similar_documents(docs, 4, 85)) == want
    assert any(i != c for i, (_, c) in want.items())


@pytest.mark.parametrize("small", [64, 4])
def test_a_large_group_of_edited_copies(spark, monkeypatch, small):
    monkeypatch.setattr(ngram_join, "SMALL_GROUP", small)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 16)
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        rows.append((i * 7 % 300, " ".join(words)))
    rows += [(1000 + i, f"short {i % 4} text") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(ngram_join.similar_documents(docs)) == expected(rows, 5, 80)


def test_texts_with_a_passage_in_common_are_hardly_compared(spark, monkeypatch):
    """Half of each text is the same passage, so that many signatures agree by chance."""
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{passage} " + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    compared, similar = [], ngram_join._similar

    def counted(pairs, elements, percent):
        compared.append(pairs.count())
        return similar(pairs, elements, percent)

    monkeypatch.setattr(ngram_join, "_similar", counted)
    assert result(ngram_join.similar_documents(docs)) == {i: (116, i) for i, _ in rows}
    assert compared[0] <= 400 and compared[1] <= 40


def test_edited_copies_that_are_not_similar_are_not_written_in_pairs(spark, monkeypatch):
    """Each text has other words of one base replaced, too many for two to be similar."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):
        changed = set(rng.sample(range(150), 5))
        rows.append((i, " ".join(f"new{i}" if at in changed else word for at, word in enumerate(base))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    written, materialize = {}, ngram_join.materialize

    def counted(df, name):
        table = materialize(df, name)
        written[name] = table.count()
        return table

    monkeypatch.setattr(ngram_join, "materialize", counted)
    assert result(ngram_join.similar_documents(docs)) == expected(rows, 5, 80)
    assert 0 < written["open-groups"] <= written["shared-signatures"]


def test_odd_texts(spark, odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.where("doc_id is not null").collect()]
    found = ngram_join.similar_documents(odd_docs)
    assert found.count() == odd_docs.count()
    have = result(found)
    assert have.pop(None) == (1, None)
    assert have == expected(rows, 5, 80)
    assert ngram_join.similar_documents(odd_docs.where("false")).count() == 0


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(300, 400)] + [(5, i) for i in range(10, 60)] + [(60, 59), (7, 7), (None, 3), (9, 8), (8, 9)]
    found = components(spark.createDataFrame(links, "x long, y long"))
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = roots(real, {n for link in real for n in link})
    assert {r["node"]: r["component"] for r in found.collect()} == {n: c for n, c in want.items() if n != c}
