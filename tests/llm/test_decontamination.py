"""Benchmark passages against a plain search for every window in every text."""

import os
import random
import re

from pyspark.sql import functions as F

from ludotheque.llm import decontamination, queries


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, width=10):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - width + 1)):
            if own:
                windows.setdefault(tuple(own[i:i + width]), set()).add(item)
    found = {}
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(own[i:i + size])]
        found[doc] = (len(own), len(hit), sorted(str(n) for n in names if n is not None))
    return found


def result(df):
    return {r["doc_id"]: (r["passages"]["n_words"], r["passages"]["n_hit"], r["passages"]["items"]) for r in df.collect()}


def test_corpus(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    docs = queries.documents(spark, base)
    want = expected([(r["doc_id"], r["text"]) for r in docs.collect()], items)
    assert any(n for _, n, _ in want.values())
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*docs.columns, "passages"]
    assert result(found) == want


def test_random_words_in_one_and_many_passes(spark):
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choice(["a", "B", "é", "c1"]) + rng.choice([" ", "-", "\n ", "_"]) for _ in range(n))

    items = [(rng.choice([1, 2, 30, None]), text(rng.randrange(9))) for _ in range(12)] + [(4, None), (5, "?!"), (6, "")]
    docs = [(i, text(rng.randrange(40))) for i in range(80)] + [(80, None), (81, "")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items, 4)
    assert result(decontamination.find_passages(*frames, width=4)) == want
    assert result(decontamination.find_passages(*frames, width=4, pass_bytes=20)) == want


def test_odd_texts(spark, odd_docs):
    items = spark.createDataFrame([("a b", "long text long"), ("x", "日本語の文"), ("y", "x" * 5000)], "item_id string, text string")
    named = odd_docs.withColumn("passages", F.lit("own"))
    found = decontamination.find_passages(named, items, into="found")
    assert found.count() == odd_docs.count()
    hit = {r["doc_id"]: (r["found"]["n_hit"], r["found"]["items"]) for r in found.where("found.n_hit > 0").collect()}
    assert hit == {10: (1, ["x"]), 12: (1, ["y"]), 17: (59999, ["a b"])}
    assert decontamination.find_passages(named.where("false"), items).count() == 0
    nothing = decontamination.find_passages(odd_docs, items.where("false"))
    assert nothing.where("passages.n_hit > 0 or size(passages.items) > 0 or passages.n_words is null").count() == 0


def test_passages_are_cut_and_copies_dropped(spark):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    rows = [(1, "é before, ONE two; three four -- after it all goes on", "kept"), (2, "one two three four", "x"), (3, None, "y"),
            (4, "nothing  here", "z"), (5, "w w w w w one two three four v two three four five u u u", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages string")
    found = decontamination.decontaminate(docs, items, width=4)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [
        (1, "é before,   -- after it all goes on", "kept"), (3, None, "y"), (4, "nothing  here", "z"), (5, "w w w w w   v   u u u", "v")]
