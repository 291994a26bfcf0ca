"""Held-out accuracy of the language network, and texts without a language."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ludotheque.llm import language, queries
from ludotheque.llm.words import text_buffer


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    truth = queries.documents(spark, base).where("lang is not null and text is not null").select("doc_id", "lang")
    found = queries.languages(spark, base).where("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 200 and right > 0.97


def test_windows_cover_each_byte_once():
    texts = ["abc" * 300, "", "é", "x" * 512]
    windows, owner = language.cut_windows(*text_buffer(pa.array(texts)))
    assert np.bincount(owner, minlength=4).tolist() == [4, 0, 1, 2]
    assert "".join(map(chr, windows[owner == 0].ravel())).rstrip() == texts[0]


def test_odd_texts(spark, odd_docs):
    net = language.train(["the cat sat on the mat and the hat"] * 20 + ["le chat est sur la table et le toit"] * 20, ["en"] * 20 + ["fr"] * 20)
    out = language.predict(odd_docs.withColumn("score", F.lit("clash")), net)
    assert out.columns == ["doc_id", "text", "source", "keys", "lang_pred", "score"]
    for r in out.collect():
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] in ("en", "fr") and 0 < r["score"] <= 1) if has_letter else (r["lang_pred"], r["score"]) == ("und", 0)
    assert out.count() == odd_docs.count() and language.predict(odd_docs.where("false"), net).count() == 0


def test_a_rare_language_is_learned(spark):
    common, rare = "the cat sat on the mat and the hat " * 8, "kissa istuu matolla eikä nuku yöllä " * 8
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4000 == 7, rare).otherwise(common).alias("text"),
                                      F.when(F.col("id") % 4000 == 7, "fi").otherwise("en").alias("lang"))
    assert language.train_on(docs, most=100).languages == ["en", "fi"]


def test_a_long_text_leaves_room_for_others(monkeypatch):
    seen = []
    monkeypatch.setattr(language, "_gradients", lambda net, x, y: seen.extend(x[:, 0]) or [0.0] * (5 + len(net.filters) - 1))
    language.train(["a" * 256 * 500, *["b" * 256] * 10, "c" * 256 * 500], ["x"] * 11 + ["y"], epochs=1, windows=40)
    assert [seen.count(ord(c)) for c in "abc"] == [10, 10, 20]


def test_without_labelled_text(spark, odd_docs):
    for docs in (odd_docs, odd_docs.where("false")):
        net = language.train_on(docs.withColumn("lang", F.lit(None).cast("string")))
        found = language.predict(docs, net).select("lang_pred", "score").collect()
        assert net.languages == [] and found == [("und", 0.0)] * docs.count()


def test_windows_of_a_sample_are_few_and_from_the_whole_text():
    texts = pa.array(["a" * 256 + "b" * 256 + "c" * 256 + "d" * 10, "short", "x" * 100_000])
    found = language.some_windows(texts, [2, 5, 3])
    assert [len(w) // language.WINDOW for w in found] == [2, 1, 3]
    assert found[0] == b"a" * 256 + b"c" * 256
    assert found[1].rstrip() == b"short"
    assert language.some_windows(pa.array([], pa.string()), []) == []
