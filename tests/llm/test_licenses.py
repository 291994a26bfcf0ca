"""License names against a plain search, and license texts in edited copies."""

import os
import re

from ludotheque.llm import licenses, queries


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hits = [(i, label) for phrase, label in licenses.NAMES.items() for k in [phrase.split()]
            for i in range(len(words)) if words[i:i + len(k)] == k]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({n for _, n in hits}))


def found(df):
    return {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in df.collect()}


def test_corpus(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    want = {r["doc_id"]: expected(r["text"]) for r in queries.documents(spark, base).collect()}
    assert found(queries.license_scan(spark, base)) == want
    assert any(w[1] for w in want.values())


def test_edited_license_texts(spark, odd_docs):
    words = licenses.PASSAGES["mit-text"].split()
    edited = words[:12] + ["oh"] + words[12:20] + words[22:]
    texts = {200: "Intro. " + " ".join(words) + " Outro, MIT License; mit license", 201: "x " * 50 + " ".join(edited),
             202: " ".join(words[:8]), 203: " ".join(sorted(words)), 204: "the Apache licenses, GNU General Public", 205: "CC-BY",
             206: "associated documentation files to " * 12}
    docs = odd_docs.where("doc_id is not null and doc_id <> 6").unionAll(
        spark.createDataFrame([(i, t, None, 0) for i, t in texts.items()], odd_docs.schema))
    out = licenses.find_licenses(docs)
    assert found(out) == {r["doc_id"]: expected(r["text"]) for r in docs.collect()}
    labels = {r["doc_id"]: r["labels"] for r in out.collect()}
    assert {i: labels[i] for i in texts} == {200: "mit,mit-text", 201: "mit-text", 202: "", 203: "", 204: "", 205: "cc-by", 206: ""}
    scores = {r["doc_id"]: r["score"] for r in out.collect()}
    assert scores[200] == scores[205] == 1 and 0.6 <= scores[201] < 1
    assert {scores[r["doc_id"]] for r in out.where("labels = ''").collect()} == {0.0}
    assert licenses.find_licenses(odd_docs).count() == odd_docs.select("doc_id").distinct().count()
    assert licenses.find_licenses(odd_docs.where("false")).count() == 0


def test_a_long_passage_counts_each_of_its_places(spark):
    passage = " ".join(f"w{i}" for i in range(201))
    half = " ".join(passage.split()[:101])
    docs = spark.createDataFrame([(1, passage), (2, half), (3, half + " " + half)], "doc_id long, text string")
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.find_licenses(docs, {}, {"long": passage}, coverage=0.4).collect()}
    assert found == {1: ("long", 1.0), 2: ("long", 0.5), 3: ("long", 0.5)}
