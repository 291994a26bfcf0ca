"""Shared lines against a plain model."""

import os
from collections import defaultdict

from ludotheque.llm import queries
from ludotheque.llm.line_dedup import drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def expected(rows, least, documents):
    """rows: (doc_id, text).  Returns doc_id, text, lines before, lines dropped."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    held = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(i)
    keep = {k: max((i for i in ids if i is not None), default=None) for k, ids in held.items() if len(k) >= least and len(ids) >= documents}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if not (i is not None and (keep.get(key(x)) or i) > i)]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()), key=str)


def test_corpus(spark, data_root):
    docs = queries.documents(spark, os.path.join(data_root, "sf0.01"))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = result(drop_repeated_lines(docs))
    assert found == expected(rows, 40, 5)
    assert sum(r[3] for r in found) > 0


def test_odd_texts_and_a_filter_too_small(spark, odd_docs):
    line = "Ünïcode boilerplate line of forty letters!"
    more = [(100 + i, f"own {i}\n {line.upper() if i % 2 else line}\t\n{line}", "s", i) for i in range(6)]
    docs = odd_docs.unionAll(spark.createDataFrame(more, odd_docs.schema))
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for bits in (10, 16):
        out = drop_repeated_lines(docs, least=4, documents=2, bits=bits)
        assert out.columns == ["doc_id", "text", "source", "keys", "n_lines", "n_dropped"]
        assert result(out) == expected(rows, 4, 2)


def test_empty_table(spark, odd_docs):
    assert drop_repeated_lines(odd_docs.where("false")).count() == 0
