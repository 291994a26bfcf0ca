"""Token counts, token files and byte pairs against the tokenizer libraries themselves."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludotheque.llm import byte_pairs, queries, token_counts, token_files
from ludotheque.session import scratch_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")


def texts(*frames):
    return [(r["doc_id"], r["text"] or "") for df in frames for r in df.select("doc_id", "text").collect()]


def word_ids(all_texts):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(os.path.join(FOLDER, token_counts.VOCABULARY))
    return [e.ids for e in encoder.encode_batch(all_texts, add_special_tokens=False)]


@pytest.fixture(scope="module", params=["odd", "corpus"])
def docs(request, spark, odd_docs, data_root):
    return odd_docs if request.param == "odd" else queries.documents(spark, os.path.join(data_root, "sf0.001"))


def test_counts_equal_the_library(docs):
    rows = texts(docs)
    expected = sorted(((i, len(t.encode()), len(ids), len(ids) > 2048) for (i, t), ids in zip(rows, word_ids([t for _, t in rows]))), key=str)
    assert sorted((tuple(r) for r in token_counts.token_counts(docs).collect()), key=str) == expected


def test_files_hold_all_ids_in_order(spark, docs):
    path = scratch_path(spark, "tokens-test")
    token_files.write_token_files(docs, path, files=4)
    found = token_files.checksums(token_files.read_token_files(spark, path)).orderBy("start").collect()
    rows = texts(docs)
    ids = {}
    for (i, t), own in zip(rows, word_ids([t for _, t in rows])):
        ids.setdefault(i, []).append([*own, 1])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    start = 0
    for r in found:
        assert r["start"] == start and r["ids_crc32"] in [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids[r["doc_id"]]]
        assert r["n_tokens"] in map(len, ids[r["doc_id"]])
        start += r["n_tokens"]


def test_empty_table(spark, odd_docs):
    none = odd_docs.where("false")
    path = scratch_path(spark, "tokens-test")
    token_files.write_token_files(none, path)
    assert token_files.read_token_files(spark, path).count() == 0
    assert token_counts.token_counts(none).count() == byte_pairs.encode_documents(none).count() == 0


def test_byte_pairs_equal_the_library_and_decode(docs):
    import tiktoken
    with open(os.path.join(FOLDER, byte_pairs.VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = [(i, hashlib.sha256(np.array(library.encode_ordinary(t), "<u4").tobytes()).hexdigest(), t.encode()) for i, t in texts(docs)]
    found = byte_pairs.encode_documents(docs).select("doc_id", F.sha2("ids", 256), "decoded").collect()
    assert sorted(((i, s, bytes(d)) for i, s, d in found), key=str) == sorted(expected, key=str)
