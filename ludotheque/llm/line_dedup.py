"""Drop lines that many documents share.

Two Bloom filters of a fixed size note which line hashes were seen once and which twice; only
lines that the second one suspects of repeating are shuffled, where their texts are counted
exactly.  A filter that is too small for the data lets more lines pass as suspects and changes
no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ludotheque.llm.batches import by_bytes, texts_of
from ludotheque.llm.bloom import FILTER_BITS, build_filters, may_hold, may_match
from ludotheque.session import materialize

_WHITE = b" \t\n\x0b\x0c\r"


def _keys(text: str, least: int) -> list[bytes]:
    """The key of each line: stripped of ASCII white space and lower-cased in ASCII.  Lines
    whose key has fewer than ``least`` characters have none."""
    keys = [line.strip(_WHITE) for line in text.encode("utf-8", "replace").lower().split(b"\n")]
    return [k if len(k) >= least and (k.isascii() or len(k.decode()) >= least) else b"" for k in keys]


def _line_keys(rows: pa.RecordBatch, least: int) -> list[set[bytes]]:
    return [{*_keys(text, least)} - {b""} for text in texts_of(rows)]


def _hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def repeated_filter(docs: DataFrame, least: int, bits: int = FILTER_BITS) -> bytes:
    """A Bloom filter that holds at least every line key found in two or more documents."""
    def keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in by_bytes(batch):
            counts = Counter(key for keys in _line_keys(rows, least) for key in keys)
            yield _hashes(counts), np.fromiter(counts.values(), int)

    return build_filters(docs.select("text"), keys, bits)[1]


def suspected_lines(docs: DataFrame, least: int, bits: int = FILTER_BITS) -> DataFrame:
    """Each document's distinct line keys that may occur in another document too: doc_id, key."""
    lines = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, least, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_bytes(batch):
                held = _line_keys(rows, least)
                owner = np.repeat(np.arange(len(held)), [len(keys) for keys in held])
                flat = [key for keys in held for key in keys]
                if flat:
                    hits = np.flatnonzero(may_hold(lines.value, _hashes(flat)))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(owner[hits])), pa.array([flat[i] for i in hits], pa.binary())],
                        ["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(suspects, "doc_id long, key binary")


def repeated_lines(suspects: DataFrame, documents: int = 5) -> DataFrame:
    """The suspected keys that at least ``documents`` documents hold, counted exactly, and the
    largest doc_id that holds each: key, keep_id."""
    return (suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keep_id"))
            .where(F.col("n") >= documents).select("key", "keep_id"))


def drop_repeated_lines(docs: DataFrame, least: int = 40, documents: int = 5, bits: int = FILTER_BITS) -> DataFrame:
    """Remove from every document the lines that at least ``documents`` documents share, but
    leave them in the document with the largest doc_id that holds them.

    Lines are compared without white space at their ends and without ASCII case; those with
    fewer than ``least`` characters always stay.  A null text is one empty line.  Every row
    stays, with its other columns.  Rows that repeat a doc_id count as documents of their own
    and keep or lose a line together; rows without doc_id count too, but lose nothing.

    Returns the columns of ``docs`` with the new text, then n_lines (before dropping) and
    n_dropped, which replace columns of these names.
    """
    suspects = materialize(suspected_lines(docs, least, bits), "suspected-lines")
    lost = materialize(suspects.join(repeated_lines(suspects, documents), "key").where("doc_id < keep_id")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "lost-lines")
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    text = names.index("text")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_bytes(batch):
                kept, before, dropped = [], [], []
                for whole, keys in zip(texts_of(rows), rows.column("lost keys").to_pylist()):
                    lines = whole.split("\n")
                    stay = lines
                    if keys:
                        gone = {*keys}
                        stay = [line for line, key in zip(lines, _keys(whole, least)) if key not in gone]
                    kept.append("\n".join(stay))
                    before.append(len(lines))
                    dropped.append(len(lines) - len(stay))
                columns = [rows.column(i) for i in range(len(names))]
                columns[text] = pa.array(kept, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    schema = StructType(docs.schema.fields).add("n_lines", LongType()).add("n_dropped", LongType())
    may_lose = may_match(lost.select("doc_id"), docs["doc_id"])
    some = docs.where(may_lose).join(lost, docs["doc_id"] == lost["doc_id"], "left").select(
        *[docs[c] for c in names], lost["keys"].alias("lost keys"))
    others = docs.where(~may_lose).select(*[docs[c] for c in names], F.lit(None).cast("array<binary>").alias("lost keys"))
    return some.unionAll(others).mapInArrow(drop, schema)
