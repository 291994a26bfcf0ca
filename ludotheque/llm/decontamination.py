"""Find passages of benchmark texts in training documents, and take them out.

Every run of ``width`` benchmark words is a window; a shorter benchmark text is one window.
The windows' hashes form a set that each task holds.  Tasks look up the hashes of their
documents' windows in it and compare the words of each hit letter by letter, so that equal
hashes alone never count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludotheque.llm.batches import by_bytes
from ludotheque.llm.words import NO_LETTER, mixed, text_buffer, words_at
from ludotheque.session import materialize

#: Benchmark text that one pass over the documents looks for.  A task holds about 12 times as much.
PASS_BYTES = 8 << 20
_PASSAGES = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, stop: bigint>>>"
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def window_hashes(words: np.ndarray, widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``widths``, ascending, the hashes of all runs of so many words."""
    joined = words[:0]
    for width in range(1, int(widths[-1]) + 1 if len(widths) else 0):
        if width > len(words):
            return
        joined = words.copy() if width == 1 else joined[:-1] * _STEP + words[width - 1:]
        if width in widths:
            yield width, mixed(joined + np.uint64(width))


def _passes(items: DataFrame, most: int) -> Iterator[tuple[list[str | None], list[str]]]:
    """Ids and texts of the benchmark, cut into passes of about ``most`` bytes: one at least."""
    ids, texts, size, cut = [], [], 0, False
    for row in items.select(F.col("item_id").cast("string"), "text").where("text <> ''").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= most:
            yield ids, texts
            ids, texts, size = [], [], 0
            cut = True
    if texts or not cut:
        yield ids, texts


def window_set(ids: list[str | None], texts: list[str], width: int) -> dict[str, np.ndarray | list]:
    """The distinct windows of some benchmark texts, sorted by hash, each with the place of its
    words and the items that have it."""
    data, ends = text_buffer(pa.array(texts, pa.string()))
    hashes, starts, stops = words_at(data, ends, NO_LETTER)
    first = np.searchsorted(starts, ends)
    many = np.diff(first)
    widths = np.unique(np.minimum(many[many > 0], width))
    names = sorted({i for i in ids if i is not None})
    place = {name: n for n, name in enumerate(names)}
    item = np.repeat([place.get(i, -1) for i in ids], many).astype(np.int64)
    left = np.repeat(first[1:], many) - np.arange(len(hashes))
    short = np.repeat(np.where(many < width, many, 0), many)
    found = [(hashes[:0], first[:0], first[:0])]
    for size, joined in window_hashes(hashes, widths):
        # Whole windows inside a text; for a short text only the one that starts with it.
        at = np.flatnonzero(left[:len(joined)] == size) if size < width else np.flatnonzero(left[:len(joined)] >= size)
        if size < width:
            at = at[short[at] == size]
        found.append((joined[at], at, np.full(len(at), size)))
    key, at, size = map(np.concatenate, zip(*found))
    order = np.lexsort((item[at], key))
    key, at, size = key[order], at[order], size[order]
    new = np.flatnonzero(np.diff(key, prepend=key[:1] + np.uint64(1))) if len(key) else at
    bits = min(max(len(new).bit_length() + 4, 16), 26)
    marks = np.zeros(1 << bits, bool)
    marks[key >> np.uint64(64 - bits)] = True
    return {"widths": widths, "key": key[new], "at": at[new], "size": size[new], "ends": np.append(new, len(key)),
            "items": item[at], "names": names, "marks": marks, "data": _LOWER[data], "starts": starts, "stops": stops}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, in a row."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _equal(held: dict[str, np.ndarray | list], windows: np.ndarray, data: np.ndarray, starts: np.ndarray, stops: np.ndarray,
           at: np.ndarray) -> np.ndarray:
    """Whether the words from ``at`` on are those of the windows, compared by their letters."""
    size = held["size"][windows]
    own, other = _ranges(at, size), _ranges(held["at"][windows], size)
    letters = stops[own] - starts[own]
    same = letters == held["stops"][other] - held["starts"][other]
    checked = np.flatnonzero(same)
    letters = letters[checked]
    differ = _LOWER[data[_ranges(starts[own[checked]], letters)]] != held["data"][_ranges(held["starts"][other[checked]], letters)]
    same[np.repeat(checked, letters)[differ]] = False
    return np.logical_and.reduceat(same, np.cumsum(size) - size) if len(size) else same


def hits(held: dict[str, np.ndarray | list], data: np.ndarray, ends: np.ndarray, hashes: np.ndarray, starts: np.ndarray,
         stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of the set occur in some texts: the first word of each, and the window."""
    last = np.searchsorted(starts, ends)[1:]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    shift = np.uint64(64 - (len(held["marks"]).bit_length() - 1))
    for size, joined in window_hashes(hashes, held["widths"]):
        at = np.flatnonzero(held["marks"][joined >> shift])
        window = np.minimum(np.searchsorted(held["key"], joined[at]), len(held["key"]) - 1)
        inside = at + size <= last[np.searchsorted(last, at, side="right")]
        keep = (held["key"][window] == joined[at]) & (held["size"][window] == size) & inside
        at, window = at[keep], window[keep]
        for i in range(0, len(at), 1 << 16):
            part = slice(i, i + (1 << 16))
            same = _equal(held, window[part], data, starts, stops, at[part])
            found.append((at[part][same], window[part][same]))
    return tuple(map(np.concatenate, zip(*found)))


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, into: str = "passages",
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Find the windows of benchmark ``items`` (item_id, text) in all documents.

    Words are runs of ASCII letters and digits and all characters beyond ASCII, compared
    without ASCII case.  A null or empty text has no words; a benchmark text without words has
    no window.  A benchmark text without item_id is looked for, but not named.  Texts that share
    an item_id are one item.  Every document gives one row, with all its columns.

    A benchmark of more than ``pass_bytes`` takes several passes over the documents, each
    with a part of it, so that no task ever holds more.

    Returns the columns of ``docs`` and then ``into``, which replaces a column of this name:
    n_words, n_hit (words inside a window), items (ids of those that occur, sorted), and spans
    (start and stop in bytes of each run of hit words).
    """
    docs = docs.withColumn(into, F.lit(None).cast(_PASSAGES))
    for number, part in enumerate(_passes(items, pass_bytes)):
        if number:
            docs = materialize(docs, "searched-documents")
        held = docs.sparkSession.sparkContext.broadcast(window_set(*part, width))
        docs = docs.withColumn(into, _search(held)("text", into))
    return docs


def _search(held: Broadcast) -> Callable[..., Column]:
    """A column function of the text and of what earlier passes found in it."""
    @F.arrow_udf(_PASSAGES)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, before], ["text", "before"])
        found = [_described(held.value, part.column("text"), part.column("before").to_pylist()) for part in by_bytes(rows)]
        return pa.concat_arrays(found) if found else before

    return search


def _described(held: dict[str, np.ndarray | list], texts: pa.Array, before: list[dict | None]) -> pa.Array:
    """What is known of each text after this pass, given what was found ``before``."""
    data, ends = text_buffer(texts)
    hashes, starts, stops = words_at(data, ends, NO_LETTER)
    first = np.searchsorted(starts, ends)
    at, window = hits(held, data, ends, hashes, starts, stops)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + held["size"][window], -1)
    hit = np.cumsum(change[:-1]) > 0
    owner = np.searchsorted(first, at, side="right") - 1
    order = np.argsort(owner, kind="stable")
    window, cuts = window[order], np.searchsorted(owner[order], np.arange(len(ends)))
    rows = []
    for i, old in enumerate(before):
        own = hit[first[i]:first[i + 1]]
        items = set(old["items"]) if old else set()
        if old:
            for span in old["spans"]:
                a, b = np.searchsorted(starts[first[i]:first[i + 1]] - ends[i], [span["start"], span["stop"]])
                own[a:b] = True
        if cuts[i] < cuts[i + 1]:
            own_windows = np.unique(window[cuts[i]:cuts[i + 1]])
            a = held["ends"][own_windows]
            places = np.unique(held["items"][_ranges(a, held["ends"][own_windows + 1] - a)])
            items |= {held["names"][n] for n in places if n >= 0}
        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)) + first[i]
        spans = [{"start": a, "stop": b} for a, b in zip((starts[edges[::2]] - ends[i]).tolist(), (stops[edges[1::2] - 1] - ends[i]).tolist())]
        rows.append({"n_words": len(own), "n_hit": int(own.sum()), "items": sorted(items), "spans": spans})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                     ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))


def decontaminate(docs: DataFrame, items: DataFrame, width: int = 10, most: float = 0.5) -> DataFrame:
    """Take benchmark passages out of all documents (see ``find_passages``), and drop documents
    of which they make up more than the share ``most`` of all words.

    Cut passages leave a single space.  Returns the columns of ``docs`` with the text that stays.
    """
    name = max(docs.columns, key=len) + " passages"
    found = find_passages(docs, items, width, name)
    seen, text = found[name], F.col("text").cast("binary")
    # The first piece starts with the text, each other one where a span stops.
    starts = F.concat(F.array(F.lit(0).cast("long")), seen["spans"]["stop"])
    stops = F.concat(seen["spans"]["start"], F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    clean = F.when(seen["n_hit"] > 0, F.array_join(pieces, " ")).otherwise(F.col("text"))
    return (found.where((seen["n_hit"] == 0) | (seen["n_hit"] <= most * seen["n_words"]))
            .withColumn("text", clean).select(*docs.columns))
