"""Bloom filters of a fixed size that tasks build side by side.

A filter's size does not depend on the data, so it can be sent to every task.  With more keys
than it is meant for it lets more of them pass; whatever uses it has to be right even then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a filter: 2^26 bits are 8 MB, enough for some 10 million keys.
FILTER_BITS = 26
#: Filters travel in so many slices.
SLICES = 16
#: Tasks that build filters: each holds and sends one pair of them, whatever it reads.
FILTER_TASKS = 64


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two places in a filter for each 64-bit hash, as rows."""
    return np.stack([hashes >> np.uint64(64 - bits), hashes & np.uint64((1 << bits) - 1)], axis=1).astype(np.int64)


def _held(cells: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((cells[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=1)


def _note(cells: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(cells, places.ravel() >> 3, np.uint8(1) << (places.ravel() & 7).astype(np.uint8))


def may_hold(cells: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter may hold: all that were noted, and a few others."""
    return _held(np.frombuffer(cells, np.uint8), _places(hashes, (len(cells) * 8).bit_length() - 1))


def build_filters(rows: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
                  bits: int = FILTER_BITS) -> tuple[bytes, bytes]:
    """Two filters over the keys of ``rows``: one holds the keys seen at all, the other those
    seen twice or more.  ``keys`` gives distinct hashes and how often each was seen, in parts."""
    size = (1 << bits) // 8

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for hashes, counts in keys(batch):
                places = _places(hashes, bits)
                _note(twice, places[_held(once, places) | (counts > 1)])
                _note(once, places)
        for i, (a, b) in enumerate(zip(np.split(once, SLICES), np.split(twice, SLICES))):
            if a.any():
                yield slice_row(i, a, b)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[k], np.uint8) for k in ("once", "twice"))
                if row["slice"] in found:
                    before = found[row["slice"]]
                    once, twice = before[0] | once, before[1] | twice | before[0] & once
                found[row["slice"]] = once, twice
        for i, both in found.items():
            yield slice_row(i, *both)

    def slice_row(i: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})

    schema = "slice int, once binary, twice binary"
    merged = rows.coalesce(FILTER_TASKS).mapInArrow(build, schema).repartition(SLICES, "slice").mapInArrow(merge, schema)
    whole = np.zeros((2, SLICES, size // SLICES), np.uint8)
    for row in merged.toLocalIterator():
        whole[:, row["slice"]] = [np.frombuffer(row[k], np.uint8) for k in ("once", "twice")]
    return whole[0].tobytes(), whole[1].tobytes()


def may_match(ids: DataFrame, column: Column, bits: int = FILTER_BITS) -> Column:
    """Whether a value of ``column`` may occur in the only column of ``ids``: a cheap test that
    spares most rows of a large table a shuffle to a join with few ids."""
    def keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = np.unique(batch.column("hash").to_numpy()).view(np.uint64)
        yield hashes, np.ones(len(hashes))

    cells = ids.sparkSession.sparkContext.broadcast(build_filters(ids.select(F.xxhash64(ids.columns[0]).alias("hash")), keys, bits)[0])

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(cells.value, hashes.to_numpy().view(np.uint64)))

    return test(F.xxhash64(column))
