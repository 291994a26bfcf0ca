"""Exact duplicates, found against stored snapshots and within a new batch.

A snapshot is written once and never changed: for each bucket of text digests it keeps the
distinct digests and a static binary-fuse filter over them, about nine bits a digest.  New
digests meet the small filters first.  Only those that pass are joined to the stored digests,
and their texts compared byte by byte; duplicates among new texts are grouped on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludotheque.llm.bloom import may_match
from ludotheque.llm.words import mixed
from ludotheque.session import materialize, scratch_path

#: Digests for each bucket, on average: a filter of one bucket is built by one task.
BUCKET_ROWS = 100_000


def _segments(n: int) -> tuple[int, int]:
    """Length of a segment and number of places of a filter over n keys: each key has one
    place in each of three neighbouring segments."""
    length = 1 << int(np.floor(np.log(max(n, 4)) / np.log(3.33) + 2.25))
    capacity = int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 4)))))
    count = max(1, -(-capacity // length) - 2)
    return length, (count + 2) * length


def _placed(keys: np.ndarray, seed: int, length: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places and an 8-bit fingerprint for each 64-bit key."""
    h = mixed(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((h >> np.uint64(32)) * np.uint64(places - 2 * length)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * length)) ^ (h & mask)
    return np.stack([first, second, third], axis=1).astype(np.int64), (mixed(h) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, bytes]:
    """A binary-fuse filter over distinct 64-bit keys: its seed and fingerprints.

    Places with a single key left are peeled off, all such places at once; fingerprints are
    then set in the reverse order.  A seed with which some keys never get a place of their
    own is replaced by the next.
    """
    length, places = _segments(len(keys))
    for seed in range(1000):
        at, prints = _placed(keys, seed, length, places)
        left, rounds = np.ones(len(keys), bool), []
        count = np.bincount(at.ravel(), minlength=places)
        owner = np.zeros(places, np.int64)
        for k in range(3):
            np.bitwise_xor.at(owner, at[:, k], np.arange(len(keys)))
        alone = np.flatnonzero(count == 1)
        while len(alone):
            owners, first = np.unique(owner[alone], return_index=True)
            alone = alone[first]
            rounds.append((owners, alone))
            left[owners] = False
            for k in range(3):
                np.subtract.at(count, at[owners, k], 1)
                np.bitwise_xor.at(owner, at[owners, k], owners)
            touched = np.unique(at[owners])
            alone = touched[count[touched] == 1]
        if not left.any():
            break
    else:
        raise ValueError("no filter found: the keys are not distinct")
    table = np.zeros(places, np.uint8)
    for owners, spots in reversed(rounds):
        table[spots] = 0
        table[spots] = prints[owners] ^ table[at[owners, 0]] ^ table[at[owners, 1]] ^ table[at[owners, 2]]
    return seed, table.tobytes()


def may_hold(keys: np.ndarray, n: int, seed: int, table: bytes) -> np.ndarray:
    """Which keys a filter over n keys may hold: all that it was built from, and of others
    about one in 256."""
    length, places = _segments(n)
    at, prints = _placed(keys, seed, length, places)
    cells = np.frombuffer(table, np.uint8)
    return (cells[at[:, 0]] ^ cells[at[:, 1]] ^ cells[at[:, 2]]) == prints


@dataclass(frozen=True)
class Snapshot:
    """Where the tables of a snapshot are, and over how many buckets its digests spread."""

    path: str
    buckets: int

    def groups(self, spark: SparkSession) -> DataFrame:
        """digest, keep_id (largest doc_id) and n (rows) of each distinct text."""
        return spark.read.schema("digest binary, keep_id long, n long").parquet(f"{self.path}/groups")

    def filters(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("bucket int, n long, seed int, prints binary").parquet(f"{self.path}/filters")


def with_digest(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of the whole text, null as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def _in_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(digests: pa.Array) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), dtype="<u8")


def build_snapshot(docs: DataFrame, path: str | None = None, bucket_rows: int = BUCKET_ROWS) -> Snapshot:
    """Write the distinct text digests of ``docs`` and their filters to a new folder."""
    spark = docs.sparkSession
    path = path or scratch_path(spark, "snapshot")
    groups = with_digest(docs).groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups.write.parquet(f"{path}/groups")
    groups = Snapshot(path, 1).groups(spark)
    snapshot = Snapshot(path, max(1, -(-groups.count() // bucket_rows)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parts = None, []
        for batch in batches:
            buckets, keys = batch.column("bucket").to_numpy(), _keys(batch.column("digest"))
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if parts and buckets[start] != bucket:
                    yield filter_row(bucket, parts)
                    parts = []
                bucket = buckets[start]
                parts.append(keys[start:end])
        if parts:
            yield filter_row(bucket, parts)

    def filter_row(bucket: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.unique(np.concatenate(parts))
        seed, prints = build_filter(keys)
        return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "n": [len(keys)],
                                           "seed": pa.array([seed], pa.int32()), "prints": [prints]})

    (groups.select("digest", _in_bucket(snapshot.buckets)).repartition("bucket").sortWithinPartitions("bucket")
     .mapInArrow(build, "bucket int, n long, seed int, prints binary").write.parquet(f"{path}/filters"))
    return snapshot


def screened(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of ``groups`` whose digest a snapshot's filters may hold.  Filters travel to
    the digests of their bucket, one at a time."""
    spark = groups.sparkSession
    names = groups.columns

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, own = None, None
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                rows = batch.slice(start, end - start)
                if buckets[start] != bucket:
                    bucket, own = buckets[start], None
                if rows.column("prints")[0].is_valid:
                    own = [rows.column(k)[0].as_py() for k in ("size", "seed", "prints")]
                    rows = rows.slice(1)
                if own and rows.num_rows:
                    yield rows.filter(pa.array(may_hold(_keys(rows.column("digest")), *own))).select(names)

    filters = snapshot.filters(spark).select("bucket", F.col("n").alias("size"), "seed", "prints")
    both = filters.unionByName(groups.withColumn("bucket", _in_bucket(snapshot.buckets)), allowMissingColumns=True)
    return (both.repartition("bucket").sortWithinPartitions("bucket", F.col("prints").isNull())
            .mapInArrow(screen, groups.schema))


def _one_text(pairs: DataFrame, docs: DataFrame, keep_id: str, name: str) -> DataFrame:
    """The text of the row that stays in each group of ``pairs``: digest, ``name``."""
    whole = docs.where(may_match(pairs.select(keep_id), F.col("doc_id"))).select("doc_id", F.coalesce("text", F.lit("")).alias(name))
    whole = whole.withColumn("own", F.unhex(F.sha2(name, 256)))
    return (pairs.join(whole, (F.col("digest") == F.col("own")) & F.col(keep_id).eqNullSafe(F.col("doc_id")))
            .dropDuplicates(["digest"]).select("digest", name))


def known_groups(groups: DataFrame, new: DataFrame, old: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Which ``groups`` of equal texts in ``new`` the snapshot of ``old`` holds as well, compared
    byte by byte: digest, old_keep, old_n."""
    stored = snapshot.groups(new.sparkSession).select("digest", F.col("keep_id").alias("old_keep"), F.col("n").alias("old_n"))
    pairs = materialize(screened(groups, snapshot).join(stored, "digest"), "known-digests")
    return (pairs.join(_one_text(pairs, new, "keep_id", "new_text"), "digest")
            .join(_one_text(pairs, old, "old_keep", "old_text"), "digest")
            .where(F.when(F.col("new_text") == F.col("old_text"), True)
                   .otherwise(F.raise_error(F.lit("two different texts share a SHA-256 digest"))))
            .select("digest", "old_keep", "old_n"))


def exact_duplicates(new: DataFrame, old: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Group the documents of ``new`` and ``old`` by identical text; the one with the largest
    doc_id stays.  ``snapshot`` was built from ``old``.

    A null text equals an empty one.  Every row gives one row, repeated rows included: copies
    of the row that stays are kept with it.  Rows without doc_id only stay where no equal text
    has an id.  Only doc_id and text are read.

    Returns doc_id, keep_id, group_size, kept, digest (SHA-256 of the text).
    """
    spark = new.sparkSession
    groups = materialize(with_digest(new).groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")), "new-groups")
    known = materialize(known_groups(groups, new, old, snapshot), "known-groups")
    every = (groups.join(known, "digest", "left")
             .select("digest", F.greatest("keep_id", "old_keep").alias("keep_id"),
                     (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("group_size"))
             .unionAll(snapshot.groups(spark).join(known, "digest", "left_anti").select("digest", "keep_id", "n")))
    return (with_digest(new.select("doc_id", "text").unionAll(old.select("doc_id", "text"))).join(every, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))
