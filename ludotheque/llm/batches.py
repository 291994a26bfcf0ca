"""Small helpers for functions that Spark runs on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def by_bytes(batch: pa.RecordBatch, text: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes together, so that
    memory depends on the longest text and not on how many long texts meet in one batch."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session send at most so many rows to Python at once.  With whole documents,
    batches of Spark's usual 10,000 rows take a large part of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return batch.column(text).fill_null("").to_pylist()


def block_pairs(block: Column, blocks: Column) -> Column:
    """All pairs (left, right) with left <= right that one block of several forms with the
    blocks 0 to ``blocks`` - 1.  A row in each pair brings any two rows together."""
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least(block, other).alias("left"), F.greatest(block, other).alias("right")))


def set_aside(docs: DataFrame, read: set[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to documents and return their own columns.  ``work`` reads the columns
    ``read``; all others go by neutral names meanwhile, so those it adds can't replace them."""
    neutral = [name if name.lower() in read else f"column {i}" for i, name in enumerate(docs.columns)]
    return work(docs.toDF(*neutral)).select(*neutral).toDF(*docs.columns)
