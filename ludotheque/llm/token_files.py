"""Write documents as token ids in ORC files, and read them back.

ORC suits token ids: integers are run-length encoded in stripes that tasks read in parallel,
row indexes and Bloom filters on the document id let a reader skip stripes without it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludotheque.llm.batches import by_bytes
from ludotheque.llm.tokenizer import tokenizer_file, word_encoder

VOCABULARY = "word_bpe_49k.json"
#: ORC settings: rows between index entries, and the column with Bloom filters.
FORMAT = {"compression": "zstd", "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20),
          "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, folder: str | None = None,
                      vocabulary: str = VOCABULARY, files: int | None = None) -> None:
    """Encode every document, append ``end_id`` and write the ids under ``path`` in ascending
    order of doc_id: within each file, and from one part to the next.

    Null and empty texts hold the end id alone.  Documents that share a doc_id lie side by
    side, and those with a null doc_id come first.  ``path`` must not exist yet.

    Columns written: part (number of the file in document order), doc_id, start_in_part
    (ids before the document in its file), n_tokens, ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, start = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer_file(vocabulary, folder))
        for batch in batches:
            for rows in by_bytes(batch, most=2 << 20):
                ids, starts = encoder.encode(rows.column("text"))
                values = np.insert(ids, starts[1:], end_id)
                ends = starts + np.arange(len(starts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows.num_rows, part, np.int32)), rows.column("doc_id"),
                     pa.array(ends[:-1] + start), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id"))
    writer = ordered.mapInArrow(encode, SCHEMA).write
    writer.options(**FORMAT).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents under ``path``: doc_id, start (ids of all documents before it), ids.

    Only the numbers of ids in each file are added up to find where a file starts.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    sizes = stored.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("base"))
    # One row for each file: small for any number of documents.
    return stored.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Where each stored document starts, how many ids it has, and their unsigned crc32 as
    little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
