"""Count the tokens of every document without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ludotheque.llm.batches import by_bytes
from ludotheque.llm.tokenizer import tokenizer_file, word_encoder

VOCABULARY = "word_bpe_49k.json"


def token_counts(docs: DataFrame, limit: int = 2048, folder: str | None = None,
                 vocabulary: str = VOCABULARY) -> DataFrame:
    """Size of every document in bytes and in tokens, and whether it passes ``limit`` tokens.

    Texts are encoded in batches of about equal bytes, cut at white space into words, and
    only lengths leave the task.  A null or empty text has no tokens.  Each row gives one
    row, so repeated rows are counted each time; a null doc_id stays null; columns other
    than doc_id and text are not read.

    Returns doc_id, n_bytes, n_tokens, over_limit.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file(vocabulary, folder))
        for batch in batches:
            for part in by_bytes(batch, most=2 << 20):
                tokens = pa.array(np.diff(encoder.encode(part.column("text"))[1]))
                size = pc.binary_length(part.column("text")).fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), size, tokens, pc.greater(tokens, limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
