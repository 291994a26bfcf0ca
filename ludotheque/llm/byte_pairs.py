"""Byte-level BPE on a sentencepiece model made from a list of ranked byte strings.

The model is put together from the vocabulary alone, nothing is trained: each byte becomes
one letter, each byte string a piece whose score is minus its rank, so that the library
merges pairs in rank order.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ludotheque.llm.batches import by_bytes, texts_of
from ludotheque.llm.tokenizer import forget_some, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How texts are split before merging: published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters for the bytes 0 to 255: none is white space or has a case or composed form.
_LETTERS = {byte: chr(0x4E00 + byte) for byte in range(256)}
#: A space with white space, or the text's end, on both sides: only there can a split run over a space.
_unsafe_space = re.compile(r"\s (?:\s|\Z)")


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary's byte strings by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranked[i] for i in range(len(ranked))]


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i + 1 is ``tokens[i]``; piece 0 is the
    unknown piece that the format demands, which no text can reach."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    model = formats.ModelProto()
    model.trainer_spec.model_type = formats.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = 0
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0.0, type=formats.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(_LETTERS), score=-float(rank))
    return model.SerializeToString()


class BytePairs:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, path: str, pattern: str = PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        self._tokens = read_ranks(path)
        self._pieces = SentencePieceProcessor(model_proto=piece_model(self._tokens))
        self._split = regex.compile(pattern).findall
        self._ids: dict[str, bytes] = {}

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Split each chunk by the pattern and encode every match on its own."""
        matches = [self._split(chunk) for chunk in chunks]
        flat = [m.encode("utf-8", "replace").decode("latin-1").translate(_LETTERS) for ms in matches for m in ms]
        pieces = iter(self._pieces.encode(flat, num_threads=1))
        return [(np.array([i for _ in ms for i in next(pieces)], dtype="<u4") - np.uint32(1)).astype("<u4").tobytes()
                for ms in matches]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers.

        A text is cut before its single spaces, where the pattern always splits, and each
        distinct chunk is encoded once.
        """
        cut = []
        for text in texts:
            first, *rest = [text] if _unsafe_space.search(text) else text.split(" ")
            cut.append([first, *[" " + chunk for chunk in rest]])
        new = list(set().union(*cut) - self._ids.keys())
        self._ids.update(zip(new, self._encode(new)))
        ids = [b"".join(map(self._ids.__getitem__, chunks)) for chunks in cut]
        forget_some(self._ids, new)
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.cache
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a vocabulary file, shared by all tasks that a Python worker runs."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Encode every document to byte-pair token ids and decode them again.

    A null or empty text has no ids and decodes to nothing.  Each row gives one row, repeated
    rows and null ids included; columns other than doc_id and text are not read.

    Returns doc_id, ids (little-endian unsigned 32-bit integers), decoded (bytes).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer_file(vocabulary, folder))
        for batch in batches:
            for rows in by_bytes(batch):
                ids = pairs.encode(texts_of(rows))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")
