"""Token ids of whole texts by a vocabulary whose tokens never span white space.

Every word is encoded once for each Python worker and kept, also for the worker's next tasks:
token ids of a text are those of its words in a row.  The vocabulary files meant here lower-case a text, drop its white space and
split letters from signs, so cutting at a space, at a line end, or between a letter and the
comma or full stop that ends a word changes nothing.
"""

from __future__ import annotations

import functools
import os
import struct
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept by a worker at most.  Words that come later are encoded in each batch they occur in.
KEPT_WORDS = 400_000
#: Longer words are never kept.
KEPT_LENGTH = 100

#: Pattern and replacement that put a space before the sign that ends a word.
_SIGN_AFTER_WORD = r"([a-z])([.,])([ \n])", r"\1 \2\3"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def forget_some(kept: dict[str, bytes], new: Iterable[str]) -> None:
    """Take words out again that would let a worker's memory grow with its data."""
    full = len(kept) > KEPT_WORDS
    for word in [w for w in new if full or len(w) > KEPT_LENGTH]:
        del kept[word]


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabularies of byte-level tokens:
    visible Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts word by word with the tokenizers library.

    Special strings inside a text become special tokens, as the library does by default;
    no begin, end or other tokens are added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._ids: dict[str, bytes] = {}

    def _words(self, texts: pa.Array) -> pa.ListArray:
        # Special strings are looked for before lower-casing, so texts with one keep their case.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        apart = pc.replace_substring_regex(lower, *_SIGN_AFTER_WORD)
        return pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")

    def _is_one_word(self, word: str) -> bool:
        """Whether the library's own preparation would hand this word to its model as it is."""
        return word.isalpha() and word.islower() and (word.isascii() or unicodedata.is_normalized("NFC", word))

    def _encode(self, words: Iterable[str]) -> dict[str, bytes]:
        plain, others = [], []
        for word in words:
            (plain if self._is_one_word(word) else others).append(word)
        found = {}
        for word in plain:
            mapped = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            found[word] = _packed([t.id for t in self._model.tokenize(mapped)])
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found.update((w, _packed(e.ids)) for w, e in zip(others, encoded))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text starts among them, with the
        end of the last one.  A null text has no tokens."""
        split = self._words(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = self._encode([word for word in distinct if word not in self._ids])
        self._ids.update(new)
        of_word = [self._ids[word] for word in distinct]
        forget_some(self._ids, new)

        sizes = np.fromiter(map(len, of_word), np.int64, len(of_word)) // 4
        firsts = np.cumsum(sizes) - sizes
        used = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[used])])
        places = np.arange(ends[-1]) + np.repeat(firsts[used] - ends[:-1], sizes[used])
        return np.frombuffer(b"".join(of_word), dtype="<i4")[places], ends[split.offsets.to_numpy()]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, shared by all tasks that a Python worker runs."""
    return WordEncoder(path)
