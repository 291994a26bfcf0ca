"""Word and shingle hashes of whole texts, computed on Arrow's UTF-8 buffers.

Words are runs of bytes that are not between words: white space, or another set of ASCII
bytes.  So bytes can be looked at one by one: no byte of a longer UTF-8 character is below 128.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer texts are hashed in slices cut between words.
SLICE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: All ASCII bytes but letters and digits.
NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A random 64-bit value for each byte, upper-case ASCII letters sharing those of lower case.
_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of their bits can serve as a smaller hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, np.uint64(pow(int(_BASE), -1, 2**64))):
        steps = np.full(n + 1, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column's texts in one array, and the n + 1 places where they
    start and end in it.  Nulls are empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def _cuts(white: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into slices of about SLICE bytes, each ending with a text or at white space."""
    start, n = 0, len(white)
    while start < n:
        end = min(start + SLICE, n)
        at = int(np.searchsorted(ends, end, side="right")) - 1
        if ends[at] > start:
            end = int(ends[at])
        else:
            stop = int(ends[at + 1])
            while end < stop and not white[end]:
                after = white[end:min(end + SLICE, stop)]
                end += int(after.argmax()) if after.any() else len(after)
        yield start, end
        start = end


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of some texts (see ``text_buffer``), ignoring ASCII case,
    and the n + 1 places where each text's words start and end among them."""
    hashes, starts, _ = words_at(data, ends)
    return hashes, np.searchsorted(starts, ends)


def words_at(data: np.ndarray, ends: np.ndarray, between: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of some texts, ignoring ASCII case, and the bytes at which
    it starts and ends.  ``between`` marks the byte values that are no part of a word."""
    white = between[data]
    hashes, starts, stops = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    borders = ends[1:-1]
    for start, end in _cuts(white, ends):
        part, word = data[start:end], ~white[start:end]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = borders[np.searchsorted(borders, start, "right"):np.searchsorted(borders, end, "left")] - start
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        power, inverse = _powers(max(SLICE, 1 << (len(part) - 1).bit_length()))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * power[:len(part)], out=total[1:])
        hashes.append(mixed((total[last] - total[first]) * inverse[first]))
        starts.append(first + start)
        stops.append(last + start)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(stops)


def shingle_sets(words: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words, and the n + 1
    places where each text's set starts and ends.  A text with fewer words has its whole
    sequence as its only shingle, a text without words has none."""
    many = np.diff(ends)
    joined = np.zeros(len(words), np.uint64)
    if len(words) >= width:
        joined[:len(words) - width + 1] = words[:len(words) - width + 1]
        for k in range(1, width):
            joined[:len(words) - width + 1] *= _BASE
            joined[:len(words) - width + 1] += words[k:len(words) - width + 1 + k]
    joined = mixed(joined)
    for i in np.flatnonzero((many > 0) & (many < width)):
        whole = 0
        for h in words[ends[i]:ends[i + 1]]:
            whole = (whole * int(_BASE) + int(h)) % 2**64
        joined[ends[i]] = mixed(np.array([whole + int(many[i])], np.uint64))[0]
    size = np.where(many >= width, many - width + 1, np.minimum(many, 1))
    keep = np.zeros(len(words), bool)
    for a, n in zip(ends[:-1].tolist(), size.tolist()):
        if n:
            own = joined[a:a + n]
            own.sort()
            keep[a] = True
            np.not_equal(own[1:], own[:-1], out=keep[a + 1:a + n])
    counts = np.concatenate([[0], np.cumsum(keep)])
    return joined[keep], counts[ends]
