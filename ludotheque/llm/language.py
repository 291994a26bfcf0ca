"""Tell the language of documents with a small convolutional network over bytes.

A window of bytes passes through filters of several widths; the largest answer of each filter
over the window goes to a softmax over the languages.  The first layer sees one byte at a time
out of 256, so a filter is a table of weights by position and byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludotheque.llm.batches import by_bytes
from ludotheque.llm.words import text_buffer

#: Bytes that the network sees at once.
WINDOW = 256
#: Windows that are looked at together: few enough for the processor's cache.
AT_ONCE = 32
#: Width of the filters and how many there are of each.
FILTERS = {2: 16, 3: 16, 4: 16}
#: Size of the vector that stands for a byte.
BYTE_SIZE = 8
#: Labelled documents used for training at most, and windows cut from them; every language
#: has an equal share of both.
TRAINING_DOCUMENTS = 4000
TRAINING_WINDOWS = 12000
UNKNOWN = "und"

#: Letters and marks above 127 are told apart, signs and digits are not: they say little
#: about a language.  Upper case is read as lower case.
_CODES = np.array([b if b >= 128 or 97 <= b <= 122 or b == 39 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256)], dtype=np.uint8)


@dataclass
class Network:
    """Weights of a trained network and the languages of its answers."""

    languages: list[str]
    bytes_: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """What the filters of each width answer at each place: (window, filter, place)."""
        vectors = np.ascontiguousarray(self.bytes_[windows].transpose(0, 2, 1))
        for weights in self.filters:
            width = weights.shape[0] // BYTE_SIZE
            n = windows.shape[1] - width + 1
            seen = np.concatenate([vectors[:, :, k:k + n] for k in range(width)], axis=1)
            yield weights.T @ seen

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = np.concatenate([found.max(axis=2) for found in self.answers(windows)], axis=1)
        return self.from_pooled(best)[1]

    def from_pooled(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the probabilities that follow from the largest answers."""
        hidden = np.maximum(best + self.bias, 0)
        return hidden, _softmax(hidden @ self.out + self.out_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, ends: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Cut whole texts (see ``text_buffer``) into windows that cover every byte once; the last
    window of a text is filled up with spaces.  Returns windows and the text each is from."""
    count = -(-np.diff(ends) // window)
    last = np.cumsum(count)
    cut = np.full(int(count.sum()) * window, 32, np.uint8)
    # One copy for each text needs no more memory than the text itself.
    for start, end, at in zip(ends[:-1].tolist(), ends[1:].tolist(), ((last - count) * window).tolist()):
        cut[at:at + end - start] = _CODES[data[start:end]]
    return cut.reshape(-1, window), np.repeat(np.arange(len(count)), count)


def _earlier(groups: np.ndarray) -> np.ndarray:
    """For each element, how many before it are of the same group."""
    order = np.argsort(groups, kind="stable")
    ordered, found = groups[order], np.empty(len(groups), np.int64)
    found[order] = np.arange(len(groups)) - np.searchsorted(ordered, ordered)
    return found


def train(texts: list[str], labels: list[str], seed: int = 7, epochs: int = 4, rate: float = 0.01,
          windows: int = TRAINING_WINDOWS) -> Network:
    """Fit a network to labelled texts; see ``fit``."""
    x, owner = cut_windows(*text_buffer(pa.array(texts, pa.string())))
    return fit(x, owner, [labels[i] for i in owner], seed, epochs, rate, windows)


def fit(x: np.ndarray, owner: np.ndarray, labels: list[str], seed: int = 7, epochs: int = 4, rate: float = 0.01,
        windows: int = TRAINING_WINDOWS) -> Network:
    """Fit a network to labelled windows by stochastic gradient descent (Adam).  ``owner`` is the
    text that a window is from.  Each language gives up to its share of ``windows``, as evenly
    from its texts as their lengths allow."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    shapes = {w: (w * BYTE_SIZE, n) for w, n in FILTERS.items()}
    total = sum(FILTERS.values())
    net = Network(languages, rng.normal(0, 0.5, (256, BYTE_SIZE)).astype(np.float32),
                  [rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for s in shapes.values()],
                  np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    y = np.searchsorted(languages, labels)
    chosen = rng.permutation(len(x))
    chosen = chosen[np.argsort(_earlier(owner[chosen]), kind="stable")]
    chosen = chosen[_earlier(y[chosen]) < max(windows // max(len(languages), 1), 1)]
    x, y = x[chosen], y[chosen]
    weights = [net.bytes_, *net.filters, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for batch in (order[i:i + 64] for i in range(0, len(order), 64)):
            step += 1
            for w, g, (m, v) in zip(weights, _gradients(net, x[batch], y[batch]), moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _gradients(net: Network, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy by each of the network's arrays."""
    answers = [*net.answers(x)]
    places = [found.argmax(axis=2) for found in answers]
    hidden, error = net.from_pooled(np.concatenate([found.max(axis=2) for found in answers], axis=1))
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.out.T) * (hidden > 0)
    by_byte, by_filter, start = np.zeros_like(net.bytes_), [], 0
    for weights, place in zip(net.filters, places):
        many = weights.shape[1]
        own = back[:, start:start + many]
        start += many
        grad = np.zeros_like(weights)
        for k in range(weights.shape[0] // BYTE_SIZE):
            rows = slice(k * BYTE_SIZE, (k + 1) * BYTE_SIZE)
            seen = x[np.arange(len(x))[:, None], place + k]
            grad[rows] = np.einsum("nf,nfb->bf", own, net.bytes_[seen])
            np.add.at(by_byte, seen, own[:, :, None] * weights[rows].T[None])
        by_filter.append(grad)
    return [by_byte, *by_filter, back.sum(0), hidden.T @ error, error.sum(0)]


def some_windows(texts: pa.Array, most: list[int]) -> list[bytes]:
    """Up to so many windows of each text, in even steps over the whole of it, in a row."""
    windows, owner = cut_windows(*text_buffer(texts))
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [windows[a + np.arange(min(n, b - a)) * (b - a) // max(min(n, b - a), 1)].tobytes()
            for a, b, n in zip(ends.tolist(), ends[1:].tolist(), most)]


def train_on(docs: DataFrame, most: int = TRAINING_DOCUMENTS, windows: int = TRAINING_WINDOWS) -> Network:
    """Train on labelled documents: columns doc_id, text and lang.  At most ``most`` of them
    are used, equally many of each language as far as it has them, and at least one; a hash of
    doc_id picks them.  Tasks cut them, and only windows come to the driver: of each document up
    to four times its even share of ``windows``, so that long texts make up for short ones.
    Without labelled text the network has no languages."""
    labelled = docs.where("lang is not null and doc_id is not null and text <> ''").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    each = max(most // len(counts), 1)

    def by_language(value: Callable[[int], float]) -> Column:
        return F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, value(n))))[F.col("lang")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in by_bytes(batch):
                found = pa.array(some_windows(rows.column("text"), rows.column("most").to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("lang"), found], ["doc_id", "lang", "windows"])

    # More than needed pass the first filter, so that each language surely has enough left.
    picked = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0 ** -53)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("picked", "doc_id", "text"))
    sample = (labelled.withColumn("picked", picked).where(F.col("picked") < by_language(lambda n: (2.0 * each + 20) / n))
              .withColumn("place", place).where(F.col("place") <= each)
              .withColumn("most", by_language(lambda n: -(-4 * windows // (len(counts) * min(each, n)))))
              .select("doc_id", "text", "lang", "most").mapInArrow(cut, "doc_id long, lang string, windows binary").collect())
    sample.sort(key=lambda r: (r["doc_id"], r["windows"], r["lang"]))
    owner = np.repeat(np.arange(len(sample)), [len(r["windows"]) // WINDOW for r in sample])
    x = np.frombuffer(b"".join(r["windows"] for r in sample), np.uint8).reshape(-1, WINDOW)
    return fit(x, owner, [sample[i]["lang"] for i in owner], windows=windows)


def predict(docs: DataFrame, net: Network, least: float = 0.0) -> DataFrame:
    """The language of every document's whole text: that with the highest mean probability
    over all its windows, and this probability as its score.

    A text that is null or has no letter gives ``und`` with score 0, and so does one whose
    windows can't be told: the mean of each window's highest probability is below ``least``.
    A network without languages gives ``und`` with score 0 for every text.  Each row gives one
    row, with its other columns; lang_pred and score replace columns of these names.
    """
    docs = docs.drop("lang_pred", "score")
    if not net.languages:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts):
        import pandas as pd

        net, column = shared.value, pa.RecordBatch.from_arrays([pa.Array.from_pandas(texts, type=pa.string())], ["text"])
        found, scores = [], []
        for rows in by_bytes(column):
            data, ends = text_buffer(rows.column("text"))
            windows, owner = cut_windows(data, ends)
            sums, highest = np.zeros((rows.num_rows, len(net.languages))), np.zeros(rows.num_rows)
            for i in range(0, len(windows), AT_ONCE):
                own, chances = owner[i:i + AT_ONCE], net.probabilities(windows[i:i + AT_ONCE])
                np.add.at(sums, own, chances)
                np.add.at(highest, own, chances.max(axis=1))
            count = np.maximum(np.bincount(owner, minlength=rows.num_rows), 1)
            means, told = sums / count[:, None], highest / count >= least
            found += [net.languages[i] if t else UNKNOWN for i, t in zip(means.argmax(axis=1), told)]
            scores += np.where(told, means.max(axis=1), 0).tolist()
        return pd.DataFrame({"lang_pred": found, "score": scores})

    known = has_letter(F.col("text"))
    return (docs.withColumn("lang_pred", language("text"))
            .select(*docs.columns, F.when(known, F.col("lang_pred.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(known, F.least(F.col("lang_pred.score"), F.lit(1.0))).otherwise(0.0).alias("score")))


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
