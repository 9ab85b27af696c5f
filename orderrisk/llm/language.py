"""Language identification by a small convolutional network over bytes.

Filters of two to four bytes slide over windows of fixed length; the largest response of each filter in a window
feeds a softmax over languages. Bytes enter as one of 64 classes, so a filter is a table of one weight per place and
class, and the responses of two neighbouring places can be looked up together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.batches import table_batch, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
UNKNOWN = "und"
MIN_SCORE = 0.4
# Labelled documents that the network is trained on, dealt evenly to the languages; the fewest that a language gets if
# it has as many; and the passages taken of each long text, evenly from its start to its end.
TRAINING_DOCUMENTS = 3000
LANGUAGE_DOCUMENTS = 50
PASSAGES, PASSAGE_CHARS = 8, 256

LETTER = regex.compile(r"\p{L}")
# Byte classes: 0 other, 1 space, 2 digits, 3-28 letters without case, 29 lead bytes, 32-63 continuation bytes
# (the two halves of their range share classes, which folds the case of accented Latin letters).
BYTE_CLASSES = np.zeros(256, np.uint8)
BYTE_CLASSES[list(b" \t\n\r\x0b\x0c")] = 1
BYTE_CLASSES[48:58] = 2
BYTE_CLASSES[65:91] = BYTE_CLASSES[97:123] = np.arange(3, 29)
BYTE_CLASSES[0x80:0xC0] = 32 + np.arange(64) % 32
BYTE_CLASSES[0xC0:] = 29 + (np.arange(64) >= 32)
CLASSES = 64


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages`` names its outputs."""

    languages: list[str]
    filters: list[np.ndarray]  # by width: places x classes x filters
    out: np.ndarray  # filters of all widths x languages
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of every filter in each window (rows of byte classes)."""
        pairs = windows[:, :-1].astype(np.int32) * CLASSES + windows[:, 1:]
        found = []
        for table in self.filters:
            width = len(table)
            reach = windows.shape[1] - width + 1
            both = (table[0][:, None] + table[1][None]).reshape(CLASSES * CLASSES, -1)
            total = both.take(pairs[:, :reach], axis=0)
            if width == 3:
                total += table[2].take(windows[:, 2:], axis=0)
            elif width == 4:
                both = (table[2][:, None] + table[3][None]).reshape(CLASSES * CLASSES, -1)
                total += both.take(pairs[:, 2:], axis=0)
            found.append(total.max(axis=1))
        return np.concatenate(found, axis=1)

    def log_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean log-softmax over all windows of each whole text; an empty text is one window of padding."""
        counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
        filled = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist()))
        windows = BYTE_CLASSES[np.frombuffer(filled, np.uint8)].reshape(-1, WINDOW)
        scores = np.concatenate([_log_softmax(self.responses(windows[i:i + 256]) @ self.out + self.bias)
                                 for i in range(0, len(windows), 256)])
        return np.add.reduceat(scores, np.cumsum(counts) - counts, axis=0) / counts[:, None]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text; ``und`` with score 0 for texts without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = self.log_probabilities(texts)
        best = scores.argmax(axis=1)
        share = np.exp(_log_softmax(scores)[np.arange(len(texts)), best])
        spoken = np.array([LETTER.search(t.decode("utf-8", "replace")) is not None for t in texts], bool)
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, spoken)], np.where(spoken, share, 0.0)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train_network(texts: list[bytes], languages: list[str], steps: int = 1500, seed: int = 7) -> ByteNetwork:
    """Train by stochastic gradient descent, scaled by recent gradients, on windows of the labelled texts."""
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    net = ByteNetwork(names, [rng.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    windows, truth = [], []
    for text, language in zip(texts, languages):
        for start in range(0, max(1, len(text)), WINDOW):
            windows.append(text[start:start + WINDOW].ljust(WINDOW))
            truth.append(names.index(language))
    x = BYTE_CLASSES[np.frombuffer(b"".join(windows), np.uint8)].reshape(-1, WINDOW)
    y = np.array(truth)
    weights = [*net.filters, net.out, net.bias]
    squares = [np.zeros_like(w) for w in weights]
    for _ in range(-(-steps * 64 // len(x))):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 64)):
            for w, s, g in zip(weights, squares, _gradients(net, x[rows], y[rows])):
                s *= 0.95
                s += 0.05 * g * g
                w -= 0.01 * g / (np.sqrt(s) + 1e-4)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy for all weights; only the place of the maximum passes error back."""
    tops, places = [], []
    for table in net.filters:
        reach = WINDOW - len(table) + 1
        total = sum(table[i].take(x[:, i:i + reach], axis=0) for i in range(len(table)))
        places.append(total.argmax(axis=1))
        tops.append(np.take_along_axis(total, places[-1][:, None], axis=1)[:, 0])
    hidden = np.concatenate(tops, axis=1)
    error = np.exp(_log_softmax(hidden @ net.out + net.bias))
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back, out = error @ net.out.T, []
    for k, (table, place) in enumerate(zip(net.filters, places)):
        gradient = np.zeros_like(table)
        share, column = back[:, k * FILTERS:(k + 1) * FILTERS], np.arange(FILTERS)[None]
        for i in range(len(table)):
            np.add.at(gradient[i], (np.take_along_axis(x, place + i, axis=1), np.broadcast_to(column, place.shape)), share)
        out.append(gradient)
    return [*out, hidden.T @ error, error.sum(axis=0)]


def passages(text: Column) -> Column:
    """A short text whole, and of a longer one a bounded number of passages spread over all of it."""
    last = F.char_length(text) - PASSAGE_CHARS
    spread = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(
        text, (last * i / (PASSAGES - 1)).cast("int") + 1, F.lit(PASSAGE_CHARS)))
    return F.when(last <= (PASSAGES - 1) * PASSAGE_CHARS, text).otherwise(F.array_join(spread, " "))


def fit_network(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Train on rows of ``docs`` (doc_id, text, lang) with a language, chosen for each language by a hash of doc_id.

    Every language gets an even part of ``documents``, so that rare ones are learned too. Without such rows the network
    knows no language and every text is ``und``.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", passages(F.col("text")).alias("text"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return train_network([], [])
    most = max(documents // len(counts), LANGUAGE_DOCUMENTS)
    # A cut by the hash leaves little more than the wanted rows of each language.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    cuts = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, 1.5 * most / n) * (1 << 30)))])
    chosen: dict[str, list] = {lang: [] for lang in counts}
    for row in sorted(known.where(place <= cuts[F.col("lang")]).select(place.alias("place"), "doc_id", "text", "lang").collect()):
        if len(chosen[row["lang"]]) < most:
            chosen[row["lang"]].append(row)
    rows = sorted((r["doc_id"], r["text"], r["lang"]) for part in chosen.values() for r in part)
    return train_network([text.encode() for _, text, _ in rows], [lang for _, _, lang in rows])


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score from 0 to 1) of every whole text of ``docs`` (doc_id, text).

    A null text or one without letters is ``und`` with score 0; repeated rows each get their result, an empty table
    gives none, and other columns are not read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield table_batch(schema, rows.column(0), *network.predict(texts))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_known_languages(docs: DataFrame, network: ByteNetwork, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text has a language that the network knows with at least ``min_score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            names, scores = network.predict(texts)
            yield rows.filter(pa.array([n != UNKNOWN and s >= min_score for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
