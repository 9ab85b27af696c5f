"""Quality rules: word and repetition counts, and a line labeller that tells content from boilerplate.

A linear-chain conditional random field reads each document as a sequence of lines. Its line weights and transition
weights are trained on documents with a quality label; Viterbi decoding marks every line, and the share of words in
content lines decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.batches import hash_sample, table_batch, text_slices

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5
# Labelled documents of either quality that the line labeller is trained on at most, and the lines in a row read of
# each, from a place anywhere in its text.
TRAINING_DOCUMENTS = 800
TRAINING_LINES = 48

# Classes of bytes whose share of a line is a feature.
SPACE, CONTINUED, SYMBOL, UPPER, DIGIT, MARK = (1 << i for i in range(6))
BYTE_CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in ((SPACE, b" \t\n\r\x0b\x0c"), (CONTINUED, bytes(range(0x80, 0xC0))), (SYMBOL, b"#*$%&|<>"),
                       (UPPER, bytes(range(65, 91))), (DIGIT, b"0123456789"), (MARK, b"!?=_~^{}[]\\/@")):
    BYTE_CLASSES[list(_bytes)] |= _class
LINE_FEATURES = 8


@dataclass(frozen=True)
class LineLabeller:
    """Chain weights for the states content (0) and boilerplate (1)."""

    weights: np.ndarray  # log odds of boilerplate by line feature
    moves: np.ndarray  # 2 x 2, from state to state

    def boilerplate(self, features: np.ndarray) -> np.ndarray:
        """Viterbi decoding of one document's lines: True for boilerplate."""
        odds = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        best0, best1, back = 0.0, odds[0], []
        for odd in odds[1:]:
            back.append((best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1))
            best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1) + odd
        state = best1 > best0
        states = [state]
        for step in reversed(back):
            state = step[state]
            states.append(state)
        return np.array(states[::-1])


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and word count of every line, and each text's first line; lines are what \\n separates."""
    lines = [t.split(b"\n") for t in texts]
    first = np.cumsum([0, *map(len, lines)])
    flat = [line for of_text in lines for line in of_text]
    words = [line.split() for line in flat]
    n_words = np.fromiter(map(len, words), np.int64, len(flat))
    n_distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(flat))
    classes = BYTE_CLASSES[np.frombuffer(b"\n".join(flat) + b"\n", np.uint8)]
    starts = np.cumsum([0, *(len(line) + 1 for line in flat[:-1])])
    count = {c: np.add.reduceat((classes & c) > 0, starts, dtype=np.int64) for c in (SPACE, CONTINUED, SYMBOL, UPPER, DIGIT, MARK)}
    sizes = np.diff(starts, append=len(classes))
    shown = np.maximum(sizes - count[SPACE] - count[CONTINUED], 1)
    repeated = np.concatenate([_seen_before(of_text) for of_text in lines])
    features = np.stack([
        np.ones(len(flat)), np.sqrt(count[SYMBOL] / shown), np.sqrt(count[MARK] / shown), count[UPPER] / shown,
        count[DIGIT] / shown, 1 - n_distinct / np.maximum(n_words, 1), n_words < 3, repeated & (n_words > 0)], axis=1)
    return features.astype(float), n_words, first


def _seen_before(lines: list[bytes]) -> np.ndarray:
    seen: set[bytes] = set()
    return np.array([line in seen or bool(seen.add(line)) for line in lines], bool)


def train_line_labeller(texts: list[bytes], low_quality: list[bool], steps: int = 300) -> LineLabeller:
    """Fit the chain by gradient ascent on the likelihood of the labels; every line takes its document's label."""
    if not texts:
        return LineLabeller(np.array([-1.0] + [0.0] * (LINE_FEATURES - 1)), np.zeros((2, 2)))
    features, _, first = line_features(texts)
    length = min(TRAINING_LINES, int(np.diff(first).max()))
    at = first[:-1, None] + np.arange(length)
    there = at < first[1:, None]
    x = np.where(there[..., None], features[np.minimum(at, len(features) - 1)], 0.0)
    y = np.repeat(np.asarray(low_quality, int)[:, None], length, axis=1)
    weights, moves = np.zeros(LINE_FEATURES), np.zeros((2, 2))
    pairs = there[:, 1:]
    seen_moves = np.array([[((y[:, 1:] == b) & (y[:, :-1] == a) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    momentum = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        marginal, expected = _chain_marginals(x @ weights, moves, there)
        gradients = (np.einsum("dt,dtf->f", (y - marginal) * there, x) / there.sum() - 1e-4 * weights,
                     (seen_moves - expected) / there.sum() - 1e-2 * moves)
        for i, gradient in enumerate(gradients):
            momentum[i] = 0.9 * momentum[i] + gradient
        weights, moves = weights + 1.0 * momentum[0], moves + 0.3 * momentum[1]
    return LineLabeller(weights, moves)


def _chain_marginals(odds: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once: P(boilerplate) by line, and expected counts of each move."""
    docs, length = odds.shape
    scores = np.stack([np.zeros_like(odds), odds], axis=2)
    forward, backward = np.zeros((length, docs, 2)), np.zeros((length, docs, 2))
    forward[0] = scores[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(forward[t - 1][:, :, None] + moves, axis=1) + scores[:, t]
        forward[t] = np.where(there[:, t, None], step, forward[t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[t + 1])[:, None, :], axis=2)
        backward[t] = np.where(there[:, t + 1, None], step, 0.0)
    total = np.logaddexp.reduce(forward[-1], axis=1)
    marginal = np.exp(forward[:, :, 1] + backward[:, :, 1] - total).T
    joint = np.exp(forward[:-1, :, :, None] + moves + (scores.transpose(1, 0, 2)[1:] + backward[1:])[:, :, None, :]
                   - total[:, None, None])
    return marginal, np.einsum("tdab,dt->ab", joint, there[:, 1:].astype(float))


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Words of each text that lie in a run of five that the text holds twice or more, the first run included."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(counts) - counts
    total = int(counts.sum())
    if total < REPEAT_WINDOW:
        return np.zeros(len(words), np.int64)
    hashes = np.fromiter((hash(w) for of_text in words for w in of_text), np.int64, total).view(np.uint64)
    text = np.repeat(np.arange(len(words)), counts)
    runs = text[:total - REPEAT_WINDOW + 1].astype(np.uint64)
    for i in range(REPEAT_WINDOW):
        runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:total - REPEAT_WINDOW + 1 + i]
    inside = np.flatnonzero(text[:len(runs)] == text[REPEAT_WINDOW - 1:])
    order = inside[np.argsort(runs[inside])]
    same = runs[order[1:]] == runs[order[:-1]]
    twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    change = np.bincount(twice, minlength=total + 1) - np.bincount(twice + REPEAT_WINDOW, minlength=total + 1)[:total + 1]
    covered = np.append(0, np.cumsum(np.cumsum(change)[:total] > 0))
    return covered[first + counts] - covered[first]


def measure_texts(texts: list[bytes], labeller: LineLabeller) -> dict[str, np.ndarray]:
    """Counts of whole texts and the share of their words in content lines (1 for a text without words)."""
    words = [t.split() for t in texts]
    features, line_words, first = line_features(texts)
    classes = BYTE_CLASSES[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    shares, repeated_lines = np.ones(len(texts)), np.zeros(len(texts), np.int64)
    for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        repeated_lines[i] = features[a:b, -1].sum()
        if total := line_words[a:b].sum():
            shares[i] = line_words[a:b][~labeller.boilerplate(features[a:b])].sum() / total
    return {"n_words": np.fromiter(map(len, words), np.int64, len(words)),
            "word_chars": np.add.reduceat((classes & (SPACE | CONTINUED)) == 0, starts, dtype=np.int64),
            "n_symbols": np.add.reduceat((classes & SYMBOL) > 0, starts, dtype=np.int64),
            "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words(words), "content_share": shares}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_labeller(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineLabeller:
    """Train on at most ``documents`` labelled rows of either quality, chosen by a hash of their doc_id.

    Without labelled documents the labeller takes every line as content.
    """
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    some = [hash_sample(marked.where(F.col("quality") == q), "doc_id", documents) for q in (0, 1)]
    lines = F.split("text", "\n")
    start = F.pmod(F.xxhash64(F.lit("lines"), "doc_id"), F.greatest(F.size(lines) - TRAINING_LINES + 1, F.lit(1))).cast("int") + 1
    rows = (docs.select("doc_id", F.array_join(F.slice(lines, start, TRAINING_LINES), "\n").alias("text")).where("text is not null")
            .join(F.broadcast(some[0].union(some[1])), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return train_line_labeller([r["text"].encode() for r in rows], [r["quality"] == 0 for r in rows])


def quality_report(docs: DataFrame, labeller: LineLabeller) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 10 words, or over 20 % of words in repeated runs. ``kept``: not that, and at least
    half of the words in lines that the labeller takes as content. A null text counts as an empty one and fails;
    repeated rows each get their result, an empty table gives none, other columns are not read.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()),
                        ("kept", pa.bool_()), ("content_share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = measure_texts(texts, labeller)
            failed, kept = verdict(found)
            yield table_batch(schema, rows.column(0), *(found[c] for c in COUNTS), failed, kept, found["content_share"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, content_share double")


def verdict(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    return failed, ~failed & (found["content_share"] >= MIN_CONTENT_SHARE)


def keep_good_documents(docs: DataFrame, labeller: LineLabeller) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(verdict(measure_texts(texts, labeller))[1]))

    return docs.mapInArrow(run, docs.schema)
