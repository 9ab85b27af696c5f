"""Documents scored by a word-pair language model with stupid backoff, counted on the same corpus.

Every word and every pair counts, however rare. Counts grow with the corpus and are never gathered: each slice of
documents sends its distinct words and pairs, as 64-bit hashes, to the hash buckets that count them, and gets the
corpus-wide counts back. A slice sends a word or pair once however often it holds it, so frequent ones flood no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.batches import table_batch, text_slices

BACKOFF = 0.4
# Words of the corpus for each bucket.
BUCKET_WORDS = 2_000_000
# Text of a slice whose words and pairs travel together.
SLICE_BYTES = 8 << 20
# Stands for the start of a text where a word has none before it.
START = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def _numbered(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct values in order of appearance, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed byte by byte of equal weight, after their number."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


@dataclass
class Slice:
    """Some texts as numbers: words of each text, each word's place among the distinct ones, and hashes of those."""

    lengths: np.ndarray
    words: np.ndarray
    hashes: np.ndarray

    @classmethod
    def read(cls, texts: list[bytes]) -> Slice:
        split = [t.lower().split() for t in texts]
        distinct, words = _numbered(pa.array(list(chain.from_iterable(split)), pa.binary()))
        hashes = b"".join([blake2b(w, digest_size=8).digest() for w in distinct.to_pylist()])
        return cls(np.fromiter(map(len, split), np.int64, len(split)), words.astype(np.int64), np.frombuffer(hashes, "<u8"))

    def starts(self) -> np.ndarray:
        """Positions of the texts' first words."""
        return (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of all words and pairs; and by position, the word's and the pair's place among them."""
        word = self.hashes[self.words]
        before = np.roll(word, 1)
        before[self.starts()] = START
        distinct, found = _numbered(np.concatenate([word, before * MIX + word]))
        keys = distinct.to_numpy()
        order = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        return keys[order], place[found].reshape(2, -1)

    def scores(self, counts: np.ndarray, texts: int, total: int) -> np.ndarray:
        """Log score of each text, given the occurrences of every key in the corpus, and its texts and words."""
        doc = np.repeat(np.arange(len(self.lengths)), self.lengths)

        def elsewhere(keys: np.ndarray) -> np.ndarray:
            _, same = _numbered(doc * len(counts) + keys)
            return counts[keys] - np.bincount(same)[same]

        word, pair = map(elsewhere, self.keys()[1])
        before = np.roll(word, 1)
        before[self.starts()] = texts - 1
        back = BACKOFF * np.maximum(word, 1) / np.maximum(total - self.lengths, 1)[doc]
        return np.bincount(doc, np.log(np.where(pair > 0, np.maximum(pair, 1) / np.maximum(before, 1), back)), len(self.lengths))


def count_words(docs: DataFrame) -> tuple[int, int]:
    """Number of texts that have words, and of all words."""
    schema = pa.schema([("texts", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            words = [len(t.split()) for t in texts]
            yield table_batch(schema, [np.count_nonzero(words)], [sum(words)])

    texts, words = docs.select("text").mapInArrow(run, "texts long, words long").agg(F.sum("texts"), F.sum("words")).first()
    return texts or 0, words or 0


# One row for each slice and bucket: keys of the slice and their occurrences; and one row (doc_ids set) for each slice
# itself: words of each text, words, and hashes of the distinct ones in place of keys.
PARTS = pa.schema([("slice", pa.int64()), ("bucket", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()),
                   ("words", pa.binary()), ("keys", pa.binary()), ("times", pa.binary())])
PARTS_DDL = "slice long, bucket long, doc_ids array<long>, lengths binary, words binary, keys binary, times binary"


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score, perplexity) of every row of ``docs`` (doc_id, text).

    Each word is scored given the one before it: by the pair's share among the first word's pairs, or, where the pair
    occurs in no other text of the corpus, by 0.4 times the word's own share, which is at least that of one word. All
    counts leave out the document itself, so no text predicts itself. ``log_score`` is the sum of natural logarithms, ``perplexity``
    the inverse geometric mean. Null, empty and blank texts have 0 words, score 0 and no perplexity. Repeated rows are
    scored as documents of their own, an empty table gives none, other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    n_texts, total = count_words(docs)
    buckets = total // BUCKET_WORDS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (rows, texts) in enumerate(text_slices(batches, most=SLICE_BYTES)):
            name, part = (TaskContext.get().partitionId() << 32) + number, Slice.read(texts)
            yield table_batch(PARTS, [name], [name % buckets], [rows.column(0).to_pylist()],
                              *([_packed(x)] for x in (part.lengths, part.words, part.hashes)), [None])
            keys, grams = part.keys()
            times = np.bincount(grams.ravel(), minlength=len(keys))
            # Buckets are ranges of hashes. Only those that get keys make a row, so rows never outnumber keys.
            used, first = np.unique((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
            blank = [None] * len(used)
            yield table_batch(PARTS, [name] * len(used), used.astype(np.int64), blank, blank, blank,
                              *([_packed(x) for x in np.split(values, first)[1:]] for values in (keys, times)))

    def count(rows: pa.Table) -> pa.Table:
        """Replace the keys' occurrences in the slice by those in the corpus."""
        asked = rows.filter(rows["doc_ids"].is_null())
        if not asked.num_rows:
            return rows
        keys, times = ([_unpacked(x) for x in asked[c].to_pylist()] for c in ("keys", "times"))
        _, which = _numbered(np.concatenate(keys))
        counts = np.bincount(which, np.concatenate(times)).astype(np.int64)[which]
        blank = [None] * asked.num_rows
        found = table_batch(PARTS, asked["slice"].to_pylist(), asked["bucket"].to_pylist(), blank, blank, blank, blank,
                            [_packed(x) for x in np.split(counts, np.cumsum([len(k) for k in keys])[:-1])])
        return pa.concat_tables([rows.filter(rows["doc_ids"].is_valid()).cast(PARTS), pa.Table.from_batches([found])])

    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("log_score", pa.float64())])

    def score(rows: pa.Table) -> pa.Table:
        base = rows.filter(rows["doc_ids"].is_valid())
        lengths, words, hashes = (base[c][0].as_py() for c in ("lengths", "words", "keys"))
        part = Slice(_unpacked(lengths), _unpacked(words), _unpacked(hashes, np.uint64))
        found = rows.filter(rows["doc_ids"].is_null()).sort_by("bucket")["times"].to_pylist()
        counts = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, found)])
        return pa.table([base["doc_ids"].combine_chunks().flatten(), part.lengths, part.scores(counts, n_texts, total)], schema=out)

    counted = docs.mapInArrow(deal, PARTS_DDL).groupBy("bucket").applyInArrow(count, PARTS_DDL)
    found = counted.groupBy("slice").applyInArrow(score, "doc_id long, n_words long, log_score double")
    return found.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
