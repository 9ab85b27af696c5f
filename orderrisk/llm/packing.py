"""Harmonic packing of documents into training sequences.

A sequence of capacity C is filled by exactly k pieces of length at most C / k. Documents are cut so that
nearly all their tokens lie in pieces of exactly floor(C / k) tokens for some k: first whole sequences, then the
largest such share that still fits, and so on until a short tail is left. Bins of each class k therefore close
almost full, and every task fills its own bins without talking to others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderrisk.llm.batches import table_batch, text_slices
from orderrisk.llm.encoding import read_vocabulary, word_encoder

CAPACITY = 4096
END_OF_TEXT = 2
# A task may open this many sequences before the ids of two tasks could meet.
SEQUENCES_PER_TASK = 1 << 36

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Cut lengths of one document: reciprocal shares of the capacity, then a tail of at most 1/64 of it."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left > capacity // 64:
        lengths.append(capacity // -(-capacity // left))
        left -= lengths[-1]
    return lengths + [left] * (left > 0)


class HarmonicBins:
    """The open bins of one task: one per class, closed as soon as it holds its fixed number of pieces."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """Cut one document's ids (4 bytes each) and place the pieces."""
        total, start = len(ids) // 4, 0
        for length in piece_lengths(total, self.capacity):
            pieces = self.open.setdefault(self.capacity // length, [])
            pieces.append((doc_id, start, ids[4 * start:4 * (start + length)], total))
            if len(pieces) == self.capacity // length:
                self._close(pieces)
                pieces.clear()
            start += length

    def finish(self) -> None:
        """Lay what the unfilled bins hold end to end; cut it at full sequences, and the rest at powers of two."""
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(len(p[2]) // 4 for p in rest)
        room, run = 0, []
        for doc_id, start, ids, total in rest:
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part = ids[:4 * room]
                run.append((doc_id, start, part, total))
                size = len(part) // 4
                ids, start, room, left = ids[len(part):], start + size, room - size, left - size
                if not room:
                    self._close(run)
                    run = []
        self.open = {}

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * len(PIECES)
        batch = table_batch(PIECES, *map(list, columns))
        self.rows = []
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, first token there, length, ids (little-endian unsigned 32-bit),
    the document's token count, and the sequence with the piece's offset. Every document ends with ``end_id``;
    a null or empty text is that token alone. Repeated rows are packed as often as they occur, ties do not arise,
    an empty table gives no rows, and columns other than doc_id and text are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary.value)
        # A task that is run again gets the same rows and the same number, hence the same sequence ids.
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for rows, texts in text_slices(batches):
            for doc_id, ids in zip(rows.column(0).to_pylist(), encode(texts)):
                bins.add(doc_id, ids + end)
            yield bins.take()
        bins.finish()
        yield bins.take()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_DDL)
