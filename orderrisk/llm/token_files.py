"""Training sequences written in their final order as binary shards.

Every sequence gets its place in training order by a keyed Feistel permutation of 0..N-1, so the order is random,
repeatable from the key, and computable for each sequence alone. Shards hold consecutive places in records of one
size: sequence s starts at byte (s mod shard size) * stride of shard s div shard size, and a reader can resume anywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.llm.batches import table_batch, text_slices
from orderrisk.llm.encoding import read_vocabulary, word_encoder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
END_OF_TEXT = 2
ROUNDS = 4
# A record is its ids as little-endian unsigned 16-bit integers and one line feed, which closes it.
ID_BYTES = 2


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """Image of each place under a keyed permutation of 0..size-1.

    A balanced Feistel network permutes the next larger power of four; results outside the range go through it again.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out, todo = np.asarray(places, np.uint64).copy(), np.arange(len(places))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for step in range(ROUNDS):
            mixed = (right + np.uint64((key * 4 + step) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(33) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """(task, number, ids): the token stream of each task's documents, cut into sequences of ``length`` ids.

    Every document ends with ``end_id``, which also fills up a task's last sequence.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    schema = pa.schema([("task", pa.int64()), ("number", pa.int64()), ("ids", pa.binary())])
    end, size = end_id.to_bytes(4, "little"), 4 * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, left, number, task = word_encoder(vocabulary.value), b"", 0, TaskContext.get().partitionId()

        def rows(stream: bytes, count: int) -> pa.RecordBatch:
            ids = np.frombuffer(stream[:count * size], "<u4")
            if ids.max(initial=0) >= 1 << 8 * ID_BYTES:
                raise ValueError("the vocabulary has ids that do not fit into two bytes")
            narrow = ids.astype("<u2").tobytes()
            return table_batch(schema, [task] * count, np.arange(number, number + count),
                               [narrow[i * ID_BYTES * length:(i + 1) * ID_BYTES * length] for i in range(count)])

        for _, texts in text_slices(batches):
            stream = left + end.join([*encode(texts), b""])
            count = len(stream) // size
            yield rows(stream, count)
            left, number = stream[count * size:], number + count
        if left:
            yield rows(left + end * ((size - len(left)) // 4), 1)

    return docs.select("text").mapInArrow(run, "task long, number long, ids binary")


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, key: int, length: int = SEQUENCE_TOKENS,
                       shard_sequences: int = SHARD_SEQUENCES) -> int:
    """Write all texts of ``docs`` as token shards under ``path`` (which must not exist); returns the number of sequences.

    Null and empty texts are an end token alone, repeated rows are written as often as they occur, and an empty table
    makes an empty folder. Spark commits the files, so a lost executor leaves neither gaps nor repeats.
    """
    sequences = cut_sequences(docs, tokenizer_file, length).persist(StorageLevel.MEMORY_AND_DISK)
    counts = np.array(sorted(sequences.groupBy("task").count().collect()), np.int64).reshape(-1, 2)
    total, starts = int(counts[:, 1].sum()), np.cumsum(counts[:, 1]) - counts[:, 1]
    schema = pa.schema([("place", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # all texts are encoded; the sort needs the memory
        for batch in batches:
            task, number = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            yield table_batch(schema, permuted(starts[np.searchsorted(counts[:, 0], task)] + number, total, key), batch.column(2))

    placed = sequences.mapInArrow(run, "place long, ids binary").withColumn("shard", F.expr(f"place div {shard_sequences}"))
    # Shards are ranges of places, and each has a task of its own.
    (placed.repartitionById(-(-total // shard_sequences) or 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "place")
     .select("shard", F.col("ids").cast("string").alias("value"))
     .write.partitionBy("shard").option("compression", "none").text(path))
    sequences.unpersist()
    return total


def read_token_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                      first: int = 0) -> DataFrame:
    """(place, shard, ids) of all sequences from place ``first`` on; shards before it are not opened."""
    stride = ID_BYTES * length + 1
    schema = pa.schema([("place", pa.int64()), ("shard", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                view = memoryview(content.as_buffer())
                places = range(max(first - shard * shard_sequences, 0), len(view) // stride)
                yield table_batch(schema, [shard * shard_sequences + i for i in places], [shard] * len(places),
                                  [bytes(view[i * stride:(i + 1) * stride - 1]) for i in places])

    files = spark.read.format("binaryFile").load(path)
    return (files.select(F.col("shard").cast("long").alias("shard"), "content").where(F.col("shard") >= first // shard_sequences)
            .mapInArrow(run, "place long, shard long, ids binary"))


def new_folder(base: str, name: str) -> str:
    """A path under ``base`` that no other run uses."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
