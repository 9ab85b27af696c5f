"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits agree wholly on most of their blocks. So every fingerprint is filed under
each choice of blocks that a close pair must leave untouched; only fingerprints filed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.batches import table_batch, text_slices
from orderrisk.llm.components import connected_components
from orderrisk.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints filed under one key that a task compares at a time; larger groups are cut into cells of twice this size.
CELL_ROWS = 4096
# Hashes whose bits are counted at once; their wide counts stay small whatever the size of the texts.
COUNTED_HASHES = 1 << 12


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is in over half of the shingles' hashes."""
    hashes, counts = [np.empty(0, "<u8")], []
    for text in texts:
        words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends[shingle_words - 1:].tolist() or ends[-1:].tolist()
        hashes.append(np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), "<u8", len(ends)))
        counts.append(len(ends))
    ones = bit_counts(np.concatenate(hashes), np.array(counts, np.int64))
    return np.packbits(2 * ones > np.array(counts, np.int64)[:, None], axis=1).reshape(-1).view("<u8")


def bit_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(text, bit): how many of each text's hashes have each bit set; ``counts`` says how many hashes a text has."""
    owners, ones = np.repeat(np.arange(len(counts)), counts), np.zeros((len(counts), 64), np.int64)
    for at in range(0, len(hashes), COUNTED_HASHES):
        own = owners[at:at + COUNTED_HASHES]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        bits = np.unpackbits(hashes[at:at + COUNTED_HASHES].view(np.uint8).reshape(-1, 8), axis=1)
        ones[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return ones


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs`` (doc_id, text)."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield table_batch(schema, rows.column(0), fingerprints(texts, shingle_words).view(np.int64))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def untouched_blocks(rows: int, max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks to file fingerprints under: all choices of blocks that ``max_bits`` changed bits can leave whole.

    With more blocks the masks keep more bits, so that unrelated fingerprints rarely meet; the number of blocks
    grows with the table until a mask has as many values as there are rows.
    """
    blocks = max_bits + 2
    while 64 * (blocks - max_bits) / blocks < np.log2(max(rows, 2)) and blocks < 2 * max_bits + 2:
        blocks += 1
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    parts = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - max_bits)]


def linked_fingerprints(distinct: DataFrame, rows: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes of ``distinct`` (node, fingerprint) that connect all pairs within ``max_bits``.

    Pairs are verified bit by bit. Within a group that shares blocks only enough pairs are returned to connect it.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in untouched_blocks(rows, max_bits)]
    masks = F.array(*[F.lit(m).cast("long") for m in signed])
    filed = distinct.select("node", "fingerprint", F.posexplode(masks).alias("block", "mask")).select(
        "node", "fingerprint", F.xxhash64("block", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    # A key with very many fingerprints is cut into parts; each pair of parts meets in a cell of its own.
    large = filed.groupBy("key").count().where(F.col("count") > CELL_ROWS).select(
        "key", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (filed.join(large, "key", "left").fillna(1, ["parts"])
             .select("node", "fingerprint", "key", "parts", part.alias("part"), other.alias("other"))
             .select("node", "fingerprint",
                     F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("cell")))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            if held.shape[1] and held[2, 0] != held[2, -1]:
                whole = np.searchsorted(held[2], held[2, -1])  # the last cell may go on in the next batch
                yield table_batch(schema, *_spanning_links(held[:, :whole], max_bits))
                held = held[:, whole:]
        yield table_batch(schema, *_spanning_links(held, max_bits))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(connect, "a long, b long")


def _spanning_links(rows: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Walk each cell's close pairs breadth first; every node is reached once, over one verified link."""
    left, right = [], []
    starts = np.flatnonzero(np.diff(rows[2], prepend=rows[2, :1] - 1)) if rows.shape[1] else np.array([], int)
    stops = np.append(starts[1:], rows.shape[1])
    for start, stop in zip(starts[stops - starts > 1].tolist(), stops[stops - starts > 1].tolist()):
        nodes, prints = rows[0, start:stop], rows[1, start:stop].view(np.uint64)
        queue: list[tuple[int, np.uint64]] = []
        while len(nodes) or queue:
            if not queue:
                queue.append((int(nodes[0]), prints[0]))
                nodes, prints = nodes[1:], prints[1:]
            node, mark = queue.pop()
            if not len(nodes):
                break
            close = np.bitwise_count(prints ^ mark) <= max_bits
            if close.any():
                found = nodes[close].tolist()
                left += [node] * len(found)
                right += found
                queue += zip(found, prints[close])
                nodes, prints = nodes[~close], prints[~close]
    return left, right


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text): (doc_id, fingerprint, component_id).

    Texts are compared in lower case (A-Z) by their runs of words; a text shorter than one shingle is a shingle of
    its own. Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest doc_id reachable over links. Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows stay; rows without a doc_id get their group but do not name it; an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprint_documents(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    known = distinct.where("node is not null")
    groups = connected_components(linked_fingerprints(known, known.count(), max_bits))
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_text(column: str = "fingerprint") -> F.Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id; columns stay as they are.

    Of repeated rows with one doc_id, one stays. Rows without a doc_id cannot be referred to; they all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))
