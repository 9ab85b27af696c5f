"""Byte-level BPE: encoding with a segment tree over adjacent pair ranks, and decoding.

A text is split into pieces that merges never cross. Each piece that is new to the worker is merged by a segment
tree: its leaves hold the rank of every adjacent pair, its root therefore names the lowest-ranked, leftmost pair.
A merge changes three leaves and their paths to the root. Pieces of similar length are merged side by side.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderrisk.llm.batches import table_batch, text_slices
from orderrisk.llm.encoding import CACHED_WORDS, read_vocabulary

# The public split pattern of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Cells (pieces times width) that are merged side by side.
CELLS = 1 << 19
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """How such vocabularies write each byte: visible Latin-1 letters as themselves, the others from code point 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class SegmentTreeBpe:
    """Encoder and decoder of one vocabulary file's content; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str, keep: int = CACHED_WORDS):
        content = json.loads(vocabulary)
        letters = byte_letters()
        spelt = {letter: byte for byte, letter in letters.items()}
        vocab = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = bytes(map(spelt.__getitem__, token)) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                           or "(?!)")
        self.keep = keep
        self.known: dict[str, bytes] = {s: i.to_bytes(4, "little") for s, i in self.special.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; the names of special tokens in a text stand for those tokens."""
        split = [self._pieces(t) for t in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        words = sorted(new, key=len)
        self.known.update(zip(words, self.merge([w.encode() for w in words])))
        encoded = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        if len(self.known) > self.keep:
            for word in words:
                del self.known[word]
        return encoded

    def _pieces(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return PIECE.findall(text)
        out, start = [], 0
        for found in self.split_special.finditer(text):
            out += [*PIECE.findall(text[start:found.start()]), found.group()]
            start = found.end()
        return out + PIECE.findall(text[start:])

    def decode(self, ids: bytes) -> bytes:
        """The text of ids; bytes that are no UTF-8 become the replacement character."""
        joined = b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace").encode()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece. Faster if pieces of similar length are neighbours."""
        out: list[bytes] = []
        start = 0
        while start < len(pieces):
            stop, longest = start, 2
            while stop < len(pieces):
                width = 1 << (max(longest, len(pieces[stop])) - 1).bit_length()
                if stop > start and (width * (stop - start + 1) > CELLS or width > max(16, 2 * longest)):
                    break
                longest, stop = max(longest, len(pieces[stop])), stop + 1
            out += self._merge_side_by_side(pieces[start:stop], 1 << (longest - 1).bit_length())
            start = stop
        return out

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: the pair's rank, then its place; the largest integer if the pair never merges."""
        pair = left << 32 | right
        found = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == pair, self.pair_ranks[found] * width + at, NEVER)

    def _merge_side_by_side(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < sizes[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)  # one more column, for "no neighbour"
        symbols[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), np.maximum(sizes - 1, 0)] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NEVER, np.int64)
        paired = np.arange(width) < sizes[:, None] - 1
        tree[:, width:][paired] = self._keys(symbols[:, :-1][paired], symbols[:, 1:][paired],
                                             np.nonzero(paired)[1], width)
        level = width
        while level > 1:
            level //= 2
            np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2], out=tree[:, level:2 * level])
        rows = np.flatnonzero(tree[:, 1] < NEVER)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            end = after[rows, gone]
            symbols[rows, at] = new = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = end
            before[rows, end] = at
            tree[rows, width + gone] = NEVER
            first = before[rows, at]
            left = np.where(first < 0, -1, symbols[rows, first])
            first = np.maximum(first, 0)
            # The first piece has no pair on its left: leaf 0 is then written by the second line alone.
            tree[rows, width + first] = self._keys(left, new, first, width)
            tree[rows, width + at] = self._keys(new, symbols[rows, end], at, width)
            node = np.stack([gone, at, first]) + width
            while node[0, 0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NEVER]
        left = symbols >= 0
        flat = symbols[left].astype("<u4").tobytes()
        ends = (np.cumsum(left.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def bpe_encoder(vocabulary: str) -> SegmentTreeBpe:
    """One encoder per Python worker, so its cache serves all tasks that the worker runs."""
    return SegmentTreeBpe(vocabulary)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) into (doc_id, ids).

    Ids are little-endian unsigned 32-bit integers without added special tokens. A null or empty text has no ids,
    repeated rows stay, an empty table gives none, and other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_encoder(vocabulary.value)
        for rows, texts in text_slices(batches):
            yield table_batch(schema, rows.column(0), bpe.encode([t.decode("utf-8", "replace") for t in texts]))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode (doc_id, ids) into (doc_id, ids, text), special tokens included; null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_encoder(vocabulary.value)
        for rows, values in text_slices(batches, "ids"):
            yield table_batch(schema, rows.column(0), rows.column(1), [bpe.decode(v) for v in values])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
