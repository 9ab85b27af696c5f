"""Ranked lexical search by the NRA algorithm: top-k from sorted reads alone, without random access.

Each task reads its own documents, builds their posting lists in descending order of impact and answers all items from
them. The lists of an item's terms are read side by side from the top. What a document has gathered so far is the lower
end of its score; what the lists that have not shown it yet can still add gives the upper end. Reading goes on until no
open interval touches the best k. Only these travel on to be merged, so postings are never shuffled and a frequent word
never fills a task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.llm.batches import table_batch, text_slices

TOP = 10
# Terms of the items that are answered in one pass over the documents.
BLOCK_TERMS = 1_000_000
# Documents whose posting lists are held together, and the postings at which they are closed early.
SHARD_DOCS, SHARD_POSTINGS = 1 << 14, 1 << 22
FIRST_READ = 64
# Bytes outside terms become spaces and A-Z become small letters; letters beyond ASCII stay.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All terms of ``texts`` in order, and for each one the place of its text."""
    split = pc.split_pattern(pa.array([t.translate(FOLDED) for t in texts], pa.binary()).cast(pa.string()), " ")
    terms, owner = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(terms), 0)
    return owner.filter(real).to_numpy(), terms.filter(real)


def _postings(texts: list[bytes], vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text, and (text, term, frequency) of the terms in ``vocabulary``."""
    owner, terms = _terms(texts)
    known = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    pairs, times = np.unique((owner * len(vocabulary) + known)[known >= 0], return_counts=True)
    return np.bincount(owner, minlength=len(texts)), *np.divmod(pairs, max(len(vocabulary), 1)), times


class ImpactLists:
    """Posting lists of some documents, each in descending order of impact."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((-impacts, terms))
        self.ids, self.docs, self.impacts, terms = ids, docs[order], impacts[order], terms[order]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.bounds = dict(zip(terms[starts].tolist(), zip(starts.tolist(), np.append(starts[1:], len(terms)).tolist())))

    def top(self, weights: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for (term, weight) pairs, ties to smaller ids; scores are above 0."""
        lists = [(self.docs[a:b], w * self.impacts[a:b]) for (a, b), w in ((self.bounds[t], w) for t, w in weights if t in self.bounds)]
        lower, read, more = np.zeros(len(self.ids), np.int64), 0, FIRST_READ
        while True:
            upper = np.zeros(len(self.ids), np.int64)
            for docs, gains in lists:
                lower[docs[read:more]] += gains[read:more]
                if len(docs) > more:  # a document that this list has not shown yet gains no more than the next entry
                    upper += gains[more]
                    upper[docs[:more]] -= gains[more]
            upper += lower
            least = max(1, np.partition(lower, -k)[-k]) if len(lower) >= k else 1
            rivals = np.flatnonzero(upper >= least)
            if (lower[rivals] == upper[rivals]).all():
                best = rivals[np.lexsort((self.ids[rivals], -lower[rivals]))[:k]]
                return self.ids[best], lower[best]
            read, more = more, 4 * more


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The k best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): (item_id, rank from 1, doc_id, score).

    Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; only A-Z lose their case. A
    term of the item adds its rarity times a saturated share of its frequency, lower in long documents; scores are whole
    numbers, only those above 0 count, and equal ones go by doc_id.

    Null and empty texts have no terms: such documents are not counted and such items have no rows. Rows that share an
    item_id are one item with all their terms. Every repeated document is ranked; one without a doc_id counts in the
    statistics but is no result. Other columns are ignored; an empty table on either side gives no rows.

    Items are answered in blocks of a bounded number of terms, each with two passes over the documents: one counts,
    one ranks.
    """
    schema = pa.schema([("item_id", pa.int64()), ("term", pa.string())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            owner, terms = _terms(texts)
            yield table_batch(schema, batch.column(0).take(pa.array(owner)), terms)

    asked = items.select(F.col("item_id").cast("long"), "text").mapInArrow(split, "item_id long, term string").distinct()
    blocks = -(-asked.count() // BLOCK_TERMS)
    answers = [_answer(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    none = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, answers, none).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _answer(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every task for a block of items (item_id, term)."""
    items = defaultdict(list)
    places: dict[str, int] = {}
    for item_id, term in asked.collect():
        items[item_id].append(places.setdefault(term, len(places)))
    sent = docs.sparkSession.sparkContext.broadcast((list(places), dict(items)))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    counted = pa.schema([("term", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(sent.value[0], pa.string())
        holding, docs_read, terms_read = np.zeros(len(vocabulary), np.int64), 0, 0
        for _, slice_texts in text_slices(batches):
            sizes, _, terms, _ = _postings(slice_texts, vocabulary)
            holding += np.bincount(terms, minlength=len(vocabulary))
            docs_read, terms_read = docs_read + np.count_nonzero(sizes), terms_read + int(sizes.sum())
        held = np.flatnonzero(holding)
        yield table_batch(counted, np.append(held, (-1, -2)), np.append(holding[held], (docs_read, terms_read)))

    counts = dict(map(tuple, texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    n_docs, n_terms = counts.pop(-1, 0), counts.pop(-2, 0)
    rarity = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in counts.items()}
    ranked = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def shards(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array) -> Iterator[ImpactLists]:
        held, docs_held, postings_held = [], 0, 0
        for batch, slice_texts in text_slices(batches):
            named = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            sizes, owner, terms, times = _postings(slice_texts, vocabulary)
            length = 10 + 90 * sizes[owner] * n_docs // max(n_terms, 1)
            impacts, known = 1_000_000_000 * times // (1000 * times + 8 * length), named[owner]
            held.append((batch.column(0).fill_null(0).to_numpy(), owner[known] + docs_held, terms[known], impacts[known]))
            docs_held, postings_held = docs_held + len(slice_texts), postings_held + len(owner)
            if docs_held >= SHARD_DOCS or postings_held >= SHARD_POSTINGS:
                yield ImpactLists(*map(np.concatenate, zip(*held)))
                held, docs_held, postings_held = [], 0, 0
        if held:
            yield ImpactLists(*map(np.concatenate, zip(*held)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, asking = sent.value
        for lists in shards(batches, pa.array(names, pa.string())):
            for item_id, terms in asking.items():
                ids, scores = lists.top([(t, rarity[t]) for t in terms if t in rarity], k)
                yield table_batch(ranked, pa.array([item_id] * len(ids), pa.int64()), ids, scores)

    return texts.mapInArrow(rank, "item_id long, doc_id long, score long")
