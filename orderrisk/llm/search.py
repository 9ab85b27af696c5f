"""Exact top-k inner-product search with MaxScore pruning.

Vectors are read as documents whose terms are (dimension, sign): a component adds to the score only where query and
candidate have the same sign, and then by at most the query's weight times the largest component in the shard. Terms
whose bounds together stay below the current k-th score are non-essential: a candidate found in none of the other
posting lists cannot win, and one found there is probed further only while its bound stays competitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
TOP = 5
# Rows of one shard of candidates, and queries sent to it together.
SHARD_ROWS = 8192
QUERY_ROWS = 1024


class Shard:
    """Posting lists of a block of candidate vectors (rows of integers) in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        signed = np.concatenate([np.maximum(self.vectors, 0), np.maximum(-self.vectors, 0)], axis=1)
        self.rows = [np.flatnonzero(c) for c in signed.T]
        self.impacts = [c[r] for c, r in zip(signed.T, self.rows)]
        self.highest = signed.max(axis=0, initial=0)

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates other than ``own_id``, ties to smaller ids."""
        weights = np.concatenate([np.maximum(query, 0), np.maximum(-query, 0)])
        bounds = weights * self.highest
        terms = np.argsort(-bounds, kind="stable")[:np.count_nonzero(bounds)]
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from here on can still add
        least = self._reached(own_id, query, terms, k)
        if least is None or least <= 0:
            alive = np.arange(len(self.ids))  # even a candidate without a common term may be among the best
        else:
            essential = int(np.searchsorted(-rest, -least, side="right"))
            alive = self._competitive(weights, terms, rest, essential, least)
        alive = alive[self.ids[alive] != own_id]
        scores = self.vectors[alive] @ query
        best = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive][best], scores[best]

    def _reached(self, own_id: int, query: np.ndarray, terms: np.ndarray, k: int) -> int | None:
        """A score that k candidates reach for sure: the k-th best among those with the largest impacts."""
        first = [self.rows[t][np.argsort(-self.impacts[t], kind="stable")[:8 * k]] for t in terms[:4]]
        tried = np.unique(np.concatenate(first)) if first else np.array([], int)
        scores = np.sort(self.vectors[tried[self.ids[tried] != own_id]] @ query)
        return int(scores[-k]) if len(scores) >= k else None

    def _competitive(self, weights: np.ndarray, terms: np.ndarray, rest: np.ndarray, essential: int,
                     least: int) -> np.ndarray:
        """Candidates whose bound reaches ``least``: found in essential lists, then probed in the others."""
        gained = np.zeros(len(self.ids), np.int64)
        for term in terms[:essential]:
            gained[self.rows[term]] += weights[term] * self.impacts[term]
        alive = np.flatnonzero((gained > 0) & (gained + rest[essential] >= least))
        size = self.vectors.shape[1]
        for at, term in enumerate(terms[essential:], essential + 1):
            sign = 1 if term < size else -1
            gained[alive] += weights[term] * np.maximum(sign * self.vectors[alive, term % size], 0)
            alive = alive[gained[alive] + rest[at] >= least]
        return alive


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def top_vectors(vectors: DataFrame, queries: F.Column, k: int = TOP) -> DataFrame:
    """The k rows of ``vectors`` (vec_id, embedding) with the highest inner product, for each row that ``queries`` picks.

    Components become floor(256 * x). Returns (query_id, rank from 1, vec_id, score); ties go to the smaller vec_id,
    and fewer rows come back where there are fewer candidates. Vectors that are null or hold a null or non-finite
    component take no part; shorter vectors count as if they ended in zeros. A repeated row is a candidate each time
    but one query, a row without a vec_id takes no part, and an empty table gives none.

    All candidates meet all queries in cells of a bounded number of rows; the cells' winners are then merged.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & whole).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"), queries.alias("asks"))
    asked = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asking // QUERY_ROWS) or 1

    def cells(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return side.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.empty((3, 0), np.int64)]
        if len(candidates) and len(asking):
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (candidates, asking))
            shard = Shard(candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width))
            for query_id, query in zip(asking["vec_id"].to_pylist(), _matrix(asking["vector"], width)):
                ids, scores = shard.top(query_id, query, k)
                out.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(out)), schema=schema)

    found = (cells(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
             .cogroup(cells(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
