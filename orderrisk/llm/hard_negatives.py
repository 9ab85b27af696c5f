"""Hard negatives by threshold joins over a norm-bounded inverted index.

For an anchor and one of its best rows of the same label (a positive), hard negatives are the best rows of other labels
whose score lies within a window below the positive's. Every search is a join "all rows that score at least t with this
anchor". Its index leaves out the leading dimensions of a row as long as the norms of both vectors over these dimensions
rule out that they reach t alone. Scores are summed over the postings that remain, and a row is dropped once what it
has gathered and the norms of what is left stay below t. The threshold starts high and is lowered until all windows are
full or lie wholly above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these percentages of the positive.
LOWEST, HIGHEST = 30, 90
# Components of the candidates and of the anchors that meet in one cell.
SHARD_COMPONENTS, BLOCK_COMPONENTS = 1 << 19, 1 << 21
# Dimensions that share a posting list, and rows tried to find the first threshold.
GROUP, TRIED_ROWS = 16, 512


class NormIndex:
    """Posting lists of candidate vectors (rows of integers), one for each small group of dimensions."""

    def __init__(self, vectors: np.ndarray):
        # Dimensions with little weight come first, since the leading ones are those that can be left out.
        self.order = np.argsort((vectors.astype(float) ** 2).sum(axis=0), kind="stable")
        self.vectors, self.floats = vectors[:, self.order], vectors[:, self.order].astype(float)
        self.largest = np.abs(self.floats).max(initial=0)
        self.groups = [slice(at, at + GROUP) for at in range(0, vectors.shape[1], GROUP)]
        # Norms over the dimensions up to each group's end. In their descending order, the postings in use at a
        # threshold are the first ones of a list.
        self.norms = [np.linalg.norm(self.floats[:, :group.stop], axis=1) for group in self.groups]
        self.postings = [np.argsort(-norms, kind="stable") for norms in self.norms]
        self.values = [np.ascontiguousarray(self.floats[rows, group]) for rows, group in zip(self.postings, self.groups)]

    def reaching(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(rows, scores) of all vectors whose inner product with ``query`` is at least ``least``."""
        query = query[self.order]
        if least <= 0:
            rows = np.arange(len(self.vectors))  # norms say nothing about vectors that point away
        else:
            rows = self._competitive(query.astype(float), least * (1 - 1e-9) - 1e-6)
        scores = self.scores(query, rows)
        return rows[scores >= least], scores[scores >= least]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products, in floating point where it holds them exactly."""
        if self.largest * np.abs(query).max(initial=0) * len(query) < 2.0 ** 52:
            return (self.floats[rows] @ query.astype(float)).astype(np.int64)
        return self.vectors[rows] @ query

    def _competitive(self, query: np.ndarray, least: float) -> np.ndarray:
        gained, alive, found = np.zeros(len(self.vectors)), None, np.array([], int)
        for at in range(len(self.groups) - 1, -1, -1):
            reach = np.linalg.norm(query[:self.groups[at].stop])
            used = np.searchsorted(-self.norms[at][self.postings[at]], -least / reach, side="right") if reach else 0
            rows, gains = self.postings[at][:used], self.values[at][:used] @ query[self.groups[at]]
            if alive is None:  # a row that is not even in the first list read is left out as a whole
                found, alive = rows, np.ones(len(self.vectors), bool)
            gained[rows] += gains
            rest = self.norms[at - 1][rows] * np.linalg.norm(query[:self.groups[at - 1].stop]) if at else 0.0
            alive[rows] &= gained[rows] + rest >= least
        return found[alive[found]] if alive is not None else found


def fill_windows(index: NormIndex, allowed: np.ndarray, ids: np.ndarray, query: np.ndarray,
                 windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each (lowest, highest) score, the k best of the ``allowed`` rows within it: their ids and scores, ties to smaller ids."""
    bound = float(np.linalg.norm(query.astype(float)) * index.norms[-1].max(initial=0)) + 1
    least, step = _first_threshold(index, allowed, query, windows, k), bound / 16
    while True:
        rows, scores = index.reaching(query, least)
        rows, scores = rows[allowed[rows]], scores[allowed[rows]]
        inside = [np.flatnonzero((scores >= low) & (scores <= high)) for low, high in windows]
        if all(len(at) >= k or least <= max(low, -bound) for at, (low, _) in zip(inside, windows)):
            best = [at[np.lexsort((ids[rows[at]], -scores[at]))[:k]] for at in inside]
            return [(ids[rows[at]], scores[at]) for at in best]
        least -= step
        step *= 2


def _first_threshold(index: NormIndex, allowed: np.ndarray, query: np.ndarray, windows: list[tuple[float, float]], k: int) -> float:
    """A threshold at which all windows should be full, judged by the scores of a few rows."""
    some = np.arange(0, len(allowed), max(1, len(allowed) // TRIED_ROWS))
    scores = np.sort(index.scores(query[index.order], some)[allowed[some]])[::-1]
    guesses = []
    for low, high in windows:
        below = scores[scores <= high]
        wanted = 2 * k * len(some) // max(len(allowed), 1) + 1
        guesses.append(max(low, below[wanted]) if len(below) > wanted else low)
    return min(guesses)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def mine_hard_negatives(vectors: DataFrame, anchors: F.Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, embedding, label) for each row that ``anchors`` picks.

    Components become floor(256 * x), and a score is the inner product with the anchor; equal scores go by vec_id. An
    anchor's positives are its best ``positives`` other rows of the same label. For each of them the best ``negatives``
    rows of other labels that score ``lowest`` to ``highest`` percent of it come back, ranked from 1: (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score). Fewer come back where there are fewer; a positive
    with a negative score has none.

    Rows without a vec_id or label and vectors that are null or hold a null or non-finite component take no part;
    shorter vectors count as if they ended in zeros. A repeated vec_id is a candidate each time but one anchor, and
    never one of its own. Other columns are ignored; an empty table gives no rows.

    All candidates meet all anchors in cells of bounded size, whatever their labels; the cells' best are then merged.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"), anchors.alias("asks"))
    asked = rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select(F.col("vec_id").alias("anchor_id"), "own.*")
    total, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    sizes = -(-total * width // SHARD_COMPONENTS) or 1, -(-asking * width // BLOCK_COMPONENTS) or 1

    def best(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        found = _meet(rows.drop("asks"), asked, sizes, width, k, same_label, lowest, highest)
        order = Window.partitionBy("anchor_id", "aim").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # Aim 0 is any score; the others are the scores of the anchor's positives, in order.
    near = best(asked.withColumn("aims", F.array().cast("array<long>")), positives, True)
    near = near.select("anchor_id", F.col("rank").alias("aim"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    aims = near.groupBy("anchor_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("aim", "positive_score"))), lambda p: p["positive_score"]).alias("aims"))
    far = best(asked.join(aims, "anchor_id"), negatives, False)
    return far.join(near, ["anchor_id", "aim"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _meet(rows: DataFrame, asked: DataFrame, sizes: tuple[int, int], width: int, k: int, same_label: bool,
          lowest: int, highest: int) -> DataFrame:
    """(anchor_id, aim, vec_id, score): the k best rows of every cell for each aim of each anchor."""
    schema = pa.schema([("anchor_id", pa.int64()), ("aim", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.empty((4, 0), np.int64)]
        if len(candidates) and len(asking):
            index = NormIndex(_matrix(candidates["vector"], width))
            ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            for own, label, aims, query in zip(asking["anchor_id"].to_pylist(), asking["label"].to_pylist(), asking["aims"].to_pylist(),
                                               _matrix(asking["vector"], width)):
                windows = [(-(-lowest * aim // 100), highest * aim // 100) for aim in aims] or [(-np.inf, np.inf)]
                allowed = ((labels == label) == same_label) & (ids != own)
                for aim, (found, scores) in enumerate(fill_windows(index, allowed, ids, query, windows, k), bool(aims)):
                    out.append(np.stack([np.full(len(found), own), np.full(len(found), aim), found, scores]))
        return pa.table([pa.array(column, field.type) for column, field in zip(np.hstack(out), schema)], schema=schema)

    shards, blocks = sizes
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Candidates are dealt by their place in the table, so that no id or label fills a shard.
    held = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int").alias("shard"),
                       each(blocks).alias("block"))
    sent = asked.select("anchor_id", "label", "vector", "aims", each(shards).alias("shard"), F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int").alias("block"))
    return held.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInArrow(
        search, "anchor_id long, aim int, vec_id long, score long")
