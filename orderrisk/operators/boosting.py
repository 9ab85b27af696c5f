"""Gradient-boosted trees that grow by best leaf, fitted side by side on shards of the training rows.

Every shard is a task of one barrier stage and keeps its rows, their bins and their running margins in memory, so a round
costs no Spark job and no earlier round is ever repeated. Tasks exchange histograms (sums per bin, whose size does not depend
on the number of rows), add them up and take the same decisions. Gradients are rounded to a fixed step, which makes the
sums exact: the trees do not depend on how many shards there are or how rows are ordered in them.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BINS = 64
# Rows of one shard; with some 25 inputs, about 900 MB of a task's memory.
SHARD_ROWS = 4_000_000
HISTOGRAM_ROWS = 1 << 17
# Rows whose cells are looked up at once; they stay in a core's cache until they are counted.
BLOCK_ROWS = 1 << 13
# Most cells of columns that are counted together; their sums stay in a core's cache.
JOINT_CELLS = 4096
MIN_CURVATURE = 1e-3
# Gradients are multiples of this, so that floating-point sums of up to 2^33 of them are exact.
STEP = 2.0 ** -20

NODES = "tree int, id int, feature int, threshold double, left int, right int, value double, n long, gain double"
# One result table holds the trees' nodes, the held-out rows' scores and, in the row without either, the rounds fitted.
FITTED = f"{NODES}, key string, label int, score double, rounds int"


@dataclass
class Bins:
    """The cells of a histogram: the bins of every number, and one cell for each indicator of a category."""

    edges: list[np.ndarray]        # upper ends of each number's bins but the last
    indicators: list[tuple[int, int]]  # first and past-last input of each group of which exactly one is 1

    def __post_init__(self):
        sizes = [len(e) + 1 for e in self.edges] + [b - a for a, b in self.indicators]
        self.starts = np.cumsum([0, *sizes])
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.feature = np.concatenate([np.repeat(np.arange(len(self.edges)), sizes[:len(self.edges)]),
                                       *[np.arange(a, b) for a, b in self.indicators]]).astype(int)
        self.threshold = np.concatenate([*[np.append(e, np.inf) for e in self.edges], *[np.full(b - a, 0.5) for a, b in self.indicators]])
        self.alone = self.column >= len(self.edges)

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row and column, for inputs (rows, features)."""
        found = [np.searchsorted(edges, x[:, i]) for i, edges in enumerate(self.edges)]
        found += [x[:, a:b].argmax(axis=1) for a, b in self.indicators]
        return (np.stack(found, axis=1) + self.starts[:-1]).astype(np.min_scalar_type(self.starts[-1]))


def fit_bins(rows: DataFrame, n_numbers: int, indicators: Sequence[tuple[int, int]]) -> Bins:
    """Cut the first ``n_numbers`` inputs of ``rows`` (x) at quantiles, within a ten-thousandth of their ranks."""
    shares = F.array(*[F.lit(i / MAX_BINS) for i in range(1, MAX_BINS)])
    cuts = rows.agg(*[F.percentile_approx(F.col("x")[i], shares, 10_000).alias(f"c{i}") for i in range(n_numbers)]).first() if n_numbers else []
    return Bins([np.unique(np.array(c or [], float)) for c in cuts], list(indicators))


class Tree:
    """One tree while it grows; nodes are numbered in the order in which they appear."""

    def __init__(self):
        self.left, self.cell, self.depth, self.gain = [-1], [-1], [0], [0.0]
        # Gradient, curvature and rows of each node, and of its left side once it has a split.
        self.sums, self.left_sums = [np.zeros(3)], [np.zeros(3)]

    def chosen(self, leaves: int) -> list[int]:
        """The nodes to split: always the leaf with the highest gain, as long as there may be more leaves."""
        heap, taken = [(-self.gain[0], 0)], []
        while heap and len(taken) < leaves - 1:
            gain, node = heapq.heappop(heap)
            if gain >= 0:
                break
            taken.append(node)
            if self.left[node] >= 0:
                for child in (self.left[node], self.left[node] + 1):
                    heapq.heappush(heap, (-self.gain[child], child))
        return taken

    def split(self, node: int) -> None:
        self.left[node] = len(self.left)
        self.sums += [self.left_sums[node], self.sums[node] - self.left_sums[node]]
        for values, new in ((self.left, -1), (self.cell, -1), (self.depth, self.depth[node] + 1), (self.gain, 0.0), (self.left_sums, None)):
            values += [new, new]


class Shard:
    """The rows of one task, and the part of the fit that happens on them."""

    def __init__(self, bins: Bins, cells: np.ndarray, add_up: Callable[[np.ndarray], np.ndarray]):
        self.bins, self.add_up = bins, add_up
        self.cells = np.ascontiguousarray(cells.T)
        self.joint: list[list[int]] = []
        self.joint_cells = 0

    def join_columns(self, leaf_rows: int) -> None:
        """Join columns whose cells make few enough pairs, triples and so on to be counted at once.

        Sums over the joint cells hold those of each column, and cost one look at a row instead of one per column. They pay
        off while a leaf, of some ``leaf_rows`` rows, has more rows than there are joint cells.
        """
        most = min(max(leaf_rows, MAX_BINS), JOINT_CELLS)
        if self.joint and most == self.joint_cells:
            return
        sizes, groups = np.diff(self.bins.starts), []
        for column in np.argsort(-sizes, kind="stable").tolist():
            group = next((g for g in groups if np.prod(sizes[g]) * sizes[column] <= most), None)
            if group is None:
                groups.append([column])
            else:
                group.append(column)
        self.joint, self.joint_cells = groups, most
        self.width = max(int(np.prod(sizes[group])) for group in groups)
        # A row's joint cells lie side by side, so that rows scattered over the shard are read with one access each.
        self.joint_at = np.empty((self.cells.shape[1], len(groups)), np.min_scalar_type(self.width))
        for place, group in enumerate(groups):
            at = np.zeros(self.cells.shape[1], np.int32)
            for column in group:
                at *= sizes[column]
                at += self.cells[column]
                at -= self.bins.starts[column]
            self.joint_at[:, place] = at

    def histograms(self, parts: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
        """(sum, part, cell) of gradient, curvature and rows of each part of the rows, over all shards."""
        starts, sizes = self.bins.starts, np.diff(self.bins.starts)
        rows, part = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        # One complex number holds a row's gradient and curvature, so that both are added up at once.
        pairs = np.ascontiguousarray(weights.T).view(complex)[:, 0]
        out = np.zeros((3, len(parts), starts[-1]))
        for first in range(0, len(rows), HISTOGRAM_ROWS):
            some, own = rows[first:first + HISTOGRAM_ROWS], part[first:first + HISTOGRAM_ROWS]
            low, high = own[0], own[-1] + 1
            both = pairs.take(some)
            # Whole numbers below 2^53 add up exactly, so rows are counted in the digits above the curvature's.
            unit = 2.0 ** int(both.imag.sum()).bit_length()
            packed = unit * len(some) < 2.0 ** 52
            if packed:
                both.imag += unit
            sums = np.zeros((len(self.joint), (high - low) * self.width), complex)
            counts = None if packed else np.zeros(sums.shape)
            for block in (slice(at, at + BLOCK_ROWS) for at in range(0, len(some), BLOCK_ROWS)):
                cells = self.joint_at.take(some[block], axis=0).T.astype(np.intp, order="C")
                if high - low > 1:
                    cells += (own[block] - low) * self.width
                for place, at in enumerate(cells):
                    np.add.at(sums[place], at, both[block])
                    if not packed:
                        np.add.at(counts[place], at, 1.0)
            for place, group in enumerate(self.joint):
                found = sums[place].reshape(high - low, -1)[:, :int(np.prod(sizes[group]))]
                curvature = found.imag
                if packed:
                    count = np.floor(curvature / unit)
                    curvature = curvature - count * unit
                else:
                    count = counts[place].reshape(high - low, -1)[:, :found.shape[1]]
                rest = np.stack([found.real, curvature, count])
                for column in group[:-1]:
                    rest = rest.reshape(3, high - low, sizes[column], -1)
                    out[:, low:high, starts[column]:starts[column + 1]] += rest.sum(axis=3)
                    rest = rest.sum(axis=2)
                out[:, low:high, starts[group[-1]]:starts[group[-1] + 1]] += rest.reshape(3, high - low, -1)
        out[:2] *= STEP
        return self.add_up(out)

    def grow(self, weights: np.ndarray, rows: np.ndarray, usable: np.ndarray, settings: dict) -> tuple[Tree, list[int], dict[int, np.ndarray]]:
        """A tree over ``rows``, its split nodes, and the rows of the shard in each node that has not been split.

        ``weights`` are the rows' gradients and curvatures in steps. Each pass looks at all new leaves at once, but for those
        too small or too deep to be split. A node that the best leaves found so far leave behind can only fall
        back further, so nodes are split no earlier than needed and the tree is the one that grows leaf by leaf.
        """
        tree, inside, taken = Tree(), {0: rows}, []
        least = 2 * int(settings["min_child_samples"])
        sums = {0: self.histograms([rows], weights)[:, 0]}
        new = [0]
        while new:
            self._find_splits(tree, new, np.stack([sums[n] for n in new], axis=1), usable, settings)
            taken = tree.chosen(int(settings["num_leaves"]))
            split = [n for n in taken if tree.left[n] < 0]
            new, counted = [], {}
            for n in split:
                tree.split(n)
                left = tree.left[n]
                inside[left], inside[left + 1] = self.sides(inside.pop(n), tree.cell[n])
                open_ = [c for c in (left, left + 1) if tree.depth[c] < settings["max_depth"] and tree.sums[c][2] >= least]
                if open_:
                    new += open_
                    # Only the smaller side is counted; the other one is the rest of the node.
                    counted[n] = left + int(tree.sums[left + 1][2] < tree.sums[left][2])
            if counted:
                found = self.histograms([inside[c] for c in counted.values()], weights)
                for at, (n, c) in enumerate(counted.items()):
                    sums[c] = found[:, at]
                    sums[2 * tree.left[n] + 1 - c] = sums[n] - found[:, at]
            for n in split:
                del sums[n]
        return tree, taken, inside

    def sides(self, rows: np.ndarray, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows left and right of a split."""
        own = self.cells[self.bins.column[cell]][rows]
        goes_left = own != cell if self.bins.alone[cell] else own <= cell
        # Positions are found without a branch per row, which a mask would take.
        return rows[np.flatnonzero(goes_left)], rows[np.flatnonzero(~goes_left)]

    def leaves(self, tree: Tree, taken: list[int], rows: np.ndarray) -> dict[int, np.ndarray]:
        """The rows that end in each leaf of a grown tree."""
        inside = {0: rows}
        for n in sorted(taken):
            inside[tree.left[n]], inside[tree.left[n] + 1] = self.sides(inside.pop(n), tree.cell[n])
        return inside

    def _find_splits(self, tree: Tree, nodes: list[int], sums: np.ndarray, usable: np.ndarray, settings: dict) -> None:
        bins, least = self.bins, int(settings["min_child_samples"])
        totals = sums[:, :, :bins.starts[1]].sum(axis=2)
        if nodes == [0]:
            tree.sums[0] = totals[:, 0]
        running = np.concatenate([np.zeros((3, len(nodes), 1)), np.cumsum(sums, axis=2)], axis=2)
        left = np.where(bins.alone, totals[:, :, None] - sums, running[:, :, 1:] - running[:, :, bins.starts[bins.column]])
        right = totals[:, :, None] - left
        allowed = usable[bins.feature] & np.isfinite(bins.threshold) & (np.minimum(left[2], right[2]) >= max(least, 1)) & (
            np.minimum(left[1], right[1]) >= MIN_CURVATURE)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - (totals[0] ** 2 / totals[1])[:, None]
        gains = np.where(allowed, gains, 0.0)
        best = gains.argmax(axis=1)
        for at, n in enumerate(nodes):
            tree.cell[n], tree.left_sums[n] = int(best[at]), left[:, at, best[at]]
            # Rounding leaves tiny gains where there are none.
            tree.gain[n] = float(gains[at, best[at]]) if gains[at, best[at]] > 1e-9 else 0.0


def leaf_of(tree: Tree, taken: list[int]) -> np.ndarray:
    """The final leaf of every node: itself, or the first node above it that is not split after all."""
    inner, leaf = set(taken), np.arange(len(tree.left))
    for n in range(len(tree.left)):
        if tree.left[n] >= 0:
            leaf[tree.left[n]:tree.left[n] + 2] = [tree.left[n], tree.left[n] + 1] if n in inner else leaf[n]
    return leaf


def draw(keys: np.ndarray, seed: int) -> np.ndarray:
    """A repeatable number in [0, 1) for every key."""
    mixed = (keys.view(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> np.uint64(11)).astype(float) * 2.0 ** -53


def fit_shard(shard: Shard, label: np.ndarray, weight: np.ndarray, held: np.ndarray, keys: np.ndarray, settings: dict,
              patience: int | None, seed: int) -> tuple[list[dict], np.ndarray, int]:
    """Fit all rounds; returns the kept trees' nodes, the margins they give and the rounds fitted.

    With ``patience`` the fit ends once the held-out rows' log-loss has not fallen for that many rounds, and the trees
    up to the best round are kept.
    """
    fitted, watched = np.flatnonzero(~held), np.flatnonzero(held)
    shard.join_columns(int(shard.add_up(np.array([float(len(fitted))]))[0]) // int(settings["num_leaves"]))
    n_features = int(shard.bins.feature.max(initial=0)) + 1
    steps = weight / STEP
    sums = shard.add_up(np.array([np.round(steps[fitted] * (label[fitted] == k)).sum() * STEP for k in (1, 0)]))
    base = float(np.log(max(sums[0], STEP) / max(sums[1], STEP)))
    margin, trees = np.full(len(label), base), []
    kept, best_loss, best = margin.copy(), np.inf, 0
    weights = np.empty((len(label), 2)).T
    for number in range(int(settings["n_rounds"])):
        for at in range(0, len(label), HISTOGRAM_ROWS):
            some = slice(at, at + HISTOGRAM_ROWS)
            p = 1 / (1 + np.exp(-margin[some]))
            np.round(steps[some] * (p - label[some]), out=weights[0, some])
            np.round(steps[some] * p * (1 - p), out=weights[1, some])
        sampled = draw(keys[fitted], seed + number) < settings["subsample"] if settings["subsample"] < 1 else np.ones(len(fitted), bool)
        usable = np.ones(n_features, bool)
        if settings["colsample"] < 1:
            usable[:] = False
            usable[np.random.default_rng([seed, number]).permutation(n_features)[:max(1, round(settings["colsample"] * n_features))]] = True
        tree, taken, inside = shard.grow(weights, fitted[sampled], usable, settings)
        value = np.array([-settings["learning_rate"] * s[0] / max(s[1], MIN_CURVATURE) for s in tree.sums])
        moved = value[leaf_of(tree, taken)]
        for n, rows in inside.items():
            margin[rows] += moved[n]
        for n, rows in shard.leaves(tree, taken, np.concatenate([fitted[~sampled], watched])).items():
            margin[rows] += moved[n]
        trees.append(_nodes(tree, taken, value + (0 if number else base), shard.bins, number))
        if patience:
            p = np.clip(1 / (1 + np.exp(-margin[watched])), 1e-15, 1 - 1e-15)
            loss = shard.add_up(np.array([np.round(-np.log(np.where(label[watched] == 1, p, 1 - p)) / STEP).sum() * STEP]))[0]
            if loss < best_loss:
                best_loss, best = loss, number + 1
                kept[:] = margin
            elif number + 1 - best >= patience:
                break
    return (trees[:best], kept, len(trees)) if patience else (trees, margin, len(trees))


def _nodes(tree: Tree, taken: list[int], value: np.ndarray, bins: Bins, number: int) -> dict:
    """The nodes of one tree as columns, numbered anew without those that fell away."""
    inner = set(taken)
    kept = sorted([0, *(child for n in taken for child in (tree.left[n], tree.left[n] + 1))])
    place = {n: i for i, n in enumerate(kept)}
    split = np.array([n in inner for n in kept])
    cell = np.where(split, np.array(tree.cell)[kept], 0)
    left = np.array([place[tree.left[n]] if n in inner else -1 for n in kept])
    sums = np.array([tree.sums[n] for n in kept])
    return {"tree": np.full(len(kept), number), "id": np.arange(len(kept)), "feature": np.where(split, bins.feature[cell], -1),
            "threshold": np.where(split, bins.threshold[cell], 0.0), "left": left, "right": np.where(split, left + 1, -1), "value": value[kept],
            "n": sums[:, 2].astype(np.int64), "gain": np.where(split, np.array(tree.gain)[kept], -1.0)}


def fit_boosted_trees(rows: DataFrame, bins: Bins, settings: dict, patience: int | None = None, seed: int = 42, shards: int = 1) -> DataFrame:
    """Fit boosted trees for a yes-or-no label; the result is a ``FITTED`` table, which should be stored before use.

    ``rows`` has key (string), x (array of doubles without nulls), label (0 or 1), weight and held (boolean). Held-out rows
    take no part in the fit but may end it (see ``fit_shard``), and come back with their scores. ``settings`` are n_rounds,
    learning_rate, max_depth, num_leaves, min_child_samples, subsample (rows of a round) and colsample (inputs of a round).
    Without rows to fit on, all trees are single leaves.
    """
    columns = [f.split()[0] for f in FITTED.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in FITTED.split(", ")])

    def table(values: dict, n: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values[c], schema.field(c).type) if c in values else pa.nulls(n, schema.field(c).type)
                                           for c in columns], schema=schema)

    def add_up(sums: np.ndarray) -> np.ndarray:
        if shards == 1:
            return sums
        parts = BarrierTaskContext.get().allGather(base64.b64encode(sums.tobytes()).decode())
        return sum(np.frombuffer(base64.b64decode(part)) for part in parts).reshape(sums.shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, rest = [np.empty((0, len(bins.starts) - 1), np.min_scalar_type(bins.starts[-1]))], [pa.RecordBatch.from_pylist([], rest_schema)]
        for batch in batches:
            if batch.num_rows:
                cells.append(bins.cells(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)))
                rest.append(batch.select(rest_schema.names).cast(rest_schema))
        own = pa.Table.from_batches(rest)
        label, weight, hashed = (own[c].to_numpy() for c in ("label", "weight", "hashed"))
        held = own["held"].to_numpy().astype(bool)
        trees, margin, rounds = fit_shard(Shard(bins, np.concatenate(cells), add_up), label, weight, held, hashed, settings, patience, seed)
        if shards == 1 or BarrierTaskContext.get().partitionId() == 0:
            yield table({"rounds": [rounds]}, 1)
            for tree in trees:
                yield table(tree, len(tree["id"]))
        if held.any():
            yield table({"key": own["key"].combine_chunks().filter(pa.array(held)), "label": label[held].astype(int),
                         "score": 1 / (1 + np.exp(-margin[held]))}, int(held.sum()))

    rest_schema = pa.schema([("key", pa.string()), ("label", pa.float64()), ("weight", pa.float64()), ("held", pa.bool_()), ("hashed", pa.int64())])
    sent = rows.select("x", "key", F.col("label").cast("double"), F.col("weight").cast("double"), "held", F.xxhash64("key").alias("hashed"))
    return sent.repartition(shards, "key").mapInArrow(run, FITTED, barrier=shards > 1)


def as_spark_model(fitted: DataFrame, n_features: int, path: str) -> GBTClassificationModel:
    """The trees of a ``FITTED`` table as Spark's own boosted-tree model, saved under ``path``.

    A model of one trivial tree is saved first and lends its description; the node table takes its place.
    """
    spark = fitted.sparkSession
    plain = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "x double, label double").select(array_to_vector(F.array("x")).alias("features"), "label")
    GBTClassifier(maxIter=1, maxDepth=1).fit(plain.coalesce(1)).write().overwrite().save(f"{path}/plain")
    trees = fitted.where("tree is not null")
    about = json.loads(spark.read.text(f"{path}/plain/metadata").first()[0])
    about |= {"numFeatures": n_features, "numTrees": trees.agg(F.max("tree")).first()[0] + 1}
    model = f"{path}/model"
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.mode("overwrite").text(f"{model}/metadata")
    first = spark.read.parquet(f"{path}/plain/treesMetadata")
    number, described, weight = first.columns
    spark.range(about["numTrees"]).select(F.col("id").cast("int").alias(number)).join(F.broadcast(first.drop(number)), how="cross").select(
        number, described, weight).coalesce(1).write.mode("overwrite").parquet(f"{model}/treesMetadata")
    # Spark's model doubles its margins before it turns them into probabilities.
    node = F.struct("id", (F.col("value") / 2).alias("prediction"), F.lit(0.0).alias("impurity"), F.array(F.col("n").cast("double"), F.lit(0.0), F.lit(0.0)).alias("impurityStats"),
                    F.col("n").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
                    F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("left") >= 0, F.array("threshold")).otherwise(
                        F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"))
    trees.select(F.col("tree").alias("treeID"), node.alias("nodeData")).coalesce(1).write.mode("overwrite").parquet(f"{model}/data")
    return GBTClassificationModel.load(model)
