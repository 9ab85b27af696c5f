"""Boosted trees against a plain leaf-by-leaf fit, across shards, and as Spark's own model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from orderrisk.operators import boosting as B

SETTINGS = {"n_rounds": 12, "learning_rate": 0.3, "max_depth": 4, "num_leaves": 7, "min_child_samples": 5, "subsample": 1.0, "colsample": 1.0}


def made_up(n: int = 400) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (three numbers, one category of four), labels and weights invented for these tests."""
    rng = np.random.default_rng(4)
    x = np.hstack([rng.integers(0, 30, (n, 3)) / 4, np.eye(4)[rng.integers(0, 4, n)]])
    y = (x[:, 0] * (x[:, 3] + 0.5) + x[:, 1] + rng.normal(0, 2, n) > 7).astype(float)
    return x, y, np.where(y == 1, 1.5, 0.75)


def bins_of(x: np.ndarray) -> B.Bins:
    return B.Bins([np.unique(x[:, i])[:-1] for i in range(3)], [(3, 7)])


def table(spark, x, y, w, held):
    rows = [(str(i), x[i].tolist(), float(y[i]), float(w[i]), bool(held[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, "key string, x array<double>, label double, weight double, held boolean").repartition(5)


def plain_margins(x: np.ndarray, y: np.ndarray, w: np.ndarray, s: dict) -> np.ndarray:
    """Split the leaf with the highest gain, found by trying every input and value, until no leaf is left to split."""
    margin = np.full(len(y), np.log((w * y).sum() / (w * (1 - y)).sum()))
    for _ in range(s["n_rounds"]):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)
        score = lambda rows: g[rows].sum() ** 2 / h[rows].sum()
        leaves = [(np.arange(len(y)), 0)]
        while len(leaves) < s["num_leaves"]:
            found = []
            for at, (rows, depth) in enumerate(leaves):
                for i in range(x.shape[1]) if depth < s["max_depth"] else []:
                    for value in np.unique(x[rows, i])[:-1]:
                        left, right = rows[x[rows, i] <= value], rows[x[rows, i] > value]
                        if min(len(left), len(right)) >= s["min_child_samples"]:
                            found.append((score(left) + score(right) - score(rows), at, left, right))
            gain, at, left, right = max(found, key=lambda f: f[0], default=(0, 0, None, None))
            if gain <= 1e-9:
                break
            depth = leaves.pop(at)[1] + 1
            leaves += [(left, depth), (right, depth)]
        for rows, _ in leaves:
            margin[rows] -= s["learning_rate"] * g[rows].sum() / h[rows].sum()
    return margin


def test_trees_grow_by_best_leaf():
    x, y, w = made_up()
    shard = B.Shard(bins_of(x), bins_of(x).cells(x), lambda sums: sums)
    trees, margin, rounds = B.fit_shard(shard, y, w, np.zeros(len(y), bool), np.arange(len(y)), SETTINGS, None, 1)
    assert np.abs(margin - plain_margins(x, y, w, SETTINGS)).max() < 1e-3
    assert rounds == len(trees) == 12 and {int((t["left"] < 0).sum()) for t in trees} == {7}


@pytest.mark.parametrize("sampled", [{}, {"subsample": 0.6, "colsample": 0.5}])
def test_shards_give_the_same_trees(spark, sampled):
    x, y, w = made_up()
    rows = table(spark, x, y, w, np.arange(len(y)) % 4 == 0)
    one, three = (sorted(map(repr, B.fit_boosted_trees(rows, bins_of(x), SETTINGS | sampled, 5, shards=n).collect())) for n in (1, 3))
    assert one == three and len(one) > 100


def test_patience_keeps_the_best_round():
    x, y, w = made_up()
    held, keys, settings = np.arange(len(y)) % 2 == 0, np.arange(len(y)), SETTINGS | {"n_rounds": 200}
    shard = B.Shard(bins_of(x), bins_of(x).cells(x), lambda sums: sums)
    losses = []
    for n in range(1, 60):
        margin = B.fit_shard(shard, y, w, held, keys, settings | {"n_rounds": n}, None, 1)[1][held]
        losses.append(np.log1p(np.exp(np.where(y[held] == 1, -margin, margin))).sum())
    trees, margin, rounds = B.fit_shard(shard, y, w, held, keys, settings, 8, 1)
    best = next(i for i in range(60) if min(losses[i + 1:i + 9]) >= losses[i] == min(losses[:i + 1])) + 1
    assert (len(trees), rounds) == (best, best + 8)
    assert (margin == B.fit_shard(shard, y, w, held, keys, settings | {"n_rounds": best}, None, 1)[1]).all()


def test_spark_model_gives_the_same_scores(spark, tmp_path):
    x, y, w = made_up()
    rows = table(spark, x, y, w, np.arange(len(y)) % 4 == 0)
    B.fit_boosted_trees(rows, bins_of(x), SETTINGS, 5).write.parquet(f"{tmp_path}/fitted")
    fitted = spark.read.parquet(f"{tmp_path}/fitted")
    model = B.as_spark_model(fitted, 7, str(tmp_path))
    scored = model.transform(rows.where("held").select("key", array_to_vector("x").alias("features")))
    off = scored.join(fitted.select("key", "score"), "key").select(F.abs(vector_to_array("probability")[1] - F.col("score")).alias("off"))
    assert off.agg(F.count("*"), F.max("off") < 1e-9).first() == (100, True)


@pytest.mark.parametrize("n,label", [(0, 0.0), (1, 1.0), (50, 1.0)])
def test_nothing_to_learn(spark, n, label):
    x, _, _ = made_up()
    rows = table(spark, x[:n], np.full(n, label), np.ones(n), np.zeros(n, bool)) if n else table(spark, x[:1], [1.0], [1.0], [True])
    fitted = B.fit_boosted_trees(rows, B.fit_bins(rows.where("not held"), 3, [(3, 7)]), SETTINGS).where("tree is not null").collect()
    assert len(fitted) == 12 and all(r["left"] == -1 and np.isfinite(r["value"]) for r in fitted)


def test_each_split_counts_its_smaller_side_only():
    x, y, w = made_up()
    counted = []

    class Counting(B.Shard):
        def histograms(self, parts, weights):
            counted.append(sum(len(rows) for rows in parts))
            return super().histograms(parts, weights)

    B.fit_shard(Counting(bins_of(x), bins_of(x).cells(x), lambda sums: sums), y, w, np.zeros(len(y), bool), np.arange(len(y)), SETTINGS | {"n_rounds": 1}, None, 1)
    assert counted[0] == len(y) and len(counted) > 2 and max(counted[1:]) <= len(y) / 2


@pytest.mark.parametrize("heaviest", [1.0, 1e6])
def test_joined_columns_hold_the_sums_of_each_column(heaviest):
    x, _, _ = made_up()
    bins, rng = bins_of(x), np.random.default_rng(1)
    shard = B.Shard(bins, bins.cells(x), lambda sums: sums)
    shard.join_columns(B.JOINT_CELLS)
    assert len(shard.joint) < x.shape[1] - 3
    weights = np.round(rng.random((2, len(x))) * heaviest / B.STEP)
    parts = [np.arange(0, 150), np.arange(200, 390)]
    found = shard.histograms(parts, weights.copy())
    for at, rows in enumerate(parts):
        cells = bins.cells(x[rows])
        for k, values in enumerate([*weights * B.STEP, np.ones(len(x))]):
            assert (found[k, at] == [values[rows][(cells == c).any(axis=1)].sum() for c in range(len(bins.column))]).all()


def test_counting_looks_at_a_row_once_for_all_sums(monkeypatch):
    x, _, _ = made_up()
    shard = B.Shard(bins_of(x), bins_of(x).cells(x), lambda sums: sums)
    shard.join_columns(B.JOINT_CELLS)
    looked, count = [], np.bincount

    class Adding:
        def at(self, sums, cells, values):
            looked.append(len(cells))
            np.add.at(sums, cells, values)

    class Watched:
        add = Adding()

        def __getattr__(self, name):
            return getattr(np, name)

        def bincount(self, cells, *rest):
            looked.append(len(cells))
            return count(cells, *rest)

    monkeypatch.setattr(B, "np", Watched())
    shard.histograms([np.arange(len(x))], np.ones((2, len(x))))
    assert sum(looked) == len(x) * len(shard.joint)
