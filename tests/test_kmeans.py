"""Shared-pass K-means against one run at a time in plain NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from orderrisk.operators import kmeans as M
from orderrisk.operators import segments as K


def plain_run(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    while True:
        far = ((x[:, None] - centres) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        moved = np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        if np.abs(moved - centres).max() <= M.TOLERANCE:
            return centres, far.min(axis=1).sum()
        centres = moved


def test_shared_passes_equal_single_runs(spark):
    rng = np.random.default_rng(0)
    x = np.round(np.concatenate([rng.normal(c, 1, (80, 3)) for c in (0, 4, 9)]), 3)
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "x array<double>").repartition(4)
    runs = [(k, (1, i)) for k in (2, 3, 5) for i in range(3)]
    start = np.array([r["x"] for r in rows.collect()])
    for (k, seed), fit in zip(runs, M.fit_runs(rows, rows, runs)):
        centres, inertia = plain_run(x, M.starting_centres(np.round(start / M.STEP) * M.STEP, k, seed))
        assert np.abs(fit.centres - centres).max() < 1e-3 and abs(fit.inertia - inertia) < 1e-2 * inertia


def test_orders_sit_at_their_nearest_centre(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(c, 0.5, (60, 2)) for c in (0, 5, 10)])
    points = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(x)], "order_id string, x array<double>").select(
        "order_id", array_to_vector("x").alias("features"))
    seg = K.fit_segments(points, 3, restarts=5)
    got = {int(r["order_id"]): r["cluster"] for r in seg.assign(points).collect()}
    assert [got[i] for i in range(180)] == [0] * 60 + [1] * 60 + [2] * 60
    far = seg.assign(points).select(*[(vector_to_array("features")[i] - F.element_at(F.array(*[
        F.array(*map(F.lit, c)) for c in seg.centres]), F.col("cluster") + 1)[i]).alias(f"d{i}") for i in range(2)])
    assert abs(far.select(F.sum(F.col("d0") ** 2 + F.col("d1") ** 2)).first()[0] - seg.inertia) < 1e-3
    again = K.fit_segments(points.repartition(7), 3, restarts=5)
    assert (again.centres, again.inertia) == (seg.centres, seg.inertia)


def test_equal_rows(spark):
    rows = spark.createDataFrame([([1.0, 2.0],)] * 5, "x array<double>")
    assert [run.inertia for run in M.fit_runs(rows, rows, [(2, (0,)), (1, (1,))])] == [0.0, 0.0]
    assert M.fit_runs(rows.limit(0), rows.limit(0), [(2, (0,))]) == []
