"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderrisk.llm import hard_negatives
from orderrisk.llm.hard_negatives import NormIndex, mine_hard_negatives


def plain_negatives(rows: list[tuple], anchors: list[int]) -> list[tuple]:
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in (r for r in whole if r[0] in anchors):
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, other, v in whole if i != anchor)
        for best, positive, _ in [s for s in scored if s[2]][:5]:
            inside = [s for s in scored if not s[2] and 30 * -best <= 100 * -s[0] <= 90 * -best]
            out += [(anchor, positive, rank, i, -best, -s) for rank, (s, i, _) in enumerate(inside[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [(1 << 19, 1 << 21), (600, 60)])
def test_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "SHARD_COMPONENTS", cells[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", cells[1])
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.15, 12)).round(3).tolist(), int(rng.integers(0, 4))) for i in range(300)]
    rows += [(i, rows[7][1], i % 4) for i in range(300, 340)]  # one vector many times
    # A label of its own, one with two rows only, vectors without length or pointing away, and rows that take no part.
    rows += [(400, rows[3][1], 8), (420, rows[3][1], 9), (421, rows[4][1], 9), (440, [0.0] * 12, 1), (460, (-np.array(rows[3][1])).tolist(), 7),
             (461, rows[3][1], 7), (480, None, 1), (500, [None] * 12, 1), (520, [float("nan")] * 12, 1), (540, rows[3][1], None), (None, rows[3][1], 1),
             (560, [float("inf")] * 12, 1), (580, rows[2][1][:5], 2)]
    table = spark.createDataFrame([(*r, "x", -1) for r in rows], "vec_id long, embedding array<double>, label int, rank string, score int")
    got = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    want = plain_negatives(rows, list(range(0, 600, 20)))
    assert len(want) > 200 and sorted(tuple(r) for r in got.collect()) == want
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_index_leaves_nothing_out():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-90, 90, (500, 16)) * (rng.random((500, 16)) < 0.5)
    index = NormIndex(vectors)
    for query in [*vectors[:20], np.zeros(16, int), np.eye(16, dtype=int)[3]]:
        scores = vectors @ query
        for least in (-1e9, 0, 1, float(scores.max()), float(np.median(scores)), 1e9):
            rows, found = index.reaching(query, least)
            assert sorted(rows.tolist()) == np.flatnonzero(scores >= least).tolist() and (found == scores[rows]).all()
