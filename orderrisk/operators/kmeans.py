"""K-means with many restarts and many K at once: every pass over the rows moves the centres of all of them.

A pass assigns each row to its nearest centre in every run and sums rows by centre inside the tasks; Spark adds the sums
up, and the driver receives one row per centre. The number of passes is that of the slowest run, not their total.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES, TOLERANCE = 300, 1e-4
# Rows on which starting centres are drawn; all passes use all rows.
START_ROWS = 4000
CHUNK_ROWS = 2048
# Values are rounded to multiples of this, so that sums do not depend on the order of rows.
STEP = 2.0 ** -20


@dataclass(eq=False)
class Run:
    """The centres of one run, and their inertia once it has been measured."""

    centres: np.ndarray
    inertia: float = np.inf


def starting_centres(rows: np.ndarray, k: int, seed: Sequence[int]) -> np.ndarray:
    """k rows, each drawn with a chance in proportion to its squared distance from those before it."""
    rng = np.random.default_rng(seed)
    chosen = [rows[rng.integers(len(rows))]]
    nearest = ((rows - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k:
        total = nearest.sum()
        at = rng.choice(len(rows), p=nearest / total) if total > 0 else rng.integers(len(rows))
        chosen.append(rows[at])
        nearest = np.minimum(nearest, ((rows - rows[at]) ** 2).sum(axis=1))
    return np.array(chosen)


def fit_runs(points: DataFrame, sample: DataFrame, runs: Sequence[tuple[int, Sequence[int]]]) -> list[Run]:
    """Fit one run for each (k, seed) of ``runs`` over ``points`` (x: arrays of one length), which should be cached.

    Starting centres come from ``sample`` (x), which holds a bounded number of rows. Centres that lose all rows stay where
    they are. A run ends once no centre moves by more than the tolerance; its inertia belongs to the centres it returns.
    Without points there are no runs.
    """
    start = np.round(np.array([r["x"] for r in sample.select("x").collect()], float) / STEP) * STEP
    if not len(start):
        return []
    fits = [Run(starting_centres(start, k, seed)) for k, seed in runs]
    moving = list(fits)
    for _ in range(MAX_PASSES):
        for run, (moved, inertia) in zip(list(moving), one_pass(points, [run.centres for run in moving])):
            run.inertia = inertia
            if np.abs(moved - run.centres).max() <= TOLERANCE:
                moving.remove(run)
            else:
                run.centres = moved
        if not moving:
            break
    for run, (_, inertia) in zip(moving, one_pass(points, [run.centres for run in moving]) if moving else []):
        run.inertia = inertia
    return fits


def one_pass(points: DataFrame, centres: list[np.ndarray]) -> list[tuple[np.ndarray, float]]:
    """For each run, the means of the rows nearest to its centres, and the inertia of the centres given."""
    bounds = np.cumsum([0, *map(len, centres)])
    stacked = np.concatenate(centres)
    width = stacked.shape[1]
    schema = pa.schema([("centre", pa.int32()), ("n", pa.int64()), ("inertia", pa.float64()), *[(f"s{i}", pa.float64()) for i in range(width)]])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(stacked), width + 2))
        for batch in batches:
            rows = np.round(batch.column(0).flatten().to_numpy().reshape(-1, width) / STEP) * STEP
            for x in (rows[at:at + CHUNK_ROWS] for at in range(0, len(rows), CHUNK_ROWS)):
                far = np.maximum((x ** 2).sum(axis=1)[:, None] - 2 * x @ stacked.T + (stacked ** 2).sum(axis=1), 0)
                for first, last in zip(bounds, bounds[1:]):
                    nearest = far[:, first:last].argmin(axis=1)
                    gained = np.round(far[np.arange(len(x)), first + nearest] / STEP) * STEP
                    for column, values in enumerate((np.ones(len(x)), gained, *x.T)):
                        total[first:last, column] += np.bincount(nearest, values, minlength=last - first)
        held = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((held, total[held, 0].astype(np.int64), *total[held, 1:].T), schema)],
                                         schema=schema)

    types = ", ".join(f"{f.name} {'double' if f.type == pa.float64() else 'int' if f.type == pa.int32() else 'long'}" for f in schema)
    found = np.zeros((len(stacked), width + 2))
    for row in points.select("x").mapInArrow(sums, types).groupBy("centre").agg(*[F.sum(f.name) for f in list(schema)[1:]]).collect():
        found[row[0]] = row[1:]
    means = np.where(found[:, :1] > 0, found[:, 2:] / np.maximum(found[:, :1], 1), stacked)
    return [(means[a:b], float(found[a:b, 1].sum())) for a, b in zip(bounds, bounds[1:])]
