"""Order segmentation: median fill, redundancy check, robust scaling, K-means with restarts,
silhouette-based choice of K, stability across seeds and segment profiles.

K-means runs all restarts, seeds and candidate K in shared passes over the rows (``operators.kmeans``), and the
lowest-inertia restart wins.  The silhouette needs all pairwise distances of a
sample, so only a bounded sample (``n`` rows, 5,000 by default) is broadcast and each task
scores its share of sample rows against it with NumPy; no pair table is materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.functions.ranking import column_quantiles
from orderrisk.operators.features import CLUSTERING
from orderrisk.operators.kmeans import START_ROWS, fit_runs

DROP_RULES: dict[tuple[str, str], str] = {("volume_sum", "weight_sum"): "volume_sum"}
CORR_LIMIT = 0.85
RESTARTS = 20
SEED = 42
K_RANGE = tuple(range(2, 9))
STABILITY_SEEDS = (0, 7, 42, 99, 123)
K_SAMPLE, SILHOUETTE_SAMPLE = 20000, 5000
K_PARALLELISM = 4
PROFILE_MEANS = ("freight_sum", "price_sum", "freight_to_price_ratio", "weight_sum", "estimated_delivery_days",
                 "distance_km", "n_items", "same_state")


def fill_medians(df: DataFrame, columns: Sequence[str] = CLUSTERING) -> DataFrame:
    """Fill NULLs with the exact column median over all rows."""
    med = {r["column"]: r["median"] for r in column_quantiles(df, columns, {"median": 0.5}).collect()}
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(med.get(c) or 0.0)))
                           for c in columns})


def correlation_matrix(filled: DataFrame, columns: Sequence[str] = CLUSTERING) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal 1), 3 dp; NULL for a constant column."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    g = filled.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs])

    def cell(name: str):
        return F.when(F.isnan(F.col(f"`{name}`")), None).otherwise(F.round(F.col(f"`{name}`"), 3))

    entries = [F.struct(F.lit(c).alias("feature_a"), F.lit(c).alias("feature_b"), F.lit(1.0).alias("corr"))
               for c in columns]
    for a, b in pairs:
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), cell(f"{a}|{b}").alias("corr")))
        entries.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), cell(f"{a}|{b}").alias("corr")))
    return g.select(F.explode(F.array(*entries)).alias("_c")).select("_c.*")


def redundant_features(corr: DataFrame, limit: float = CORR_LIMIT,
                       drop_rules: dict[tuple[str, str], str] = DROP_RULES) -> DataFrame:
    """Unordered pairs whose rounded absolute correlation exceeds ``limit``, with the dropped one."""
    pairs = corr.where((F.col("feature_a") < F.col("feature_b")) & (F.abs(F.col("corr")) > limit))
    dropped = F.lit(None).cast("string")
    for (a, b), d in drop_rules.items():
        lo, hi = sorted((a, b))
        dropped = F.when((F.col("feature_a") == lo) & (F.col("feature_b") == hi), F.lit(d)).otherwise(dropped)
    return pairs.select("feature_a", "feature_b", "corr", dropped.alias("dropped"))


def robust_statistics(filled: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Median and IQR per column (an IQR of 0 becomes 1)."""
    q = column_quantiles(filled, columns, {"median": 0.5, "q1": 0.25, "q3": 0.75}).collect()
    out = {}
    for r in q:
        iqr = r["q3"] - r["q1"]
        out[r["column"]] = (float(r["median"]), float(iqr) if iqr != 0 else 1.0)
    return out


def robust_scale(filled: DataFrame, columns: Sequence[str], stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    stats = stats or robust_statistics(filled, columns)
    return filled.withColumns({c: (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in columns})


def robust_scale_long(scaled: DataFrame, columns: Sequence[str]) -> DataFrame:
    return scaled.select("order_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])).alias("_kv")).select(
        "order_id", "_kv.feature", "_kv.value")


def with_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def sample_rows(df: DataFrame, n: int, seed: int = SEED, key: str = "order_id") -> DataFrame:
    """Exactly min(n, rows) rows, each equally likely: the n smallest seeded hashes (key breaks ties).

    A top-n sort sends n rows from every partition to one task.  So one aggregate first counts the
    rows whose hash falls in the lowest 1/2, 1/4, 1/8, ... of the hash range; the top-n sort then
    runs only over the smallest such share that still holds n rows (about 2n rows or fewer), which
    contains the n smallest hashes, so the result is unchanged.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    cutoffs = [2 ** (64 - j) - 2 ** 63 for j in range(1, 63)]
    counts = df.select(h.alias("_h")).agg(*[F.count_if(F.col("_h") < F.lit(c)).alias(f"_c{j}")
                                            for j, c in enumerate(cutoffs)]).first()
    held = [c for j, c in enumerate(cutoffs) if counts[f"_c{j}"] >= n]
    candidates = df.where(h < F.lit(held[-1])) if held else df
    return candidates.orderBy(h, F.col(key)).limit(n)


@dataclass
class Segmentation:
    """Centres in ascending lexicographic order, which numbers the clusters, and their inertia."""

    centres: list[list[float]]
    inertia: float

    @property
    def k(self) -> int:
        return len(self.centres)

    def assign(self, df: DataFrame, out_col: str = "cluster") -> DataFrame:
        """Add the number of the nearest centre."""
        x = vector_to_array("features")
        far = F.array(*[sum((x[i] - F.lit(v)) ** 2 for i, v in enumerate(centre)) for centre in self.centres])
        return df.withColumn("_far", far).withColumn(out_col, (F.array_position("_far", F.array_min("_far")) - 1).cast("int")).drop("_far")


def fit_segmentations(points: DataFrame, wanted: Sequence[tuple[int, int]], restarts: int = RESTARTS) -> list[Segmentation]:
    """For each (k, seed) of ``wanted`` the lowest-inertia K-means of ``restarts`` starts, all fitted in shared passes."""
    rows = points.select("order_id", vector_to_array("features").alias("x")).persist()
    try:
        runs = fit_runs(rows, sample_rows(rows, START_ROWS), [(k, (seed, i)) for k, seed in wanted for i in range(restarts)])
    finally:
        rows.unpersist()
    best = [min(runs[at:at + restarts], key=lambda run: run.inertia) for at in range(0, len(runs), restarts)]
    return [Segmentation(sorted(run.centres.tolist()), run.inertia) for run in best]


def fit_segments(points: DataFrame, k: int, restarts: int = RESTARTS, seed: int = SEED) -> Segmentation:
    """Lowest-inertia K-means over ``restarts`` seeded starts."""
    return fit_segmentations(points, [(k, seed)], restarts)[0]


def silhouette(points: DataFrame, cluster_col: str = "cluster", n: int = SILHOUETTE_SAMPLE, seed: int = SEED) -> DataFrame:
    """Mean Euclidean silhouette over a bounded sample (all rows if fewer than ``n``)."""
    spark = points.sparkSession
    sample = sample_rows(points, n, seed).select(cluster_col, vector_to_array("features").alias("_x"))
    local = sample.collect()
    if not local:
        return spark.createDataFrame([(0, None)], "n bigint, silhouette double")
    xs = np.array([r["_x"] for r in local], dtype=float)
    labels = np.array([r[cluster_col] for r in local])
    if len(set(labels.tolist())) < 2:
        return spark.createDataFrame([(len(local), None)], "n bigint, silhouette double")
    bx = spark.sparkContext.broadcast((xs, labels))

    def score(batches):
        all_x, all_l = bx.value
        uniq = np.unique(all_l)
        sizes = np.array([(all_l == u).sum() for u in uniq])
        for pdf in batches:
            x = np.stack(pdf["_x"].to_numpy())
            lab = pdf[cluster_col].to_numpy()
            d = np.sqrt(np.maximum(((x[:, None, :] - all_x[None, :, :]) ** 2).sum(-1), 0.0))
            sums = np.stack([d[:, all_l == u].sum(1) for u in uniq], axis=1)
            own = np.searchsorted(uniq, lab)
            own_n = sizes[own]
            a = np.where(own_n > 1, sums[np.arange(len(lab)), own] / np.maximum(own_n - 1, 1), 0.0)
            means = sums / sizes[None, :]
            means[np.arange(len(lab)), own] = np.inf
            b = means.min(1)
            s = np.where(own_n > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
            yield pd.DataFrame({"s": s})

    rows = spark.createDataFrame([(r[cluster_col], r["_x"]) for r in local], f"{cluster_col} int, _x array<double>")
    scored = rows.repartition(max(1, min(64, len(local) // 500))).mapInPandas(score, "s double")
    return scored.agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg("s").alias("silhouette"))


def select_k(points: DataFrame, ks: Sequence[int] = K_RANGE, sample_n: int = K_SAMPLE,
             sil_n: int = SILHOUETTE_SAMPLE, restarts: int = RESTARTS, seed: int = SEED) -> list[tuple]:
    """Per K: inertia of the best restart on the sample and silhouette on a sub-sample."""
    sample = sample_rows(points, sample_n, seed).persist()

    try:
        fits = fit_segmentations(sample, [(k, seed) for k in ks], restarts)
        with ThreadPoolExecutor(max_workers=K_PARALLELISM) as pool:
            found = list(pool.map(lambda seg: silhouette(seg.assign(sample), n=sil_n, seed=seed).first()["silhouette"], fits))
    finally:
        sample.unpersist()
    rows = [(seg.k, seg.inertia, sil) for seg, sil in zip(fits, found)]
    valid = [r for r in rows if r[2] is not None]
    best = max(valid, key=lambda r: (r[2], -r[0]))[0] if valid else ks[0]
    return [(k, inertia, sil, k == best) for k, inertia, sil in rows]


def cluster_rates(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.avg("target_broad").alias("rate"))


def segment_profile(assigned: DataFrame, features: DataFrame) -> DataFrame:
    """Per cluster: size, both rates and means of the raw, unfilled features (3 dp), worst first."""
    j = assigned.select("order_id", "cluster").join(features.drop("cluster"), "order_id")
    g = j.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"), F.round(F.avg("target_broad"), 3).alias("rate_broad"),
        F.round(F.avg("target_severe"), 3).alias("rate_severe"),
        *[F.round(F.avg(c), 3).alias(c) for c in PROFILE_MEANS])
    return g.select(F.col("cluster").cast("int"), "n_orders", "rate_broad", "rate_severe",
                    *[F.col(c).cast("double") for c in PROFILE_MEANS]).orderBy(F.col("rate_broad").desc(), "cluster")


def standin_assignment(features: DataFrame) -> DataFrame:
    """Stand-in segments: 1 when weight_sum exceeds 10,000 g, else 0 (NULL as 0)."""
    return features.select("order_id", "split", F.when(F.col("weight_sum") > 10000, 1).otherwise(0).cast("int")
                           .alias("cluster"), "target_broad", "target_severe")


def dominant_category(assigned: DataFrame, features: DataFrame) -> DataFrame:
    j = assigned.select("order_id", "cluster").join(features.select("order_id", "top_category"), "order_id", "left")
    size = j.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    counts = j.where(F.col("top_category").isNotNull()).groupBy("cluster", "top_category").agg(
        F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("top_category"))
    best = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return best.join(size, "cluster").select(F.col("cluster").cast("int"), "top_category",
                                             F.col("n").cast("long"), (F.col("n") / F.col("_size")).alias("share"))


def normalise_profile(profile: DataFrame) -> DataFrame:
    measures = [c for c in profile.columns if c != "cluster"]
    long = profile.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("_kv")).select(
        "cluster", "_kv.measure", "_kv.v")
    ext = long.groupBy("measure").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    j = long.join(F.broadcast(ext), "measure")
    return j.select("cluster", "measure",
                    ((F.col("v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-9))).alias("value"))


def label_segments(profile: DataFrame, cutoff: float = 0.22) -> DataFrame:
    total = profile.select(F.sum("n_orders")).scalar()
    return profile.select(
        "cluster", F.when(F.col("rate_broad") > cutoff, "high_friction").otherwise("standard").alias("label"),
        (F.col("n_orders") / total).alias("share"))
