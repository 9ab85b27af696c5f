"""Segmentation jobs over all cohort orders (every split)."""

from __future__ import annotations

import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.operators import segments as K
from orderrisk.operators.features import CLUSTERING
from orderrisk.plans.study import Study, study
from orderrisk.sources.stages import write_stage


def _filled(s: Study) -> DataFrame:
    return s.store.get("segment_filled", lambda: K.fill_medians(
        s.features().select("order_id", "split", "target_broad", "target_severe", *CLUSTERING)), [])


def _kept_columns(s: Study) -> list[str]:
    red = K.redundant_features(K.correlation_matrix(_filled(s))).where(F.col("dropped").isNotNull()).collect()
    dropped = {r["dropped"] for r in red}
    return [c for c in CLUSTERING if c not in dropped]


def _scaled(s: Study) -> tuple[DataFrame, list[str]]:
    cols = _kept_columns(s)
    scaled = s.store.get("segment_scaled", lambda: K.robust_scale(_filled(s), cols), [])
    return scaled, cols


def _points(s: Study) -> DataFrame:
    scaled, cols = _scaled(s)
    return K.with_vector(scaled, cols)


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of the ten clustering features after median filling."""
    return K.correlation_matrix(_filled(study(spark, source_dir)))


def redundant_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature pairs above the correlation limit and the feature dropped for each."""
    return K.redundant_features(K.correlation_matrix(_filled(study(spark, source_dir))))


def robust_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust-scaled clustering features, one row per order and feature."""
    scaled, cols = _scaled(study(spark, source_dir))
    return K.robust_scale_long(scaled, cols)


def sample_rows(spark: SparkSession, source_dir: str, n: int = K.K_SAMPLE) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, rows) cohort orders."""
    return K.sample_rows(study(spark, source_dir).features(), n).select("order_id", "split")


def _select_k(s: Study) -> DataFrame:
    def build():
        rows = K.select_k(_points(s))
        return s.spark.createDataFrame(rows, "k int, inertia double, silhouette double, chosen boolean")
    return s.store.get("segment_select_k", build, [])


def chosen_k(s: Study) -> int:
    return int(_select_k(s).where("chosen").first()["k"])


def select_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inertia and silhouette per K = 2..8 on the 20,000-row sample; the chosen K is marked."""
    return _select_k(study(spark, source_dir)).orderBy("k")


def _final(s: Study, k: int | None = None) -> tuple[K.Segmentation, DataFrame]:
    points = _points(s)
    seg = K.fit_segments(points, k or chosen_k(s))
    return seg, seg.assign(points)


def fit_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-of-20 K-means of all orders at the chosen K; writes the cluster sizes."""
    s = study(spark, source_dir)
    _, assigned = _final(s)
    out = s.store.put("segment_fit", assigned.select("order_id", "cluster"), [])
    write_stage(out.groupBy("cluster").count(), s.path("segments/cluster_sizes"), [])
    return out


def segment_stability(spark: SparkSession, source_dir: str, seeds=K.STABILITY_SEEDS) -> DataFrame:
    """Sorted cluster rates per seed; stable when every position's deviation is below 0.03."""
    s = study(spark, source_dir)
    points, k = _points(s), chosen_k(s)
    fits = K.fit_segmentations(points, [(k, seed) for seed in seeds])
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        per_seed = list(pool.map(lambda seg: sorted(r["rate"] for r in K.cluster_rates(seg.assign(points)).collect()), fits))
    rows = []
    for pos in range(k):
        vals = [r[pos] for r in per_seed if pos < len(r)]
        sd = statistics.stdev(vals) if len(vals) > 1 else 0.0
        rows.append((pos + 1, min(vals), max(vals), sd))
    stable = all(r[3] < 0.03 for r in rows)
    return spark.createDataFrame([r + (stable,) for r in rows],
                                 "position int, min_rate double, max_rate double, std_rate double, stable boolean")


def _standin(s: Study) -> DataFrame:
    return K.standin_assignment(s.features())


def silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette of the stand-in segments on robust-scaled features (5,000-row sample)."""
    s = study(spark, source_dir)
    assigned = _points(s).join(_standin(s).select("order_id", "cluster"), "order_id")
    return K.silhouette(assigned)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the stand-in segments."""
    s = study(spark, source_dir)
    return K.segment_profile(_standin(s), s.features())


def dominant_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent category of each stand-in segment."""
    s = study(spark, source_dir)
    return K.dominant_category(_standin(s), s.features())


def normalise_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stand-in segment profile measures scaled to [0, 1) across segments."""
    return K.normalise_profile(segment_profile(spark, source_dir))


def label_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-friction or standard label and order share of each stand-in segment."""
    return K.label_segments(segment_profile(spark, source_dir))


def segment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full segmentation: correlation and redundancy, K choice, stability, final fit and profile."""
    s = study(spark, source_dir)
    write_stage(correlation_matrix(spark, source_dir), s.path("segments/correlation_matrix"), [])
    write_stage(redundant_features(spark, source_dir), s.path("segments/redundant_features"), [])
    write_stage(select_k(spark, source_dir), s.path("segments/select_k"), [])
    write_stage(segment_stability(spark, source_dir), s.path("segments/stability"), [])
    seg, assigned = _final(s)
    out = s.store.put("segment_assignments", assigned.select("order_id", "split", "cluster", "target_broad",
                                                             "target_severe"))
    profile = K.segment_profile(out, s.features())
    write_stage(profile, s.path("segments/profile"), [])
    write_stage(K.label_segments(profile), s.path("segments/labels"), [])
    write_stage(K.dominant_category(out, s.features()), s.path("segments/dominant_category"), [])
    return out
