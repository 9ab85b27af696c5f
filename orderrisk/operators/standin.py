"""Fixed stand-in risk scores, so every evaluation job can be checked without a fitted model.

The scores are a simple, deliberately coarse function of the promised delivery window and the
carrier pickup wait; they tie often and land on round values, which exercises tie handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _clamp(c, lo: float, hi: float):
    return F.least(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(lo)), F.lit(hi))


def standin_scores(features: DataFrame, model: str = "standin") -> DataFrame:
    """Three rows per cohort order: S1 (pre score, broad), S2 and S3 (inner score, broad / severe)."""
    e = _clamp(F.col("estimated_delivery_days"), 0.0, 60.0)
    c = _clamp(F.col("carrier_pickup_lag_hrs"), 0.0, 240.0)
    pre = F.floor(F.lit(100.0) * e / F.lit(60.0)) / F.lit(100.0)
    inner = F.floor(F.lit(100.0) * (e / F.lit(120.0) + c / F.lit(480.0))) / F.lit(100.0)
    rows = features.select("order_id", "split", F.explode(F.array(
        F.struct(F.lit("S1").alias("scenario"), F.col("target_broad").alias("label"), pre.alias("score")),
        F.struct(F.lit("S2").alias("scenario"), F.col("target_broad").alias("label"), inner.alias("score")),
        F.struct(F.lit("S3").alias("scenario"), F.col("target_severe").alias("label"), inner.alias("score")),
    )).alias("_s"))
    return rows.select(F.col("_s.scenario").alias("scenario"), F.lit(model).alias("model"), "order_id", "split",
                       F.col("_s.label").cast("int").alias("label"), F.col("_s.score").cast("double").alias("score"))
