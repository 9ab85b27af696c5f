"""Transparent points scorecard for every order, and the per-factor reasons behind it.

This is a fixed heuristic, not a fitted model: points per factor (strict comparisons, first
match wins, NULL input scores 0), clamped to [0, 100], mapped linearly to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Category lists of the scorecard (English category names, matched exactly).
HIGH_RISK_CATEGORIES = ("office_furniture", "bed_bath_table", "telephony", "furniture_decor")
LOW_RISK_CATEGORIES = ("books", "food_drink", "luggage_accessories")
FACTORS = ("carrier_pickup", "approval", "promise", "weight_freight", "cross_state", "category")


def _rule(*cases: tuple[Column, int, str]) -> tuple[Column, Column]:
    pts, sev = None, None
    for cond, p, s in cases:
        pts = F.when(cond, F.lit(p)) if pts is None else pts.when(cond, F.lit(p))
        sev = F.when(cond, F.lit(s)) if sev is None else sev.when(cond, F.lit(s))
    return pts.otherwise(F.lit(0)), sev.otherwise(F.lit("ok"))


def factor_rules(high: Sequence[str] = HIGH_RISK_CATEGORIES, low: Sequence[str] = LOW_RISK_CATEGORIES):
    """(factor, value text, points, severity) expressions for the six factors."""
    c, a = F.col("carrier_pickup_lag_hrs"), F.col("approval_lag_hrs")
    d, w, f = F.col("estimated_delivery_days"), F.col("weight_sum"), F.col("freight_sum")
    cat = F.col("top_category")
    weight_freight_text = F.concat_ws(";", F.concat(F.lit("weight_g="), w.cast("string")),
                                      F.concat(F.lit("freight="), f.cast("string")))
    return [
        ("carrier_pickup", c.cast("string"), *_rule((c > 120, 35, "high"), (c > 72, 22, "med"), (c > 44, 10, "low"))),
        ("approval", a.cast("string"), *_rule((a > 48, 15, "high"), (a > 12, 7, "med"))),
        ("promise", d.cast("string"), *_rule((d > 28, 12, "high"), (d > 20, 5, "med"))),
        ("weight_freight", F.when(w.isNull() & f.isNull(), F.lit(None).cast("string")).otherwise(weight_freight_text),
         *_rule(((w > 10000) | (f > 60), 12, "high"), ((w > 3000) | (f > 30), 5, "med"))),
        ("cross_state", F.col("same_state").cast("string"), *_rule((F.col("same_state") == 0, 8, "med"))),
        ("category", cat, *_rule((cat.isin(*high), 8, "high"), (cat.isin(*low), -5, "ok"))),
    ]


def rule_scorecard(df: DataFrame, high: Sequence[str] = HIGH_RISK_CATEGORIES,
                   low: Sequence[str] = LOW_RISK_CATEGORIES) -> DataFrame:
    """Per order: clamped points, heuristic probability (3 dp) and risk level."""
    total = sum((pts for _, _, pts, _ in factor_rules(high, low)), F.lit(0))
    points = F.least(F.greatest(total, F.lit(0)), F.lit(100)).cast("int")
    scored = df.select("order_id", points.alias("points"))
    level = F.when(F.col("points") < 25, "low").when(F.col("points") < 55, "medium").otherwise("high")
    return scored.select("order_id", "points",
                         F.round(F.lit(0.10) + F.lit(0.52) * F.col("points") / F.lit(100.0), 3).alias("probability"),
                         level.alias("risk_level"))


def risk_reasons(df: DataFrame, high: Sequence[str] = HIGH_RISK_CATEGORIES,
                 low: Sequence[str] = LOW_RISK_CATEGORIES) -> DataFrame:
    """Six rows per order: factor, the value seen (as text), its points before clamping, severity."""
    reasons = F.array(*[
        F.struct(F.lit(name).alias("factor"), value.alias("value"), pts.cast("int").alias("points"),
                 sev.alias("severity")) for name, value, pts, sev in factor_rules(high, low)])
    return df.select("order_id", F.inline(reasons))
