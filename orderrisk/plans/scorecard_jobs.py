"""Rule-scorecard jobs over every cohort order."""

from __future__ import annotations

from orderrisk.operators import scorecard as O
from orderrisk.plans.study import study


def rule_scorecard(spark, source_dir):
    """Points, heuristic probability and risk level for every cohort order."""
    return O.rule_scorecard(study(spark, source_dir).features())


def risk_reasons(spark, source_dir):
    """The six scorecard factors of every cohort order with value, points and severity."""
    return O.risk_reasons(study(spark, source_dir).features())
