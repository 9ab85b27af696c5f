"""Every job that has reference SQL must return the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from orderrisk.plans import feature_sql as fs
from orderrisk.plans import driver_sql as ds
from orderrisk.plans import scorecard_jobs as sj
from tests.oracle import compare, duck

FOLDERS = os.environ.get("ORACLE_FOLDERS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
def test_risk_reasons_match_reference_points(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = sj.risk_reasons(spark, source).select(
        "order_id", "factor", F.col("value").isNotNull().alias("has_value"), "points", "severity")
    problems = compare(got, duck(source), ds.RISK_REASON_POINTS_SQL)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", FOLDERS)
def test_risk_reason_points_clamp_to_scorecard(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    summed = sj.risk_reasons(spark, source).groupBy("order_id").agg(
        F.least(F.greatest(F.sum("points"), F.lit(0)), F.lit(100)).cast("int").alias("points"),
        F.count(F.lit(1)).alias("n"))
    card = sj.rule_scorecard(spark, source).select("order_id", F.col("points").alias("card"))
    bad = summed.join(card, "order_id", "full").where(
        ~F.col("points").eqNullSafe(F.col("card")) | (F.col("n") != 6))
    assert bad.count() == 0
