"""Model and segment jobs on the smallest tables, checked against plain pandas computations of their results."""

from __future__ import annotations

import pandas as pd
import pytest
from orderrisk.plans import  model_jobs
from orderrisk.plans.study import study


def plain_auc(rows: pd.DataFrame) -> float:
    """Share of (positive, negative) pairs in the right order, ties half, from average ranks."""
    ranks, positive = rows["score"].rank(), rows["label"] == 1
    n_pos, n_neg = positive.sum(), (~positive).sum()
    return (ranks[positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_scenarios_report_what_their_scores_say(spark, sf001):
    metrics = {(r["scenario"], r["model"]): r for r in model_jobs.train_risk_scenarios(spark, sf001).collect()}
    assert len(metrics) == 12
    scores = spark.read.parquet(study(spark, sf001).path("reports/test_scores")).toPandas()
    for key, rows in scores.groupby(["scenario", "model"], observed=True):
        row, flagged = metrics[key], rows["score"] >= metrics[key]["threshold"]
        assert row["roc_auc"] == pytest.approx(plain_auc(rows), abs=1e-4)
        assert row["brier_score"] == pytest.approx(((rows["score"] - rows["label"]) ** 2).mean(), abs=1e-4)
        if key[1] == "dummy":  # its threshold needs no rounding
            assert row["recall"] == pytest.approx(flagged[rows["label"] == 1].mean(), abs=1e-4)

    tests = {(r["comparison"], r["model_A"], r["model_B"]): r for r in model_jobs.test_scenario_significance(spark, sf001).collect()}
    assert len(tests) == 5
    for model in ("logistic", "random_forest", "boosted"):
        row = tests["S1 vs S2", model, model]
        assert (row["auc_A"], row["auc_B"]) == pytest.approx([metrics[s, model]["roc_auc"] for s in ("S1", "S2")], abs=1e-4)


def test_orders_are_ranked_by_risk(spark, sf001):
    got = model_jobs.rank_orders_for_intervention(spark, sf001).toPandas()
    scores = model_jobs.logistic_scores(spark, sf001).where("scenario = 'S2' and split = 'test'").toPandas()
    want = scores.sort_values(["score", "order_id"], ascending=[False, True])
    assert got.sort_values("risk_rank")["order_id"].tolist() == want["order_id"].tolist()
    assert sorted(got["risk_rank"]) == list(range(1, len(want) + 1)) and got["rank_share"].max() == 1


def test_strongest_coefficients_come_first(spark, sf001):
    rows = model_jobs.top_coefficients(spark, sf001).orderBy("rank").collect()
    sizes = [abs(r["coefficient"]) for r in rows]
    assert len(rows) == 20 and sizes == sorted(sizes, reverse=True) and sizes[0] > 0
