"""Evaluation operators on a six-order score set whose results can be checked by hand."""

from __future__ import annotations

import math

import pytest

from orderrisk.functions.columns import normal_upper_tail_py
from orderrisk.operators import evaluate as E

# Made-up scores and labels for the test.
LABELS = [1, 0, 1, 0, 1, 0]
SCORE_A = [0.9, 0.8, 0.8, 0.4, 0.3, 0.1]
SCORE_B = [0.5] * 6


def _scores(spark, split="test"):
    rows = [("S", "A", str(i + 1), split, LABELS[i], SCORE_A[i]) for i in range(6)]
    rows += [("S", "B", str(i + 1), split, LABELS[i], SCORE_B[i]) for i in range(6)]
    return spark.createDataFrame(rows, "scenario string, model string, order_id string, split string, label int, score double")


def test_auc_average_precision_brier(spark):
    m = {r["model"]: r for r in E.ranking_metrics(_scores(spark)).collect()}
    assert m["A"]["roc_auc"] == pytest.approx(13 / 18)
    assert m["A"]["pr_auc"] == pytest.approx(34 / 45)
    b = {r["model"]: r["brier_score"] for r in E.brier(_scores(spark)).collect()}
    assert b["A"] == pytest.approx(0.225)


def test_threshold_and_confusion(spark):
    val = _scores(spark, "validation")
    thr = {r["model"]: r for r in E.select_threshold(val).collect()}
    assert thr["A"]["threshold"] == pytest.approx(0.8)
    cm = {r["model"]: r for r in E.confusion_counts(_scores(spark), E.select_threshold(val)).collect()}
    assert (cm["A"]["tp"], cm["A"]["fp"], cm["A"]["fn"], cm["A"]["tn"]) == (2, 1, 1, 2)


def test_threshold_fallback_without_positives(spark):
    rows = [("S", "A", str(i), "validation", 0, 0.1 * i) for i in range(4)]
    df = spark.createDataFrame(rows, "scenario string, model string, order_id string, split string, label int, score double")
    r = E.select_threshold(df).first()
    assert r["threshold"] == 0.5 and r["val_recall"] is None


def test_topk_capture(spark):
    r = {x["model"]: x for x in E.topk_capture(_scores(spark), pcts=(10, 50)).collect()}
    assert r["A"]["top_50pct_recall"] == pytest.approx(2 / 3)
    assert r["A"]["top_10pct_recall"] == 0.0


def test_placements_and_delong(spark):
    pl = {r["order_id"]: r["placement"] for r in E.auc_placements(_scores(spark)).collect() if r["model"] == "A"}
    assert [pl[k] for k in "135"] == pytest.approx([1, 5 / 6, 1 / 3])
    assert [pl[k] for k in "246"] == pytest.approx([1 / 2, 2 / 3, 1])
    d = E.delong_test(_scores(spark), ("S", "A"), ("S", "B")).first()
    assert d["delta_auc"] == pytest.approx(2 / 9)
    assert d["z_stat"] == pytest.approx(0.8944, abs=1e-4)
    assert d["p_value"] == pytest.approx(0.3711, abs=1e-4)
    assert d["ci95_lo"] + d["ci95_hi"] == pytest.approx(2 * d["delta_auc"])
    same = E.delong_test(_scores(spark), ("S", "A"), ("S", "A")).first()
    assert same["z_stat"] == 0.0 and same["p_value"] == 1.0


def test_roc_and_pr_curves(spark):
    roc = sorted((r["point"], r["fpr"], r["tpr"]) for r in E.roc_curve(_scores(spark)).collect() if r["model"] == "A")
    assert roc[0] == (0, 0.0, 0.0) and roc[-1][1:] == (1.0, 1.0)
    pr = sorted((r["point"], r["threshold"], r["precision"], r["recall"]) for r in E.pr_curve(_scores(spark)).collect()
                if r["model"] == "A")
    assert pr[-1][1:] == (None, 1.0, 0.0)


def test_calibration_bins_are_right_closed(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.1,), (0.15,), (1.0,), (0.0,)], "score double")
    bins = [r[0] for r in df.select(E.calibration_bin(F.col("score"))).collect()]
    assert bins == [0, 1, 9, 0]


def test_normal_tail_polynomial():
    for z in (0.0, 0.5, 1.0, 1.96, 3.0):
        assert normal_upper_tail_py(z) == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), abs=1e-7)


def test_gain_verdicts(spark):
    rows = [("a", 0.02, "*"), ("b", 0.004, "ns"), ("c", -0.01, "**"), ("d", None, "ns")]
    df = spark.createDataFrame(rows, "comparison string, delta_auc double, significance string")
    tuning = {r["comparison"]: r["verdict"] for r in E.gain_verdict(df, "tuning").collect()}
    fair = {r["comparison"]: r["verdict"] for r in E.gain_verdict(df, "fair").collect()}
    abl = {r["comparison"]: r["verdict"] for r in E.gain_verdict(df, "ablation").collect()}
    assert tuning == {"a": "substantive", "b": "not_substantive", "c": "worse", "d": None}
    assert fair == {"a": "substantive", "b": "small", "c": "none", "d": None}
    assert abl == {"a": "substantive", "b": "not_significant", "c": "significant_small", "d": None}


def test_shared_comparison_equals_single_tests(spark):
    # Scores made up for the test; the tree model lacks every fifth order.
    rows = [(s, m, f"o{i}", "test", int(i % 3 == 0), ((i * k) % 17) / 17 + (i % 3 == 0) * 0.1 * k)
            for s, m, k in (("S1", "logistic", 3), ("S2", "logistic", 5), ("S1", "boosted", 2), ("S2", "boosted", 7))
            for i in range(60) if m == "logistic" or i % 5]
    scores = spark.createDataFrame(rows, "scenario string, model string, order_id string, split string, label int, score double")
    got = {tuple(r)[:3]: tuple(r)[3:10] for r in E.compare_models(scores).collect()}
    pairs = E.comparison_pairs([(s, m) for s in ("S1", "S2") for m in ("logistic", "boosted")])
    assert len(got) == len(pairs) == 3
    for name, a, b in pairs:
        assert got[name, a[1], b[1]] == pytest.approx(tuple(E.delong_test(scores, a, b, name).first())[3:10])
    assert E.compare_models(scores.where("scenario = 'S1'")).columns == E.compare_models(scores).columns
