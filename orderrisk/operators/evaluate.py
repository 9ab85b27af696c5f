"""Evaluation of risk scores: curves, ranking metrics, thresholds, top-k, calibration, DeLong.

All operators take the long score table ``(scenario, model, order_id, split, label, score)``.
Curve and AUC work starts from the *score histogram*: positives ``p`` and negatives ``q`` per
distinct score with running totals ``tp``/``fp`` from the highest score down.  The running
totals and order ranks come from the skew-safe helpers in :mod:`orderrisk.functions.ranking`,
so one model's scores never have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderrisk.functions.columns import safe_ratio, two_sided_p
from orderrisk.functions.ranking import running_totals

GROUP = ("scenario", "model")
SCORE_COLUMNS = ("scenario", "model", "order_id", "split", "label", "score")
TOPK_PCTS = (5, 10, 20, 30)
BUDGETS = (5, 10, 15, 20, 25, 30)
CALIBRATION_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _rows(scores: DataFrame, split: str | None) -> DataFrame:
    return scores if split is None else scores.where(F.col("split") == split)


def score_histogram(scores: DataFrame, split: str | None = "test", group: Sequence[str] = GROUP) -> DataFrame:
    """Per group and distinct score: p, q, inclusive running tp/fp from the top, point, P and N."""
    hist = _rows(scores, split).groupBy(*group, "score").agg(
        F.sum("label").cast("long").alias("p"),
        (F.count(F.lit(1)) - F.sum("label")).cast("long").alias("q"))
    ranked = running_totals(hist, list(group), [F.col("score").desc()],
                            {"tp": F.col("p"), "fp": F.col("q")}, rank_col="point")
    totals = hist.groupBy(*group).agg(F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg"))
    return ranked.join(F.broadcast(totals), list(group))  # one row per group of a bounded set


def roc_curve(scores: DataFrame, split: str = "test") -> DataFrame:
    """(0, 0) with NULL threshold, then one point per distinct score, highest first."""
    h = score_histogram(scores, split)
    start = h.select(*GROUP, "n_pos", "n_neg").distinct().select(
        *GROUP, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("n_neg") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("n_pos") > 0, F.lit(0.0)).alias("tpr"))
    pts = h.select(*GROUP, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                   safe_ratio(F.col("fp"), F.col("n_neg"), None).alias("fpr"),
                   safe_ratio(F.col("tp"), F.col("n_pos"), None).alias("tpr"))
    return start.unionByName(pts)


def pr_curve(scores: DataFrame, split: str = "test") -> DataFrame:
    """Precision and recall per distinct score, then the end point (precision 1, recall 0)."""
    h = score_histogram(scores, split)
    pts = h.select(*GROUP, F.col("point").cast("int").alias("point"), F.col("score").alias("threshold"),
                   safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"), None).alias("precision"),
                   safe_ratio(F.col("tp"), F.col("n_pos"), None).alias("recall"))
    end = h.groupBy(*GROUP).agg(F.max("point").alias("_last")).select(
        *GROUP, (F.col("_last") + 1).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def ranking_metrics(scores: DataFrame, split: str | None = "test", group: Sequence[str] = GROUP) -> DataFrame:
    """Exact ROC-AUC (ties half) and average precision per group; NULL when a class is absent."""
    h = score_histogram(scores, split, group)
    return h.groupBy(*group).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
        F.sum(F.col("q") * (F.col("tp") - F.col("p") / 2.0)).alias("_auc_num"),
        F.sum(safe_ratio(F.col("p") * F.col("tp"), F.col("tp") + F.col("fp"), 0.0)).alias("_ap_num"),
    ).select(
        *group, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_auc_num") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap_num") / F.col("n_pos")).alias("pr_auc"))


def brier(scores: DataFrame, split: str = "test", group: Sequence[str] = GROUP) -> DataFrame:
    return _rows(scores, split).groupBy(*group).agg(
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier_score"))


def select_threshold(scores: DataFrame, target_recall: float = 0.5, split: str = "validation") -> DataFrame:
    """Highest validation score whose recall reaches the target; 0.5 (recall NULL) otherwise."""
    h = score_histogram(scores, split)
    recall = F.col("tp") / F.col("n_pos")
    hits = h.where((F.col("n_pos") > 0) & (recall >= F.lit(float(target_recall))))
    best = hits.groupBy(*GROUP).agg(F.max("score").alias("_thr"), F.max_by(recall, F.col("score")).alias("_rec"))
    groups = scores.select(*GROUP).distinct()
    return groups.join(best, list(GROUP), "left").select(
        *GROUP, F.coalesce(F.col("_thr"), F.lit(0.5)).alias("threshold"), F.col("_rec").alias("val_recall"))


def confusion_counts(scores: DataFrame, thresholds: DataFrame, split: str = "test") -> DataFrame:
    """tp, fp, fn, tn per group, predicting 1 when score >= threshold (thresholds: one row per group)."""
    rows = _rows(scores, split).join(F.broadcast(thresholds.select(*GROUP, "threshold")), list(GROUP))
    pred = F.col("score") >= F.col("threshold")
    pos = F.col("label") == 1
    return rows.groupBy(*GROUP).agg(
        F.first("threshold").alias("threshold"),
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))


def classification_metrics(scores: DataFrame, thresholds: DataFrame | None = None, digits: int = 4) -> DataFrame:
    """Test metrics at the validation threshold, rounded to ``digits``."""
    thresholds = thresholds if thresholds is not None else select_threshold(scores)
    cm = confusion_counts(scores, thresholds)
    out = cm.join(ranking_metrics(scores), list(GROUP), "left").join(brier(scores), list(GROUP), "left")

    def r(c: Column) -> Column:
        return F.round(c, digits)

    return out.select(
        *GROUP, r(F.col("roc_auc")).alias("roc_auc"), r(F.col("pr_auc")).alias("pr_auc"),
        r(safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))).alias("recall"),
        r(safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))).alias("precision"),
        r(safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))).alias("f1"),
        r(F.col("brier_score")).alias("brier_score"), r(F.col("threshold")).alias("threshold"))


def ranked_orders(scores: DataFrame, split: str = "test") -> DataFrame:
    """Rows ranked 1..n per group by score descending then order_id, with positives so far, n and P."""
    rows = _rows(scores, split)
    ranked = running_totals(rows, list(GROUP), [F.col("score").desc(), F.col("order_id")],
                            {"cum_pos": F.col("label").cast("long")}, rank_col="rank")
    totals = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_pos"))
    return ranked.join(F.broadcast(totals), list(GROUP))  # one row per scenario and model


def _k(pct: int) -> Column:
    return F.floor(F.col("n") * F.lit(pct) / F.lit(100)).cast("long")


def topk_capture(scores: DataFrame, pcts: Sequence[int] = TOPK_PCTS, split: str = "test") -> DataFrame:
    """Share of all positives among the first floor(n*q/100) ranked rows, per percent q."""
    r = ranked_orders(scores, split)
    aggs = [F.sum(F.when(F.col("rank") <= _k(q), F.col("label")).otherwise(0)).alias(f"_c{q}") for q in pcts]
    g = r.groupBy(*GROUP).agg(F.first("n_pos").alias("n_pos"), *aggs)
    return g.select(*GROUP, *[safe_ratio(F.col(f"_c{q}"), F.col("n_pos")).alias(f"top_{q}pct_recall") for q in pcts])


def cumulative_gain(scores: DataFrame, split: str = "test") -> DataFrame:
    r = ranked_orders(scores, split)
    return r.select(*GROUP, F.col("rank").cast("long").alias("rank"),
                    (F.col("rank") / F.col("n")).alias("share_orders"),
                    safe_ratio(F.col("cum_pos"), F.col("n_pos"), None).alias("share_positives"))


def capacity_table(scores: DataFrame, budgets: Sequence[int] = BUDGETS, split: str = "test") -> DataFrame:
    """Per review budget: flagged, caught, missed, capture and lift."""
    r = ranked_orders(scores, split)
    budget = F.explode(F.array(*[F.lit(b) for b in budgets])).alias("budget_pct")
    exploded = r.select(*GROUP, "rank", "label", "n", "n_pos", budget)
    flagged = F.floor(F.col("n") * F.col("budget_pct") / F.lit(100)).cast("long")
    g = exploded.groupBy(*GROUP, "budget_pct").agg(
        F.first(flagged).alias("n_flagged"), F.first("n_pos").alias("n_pos"),
        F.sum(F.when(F.col("rank") <= flagged, F.col("label")).otherwise(0)).cast("long").alias("caught"))
    capture = safe_ratio(F.col("caught"), F.col("n_pos"))
    return g.select(*GROUP, F.col("budget_pct").cast("int"), "n_flagged", "caught",
                    (F.col("n_pos") - F.col("caught")).cast("long").alias("missed"), capture.alias("capture"),
                    (capture / (F.col("budget_pct") / F.lit(100.0))).alias("lift"))


def calibration_bin(score: Column, edges: Sequence[float] = CALIBRATION_EDGES) -> Column:
    """Right-closed equal-width bin: the number of inner edges strictly below the score."""
    return sum((F.when(score > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0)).cast("int")


def calibration_curve(scores: DataFrame, split: str = "test") -> DataFrame:
    rows = _rows(scores, split).withColumn("bin", calibration_bin(F.col("score")))
    return rows.groupBy(*GROUP, "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_rate"))


def auc_placements(scores: DataFrame, split: str = "test") -> DataFrame:
    """Per order: share of the other class it outranks (ties half); means give the AUC."""
    h = score_histogram(scores, split).select(*GROUP, "score", "p", "q", "tp", "fp", "n_pos", "n_neg")
    rows = _rows(scores, split).join(h, [*GROUP, "score"])
    pos = safe_ratio(F.col("n_neg") - F.col("fp") + F.col("q") / 2.0, F.col("n_neg"), None)
    neg = safe_ratio(F.col("tp") - F.col("p") / 2.0, F.col("n_pos"), None)
    return rows.select(*GROUP, "order_id", "label",
                       F.when(F.col("label") == 1, pos).otherwise(neg).alias("placement"))


DELONG_COLUMNS = ("comparison", "model_A", "model_B", "auc_A", "auc_B", "delta_auc", "z_stat", "p_value",
                  "ci95_lo", "ci95_hi")


def delong_rows(paired: DataFrame, tests: Sequence[tuple[Column, Column, Column, str, str]]) -> DataFrame:
    """Paired DeLong tests, all from one pass over ``paired``: one row per order with its label and placements.

    Each test names its comparison, both models and the placement columns of A and B; orders that lack either one do
    not take part in it.
    """
    measured = []
    for _, _, _, a, b in tests:
        both = F.col(a) - F.col(b)
        pos, neg = both.isNotNull() & (F.col("label") == 1), both.isNotNull() & (F.col("label") == 0)
        measured.append(F.struct(
            F.count_if(pos).alias("P"), F.count_if(neg).alias("N"),
            F.avg(F.when(pos, F.col(a))).alias("auc_A"), F.avg(F.when(pos, F.col(b))).alias("auc_B"),
            F.var_samp(F.when(pos, both)).alias("v10"), F.var_samp(F.when(neg, both)).alias("v01")))
    found = paired.agg(*[m.alias(f"_t{i}") for i, m in enumerate(measured)])
    rows = F.array(*[F.struct(name.alias("comparison"), model_a.alias("model_A"), model_b.alias("model_B"),
                              F.col(f"_t{i}").alias("_t")) for i, (name, model_a, model_b, _, _) in enumerate(tests)])
    g = found.select(F.inline(rows)).select("comparison", "model_A", "model_B", "_t.*")
    var = F.col("v10") / F.col("P") + F.col("v01") / F.col("N")
    delta = F.col("auc_A") - F.col("auc_B")
    se = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = F.when(var > 0, delta / se).otherwise(F.lit(0.0))
    results = {"auc_A": F.col("auc_A"), "auc_B": F.col("auc_B"), "delta_auc": delta, "z_stat": z,
               "p_value": F.when(var > 0, two_sided_p(z)).otherwise(F.lit(1.0)),
               "ci95_lo": delta - F.lit(1.96) * se, "ci95_hi": delta + F.lit(1.96) * se}
    enough = (F.col("P") >= 2) & (F.col("N") >= 2)
    return g.select("comparison", "model_A", "model_B", *[F.when(enough, c).alias(name) for name, c in results.items()])


def delong_from_placements(a: DataFrame, b: DataFrame, comparison: Column, model_a: Column,
                           model_b: Column) -> DataFrame:
    """Paired DeLong test of AUC A minus AUC B over orders present in both placement tables."""
    pa = a.select("order_id", "label", F.col("placement").alias("_pa"))
    pb = b.select("order_id", F.col("placement").alias("_pb"))
    return delong_rows(pa.join(pb, "order_id"), [(comparison, model_a, model_b, "_pa", "_pb")])


def delong_test(scores: DataFrame, a: tuple[str, str], b: tuple[str, str], comparison: str | None = None,
                placements: DataFrame | None = None) -> DataFrame:
    """DeLong test of group ``a`` = (scenario, model) against group ``b`` on test orders."""
    pl = placements if placements is not None else auc_placements(scores)

    def pick(g: tuple[str, str]) -> DataFrame:
        return pl.where((F.col("scenario") == g[0]) & (F.col("model") == g[1]))

    name = comparison or f"{a[0]} {a[1]} vs {b[0]} {b[1]}"
    return delong_from_placements(pick(a), pick(b), F.lit(name), F.lit(a[1]), F.lit(b[1]))


def significance(p: Column) -> Column:
    return (F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*").otherwise("ns"))


TREE_MODELS = ("random_forest", "boosted")


def comparison_pairs(groups: Sequence[tuple[str, str]], base_model: str = "logistic",
                     tree_models: Sequence[str] = TREE_MODELS, scenario_a: str = "S1",
                     scenario_b: str = "S2") -> list[tuple[str, tuple[str, str], tuple[str, str]]]:
    """The study's comparisons: S1 vs S2 per model, then within S2 logistic vs each tree model."""
    present = set(groups)
    models = sorted({m for _, m in groups})
    pairs = [(f"{scenario_a} vs {scenario_b}", (scenario_a, m), (scenario_b, m)) for m in models
             if (scenario_a, m) in present and (scenario_b, m) in present]
    for t in tree_models:
        if (scenario_b, base_model) in present and (scenario_b, t) in present:
            pairs.append((f"{base_model} vs {t}", (scenario_b, base_model), (scenario_b, t)))
    return pairs


def compare_models(scores: DataFrame, **pair_options) -> DataFrame:
    """DeLong rows for every study comparison present in the score table, with significance marks.

    The placements of all models are laid side by side once per order, so further comparisons need no further joins.
    """
    groups = sorted((r["scenario"], r["model"]) for r in scores.select(*GROUP).distinct().collect())
    pairs = comparison_pairs(groups, **pair_options)
    if not pairs:
        empty = "comparison string, model_A string, model_B string, " + ", ".join(f"{c} double" for c in DELONG_COLUMNS[3:])
        return scores.sparkSession.createDataFrame([], empty + ", significance string")
    column = {group: f"_p{i}" for i, group in enumerate(groups)}
    paired = auc_placements(scores).groupBy("order_id").agg(F.max("label").alias("label"), *[
        F.max(F.when((F.col("scenario") == scenario) & (F.col("model") == model), F.col("placement"))).alias(name)
        for (scenario, model), name in column.items()])
    tests = [(F.lit(name), F.lit(a[1]), F.lit(b[1]), column[a], column[b]) for name, a, b in pairs]
    return delong_rows(paired, tests).withColumn("significance", significance(F.col("p_value")))


def significance_verdict(comparisons: DataFrame, prefix: str = "S1 vs S2") -> DataFrame:
    """Whether all, some or none of the scenario comparisons are significant."""
    rows = comparisons.where(F.col("comparison") == prefix)
    sig = F.col("significance") != "ns"
    g = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(sig).alias("n_sig"))
    return g.select(F.lit(prefix).alias("comparison"), "n", "n_sig",
                    F.when(F.col("n") == 0, "none").when(F.col("n_sig") == F.col("n"), "all")
                    .when(F.col("n_sig") > 0, "some").otherwise("none").alias("verdict"))


GAIN_RULES = ("tuning", "fair", "ablation")


def gain_verdict(comparisons: DataFrame, kind: str) -> DataFrame:
    """Three-way verdict on an AUC gain by the study's fixed cut-offs for ``kind``."""
    d = F.col("delta_auc")
    sig = F.col("significance") != "ns"
    if kind == "tuning":
        v = F.when(d.isNull(), None).when(d >= 0.005, "substantive").when(d >= 0, "not_substantive").otherwise("worse")
    elif kind == "fair":
        v = F.when(d.isNull(), None).when(d >= 0.01, "substantive").when(d >= 0.003, "small").otherwise("none")
    elif kind == "ablation":
        v = (F.when(d.isNull(), None).when(sig & (d >= 0.005), "substantive").when(sig, "significant_small")
             .otherwise("not_significant"))
    else:
        raise ValueError(f"unknown rule kind {kind!r}")
    return comparisons.select("comparison", F.lit(kind).alias("kind"), "delta_auc", v.alias("verdict"))


def thresholds_by_scenario(thresholds: DataFrame) -> DataFrame:
    """One row per scenario with a map model -> unrounded threshold."""
    return thresholds.groupBy("scenario").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("model", "threshold")))).alias("thresholds"))


def score_table(df: DataFrame) -> DataFrame:
    return df.select(*SCORE_COLUMNS)
