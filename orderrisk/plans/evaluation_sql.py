"""Reference SQL (DuckDB dialect) for the evaluation and error-analysis jobs on the stand-in scores."""

from __future__ import annotations

from orderrisk.functions.columns import NORMAL_TAIL_B, NORMAL_TAIL_P
from orderrisk.plans.feature_sql import FEATURES_CTE

STANDIN_CTE = FEATURES_CTE + """,
standin_base AS (
  SELECT order_id, split, target_broad, target_severe,
         least(greatest(coalesce(estimated_delivery_days, 0.0), 0.0), 60.0)::DOUBLE AS e,
         least(greatest(coalesce(carrier_pickup_lag_hrs, 0.0), 0.0), 240.0)::DOUBLE AS c
  FROM features),
scores AS (
  SELECT 'S1' AS scenario, 'standin' AS model, order_id, split, target_broad::INTEGER AS label,
         floor(100.0::DOUBLE * e / 60.0::DOUBLE) / 100.0::DOUBLE AS score FROM standin_base
  UNION ALL
  SELECT 'S2', 'standin', order_id, split, target_broad::INTEGER,
         floor(100.0::DOUBLE * (e / 120.0::DOUBLE + c / 480.0::DOUBLE)) / 100.0::DOUBLE FROM standin_base
  UNION ALL
  SELECT 'S3', 'standin', order_id, split, target_severe::INTEGER,
         floor(100.0::DOUBLE * (e / 120.0::DOUBLE + c / 480.0::DOUBLE)) / 100.0::DOUBLE FROM standin_base)"""


def _hist(name: str, split: str) -> str:
    return f""",
{name}_h AS (
  SELECT scenario, model, score, sum(label)::BIGINT AS p, (count(*) - sum(label))::BIGINT AS q
  FROM scores WHERE split = '{split}' GROUP BY scenario, model, score),
{name} AS (
  SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp, row_number() OVER w AS point,
         sum(p) OVER (PARTITION BY scenario, model) AS n_pos, sum(q) OVER (PARTITION BY scenario, model) AS n_neg
  FROM {name}_h
  WINDOW w AS (PARTITION BY scenario, model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


HIST_CTE = STANDIN_CTE + _hist("hist", "test")
THRESHOLD_CTE = HIST_CTE + _hist("vhist", "validation") + """,
best_threshold AS (
  SELECT scenario, model, max(score) AS thr, arg_max(tp::DOUBLE / n_pos, score) AS rec
  FROM vhist WHERE n_pos > 0 AND tp::DOUBLE / n_pos >= 0.5 GROUP BY scenario, model),
thresholds AS (
  SELECT g.scenario, g.model, coalesce(b.thr, 0.5) AS threshold, b.rec AS val_recall
  FROM (SELECT DISTINCT scenario, model FROM scores) g LEFT JOIN best_threshold b USING (scenario, model))"""

RANKED_CTE = THRESHOLD_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scenario, model ORDER BY score DESC, order_id) AS rnk,
         count(*) OVER (PARTITION BY scenario, model) AS n,
         sum(label) OVER (PARTITION BY scenario, model) AS n_pos,
         sum(label) OVER (PARTITION BY scenario, model ORDER BY score DESC, order_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
  FROM scores WHERE split = 'test')"""

PLACEMENT_CTE = RANKED_CTE + """,
placements AS (
  SELECT s.scenario, s.model, s.order_id, s.label,
         CASE WHEN s.label = 1 THEN (CASE WHEN h.n_neg = 0 THEN NULL ELSE (h.n_neg - h.fp + h.q / 2.0)::DOUBLE / h.n_neg END)
              ELSE (CASE WHEN h.n_pos = 0 THEN NULL ELSE (h.tp - h.p / 2.0)::DOUBLE / h.n_pos END) END AS placement
  FROM scores s JOIN hist h ON h.scenario = s.scenario AND h.model = s.model AND h.score = s.score
  WHERE s.split = 'test')"""


def _tail(z: str) -> str:
    t = f"(1.0 / (1.0 + {NORMAL_TAIL_P!r} * abs({z})))"
    poly = "0.0"
    for b in reversed(NORMAL_TAIL_B):
        poly = f"(({poly}) + {b!r}) * {t}"
    return f"(exp(-abs({z}) * abs({z}) / 2.0) / {(2 * 3.141592653589793) ** 0.5!r} * {poly})"


def _delong(a: tuple[str, str], b: tuple[str, str], name: str, model_a: str, model_b: str) -> str:
    z = "(delta / sqrt(var))"
    return f"""
SELECT '{name}' AS comparison, '{model_a}' AS model_A, '{model_b}' AS model_B,
       CASE WHEN ok THEN auc_a END AS auc_A, CASE WHEN ok THEN auc_b END AS auc_B,
       CASE WHEN ok THEN delta END AS delta_auc,
       CASE WHEN ok THEN (CASE WHEN var > 0 THEN {z} ELSE 0.0 END) END AS z_stat,
       CASE WHEN ok THEN (CASE WHEN var > 0 THEN least(1.0, 2.0 * {_tail(z)}) ELSE 1.0 END) END AS p_value,
       CASE WHEN ok THEN delta - 1.96 * sqrt(greatest(var, 0.0)) END AS ci95_lo,
       CASE WHEN ok THEN delta + 1.96 * sqrt(greatest(var, 0.0)) END AS ci95_hi
FROM (
  SELECT count(*) FILTER (WHERE label = 1) >= 2 AND count(*) FILTER (WHERE label = 0) >= 2 AS ok,
         avg(pa) FILTER (WHERE label = 1) AS auc_a, avg(pb) FILTER (WHERE label = 1) AS auc_b,
         avg(pa) FILTER (WHERE label = 1) - avg(pb) FILTER (WHERE label = 1) AS delta,
         var_samp(pa - pb) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
           + var_samp(pa - pb) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0) AS var
  FROM (SELECT x.order_id, x.label, x.placement AS pa, y.placement AS pb
        FROM placements x JOIN placements y ON x.order_id = y.order_id
        WHERE x.scenario = '{a[0]}' AND x.model = '{a[1]}' AND y.scenario = '{b[0]}' AND y.model = '{b[1]}'))"""


STANDIN_SCORES_SQL = "WITH" + STANDIN_CTE + "\nSELECT * FROM scores"

ROC_CURVE_SQL = "WITH" + HIST_CTE + """
SELECT DISTINCT scenario, model, 0 AS point, NULL::DOUBLE AS threshold,
       CASE WHEN n_neg > 0 THEN 0.0 END AS fpr, CASE WHEN n_pos > 0 THEN 0.0 END AS tpr FROM hist
UNION ALL
SELECT scenario, model, point::INTEGER, score, CASE WHEN n_neg > 0 THEN fp::DOUBLE / n_neg END,
       CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos END FROM hist"""

PR_CURVE_SQL = "WITH" + HIST_CTE + """
SELECT scenario, model, point::INTEGER AS point, score AS threshold,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN n_pos > 0 THEN tp::DOUBLE / n_pos END AS recall FROM hist
UNION ALL
SELECT scenario, model, (max(point) + 1)::INTEGER, NULL::DOUBLE, 1.0, 0.0 FROM hist GROUP BY scenario, model"""

SELECT_THRESHOLD_SQL = "WITH" + THRESHOLD_CTE + "\nSELECT scenario, model, threshold, val_recall FROM thresholds"

CLASSIFICATION_METRICS_SQL = "WITH" + THRESHOLD_CTE + """,
cm AS (
  SELECT s.scenario, s.model, any_value(t.threshold) AS threshold,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= t.threshold AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE s.score < t.threshold AND s.label = 1) AS fn,
         avg(pow(s.score - s.label, 2)) AS brier_score
  FROM scores s JOIN thresholds t USING (scenario, model) WHERE s.split = 'test' GROUP BY s.scenario, s.model),
rm AS (
  SELECT scenario, model,
         CASE WHEN any_value(n_pos) > 0 AND any_value(n_neg) > 0
              THEN sum(q * (tp - p / 2.0)) / (any_value(n_pos) * any_value(n_neg))::DOUBLE END AS roc_auc,
         CASE WHEN any_value(n_pos) > 0
              THEN sum(CASE WHEN tp + fp > 0 THEN (p * tp)::DOUBLE / (tp + fp) ELSE 0.0 END) / any_value(n_pos) END AS pr_auc
  FROM hist GROUP BY scenario, model)
SELECT cm.scenario, cm.model, round(rm.roc_auc, 4) AS roc_auc, round(rm.pr_auc, 4) AS pr_auc,
       round(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END, 4) AS recall,
       round(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END, 4) AS precision,
       round(CASE WHEN 2 * tp + fp + fn > 0 THEN (2 * tp)::DOUBLE / (2 * tp + fp + fn) ELSE 0.0 END, 4) AS f1,
       round(brier_score, 4) AS brier_score, round(threshold, 4) AS threshold
FROM cm LEFT JOIN rm USING (scenario, model)"""


def _topk(pct: int) -> str:
    return (f"CASE WHEN any_value(n_pos) > 0 THEN sum(CASE WHEN rnk <= floor(n * {pct} / 100) THEN label ELSE 0 END)"
            f"::DOUBLE / any_value(n_pos) ELSE 0.0 END AS top_{pct}pct_recall")


TOPK_CAPTURE_SQL = "WITH" + RANKED_CTE + f"""
SELECT scenario, model, {_topk(5)}, {_topk(10)}, {_topk(20)}, {_topk(30)} FROM ranked GROUP BY scenario, model"""

CUMULATIVE_GAIN_SQL = "WITH" + RANKED_CTE + """
SELECT scenario, model, rnk::BIGINT AS rank, rnk::DOUBLE / n AS share_orders,
       CASE WHEN n_pos > 0 THEN cum_pos::DOUBLE / n_pos END AS share_positives FROM ranked"""

CALIBRATION_CURVE_SQL = "WITH" + STANDIN_CTE + """
SELECT scenario, model, bin::INTEGER AS bin, count(*)::BIGINT AS n, avg(score) AS mean_score, avg(label) AS positive_rate
FROM (SELECT *, (score > 0.1::DOUBLE)::INT + (score > 0.2::DOUBLE)::INT + (score > 0.3::DOUBLE)::INT
              + (score > 0.4::DOUBLE)::INT + (score > 0.5::DOUBLE)::INT + (score > 0.6::DOUBLE)::INT
              + (score > 0.7::DOUBLE)::INT + (score > 0.8::DOUBLE)::INT + (score > 0.9::DOUBLE)::INT AS bin
      FROM scores WHERE split = 'test')
GROUP BY scenario, model, bin"""

AUC_PLACEMENTS_SQL = "WITH" + PLACEMENT_CTE + "\nSELECT * FROM placements"

DELONG_TEST_SQL = "WITH" + PLACEMENT_CTE + _delong(("S2", "standin"), ("S1", "standin"), "S2 vs S1", "standin", "standin")

_COMPARE = _delong(("S1", "standin"), ("S2", "standin"), "S1 vs S2", "standin", "standin")
COMPARE_MODELS_SQL = "WITH" + PLACEMENT_CTE + f""",
cmp AS ({_COMPARE})
SELECT *, CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*'
               ELSE 'ns' END AS significance FROM cmp"""

GAIN_VERDICT_SQL = "WITH" + PLACEMENT_CTE + f""",
cmp AS ({_COMPARE}),
sig AS (SELECT *, CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*'
               ELSE 'ns' END AS significance FROM cmp)
SELECT comparison, 'tuning' AS kind, delta_auc,
       CASE WHEN delta_auc IS NULL THEN NULL WHEN delta_auc >= 0.005 THEN 'substantive'
            WHEN delta_auc >= 0 THEN 'not_substantive' ELSE 'worse' END AS verdict FROM sig
UNION ALL
SELECT comparison, 'fair', delta_auc,
       CASE WHEN delta_auc IS NULL THEN NULL WHEN delta_auc >= 0.01 THEN 'substantive'
            WHEN delta_auc >= 0.003 THEN 'small' ELSE 'none' END FROM sig
UNION ALL
SELECT comparison, 'ablation', delta_auc,
       CASE WHEN delta_auc IS NULL THEN NULL WHEN significance <> 'ns' AND delta_auc >= 0.005 THEN 'substantive'
            WHEN significance <> 'ns' THEN 'significant_small' ELSE 'not_significant' END FROM sig"""

CAPACITY_TABLE_SQL = "WITH" + RANKED_CTE + """
SELECT scenario, model, b.budget_pct::INTEGER AS budget_pct, any_value(floor(n * b.budget_pct / 100))::BIGINT AS n_flagged,
       sum(CASE WHEN rnk <= floor(n * b.budget_pct / 100) THEN label ELSE 0 END)::BIGINT AS caught,
       (any_value(n_pos) - sum(CASE WHEN rnk <= floor(n * b.budget_pct / 100) THEN label ELSE 0 END))::BIGINT AS missed,
       CASE WHEN any_value(n_pos) > 0 THEN sum(CASE WHEN rnk <= floor(n * b.budget_pct / 100) THEN label ELSE 0 END)::DOUBLE
            / any_value(n_pos) ELSE 0.0 END AS capture,
       CASE WHEN any_value(n_pos) > 0 THEN sum(CASE WHEN rnk <= floor(n * b.budget_pct / 100) THEN label ELSE 0 END)::DOUBLE
            / any_value(n_pos) ELSE 0.0 END / (b.budget_pct / 100.0) AS lift
FROM ranked CROSS JOIN (SELECT unnest([5, 10, 15, 20, 25, 30]) AS budget_pct) b
GROUP BY scenario, model, b.budget_pct"""

TAGGED_CTE = THRESHOLD_CTE + """,
tagged AS (
  SELECT s.order_id, s.label, s.score, t.threshold,
         CASE WHEN s.label = 1 AND s.score >= t.threshold THEN 'TP' WHEN s.label = 1 THEN 'FN'
              WHEN s.score >= t.threshold THEN 'FP' ELSE 'TN' END AS error_type,
         c.review_score, f.estimated_delivery_days, f.freight_sum, f.freight_to_price_ratio, f.weight_sum,
         f.distance_km, f.n_items, f.approval_lag_hrs, f.carrier_pickup_lag_hrs, f.estimation_error, f.is_late,
         f.top_category, f.customer_state
  FROM scores s JOIN thresholds t ON t.scenario = s.scenario AND t.model = s.model
  LEFT JOIN cohort c ON c.order_id = s.order_id LEFT JOIN features f ON f.order_id = s.order_id
  WHERE s.scenario = 'S2' AND s.model = 'standin' AND s.split = 'test')"""

TAG_ERRORS_SQL = "WITH" + TAGGED_CTE + "\nSELECT * FROM tagged"

CONFUSION_MATRIX_SQL = "WITH" + TAGGED_CTE + """
SELECT tp, fn, fp, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) ELSE 0.0 END AS false_alarm_rate, threshold
FROM (SELECT count(*) FILTER (WHERE error_type = 'TP')::BIGINT AS tp, count(*) FILTER (WHERE error_type = 'FN')::BIGINT AS fn,
             count(*) FILTER (WHERE error_type = 'FP')::BIGINT AS fp, count(*) FILTER (WHERE error_type = 'TN')::BIGINT AS tn,
             any_value(threshold) AS threshold FROM tagged)"""

ERROR_SCORE_MIX_SQL = "WITH" + TAGGED_CTE + """
SELECT review_score,
       round(CASE WHEN (SELECT count(*) FROM tagged WHERE error_type = 'FN') > 0 THEN
             count(*) FILTER (WHERE error_type = 'FN')::DOUBLE / (SELECT count(*) FROM tagged WHERE error_type = 'FN') ELSE 0.0 END, 3) AS fn_share,
       round(CASE WHEN (SELECT count(*) FROM tagged WHERE error_type = 'TP') > 0 THEN
             count(*) FILTER (WHERE error_type = 'TP')::DOUBLE / (SELECT count(*) FROM tagged WHERE error_type = 'TP') ELSE 0.0 END, 3) AS tp_share
FROM tagged WHERE error_type IN ('FN', 'TP') GROUP BY review_score ORDER BY review_score"""

ERROR_LATENESS_SQL = "WITH" + TAGGED_CTE + """
SELECT t.error_type, coalesce(n, 0)::BIGINT AS n, round(med, 3) AS median_err, round(nl::DOUBLE / n, 3) AS pct_not_late,
       CASE WHEN t.error_type <> 'FP' THEN round(mean, 3) END AS mean_err,
       CASE WHEN t.error_type <> 'FP' THEN round(p90, 3) END AS p90_err
FROM (SELECT * FROM (VALUES ('FN', 0), ('TP', 1), ('FP', 2)) v(error_type, o)) t
LEFT JOIN (SELECT error_type, count(*) AS n, count(*) FILTER (WHERE estimation_error < 0) AS nl,
                  quantile_cont(estimation_error, 0.5) AS med, avg(estimation_error) AS mean,
                  quantile_cont(estimation_error, 0.9) AS p90
           FROM tagged GROUP BY error_type) g USING (error_type)
ORDER BY t.o"""


def _miss(key: str, min_n: int, with_tp: bool) -> str:
    tp = ", count(*) FILTER (WHERE error_type = 'TP')::BIGINT AS n_tp" if with_tp else ""
    return "WITH" + TAGGED_CTE + f"""
SELECT {key}, count(*)::BIGINT AS n_diss, count(*) FILTER (WHERE error_type = 'FN')::BIGINT AS n_fn{tp},
       count(*) FILTER (WHERE error_type = 'FN')::DOUBLE / count(*) AS fn_rate
FROM tagged WHERE label = 1 AND {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= {min_n}
ORDER BY fn_rate DESC, {key}"""


MISS_RATE_BY_CATEGORY_SQL = _miss("top_category", 30, True)
MISS_RATE_BY_STATE_SQL = _miss("customer_state", 20, False)

_PROFILE = ("estimated_delivery_days", "freight_sum", "freight_to_price_ratio", "weight_sum", "distance_km", "n_items",
            "approval_lag_hrs", "carrier_pickup_lag_hrs", "estimation_error")
ERROR_PROFILE_SQL = "WITH" + TAGGED_CTE + f"""
SELECT t.error_type, coalesce(n, 0)::BIGINT AS n, {', '.join(f'round({c}, 2) AS {c}' for c in _PROFILE)}
FROM (SELECT * FROM (VALUES ('TP', 0), ('FN', 1), ('FP', 2)) v(error_type, o)) t
LEFT JOIN (SELECT error_type, count(*) AS n, {', '.join(f'quantile_cont({c}, 0.5) AS {c}' for c in _PROFILE)}
           FROM tagged GROUP BY error_type) g USING (error_type)
ORDER BY t.o"""

ERROR_SCORE_QUANTILES_SQL = "WITH" + TAGGED_CTE + """
SELECT error_type, count(*)::BIGINT AS n, avg(score) AS mean_score, quantile_cont(score, 0.25) AS q1,
       quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
FROM tagged GROUP BY error_type
ORDER BY CASE error_type WHEN 'TP' THEN 0 WHEN 'FN' THEN 1 WHEN 'FP' THEN 2 ELSE 3 END"""

ERROR_SCORE_HISTOGRAM_SQL = "WITH" + TAGGED_CTE + """,
rng AS (
  SELECT error_type, count(*) AS rows_n,
         CASE WHEN max(score) = min(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
         CASE WHEN max(score) = min(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
  FROM tagged WHERE error_type IN ('TP', 'FN', 'FP') GROUP BY error_type),
w AS (SELECT *, (hi - lo) / 40 AS wd FROM rng),
b0 AS (SELECT t.error_type, t.score, w.lo, w.wd, (floor((t.score - w.lo) / w.wd) + 1)::INTEGER AS b
       FROM tagged t JOIN w USING (error_type)),
b1 AS (SELECT error_type, least(greatest(CASE WHEN score < lo + (b - 1) * wd THEN b - 1
                                               WHEN score >= lo + b * wd THEN b + 1 ELSE b END, 1), 40) AS bin FROM b0),
counts AS (SELECT error_type, bin, count(*) AS n FROM b1 GROUP BY error_type, bin)
SELECT w.error_type, g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.wd AS bin_lo, w.lo + g.bin * w.wd AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / (w.rows_n * w.wd) AS density
FROM w CROSS JOIN (SELECT unnest(range(1, 41)) AS bin) g
LEFT JOIN counts c ON c.error_type = w.error_type AND c.bin = g.bin"""

ERROR_SUMMARY_SQL = "WITH" + TAGGED_CTE + """
SELECT total_test, n_positive, tp, fp, fn, tn,
       round(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END, 4) AS precision,
       round(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END, 4) AS recall,
       round(CASE WHEN fn > 0 THEN fn3::DOUBLE / fn ELSE 0.0 END, 4) AS fn_pct_score3,
       round(CASE WHEN fn > 0 THEN fnnl::DOUBLE / fn ELSE 0.0 END, 4) AS fn_pct_not_late, threshold
FROM (SELECT count(*)::BIGINT AS total_test, count(*) FILTER (WHERE label = 1)::BIGINT AS n_positive,
             count(*) FILTER (WHERE error_type = 'TP')::BIGINT AS tp, count(*) FILTER (WHERE error_type = 'FP')::BIGINT AS fp,
             count(*) FILTER (WHERE error_type = 'FN')::BIGINT AS fn, count(*) FILTER (WHERE error_type = 'TN')::BIGINT AS tn,
             count(*) FILTER (WHERE error_type = 'FN' AND review_score = 3) AS fn3,
             count(*) FILTER (WHERE error_type = 'FN' AND estimation_error < 0) AS fnnl, any_value(threshold) AS threshold
      FROM tagged)"""
