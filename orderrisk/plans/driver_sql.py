"""Reference SQL (DuckDB dialect) for the driver-analysis, scorecard and seller-history jobs."""

from __future__ import annotations

from orderrisk.operators.drivers import ANALYSIS_COLUMNS, ERROR_EDGES, ERROR_LABELS
from orderrisk.plans.feature_sql import FEATURES_CTE

FRAME_CTE = FEATURES_CTE + f""",
af AS (SELECT {', '.join(ANALYSIS_COLUMNS)} FROM features)"""


def _auc_by(source: str, key: str) -> str:
    """AUC per ``key`` of rows (key, score, label) in CTE ``source``: sum(q * (tp - p/2)) / (P * N)."""
    return f"""
SELECT {key}, (any_value(n_pos) + any_value(n_neg))::BIGINT AS n,
       CASE WHEN any_value(n_pos) > 0 AND any_value(n_neg) > 0
            THEN sum(q * (tp - p / 2.0)) / (any_value(n_pos) * any_value(n_neg))::DOUBLE END AS auc
FROM (SELECT *, sum(p) OVER (PARTITION BY {key} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(p) OVER (PARTITION BY {key}) AS n_pos, sum(q) OVER (PARTITION BY {key}) AS n_neg
      FROM (SELECT {key}, score, sum(label) AS p, count(*) - sum(label) AS q FROM {source} GROUP BY {key}, score))
GROUP BY {key}"""


EXPLAIN_DELIVERY_DRIVERS_SQL = "WITH" + FRAME_CTE + "\nSELECT * FROM af"

PROMISE_ERROR_SUMMARY_SQL = "WITH" + FRAME_CTE + """
SELECT count(*)::BIGINT AS n, quantile_cont(estimation_error, 0.5) AS median_error,
       avg(CASE WHEN estimation_error < 0 THEN 1.0 ELSE 0.0 END) AS share_early,
       avg(CASE WHEN estimation_error > 0 THEN 1.0 ELSE 0.0 END) AS share_late
FROM af WHERE estimation_error IS NOT NULL"""

_BIN = "CASE " + " ".join(f"WHEN estimation_error <= {e} THEN '{lab}'" for e, lab in zip(ERROR_EDGES, ERROR_LABELS)) \
       + f" ELSE '{ERROR_LABELS[-1]}' END"
_BIN_ORDER = "CASE err_bin " + " ".join(f"WHEN '{lab}' THEN {i}" for i, lab in enumerate(ERROR_LABELS)) + " END"

RATE_BY_ERROR_BINS_SQL = "WITH" + FRAME_CTE + f"""
SELECT err_bin, count(*)::BIGINT AS n, avg(target_broad) AS diss_rate, round(avg(target_broad) * 100, 1) AS diss_pct
FROM (SELECT *, {_BIN} AS err_bin FROM af WHERE estimation_error IS NOT NULL)
GROUP BY err_bin ORDER BY {_BIN_ORDER}"""

LATENESS_ASYMMETRY_SQL = "WITH" + FRAME_CTE + """
SELECT delta::INTEGER AS delta, n_early, round(re, 3) AS rate_early, n_late, round(rl, 3) AS rate_late,
       CASE WHEN rl IS NULL THEN NULL WHEN re IS NULL OR re = 0 THEN 'Infinity'::DOUBLE ELSE round(rl / re, 1) END AS late_to_early
FROM (SELECT d.delta, count(*) FILTER (WHERE estimation_error <= -d.delta)::BIGINT AS n_early,
             avg(target_broad) FILTER (WHERE estimation_error <= -d.delta) AS re,
             count(*) FILTER (WHERE estimation_error >= d.delta)::BIGINT AS n_late,
             avg(target_broad) FILTER (WHERE estimation_error >= d.delta) AS rl
      FROM af CROSS JOIN (SELECT unnest([2, 5, 10]) AS delta) d
      WHERE estimation_error IS NOT NULL GROUP BY d.delta)
ORDER BY delta"""

UNIVARIATE_AUC_SQL = "WITH" + FRAME_CTE + """,
u AS (SELECT 'is_late' AS feature, is_late::DOUBLE AS score, target_broad AS label FROM af
      WHERE is_late IS NOT NULL AND estimation_error IS NOT NULL
      UNION ALL
      SELECT 'estimation_error', estimation_error, target_broad FROM af
      WHERE is_late IS NOT NULL AND estimation_error IS NOT NULL)""" + _auc_by("u", "feature")

PHASE_SUMMARY_SQL = "WITH" + FRAME_CTE + """,
ph AS (SELECT 'seller_phase_days' AS phase, seller_phase_days AS score, target_broad AS label FROM af
       WHERE seller_phase_days IS NOT NULL AND logistics_phase_days IS NOT NULL
       UNION ALL
       SELECT 'logistics_phase_days', logistics_phase_days, target_broad FROM af
       WHERE seller_phase_days IS NOT NULL AND logistics_phase_days IS NOT NULL),
a AS (""" + _auc_by("ph", "phase") + """)
SELECT q.phase, q.n, q.median, q.p90, a.auc
FROM (SELECT phase, count(*)::BIGINT AS n, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.9) AS p90
      FROM ph GROUP BY phase) q JOIN a USING (phase)"""

RATE_BY_QUARTILE_SQL = "WITH" + FRAME_CTE + """,
ph AS (SELECT 'seller_phase_days' AS phase, seller_phase_days AS v, target_broad FROM af WHERE seller_phase_days IS NOT NULL
       UNION ALL
       SELECT 'logistics_phase_days', logistics_phase_days, target_broad FROM af WHERE logistics_phase_days IS NOT NULL),
edges AS (SELECT phase, list_sort(list_distinct([quantile_cont(v, 0.0), quantile_cont(v, 0.25), quantile_cont(v, 0.5),
                                                 quantile_cont(v, 0.75), quantile_cont(v, 1.0)])) AS e
          FROM ph GROUP BY phase),
binned AS (SELECT ph.phase, ph.target_broad,
                  least(len(list_filter(e[2:], lambda x: x < ph.v)) + 1, greatest(len(e) - 1, 1)) AS b
           FROM ph JOIN edges USING (phase)),
g AS (SELECT phase, b, count(*)::BIGINT AS n, avg(target_broad) AS diss_rate FROM binned GROUP BY phase, b)
SELECT phase, 'Q' || b::VARCHAR AS quartile, n, diss_rate,
       CASE WHEN min(diss_rate) OVER (PARTITION BY phase) = 0 THEN 'Infinity'::DOUBLE
            ELSE max(diss_rate) OVER (PARTITION BY phase) / min(diss_rate) OVER (PARTITION BY phase) END AS high_low
FROM g ORDER BY phase, quartile"""

CLIPPED_DISTRIBUTION_SQL = "WITH" + FRAME_CTE + """,
m AS (SELECT 'seller_phase_days' AS measure, target_broad::VARCHAR AS grp, CASE WHEN seller_phase_days IS NOT NULL THEN least(greatest(seller_phase_days, 0.0), 30.0) END AS v FROM af
      UNION ALL SELECT 'logistics_phase_days', target_broad::VARCHAR, CASE WHEN logistics_phase_days IS NOT NULL THEN least(greatest(logistics_phase_days, 0.0), 30.0) END FROM af
      UNION ALL SELECT 'estimation_error', target_broad::VARCHAR, CASE WHEN estimation_error IS NOT NULL THEN least(greatest(estimation_error, -30.0), 30.0) END FROM af)
SELECT measure, grp AS "group", count(*)::BIGINT AS n, quantile_cont(v, 0.0) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, quantile_cont(v, 1.0) AS max
FROM m WHERE v IS NOT NULL AND grp IS NOT NULL GROUP BY measure, grp"""

RATE_BY_CATEGORY_CTE = FRAME_CTE + """,
cat_rates AS (SELECT top_category, count(*)::BIGINT AS n, avg(target_broad) AS diss_rate,
                     round(avg(target_broad) * 100, 1) AS diss_pct
              FROM af WHERE top_category IS NOT NULL GROUP BY top_category HAVING count(*) >= 100)"""

RATE_BY_CATEGORY_SQL = "WITH" + RATE_BY_CATEGORY_CTE + "\nSELECT * FROM cat_rates ORDER BY diss_rate DESC, top_category"

RATE_BY_SAME_STATE_SQL = "WITH" + FRAME_CTE + """
SELECT same_state::INTEGER AS same_state, CASE WHEN same_state = 1 THEN 'same_state' ELSE 'cross_state' END AS label,
       count(*)::BIGINT AS n, avg(target_broad) AS diss_rate, avg(is_late) AS late_rate
FROM af WHERE same_state IS NOT NULL GROUP BY same_state ORDER BY same_state DESC"""

RATE_BY_STATE_SQL = "WITH" + FRAME_CTE + """
SELECT customer_state, count(*)::BIGINT AS n, avg(target_broad) AS diss_rate, avg(is_late) AS late_rate
FROM af WHERE customer_state IS NOT NULL GROUP BY customer_state HAVING count(*) >= 200
ORDER BY diss_rate DESC, customer_state"""

RATE_EXTREMES_SQL = "WITH" + RATE_BY_CATEGORY_CTE + """,
worst AS (SELECT top_category AS grp, n, diss_rate AS rate FROM cat_rates ORDER BY diss_rate DESC, top_category LIMIT 8),
best AS (SELECT top_category AS grp, n, diss_rate AS rate FROM cat_rates ORDER BY diss_rate ASC, top_category LIMIT 7)
SELECT grp, n, rate, 'worst' AS extreme, rate > (SELECT avg(diss_rate) FROM cat_rates) AS above_mean FROM worst
UNION ALL
SELECT grp, n, rate, 'best', rate > (SELECT avg(diss_rate) FROM cat_rates) FROM best WHERE grp NOT IN (SELECT grp FROM worst)"""

_POINTS = """(CASE WHEN carrier_pickup_lag_hrs > 120 THEN 35 WHEN carrier_pickup_lag_hrs > 72 THEN 22
                    WHEN carrier_pickup_lag_hrs > 44 THEN 10 ELSE 0 END
              + CASE WHEN approval_lag_hrs > 48 THEN 15 WHEN approval_lag_hrs > 12 THEN 7 ELSE 0 END
              + CASE WHEN estimated_delivery_days > 28 THEN 12 WHEN estimated_delivery_days > 20 THEN 5 ELSE 0 END
              + CASE WHEN weight_sum > 10000 OR freight_sum > 60 THEN 12 WHEN weight_sum > 3000 OR freight_sum > 30 THEN 5 ELSE 0 END
              + CASE WHEN same_state = 0 THEN 8 ELSE 0 END
              + CASE WHEN top_category IN ('office_furniture', 'bed_bath_table', 'telephony', 'furniture_decor') THEN 8
                     WHEN top_category IN ('books', 'food_drink', 'luggage_accessories') THEN -5 ELSE 0 END)"""

RULE_SCORECARD_SQL = "WITH" + FEATURES_CTE + f"""
SELECT order_id, points, round(0.10 + 0.52 * points / 100.0, 3) AS probability,
       CASE WHEN points < 25 THEN 'low' WHEN points < 55 THEN 'medium' ELSE 'high' END AS risk_level
FROM (SELECT order_id, least(greatest({_POINTS}, 0), 100)::INTEGER AS points FROM features)"""

HISTORY_CTE = FEATURES_CTE + """,
hist_raw AS (
  SELECT order_id, split, seller_rep_id,
         count(*) OVER w AS n_before,
         sum(target_broad) OVER w AS pos_before,
         sum(approval_lag_hrs) OVER w AS lag_sum, count(approval_lag_hrs) OVER w AS lag_n
  FROM master WHERE seller_rep_id IS NOT NULL
  WINDOW w AS (PARTITION BY seller_rep_id ORDER BY order_purchase_timestamp, order_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
seller_history AS (
  SELECT order_id, split, seller_rep_id, n_before::BIGINT AS seller_hist_n_orders,
         CASE WHEN n_before > 0 THEN pos_before::DOUBLE / n_before END AS seller_hist_diss_rate,
         CASE WHEN lag_n > 0 THEN lag_sum / lag_n END AS seller_hist_appr_lag,
         (CASE WHEN n_before < 5 THEN 1 ELSE 0 END)::INTEGER AS seller_is_new
  FROM hist_raw
  UNION ALL
  SELECT order_id, split, seller_rep_id, NULL, NULL, NULL, NULL FROM master WHERE seller_rep_id IS NULL),
fill_values AS (
  SELECT avg(seller_hist_diss_rate) AS fr, avg(seller_hist_appr_lag) AS fl FROM seller_history
  WHERE split = 'train' AND seller_hist_n_orders >= 5),
cold_start AS (
  SELECT order_id, seller_hist_n_orders, coalesce(seller_hist_diss_rate, fr) AS seller_hist_diss_rate,
         coalesce(seller_hist_appr_lag, fl) AS seller_hist_appr_lag, seller_is_new
  FROM seller_history CROSS JOIN fill_values),
attached_raw AS (
  SELECT f.order_id, f.split, c.seller_hist_n_orders::DOUBLE AS seller_hist_n_orders,
         c.seller_hist_diss_rate::DOUBLE AS seller_hist_diss_rate, c.seller_hist_appr_lag::DOUBLE AS seller_hist_appr_lag,
         c.seller_is_new::DOUBLE AS seller_is_new
  FROM features f LEFT JOIN cold_start c ON c.order_id = f.order_id)"""

SELLER_HISTORY_SQL = "WITH" + HISTORY_CTE + """
SELECT order_id, seller_rep_id, seller_hist_n_orders, seller_hist_diss_rate, seller_hist_appr_lag, seller_is_new
FROM seller_history"""

COLD_START_FILL_SQL = "WITH" + HISTORY_CTE + "\nSELECT * FROM cold_start"

ATTACH_HISTORY_SQL = "WITH" + HISTORY_CTE + """
SELECT order_id, split,
       coalesce(seller_hist_n_orders, (SELECT quantile_cont(seller_hist_n_orders, 0.5) FROM attached_raw)) AS seller_hist_n_orders,
       coalesce(seller_hist_diss_rate, (SELECT quantile_cont(seller_hist_diss_rate, 0.5) FROM attached_raw)) AS seller_hist_diss_rate,
       coalesce(seller_hist_appr_lag, (SELECT quantile_cont(seller_hist_appr_lag, 0.5) FROM attached_raw)) AS seller_hist_appr_lag,
       coalesce(seller_is_new, (SELECT quantile_cont(seller_is_new, 0.5) FROM attached_raw)) AS seller_is_new
FROM attached_raw"""

HISTORY_SUMMARY_SQL = "WITH" + HISTORY_CTE + """
SELECT count(*)::BIGINT AS n_orders, count(*) FILTER (WHERE seller_hist_n_orders = 0)::BIGINT AS n_first_orders,
       100.0 * avg(CASE WHEN seller_hist_diss_rate IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_rate,
       100.0 * avg(CASE WHEN seller_hist_appr_lag IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_lag,
       quantile_cont(seller_hist_n_orders, 0.5) AS median_hist_n, quantile_cont(seller_hist_n_orders, 0.9) AS p90_hist_n,
       avg(seller_hist_diss_rate) AS mean_rate, stddev_samp(seller_hist_diss_rate) AS std_rate,
       avg(seller_is_new) AS new_seller_share
FROM seller_history"""

# Per order and factor: points before clamping, severity and whether a value was seen.  The value
# text itself has no fixed number format, so only its presence is stated here.
RISK_REASON_POINTS_SQL = "WITH" + FEATURES_CTE + """,
reasons AS (
  SELECT order_id, 'carrier_pickup' AS factor, carrier_pickup_lag_hrs IS NOT NULL AS has_value,
         CASE WHEN carrier_pickup_lag_hrs > 120 THEN 35 WHEN carrier_pickup_lag_hrs > 72 THEN 22
              WHEN carrier_pickup_lag_hrs > 44 THEN 10 ELSE 0 END AS points,
         CASE WHEN carrier_pickup_lag_hrs > 120 THEN 'high' WHEN carrier_pickup_lag_hrs > 72 THEN 'med'
              WHEN carrier_pickup_lag_hrs > 44 THEN 'low' ELSE 'ok' END AS severity FROM features
  UNION ALL
  SELECT order_id, 'approval', approval_lag_hrs IS NOT NULL,
         CASE WHEN approval_lag_hrs > 48 THEN 15 WHEN approval_lag_hrs > 12 THEN 7 ELSE 0 END,
         CASE WHEN approval_lag_hrs > 48 THEN 'high' WHEN approval_lag_hrs > 12 THEN 'med' ELSE 'ok' END FROM features
  UNION ALL
  SELECT order_id, 'promise', estimated_delivery_days IS NOT NULL,
         CASE WHEN estimated_delivery_days > 28 THEN 12 WHEN estimated_delivery_days > 20 THEN 5 ELSE 0 END,
         CASE WHEN estimated_delivery_days > 28 THEN 'high' WHEN estimated_delivery_days > 20 THEN 'med' ELSE 'ok' END
  FROM features
  UNION ALL
  SELECT order_id, 'weight_freight', weight_sum IS NOT NULL OR freight_sum IS NOT NULL,
         CASE WHEN weight_sum > 10000 OR freight_sum > 60 THEN 12 WHEN weight_sum > 3000 OR freight_sum > 30 THEN 5
              ELSE 0 END,
         CASE WHEN weight_sum > 10000 OR freight_sum > 60 THEN 'high'
              WHEN weight_sum > 3000 OR freight_sum > 30 THEN 'med' ELSE 'ok' END FROM features
  UNION ALL
  SELECT order_id, 'cross_state', same_state IS NOT NULL, CASE WHEN same_state = 0 THEN 8 ELSE 0 END,
         CASE WHEN same_state = 0 THEN 'med' ELSE 'ok' END FROM features
  UNION ALL
  SELECT order_id, 'category', top_category IS NOT NULL,
         CASE WHEN top_category IN ('office_furniture', 'bed_bath_table', 'telephony', 'furniture_decor') THEN 8
              WHEN top_category IN ('books', 'food_drink', 'luggage_accessories') THEN -5 ELSE 0 END,
         CASE WHEN top_category IN ('office_furniture', 'bed_bath_table', 'telephony', 'furniture_decor') THEN 'high'
              ELSE 'ok' END FROM features)
SELECT order_id, factor, has_value, points::INTEGER AS points, severity FROM reasons"""
