"""Reference SQL (DuckDB dialect) for the monitoring jobs and the seller record as known at purchase."""

from __future__ import annotations

from orderrisk.operators.prepare import categorical_inputs, numeric_inputs, scenario_inputs
from orderrisk.plans.evaluation_sql import THRESHOLD_CTE
from orderrisk.plans.feature_sql import FEATURES_CTE

SELLER_HISTORY_AS_KNOWN_SQL = "WITH" + FEATURES_CTE + """,
dated AS (SELECT m.*, r.review_answer_timestamp AS answered FROM master m LEFT JOIN latest_review r ON r.order_id = m.order_id)
SELECT a.order_id, a.seller_rep_id, count(b.order_id)::BIGINT AS seller_hist_n_orders,
       avg(b.target_broad) AS seller_hist_diss_rate, avg(b.approval_lag_hrs) AS seller_hist_appr_lag,
       (CASE WHEN count(b.order_id) < 5 THEN 1 ELSE 0 END)::INTEGER AS seller_is_new
FROM dated a LEFT JOIN dated b
  ON b.seller_rep_id = a.seller_rep_id AND b.answered < a.order_purchase_timestamp AND b.order_id <> a.order_id
GROUP BY a.order_id, a.seller_rep_id"""

_INPUTS = scenario_inputs("S2")


def _long(columns: list[str], kind: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS feature, split, strftime(order_purchase_timestamp, '%Y-%m') AS ym, {c}::{kind} AS x FROM master"
                              for c in columns)


FEATURE_DRIFT_SQL = "WITH" + FEATURES_CTE + f""",
numbers AS ({_long(numeric_inputs(_INPUTS), 'DOUBLE')}),
texts AS ({_long(categorical_inputs(_INPUTS), 'VARCHAR')}),
months AS (SELECT DISTINCT ym FROM texts WHERE split <> 'train'),
points AS (SELECT DISTINCT feature, x FROM numbers WHERE x IS NOT NULL),
counts AS (
  SELECT p.feature, m.ym, p.x, count(n.x) FILTER (WHERE n.split = 'train') AS t, count(n.x) FILTER (WHERE n.split <> 'train' AND n.ym = m.ym) AS k
  FROM points p CROSS JOIN months m JOIN numbers n ON n.feature = p.feature AND n.x = p.x GROUP BY ALL),
shares AS (
  SELECT feature, ym, sum(t) OVER w / sum(t) OVER (PARTITION BY feature, ym) AS ts, sum(k) OVER w / sum(k) OVER (PARTITION BY feature, ym) AS ks
  FROM counts WINDOW w AS (PARTITION BY feature, ym ORDER BY x)),
levels AS (
  SELECT l.feature, m.ym, l.x, count(*) FILTER (WHERE n.split = 'train') AS t, count(*) FILTER (WHERE n.split <> 'train' AND n.ym = m.ym) AS k
  FROM (SELECT DISTINCT feature, x FROM texts) l CROSS JOIN months m JOIN texts n ON n.feature = l.feature AND n.x IS NOT DISTINCT FROM l.x GROUP BY ALL),
level_shares AS (
  SELECT feature, ym, t / sum(t) OVER (PARTITION BY feature, ym) AS ts, k / sum(k) OVER (PARTITION BY feature, ym) AS ks FROM levels),
gaps AS (
  SELECT feature, ym, CASE WHEN bool_and(isfinite(ts) AND isfinite(ks)) THEN max(abs(ts - ks)) END AS drift FROM shares GROUP BY feature, ym
  UNION ALL SELECT feature, ym, sum(abs(ts - ks)) / 2 FROM level_shares GROUP BY feature, ym),
every AS (SELECT feature, split, ym, x IS NULL AS missing FROM numbers UNION ALL SELECT feature, split, ym, x IS NULL FROM texts)
SELECT e.feature, e.ym, count(*)::BIGINT AS n_orders, avg(e.missing::INTEGER) AS null_share,
       (SELECT avg(t.missing::INTEGER) FROM every t WHERE t.split = 'train' AND t.feature = e.feature) AS train_null_share,
       any_value(g.drift) AS drift
FROM every e LEFT JOIN gaps g ON g.feature = e.feature AND g.ym = e.ym WHERE e.split <> 'train' GROUP BY e.feature, e.ym"""

MONITOR_RISK_MODEL_SQL = "WITH" + THRESHOLD_CTE + """,
dated AS (
  SELECT s.*, strftime(m.order_purchase_timestamp, '%Y-%m') AS ym, t.threshold
  FROM scores s JOIN master m ON m.order_id = s.order_id JOIN thresholds t ON t.scenario = s.scenario AND t.model = s.model WHERE s.split <> 'train'),
pairs AS (
  SELECT a.scenario, a.model, a.ym, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM dated a JOIN dated b ON b.scenario = a.scenario AND b.model = a.model AND b.ym = a.ym AND a.label = 1 AND b.label = 0 GROUP BY ALL),
points AS (SELECT DISTINCT scenario, model, score AS x FROM dated),
shares AS (
  SELECT p.scenario, p.model, m.ym, p.x, avg((d.score <= p.x)::INTEGER) FILTER (WHERE d.split = 'validation') AS vs,
         avg((d.score <= p.x)::INTEGER) FILTER (WHERE d.ym = m.ym) AS ms
  FROM points p CROSS JOIN (SELECT DISTINCT ym FROM dated) m JOIN dated d ON d.scenario = p.scenario AND d.model = p.model GROUP BY ALL),
shifts AS (SELECT scenario, model, ym, max(abs(vs - ms)) AS score_shift FROM shares GROUP BY ALL)
SELECT d.scenario, d.model, d.ym, count(*)::BIGINT AS n_orders, avg(label) AS positive_rate, avg(score) AS mean_score,
       avg((score >= threshold)::INTEGER) AS flagged_share,
       coalesce(avg((score >= threshold)::INTEGER) FILTER (WHERE label = 1), 0.0) AS recall,
       coalesce(avg(label) FILTER (WHERE score >= threshold), 0.0) AS precision,
       any_value(p.roc_auc) AS roc_auc, any_value(h.score_shift) AS score_shift
FROM dated d LEFT JOIN pairs p ON p.scenario = d.scenario AND p.model = d.model AND p.ym = d.ym
LEFT JOIN shifts h ON h.scenario = d.scenario AND h.model = d.model AND h.ym = d.ym
GROUP BY d.scenario, d.model, d.ym"""
