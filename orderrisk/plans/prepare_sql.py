"""Reference SQL (DuckDB dialect) for the model-preparation jobs."""

from __future__ import annotations

from orderrisk.operators.prepare import BLACKLIST, SCENARIOS, categorical_inputs, numeric_inputs
from orderrisk.plans.feature_sql import FEATURES_CTE

_NUM = numeric_inputs(SCENARIOS["S2"][0])
_CAT = categorical_inputs(SCENARIOS["S2"][0])

MEDIANS_CTE = FEATURES_CTE + ",\nmedians AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS \"column\", {i} AS o, coalesce(quantile_cont({c}, 0.5), 0.0) AS median "
    f"FROM features WHERE split = 'train'" for i, c in enumerate(_NUM)) + ")"

IMPUTATION_MEDIANS_SQL = "WITH" + MEDIANS_CTE + '\nSELECT "column", median FROM medians ORDER BY o'

KEPT_CATEGORY_LEVELS_SQL = "WITH" + FEATURES_CTE + ",\nlv AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS \"column\", coalesce({c}, 'Unknown') AS level FROM features WHERE split = 'train'"
    for c in _CAT) + """)
SELECT "column", level, n_train, rank FROM (
  SELECT "column", level, count(*)::BIGINT AS n_train,
         (row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, level))::INTEGER AS rank
  FROM lv GROUP BY "column", level) WHERE rank <= 15"""

SCALING_STATISTICS_SQL = "WITH" + MEDIANS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS std "
    f"FROM (SELECT coalesce({c}::DOUBLE, (SELECT median FROM medians WHERE \"column\" = '{c}')) AS x "
    f"FROM features WHERE split = 'train')" for c in _NUM)

CLASS_WEIGHTS_SQL = "WITH" + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, {lbl} AS label, count(*) FILTER (WHERE {t} = {lbl})::BIGINT AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {t} = {lbl}) > 0 THEN count(*) / (2.0 * count(*) FILTER (WHERE {t} = {lbl})) END AS weight "
    f"FROM features WHERE split = 'train'" for t in ("target_broad", "target_severe") for lbl in (0, 1))

SCENARIO_FRAME_SQL = "WITH" + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS scenario, order_id, split, {t}::INTEGER AS label, {len(cols)}::INTEGER AS n_inputs, "
    f"({' + '.join(f'({c} IS NULL)::INTEGER' for c in cols)})::INTEGER AS n_null_inputs "
    f"FROM features WHERE {t} IS NOT NULL" for s, (cols, t) in SCENARIOS.items())

LEAKAGE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS scenario, '{c}' AS \"column\", {str(c in BLACKLIST).upper()} AS blacklisted"
    for s, (cols, _) in SCENARIOS.items() for c in cols)
