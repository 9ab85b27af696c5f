"""Reference SQL (DuckDB dialect) for the segmentation inputs: median filling, correlations,
redundant pairs and robust scaling, over the raw tables registered as views under their names."""

from __future__ import annotations

from orderrisk.operators.features import CLUSTERING
from orderrisk.operators.segments import CORR_LIMIT
from orderrisk.plans.feature_sql import FEATURES_CTE

_PAIRS = [(a, b) for i, a in enumerate(CLUSTERING) for b in CLUSTERING[i + 1:]]

# Median over all cohort rows; an all-NULL column falls back to 0.
_FILLED = ",\n".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}::DOUBLE, 0.5) FROM features), 0.0) AS {c}" for c in CLUSTERING)

SEGMENT_FILLED_CTE = FEATURES_CTE + f""",
filled AS MATERIALIZED (SELECT order_id, {_FILLED} FROM features),
corr_row AS MATERIALIZED (SELECT {", ".join(f"corr({a}, {b}) AS c_{i}" for i, (a, b) in enumerate(_PAIRS))}
                          FROM filled),
corr_long AS (
{" UNION ALL ".join(f"SELECT '{c}' AS feature_a, '{c}' AS feature_b, 1.0::DOUBLE AS corr" for c in CLUSTERING)}
UNION ALL
{" UNION ALL ".join(
    f"SELECT '{a}', '{b}', CASE WHEN isnan(c_{i}) THEN NULL ELSE round(c_{i}, 3) END FROM corr_row "
    f"UNION ALL SELECT '{b}', '{a}', CASE WHEN isnan(c_{i}) THEN NULL ELSE round(c_{i}, 3) END FROM corr_row"
    for i, (a, b) in enumerate(_PAIRS))}),
redundant AS (
  SELECT feature_a, feature_b, corr,
         CASE WHEN feature_a = 'volume_sum' AND feature_b = 'weight_sum' THEN 'volume_sum' END AS dropped
  FROM corr_long WHERE feature_a < feature_b AND abs(corr) > {CORR_LIMIT}),
filled_long AS (
  UNPIVOT filled ON {", ".join(CLUSTERING)} INTO NAME feature VALUE x),
kept_long AS (
  SELECT * FROM filled_long WHERE feature NOT IN (SELECT dropped FROM redundant WHERE dropped IS NOT NULL)),
robust_stats AS (
  SELECT feature, quantile_cont(x, 0.5) AS med,
         CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(x, 0.75) - quantile_cont(x, 0.25) END AS iqr
  FROM kept_long GROUP BY feature)"""

CORRELATION_MATRIX_SQL = "WITH" + SEGMENT_FILLED_CTE + "\nSELECT * FROM corr_long"

REDUNDANT_FEATURES_SQL = "WITH" + SEGMENT_FILLED_CTE + "\nSELECT * FROM redundant"

ROBUST_SCALE_SQL = "WITH" + SEGMENT_FILLED_CTE + """
SELECT k.order_id, k.feature, (k.x - s.med) / s.iqr AS value
FROM kept_long k JOIN robust_stats s ON s.feature = k.feature"""
