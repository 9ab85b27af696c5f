"""Reference SQL (DuckDB dialect) for the ingest and audit jobs, over views named like the raw tables.

Used by the test-suite as an independent statement of what each job returns.
"""

from __future__ import annotations

from orderrisk.operators.audit import KEY_CHECKS, RELATIONS
from orderrisk.sources.schemas import RAW_SCHEMAS
from pyspark.sql import types as T


def _is_null(column: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DoubleType):
        return f'("{column}" IS NULL OR isnan("{column}"))'
    return f'"{column}" IS NULL'


def _table_summary(separator: str) -> str:
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        nulls = " + ".join(f"count(*) FILTER (WHERE {_is_null(f.name, f.dataType)})" for f in schema.fields)
        n = len(schema.fields)
        cols = separator.join(f.name for f in schema.fields)
        parts.append(
            f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS n_rows, {n}::INTEGER AS n_cols, "
            f"({nulls})::BIGINT AS null_cells, "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0::DOUBLE * ({nulls}) / (count(*) * {n}), 2) END "
            f"AS null_pct, '{cols}' AS columns FROM {name}")
    return "\nUNION ALL\n".join(parts)


TABLE_SUMMARY_SQL = _table_summary(", ")
AUDIT_TABLE_SUMMARY_SQL = _table_summary(",")

INGEST_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*)::BIGINT AS n_rows, {len(s.fields)}::INTEGER AS n_cols FROM {name}"
    for name, s in RAW_SCHEMAS.items())


def _null_report() -> str:
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{name}' AS \"table\", '{f.name}' AS \"column\", "
                f"count(*) FILTER (WHERE {_is_null(f.name, f.dataType)})::BIGINT AS n_null, "
                f"round(100.0::DOUBLE * count(*) FILTER (WHERE {_is_null(f.name, f.dataType)}) / count(*), 2) AS pct_null "
                f"FROM {name}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE n_null > 0"


NULL_REPORT_SQL = _null_report()

KEY_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{k}' AS key, count(*)::BIGINT AS n_rows, count(DISTINCT {k})::BIGINT AS n_unique, "
    f"count(*) = count(DISTINCT {k}) AS is_unique, {str(e).upper()} AS expected_unique FROM {t}"
    for t, k, e in KEY_CHECKS)

REVIEW_DUPLICATE_CONFLICTS_SQL = """
WITH per AS (
  SELECT order_id, count(*) AS n, count(DISTINCT review_score) AS v
  FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'orders_multiple_reviews' AS metric, count(*) FILTER (WHERE n > 1)::BIGINT AS value FROM per
UNION ALL
SELECT 'orders_conflicting_scores', count(*) FILTER (WHERE n > 1 AND v > 1)::BIGINT FROM per
"""

JOIN_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{lt}.{lc} -> {rt}' AS \"join\", count(*)::BIGINT AS n_left, "
    f"count(*) FILTER (WHERE k IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL))::BIGINT AS n_matched, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0::DOUBLE * count(*) FILTER (WHERE k IN "
    f"(SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)) / count(*), 2) END AS coverage_pct "
    f"FROM (SELECT DISTINCT {lc} AS k FROM {lt} WHERE {lc} IS NOT NULL)"
    for lt, lc, rt, rc in RELATIONS)

ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*)::BIGINT AS count,
       round(100.0::DOUBLE * count(*) / (SELECT count(*) FROM shop_orders), 2) AS pct
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY count DESC, order_status
"""

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*)::BIGINT AS count,
       round(100.0::DOUBLE * count(*) / (SELECT count(*) FROM order_reviews), 2) AS pct
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score ORDER BY review_score
"""

MONTHLY_ORDER_COUNTS_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ym, count(*)::BIGINT AS n_orders
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY ym ORDER BY ym
"""
