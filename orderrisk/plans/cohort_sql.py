"""Reference SQL (DuckDB dialect) for the cohort jobs.  ``COHORT_CTE`` is shared by later stages."""

from __future__ import annotations

LATEST_REVIEW_CTE = """
latest_review AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST,
               review_id DESC NULLS LAST, review_score DESC NULLS LAST,
               review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL))
  WHERE rn = 1)"""

COHORT_CTE = LATEST_REVIEW_CTE + """,
cohort AS (
  SELECT * FROM (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           r.review_score, r.review_creation_date,
           (CASE WHEN r.review_score <= 3 THEN 1 ELSE 0 END)::INTEGER AS target_broad,
           (CASE WHEN r.review_score <= 2 THEN 1 ELSE 0 END)::INTEGER AS target_severe,
           CASE WHEN o.order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2017-12-01' THEN 'train'
                WHEN o.order_purchase_timestamp >= TIMESTAMP '2017-12-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-03-01' THEN 'validation'
                WHEN o.order_purchase_timestamp >= TIMESTAMP '2018-03-01' AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01' THEN 'test'
           END AS split
    FROM shop_orders o JOIN latest_review r ON r.order_id = o.order_id
    WHERE o.order_status = 'delivered'
      AND year(o.order_purchase_timestamp) <> 2016
      AND strftime(o.order_purchase_timestamp, '%Y-%m') NOT IN ('2018-09', '2018-10'))
  WHERE split IS NOT NULL)"""

LATEST_REVIEW_SQL = "WITH" + LATEST_REVIEW_CTE + "\nSELECT * FROM latest_review"

BUILD_LABELLED_COHORT_SQL = "WITH" + COHORT_CTE + "\nSELECT * FROM cohort"

SPLIT_SUMMARY_SQL = "WITH" + COHORT_CTE + """
SELECT split, count(*)::BIGINT AS n_orders, avg(target_broad) AS rate_broad, avg(target_severe) AS rate_severe,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM cohort GROUP BY split
ORDER BY CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 ELSE 2 END"""

DATASET_SUMMARY_SQL = "WITH" + COHORT_CTE + """
SELECT count(*)::BIGINT AS n_orders, round(avg(target_broad), 4) AS rate_broad,
       round(avg(target_severe), 4) AS rate_severe,
       min(order_purchase_timestamp)::DATE AS first_date, max(order_purchase_timestamp)::DATE AS last_date
FROM cohort"""

VALIDATE_COHORT_SQL = "WITH" + COHORT_CTE + """
SELECT 'order_id_unique' AS "check", count(*) = count(DISTINCT order_id) AND count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed FROM cohort
UNION ALL
SELECT 'targets_not_null', count(*) FILTER (WHERE target_broad IS NULL OR target_severe IS NULL) = 0 FROM cohort
UNION ALL
SELECT 'three_splits', list_sort(list(DISTINCT split)) = ['test', 'train', 'validation'] FROM cohort"""

MONTHLY_SPLIT_VOLUME_SQL = """
SELECT ym, n_orders,
       CASE WHEN ym >= '2017-01' AND ym <= '2017-11' THEN 'train'
            WHEN ym >= '2017-12' AND ym <= '2018-02' THEN 'validation'
            WHEN ym >= '2018-03' AND ym <= '2018-08' THEN 'test' END AS split
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ym, count(*)::BIGINT AS n_orders
      FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY ym)
WHERE substr(ym, 1, 4) <> '2016' AND ym NOT IN ('2018-09', '2018-10')
ORDER BY ym"""
