"""Reference SQL (DuckDB dialect) for the order-feature jobs.  ``FEATURES_CTE`` is shared by later stages."""

from __future__ import annotations

from orderrisk.operators.features import ALL_FEATURES, FEATURE_COLUMNS, VIEWS
from orderrisk.plans.cohort_sql import COHORT_CTE

_DAYS = "date_diff('second', {a}, {b})::DOUBLE / 86400.0"
_HOURS = "date_diff('second', {a}, {b})::DOUBLE / 3600.0"
_RAD = "0.017453292519943295::DOUBLE"

ITEM_CTE = """
items_enriched AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, i.price, i.freight_value,
         p.product_category_name, p.product_weight_g,
         coalesce(p.product_length_cm, 0.0) * coalesce(p.product_height_cm, 0.0) * coalesce(p.product_width_cm, 0.0) AS volume_cm3
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id),
item_rollup AS (
  SELECT order_id, max(order_item_id)::INTEGER AS n_items, count(DISTINCT seller_id)::BIGINT AS n_unique_sellers,
         coalesce(sum(price::DECIMAL(18,2))::DOUBLE, 0.0) AS price_sum,
         coalesce(sum(freight_value::DECIMAL(18,2))::DOUBLE, 0.0) AS freight_sum,
         coalesce(sum(product_weight_g), 0.0) AS weight_sum, coalesce(sum(volume_cm3), 0.0) AS volume_sum
  FROM items_enriched GROUP BY order_id),
item_rep AS (
  SELECT order_id, seller_id AS seller_rep_id, product_category_name FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, order_item_id ASC) AS rn
    FROM items_enriched) WHERE rn = 1),
item_features AS (
  SELECT r.order_id, r.n_items, r.n_unique_sellers, r.price_sum, r.freight_sum,
         r.freight_sum / (r.price_sum + 0.01) AS freight_to_price_ratio, r.weight_sum, r.volume_sum,
         rep.seller_rep_id, coalesce(t.product_category_name_english, 'unknown') AS top_category
  FROM item_rollup r JOIN item_rep rep ON rep.order_id = r.order_id
  LEFT JOIN category_translation t ON t.product_category_name = rep.product_category_name)"""

PAYMENT_CTE = """
payment_mode AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type ASC) AS rn
    FROM order_payments WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type) WHERE rn = 1),
payment_features AS (
  SELECT p.order_id, sum(p.payment_value::DECIMAL(18,2))::DOUBLE AS payment_value_sum,
         max(p.payment_installments)::INTEGER AS payment_installments_max,
         coalesce(any_value(m.payment_type), 'unknown') AS payment_type_main
  FROM order_payments p LEFT JOIN payment_mode m ON m.order_id = p.order_id GROUP BY p.order_id)"""

CENTROID_CTE = """
centroids AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, quantile_cont(geolocation_lat, 0.5) AS lat,
         quantile_cont(geolocation_lng, 0.5) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix)"""


def _haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (f"pow(sin(({lat2} * {_RAD} - {lat1} * {_RAD}) / 2), 2) + cos({lat1} * {_RAD}) * cos({lat2} * {_RAD}) "
         f"* pow(sin(({lng2} * {_RAD} - {lng1} * {_RAD}) / 2), 2)")
    return (f"CASE WHEN {lat1} IS NULL OR {lng1} IS NULL OR {lat2} IS NULL OR {lng2} IS NULL THEN NULL "
            f"ELSE 2.0 * 6371.0 * asin(sqrt(least(1.0, {a}))) END")


def _timing(o: str) -> str:
    def d(a: str, b: str) -> str:
        return _DAYS.format(a=f"{o}.{a}", b=f"{o}.{b}")

    def h(a: str, b: str) -> str:
        return _HOURS.format(a=f"{o}.{a}", b=f"{o}.{b}")
    return f"""
    {d('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimated_delivery_days,
    month({o}.order_purchase_timestamp)::INTEGER AS purchase_month,
    (isodow({o}.order_purchase_timestamp) - 1)::INTEGER AS purchase_dayofweek,
    {h('order_purchase_timestamp', 'order_approved_at')} AS approval_lag_hrs,
    {h('order_approved_at', 'order_delivered_carrier_date')} AS carrier_pickup_lag_hrs,
    {d('order_purchase_timestamp', 'order_delivered_customer_date')} AS actual_delivery_days,
    {d('order_purchase_timestamp', 'order_delivered_carrier_date')} AS seller_phase_days,
    {d('order_delivered_carrier_date', 'order_delivered_customer_date')} AS logistics_phase_days,
    {d('order_purchase_timestamp', 'order_delivered_customer_date')} - {d('order_purchase_timestamp', 'order_estimated_delivery_date')} AS estimation_error,
    (CASE WHEN {o}.order_delivered_customer_date > {o}.order_estimated_delivery_date THEN 1 ELSE 0 END)::INTEGER AS is_late"""


SAME_STATE = ("(CASE WHEN cu.customer_state IS NOT NULL AND s.seller_state IS NOT NULL "
              "AND cu.customer_state = s.seller_state THEN 1 ELSE 0 END)::INTEGER")

FEATURES_CTE = COHORT_CTE + "," + ITEM_CTE + "," + PAYMENT_CTE + "," + CENTROID_CTE + f""",
master AS (
  SELECT c.order_id, c.split, c.target_broad, c.target_severe, c.customer_id, c.order_purchase_timestamp,
         cu.customer_state, s.seller_state, {SAME_STATE} AS same_state,
         {_haversine('cc.lat', 'cc.lng', 'sc.lat', 'sc.lng')} AS distance_km,
         i.n_items, i.n_unique_sellers, i.price_sum, i.freight_sum, i.freight_to_price_ratio, i.weight_sum,
         i.volume_sum, p.payment_value_sum, p.payment_installments_max, p.payment_type_main, i.top_category,
         i.seller_rep_id, {_timing('c')}
  FROM cohort c
  LEFT JOIN item_features i ON i.order_id = c.order_id
  LEFT JOIN payment_features p ON p.order_id = c.order_id
  LEFT JOIN shop_customers cu ON cu.customer_id = c.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_rep_id
  LEFT JOIN centroids cc ON cc.zip_code_prefix = cu.customer_zip_code_prefix
  LEFT JOIN centroids sc ON sc.zip_code_prefix = s.seller_zip_code_prefix),
features AS (SELECT {', '.join(FEATURE_COLUMNS)} FROM master)"""

GEO_CENTROIDS_SQL = "WITH" + CENTROID_CTE + "\nSELECT * FROM centroids"
ORDER_ITEM_FEATURES_SQL = "WITH" + ITEM_CTE + "\nSELECT * FROM item_features"
ORDER_PAYMENT_FEATURES_SQL = "WITH" + PAYMENT_CTE + "\nSELECT * FROM payment_features"

DELIVERY_OUTCOMES_SQL = f"""
SELECT o.order_id, {_timing('o')}
FROM shop_orders o"""

SHIPPING_GEOGRAPHY_SQL = "WITH" + COHORT_CTE + "," + ITEM_CTE + "," + CENTROID_CTE + f"""
SELECT c.order_id, cu.customer_state, s.seller_state, {SAME_STATE} AS same_state,
       {_haversine('cc.lat', 'cc.lng', 'sc.lat', 'sc.lng')} AS distance_km
FROM cohort c JOIN item_features i ON i.order_id = c.order_id
LEFT JOIN shop_customers cu ON cu.customer_id = c.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_rep_id
LEFT JOIN centroids cc ON cc.zip_code_prefix = cu.customer_zip_code_prefix
LEFT JOIN centroids sc ON sc.zip_code_prefix = s.seller_zip_code_prefix"""

BUILD_ORDER_FEATURES_SQL = "WITH" + FEATURES_CTE + "\nSELECT * FROM features"


def view_sql(kind: str) -> str:
    return "WITH" + FEATURES_CTE + f"\nSELECT {', '.join(VIEWS[kind])} FROM features"


PRE_FULFILMENT_FEATURES_SQL = view_sql("pre")
IN_FULFILMENT_FEATURES_SQL = view_sql("in")
EXPLANATORY_FEATURES_SQL = view_sql("explanatory")
CLUSTERING_FEATURES_SQL = view_sql("clustering")

FEATURE_MISSING_REPORT_SQL = "WITH" + FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_missing, "
    f"round(100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS pct_missing FROM features"
    for c in ALL_FEATURES)

ENRICHMENT_COVERAGE_SQL = "WITH" + FEATURES_CTE + """
SELECT 'customer_coordinates' AS measure,
       round(100.0::DOUBLE * count(*) FILTER (WHERE customer_zip_code_prefix IN (SELECT zip_code_prefix FROM centroids)) / count(*), 2) AS pct
FROM shop_customers
UNION ALL
SELECT 'seller_coordinates',
       round(100.0::DOUBLE * count(*) FILTER (WHERE seller_zip_code_prefix IN (SELECT zip_code_prefix FROM centroids)) / count(*), 2)
FROM sellers
UNION ALL
SELECT 'distance_km', round(100.0::DOUBLE * count(distance_km) / count(*), 2) FROM features"""
