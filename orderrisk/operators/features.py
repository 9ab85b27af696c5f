"""Order-level features: item and payment roll-ups, geography, calendar, lags and outcomes.

Children are reduced to one row per order *before* they meet the cohort, so no join fans out
and every join is keyed by a unique key on at least one side.  The category lookup has a fixed
size and is broadcast; everything else is left to Catalyst and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.functions.columns import days_between, flag, haversine_km, hours_between, money_sum
from orderrisk.functions.ranking import exact_quantiles

META = ("order_id", "split", "target_broad", "target_severe")
PRE_FEATURES = (
    "estimated_delivery_days", "purchase_month", "purchase_dayofweek", "customer_state", "seller_state",
    "same_state", "distance_km", "n_items", "n_unique_sellers", "price_sum", "freight_sum",
    "freight_to_price_ratio", "weight_sum", "volume_sum", "payment_value_sum", "payment_installments_max",
    "payment_type_main", "top_category",
)
IN_FEATURES = ("approval_lag_hrs", "carrier_pickup_lag_hrs")
POST_OUTCOME = ("actual_delivery_days", "is_late", "estimation_error", "seller_phase_days", "logistics_phase_days")
CATEGORICAL = ("customer_state", "seller_state", "payment_type_main", "top_category")
CLUSTERING = (
    "freight_sum", "price_sum", "freight_to_price_ratio", "weight_sum", "volume_sum", "estimated_delivery_days",
    "distance_km", "n_items", "payment_installments_max", "same_state",
)
FEATURE_COLUMNS = META + PRE_FEATURES + IN_FEATURES + POST_OUTCOME
ALL_FEATURES = PRE_FEATURES + IN_FEATURES + POST_OUTCOME
UNKNOWN_CATEGORY = "unknown"

VIEWS: dict[str, tuple[str, ...]] = {
    "pre": META + PRE_FEATURES,
    "in": META + PRE_FEATURES + IN_FEATURES,
    "explanatory": ("order_id", "split") + POST_OUTCOME,
    "clustering": ("order_id", "split") + CLUSTERING + ("target_broad", "target_severe"),
}


def enrich_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with their product's category, weight and volume (a NULL dimension counts as 0)."""
    dims = ("product_length_cm", "product_height_cm", "product_width_cm")
    prod = products.select(
        "product_id", "product_category_name", "product_weight_g",
        (F.coalesce(F.col(dims[0]), F.lit(0.0)) * F.coalesce(F.col(dims[1]), F.lit(0.0))
         * F.coalesce(F.col(dims[2]), F.lit(0.0))).alias("volume_cm3"),
    )
    out = items.join(prod, "product_id", "left")
    return out.withColumn("volume_cm3", F.coalesce(F.col("volume_cm3"), F.lit(0.0)))


def translate_category(df: DataFrame, lookup: DataFrame, source: str = "product_category_name",
                       target: str = "top_category") -> DataFrame:
    """English category by exact match; NULL or untranslated becomes ``unknown``.

    The lookup is a dimension table, so no broadcast is forced: Spark broadcasts it when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    small = lookup.select(F.col("product_category_name").alias("_cat"),
                          F.col("product_category_name_english").alias("_eng")).dropDuplicates(["_cat"])
    out = df.join(small, F.col(source) == F.col("_cat"), "left")
    return out.withColumn(target, F.coalesce(F.col("_eng"), F.lit(UNKNOWN_CATEGORY))).drop("_cat", "_eng")


def item_rollup(enriched: DataFrame) -> DataFrame:
    """One row per order with lines: sizes, money, and the highest-priced line's seller and category.

    ``n_items`` is the largest line number, not a line count.  The representative line is the
    highest price, ties to the lowest line number.  Distinct sellers come from a per-order set
    (orders have a handful of lines), which keeps the roll-up to a single shuffle by order.
    """
    rep = F.max_by(F.struct("seller_id", "product_category_name"),
                   F.struct(F.col("price"), -F.col("order_item_id")))
    return enriched.groupBy("order_id").agg(
        F.max("order_item_id").cast("int").alias("n_items"),
        F.size(F.collect_set("seller_id")).cast("long").alias("n_unique_sellers"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("price_sum"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight_sum"),
        F.coalesce(F.sum("product_weight_g"), F.lit(0.0)).alias("weight_sum"),
        F.coalesce(F.sum("volume_cm3"), F.lit(0.0)).alias("volume_sum"),
        rep.alias("_rep"),
    ).select(
        "order_id", "n_items", "n_unique_sellers", "price_sum", "freight_sum",
        (F.col("freight_sum") / (F.col("price_sum") + F.lit(0.01))).alias("freight_to_price_ratio"),
        "weight_sum", "volume_sum",
        F.col("_rep.seller_id").alias("seller_rep_id"),
        F.col("_rep.product_category_name").alias("product_category_name"),
    )


def order_item_features(items: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    rolled = item_rollup(enrich_items(items, products))
    return translate_category(rolled, lookup).select(
        "order_id", "n_items", "n_unique_sellers", "price_sum", "freight_sum", "freight_to_price_ratio",
        "weight_sum", "volume_sum", "seller_rep_id", "top_category")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid, most instalments, and the type on most rows (ties alphabetical)."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("payment_value_sum"),
        F.max("payment_installments").cast("int").alias("payment_installments_max"),
        F.coalesce(F.mode("payment_type", True), F.lit(UNKNOWN_CATEGORY)).alias("payment_type_main"),
    )


def geo_centroids(geo: DataFrame) -> DataFrame:
    """Exact median latitude and, separately, longitude per zip prefix (repeated points count).

    Long form (prefix, coordinate) keeps both medians in one skew-safe quantile pass.
    """
    long = geo.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.explode(F.array(
            F.struct(F.lit("lat").alias("_axis"), F.col("geolocation_lat").alias("_v")),
            F.struct(F.lit("lng").alias("_axis"), F.col("geolocation_lng").alias("_v")),
        )).alias("_p")).select("zip_code_prefix", "_p._axis", "_p._v")
    med = exact_quantiles(long.where(F.col("zip_code_prefix").isNotNull()), ["zip_code_prefix", "_axis"], "_v",
                          {"_med": 0.5})
    return med.groupBy("zip_code_prefix").agg(
        F.max(F.when(F.col("_axis") == "lat", F.col("_med"))).alias("lat"),
        F.max(F.when(F.col("_axis") == "lng", F.col("_med"))).alias("lng"),
    )


def geocode(df: DataFrame, zip_col: str, centroids: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_lat`` and ``<prefix>_lng``; an unknown prefix leaves NULLs."""
    c = centroids.select(F.col("zip_code_prefix").alias("_zip"),
                         F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))
    return df.join(c, F.col(zip_col) == F.col("_zip"), "left").drop("_zip")


def purchase_features(df: DataFrame) -> DataFrame:
    """Promised days, month 1-12 and weekday with Monday = 0."""
    return df.withColumns({
        "estimated_delivery_days": days_between("order_purchase_timestamp", "order_estimated_delivery_date"),
        "purchase_month": F.month("order_purchase_timestamp").cast("int"),
        "purchase_dayofweek": F.weekday("order_purchase_timestamp").cast("int"),
    })


def fulfilment_lags(df: DataFrame) -> DataFrame:
    """Hours purchase -> approval and approval -> carrier; negatives kept, NULLs propagate."""
    return df.withColumns({
        "approval_lag_hrs": hours_between("order_purchase_timestamp", "order_approved_at"),
        "carrier_pickup_lag_hrs": hours_between("order_approved_at", "order_delivered_carrier_date"),
    })


def delivery_outcomes(df: DataFrame) -> DataFrame:
    """Post-outcome measures: delivery days, phases, promise error and strict lateness."""
    out = df.withColumns({
        "actual_delivery_days": days_between("order_purchase_timestamp", "order_delivered_customer_date"),
        "seller_phase_days": days_between("order_purchase_timestamp", "order_delivered_carrier_date"),
        "logistics_phase_days": days_between("order_delivered_carrier_date", "order_delivered_customer_date"),
        "is_late": flag(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")),
    })
    return out.withColumn("estimation_error",
                          F.col("actual_delivery_days") - days_between("order_purchase_timestamp",
                                                                       "order_estimated_delivery_date"))


DELIVERY_COLUMNS = (
    "order_id", "estimated_delivery_days", "purchase_month", "purchase_dayofweek", "approval_lag_hrs",
    "carrier_pickup_lag_hrs", "actual_delivery_days", "seller_phase_days", "logistics_phase_days",
    "estimation_error", "is_late",
)


def order_timing(orders: DataFrame) -> DataFrame:
    """Calendar features, lags and delivery outcomes for every order row."""
    return delivery_outcomes(fulfilment_lags(purchase_features(orders))).select(*DELIVERY_COLUMNS)


def shipping_geography(orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                       item_features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per order with lines: buyer and representative-seller states, same-state flag, distance."""
    buyers = geocode(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"),
                     "customer_zip_code_prefix", centroids, "customer")
    shops = geocode(sellers.select(F.col("seller_id").alias("seller_rep_id"), "seller_state",
                                   "seller_zip_code_prefix"), "seller_zip_code_prefix", centroids, "seller")
    base = orders.select("order_id", "customer_id").join(item_features.select("order_id", "seller_rep_id"),
                                                         "order_id", "inner")
    return _geography(base.join(buyers, "customer_id", "left").join(shops, "seller_rep_id", "left")).select(
        "order_id", "customer_state", "seller_state", "same_state", "distance_km")


def _geography(df: DataFrame) -> DataFrame:
    same = flag(F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull()
                & (F.col("customer_state") == F.col("seller_state")))
    return df.withColumns({
        "same_state": same,
        "distance_km": haversine_km("customer_lat", "customer_lng", "seller_lat", "seller_lng"),
    })


def order_master(cohort: DataFrame, customers: DataFrame, sellers: DataFrame, item_features: DataFrame,
                 payment_features: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per cohort order: all features plus ``seller_rep_id`` and the purchase time.

    Orders without lines or payments keep NULL roll-ups (``same_state`` is then 0).
    """
    buyers = geocode(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"),
                     "customer_zip_code_prefix", centroids, "customer").drop("customer_zip_code_prefix")
    shops = geocode(sellers.select(F.col("seller_id").alias("seller_rep_id"), "seller_state",
                                   "seller_zip_code_prefix"), "seller_zip_code_prefix", centroids,
                    "seller").drop("seller_zip_code_prefix")
    m = (cohort.join(item_features, "order_id", "left")
         .join(payment_features, "order_id", "left")
         .join(buyers, "customer_id", "left")
         .join(shops, "seller_rep_id", "left"))
    m = _geography(delivery_outcomes(fulfilment_lags(purchase_features(m))))
    return m.select(*FEATURE_COLUMNS, "seller_rep_id", "order_purchase_timestamp")


def feature_view(master: DataFrame, kind: str) -> DataFrame:
    """The ``pre``, ``in``, ``explanatory`` or ``clustering`` projection."""
    return master.select(*VIEWS[kind])


def feature_table(master: DataFrame) -> DataFrame:
    return master.select(*FEATURE_COLUMNS)


def enrichment_coverage(customers: DataFrame, sellers: DataFrame, centroids: DataFrame,
                        features: DataFrame) -> DataFrame:
    """Share of buyers and sellers whose prefix has a centre, and of orders with a distance."""
    from orderrisk.operators.audit import pct
    known = centroids.select(F.col("zip_code_prefix").alias("_zip")).withColumn("_hit", F.lit(1))

    def share(df: DataFrame, zip_col: str, name: str) -> DataFrame:
        j = df.select(zip_col).join(known, F.col(zip_col) == F.col("_zip"), "left")
        return j.agg(pct(F.count("_hit"), F.count(F.lit(1))).alias("pct")).select(F.lit(name).alias("measure"), "pct")

    dist = features.agg(pct(F.count("distance_km"), F.count(F.lit(1))).alias("pct")).select(
        F.lit("distance_km").alias("measure"), "pct")
    return share(customers, "customer_zip_code_prefix", "customer_coordinates").unionByName(
        share(sellers, "seller_zip_code_prefix", "seller_coordinates")).unionByName(dist)


def missing_columns(columns: Sequence[str] = ALL_FEATURES) -> tuple[str, ...]:
    return tuple(columns)
