"""Labelled cohort: status and period filters, latest review per order, targets and time splits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)
REVIEW_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)
SPLITS = ("train", "validation", "test")
# Half-open purchase-time ranges: [2017-01-01, 2017-12-01) train, [2017-12-01, 2018-03-01)
# validation, [2018-03-01, 2018-09-01) test.
SPLIT_BOUNDS = (dt.datetime(2017, 1, 1), dt.datetime(2017, 12, 1), dt.datetime(2018, 3, 1), dt.datetime(2018, 9, 1))
EXCLUDED_YEARS = (2016,)
EXCLUDED_MONTHS = ("2018-09", "2018-10")
COHORT_COLUMNS = ORDER_COLUMNS + ("review_score", "review_creation_date", "target_broad", "target_severe", "split")


def filter_status(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Keep orders whose status equals ``status`` exactly."""
    return orders.where(F.col("order_status") == F.lit(status))


def exclude_periods(df: DataFrame, ts: str = "order_purchase_timestamp",
                    years: Sequence[int] = EXCLUDED_YEARS, months: Sequence[str] = EXCLUDED_MONTHS) -> DataFrame:
    """Drop purchases in the listed years and ``yyyy-MM`` months."""
    keep = ~F.year(ts).isin(*years) & ~F.date_format(ts, "yyyy-MM").isin(*months)
    return df.where(keep)


def latest_review(reviews: DataFrame) -> DataFrame:
    """The latest review per order: creation date, then answer time (NULL loses), then review_id.

    A grouped ``max`` over a struct ordered by the tie-break keys needs no sort of the whole
    table and combines on the map side; identical repeated rows give identical structs.
    """
    pick = F.max(F.struct(
        F.col("review_creation_date"), F.col("review_answer_timestamp"), F.col("review_id"),
        F.col("review_score"), F.col("review_comment_title"), F.col("review_comment_message"),
    )).alias("_r")
    latest = reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(pick)
    return latest.select(
        F.col("_r.review_id").alias("review_id"), "order_id",
        *[F.col(f"_r.{c}").alias(c) for c in REVIEW_COLUMNS[2:]])


def attach_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner join of orders with their chosen review's score and creation date."""
    return orders.join(reviews.select("order_id", "review_score", "review_creation_date"), "order_id", "inner")


def label_targets(df: DataFrame, broad: int = 3, severe: int = 2) -> DataFrame:
    """0/1 targets: score <= ``broad`` and score <= ``severe``; a NULL score gives 0."""
    return df.withColumns({
        "target_broad": F.when(F.col("review_score") <= broad, 1).otherwise(0),
        "target_severe": F.when(F.col("review_score") <= severe, 1).otherwise(0),
    })


def split_column(ts: str = "order_purchase_timestamp", bounds: Sequence[dt.datetime] = SPLIT_BOUNDS,
                 names: Sequence[str] = SPLITS):
    """Split name by half-open purchase-time ranges; NULL outside all ranges."""
    t = F.col(ts)
    expr = None
    for name, lo, hi in zip(names, bounds[:-1], bounds[1:]):
        # As text: a datetime literal would be shifted by the session's time zone.
        cond = (t >= F.lit(str(lo)).cast("timestamp_ntz")) & (t < F.lit(str(hi)).cast("timestamp_ntz"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def temporal_split(df: DataFrame, ts: str = "order_purchase_timestamp",
                   bounds: Sequence[dt.datetime] = SPLIT_BOUNDS) -> DataFrame:
    """Tag each row with its split and drop rows outside every range."""
    return df.withColumn("split", split_column(ts, bounds)).where(F.col("split").isNotNull())


def build_cohort(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders in the study period with their latest review, targets and split."""
    kept = exclude_periods(filter_status(orders.select(*ORDER_COLUMNS)))
    labelled = label_targets(attach_review(kept, latest_review(reviews)))
    return temporal_split(labelled).select(*COHORT_COLUMNS)


def _split_order():
    return F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)


def split_summary(cohort: DataFrame) -> DataFrame:
    """Per split: size, both positive rates and purchase time range, in train/validation/test order."""
    return (cohort.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.avg("target_broad").alias("rate_broad"),
        F.avg("target_severe").alias("rate_severe"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    ).orderBy(_split_order()))


def dataset_summary(cohort: DataFrame) -> DataFrame:
    """One row: size, both rates (4 dp) and the first and last purchase date."""
    return cohort.agg(
        F.count(F.lit(1)).cast("long").alias("n_orders"),
        F.round(F.avg("target_broad"), 4).alias("rate_broad"),
        F.round(F.avg("target_severe"), 4).alias("rate_severe"),
        F.to_date(F.min("order_purchase_timestamp")).alias("first_date"),
        F.to_date(F.max("order_purchase_timestamp")).alias("last_date"),
    )


class CohortCheckFailed(AssertionError):
    """A cohort invariant does not hold; nothing was stored."""


def validate_cohort(cohort: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Three invariant checks in one aggregate: unique non-null ids, non-null targets, the splits."""
    agg = cohort.agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("order_id").alias("_ids"),
        F.count_if(F.col("order_id").isNull()).alias("_null_ids"),
        F.count_if(F.col("target_broad").isNull() | F.col("target_severe").isNull()).alias("_null_targets"),
        F.sort_array(F.collect_set("split")).alias("_splits"),
    )
    expected = F.array(*[F.lit(s) for s in sorted(splits)])
    return agg.select(F.explode(F.array(
        F.struct(F.lit("order_id_unique").alias("check"),
                 ((F.col("_n") == F.col("_ids")) & (F.col("_null_ids") == 0)).alias("passed")),
        F.struct(F.lit("targets_not_null").alias("check"), (F.col("_null_targets") == 0).alias("passed")),
        F.struct(F.lit("three_splits").alias("check"), (F.col("_splits") == expected).alias("passed")),
    )).alias("_c")).select("_c.check", "_c.passed")


def assert_valid(checks: DataFrame) -> None:
    """Strict mode: raise if any check failed."""
    failed = [r["check"] for r in checks.collect() if not r["passed"]]
    if failed:
        raise CohortCheckFailed("cohort checks failed: " + ", ".join(failed))


def monthly_split_volume(monthly: DataFrame, years: Sequence[int] = EXCLUDED_YEARS,
                         months: Sequence[str] = EXCLUDED_MONTHS,
                         bounds: Sequence[dt.datetime] = SPLIT_BOUNDS) -> DataFrame:
    """Monthly counts outside the excluded periods, each month tagged with its split."""
    month_start = F.to_timestamp_ntz(F.concat(F.col("ym"), F.lit("-01 00:00:00")))
    kept = monthly.where(~F.substring("ym", 1, 4).cast("int").isin(*years) & ~F.col("ym").isin(*months))
    return kept.withColumn("_m", month_start).withColumn("split", split_column("_m", bounds)).select(
        "ym", "n_orders", "split").orderBy("ym")
