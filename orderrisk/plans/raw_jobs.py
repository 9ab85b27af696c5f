"""Ingest and audit jobs over the nine raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.operators import audit as A
from orderrisk.plans.study import study
from orderrisk.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from orderrisk.sources.stages import write_stages


def ingest_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each raw table under its declared schema and store it as a typed stage table.

    Values are stored as read (no trimming, case change or deduplication).  Each table is
    written with ``overwrite``, so rerunning after a stop leaves exactly one copy.  The result
    lists rows stored per table, counted from the stored copy.
    """
    s = study(spark, source_dir)
    write_stages({s.path(f"raw/{name}"): (lambda n=name: s.raw[n]) for name in RAW_TABLES})
    parts = []
    for name in RAW_TABLES:
        stored = spark.read.parquet(s.path(f"raw/{name}"))
        parts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.col("n_rows").cast("long"),
            F.lit(len(RAW_SCHEMAS[name].fields)).cast("int").alias("n_cols")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return study(spark, source_dir).raw.all()


def table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, columns, null cells and their share, column names joined by ', '."""
    return A.table_summary(_tables(spark, source_dir), ", ")


def null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column with nulls: null count and share of the table's rows."""
    return A.null_report(_tables(spark, source_dir))


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness of the six candidate keys, with the expectation for each."""
    return A.key_uniqueness(_tables(spark, source_dir))


def review_duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with several review rows, and how many disagree on the score."""
    return A.duplicate_conflicts(study(spark, source_dir).raw.order_reviews)


def join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage of the six child-to-parent relationships."""
    return A.relation_coverage(_tables(spark, source_dir))


def order_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status with their share of all orders, most frequent first."""
    return A.value_distribution(study(spark, source_dir).raw.shop_orders, "order_status", by_count=True)


def review_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows per score with their share of all review rows, by score."""
    return A.value_distribution(study(spark, source_dir).raw.order_reviews, "review_score", by_count=False)


def monthly_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month over all statuses."""
    return A.monthly_counts(study(spark, source_dir).raw.shop_orders)


AUDIT_SIDE_OUTPUTS = {
    "null_report": null_report,
    "key_uniqueness": key_uniqueness,
    "review_duplicate_conflicts": review_duplicate_conflicts,
    "join_coverage": join_coverage,
    "order_status_distribution": order_status_distribution,
    "review_score_distribution": review_score_distribution,
    "monthly_order_counts": monthly_order_counts,
}


def audit_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full audit: writes the null, key, duplicate, coverage, distribution and monthly reports
    and returns the table summary (column names joined by ',')."""
    s = study(spark, source_dir)
    outputs = {s.path(f"audit/{name}"): (lambda job=job: job(spark, source_dir))
               for name, job in AUDIT_SIDE_OUTPUTS.items()}
    outputs[s.path("audit/table_summary")] = lambda: A.table_summary(_tables(spark, source_dir), ",")
    write_stages(outputs)
    return spark.read.parquet(s.path("audit/table_summary"))
