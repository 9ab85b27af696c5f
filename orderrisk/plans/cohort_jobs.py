"""Labelled-cohort jobs: latest reviews, cohort, its summaries and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderrisk.operators import audit as A
from orderrisk.operators import cohort as C
from orderrisk.plans.study import study
from orderrisk.sources.stages import write_stage


def latest_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest review of every reviewed order."""
    return study(spark, source_dir).latest_reviews()


def build_labelled_cohort(spark: SparkSession, source_dir: str, strict: bool = True) -> DataFrame:
    """Delivered, reviewed orders of the study period with targets and split.

    The cohort is checked before it is kept (strict mode raises on any failed check), stored
    partitioned by split, and its split and dataset summaries are written beside it.
    """
    s = study(spark, source_dir)
    kept = C.exclude_periods(C.filter_status(s.raw.shop_orders.select(*C.ORDER_COLUMNS)))
    candidate = C.temporal_split(C.label_targets(C.attach_review(kept, s.latest_reviews()))).select(
        *C.COHORT_COLUMNS)
    checks = C.validate_cohort(candidate)
    if strict:
        C.assert_valid(checks)
    cohort = s.store.put("cohort", candidate)
    write_stage(C.split_summary(cohort), s.path("cohort_reports/split_summary"), partition_by=[])
    write_stage(C.dataset_summary(cohort), s.path("cohort_reports/dataset_summary"), partition_by=[])
    write_stage(checks, s.path("cohort_reports/validate_cohort"), partition_by=[])
    return cohort


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per split: size, positive rates and purchase time range."""
    return C.split_summary(study(spark, source_dir).cohort())


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the labelled cohort."""
    return C.dataset_summary(study(spark, source_dir).cohort())


def validate_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three cohort invariants as check/passed rows."""
    return C.validate_cohort(study(spark, source_dir).cohort())


def monthly_split_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order counts outside the excluded periods, tagged with their split."""
    return C.monthly_split_volume(A.monthly_counts(study(spark, source_dir).raw.shop_orders))
