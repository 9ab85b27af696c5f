"""Tuning fallbacks, verdict signs and clipped measures on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderrisk.functions.ranking import exact_quantiles
from orderrisk.operators import evaluate as E
from orderrisk.plans.cohort_jobs import latest_review


def test_better_tuned_model_gets_the_better_verdict(spark):
    rows = spark.range(400).select(
        F.lit("S2").alias("scenario"), F.col("id").cast("string").alias("order_id"), F.lit("test").alias("split"),
        (F.col("id") % 4 == 0).cast("int").alias("label"), "id")
    good = rows.withColumn("model", F.lit("boosted_tuned")).withColumn("score", F.col("label") * 0.5 + (F.col("id") % 7) / 20)
    poor = rows.withColumn("model", F.lit("boosted_default")).withColumn("score", (F.col("id") % 13) / 13)
    pairs = E.compare_models(good.unionByName(poor), base_model="boosted_tuned", tree_models=("boosted_default",))
    for rule in ("tuning", "fair"):
        assert E.gain_verdict(pairs, rule).first()["verdict"] == "substantive"


def test_quantiles_with_one_value_in_most_rows(spark):
    rows = spark.range(1000).select(F.lit(1).alias("g"), F.when(F.col("id") < 900, 5.0).otherwise(F.col("id") * 1.0).alias("x"))
    got = exact_quantiles(rows, ["g"], "x", {"low": 0.1, "median": 0.5, "high": 0.95}).first()
    assert (got["low"], got["median"], got["high"]) == (5.0, 5.0, 949.05)


def test_changed_input_changes_the_result(spark, sf001, tmp_path):
    reviews = spark.read.parquet(f"{sf001}/order_reviews.parquet")
    folder = tmp_path / "source"
    reviews.limit(20).write.parquet(f"{folder}/order_reviews.parquet")
    few = latest_review(spark, str(folder)).count()
    reviews.write.mode("overwrite").parquet(f"{folder}/order_reviews.parquet")
    assert few <= 20 < latest_review(spark, str(folder)).count()
