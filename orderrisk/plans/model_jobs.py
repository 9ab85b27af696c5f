"""Model jobs: preparation statistics, the four risk models per scenario, their evaluation and use.

Fits are independent Spark ML jobs, so the scenario x model grid is submitted from a small
thread pool; each fit's own work is distributed by Spark.  Fitted pipelines are saved in the
workspace and every score table is stored once, so later evaluations only query it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.operators import evaluate as E
from orderrisk.operators import models as M
from orderrisk.operators import prepare as P
from orderrisk.plans.study import Study, study
from orderrisk.sources.stages import write_json_object, write_stage

FIT_PARALLELISM = 4
SCENARIO_NAMES = ("S1", "S2", "S3")


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return study(spark, source_dir).features()


# -- preparation ------------------------------------------------------------------------------
def leakage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column that the fitted logistic pipelines take in, checked against the blacklist; raises if one is on it."""
    s = study(spark, source_dir)
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        fits = list(pool.map(lambda scenario: fitted_model(s, scenario, "logistic").prep, SCENARIO_NAMES))
    scen = {name: [*prep.numeric, *prep.categorical] for name, prep in zip(SCENARIO_NAMES, fits)}
    rows = P.leakage_rows(scen)
    if any(b for _, _, b in rows):
        raise P.LeakageError("blacklisted model inputs: " + ", ".join(f"{s}.{c}" for s, c, b in rows if b))
    return spark.createDataFrame(rows, "scenario string, column string, blacklisted boolean")


def scenario_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scenario, the labelled rows with their input count and null inputs."""
    f = _features(spark, source_dir)
    out = None
    for s in SCENARIO_NAMES:
        part = P.scenario_frame(f, s)
        out = part if out is None else out.unionByName(part)
    return out


def imputation_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact train medians of the S2 numeric inputs (0 for an all-null column)."""
    return P.imputation_medians(_features(spark, source_dir), P.numeric_inputs(P.scenario_inputs("S2")))


def kept_category_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 most frequent train levels of each categorical input."""
    return P.kept_levels(_features(spark, source_dir), P.categorical_inputs(P.scenario_inputs("S2"))).select(
        "column", "level", "n_train", "rank")


def scaling_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train mean and population deviation of the imputed S2 numeric inputs."""
    f = _features(spark, source_dir)
    cols = P.numeric_inputs(P.scenario_inputs("S2"))
    med = {r["column"]: r["median"] for r in P.imputation_medians(f, cols).collect()}
    return P.scaling_statistics(f, cols, med)


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced class weights of both targets over the train split."""
    return P.class_weights(_features(spark, source_dir))


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared S2 inputs of every cohort order in long form (statistics from train only)."""
    f = _features(spark, source_dir)
    prep = P.fit_preparation(f, P.scenario_inputs("S2"), with_scaling=False)
    return P.design_matrix(f, prep)


# -- fitting and scoring ----------------------------------------------------------------------
def model_path(s: Study, scenario: str, name: str) -> str:
    return s.path(f"models/{scenario}_{name}")


def fitted_model(s: Study, scenario: str, kind: str) -> M.FittedModel:
    """Fit (once per state of the source) and save one scenario's model."""
    key = (scenario, kind)
    if key not in s.models:
        fm = M.fit_model(s.features(), scenario, kind)
        fm.pipeline.write().overwrite().save(model_path(s, scenario, kind))
        s.store.complete(f"models/{scenario}_{kind}")
        s.models[key] = fm
    return s.models[key]


def saved_model(s: Study, scenario: str, kind: str) -> str:
    """Path of one scenario's saved pipeline; fitted only if neither this nor an earlier process has saved it."""
    if s.store.stored(f"models/{scenario}_{kind}") is None:
        fitted_model(s, scenario, kind)
    return model_path(s, scenario, kind)


def model_scores(s: Study, kinds: tuple[str, ...], scenarios: tuple[str, ...] = SCENARIO_NAMES) -> DataFrame:
    """Validation and test scores of the requested models, stored once per model."""
    def one(task):
        scenario, kind = task
        name = f"scores/{scenario}_{kind}"
        if kind == "dummy":
            return s.store.get(name, lambda: M.dummy_scores(s.features(), (scenario,)), [])
        return s.store.get(name, lambda: M.score_orders(fitted_model(s, scenario, kind).pipeline, s.features(), scenario, kind), [])

    s.features()
    tasks = [(sc, k) for sc in scenarios for k in kinds]
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        parts = list(pool.map(one, tasks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression (C 0.1) per scenario; validation and test scores."""
    return model_scores(study(spark, source_dir), ("logistic",))


def forest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-balanced random forest (300 trees, depth 8) per scenario; validation and test scores."""
    return model_scores(study(spark, source_dir), ("random_forest",))


def boosted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-balanced boosted trees (500 rounds, rate 0.05) per scenario; validation and test scores."""
    return model_scores(study(spark, source_dir), ("boosted",))


def dummy_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random 0/1 baseline at the train positive rate per scenario."""
    return model_scores(study(spark, source_dir), ("dummy",))


def all_scores(s: Study) -> DataFrame:
    return model_scores(s, M.MODEL_NAMES)


def train_risk_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four models x three scenarios: thresholds on validation, metrics on test.

    Writes the top-k table, the nested threshold JSON and the test score table; the fitted
    pipelines are saved under the workspace's ``models`` folder.
    """
    s = study(spark, source_dir)
    leakage_audit(spark, source_dir)
    scores = all_scores(s)
    thresholds = s.store.put("thresholds_fitted", E.select_threshold(scores), [])
    metrics = s.store.put("metrics_fitted", E.classification_metrics(scores, thresholds), [])
    write_stage(E.topk_capture(scores), s.path("reports/topk_capture"), [])
    write_stage(scores.where(F.col("split") == "test"), s.path("reports/test_scores"), ["scenario", "model"])
    nested: dict[str, dict[str, float]] = {}
    for r in thresholds.collect():
        nested.setdefault(r["scenario"], {})[r["model"]] = float(r["threshold"])
    write_json_object(spark, nested, s.path("reports/thresholds.json"))
    return metrics


def top_coefficients(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The S1 logistic model's strongest signed coefficients (standardised inputs)."""
    return M.top_coefficients(spark, fitted_model(study(spark, source_dir), "S1", "logistic"), n)


def rank_orders_for_intervention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the saved S2 logistic pipeline, score test orders and rank them, highest risk first.

    Writes the capacity table for the standard review budgets.
    """
    s = study(spark, source_dir)
    reloaded = PipelineModel.load(saved_model(s, "S2", "logistic"))
    scores = M.score_orders(reloaded, s.features(), "S2", "logistic", splits=("test",))
    ranked = E.ranked_orders(scores)
    out = ranked.select("order_id", "score", F.col("rank").cast("long").alias("risk_rank"),
                        (F.col("rank") / F.col("n")).alias("rank_share"))
    write_stage(E.capacity_table(scores), s.path("reports/capacity_table"), [])
    return out


def test_scenario_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """DeLong tests of S1 against S2 per model and of logistic against tree models within S2."""
    s = study(spark, source_dir)
    scores = model_scores(s, ("logistic", "random_forest", "boosted"), ("S1", "S2"))
    named = F.when(F.col("model_A") == F.col("model_B"), F.col("comparison")).otherwise(F.concat(F.lit("S2 "), "comparison"))
    rows = E.compare_models(scores).withColumn("comparison", named)
    stored = s.store.put("scenario_significance", rows, [])
    write_stage(E.significance_verdict(stored), s.path("reports/scenario_significance_verdict"), [])
    return stored


def analyse_model_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag the S2 logistic model's test orders TP/FN/FP/TN and write every error table beside it."""
    from orderrisk.operators import errors as R
    from orderrisk.plans.error_jobs import tagged_errors
    s = study(spark, source_dir)
    scores = model_scores(s, ("logistic",), ("S2",))
    tagged = s.store.put("errors_tagged_logistic", tagged_errors(spark, source_dir, scores, "S2", "logistic"), [])
    tables = {
        "confusion_matrix": R.confusion_matrix, "error_score_mix": R.error_score_mix,
        "error_lateness": R.error_lateness, "miss_rate_by_category": R.miss_rate_by_category,
        "miss_rate_by_state": R.miss_rate_by_state, "error_profile": R.error_profile,
        "error_score_quantiles": R.error_score_quantiles, "error_score_histogram": R.error_score_histogram,
        "error_summary": R.error_summary,
    }
    for name, op in tables.items():
        write_stage(op(tagged), s.path(f"errors/{name}"), [])
    return tagged.select("order_id", "label", "score", "error_type", "review_score", "estimation_error", "is_late",
                         "top_category", "customer_state")
