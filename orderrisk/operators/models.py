"""Risk models on the prepared inputs: baseline, logistic regression, random forest, boosted trees.

Every model is a Spark ML pipeline: the train-fitted preparation statement (``SQLTransformer``), a
``VectorAssembler`` and the model, which for boosted trees comes from ``operators.boosting``.  Class balance enters as a
row weight ``n / (2 * n_class)`` over the train rows.  Scores are the positive-class probability.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.operators import boosting as B
from orderrisk.operators.prepare import SCENARIOS, Preparation, assert_no_leakage, fit_preparation
from orderrisk.session import workspace

SEED = 42
LOGISTIC_C = 0.1
LOGISTIC_MAX_ITER = 2000
FOREST_TREES, FOREST_DEPTH = 300, 8
BOOSTED_DEFAULTS = {
    "n_rounds": 500, "learning_rate": 0.05, "max_depth": 6, "num_leaves": 31,
    "min_child_samples": 20, "subsample": 1.0, "colsample": 1.0,
}
# Training rows of one partition; a few dozen inputs make this some ten megabytes.
FIT_ROWS = 50_000
MODEL_NAMES = ("dummy", "logistic", "random_forest", "boosted")


@dataclass
class FittedModel:
    scenario: str
    name: str
    pipeline: PipelineModel
    prep: Preparation
    rounds_fitted: int | None = None  # of boosted trees; early stopping may keep fewer

    @property
    def feature_names(self) -> list[str]:
        return self.prep.feature_names


def weighted_rows(features: DataFrame, target: str, split: str = "train") -> tuple[DataFrame, int, float]:
    """Rows of ``split`` with ``label`` and a balanced ``weight``; also their number and the weight total."""
    rows = features.where(F.col("split") == split).withColumn("label", F.col(target).cast("double"))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p")).first()
    n, p = int(counts["n"]), int(counts["p"])
    w1 = n / (2.0 * p) if p else 0.0
    w0 = n / (2.0 * (n - p)) if n - p else 0.0
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0)))
    return weighted, n, w1 * p + w0 * (n - p)


@dataclass
class BoostedInput:
    """Prepared rows for boosted trees, how their inputs are cut into bins, and the number of shards they need."""

    rows: DataFrame
    bins: B.Bins
    shards: int

    def fit(self, settings: dict | None, patience: int | None, path: str, seed: int = SEED) -> DataFrame:
        """Fit with ``settings`` over the defaults; the result (see ``boosting.FITTED``) is stored under ``path``."""
        fitted = B.fit_boosted_trees(self.rows, self.bins, {**BOOSTED_DEFAULTS, **(settings or {})}, patience, seed, self.shards)
        fitted.write.mode("overwrite").parquet(path)
        return fitted.sparkSession.read.parquet(path)


def boosted_input(features: DataFrame, prep: Preparation, target: str, train_splits: tuple[str, ...] = ("train",),
                  held_splits: tuple[str, ...] = ()) -> BoostedInput:
    """Rows of ``train_splits`` with balanced weights, and of ``held_splits``, which only watch the fit."""
    x = F.array(*[F.expr(e) for e in prep.expressions()]).alias("x")
    train, n, _ = weighted_rows(features.where(F.col("split").isin(*train_splits)).withColumn("split", F.lit("train")), target)
    rows = train.select(F.col("order_id").alias("key"), x, "label", "weight", F.lit(False).alias("held"))
    if held_splits:
        held = features.where(F.col("split").isin(*held_splits))
        rows = rows.unionByName(held.select(F.col("order_id").alias("key"), x, F.col(target).cast("double").alias("label"),
                                            F.lit(1.0).alias("weight"), F.lit(True).alias("held")))
    at, groups = len(prep.numeric), []
    for column in prep.categorical:
        groups.append((at, at + len(prep.levels[column]) + 1))
        at = groups[-1][1]
    return BoostedInput(rows, B.fit_bins(rows.where("not held"), len(prep.numeric), groups), -(-n // B.SHARD_ROWS) or 1)


def estimator(kind: str, sum_weights: float, params: dict | None = None, seed: int = SEED) -> Estimator:
    if kind == "logistic":
        c = float((params or {}).get("C", LOGISTIC_C))
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=1.0 / (c * sum_weights), elasticNetParam=0.0, standardization=False,
                                  maxIter=int((params or {}).get("max_iter", LOGISTIC_MAX_ITER)), tol=1e-6,
                                  family="binomial")
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", seed=seed,
                                      numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, featureSubsetStrategy="sqrt",
                                      cacheNodeIds=True, checkpointInterval=10)
    raise ValueError(f"unknown model kind {kind!r}")


def fit_model(features: DataFrame, scenario: str, kind: str, params: dict | None = None,
              inputs: tuple[str, ...] | None = None, train_splits: tuple[str, ...] = ("train",),
              seed: int = SEED, name: str | None = None, patience: int | None = None) -> FittedModel:
    """Fit one model of one scenario on the train split (preparation fitted on train only).

    With ``patience``, boosted trees stop once the log-loss of validation rows has not fallen for that many rounds, and
    keep the best round.
    """
    default_inputs, target = SCENARIOS[scenario]
    inputs = inputs or default_inputs
    assert_no_leakage(inputs, name=scenario)
    prep = fit_preparation(features, inputs, with_scaling=(kind == "logistic"))
    steps = [prep.transformer(scaled=(kind == "logistic")),
             VectorAssembler(inputCols=prep.input_columns(), outputCol="features", handleInvalid="error")]
    if kind == "boosted":
        spark = features.sparkSession
        path = f"{workspace(spark)}/boosted/{uuid.uuid4().hex}"
        data = boosted_input(features, prep, target, train_splits, ("validation",) if patience else ())
        fitted = data.fit(params, patience, f"{path}/fitted", seed)
        model = B.as_spark_model(fitted, len(prep.feature_names), path)
        rounds = fitted.where("rounds is not null").first()["rounds"]
        return FittedModel(scenario, name or kind, PipelineModel(stages=[*steps, model]), prep, rounds)
    rows = features.where(F.col("split").isin(*train_splits)).withColumn("split", F.lit("train"))
    train, n, sum_w = weighted_rows(rows, target)
    # Samples and bins depend on how rows are laid out, so the same rows always get the same layout.
    train = train.repartition(-(-n // FIT_ROWS) or 1, "order_id").sortWithinPartitions("order_id")
    return FittedModel(scenario, name or kind, Pipeline(stages=[*steps, estimator(kind, sum_w, params, seed)]).fit(train), prep)


def score_orders(model: PipelineModel, features: DataFrame, scenario: str, name: str,
                 splits: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """Positive-class probability for the orders of ``splits``, as score-table rows."""
    target = SCENARIOS[scenario][1]
    rows = features.where(F.col("split").isin(*splits))
    out = model.transform(rows)
    return out.select(F.lit(scenario).alias("scenario"), F.lit(name).alias("model"), "order_id", "split",
                      F.col(target).cast("int").alias("label"),
                      vector_to_array("probability")[1].cast("double").alias("score"))


def explain_logistic_scores(fitted: FittedModel, features: DataFrame, split: str = "test") -> DataFrame:
    """(order_id, feature, contribution, score, rank): what each input moves an order's log-odds from an average train order.

    A contribution is coefficient times (prepared value - its mean over train rows), summed over a text column's
    indicators. Rank 1 has the highest one; ties go by name. Ranks are made within each row, without a shuffle.
    """
    prep, columns = fitted.prep, fitted.prep.input_columns()
    prepared = fitted.pipeline.stages[0].transform(features.where(F.col("split") == "train"))
    means = prepared.agg(*[F.avg(c).alias(c) for c in columns]).first()
    owners = [*prep.numeric, *(c for c in prep.categorical for _ in range(len(prep.levels[c]) + 1))]
    moved: dict[str, F.Column] = {}
    for owner, column, weight in zip(owners, columns, fitted.pipeline.stages[-1].coefficients.toArray().tolist()):
        part = F.lit(weight) * (F.col(column) - F.lit(means[column]))
        moved[owner] = moved[owner] + part if owner in moved else part
    # Negated, so that the ascending order of structs puts the highest first and equal ones by name.
    ranked = F.array_sort(F.array(*[F.struct((-c).alias("down"), F.lit(name).alias("feature")) for name, c in moved.items()]))
    rows = fitted.pipeline.transform(features.where(F.col("split") == split))
    return rows.select("order_id", vector_to_array("probability")[1].alias("score"), F.posexplode(ranked).alias("at", "of")).select(
        "order_id", "of.feature", (-F.col("of.down")).alias("contribution"), "score", (F.col("at") + 1).alias("rank"))


def uniform_draw(seed: int, *cols) -> F.Column:
    """A repeatable uniform number in [0, 1) from a 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def dummy_scores(features: DataFrame, scenarios: tuple[str, ...] = ("S1", "S2", "S3"), seed: int = SEED,
                 splits: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """A random 0 or 1 per order at the train positive rate of each scenario's target."""
    parts = []
    for s in scenarios:
        target = SCENARIOS[s][1]
        rate = features.where(F.col("split") == "train").agg(F.avg(target)).first()[0] or 0.0
        rows = features.where(F.col("split").isin(*splits))
        draw = uniform_draw(seed, F.lit(s), F.col("order_id"))
        parts.append(rows.select(F.lit(s).alias("scenario"), F.lit("dummy").alias("model"), "order_id", "split",
                                 F.col(target).cast("int").alias("label"),
                                 F.when(draw < F.lit(float(rate)), 1.0).otherwise(0.0).alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logistic_coefficients(fitted: FittedModel) -> list[tuple[str, float]]:
    lr = fitted.pipeline.stages[-1]
    return list(zip(fitted.feature_names, [float(v) for v in lr.coefficients.toArray()]))


def top_coefficients(spark, fitted: FittedModel, n: int = 20) -> DataFrame:
    rows = sorted(logistic_coefficients(fitted), key=lambda kv: (-abs(kv[1]), kv[0]))[:n]
    return spark.createDataFrame([(f, c, i + 1) for i, (f, c) in enumerate(rows)],
                                 "feature string, coefficient double, rank int")
