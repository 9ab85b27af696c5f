"""Model preparation fitted on the train split: leakage audit, imputation, rare-level collapse,
one-hot indicators, scaling and class weights.

The fitted preparation is expressed as one ``SQLTransformer`` statement (plain Spark SQL
expressions with the learned constants inlined), so it is a built-in, saveable pipeline stage:
a saved ``PipelineModel`` re-applies exactly the train-fitted statistics to new orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.functions.ranking import column_quantiles
from orderrisk.operators.features import CATEGORICAL, IN_FEATURES, POST_OUTCOME, PRE_FEATURES

SCENARIOS: dict[str, tuple[tuple[str, ...], str]] = {
    "S1": (PRE_FEATURES, "target_broad"),
    "S2": (PRE_FEATURES + IN_FEATURES, "target_broad"),
    "S3": (PRE_FEATURES + IN_FEATURES, "target_severe"),
}
PRIMARY = "S2"
ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date")
REVIEW_FIELDS = ("review_score", "review_comment_title", "review_comment_message", "review_creation_date",
                 "review_answer_timestamp")
BLACKLIST: tuple[str, ...] = (
    ("order_id", "split", "target_broad", "target_severe") + POST_OUTCOME + ORDER_TIMESTAMPS + REVIEW_FIELDS
    + ("customer_id", "customer_unique_id", "seller_id", "seller_rep_id"))
UNKNOWN_LEVEL = "Unknown"
OTHER_LEVEL = "Other"
TOP_LEVELS = 15


class LeakageError(AssertionError):
    """A blacklisted column is among a model's inputs."""


def scenario_inputs(scenario: str) -> tuple[str, ...]:
    return SCENARIOS[scenario][0]


def numeric_inputs(inputs: Sequence[str]) -> list[str]:
    return [c for c in inputs if c not in CATEGORICAL]


def categorical_inputs(inputs: Sequence[str]) -> list[str]:
    return [c for c in inputs if c in CATEGORICAL]


def leakage_rows(scenarios: dict[str, Sequence[str]], blacklist: Sequence[str] = BLACKLIST) -> list[tuple]:
    black = set(blacklist)
    return [(s, c, c in black) for s, cols in scenarios.items() for c in cols]


def assert_no_leakage(inputs: Sequence[str], blacklist: Sequence[str] = BLACKLIST, name: str = "") -> None:
    bad = [c for c in inputs if c in set(blacklist)]
    if bad:
        raise LeakageError(f"blacklisted model inputs {name}: {', '.join(bad)}")


def scenario_frame(features: DataFrame, scenario: str) -> DataFrame:
    """Rows of one scenario with a label: input count and how many inputs are null."""
    inputs, target = SCENARIOS[scenario]
    assert_no_leakage(inputs, name=scenario)
    nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in inputs), F.lit(0))
    return features.where(F.col(target).isNotNull()).select(
        F.lit(scenario).alias("scenario"), "order_id", "split", F.col(target).cast("int").alias("label"),
        F.lit(len(inputs)).cast("int").alias("n_inputs"), nulls.cast("int").alias("n_null_inputs"))


def imputation_medians(features: DataFrame, columns: Sequence[str], split: str = "train") -> DataFrame:
    """Exact median of each column's non-null rows of ``split``; 0 when all are null."""
    rows = features.where(F.col("split") == split) if split else features
    q = column_quantiles(rows, columns, {"median": 0.5})
    names = features.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _o int")
    return names.join(q, "column", "left").select(
        "column", F.coalesce(F.col("median"), F.lit(0.0)).alias("median"), "_o").orderBy("_o").drop("_o")


def kept_levels(features: DataFrame, columns: Sequence[str], top_n: int = TOP_LEVELS, split: str = "train") -> DataFrame:
    """The ``top_n`` most frequent train levels per categorical column (NULL as ``Unknown``)."""
    rows = features.where(F.col("split") == split)
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(UNKNOWN_LEVEL)).alias("level"))
        for c in columns])).alias("_kv")).select("_kv.column", "_kv.level")
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).cast("long").alias("n_train"))
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy(F.col("n_train").desc(), F.col("level"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)


def scaling_statistics(features: DataFrame, columns: Sequence[str], medians: dict[str, float],
                       split: str = "train") -> DataFrame:
    """Mean and population deviation of imputed train values; a deviation of 0 becomes 1."""
    rows = features.where(F.col("split") == split)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))).alias(c) for c in columns]
    f = rows.select(*filled)
    g = f.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns])
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"),
                 F.when(F.col(f"s_{c}") == 0, 1.0).otherwise(F.col(f"s_{c}")).alias("std")) for c in columns
    ])).alias("_kv")).select("_kv.column", "_kv.mean", "_kv.std")


def class_weights(features: DataFrame, targets: Sequence[str] = ("target_broad", "target_severe"),
                  split: str = "train") -> DataFrame:
    """Balanced weight ``rows / (2 * n_label)`` per target and label over ``split``."""
    rows = features.where(F.col("split") == split)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for t in targets:
        aggs += [F.count_if(F.col(t) == 0).alias(f"{t}_0"), F.count_if(F.col(t) == 1).alias(f"{t}_1")]
    g = rows.agg(*aggs)
    return g.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.lit(lbl).alias("label"), F.col(f"{t}_{lbl}").cast("long").alias("n"),
                 F.when(F.col(f"{t}_{lbl}") > 0, F.col("_n") / (2.0 * F.col(f"{t}_{lbl}"))).alias("weight"))
        for t in targets for lbl in (0, 1)])).alias("_kv")).select("_kv.*")


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Preparation:
    """Train-fitted preparation of one input set, as SQL expressions over the feature table."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    levels: dict[str, list[str]]
    scale: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}_{lv}" for lv in self.levels[c]] + [f"{c}_{OTHER_LEVEL}"]
        return names

    def expressions(self, scaled: bool = False) -> list[str]:
        out = []
        for c in self.numeric:
            e = f"coalesce(CAST(`{c}` AS DOUBLE), {float(self.medians[c])!r})"
            if scaled:
                m, s = self.scale[c]
                e = f"(({e}) - {float(m)!r}) / {float(s)!r}"
            out.append(e)
        for c in self.categorical:
            lvl = f"coalesce(`{c}`, {_sql_str(UNKNOWN_LEVEL)})"
            kept = self.levels[c]
            out += [f"CASE WHEN {lvl} = {_sql_str(v)} THEN 1.0 ELSE 0.0 END" for v in kept]
            inside = ", ".join(_sql_str(v) for v in kept) or _sql_str("")
            out.append(f"CASE WHEN {lvl} IN ({inside}) THEN 0.0 ELSE 1.0 END")
        return out

    def input_columns(self) -> list[str]:
        return [f"_x{i}" for i in range(len(self.feature_names))]

    def transformer(self, scaled: bool = False) -> SQLTransformer:
        cols = ", ".join(f"{e} AS {n}" for e, n in zip(self.expressions(scaled), self.input_columns()))
        return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def fit_preparation(features: DataFrame, inputs: Sequence[str], with_scaling: bool = True,
                    top_n: int = TOP_LEVELS) -> Preparation:
    """Learn medians, kept levels and (optionally) scaling from train rows only."""
    assert_no_leakage(inputs)
    num, cat = numeric_inputs(inputs), categorical_inputs(inputs)
    medians = {r["column"]: float(r["median"]) for r in imputation_medians(features, num).collect()}
    levels = {c: [] for c in cat}
    if cat:
        for r in kept_levels(features, cat, top_n).orderBy("column", "rank").collect():
            levels[r["column"]].append(r["level"])
    prep = Preparation(num, cat, medians, levels)
    if with_scaling and num:
        prep.scale = {r["column"]: (float(r["mean"]), float(r["std"]))
                      for r in scaling_statistics(features, num, medians).collect()}
    return prep


def design_matrix(features: DataFrame, prep: Preparation) -> DataFrame:
    """Long form of the unscaled prepared inputs: one row per order and input."""
    exprs = prep.expressions(scaled=False)
    return features.select("order_id", "split", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.expr(e).alias("value"))
        for n, e in zip(prep.feature_names, exprs)])).alias("_kv")).select("order_id", "split", "_kv.feature",
                                                                           "_kv.value")
