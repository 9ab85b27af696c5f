"""Skew-safe running totals and exact quantiles agree with pandas, however many slices a group spans."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderrisk.functions.ranking import _quantile_ranges, exact_quantiles, running_totals, slice_by_range


@pytest.fixture(params=[1, 8])
def slices(request):
    return request.param


def _rows():
    rnd = random.Random(7)
    # One hot group holds most rows, as a skewed key would; values are made up for the test.
    return [("hot" if rnd.random() < 0.8 else rnd.choice("abc"), float(rnd.randint(0, 30)), i) for i in range(600)]


def test_running_totals_match_pandas(spark, slices):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double, id long")
    got = running_totals(df, ["g"], [F.col("x").desc(), "id"], {"cx": F.col("x")}, n_slices=slices).toPandas()
    exp = pd.DataFrame(rows, columns=["g", "x", "id"]).sort_values(["g", "x", "id"], ascending=[True, False, True])
    exp["rank"] = exp.groupby("g").cumcount() + 1
    exp["cx"] = exp.groupby("g")["x"].cumsum()
    m = exp.merge(got, on="id", suffixes=("", "_got"))
    assert (m["rank"] == m["_rank"]).all()
    assert (m["cx"] - m["cx_got"]).abs().max() < 1e-9


def test_every_row_gets_its_groups_sum(spark, slices):
    rows = _rows()
    df = spark.createDataFrame([*rows, (None, 2.0, 600), (None, 5.0, 601)], "g string, x double, id long")
    got = running_totals(df, ["g"], ["id"], {"upto": F.col("x")}, n_slices=slices, group_sums={"all": F.col("x")}).toPandas()
    sums = pd.DataFrame(rows, columns=["g", "x", "id"]).groupby("g")["x"].sum().to_dict()
    assert len(got) == 602 and all(whole == (sums[g] if g in sums else 7.0) for g, whole in zip(got["g"], got["all"]))
    assert got.groupby("g", dropna=False)["upto"].max().tolist() == got.groupby("g", dropna=False)["all"].max().tolist()


def test_exclusive_running_totals(spark, slices):
    df = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 2.0), ("s", 3, 4.0)], "g string, t int, v double")
    got = {r["t"]: r["before"] for r in running_totals(df, ["g"], ["t"], {"before": F.col("v")}, exclusive=True,
                                                            n_slices=slices).collect()}
    assert got == {1: 0.0, 2: 1.0, 3: 3.0}


def test_exact_quantiles_match_pandas(spark, slices):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double, id long")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", {"med": 0.5, "p90": 0.9, "q1": 0.25}, n_slices=slices).collect()}
    exp = pd.DataFrame(rows, columns=["g", "x", "id"]).groupby("g")["x"]
    for g, r in got.items():
        assert r["med"] == pytest.approx(exp.get_group(g).quantile(0.5))
        assert r["p90"] == pytest.approx(exp.get_group(g).quantile(0.9))
        assert r["q1"] == pytest.approx(exp.get_group(g).quantile(0.25))


def test_median_of_even_count(spark, slices):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4)], "g int, x double")
    assert exact_quantiles(df, ["g"], "x", {"m": 0.5}, n_slices=slices).first()["m"] == 2.5


def test_quantiles_sort_only_values_near_them(spark):
    rnd = random.Random(3)
    # Made up for the test: close values with far outliers, repeated values, a null group, infinities and NaN.
    rows = [("far", 1e9), ("far", -1e9), *[("far", rnd.gauss(5, 0.01)) for _ in range(3000)], *[("same", 7.0)] * 900, ("same", 8.0),
            *[(None, rnd.random()) for _ in range(1001)], *[("odd", v) for v in (float("-inf"), 1.0, 2.0, 3.0, 4.0, float("inf"), float("nan"))]]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"low": 0.05, "med": 0.5, "high": 0.9}
    ranges = _quantile_ranges(df.select("g", F.col("x").alias("_x")), ["g"], list(probs.values()), 100)
    assert ranges.where("_lo < _hi").agg(F.sum("_n")).first()[0] <= 100
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", probs, count_col="n", n_slices=4, most_sorted=100).collect()}
    assert {g: r["n"] for g, r in got.items()} == {"far": 3002, "same": 901, None: 1001, "odd": 7}
    for g in ("far", "same", None):
        exp = pd.Series([x for at, x in rows if at == g])
        assert [got[g][name] for name in probs] == pytest.approx([exp.quantile(p) for p in probs.values()], rel=1e-12)
    assert got["odd"]["med"] == 3.0


def test_hot_group_spans_slices(spark):
    rows = spark.range(8000).select(F.when(F.col("id") % 10 < 9, "hot").otherwise("cold").alias("g"), "id")
    sizes = [r["count"] for r in slice_by_range(rows, ["g"], ["id"], 8).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000


def test_groups_may_be_null_or_absent(spark):
    rows = spark.createDataFrame([(None, i) for i in range(50)] + [("a", i) for i in range(5)], "g string, id int")
    ranked = running_totals(rows, ["g"], ["id"], n_slices=8).collect()
    assert len(ranked) == 55 and all(r["_rank"] == r["id"] + 1 for r in ranked)
    assert [r["_rank"] for r in running_totals(rows.where("g is null"), [], ["id"], n_slices=4).orderBy("id").collect()] == list(range(1, 51))
    assert running_totals(rows.limit(0), ["g"], ["id"]).count() == 0
