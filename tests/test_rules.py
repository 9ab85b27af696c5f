"""Hand-checkable cases of cohort, feature, history, preparation, scorecard and segment rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderrisk.operators import cohort as C
from orderrisk.operators import features as Fe
from orderrisk.operators import prepare as P
from orderrisk.operators import scorecard as O
from orderrisk.operators import segments as K

TS = dt.datetime


def test_latest_review_prefers_later_answer(spark):
    # Made-up reviews of one order for the test.
    rows = [("r1", "o1", 5, None, None, TS(2018, 1, 2), TS(2018, 1, 2, 9)),
            ("r2", "o1", 2, None, None, TS(2018, 1, 2), TS(2018, 1, 2, 10)),
            ("r3", "o1", 1, None, None, TS(2018, 1, 2), None),
            ("r2", "o1", 2, None, None, TS(2018, 1, 2), TS(2018, 1, 2, 10))]
    schema = ("review_id string, order_id string, review_score int, review_comment_title string, "
              "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    out = C.latest_review(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0]["review_score"] == 2


def test_split_bounds(spark):
    df = spark.createDataFrame([(TS(2017, 11, 30, 23, 59, 59),), (TS(2017, 12, 1),), (TS(2018, 9, 1),)],
                               "order_purchase_timestamp timestamp_ntz")
    got = [r[0] for r in df.select(C.split_column()).collect()]
    assert got == ["train", "validation", None]


def test_item_rollup_uses_largest_line_number(spark):
    items = spark.createDataFrame([("o", 1, "p", "s", 10.0, 1.0), ("o", 3, "p", "s", 20.0, 2.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")
    products = spark.createDataFrame([("p", None, None, 1.0, None, 2.0)],
                                     "product_id string, product_category_name string, product_weight_g double, "
                                     "product_length_cm double, product_height_cm double, product_width_cm double")
    r = Fe.item_rollup(Fe.enrich_items(items, products)).first()
    assert r["n_items"] == 3 and r["weight_sum"] == 0.0 and r["volume_sum"] == 0.0


def test_representative_item_is_highest_single_price(spark):
    items = spark.createDataFrame([("o", 1, "p", "A", 60.0, 1.0), ("o", 2, "p", "A", 60.0, 1.0), ("o", 3, "p", "B", 100.0, 1.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double")
    products = spark.createDataFrame([], "product_id string, product_category_name string, product_weight_g double, "
                                         "product_length_cm double, product_height_cm double, product_width_cm double")
    assert Fe.item_rollup(Fe.enrich_items(items, products)).first()["seller_rep_id"] == "B"


def test_payment_mode_tie_is_alphabetical(spark):
    pay = spark.createDataFrame([("o", 1, "voucher", 1, 1.0), ("o", 2, "boleto", 1, 1.0)],
                                "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")
    assert Fe.payment_rollup(pay).first()["payment_type_main"] == "boleto"


def test_haversine_and_lateness(spark):
    from orderrisk.functions.columns import haversine_km
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, None, 0.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111.1949, abs=1e-4) and got[1] is None
    orders = spark.createDataFrame([(TS(2018, 1, 1), TS(2018, 1, 11, 12), TS(2018, 1, 11)),
                                    (TS(2018, 1, 1), None, TS(2018, 1, 11))],
                                   "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                                   "order_estimated_delivery_date timestamp_ntz")
    out = Fe.delivery_outcomes(orders.withColumn("order_delivered_carrier_date", F.lit(None).cast("timestamp_ntz"))).collect()
    assert (out[0]["is_late"], out[0]["estimation_error"]) == (1, 0.5)
    assert (out[1]["is_late"], out[1]["estimation_error"]) == (0, None)


def test_class_weights_and_leakage(spark):
    df = spark.createDataFrame([("train", 1, 1), ("train", 0, 0), ("train", 0, 0), ("train", 0, 0)],
                               "split string, target_broad int, target_severe int")
    w = {(r["target"], r["label"]): r["weight"] for r in P.class_weights(df).collect()}
    assert w[("target_broad", 1)] == pytest.approx(2.0) and w[("target_broad", 0)] == pytest.approx(2 / 3)
    with pytest.raises(P.LeakageError):
        P.assert_no_leakage(["price_sum", "is_late"])


def _scorecard_row(spark, **kw):
    cols = {"order_id": "o", "carrier_pickup_lag_hrs": None, "approval_lag_hrs": None, "estimated_delivery_days": None,
            "weight_sum": None, "freight_sum": None, "same_state": None, "top_category": None}
    cols.update(kw)
    schema = ("order_id string, carrier_pickup_lag_hrs double, approval_lag_hrs double, estimated_delivery_days double, "
              "weight_sum double, freight_sum double, same_state int, top_category string")
    return spark.createDataFrame([tuple(cols.values())], schema)


def test_scorecard_examples(spark):
    r = O.rule_scorecard(_scorecard_row(spark, carrier_pickup_lag_hrs=48.0, approval_lag_hrs=2.0,
                                        estimated_delivery_days=23.0, weight_sum=1000.0, freight_sum=20.0,
                                        same_state=1, top_category="office_furniture")).first()
    assert (r["points"], r["probability"], r["risk_level"]) == (23, 0.22, "low")
    r = O.rule_scorecard(_scorecard_row(spark, carrier_pickup_lag_hrs=200.0, approval_lag_hrs=60.0,
                                        estimated_delivery_days=30.0, weight_sum=20000.0, freight_sum=80.0,
                                        same_state=0, top_category="telephony")).first()
    assert (r["points"], r["probability"], r["risk_level"]) == (90, 0.568, "high")
    r = O.rule_scorecard(_scorecard_row(spark, top_category="books")).first()
    assert (r["points"], r["probability"], r["risk_level"]) == (0, 0.1, "low")
    reasons = O.risk_reasons(_scorecard_row(spark, top_category="books")).collect()
    assert len(reasons) == 6 and sum(x["points"] for x in reasons) == -5


def test_robust_scale_zero_iqr(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 1, 1, 1, 1, 9])], "order_id string, x double")
    got = sorted(r["x"] for r in K.robust_scale(df, ["x"]).collect())
    assert got == [0, 0, 0, 0, 0, 8]


def test_silhouette_two_blobs(spark):
    from pyspark.ml.linalg import Vectors
    rows = [("a", Vectors.dense([0.0]), 0), ("b", Vectors.dense([1.0]), 0), ("c", Vectors.dense([4.0]), 1),
            ("d", Vectors.dense([5.0]), 1)]
    df = spark.createDataFrame(rows, ["order_id", "features", "cluster"])
    assert K.silhouette(df).first()["silhouette"] == pytest.approx(0.7460, abs=1e-4)


def test_kmeans_recovers_separated_blobs(spark):
    from pyspark.ml.linalg import Vectors
    # Two made-up, well separated point clouds.
    rows = [(f"p{i}", Vectors.dense([float(i % 3) * 0.1, 0.0])) for i in range(30)]
    rows += [(f"q{i}", Vectors.dense([10.0 + float(i % 3) * 0.1, 10.0])) for i in range(30)]
    df = spark.createDataFrame(rows, ["order_id", "features"])
    seg = K.fit_segments(df, 2, restarts=3)
    got = {r["order_id"][0]: r["cluster"] for r in seg.assign(df).collect()}
    assert got == {"p": 0, "q": 1}


def test_label_segments_shares_and_cutoff(spark):
    profile = spark.createDataFrame([(0, 30, 0.30), (1, 70, 0.10), (2, 0, 0.22)],
                                    "cluster int, n_orders long, rate_broad double")
    got = {r["cluster"]: (r["label"], r["share"]) for r in K.label_segments(profile).collect()}
    assert got == {0: ("high_friction", 0.3), 1: ("standard", 0.7), 2: ("standard", 0.0)}


def test_sample_rows_cutoff_keeps_the_exact_sample(spark):
    df = spark.range(5000).select(F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"))
    df = df.unionByName(spark.createDataFrame([("",), ("o1",)], "order_id string"))
    h = F.xxhash64(F.lit(K.SEED), F.col("order_id"))
    for n in (1, 12, 37, 1000, 6000):
        want = [r["order_id"] for r in df.orderBy(h, "order_id").limit(n).collect()]
        got = [r["order_id"] for r in K.sample_rows(df, n).collect()]
        assert got == want
