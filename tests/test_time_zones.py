"""Splits and durations must not depend on the session's time zone."""

from __future__ import annotations

import pytest

from orderrisk.functions.columns import days_between
from orderrisk.operators.cohort import temporal_split


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Sao_Paulo"])
def test_splits_and_durations_are_the_same_everywhere(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("SELECT timestamp_ntz'2017-12-01 00:30:00' AS order_purchase_timestamp, "
                         "timestamp_ntz'2017-10-10 00:00:00' AS a, timestamp_ntz'2017-10-15 00:00:00' AS b")
        got = temporal_split(rows).withColumn("days", days_between("a", "b")).first()
        assert (got["split"], got["days"]) == ("validation", 5.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
