"""Raw-table reading: strict schema check and NaN as NULL."""

from __future__ import annotations

import tempfile

import pytest
from orderrisk.sources.raw import SchemaMismatch, read_raw


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="raw-test-")
    bad = spark.createDataFrame([("a", 1)], "product_category_name string, product_category_name_english int")
    bad.write.parquet(f"{folder}/category_translation.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, folder, "category_translation")


def test_nan_becomes_null(spark):
    folder = tempfile.mkdtemp(prefix="raw-test-")
    df = spark.createDataFrame([(1, float("nan"), 2.0, "c", "S")],
                               "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                               "geolocation_city string, geolocation_state string")
    df.write.parquet(f"{folder}/geolocation.parquet")
    r = read_raw(spark, folder, "geolocation").first()
    assert r["geolocation_lat"] is None and r["geolocation_lng"] == 2.0


def test_csv_reader_uses_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="raw-test-")
    with open(f"{folder}/category_translation.csv", "w") as fh:
        fh.write("product_category_name,product_category_name_english\nbeleza_saude,health_beauty\n")
    r = read_raw(spark, folder, "category_translation", fmt="csv").first()
    assert r["product_category_name_english"] == "health_beauty"
