"""Read raw tables under their declared schemas.

Parquet files are checked column by column against the declared schema and fail on a mismatch
instead of being coerced.  CSV exports are parsed with the declared schema (headered, quoted,
multi-line only where review comments need it).  Floating NaN becomes SQL NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderrisk.sources.schemas import RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw file does not carry the declared columns and types."""


def nan_to_null(column: str, dtype: T.DataType) -> Column:
    """Turn floating NaN into NULL so every aggregate treats it as missing."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(F.col(column), F.lit(None).cast(dtype)).alias(column)
    return F.col(column)


def check_schema(table: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(base_dir: str, table: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}[fmt]
    return f"{base_dir.rstrip('/')}/{table}{suffix}"


def read_raw(spark: SparkSession, base_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw table under its declared schema, columns in declared order, NaN as NULL."""
    declared = RAW_SCHEMAS[table]
    path = table_path(base_dir, table, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(table, df.schema, declared)
    elif fmt == "csv":
        df = (spark.read.schema(declared)
              .option("header", True).option("escape", '"')
              .option("multiLine", table == "order_reviews")
              .option("mode", "FAILFAST")
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
              .csv(path))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df.select(*[nan_to_null(f.name, f.dataType) for f in declared.fields])


class RawTables:
    """Lazy accessor for the nine raw tables of one folder; each is read under its declared schema."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark, self.base_dir, self.fmt = spark, base_dir, fmt

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_SCHEMAS:
            raise KeyError(table)
        return read_raw(self.spark, self.base_dir, table, self.fmt)

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(table) from exc

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_TABLES}
