"""Skew-safe ranks, running totals and exact quantiles.

A plain ``Window.partitionBy(group).orderBy(x)`` sends a whole group to one task, and Spark's
exact ``percentile`` keeps a whole group's values in one buffer.  Both break when one group holds
a large share of all rows (one score table per model, one hot zip prefix, one big seller).

Here rows are range-partitioned on ``(group, order)`` into slices, so a hot group spans many
slices.  Each slice is ranked locally, and the totals of a group's earlier slices give the rows of
its later ones their offset; offset + local value is the exact global result.  The sliced table is
checkpointed so the slice assignment is fixed even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderrisk.session import ensure_checkpoint_dir

# Values that exact quantiles sort at most, unless so many lie next to a quantile.
SORTED_VALUES = 2_000_000
QUANTILE_BINS, MAX_NARROWINGS = 32, 6


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.withColumnsRenamed({k: f"_rk_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    return left.join(r, same, how).drop(*[f"_rk_{k}" for k in keys])


def slice_by_range(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column],
                   n_slices: int | None = None) -> DataFrame:
    """Add ``_slice``: contiguous ranges of (group, order), with a fixed assignment."""
    ensure_checkpoint_dir(df.sparkSession)
    n = n_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *[F.col(g) for g in group_cols], *[_c(o) for o in order])
            .withColumn("_slice", F.spark_partition_id()).checkpoint())


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column],
                   sums: Mapping[str, Column] | None = None, rank_col: str | None = "_rank",
                   n_slices: int | None = None, exclusive: bool = False,
                   group_sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group in ``order``: 1-based row rank, running sums of ``sums`` and the whole group's ``group_sums``.

    Running sums include the current row, or only earlier rows (0 for the first) with ``exclusive``.

    ``order`` must be a total order within each group when the rank is used (end it with a key).
    """
    sums = dict(sums or {})
    running = {f"_v{i}": e for i, e in enumerate(sums.values())} | ({"_one": F.lit(1).cast("long")} if rank_col else {})
    whole = {f"_g{i}": e for i, e in enumerate((group_sums or {}).values())}
    values = running | whole
    sliced = slice_by_range(df.withColumns(values), group_cols, order, n_slices)
    part = [*group_cols, "_slice"]
    totals = sliced.groupBy(*part).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Slices are contiguous, so only the groups that a slice begins or ends with can have rows in other ones:
    # there are never more than two such rows for each slice.
    group = Window.partitionBy(*group_cols)
    offsets = (totals.select(*part, F.count("*").over(group).alias("_slices"),
                             *[F.sum(v).over(earlier).alias(f"{v}_before") for v in running],
                             *[F.sum(v).over(group).alias(f"{v}_group") for v in whole])
               .where("_slices > 1").drop("_slices"))
    in_order = Window.partitionBy(*part).orderBy(*[_c(o) for o in order])

    def total(value: str, last: int) -> Column:
        local = F.sum(value).over(in_order.rowsBetween(Window.unboundedPreceding, last))
        return F.coalesce(local, F.lit(0)) + F.coalesce(F.col(f"{value}_before"), F.lit(0))

    new = {name: total(f"_v{i}", -1 if exclusive else Window.currentRow) for i, name in enumerate(sums)}
    if rank_col:
        new[rank_col] = total("_one", Window.currentRow)
    for name, value in zip(group_sums or {}, whole):
        new[name] = F.coalesce(F.col(f"{value}_group"), F.sum(value).over(Window.partitionBy(*part)))
    return (_null_safe_join(sliced, F.broadcast(offsets), part, "left").withColumns(new)
            .drop("_slice", *values, *[f"{v}_before" for v in running], *[f"{v}_group" for v in whole]))


def _within(x: DataFrame, ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The values of ``x`` that lie in one of their group's ``ranges``, with the columns of that range."""
    r = ranges.withColumnsRenamed({k: f"_rk_{k}" for k in group_cols})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in group_cols])
    return x.join(F.broadcast(r), same & (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))).drop(*[f"_rk_{k}" for k in group_cols])


def _quantile_ranges(x: DataFrame, group_cols: Sequence[str], probs: Sequence[float], most: int) -> DataFrame:
    """Per group the ranges of values (_lo to _hi) that hold the order statistics next to ``probs``.

    _n counts the values in a range, _before the group's smaller ones and _m all of them. Ranges are cut into bins, and the
    bins without a wanted value dropped, until ``most`` values are left that may need sorting. Only counts per bin are
    held or sent for that, however many different values there are.
    """
    ensure_checkpoint_dir(x.sparkSession)
    ranges = x.groupBy(*group_cols).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_lo", "_hi", "_n", F.lit(0).cast("long").alias("_before"), F.col("_n").alias("_m")).checkpoint()
    # The highest value has a bin of its own, which also keeps infinite ranges and NaN in order.
    share = F.try_divide(F.col("_x") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    place = F.when(F.col("_x") >= F.col("_hi"), QUANTILE_BINS).otherwise(F.least(F.floor(share * QUANTILE_BINS), F.lit(QUANTILE_BINS - 1)))
    smaller = Window.partitionBy(*group_cols, "_from").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    positions = [F.lit(float(p)) * (F.col("_m") - 1) for p in probs]
    wanted = reduce(lambda a, b: a | b, [(F.col("_before") <= F.ceil(p)) & (F.col("_before") + F.col("_n") > F.floor(p)) for p in positions])
    for _ in range(MAX_NARROWINGS):
        if (ranges.where("_lo < _hi").agg(F.sum("_n")).first()[0] or 0) <= most:
            break
        bins = _within(x, ranges.drop("_n"), group_cols).withColumn("_bin", place).groupBy(
            *group_cols, F.col("_lo").alias("_from"), "_before", "_m", "_bin").agg(
            F.min("_x").alias("_lo"), F.max("_x").alias("_hi"), F.count(F.lit(1)).alias("_n"))
        ranges = bins.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_n").over(smaller), F.lit(0))).where(wanted).select(
            *ranges.columns).checkpoint()
    return ranges


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str | Column,
                    probs: Mapping[str, float], count_col: str | None = None,
                    n_slices: int | None = None, most_sorted: int = SORTED_VALUES) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    For probability p over m non-null values the result sits at 0-based position p*(m-1):
    ``lo + (hi - lo) * frac`` of the two neighbouring order statistics, as in
    ``percentile``/``quantile_cont``.  Groups without non-null values are absent.

    Of large tables, only the values near the quantiles are sorted, about ``most_sorted`` in all. ``df`` is read several times
    then, and a few numbers per group go to every task.
    """
    x = df.select(*group_cols, _c(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    ranges = _quantile_ranges(x, group_cols, list(probs.values()), most_sorted)
    # Counting equal values first keeps a value that most rows share from filling one task.
    counts = _within(x, ranges.drop("_n"), group_cols).groupBy(*group_cols, "_lo", "_before", "_m", "_x").agg(F.count(F.lit(1)).alias("_n"))
    upto = running_totals(counts, [*group_cols, "_lo"], [F.col("_x")], {"_inside": F.col("_n")}, rank_col=None, n_slices=n_slices)
    upto = upto.withColumn("_upto", F.col("_before") + F.col("_inside"))
    aggs = [F.first("_m").alias("_m")]
    for i, p in enumerate(probs.values()):
        pos = F.lit(float(p)) * (F.col("_m") - 1)
        aggs += [F.min(F.when(F.col("_upto") > F.floor(pos), F.col("_x"))).alias(f"_a{i}"),
                 F.min(F.when(F.col("_upto") > F.ceil(pos), F.col("_x"))).alias(f"_b{i}"),
                 F.first(pos - F.floor(pos)).alias(f"_f{i}")]
    outs = [F.col(g) for g in group_cols]
    if count_col:
        outs.append(F.col("_m").alias(count_col))
    for i, name in enumerate(probs):
        a, b, f = F.col(f"_a{i}"), F.col(f"_b{i}"), F.col(f"_f{i}")
        outs.append(F.when(f == 0, a).otherwise(a + (b - a) * f).alias(name))
    return upto.groupBy(*group_cols).agg(*aggs).select(*outs)


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float],
                     name_col: str = "column", count_col: str | None = None) -> DataFrame:
    """Exact quantiles of several columns at once: one row per column (long form, one pass)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("_val")) for c in columns
    ])).alias("_kv")).select(f"_kv.{name_col}", "_kv._val")
    return exact_quantiles(long, [name_col], "_val", probs, count_col=count_col)
