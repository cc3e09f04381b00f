"""Exact quantiles, box-plot statistics and summaries from value counts.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which fails when a group is a large share of the data.  Here values
are first counted per (group, value) with map-side combining; the quantiles
are then read off the cumulative counts.  The work per group grows with the
number of *distinct* values (cents, whole percents, per-game figures), never
with the number of rows, and the answer is exact.

Quantiles interpolate linearly between order statistics, like pandas and
NumPy's default: the median of 10, 20, 30, 50 is 25.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.session import materialize_table


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups..., value, count) over the non-NULL values."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("count")))


def _with_cumulative(hist: DataFrame, groups: list[str], value: str, count: str) -> DataFrame:
    """Cumulative counts with one window per group: right when a group's
    distinct values are few (bounded domains such as whole percents)."""
    order = Window.partitionBy(*groups).orderBy(value)
    whole = Window.partitionBy(*groups)
    return (hist.withColumn("_cum", F.sum(count).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_total", F.sum(count).over(whole)))


def running_sums(rows: DataFrame, groups: list[str], value: str, columns: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``<column>_upto`` and ``<column>_total`` without gathering a group in one task.

    They hold each column's sum over the rows of the group up to this ``value``,
    and over all of them.  ``rows`` has one row per group and value.

    The rows are range-partitioned on (groups, value), so a group with many
    distinct values spans several partitions.  Each (partition, group) chunk
    gets local running sums; a small table of chunk totals (one row per chunk)
    gives every chunk its offsets within its group and the group's totals.
    The chunks are written once (a table in the shared folder) before they
    are summed up, so the sampled range bounds cut the rows once and the
    offsets match the rows they are joined to.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(n, *[F.col(g) for g in groups], F.col(value))
              .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    chunks = materialize_table(ranged.withColumns({f"_local_{c}": F.sum(c).over(local) for c in columns}), "running-sums")
    sizes = chunks.groupBy("_part", *groups).agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = sizes.select("_part", *groups,
                           *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in columns],
                           *[F.sum(f"_sum_{c}").over(whole).alias(f"{c}_total") for c in columns])
    return (chunks.join(offsets, ["_part", *groups], "inner")
            .withColumns({f"{c}_upto": F.col(f"_before_{c}") + F.col(f"_local_{c}") for c in columns})
            .drop("_part", *[f"_before_{c}" for c in columns], *[f"_local_{c}" for c in columns]))


def _quantile_exprs(value: str, probs: dict[str, float]) -> list[Column]:
    exprs = [F.max("_total").alias("_n")]
    v = F.col(value).cast("double")
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_total") - 1)
        exprs.append(F.min(F.when(F.col("_cum") > F.floor(pos), v)).alias(f"_{name}_lo"))
        exprs.append(F.min(F.when(F.col("_cum") > F.ceil(pos), v)).alias(f"_{name}_hi"))
    return exprs


def _finish(df: DataFrame, probs: dict[str, float]) -> DataFrame:
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        df = df.withColumn(name, lo + frac * (hi - lo)).drop(f"_{name}_lo", f"_{name}_hi")
    return df.drop("_n")


def quantiles_of_counts(hist: DataFrame, groups: list[str], value: str, count: str,
                        probs: dict[str, float], bounded: bool = False) -> DataFrame:
    """Interpolated quantiles per group from a (groups, value, count) table.

    ``probs`` maps output column names to probabilities in [0, 1].  With
    ``bounded`` (each group has few distinct values) a single window per group
    is used; otherwise groups are spread over range partitions.
    """
    if not groups:
        res = quantiles_of_counts(hist.withColumn("_g", F.lit(0)), ["_g"], value, count, probs, bounded)
        return res.drop("_g")
    cum = (_with_cumulative(hist, groups, value, count) if bounded
           else running_sums(hist, groups, value, [count])
           .withColumnsRenamed({f"{count}_upto": "_cum", f"{count}_total": "_total"}))
    agg = cum.groupBy(*groups).agg(*_quantile_exprs(value, probs))
    return _finish(agg, probs)


def median_of_counts(hist: DataFrame, groups: list[str], value: str, count: str,
                     name: str = "median", bounded: bool = False) -> DataFrame:
    return quantiles_of_counts(hist, groups, value, count, {name: 0.5}, bounded)


def quantiles(df: DataFrame, groups: list[str], value: str, probs: dict[str, float],
              bounded: bool = False) -> DataFrame:
    """Exact interpolated quantiles of the non-NULL values of ``value`` per group."""
    return quantiles_of_counts(value_counts(df, groups, value), groups, value, "count", probs, bounded)


QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def describe(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Per metric column: count, mean, sample std, min, quartiles, max (NULLs ignored).

    The columns are stacked into (metric, value) first, so all metrics share
    one counting pass and one quantile pass.
    """
    long = unpivot_numeric(df, metrics)
    # Values are counted once; all figures come from these counts.
    counts = materialize_table(value_counts(long, ["metric"], "value"), "value-counts")
    total = F.sum("count")
    means = counts.groupBy("metric").agg(total.alias("n"), (F.sum(F.col("value") * F.col("count")) / total).alias("mean"))
    gap = F.col("value") - F.col("mean")
    moments = (counts.join(F.broadcast(means), "metric").groupBy("metric")
               .agg(F.max("n").alias("count"), F.max("mean").alias("mean"),
                    F.sqrt(F.try_divide(F.sum(gap * gap * F.col("count")), F.max("n") - 1)).alias("std"),
                    F.min("value").alias("min"), F.max("value").alias("max")))
    q = quantiles_of_counts(counts, ["metric"], "value", "count", QUARTILES)
    names = F.array(*[F.lit(m) for m in metrics])
    grid = long.sparkSession.range(1).select(F.explode(names).alias("metric"))
    return (grid.join(moments, "metric", "left").join(q, "metric", "left")
            .select("metric", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "p25", "median", "p75", "max"))


def unpivot_numeric(df: DataFrame, metrics: list[str]) -> DataFrame:
    """(metric, value double) rows, one per input row and metric."""
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    return df.select(*cols).unpivot([], metrics, "metric", "value")


def box_stats_of_counts(hist: DataFrame, groups: list[str], value: str, count: str) -> DataFrame:
    """n, quartiles, whiskers (last values within 1.5 IQR) and outlier count per group."""
    if not groups:
        res = box_stats_of_counts(hist.withColumn("_g", F.lit(0)), ["_g"], value, count)
        return res.drop("_g")
    q = quantiles_of_counts(hist, groups, value, count, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*groups, "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    v = F.col(value).cast("double")
    joined = hist.join(fences, groups, "inner")
    wh = (joined.groupBy(*groups)
          .agg(F.sum(count).alias("n"),
               F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
               F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
               # Outside the whiskers is outside the fences: the whiskers are
               # the extreme values within them.
               F.sum(F.when((v < F.col("_lf")) | (v > F.col("_uf")), F.col(count))
                     .otherwise(0)).alias("outliers")))
    res = fences.drop("_lf", "_uf").join(wh, groups, "inner")
    return res.select(*groups, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers"))


def box_stats(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    counts = materialize_table(value_counts(df, groups, value), "value-counts")
    return box_stats_of_counts(counts, groups, value, "count")
