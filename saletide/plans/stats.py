"""Statistical tests over the catalogue and first-sale tables.

Each test is one distributed aggregation down to cell counts or per-group
moments (n, mean, variance), followed by column arithmetic on that small
result; the p-values come from ``saletide.functions.distributions``.  The
bootstrap draws Poisson weights for many values at once, seeded by these, so
every resample is reproducible and a lost task recomputes the same weights.  The
regression solves the normal equations of sums gathered in one aggregation.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saletide.functions.columns import log_peak
from saletide.functions.distributions import chi2_sf, f_sf, t_two_sided
from saletide.plans.catalog import Catalog
from saletide.plans.explore import contingency, days_first_discount, discount_lifecycle, max_regular_price
from saletide.plans.profile import log_peak_by_price_tier
from saletide.sources.tables import read_tables

DAY_ZERO_MAX_DAYS = 1
EARLY_ACCESS_AFTER = "2013-01-01"
BOOTSTRAP_RESAMPLES = 1000
BOOTSTRAP_LEVEL = 0.95
BOOTSTRAP_SEED = 0
# Distinct values whose weights are drawn at once.
BOOTSTRAP_ROWS = 2_000


# ---------------------------------------------------------------------------
# Chi-square test of independence.


def chi_square(df: DataFrame, row: str, col: str) -> DataFrame:
    """statistic, dof, p_value, cramers_v, n for the row x col table (Yates when dof = 1)."""
    cells = contingency(df, row, col)
    whole = Window.partitionBy(F.lit(0))
    by_row = Window.partitionBy(row)
    by_col = Window.partitionBy(col)
    # The grid holds (row levels x column levels) cells, so these windows are small.
    e = (cells.withColumn("_rt", F.sum("games").over(by_row))
         .withColumn("_ct", F.sum("games").over(by_col))
         .withColumn("_n", F.sum("games").over(whole))
         .withColumn("_e", F.col("_rt") * F.col("_ct") / F.col("_n")))
    agg = e.agg(F.count_distinct(row).alias("r"), F.count_distinct(col).alias("c"),
                F.max("_n").alias("n"),
                F.collect_list(F.struct(F.col("games").cast("double").alias("o"), F.col("_e").alias("e"))).alias("cells"))
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    yates = dof == 1

    def term(acc, cell):
        dev = F.abs(cell["o"] - cell["e"])
        corr = F.when(yates, F.least(F.lit(0.5), dev)).otherwise(F.lit(0.0))
        return acc + (dev - corr) * (dev - corr) / cell["e"]

    stat = F.aggregate("cells", F.lit(0.0), term)
    defined = (F.col("r") >= 2) & (F.col("c") >= 2)
    out = agg.select(
        F.when(defined, stat).alias("statistic"),
        F.when(defined, dof).cast("int").alias("dof"),
        F.when(defined, F.col("n")).cast("bigint").alias("n"),
        F.least(F.col("r"), F.col("c")).alias("_k"), defined.alias("_ok"))
    return out.select(
        "statistic", "dof",
        F.when(F.col("_ok"), chi2_sf(F.col("statistic"), F.col("dof"))).alias("p_value"),
        F.when(F.col("_ok"), F.sqrt(F.col("statistic") / (F.col("n") * (F.col("_k") - 1)))).alias("cramers_v"),
        "n")


# ---------------------------------------------------------------------------
# Analysis of variance and t-tests.


def group_moments(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, mean, var, m2) over non-NULL values; m2 is the within-group sum of squares."""
    v = F.col(value).cast("double")
    return (df.filter(F.col(group).isNotNull() & v.isNotNull())
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
            .withColumn("m2", F.coalesce(F.col("var") * (F.col("n") - 1), F.lit(0.0))))


def anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way ANOVA with sums of squares, mean squares and partial eta squared."""
    m = group_moments(df, group, value)
    agg = m.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
                F.sum("m2").alias("ssw"),
                F.collect_list(F.struct(F.col("n").cast("double").alias("n"), "mean")).alias("g"))
    ssb = F.aggregate("g", F.lit(0.0),
                      lambda acc, x: acc + x["n"] * (x["mean"] - F.col("grand")) * (x["mean"] - F.col("grand")))
    k, n = F.col("k"), F.col("N")
    ok = (k >= 2) & (n > k)
    res = agg.select(k.cast("int").alias("groups"), n.cast("bigint").alias("n"),
                     ssb.alias("ssb"), F.col("ssw").cast("double").alias("ssw"), ok.alias("_ok"))
    msb = F.when(F.col("_ok"), F.col("ssb") / (F.col("groups") - 1))
    msw = F.when(F.col("_ok"), F.col("ssw") / (F.col("n") - F.col("groups")))
    fstat = F.try_divide(msb, msw)
    return (res.select("groups", "n", "ssb", "ssw", fstat.alias("f_statistic"),
                       msb.alias("ms_between"), msw.alias("ms_within"),
                       F.try_divide(F.col("ssb"), F.col("ssb") + F.col("ssw")).alias("eta_sq_partial"))
            .withColumn("p_value", f_sf(F.col("f_statistic"), F.col("groups") - 1, F.col("n") - F.col("groups"))))


def pairwise_tests(df: DataFrame, group: str, value: str) -> DataFrame:
    """Every pair a < b: t, two-sided p, Bonferroni p and Hedges' g.

    Groups without variance have no test, so their figures are NULL.
    Student's pooled test when the two sizes match, Welch's otherwise.  The
    self-join is over per-group moments, one row per group.
    """
    m = group_moments(df, group, value)
    a = m.select(*[F.col(c).alias(f"{c}_a") for c in m.columns])
    b = m.select(*[F.col(c).alias(f"{c}_b") for c in m.columns])
    pairs = a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"), "inner")
    na, nb, ma, mb = F.col("n_a"), F.col("n_b"), F.col("mean_a"), F.col("mean_b")
    va, vb = F.col("var_a"), F.col("var_b")
    pooled = F.try_divide((na - 1) * va + (nb - 1) * vb, na + nb - 2)
    student_t = F.try_divide(ma - mb, F.sqrt(pooled * (1.0 / na + 1.0 / nb)))
    se2 = va / na + vb / nb
    welch_t = F.try_divide(ma - mb, F.sqrt(se2))
    welch_df = F.try_divide(se2 * se2, F.try_divide((va / na) * (va / na), na - 1) + F.try_divide((vb / nb) * (vb / nb), nb - 1))
    same = na == nb
    t = F.when(same, student_t).otherwise(welch_t)
    df_ = F.when(same, na + nb - 2).otherwise(welch_df)
    n_pairs = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    g = F.try_divide(ma - mb, F.sqrt(pooled)) * (1 - 3.0 / (4 * (na + nb) - 9))
    return (pairs.select(F.col(f"{group}_a").alias("tier_a"), F.col(f"{group}_b").alias("tier_b"),
                         t.alias("t_statistic"), df_.alias("_df"), g.alias("hedges_g"))
            .withColumn("p_value", t_two_sided(F.col("t_statistic"), F.col("_df")))
            .withColumn("p_bonferroni", F.least(F.lit(1.0), F.col("p_value") * n_pairs))
            .select("tier_a", "tier_b", "t_statistic", "p_value", "p_bonferroni", "hedges_g"))


def welch_t(df: DataFrame, flag: str, value: str) -> DataFrame:
    """Welch's two-sided test of mean(flag true) - mean(flag false)."""
    v = F.col(value).cast("double")
    f = F.col(flag)
    rows = df.filter(v.isNotNull() & f.isNotNull())
    agg = rows.agg(F.count_if(f).alias("n_true"), F.count_if(~f).alias("n_false"),
                   F.avg(F.when(f, v)).alias("m1"), F.avg(F.when(~f, v)).alias("m0"),
                   F.var_samp(F.when(f, v)).alias("v1"), F.var_samp(F.when(~f, v)).alias("v0"))
    n1, n0 = F.col("n_true"), F.col("n_false")
    ok = (n1 >= 2) & (n0 >= 2)
    se2 = F.col("v1") / n1 + F.col("v0") / n0
    t = F.when(ok, F.try_divide(F.col("m1") - F.col("m0"), F.sqrt(se2)))
    dfw = F.when(ok, F.try_divide(se2 * se2, (F.col("v1") / n1) * (F.col("v1") / n1) / (n1 - 1)
                                  + (F.col("v0") / n0) * (F.col("v0") / n0) / (n0 - 1)))
    return (agg.select(n1.cast("bigint").alias("n_true"), n0.cast("bigint").alias("n_false"),
                       t.alias("t_statistic"), dfw.alias("df"))
            .withColumn("p_value", t_two_sided(F.col("t_statistic"), F.col("df"))))


def log_effect(df: DataFrame, flag: str, value: str) -> DataFrame:
    """Difference of mean logs between flag groups, as a ratio and a signed percent."""
    v, f = F.col(value).cast("double"), F.col(flag)
    agg = df.filter(v.isNotNull() & f.isNotNull()).agg(
        F.avg(F.when(f, v)).alias("mean_log_day_zero"), F.avg(F.when(~f, v)).alias("mean_log_other"))
    diff = F.col("mean_log_day_zero") - F.col("mean_log_other")
    return agg.select("mean_log_day_zero", "mean_log_other", diff.alias("diff"),
                      F.exp(diff).alias("ratio"), ((F.exp(diff) - 1) * 100).alias("percent_difference"))


# ---------------------------------------------------------------------------
# Bootstrap.


def _resampled(resamples: int, seed: int):
    """Weighted sums of each resample, added up within a task before they are passed on.

    Rows come in order.  Weights are drawn for many rows at once, seeded by the first of
    them, so a repeated task draws the same.
    """
    def run(batches):
        sums: dict = {}
        for batch in batches:
            for rows in (batch.slice(i, BOOTSTRAP_ROWS) for i in range(0, batch.num_rows, BOOTSTRAP_ROWS)):
                groups, values, counts = rows.columns
                first = repr((seed, groups[0].as_py(), values[0].as_py())).encode()
                random = np.random.default_rng(int.from_bytes(hashlib.sha256(first).digest()[:8], "little"))
                weights = random.poisson(counts.to_numpy()[:, None], (len(rows), resamples))
                coded = groups.dictionary_encode()
                for i, group in enumerate(coded.dictionary.to_pylist()):
                    own = np.flatnonzero(coded.indices.to_numpy() == i)
                    total = sums.setdefault(group, np.zeros((2, resamples)))
                    total += np.stack([values.to_numpy()[own] @ weights[own], weights[own].sum(axis=0)])
        for group, (values, weights) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([group] * resamples, batch.schema.field(0).type), pa.array(np.arange(resamples)),
                                              pa.array(values), pa.array(weights)], names=["_g", "_b", "_sx", "_sw"])
    return run


def bootstrap_mean_ci(df: DataFrame, group: str, value: str,
                      resamples: int = BOOTSTRAP_RESAMPLES, level: float = BOOTSTRAP_LEVEL,
                      seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Group mean with a percentile bootstrap interval (Poisson resampling).

    Equal values of a group are drawn together: their joint weight in a resample
    is Poisson with their number as its mean.  The work grows with distinct values,
    and only groups x resamples sums are shuffled.
    """
    v = F.col(value).cast("double")
    counts = (df.filter(F.col(group).isNotNull() & v.isNotNull()).groupBy(F.col(group).alias("_g"), v.alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    exact = counts.groupBy("_g").agg(F.sum("_n").alias("n"), (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean"))
    kind = df.schema[group].dataType.simpleString()
    means = (counts.sortWithinPartitions("_g", "_v").mapInArrow(_resampled(resamples, seed), f"_g {kind}, _b long, _sx double, _sw double")
             .groupBy("_g", "_b").agg(F.try_divide(F.sum("_sx"), F.sum("_sw")).alias("_m")))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    bounds = means.groupBy("_g").agg(F.percentile("_m", F.lit(lo)).alias("lower"), F.percentile("_m", F.lit(hi)).alias("upper"))
    return exact.join(bounds, "_g", "left").select(F.col("_g").alias(group), F.col("n").cast("bigint").alias("n"), "mean", "lower", "upper")


# ---------------------------------------------------------------------------
# Populations.


def day_zero_population(first_sales: DataFrame) -> DataFrame:
    """Games first discounted on or after release, with a peak: day_zero_sale and log_peak."""
    return (first_sales.filter((F.col("first_sale_days") >= 0) & F.col("peak_player_count").isNotNull())
            .select("itad_uuid", "first_sale_days",
                    (F.col("first_sale_days") <= DAY_ZERO_MAX_DAYS).alias("day_zero_sale"),
                    log_peak("peak_player_count").alias("log_peak")))


def engagement_regression(first_sales: DataFrame, history: DataFrame) -> DataFrame:
    """Least-squares fit of log peak players on launch pricing and discount timing.

    Population: games first discounted on or after release, with a peak and a
    positive highest regular price.  Predictors: ln(1 + highest regular
    price), ln(1 + days to first sale), the day-zero sale flag and the
    deepest stated cut as a fraction.  One row per term (intercept first)
    with coefficient, standard error, t and p, plus n and R squared.
    """
    pop = (day_zero_population(first_sales)
           .join(max_regular_price(history).filter(F.col("max_regular_price") > 0), "itad_uuid", "inner")
           .join(discount_lifecycle(history).select("itad_uuid", "max_percent"), "itad_uuid", "inner")
           .select(F.col("log_peak").alias("label"),
                   F.log1p(F.col("max_regular_price").cast("double")).alias("log_max_regular_price"),
                   F.log1p("first_sale_days").alias("log_first_sale_days"),
                   F.col("day_zero_sale").cast("double").alias("day_zero_sale"),
                   (F.col("max_percent") / 100.0).alias("max_discount_fraction")))
    terms = ["log_max_regular_price", "log_first_sale_days", "day_zero_sale", "max_discount_fraction"]
    return least_squares(pop, terms, "label")


def least_squares(rows: DataFrame, terms: list[str], label: str) -> DataFrame:
    """Coefficient, standard error, t and p of each term, with the intercept first.

    A term that the earlier ones determine, such as a constant, has no effect of its
    own: its figures are NULL.  Only sums of products leave the executors.
    """
    names = ["intercept", *terms]
    columns = [F.lit(1.0), *map(F.col, terms), F.col(label)]
    sums = [F.sum(a * b) for i, a in enumerate(columns) for b in columns[i:]]
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = [x or 0.0 for x in rows.agg(*sums).first()]
    products = upper + np.triu(upper, 1).T
    kept: list[int] = []
    for i in range(len(names)):
        # What earlier terms leave unexplained of this one.
        inner = products[np.ix_(kept, kept)]
        rest = products[i, i] - products[i, kept] @ np.linalg.solve(inner, products[kept, i]) if kept else products[i, i]
        if rest > 1e-9 * products[i, i]:
            kept.append(i)
    n = int(products[0, 0])
    figures = {}
    r2 = None
    dof = n - len(kept)
    if kept:
        inverse = np.linalg.inv(products[np.ix_(kept, kept)])
        weights = inverse @ products[kept, -1]
        left = max(0.0, products[-1, -1] - weights @ products[kept, -1])
        spread = products[-1, -1] - products[0, -1] ** 2 / n
        r2 = float(1 - left / spread) if spread > 0 else None
        errors = np.sqrt(np.diag(inverse) * left / dof) if dof > 0 else [None] * len(kept)
        figures = {i: (float(w), None if e is None else float(e)) for i, w, e in zip(kept, weights, errors)}
    table = [(name, *figures.get(i, (None, None)), dof, n, r2) for i, name in enumerate(names)]
    fitted = rows.sparkSession.createDataFrame(
        table, "term string, coefficient double, std_error double, dof bigint, n bigint, r2 double").coalesce(1)
    t = F.try_divide("coefficient", "std_error")
    return fitted.withColumn("t_value", t).select(
        "term", "coefficient", "std_error", "t_value", F.when(F.col("t_value").isNotNull(), t_two_sided(F.col("t_value"), F.col("dof"))).alias("p_value"), "n", "r2")


# ---------------------------------------------------------------------------
# Jobs.


def _info(spark, root):
    return Catalog(spark, root).info


def _history(spark, root):
    return read_tables(spark, root, ["price_history"])["price_history"]


def _day_zero(spark, root):
    return day_zero_population(days_first_discount(_history(spark, root), _info(spark, root)))


def _tiers(spark, root):
    return log_peak_by_price_tier(_history(spark, root), _info(spark, root))


def chi_square_maturity_tier_job(spark, root):
    return chi_square(_info(spark, root), "mature", "review_tier")


def chi_square_tier_achievements_job(spark, root):
    return chi_square(_info(spark, root), "review_tier", "achievements")


def chi_square_tier_early_access_job(spark, root):
    return chi_square(_info(spark, root), "review_tier", "early_access")


def chi_square_tier_early_access_after_2013_job(spark, root):
    info = _info(spark, root).filter(F.col("release_date") > F.lit(EARLY_ACCESS_AFTER).cast("date"))
    return chi_square(info, "review_tier", "early_access")


def anova_peak_by_release_month_job(spark, root):
    info = _info(spark, root).filter(F.col("release_date").isNotNull())
    res = anova(info.withColumn("release_month", F.month("release_date")), "release_month", "peak_player_count")
    return res.select("groups", "n", "ssb", "ssw", "f_statistic", "p_value")


def anova_log_peak_by_price_tier_job(spark, root):
    return anova(_tiers(spark, root), "price_tier", "log_peak").select(
        "groups", "n", "ssb", "ssw", "f_statistic", "p_value", "ms_between", "ms_within", "eta_sq_partial")


def pairwise_price_tier_tests_job(spark, root):
    return pairwise_tests(_tiers(spark, root), "price_tier", "log_peak")


def welch_day_zero_sale_job(spark, root):
    return welch_t(_day_zero(spark, root), "day_zero_sale", "log_peak")


def day_zero_sale_effect_job(spark, root):
    return log_effect(_day_zero(spark, root), "day_zero_sale", "log_peak")


def bootstrap_log_peak_by_day_zero_job(spark, root):
    return bootstrap_mean_ci(_day_zero(spark, root), "day_zero_sale", "log_peak")


def bootstrap_early_access_by_year_job(spark, root):
    info = (_info(spark, root).filter(F.col("release_date").isNotNull() & F.col("early_access").isNotNull())
            .select("itad_uuid", F.year("release_date").alias("release_year"),
                    F.col("early_access").cast("int").alias("ea")))
    return bootstrap_mean_ci(info, "release_year", "ea")


def engagement_regression_job(spark, root):
    return engagement_regression(days_first_discount(_history(spark, root), _info(spark, root)),
                                 _history(spark, root))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names).

def _effect_sql() -> str:
    from saletide.plans.explore import _FIRST_SALE_CTES_SQL
    return "WITH " + _FIRST_SALE_CTES_SQL + """,
pop AS (SELECT d <= 1 AS day_zero, ln(1 + CAST(peak_player_count AS DOUBLE)) AS lp FROM fs
        WHERE d >= 0 AND peak_player_count IS NOT NULL),
m AS (SELECT avg(lp) FILTER (WHERE day_zero) AS a, avg(lp) FILTER (WHERE NOT day_zero) AS b FROM pop)
SELECT a AS mean_log_day_zero, b AS mean_log_other, a - b AS diff, exp(a - b) AS ratio,
       (exp(a - b) - 1) * 100 AS percent_difference FROM m"""


DAY_ZERO_SALE_EFFECT_SQL = _effect_sql()
