"""Profiling: summaries, histograms, box plots, correlations and top-k tables.

Numeric columns are stacked into long (metric, value) form first, so one
grouped pass serves every metric.  Quantiles are exact and come from value
counts (``saletide.operators.quantiles``); only ``approx_price_quantiles``
uses Spark's mergeable approximate sketch, for the whole price log at any
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saletide.functions.columns import log_peak, price_tier
from saletide.operators.quantiles import box_stats, describe, quantiles_of_counts
from saletide.plans.catalog import GAME_INFO_CTES_SQL, Catalog
from saletide.plans.explore import (discount_lifecycle, first_sale_slices, days_first_discount,
                                    max_regular_price, price_rows, sale_events)
from saletide.sources.tables import read_tables

GAME_METRICS = ["rank", "collected", "steam_score", "steam_review_count", "peak_player_count"]
PRICE_METRICS = ["deal_price", "regular_price", "percent"]
CORRELATION_COLUMNS = ["achievements", "mature", "rank", "collected", "steam_score",
                       "steam_review_count", "has_release_date", "early_access", "peak_player_count"]
APPROX_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Relative rank error of the approximate quantiles: 1 / accuracy.
APPROX_ACCURACY = 10_000
INPUT_TABLES = ["title_lines", "lookup_responses", "game_list", "info_payloads", "history_payloads",
                "price_history", "plan_requests"]

TOP_TAGS = 7
TOP_TAGS_PER_TIER = 6
TOP_TAG_TIERS = ["Excellent", "Good", "Mixed", "Poor"]
TOP_MEDIAN_TAGS = 20
MIN_GAMES_PER_TAG = 15
MAX_PRICE_BIN_WIDTH = 5


def long_values(df: DataFrame, metrics: list[str]) -> DataFrame:
    """(metric, value double) rows, NULL values dropped."""
    cols = [F.col(m).cast("double").alias(m) for m in metrics]
    return (df.select(*cols).unpivot([], metrics, "metric", "value")
            .filter(F.col("value").isNotNull()))


# ---------------------------------------------------------------------------
# Histograms.


def histogram(long: DataFrame, bins: Column) -> DataFrame:
    """Equal-width bins per metric from the minimum to the maximum.

    ``bins`` is evaluated per metric over its ``lo`` and ``hi`` (the extremes),
    so a bin count may depend on the data.  Bin i covers [lower, upper); the
    last also holds the maximum.  A single-valued metric is widened to
    +-0.5.  Every bin is listed, empty ones with count 0.
    """
    ext = (long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
           .withColumn("bins", F.greatest(bins.cast("int"), F.lit(1)))
           .withColumn("_same", F.col("lo") == F.col("hi"))
           .withColumn("lo", F.when(F.col("_same"), F.col("lo") - 0.5).otherwise(F.col("lo")))
           .withColumn("hi", F.when(F.col("_same"), F.col("hi") + 0.5).otherwise(F.col("hi")))
           .drop("_same"))

    def edge(i: Column) -> Column:
        return F.col("lo") + (F.col("hi") - F.col("lo")) * i / F.col("bins")

    # One row per metric: small, so it is broadcast to the values.
    raw = F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.col("bins")).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1)
    # Settle values that floating point puts one bin off the reported edges.
    idx = (F.when((idx > 0) & (F.col("value") < edge(idx)), idx - 1)
           .when((idx < F.col("bins") - 1) & (F.col("value") >= edge(idx + 1)), idx + 1)
           .otherwise(idx))
    counts = (long.join(F.broadcast(ext), "metric", "inner")
              .groupBy("metric", idx.alias("bin_index")).agg(F.count(F.lit(1)).alias("count")))
    grid = ext.select("metric", "lo", "hi", "bins",
                      F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin_index"))
    return (grid.join(counts, ["metric", "bin_index"], "left")
            .select("metric", F.col("bin_index").cast("int").alias("bin_index"),
                    edge(F.col("bin_index")).alias("lower"),
                    F.when(F.col("bin_index") == F.col("bins") - 1, F.col("hi"))
                    .otherwise(edge(F.col("bin_index") + 1)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def histograms_fixed(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Histograms of several columns of one frame, each with its own bin count."""
    long = long_values(df, list(bins))
    count = None
    for metric, n in bins.items():
        count = (F.when(F.col("metric") == metric, F.lit(n)) if count is None
                 else count.when(F.col("metric") == metric, F.lit(n)))
    return histogram(long, count)


# ---------------------------------------------------------------------------
# Categorical profiles.


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-NULL count, distinct values, most frequent value (ties: smallest) and its count."""
    cols = [F.col(c).cast("string").alias(c) for c in columns]
    counts = (df.select(*cols).unpivot([], columns, "column_name", "value")
              .filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value")))
    per_col = (counts.groupBy("column_name")
               .agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct_values"), best.alias("b")))
    names = F.array(*[F.lit(c) for c in columns])
    grid = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return (grid.join(per_col, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    F.col("b.value").alias("top"), F.col("b.n").cast("bigint").alias("top_count")))


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, row_count, non_null_count) in one pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_nn{i}").alias("non_null_count"))
                     for i, f in enumerate(fields)])
    return (agg.select(F.col("_rows").alias("row_count"), F.inline(rows))
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type",
                    F.col("row_count").cast("bigint"), F.col("non_null_count").cast("bigint")))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, in one aggregation.

    r = Sxy / sqrt(Sxx Syy); NULL when fewer than two rows or a side is constant.
    Booleans count as 1 and 0.
    """
    cols = {c: F.col(c).cast("double") for c in columns}
    exprs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for k, (a, b) in enumerate(pairs):
        y, x = cols[a], cols[b]
        exprs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxy(y, x).alias(f"sxy{k}"),
                  F.regr_sxx(y, x).alias(f"sxx{k}"), F.regr_syy(y, x).alias(f"syy{k}")]
    wide = df.agg(*exprs)
    out = []
    for k, (a, b) in enumerate(pairs):
        n, sxy, sxx, syy = (F.col(f"{p}{k}") for p in ("n", "sxy", "sxx", "syy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(defined, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
        out.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), n.alias("n"),
                            r.alias("correlation")))
        if a != b:
            out.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), n.alias("n"),
                                r.alias("correlation")))
    return (wide.select(F.inline(F.array(*out)))
            .select("column_a", "column_b", F.col("n").cast("bigint").alias("n"), "correlation"))


def approx_quantiles(long: DataFrame, probabilities=APPROX_PROBABILITIES,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles per metric from mergeable sketches (partial aggregation)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = long.groupBy("metric").agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    return (q.select("metric", F.arrays_zip(probs.alias("probability"), F.col("q").alias("value")).alias("z"))
            .select("metric", F.inline("z"))
            .select("metric", F.col("probability").cast("double"), F.col("value").cast("double")))


# ---------------------------------------------------------------------------
# Tags.


def game_tag_pairs(tags: DataFrame) -> DataFrame:
    """Distinct (itad_uuid, tag): alias titles of one game count once."""
    return tags.select("itad_uuid", "tag").filter(F.col("tag").isNotNull()).distinct()


def _ranked(df: DataFrame, order: list[Column], n: int, partition: list[str] | None = None) -> DataFrame:
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    # Top-k: only n rows survive the ordered limit, so numbering them is trivial.
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_tags(tags: DataFrame, n: int = TOP_TAGS) -> DataFrame:
    counts = game_tag_pairs(tags).groupBy("tag").agg(F.count(F.lit(1)).alias("games"))
    return (_ranked(counts, [F.col("games").desc(), F.col("tag").asc()], n)
            .select(F.col("position").cast("int"), "tag", "games"))


def top_tags_per_tier(tags: DataFrame, info: DataFrame, n: int = TOP_TAGS_PER_TIER,
                      tiers=TOP_TAG_TIERS) -> DataFrame:
    tiers_of = info.select("itad_uuid", "review_tier").filter(F.col("review_tier").isin(*tiers))
    counts = (game_tag_pairs(tags).join(tiers_of, "itad_uuid", "inner")
              .groupBy("review_tier", "tag").agg(F.count(F.lit(1)).alias("games")))
    return (_ranked(counts, [F.col("games").desc(), F.col("tag").asc()], n, ["review_tier"])
            .select("review_tier", F.col("position").cast("int"), "tag", "games"))


def top_tags_by_median_peak(tags: DataFrame, info: DataFrame, n: int = TOP_MEDIAN_TAGS,
                            min_games: int = MIN_GAMES_PER_TAG) -> DataFrame:
    peaks = info.select("itad_uuid", F.col("peak_player_count").alias("peak")).filter(F.col("peak").isNotNull())
    rows = game_tag_pairs(tags).join(peaks, "itad_uuid", "inner")
    hist = rows.groupBy("tag", "peak").count()
    per_tag = (quantiles_of_counts(hist, ["tag"], "peak", "count", {"median_peak": 0.5})
               .join(rows.groupBy("tag").agg(F.count(F.lit(1)).alias("games_with_peak")), "tag"))
    eligible = per_tag.filter(F.col("games_with_peak") >= min_games)
    return (_ranked(eligible, [F.col("median_peak").desc(), F.col("tag").asc()], n)
            .select(F.col("position").cast("int"), "tag", "games_with_peak", "median_peak"))


# ---------------------------------------------------------------------------
# Jobs.


def _catalog(spark, root):
    return Catalog(spark, root)


def _history(spark, root):
    return read_tables(spark, root, ["price_history"])["price_history"]


def _price_values(spark, root):
    return long_values(price_rows(_history(spark, root)), PRICE_METRICS)


def _post_release_days(spark, root):
    c = _catalog(spark, root)
    slices = first_sale_slices(days_first_discount(_history(spark, root), c.info))
    return slices.filter(F.col("slice") == "post_release")


def describe_game_info_job(spark, root):
    return describe(_catalog(spark, root).info, GAME_METRICS)


def describe_price_history_job(spark, root):
    return describe(price_rows(_history(spark, root)), PRICE_METRICS)


def describe_tags_job(spark, root):
    return describe_categorical(_catalog(spark, root).tags, ["itad_uuid", "title", "tag"])


def profile_tables_job(spark, root):
    tables = read_tables(spark, root, INPUT_TABLES)
    out = None
    for name in INPUT_TABLES:
        p = profile_nulls(tables[name], name)
        out = p if out is None else out.unionByName(p)
    return out


def histogram_game_metrics_job(spark, root):
    return histograms_fixed(_catalog(spark, root).info,
                            {"steam_score": 25, "collected": 50, "steam_review_count": 500})


def histogram_sale_depth_job(spark, root):
    h = _history(spark, root)
    events = long_values(sale_events(h), ["percent"])
    life = long_values(discount_lifecycle(h), ["min_percent", "max_percent"])
    return histogram(events.unionByName(life), F.lit(25))


def histogram_first_sale_days_job(spark, root):
    return histogram(long_values(_post_release_days(spark, root), ["first_sale_days"]), F.lit(100))


def histogram_max_regular_price_job(spark, root):
    prices = max_regular_price(_history(spark, root)).filter(F.col("max_regular_price") > 0)
    return histogram(long_values(prices, ["max_regular_price"]),
                     F.floor(F.col("hi") / MAX_PRICE_BIN_WIDTH))


def box_stats_prices_job(spark, root):
    return box_stats(_price_values(spark, root), ["metric"], "value")


def box_stats_first_sale_days_job(spark, root):
    return box_stats(long_values(_post_release_days(spark, root), ["first_sale_days"]), ["metric"], "value")


def correlation_matrix_game_info_job(spark, root):
    return correlation_matrix(_catalog(spark, root).info, CORRELATION_COLUMNS)


def top_tags_job(spark, root):
    return top_tags(_catalog(spark, root).tags)


def top_tags_per_tier_job(spark, root):
    c = _catalog(spark, root)
    return top_tags_per_tier(c.tags, c.info)


def top_tags_by_median_peak_job(spark, root):
    c = _catalog(spark, root)
    return top_tags_by_median_peak(c.tags, c.info)


def distinct_content_types_job(spark, root):
    return _catalog(spark, root).info.select("type").distinct()


def approx_price_quantiles_job(spark, root):
    return approx_quantiles(long_values(_history(spark, root), PRICE_METRICS))


def log_peak_by_price_tier(history: DataFrame, info: DataFrame) -> DataFrame:
    """(itad_uuid, price_tier, log_peak) for games with a peak and a priced log."""
    tiers = max_regular_price(history).select("itad_uuid", price_tier("max_regular_price").alias("price_tier"))
    return (tiers.filter(F.col("price_tier").isNotNull())
            .join(info.filter(F.col("peak_player_count").isNotNull()), "itad_uuid", "inner")
            .select("itad_uuid", "price_tier", log_peak("peak_player_count").alias("log_peak")))


def box_stats_log_peak_by_price_tier_job(spark, root):
    rows = log_peak_by_price_tier(_history(spark, root), _catalog(spark, root).info)
    return box_stats(rows, ["price_tier"], "log_peak")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names).

DISTINCT_CONTENT_TYPES_SQL = "WITH " + GAME_INFO_CTES_SQL + "SELECT DISTINCT type FROM info"

TOP_TAGS_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY games DESC, tag) AS INTEGER) AS position, tag, games FROM (
    SELECT tag, count(*) AS games FROM (SELECT DISTINCT itad_uuid, tag FROM game_tags) GROUP BY tag)
ORDER BY games DESC, tag LIMIT 7"""

DESCRIBE_PRICE_HISTORY_SQL = """
WITH rows AS (""" + """
    SELECT DISTINCT itad_uuid, "timestamp", CAST(deal_price AS DECIMAL(12,2)) AS deal_price,
           CAST(regular_price AS DECIMAL(12,2)) AS regular_price, percent FROM price_history),
long AS (
    SELECT 'deal_price' AS metric, CAST(deal_price AS DOUBLE) AS value FROM rows
    UNION ALL SELECT 'regular_price', CAST(regular_price AS DOUBLE) FROM rows
    UNION ALL SELECT 'percent', CAST(percent AS DOUBLE) FROM rows)
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY metric"""

_BOX_SQL = """
WITH v AS ({values}),
q AS (SELECT {group}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY {group}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.{group}, f.n, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lf) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.uf) AS upper_whisker,
       count(*) FILTER (WHERE v.value < f.lf OR v.value > f.uf) AS outliers
FROM f JOIN v USING ({group}) GROUP BY f.{group}, f.n, f.q1, f.median, f.q3"""

BOX_STATS_PRICES_SQL = _BOX_SQL.format(group="metric", values="""
    SELECT metric, value FROM (
        SELECT 'deal_price' AS metric, CAST(deal_price AS DOUBLE) AS value FROM r
        UNION ALL SELECT 'regular_price', CAST(regular_price AS DOUBLE) FROM r
        UNION ALL SELECT 'percent', CAST(percent AS DOUBLE) FROM r) WHERE value IS NOT NULL""").replace(
    "WITH v AS", """WITH r AS (SELECT DISTINCT itad_uuid, "timestamp", CAST(deal_price AS DECIMAL(12,2)) AS deal_price,
                         CAST(regular_price AS DECIMAL(12,2)) AS regular_price, percent FROM price_history),
v AS""", 1)

DESCRIBE_GAME_INFO_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
long AS (
    SELECT 'rank' AS metric, CAST(rank AS DOUBLE) AS value FROM info
    UNION ALL SELECT 'collected', CAST(collected AS DOUBLE) FROM info
    UNION ALL SELECT 'steam_score', CAST(steam_score AS DOUBLE) FROM info
    UNION ALL SELECT 'steam_review_count', CAST(steam_review_count AS DOUBLE) FROM info
    UNION ALL SELECT 'peak_player_count', CAST(peak_player_count AS DOUBLE) FROM info)
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY metric"""

DESCRIBE_TAGS_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
long AS (SELECT 'itad_uuid' AS column_name, itad_uuid AS value FROM game_tags
         UNION ALL SELECT 'title', title FROM game_tags UNION ALL SELECT 'tag', tag FROM game_tags),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS distinct_values,
       arg_min(value, (-n, value)) AS top, max(n) AS top_count
FROM counts GROUP BY column_name"""

TOP_TAGS_PER_TIER_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
counts AS (SELECT i.review_tier, t.tag, count(*) AS games
           FROM (SELECT DISTINCT itad_uuid, tag FROM game_tags) t JOIN info i USING (itad_uuid)
           WHERE i.review_tier IN ('Excellent', 'Good', 'Mixed', 'Poor') GROUP BY 1, 2)
SELECT review_tier, position, tag, games FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY review_tier ORDER BY games DESC, tag) AS INTEGER) AS position
    FROM counts) WHERE position <= 6"""

TOP_TAGS_BY_MEDIAN_PEAK_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
per_tag AS (SELECT t.tag, count(*) AS games_with_peak, quantile_cont(i.peak_player_count, 0.5) AS median_peak
            FROM (SELECT DISTINCT itad_uuid, tag FROM game_tags) t JOIN info i USING (itad_uuid)
            WHERE i.peak_player_count IS NOT NULL GROUP BY t.tag HAVING count(*) >= 15)
SELECT CAST(row_number() OVER (ORDER BY median_peak DESC, tag) AS INTEGER) AS position, tag, games_with_peak,
       median_peak
FROM per_tag ORDER BY median_peak DESC, tag LIMIT 20"""


def _histogram_sql(ctes: str, values: str, bins: str) -> str:
    """Equal-width histogram of ``values`` (metric, value) with ``bins`` evaluated over lo and hi."""
    return "WITH " + ctes + """
v AS (""" + values + """),
ext0 AS (SELECT metric, min(value) AS mn, max(value) AS mx FROM v WHERE value IS NOT NULL GROUP BY metric),
ext AS (SELECT metric, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
               CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM ext0),
extb AS (SELECT *, greatest(CAST(""" + bins + """ AS INTEGER), 1) AS bins FROM ext),
raw AS (SELECT v.metric, v.value, e.lo, e.hi, e.bins,
               least(greatest(CAST(floor((v.value - e.lo) / (e.hi - e.lo) * e.bins) AS INTEGER), 0), e.bins - 1) AS i
        FROM v JOIN extb e USING (metric) WHERE v.value IS NOT NULL),
idx AS (SELECT metric, CASE WHEN i > 0 AND value < lo + (hi - lo) * i / bins THEN i - 1
                            WHEN i < bins - 1 AND value >= lo + (hi - lo) * (i + 1) / bins THEN i + 1
                            ELSE i END AS bin_index FROM raw),
counts AS (SELECT metric, bin_index, count(*) AS n FROM idx GROUP BY 1, 2),
grid AS (SELECT metric, lo, hi, bins, unnest(range(bins)) AS bin_index FROM extb)
SELECT g.metric, CAST(g.bin_index AS INTEGER) AS bin_index, g.lo + (g.hi - g.lo) * g.bin_index / g.bins AS lower,
       CASE WHEN g.bin_index = g.bins - 1 THEN g.hi ELSE g.lo + (g.hi - g.lo) * (g.bin_index + 1) / g.bins END AS upper,
       coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN counts c ON c.metric = g.metric AND c.bin_index = g.bin_index"""


_SALES_CTES = """
ev AS (SELECT DISTINCT itad_uuid, "timestamp", CAST(deal_price AS DECIMAL(12,2)) AS dp,
              CAST(regular_price AS DECIMAL(12,2)) AS rp, percent FROM price_history
       WHERE percent > 0 AND percent <= 100),
life AS (SELECT itad_uuid, min(percent) AS min_percent, max(percent) AS max_percent FROM ev GROUP BY 1),"""

HISTOGRAM_SALE_DEPTH_SQL = _histogram_sql(_SALES_CTES, """
    SELECT 'percent' AS metric, CAST(percent AS DOUBLE) AS value FROM ev
    UNION ALL SELECT 'min_percent', CAST(min_percent AS DOUBLE) FROM life
    UNION ALL SELECT 'max_percent', CAST(max_percent AS DOUBLE) FROM life""", "25")

HISTOGRAM_MAX_REGULAR_PRICE_SQL = _histogram_sql("""
mx AS (SELECT itad_uuid, CAST(max(regular_price) AS DECIMAL(12,2)) AS p FROM price_history GROUP BY 1),""", """
    SELECT 'max_regular_price' AS metric, CAST(p AS DOUBLE) AS value FROM mx WHERE p > 0""", "floor(hi / 5)")

HISTOGRAM_GAME_METRICS_SQL = _histogram_sql(GAME_INFO_CTES_SQL + ",", """
    SELECT 'steam_score' AS metric, CAST(steam_score AS DOUBLE) AS value FROM info
    UNION ALL SELECT 'collected', CAST(collected AS DOUBLE) FROM info
    UNION ALL SELECT 'steam_review_count', CAST(steam_review_count AS DOUBLE) FROM info""",
    "CASE metric WHEN 'steam_score' THEN 25 WHEN 'collected' THEN 50 ELSE 500 END")


def _first_sale_ctes() -> str:
    from saletide.plans.explore import _FIRST_SALE_CTES_SQL
    return _FIRST_SALE_CTES_SQL


HISTOGRAM_FIRST_SALE_DAYS_SQL = _histogram_sql(_first_sale_ctes() + ",", """
    SELECT 'first_sale_days' AS metric, d AS value FROM fs WHERE d >= 0""", "100")

BOX_STATS_FIRST_SALE_DAYS_SQL = _BOX_SQL.format(group="metric", values="""
    SELECT 'first_sale_days' AS metric, d AS value FROM fs WHERE d >= 0""").replace(
    "WITH v AS", "WITH " + _first_sale_ctes() + ",\nv AS", 1)

BOX_STATS_LOG_PEAK_BY_PRICE_TIER_SQL = _BOX_SQL.format(group="price_tier", values="""
    SELECT CASE WHEN m.p = 0 THEN 'free' WHEN m.p <= 5 THEN 'under 5' WHEN m.p <= 10 THEN '$5-10'
                WHEN m.p <= 20 THEN '$10-20' WHEN m.p <= 30 THEN '$20-30' WHEN m.p > 30 THEN '$30+' END AS price_tier,
           ln(1 + CAST(i.peak_player_count AS DOUBLE)) AS value
    FROM mx m JOIN info i USING (itad_uuid)
    WHERE i.peak_player_count IS NOT NULL AND m.p IS NOT NULL AND m.p >= 0""").replace(
    "WITH v AS", "WITH " + GAME_INFO_CTES_SQL + """,
mx AS (SELECT itad_uuid, CAST(max(regular_price) AS DECIMAL(12,2)) AS p FROM price_history GROUP BY 1),
v AS""", 1)
