"""Exploration tables: catalogue breakdowns, sale events and first-sale timing.

These jobs answer descriptive questions about the catalogue (review tiers,
maturity, early access, release months) and about the raw sale events of the
price log.  Sale events are taken as stated in the log (``0 < percent <= 100``)
without the price checks of the analysis build, so first-sale timing here is
deliberately the raw view, not the censoring-aware summary.

Every breakdown is a grouped count with map-side partial aggregation; grids
of levels are small (tiers, months, flags) and joined back so that empty
cells appear with a count of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saletide.functions.columns import SALE_BINS, cents, days_between, sale_bin, utc_wall_time
from saletide.operators.quantiles import median_of_counts
from saletide.plans.catalog import GAME_INFO_CTES_SQL, Catalog
from saletide.sources.tables import output_path, publish, read_tables

SALE_MAX_PERCENT = 100
ANOMALY_PERCENT = 120
ANOMALY_DEAL_PRICE = "70.00"
ENGAGEMENT_PEAK_CAP = 200_000
FIRST_YEAR_DAYS = 365
SEASON_YEAR = 2024


def price_rows(history: DataFrame) -> DataFrame:
    """Distinct log rows with UTC wall time and prices in cents."""
    return (history.select("itad_uuid", utc_wall_time("timestamp").alias("timestamp"),
                           cents("deal_price").alias("deal_price"),
                           cents("regular_price").alias("regular_price"),
                           F.col("percent").cast("int").alias("percent"))
            .distinct())


def is_sale(percent) -> "F.Column":
    p = F.col(percent) if isinstance(percent, str) else percent
    return (p > 0) & (p <= SALE_MAX_PERCENT)


def sale_events(history: DataFrame) -> DataFrame:
    """Distinct records with a stated cut above 0 and at most 100 percent."""
    return price_rows(history.filter(is_sale("percent")))


def price_anomalies(history: DataFrame) -> DataFrame:
    """Distinct records with a 120 percent cut or a deal price above 70 dollars."""
    rows = price_rows(history.filter((F.col("percent") == ANOMALY_PERCENT)
                                     | (F.col("deal_price") > 69.99)))
    pct = F.col("percent") == ANOMALY_PERCENT
    deal = F.coalesce(F.col("deal_price") > F.lit(ANOMALY_DEAL_PRICE).cast("decimal(12,2)"), F.lit(False))
    return (rows.filter(pct | deal)
            .withColumn("reason", F.when(pct & deal, "both").when(pct, "percent_120")
                        .otherwise("deal_over_70")))


def sale_seasonality(history: DataFrame) -> DataFrame:
    return (sale_events(history).groupBy(F.month("timestamp").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("sale_events")))


def discount_lifecycle(history: DataFrame) -> DataFrame:
    """Per game: shallowest, deepest and mean stated cut, and the number of sale events."""
    return (sale_events(history).groupBy("itad_uuid")
            .agg(F.min("percent").alias("min_percent"), F.max("percent").alias("max_percent"),
                 F.count(F.lit(1)).alias("sale_count"), F.avg("percent").alias("avg_percent")))


def max_regular_price(history: DataFrame) -> DataFrame:
    """Per game: the highest regular price ever recorded, in cents."""
    return (history.groupBy("itad_uuid")
            .agg(cents(F.max("regular_price")).alias("max_regular_price")))


def days_first_discount(history: DataFrame, info: DataFrame) -> DataFrame:
    """First raw sale event per dated game and its signed days from release."""
    first = (history.filter(is_sale("percent"))
             .groupBy("itad_uuid").agg(F.min("timestamp").alias("_first")))
    return (first.join(info.filter(F.col("release_date").isNotNull()), "itad_uuid", "inner")
            .select("itad_uuid", utc_wall_time("_first").alias("timestamp"), "release_date",
                    "has_release_date", "steam_score", "review_tier", "peak_player_count")
            .withColumn("first_sale_days", days_between("release_date", "timestamp")))


def first_sale_slices(first_sales: DataFrame) -> DataFrame:
    """pre_release / post_release rows, plus first_year for post-release rows within a year."""
    d = F.col("first_sale_days")
    names = F.when(d < 0, F.array(F.lit("pre_release"))).otherwise(
        F.when(d <= FIRST_YEAR_DAYS, F.array(F.lit("post_release"), F.lit("first_year")))
        .otherwise(F.array(F.lit("post_release"))))
    return (first_sales.filter(d.isNotNull())
            .select(F.explode(names).alias("slice"), "itad_uuid", "first_sale_days", "peak_player_count"))


def games_discounted_before_release(info: DataFrame, first_sales: DataFrame) -> DataFrame:
    early = first_sales.filter(F.col("first_sale_days") < 0).select("itad_uuid", "first_sale_days")
    return (info.join(early, "itad_uuid", "inner")
            .select("itad_uuid", "title", "release_date", "early_access", "first_sale_days"))


def infer_early_access(info: DataFrame, first_sales: DataFrame) -> DataFrame:
    """Stated flag, and true for every game first discounted before release."""
    early = (first_sales.filter(F.col("first_sale_days") < 0)
             .select("itad_uuid", F.lit(True).alias("_early")))
    return (info.join(early, "itad_uuid", "left")
            .select("itad_uuid", F.col("early_access").alias("stated_early_access"),
                    F.when(F.col("_early"), F.lit(True)).otherwise(F.col("early_access"))
                    .alias("inferred_early_access")))


def engagement_by_sale_bin(slices: DataFrame, cap: int = ENGAGEMENT_PEAK_CAP) -> DataFrame:
    """Per first-sale bin of the first year: all games, and mean and median peak under the cap."""
    spark = slices.sparkSession
    levels = spark.createDataFrame([(label, i + 1) for i, (_, _, label) in enumerate(SALE_BINS)],
                                   "sale_bin string, bin_order int")
    rows = (slices.filter(F.col("slice") == "first_year")
            .select(sale_bin("first_sale_days").alias("sale_bin"), "peak_player_count")
            .filter(F.col("sale_bin").isNotNull()))
    capped = F.when(F.col("peak_player_count") <= cap, F.col("peak_player_count"))
    counts = rows.groupBy("sale_bin").agg(F.count(F.lit(1)).alias("games"),
                                          F.avg(capped).alias("mean_peak"))
    hist = (rows.select("sale_bin", capped.alias("peak")).filter(F.col("peak").isNotNull())
            .groupBy("sale_bin", "peak").count())
    med = median_of_counts(hist, ["sale_bin"], "peak", "count", "median_peak")
    return (levels.join(counts, "sale_bin", "left").join(med, "sale_bin", "left")
            .select("sale_bin", "bin_order", F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                    "mean_peak", "median_peak"))


# ---------------------------------------------------------------------------
# Catalogue breakdowns.


def review_tier_counts(info: DataFrame) -> DataFrame:
    return (info.groupBy("review_tier")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(F.coalesce(F.col("mature"), F.lit(False))).alias("mature_games")))


def achievements_by_maturity_counts(info: DataFrame) -> DataFrame:
    return (info.filter(F.col("achievements").isNotNull() & F.col("mature").isNotNull())
            .groupBy("achievements", "mature").agg(F.count(F.lit(1)).alias("games")))


def contingency(df: DataFrame, row: str, col: str) -> DataFrame:
    """(row, col, games) over the full grid of levels present; NULL keys dropped, zero cells kept."""
    rows = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = rows.groupBy(row, col).agg(F.count(F.lit(1)).alias("games"))
    # The levels are collected from the count table (one row per cell), so the
    # grid is (row levels x column levels), never the row count; it is built
    # by exploding the two level lists of a single row.
    levels = counts.agg(F.collect_set(row).alias("_r"), F.collect_set(col).alias("_c"))
    grid = (levels.select(F.explode("_r").alias(row), "_c")
            .select(row, F.explode("_c").alias(col)))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce("games", F.lit(0)).cast("bigint").alias("games")))


def with_row_shares(cells: DataFrame, row: str) -> DataFrame:
    """Add ``share`` = games / games of the row level."""
    total = F.sum("games").over(Window.partitionBy(row))
    return cells.withColumn("share", F.try_divide(F.col("games").cast("double"), total))


def crosstab_tier_maturity(info: DataFrame) -> DataFrame:
    return contingency(info, "mature", "review_tier")


def tier_shares_by_maturity(info: DataFrame) -> DataFrame:
    return with_row_shares(crosstab_tier_maturity(info), "mature").select("mature", "review_tier", "share")


def tier_shares_by_release_month(info: DataFrame) -> DataFrame:
    dated = info.filter(F.col("release_date").isNotNull()).withColumn("release_month", F.month("release_date"))
    return with_row_shares(contingency(dated, "release_month", "review_tier"), "release_month")


def early_access_rate_by_year(info: DataFrame) -> DataFrame:
    ea = F.col("early_access")
    return (info.filter(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").alias("release_year"))
            .agg(F.count(ea).alias("games"), F.avg(ea.cast("double")).alias("early_access_rate")))


def peak_by_release_month(info: DataFrame) -> DataFrame:
    dated = (info.filter(F.col("release_date").isNotNull())
             .select(F.month("release_date").alias("release_month"), F.col("peak_player_count").alias("peak")))
    moments = dated.groupBy("release_month").agg(F.count("peak").alias("games_with_peak"),
                                                 F.avg("peak").alias("mean_peak"))
    hist = dated.filter(F.col("peak").isNotNull()).groupBy("release_month", "peak").count()
    med = median_of_counts(hist, ["release_month"], "peak", "count", "median_peak")
    return moments.join(med, "release_month", "left").select("release_month", "games_with_peak",
                                                             "mean_peak", "median_peak")


def release_seasonality(info: DataFrame, year: int = SEASON_YEAR) -> DataFrame:
    dated = info.filter(F.col("release_date").isNotNull())
    scopes = F.when(F.year("release_date") == year, F.array(F.lit("all"), F.lit(str(year)))).otherwise(
        F.array(F.lit("all")))
    return (dated.select(F.explode(scopes).alias("scope"), F.month("release_date").alias("release_month"))
            .groupBy("scope", "release_month").agg(F.count(F.lit(1)).alias("releases")))


# ---------------------------------------------------------------------------
# Jobs.


def _info(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).info


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, ["price_history"])["price_history"]


def _first_sales(spark: SparkSession, root: str) -> DataFrame:
    return days_first_discount(_history(spark, root), _info(spark, root))


def review_tier_counts_job(spark, root):
    return review_tier_counts(_info(spark, root))


def achievements_by_maturity_counts_job(spark, root):
    return achievements_by_maturity_counts(_info(spark, root))


def crosstab_tier_maturity_job(spark, root):
    return crosstab_tier_maturity(_info(spark, root))


def tier_shares_by_maturity_job(spark, root):
    return tier_shares_by_maturity(_info(spark, root))


def tier_shares_by_release_month_job(spark, root):
    return tier_shares_by_release_month(_info(spark, root))


def early_access_rate_by_year_job(spark, root):
    return early_access_rate_by_year(_info(spark, root))


def peak_by_release_month_job(spark, root):
    return peak_by_release_month(_info(spark, root))


def release_seasonality_job(spark, root):
    return release_seasonality(_info(spark, root))


def sale_seasonality_job(spark, root):
    return sale_seasonality(_history(spark, root))


def sale_events_job(spark, root):
    return sale_events(_history(spark, root))


def price_anomalies_job(spark, root):
    return price_anomalies(_history(spark, root))


def discount_lifecycle_job(spark, root):
    return discount_lifecycle(_history(spark, root))


def max_regular_price_job(spark, root):
    return max_regular_price(_history(spark, root))


def days_first_discount_job(spark, root):
    return publish(_first_sales(spark, root), output_path(spark, "days_first_discount"))


def first_sale_slices_job(spark, root):
    return first_sale_slices(_first_sales(spark, root))


def games_discounted_before_release_job(spark, root):
    return games_discounted_before_release(_info(spark, root), _first_sales(spark, root))


def infer_early_access_job(spark, root):
    return infer_early_access(_info(spark, root), _first_sales(spark, root))


def engagement_by_sale_bin_job(spark, root):
    return engagement_by_sale_bin(first_sale_slices(_first_sales(spark, root)))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names).

_PRICE_ROWS_SQL = """
SELECT DISTINCT itad_uuid, timezone('UTC', "timestamp") AS "timestamp",
       CAST(deal_price AS DECIMAL(12,2)) AS deal_price, CAST(regular_price AS DECIMAL(12,2)) AS regular_price,
       percent
FROM price_history"""

SALE_EVENTS_SQL = _PRICE_ROWS_SQL + " WHERE percent > 0 AND percent <= 100"

PRICE_ANOMALIES_SQL = """
SELECT *, CASE WHEN percent = 120 AND deal_price > 70 THEN 'both'
               WHEN percent = 120 THEN 'percent_120' ELSE 'deal_over_70' END AS reason
FROM (""" + _PRICE_ROWS_SQL + """) WHERE percent = 120 OR deal_price > 70.00"""

SALE_SEASONALITY_SQL = ("SELECT CAST(month(\"timestamp\") AS INTEGER) AS sale_month, count(*) AS sale_events FROM ("
                        + SALE_EVENTS_SQL + ") GROUP BY 1")

DISCOUNT_LIFECYCLE_SQL = ("SELECT itad_uuid, min(percent) AS min_percent, max(percent) AS max_percent, "
                          "count(*) AS sale_count, avg(percent) AS avg_percent FROM (" + SALE_EVENTS_SQL
                          + ") GROUP BY itad_uuid")

MAX_REGULAR_PRICE_SQL = """
SELECT itad_uuid, CAST(max(regular_price) AS DECIMAL(12,2)) AS max_regular_price
FROM price_history GROUP BY itad_uuid"""

DAYS_FIRST_DISCOUNT_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
first_sale AS (
    SELECT itad_uuid, timezone('UTC', min("timestamp")) AS ts FROM price_history
    WHERE percent > 0 AND percent <= 100 GROUP BY itad_uuid)
SELECT f.itad_uuid, f.ts AS "timestamp", i.release_date, i.has_release_date, i.steam_score, i.review_tier,
       i.peak_player_count,
       (epoch_us(f.ts) - epoch_us(CAST(i.release_date AS TIMESTAMP))) / 86400000000.0 AS first_sale_days
FROM first_sale f JOIN info i USING (itad_uuid)
WHERE i.release_date IS NOT NULL"""

REVIEW_TIER_COUNTS_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT review_tier, count(*) AS games, count(*) FILTER (WHERE mature) AS mature_games
FROM info GROUP BY review_tier"""

ACHIEVEMENTS_BY_MATURITY_COUNTS_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT achievements, mature, count(*) AS games FROM info
WHERE achievements IS NOT NULL AND mature IS NOT NULL GROUP BY 1, 2"""

EARLY_ACCESS_RATE_BY_YEAR_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(early_access) AS games,
       avg(CAST(early_access AS DOUBLE)) AS early_access_rate
FROM info WHERE release_date IS NOT NULL GROUP BY 1"""

RELEASE_SEASONALITY_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT 'all' AS scope, CAST(month(release_date) AS INTEGER) AS release_month, count(*) AS releases
FROM info WHERE release_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT '2024', CAST(month(release_date) AS INTEGER), count(*) FROM info WHERE year(release_date) = 2024 GROUP BY 2"""

CROSSTAB_TIER_MATURITY_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
cells AS (SELECT mature, review_tier, count(*) AS games FROM info
          WHERE mature IS NOT NULL AND review_tier IS NOT NULL GROUP BY 1, 2)
SELECT m.mature, t.review_tier, coalesce(c.games, 0) AS games
FROM (SELECT DISTINCT mature FROM cells) m CROSS JOIN (SELECT DISTINCT review_tier FROM cells) t
LEFT JOIN cells c ON c.mature = m.mature AND c.review_tier = t.review_tier"""

TIER_SHARES_BY_MATURITY_SQL = ("SELECT mature, review_tier, games / sum(games) OVER (PARTITION BY mature) AS share "
                               "FROM (" + CROSSTAB_TIER_MATURITY_SQL + ")")

TIER_SHARES_BY_RELEASE_MONTH_SQL = "WITH " + GAME_INFO_CTES_SQL + """,
cells AS (SELECT CAST(month(release_date) AS INTEGER) AS release_month, review_tier, count(*) AS games FROM info
          WHERE release_date IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT m.release_month, t.review_tier, coalesce(c.games, 0) AS games
         FROM (SELECT DISTINCT release_month FROM cells) m CROSS JOIN (SELECT DISTINCT review_tier FROM cells) t
         LEFT JOIN cells c ON c.release_month = m.release_month AND c.review_tier = t.review_tier)
SELECT release_month, review_tier, games, games / sum(games) OVER (PARTITION BY release_month) AS share FROM grid"""

PEAK_BY_RELEASE_MONTH_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT CAST(month(release_date) AS INTEGER) AS release_month, count(peak_player_count) AS games_with_peak,
       avg(peak_player_count) AS mean_peak, quantile_cont(peak_player_count, 0.5) AS median_peak
FROM info WHERE release_date IS NOT NULL GROUP BY 1"""


_FIRST_SALE_CTES_SQL = GAME_INFO_CTES_SQL + """,
first_sale AS (
    SELECT itad_uuid, timezone('UTC', min("timestamp")) AS ts FROM price_history
    WHERE percent > 0 AND percent <= 100 GROUP BY itad_uuid),
fs AS (
    SELECT f.itad_uuid, (epoch_us(f.ts) - epoch_us(CAST(i.release_date AS TIMESTAMP))) / 86400000000.0 AS d,
           i.peak_player_count
    FROM first_sale f JOIN info i USING (itad_uuid) WHERE i.release_date IS NOT NULL)
"""

FIRST_SALE_SLICES_SQL = "WITH " + _FIRST_SALE_CTES_SQL + """
SELECT 'pre_release' AS slice, itad_uuid, d AS first_sale_days, peak_player_count FROM fs WHERE d < 0
UNION ALL SELECT 'post_release', itad_uuid, d, peak_player_count FROM fs WHERE d >= 0
UNION ALL SELECT 'first_year', itad_uuid, d, peak_player_count FROM fs WHERE d >= 0 AND d <= 365"""

GAMES_DISCOUNTED_BEFORE_RELEASE_SQL = "WITH " + _FIRST_SALE_CTES_SQL + """
SELECT i.itad_uuid, i.title, i.release_date, i.early_access, fs.d AS first_sale_days
FROM info i JOIN fs USING (itad_uuid) WHERE fs.d < 0"""

INFER_EARLY_ACCESS_SQL = "WITH " + _FIRST_SALE_CTES_SQL + """
SELECT i.itad_uuid, i.early_access AS stated_early_access,
       CASE WHEN fs.d < 0 THEN true ELSE i.early_access END AS inferred_early_access
FROM info i LEFT JOIN fs USING (itad_uuid)"""

ENGAGEMENT_BY_SALE_BIN_SQL = "WITH " + _FIRST_SALE_CTES_SQL + """,
binned AS (
    SELECT CASE WHEN d > 0 AND d <= 7 THEN '0-7' WHEN d > 7 AND d <= 30 THEN '8-30'
                WHEN d > 30 AND d <= 90 THEN '31-90' WHEN d > 90 AND d <= 150 THEN '91-150'
                WHEN d > 150 AND d <= 365 THEN '150+' END AS sale_bin, peak_player_count AS peak
    FROM fs WHERE d >= 0 AND d <= 365)
SELECT b.sale_bin, b.bin_order, count(x.sale_bin) AS games,
       avg(x.peak) FILTER (WHERE x.peak <= 200000) AS mean_peak,
       quantile_cont(x.peak, 0.5) FILTER (WHERE x.peak <= 200000) AS median_peak
FROM (VALUES ('0-7', 1), ('8-30', 2), ('31-90', 3), ('91-150', 4), ('150+', 5)) b(sale_bin, bin_order)
LEFT JOIN binned x ON x.sale_bin = b.sale_bin
GROUP BY b.sale_bin, b.bin_order"""
