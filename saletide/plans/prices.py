"""Price records and discount episodes.

``build_prices`` deduplicates, numbers and classifies every stored price
record; ``build_discounts`` keeps the valid discounts with their episode and
discount numbers.  Both come out of one pass: the log is shuffled once on
(game, bucket) and scanned as described in ``saletide.operators.timeline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.functions.columns import cents, days_between, implied_discount, utc_wall_time
from saletide.operators.timeline import (DEFAULT_BLOCK_ROWS, DEFAULT_MAX_HOT_GAMES, KEY, TS,
                                         assign_blocks, block_cuts, record_counts, scan_price_blocks,
                                         shuffle_to_blocks, spread_over_blocks)
from saletide.session import materialize_table

PRICE_KEY = [KEY, TS, "deal_price_usd", "regular_price_usd", "discount_pct"]

PRICES_COLUMNS = ["game_id", "observed_at", "deal_price_usd", "regular_price_usd", "discount_pct",
                  "price_record_number", "calculated_discount_pct", "record_status", "is_discount",
                  "ambiguous_timestamp", "reported_release_date", "days_from_release"]

DISCOUNTS_COLUMNS = ["game_id", "discount_record_number", "discount_episode_number",
                     "is_episode_start", "observed_at", "deal_price_usd", "regular_price_usd",
                     "discount_pct", "reported_release_date", "days_from_release"]

# Tolerances of the record rules: one percentage point, one cent.
PCT_TOLERANCE = 1
PRICE_TOLERANCE = "0.01"


def normalize_prices(history: DataFrame) -> DataFrame:
    """Log rows in analysis names: UTC wall time, prices rounded half up to cents.

    Accepts instants (``timestamp``) or UTC wall times (``timestamp_ntz``).
    """
    ts_type = history.schema["timestamp"].dataType.simpleString()
    ts = F.col("timestamp") if ts_type == "timestamp_ntz" else utc_wall_time("timestamp")
    return history.select(
        F.col("itad_uuid").alias(KEY), ts.alias(TS),
        cents("deal_price").alias("deal_price_usd"),
        cents("regular_price").alias("regular_price_usd"),
        F.col("percent").cast("int").alias("discount_pct"))


def record_status(deal: Column, regular: Column, pct: Column) -> Column:
    """``valid_discount``, ``valid_full_price`` or ``invalid`` (NULL inputs included).

    Exact decimal arithmetic; the implied percent is tested without division:
    ``|100 (r - d) - p r| <= r``.
    """
    tol = F.lit(PRICE_TOLERANCE).cast("decimal(12,2)")
    sensible = (deal >= 0) & (regular >= 0) & (deal <= regular + tol)
    discount = (sensible & pct.between(1, 100) & (regular > 0)
                & (F.abs(F.lit(100) * (regular - deal) - pct * regular) <= regular * PCT_TOLERANCE))
    full = sensible & (pct == 0) & (F.abs(deal - regular) <= tol)
    return (F.when(F.coalesce(discount, F.lit(False)), F.lit("valid_discount"))
            .when(F.coalesce(full, F.lit(False)), F.lit("valid_full_price"))
            .otherwise(F.lit("invalid")))


def classify_prices(records: DataFrame) -> DataFrame:
    """Add calculated_discount_pct, record_status and is_discount."""
    d, r, p = F.col("deal_price_usd"), F.col("regular_price_usd"), F.col("discount_pct")
    status = record_status(d, r, p)
    return records.withColumns({"calculated_discount_pct": implied_discount(d, r),
                                "record_status": status,
                                "is_discount": status == F.lit("valid_discount")})


def build_price_timeline(history: DataFrame, release_dates: DataFrame,
                         block_rows: int = DEFAULT_BLOCK_ROWS,
                         max_hot_games: int = DEFAULT_MAX_HOT_GAMES,
                         materialize: bool = False, path: str | None = None) -> DataFrame:
    """Distinct classified records with record, discount and episode numbers.

    ``release_dates``: (game_id, reported_release_date), one row per game.
    ``materialize`` writes the scanned records once, at ``path`` if given (see
    ``scan_price_blocks``); the session must then have a checkpoint folder.
    """
    records = normalize_prices(history)
    counts = materialize_table(record_counts(records), "record-counts")
    cuts = materialize_table(block_cuts(records, block_rows, max_hot_games, counts), "block-cuts")
    distinct = (shuffle_to_blocks(assign_blocks(records, cuts), counts)
                .groupBy(KEY, "bucket", TS, "deal_price_usd", "regular_price_usd", "discount_pct")
                .agg(F.count(F.lit(1)).alias("_copies"))
                .drop("_copies"))
    same_instant = Window.partitionBy(KEY, "bucket", TS)
    classified = (classify_prices(distinct.join(spread_over_blocks(release_dates, cuts), [KEY, "bucket"], "left"))
                  .withColumns({"ambiguous_timestamp": F.count(F.lit(1)).over(same_instant) > 1,
                                "days_from_release": days_between("reported_release_date", TS)}))
    return scan_price_blocks(classified, materialize, path)


def prices_from_timeline(timeline: DataFrame) -> DataFrame:
    return timeline.select(*PRICES_COLUMNS)


def discounts_from_timeline(timeline: DataFrame) -> DataFrame:
    return timeline.filter(F.col("is_discount")).select(*DISCOUNTS_COLUMNS)


def release_dates_of(info: DataFrame) -> DataFrame:
    """(game_id, reported_release_date) from the enriched game_info table."""
    return info.select(F.col("itad_uuid").alias(KEY), F.col("release_date").alias("reported_release_date"))


def build_prices(history: DataFrame, info: DataFrame, **kw) -> DataFrame:
    return prices_from_timeline(build_price_timeline(history, release_dates_of(info), **kw))


def build_discounts(history: DataFrame, info: DataFrame, **kw) -> DataFrame:
    return discounts_from_timeline(build_price_timeline(history, release_dates_of(info), **kw))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names): the same records,
# numbered with plain per-game windows.

def _price_ctes_sql() -> str:
    from saletide.plans.catalog import GAME_INFO_CTES_SQL
    return GAME_INFO_CTES_SQL + r""",
recs AS (
    SELECT DISTINCT itad_uuid AS game_id, timezone('UTC', "timestamp") AS observed_at,
           CAST(deal_price AS DECIMAL(12,2)) AS d, CAST(regular_price AS DECIMAL(12,2)) AS r, percent AS p
    FROM price_history),
prices AS (
    SELECT game_id, observed_at, d AS deal_price_usd, r AS regular_price_usd, p AS discount_pct,
           CAST(row_number() OVER (PARTITION BY game_id ORDER BY observed_at, d NULLS LAST, r NULLS LAST,
                                   p NULLS LAST) AS INTEGER) AS price_record_number,
           CASE WHEN r > 0 THEN round_even(CAST(100 * (r - d) AS DOUBLE) / CAST(r AS DOUBLE), 2) END
               AS calculated_discount_pct,
           CASE WHEN coalesce(d >= 0 AND r > 0 AND d <= r + 0.01 AND p BETWEEN 1 AND 100
                              AND abs(100 * (r - d) - p * r) <= r, false) THEN 'valid_discount'
                WHEN coalesce(d >= 0 AND r >= 0 AND p = 0 AND abs(d - r) <= 0.01, false) THEN 'valid_full_price'
                ELSE 'invalid' END AS record_status,
           count(*) OVER (PARTITION BY game_id, observed_at) > 1 AS ambiguous_timestamp,
           i.release_date AS reported_release_date,
           (epoch_us(observed_at) - epoch_us(CAST(i.release_date AS TIMESTAMP))) / 86400000000.0
               AS days_from_release
    FROM recs LEFT JOIN info i ON i.itad_uuid = recs.game_id),
valid AS (
    SELECT *, lag(record_status) OVER w AS prev_status, lag(observed_at) OVER w AS prev_at
    FROM prices WHERE record_status <> 'invalid'
    WINDOW w AS (PARTITION BY game_id ORDER BY price_record_number)),
episodes AS (
    SELECT *, CAST(sum(CAST(is_episode_start AS INTEGER)) OVER (
                  PARTITION BY game_id ORDER BY price_record_number ROWS UNBOUNDED PRECEDING) AS BIGINT)
                  AS discount_episode_number
    FROM (SELECT *, record_status = 'valid_discount'
                    AND (prev_status IS NULL OR prev_status <> 'valid_discount'
                         OR (epoch_us(observed_at) - epoch_us(prev_at)) / 86400000000.0 > 14) AS is_episode_start
          FROM valid)),
discounts AS (
    SELECT game_id,
           CAST(row_number() OVER (PARTITION BY game_id ORDER BY price_record_number) AS INTEGER)
               AS discount_record_number,
           discount_episode_number, is_episode_start, observed_at, deal_price_usd, regular_price_usd,
           discount_pct, reported_release_date, days_from_release
    FROM episodes WHERE record_status = 'valid_discount')
"""


BUILD_PRICES_SQL = ("WITH " + _price_ctes_sql() + "SELECT "
                    + ", ".join("record_status = 'valid_discount' AS is_discount" if c == "is_discount" else c
                                for c in PRICES_COLUMNS)
                    + " FROM prices")

BUILD_DISCOUNTS_SQL = "WITH " + _price_ctes_sql() + "SELECT * FROM discounts"
