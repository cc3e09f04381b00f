"""The analysis build: dim_game, game_discount_summary, invariants and report.

Everything is computed per game from the price timeline with grouped
aggregates (partial aggregation map-side, so a hot game never gathers in one
task) and joined on the game ID, where both sides hold one row per game.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saletide.functions.columns import days_between, strip_text
from saletide.operators.quantiles import median_of_counts
from saletide.plans.catalog import Catalog
from saletide.plans.prices import (build_price_timeline, discounts_from_timeline,
                                   normalize_prices, prices_from_timeline, release_dates_of)
from saletide.session import shared_dir
from saletide.sources.tables import read_tables

HORIZONS = (30, 90, 180, 365)
COVERAGE_WINDOW = (-1, 7)
RELEASE_PRICE_WINDOW = (-1, 30)
FIRST_DISCOUNT_MIN_DAY = -1

DIM_COLUMNS = ["game_id", "content_type", "reported_release_date", "steam_review_score",
               "steam_review_count", "early_access", "peak_player_count", "title", "tags",
               "is_game", "first_price_observed_at", "price_coverage_start_days",
               "has_price_history", "has_ambiguous_price_history", "discount_timing_eligible"]

SUMMARY_COLUMNS = ["game_id", "discount_timing_eligible", "price_record_count",
                   "invalid_price_record_count", "release_price_usd", "first_discount_at",
                   "first_discount_pct", "median_discount_pct", "max_discount_pct",
                   "discount_episode_count", "reported_release_date", "days_to_first_discount",
                   "followup_days", "has_observed_discount", "right_censored",
                   *[f"discounted_within_{n}_days" for n in HORIZONS]]


def history_cutoff(prices: DataFrame):
    """Latest observation of the whole log, invalid records included, as a
    scalar subquery that stays inside the plan."""
    return prices.agg(F.max("observed_at")).scalar()


def log_cutoff(history: DataFrame):
    """The same cutoff read straight from the raw log: deduplication never
    changes a maximum, so this skips the price build entirely."""
    return normalize_prices(history).agg(F.max("observed_at")).scalar()


def build_games(game_list: DataFrame, info: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per resolved game ID, with metadata where it exists."""
    ids = (game_list.select(strip_text("itad_uuid").alias("game_id"), "title", "source_seq")
           .filter(F.col("game_id").isNotNull() & (F.col("game_id") != ""))
           .groupBy("game_id").agg(F.min_by("title", "source_seq").alias("list_title")))
    meta = info.select(F.col("itad_uuid").alias("game_id"), F.col("title").alias("info_title"),
                       F.col("type").alias("content_type"),
                       F.col("release_date").alias("reported_release_date"),
                       F.col("steam_score").alias("steam_review_score"),
                       "steam_review_count", "early_access", "peak_player_count")
    tag_lists = (tags.filter(F.col("tag").isNotNull())
                 .groupBy(F.col("itad_uuid").alias("game_id"))
                 .agg(F.sort_array(F.collect_set("tag")).alias("tags")))
    return (ids.join(meta, "game_id", "left").join(tag_lists, "game_id", "left")
            .withColumns({"title": F.coalesce("info_title", "list_title"),
                          "tags": F.coalesce("tags", F.array().cast("array<string>")),
                          "is_game": F.coalesce(F.col("content_type") == "game", F.lit(False))})
            .drop("info_title", "list_title"))


def price_coverage(prices: DataFrame) -> DataFrame:
    """Per priced game: its first and last observation, and whether two records share an instant."""
    return prices.groupBy("game_id").agg(
        F.min("observed_at").alias("first_price_observed_at"), F.max("observed_at").alias("last_price_observed_at"),
        F.bool_or("ambiguous_timestamp").alias("_amb"))


def add_coverage(games: DataFrame, prices: DataFrame, cutoff=None) -> DataFrame:
    """dim_game: coverage of each game's log and the timing-eligibility flag."""
    return with_eligibility(games, price_coverage(prices), history_cutoff(prices) if cutoff is None else cutoff)


def with_eligibility(games: DataFrame, coverage: DataFrame, cutoff: Column) -> DataFrame:
    """dim_game from the games and what ``price_coverage`` found."""
    start = days_between("reported_release_date", "first_price_observed_at")
    lo, hi = COVERAGE_WINDOW
    df = games.join(coverage, "game_id", "left").withColumns({
        "price_coverage_start_days": start,
        "has_price_history": F.col("first_price_observed_at").isNotNull(),
        "has_ambiguous_price_history": F.coalesce("_amb", F.lit(False))})
    eligible = (F.col("is_game") & F.col("reported_release_date").isNotNull()
                & (F.col("reported_release_date").cast("timestamp_ntz") <= cutoff)
                & F.col("has_price_history")
                & F.col("price_coverage_start_days").between(lo, hi)
                & ~F.col("has_ambiguous_price_history"))
    return (df.withColumn("discount_timing_eligible", F.coalesce(eligible, F.lit(False)))
            .select(*DIM_COLUMNS))


def price_facts(prices: DataFrame, discounts: DataFrame) -> DataFrame:
    """What the summary tells of each priced game, apart from what depends on the end of the log."""
    counts = (prices.groupBy("game_id")
              .agg(F.count(F.lit(1)).alias("price_record_count"),
                   F.count_if(F.col("record_status") == "invalid").alias("invalid_price_record_count")))
    lo, hi = RELEASE_PRICE_WINDOW
    launch = (prices.filter((F.col("record_status") != "invalid") & (F.col("regular_price_usd") > 0)
                            & F.col("days_from_release").between(lo, hi))
              .groupBy("game_id")
              .agg(F.min_by("regular_price_usd", "price_record_number").alias("release_price_usd")))
    post = discounts.filter(F.col("days_from_release") >= FIRST_DISCOUNT_MIN_DAY)
    stats = (post.groupBy("game_id")
             .agg(F.min("observed_at").alias("first_discount_at"),
                  F.min_by("discount_pct", "discount_record_number").alias("first_discount_pct"),
                  F.max("discount_pct").alias("max_discount_pct"),
                  F.count_distinct("discount_episode_number").alias("discount_episode_count")))
    # The percent is a small integer, so the median comes from per-game value
    # counts: exact, and bounded per game whatever its number of records.
    medians = median_of_counts(post.groupBy("game_id", "discount_pct").count(),
                               ["game_id"], "discount_pct", "count", "median_discount_pct", bounded=True)
    return (counts.join(launch, "game_id", "left").join(stats, "game_id", "left")
            .join(medians, "game_id", "left"))


def build_summary(dim: DataFrame, prices: DataFrame, discounts: DataFrame, cutoff=None) -> DataFrame:
    """game_discount_summary: one row per dim_game game."""
    return summarize(dim, price_facts(prices, discounts), history_cutoff(prices) if cutoff is None else cutoff)


def summarize(dim: DataFrame, facts: DataFrame, cutoff: Column) -> DataFrame:
    """game_discount_summary from what ``price_facts`` found."""
    df = dim.select("game_id", "discount_timing_eligible", "reported_release_date").join(facts, "game_id", "left")
    eligible = F.col("discount_timing_eligible")
    raw_days = days_between("reported_release_date", "first_discount_at")
    observed = F.col("first_discount_at").isNotNull()
    df = df.withColumns({
        "price_record_count": F.coalesce("price_record_count", F.lit(0)).cast("bigint"),
        "invalid_price_record_count": F.coalesce("invalid_price_record_count", F.lit(0)).cast("bigint"),
        "discount_episode_count": F.coalesce("discount_episode_count", F.lit(0)).cast("bigint"),
        "days_to_first_discount": F.when(eligible & raw_days.isNotNull(), F.greatest(raw_days, F.lit(0.0))),
        "followup_days": F.timestamp_diff("MICROSECOND", F.col("reported_release_date").cast("timestamp_ntz"),
                                          cutoff) / F.lit(86_400_000_000.0),
        "has_observed_discount": observed,
        "right_censored": eligible & ~observed})
    flags = {}
    for n in HORIZONS:
        available = eligible & F.coalesce(F.col("followup_days") >= n, F.lit(False))
        within = F.coalesce(F.col("days_to_first_discount").between(0, n), F.lit(False))
        flags[f"discounted_within_{n}_days"] = F.when(available, within)
    return df.withColumns(flags).select(*SUMMARY_COLUMNS)


VALIDATION_CHECKS = ["unique_game_id", "unique_price_key", "known_priced_game", "discount_count",
                     "discount_range", "summary_grain", "nonnegative_days", "censoring",
                     "horizon_nulls"]


def validate(dim: DataFrame, prices: DataFrame, discounts: DataFrame, summary: DataFrame) -> DataFrame:
    """The nine invariants as (check, violations); zero everywhere means publishable.

    Each table is aggregated once into a one-row struct that the result reads
    as a scalar subquery.
    """
    key = ["game_id", "observed_at", "deal_price_usd", "regular_price_usd", "discount_pct"]
    repeats = lambda c: F.coalesce(F.sum(F.when(F.col(c) > 1, F.col(c) - 1)), F.lit(0))
    d = (dim.groupBy("game_id").count()
         .agg(F.struct(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
                       (F.coalesce(F.sum(F.when(F.col("game_id").isNull(), F.col("count"))), F.lit(0))
                        + F.coalesce(F.sum(F.when(F.col("game_id").isNotNull() & (F.col("count") > 1),
                                                  F.col("count") - 1)), F.lit(0))).alias("bad")))
         .scalar())
    pk = prices.groupBy(*key).count().agg(repeats("count")).scalar()
    # Counted per game first, so that the join moves games rather than records.
    unknown = (prices.groupBy("game_id").agg(F.count(F.lit(1)).alias("records"))
               .join(dim.select("game_id"), "game_id", "left_anti")
               .agg(F.coalesce(F.sum("records"), F.lit(0))).scalar())
    n_valid = prices.agg(F.count_if(F.col("record_status") == "valid_discount")).scalar()
    disc = discounts.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.count_if(
        ~F.coalesce(F.col("discount_pct").between(1, 100), F.lit(False))).alias("range"))).scalar()
    eligible = F.col("discount_timing_eligible")
    horizon_bad = F.lit(0)
    for n in HORIZONS:
        available = eligible & F.coalesce(F.col("followup_days") >= n, F.lit(False))
        horizon_bad = horizon_bad + (~available & F.col(f"discounted_within_{n}_days").isNotNull()).cast("int")
    sm = (summary.groupBy("game_id")
          .agg(F.count(F.lit(1)).alias("count"),
               F.count_if(F.col("days_to_first_discount") < 0).alias("neg"),
               F.count_if(~F.col("right_censored").eqNullSafe(
                   eligible & ~F.col("has_observed_discount"))).alias("cen"),
               F.sum(horizon_bad).alias("hor"))
          .agg(F.struct(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"), repeats("count").alias("rep"),
                        F.coalesce(F.sum("neg"), F.lit(0)).alias("neg"),
                        F.coalesce(F.sum("cen"), F.lit(0)).alias("cen"),
                        F.coalesce(F.sum("hor"), F.lit(0)).alias("hor")))
          .scalar())
    values = [
        ("unique_game_id", d["bad"]),
        ("unique_price_key", pk),
        ("known_priced_game", unknown),
        ("discount_count", F.abs(n_valid - disc["rows"])),
        ("discount_range", disc["range"]),
        ("summary_grain", F.abs(sm["rows"] - d["rows"]) + sm["rep"]),
        ("nonnegative_days", sm["neg"]),
        ("censoring", sm["cen"]),
        ("horizon_nulls", sm["hor"]),
    ]
    spark = dim.sparkSession
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), v.cast("bigint").alias("violations"))
                      for name, v in values])
    return spark.range(1).select(F.inline(pairs))


def quality_report(history: DataFrame, dim: DataFrame, prices: DataFrame,
                   discounts: DataFrame, summary: DataFrame) -> DataFrame:
    """The eight headline metrics of one build, as one row."""
    d = dim.agg(F.struct(F.count(F.lit(1)).alias("n"),
                         F.count_if("discount_timing_eligible").alias("e"))).scalar()
    p = prices.agg(F.struct(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.col("record_status") == "invalid").alias("bad"),
                            F.max("observed_at").alias("cutoff"))).scalar()
    return dim.sparkSession.range(1).select(
        d["n"].alias("resolved_games"),
        history.agg(F.count(F.lit(1))).scalar().alias("source_price_records"),
        p["n"].alias("distinct_price_records"),
        discounts.agg(F.count(F.lit(1))).scalar().alias("valid_discount_records"),
        p["bad"].alias("invalid_price_records"),
        d["e"].alias("eligible_games"),
        summary.agg(F.count_if("right_censored")).scalar().alias("right_censored_games"),
        p["cutoff"].alias("cutoff"))


class AnalysisBuild:
    """The analysis tables of one root as lazily built, shared plans.

    Each table is planned on first use, so a job that needs only the price
    records never plans the summary.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, catalog: Catalog | None = None,
                 history: DataFrame | None = None, materialize: bool = True, **scan_options):
        self.spark = spark
        self.materialize = materialize
        self.catalog = catalog or Catalog(spark, root)
        if history is None:
            history = read_tables(spark, root, ["price_history"])["price_history"]
        self.history = history
        self.scan_options = scan_options

    @cached_property
    def timeline(self) -> DataFrame:
        """The classified, numbered records of every game.

        Several tables read the timeline, so by default its scanned records
        are written once to the shared checkpoint folder instead of being
        recomputed by each reader; the written table also cuts the lineage,
        so a lost executor never replays the scan.
        """
        if self.materialize:
            shared_dir(self.spark)
        return build_price_timeline(self.history, release_dates_of(self.catalog.info),
                                    materialize=self.materialize, **self.scan_options)

    @cached_property
    def prices(self) -> DataFrame:
        return prices_from_timeline(self.timeline)

    @cached_property
    def discounts(self) -> DataFrame:
        return discounts_from_timeline(self.timeline)

    @cached_property
    def cutoff(self):
        return log_cutoff(self.history)

    @cached_property
    def games(self) -> DataFrame:
        return build_games(self.catalog.game_list, self.catalog.info, self.catalog.tags)

    @cached_property
    def dim(self) -> DataFrame:
        return add_coverage(self.games, self.prices, self.cutoff)

    @cached_property
    def summary(self) -> DataFrame:
        return build_summary(self.dim, self.prices, self.discounts, self.cutoff)

    def validation(self) -> DataFrame:
        return validate(self.dim, self.prices, self.discounts, self.summary)

    def report(self) -> DataFrame:
        return quality_report(self.history, self.dim, self.prices, self.discounts, self.summary)


def build_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return AnalysisBuild(spark, root).prices


def build_discounts_job(spark: SparkSession, root: str) -> DataFrame:
    return AnalysisBuild(spark, root).discounts


def build_dim_game_job(spark: SparkSession, root: str) -> DataFrame:
    return AnalysisBuild(spark, root).dim


def build_discount_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return AnalysisBuild(spark, root).summary


def validate_analysis_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return AnalysisBuild(spark, root).validation()


def data_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return AnalysisBuild(spark, root).report()


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names).

def _analysis_ctes_sql() -> str:
    from saletide.plans.prices import _price_ctes_sql
    return _price_ctes_sql() + r""",
cutoff AS (SELECT max(observed_at) AS c FROM prices),
ids AS (
    SELECT game_id, arg_min(title, source_seq) AS list_title FROM (
        SELECT regexp_replace(itad_uuid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS game_id, title, source_seq
        FROM game_list WHERE itad_uuid IS NOT NULL)
    WHERE game_id <> '' GROUP BY game_id),
tag_lists AS (SELECT itad_uuid AS game_id, list_sort(list_distinct(list(tag))) AS tags FROM game_tags GROUP BY 1),
coverage AS (
    SELECT game_id, min(observed_at) AS first_price_observed_at, bool_or(ambiguous_timestamp) AS amb
    FROM prices GROUP BY game_id),
dim AS (
    SELECT ids.game_id, i.type AS content_type, i.release_date AS reported_release_date,
           i.steam_score AS steam_review_score, i.steam_review_count, i.early_access, i.peak_player_count,
           coalesce(i.title, ids.list_title) AS title, coalesce(t.tags, []::VARCHAR[]) AS tags,
           coalesce(i.type = 'game', false) AS is_game, cv.first_price_observed_at,
           (epoch_us(cv.first_price_observed_at) - epoch_us(CAST(i.release_date AS TIMESTAMP))) / 86400000000.0
               AS price_coverage_start_days,
           cv.first_price_observed_at IS NOT NULL AS has_price_history,
           coalesce(cv.amb, false) AS has_ambiguous_price_history,
           coalesce(i.type = 'game' AND i.release_date IS NOT NULL
                    AND CAST(i.release_date AS TIMESTAMP) <= (SELECT c FROM cutoff)
                    AND cv.first_price_observed_at IS NOT NULL
                    AND (epoch_us(cv.first_price_observed_at) - epoch_us(CAST(i.release_date AS TIMESTAMP)))
                        / 86400000000.0 BETWEEN -1 AND 7
                    AND NOT coalesce(cv.amb, false), false) AS discount_timing_eligible
    FROM ids LEFT JOIN info i ON i.itad_uuid = ids.game_id
             LEFT JOIN tag_lists t ON t.game_id = ids.game_id
             LEFT JOIN coverage cv ON cv.game_id = ids.game_id),
counts AS (
    SELECT game_id, count(*) AS n, count(*) FILTER (WHERE record_status = 'invalid') AS bad
    FROM prices GROUP BY game_id),
launch AS (
    SELECT game_id, arg_min(regular_price_usd, price_record_number) AS release_price_usd FROM prices
    WHERE record_status <> 'invalid' AND regular_price_usd > 0 AND days_from_release BETWEEN -1 AND 30
    GROUP BY game_id),
first_discounts AS (
    SELECT game_id, min(observed_at) AS first_discount_at,
           arg_min(discount_pct, discount_record_number) AS first_discount_pct,
           quantile_cont(discount_pct, 0.5) AS median_discount_pct, max(discount_pct) AS max_discount_pct,
           count(DISTINCT discount_episode_number) AS episodes
    FROM discounts WHERE days_from_release >= -1 GROUP BY game_id),
timing AS (
    SELECT d.game_id, d.discount_timing_eligible AS eligible, d.reported_release_date,
           coalesce(c.n, 0) AS price_record_count, coalesce(c.bad, 0) AS invalid_price_record_count,
           l.release_price_usd, f.first_discount_at, f.first_discount_pct, f.median_discount_pct,
           f.max_discount_pct, coalesce(f.episodes, 0) AS discount_episode_count,
           CASE WHEN d.discount_timing_eligible AND f.first_discount_at IS NOT NULL
                THEN greatest((epoch_us(f.first_discount_at) - epoch_us(CAST(d.reported_release_date AS TIMESTAMP)))
                              / 86400000000.0, 0.0) END AS days_to_first_discount,
           (epoch_us((SELECT c FROM cutoff)) - epoch_us(CAST(d.reported_release_date AS TIMESTAMP)))
               / 86400000000.0 AS followup_days
    FROM dim d LEFT JOIN counts c USING (game_id) LEFT JOIN launch l USING (game_id)
               LEFT JOIN first_discounts f USING (game_id)),
summary AS (
    SELECT game_id, eligible AS discount_timing_eligible, price_record_count, invalid_price_record_count,
           release_price_usd, first_discount_at, first_discount_pct, median_discount_pct, max_discount_pct,
           discount_episode_count, reported_release_date, days_to_first_discount, followup_days,
           first_discount_at IS NOT NULL AS has_observed_discount,
           eligible AND first_discount_at IS NULL AS right_censored,
           CASE WHEN eligible AND coalesce(followup_days >= 30, false)
                THEN coalesce(days_to_first_discount BETWEEN 0 AND 30, false) END AS discounted_within_30_days,
           CASE WHEN eligible AND coalesce(followup_days >= 90, false)
                THEN coalesce(days_to_first_discount BETWEEN 0 AND 90, false) END AS discounted_within_90_days,
           CASE WHEN eligible AND coalesce(followup_days >= 180, false)
                THEN coalesce(days_to_first_discount BETWEEN 0 AND 180, false) END AS discounted_within_180_days,
           CASE WHEN eligible AND coalesce(followup_days >= 365, false)
                THEN coalesce(days_to_first_discount BETWEEN 0 AND 365, false) END AS discounted_within_365_days
    FROM timing),
comparison_base AS (
    SELECT d.game_id, d.title, d.tags, CAST(year(d.reported_release_date) AS INTEGER) AS release_year, d.steam_review_score,
           d.early_access, s.release_price_usd,
           CASE WHEN s.release_price_usd < 0 THEN NULL WHEN s.release_price_usd < 10 THEN 'Under $10'
                WHEN s.release_price_usd < 20 THEN '$10–19.99' WHEN s.release_price_usd < 30 THEN '$20–29.99'
                WHEN s.release_price_usd < 60 THEN '$30–59.99' WHEN s.release_price_usd >= 60 THEN '$60+'
           END AS price_band,
           s.days_to_first_discount, s.first_discount_pct, s.followup_days, s.discounted_within_30_days,
           s.discounted_within_90_days, s.discounted_within_180_days, s.discounted_within_365_days
    FROM dim d JOIN summary s USING (game_id)
    WHERE d.is_game AND d.discount_timing_eligible)
"""


BUILD_DIM_GAME_SQL = "WITH " + _analysis_ctes_sql() + "SELECT * FROM dim"

BUILD_DISCOUNT_SUMMARY_SQL = "WITH " + _analysis_ctes_sql() + "SELECT * FROM summary"

DATA_QUALITY_REPORT_SQL = "WITH " + _analysis_ctes_sql() + """
SELECT (SELECT count(*) FROM dim) AS resolved_games, (SELECT count(*) FROM price_history) AS source_price_records,
       (SELECT count(*) FROM prices) AS distinct_price_records,
       (SELECT count(*) FROM discounts) AS valid_discount_records,
       (SELECT count(*) FROM prices WHERE record_status = 'invalid') AS invalid_price_records,
       (SELECT count(*) FROM dim WHERE discount_timing_eligible) AS eligible_games,
       (SELECT count(*) FROM summary WHERE right_censored) AS right_censored_games,
       (SELECT c FROM cutoff) AS cutoff"""

VALIDATE_ANALYSIS_TABLES_SQL = "WITH " + _analysis_ctes_sql() + """
SELECT * FROM (VALUES
    ('unique_game_id', (SELECT count(*) - count(DISTINCT game_id) + count(*) FILTER (WHERE game_id IS NULL) FROM dim)),
    ('unique_price_key', (SELECT count(*) FROM prices) - (SELECT count(*) FROM (SELECT DISTINCT game_id,
        observed_at, deal_price_usd, regular_price_usd, discount_pct FROM prices))),
    ('known_priced_game', (SELECT count(*) FROM prices WHERE game_id NOT IN (SELECT game_id FROM dim))),
    ('discount_count', abs((SELECT count(*) FROM discounts)
                           - (SELECT count(*) FROM prices WHERE record_status = 'valid_discount'))),
    ('discount_range', (SELECT count(*) FROM discounts WHERE NOT coalesce(discount_pct BETWEEN 1 AND 100, false))),
    ('summary_grain', abs((SELECT count(*) FROM summary) - (SELECT count(*) FROM dim))
                      + (SELECT count(*) - count(DISTINCT game_id) FROM summary)),
    ('nonnegative_days', (SELECT count(*) FROM summary WHERE days_to_first_discount < 0)),
    ('censoring', (SELECT count(*) FROM summary WHERE right_censored IS DISTINCT FROM
                   (discount_timing_eligible AND NOT has_observed_discount))),
    ('horizon_nulls', (SELECT count(*) FILTER (WHERE NOT (discount_timing_eligible AND coalesce(followup_days >= 30, false))
                                               AND discounted_within_30_days IS NOT NULL)
                            + count(*) FILTER (WHERE NOT (discount_timing_eligible AND coalesce(followup_days >= 90, false))
                                               AND discounted_within_90_days IS NOT NULL)
                            + count(*) FILTER (WHERE NOT (discount_timing_eligible AND coalesce(followup_days >= 180, false))
                                               AND discounted_within_180_days IS NOT NULL)
                            + count(*) FILTER (WHERE NOT (discount_timing_eligible AND coalesce(followup_days >= 365, false))
                                               AND discounted_within_365_days IS NOT NULL) FROM summary))
) v("check", violations)"""


# ---------------------------------------------------------------------------
# Further analyses on the built tables.


def discount_survival_curve(summary: DataFrame) -> DataFrame:
    """Share of eligible games not yet discounted, by whole day since release.

    A product-limit (Kaplan-Meier) estimate that uses the censoring the
    summary records: a discounted game leaves the risk set on the day of its
    first discount, an undiscounted one on its last day of follow-up.  Times
    are cut to whole days, so the curve has one row per day on which a game
    left the risk set, and its length is bounded by the longest follow-up,
    never by the number of games.  Columns: day, at_risk, discounted, censored,
    still_undiscounted (the survival share).
    """
    eligible = summary.filter(F.col("discount_timing_eligible"))
    event = F.col("days_to_first_discount").isNotNull()
    time = F.when(event, F.col("days_to_first_discount")).otherwise(F.col("followup_days"))
    per_day = (eligible.filter(time.isNotNull() & (time >= 0))
               .select(F.floor(time).cast("int").alias("day"), event.alias("_event"))
               .groupBy("day")
               .agg(F.count_if("_event").alias("discounted"), F.count_if(~F.col("_event")).alias("censored")))
    # One row per day present: a bounded table, so a single ordered window is fine.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum(F.col("discounted") + F.col("censored")).over(later)
    curve = per_day.withColumn("at_risk", at_risk)
    factor = F.lit(1.0) - F.col("discounted") / F.col("at_risk")
    # exp(sum(log)) turns the running product into a running sum; a factor of
    # 0 (everyone left discounted) makes every later share 0.
    zero_seen = F.max((factor <= 0).cast("int")).over(upto)
    log_sum = F.sum(F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0))).over(upto)
    return (curve.withColumn("still_undiscounted",
                             F.when(zero_seen == 1, F.lit(0.0)).otherwise(F.exp(log_sum)))
            .select("day", F.col("at_risk").cast("bigint").alias("at_risk"),
                    F.col("discounted").cast("bigint").alias("discounted"),
                    F.col("censored").cast("bigint").alias("censored"), "still_undiscounted"))


def discount_episodes(discounts: DataFrame) -> DataFrame:
    """One row per discount episode: its first and last discount record, span and depths.

    A grouped aggregate on (game, episode) with map-side combining, so a game
    with thousands of episodes spreads like any other key.
    """
    return (discounts.groupBy("game_id", "discount_episode_number")
            .agg(F.min("observed_at").alias("started_at"), F.max("observed_at").alias("last_discount_at"),
                 F.count(F.lit(1)).alias("discount_records"),
                 F.min("discount_pct").alias("min_discount_pct"), F.max("discount_pct").alias("max_discount_pct"),
                 F.min_by("discount_pct", "discount_record_number").alias("opening_discount_pct"))
            .withColumn("span_days", days_between("started_at", "last_discount_at")))


def daily_sale_share(prices: DataFrame) -> DataFrame:
    """How much of the catalogue is on sale on each UTC day, and how deeply.

    The log holds changes, so a game's last valid record of a day stays in force
    until its next one.  Each game adds only its changes from one such state to
    the next; the running sums then go over calendar days, of which there are few.
    """
    state = (prices.filter(F.col("record_status") != "invalid")
             .groupBy("game_id", F.col("observed_at").cast("date").alias("day"))
             .agg(F.max_by(F.when(F.col("is_discount"), F.col("discount_pct")), "price_record_number").alias("cut")))
    earlier = Window.partitionBy("game_id").orderBy("day")
    on_sale, cut = F.col("cut").isNotNull().cast("int"), F.coalesce("cut", F.lit(0))
    changes = (state.select("day", F.row_number().over(earlier).alias("nth"),
                            (on_sale - F.lag(on_sale, 1, 0).over(earlier)).alias("sales"),
                            (cut - F.lag(cut, 1, 0).over(earlier)).alias("cuts"))
               .groupBy("day").agg(F.count_if(F.col("nth") == 1).alias("games"), F.sum("sales").alias("sales"), F.sum("cuts").alias("cuts")))
    days = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c)
    return (days.join(changes, "day", "left").select("day", total("games"), total("sales"), total("cuts"))
            .select("day", F.col("games").alias("tracked_games"), F.col("sales").alias("games_on_sale"),
                    (F.lit(100.0) * F.col("sales") / F.col("games")).alias("on_sale_pct"),
                    F.try_divide(F.col("cuts").cast("double"), F.col("sales")).alias("mean_discount_pct")))


def daily_sale_share_job(spark: SparkSession, root: str) -> DataFrame:
    history = read_tables(spark, root, ["price_history"])["price_history"]
    no_dates = spark.createDataFrame([], "game_id string, reported_release_date date")
    return daily_sale_share(prices_from_timeline(build_price_timeline(history, no_dates, materialize=True)))


def discount_survival_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_survival_curve(AnalysisBuild(spark, root).summary)


def discount_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_episodes(AnalysisBuild(spark, root).discounts)


def discount_rates_by_release_year(summary: DataFrame) -> DataFrame:
    """First-discount rates per release year, over games that were watched long enough.

    A horizon's share is NULL while no game of the year has been out that long.
    """
    def horizon(n: int) -> list[Column]:
        flag = F.col(f"discounted_within_{n}_days")
        return [F.count(flag).alias(f"observed_games_{n}"), (F.avg(flag.cast("double")) * 100).alias(f"discounted_within_{n}_pct")]
    return (summary.filter("discount_timing_eligible").groupBy(F.year("reported_release_date").alias("release_year"))
            .agg(F.count("*").alias("eligible_games"), F.count_if("right_censored").alias("right_censored_games"),
                 *(c for n in HORIZONS for c in horizon(n))))


def build_discount_summary_by_release_year_job(spark: SparkSession, root: str) -> DataFrame:
    return discount_rates_by_release_year(AnalysisBuild(spark, root).summary)


def _daily_sale_share_sql() -> str:
    from saletide.plans.prices import _price_ctes_sql
    return "WITH " + _price_ctes_sql() + """,
states AS (
    SELECT game_id, CAST(observed_at AS DATE) AS since, arg_max(record_status, price_record_number) AS status,
           arg_max(discount_pct, price_record_number) AS cut
    FROM prices WHERE record_status <> 'invalid' GROUP BY ALL),
spans AS (SELECT *, lead(since) OVER (PARTITION BY game_id ORDER BY since) AS until FROM states),
days AS (SELECT CAST(unnest(generate_series(min(since), max(since), INTERVAL 1 DAY)) AS DATE) AS day FROM states)
SELECT day, count(*) AS tracked_games, count(*) FILTER (WHERE status = 'valid_discount') AS games_on_sale,
       100.0 * count(*) FILTER (WHERE status = 'valid_discount') / count(*) AS on_sale_pct,
       avg(cut) FILTER (WHERE status = 'valid_discount') AS mean_discount_pct
FROM days JOIN spans ON since <= day AND (until IS NULL OR until > day) GROUP BY day"""


DAILY_SALE_SHARE_SQL = _daily_sale_share_sql()
