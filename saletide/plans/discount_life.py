"""How discounts develop over the years after release, for indie games and all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.columns import days_between
from saletide.operators.asof import join_in_force
from saletide.plans.analysis import AnalysisBuild
from saletide.plans.cohorts import comparison_base
from saletide.plans.price_lookups import episode_spans
from saletide.session import materialize_table

YEAR_DAYS = 365


def discount_life(games: DataFrame, spans: DataFrame, prices: DataFrame) -> DataFrame:
    """Per year of life: games watched to its end, how many were on sale in it, for how long and how deeply at most.

    ``games`` has ``game_id``, ``indie``, ``release_date`` and ``followup_days``; ``spans``
    are the times on sale.  Each game adds one row per year, whatever its number of records.
    """
    last_year = F.floor(F.col("followup_days") / YEAR_DAYS).cast("int")
    years = games.where(F.col("followup_days") >= YEAR_DAYS).select("game_id", "indie", "release_date", F.explode(F.sequence(F.lit(1), last_year)).alias("life_year"))
    released = games.select("game_id", "release_date")

    start, end = days_between("release_date", "starts_at"), days_between("release_date", "ends_at")
    year_of = lambda days: F.greatest(F.lit(1), F.floor(days / YEAR_DAYS) + 1).cast("int")
    pieces = (spans.join(released, "game_id").select("game_id", start.alias("start"), end.alias("end")).where("end > 0 and start < end")
              .select("*", F.explode(F.sequence(year_of(F.col("start")), year_of(F.col("end")))).alias("life_year")))
    days = F.least("end", F.col("life_year") * YEAR_DAYS) - F.greatest("start", (F.col("life_year") - 1) * YEAR_DAYS)
    on_sale = pieces.groupBy("game_id", "life_year").agg(F.sum(F.greatest(days, F.lit(0.0))).alias("days_on_sale")).where("days_on_sale > 0")

    # The deepest discount of a year is one that began in it, or the one in force when it began.
    valid = prices.where("record_status <> 'invalid'").select("game_id", "observed_at", "price_record_number", "is_discount", "discount_pct", "days_from_release")
    begun = (valid.where("is_discount and days_from_release >= 0").groupBy("game_id", year_of(F.col("days_from_release")).alias("life_year"))
             .agg(F.max("discount_pct").alias("begun_pct")))
    begins = F.expr(f"cast(date_add(release_date, (life_year - 1) * {YEAR_DAYS}) as timestamp_ntz)")
    carried = join_in_force(years.select("game_id", "life_year", begins.alias("observed_at")), valid.drop("days_from_release"), "price_record_number").select(
        "game_id", "life_year", F.when(F.col("in_force.is_discount"), F.col("in_force.discount_pct")).alias("carried_pct"))

    key = ["game_id", "life_year"]
    watched = years.join(on_sale, key, "left").join(begun, key, "left").join(carried, key, "left")
    discounted = F.col("days_on_sale").isNotNull()
    return watched.groupBy("indie", "life_year").agg(
        F.count("*").alias("games"), (100.0 * F.count_if(discounted) / F.count("*")).alias("discounted_pct"),
        F.avg(F.coalesce("days_on_sale", F.lit(0.0)) * 100 / YEAR_DAYS).alias("on_sale_pct"),
        F.percentile(F.when(discounted, F.greatest("begun_pct", "carried_pct")), F.lit(0.5)).alias("median_deepest_pct"))


def discount_life_indie_and_rest_job(spark: SparkSession, root: str) -> DataFrame:
    build = AnalysisBuild(spark, root)
    build.dim = materialize_table(build.dim, "games")
    cohort = comparison_base(build.dim, materialize_table(build.summary, "summary"))
    games = cohort.select("game_id", F.array_contains("tags", "Indie").alias("indie"), "followup_days").join(
        build.dim.select("game_id", F.col("reported_release_date").alias("release_date")), "game_id")
    return discount_life(materialize_table(games, "watched-games"), episode_spans(build.timeline), build.prices)
