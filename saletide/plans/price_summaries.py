"""Typical prices of any tag and period from small summaries that are kept as a table.

A summary is a quantile sketch of one month's prices.  Sketches of the same months can be
merged, so years and all time are answered without the price log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.plans.analysis import AnalysisBuild
from saletide.sources.tables import output_path, publish

PROBABILITIES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Size of a sketch: ranks are off by a quarter of a percent at most, almost surely.
SKETCH_SIZE = 2_000


def monthly_price_summaries(prices: DataFrame, games: DataFrame) -> DataFrame:
    """(scope, tag, month, records, sketch): the deal prices of all valid records, and of each tag's games, per UTC month.

    Records are summed up per game and month first, so neither a game with very many
    records nor a common tag moves more than a sketch for each of its months.
    """
    valid = prices.where("record_status <> 'invalid'")
    cents = (F.col("deal_price_usd") * 100).cast("long")
    of_games = valid.groupBy("game_id", F.date_format("observed_at", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("records"), F.kll_sketch_agg_bigint(cents, F.lit(SKETCH_SIZE)).alias("sketch"))
    of = lambda scope, tag: F.struct(F.lit(scope).alias("scope"), tag.alias("tag"))
    tags = F.coalesce(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())), F.array().cast("array<string>"))
    groups = F.concat(F.array(of("catalogue", F.lit(""))), F.transform(tags, lambda t: of("tag", t)))
    return (of_games.join(games.select("game_id", "tags"), "game_id", "left").select("month", "records", "sketch", F.inline(groups))
            .groupBy("scope", "tag", "month").agg(F.sum("records").alias("records"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per scope, tag and period (month, year and all time) from monthly summaries alone."""
    period = F.explode(F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all")))
    merged = (summaries.select("scope", "tag", period.alias("period"), "records", "sketch").groupBy("scope", "tag", "period")
              .agg(F.sum("records").alias("records"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    prices = F.array(*(F.struct(F.lit(p).alias("probability"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias("cents")) for p in PROBABILITIES))
    return merged.select("scope", "tag", "period", "records", F.inline(prices)).select(
        "scope", "tag", "period", "probability", "records", (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(12,2)").alias("price"))


def price_quantile_history_job(spark: SparkSession, root: str) -> DataFrame:
    build = AnalysisBuild(spark, root)
    return price_quantiles(publish(monthly_price_summaries(build.prices, build.games), output_path(spark, "monthly_price_summaries")))
