"""Games with a day-zero sale against otherwise similar games without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.columns import price_tier
from saletide.plans.catalog import Catalog
from saletide.plans.explore import days_first_discount, max_regular_price
from saletide.plans.stats import day_zero_population
from saletide.sources.tables import read_tables


def matched_difference(rows: DataFrame, treated: str, strata: list[str], measures: list[str]) -> DataFrame:
    """For each measure, how the ``treated`` rows differ from the others, over all rows and within equal strata.

    The difference within strata weighs each stratum that has both groups by its treated
    rows.  Both are also given in sample deviations of the treated rows.  Rows without a
    value sit out that measure; figures that are not defined are NULL.
    """
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures)))
    long = rows.select(F.col(treated).alias("treated"), *strata, values.alias("m")).select("treated", *strata, "m.*").where("value is not null")
    total = lambda c, flag: F.coalesce(F.sum(F.when(flag, F.col(c))), F.lit(0.0))
    is_treated, is_other = F.col("treated"), ~F.col("treated")
    cells = long.groupBy("measure", *strata).agg(
        F.count_if(is_treated).alias("n1"), F.count_if(is_other).alias("n0"), F.avg(F.when(is_treated, F.col("value"))).alias("mean1"),
        F.avg(F.when(is_other, F.col("value"))).alias("mean0"))
    both = (F.col("n1") > 0) & (F.col("n0") > 0)
    matched = cells.withColumn("weighted", F.col("n1") * (F.col("mean1") - F.col("mean0"))).groupBy("measure").agg(
        F.coalesce(F.sum(F.when(both, F.col("n1"))), F.lit(0)).alias("matched_games"), total("weighted", both).alias("weighted"))
    whole = long.groupBy("measure").agg(
        F.count_if(is_treated).alias("treated_games"), F.stddev_samp(F.when(is_treated, F.col("value"))).alias("deviation"),
        (F.avg(F.when(is_treated, F.col("value"))) - F.avg(F.when(is_other, F.col("value")))).alias("difference"))
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    found = (names.join(whole, "measure", "left").join(matched, "measure", "left")
             .withColumn("matched_difference", F.try_divide("weighted", "matched_games")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return found.select("measure", count("treated_games"), count("matched_games"), "difference", "matched_difference",
                        F.try_divide("difference", "deviation").alias("standardized"),
                        F.try_divide("matched_difference", "deviation").alias("matched_standardized"))


def matched_day_zero_effect(history: DataFrame, info: DataFrame) -> DataFrame:
    """Log peak players of games with and without a day-zero sale, and how alike the two groups are otherwise.

    Similar games share release year, review tier and price tier.
    """
    population = day_zero_population(days_first_discount(history, info)).select("itad_uuid", "day_zero_sale", "log_peak")
    games = population.join(info, "itad_uuid").join(max_regular_price(history).where("max_regular_price is not null"), "itad_uuid").withColumns({
        "release_year": F.year("release_date"), "price_tier": price_tier("max_regular_price"),
        "regular_price": F.col("max_regular_price"), "release_day": F.datediff("release_date", F.lit("1970-01-01").cast("date")),
        "log_reviews": F.log1p("steam_review_count")})
    found = matched_difference(games, "day_zero_sale", ["release_year", "review_tier", "price_tier"],
                               ["log_peak", "steam_score", "regular_price", "release_day", "log_reviews"])
    return found.withColumnRenamed("treated_games", "day_zero_games")


def matched_day_zero_effect_job(spark: SparkSession, root: str) -> DataFrame:
    history = read_tables(spark, root, ["price_history"])["price_history"]
    return matched_day_zero_effect(history, Catalog(spark, root).info)
