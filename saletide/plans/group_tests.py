"""Rank-based comparisons of groups of games, for figures too skewed or too incomplete for means.

Both tests need running counts over ordered values.  These come from counts per
distinct value, spread over range partitions, so neither a large group nor the
whole catalogue has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.columns import review_tier
from saletide.functions.distributions import chi2_sf
from saletide.operators.quantiles import running_sums
from saletide.plans.catalog import Catalog
from saletide.plans.cohorts import comparison_base_of
from saletide.plans.explore import days_first_discount
from saletide.plans.profile import log_peak_by_price_tier
from saletide.plans.stats import day_zero_population
from saletide.session import materialize_table
from saletide.sources.tables import read_table


def rank_test(rows: DataFrame, comparisons: list[str]) -> DataFrame:
    """Kruskal-Wallis test of each comparison in (comparison, group, value) rows, NULLs left out.

    One row per name in ``comparisons``: equal values share their mean rank, and
    the statistic is corrected for them.  It is NULL if there are fewer than two
    groups or all values are equal.
    """
    counts = materialize_table(rows.where("group is not null and value is not null")
                               .groupBy("comparison", "group", "value").agg(F.count("*").alias("games")), "group-counts")
    ties = running_sums(counts.groupBy("comparison", "value").agg(F.sum("games").alias("tied")), ["comparison"], "value", ["tied"])
    tied = F.col("tied").cast("double")
    # Ranks are measured from their mean, which keeps sums small.
    ranks = ties.select("comparison", "value", (F.col("tied_upto") - (tied - 1) / 2 - (F.col("tied_total") + 1) / 2).alias("rank"))
    groups = (counts.join(ranks, ["comparison", "value"]).groupBy("comparison", "group")
              .agg(F.sum("games").alias("m"), F.sum(F.col("games") * F.col("rank")).alias("r")))
    spread = groups.groupBy("comparison").agg(F.count("*").alias("k"), F.sum("m").alias("n"),
                                              F.sum(F.col("r") * F.col("r") / F.col("m")).alias("between"))
    correction = ties.groupBy("comparison").agg(F.sum(tied * tied * tied - tied).alias("repeats"), F.count("*").alias("distinct"))
    n = F.col("n").cast("double")
    h = F.col("between") * 12 / (n * (n + 1)) / (1 - F.col("repeats") / (n * n * n - n))
    defined = (F.col("k") >= 2) & (F.col("distinct") >= 2)
    names = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, comparisons))).alias("comparison"))
    return (names.join(spread, "comparison", "left").join(correction, "comparison", "left")
            .select("comparison", F.coalesce("k", F.lit(0)).cast("int").alias("groups"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.when(defined, h).alias("h_statistic"),
                    F.when(defined, F.col("k") - 1).cast("int").alias("dof"))
            .withColumn("p_value", F.when(F.col("dof").isNotNull(), chi2_sf(F.col("h_statistic"), F.col("dof")))))


def timing_by_attribute(games: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """Log-rank test of the games with each value of an attribute against all others.

    ``games`` holds ``time`` and ``seen``: whether the event came at that time or
    the game was only watched until then.  ``attributes`` maps names to arrays of
    values.  Games whose array is NULL sit out that attribute's comparisons; an
    empty one counts among the others.

    With m of n games at risk having the value, the sums over event times of
    d m / n and of c m^2 / n^2 are taken game by game: each game adds the running
    total of d / n, or of c / n^2 for every pair, up to the time it leaves.
    """
    games = games.select("time", F.col("seen").cast("int").alias("seen"),
                         F.explode(F.array(*(F.struct(F.lit(name).alias("attribute"), values.alias("values"))
                                             for name, values in attributes.items()))).alias("a")).select("time", "seen", "a.*")
    games = materialize_table(games.where("values is not null and time is not null"), "attribute-values")
    at_risk = running_sums(games.groupBy("attribute", "time").agg(F.count("*").alias("games"), F.sum("seen").alias("d")),
                           ["attribute"], "time", ["games"])
    d = F.col("d").cast("double")
    n = (F.col("games_total") - F.col("games_upto") + F.col("games")).cast("double")
    c = F.when(n > 1, d * (n - d) / (n - 1)).otherwise(0.0)
    hazard = running_sums(at_risk.select("attribute", "time", (d / n).alias("h"), (c / n).alias("a"), (c / n / n).alias("b")),
                          ["attribute"], "time", ["h", "a", "b"]).select("attribute", "time", "h_upto", "a_upto", "b_upto")
    leaving = running_sums(
        games.select("attribute", "time", "seen", F.explode(F.array_distinct("values")).alias("value")).where("value is not null")
        .groupBy("attribute", "value", "time").agg(F.count("*").alias("games"), F.sum("seen").alias("seen")),
        ["attribute", "value"], "time", ["games"])
    k = F.col("games").cast("double")
    m = (F.col("games_total") - F.col("games_upto") + F.col("games")).cast("double")
    sums = (leaving.join(hazard, ["attribute", "time"]).groupBy("attribute", "value")
            .agg(F.sum("games").alias("games"), F.sum("seen").alias("observed"), F.sum(k * F.col("h_upto")).alias("expected"),
                 F.sum(k * F.col("a_upto")).alias("first"),
                 # Pairs of games of which the earlier leaves now: m^2 - (m - k)^2.
                 F.sum(k * (2 * m - k) * F.col("b_upto")).alias("second")))
    variance = F.col("first") - F.col("second")
    # What rounding leaves of a variance of 0 is far below this share.
    statistic = F.when(variance > F.col("first") * 1e-11, F.pow(F.col("observed") - F.col("expected"), 2) / variance)
    return (sums.select("attribute", "value", "games", "observed", "expected", statistic.alias("statistic"))
            .withColumn("p_value", F.when(F.col("statistic").isNotNull(), chi2_sf(F.col("statistic"), F.lit(1)))))


# ---------------------------------------------------------------------------
# Jobs.


def rank_test_peak_players_job(spark: SparkSession, root: str) -> DataFrame:
    """Do peak players differ between release months, price tiers, and games with and without a day-zero sale?"""
    info, history = Catalog(spark, root).info, read_table(spark, root, "price_history")
    def rows(name: str, df: DataFrame, group: Column, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("comparison"), group.cast("string").alias("group"), F.col(value).cast("double").alias("value"))
    # Ranks of log peaks are those of the peaks.
    compared = (rows("release_month", info, F.month("release_date"), "peak_player_count")
                .unionByName(rows("price_tier", log_peak_by_price_tier(history, info), F.col("price_tier"), "log_peak"))
                .unionByName(rows("day_zero_sale", day_zero_population(days_first_discount(history, info)),
                                  F.col("day_zero_sale"), "log_peak")))
    return rank_test(compared, ["release_month", "price_tier", "day_zero_sale"])


def discount_timing_by_attribute_job(spark: SparkSession, root: str) -> DataFrame:
    """Which tags, release years, review tiers and early-access games are first discounted sooner or later?"""
    games = comparison_base_of(spark, root)
    games = games.select("*", F.coalesce("days_to_first_discount", "followup_days").alias("time"),
                         F.col("days_to_first_discount").isNotNull().alias("seen"))
    one = lambda value: F.array(value.cast("string"))
    return timing_by_attribute(games, {
        "tag": F.coalesce("tags", F.array().cast("array<string>")), "release_year": one(F.col("release_year")),
        "review_tier": one(review_tier("steam_review_score")),
        "early_access": F.when(F.col("early_access").isNotNull(), one(F.col("early_access")))})
