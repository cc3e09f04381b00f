"""Combinations of tags that are common among games, and more common than chance would have it."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.plans.catalog import Catalog
from saletide.session import materialize_table

LEAST_GAMES = 15
LEAST_SHARE = 0.01


def frequent_tag_sets(tags: DataFrame, least_games: int = LEAST_GAMES, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more tags that enough games carry together; ``tags`` has (itad_uuid, tag) rows.

    Frequent sets come from FP-growth, which spreads compressed tag lists over the cluster.
    ``lift`` compares a set's share of games with the product of its tags' own shares.
    """
    games = materialize_table(tags.where("tag is not null").groupBy("itad_uuid").agg(F.collect_set("tag").alias("items")), "game-tags")
    total = games.count()
    schema = "tags array<string>, size int, games long, support_pct double, lift double"
    needed = max(least_games, math.ceil(least_share * total - 1e-9))
    if total < needed:
        return tags.sparkSession.createDataFrame([], schema)
    # Half a game less keeps rounding from raising the threshold.
    sets = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total).fit(games).freqItemsets
    sets = materialize_table(sets.select(F.sort_array("items").alias("tags"), F.col("freq").alias("games")), "tag-sets")
    # Single tags with enough games: at most as many as each game has tags, over the least share.
    single = F.broadcast(sets.where(F.size("tags") == 1).select(F.col("tags")[0].alias("tag"), (F.col("games") / total).alias("share")))
    lifts = (sets.where(F.size("tags") > 1).select("tags", "games", F.explode("tags").alias("tag")).join(single, "tag")
             .groupBy("tags", "games").agg(F.sum(F.log("share")).alias("expected")))
    return lifts.select("tags", F.size("tags").alias("size"), "games", (100 * F.col("games") / total).alias("support_pct"),
                        (F.col("games") / total / F.exp("expected")).alias("lift"))


def frequent_tag_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_tag_sets(Catalog(spark, root).tags)
