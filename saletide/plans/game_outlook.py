"""What similar games suggest for the games that still wait for their first discount.

Games are similar if they share at least half of the tags that either has.  Many games
have the same tags, so whole sets of tags are compared, and only those that share two
of their rarest tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.operators.positions import with_positions
from saletide.operators.quantiles import median_of_counts, running_sums
from saletide.plans.cohorts import comparison_base_of
from saletide.session import materialize_table

# More than there are different tags; two tags' numbers fit into one long.
TAG_NUMBERS = 2**31


def with_keys(sets: DataFrame) -> DataFrame:
    """One row for each ``other`` size a similar set may have, and each ``key`` that such sets may have in common.

    ``sets`` have numbers of tags, rarest first, and their ``size``.  Similar sets share at least
    a third of their sizes' sum.  So their two rarest shared tags (or the only one, if one is
    enough) are never among the last of either set.  A key holds these two in one number.
    """
    least = F.ceil((F.col("size") + F.col("other")) / 3).cast("int")
    number = lambda tag: tag.cast("bigint") * TAG_NUMBERS
    rare = F.slice("tags", 1, F.col("size") - least + 2)
    pairs = F.flatten(F.transform(rare, lambda tag, i: F.transform(
        F.slice(rare, i + 2, F.size(rare)), lambda later: number(tag) + later)))
    sizes = F.sequence(F.ceil(F.col("size") / 2).cast("int"), 2 * F.col("size"))
    return (sets.withColumn("other", F.explode(sizes))
            .withColumn("key", F.explode(F.when(least == 1, F.transform("tags", number)).otherwise(pairs))))


def similar_tag_sets(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of a ``wanted`` and a ``known`` set that share at least half of their union.

    Both have ``set_id`` and distinct ``tags``, and every wanted set is also a known one.
    Only sets with a key in common meet.  Most of those that differ too much are told by
    their ``bits``, one for each tag, before their tags are compared.
    """
    single = known.select("set_id", F.explode("tags").alias("tag"))
    uses = single.groupBy("tag").agg(F.count("*").alias("uses"))
    numbers = with_positions(uses, [F.col("uses").asc(), F.col("tag").asc()]).select("tag", F.col("position").cast("int").alias("number"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number") % 64)
    ordered = materialize_table(single.join(numbers, "tag").groupBy("set_id").agg(
        F.sort_array(F.collect_list("number")).alias("tags"), F.bit_or(bit).alias("bits"), F.count("*").cast("int").alias("size")), "tag-sets")

    def side(sets: DataFrame, name: str, other: str) -> DataFrame:
        return with_keys(sets).select(F.col("set_id").alias(name), F.col("tags").alias(f"{name}_tags"), F.col("bits").alias(f"{name}_bits"),
                                      F.col("size").alias(f"{name}_size"), F.col("other").alias(f"{other}_size"), "key")

    def most_shared(one: str, other: str) -> Column:
        """Each bit that only one set has stands for a tag, or more, that the other lacks."""
        return F.col(f"{one}_size") - F.bit_count(F.col(f"{one}_bits").bitwiseAND(F.bitwise_not(f"{other}_bits")))

    sizes = F.col("set_size") + F.col("similar_size")
    shared = F.array_intersect("set_tags", "similar_tags")
    # Sets with several keys in common meet at that of their rarest shared tags.  A set has so many keys
    # that a small table of sets is no reason to broadcast them.
    rarest = F.get(shared, F.lit(0)).cast("bigint") * TAG_NUMBERS + F.when(sizes > 3, F.get(shared, F.lit(1))).otherwise(0)
    return (side(ordered.join(wanted.select("set_id"), "set_id", "left_semi"), "set", "similar")
            .join(side(ordered, "similar", "set").hint("merge"), ["set_size", "similar_size", "key"])
            .where((3 * most_shared("set", "similar") >= sizes) & (3 * most_shared("similar", "set") >= sizes)
                   & (3 * F.size(shared) >= sizes) & (rarest == F.col("key")))
            .select("set", "similar"))


def undiscounted_game_outlook(games: DataFrame) -> DataFrame:
    """One row per game without a first discount: how long it has waited, and what similar games did in that time.

    Similar games are judged if they were watched for at least as long.  As a discount is
    only seen while its game is watched, those of the judged games are all discounts that came
    in time, less those of games watched for a shorter time.  Both are running counts over
    days, so games are never paired with games.
    """
    games = games.withColumn("tags", F.sort_array(F.array_distinct(F.filter(F.coalesce("tags", F.array().cast("array<string>")), F.isnotnull))))
    tag_sets = materialize_table(games.where(F.size("tags") > 0).groupBy("tags").agg(
        F.bool_or(F.col("days_to_first_discount").isNull()).alias("waits")).withColumn("set_id", F.monotonically_increasing_id()), "game-tag-sets")
    games = materialize_table(games.join(tag_sets.select("tags", "set_id"), "tags", "left").select(
        "game_id", "title", "set_id", "followup_days", "days_to_first_discount", "first_discount_pct"), "games-by-tags")
    pairs = materialize_table(similar_tag_sets(tag_sets.where("waits"), tag_sets), "similar-tag-sets")

    def of_similar(counts: DataFrame, value: str) -> DataFrame:
        """Counts per set and value, summed over all similar sets."""
        names = [c for c in counts.columns if c not in ("set_id", value)]
        return (pairs.join(counts.withColumnRenamed("set_id", "similar"), "similar")
                .groupBy("set", value).agg(*[F.sum(c).alias(c) for c in names]))

    seen = F.col("days_to_first_discount").isNotNull().cast("int")
    moments = games.where("set_id is not null").select("set_id", F.explode(F.array(
        F.struct(F.col("followup_days").alias("day"), F.lit(1).alias("watched"), seen.alias("watched_seen"), F.lit(0).alias("found")),
        F.struct(F.col("days_to_first_discount").alias("day"), F.lit(0).alias("watched"), F.lit(0).alias("watched_seen"), F.lit(1).alias("found")))).alias("m"))
    per_day = moments.select("set_id", "m.*").where("day is not null").groupBy("set_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("watched", "watched_seen", "found")])
    days = materialize_table(of_similar(per_day, "day"), "similar-days")
    upto = running_sums(days, ["set"], "day", ["watched", "watched_seen", "found"])

    cuts = games.where("set_id is not null and first_discount_pct is not null and days_to_first_discount is not null").groupBy("set_id", "first_discount_pct").count()
    medians = (median_of_counts(days.where("found > 0"), ["set"], "day", "found", "median_days")
               .join(median_of_counts(of_similar(cuts, "first_discount_pct"), ["set"], "first_discount_pct", "count", "median_pct", bounded=True), "set", "left"))

    # The waiting game is among the games watched for as long, and is not its own example.
    counted = upto.select(F.col("set").alias("set_id"), F.col("day").alias("followup_days"), (F.col("watched_total") - 1).alias("similar_games"),
                          (F.col("watched_total") - F.col("watched_upto") + F.col("watched") - 1).alias("judged_games"),
                          (F.col("found_upto") - F.col("watched_seen_upto") + F.col("watched_seen")).alias("in_time"))
    return (games.where("days_to_first_discount is null").join(counted, ["set_id", "followup_days"], "left")
            .join(medians.withColumnRenamed("set", "set_id"), "set_id", "left")
            .select("game_id", "title", F.col("followup_days").alias("waited_days"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("similar_games", "judged_games")],
                    F.try_divide(F.lit(100.0) * F.col("in_time"), F.col("judged_games")).alias("discounted_pct"),
                    F.col("median_days").cast("double").alias("median_days"), F.col("median_pct").cast("double").alias("median_pct")))


def undiscounted_game_outlook_job(spark: SparkSession, root: str) -> DataFrame:
    return undiscounted_game_outlook(comparison_base_of(spark, root))
