"""Finds the known game that a title without an ID was most likely meant to be.

Two titles match when they differ in at most an eighth of the longer one's characters and
agree on all numbers, so a sequel never stands for the first part.  Comparing all titles
with all others would not scale.  Instead each known title is cut into more pieces than it
may have faults; a title that matches holds at least one piece unchanged, near its place.
Joining on these pieces finds every match, and only the pairs that meet are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from saletide.functions.columns import strip_text
from saletide.plans.ingest import resolve_titles
from saletide.session import materialize_table
from saletide.sources.tables import read_tables

# A title may differ in one of so many characters.
PER_FAULT = 8
# Pieces are joined by the part of the title that they lie in, so many characters long.
STRETCH = 16


@F.pandas_udf(StringType())
def comparable_text(titles: pd.Series) -> pd.Series:
    """Titles without trademark signs, composed, in lower case and with single spaces."""
    return titles.map(lambda t: t and " ".join(unicodedata.normalize("NFC", t.replace("™", "").replace("®", "")).lower().split()))


def number_words(text: Column) -> Column:
    """The words that tell parts of a series apart: those with a digit and those of the letters i, v and x."""
    return F.array_join(F.filter(F.split(text, " "), lambda w: w.rlike(r"\p{Nd}") | w.rlike("^[ivx]+$")), " ")


def _most_faults(length: Column) -> Column:
    """Faults that a known title of this length may have; the other title can be an eighth longer than it."""
    return F.floor(length / (PER_FAULT - 1)).cast("int")


def _known_pieces(known: DataFrame) -> DataFrame:
    """Each known text once per piece, with the piece and the stretch in which it starts."""
    length = F.length("known")
    pieces = _most_faults(length) + 1
    size = F.floor(length / pieces).cast("int")
    starts = F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: i * size)
    return (known.select("known", number_words(F.col("known")).alias("numbers"), F.explode(starts).alias("at"), size.alias("size"))
            .select("known", "numbers", F.floor(F.col("at") / STRETCH).cast("int").alias("stretch"),
                    F.expr("substring(known, at + 1, size)").alias("piece")))


def _possible_pieces(wanted: DataFrame) -> DataFrame:
    """Everything in a title that can be a piece of a known one, for each stretch in which that may have started."""
    length = F.length("wanted")
    # Pieces are as long as the known title if that is short, and three to seven characters otherwise.
    # Few titles make many pieces, so they are dealt out first.
    wanted = wanted.repartition(int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")), "wanted")
    cut = (wanted.select("wanted", number_words(F.col("wanted")).alias("numbers"), length.alias("length"), F.explode(F.sequence(F.lit(1), F.lit(PER_FAULT - 1))).alias("size")).where("size <= length")
           .select("*", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))).alias("at")))
    faults = F.floor(F.col("length") / (PER_FAULT - 1)).cast("int") + 1
    first = F.floor(F.greatest(F.col("at") - faults, F.lit(0)) / STRETCH).cast("int")
    return cut.select("wanted", "numbers", F.expr("substring(wanted, at + 1, size)").alias("piece"),
                      F.explode(F.sequence(first, F.floor((F.col("at") + faults) / STRETCH).cast("int"))).alias("stretch")).distinct()


def closest_texts(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """(wanted, known, distance): the nearest of all matching ``known`` texts for each ``wanted`` text, ties included.

    Both sides hold distinct comparable texts; empty ones match nothing.
    """
    # A title has hundreds of possible pieces, which Spark doesn't foresee: left to itself, it would broadcast them all.
    met = _possible_pieces(wanted.where("wanted <> ''")).join(_known_pieces(known.where("known <> ''")).hint("merge"), ["numbers", "stretch", "piece"])
    # Titles are compared where they meet, as only few of those that meet match.
    met = (met.withColumn("allowed", F.floor(F.greatest(F.length("wanted"), F.length("known")) / PER_FAULT).cast("int"))
           .where(F.abs(F.length("wanted") - F.length("known")) <= F.col("allowed")))
    matches = materialize_table(met.select("wanted", "known", F.expr("levenshtein(wanted, known, allowed)").alias("distance"))
                                .where("distance >= 0").distinct(), "title-matches")
    nearest = matches.groupBy("wanted").agg(F.min("distance").alias("distance"))
    return matches.join(nearest, ["wanted", "distance"]).select("wanted", "known", "distance")


def match_missing_titles(responses: DataFrame, game_list: DataFrame) -> DataFrame:
    """One row per requested title without an ID: the known title it was meant for, if only one game comes into question.

    ``candidates`` counts the games whose titles are nearest; with more than one, or none,
    ``itad_uuid`` and ``matched_title`` stay NULL.
    """
    resolved = resolve_titles(responses, game_list).withColumn("itad_uuid", strip_text("itad_uuid"))
    known = materialize_table(resolved.where("itad_uuid <> ''").select(
        "itad_uuid", F.col("title").alias("matched_title"), comparable_text("title").alias("known")), "known-titles")
    requested = responses.select(F.explode("titles").alias("title")).where("title is not null").distinct()
    missing = requested.join(known.select(F.col("matched_title").alias("title")), "title", "left_anti")
    missing = materialize_table(missing.withColumn("wanted", comparable_text("title")), "missing-titles")
    closest = closest_texts(missing.select("wanted").distinct(), known.select("known").distinct())
    found = (closest.join(known, "known").groupBy("wanted")
             .agg(F.first("distance").alias("distance"), F.count_distinct("itad_uuid").alias("candidates"),
                  F.min("itad_uuid").alias("itad_uuid"), F.min("matched_title").alias("matched_title")))
    sure = lambda c: F.when(F.col("candidates") == 1, F.col(c)).alias(c)
    return missing.join(found, "wanted", "left").select(
        "title", "distance", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), sure("itad_uuid"), sure("matched_title"))


def match_missing_titles_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["lookup_responses", "game_list"])
    return match_missing_titles(t["lookup_responses"], t["game_list"])
