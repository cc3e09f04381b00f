"""Mix sources by temperature: flatten their token shares, then order documents to match the weights."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saletide.llm.components import broadcast_if_small
from saletide.session import materialize_table
from saletide.sources.tables import read_table

# Entropy aimed at, as a share of that of equal weights, and how often a document may recur.
TARGET_ENTROPY = 0.95
MOST_REPEATS = 2.0
STEPS = 25
# A permutation has 2^BLOCK_BITS blocks; only the block in which a budget ends is ordered document by document.
BLOCK_BITS = 12


def _bisect(holds: Callable[[float], bool]) -> float:
    """The least exponent from 0 to 1 that holds, if all above it hold too."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _place(turn: Column) -> Column:
    """A document's place in the permutation of a pass, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", turn.cast("int")), 1)


def _source() -> Column:
    """The source as a key for joins; null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("of")


def temperature_weights(shares: DataFrame, target_entropy: float, most_repeats: float) -> DataFrame:
    """Weight each source by its share to the power of an exponent between 0 (equal weights) and 1 (as they are).

    ``shares`` has ``of`` and ``tokens``.  The exponent is the largest that reaches the
    target entropy, unless a document of the smallest source would then recur more
    than ``most_repeats`` times as often as one of the largest.  Adds ``weight``.
    """
    total, most, least, sources = shares.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    share = F.col("tokens") / F.lit(float(total or 1))

    def entropy_below(exponent: float) -> bool:
        raised = F.pow(share, F.lit(exponent))
        mass, weighted, kinds = shares.agg(F.sum(raised), F.sum(raised * F.log(raised)), F.log(F.count("*"))).first()
        return kinds is None or math.log(mass) - weighted / mass < target_entropy * kinds

    if not sources:
        return shares.withColumn("weight", F.lit(1.0))
    exponent = max(_bisect(entropy_below), _bisect(lambda x: (most / least) ** (1 - x) <= most_repeats))
    raised = F.pow(share, F.lit(exponent))
    return shares.withColumn("weight", raised / F.lit(shares.agg(F.sum(raised)).first()[0]))


def mix_sources(docs: DataFrame, target_entropy: float = TARGET_ENTROPY, most_repeats: float = MOST_REPEATS,
                budget: int | None = None) -> DataFrame:
    """Repeat and order documents so that sources appear by their temperature weights.

    Reads ``doc_id``, ``text`` and ``source`` and keeps all columns; adds ``turn`` (1 for a
    document's first appearance) and ``position`` (0 to about 1): sorted by it, every stretch
    of the corpus holds the sources in proportion to their weights.  ``budget`` is the
    number of tokens wanted; by default the smallest in which every document appears.

    A source's budget is met by whole passes and one part pass, each in an order of its
    own; the part ends with the last document that fits.  Tokens are words plus one
    for the end of each text, so null and empty texts count too.  Null is a source like any
    other; repeated rows appear together.
    """
    sized = docs.select("doc_id", _source(), (F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+")), F.lit(0)) + 1).alias("tokens"))
    sized = materialize_table(sized, "sized")
    shares = materialize_table(sized.groupBy("of").agg(F.sum("tokens").alias("tokens")), "shares")
    weights = materialize_table(temperature_weights(shares, target_entropy, most_repeats), "weights")
    # Copies of each document, were the budget as many tokens as there are.
    rate = F.col("weight") / F.col("tokens")
    scale = float(budget) if budget is not None else 1 / (weights.agg(F.min(rate)).first()[0] or 1.0)
    # The source with the smallest rate gets exactly one pass despite rounding.
    repeats = F.round(rate * scale, 9)
    plan = weights.select("of", repeats.alias("repeats"), F.floor(repeats).cast("int").alias("passes"),
                          ((repeats - F.floor(repeats)) * F.col("tokens")).alias("part"))
    plan = broadcast_if_small(materialize_table(plan, "plan"))

    placed = sized.join(plan.where("part > 0"), "of").withColumn("place", _place(F.col("passes") + 1))
    placed = placed.withColumn("block", F.shiftright("place", 63 - BLOCK_BITS))
    running = Window.partitionBy("of").orderBy("block")
    ends = (placed.groupBy("of", "block").agg(F.sum("tokens").alias("held"), F.first("part").alias("part"))
            .withColumn("before", F.sum("held").over(running) - F.col("held"))
            .where("before <= part and before + held > part").select("of", "block", "before"))
    within = Window.partitionBy("of").orderBy("place")
    last = (placed.join(broadcast_if_small(materialize_table(ends, "ends")), ["of", "block"])
            .withColumn("used", F.col("before") + F.sum("tokens").over(within))
            .groupBy("of").agg(F.max(F.when(F.col("used") <= F.col("part"), F.col("place"))).alias("fits"),
                               F.shiftleft(F.first("block").cast("long"), 63 - BLOCK_BITS).alias("start")))
    last = last.select("of", F.coalesce("fits", F.col("start") - 1).alias("last"))
    plan = plan.join(last, "of", "left").select("of", F.struct("repeats", "passes", "last").alias("_mix"))
    plan = broadcast_if_small(materialize_table(plan, "cut"))

    passes = F.col("_mix.passes")
    turns = passes + F.when(_place(passes + 1) <= F.col("_mix.last"), 1).otherwise(0)
    added = docs.drop("turn", "position").withColumn("_of", _source()).join(plan.withColumnRenamed("of", "_of"), "_of")
    every = added.where(turns > 0).withColumn("turn", F.explode(F.sequence(F.lit(1), turns)))
    position = (F.col("turn") - 1 + _place(F.col("turn")) / F.lit(2.0**63)) / F.col("_mix.repeats")
    return every.withColumn("position", position).select(*docs.drop("turn", "position").columns, "turn", "position")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The order in which a training run reads the documents: one row per appearance."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "source", "turn", "position")


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents themselves, repeated by their sources' weights and in the order of the mix."""
    return mix_sources(docs).orderBy("position", "turn", "doc_id").select(docs.columns)
