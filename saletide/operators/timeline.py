"""Ordered per-game scans that stay balanced when one game dominates the log.

The price build needs, per game and in record order: a record number, the
previous valid record (for episode breaks), a running count of episode starts
and a discount number.  ``Window.partitionBy(game)`` would compute all of
these, but it sends every record of a game to one task, and one long-running
game can hold a large share of the whole log.

Instead the records are cut into *blocks*:

1. Records are counted per game (map-side combined).  Games with more records
   than a threshold are *hot*; percentiles of their observation times cut each
   into blocks of about that many records, however they bunch up in time.  The
   threshold is at least ``total / max_hot_games``, so there are at most
   ``max_hot_games`` hot games with a few blocks each on average: small enough
   to broadcast, whatever the size of the log.
2. The log is shuffled once, on (game, block), into as many partitions as its
   length asks for, so a task never holds more of a longer log.  Deduplication,
   per-game attributes and the local windows use that partitioning.
3. The blocks of hot games are summed up and scanned per game, which gives each
   block its offsets and the last valid record before it.
4. These offsets are broadcast to the records and folded into the local results.

The result is identical to a single window over each whole game, which the
tests check against that brute-force form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.session import materialize_table

from saletide.functions.columns import days_between, epoch_micros

KEY = "game_id"
TS = "observed_at"


def record_order() -> list[Column]:
    """Total order of distinct records within a game: time, then the prices and
    cut, missing values last."""
    return [F.col(TS).asc(), F.col("deal_price_usd").asc_nulls_last(),
            F.col("regular_price_usd").asc_nulls_last(), F.col("discount_pct").asc_nulls_last()]

EPISODE_GAP_DAYS = 14

# Defaults: blocks of about a quarter of a million records, at most 100,000 hot games.
DEFAULT_BLOCK_ROWS = 250_000
DEFAULT_MAX_HOT_GAMES = 100_000
# Records that one task scans, on average; each takes about a kilobyte of its memory.
TASK_ROWS = 500_000
# Most blocks of one game; beyond that its blocks grow instead.
MOST_BLOCKS = 1_000


def record_counts(records: DataFrame) -> DataFrame:
    """(game_id, n): how many records each game has."""
    return records.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))


def block_cuts(records: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
               max_hot_games: int = DEFAULT_MAX_HOT_GAMES, counts: DataFrame | None = None) -> DataFrame:
    """(game_id, cuts) of each hot game: the times in microseconds at which its next blocks start.

    ``counts`` are the ``record_counts`` if they are there already.
    """
    counts = record_counts(records) if counts is None else counts
    # The total comes from the per-game counts, so the log is not scanned again.
    total = counts.agg(F.sum("n")).scalar()
    rows = F.greatest(F.lit(block_rows).cast("bigint"), F.ceil(total / F.lit(max_hot_games)).cast("bigint"))
    hot = counts.filter(F.col("n") > rows).select(KEY, F.ceil(F.col("n") / rows).alias("blocks"))
    # At most max_hot_games games can each exceed total / max_hot_games records.
    times = (records.select(KEY, epoch_micros(TS).alias("at")).join(F.broadcast(hot), KEY)
             .groupBy(KEY).agg(F.max("blocks").alias("blocks"), F.percentile_approx(
                 "at", [i / MOST_BLOCKS for i in range(1, MOST_BLOCKS)]).alias("times")))
    step = F.greatest(F.lit(1), F.floor(F.lit(MOST_BLOCKS) / F.col("blocks")))
    return times.select(KEY, F.filter("times", lambda at, i: (i + 1) % step == 0).alias("cuts"))


def assign_blocks(records: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``bucket``: 0 for ordinary games, the number of the block from 1 for hot ones."""
    us = epoch_micros(TS)
    passed = F.size(F.filter("cuts", lambda cut: cut <= us))
    return (records.join(F.broadcast(cuts), KEY, "left")
            .withColumn("bucket", F.when(F.col("cuts").isNull(), 0).otherwise(passed + 1))
            .drop("cuts"))


def shuffle_to_blocks(records: DataFrame, counts: DataFrame) -> DataFrame:
    """Bring the records of each (game, bucket) together, about ``TASK_ROWS`` to a partition or fewer."""
    # One number: it decides how many tasks there are.
    tasks = -(-(counts.agg(F.sum("n")).first()[0] or 0) // TASK_ROWS)
    spark = records.sparkSession
    # Without a number, Spark merges partitions by their size in bytes until they are about as many as its cores.
    merged = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return records.repartition(tasks, KEY, "bucket") if tasks > merged else records.repartition(KEY, "bucket")


def spread_over_blocks(per_game: DataFrame, cuts: DataFrame) -> DataFrame:
    """Repeat each game's row for every ``bucket`` of its records."""
    buckets = F.when(F.col("cuts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.size("cuts") + 1))
    return (per_game.join(F.broadcast(cuts), KEY, "left")
            .withColumn("bucket", F.explode(buckets)).drop("cuts"))


def _starts_episode(is_discount: Column, prev: Column, ts: Column) -> Column:
    """Discount that opens an episode: no previous valid record, a full-price
    previous record, or a gap of more than 14 days."""
    return is_discount & (prev.isNull()
                          | (prev["status"] != F.lit("valid_discount"))
                          | (days_between(prev["ts"], ts) > EPISODE_GAP_DAYS))


def scan_price_blocks(classified: DataFrame, materialize: bool = False, path: str | None = None) -> DataFrame:
    """Number records, find episode starts and number discounts per game.

    ``classified`` holds distinct records with ``bucket``, ``record_status`` and
    ``is_discount``, partitioned on (game_id, bucket).  Adds
    ``price_record_number``, ``is_episode_start``, ``discount_episode_number`` and
    ``discount_record_number`` (the last three meaningful on discount rows).

    The locally scanned records feed both the block summary and the final
    join.  With ``materialize`` they are written once as a Parquet table, at
    ``path`` or in the shared checkpoint folder, so the scan is not run twice;
    the table also cuts the lineage for everything built on the timeline, and
    its readers scan only the columns they need.
    """
    w = Window.partitionBy(KEY, "bucket").orderBy(*record_order())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.col("record_status") != F.lit("invalid")
    rec = F.struct(F.col(TS).alias("ts"), F.col("record_status").alias("status"))

    local = (classified
             .withColumns({"_rn": F.row_number().over(w),
                           "_prev": F.last(F.when(valid, rec), ignorenulls=True).over(before),
                           "_disc": F.sum(F.col("is_discount").cast("int")).over(upto)})
             .withColumn("_start", _starts_episode(F.col("is_discount"), F.col("_prev"), F.col(TS)))
             .withColumn("_starts", F.sum(F.col("_start").cast("int")).over(upto))
             .drop("_prev"))
    if materialize:
        local = materialize_table(local, "price-scan", path)

    first_valid = F.min_by(F.struct(F.col("_rn").alias("rn"), F.col(TS).alias("ts"),
                                    F.col("is_discount").alias("disc"), F.col("_start").alias("start")),
                           F.when(valid, F.col("_rn")))
    last_valid = F.max_by(rec, F.when(valid, F.col("_rn")))
    blocks = (local.filter("bucket > 0").groupBy(KEY, "bucket")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("is_discount").cast("int")).alias("n_disc"),
                   F.sum(F.col("_start").cast("int")).alias("n_start"),
                   first_valid.alias("fv"), last_valid.alias("lv")))

    wb = Window.partitionBy(KEY).orderBy("bucket")
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    fixed_first = _starts_episode(F.coalesce(F.col("fv.disc"), F.lit(False)), F.col("_pl"), F.col("fv.ts"))
    offsets = (blocks
               .withColumns({"_pl": F.last("lv", ignorenulls=True).over(earlier),
                             "off_n": F.sum("n").over(earlier), "off_disc": F.sum("n_disc").over(earlier)})
               .withColumn("_fixed_first", fixed_first)
               .withColumn("_delta", F.col("_fixed_first").cast("int") - F.coalesce(F.col("fv.start"), F.lit(False)).cast("int"))
               .withColumn("off_start", F.sum(F.col("n_start") + F.col("_delta")).over(earlier))
               .select(KEY, "bucket", "off_n", "off_disc", "off_start", "_delta",
                       "_fixed_first", F.col("fv.rn").alias("_first_rn")))
    # Only hot games have such blocks, and these are few.  All others start from nothing.
    joined = local.join(F.broadcast(offsets), [KEY, "bucket"], "left")
    offset = lambda name: F.coalesce(name, F.lit(0))
    return joined.withColumns({
        "price_record_number": (offset("off_n") + F.col("_rn")).cast("int"),
        "is_episode_start": F.when(F.col("_rn") == F.col("_first_rn"), F.col("_fixed_first")).otherwise(F.col("_start")),
        "discount_episode_number": (offset("off_start") + F.col("_starts")
                                    + F.when(F.col("_rn") >= F.col("_first_rn"), F.col("_delta")).otherwise(0))
        .cast("bigint"),
        "discount_record_number": (offset("off_disc") + F.col("_disc")).cast("int")})
