"""As-of join: for each moment of a game, the record in force then.

Moments and records are merged into one ordered stream per game, in which each moment
takes the last record before it.  Games with very many records are cut into the same
blocks of time on both sides; a moment with no earlier record in its own block takes the
last one of the blocks before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saletide.operators.timeline import (DEFAULT_BLOCK_ROWS, DEFAULT_MAX_HOT_GAMES, KEY, TS, assign_blocks, block_cuts)
from saletide.session import materialize_table


def join_in_force(moments: DataFrame, records: DataFrame, number: str, block_rows: int = DEFAULT_BLOCK_ROWS,
                  max_hot_games: int = DEFAULT_MAX_HOT_GAMES) -> DataFrame:
    """Add ``in_force`` to each row of ``moments``: a struct of the game's last record up to that time, or NULL.

    Both sides have ``game_id`` and ``observed_at``; ``number`` orders records of one instant.
    A record at the very moment counts.
    """
    cuts = materialize_table(block_cuts(records, block_rows, max_hot_games), "block-cuts")
    record = F.struct(*records.columns)
    events = (assign_blocks(records, cuts).select(KEY, "bucket", TS, F.lit(0).alias("_kind"), F.col(number).alias("_number"), record.alias("_record"))
              .unionByName(assign_blocks(moments, cuts).select(KEY, "bucket", TS, F.lit(1).alias("_kind"), F.struct(*moments.columns).alias("_moment")),
                           allowMissingColumns=True))
    so_far = Window.partitionBy(KEY, "bucket").orderBy(TS, "_kind", "_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_last", F.last("_record", ignorenulls=True).over(so_far)).where("_kind = 1")

    # Only games with very many records have such blocks, and each has few.
    last = events.where("bucket > 0").groupBy(KEY, "bucket").agg(
        F.max_by("_record", F.when(F.col("_kind") == 0, F.struct(TS, "_number"))).alias("_record"))
    before = Window.partitionBy(KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(KEY, "bucket", F.last("_record", ignorenulls=True).over(before).alias("_carried"))
    return (found.join(F.broadcast(carried), [KEY, "bucket"], "left")
            .select("_moment.*", F.coalesce("_last", "_carried").alias("in_force")))
