"""Gap-free 1-based positions in a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves the whole table into one
task.  Here the rows are range-partitioned on the sort keys and sorted within
each partition; every row gets its partition and its index inside it from
``monotonically_increasing_id`` (partition in the upper bits, index in the
lower 33 bits).  A per-partition count (one row per partition) gives each
partition its offset, which is broadcast back.  The sort keys must form a
total order for the positions to be reproducible.

The partitioned rows are written once as a table in the shared folder
before they are counted: range partitioning samples its bounds, and two
separate evaluations could cut the rows differently, so counts and rows must
come from one materialised copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saletide.session import materialize_table

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based position under ``order``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ranked = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_mid", mid)
    ranked = materialize_table(ranked, "positions").withColumns({
        "_part": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))})
    # One row per partition: small by construction, so broadcasting it is safe.
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (ranked.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_mid", "_part", "_idx", "_off"))
