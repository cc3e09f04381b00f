"""Connected components of a graph held in a DataFrame, and other helpers for joins of unknown size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.session import materialize_table

# A side of a join is broadcast only if it was counted and has at most this many narrow rows.
BROADCAST_ROWS = 500_000


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written, narrow table for broadcasting if it is small; else joins shuffle as usual."""
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a``, ``b``, both long) by component.

    Returns one row per node that has an edge to another node: ``node`` and
    ``label``, equal for the nodes of one component.  Each round merges every node
    into the neighbour that comes first in a fresh random order, so the graph
    shrinks by a constant factor whatever its shape.  A hub costs no more than its
    edges: they are reduced before they are shuffled.
    """
    def ends(name: str) -> Column:
        return F.struct(F.xxhash64(F.col(name), F.lit(turn)).alias("order"), F.col(name).alias("node"))

    turn, labels = 0, None
    edges = materialize_table(edges.where("a <> b").select("a", "b").distinct(), "edges")
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ends("b")).alias("other"))
        parents = materialize_table(
            first.select(F.col("a").alias("node"), F.least("other", ends("a"))["node"].alias("parent")), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("label"))
        merged = materialize_table(parents.join(above, "parent").select("node", "label"), "merged")
        labels = merged if labels is None else materialize_table(
            labels.join(merged.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left")
            .select("node", F.coalesce("next", "label").alias("label")), "labels")
        edges = materialize_table(
            edges.join(merged.select(F.col("node").alias("a"), F.col("label").alias("to_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("label").alias("to_b")), "b")
            .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels


def block_tasks(rows: DataFrame, group: str, block_rows: int, pack_rows: int) -> DataFrame:
    """Deal the rows of each group to tasks in which every pair of the group meets.

    Adds ``task``, ``i`` and ``j``.  Groups of up to ``block_rows`` rows go whole to
    one of the tasks shared by small groups (about ``pack_rows`` rows each).  Larger
    ones are cut into blocks, and each pair of blocks is a task of its own, so that
    no task holds more than two blocks of a group.  ``own`` is the row's block.
    """
    sizes = materialize_table(rows.groupBy(group).agg(F.count("*").alias("size")), "sizes")
    packs = int((sizes.agg(F.sum("size")).first()[0] or 0) // pack_rows) + 1
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    dealt = rows.join(broadcast_if_small(sizes), group).withColumns({
        "own": F.pmod(F.xxhash64(F.col("node"), F.lit("block")), blocks).cast("int"),
        "task": F.when(blocks == 1, F.pmod(F.xxhash64(group), F.lit(packs))).otherwise(F.xxhash64(group))})
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("other", "size"))
