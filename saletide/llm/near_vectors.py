"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import hash_spans
from saletide.llm.components import block_tasks, broadcast_if_small, connected_components
from saletide.session import materialize_table
from saletide.sources.tables import read_table

# Distinct vectors from which the cells' centres are fitted, and distinct vectors per cell;
# there are at most SAMPLE / 20 cells, larger cells are compared in more blocks.
SAMPLE = 20_000
CELL_ROWS = 500
# Each vector visits its nearest cells, so that close vectors on either side of a border still meet.
VISITS = 4
# Rows of a cell that are compared in one task: twice its usual visitors, so few cells are cut and few vectors copied.
BLOCK_ROWS = 4_000
# Rows whose products are held at once.
STRIP_ROWS = 256


def _padded(column: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of doubles; short ones end in zeros, unusable ones hold NaN."""
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), size))
    matrix[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix + 0.0


def _keyed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _padded(batch.column("embedding"), size)
            usable = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            ends = np.arange(1, len(matrix) + 1) * size * 8
            keys = hash_spans(matrix.view(np.uint8).ravel(), ends - size * 8, ends) >> np.uint64(1)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(keys.astype(np.int64), mask=~usable),
                pa.array([row.tobytes() for row in matrix], pa.binary())], names=["vec_id", "node", "vector"])
    return run


def _unit(vectors: list[bytes]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)
    # Scaling by the largest component first keeps the squares of huge and tiny values finite.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres on the unit sphere; a centre that loses all its vectors stays where it was."""
    centres = units[np.random.default_rng(7).choice(len(units), cells, replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _visiting(centres: np.ndarray):
    visits = min(VISITS, len(centres))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_unit(batch.column("vector").to_pylist()) @ centres.T), axis=1)[:, :visits]
                cells = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel().astype(np.int32)), visits)
                yield pa.RecordBatch.from_arrays([*batch.columns, cells.cast(pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "cells"])
    return run


def _links(units: np.ndarray, threshold: float, own: np.ndarray | None, cells: np.ndarray, cell: int) -> np.ndarray:
    """Which vectors of a cell are linked, unless both are in the same block or already met in an earlier cell."""
    linked = np.empty((len(units), len(units)), dtype=bool)
    for at in range(0, len(units), STRIP_ROWS):
        rows = slice(at, at + STRIP_ROWS)
        strip = np.greater_equal(units[rows] @ units.T, threshold, out=linked[rows])
        if own is not None:
            strip &= own[rows, None] != own[None, :]
        x, y = np.nonzero(strip)
        # A pair that shares several cells counts in the first of them.
        for k in range(0, len(x), 100_000):
            i, j = x[k:k + 100_000], y[k:k + 100_000]
            one = cells[at + i]
            earlier = ((one[:, :, None] == cells[j][:, None, :]) & (one < cell)[:, :, None]).any(axis=(1, 2))
            strip[i[earlier], j[earlier]] = False
    np.fill_diagonal(linked, False)
    return linked


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """The first vector that each one reaches over links."""
    root, before = np.arange(len(linked)), None
    while not np.array_equal(root, before):
        before = root
        near = [np.where(linked[at:at + STRIP_ROWS], root, len(root)).min(axis=1) for at in range(0, len(root), STRIP_ROWS)]
        root = np.minimum(root, np.concatenate([root[:0], *near]))
        root = root[root]
    return root


def _compared(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, node, own, weight = (table.column(c).to_numpy() for c in ("cell", "node", "own", "copies"))
        apart = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        units = _unit(table.column("vector").to_pylist())
        cells = np.array(table.column("cells").to_pylist())
        links, label = np.zeros(len(node), dtype=np.int64), node.copy()
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
            linked = _links(units[a:b], threshold, own[a:b] if apart else None, cells[a:b], cell[a])
            some = np.flatnonzero(linked.any(axis=1))
            linked = linked[np.ix_(some, some)]
            for at in range(0, len(some), STRIP_ROWS):
                links[a + some[at:at + STRIP_ROWS]] = linked[at:at + STRIP_ROWS] @ weight[a + some]
            label[a + some] = node[a + some][_first_reached(linked)]
        return pa.table({"a": node, "b": label, "links": links}).filter(pa.array(links > 0))
    return run


def near_vector_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, in double precision.

    Reads ``vec_id`` and ``embedding``; returns one row per row of ``vectors``:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` reachable over links) and ``kept`` (whether that is the row's own).
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing; shorter vectors count as padded with zeros.  Equal vectors are compared once.

    Every reported link is exact.  A link is missed only if two vectors this close
    share none of their nearest cells.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    size = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 0)
    keyed = materialize_table(vectors.mapInArrow(_keyed(size), "vec_id long, node long, vector binary"), "vectors")
    distinct = materialize_table(keyed.where("node is not null").groupBy("node")
                                 .agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")
    count = distinct.count()
    if count:
        sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toArrow()
        units = _unit(sample.column("vector").to_pylist())
        centres = spherical_kmeans(units, max(1, min(count // CELL_ROWS, len(units) // 20)))
        placed = distinct.mapInArrow(_visiting(centres), "node long, copies long, vector binary, cells array<int>")
        tasks = block_tasks(placed.withColumn("cell", F.explode("cells")), "cell", BLOCK_ROWS, BLOCK_ROWS)
        links = materialize_table(tasks.groupBy("task", "i", "j").applyInArrow(_compared(threshold), "a long, b long, links long"), "links")
    else:
        links = distinct.selectExpr("node a", "node b", "copies links")
    labels = connected_components(links)
    found = (keyed.select("vec_id", "node")
             .join(broadcast_if_small(distinct.select("node", "copies")), "node", "left")
             .join(broadcast_if_small(materialize_table(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "counts")), "node", "left")
             .join(broadcast_if_small(labels), "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    smallest = materialize_table(found.where("label is not null").groupBy("label").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("size")).where("size > 1"), "smallest")
    component = F.coalesce("least", "vec_id")
    return found.join(broadcast_if_small(smallest), "label", "left").select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return near_vector_groups(read_table(spark, root, "embeddings"))
