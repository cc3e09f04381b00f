"""Groups of near-duplicate texts: SetSketch registers, banding, likelihood estimates and exact checks.

A text is the set of its distinct word shingles.  Each register of its sketch
holds the smallest of the shingles' exponential random values, rounded to a
power of 1.001.  Texts whose registers agree in a whole band become candidates;
the joint likelihood of two sketches estimates how alike the sets are, and pairs
that may pass are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import mix, text_bytes, text_slices
from saletide.llm.components import block_tasks, broadcast_if_small, connected_components
from saletide.llm.shingles import shingle_sets
from saletide.session import materialize_table
from saletide.sources.tables import read_table

REGISTERS = 224
BASE = 1.001
# Rate of the exponential values; keeps the registers of small sets above zero.
RATE = 20.0
# A pair at the threshold may miss all bands with this probability.
MISSED = 1e-5
# Pairs are checked if their estimate is within so many standard errors below the threshold.
ERRORS = 5.0

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def band_width(threshold: float) -> int:
    """Most registers per band with which pairs at the threshold still meet in some band."""
    return max([1, *(r for r in range(1, 17) if (1 - threshold**r) ** (REGISTERS // r) <= MISSED)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of 64-bit hashes; sketches of a union are the larger registers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[None, at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a sketch with each of ``others``, given the sets' sizes."""
    lower, equal = (one < others).sum(axis=1), (one == others).sum(axis=1)
    upper = REGISTERS - lower - equal
    u = size / (size + sizes)
    v = 1 - u
    a = u * v * REGISTERS
    b = equal * (u * u + v * v) + upper * v * v + lower * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * equal * u * v, 0))) / (2 * a)


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    return np.array([int(mix(np.array([len(s), s.sum(), np.bitwise_xor.reduce(mix(s))], dtype=np.uint64)).sum()
                         & np.uint64(2**63 - 1)) for s in sets], dtype=np.int64)


def _sketched(width: int, rows_per_band: int):
    """Per document: size and key of its set, and the keys of its bands."""
    bands = REGISTERS // rows_per_band

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(*text_bytes(batch.column("text")), width)
            full = [s for s in sets if len(s)]
            keys = np.zeros((len(full), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
            if full:
                sketch = np.stack([registers(s) for s in full]).astype(np.uint64)
                for r in range(rows_per_band):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketch[:, r:bands * rows_per_band:rows_per_band])
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * bands
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes), pa.array(_set_keys(sets), mask=sizes == 0),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "node", "bands"])
    return run


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [s for s in shingle_sets(*text_bytes(batch.column("text")), width) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(_set_keys(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"])
    return run


def _linked(threshold: float):
    """Compare the candidates of each cluster in a task; link every text to the first of its component there."""
    percent = round(threshold * 100)
    slack = ERRORS * np.sqrt(threshold * (1 - threshold) / REGISTERS)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster")
        cluster, node, own = (table.column(c).to_numpy() for c in ("cluster", "node", "own"))
        apart = table.column("i")[0].as_py() != table.column("j")[0].as_py()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        edges: list[tuple[int, int]] = []
        starts = np.flatnonzero(np.r_[True, cluster[1:] != cluster[:-1]])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
            if b - a < 2:
                continue
            sizes = np.array([len(s) for s in sets[a:b]])
            sketches = np.stack([registers(s) for s in sets[a:b]])
            root = np.arange(b - a)
            for x in range(b - a - 1):
                likely = estimated_similarity(sketches[x], sizes[x], sketches[x + 1:], sizes[x + 1:]) >= threshold - slack
                if apart:
                    likely &= own[a + x + 1:b] != own[a + x]
                for y in (np.flatnonzero(likely) + x + 1).tolist():
                    if root[x] != root[y]:
                        both = len(np.intersect1d(sets[a + x], sets[a + y], assume_unique=True))
                        if 100 * both >= percent * (sizes[x] + sizes[y] - both):
                            root[root == root[y]] = root[x]
            edges += [(int(node[a + x]), int(node[a + r])) for x, r in enumerate(root.tolist()) if x != r]
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group the texts whose shingle sets have a Jaccard similarity of ``threshold`` (whole percents) or more.

    Reads ``doc_id`` and ``text``; returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether that is the document itself).  Texts that are null, empty or
    without words have no shingles and stay alone.  Repeated rows get equal results;
    a null ``doc_id`` has no ``component_id`` of its own and is kept if it is alone.

    Equal sets are one node.  Bands only propose clusters: within them all pairs are
    estimated from their sketches, and those that may pass are checked unless already
    connected.  Clusters of any size are cut into pairs of blocks.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = band_width(threshold)
    sketched = materialize_table(
        texts.mapInArrow(_sketched(width, rows), "doc_id long, n_shingles long, node long, bands array<long>"), "sketched")
    bands = sketched.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    proposed = bands.join(shared.select("band", "b"), "band").select(F.col("node").alias("a"), "b")
    clusters = connected_components(proposed).withColumnRenamed("label", "cluster")

    members = sketched.select("doc_id", "node").join(clusters.select("node"), "node", "left_semi")
    first = materialize_table(members.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "members")
    sets = (texts.join(broadcast_if_small(first.select("doc_id").distinct()), "doc_id", "left_semi")
            .mapInArrow(_whole_sets(width), "node long, shingles binary"))
    # A key of 64 bits stands for a set, so rows with equal keys are copies.
    sets = materialize_table(sets.join(broadcast_if_small(clusters), "node").dropDuplicates(["node"]), "sets")
    links = block_tasks(sets, "cluster", 500, 500).groupBy("task", "i", "j").applyInArrow(_linked(threshold), "a long, b long")
    labels = connected_components(links)

    found = sketched.drop("bands").join(broadcast_if_small(labels), "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = materialize_table(found.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")).where("size > 1"), "smallest")
    component = F.coalesce("least", "doc_id")
    return (found.join(broadcast_if_small(smallest), "label", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays; of repeated rows one stays.
    """
    groups = near_duplicate_groups(docs, width, threshold)
    counted = materialize_table(groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
                                .where("not kept or rows > 1"), "dropped")
    stay = docs.join(broadcast_if_small(counted.select("doc_id")), "doc_id", "left_anti")
    repeated = docs.join(broadcast_if_small(counted.where("kept").select("doc_id")), "doc_id", "left_semi")
    return stay.unionByName(repeated.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, root, "documents"), width=3, threshold=0.85)
