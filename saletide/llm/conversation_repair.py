"""Audits the structure of conversations and repairs it with the cheapest edits.

A repaired conversation is an optional system turn and then user and assistant in turn.
What may be done to each turn spans a lattice of integer costs: a layer for each turn,
and in it a node for each role that can come last.  An auction finds shortest paths
through it: a path grows from the first layer while its last node's price is matched,
and shrinks when that price has to rise.  The prices left over show all arcs that any
shortest path takes, so the least of the cheapest edit strings can be read off.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.operators.positions import with_positions
from saletide.session import materialize_table

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# Nodes of a layer: nothing kept yet, or the role that came last.  A conversation may end after nothing or an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
FOLLOWERS = ["su", "ua", "au"]
# Turns that an auction crosses at a time, back to front; what lies behind them has its final prices.
AUCTION_TURNS = 16
# Consecutive turns that are gathered in one row before a conversation is put together.
RUN = 1_000
# Letters of a plan: deleted, kept, now user, now assistant, inserted user, inserted assistant.  An audit names the edits only.
EDITS = str.maketrans("DKUAua", "DKRRII")
SPACE = r"[\x20\x09-\x0D]"


def _arcs(layer: int, last: int, initials: str, faults: str) -> list[tuple[str, int, tuple[int, int] | None]]:
    """Letter, cost and target of what may follow a node; the end has no letter and no target."""
    found = [(role, INSERT, (layer, FOLLOWS[last, role])) for role in "ua" if (last, role) in FOLLOWS]
    if layer == len(initials):
        return found + [("", 0, None)] * (last in (NOTHING, ASSISTANT))
    found.append(("D", DELETE, (layer + 1, last)))
    if faults[layer] in "-t":
        extra = CUT_OFF * (faults[layer] == "t")
        if (last, initials[layer]) in FOLLOWS:
            found.append(("K", extra, (layer + 1, FOLLOWS[last, initials[layer]])))
        found += [(role.upper(), REROLE + extra, (layer + 1, FOLLOWS[last, role])) for role in "ua" if (last, role) in FOLLOWS]
    return found


@lru_cache(maxsize=100_000)
def cheapest_plan(initials: str, faults: str) -> tuple[int, tuple[str, ...]]:
    """Least cost, and the letters for each turn (inserted ones before it, or after the last) of the least edit string.

    ``initials`` has a role's initial per turn (x for other roles), ``faults`` b for blank,
    d for duplicate, t for cut off and - for none.
    """
    if not initials:
        return 0, ()
    turns, arcs = len(initials), cache(lambda node: _arcs(*node, initials, faults))
    prices: dict[tuple[int, int] | None, int] = defaultdict(int)
    solved = turns + 1
    for start in [*range(turns - turns % AUCTION_TURNS, 0, -AUCTION_TURNS), 0]:
        for last in range(4):
            path = [(start, last)]
            while path[-1] is not None and path[-1][0] < solved:
                node = path[-1]
                _, cost, target = min(arcs(node), key=lambda arc: arc[1] + prices[arc[2]])
                bid = cost + prices[target]
                if prices[node] < bid:
                    prices[node] = bid
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(target)
        solved = start

    def tight(node: tuple[int, int]) -> list:
        return [arc for arc in arcs(node) if prices[node] == arc[1] + prices[arc[2]]]

    # Tight arcs may also lead astray; only nodes from which they reach the end count.
    ending = {None}
    for layer in range(turns, -1, -1):
        for last in (*range(4), *range(4)):
            if any(target in ending for _, _, target in tight((layer, last))):
                ending.add((layer, last))
    node, letters, plan = (0, NOTHING), "", []
    while node is not None:
        letter, _, target = min((arc for arc in tight(node) if arc[2] in ending), key=lambda arc: arc[0].translate(EDITS))
        letters += letter
        if target is not None and target[0] > node[0]:
            plan.append(letters)
            letters = ""
        node = target
    plan[-1] += letters
    return prices[0, NOTHING], tuple(plan)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for initials, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
            cost, plan = cheapest_plan(initials, faults)
            rows.append({"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                         "illegal": sum(a + b not in FOLLOWERS for a, b in zip(initials, initials[1:])), "cost": cost,
                         "audit": "".join(plan).translate(EDITS), "plan": plan})
        kept = batch.select(["conv_id", "start", "gaps"])
        found = pa.Table.from_pylist(rows, pa.schema([*((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
                                                      ("audit", pa.string()), ("plan", pa.list_(pa.string()))])).combine_chunks()
        yield pa.RecordBatch.from_arrays([*kept.columns, *(c.chunk(0) for c in found.columns)], names=[*kept.schema.names, *found.column_names])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation from its runs of turns, which come in order."""
    start, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([start], pa.int64()), pa.array([digest.hexdigest()])], names=["start", "repaired_sha256"])

    for batch in batches:
        for of, lines in zip(batch.column("start").to_pylist(), batch.column("lines").to_pylist()):
            if of == start:
                digest.update(b"\n")
            else:
                if digest:
                    yield row()
                start, digest = of, hashlib.sha256()
            digest.update(lines.encode())
    if digest:
        yield row()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit and repaired turns of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns come in the order of ``turn``, those without one first; of equal ones, role and
    text decide.  A null role or text counts as one space.  The first table has a row per
    conversation: missing turn numbers (``gaps``), faulty turns by their first fault,
    neighbouring roles out of order (``illegal``), the least cost of a repair, its edits
    (``audit``: K keep, R new role, D delete, I insert) and a digest of the repaired turns.
    The second has these turns: ``conv_id``, ``position`` (ascending, with gaps), ``role``
    and ``text``.  Blank and repeated turns are always deleted; other columns are ignored.
    No step gathers a long conversation but as a letter per turn or as digested runs.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = with_positions(turns.select("conv_id", "turn", text("role"), text("text")),
                          [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()], "at")
    first = rows.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(SPACE.replace("[", "[^")), "b").when(F.col("first").isNull(), "d")
             .when(~F.col("text").rlike(r"[.!?]" + SPACE + r"*\z"), "t").otherwise("-"))
    initial = F.substring("role", 1, 1)
    marks = rows.join(first, "at", "left").select(
        "conv_id", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"))

    joined = lambda parts, c: F.array_join(F.transform(parts, lambda part: part[c]), "")
    runs = (marks.groupBy("conv_id", F.floor(F.col("at") / RUN).alias("run")).agg(F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("marks"))
            .select("conv_id", F.struct("run", F.col("marks")[0]["at"].alias("start"), joined("marks", "initial").alias("initials"),
                                        joined("marks", "fault").alias("faults")).alias("run")))
    whole = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list("run")).alias("runs")).select(
        "conv_id", F.col("runs")[0]["start"].alias("start"), joined("runs", "initials").alias("initials"), joined("runs", "faults").alias("faults"))
    gaps = rows.groupBy("conv_id").agg(F.min("at").alias("start"), F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")).drop("conv_id")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    audits = materialize_table(whole.join(gaps, "start").mapInArrow(
        _audited, f"conv_id {id_type}, start long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, plan array<string>"), "audits")

    edits = audits.select("start", F.posexplode("plan")).select("start", (F.col("start") + F.col("pos")).alias("at"), F.col("col").alias("letters"))
    letters = rows.join(edits, "at").select("conv_id", "start", "at", "role", "text", F.posexplode(F.split("letters", "")))
    letter = F.col("col")
    repaired = materialize_table(letters.where("col not in ('D', '')").select(
        "conv_id", "start", F.struct("at", "pos").alias("position"),
        F.when(letter == "K", F.col("role")).when(F.lower(letter) == "u", "user").otherwise("assistant").alias("role"),
        F.when(letter.isin("u", "a"), "").otherwise(F.col("text")).alias("text")), "repaired")
    lines = F.transform(F.array_sort("lines"), lambda line: line["line"])
    digests = (repaired.groupBy("start", F.floor(F.col("position.at") / RUN).alias("run"))
               .agg(F.collect_list(F.struct("position", F.concat_ws(":", "role", "text").alias("line"))).alias("lines"))
               .select("start", "run", F.array_join(lines, "\n").alias("lines"))
               .repartition("start").sortWithinPartitions("start", "run").mapInArrow(_digests, "start long, repaired_sha256 string"))
    audits = audits.join(digests, "start", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
    return audits.drop("start", "plan"), repaired.drop("start")
