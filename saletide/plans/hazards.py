"""Which attributes bring a game's first discount forward, all of them considered together.

A proportional-hazards regression compares each game, at the moment of its first
discount, with all games that were still waiting then.  These risk sets are sums over all
later games.  So games are sorted by time and packed into blocks; a few sums per block
tell what lies before and after it, and each block then works out its own part of the
gradient and the second derivatives.  Blocks of one moment may be many, so no moment,
however common, has to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.operators.positions import with_positions
from saletide.plans.cohorts import comparison_base_of
from saletide.session import materialize_table

# A tag is considered from this many games on.
LEAST_GAMES = 15
BLOCK_GAMES = 20_000
MOST_STEPS = 50
PACKED = "block long, times array<double>, seen array<double>, numbers array<double>, owners array<long>, tags array<long>"


def _flat(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten())


def _pack(games: pa.Table) -> pa.Table:
    """A block's games as one row, longest times first."""
    games = games.sort_by([("time", "descending"), ("position", "ascending")])
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    tags = games["tags"].combine_chunks()
    owners = np.repeat(np.arange(len(tags)), np.diff(tags.offsets))
    return pa.table({"block": games["block"][:1], "times": one(games["time"].to_numpy(), pa.float64()), "seen": one(games["seen"].to_numpy(), pa.float64()),
                     "numbers": one(np.concatenate(games["numbers"].to_numpy()), pa.float64()), "owners": one(owners, pa.int64()),
                     "tags": one(_flat(tags), pa.int64())})


class _Block:
    """A block's games under given coefficients, with running sums over those that wait at least as long."""

    def __init__(self, row: dict, coefficients: np.ndarray):
        self.times, self.seen = np.array(row["times"]), np.array(row["seen"])
        numbers = np.array(row["numbers"]).reshape(len(self.times), -1)
        self.x = np.zeros((len(self.times), len(coefficients)))
        self.x[:, :numbers.shape[1]] = numbers
        self.x[np.array(row["owners"], np.int64), numbers.shape[1] + np.array(row["tags"], np.int64)] = 1.0
        self.weights = np.exp(self.x @ coefficients)
        # The last game, in this order, that has the same time.
        changes = np.append(np.flatnonzero(np.diff(self.times)), len(self.times) - 1)
        self.last = changes[np.searchsorted(changes, np.arange(len(self.times)))]

    def at_risk(self, later: np.ndarray, tied: np.ndarray) -> np.ndarray:
        """Sums of weights and of weighted values over the risk set of each game; ``tied`` is added for the shortest time."""
        sums = np.cumsum(np.column_stack([self.weights, self.weights[:, None] * self.x]), axis=0)[self.last] + later
        sums[self.times == self.times[-1]] += tied
        return sums


def _mapped(work, coefficients: np.ndarray, *given: dict):
    """Apply ``work`` to every block and what is given for it; results are passed on as one list each."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values.to_numpy() if c != "block" else batch.column(c)[i].as_py() for c in batch.schema.names}
                found = work(_Block(row, coefficients), *(g[row["block"]] for g in given))
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([found.ravel()], pa.list_(pa.float64()))], names=["block", "found"])
    return run


def _sums(block: _Block) -> np.ndarray:
    parts = np.column_stack([block.weights, block.weights[:, None] * block.x])
    longest = block.times == block.times[0]
    return np.concatenate([[block.times[0], block.times[-1]], parts.sum(axis=0), parts[longest].sum(axis=0)])


def _hazards(block: _Block, around: np.ndarray) -> np.ndarray:
    """The baseline hazard of the block's events, and of those at its shortest time."""
    hazard = block.seen / block.at_risk(*around)[:, 0]
    return np.array([hazard.sum(), hazard[block.times == block.times[-1]].sum()])


def _derivatives(block: _Block, around: np.ndarray, hazards: np.ndarray) -> np.ndarray:
    """The block's part of the gradient, followed by that of the negated second derivatives."""
    risk = block.at_risk(*around)
    means = risk[:, 1:] / risk[:, :1]
    hazard = np.cumsum((block.seen / risk[:, 0])[::-1])[::-1]
    # All events of the same time count, also those of games listed before.
    first = np.searchsorted(-block.times, -block.times)
    passed = hazard[first] + hazards[0] + hazards[1] * (block.times == block.times[0])
    events = block.seen > 0
    second = (block.x * (block.weights * passed)[:, None]).T @ block.x - means[events].T @ means[events]
    return np.vstack([(block.x - means)[events].sum(axis=0), second])


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.asarray(v.values) for v in table["found"])
    return pa.table({"found": pa.array([total], pa.list_(pa.float64()))})


def _around(sums: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each block the sums over all later blocks, and over the games of earlier ones that share its shortest time."""
    order, width = sorted(sums), (len(next(iter(sums.values()))) - 2) // 2
    found, later = {}, np.zeros(width)
    for b in reversed(order):
        found[b] = np.stack([later, np.zeros(width)])
        later = later + sums[b][2:2 + width]
    time, tied = None, np.zeros(width)
    for b in order:
        longest, shortest = sums[b][:2]
        if shortest == time:
            found[b][1] = tied
        # What shares its longest time with the next block.
        tied = sums[b][2 + width:] + (tied if longest == time and longest == shortest else 0)
        time = longest
    return found


def _passed(sums: dict[int, np.ndarray], hazards: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each block the hazard of all earlier blocks, and that of later events at its longest time."""
    found, before = {}, 0.0
    for b in sorted(sums):
        found[b] = np.array([before, 0.0])
        before += hazards[b][0]
    time, tied = None, 0.0
    for b in sorted(sums, reverse=True):
        longest, shortest = sums[b][:2]
        if longest == time:
            found[b][1] = tied
        tied = hazards[b][1] + (tied if shortest == time and longest == shortest else 0.0)
        time = shortest
    return found


def hazard_regression(games: DataFrame, numbers: dict[str, Column], block_games: int = BLOCK_GAMES, least_games: int = LEAST_GAMES) -> DataFrame:
    """Coefficients of a proportional-hazards regression with a weak pull towards zero (variance one).

    ``games`` holds ``time``, ``seen`` (whether the event came then, or the game was only
    watched until then) and ``tags``; ``numbers`` are its numeric attributes.  Each tag of
    at least ``least_games`` games is an attribute too.  One row per attribute and value:
    coefficient, standard error and hazard ratio.  Equal times share one risk set.
    """
    spark = games.sparkSession
    schema = "attribute string, value string, coefficient double, standard_error double, hazard_ratio double"
    games = materialize_table(games.select("time", F.col("seen").cast("double").alias("seen"), F.array_distinct("tags").alias("tags"),
                                           *(c.cast("double").alias(f"_{name}") for name, c in numbers.items())), "hazard-games")
    counts = games.select(F.explode("tags").alias("tag")).where("tag is not null").groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= least_games)
    # The tags that a regression can tell apart are few: their matrix has to fit in memory anyway.
    tags = sorted(r.tag for r in counts.collect())
    centre = games.agg(*(F.avg(f"_{name}") for name in numbers)).first()
    if centre[0] is None:
        return spark.createDataFrame([], schema)
    code = F.create_map(*(F.lit(v) for i, t in enumerate(tags) for v in (t, i))) if tags else F.lit(None).cast("map<string,int>")
    coded = F.filter(F.transform("tags", lambda t: F.try_element_at(code, t).cast("long")), lambda i: i.isNotNull())
    # Differences from the mean leave the result as it is and keep exponents small.
    rows = games.select("time", "seen", coded.alias("tags"), F.array(*(F.col(f"_{name}") - F.lit(m) for name, m in zip(numbers, centre))).alias("numbers"))
    placed = with_positions(rows, [F.col("time").asc(), F.col("seen").asc(), F.to_json("numbers").asc(), F.to_json("tags").asc()])
    packed = materialize_table(placed.withColumn("block", F.floor(F.col("position") / block_games))
                               .groupBy("block").applyInArrow(_pack, PACKED), "hazard-blocks")

    def per_block(work, *given) -> DataFrame:
        return packed.mapInArrow(_mapped(work, b, *given), "block long, found array<double>")

    b = np.zeros(len(numbers) + len(tags))
    for _ in range(MOST_STEPS):
        # Two short lists of sums per block of games come to the driver.
        sums = {r.block: np.array(r.found) for r in per_block(_sums).collect()}
        around = _around(sums)
        passed = _passed(sums, {r.block: np.array(r.found) for r in per_block(_hazards, around).collect()})
        parts = per_block(_derivatives, around, passed).groupBy(F.col("block") % 16).applyInArrow(_added, "found array<double>").collect()
        found = np.sum([r.found for r in parts], axis=0).reshape(-1, len(b))
        second = found[1:] + np.eye(len(b))
        step = np.linalg.solve(second, found[0] - b)
        b = b + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    else:
        raise ArithmeticError(f"the regression did not settle within {MOST_STEPS} steps")
    errors = np.sqrt(np.diag(np.linalg.inv(second)))
    names = [(name, "") for name in numbers] + [("tag", t) for t in tags]
    return spark.createDataFrame([(*name, float(c), float(e), float(np.exp(c))) for name, c, e in zip(names, b, errors)], schema)


def first_discount_hazards(cohort: DataFrame, **options) -> DataFrame:
    """How early access, score, launch price, release year and tags of comparable games move the first discount."""
    games = cohort.where("steam_review_score is not null and release_price_usd is not null").withColumns({
        "time": F.coalesce("days_to_first_discount", "followup_days"), "seen": F.col("days_to_first_discount").isNotNull()})
    return hazard_regression(games, {
        "early_access": F.coalesce(F.col("early_access").cast("double"), F.lit(0.0)), "review_score": F.col("steam_review_score") / 10,
        "launch_price": F.log1p(F.col("release_price_usd").cast("double")), "release_year": F.col("release_year")}, **options)


def first_discount_hazards_job(spark: SparkSession, root: str) -> DataFrame:
    return first_discount_hazards(comparison_base_of(spark, root))
