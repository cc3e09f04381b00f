"""Positions, exact quantiles, box statistics and histograms against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from saletide.operators.positions import with_positions
from saletide.operators.quantiles import box_stats, describe, quantiles
from saletide.plans.profile import histogram, long_values


def test_positions_are_gap_free_and_ordered(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 50, 2000)
    df = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys)], "k int, id int")
    got = with_positions(df, [F.col("k").asc(), F.col("id").asc()], partitions=7).collect()
    want = sorted(((int(k), i) for i, k in enumerate(keys)))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, len(want) + 1))
    assert [(r["k"], r["id"]) for r in by_pos] == want


@pytest.mark.parametrize("bounded", [False, True])
def test_quantiles_interpolate_like_numpy(spark, bounded):
    rng = np.random.default_rng(2)
    rows = [("a", float(v)) for v in rng.integers(0, 3000, 5001)] + [("b", v) for v in (10.0, 20.0, 30.0, 50.0)]
    rows += [("c", 7.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles(df, ["g"], "v", {"p25": 0.25, "median": 0.5, "p75": 0.75},
                                         bounded=bounded).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert got[g][name] == pytest.approx(np.quantile(vals, p))
    assert got["b"]["median"] == 25.0


def test_box_stats(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([("x", v) for v in vals], "m string, v double")
    r = box_stats(df, ["m"], "v").collect()[0]
    q1, q3 = np.quantile(vals, 0.25), np.quantile(vals, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r["q1"], r["q3"]) == (q1, q3)
    assert r["lower_whisker"] == min(v for v in vals if v >= lo)
    assert r["upper_whisker"] == max(v for v in vals if v <= hi)
    assert r["outliers"] == 1 and r["n"] == 7


def test_describe_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 5.0), (4.0, None)], "a double, b double")
    got = {r["metric"]: r for r in describe(df, ["a", "b"]).collect()}
    assert got["a"]["std"] == pytest.approx(np.std([1, 2, 4], ddof=1))
    assert got["b"]["count"] == 1 and got["b"]["std"] is None and got["b"]["median"] == 5.0


def test_histogram_edges_and_empty_bins(spark):
    vals = [0.0, 1.0, 1.0, 2.5, 10.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    rows = sorted(histogram(long_values(df, ["x"]), F.lit(4)).collect(), key=lambda r: r["bin_index"])
    counts, edges = np.histogram(vals, bins=4)
    assert [r["count"] for r in rows] == list(counts)
    assert [r["lower"] for r in rows] == pytest.approx(list(edges[:-1]))
    assert rows[-1]["upper"] == 10.0
    one = histogram(long_values(spark.createDataFrame([(3.0,), (3.0,)], "x double"), ["x"]), F.lit(2)).collect()
    assert sorted((r["lower"], r["upper"], r["count"]) for r in one) == [(2.5, 3.0, 0), (3.0, 3.5, 2)]
