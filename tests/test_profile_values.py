"""Profiles, correlations, quantiles and CSV staging on small tables worked out by hand."""

import math
import os

import pytest

from saletide.plans.profile import approx_quantiles, approx_price_quantiles_job, correlation_matrix, profile_nulls
from saletide.plans.stats import bootstrap_mean_ci
from saletide.sources.tables import read_csv, write_csv


def test_null_profile(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", None), (None, "x", None)], "`a.b` int, t string, d date")
    want = [("t1", "a.b", "int", 3, 2), ("t1", "t", "string", 3, 2), ("t1", "d", "date", 3, 0)]
    assert [tuple(r) for r in profile_nulls(df, "t1").collect()] == want
    assert [tuple(r)[3:] for r in profile_nulls(df.limit(0), "t1").collect()] == [(0, 0)] * 3


def test_correlations_with_gaps_constants_and_flags(spark):
    rows = [(1, 2.0, True, 5), (2, 4.0, True, 5), (3, None, False, 5), (4, 1.0, False, 5), (None, 9.0, None, 5)]
    df = spark.createDataFrame(rows, "x int, y double, f boolean, c int")
    found = {(r.column_a, r.column_b): (r.n, r.correlation) for r in correlation_matrix(df, ["x", "y", "f", "c"]).collect()}
    assert len(found) == 16 and all(found[a, b] == found[b, a] for a, b in found)
    assert found["x", "x"] == (4, 1.0) and found["c", "c"] == (5, None) and found["x", "c"] == (4, None)
    # x and y over (1, 2), (2, 4), (4, 1); x and the flag over (1, 1), (2, 1), (3, 0), (4, 0).
    n, r = found["x", "y"]
    assert n == 3 and math.isclose(r, -2.3333333333333335 / math.sqrt(4.666666666666667 * 4.666666666666667))
    assert math.isclose(found["x", "f"][1], -2 / math.sqrt(5))
    assert {(r.n, r.correlation) for r in correlation_matrix(df.limit(0), ["x", "y"]).collect()} == {(0, None)}


def test_approximate_quantiles_are_near_the_exact_ones(spark, sf001):
    df = spark.range(1001).selectExpr("'m' as metric", "cast(id as double) as value")
    assert all(abs(r.value - 1000 * r.probability) <= 2 for r in approx_quantiles(df).collect())
    history = spark.read.parquet(os.path.join(sf001, "price_history.parquet")).toPandas()
    for r in approx_price_quantiles_job(spark, sf001).collect():
        column = next(c for c in ("deal_price", "regular_price", "percent") if r.metric.startswith(c[:4]) or c in r.metric)
        values = history[column].dropna().round(2)
        below, up_to = (values < r.value - 0.005).mean(), (values <= r.value + 0.005).mean()
        assert below - 0.02 <= r.probability <= up_to + 0.02, r


def test_bootstrap_handles_groups_of_all_types(spark):
    df = spark.range(3000).selectExpr("id % 2 = 0 as even", "cast(id % 7 as double) as v")
    rows = {r.even: r for r in bootstrap_mean_ci(df, "even", "v").collect()}
    assert set(rows) == {True, False} and all(r.lower < r.mean < r.upper and r.upper - r.lower < 0.5 for r in rows.values())
    assert sorted(map(tuple, bootstrap_mean_ci(df.repartition(3), "even", "v").collect())) == sorted(map(tuple, rows.values()))


def test_csv_of_titles_and_metadata_comes_back(spark, tmp_path):
    rows = [(1, 'The "Best"\nof, all', ["a,b", 'c"'], 1.5), (2, None, [], None), (3, " edge ", None, 0.0)]
    schema = "seq long, title string, tags array<string>, score double"
    path = str(tmp_path / "staged")
    write_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, read_csv(spark, path, schema).collect()), key=lambda r: r[0]) == rows
    (tmp_path / "other.csv").write_text('extra,title,seq\nx,"Two ""words""",7\n')
    assert read_csv(spark, str(tmp_path / "other.csv"), "seq int, title string").collect() == [(7, 'Two "words"')]
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "other.csv"), "missing int").collect()
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "other.csv"), "title int").collect()
