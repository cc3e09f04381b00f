"""Results at the edges of their rules, and tables that jobs must leave behind."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from saletide.functions.columns import implied_discount
from saletide.plans.analysis import discount_rates_by_release_year
from saletide.plans.profile import histogram
from saletide.plans.stats import chi_square, least_squares, pairwise_tests
from saletide.sources import tables


def test_exact_ties_of_the_implied_discount_round_to_even(spark):
    rows = spark.createDataFrame([(1.59, 1.60), (5.0, 10.0), (1.0, 0.0)], "d double, r double")
    assert [r[0] for r in rows.select(implied_discount("d", "r")).collect()] == [0.62, 50.0, None]


def test_bins_are_counted_before_a_single_value_is_widened(spark):
    one = spark.createDataFrame([("price", 9.8)], "metric string, value double")
    assert [r["count"] for r in histogram(one, F.floor(F.col("hi") / 5)).collect()] == [1]


def test_groups_without_variance_have_no_test(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0), ("b", 2.0), ("c", 1.0), ("c", 4.0)], "g string, v double")
    found = {(r.tier_a, r.tier_b): r for r in pairwise_tests(rows, "g", "v").collect()}
    assert len(found) == 3 and found["a", "b"].t_statistic is None and found["a", "b"].p_value is None
    assert found["a", "c"].t_statistic is not None


def test_one_level_has_no_chi_square(spark):
    rows = spark.createDataFrame([("x", "y"), ("x", "z")], "a string, b string")
    assert set(chi_square(rows, "a", "b").first().asDict().values()) == {None}


def test_least_squares_leaves_out_what_other_terms_determine(spark):
    rows = [(float(x), 0.0, 2.0 * x + 1 + (-1) ** x * 0.5) for x in range(10)]
    fit = {r.term: r for r in least_squares(spark.createDataFrame(rows, "x double, none double, y double"), ["x", "none"], "y").collect()}
    assert fit["none"].coefficient is None and fit["x"].n == 10
    # Slope and standard error of the closed formulas for one predictor.
    n, mx, my = 10, 4.5, sum(r[2] for r in rows) / 10
    sxx = sum((r[0] - mx) ** 2 for r in rows)
    slope = sum((r[0] - mx) * (r[2] - my) for r in rows) / sxx
    left = sum((r[2] - my - slope * (r[0] - mx)) ** 2 for r in rows)
    assert fit["x"].coefficient == pytest.approx(slope)
    assert fit["x"].std_error == pytest.approx((left / (n - 2) / sxx) ** 0.5)
    assert 0 < fit["x"].p_value < 1e-6


def test_readers_find_the_old_table_until_the_new_one_is_complete(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    tables.publish(spark.range(3), path)
    monkeypatch.setattr(tables, "publish_version", lambda *a: (_ for _ in ()).throw(InterruptedError()))
    with pytest.raises(InterruptedError):
        tables.publish(spark.range(5), path)
    assert tables.read_published(spark, path).count() == 3
    monkeypatch.undo()
    tables.publish(spark.range(5), path)
    assert tables.read_published(spark, path).count() == 5


def test_rates_by_release_year(spark):
    rows = [(True, "2020-05-01", False, True), (True, "2020-06-01", True, False), (True, "2021-01-01", True, None), (False, "2020-01-01", False, None)]
    summary = spark.createDataFrame(rows, "discount_timing_eligible boolean, day string, right_censored boolean, flag boolean")
    summary = summary.select("*", F.to_date("day").alias("reported_release_date"), *(F.col("flag").alias(f"discounted_within_{n}_days") for n in (30, 90, 180, 365)))
    found = {r.release_year: r for r in discount_rates_by_release_year(summary).collect()}
    assert (found[2020].eligible_games, found[2020].right_censored_games, found[2020].observed_games_30, found[2020].discounted_within_365_pct) == (2, 1, 2, 50.0)
    assert (found[2021].observed_games_90, found[2021].discounted_within_90_pct) == (0, None)
