"""Rank-based tests, the sale calendar and the changes of a refresh on rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saletide.plans.analysis import daily_sale_share
from saletide.plans.group_tests import rank_test, timing_by_attribute


def test_rank_test_with_ties(spark):
    groups = {"a": [1, 2, 2], "b": [2, 3, 4], "c": [5, 6, 7]}
    rows = [("peaks", g, float(v)) for g, values in groups.items() for v in values]
    rows += [("peaks", None, 9.0), ("peaks", "a", None), ("equal", "a", 1.0), ("equal", "b", 1.0), ("single", "a", 1.0), ("single", "a", 2.0)]
    got = {r["comparison"]: r for r in rank_test(
        spark.createDataFrame(rows, "comparison string, group string, value double"), ["peaks", "equal", "single", "none"]).collect()}
    assert (got["peaks"]["groups"], got["peaks"]["n"], got["peaks"]["dof"]) == (3, 9, 2)
    assert got["peaks"]["h_statistic"] == pytest.approx(6.712644, abs=1e-6)
    assert got["peaks"]["p_value"] == pytest.approx(0.034863, abs=1e-6)
    assert [(got[c]["groups"], got[c]["n"], got[c]["h_statistic"], got[c]["dof"], got[c]["p_value"])
            for c in ("equal", "single", "none")] == [(2, 2, None, None, None), (1, 2, None, None, None), (0, 0, None, None, None)]


def test_timing_by_attribute(spark):
    rows = [(1.0, True, ["x"]), (3.0, True, ["x"]), (3.0, False, ["x"]), (2.0, True, []), (3.0, True, ["y"]), (5.0, True, []), (1.5, True, None)]
    games = spark.createDataFrame(rows, "time double, seen boolean, tags array<string>")
    got = {(r["attribute"], r["value"]): r for r in timing_by_attribute(
        games, {"tag": F.col("tags"), "all": F.array(F.lit("same"))}).collect()}
    x = got["tag", "x"]
    assert (x["games"], x["observed"]) == (3, 2)
    assert x["expected"] == pytest.approx(1.9)
    assert x["statistic"] == pytest.approx(0.012146, abs=1e-6)
    assert x["p_value"] == pytest.approx(0.912245, abs=1e-6)
    assert got["all", "same"]["games"] == 7 and got["all", "same"]["statistic"] is None
    assert set(got) == {("tag", "x"), ("tag", "y"), ("all", "same")}


def test_daily_sale_share(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    rows = [("a", at(1), 1, "valid_full_price", 0), ("a", at(2), 2, "valid_discount", 50), ("a", at(4), 3, "valid_full_price", 0),
            # Starts and ends within a day, so no day ends with it.
            ("b", at(2, 1), 1, "valid_discount", 20), ("b", at(2, 2), 2, "valid_full_price", 0),
            ("b", at(3), 3, "valid_discount", 30), ("b", at(6), 4, "invalid", 120), ("b", at(5), 5, "valid_discount", 40)]
    prices = (spark.createDataFrame(rows, "game_id string, observed_at timestamp_ntz, price_record_number int, record_status string, discount_pct int")
              .withColumn("is_discount", F.col("record_status") == "valid_discount"))
    got = [(r["day"].day, *r[1:]) for r in daily_sale_share(prices).orderBy("day").collect()]
    assert got == [(1, 1, 0, 0.0, None), (2, 2, 1, 50.0, 50.0), (3, 2, 2, 100.0, 40.0), (4, 2, 1, 50.0, 30.0), (5, 2, 1, 50.0, 40.0)]
    assert daily_sale_share(prices.limit(0)).count() == 0
