"""Statistical tests against small textbook cases."""

import math

import numpy as np
import pytest

from saletide.plans.stats import anova, bootstrap_mean_ci, chi_square, pairwise_tests, welch_t


def _cells(spark, table, row="r", col="c"):
    rows = []
    for i, counts in enumerate(table):
        for j, n in enumerate(counts):
            rows += [(f"r{i}", f"c{j}")] * n
    return spark.createDataFrame(rows, f"{row} string, {col} string")


def test_chi_square_two_by_two_uses_yates(spark):
    r = chi_square(_cells(spark, [[10, 20], [20, 10]]), "r", "c").collect()[0]
    assert r["dof"] == 1 and r["n"] == 60
    assert r["statistic"] == pytest.approx(5.4)
    assert r["p_value"] == pytest.approx(0.020137, abs=1e-6)
    assert r["cramers_v"] == pytest.approx(0.3)


def test_chi_square_three_by_two(spark):
    r = chi_square(_cells(spark, [[10, 20], [20, 20], [20, 10]]), "r", "c").collect()[0]
    assert r["dof"] == 2
    assert r["statistic"] == pytest.approx(6.666667, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.035674, abs=1e-6)
    assert r["cramers_v"] == pytest.approx(0.258199, abs=1e-6)


def test_chi_square_zero_cell_and_single_level(spark):
    r = chi_square(_cells(spark, [[5, 0], [3, 4]]), "r", "c").collect()[0]
    assert r["dof"] == 1 and r["statistic"] is not None
    one = chi_square(_cells(spark, [[5, 7]]), "r", "c").collect()[0]
    assert one["statistic"] is None and one["p_value"] is None and one["dof"] is None


def _groups(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, v double")


def test_anova_textbook(spark):
    r = anova(_groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6], "c": [7, 8, 9]}), "g", "v").collect()[0]
    assert (r["groups"], r["n"]) == (3, 9)
    assert r["ssb"] == pytest.approx(54) and r["ssw"] == pytest.approx(6)
    assert r["f_statistic"] == pytest.approx(27)
    assert r["p_value"] == pytest.approx(0.001, abs=5e-5)
    assert r["eta_sq_partial"] == pytest.approx(0.9)


def test_anova_single_group_is_null(spark):
    r = anova(_groups(spark, {"a": [1, 2, 3]}), "g", "v").collect()[0]
    assert r["f_statistic"] is None and r["p_value"] is None


def test_pairwise_student_when_sizes_match(spark):
    df = _groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6], "c": [10, 11, 13]})
    rows = {(r["tier_a"], r["tier_b"]): r for r in pairwise_tests(df, "g", "v").collect()}
    ab = rows[("a", "b")]
    assert ab["t_statistic"] == pytest.approx(-3.674235, abs=1e-6)
    assert ab["p_value"] == pytest.approx(0.021312, abs=1e-6)
    assert ab["p_bonferroni"] == pytest.approx(0.063935, abs=1e-6)
    assert ab["hedges_g"] == pytest.approx(-2.4)
    assert len(rows) == 3


def test_welch(spark):
    rows = [(True, float(v)) for v in (1, 2, 3)] + [(False, float(v)) for v in (4, 6, 8, 10)]
    df = spark.createDataFrame(rows, "f boolean, v double")
    r = welch_t(df, "f", "v").collect()[0]
    assert r["t_statistic"] == pytest.approx(-3.535534, abs=1e-6)
    assert r["df"] == pytest.approx(4.075472, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.023377, abs=1e-6)


def test_welch_small_group_is_null(spark):
    df = spark.createDataFrame([(True, 1.0), (False, 2.0), (False, 3.0)], "f boolean, v double")
    r = welch_t(df, "f", "v").collect()[0]
    assert r["t_statistic"] is None and r["n_true"] == 1


def test_bootstrap_interval_near_normal_band(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(10.0, 2.0, 400)
    df = spark.createDataFrame([(f"k{i}", "g", float(v)) for i, v in enumerate(values)],
                               "key string, g string, v double")
    r = bootstrap_mean_ci(df, "g", "v").collect()[0]
    mean, s, n = values.mean(), values.std(ddof=1), len(values)
    assert r["n"] == n and r["mean"] == pytest.approx(mean)
    half = 1.96 * s / math.sqrt(n)
    assert abs(r["lower"] - (mean - half)) <= 0.25 * s / math.sqrt(n)
    assert abs(r["upper"] - (mean + half)) <= 0.25 * s / math.sqrt(n)
    again = bootstrap_mean_ci(df, "g", "v").collect()[0]
    assert (again["lower"], again["upper"]) == (r["lower"], r["upper"])
