import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from saletide.plans.cohorts import comparison_base_job
from saletide.plans.hazards import first_discount_hazards_job, hazard_regression


def fitted(times, seen, x):
    """The same regression with a full comparison of all pairs of games."""
    risk, b = times[None, :] >= times[:, None], np.zeros(x.shape[1])
    for _ in range(60):
        w = np.exp((x - x.mean(axis=0)) @ b)
        s0 = risk @ w
        mean = (risk @ (w[:, None] * x)) / s0[:, None]
        gradient, second = -b, np.eye(len(b))
        for i in np.flatnonzero(seen):
            gradient = gradient + x[i] - mean[i]
            centred = x - mean[i]
            second += (centred * (risk[i] * w / s0[i])[:, None]).T @ centred
        b = b + np.clip(np.linalg.solve(second, gradient), -1, 1)
    return b, np.sqrt(np.diag(np.linalg.inv(second)))


@pytest.mark.parametrize("block_games", [4, 11, 1_000])
def test_equals_a_comparison_of_all_pairs(spark, block_games):
    pick = np.random.default_rng(5)
    n = 90
    numbers, tags = pick.normal(size=(n, 2)), pick.random((n, 3)) < [0.5, 0.3, 0.04]
    # Many games share a time, a third of them the first one.
    times, seen = np.where(pick.random(n) < 0.35, 0, pick.integers(0, 12, n)).astype(float), pick.random(n) < 0.6
    rows = [(float(t), bool(s), [name for name, has in zip("abc", own) if has] * 2, *map(float, v)) for t, s, own, v in zip(times, seen, tags, numbers)]
    games = spark.createDataFrame(rows, "time double, seen boolean, tags array<string>, u double, v double")
    found = hazard_regression(games, {"u": F.col("u"), "v": F.col("v")}, block_games=block_games, least_games=10).collect()
    b, errors = fitted(times, seen, np.column_stack([numbers, tags[:, :2]]).astype(float))
    assert [(r.attribute, r.value) for r in found] == [("u", ""), ("v", ""), ("tag", "a"), ("tag", "b")]
    assert np.allclose([r.coefficient for r in found], b, atol=1e-7) and np.allclose([r.standard_error for r in found], errors, atol=1e-7)
    assert hazard_regression(games.limit(0), {"u": F.col("u")}).collect() == []


def test_first_discounts_of_comparable_games(spark, sf001):
    games = [r for r in comparison_base_job(spark, sf001).collect() if r.steam_review_score is not None and r.release_price_usd is not None]
    names = sorted({t for r in games for t in r.tags if sum(t in g.tags for g in games) >= 15})
    x = np.array([[float(bool(r.early_access)), r.steam_review_score / 10, np.log1p(float(r.release_price_usd)), r.release_year,
                   *(t in r.tags for t in names)] for r in games], dtype=float)
    seen = np.array([r.days_to_first_discount is not None for r in games])
    times = np.array([r.days_to_first_discount if s else r.followup_days for r, s in zip(games, seen)])
    b, errors = fitted(times, seen, x)
    found = first_discount_hazards_job(spark, sf001).collect()
    assert [r.value for r in found] == [""] * 4 + names
    assert np.allclose([r.coefficient for r in found], b, atol=1e-6) and np.allclose([r.standard_error for r in found], errors, atol=1e-6)
    assert np.allclose([r.hazard_ratio for r in found], np.exp(b), atol=1e-5)
