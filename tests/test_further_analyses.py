"""The survival curve and episode table against direct computation."""

import math

from saletide.plans.analysis import (AnalysisBuild, discount_episodes, discount_survival_curve)


def test_survival_curve_matches_product_limit(spark, sf001):
    build = AnalysisBuild(spark, sf001)
    rows = build.summary.filter("discount_timing_eligible").collect()
    times = []
    for r in rows:
        t = r["days_to_first_discount"] if r["days_to_first_discount"] is not None else r["followup_days"]
        if t is not None and t >= 0:
            times.append((math.floor(t), r["days_to_first_discount"] is not None))
    days = sorted({d for d, _ in times})
    s, want = 1.0, {}
    for d in days:
        n = sum(1 for t, _ in times if t >= d)
        e = sum(1 for t, ev in times if t == d and ev)
        s *= 1 - e / n
        want[d] = (n, e, s)
    got = {r["day"]: r for r in discount_survival_curve(build.summary).collect()}
    assert set(got) == set(want)
    for d, (n, e, s) in want.items():
        assert got[d]["at_risk"] == n and got[d]["discounted"] == e
        assert abs(got[d]["still_undiscounted"] - s) < 1e-9


def test_episodes_cover_every_discount(spark, sf001):
    build = AnalysisBuild(spark, sf001)
    eps = discount_episodes(build.discounts)
    assert eps.agg({"discount_records": "sum"}).first()[0] == build.discounts.count()
    assert eps.filter("span_days < 0 OR min_discount_pct > max_discount_pct").count() == 0
    starts = build.discounts.filter("is_episode_start").count()
    assert eps.count() >= starts
