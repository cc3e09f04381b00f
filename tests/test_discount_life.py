import datetime as dt
import math
from collections import defaultdict
from statistics import median

from saletide.plans.analysis import AnalysisBuild
from saletide.plans.cohorts import comparison_base_job
from saletide.plans.discount_life import discount_life_indie_and_rest_job


def test_equals_a_walk_through_every_game(spark, sf001):
    build = AnalysisBuild(spark, sf001)
    records, released = defaultdict(list), {r.game_id: r.reported_release_date for r in build.dim.collect()}
    for r in build.prices.where("record_status <> 'invalid'").orderBy("game_id", "price_record_number").collect():
        records[r.game_id].append(r)
    groups = defaultdict(list)
    for g in comparison_base_job(spark, sf001).collect():
        midnight = dt.datetime.combine(released[g.game_id], dt.time())
        for year in range(1, int(g.followup_days // 365) + 1):
            first, last = (midnight + dt.timedelta(days=365 * k) for k in (year - 1, year))
            time, deepest, own = dt.timedelta(), [], records[g.game_id]
            for i, r in enumerate(own):
                start, end = max(r.observed_at, first), min(own[i + 1].observed_at if i + 1 < len(own) else last, last)
                if r.is_discount and start < end:
                    time += end - start
                    deepest.append(r.discount_pct)
            groups["Indie" in g.tags, year].append((time / dt.timedelta(days=365) * 100, max(deepest, default=None)))
    found = {(r.indie, r.life_year): r for r in discount_life_indie_and_rest_job(spark, sf001).collect()}
    assert set(found) == set(groups) and len(found) > 10
    for key, rows in groups.items():
        r, cuts = found[key], [c for _, c in rows if c is not None]
        assert r.games == len(rows) and math.isclose(r.discounted_pct, 100 * len(cuts) / len(rows))
        assert math.isclose(r.on_sale_pct, sum(t for t, _ in rows) / len(rows), abs_tol=1e-9)
        assert r.median_deepest_pct == (median(cuts) if cuts else None)
