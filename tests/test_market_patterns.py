"""Matched comparisons, sale seasons, tag sets and price summaries against direct recounts."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from saletide.plans.analysis import AnalysisBuild, daily_sale_share_job
from saletide.plans.catalog import Catalog
from saletide.plans.matched_effect import matched_day_zero_effect_job, matched_difference
from saletide.plans.price_summaries import price_quantile_history_job
from saletide.plans.tag_sets import frequent_tag_sets, frequent_tag_sets_job


def test_matched_difference_by_hand(spark):
    # Stratum a: 5 and 7 against 3; stratum b has treated rows only, stratum c none.
    rows = [("a", True, 5.0, 1), ("a", True, 7.0, 1), ("a", False, 3.0, 1), ("b", True, 9.0, 1), ("c", False, 1.0, 1), ("a", False, None, 1)]
    df = spark.createDataFrame(rows, "s string, t boolean, v double, c int")
    found = {r.measure: tuple(r)[1:] for r in matched_difference(df, "t", ["s"], ["v", "c"]).collect()}
    assert found["v"] == (3, 2, 5.0, 3.0, 2.5, 1.5) and found["c"] == (3, 2, 0.0, 0.0, None, None)
    assert tuple(matched_difference(df.limit(0), "t", ["s"], ["v"]).first()) == ("v", 0, 0, None, None, None, None)


def test_day_zero_effect_of_all_games(spark, sf001):
    found = {r.measure: r for r in matched_day_zero_effect_job(spark, sf001).collect()}
    assert set(found) == {"log_peak", "steam_score", "regular_price", "release_day", "log_reviews"}
    assert all(0 < r.matched_games <= r.day_zero_games for r in found.values())
    # Games of one year and tier are closer in release day and price than all games are.
    assert all(abs(found[m].matched_difference) < abs(found[m].difference) + 1 for m in ("release_day", "regular_price"))


def cost(values, starts, price):
    return sum(np.square(part - part.mean()).sum() + price for part in np.split(values, starts[1:]))


def test_tag_sets_equal_a_recount(spark, sf001):
    games = defaultdict(set)
    for r in Catalog(spark, sf001).tags.collect():
        games[r.itad_uuid].add(r.tag)
    needed = max(15, 0.01 * len(games))
    single = Counter(t for tags in games.values() for t in tags)
    frequent = {t for t, n in single.items() if n >= needed}
    counts, size = {}, 2
    while True:
        level = Counter(s for tags in games.values() for s in itertools.combinations(sorted(tags & frequent), size))
        level = {s: n for s, n in level.items() if n >= needed}
        if not level:
            break
        counts, size = counts | level, size + 1
    found = frequent_tag_sets_job(spark, sf001).collect()
    assert {tuple(r.tags): r.games for r in found} == counts and len(found) == len(counts) > 0
    for r in found:
        chance = math.prod(single[t] / len(games) for t in r.tags)
        assert r.size == len(r.tags) and math.isclose(r.support_pct, 100 * r.games / len(games)) and math.isclose(r.lift, r.games / len(games) / chance)
    assert frequent_tag_sets(spark.createDataFrame([], "itad_uuid string, tag string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_are_near_their_ranks(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    build = AnalysisBuild(spark, root)
    tags = {r.game_id: r.tags for r in build.games.collect()}
    groups = defaultdict(list)
    for r in build.prices.where("record_status <> 'invalid'").select("game_id", "observed_at", "deal_price_usd").collect():
        for scope in [("catalogue", ""), *(("tag", t) for t in tags.get(r.game_id, ()))]:
            for period in (f"{r.observed_at:%Y-%m}", f"{r.observed_at:%Y}", "all"):
                groups[*scope, period].append(r.deal_price_usd)
    found = price_quantile_history_job(spark, root).collect()
    assert {(r.scope, r.tag, r.period) for r in found} == set(groups) and len(found) == 5 * len(groups)
    last = {}
    groups = {k: sorted(v) for k, v in groups.items()}
    for r in sorted(found, key=lambda r: r.probability):
        values = groups[r.scope, r.tag, r.period]
        n, first = len(values), np.searchsorted(values, r.price)
        after = np.searchsorted(values, r.price, side="right")
        want, slack = math.ceil(r.probability * n), 0.01 * n + 1
        assert r.records == n and first < after and first + 1 - slack <= want <= after + slack
        assert last.get((r.scope, r.tag, r.period), 0) <= r.price
        last[r.scope, r.tag, r.period] = r.price
