import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from saletide.plans.cohorts import comparison_base_job
from saletide.plans.game_outlook import similar_tag_sets, undiscounted_game_outlook, undiscounted_game_outlook_job, with_keys

SCHEMA = "game_id string, title string, tags array<string>, followup_days double, days_to_first_discount double, first_discount_pct int"


def by_comparing_all(games):
    expected = {}
    for g in games:
        if g.days_to_first_discount is None:
            own, waited = {t for t in g.tags or () if t is not None}, g.followup_days
            similar = [o for o in games if o.game_id != g.game_id and own and 2 * len(own & (tags := {t for t in o.tags or () if t is not None})) >= len(own | tags)]
            judged = [o for o in similar if o.followup_days >= waited]
            seen = [o for o in similar if o.days_to_first_discount is not None]
            in_time = sum(o.days_to_first_discount is not None and o.days_to_first_discount <= waited for o in judged)
            expected[g.game_id] = (g.title, waited, len(similar), len(judged), pytest.approx(100 * in_time / len(judged)) if judged else None,
                                   pytest.approx(median(o.days_to_first_discount for o in seen)) if seen else None,
                                   median(o.first_discount_pct for o in seen) if seen else None)
    return expected


def test_equals_comparing_all_games(spark, sf001):
    expected = by_comparing_all(comparison_base_job(spark, sf001).collect())
    assert {r[0]: tuple(r)[1:] for r in undiscounted_game_outlook_job(spark, sf001).collect()} == expected
    assert len(expected) > 10


def test_ties_repeated_and_missing_tags(spark):
    pick = random.Random(8)
    rows = []
    for i in range(300):
        tags = pick.choice([None, [], [None], pick.choices("abcdefg", k=pick.randrange(1, 7)), ["a", "b"]])
        watched = float(pick.randrange(0, 20))
        seen = pick.random() < 0.6
        rows.append((f"g{i}", "title", tags, watched, float(pick.randrange(0, int(watched) + 1)) if seen else None, pick.randrange(5, 90) if seen else None))
    games = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in undiscounted_game_outlook(games).collect()} == by_comparing_all(games.collect())
    assert undiscounted_game_outlook(games.limit(0)).collect() == []


def test_few_sets_meet_that_are_not_similar(spark):
    pick = random.Random(4)
    tags = range(90)
    sets = {frozenset(pick.choices(tags, [i + 1 for i in tags], k=pick.randrange(1, 16))) for _ in range(900)}
    sets = dict(enumerate(sorted(filter(None, sets | {s ^ frozenset(pick.sample(tags, 2)) for s in list(sets)[:300]}), key=sorted)))
    known = spark.createDataFrame([(i, [f"tag {t}" for t in s]) for i, s in sets.items()], "set_id long, tags array<string>")
    similar = sorted((i, j) for i in sets if i % 3 == 0 for j in sets if 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j]))
    assert sorted(map(tuple, similar_tag_sets(known.where("set_id % 3 = 0"), known).collect())) == similar

    keyed = with_keys(spark.createDataFrame([(i, sorted(s), len(s)) for i, s in sets.items()], "set_id long, tags array<int>, size int"))
    met = keyed.alias("a").join(keyed.alias("b"), F.expr("a.key = b.key and a.size = b.other and a.other = b.size"))
    assert met.select("a.set_id", "b.set_id").distinct().count() < len(sets) ** 2 / 20
