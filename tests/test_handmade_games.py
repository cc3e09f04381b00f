"""A few games, made up for these tests, whose facts can be checked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saletide.plans.analysis import VALIDATION_CHECKS, add_coverage, build_summary, validate
from saletide.plans.prices import build_price_timeline, discounts_from_timeline, prices_from_timeline
from saletide.session import materialize_table

RELEASE = dt.date(2020, 1, 10)
# The log ends 356 days after the release, so no game was watched for 365 days.
PRICES = {
    "day 30": [(0, 20, 20, 0), (30, 10, 20, 50), (33, 20, 20, 0), (60, 5, 20, 75)],
    "starts on day 7": [(7, 20, 20, 0), (356, 20, 20, 0)],
    "starts after day 7": [(7.001, 20, 20, 0), (20, 10, 20, 50)],
    "sale before release": [(-1, 20, 20, 0), (-0.5, 16, 20, 20)],
    "two prices at once": [(0, 20, 20, 0), (0, 19, 19, 0)],
    "starts before day -1": [(-1.5, 10, 20, 50), (40, 10, 20, 50)],
    "wrong launch price": [(0, 20, 20, 120), (31, 30, 30, 0)],
    "extra content": [(0, 20, 20, 0), (5, 10, 20, 50)],
    "no date": [(0, 20, 20, 0), (5, 10, 20, 50)],
    "later release": [(0, 20, 20, 0)],
    "no prices": [],
}


@pytest.fixture(scope="module")
def built(spark):
    dates = {"no date": None, "later release": dt.date(2021, 5, 1)}
    midnight = dt.datetime.combine(RELEASE, dt.time())
    history = spark.createDataFrame([(g, midnight + dt.timedelta(days=day), float(deal), float(regular), cut) for g, rows in PRICES.items()
                                     for day, deal, regular, cut in rows + rows[:1]],
                                    "itad_uuid string, timestamp timestamp_ntz, deal_price float, regular_price float, percent int")
    games = spark.createDataFrame([(g, "dlc" if g == "extra content" else "game", dates.get(g, RELEASE), 80, 10, False, 5, g, ["Indie"], g != "extra content")
                                   for g in PRICES], "game_id string, content_type string, reported_release_date date, steam_review_score int, "
                                  "steam_review_count int, early_access boolean, peak_player_count int, title string, tags array<string>, is_game boolean")
    timeline = materialize_table(build_price_timeline(history, games.select("game_id", "reported_release_date")), "timeline")
    prices, discounts = prices_from_timeline(timeline), discounts_from_timeline(timeline)
    dim = materialize_table(add_coverage(games, prices), "games")
    return dim, prices, discounts, materialize_table(build_summary(dim, prices, discounts), "summary")


def test_only_games_watched_from_their_release_are_eligible(built):
    eligible = {r.game_id for r in built[0].where("discount_timing_eligible").collect()}
    assert eligible == {"day 30", "starts on day 7", "sale before release", "wrong launch price"}


def test_first_discounts_horizons_and_launch_prices(built):
    found = {r.game_id: r for r in built[3].collect()}
    assert set(found) == set(PRICES)
    flags = {g: tuple(r[f"discounted_within_{n}_days"] for n in (30, 90, 180, 365)) for g, r in found.items()}
    first = found["day 30"]
    assert (first.days_to_first_discount, first.first_discount_pct, first.max_discount_pct, first.median_discount_pct, first.discount_episode_count) == (30, 50, 75, 62.5, 2)
    assert flags["day 30"] == (True, True, True, None) and first.followup_days == 356 and first.price_record_count == 4
    # A discount just before release counts as one on the first day.
    assert found["sale before release"].days_to_first_discount == 0 and flags["sale before release"] == (True, True, True, None)
    assert flags["starts on day 7"] == (False, False, False, None)
    assert {g for g, r in found.items() if r.right_censored} == {"starts on day 7", "wrong launch price"}
    # An earlier discount of a game that is not eligible has a date, but no time to it.
    early = found["starts before day -1"]
    assert early.first_discount_at == dt.datetime(2020, 2, 19) and early.has_observed_discount and early.days_to_first_discount is None
    assert flags["starts before day -1"] == flags["no date"] == (None,) * 4
    assert found["wrong launch price"].release_price_usd is None and found["wrong launch price"].invalid_price_record_count == 1
    assert float(found["starts on day 7"].release_price_usd) == 20
    assert (found["no prices"].price_record_count, found["no prices"].discount_episode_count, found["no prices"].has_observed_discount) == (0, 0, False)


def test_every_check_finds_its_fault(built):
    dim, prices, discounts, summary = built
    one = F.col("game_id") == "day 30"
    changed = lambda df, column, value: df.withColumn(column, F.when(one, F.lit(value)).otherwise(F.col(column)))
    faults = {
        "unique_game_id": ((dim.union(dim.where(one)), prices, discounts, summary), 1),
        "unique_price_key": ((dim, prices.union(prices.where(one)), discounts, summary), 4),
        "known_priced_game": ((dim.where(~one), prices, discounts, summary), 4),
        "discount_count": ((dim, prices, discounts.where(~one), summary), 2),
        "discount_range": ((dim, prices, changed(discounts, "discount_pct", 0), summary), 2),
        "summary_grain": ((dim, prices, discounts, summary.where(~one)), 1),
        "nonnegative_days": ((dim, prices, discounts, changed(summary, "days_to_first_discount", -1.0)), 1),
        "censoring": ((dim, prices, discounts, changed(summary, "right_censored", True)), 1),
        "horizon_nulls": ((dim, prices, discounts, changed(summary, "discounted_within_365_days", True)), 1),
    }
    assert {r.check: r.violations for r in validate(*built).collect()} == dict.fromkeys(VALIDATION_CHECKS, 0)
    assert list(faults) == VALIDATION_CHECKS
    for check, (tables, violations) in faults.items():
        assert {r.check: r.violations for r in validate(*tables).collect()}[check] == violations, check
