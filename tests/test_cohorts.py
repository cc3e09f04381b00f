"""Plan benchmarks checked against a direct per-plan evaluation."""

from pyspark.sql import functions as F

from saletide.plans.cohorts import (benchmark_grid, benchmark_plan, benchmark_plan_requests,
                                    comparison_base_of, depth_by_timing, list_comparables, window_curve)
from saletide.sources.tables import read_table


def _direct(base, plan):
    cohort = []
    for g in base:
        yf, yt = plan["year_from"], plan["year_to"]
        if yf is not None and yt is not None and not (g["release_year"] is not None and yf <= g["release_year"] <= yt):
            continue
        s = g["steam_review_score"]
        if s is None or not (plan["score_min"] <= s <= plan["score_max"]):
            continue
        if plan["tags"] and not set(plan["tags"]) & set(g["tags"]):
            continue
        if plan["price_band"] is not None and g["price_band"] != plan["price_band"]:
            continue
        if plan["early_access"] is not None and g["early_access"] != plan["early_access"]:
            continue
        cohort.append(g)
    td, dp = plan["target_days"], plan["target_depth"]
    obs = [g for g in cohort if g["followup_days"] is not None and g["followup_days"] >= td]
    t = [g for g in obs if g["days_to_first_discount"] is not None and 0 <= g["days_to_first_discount"] <= td]
    d = [g for g in t if g["first_discount_pct"] is not None and g["first_discount_pct"] >= dp]
    return (len(cohort), len(obs), 100.0 * len(t) / len(obs) if obs else None,
            100.0 * len(d) / len(obs) if obs else None)


def test_plan_requests_match_direct_evaluation(spark, sf001):
    base_df = comparison_base_of(spark, sf001).cache()
    base = base_df.collect()
    plans = read_table(spark, sf001, "plan_requests")
    got = {r["plan_id"]: r for r in benchmark_plan_requests(base_df, plans).collect()}
    plan_rows = plans.collect()
    assert len(got) == len(plan_rows)
    for p in plan_rows:
        n, o, t, d = _direct(base, p)
        r = got[p["plan_id"]]
        assert (r["comparable_games"], r["observed_games"]) == (n, o), p
        assert (r["discounted_pct"] is None) == (t is None)
        if t is not None:
            assert abs(r["discounted_pct"] - t) < 1e-9 and abs(r["matched_pct"] - d) < 1e-9
        assert r["small_sample"] == (o < 50)


def test_grid_laws_and_default_plan(spark, sf001):
    base = comparison_base_of(spark, sf001).cache()
    grid = benchmark_grid(base).collect()
    assert len(grid) == 60 and len({r["comparable_games"] for r in grid}) == 1
    for days in (30, 90, 180, 365):
        rows = sorted((r for r in grid if r["target_days"] == days), key=lambda r: r["target_depth"])
        for a, b in zip(rows, rows[1:]):
            if a["matched_pct"] is not None:
                assert b["matched_pct"] <= a["matched_pct"] <= a["discounted_pct"]
    one = benchmark_plan(base).collect()[0]
    same = [r for r in grid if (r["target_days"], r["target_depth"]) == (90, 20)][0]
    assert one.asDict() == {k: v for k, v in same.asDict().items() if k not in ("target_days", "target_depth")}


def test_window_curve_and_buckets(spark, sf001):
    base = comparison_base_of(spark, sf001).cache()
    curve = window_curve(base).collect()
    assert sorted(r["window_days"] for r in curve) == [30, 90, 180, 365]
    buckets = depth_by_timing(base).collect()
    assert sorted(r["bucket_order"] for r in buckets) == [1, 2, 3, 4, 5]
    assert sum(r["games"] for r in buckets) == base.filter(F.col("days_to_first_discount").isNotNull()).count()


def test_empty_cohort(spark, sf001):
    base = comparison_base_of(spark, sf001).filter(F.lit(False))
    r = benchmark_plan(base).collect()[0]
    assert (r["comparable_games"], r["observed_games"], r["discounted_pct"]) == (0, 0, None)
    assert all(r["discounted_pct"] == 0.0 and r["games_observed"] == 0 for r in window_curve(base).collect())
    assert {r["games"] for r in depth_by_timing(base).collect()} == {0}


def test_list_comparables_positions(spark, sf001):
    rows = list_comparables(comparison_base_of(spark, sf001)).collect()
    key = lambda r: (r["days_to_first_discount"] is None, r["days_to_first_discount"] or 0.0, r["game_id"])
    assert [r["game_id"] for r in sorted(rows, key=key)] == [r["game_id"] for r in sorted(rows, key=lambda r: r["position"])]
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))


def test_plan_request_edges_on_handmade_cohort(spark):
    # Made-up cohort: four games with varied years, scores, tags, bands and flags.
    base = spark.createDataFrame([
        ("g1", ["Indie", "RPG"], 2019, 80, True, "Under $10", 5.0, 30, 400.0),
        ("g2", ["RPG"], 2020, 60, False, "$10–19.99", None, None, 400.0),
        ("g3", [], 2021, None, None, None, 100.0, 50, 50.0),
        ("g4", ["indie"], None, 90, False, "$60+", 1.0, 10, 1000.0),
    ], "game_id string, tags array<string>, release_year int, steam_review_score int, early_access boolean, "
       "price_band string, days_to_first_discount double, first_discount_pct int, followup_days double")
    plans = spark.createDataFrame([
        (1, [], None, None, None, 0, 100, None, 90, 20),
        (2, ["Indie"], None, None, None, 0, 100, None, 90, 20),
        (3, [], 2021, 2019, None, 0, 100, None, 90, 20),
        (4, ["RPG", "Indie"], 2019, 2020, None, 0, 100, None, 90, 20),
        (5, [], None, None, "Under $10", 0, 100, True, 30, 25),
        (6, [], None, None, None, 70, 100, False, 365, 5),
    ], "plan_id bigint, tags array<string>, year_from int, year_to int, price_band string, "
       "score_min int, score_max int, early_access boolean, target_days int, target_depth int")
    got = {r["plan_id"]: (r["comparable_games"], r["observed_games"], r["discounted_pct"], r["matched_pct"])
           for r in benchmark_plan_requests(base, plans).collect()}
    assert got[1] == (3, 3, 200 / 3, 100 / 3)  # the unscored game never passes; g4 is too shallow
    assert got[2] == (1, 1, 100.0, 100.0)  # tags match exactly, so "indie" does not count
    assert got[3] == (0, 0, None, None)  # an inverted year range keeps nothing
    assert got[4] == (2, 2, 50.0, 50.0)  # g1 counts once although both its tags match
    assert got[5] == (1, 1, 100.0, 100.0)
    assert got[6] == (1, 1, 100.0, 100.0)


def test_listed_games_are_ordered_without_their_titles(spark, monkeypatch):
    from saletide.operators import positions
    from saletide.plans.cohorts import plan_comparables

    ordered, write = [], positions.materialize_table

    def keep(df, name):
        ordered.append(df.columns)
        return write(df, name)

    monkeypatch.setattr(positions, "materialize_table", keep)
    cohort = spark.createDataFrame(
        [("a", "A", ["x"], 9.0), ("b", "B", ["x", "y"], 3.0), ("c", "C", ["y"], None)],
        "game_id string, title string, tags array<string>, days_to_first_discount double").selectExpr(
        "*", "2020 as release_year", "70 as steam_review_score", "'$10' as price_band", "false as early_access", "10.0 as release_price_usd", "50 as first_discount_pct")
    plans = spark.createDataFrame([(1, []), (2, ["x"]), (3, ["z"])], "plan_id bigint, tags array<string>").selectExpr(
        "*", "int(null) as year_from", "int(null) as year_to", "0 as score_min", "100 as score_max", "string(null) as price_band",
        "boolean(null) as early_access", "90 as target_days", "20 as target_depth")
    found = sorted((r.plan_id, r.position, r.title) for r in plan_comparables(cohort, plans).collect())
    assert found == [(1, 1, "B"), (1, 2, "A"), (1, 3, "C"), (2, 1, "B"), (2, 2, "A")]
    assert "title" not in ordered[-1]
