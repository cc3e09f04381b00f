"""The block-wise price scan must equal one ordered window over each whole game."""

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from saletide.functions.columns import days_between
from saletide.plans.catalog import Catalog
from saletide.operators import timeline
from saletide.operators.timeline import assign_blocks, block_cuts
from saletide.plans.prices import (PRICE_KEY, build_price_timeline, classify_prices, normalize_prices,
                                   release_dates_of)
from saletide.session import materialize_table
from saletide.sources.tables import read_table

COLS = ["game_id", "observed_at", "deal_price_usd", "regular_price_usd", "discount_pct",
        "price_record_number", "record_status", "ambiguous_timestamp"]
DISC_COLS = ["game_id", "observed_at", "discount_record_number", "discount_episode_number",
             "is_episode_start"]


def brute_force(history, release_dates):
    """Straight per-game windows, as the rules read."""
    recs = classify_prices(normalize_prices(history).dropDuplicates(PRICE_KEY))
    order = [F.col("observed_at"), F.col("deal_price_usd").asc_nulls_last(),
             F.col("regular_price_usd").asc_nulls_last(), F.col("discount_pct").asc_nulls_last()]
    w = Window.partitionBy("game_id").orderBy(*order)
    recs = (recs.withColumn("price_record_number", F.row_number().over(w))
            .withColumn("ambiguous_timestamp",
                        F.count(F.lit(1)).over(Window.partitionBy("game_id", "observed_at")) > 1))
    valid = recs.filter(F.col("record_status") != "invalid")
    wv = Window.partitionBy("game_id").orderBy("price_record_number")
    prev_status = F.lag("record_status").over(wv)
    prev_ts = F.lag("observed_at").over(wv)
    start = F.col("is_discount") & (prev_status.isNull() | (prev_status != "valid_discount")
                                    | (days_between(prev_ts, F.col("observed_at")) > 14))
    valid = (valid.withColumn("is_episode_start", start)
             .withColumn("discount_episode_number",
                         F.sum(F.col("is_episode_start").cast("int")).over(
                             wv.rowsBetween(Window.unboundedPreceding, 0))))
    disc = (valid.filter("is_discount")
            .withColumn("discount_record_number", F.row_number().over(
                Window.partitionBy("game_id").orderBy("price_record_number"))))
    return recs, disc


def _compare(spark, history, release_dates, **opts):
    tl = build_price_timeline(history, release_dates, **opts)
    recs, disc = brute_force(history, release_dates)
    got = tl.select(*COLS)
    want = recs.select(*COLS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    got_d = tl.filter("is_discount").select(*DISC_COLS)
    want_d = disc.select(*[F.col(c).cast(t) for c, t in
                           zip(DISC_COLS, ["string", "timestamp_ntz", "int", "bigint", "boolean"])])
    assert got_d.exceptAll(want_d).count() == 0
    assert want_d.exceptAll(got_d).count() == 0


def test_tiny_blocks_match_whole_game_windows(spark, sf001):
    # A one-record block threshold forces every game with history into many blocks.
    history = read_table(spark, sf001, "price_history")
    release = release_dates_of(Catalog(spark, sf001).info)
    _compare(spark, history, release, block_rows=50, max_hot_games=1_000_000)


def test_odd_tables_match(spark, odd):
    history = read_table(spark, odd, "price_history")
    release = release_dates_of(Catalog(spark, odd).info)
    _compare(spark, history, release, block_rows=3, max_hot_games=1_000_000)


def test_handmade_edges(spark):
    t = lambda d, h=0: dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc)
    # Made-up log: repeats, a shared instant, NULL prices, a 120 percent cut,
    # an invalid row inside an episode and a gap just over 14 days.
    rows = [
        ("g1", t(1), 10.0, 10.0, 0), ("g1", t(1), 10.0, 10.0, 0),
        ("g1", t(2), 5.0, 10.0, 50), ("g1", t(3), None, 10.0, 50), ("g1", t(4), 4.0, 10.0, 60),
        ("g1", t(4), 4.5, 10.0, 55), ("g1", t(19, 1), 5.0, 10.0, 50), ("g1", t(20), 5.0, 10.0, 120),
        ("g2", t(5), 0.0, 0.0, 0), ("g2", t(6), 19.99, 19.98, 0), ("g3", t(7), 9.0, 10.0, 10),
    ]
    history = spark.createDataFrame(
        rows, "itad_uuid string, timestamp timestamp, deal_price float, regular_price float, percent int")
    release = spark.createDataFrame([("g1", dt.date(2024, 1, 1))], "game_id string, reported_release_date date")
    for block_rows in (1, 2, 100):
        _compare(spark, history, release, block_rows=block_rows, max_hot_games=1_000_000)
    tl = build_price_timeline(history, release, block_rows=1, max_hot_games=1_000_000)
    g1 = {r["observed_at"].day * 100 + r["observed_at"].hour: r for r in tl.filter("game_id = 'g1'").collect()}
    assert g1[400]["ambiguous_timestamp"] and g1[400]["is_episode_start"] is False
    assert g1[1901]["is_episode_start"] is True
    assert g1[2000]["record_status"] == "invalid"
    assert {r["record_status"] for r in tl.filter("game_id = 'g2'").collect()} == {"valid_full_price"}


def test_materialized_scan_matches(spark, sf001):
    history = read_table(spark, sf001, "price_history")
    release = release_dates_of(Catalog(spark, sf001).info)
    plain = build_price_timeline(history, release, block_rows=200, max_hot_games=1_000_000)
    written = build_price_timeline(history, release, block_rows=200, max_hot_games=1_000_000, materialize=True)
    cols = COLS + ["discount_episode_number", "discount_record_number", "is_episode_start", "days_from_release"]
    assert plain.select(*cols).exceptAll(written.select(*cols)).count() == 0
    assert written.count() == plain.count()


def test_a_burst_of_records_is_split(spark):
    # Made-up log: one record a day, then 900 within a quarter of an hour.
    start = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(days=i) for i in range(100)]
    times += [times[-1] + dt.timedelta(seconds=i + 1) for i in range(900)]
    history = spark.createDataFrame(
        [("busy", t, 5.0 + i % 5, 10.0, 50 - i % 5 * 10) for i, t in enumerate(times)] + [("calm", start, 5.0, 10.0, 50)],
        "itad_uuid string, timestamp timestamp, deal_price float, regular_price float, percent int")
    records = normalize_prices(history)
    sizes = {(r["game_id"], r["bucket"]): r["count"] for r in
             assign_blocks(records, block_cuts(records, block_rows=100)).groupBy("game_id", "bucket").count().collect()}
    assert sizes.pop(("calm", 0)) == 1
    assert len(sizes) >= 10 and max(sizes.values()) <= 110
    _compare(spark, history, spark.createDataFrame([("busy", start.date())], "game_id string, reported_release_date date"),
             block_rows=100)


def test_log_is_shuffled_once_without_automatic_broadcasts(spark, sf001, monkeypatch):
    written = []

    def keep(df, *args):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize_table(df, *args)

    monkeypatch.setattr(timeline, "materialize_table", keep)
    history = read_table(spark, sf001, "price_history")
    release = release_dates_of(Catalog(spark, sf001).info)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = build_price_timeline(history, release, materialize=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The records move once, for the scan; the other exchange on that key brings the games' release dates.
    exchanges = re.findall(r"Exchange hashpartitioning\(game_id#\d+, bucket#\d+, \d+\), (\w+)", written[0])
    assert sorted(exchanges) == ["ENSURE_REQUIREMENTS", "REPARTITION_BY_COL"]
    # Readers of the written scan join it to broadcast offsets where it lies.
    assert "SortMergeJoin" not in read and read.count("BroadcastHashJoin") == 1


def test_a_longer_log_is_scanned_by_more_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_ROWS", 500, raising=False)
    history = read_table(spark, sf001, "price_history")
    release = release_dates_of(Catalog(spark, sf001).info)
    tasks = []
    for log in (history.limit(10_000), history.limit(20_000)):
        plan = build_price_timeline(log, release)._jdf.queryExecution().executedPlan().toString()
        tasks.append(int(re.search(r"Exchange hashpartitioning\(game_id#\d+, bucket#\d+, (\d+)\), REPARTITION", plan)[1]))
    assert tasks == [20, 40]
    _compare(spark, history.limit(10_000), release, block_rows=300)


def test_a_long_log_keeps_its_tasks_whatever_the_usual_number_of_partitions(spark, sf001, monkeypatch):
    """Partitions without a fixed number would be merged into as few as there are cores, however long the log."""
    rows = 10_000 // (3 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(timeline, "TASK_ROWS", rows)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        records = normalize_prices(read_table(spark, sf001, "price_history").limit(10_000))
        counts = timeline.record_counts(records)
        dealt = timeline.shuffle_to_blocks(records.withColumn("bucket", F.lit(0)), counts)
        assert dealt.rdd.getNumPartitions() == -(-10_000 // rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
