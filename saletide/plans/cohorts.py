"""Comparable-game cohorts and first-discount plan benchmarks.

A *plan* is a first discount of at least ``target_depth`` percent within
``target_days`` of release.  Its benchmark asks, among comparable games that
can be followed for ``target_days``, what share was first discounted in time
and what share also deeply enough.

``comparison_base`` is one row per eligible game.  Benchmarks over it are
single aggregations with conditional counts.  Many filtered plans at once are
evaluated against *cells*: games counted by the sets of tags that plans ask for,
by the other attributes that plans filter on, and by what is measured.  The number
of cells depends on these domains and not on the number of games, so neither does
the join in which plans meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.columns import PRICE_BANDS, TIMING_BUCKETS, price_band, timing_bucket
from saletide.operators.positions import with_positions
from saletide.operators.quantiles import median_of_counts
from saletide.plans.analysis import HORIZONS, AnalysisBuild
from saletide.session import materialize_table
from saletide.sources.tables import read_tables

BASE_COLUMNS = ["game_id", "title", "tags", "release_year", "steam_review_score", "early_access",
                "release_price_usd", "price_band", "days_to_first_discount", "first_discount_pct",
                "followup_days", *[f"discounted_within_{n}_days" for n in HORIZONS]]

MEASURE_COLUMNS = ["comparable_games", "observed_games", "discounted_pct", "matched_pct",
                   "small_sample"]

DEFAULT_TARGET_DAYS = 90
DEFAULT_TARGET_DEPTH = 20
SMALL_SAMPLE = 50

# The plans the comparison interface offers: four horizons, depths 5 to 75 by 5.
GRID_DAYS = (30, 90, 180, 365)
GRID_DEPTHS = tuple(range(5, 80, 5))



def _one_to_one_guard(df: DataFrame, *sides: DataFrame) -> DataFrame:
    """Fail the query when any side repeats a game_id (checked during execution)."""
    repeats = None
    for side in sides:
        r = (side.groupBy("game_id").count().filter(F.col("count") > 1)
             .agg(F.count(F.lit(1))).scalar())
        repeats = r if repeats is None else repeats + r
    return df.filter(F.when(repeats > 0, F.raise_error(
        F.lit("game_id repeats on a side of a one-to-one join"))).otherwise(F.lit(True)))


def comparison_base(dim: DataFrame, summary: DataFrame) -> DataFrame:
    """Eligible games with their summary, release year and launch-price band."""
    games = dim.filter(F.col("is_game") & F.col("discount_timing_eligible"))
    s = summary.select("game_id", "release_price_usd", "days_to_first_discount",
                       "first_discount_pct", "followup_days",
                       *[f"discounted_within_{n}_days" for n in HORIZONS])
    joined = (games.select("game_id", "title", "tags", "reported_release_date",
                           "steam_review_score", "early_access")
              .join(s, "game_id", "inner")
              .withColumn("release_year", F.year("reported_release_date"))
              .withColumn("price_band", price_band("release_price_usd")))
    return _one_to_one_guard(joined, dim, summary).select(*BASE_COLUMNS)


def _plan_counts(target_days: Column, target_depth: Column) -> list[Column]:
    observed = F.coalesce(F.col("followup_days") >= target_days, F.lit(False))
    in_time = observed & F.coalesce(F.col("days_to_first_discount").between(0, target_days), F.lit(False))
    deep = in_time & F.coalesce(F.col("first_discount_pct") >= target_depth, F.lit(False))
    return [observed, in_time, deep]


def _measures(comparable: Column, observed: Column, in_time: Column, deep: Column) -> list[Column]:
    obs = observed.cast("bigint")
    return [comparable.cast("bigint").alias("comparable_games"), obs.alias("observed_games"),
            F.try_divide(F.lit(100.0) * in_time, obs).alias("discounted_pct"),
            F.try_divide(F.lit(100.0) * deep, obs).alias("matched_pct"),
            (obs < SMALL_SAMPLE).alias("small_sample")]


def benchmark_plan(cohort: DataFrame, target_days: int = DEFAULT_TARGET_DAYS,
                   target_depth: int = DEFAULT_TARGET_DEPTH) -> DataFrame:
    """One row: cohort size, observable games, % discounted in time, % also deep enough."""
    o, t, d = _plan_counts(F.lit(target_days), F.lit(target_depth))
    agg = cohort.agg(F.count(F.lit(1)).alias("n"), F.count_if(o).alias("o"),
                     F.count_if(t).alias("t"), F.count_if(d).alias("d"))
    return agg.select(*_measures(F.col("n"), F.col("o"), F.col("t"), F.col("d")))


def benchmark_grid(cohort: DataFrame, days=GRID_DAYS, depths=GRID_DEPTHS) -> DataFrame:
    """Every (days, depth) plan over one cohort, in a single aggregation pass."""
    exprs = [F.count(F.lit(1)).alias("n")]
    for td in days:
        for dp in depths:
            o, t, d = _plan_counts(F.lit(td), F.lit(dp))
            exprs += [F.count_if(o).alias(f"o_{td}_{dp}"), F.count_if(t).alias(f"t_{td}_{dp}"),
                      F.count_if(d).alias(f"d_{td}_{dp}")]
    wide = cohort.agg(*exprs)
    rows = F.array(*[F.struct(F.lit(td).alias("target_days"), F.lit(dp).alias("target_depth"),
                              F.col(f"o_{td}_{dp}").alias("o"), F.col(f"t_{td}_{dp}").alias("t"),
                              F.col(f"d_{td}_{dp}").alias("d"))
                     for td in days for dp in depths])
    return (wide.select("n", F.inline(rows))
            .select("target_days", "target_depth",
                    *_measures(F.col("n"), F.col("o"), F.col("t"), F.col("d"))))


def tag_benchmarks(cohort: DataFrame, target_days: int = DEFAULT_TARGET_DAYS,
                   target_depth: int = DEFAULT_TARGET_DEPTH) -> DataFrame:
    """The benchmark of each tag's cohort; a game counts once per tag.

    One grouped aggregation over (game, tag) rows; partial aggregation keeps a
    tag that most games carry from gathering in one task.
    """
    o, t, d = _plan_counts(F.lit(target_days), F.lit(target_depth))
    per_tag = (cohort.select(F.explode(F.array_distinct("tags")).alias("tag"),
                             o.alias("o"), t.alias("t"), d.alias("d"))
               .filter(F.col("tag").isNotNull())
               .groupBy("tag")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("o").alias("o"),
                    F.count_if("t").alias("t"), F.count_if("d").alias("d")))
    return per_tag.select("tag", *_measures(F.col("n"), F.col("o"), F.col("t"), F.col("d")))


def _curve(cohort: DataFrame, groups: list[str], games: Column | None = None) -> DataFrame:
    """The window curve per group; ``games`` says how many games a row stands for, one by default."""
    games = F.lit(1) if games is None else games
    total = lambda condition: F.coalesce(F.sum(F.when(condition, games)), F.lit(0))
    exprs = []
    for n in HORIZONS:
        flag = F.col(f"discounted_within_{n}_days")
        exprs += [total(flag.isNotNull()).alias(f"n_{n}"), total(flag).alias(f"t_{n}")]
    agg = cohort.groupBy(*groups).agg(*exprs)
    rows = F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"n_{n}").alias("games_observed"),
                              F.col(f"t_{n}").alias("t")) for n in HORIZONS])
    return (agg.select(*groups, F.inline(rows))
            .select(*groups, "window_days", F.col("games_observed").cast("bigint").alias("games_observed"),
                    F.coalesce(F.try_divide(F.lit(100.0) * F.col("t"), F.col("games_observed")),
                               F.lit(0.0)).alias("discounted_pct")))


def window_curve(cohort: DataFrame) -> DataFrame:
    """Per horizon: games that can be judged and % first discounted within it (0 when none)."""
    return _curve(cohort, [])


def price_band_window_curves(cohort: DataFrame) -> DataFrame:
    """The window curve per launch-price band; NULL is a band of its own."""
    return _curve(cohort, ["price_band"])


def depth_by_timing(cohort: DataFrame) -> DataFrame:
    """Median first depth per timing bucket; all five buckets, empty ones with 0 and NULL."""
    spark = cohort.sparkSession
    levels = spark.createDataFrame([(label, i + 1) for i, (_, _, label) in enumerate(TIMING_BUCKETS)],
                                   "timing_bucket string, bucket_order int")
    rows = (cohort.filter(F.col("days_to_first_discount").isNotNull())
            .select(timing_bucket("days_to_first_discount").alias("timing_bucket"), "first_discount_pct"))
    counts = rows.groupBy("timing_bucket").agg(F.count(F.lit(1)).alias("games"))
    hist = (rows.filter(F.col("first_discount_pct").isNotNull())
            .groupBy("timing_bucket", "first_discount_pct").count())
    # First depths are whole percents, so each bucket has at most 100 distinct values.
    med = median_of_counts(hist, ["timing_bucket"], "first_discount_pct", "count",
                           "median_first_discount_pct", bounded=True)
    return (levels.join(counts, "timing_bucket", "left").join(med, "timing_bucket", "left")
            .select("timing_bucket", "bucket_order",
                    F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                    "median_first_discount_pct"))


def cohort_facets(cohort: DataFrame) -> DataFrame:
    """(facet, value): tags, price bands, and the release-year range as text."""
    tags = (cohort.select(F.explode("tags").alias("value")).filter(F.col("value").isNotNull())
            .distinct().select(F.lit("tag").alias("facet"), "value"))
    bands = (cohort.select(F.col("price_band").alias("value")).filter(F.col("value").isNotNull())
             .distinct().select(F.lit("price_band").alias("facet"), "value"))
    years = (cohort.agg(F.min("release_year").alias("lo"), F.max("release_year").alias("hi"))
             .select(F.inline(F.array(
                 F.struct(F.lit("year_min").alias("facet"), F.col("lo").cast("string").alias("value")),
                 F.struct(F.lit("year_max").alias("facet"), F.col("hi").cast("string").alias("value")))))
             .filter(F.col("value").isNotNull()))
    return tags.unionByName(bands).unionByName(years)


def list_comparables(cohort: DataFrame) -> DataFrame:
    """The comparable games, positioned soonest first discount first (NULLs last, then ID)."""
    rows = cohort.select("game_id", "title", "release_year", "release_price_usd",
                         "steam_review_score", "days_to_first_discount", "first_discount_pct")
    order = [F.col("days_to_first_discount").asc_nulls_last(), F.col("game_id").asc()]
    return with_positions(rows, order)


# ---------------------------------------------------------------------------
# Many filtered plans at once.


# What plans filter on besides tags.
FILTERED = ["release_year", "steam_review_score", "price_band", "early_access"]
# The tag set of plans that take games with any tags; all others are written as JSON arrays.
_ANY = "any"


def _tag_set(tags: Column) -> Column:
    wanted = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull())))
    return F.when(F.size(tags) == 0, F.lit(_ANY)).otherwise(F.to_json(wanted))


def _array_lit(values: list, sql_type: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{sql_type}>")


def _thresholds(plans: DataFrame, column: str) -> Column:
    """The distinct values of a plan parameter as a literal; they come from requests, not from the data."""
    return _array_lit(sorted(r[0] for r in plans.select(column).dropna().distinct().collect()), "int")


def by_tag_set(cohort: DataFrame, plans: DataFrame) -> DataFrame:
    """Each game once per tag set that some plan asks for and that the game meets, in ``tag_set``.

    The sets become a literal map from tag to sets, so games find theirs without a join.
    """
    sets = (plans.select(F.explode("tags").alias("tag"), _tag_set(F.col("tags")).alias("tag_set")).dropna()
            .groupBy("tag").agg(F.collect_set("tag_set").alias("sets")).collect())
    met = F.array(F.lit(_ANY))
    if sets:
        sets_of = F.create_map(*(x for r in sets for x in (F.lit(r["tag"]), _array_lit(r["sets"], "string"))))
        known = F.array_intersect("tags", _array_lit([r["tag"] for r in sets], "string"))
        found = F.flatten(F.transform(known, lambda tag: F.element_at(sets_of, tag)))
        met = F.array_distinct(F.concat(met, F.coalesce(found, _array_lit([], "string"))))
    return cohort.withColumn("tag_set", F.explode(met))


def _cells(cohort: DataFrame, plans: DataFrame, measured: list[str]) -> DataFrame:
    """``games`` per tag set, filter values and ``measured``; counted before anything is shuffled."""
    return (by_tag_set(cohort.select("tags", *FILTERED, *measured), plans)
            .groupBy("tag_set", *FILTERED, *measured).agg(F.count(F.lit(1)).alias("games")))


def accepted(games: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows of ``games`` (with ``tag_set``) that pass a plan's filters, once for each such plan.

    A plan's year range counts only if both of its ends are given.
    """
    wanted = plans.select("plan_id", _tag_set(F.col("tags")).alias("tag_set"), "year_from", "year_to", "score_min", "score_max",
                          F.col("price_band").alias("plan_band"), F.col("early_access").alias("plan_early_access"),
                          "target_days", "target_depth")
    c = F.col
    passes = ((c("year_from").isNull() | c("year_to").isNull() | c("release_year").between(c("year_from"), c("year_to")))
              & c("steam_review_score").between(c("score_min"), c("score_max"))
              & (c("plan_band").isNull() | (c("price_band") == c("plan_band")))
              & (c("plan_early_access").isNull() | (c("early_access") == c("plan_early_access"))))
    return games.join(wanted, "tag_set").where(passes)


def benchmark_plan_requests(cohort: DataFrame, requests: DataFrame) -> DataFrame:
    """Each requested plan benchmarked against its own filtered cohort.

    Times and depths are reduced to the thresholds that decide them: the longest
    requested horizon a game can be followed for, the shortest that its first discount
    fits in, and the largest requested depth which that reaches.  Plans with an empty
    cohort get counts 0 and NULL shares.
    """
    horizons, depths = _thresholds(requests, "target_days"), _thresholds(requests, "target_depth")
    days = F.col("days_to_first_discount")
    reduced = cohort.withColumns({
        "followed": F.array_max(F.filter(horizons, lambda t: F.col("followup_days") >= t)),
        "fits": F.when(days >= 0, F.array_min(F.filter(horizons, lambda t: days <= t))),
        "reached": F.array_max(F.filter(depths, lambda t: F.col("first_discount_pct") >= t))})
    met = accepted(_cells(reduced, requests, ["followed", "fits", "reached"]), requests)
    observed = F.col("followed") >= F.col("target_days")
    in_time = observed & (F.col("fits") <= F.col("target_days"))
    deep = in_time & (F.col("reached") >= F.col("target_depth"))
    sums = met.groupBy("plan_id").agg(F.sum("games").alias("n"), *(
        F.sum(F.when(condition, F.col("games"))).alias(name) for name, condition in (("o", observed), ("t", in_time), ("d", deep))))
    return (requests.select("plan_id").join(sums, "plan_id", "left")
            .select("plan_id", *_measures(*(F.coalesce(F.col(name), F.lit(0)) for name in "notd"))))


def plan_window_curves(cohort: DataFrame, requests: DataFrame) -> DataFrame:
    """The window curve of each plan's own cohort; plans with an empty cohort have none."""
    cells = _cells(cohort, requests, [f"discounted_within_{n}_days" for n in HORIZONS])
    return _curve(accepted(cells, requests), ["plan_id"], F.col("games"))


def plan_depth_by_timing(cohort: DataFrame, requests: DataFrame) -> DataFrame:
    """Median first depth per timing bucket of each plan's own cohort; plans with an empty cohort have no rows."""
    timed = cohort.withColumn("timing_bucket", timing_bucket("days_to_first_discount"))
    met = (accepted(_cells(timed, requests, ["timing_bucket", "first_discount_pct"]), requests)
           .groupBy("plan_id", "timing_bucket", "first_discount_pct").agg(F.sum("games").alias("games")))
    met = materialize_table(met, "plan-timing")
    levels = F.array(*(F.struct(F.lit(label).alias("timing_bucket"), F.lit(i + 1).alias("bucket_order"))
                       for i, (_, _, label) in enumerate(TIMING_BUCKETS)))
    counts = met.groupBy("plan_id", "timing_bucket").agg(F.sum("games").alias("games"))
    depths = met.where("timing_bucket is not null and first_discount_pct is not null")
    # First depths are whole percents, so each bucket has at most 100 distinct values.
    medians = median_of_counts(depths, ["plan_id", "timing_bucket"], "first_discount_pct", "games", "median_first_discount_pct", bounded=True)
    return (met.select("plan_id").distinct().select("plan_id", F.inline(levels))
            .join(counts, ["plan_id", "timing_bucket"], "left").join(medians, ["plan_id", "timing_bucket"], "left")
            .select("plan_id", "timing_bucket", "bucket_order", F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
                    "median_first_discount_pct"))


def plan_comparables(cohort: DataFrame, requests: DataFrame) -> DataFrame:
    """Every plan's comparable games, positioned as in ``list_comparables``.

    All plans' games are ordered at once, so that a plan which takes every game is
    spread over many tasks; a plan's positions then start at its first row.  There are far
    more such rows than games or plans, so until the end they hold nothing but two numbers.
    """
    shown = ["game_id", "title", "release_year", "release_price_usd", "steam_review_score", "days_to_first_discount", "first_discount_pct"]
    games = with_positions(cohort, [F.col("days_to_first_discount").asc_nulls_last(), F.col("game_id").asc()], "place")
    met = accepted(by_tag_set(games.select("place", "tags", *FILTERED), requests), requests).select("plan_id", "place")
    ordered = with_positions(met, [F.col("plan_id").asc(), F.col("place").asc()], "row")
    first = ordered.groupBy("plan_id").agg(F.min("row").alias("first"))
    return (ordered.join(F.broadcast(first), "plan_id").select("plan_id", "place", (F.col("row") - F.col("first") + 1).alias("position"))
            .join(games.select("place", *shown), "place").select("plan_id", "position", *shown))


# ---------------------------------------------------------------------------
# Jobs.


def comparison_base_of(spark: SparkSession, root: str) -> DataFrame:
    """The comparable games of a root, written once so every benchmark reads
    a small per-game table instead of re-running the build.  Both sides of the
    join are written before it, as the check for repeated games reads them too."""
    build = AnalysisBuild(spark, root)
    build.dim = materialize_table(build.dim, "games")
    return materialize_table(comparison_base(build.dim, materialize_table(build.summary, "summary")), "comparison-base")


def comparison_base_job(spark: SparkSession, root: str) -> DataFrame:
    return comparison_base_of(spark, root)


def benchmark_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_plan(comparison_base_of(spark, root))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_tables(spark, root, ["plan_requests"])["plan_requests"]


def benchmark_plan_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_plan_requests(comparison_base_of(spark, root), _requests(spark, root))


def plan_window_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_window_curves(comparison_base_of(spark, root), _requests(spark, root))


def plan_depth_by_timing_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_depth_by_timing(comparison_base_of(spark, root), _requests(spark, root))


def plan_comparables_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_comparables(comparison_base_of(spark, root), _requests(spark, root))


def benchmark_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_grid(comparison_base_of(spark, root))


def tag_benchmarks_job(spark: SparkSession, root: str) -> DataFrame:
    return tag_benchmarks(comparison_base_of(spark, root))


def window_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return window_curve(comparison_base_of(spark, root))


def price_band_window_curves_job(spark: SparkSession, root: str) -> DataFrame:
    return price_band_window_curves(comparison_base_of(spark, root))


def depth_by_timing_job(spark: SparkSession, root: str) -> DataFrame:
    return depth_by_timing(comparison_base_of(spark, root))


def cohort_facets_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_facets(comparison_base_of(spark, root))


def list_comparables_job(spark: SparkSession, root: str) -> DataFrame:
    return list_comparables(comparison_base_of(spark, root))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names).

def _cohort_sql(select: str) -> str:
    from saletide.plans.analysis import _analysis_ctes_sql
    return "WITH " + _analysis_ctes_sql() + select


COMPARISON_BASE_SQL = _cohort_sql("SELECT * FROM comparison_base")

BENCHMARK_PLAN_SQL = _cohort_sql("""
SELECT count(*) AS comparable_games, count(*) FILTER (WHERE followup_days >= 90) AS observed_games,
       100.0 * count(*) FILTER (WHERE followup_days >= 90 AND days_to_first_discount BETWEEN 0 AND 90)
           / nullif(count(*) FILTER (WHERE followup_days >= 90), 0) AS discounted_pct,
       100.0 * count(*) FILTER (WHERE followup_days >= 90 AND days_to_first_discount BETWEEN 0 AND 90
                                AND first_discount_pct >= 20)
           / nullif(count(*) FILTER (WHERE followup_days >= 90), 0) AS matched_pct,
       count(*) FILTER (WHERE followup_days >= 90) < 50 AS small_sample
FROM comparison_base""")

WINDOW_CURVE_SQL = _cohort_sql("""
SELECT w AS window_days, count(flag) AS games_observed,
       coalesce(100.0 * count(*) FILTER (WHERE flag) / nullif(count(flag), 0), 0.0) AS discounted_pct
FROM (SELECT 30 AS w, discounted_within_30_days AS flag FROM comparison_base
      UNION ALL SELECT 90, discounted_within_90_days FROM comparison_base
      UNION ALL SELECT 180, discounted_within_180_days FROM comparison_base
      UNION ALL SELECT 365, discounted_within_365_days FROM comparison_base
      UNION ALL SELECT w, NULL FROM (VALUES (30), (90), (180), (365)) v(w))
GROUP BY w""")

LIST_COMPARABLES_SQL = _cohort_sql("""
SELECT game_id, title, release_year, release_price_usd, steam_review_score, days_to_first_discount,
       first_discount_pct,
       row_number() OVER (ORDER BY days_to_first_discount ASC NULLS LAST, game_id) AS position
FROM comparison_base""")

_PLAN_MEASURES_SQL = """
count(*) AS comparable_games, count(*) FILTER (WHERE followup_days >= {d}) AS observed_games,
100.0 * count(*) FILTER (WHERE followup_days >= {d} AND days_to_first_discount BETWEEN 0 AND {d})
    / nullif(count(*) FILTER (WHERE followup_days >= {d}), 0) AS discounted_pct,
100.0 * count(*) FILTER (WHERE followup_days >= {d} AND days_to_first_discount BETWEEN 0 AND {d}
                         AND first_discount_pct >= {p})
    / nullif(count(*) FILTER (WHERE followup_days >= {d}), 0) AS matched_pct,
count(*) FILTER (WHERE followup_days >= {d}) < 50 AS small_sample"""

BENCHMARK_GRID_SQL = _cohort_sql("""
SELECT g.target_days, g.target_depth, """ + _PLAN_MEASURES_SQL.format(d="g.target_days", p="g.target_depth")
                                 .replace("count(*)", "count(c.game_id)") + """
FROM (SELECT CAST(d AS INTEGER) AS target_days, CAST(p AS INTEGER) AS target_depth
      FROM unnest([30, 90, 180, 365]) t(d), range(5, 80, 5) r(p)) g
LEFT JOIN comparison_base c ON true
GROUP BY g.target_days, g.target_depth""")

TAG_BENCHMARKS_SQL = _cohort_sql("""
SELECT tag, """ + _PLAN_MEASURES_SQL.format(d=90, p=20) + """
FROM (SELECT DISTINCT game_id, unnest(tags) AS tag, followup_days, days_to_first_discount, first_discount_pct
      FROM comparison_base) WHERE tag IS NOT NULL GROUP BY tag""")

DEPTH_BY_TIMING_SQL = _cohort_sql("""
SELECT b.timing_bucket, b.bucket_order, count(x.timing_bucket) AS games,
       quantile_cont(x.first_discount_pct, 0.5) AS median_first_discount_pct
FROM (VALUES ('0–30', 1), ('31–90', 2), ('91–180', 3), ('181–365', 4), ('366+', 5)) b(timing_bucket, bucket_order)
LEFT JOIN (SELECT CASE WHEN days_to_first_discount > -1 AND days_to_first_discount <= 30 THEN '0–30'
                       WHEN days_to_first_discount > 30 AND days_to_first_discount <= 90 THEN '31–90'
                       WHEN days_to_first_discount > 90 AND days_to_first_discount <= 180 THEN '91–180'
                       WHEN days_to_first_discount > 180 AND days_to_first_discount <= 365 THEN '181–365'
                       WHEN days_to_first_discount > 365 THEN '366+' END AS timing_bucket, first_discount_pct
           FROM comparison_base WHERE days_to_first_discount IS NOT NULL) x
  ON x.timing_bucket = b.timing_bucket
GROUP BY b.timing_bucket, b.bucket_order""")

COHORT_FACETS_SQL = _cohort_sql("""
SELECT DISTINCT 'tag' AS facet, tag AS value FROM (SELECT unnest(tags) AS tag FROM comparison_base)
WHERE tag IS NOT NULL
UNION ALL SELECT DISTINCT 'price_band', price_band FROM comparison_base WHERE price_band IS NOT NULL
UNION ALL SELECT 'year_min', CAST(min(release_year) AS VARCHAR) FROM comparison_base HAVING count(release_year) > 0
UNION ALL SELECT 'year_max', CAST(max(release_year) AS VARCHAR) FROM comparison_base HAVING count(release_year) > 0""")

PRICE_BAND_WINDOW_CURVES_SQL = _cohort_sql("""
SELECT price_band, w AS window_days, count(flag) AS games_observed,
       coalesce(100.0 * count(*) FILTER (WHERE flag) / nullif(count(flag), 0), 0.0) AS discounted_pct
FROM (SELECT price_band, 30 AS w, discounted_within_30_days AS flag FROM comparison_base
      UNION ALL SELECT price_band, 90, discounted_within_90_days FROM comparison_base
      UNION ALL SELECT price_band, 180, discounted_within_180_days FROM comparison_base
      UNION ALL SELECT price_band, 365, discounted_within_365_days FROM comparison_base)
GROUP BY price_band, w""")

_ACCEPTED_SQL = """  ON (p.year_from IS NULL OR p.year_to IS NULL OR c.release_year BETWEEN p.year_from AND p.year_to)
 AND c.steam_review_score BETWEEN p.score_min AND p.score_max
 AND (len(p.tags) = 0 OR len(list_intersect(p.tags, c.tags)) > 0)
 AND (p.price_band IS NULL OR c.price_band = p.price_band)
 AND (p.early_access IS NULL OR c.early_access = p.early_access)"""

BENCHMARK_PLAN_REQUESTS_SQL = _cohort_sql("""
SELECT p.plan_id,
       count(c.game_id) AS comparable_games,
       count(c.game_id) FILTER (WHERE c.followup_days >= p.target_days) AS observed_games,
       100.0 * count(c.game_id) FILTER (WHERE c.followup_days >= p.target_days
                                        AND c.days_to_first_discount BETWEEN 0 AND p.target_days)
           / nullif(count(c.game_id) FILTER (WHERE c.followup_days >= p.target_days), 0) AS discounted_pct,
       100.0 * count(c.game_id) FILTER (WHERE c.followup_days >= p.target_days
                                        AND c.days_to_first_discount BETWEEN 0 AND p.target_days
                                        AND c.first_discount_pct >= p.target_depth)
           / nullif(count(c.game_id) FILTER (WHERE c.followup_days >= p.target_days), 0) AS matched_pct,
       count(c.game_id) FILTER (WHERE c.followup_days >= p.target_days) < 50 AS small_sample
FROM plan_requests p
LEFT JOIN comparison_base c
""" + _ACCEPTED_SQL + """
GROUP BY p.plan_id""")

PLAN_WINDOW_CURVES_SQL = _cohort_sql("""
SELECT plan_id, w AS window_days, count(flag) AS games_observed,
       coalesce(100.0 * count(*) FILTER (WHERE flag) / nullif(count(flag), 0), 0.0) AS discounted_pct
FROM (SELECT p.plan_id, unnest([30, 90, 180, 365]) AS w,
             unnest([c.discounted_within_30_days, c.discounted_within_90_days, c.discounted_within_180_days,
                     c.discounted_within_365_days]) AS flag
      FROM plan_requests p JOIN comparison_base c
""" + _ACCEPTED_SQL + """)
GROUP BY plan_id, w""")

PLAN_DEPTH_BY_TIMING_SQL = _cohort_sql("""
SELECT x.plan_id, b.timing_bucket, b.bucket_order, count(*) FILTER (WHERE days > low AND days <= high) AS games,
       quantile_cont(pct, 0.5) FILTER (WHERE days > low AND days <= high) AS median_first_discount_pct
FROM (SELECT p.plan_id, c.days_to_first_discount AS days, c.first_discount_pct AS pct
      FROM plan_requests p JOIN comparison_base c
""" + _ACCEPTED_SQL + """) x
CROSS JOIN (VALUES ('0–30', 1, -1, 30), ('31–90', 2, 30, 90), ('91–180', 3, 90, 180), ('181–365', 4, 180, 365),
                   ('366+', 5, 365, 1e9)) b(timing_bucket, bucket_order, low, high)
GROUP BY x.plan_id, b.timing_bucket, b.bucket_order""")

PLAN_COMPARABLES_SQL = _cohort_sql("""
SELECT p.plan_id, row_number() OVER (PARTITION BY p.plan_id ORDER BY days_to_first_discount ASC NULLS LAST, game_id) AS position,
       game_id, title, release_year, release_price_usd, steam_review_score, days_to_first_discount, first_discount_pct
FROM plan_requests p JOIN comparison_base c
""" + _ACCEPTED_SQL)
