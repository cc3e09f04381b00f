"""Game catalogue: staging metadata, the core game_info table and its tag bridge.

Flow: cached metadata payloads -> ``stage_game_info`` (one typed row per game)
-> ``build_core_tables`` (stored title mapping joined to staged metadata, scored
games only) -> ``enrich_game_info`` (one row per game ID, with early access and
peak players).  ``build_game_tags`` explodes the staged tag lists.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.functions.columns import parse_iso_date, review_tier, strip_text
from saletide.sources.payloads import flatten_game_info, latest_payload_per_game
from saletide.sources.tables import output_path, publish, read_tables

GAME_INFO_COLUMNS = ["title", "itad_uuid", "type", "achievements", "mature", "release_date",
                     "rank", "collected", "steam_score", "steam_review_count",
                     "has_release_date", "review_tier"]


def stage_game_info(info_payloads: DataFrame) -> DataFrame:
    """One typed staging row per game from its latest metadata response."""
    return flatten_game_info(latest_payload_per_game(info_payloads))


def resolved_mapping(game_list: DataFrame) -> DataFrame:
    """Stored mapping rows with a usable ID: stripped, non-NULL, non-empty.

    Copies of a stored row (same ``source_seq``) are kept once.
    """
    return (game_list
            .select("source_seq", "title", strip_text("itad_uuid").alias("itad_uuid"))
            .filter(F.col("itad_uuid").isNotNull() & (F.col("itad_uuid") != ""))
            .dropDuplicates(["source_seq", "title", "itad_uuid"]))


def build_core_tables(game_list: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored titles joined to staged metadata; only games with a Steam score.

    Alias titles repeat a game, one row per stored title (key: source_seq).
    """
    info = staged.filter(F.col("steam_score").isNotNull())
    rel = parse_iso_date("release_text")
    return (resolved_mapping(game_list)
            .join(info, "itad_uuid", "inner")
            .select("source_seq", "title", "itad_uuid", "type", "achievements", "mature",
                    rel.alias("release_date"), "rank", "collected", "steam_score",
                    "steam_review_count", rel.isNotNull().alias("has_release_date"),
                    review_tier("steam_score").alias("review_tier")))


def build_game_tags(core: DataFrame, staged: DataFrame) -> DataFrame:
    """(itad_uuid, title, tag) bridge: every core row with each of its game's tags.

    NULL tags are dropped; a tag repeated in one list adds nothing, while two
    alias titles of one game give two rows per tag.  Tags are kept verbatim.
    """
    tags = staged.select("itad_uuid", F.explode("tags").alias("tag")).filter(F.col("tag").isNotNull())
    return (core.select("itad_uuid", "title")
            .join(tags, "itad_uuid", "inner")
            .select("itad_uuid", "title", "tag")
            .distinct())


def enrich_game_info(core: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per game ID: the row of its last alias title (largest source_seq),
    plus early access and peak players from the staged metadata.

    The survivor is chosen with a grouped ``max_by`` on source_seq, so the
    result never depends on the order in which alias titles were stored.
    """
    cols = [c for c in GAME_INFO_COLUMNS if c != "itad_uuid"]
    last = (core.groupBy("itad_uuid")
            .agg(F.max_by(F.struct(*cols), "source_seq").alias("r"))
            .select("itad_uuid", "r.*"))
    extra = staged.select("itad_uuid", "early_access", "peak_player_count")
    return (last.join(extra, "itad_uuid", "left")
            .select(*GAME_INFO_COLUMNS, "early_access", "peak_player_count"))


def key_audit_game_list(game_list: DataFrame) -> DataFrame:
    """IDs shared by two or more stored titles, with their first and last title."""
    rows = (game_list.filter(F.col("itad_uuid").isNotNull())
            .select(strip_text("itad_uuid").alias("itad_uuid"), "title", "source_seq"))
    return (rows.groupBy("itad_uuid")
            .agg(F.count(F.lit(1)).alias("title_count"),
                 F.count_distinct("title").alias("distinct_titles"),
                 F.min_by("title", "source_seq").alias("first_title"),
                 F.max_by("title", "source_seq").alias("last_title"))
            .filter(F.col("title_count") >= 2))


# ---------------------------------------------------------------------------
# Jobs: each reads the tables it needs from ``root``.


class Catalog:
    """The catalogue tables of one root as lazily built, shared plans."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 game_list: DataFrame | None = None, info_payloads: DataFrame | None = None):
        if game_list is None or info_payloads is None:
            t = read_tables(spark, root, ["game_list", "info_payloads"])
            game_list = t["game_list"] if game_list is None else game_list
            info_payloads = t["info_payloads"] if info_payloads is None else info_payloads
        self.game_list = game_list
        self.info_payloads = info_payloads

    @cached_property
    def staged(self) -> DataFrame:
        return stage_game_info(self.info_payloads)

    @cached_property
    def core(self) -> DataFrame:
        return build_core_tables(self.game_list, self.staged)

    @cached_property
    def info(self) -> DataFrame:
        return enrich_game_info(self.core, self.staged)

    @cached_property
    def tags(self) -> DataFrame:
        return build_game_tags(self.core, self.staged)


def stage_game_info_job(spark: SparkSession, root: str) -> DataFrame:
    staged = stage_game_info(read_tables(spark, root, ["info_payloads"])["info_payloads"])
    return publish(staged, output_path(spark, "game_metadata"))


def build_core_tables_job(spark: SparkSession, root: str) -> DataFrame:
    catalog = Catalog(spark, root)
    publish(catalog.tags, output_path(spark, "game_tags"))
    return publish(catalog.core, output_path(spark, "game_info"))


def build_game_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return Catalog(spark, root).tags


def enrich_game_info_job(spark: SparkSession, root: str) -> DataFrame:
    return publish(Catalog(spark, root).info, output_path(spark, "enriched_game_info"))


def key_audit_game_list_job(spark: SparkSession, root: str) -> DataFrame:
    return key_audit_game_list(read_tables(spark, root, ["game_list"])["game_list"])


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables (registered as views under their names), an independent
# statement of the catalogue tables used to check the jobs above.

GAME_INFO_CTES_SQL = r"""
payload AS (
    SELECT regexp_replace(regexp_replace(file_name, '\.json$', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS itad_uuid,
           fetched_at, payload_id, body
    FROM info_payloads),
latest AS (
    SELECT itad_uuid, body FROM (
        SELECT *, row_number() OVER (PARTITION BY itad_uuid ORDER BY fetched_at DESC, payload_id DESC) AS rn
        FROM payload) WHERE rn = 1),
staged AS (
    SELECT itad_uuid,
           json_extract_string(body, '$.title') AS info_title,
           json_extract_string(body, '$.type') AS type,
           TRY_CAST(json_extract_string(body, '$.achievements') AS BOOLEAN) AS achievements,
           TRY_CAST(json_extract_string(body, '$.mature') AS BOOLEAN) AS mature,
           TRY_CAST(json_extract_string(body, '$.earlyAccess') AS BOOLEAN) AS early_access,
           json_extract_string(body, '$.releaseDate') AS release_text,
           TRY_CAST(json_extract_string(body, '$.stats.rank') AS INTEGER) AS rank,
           TRY_CAST(json_extract_string(body, '$.stats.collected') AS INTEGER) AS collected,
           list_filter(from_json(json_extract(body, '$.reviews'),
                                 '[{"score":"INTEGER","source":"VARCHAR","count":"INTEGER"}]'),
                       lambda r: r.source = 'Steam')[1] AS steam,
           TRY_CAST(json_extract_string(body, '$.players.peak') AS BIGINT) AS peak_player_count,
           coalesce(from_json(json_extract(body, '$.tags'), '["VARCHAR"]'), []::VARCHAR[]) AS tags
    FROM latest),
mapping AS (
    SELECT DISTINCT source_seq, title,
           regexp_replace(itad_uuid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS itad_uuid
    FROM game_list WHERE itad_uuid IS NOT NULL),
core AS (
    SELECT m.source_seq, m.title, m.itad_uuid, s.type, s.achievements, s.mature,
           CASE WHEN regexp_matches(s.release_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(s.release_text AS DATE) END AS release_date,
           s.rank, s.collected, s.steam.score AS steam_score, s.steam.count AS steam_review_count,
           s.early_access, s.peak_player_count
    FROM mapping m JOIN staged s USING (itad_uuid)
    WHERE m.itad_uuid <> '' AND s.steam.score IS NOT NULL),
info AS (
    SELECT title, itad_uuid, type, achievements, mature, release_date, rank, collected, steam_score,
           steam_review_count, release_date IS NOT NULL AS has_release_date,
           CASE WHEN steam_score <= 29 THEN 'Terrible' WHEN steam_score <= 49 THEN 'Poor'
                WHEN steam_score <= 69 THEN 'Mixed' WHEN steam_score <= 84 THEN 'Good'
                ELSE 'Excellent' END AS review_tier,
           early_access, peak_player_count
    FROM (SELECT *, row_number() OVER (PARTITION BY itad_uuid ORDER BY source_seq DESC) AS rn FROM core)
    WHERE rn = 1),
game_tags AS (
    SELECT DISTINCT c.itad_uuid, c.title, t.tag
    FROM core c JOIN (SELECT itad_uuid, unnest(tags) AS tag FROM staged) t USING (itad_uuid)
    WHERE t.tag IS NOT NULL)
"""

ENRICH_GAME_INFO_SQL = "WITH " + GAME_INFO_CTES_SQL + "SELECT * FROM info"

BUILD_GAME_TAGS_SQL = "WITH " + GAME_INFO_CTES_SQL + "SELECT * FROM game_tags"

KEY_AUDIT_GAME_LIST_SQL = r"""
SELECT itad_uuid, count(*) AS title_count, count(DISTINCT title) AS distinct_titles,
       arg_min(title, source_seq) AS first_title, arg_max(title, source_seq) AS last_title
FROM (SELECT regexp_replace(itad_uuid, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS itad_uuid, title, source_seq
      FROM game_list WHERE itad_uuid IS NOT NULL)
GROUP BY itad_uuid HAVING count(*) >= 2
"""

STAGE_GAME_INFO_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT itad_uuid, info_title, type, achievements, mature, early_access, release_text, rank, collected,
       steam.score AS steam_score, steam.count AS steam_review_count, peak_player_count,
       coalesce(from_json(json_extract(l.body, '$.tags'), '["VARCHAR"]'), []::VARCHAR[]) AS tags
FROM staged JOIN latest l USING (itad_uuid)"""

BUILD_CORE_TABLES_SQL = "WITH " + GAME_INFO_CTES_SQL + """
SELECT source_seq, title, itad_uuid, type, achievements, mature, release_date, rank, collected, steam_score,
       steam_review_count, release_date IS NOT NULL AS has_release_date,
       CASE WHEN steam_score <= 29 THEN 'Terrible' WHEN steam_score <= 49 THEN 'Poor'
            WHEN steam_score <= 69 THEN 'Mixed' WHEN steam_score <= 84 THEN 'Good' ELSE 'Excellent' END AS review_tier
FROM core"""
