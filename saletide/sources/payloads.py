"""Cached API responses: metadata and price-history payloads, lookup responses.

Each payload row carries the response body as JSON text.  Bodies are parsed
with declared schemas by ``from_json`` on the executors; a missing or null
part becomes NULL and never fails the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saletide.functions.columns import strip_text

# Fields of a metadata response that the jobs use.
INFO_BODY_SCHEMA = (
    "struct<title:string,type:string,mature:boolean,achievements:boolean,"
    "earlyAccess:boolean,releaseDate:string,tags:array<string>,"
    "stats:struct<rank:int,collected:int>,players:struct<peak:bigint>,"
    "reviews:array<struct<score:int,source:string,count:int>>>"
)

# One entry of a price-history response.
HISTORY_ENTRY_SCHEMA = (
    "array<struct<timestamp:string,shop:struct<id:int,name:string>,"
    "deal:struct<price:struct<amount:double,currency:string>,"
    "regular:struct<amount:double,currency:string>,cut:int>>>"
)

# Shop and currency every price-history entry must carry.
EXPECTED_SHOP_ID = 61
EXPECTED_CURRENCY = "USD"


def payload_game_id(file_name: Column | str) -> Column:
    """Game ID of a cached response: file name without ``.json``, stripped."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return strip_text(F.regexp_replace(c, r"\.json$", ""))


def latest_payload_per_game(payloads: DataFrame) -> DataFrame:
    """(itad_uuid, body) of the latest fetch per game; ties go to the larger payload_id.

    A grouped ``max_by`` keeps one candidate per game in each partial
    aggregate, so a game fetched many times never gathers in one task.
    """
    return (payloads
            .select(payload_game_id("file_name").alias("itad_uuid"),
                    "fetched_at", "payload_id", "body")
            .groupBy("itad_uuid")
            .agg(F.max_by("body", F.struct("fetched_at", "payload_id")).alias("body")))


def flatten_game_info(latest: DataFrame) -> DataFrame:
    """One typed staging row per game from its metadata body."""
    b = F.from_json("body", INFO_BODY_SCHEMA)
    steam = F.get(F.filter(F.col("j.reviews"), lambda r: r["source"] == F.lit("Steam")), 0)
    return (latest.select("itad_uuid", b.alias("j"))
            .select(
                "itad_uuid",
                F.col("j.title").alias("info_title"),
                F.col("j.type").alias("type"),
                F.col("j.achievements").alias("achievements"),
                F.col("j.mature").alias("mature"),
                F.col("j.earlyAccess").alias("early_access"),
                F.col("j.releaseDate").alias("release_text"),
                F.col("j.stats.rank").alias("rank"),
                F.col("j.stats.collected").alias("collected"),
                steam["score"].alias("steam_score"),
                steam["count"].alias("steam_review_count"),
                F.col("j.players.peak").alias("peak_player_count"),
                F.coalesce(F.col("j.tags"), F.array().cast("array<string>")).alias("tags")))


def history_entries(payloads: DataFrame) -> DataFrame:
    """One row per element of every price-history payload, before checks.

    Columns: itad_uuid, timestamp (instant), deal_price, regular_price (double),
    percent (int), shop_id, currency.
    """
    e = F.explode(F.from_json("body", HISTORY_ENTRY_SCHEMA)).alias("e")
    return (payloads.select(payload_game_id("file_name").alias("itad_uuid"), e)
            .select(
                "itad_uuid",
                F.col("e.timestamp").cast("timestamp").alias("timestamp"),
                F.col("e.deal.price.amount").alias("deal_price"),
                F.col("e.deal.regular.amount").alias("regular_price"),
                F.col("e.deal.cut").alias("percent"),
                F.col("e.shop.id").alias("shop_id"),
                F.col("e.deal.price.currency").alias("currency")))


def foreign_entry(shop_id: Column | str = "shop_id", currency: Column | str = "currency") -> Column:
    """True for an entry not from the expected shop or not in the expected currency."""
    s = F.col(shop_id) if isinstance(shop_id, str) else shop_id
    c = F.col(currency) if isinstance(currency, str) else currency
    return ~F.coalesce((s == EXPECTED_SHOP_ID) & (c == EXPECTED_CURRENCY), F.lit(False))


def guard_feed(entries: DataFrame) -> DataFrame:
    """Fail the job on any entry from another shop or currency.

    ``raise_error`` sits in a filter, so Catalyst cannot prune it; the check
    runs on the executors as part of the same scan.
    """
    bad = foreign_entry()
    msg = F.concat(F.lit("price entry from a foreign shop or currency for game "),
                   F.coalesce(F.col("itad_uuid"), F.lit("?")))
    return entries.filter(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


def lookup_pairs(responses: DataFrame) -> DataFrame:
    """(title, itad_uuid, requested_at, response_id) for every key of every body."""
    m = F.from_json("body", "map<string,string>")
    return (responses.select("response_id", "requested_at", F.explode(m).alias("title", "itad_uuid")))
