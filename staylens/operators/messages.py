"""Operators over the request and reply topics (batch form; streams reuse them per micro-batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.messages import (
    is_valid_preference,
    preference_digits,
    reply_ids,
    request_problem,
)

MESSAGE_KEY = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once.

    Re-delivered copies share (topic, partition, offset) and are identical, so
    a plain distinct is exact; it plans as a hash aggregate with map-side
    de-duplication (no sort).
    """
    return messages.distinct()


def mark_requests(messages: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid request, else 'null_key', 'null_value' or 'bad_value'."""
    return messages.withColumn("reason", request_problem("key", "value"))


def valid_requests(messages: DataFrame) -> DataFrame:
    """Valid requests (partition, offset, key, ts, value) of de-duplicated messages."""
    return messages.where(is_valid_preference("key", "value")).select("partition", "offset", "key", "ts", "value")


def decode_preferences(requests: DataFrame) -> DataFrame:
    """Three rows per valid request: slot 1–3 and the digit as a double rating."""
    return requests.select(
        "partition", "offset", "key", "ts", F.inline(preference_digits("value"))
    ).select("partition", "offset", "key", "ts", F.col("slot").cast("int").alias("slot"), "rating")


def preference_ratings(preferences: DataFrame, seeds: DataFrame, compat: bool = False) -> DataFrame:
    """Give preference i to seed i (slots without a seed give no row).

    ``compat=True`` gives the first preference to all seeds, as the legacy job did.
    """
    prefs = preferences
    if compat:
        first = preferences.where(F.col("slot") == 1).select("partition", "offset", F.col("rating").alias("_first"))
        prefs = preferences.join(first, ["partition", "offset"]).withColumn("rating", F.col("_first"))
    # At most three seed rows: a bounded broadcast.
    return prefs.join(F.broadcast(seeds.select("slot", "listing_id")), "slot").select(
        "partition", "offset", "key", "slot", "listing_id", "rating"
    )


def decode_replies(messages: DataFrame) -> DataFrame:
    """One row per listing id of each reply, rank = position from 1 (repeats keep both)."""
    return messages.select(
        "partition", "offset", "key", F.posexplode(reply_ids("value")).alias("pos", "listing_id")
    ).select("partition", "offset", "key", (F.col("pos") + 1).cast("int").alias("rank"), "listing_id")


def reply_cards(ranked: DataFrame, catalogue: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Cards of recommended listings found in the catalogue and displayable.

    A card needs a non-empty name and link and a thumbnail longer than five
    characters. Ranks keep the reply's positions. ``more`` names further catalogue
    columns to show; they never decide whether a card is kept.
    """
    details = catalogue.select("listing_id", "name", "thumbnail_url", "listing_url", *more)
    # A popular listing appears in many replies: Spark ships the catalogue when it is
    # small enough, else the adaptive skew join splits that listing.
    cards = ranked.join(details, "listing_id")
    shown = (
        F.col("name").isNotNull() & (F.length("name") > 0)
        & F.col("listing_url").isNotNull() & (F.length("listing_url") > 0)
        & F.coalesce(F.length("thumbnail_url") > 5, F.lit(False))
    )
    return cards.where(shown).select(
        "partition", "offset", "key", "rank", "listing_id", "name", "thumbnail_url", "listing_url", *more
    )


def cards_json(cards: DataFrame) -> DataFrame:
    """One JSON array of cards per reply, in rank order: (partition, offset, key, json)."""
    reply = ["partition", "offset", "key"]
    shown = F.struct(*(c for c in cards.columns if c not in reply))  # rank comes first, so it decides the order
    grouped = cards.groupBy(*reply).agg(F.array_sort(F.collect_list(shown)).alias("c"))
    return grouped.select("partition", "offset", "key", F.to_json("c").alias("json"))
