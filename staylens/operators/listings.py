"""Operators over listing snapshots: current rows, rejected rows, catalogue details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.prices import parse_price, strip_spaces

CATALOGUE_COLUMNS = [
    "listing_id", "listing_url", "name", "thumbnail_url", "picture_url",
    "latitude", "longitude", "scraped_at", "positive_pct",
]


def latest_per_key(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in (key, order) must be copies, so the choice is deterministic.
    Written as a grouped ``max_by``, which Spark pre-aggregates on the map side
    before the shuffle, so a key with many rows never lands whole on one task.
    """
    keep = [c for c in (columns or df.columns) if c != key]
    if order not in keep:
        keep = [order] + keep
    picked = df.groupBy(key).agg(F.max_by(F.struct(*keep), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in keep])


def current_listings(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each listing's row from its latest scrape (re-ingested copies count once)."""
    return latest_per_key(listings, "listing_id", "scraped_at", columns)


def with_price(df: DataFrame, col: str = "price", out: str = "price_value", compat: bool = False) -> DataFrame:
    """Add the parsed nightly price as decimal(12,2); null when it does not parse."""
    return df.withColumn(out, parse_price(col, compat=compat))


def listing_rejects(listings: DataFrame) -> DataFrame:
    """Rows that price and bedroom metrics skip, one row per (listing, scrape, reason).

    Reasons: 'price' (null, empty, non-numeric or negative), 'room_type' (null),
    'bedrooms' (null or negative). A row with several problems has one row per reason.
    """
    reasons = F.array_compact(
        F.array(
            F.when(parse_price("price").isNull(), F.lit("price")),
            F.when(F.col("room_type").isNull(), F.lit("room_type")),
            F.when(F.col("bedrooms").isNull() | (F.col("bedrooms") < 0), F.lit("bedrooms")),
        )
    )
    return (
        listings.select("listing_id", "scraped_at", "price", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
        .select("listing_id", "scraped_at", F.explode("reasons").alias("reason"), "price")
        .distinct()  # re-ingested copies are identical rows
    )


def listing_details(current: DataFrame) -> DataFrame:
    """Catalogue columns of current listings: text fields trimmed, coordinates copied."""
    return current.select(
        "listing_id",
        strip_spaces("listing_url").alias("listing_url"),
        strip_spaces("name").alias("name"),
        strip_spaces("thumbnail_url").alias("thumbnail_url"),
        strip_spaces("picture_url").alias("picture_url"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("scraped_at"),
        F.lit(None).cast("double").alias("positive_pct"),
    )


def listing_names(listings: DataFrame) -> DataFrame:
    """listing_id → current trimmed name; listings without a usable name give no row."""
    current = current_listings(listings.select("listing_id", "scraped_at", "name"))
    named = current.select("listing_id", strip_spaces("name").alias("name"))
    return named.where(F.col("name").isNotNull() & (F.length("name") > 0))
