"""Listing catalogue jobs: load from the latest scrape, merge scrape history, merge sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import catalogue as C
from staylens.operators import listings as L
from staylens.plans.common import Workspace
from staylens.plans.sql_common import CURRENT_LISTINGS, REVIEW_LABELS, SENTIMENT_MODEL, trimmed, with_ctes
from staylens.plans.sentiment_jobs import run_review_sentiment, sentiment_model
from staylens.sources import versioned
from staylens.sources.storage import child_folders, is_committed, join
from staylens.sources.tables import read_table
from staylens.sources.text import read_sentiment_scores

_DETAIL_COLUMNS = ["listing_id", "scraped_at", "listing_url", "name", "thumbnail_url", "picture_url", "latitude", "longitude"]
HISTORY_COLUMNS = ["listing_id", "scraped_at", "name", "price", "room_type"]


def catalogue_updates(listings: DataFrame) -> DataFrame:
    """Catalogue columns (without positive_pct) from each listing's latest scrape."""
    details = L.listing_details(L.current_listings(listings.select(*_DETAIL_COLUMNS)))
    return details.drop("positive_pct")


def load_catalogue(listings: DataFrame, root: str) -> DataFrame:
    """Upsert the latest scrape of every listing into the versioned catalogue at ``root``."""
    spark = listings.sparkSession
    current = versioned.latest(spark, root)
    updates = catalogue_updates(listings)
    if current is None:
        updates = updates.withColumn("positive_pct", F.lit(None).cast("double"))
    merged = C.upsert(current, updates, "listing_id")
    return versioned.write_next(merged.select(*L.CATALOGUE_COLUMNS), root)


def merge_scores(catalogue: DataFrame, scores: DataFrame, root: str) -> DataFrame:
    """Write the next version of the catalogue at ``root``, with the shares of (listing_id, positive_pct).

    Shares of earlier runs go: a listing without reviews has none. All other columns stay.
    """
    merged = C.upsert(catalogue.drop("positive_pct"), scores.select("listing_id", "positive_pct"), "listing_id")
    return versioned.write_next(merged.select(*L.CATALOGUE_COLUMNS), root)


def merge_scrape_history(listings: DataFrame, root: str) -> DataFrame:
    """Merge each scrape into the history table in scrape order, one version per scrape.

    The listing rows are staged once, partitioned by scrape, so each merge
    reads only its own scrape's partition instead of rescanning the input.
    Each version's folder names the scrape it added. Scrapes already applied are
    skipped, so a restart continues where it stopped and a rerun changes nothing;
    one that arrives late is merged like any other. The
    scrape list is one row per scrape run (a handful per year), not data rows.
    """
    spark = listings.sparkSession
    staged_path = root.rstrip("/") + ".staged"
    (
        listings.select(*HISTORY_COLUMNS).distinct()  # re-ingested copies are identical rows
        .withColumn("scrape", F.unix_micros("scraped_at"))
        .write.mode("overwrite").partitionBy("scrape").parquet(staged_path)
    )
    staged = spark.read.schema(
        "listing_id bigint, scraped_at timestamp, name string, price string, room_type string, scrape bigint"
    ).parquet(staged_path)
    stamps = sorted(
        int(n.split("=", 1)[1]) for n in child_folders(spark, staged_path) if n.startswith("scrape=")
    )
    done = sorted(n for n in child_folders(spark, root) if n.startswith("version=") and is_committed(spark, join(root, n)))
    applied = {int(n.rpartition("_")[2]) for n in done}
    current = spark.read.parquet(join(root, done[-1])) if done else None
    version = int(done[-1].partition("_")[0].partition("=")[2]) if done else 0
    for stamp in stamps:
        if stamp in applied:
            continue
        scrape = staged.where(F.col("scrape") == F.lit(stamp)).drop("scrape")  # partition pruning
        version += 1
        path = join(root, f"version={version:08d}_{stamp}")
        C.apply_scrape(current, scrape).write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return spark.createDataFrame([], "listing_id bigint, scraped_at timestamp, name string, price string, room_type string, n_scrapes int")
    return current.select(*HISTORY_COLUMNS, "n_scrapes")


# ---------------------------------------------------------------- query entry points
def catalogue_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current listing details into the catalogue; returns the new catalogue version."""
    ws = Workspace(spark, data_dir)
    return load_catalogue(read_table(spark, data_dir, "listings"), ws.path("tables", "catalogue"))


def listing_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every scrape in order to the listing history table."""
    ws = Workspace(spark, data_dir)
    return merge_scrape_history(read_table(spark, data_dir, "listings"), ws.path("tables", "listing_history"))


def sentiment_catalogue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each listing's positive review share into the catalogue."""
    ws = Workspace(spark, data_dir)
    root = ws.path("tables", "catalogue")
    catalogue = load_catalogue(read_table(spark, data_dir, "listings"), root)
    run_review_sentiment(read_table(spark, data_dir, "reviews"), sentiment_model(spark, data_dir, ws), ws)
    return merge_scores(catalogue, read_sentiment_scores(spark, ws.path("exports", "sentiment_scores"), sep="\t"), root)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
CATALOGUE_SQL = with_ctes(CURRENT_LISTINGS) + f"""
SELECT listing_id, {trimmed('listing_url')} AS listing_url, {trimmed('name')} AS name,
       {trimmed('thumbnail_url')} AS thumbnail_url, {trimmed('picture_url')} AS picture_url,
       latitude, longitude, scraped_at, CAST(NULL AS DOUBLE) AS positive_pct
FROM current_listings"""

LISTING_HISTORY_SQL = with_ctes(CURRENT_LISTINGS) + """
SELECT c.listing_id, c.scraped_at, c.name, c.price, c.room_type, CAST(h.n AS INTEGER) AS n_scrapes
FROM current_listings c
JOIN (SELECT listing_id, count(DISTINCT scraped_at) AS n FROM listings GROUP BY listing_id) h USING (listing_id)"""

CATALOGUE_WITH_SENTIMENT_SQL = with_ctes(SENTIMENT_MODEL, REVIEW_LABELS) + """,
scores AS (
  SELECT listing_id, CAST(sum(label) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS positive_pct
  FROM review_labels GROUP BY listing_id
),
catalogue AS (""" + CATALOGUE_SQL + """)
SELECT coalesce(c.listing_id, s.listing_id) AS listing_id, c.listing_url, c.name, c.thumbnail_url, c.picture_url,
       c.latitude, c.longitude, c.scraped_at, s.positive_pct
FROM catalogue c FULL OUTER JOIN scores s ON c.listing_id = s.listing_id"""
