"""Refresh of the dashboard: new raw dumps are taken in and every city metric follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.common import Workspace, store_at
from staylens.plans.dump_jobs import LISTING_DUMP_ROWS_SQL, REVIEW_DUMP_ROWS_SQL, run_listing_dump_load, run_review_dump_load
from staylens.plans.market_jobs import CITY_METRICS_SQL, run_city_metrics
from staylens.sources.tables import SCHEMAS, read_table, table_path


LISTING_FIELDS, REVIEW_FIELDS = (
    [field.split()[0] for field in SCHEMAS[name].split(", ")] for name in ("listings", "reviews")
)


def add_listings(known: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both, one for each scrape of a listing.

    If different rows describe one scrape, the greatest stays (by city, address, name and so on), so the result
    depends neither on the order of the dumps nor on how often they are taken in.
    """
    both = known.select(*LISTING_FIELDS).unionByName(new.select(*LISTING_FIELDS))
    row = F.max(F.struct(*LISTING_FIELDS[2:])).alias("row")
    return both.groupBy(*LISTING_FIELDS[:2]).agg(row).select(*LISTING_FIELDS[:2], "row.*")


def add_reviews(known: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of both, equal rows once."""
    return known.select(*REVIEW_FIELDS).unionByName(new.select(*REVIEW_FIELDS)).distinct()


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the raw listing and review dumps to the known tables and return the updated city metrics.

    The enlarged tables go to a new data folder, never over those being read. Dump
    lines that cannot be used are quarantined with their reasons. The metrics are kept
    apart from those of the tables without the dumps, so neither leaves labels in the other.
    """
    ws = Workspace(spark, data_dir, Workspace(spark, data_dir).path("refreshed"))
    loaded, target = ws.new_folder("loaded"), ws.new_folder("enlarged")
    lines, files = read_table(spark, data_dir, "listing_dumps"), read_table(spark, data_dir, "listing_dump_files")
    new_listings = run_listing_dump_load(lines, files, ws, loaded)
    new_reviews = run_review_dump_load(read_table(spark, data_dir, "review_dumps"), ws, loaded)
    listings = store_at(add_listings(read_table(spark, data_dir, "listings"), new_listings), table_path(target, "listings"))
    reviews = store_at(add_reviews(read_table(spark, data_dir, "reviews"), new_reviews), table_path(target, "reviews"))
    return run_city_metrics(listings, read_table(spark, data_dir, "calendar"), reviews, ws)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
REFRESHED_METRICS_SQL = f"""
WITH new_listings AS ({LISTING_DUMP_ROWS_SQL}), new_reviews AS ({REVIEW_DUMP_ROWS_SQL}),
listings AS (
  SELECT DISTINCT ON (listing_id, scraped_at) *
  FROM (SELECT * FROM main.listings UNION ALL BY NAME SELECT * FROM new_listings)
  ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in LISTING_FIELDS)}
),
reviews AS (SELECT * FROM main.reviews UNION ALL BY NAME SELECT * FROM new_reviews)
SELECT * FROM ({CITY_METRICS_SQL})"""
