"""Readers for the Parquet tables the jobs consume.

Each table is one Parquet file or folder named ``<table>.parquet`` inside a data
folder. Only the columns a job selects are read: Parquet column pruning and
filter push-down happen in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.storage import join

# Column types of the rental tables, as the jobs expect them.
SCHEMAS = {
    "listings": (
        "listing_id bigint, scraped_at timestamp, city string, listing_url string, name string, "
        "description string, host_id bigint, neighbourhood string, latitude double, longitude double, "
        "room_type string, bedrooms int, price string, thumbnail_url string, picture_url string"
    ),
    "calendar": "listing_id bigint, date date, available string, price string, city string",
    "reviews": (
        "listing_id bigint, review_id bigint, date date, reviewer_id bigint, reviewer_name string, "
        "comments string, city string"
    ),
    "ratings": "user_id bigint, listing_id bigint, rating double, price bigint",
    "labelled_reviews": "label int, text string",
    "preference_messages": (
        "topic string, partition int, offset bigint, ts timestamp, key string, value string"
    ),
    "reply_messages": "topic string, partition int, offset bigint, ts timestamp, key string, value string",
    "accounts": "id bigint, name string, age int, email string",
    "signups": "submitted_at timestamp, name string, age int, email string",
    "portal_pages": "page_id bigint, url string, content_type string, fetched_at timestamp, html string",
    "listing_dump_files": "dump_id bigint, city string, header string",
    "listing_dumps": "dump_id bigint, line string",
    "review_dumps": "city string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
