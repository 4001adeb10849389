"""Load jobs for raw dumps: typed tables that the other jobs can read, and quarantined lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import dumps as D
from staylens.plans.common import Workspace, computed_once, store_at
from staylens.plans.sql_common import trimmed
from staylens.sources import records as REC
from staylens.sources.tables import read_table, table_path


def run_listing_dump_load(lines: DataFrame, files: DataFrame, ws: Workspace, target: str) -> DataFrame:
    """Store usable listing lines as the listings table of the data folder ``target``.

    Jobs that take a data folder can then be pointed at ``target``. Lines that cannot
    be used are quarantined with their reasons.
    """
    D.listing_line_rejects(lines, files).write.mode("overwrite").parquet(ws.path("rejects", "listing_dumps"))
    return store_at(D.listing_rows(lines, files), table_path(target, "listings"))


def run_review_dump_load(lines: DataFrame, ws: Workspace, target: str) -> DataFrame:
    """Store usable review lines as the reviews table of the data folder ``target``; quarantine the others."""
    D.review_line_rejects(lines).write.mode("overwrite").parquet(ws.path("rejects", "review_dumps"))
    return store_at(D.review_rows(lines), table_path(target, "reviews"))


def run_calendar_load(path: str, ws: Workspace, target: str) -> DataFrame:
    """Store usable calendar records as the calendar table of the data folder ``target``; quarantine the others.

    ``path`` holds a folder ``city=<name>`` for each city. Equal records of a city count once.
    """
    with computed_once(REC.calendar_records(ws.spark, path)) as records:
        records.where("reason is not null").write.mode("overwrite").parquet(ws.path("rejects", "calendar_files"))
        usable = records.where("reason is null").select("listing_id", "date", "available", "price", F.col("city").cast("string"))
        return store_at(usable.distinct(), table_path(target, "calendar"))


def run_rating_load(ratings_path: str, names_path: str, ws: Workspace, target: str) -> DataFrame:
    """Store usable ratings and the listing names as tables of ``target``, quarantine other ratings, and return named ratings."""
    with computed_once(REC.rating_records(ws.spark, ratings_path)) as records:
        records.where("reason is not null").write.mode("overwrite").parquet(ws.path("rejects", "rating_files"))
        ratings = store_at(records.where("reason is null").select(*REC.RATING_FIELDS), table_path(target, "ratings"))
    names = store_at(REC.name_records(ws.spark, names_path), table_path(target, "listing_names"))
    return ratings.join(names, "listing_id", "left").select(*REC.RATING_FIELDS, "name")


# ---------------------------------------------------------------- query entry points
def listing_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw 95-field listing dumps into a listings table for the price and catalogue jobs."""
    ws = Workspace(spark, data_dir)
    lines, files = read_table(spark, data_dir, "listing_dumps"), read_table(spark, data_dir, "listing_dump_files")
    return run_listing_dump_load(lines, files, ws, ws.new_folder("loaded"))


def review_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw six-field review dumps into a reviews table for the reviewer and sentiment jobs."""
    ws = Workspace(spark, data_dir)
    return run_review_dump_load(read_table(spark, data_dir, "review_dumps"), ws, ws.new_folder("loaded"))


def reviews_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review lines that the reviewer and sentiment jobs cannot use, with reason and multiplicity."""
    return D.review_line_rejects(read_table(spark, data_dir, "review_dumps"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
def _whole(value: str, to: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({trimmed(value)}, '[0-9]+') THEN TRY_CAST({trimmed(value)} AS {to}) END"


def _decimal(value: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({trimmed(value)}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({trimmed(value)} AS DOUBLE) END"
    )


def _day(value: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({trimmed(value)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({trimmed(value)} AS DATE) END"
    )


def _named(name: str) -> str:
    return f"v[list_position(h, '{name}')]"


LISTING_DUMP_ROWS_SQL = f"""
WITH lines AS (
  SELECT f.city, string_split(l.line, chr(9)) AS v, string_split(f.header, chr(9)) AS h
  FROM (SELECT DISTINCT dump_id, line FROM listing_dumps) l JOIN listing_dump_files f USING (dump_id)
  WHERE l.line <> f.header
),
parsed AS (
  SELECT {_whole(_named('id'))} AS listing_id,
         CAST({_day(_named('last_scraped'))} AS TIMESTAMP) AS scraped_at, city,
         nullif({_named('listing_url')}, '') AS listing_url, nullif({_named('name')}, '') AS name,
         nullif({_named('description')}, '') AS description, {_whole(_named('host_id'))} AS host_id,
         nullif({_named('neighbourhood')}, '') AS neighbourhood,
         {_decimal(_named('latitude'))} AS latitude, {_decimal(_named('longitude'))} AS longitude,
         nullif({_named('room_type')}, '') AS room_type, {_whole(_named('bedrooms'), 'INTEGER')} AS bedrooms,
         nullif({_named('price')}, '') AS price, nullif({_named('thumbnail_url')}, '') AS thumbnail_url,
         nullif({_named('picture_url')}, '') AS picture_url
  FROM lines WHERE len(v) = 95
)
SELECT * FROM parsed
WHERE listing_id IS NOT NULL AND scraped_at IS NOT NULL AND host_id IS NOT NULL AND latitude IS NOT NULL
  AND longitude IS NOT NULL AND listing_url IS NOT NULL"""

REVIEW_DUMP_ROWS_SQL = f"""
WITH parsed AS (
  SELECT {_whole('v[1]')} AS listing_id, {_whole('v[2]')} AS review_id, {_day('v[3]')} AS date,
         {_whole('v[4]')} AS reviewer_id, nullif(v[5], '') AS reviewer_name, nullif(v[6], '') AS comments, city
  FROM (SELECT city, string_split(line, chr(9)) AS v FROM (SELECT DISTINCT city, line FROM review_dumps))
  WHERE len(v) = 6
)
SELECT * FROM parsed
WHERE listing_id IS NOT NULL AND review_id IS NOT NULL AND date IS NOT NULL AND reviewer_id IS NOT NULL"""

REVIEW_LINE_REJECTS_SQL = f"""
WITH lines AS (SELECT city, line, count(*) AS n_rows, string_split(line, chr(9)) AS v FROM review_dumps GROUP BY city, line),
flagged AS (
  SELECT city, line, n_rows, unnest(CASE WHEN len(v) <> 6 THEN ['fields'] ELSE [
    CASE WHEN ({_whole('v[1]')}) IS NULL THEN 'listing_id' END,
    CASE WHEN ({_whole('v[2]')}) IS NULL THEN 'review_id' END,
    CASE WHEN ({_day('v[3]')}) IS NULL THEN 'date' END,
    CASE WHEN ({_whole('v[4]')}) IS NULL THEN 'reviewer_id' END] END) AS reason
  FROM lines
)
SELECT city, line, reason, n_rows FROM flagged WHERE reason IS NOT NULL"""
