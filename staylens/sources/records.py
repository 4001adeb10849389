"""Comma-separated records with quoted text: calendars, ratings and listing names.

An empty field is null; text in double quotes is kept as it is, with inner quotes doubled,
and may hold commas and line breaks. Because of those, Spark reads a file in one task:
hand in large dumps as many files. Every record is either loaded or rejected with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_FIELDS = ["listing_id", "date", "available", "price"]
RATING_FIELDS = ["user_id", "listing_id", "rating", "price"]


def read_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """The records as text columns ``fields``, and ``unreadable``: the raw record if it has another number of fields.

    Folders named ``city=<name>`` below ``path`` add a column ``city``. Records that only
    repeat the field names are headers and left out, wherever they stand.
    """
    schema = ", ".join(f"{field} string" for field in [*fields, "unreadable"])
    # Spark takes text equal to nullValue for null. No text is this character, so an empty text in quotes stays one.
    found = spark.read.schema(schema).options(
        multiLine=True, escape='"', nullValue="\0", mode="PERMISSIVE", columnNameOfCorruptRecord="unreadable", enforceSchema=True
    ).csv(path)
    is_header = reduce(Column.__and__, (F.col(field).eqNullSafe(F.lit(field)) for field in fields))
    return found.where(~is_header)


def with_reason(records: DataFrame, types: dict[str, str], problems: dict[str, Column]) -> DataFrame:
    """Give the fields their types and add ``reason``: null for usable records.

    A record is ``unreadable`` if its number of fields is wrong or a field has text that
    is no value of its type; otherwise the first of ``problems`` that holds is its reason.
    """
    typed = {field: F.col(field).try_cast(kind) for field, kind in types.items()}
    failed = reduce(Column.__or__, (F.col(field).isNotNull() & value.isNull() for field, value in typed.items()))
    marked = records.withColumn("failed", F.col("unreadable").isNotNull() | failed).withColumns(typed)
    first = F.coalesce(F.when(F.col("failed"), F.lit("unreadable")), *(F.when(holds, F.lit(name)) for name, holds in problems.items()))
    return marked.withColumn("reason", first).drop("failed")


def calendar_records(spark: SparkSession, path: str) -> DataFrame:
    """Calendar records of all cities with ``reason``; usable ones have a date and an availability."""
    problems = {name: F.col(name).isNull() for name in ("date", "available", "listing_id")}
    return with_reason(read_records(spark, path, CALENDAR_FIELDS), {"listing_id": "bigint", "date": "date"}, problems)


def rating_records(spark: SparkSession, path: str) -> DataFrame:
    """Rating records with ``reason``; usable ones rate a listing from 1 to 10 and have a price paid."""
    types = {"user_id": "bigint", "listing_id": "bigint", "rating": "double", "price": "bigint"}
    problems = {
        "rating": F.col("rating").isNull() | ~F.col("rating").between(1, 10),
        "price": F.col("price").isNull() | (F.col("price") < 0),
        "id": F.col("user_id").isNull() | F.col("listing_id").isNull(),
    }
    return with_reason(read_records(spark, path, RATING_FIELDS), types, problems)


def name_records(spark: SparkSession, path: str) -> DataFrame:
    """(``listing_id``, ``name``), one per listing; of several names the last in code-point order."""
    named = with_reason(read_records(spark, path, ["listing_id", "name"]), {"listing_id": "bigint"}, {"id": F.col("listing_id").isNull()})
    return named.where("reason is null").groupBy("listing_id").agg(F.max("name").alias("name"))
