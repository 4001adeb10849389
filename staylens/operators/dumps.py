"""Raw dump lines into typed rows: scraped listings with 95 fields and guest reviews with six.

Fields are separated by tabs, without quoting. A line either becomes a row or is
rejected with the reasons; none is lost on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_FIELD_COUNT = 95
REVIEW_FIELD_COUNT = 6
# Fields of a listing line whose text is taken as it stands.
_LISTING_TEXTS = [
    "listing_url", "name", "description", "neighbourhood", "room_type", "price", "thumbnail_url", "picture_url",
]
_LISTING_FIELDS = ["id", "last_scraped", "host_id", "latitude", "longitude", "bedrooms", *_LISTING_TEXTS]


def _trimmed(value: Column) -> Column:
    return F.regexp_replace(value, r"\A\s++|\s++\z", "")


def whole_number(value: Column, to: str = "bigint") -> Column:
    """The number in a field of digits 0-9 only; null for anything else and for numbers beyond the type."""
    text = _trimmed(value)
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast(to))


def decimal_number(value: Column) -> Column:
    """The double in a field such as '-71.05'; null for anything else."""
    text = _trimmed(value)
    return F.when(text.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"), text.try_cast("double"))


def calendar_day(value: Column) -> Column:
    """The date in a field written yyyy-MM-dd; null for anything else and for days that do not exist."""
    text = _trimmed(value)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def _text(value: Column) -> Column:
    return F.when(value != "", value)


def _reasons(n_fields: int, missing: dict[str, Column]) -> Column:
    """Names of the required values that a line lacks; only 'fields' when their number is wrong."""
    named = F.array_compact(F.array(*(F.when(value.isNull(), F.lit(name)) for name, value in missing.items())))
    return F.when(F.size("fields") == n_fields, named).otherwise(F.array(F.lit("fields")))


def _listing_fields(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines (dump_id, line) with their city, their fields and ``reasons``, without header lines."""
    names = F.split("header", "\t")
    places = F.struct(*((F.array_position(names, name) - 1).cast("int").alias(name) for name in _LISTING_FIELDS))
    headers = files.select("dump_id", "city", "header", places.alias("at"))
    split = lines.join(headers, "dump_id", "left").where("header IS NULL OR NOT line <=> header").select(
        "dump_id", "line", "city", "at", F.split("line", "\t").alias("fields")
    )
    required = {
        "id": whole_number(_field("id")),
        "host_id": whole_number(_field("host_id")),
        "last_scraped": calendar_day(_field("last_scraped")),
        "latitude": decimal_number(_field("latitude")),
        "longitude": decimal_number(_field("longitude")),
        "listing_url": _text(_field("listing_url")),
    }
    reasons = F.when(F.col("at").isNull(), F.array(F.lit("dump"))).otherwise(_reasons(LISTING_FIELD_COUNT, required))
    return split.withColumn("reasons", reasons)


def _field(name: str) -> Column:
    """A field by its name in the header of the dump; null when the header lacks it."""
    return F.get("fields", F.col(f"at.{name}"))


def listing_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Usable listing lines in the layout of the listings table; equal lines of a dump count once.

    ``files`` gives the city and header line of each dump. Fields are found by their
    exact name in that header. The scrape time is midnight UTC of the scrape date.
    """
    usable = _listing_fields(lines.select("dump_id", "line").distinct(), files).where(F.size("reasons") == 0)
    texts = {name: _text(_field(name)).alias(name) for name in _LISTING_TEXTS}
    return usable.select(
        whole_number(_field("id")).alias("listing_id"),
        F.timestamp_seconds(F.unix_date(calendar_day(_field("last_scraped"))).cast("bigint") * 86400).alias("scraped_at"),
        "city",
        texts["listing_url"], texts["name"], texts["description"],
        whole_number(_field("host_id")).alias("host_id"),
        texts["neighbourhood"],
        decimal_number(_field("latitude")).alias("latitude"),
        decimal_number(_field("longitude")).alias("longitude"),
        texts["room_type"],
        whole_number(_field("bedrooms"), "int").alias("bedrooms"),
        texts["price"], texts["thumbnail_url"], texts["picture_url"],
    )


def listing_line_rejects(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct unusable listing lines per reason, with how many input rows carry them.

    Reasons: 'dump' (no header is known), 'fields' (not 95 of them), or the name of
    each required field that is empty or cannot be read.
    """
    unusable = _listing_fields(lines, files).where(F.size("reasons") > 0)
    counted = unusable.groupBy("dump_id", "city", "line", "reasons").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("dump_id", "city", "line", F.explode("reasons").alias("reason"), "n_rows")


def _review_fields(lines: DataFrame) -> DataFrame:
    """Lines (city, line) with the values of their fields and ``reasons``."""
    split = lines.select("city", "line", F.split("line", "\t").alias("fields"))
    values = {
        "listing_id": whole_number(F.get("fields", 0)),
        "review_id": whole_number(F.get("fields", 1)),
        "date": calendar_day(F.get("fields", 2)),
        "reviewer_id": whole_number(F.get("fields", 3)),
    }
    return split.select("*", *(v.alias(n) for n, v in values.items()), _reasons(REVIEW_FIELD_COUNT, values).alias("reasons"))


def review_rows(lines: DataFrame) -> DataFrame:
    """Usable review lines in the layout of the reviews table; equal lines of a city count once.

    Names and comments stay as they are; empty ones are null.
    """
    usable = _review_fields(lines.select("city", "line").distinct()).where(F.size("reasons") == 0)
    return usable.select(
        "listing_id", "review_id", "date", "reviewer_id",
        _text(F.get("fields", 4)).alias("reviewer_name"), _text(F.get("fields", 5)).alias("comments"), "city",
    )


def review_line_rejects(lines: DataFrame) -> DataFrame:
    """Distinct unusable raw review lines per reason, with how many input rows carry them.

    A line has six tab-separated fields: listing id, review id, date, reviewer id,
    reviewer name and comments. Another number of fields is the only reason given.
    """
    unusable = _review_fields(lines).where(F.size("reasons") > 0)
    counted = unusable.groupBy("city", "line", "reasons").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("city", "line", F.explode("reasons").alias("reason"), "n_rows")
