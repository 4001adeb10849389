"""Delimited text sources and sinks: the scraped TSV/CSV dumps and headerless exports.

Lines are read with ``spark.read.text`` and split with built-in functions, so a
file of any size is read in parallel splits and nothing is parsed in Python.
Rows whose fields fail to parse are dropped or returned with a reason, never
turned into silent nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Positions (0-based) of the listing fields in the 95-field scraped listings dump,
# used when no header file is given.
LISTING_FIELD_POSITIONS = {
    "id": 0,
    "listing_url": 1,
    "name": 4,
    "thumbnail_url": 15,
    "picture_url": 17,
    "latitude": 48,
    "longitude": 49,
    "room_type": 52,
    "bedrooms": 55,
    "price": 60,
}
LISTING_FIELD_COUNT = 95
REVIEW_FIELDS = ["listing_id", "review_id", "date", "reviewer_id", "reviewer_name", "comments"]


def split_fields(lines: DataFrame, sep: str = "\t", compat: bool = False) -> DataFrame:
    """Add ``fields`` (array<string>) and ``n_fields`` to a DataFrame of text lines.

    Empty trailing fields are kept and counted. ``compat=True`` drops them
    first, as Java's String.split does.
    """
    value = F.col("value")
    if compat:
        value = F.regexp_replace(value, "(" + _quote(sep) + ")+$", "")
    fields = F.split(value, _quote(sep), -1)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def filter_field_count(lines: DataFrame, lo: int, hi: int) -> DataFrame:
    """Keep lines whose field count lies in [lo, hi] (needs ``n_fields`` from split_fields)."""
    return lines.where(F.col("n_fields").between(lo, hi))


def drop_header_rows(lines: DataFrame, header: str | None = None, compat_word: str | None = None) -> DataFrame:
    """Remove header lines wherever they occur.

    With ``header`` the exact header line is removed. ``compat_word`` instead
    removes every line containing that word, as the legacy price jobs did
    with 'price' (which also loses listings that mention it).
    """
    out = lines
    if header is not None:
        out = out.where(F.col("value") != F.lit(header))
    if compat_word is not None:
        out = out.where(~F.col("value").contains(compat_word))
    return out


def field(name_or_pos: int, fields: str = "fields") -> Column:
    """The field at a 0-based position; null beyond the end of the line."""
    return F.get(F.col(fields), name_or_pos)


def _positions_from_header(header_line: str | None) -> dict[str, int]:
    if header_line is None:
        return dict(LISTING_FIELD_POSITIONS)
    names = header_line.rstrip("\n").split("\t")
    out = {}
    for wanted in LISTING_FIELD_POSITIONS:
        if wanted in names:
            out[wanted] = names.index(wanted)
    missing = set(LISTING_FIELD_POSITIONS) - set(out)
    if missing:
        raise ValueError(f"header lacks columns {sorted(missing)}")
    return out


def read_header_line(spark: SparkSession, header_path: str) -> str:
    """The first line of a separate header file (a single line is read)."""
    first = spark.read.text(header_path).first()
    if first is None:
        raise ValueError(f"empty header file: {header_path}")
    return first[0]


def read_listings(
    spark: SparkSession,
    path: str,
    header_line: str | None = None,
    exact_width: bool = False,
    compat: bool = False,
    header_path: str | None = None,
) -> DataFrame:
    """Read the scraped listings TSV into typed columns.

    Columns are found by position, or by the first exact name match in
    ``header_line`` (the separate header file's first line). Lines wider than
    95 fields are dropped; ``exact_width=True`` keeps only 95-field lines (the
    catalogue loader's rule). Header lines are removed wherever they occur.
    ``compat=True`` applies the legacy width count and 'price' header test.
    ``header_path`` names the header file instead of passing its line.
    """
    if header_path is not None:
        header_line = read_header_line(spark, header_path)
    pos = _positions_from_header(header_line)
    lines = spark.read.text(path)
    if compat:
        lines = drop_header_rows(lines, compat_word="price")
    lines = split_fields(lines, "\t", compat=compat)
    lo = LISTING_FIELD_COUNT if exact_width else 1
    lines = filter_field_count(lines, lo, LISTING_FIELD_COUNT)
    out = lines.select(
        field(pos["id"]).alias("id_text"),
        field(pos["listing_url"]).alias("listing_url"),
        field(pos["name"]).alias("name"),
        field(pos["thumbnail_url"]).alias("thumbnail_url"),
        field(pos["picture_url"]).alias("picture_url"),
        field(pos["latitude"]).try_cast("double").alias("latitude"),
        field(pos["longitude"]).try_cast("double").alias("longitude"),
        field(pos["room_type"]).alias("room_type"),
        field(pos["bedrooms"]).try_cast("int").alias("bedrooms"),
        field(pos["price"]).alias("price_text"),
    )
    # Header lines (wherever they occur) and lines without a numeric id are skipped.
    out = out.withColumn("listing_id", F.col("id_text").try_cast("bigint")).drop("id_text")
    return out.where(F.col("listing_id").isNotNull())


def read_listing_dumps(spark: SparkSession, dumps: list[tuple[str, str, str]]) -> tuple[DataFrame, DataFrame]:
    """Raw listing dumps, one (city, path, header path) each, as lines and files for ``operators.dumps``.

    Returns the lines (dump_id, line) and, per dump, its (dump_id, city, header).
    """
    lines, files = [], []
    for dump_id, (city, path, header_path) in enumerate(dumps, 1):
        lines.append(spark.read.text(path).select(F.lit(dump_id).cast("bigint").alias("dump_id"), F.col("value").alias("line")))
        files.append((dump_id, city, read_header_line(spark, header_path)))
    return reduce(DataFrame.unionByName, lines), spark.createDataFrame(files, "dump_id bigint, city string, header string")


def read_calendar(spark: SparkSession, path: str, compat: bool = False) -> DataFrame:
    """Read the daily availability CSV (listing_id, date, available, price) with a header.

    ``compat=True`` splits lines on every comma, ignoring quotes, and keeps
    lines of at most four fields, as the legacy loader did: a price such as
    "$1,250.00" makes its row disappear.
    """
    if compat:
        lines = split_fields(spark.read.text(path), ",")
        lines = filter_field_count(lines, 2, 4)
        return lines.select(
            field(0).try_cast("bigint").alias("listing_id"),
            F.try_to_date(field(1), "yyyy-MM-dd").alias("date"),
            field(2).alias("available"),
            field(3).alias("price"),
        ).where(F.col("date").isNotNull())
    schema = "listing_id bigint, date date, available string, price string, _corrupt_record string"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_reviews(spark: SparkSession, path: str, compat: bool = False) -> DataFrame:
    """Read the six-field reviews TSV; lines of another width are dropped."""
    lines = split_fields(spark.read.text(path), "\t", compat=compat)
    lines = filter_field_count(lines, 6, 6)
    typed = [
        field(0).try_cast("bigint"),
        field(1).try_cast("bigint"),
        F.try_to_date(field(2), "yyyy-MM-dd"),
        field(3).try_cast("bigint"),
        field(4),
        field(5),
    ]
    out = lines.select(*[c.alias(name) for c, name in zip(typed, REVIEW_FIELDS)])
    return out.where(F.col("listing_id").isNotNull() & F.col("reviewer_id").isNotNull())


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless rating CSV (user_id, listing_id, rating, price); a bad row fails the read."""
    return (
        spark.read.schema("user_id bigint, listing_id bigint, rating double, price bigint")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_listing_names(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless (listing_id, name) CSV; one name per id, the last line wins."""
    rows = (
        spark.read.schema("listing_id bigint, name string")
        .option("mode", "DROPMALFORMED")
        .csv(path)
        .where(F.col("listing_id").isNotNull())
        .withColumn("_line", F.monotonically_increasing_id())
    )
    return rows.groupBy("listing_id").agg(F.max_by("name", "_line").alias("name"))


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """Read 'label<TAB>text' training lines; each line, repeats included, is its own document.

    ``doc_id`` comes from the line and its number among equal lines, so it stays the same
    however the files are split.
    """
    lines = spark.read.text(path).groupBy("value").count()
    copies = lines.select("value", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    parts = F.split(F.col("value"), "\t", 2)
    return copies.select(
        F.xxhash64("value", "copy").alias("doc_id"),
        F.get(parts, 0).try_cast("int").alias("label"),
        F.get(parts, 1).alias("text"),
    )


def read_sentiment_scores(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read (listing_id, positive_pct) lines, skipping malformed ones."""
    df = (
        spark.read.schema("listing_id bigint, positive_pct double")
        .option("sep", sep)
        .option("mode", "DROPMALFORMED")
        .csv(path)
    )
    return df.where(F.col("listing_id").isNotNull() & F.col("positive_pct").isNotNull())


def read_cities(
    spark: SparkSession, paths: Mapping[str, str], reader: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """Read one input per city with ``reader`` and tag each row with its city."""
    frames = [reader(spark, p).withColumn("city", F.lit(city)) for city, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write ``df`` as headerless delimited text (overwriting ``path``)."""
    (
        df.write.mode("overwrite").option("sep", sep).option("header", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
