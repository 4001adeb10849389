"""City metric jobs: listing prices, occupancy trend, top reviewers, histogram, dashboard export.

Each job computes its metric for all cities at once, stores the result, writes
its metric into the partitioned city-metrics table (replacing only that metric
for the cities it covers) and writes the rows it had to skip.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.dates import MONTH_LABELS
from staylens.operators import listings as L
from staylens.operators import market as M
from staylens.plans.common import Workspace, write_and_read
from staylens.plans.sql_common import PRICED_LISTINGS, parsed_price, with_ctes
from staylens.sources.metrics_store import as_metric, pivot_city_metric, read_city_metrics, write_city_metric
from staylens.sources.tables import read_table
from staylens.sources.text import write_delimited

# Fixed chart label sets per metric: room types, bedroom buckets, months.
ROOM_TYPE_LABELS = ["Entire home/apt", "Private room", "Shared room"]
BEDROOM_LABELS = ["one", "two", "three", "fourPlus"]
# Room type -> column of the price chart.
PRICE_COLUMNS = {
    "Entire home/apt": "entire_home_apt", "Private room": "private_room", "Shared room": "shared_room",
}
DASHBOARD_LABELS = {
    "room_type_price": ROOM_TYPE_LABELS,
    "bedroom_price": BEDROOM_LABELS,
    "occupancy": MONTH_LABELS,
}

_PRICE_COLUMNS = ["listing_id", "scraped_at", "city", "room_type", "bedrooms", "price"]


def priced_current_listings(listings: DataFrame) -> DataFrame:
    """Current listings with only the columns price metrics need, plus the parsed price."""
    current = L.current_listings(listings.select(*_PRICE_COLUMNS))
    return L.with_price(current)


def _skipped(priced: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks.items()]))
    return (
        priced.select("listing_id", "scraped_at", "city", "price", reasons.alias("r"))
        .where(F.size("r") > 0)
        .select("listing_id", "scraped_at", "city", F.explode("r").alias("reason"), "price")
    )


def _store_room_type_price(priced: DataFrame, ws: Workspace) -> DataFrame:
    result = write_and_read(M.room_type_prices(priced), ws.path("results", "room_type_price"))
    write_city_metric(as_metric(result, "room_type_price", "room_type", "avg_price"), ws.metrics, "room_type_price", priced)
    skipped = _skipped(
        priced, {"price": F.col("price_value").isNull(), "room_type": F.col("room_type").isNull()}
    )
    skipped.write.mode("overwrite").parquet(ws.path("rejects", "room_type_price"))
    return result


def _store_bedroom_price(priced: DataFrame, ws: Workspace) -> DataFrame:
    result = write_and_read(M.bedroom_prices(priced), ws.path("results", "bedroom_price"))
    write_city_metric(as_metric(result, "bedroom_price", "bucket", "avg_price"), ws.metrics, "bedroom_price", priced)
    skipped = _skipped(
        priced,
        {
            "price": F.col("price_value").isNull(),
            "bedrooms": F.col("bedrooms").isNull() | (F.col("bedrooms") < 0),
        },
    )
    skipped.write.mode("overwrite").parquet(ws.path("rejects", "bedroom_price"))
    return result


def run_price_metrics(listings: DataFrame, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Both price metrics from one pass over the current listings (kept for the two aggregations)."""
    priced = priced_current_listings(listings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _store_room_type_price(priced, ws), _store_bedroom_price(priced, ws)
    finally:
        priced.unpersist()


def run_room_type_price(listings: DataFrame, ws: Workspace) -> DataFrame:
    """Mean price per city and room type; stored, written as metric, skipped rows kept."""
    priced = priced_current_listings(listings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _store_room_type_price(priced, ws)
    finally:
        priced.unpersist()


def run_bedroom_price(listings: DataFrame, ws: Workspace) -> DataFrame:
    """Mean price per city and bedroom bucket; stored, written as metric, skipped rows kept."""
    priced = priced_current_listings(listings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _store_bedroom_price(priced, ws)
    finally:
        priced.unpersist()


def run_occupancy_trend(calendar: DataFrame, ws: Workspace) -> DataFrame:
    """Available/occupied share per city and month; stored, metric written, rejects quarantined."""
    result = write_and_read(M.monthly_occupancy(calendar), ws.path("results", "occupancy_trend"))
    write_city_metric(as_metric(result, "occupancy", "month_label", "occupancy_pct"), ws.metrics, "occupancy", calendar)
    M.calendar_rejects(calendar).write.mode("overwrite").parquet(ws.path("rejects", "calendar"))
    return result


def run_top_reviewers(reviews: DataFrame, ws: Workspace, k: int = 20) -> DataFrame:
    """The k most active reviewers per city; stored and written as metric."""
    counts = M.reviews_per_reviewer(reviews.select("city", "reviewer_id", "review_id"))
    result = write_and_read(M.top_reviewers(counts, k), ws.path("results", "top_reviewers"))
    write_city_metric(as_metric(result, "top_reviewers", "reviewer_id", "n_reviews"), ws.metrics, "top_reviewers", reviews)
    return result


def run_city_metrics(listings: DataFrame, calendar: DataFrame, reviews: DataFrame, ws: Workspace) -> DataFrame:
    """Bring the four metrics of the city-metrics table up to date and return the whole table."""
    run_price_metrics(listings, ws)
    run_occupancy_trend(calendar, ws)
    run_top_reviewers(reviews, ws)
    return read_city_metrics(listings.sparkSession, ws.metrics)


def run_price_histogram(listings: DataFrame, ws: Workspace) -> DataFrame:
    """Listings per exact price and city, written as headerless tab-separated text."""
    hist = M.price_histogram(priced_current_listings(listings))
    path = ws.path("exports", "price_histogram")
    write_delimited(hist.select("city", "price", "n_listings"), path, sep="\t")
    return listings.sparkSession.read.schema(
        "city string, price decimal(12,2), n_listings bigint"
    ).csv(path, sep="\t")


def run_dashboard_export(listings: DataFrame, calendar: DataFrame, ws: Workspace) -> DataFrame:
    """Label → value maps per city and metric from the stored metrics table, exported as JSON.

    Every city of the listings gets both price metrics and every city of the
    calendar gets occupancy; each fixed label is a key, null when it has no value.
    """
    spark = listings.sparkSession
    stored = read_city_metrics(spark, ws.metrics, metrics=list(DASHBOARD_LABELS))
    all_labels = sorted({x for labels in DASHBOARD_LABELS.values() for x in labels})
    maps = (
        stored.where(F.col("label").isin(all_labels))
        .groupBy("metric", "city")
        .agg(F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("_m"))
    )
    wanted = (
        listings.select("city").distinct()
        .select("city", F.explode(F.array(F.lit("room_type_price"), F.lit("bedroom_price"))).alias("metric"))
        .unionByName(calendar.select("city").distinct().withColumn("metric", F.lit("occupancy")))
    )
    label_set = F.coalesce(
        *[
            F.when(F.col("metric") == m, F.array(*[F.lit(x) for x in labels]))
            for m, labels in DASHBOARD_LABELS.items()
        ]
    )
    out = wanted.join(maps, ["metric", "city"], "left").select(
        "city",
        "metric",
        F.map_from_arrays(
            label_set, F.transform(label_set, lambda x: F.try_element_at(F.col("_m"), x))
        ).alias("values"),
    )
    result = write_and_read(out, ws.path("results", "dashboard"))
    result.select("city", "metric", F.to_json("values").alias("json")).write.mode("overwrite").json(
        ws.path("exports", "dashboard")
    )
    return result


def run_city_price_pivot(listings: DataFrame, ws: Workspace) -> DataFrame:
    """The stored room type prices with one row per city of the listings and one column per room type."""
    stored = read_city_metrics(listings.sparkSession, ws.metrics, metrics=["room_type_price"])
    prices = pivot_city_metric(stored, list(PRICE_COLUMNS))
    named = prices.select("city", *(F.col(f"`{label}`").alias(name) for label, name in PRICE_COLUMNS.items()))
    return listings.select("city").distinct().join(named, "city", "left")


def run_top_reviewers_export(reviews: DataFrame, ws: Workspace) -> DataFrame:
    """The stored top reviewers as one map per city of the reviews, exported as JSON."""
    stored = read_city_metrics(reviews.sparkSession, ws.metrics, metrics=["top_reviewers"])
    maps = stored.groupBy("city").agg(
        F.map_from_entries(F.collect_list(F.struct("label", F.col("value").cast("bigint")))).alias("values")
    )
    out = reviews.select("city").distinct().join(maps, "city", "left")
    result = write_and_read(out, ws.path("results", "top_reviewers_export"))
    result.select("city", F.to_json("values").alias("json")).write.mode("overwrite").json(ws.path("exports", "top_reviewers"))
    return result


# ---------------------------------------------------------------- query entry points
def city_price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price of the three room types of the price chart, one row per city."""
    ws = Workspace(spark, data_dir)
    listings = read_table(spark, data_dir, "listings")
    run_room_type_price(listings, ws)
    return run_city_price_pivot(listings, ws)


def top_reviewers_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most active reviewers of each city with their review counts, as one map per city."""
    ws = Workspace(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews")
    run_top_reviewers(reviews, ws)
    return run_top_reviewers_export(reviews, ws)


def room_type_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price per city and room type over current listings.

    Current listing = its row from the latest scrape. Prices lose '$', ',' and
    surrounding white space and must then be a non-negative decimal; rows
    without a usable price or room type are skipped (and written to
    rejects/room_type_price). Returns (city, room_type, avg_price, n_listings),
    stored and written as metric 'room_type_price' of the city-metrics table.
    """
    return run_room_type_price(read_table(spark, data_dir, "listings"), Workspace(spark, data_dir))


def bedroom_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price per city and bedroom bucket over current listings.

    Buckets: 1 → one, 2 → two, 3 → three, any other count (0, 4+) → fourPlus,
    pooled. Rows without a usable price or with null/negative bedrooms are
    skipped (rejects/bedroom_price). Returns (city, bucket, avg_price,
    n_listings), stored and written as metric 'bedroom_price'.
    """
    return run_bedroom_price(read_table(spark, data_dir, "listings"), Workspace(spark, data_dir))


def occupancy_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available and occupied share of calendar days per city and month, pooling years.

    Exact repeated rows count once; rows with a null date or flag are
    quarantined (rejects/calendar). Only the flag 't' means available.
    Returns (city, month, month_label, n_days, available_pct, occupancy_pct);
    occupancy_pct is stored as metric 'occupancy' labelled 'Jan' … 'Dec'.
    """
    return run_occupancy_trend(read_table(spark, data_dir, "calendar"), Workspace(spark, data_dir))


def top_reviewers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty most active reviewers per city by distinct reviews written.

    Ranked by count descending, then reviewer_id; rank 1..20 without gaps.
    Stored and written as metric 'top_reviewers' (label = reviewer id).
    """
    return run_top_reviewers(read_table(spark, data_dir, "reviews"), Workspace(spark, data_dir))


def price_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings per exact parsed price and city ('$50', '$50.00' and '50' are one price).

    Written as headerless tab-separated text (city, price, n_listings).
    """
    return run_price_histogram(read_table(spark, data_dir, "listings"), Workspace(spark, data_dir))


def city_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole long metrics table (metric, city, label, value) after the four metric jobs ran.

    Each job replaces only its own metric for the cities it covers, so
    reruns leave the table unchanged and no stale label survives.
    """
    listings, calendar, reviews = (read_table(spark, data_dir, name) for name in ("listings", "calendar", "reviews"))
    return run_city_metrics(listings, calendar, reviews, Workspace(spark, data_dir))


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready label → value maps per city for the price and occupancy metrics.

    Read from the stored metrics table (pruned by metric). Every city of the
    listings gets both price metrics, every city of the calendar gets
    occupancy; every fixed label is a key, null when it has no value. Also
    exported as one JSON object per city and metric.
    """
    ws = Workspace(spark, data_dir)
    listings = read_table(spark, data_dir, "listings")
    calendar = read_table(spark, data_dir, "calendar")
    run_price_metrics(listings, ws)
    run_occupancy_trend(calendar, ws)
    return run_dashboard_export(listings, calendar, ws)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows (all scrapes) that price and bedroom metrics skip, with reasons."""
    return L.listing_rejects(read_table(spark, data_dir, "listings"))


def calendar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows the occupancy job rejects, with reason and multiplicity."""
    return M.calendar_rejects(read_table(spark, data_dir, "calendar"))


def price_quantiles_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per city and room type."""
    priced = priced_current_listings(read_table(spark, data_dir, "listings"))
    return M.price_quantiles(priced)


def reviews_per_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per reviewer and city."""
    return M.reviews_per_reviewer(read_table(spark, data_dir, "reviews"))


def reviewer_per_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reviewer (the lowest id) per distinct review count and city."""
    return M.reviewer_per_count(M.reviews_per_reviewer(read_table(spark, data_dir, "reviews")))


def distinct_reviewers_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per city."""
    return M.distinct_reviewers_estimate(read_table(spark, data_dir, "reviews"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
_W = with_ctes

MEAN_PRICE_BY_ROOM_TYPE_SQL = _W(PRICED_LISTINGS) + """
SELECT city, room_type, CAST(sum(price_value) AS DOUBLE) / count(*) AS avg_price, count(*) AS n_listings
FROM priced WHERE price_value IS NOT NULL AND room_type IS NOT NULL
GROUP BY city, room_type"""

MEAN_PRICE_BY_BEDROOM_BUCKET_SQL = _W(PRICED_LISTINGS) + """
SELECT city, bucket, CAST(sum(price_value) AS DOUBLE) / count(*) AS avg_price, count(*) AS n_listings
FROM (
  SELECT city, price_value,
         CASE bedrooms WHEN 1 THEN 'one' WHEN 2 THEN 'two' WHEN 3 THEN 'three' ELSE 'fourPlus' END AS bucket
  FROM priced WHERE price_value IS NOT NULL AND bedrooms IS NOT NULL AND bedrooms >= 0
) GROUP BY city, bucket"""

MONTHLY_OCCUPANCY_SQL = """
WITH days AS (SELECT DISTINCT listing_id, date, available, price, city FROM calendar),
by_month AS (
  SELECT city, CAST(month(date) AS INTEGER) AS month, count(*) AS n_days,
         count(*) FILTER (WHERE available = 't') AS n_free
  FROM days WHERE date IS NOT NULL AND available IS NOT NULL GROUP BY city, month(date)
)
SELECT city, month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_label,
       n_days,
       CAST(n_free AS DOUBLE) * 100.0 / CAST(n_days AS DOUBLE) AS available_pct,
       100.0 - CAST(n_free AS DOUBLE) * 100.0 / CAST(n_days AS DOUBLE) AS occupancy_pct
FROM by_month"""

REVIEWS_PER_REVIEWER_SQL = """
SELECT city, reviewer_id, count(DISTINCT review_id) AS n_reviews FROM reviews GROUP BY city, reviewer_id"""

TOP_REVIEWERS_SQL = """
WITH counts AS (""" + REVIEWS_PER_REVIEWER_SQL + """),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n_reviews DESC, reviewer_id) AS rk FROM counts)
SELECT city, CAST(rk AS INTEGER) AS rank, reviewer_id, n_reviews FROM ranked WHERE rk <= 20"""

REVIEWER_PER_COUNT_SQL = """
WITH counts AS (""" + REVIEWS_PER_REVIEWER_SQL + """)
SELECT city, n_reviews, min(reviewer_id) AS reviewer_id FROM counts GROUP BY city, n_reviews"""

PRICE_HISTOGRAM_SQL = _W(PRICED_LISTINGS) + """
SELECT city, TRY_CAST(price_value AS DECIMAL(12,2)) AS price, count(*) AS n_listings FROM priced
WHERE TRY_CAST(price_value AS DECIMAL(12,2)) IS NOT NULL GROUP BY ALL"""

CITY_METRICS_SQL = """
WITH room AS (""" + MEAN_PRICE_BY_ROOM_TYPE_SQL + """),
bed AS (""" + MEAN_PRICE_BY_BEDROOM_BUCKET_SQL + """),
occ AS (""" + MONTHLY_OCCUPANCY_SQL + """),
top AS (""" + TOP_REVIEWERS_SQL + """)
SELECT 'room_type_price' AS metric, city, room_type AS label, avg_price AS value FROM room
UNION ALL SELECT 'bedroom_price', city, bucket, avg_price FROM bed
UNION ALL SELECT 'occupancy', city, month_label, occupancy_pct FROM occ
UNION ALL SELECT 'top_reviewers', city, CAST(reviewer_id AS VARCHAR), CAST(n_reviews AS DOUBLE) FROM top"""

LISTING_REJECTS_SQL = f"""
WITH rows AS (SELECT DISTINCT ON (listing_id, scraped_at) * FROM listings),
flagged AS (
  SELECT listing_id, scraped_at, price, unnest([
    CASE WHEN ({parsed_price('price')}) IS NULL THEN 'price' END,
    CASE WHEN room_type IS NULL THEN 'room_type' END,
    CASE WHEN bedrooms IS NULL OR bedrooms < 0 THEN 'bedrooms' END]) AS reason
  FROM rows
)
SELECT listing_id, scraped_at, reason, price FROM flagged WHERE reason IS NOT NULL"""

CALENDAR_REJECTS_SQL = """
WITH flagged AS (
  SELECT listing_id, date, available, city, unnest([
    CASE WHEN date IS NULL THEN 'date' END, CASE WHEN available IS NULL THEN 'available' END]) AS reason
  FROM calendar
)
SELECT listing_id, date, available, city, reason, count(*) AS n_rows FROM flagged WHERE reason IS NOT NULL
GROUP BY listing_id, date, available, city, reason"""


def _map_sql(metric: str, labels: list[str], source: str, label_col: str, value_col: str, cities: str) -> str:
    keys = ", ".join("'" + x.replace("'", "''") + "'" for x in labels)
    values = ", ".join(
        f"max(CASE WHEN s.{label_col} = '{x}' THEN s.{value_col} END)" for x in labels
    )
    return (
        f"SELECT c.city, '{metric}' AS metric, MAP([{keys}], [{values}]) AS \"values\" "
        f"FROM (SELECT DISTINCT city FROM {cities}) c LEFT JOIN {source} s USING (city) GROUP BY c.city"
    )


DASHBOARD_MAPS_SQL = (
    "WITH room AS (" + MEAN_PRICE_BY_ROOM_TYPE_SQL + "),\n"
    "bed AS (" + MEAN_PRICE_BY_BEDROOM_BUCKET_SQL + "),\n"
    "occ AS (" + MONTHLY_OCCUPANCY_SQL + ")\n"
    + _map_sql("room_type_price", ROOM_TYPE_LABELS, "room", "room_type", "avg_price", "listings")
    + "\nUNION ALL\n"
    + _map_sql("bedroom_price", BEDROOM_LABELS, "bed", "bucket", "avg_price", "listings")
    + "\nUNION ALL\n"
    + _map_sql("occupancy", MONTH_LABELS, "occ", "month_label", "occupancy_pct", "calendar")
)
