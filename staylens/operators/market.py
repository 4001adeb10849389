"""City market metrics: prices by room type and bedrooms, occupancy, reviewer activity.

Every metric covers all cities in one plan: city is a grouping column, so one
shuffle serves every city, and partial aggregation runs before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import is_available, month_label
from staylens.functions.prices import bedroom_bucket, percent


def _mean_price(df: DataFrame, group: list[str]) -> DataFrame:
    # Money is summed exactly as decimal; only the final mean is a double.
    return (
        df.groupBy(*group)
        .agg(F.sum("price_value").alias("_total"), F.count(F.lit(1)).alias("n_listings"))
        .select(*group, (F.col("_total").cast("double") / F.col("n_listings")).alias("avg_price"), "n_listings")
    )


def room_type_prices(priced: DataFrame) -> DataFrame:
    """Mean price per (city, raw room_type) over listings with a parsed price and a room type."""
    usable = priced.where(F.col("price_value").isNotNull() & F.col("room_type").isNotNull())
    return _mean_price(usable, ["city", "room_type"]).select("city", "room_type", "avg_price", "n_listings")


def bedroom_prices(priced: DataFrame, compat: bool = False) -> DataFrame:
    """Mean price per (city, bedroom bucket), pooling all listings of a bucket.

    ``compat=True`` gives the legacy job's value for 'fourPlus': the mean of
    the single largest bedroom count outside 1–3, not the pooled mean.
    """
    usable = priced.where(
        F.col("price_value").isNotNull() & F.col("bedrooms").isNotNull() & (F.col("bedrooms") >= 0)
    ).withColumn("bucket", bedroom_bucket("bedrooms"))
    if not compat:
        return _mean_price(usable, ["city", "bucket"]).select("city", "bucket", "avg_price", "n_listings")
    per_count = _mean_price(usable, ["city", "bucket", "bedrooms"])
    return per_count.groupBy("city", "bucket").agg(
        F.max_by("avg_price", "bedrooms").alias("avg_price"),
        F.max_by("n_listings", "bedrooms").alias("n_listings"),
    )


def price_histogram(priced: DataFrame, compat: bool = False) -> DataFrame:
    """Number of listings at each price per city, to the cent (no binning); prices of ten digits at most before the point.

    ``compat=True`` groups on the raw price text instead, as the legacy
    script did ('$50' and '$50.00' then count apart).
    """
    if compat:
        return priced.groupBy("city", F.col("price")).agg(F.count(F.lit(1)).alias("n_listings"))
    return (
        priced.select("city", F.col("price_value").try_cast("decimal(12,2)").alias("price"))
        .where(F.col("price").isNotNull())
        .groupBy("city", "price")
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )


def calendar_problems() -> F.Column:
    """array<string> of why a calendar row cannot be used: 'date', 'available'."""
    return F.array_compact(
        F.array(
            F.when(F.col("date").isNull(), F.lit("date")),
            F.when(F.col("available").isNull(), F.lit("available")),
        )
    )


def monthly_occupancy(calendar: DataFrame) -> DataFrame:
    """Available and occupied share of days per (city, calendar month), pooling years.

    Exact repeated rows count once; rows without a date or flag are left out.
    """
    days = calendar.select("listing_id", "date", "available", "price", "city").distinct()
    usable = days.where(F.col("date").isNotNull() & F.col("available").isNotNull())
    by_month = usable.groupBy("city", F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_available("available")).alias("_free"),
    )
    return by_month.select(
        "city",
        F.col("month").cast("int").alias("month"),
        month_label("month").alias("month_label"),
        "n_days",
        percent("_free", "n_days").alias("available_pct"),
    ).withColumn("occupancy_pct", F.lit(100.0) - F.col("available_pct"))


def calendar_rejects(calendar: DataFrame) -> DataFrame:
    """Distinct rejected calendar rows per reason, with how many input rows carry them."""
    # A plain filter first: Parquet can skip the row groups without such rows.
    flagged = calendar.where("date IS NULL OR available IS NULL").select(
        "listing_id", "date", "available", "city", F.explode(calendar_problems()).alias("reason")
    )
    return flagged.groupBy("listing_id", "date", "available", "city", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def reviews_per_reviewer(reviews: DataFrame) -> DataFrame:
    """Distinct reviews written by each reviewer, per city.

    Counted as a distinct aggregate: Spark first de-duplicates on
    (city, reviewer, review) spread over all tasks, then counts, so one very
    active reviewer does not pin a whole task.
    """
    return reviews.groupBy("city", "reviewer_id").agg(F.count_distinct("review_id").alias("n_reviews"))


def top_reviewers(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active reviewers per city, ties by lower reviewer_id, rank from 1."""
    w = Window.partitionBy("city").orderBy(F.desc("n_reviews"), F.asc("reviewer_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "city", F.col("rank").cast("int").alias("rank"), "reviewer_id", "n_reviews"
    )


def reviewer_per_count(counts: DataFrame) -> DataFrame:
    """For each distinct review count in a city, the lowest reviewer_id having it."""
    return counts.groupBy("city", "n_reviews").agg(F.min("reviewer_id").alias("reviewer_id"))


def distinct_reviewers_estimate(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reviewers per city (HyperLogLog++), exact distinct reviews.

    The two aggregates run separately and meet on city. In one aggregation,
    Spark's rewrite for the exact distinct count would keep a sketch per
    (city, review) pair; apart, each task keeps one sketch per city.
    """
    approx = reviews.groupBy("city").agg(
        F.approx_count_distinct("reviewer_id", rsd).cast("double").alias("approx_reviewers")
    )
    exact = reviews.groupBy("city").agg(F.count_distinct("review_id").alias("n_reviews"))
    # One row per city on each side.
    return approx.join(exact, "city").select("city", "approx_reviewers", "n_reviews")


def neighbourhood_vibe(priced: DataFrame, shares: DataFrame) -> DataFrame:
    """Listings, mean price and review sentiment per (city, neighbourhood) of the current listings.

    ``shares`` has the reviews and positive reviews of each listing. The percentage pools
    all reviews of a neighbourhood. Listings without a neighbourhood are left out; those
    without a usable price still count as listings.
    """
    placed = priced.where(F.col("neighbourhood").isNotNull())
    joined = placed.join(shares.select("listing_id", "n_reviews", "n_positive"), "listing_id", "left")
    sums = joined.groupBy("city", "neighbourhood").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.try_divide(F.sum("price_value").cast("double"), F.count("price_value")).alias("avg_price"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
        F.sum("n_positive").alias("_positive"),
    )
    return sums.withColumn("positive_pct", percent("_positive", "n_reviews")).drop("_positive")


def price_quantiles(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per (city, room type), exact counts."""
    usable = priced.where(F.col("price_value").isNotNull() & F.col("room_type").isNotNull())
    value = F.col("price_value").cast("double")
    return usable.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile_approx(value, 0.5, accuracy).alias("p50"),
        F.percentile_approx(value, 0.9, accuracy).alias("p90"),
    )
