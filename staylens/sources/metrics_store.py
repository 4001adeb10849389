"""The long city-metrics table: one value per (metric, city, label).

Stored as Parquet partitioned by metric and city. Writing a metric replaces
exactly the (metric, city) partitions present in the new rows (dynamic
partition overwrite), so other metrics and cities stay untouched and no stale
label of an older run survives. Reads prune partitions by metric and city.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS_SCHEMA = "label string, value double, metric string, city string"


def as_metric(df: DataFrame, metric: str, label: str, value: str) -> DataFrame:
    """Reshape a per-city result into metric rows (metric, city, label, value)."""
    return df.select(
        F.lit(metric).alias("metric"),
        F.col("city"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def _markers(metric: str, cities: DataFrame) -> DataFrame:
    return cities.select("city").distinct().select(
        F.lit(metric).alias("metric"), "city", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("value")
    )


def write_city_metric(
    metric_rows: DataFrame, path: str, metric: str | None = None, cities: DataFrame | None = None
) -> None:
    """Replace the (metric, city) partitions of ``metric_rows`` in the table at ``path``.

    With ``cities``, all of them are replaced for ``metric``: each gets a marker row without a label, which readers leave out, so a city
    that has no value any more loses the values of earlier runs.
    """
    rows = metric_rows.select("metric", "city", "label", "value")
    if cities is not None:
        rows = rows.unionByName(_markers(metric, cities))
    (
        rows
        .repartition("metric", "city")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("metric", "city")
        .parquet(path)
    )


def read_city_metrics(
    spark: SparkSession,
    path: str,
    metrics: Iterable[str] | None = None,
    cities: Iterable[str] | None = None,
) -> DataFrame:
    """Read the metrics table, pruned to the given metrics and cities."""
    df = spark.read.schema(METRICS_SCHEMA).parquet(path).where("label IS NOT NULL")
    if metrics is not None:
        df = df.where(F.col("metric").isin(list(metrics)))
    if cities is not None:
        df = df.where(F.col("city").isin(list(cities)))
    return df.select("metric", "city", "label", "value")


def pivot_city_metric(metric_rows: DataFrame, labels: list[str]) -> DataFrame:
    """One row per city with one column per fixed label (null where a label is missing)."""
    return (
        metric_rows.where(F.col("label").isin(labels))
        .groupBy("city")
        .pivot("label", labels)
        .agg(F.max("value"))
    )
