"""Approximate queries stay within their stated error against exact brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from staylens.plans import market_jobs as MJ
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_reviewers_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r["city"]: r for r in MJ.distinct_reviewers_estimate(spark, d).collect()}
    reviews = spark.read.parquet(f"{d}/reviews.parquet")
    exact = reviews.groupBy("city").agg(
        F.countDistinct("reviewer_id").alias("r"), F.countDistinct("review_id").alias("n")
    ).collect()
    assert set(got) == {r["city"] for r in exact}
    for r in exact:
        assert abs(got[r["city"]]["approx_reviewers"] - r["r"]) <= 0.05 * r["r"]
        assert got[r["city"]]["n_reviews"] == r["n"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_rank_within_tolerance(spark, folder):
    d = data_dir(folder)
    got = {(r["city"], r["room_type"]): r for r in MJ.price_quantiles_estimate(spark, d).collect()}
    priced = MJ.priced_current_listings(spark.read.parquet(f"{d}/listings.parquet"))
    groups = (
        priced.where(F.col("price_value").isNotNull() & F.col("room_type").isNotNull())
        .groupBy("city", "room_type")
        .agg(F.sort_array(F.collect_list(F.col("price_value").cast("double"))).alias("prices"))
        .collect()
    )
    assert len(groups) == len(got)
    for g in groups:
        prices, row = g["prices"], got[(g["city"], g["room_type"])]
        n = len(prices)
        assert row["n_listings"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == row[col]]
            assert any(abs(rank - target) <= slack for rank in ranks)
