"""Exports round-trip: JSON written for charts and cards parses back to the stored results."""

from __future__ import annotations

import json
import os

from staylens.plans import market_jobs as MJ
from staylens.plans import messaging_jobs as GJ
from staylens.plans.common import Workspace
from staylens.sources import text as T
from staylens.sources.metrics_store import pivot_city_metric
from tests.conftest import data_dir


def test_dashboard_maps_match_metrics_and_export(spark):
    d = data_dir("odd")
    result = {(r["city"], r["metric"]): r["values"] for r in MJ.dashboard_export_job(spark, d).collect()}
    rooms = {(r["city"], r["room_type"]): r["avg_price"] for r in MJ.room_type_price_job(spark, d).collect()}
    occupancy = {(r["city"], r["month_label"]): r["occupancy_pct"] for r in MJ.occupancy_trend_job(spark, d).collect()}
    cities = {r["city"] for r in spark.read.parquet(f"{d}/listings.parquet").select("city").distinct().collect()}
    for city in cities:
        values = result[(city, "room_type_price")]
        assert set(values) == set(MJ.ROOM_TYPE_LABELS)
        for label, v in values.items():
            assert v == rooms.get((city, label))
        assert set(result[(city, "bedroom_price")]) == set(MJ.BEDROOM_LABELS)
    for (city, metric), values in result.items():
        if metric == "occupancy":
            assert all(v == occupancy.get((city, m)) for m, v in values.items())
    exported = spark.read.json(Workspace(spark, d).path("exports", "dashboard")).collect()
    assert len(exported) == len(result)
    for row in exported:
        parsed = json.loads(row["json"])
        assert parsed == {k: v for k, v in result[(row["city"], row["metric"])].items()}


def test_card_export_round_trips(spark):
    d = data_dir("sf0.001")
    cards = GJ.recommendation_cards_job(spark, d)
    stored = {}
    for r in cards.collect():
        stored.setdefault((r["partition"], r["offset"]), []).append((r["rank"], r["listing_id"]))
    exported = spark.read.json(Workspace(spark, d).path("exports", "cards")).collect()
    assert len(exported) == len(stored)
    for row in exported:
        parsed = [(c["rank"], c["listing_id"]) for c in json.loads(row["json"])]
        assert parsed == sorted(stored[(row["partition"], row["offset"])])


def test_read_cities_tags_each_input(spark, scratch):
    paths = {}
    for city in ("Oslo", "Porto"):
        path = os.path.join(scratch, f"{city}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write("listing_id,date,available,price\n1,2017-01-01,t,\n")
        paths[city] = path
    df = T.read_cities(spark, paths, T.read_calendar)
    assert sorted(r["city"] for r in df.collect()) == ["Oslo", "Porto"]


def test_pivot_city_metric_fixed_labels(spark):
    rows = spark.createDataFrame(
        [("Oslo", "one", 1.0), ("Oslo", "two", 2.0), ("Rome", "one", 3.0), ("Rome", "other", 9.0)],
        "city string, label string, value double",
    )
    got = {r["city"]: r.asDict() for r in pivot_city_metric(rows, ["one", "two", "three"]).collect()}
    assert got["Oslo"] == {"city": "Oslo", "one": 1.0, "two": 2.0, "three": None}
    assert got["Rome"] == {"city": "Rome", "one": 3.0, "two": None, "three": None}
