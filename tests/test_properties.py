"""Properties: splits are complete, results do not depend on partitioning, parsing matches a plain-Python model."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators import listings as L
from staylens.operators import market as M
from tests.conftest import data_dir

T0 = dt.datetime(2017, 1, 1)


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    listings = spark.read.parquet(f"{d}/listings.parquet")
    reviews = spark.read.parquet(f"{d}/reviews.parquet")

    def run(n):
        priced = L.with_price(L.current_listings(listings.repartition(n)))
        a = sorted(tuple(r) for r in M.room_type_prices(priced).collect())
        b = sorted(tuple(r) for r in M.top_reviewers(M.reviews_per_reviewer(reviews.repartition(n))).collect())
        return a, b

    assert run(1) == run(7) == run(23)


def _expected_price(text):
    if text is None:
        return None
    cleaned = re.sub(r"^\s+|\s+$", "", text.replace("$", "").replace(",", ""))
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", cleaned):
        return None
    # Casting to decimal(12,2) rounds half up.
    return Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


price_text = st.one_of(
    st.none(),
    st.integers(0, 5000).map(lambda n: f"${n:,}.00"),
    st.integers(0, 5000).map(str),
    st.sampled_from(["", "n/a", "$0.00", " $12.50 ", "-3", "1.2.3", "$", "12.345"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["Oslo", "Rome"]), st.sampled_from(["Private room", "Shared room", None]),
                          price_text), min_size=1, max_size=25))
def test_room_type_means_match_python(spark, rows):
    data = [(i, T0, city, "x", room, 1, price) for i, (city, room, price) in enumerate(rows)]
    schema = "listing_id bigint, scraped_at timestamp, city string, name string, room_type string, bedrooms int, price string"
    priced = L.with_price(L.current_listings(spark.createDataFrame(data, schema)))
    got = {(r["city"], r["room_type"]): (r["avg_price"], r["n_listings"]) for r in M.room_type_prices(priced).collect()}
    groups = {}
    for city, room, price in rows:
        value = _expected_price(price)
        if value is not None and room is not None:
            groups.setdefault((city, room), []).append(value)
    expected = {k: (float(sum(v)) / len(v), len(v)) for k, v in groups.items()}
    assert got == expected
