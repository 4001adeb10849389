"""Dashboard refresh and held-out evaluation on small made-up rows."""

from __future__ import annotations

import datetime as dt

from staylens.operators.sentiment import held_out_confusion
from staylens.plans.refresh_jobs import LISTING_FIELDS, add_listings
from staylens.sources.tables import SCHEMAS


def listing(i, day, price, city="Rome"):
    row = dict.fromkeys(LISTING_FIELDS)
    row |= {"listing_id": i, "scraped_at": dt.datetime(2020, 1, day), "price": price, "city": city}
    return tuple(row.values())


def test_order_and_repeats_of_dumps_change_nothing(spark):
    known = spark.createDataFrame([listing(1, 1, "$5"), listing(2, 1, None)], SCHEMAS["listings"])
    new = spark.createDataFrame([listing(1, 1, "$7"), listing(1, 2, "$6"), listing(2, 1, "$1")], SCHEMAS["listings"])
    once = sorted(add_listings(known, new).select("listing_id", "scraped_at", "price").collect())
    assert [r.price for r in once] == ["$7", "$6", "$1"]
    for again in (add_listings(new, known), add_listings(add_listings(known, new), new)):
        assert sorted(again.select("listing_id", "scraped_at", "price").collect()) == once


def confusion(spark, rows):
    return {(r.label, r.predicted): r.n_docs for r in held_out_confusion(spark.createDataFrame(rows, "label int, text string")).collect()}


def test_words_that_reveal_the_label(spark):
    rows = [(label, f"{word} stay " + "x" * n) for n in range(20) for label, word in ((1, "lovely"), (0, "dirty!"))]
    odd = [(None, "lovely"), (2, "dirty"), (1, None), (1, ""), (0, "??")]
    # Texts without known words are called negative.
    assert confusion(spark, rows + odd) == {(0, 0): 21, (0, 1): 0, (1, 0): 1, (1, 1): 20}


def test_text_is_not_judged_by_its_own_copies(spark):
    # All copies share a fold, so the other folds know neither word.
    assert confusion(spark, [(1, "wonderful")] * 6 + [(0, "dreadful")] * 6) == {(0, 0): 6, (0, 1): 0, (1, 0): 6, (1, 1): 0}


def test_one_label_and_no_rows(spark):
    # Two words, since one that is in every text is not learnt.
    rows = [(1, f"{word} room " + "y" * n) for n in range(10) for word in ("good", "nice")]
    assert confusion(spark, rows) == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 20}
    assert set(confusion(spark, []).values()) == {0}
