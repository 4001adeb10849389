"""Jobs that run again on late, new or changed data, and texts made to break patterns. All rows are made up."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

from pyspark.sql import functions as F

from staylens.functions.html import anchor_hrefs
from staylens.functions.messages import is_valid_preference, reply_ids
from staylens.functions.text import tokens
from staylens.operators.dumps import review_line_rejects
from staylens.operators.sentiment import classify_reviews
from staylens.plans.account_jobs import batch_name, load_signups
from staylens.plans.catalogue_jobs import merge_scrape_history
from staylens.plans.common import Workspace
from staylens.plans.market_jobs import run_city_price_pivot, run_room_type_price
from staylens.sources import versioned
from staylens.sources.storage import input_stamp
from staylens.sources.tables import SCHEMAS
from staylens.streaming.requests import read_message_stream, start_quarantine

DAY = dt.datetime(2017, 1, 1)


def listing(spark, rows):
    """Rows of (listing id, month, city, price)."""
    full = [(i, DAY + dt.timedelta(days=30 * m), c, "u", f"n{m}", "", 1, "", 0.0, 0.0, "Private room", 1, p, "", "") for i, m, c, p in rows]
    return spark.createDataFrame(full, SCHEMAS["listings"])


def test_a_late_scrape_is_merged_and_counted(spark, scratch):
    root = f"{scratch}/history"
    merge_scrape_history(listing(spark, [(1, 0, "Oslo", "$1"), (1, 2, "Oslo", "$3")]), root)
    late = listing(spark, [(1, 0, "Oslo", "$1"), (1, 1, "Oslo", "$2"), (2, 1, "Oslo", "$9"), (1, 2, "Oslo", "$3")])
    for _ in range(2):
        found = {r.listing_id: (r.price, r.n_scrapes) for r in merge_scrape_history(late, root).collect()}
        assert found == {1: ("$3", 3), 2: ("$9", 1)}


def test_each_signup_batch_is_loaded_once(spark, scratch):
    accounts = f"{scratch}/accounts"
    versioned.write_next(spark.createDataFrame([(1, "Ann", 30, "ann@x.example")], SCHEMAS["accounts"]), accounts)
    for names in (["bob", "ann"], ["bob", "ann"], ["cid", "bob", None]):
        rows = [(DAY, "N", 40, n and f"{n}@x.example") for n in names]
        batch = spark.createDataFrame(rows, SCHEMAS["signups"])
        status = {r.email: r.status for r in load_signups(batch, accounts, batch_name(batch), f"{scratch}/batches").collect()}
    assert status == {"cid@x.example": "USER_INSERTED", "bob@x.example": "DUPLICATE_EMAIL", None: "INVALID"}
    stored = versioned.latest(spark, accounts).collect()
    assert sorted(r.email for r in stored) == ["ann@x.example", "bob@x.example", "cid@x.example"]
    assert len({r.id for r in stored}) == 3


def test_a_message_five_hours_late_is_kept(spark, scratch):
    for n, (offset, hours) in enumerate([(1, 0), (3, 9), (2, 4), (3, 9)]):
        row = [("preferences", 0, offset, DAY + dt.timedelta(hours=hours), "k", "357")]
        spark.createDataFrame(row, SCHEMAS["preference_messages"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_message_stream(spark, f"{scratch}/in")
        start_quarantine(stream, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/checkpoint")
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3]


def test_a_city_without_prices_loses_its_old_ones(spark, scratch):
    ws = Workspace(spark, "unused", root=scratch)
    first = run_room_type_price(listing(spark, [(1, 0, "Oslo", "$10"), (2, 0, "Porto", "$20")]), ws)
    later = listing(spark, [(1, 1, "Oslo", "n/a"), (2, 1, "Porto", "$30")])
    run_room_type_price(later, ws)
    found = {r.city: (r.entire_home_apt, r.private_room, r.shared_room) for r in run_city_price_pivot(later, ws).collect()}
    assert found == {"Oslo": (None, None, None), "Porto": (None, 30.0, None)}
    assert first.count() == 2  # an earlier result can still be read


class Anchors(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.found.append(dict(attrs)["href"])


def test_anchors_agree_with_a_parser(spark):
    pages = [
        '<script>var s="<!--";</script><a href="https://a.example/1">x</a><!-- <a href="no"> -->',
        '<a title="a>b" href="https://a.example/2">', '<a title="see href=https://fake.example" href="https://a.example/3">',
        "<A class=x HREF='https://a.example/?a=1&#38;b=2&amp;c=3'>", '<a data-href="no" href = https://a.example/4 >', "<abbr href='no'><a>",
    ]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").select("i", anchor_hrefs("html").alias("found"))
    for r in rows.collect():
        assert r.found == Anchors(pages[r.i]).found


def test_long_and_odd_values_do_not_stop_a_job(spark):
    rows = [(0, "a." * 100_000 + "a"), (1, "List(" + "1, " * 50_000 + "2)"), (2, "[99999999999999999999]"), (3, "357\n"), (4, "357"), (5, "[1,2]")]
    df = spark.createDataFrame(rows, "i int, v string")
    found = df.select("i", F.size(tokens("v")).alias("n"), reply_ids("v").alias("ids"), is_valid_preference(F.lit("k"), "v").alias("ok")).collect()
    found = {r.i: r for r in found}
    assert found[0].n == 1 and len(found[1].ids) == 50_001 and found[2].ids is None and found[5].ids == [1, 2]
    assert [found[i].ok for i in (3, 4)] == [False, True]


def test_review_lines_are_rejected_with_reasons(spark):
    good = "1\t2\t2017-02-28\t3\tAnn\tnice"
    lines = [good, " 1 \t2\t 2017-02-28\t3\t\t", "x\t2\t2017-02-30\t3\tA\tb", "x\t2\t2017-02-30\t3\tA\tb", good + "\t", "1\t99999999999999999999\t2017-2-1\t\tA\tb", ""]
    found = review_line_rejects(spark.createDataFrame([("Oslo", x) for x in lines], "city string, line string")).collect()
    assert sorted((lines.index(r.line), r.reason, r.n_rows) for r in found) == [
        (2, "date", 2), (2, "listing_id", 2), (4, "fields", 1), (5, "date", 1), (5, "review_id", 1), (5, "reviewer_id", 1), (6, "fields", 1),
    ]


def test_changed_training_files_get_a_new_model(spark, scratch):
    def stamp():
        return input_stamp(spark.read.parquet(f"{scratch}/t"))

    spark.range(3).write.parquet(f"{scratch}/t")
    first = stamp()
    assert first == stamp()
    spark.range(1).write.mode("append").parquet(f"{scratch}/t")
    assert first != stamp()


def test_the_only_label_learnt_wins(spark):
    model = spark.createDataFrame([("nice", 1.0, -0.5, None)], "term string, idf double, lw_pos double, lw_neg double")
    rows = [(1, 1, DAY.date(), 1, "A", "nice", "Oslo"), (1, 2, DAY.date(), 1, "A", "unknown", "Oslo")]
    found = classify_reviews(spark.createDataFrame(rows, SCHEMAS["reviews"]), model).collect()
    assert {r.review_id: r.label for r in found} == {1: 1, 2: 0}
