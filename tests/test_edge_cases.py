"""Edge cases of each operator on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.functions.messages import is_valid_preference, reply_ids, request_problem
from staylens.functions.html import anchor_hrefs
from staylens.functions.prices import parse_price, percent
from staylens.operators import accounts as A
from staylens.operators import links as LK
from staylens.operators import listings as L
from staylens.operators import market as M
from staylens.operators import messages as MSG
from staylens.operators import routing as RT
from staylens.operators import sentiment as S

T0 = dt.datetime(2017, 1, 1)


def _listings(spark, rows):
    schema = "listing_id bigint, scraped_at timestamp, city string, name string, room_type string, bedrooms int, price string"
    return spark.createDataFrame(rows, schema)


def test_price_parsing(spark):
    values = ["$85.00", "$1,250.00", " $50 ", "85", "n/a", "", None, "$0.00", "-5", "1.2.3", "$ 7.50", "99999999999", "12.345"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(parse_price("p").cast("double")).collect()]
    assert got == [85.0, 1250.0, 50.0, 85.0, None, None, None, 0.0, None, None, 7.5, 99999999999.0, 12.345]
    compat = [r[0] for r in df.select(parse_price("p", compat=True).cast("double")).collect()]
    assert compat[1] is None and compat[0] == 85.0


def test_room_type_mean_keeps_names_with_price_and_thousands(spark):
    rows = [
        (1, T0, "Oslo", "Room A", "Private room", 1, "$50.00"),
        (2, T0, "Oslo", "Room B", "Private room", 1, "$100.00"),
        (3, T0, "Oslo", "Room C", "Private room", 1, "$1,250.00"),
        (4, T0, "Oslo", "great price", "Private room", 1, "$200.00"),
    ]
    priced = L.with_price(L.current_listings(_listings(spark, rows)))
    row = M.room_type_prices(priced).collect()[0]
    assert row["avg_price"] == 400.0 and row["n_listings"] == 4
    # The legacy job dropped lines mentioning 'price' and could not parse '$1,250.00'.
    compat = L.with_price(
        L.current_listings(_listings(spark, rows)).where(~F.col("name").contains("price")), compat=True
    )
    assert M.room_type_prices(compat).collect()[0]["avg_price"] == 75.0


def test_latest_scrape_wins_and_copies_count_once(spark):
    rows = [
        (1, T0, "Oslo", "old", "Private room", 1, "$50.00"),
        (1, T0 + dt.timedelta(days=30), "Oslo", "new", "Private room", 1, "$70.00"),
        (1, T0 + dt.timedelta(days=30), "Oslo", "new", "Private room", 1, "$70.00"),
    ]
    cur = L.current_listings(_listings(spark, rows)).collect()
    assert len(cur) == 1 and cur[0]["name"] == "new"


def test_bedroom_buckets_pool_and_compat(spark):
    rows = [(i, T0, "Oslo", "x", "Private room", b, p) for i, (b, p) in enumerate(
        [(0, "$60"), (1, "$80"), (4, "$200"), (4, "$300"), (6, "$700"), (None, "$90")]
    )]
    priced = L.with_price(L.current_listings(_listings(spark, rows)))
    got = {r["bucket"]: r["avg_price"] for r in M.bedroom_prices(priced).collect()}
    assert got == {"one": 80.0, "fourPlus": 315.0}
    compat = {r["bucket"]: r["avg_price"] for r in M.bedroom_prices(priced, compat=True).collect()}
    assert compat == {"one": 80.0, "fourPlus": 700.0}


def test_occupancy_pools_years_and_rejects(spark):
    rows = [
        (1, dt.date(2016, 1, 5), "t", None, "Oslo"),
        (1, dt.date(2016, 1, 6), "f", None, "Oslo"),
        (1, dt.date(2017, 1, 5), "f", None, "Oslo"),
        (1, dt.date(2017, 1, 6), "f", None, "Oslo"),
        (1, dt.date(2017, 1, 7), "t", "$1,250.00", "Oslo"),
        (1, dt.date(2017, 1, 7), "t", "$1,250.00", "Oslo"),
        (1, None, "t", None, "Oslo"),
        (1, dt.date(2017, 1, 8), None, None, "Oslo"),
        (1, dt.date(2017, 1, 9), "true", None, "Oslo"),
    ]
    cal = spark.createDataFrame(rows, "listing_id bigint, date date, available string, price string, city string")
    row = M.monthly_occupancy(cal).collect()[0]
    assert (row["month"], row["month_label"], row["n_days"]) == (1, "Jan", 6)
    assert row["available_pct"] == pytest.approx(100 * 2 / 6)
    assert row["available_pct"] + row["occupancy_pct"] == pytest.approx(100.0)
    rejects = {(r["reason"], r["n_rows"]) for r in M.calendar_rejects(cal).collect()}
    assert rejects == {("date", 1), ("available", 1)}


def test_percent_float_compat(spark):
    df = spark.createDataFrame([(2, 3)], "a long, b long")
    row = df.select(percent("a", "b").alias("d"), percent("a", "b", compat=True).alias("c")).first()
    assert row["d"] == pytest.approx(66.666667, abs=1e-6)
    assert row["c"] == 66.66667175292969


def test_top_reviewers_and_reviewer_per_count(spark):
    counts = spark.createDataFrame(
        [("Oslo", 1, 3), ("Oslo", 2, 3), ("Oslo", 3, 2), ("Oslo", 4, 1)],
        "city string, reviewer_id bigint, n_reviews bigint",
    )
    top = [r["reviewer_id"] for r in M.top_reviewers(counts, 2).orderBy("rank").collect()]
    assert top == [1, 2]
    per_count = sorted(r["reviewer_id"] for r in M.reviewer_per_count(counts).collect())
    assert per_count == [1, 3, 4]


def test_reviews_counted_once_per_review(spark):
    reviews = spark.createDataFrame(
        [("Oslo", 9, 100), ("Oslo", 9, 100), ("Oslo", 9, 101), ("Rome", 9, 102)],
        "city string, reviewer_id bigint, review_id bigint",
    )
    got = {(r["city"], r["n_reviews"]) for r in M.reviews_per_reviewer(reviews).collect()}
    assert got == {("Oslo", 2), ("Rome", 1)}


def test_price_histogram_same_price_forms(spark):
    rows = [(i, T0, "Oslo", "x", "Private room", 1, p) for i, p in enumerate(["$50.00", "$50.00", "$50", "n/a"])]
    hist = M.price_histogram(L.with_price(L.current_listings(_listings(spark, rows)))).collect()
    assert [(float(r["price"]), r["n_listings"]) for r in hist] == [(50.0, 3)]


def test_naive_bayes_classifies_and_breaks_ties_to_zero(spark):
    labelled = spark.createDataFrame(
        [(1, "great clean"), (0, "dirty noisy"), (1, "great clean"), (0, "dirty noisy")], "label int, text string"
    )
    docs = S.training_documents(labelled)
    tf = S.term_counts(docs, ["doc_id", "label"], "text")
    vocab = S.build_vocabulary(tf, 4)
    weights = S.train_naive_bayes(S.tfidf(tf, vocab).select("label", "term", "weight"), vocab, [0, 1])
    reviews = spark.createDataFrame(
        [(1, 10, "Great!"), (2, 10, "dirty"), (3, 10, "zzz"), (4, 10, ""), (5, 10, None)],
        "review_id bigint, listing_id bigint, comments string",
    )
    labels = {r["review_id"]: r["label"] for r in S.classify_reviews(reviews, S.model_terms(vocab, weights)).collect()}
    assert labels == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    # Each label's weights are a distribution over the vocabulary: exp(log_weight) sums to 1.
    sums = weights.groupBy("label").agg(F.sum(F.exp("log_weight")).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_preferences_go_to_their_own_seed(spark):
    req = spark.createDataFrame([(0, 1, "k", T0, "357")], "partition int, offset bigint, key string, ts timestamp, value string")
    seeds = spark.createDataFrame([(1, 11), (2, 22), (3, 33)], "slot int, listing_id bigint")
    prefs = MSG.decode_preferences(req)
    got = sorted((r["listing_id"], r["rating"]) for r in MSG.preference_ratings(prefs, seeds).collect())
    assert got == [(11, 3.0), (22, 5.0), (33, 7.0)]
    compat = sorted((r["listing_id"], r["rating"]) for r in MSG.preference_ratings(prefs, seeds, compat=True).collect())
    assert compat == [(11, 3.0), (22, 3.0), (33, 3.0)]


def test_bad_preferences_are_rejected(spark):
    values = ["35", "3579", "3a7", "307", None, " 357", "０１２", "357"]
    df = spark.createDataFrame([("k", v) for v in values] + [(None, "357")], "key string, value string")
    got = [r[0] for r in df.select(is_valid_preference("key", "value")).collect()]
    assert got == [False] * 7 + [True, False]
    reasons = [r[0] for r in df.select(request_problem("key", "value")).collect()]
    assert reasons[-1] == "null_key" and reasons[4] == "null_value" and reasons[0] == "bad_value"


def test_cards_need_catalogue_entry_and_long_thumbnail(spark):
    ranked = spark.createDataFrame(
        [(0, 1, "k", 1, 10), (0, 1, "k", 2, 20), (0, 1, "k", 3, 30)],
        "partition int, offset bigint, key string, rank int, listing_id bigint",
    )
    catalogue = spark.createDataFrame(
        [(10, "A", "abcdef", "u10"), (20, "B", "abcde", "u20")],
        "listing_id bigint, name string, thumbnail_url string, listing_url string",
    )
    cards = MSG.reply_cards(ranked, catalogue).collect()
    assert [(r["listing_id"], r["rank"]) for r in cards] == [(10, 1)]


def test_reply_formats(spark):
    values = ["List(1, 2, 2)", "[3,4]", "List()", "[]", None, "garbage", " [ 5 , 6 ] "]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(reply_ids("value")).collect()] == [
        [1, 2, 2], [3, 4], [], [], None, None, [5, 6],
    ]


def test_routing_newest_request_wins_and_first_reply_consumes(spark):
    schema = "topic string, partition int, offset bigint, ts timestamp, key string, value string"
    requests = spark.createDataFrame(
        [("preferences", 0, 1, T0, "k", "111"), ("preferences", 0, 2, T0 + dt.timedelta(seconds=1), "k", "222")], schema
    )
    replies = spark.createDataFrame(
        [("recommendations", 0, 7, T0 + dt.timedelta(seconds=2), "k", "a"),
         ("recommendations", 0, 8, T0 + dt.timedelta(seconds=3), "k", "b")], schema
    )
    events = RT.routing_events(requests, replies)
    routed = RT.route_replies(events).collect()
    assert [(r["request_offset"], r["reply_offset"], r["value"]) for r in routed] == [(2, 7, "a")]
    assert RT.pending_requests(events).count() == 0


def test_routing_across_time_buckets(spark):
    schema = "topic string, partition int, offset bigint, ts timestamp, key string, value string"
    requests = spark.createDataFrame([("p", 0, 1, T0, "k", "111")], schema)
    replies = spark.createDataFrame([("r", 0, 9, T0 + dt.timedelta(hours=5), "k", "late")], schema)
    routed = RT.route_replies(RT.routing_events(requests, replies), bucket_seconds=3600).collect()
    assert [(r["request_offset"], r["reply_offset"]) for r in routed] == [(1, 9)]


def test_account_validation_ages(spark):
    df = spark.createDataFrame([(T0, "Ann", a, "a@x") for a in (17, 18, 99, 100)] + [(T0, "   ", 30, " ")],
                               "submitted_at timestamp, name string, age int, email string")
    errors = [r["errors"] for r in A.validate_accounts(df).collect()]
    assert errors == [["age"], [], [], ["age"], ["name", "email"]]


def test_account_statuses(spark):
    accounts = spark.createDataFrame([(1, "X", 30, "x@mail")], "id bigint, name string, age int, email string")
    staged = spark.createDataFrame(
        [(0, T0, "A", 30, " X@MAIL"), (1, T0 + dt.timedelta(1), "B", 30, "y@mail"), (2, T0 + dt.timedelta(2), "C", 30, "y@mail")],
        "row_id bigint, submitted_at timestamp, name string, age int, email string",
    )
    got = [r["status"] for r in A.signup_statuses(staged, accounts).orderBy("row_id").collect()]
    assert got == ["DUPLICATE_EMAIL", "USER_INSERTED", "DUPLICATE_EMAIL"]


def test_links_and_manifest(spark):
    # A made-up portal page with links in several markup styles.
    html = (
        '<a href="https://data.example.com/a/listings.csv.gz">x</a>'
        '<a href="/reviews.csv">rel</a>'
        "<A HREF='https://data.example.com/about'>about</A>"
        '<!-- <a href="https://hidden.example.com/calendar.csv">x</a> -->'
        '<script>var s = \'<a href="https://script.example.com/listings.csv">\';</script>'
        '<a class=x href=https://u.example.com/reviews.csv?a=1&amp;b=2>u</a>'
        '<abbr href="https://no.example.com/listings.csv">n</abbr>'
        '<a href="htp:/broken listings.csv">b</a>'
    )
    pages = spark.createDataFrame(
        [(1, "text/html; charset=utf-8", html), (2, "application/pdf", html), (3, None, html)],
        "page_id bigint, content_type string, html string",
    )
    links = LK.page_links(pages).orderBy("link_no").collect()
    assert [(r["link_no"], r["url"]) for r in links] == [
        (1, "https://data.example.com/a/listings.csv.gz"),
        (2, "https://data.example.com/about"),
        (3, "https://u.example.com/reviews.csv?a=1&b=2"),
    ]
    manifest = LK.dataset_manifest(LK.dataset_links(LK.page_links(pages)), 7).orderBy("link_no").collect()
    assert [(r["dataset"], r["target"]) for r in manifest] == [
        ("listings", "listings/7listings.csv.gz"),
        ("reviews", "reviews/7reviews.csv?a=1&b=2"),
    ]


def test_cast_or_reject_splits_rows(spark):
    from staylens.operators.cleaning import cast_or_reject

    df = spark.createDataFrame([("1", "2016-01-02"), ("x", "2016-01-03"), ("3", None)], "id string, day string")
    good, bad = cast_or_reject(df, {"id": "bigint", "day": "date"})
    assert sorted(r["id"] for r in good.collect()) == [1, 3]
    assert [r["reasons"] for r in bad.collect()] == [["id"]]
    assert good.count() + bad.count() == df.count()


def test_raw_price_histogram_compat(spark):
    rows = [(i, T0, "Oslo", "x", "Private room", 1, p) for i, p in enumerate(["$50.00", "$50.00", "$50"])]
    hist = M.price_histogram(L.with_price(L.current_listings(_listings(spark, rows))), compat=True).collect()
    assert sorted(r["n_listings"] for r in hist) == [1, 2]


def test_vocabulary_document_frequency_cut_is_exact(spark):
    # 100 made-up documents: 'common' is in 99 of them (exactly 0.99·N), 'every' in all 100.
    rows = [(1, ("common " if i < 99 else "") + "every word" + str(i % 2)) for i in range(100)]
    docs = S.training_documents(spark.createDataFrame(rows, "label int, text string"))
    vocab = {r["term"] for r in S.build_vocabulary(S.term_counts(docs, ["doc_id"], "text"), 100).collect()}
    assert "common" in vocab and "every" not in vocab


def test_with_month_from_date_and_text(spark):
    from staylens.functions.dates import with_month

    df = spark.createDataFrame([("2017-01-07", dt.date(2016, 12, 1)), ("bad", None)], "t string, d date")
    got = [(r["month"], r["month_label"]) for r in with_month(df, "t").collect()]
    assert got == [(1, "Jan"), (None, None)]
    assert [r["month_label"] for r in with_month(df, "d").collect()] == ["Dec", None]


@pytest.mark.parametrize("html, found", [
    ("<a href='u1'>x</a><!-- <a href='u2'>", ["u1"]),
    ("<script>'<a href=u1>'</script ><a href=u2><script><a href=u3>", ["u2"]),
    ("<p title='<!--'><a href='u1' title=\"<a href='u2'>\">", ["u1"]),
    ("<p title=it's><a href=it's><a href='u2'>", ["it's", "u2"]),
    ("<a href='a&#x2F;b&#47;c&amp;d=1&copy=2&eacute;&#233;&amp;lt;'>", ["a/b/c&d=1&copy=2éé&lt;"]),
    ("<a href=''><a href><abbr href=u1><a\nhref = \"u2\" href=u3><a", ["", "u2"]),
    ("<a " + "x=1 " * 3000 + "href=u1>" + "<!" * 30000 + "<a href=u2", ["u1", "u2"]),
    (None, None),
])
def test_anchors_of_broken_pages(spark, html, found):
    assert spark.createDataFrame([(html,)], "html string").select(anchor_hrefs("html")).first()[0] == found
