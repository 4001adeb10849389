"""Classifiers by held-out accuracy, markup by exact round trips, on small made-up rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.chat_format import conversation_digests, format_conversations, read_turns
from staylens.llm.host_reputation import host_reputation, judge_urls
from staylens.llm.insult_kernel import fit_insults, score_toxicity, split_words
from staylens.llm.jobs import page_outcomes
from staylens.llm.language_tags import forward_backward, tag_languages
from staylens.llm.page_template import extract_main_text, main_text
from staylens.llm.quality_rules import Bound, score_quality, tree_rules

CONV = "conv_id long, turn long, role string, text string"


def test_conversations_read_back_exactly(spark):
    # Made up: turns that imitate the markup, nulls, ties and repeated rows.
    nasty = ["### user: ", "</turn>\n", "<turn/>", "\\h\\b\\", "", None, "a ### b:\\c", "#", "Ünï\n\n"]
    roles = ["user", "assistant", "a: ### b", None, ""]
    pick = random.Random(1)
    rows = [(c, pick.choice([None, 0, 1, 2]), pick.choice(roles), pick.choice(nasty) or pick.choice(nasty)) for c in range(30) for _ in range(9)]
    rows += [rows[0], (None, 1, "user", "x")]
    made = format_conversations(spark.createDataFrame(rows, CONV).withColumn("rows", F.lit(0)))
    read = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), "segments", "formatted").collect()
    for r in read:
        mine = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, _, role, text in mine]
        assert "".join(s.piece for s in r.segments) == r.formatted
    digests = conversation_digests(made).collect()
    assert {r.conv_id: r.n_turns for r in digests} == {r.conv_id: len(r.turns) for r in read}
    assert format_conversations(spark.createDataFrame([], CONV)).count() == 0


def test_longest_rule_and_host_reputation_decide(spark):
    rows = [(i, f"https://Bad.example.net/p/{i}?q#f", False) for i in range(40)]
    rows += [(100 + i, f"http://good{i % 9}.example.com/p", True) for i in range(60)]
    rows += [(200, None, None), (201, "no scheme", None), (202, "http://new.example.com", None), (203, "x://sub.bad.example.net/free/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean").withColumn("host", F.lit("clash"))
    rules = [("block", "com", "/p"), ("allow", "bad.example.net", "/free/"), ("block", "net", "/free/")]
    found = {r.page_id: r for r in judge_urls(pages, pages.where("good IS NOT NULL"), rules).collect()}
    assert len(found) == len(rows)
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("bad.example.net", "/p/0", None, "block")
    assert (found[100].rule, found[100].verdict) == ("com/p", "block")
    assert (found[203].rule, found[203].verdict) == ("bad.example.net/free/", "allow")
    assert found[202].verdict == "allow" and found[202].path == ""
    assert (found[200].host, found[200].path) == (found[201].host, found[201].path) == ("", "")
    assert host_reputation(spark.createDataFrame([], "host string, good boolean")).count() == 0


def test_neighbours_under_a_two_part_suffix_share_nothing(spark):
    rows = [("a.example.co.uk", False)] * 200 + [("b.other.co.uk", None), ("b.example.co.uk", None)] + [(f"good{i}.uk", True) for i in range(50)]
    found = {r.host: r.mean for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert found["b.example.co.uk"] < found["b.other.co.uk"]
    as_one = {r.host: r.mean for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean"), two_part_suffixes=[]).collect()}
    assert as_one["b.example.co.uk"] == as_one["b.other.co.uk"]


def test_labels_reach_only_the_page_of_their_document(spark):
    urls = ["http://a/en/12", "http://a/en/12/?x=1", "http://a/en/12.html#t", "http://a/en/12-a", "http://a/en/" + "12" * 11, "http://a/en/12/13", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labels = spark.createDataFrame([(12, 1, 0), (121212121212121212, 1, 0)], "doc_id long, quality int, toxic int")
    assert sorted(r.page_id for r in page_outcomes(pages, labels).collect()) == [0, 1, 2]


def test_words_with_combining_marks_are_learnt(spark):
    # Made up from frequent words.
    hindi = "यह एक किताब है और मैं हिंदी में पढ़ता हूँ वह घर पर नहीं है".split()
    english = "this is a book and i read it in english she was not at home".split()
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(words, k=12)), lang) for i in range(120) for words, lang in [((hindi, "hi"), (english, "en"))[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, "किताब में", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in tag_languages(docs, docs.where("doc_id < 60")).collect()}
    assert found[900] == "hi" and all(found[i] == lang for i, _, lang in rows)


def test_forward_backward_matches_all_labelings():
    rng = np.random.default_rng(2)
    lengths, n = np.array([1, 4, 3]), 3
    scores, start, moves = rng.normal(size=(8, n)), rng.normal(size=n), rng.normal(size=(n, n))
    likely, _ = forward_backward(scores, lengths, start, moves)
    begin = 0
    for length in lengths:
        total = np.zeros((length, n))
        for path in np.ndindex(*(n,) * length):
            weight = start[path[0]] + sum(scores[begin + i, s] for i, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
            total[range(length), path] += np.exp(weight)
        assert np.allclose(likely[begin : begin + length], total / total.sum(1, keepdims=True))
        begin += length


# Made up: words of two invented languages.
TONGUES = {"aa": "kato miru sano tike raku hona".split(), "bb": "grosch flemp dwelk stronf plitz krand".split()}


def invented(lang, n, pick):
    return " ".join(pick.choice(TONGUES[lang]) + pick.choice(["", pick.choice(TONGUES[lang])]) for _ in range(n)) + "."


def test_languages_of_mixed_and_odd_texts(spark):
    pick = random.Random(3)
    learn = [(i, invented(lang, 12, pick), lang) for i, lang in enumerate(["aa", "bb"] * 100)] + [(900, None, "aa"), (901, "x", None)]
    docs = [(i, invented(lang, 9, pick), lang) for i, lang in enumerate(["aa", "bb"] * 50)]
    docs += [(500, invented("aa", 30, pick) + invented("bb", 10, pick), "aa"), (501, None, "und"), (502, "12 … 3!", "und"), (503, "", "und"), (504, "kato" * 50_000, "aa")]
    schema = "doc_id long, text string, lang string"
    found = {r.doc_id: r for r in tag_languages(spark.createDataFrame(docs, schema), spark.createDataFrame(learn, schema)).collect()}
    assert [found[i].lang_pred for i, _, _ in docs] == [lang for _, _, lang in docs]
    assert found[500].shares["aa"] == pytest.approx(0.75, abs=0.1) and found[501].score == 0
    untaught = tag_languages(spark.createDataFrame(docs, schema), spark.createDataFrame([], schema)).collect()
    assert {r.lang_pred for r in untaught} == {"und"}


def test_insults_are_found_with_letters_put_in(spark):
    pick = random.Random(4)
    insults = ["blorgface", "snivelrat", "mudgrubber"]  # invented insults

    def text(label):
        words = invented("aa", 25, pick).split()
        for _ in range(3 * label):
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        return " ".join(words)

    texts = [(i % 3 == 0, text(i % 3 == 0)) for i in range(400)]
    model = fit_insults([(int(label), t) for label, t in texts])
    seen = model.word_scores(split_words("blorgface blor.gface blorxgface snivelqrat kato mirusano"))
    assert seen[:4].min() > seen[4:].max()
    rows = [(i, t, int(label)) for i, (label, t) in enumerate(texts)] + [(1000, None, None), (1001, "", None), (1002, "ab " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    found = {r.doc_id: r.score for r in score_toxicity(docs.drop("label"), docs.where("doc_id % 2 = 0")).collect()}
    assert np.mean([(found[i] >= 0.5) == label for i, t, label in rows[1:400:2]]) > 0.97
    assert max(found[1000], found[1001], found[1002]) < 0.5
    one_label = score_toxicity(docs.drop("label"), docs.where("label = 0")).agg(F.max("score")).first()[0]
    assert one_label < 0.5


def test_rules_tell_junk_from_prose(spark):
    pick = random.Random(5)
    rows = []
    for i in range(300):
        prose = " ".join(invented("aa", 8, pick).capitalize() for _ in range(4))
        junk = [prose.upper().replace(" ", "!! "), "kato " * 60, prose.replace(" ", " | ### ")][i % 3]
        rows.append((i, junk if i % 4 == 0 else prose, int(i % 4 != 0)))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, label int").withColumn("lines", F.lit("clash"))
    found = {r.doc_id: r.score for r in score_quality(docs, docs.where("doc_id % 2 = 0 OR doc_id % 7 = 0")).collect()}
    assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= 0.5) == label for i, _, label in rows if i % 2 and i % 7]) > 0.95
    assert {r.score for r in score_quality(docs, docs.where("label = 1")).collect()} == {1.0}


def test_rules_follow_the_paths_of_a_tree():
    printed = "Tree\n  If (feature 0 <= 1.5)\n   Predict: 0.0\n  Else (feature 0 > 1.5)\n   If (feature 1 <= -2.0E-3)\n    Predict: 1.0\n"
    low, high, deep = Bound("a", False, 1.5), Bound("a", True, 1.5), Bound("b", False, -0.002)
    assert tree_rules(printed, ["a", "b"]) == [(low,), (high,), (high, deep)]


# Made up: a page with every kind of text that is not the article's.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var s="</p><p>no";</script></head><body class="has-ads">
<header>Site</header><nav><ul><li>Home</ul></nav><!-- <p>hidden</p> --><div class='cookie-notice'>We use cookies</div>
<div class="with-sidebar"><article><header><h1>Title &amp; more</h1><span>by X</span></header><p>First <b>bo</b>ld&nbsp;text,<br>next  line
<p title="a>b">Se&#99;ond 1 &lt; 2</p><div class="ad">Buy</div><aside>Side</aside><form><input value="x">Mail</form>
<p>%s</p><section id="comments"><article class="comment"><p>Nice!</p></article></section></article></div><footer>&copy; me</footer>"""


def test_main_text_leaves_out_everything_around_the_article():
    assert main_text(PAGE % "End", set()) == "Title & more First bold text, next line Second 1 < 2 End"
    assert main_text("<div>plain<p>a<i>b</i> c</div><div class=sidebar>no</div>tail", set()) == "plain ab c tail"
    assert [main_text(h, set()) for h in (None, "", "<", "<p", "a < b")] == ["", "", "<", "", "a < b"]
    assert main_text("<a href='" * 3000 + "<b>" * 3000 + "x" * 100_000, set()).endswith("x" * 100_000)


def test_texts_in_every_page_of_a_site_are_template(spark):
    html = "<body><div class=x><h2>Read this</h2><p>Story {0}</p><p>Same line</p></div><div class=y>Made with Z</div>"
    rows = [(i, f"http://a.example/{i}", html.format(i if i % 3 else "one")) for i in range(30)]
    rows += [(100, "http://b.example/", html.format(0)), (101, None, None), (102, "http://a.example/x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == "Story 1" and found[3] == "Story one"
    assert found[100] == "Read this Story 0 Same line Made with Z" and found[101] == found[102] == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_copies_of_an_article_keep_their_text(spark):
    # Made up: one article under 25 addresses, with a counter, in elements that no other page has.
    story = "<body><article id=post-7 class='post-7 long'><h1>One title</h1><p>Told once, in as many words as an article has, and copied to many addresses.</p><h6>Seen {0} times</h6>"
    other = "<body><article id=post-1{0}><h1>Title {0}</h1><p>Told by {0}, in other words, and never copied.</p>"
    rows = [(i, f"http://a.example/7?from={i}", story.format(i)) for i in range(25)]
    rows += [(100 + i, f"http://a.example/1{i}", other.format(i)) for i in range(5)]
    rows += [(200 + i, f"http://b.example/7?from={i}", story.format(i)) for i in range(25)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == found[203] == "One title Told once, in as many words as an article has, and copied to many addresses. Seen 3 times"
    assert found[104] == "Title 4 Told by 4, in other words, and never copied."


def test_notices_beside_paragraphs_and_labels_of_items_are_template(spark):
    # Made up: a small site whose notices, above and below the text, and labels have no element of their own.
    item = "<div class=item><p>Says:</p><p>Opinion {0} of reader {1}</p></div>"
    rows = []
    for i in range(8):
        items = "".join(item.format(n, i) for n in range(i % 3 + 1))
        html = f"<article class='post tag-{'ab'[i % 2]}'><p>All rights kept</p><p>Start of {i}</p><p>End of {i}</p>{items}<p>All rights kept</p></article>"
        rows.append((i, f"http://a.example/{i}", html))
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Start of 1 End of 1 Opinion 0 of reader 1 Opinion 1 of reader 1"


@pytest.mark.parametrize("html, text", [
    ("<article><p>Story<section id=comments><header><h3>3 comments</h3></header><p>Nice</section></article>", "Story"),
    ("<article>Story</article><aside><article>Other story</article></aside>", "Story"),
    ("<article>Story</article><section id=comments><article>I agree</article></section>", "Story"),
    ("<article>Story</article><div class=related><article>Other story</article></div>", "Story"),
    ("<p title=it's>One</p><p>Two isn't lost</p>", "One Two isn't lost"),
    ("<div class='content has-sidebar'>Text</div><div class='site-footer'>no</div>", "Text"),
    ("<article><div class='long-form'>Text</div><div class='share-price'>$5</div></article>", "Text $5"),
    ("<form><article><header><h1>Title</h1>by X</header>Text</article></form>", "Title Text"),
    ("<aside><article>Only a teaser</article></aside><p>Text</p>", "Text"),
])
def test_what_counts_as_the_article(html, text):
    # Made up: forms of pages in which names and nesting mislead.
    assert main_text(html, set()) == text


@pytest.mark.parametrize("page", ["<div>" * 60_000 + "</p>" * 60_000, "<!" * 200_000, "<b>" * 60_000 + "</i>" * 60_000, "<p a='" * 60_000, "<script" * 60_000])
def test_time_grows_with_the_page(page):
    start = time.perf_counter()
    main_text(page, set())
    assert time.perf_counter() - start < 10


def test_a_sentence_that_all_articles_quote_is_kept(spark):
    # Made up: twelve articles with one sentence in common, at different places, and a notice at the end.
    rows = []
    for i in range(12):
        texts = [f"Part {n} of story {i}" for n in range(i % 5 + 3)]
        texts.insert(1 + i % 3, "As the saying goes")
        rows.append((i, f"http://a.example/{i}", "<article>" + "".join(f"<p>{t}" for t in [*texts, "All rights kept"]) + "</article>"))
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].count("As the saying goes") == 1 and "rights" not in found[i] for i in range(12))
