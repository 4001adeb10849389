"""Main text of crawled pages, told apart from their site's template.

Pages of one host are compared token by token: elements by their path of tags, and
blocks of text within them. Tokens with the same number of occurrences on every page
form an equivalence class. The class of the page itself is the outermost template;
classes of elements that repeat, or that only some pages have, are templates nested in
it. A text in the class of any element belongs to that element's template: a label, a
notice, a slogan. What is left are slots. The main text are the slots of the article that lie in no menu, header,
footer, sidebar, notice, advert, form or comment.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from staylens.llm.arrow import text_parts
from staylens.llm.common import stored
from staylens.llm.host_reputation import url_host

# A comment, an element whose content is no markup, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noscript|template|svg|select)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    # Quotes open a value only behind an equals sign.
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
DIGIT = re.compile(r"\d")

# Elements inside a line of text: they end no block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are no main text; a form may still hold the whole page.
ASIDE_TAGS = set("nav header footer aside form button menu dialog".split())
# Names (of a class, id or role) that mark an element as no main text, alone or together.
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer form gdpr header login menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted promotion recommended related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only say where or what kind of box such an element is.
PLACE_WORDS = set(
    "area bar block bottom box button container content global group inner item items left link links list main outer "
    "page panel primary right secondary section site slot text top wrap wrapper".split()
)
COMMENT_WORDS = {"comment", "comments", "reply", "replies", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

NOT_ASIDE, MAYBE_ASIDE, ASIDE = 0, 1, 2

Block = tuple[int, str, int, bool]


def marks_aside(name: str) -> bool:
    """True for names such as ``sidebar``, ``site-footer`` and ``cookie-notice``, not for ``has-sidebar`` or ``long-form``."""
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return bool(words & ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


class PageReader:
    """Reads a page's elements and blocks of text in one pass, without building a tree."""

    def __init__(self, html: str):
        # Open elements: tag, path of tags, path of tags and classes, whether their text is aside, whether they are in an article.
        self.open: list[tuple[str, int, int, int, bool]] = [("", 0, 0, NOT_ASIDE, False)]
        self.open_tags: Counter[str] = Counter()
        self.elements: Counter[int] = Counter({0: 1})  # by either path; 0 is the page itself
        self.blocks: list[Block] = []  # path, text, aside, in an article
        self.has_article = False
        self._pieces: list[str] = []
        self._block = self.open[0]
        end = 0
        for found in MARKUP.finditer(html):
            self._text(html[end : found.start()])
            end = found.end()
            if found[3]:
                self._tag(found[3].lower(), bool(found[2]), found[4])
        self._text(html[end:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if not raw:
            return
        now = self.open[-1]
        if now[3:] != self._block[3:]:
            self._end_block()
        if not self._pieces:
            self._block = now
        self._pieces.append(raw)

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join(unescape("".join(self._pieces)).split())
            if text:
                self.blocks.append((self._block[1], text, *self._block[3:]))
            self._pieces = []

    def _close(self, at: int) -> None:
        """Close the element at ``at`` and all inside it."""
        self.open_tags.subtract(element[0] for element in self.open[at:])
        del self.open[at:]

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if closing:
            for at in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
                if self.open[at][0] == tag:
                    self._close(at)
                    break
                if tag in INLINE and self.open[at][0] not in INLINE:
                    break
            return
        if tag in VOID:
            return
        if tag in ("p", "li"):  # a new paragraph or list item ends an open one
            for at in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
                if self.open[at][0] == tag:
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE and self.open[at][0] != "p":
                    break
        named = [(m[0].lower(), "".join(m[1:]).lower()) for m in NAMES.findall(attributes)] if attributes else []
        names = {name for _, value in named for name in value.split()}
        of_comments = bool({w for name in names if marks_aside(name) for w in re.split(r"[^a-z]+", name)} & COMMENT_WORDS)
        _, path, named_path, aside, in_article = self.open[-1]
        if tag in ("article", "main") and not of_comments:
            # The page's article may stand in a box that is named like one set aside, a teaser beside it does not count.
            if aside == MAYBE_ASIDE and not self.has_article:
                aside = NOT_ASIDE
            if not aside:
                self.has_article = in_article = True
        elif in_article and tag in HEADINGS and self.open[-1][0] == "header":
            aside = self.open[-2][3]  # the article's own title
        elif tag not in ("html", "body"):
            if of_comments or tag in ASIDE_TAGS - {"form"}:
                aside = ASIDE
            elif not aside and (tag == "form" or any(map(marks_aside, names))):
                aside = MAYBE_ASIDE
        # Ids and numbered classes name one page's element, so they are no part of the path.
        kinds = " ".join(w for name, value in named if name != "id" for w in value.split() if not DIGIT.search(w))
        path = crc32(f"/{tag}".encode("utf-8", "replace"), path)
        named_path = crc32(f"/{tag}{kinds and '.' + kinds}".encode("utf-8", "replace"), named_path)
        if not aside:
            self.elements.update({path, named_path})
        self.open.append((tag, path, named_path, aside, in_article))
        self.open_tags[tag] += 1


def token_of(path: int, text: str) -> int:
    """A number for a text within an element."""
    return path << 31 ^ xxh32_intdigest(text.encode("utf-8", "replace"))


def main_blocks(page: PageReader) -> list[tuple[int, str]]:
    """Path and text of the blocks that lie in no element set aside, and in an article if the page has one."""
    return [(path, text) for path, text, aside, in_article in page.blocks if not aside and in_article >= page.has_article]


def content_mark(texts: list[str]) -> int:
    """A number for what a page says: equal for copies of a page, even if a date or a counter in them differs.

    Only texts of at least a fifth of the longest one's length count.
    """
    longest = max(map(len, texts), default=0)
    mark = 0
    for text in {t for t in texts if 5 * len(t) >= longest}:
        mark ^= xxh64_intdigest(text.encode("utf-8", "replace"))
    return mark >> 1


def main_text(html: str | None, template: set[int]) -> str:
    """The main text of a page: blocks joined by one space."""
    return " ".join(text for path, text in main_blocks(PageReader(html or "")) if token_of(path, text) not in template)


TOKEN_COLUMNS = ["host", "page", "content", "is_text", "token", "times", "first", "last"]


def count_tokens(pages: DataFrame) -> DataFrame:
    """Occurrences on each page, in ``TOKEN_COLUMNS``.

    ``first`` and ``last`` are a text's place among the page's texts, from the start and from the end.

    An element's token is its path, 0 for the page itself. ``content`` is the page's ``content_mark``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "html"):
                rows = []
                for host, page, html in zip(*(part[c].to_pylist() for c in ("host", "page", "html"))):
                    read = PageReader(html or "")
                    blocks = main_blocks(read)
                    if not blocks:
                        continue
                    content = content_mark([text for _, text in blocks])
                    tokens = [token_of(path, text) for path, text in blocks]
                    last = {token: len(tokens) - at for at, token in enumerate(tokens)}
                    first = {token: at for at, token in reversed(list(enumerate(tokens)))}
                    rows += [(host, page, content, False, token, times, 0, 0) for token, times in read.elements.items()]
                    rows += [(host, page, content, True, token, times, first[token], last[token]) for token, times in Counter(tokens).items()]
                columns = list(zip(*rows)) or [()] * 8
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=TOKEN_COLUMNS)

    kinds = ("string", "long", "long", "boolean", "long", "long", "long", "long")
    return pages.mapInArrow(run, ", ".join(map(" ".join, zip(TOKEN_COLUMNS, kinds))))


def template_texts(tokens: DataFrame, least_share: float, least_contents: int) -> DataFrame:
    """Tokens of template texts per host: (``host``, ``template``).

    Two tokens are in one class if they occur equally often on every page. That is
    seen from their totals and a checksum over (page, times), so no list of pages is
    gathered. What occurs twice on each of its pages, say above and below the article,
    counts as two tokens that occur once; so for any fixed number. A class is valid if it
    has an element, and if its pages say different things: at least ``least_contents``, and
    ``least_share`` of all that the host's pages say. Copies of a page count once. A text
    must also keep its place, counted from the start or the end of the page: a sentence
    that many articles quote somewhere is no template.
    """
    fixed = F.min("times") == F.max("times")
    vector = F.struct(
        F.count(F.lit(1)).alias("pages"),
        F.when(fixed, F.count(F.lit(1))).otherwise(F.sum("times")).alias("times"),
        F.when(fixed, F.bit_xor(F.xxhash64("page"))).otherwise(F.bit_xor(F.xxhash64("page", "times"))).alias("sum"),
    )
    in_place = (F.min("first") == F.max("first")) | (F.min("last") == F.max("last"))
    found = tokens.groupBy("host", "is_text", "token").agg(
        vector.alias("vector"), F.count_distinct("content").alias("contents"), in_place.alias("in_place")
    )
    frequent = stored(found.where((F.col("contents") >= least_contents) & F.col("in_place")).drop("in_place"), "tokens")
    hosts = frequent.where("NOT is_text AND token = 0").select("host", F.col("contents").alias("all_contents"))
    classes = frequent.join(hosts, "host").where(F.col("contents") >= least_share * F.col("all_contents"))
    elements = classes.where("NOT is_text").select("host", "vector")
    texts = classes.where("is_text").join(elements, ["host", "vector"], "left_semi")
    return texts.groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_main_text(
    pages: DataFrame, least_share: float = 0.2, least_contents: int = 3, page_id: str = "page_id", url: str = "url",
    html: str = "html",
) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by one space in page order. Null and empty pages have an
    empty text. Pages without a host are compared with each other. A text is template
    only if it stands on ``least_share`` of a host's different pages, and on ``least_contents``
    of them; menus and the like are left out on all pages. Repeated rows are all returned. Other columns are ignored.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(html).alias("html")
    )
    tokens = count_tokens(rows.select("host", F.xxhash64("page_id").alias("page"), "html"))
    templates = stored(template_texts(tokens, least_share, least_contents), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, "html"):
                found = [main_text(h, set(t or ())) for h, t in zip(part["html"].to_pylist(), part["template"].to_pylist())]
                yield pa.RecordBatch.from_pydict(
                    {"page_id": part["page_id"], "url": part["url"], "text": pa.array(found, pa.string())}
                )

    kind = pages.schema[page_id].dataType.simpleString()
    found = rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
    texts = found.mapInArrow(run, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
