"""Finding anchor targets in stored HTML.

One pattern reads a page from left to right, a comment, script or tag at a time, so a
``<!--`` inside a quoted value opens nothing and an anchor inside a comment or script does
not count. What is never closed reaches to the end of the page, as in a browser.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
_ATTRIBUTE = r"[^\s=>/]++(?:\s*+=\s*+" + _VALUE + ")?+"
_ATTRIBUTES = r"(?:[\s/]++(?:" + _ATTRIBUTE + ")?+)*+"
# Group 1 is the first href of an anchor, quotes included; empty for everything else.
_PIECE = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
    r"|<a(?:[\s/]++(?!href[\s=])" + _ATTRIBUTE + r")*+[\s/]++href\s*+=\s*+(" + _VALUE + ")" + _ATTRIBUTES
    + r"|<[a-z/][^\s>/]*+" + _ATTRIBUTES
)
# Absolute http(s) URL with a host and no white space anywhere.
ABSOLUTE_URL = r"(?i)\Ahttps?://[^\s/?#]++[^\s]*+\z"

# A character reference; without its semicolon it may as well be the next parameter of a URL.
_REFERENCE = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@F.pandas_udf(ArrayType(StringType()))
def _decoded(values: pd.Series) -> pd.Series:
    """Values with all named and numbered character references decoded once."""
    return values.map(lambda texts: None if texts is None else [_REFERENCE.sub(lambda found: html.unescape(found[0]), text) for text in texts])


def anchor_hrefs(page: Column | str) -> Column:
    """array<string> of every anchor's href in document order, unquoted and decoded."""
    raw = F.filter(F.regexp_extract_all(_c(page), F.lit(_PIECE), 1), lambda v: v != "")
    quoted = r"""(?s)\A(["'])(.*)\1\z"""
    return _decoded(F.transform(raw, lambda v: F.regexp_replace(v, quoted, "$2")))


def absolute_links(page: Column | str) -> Column:
    """array<string> of the absolute http/https anchor targets, duplicates kept."""
    return F.filter(anchor_hrefs(page), lambda u: u.rlike(ABSOLUTE_URL))
