"""Tokenising review text into terms, entirely with built-in column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters or digits, optionally joined by single apostrophes or dots (e.g. "don't", "3.5").
# Possessive repeats need no stack, however long the text.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['.][\p{L}\p{N}]++)*+"

# English stop words removed before counting terms (the classic analyser list).
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these", "they",
    "this", "to", "was", "will", "with",
]


def tokens(text: Column | str, stop_words: list[str] | None = None) -> Column:
    """Lower-cased word tokens of a text, stop words removed; null text gives an empty array."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(t, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stops = STOP_WORDS if stop_words is None else stop_words
    if not stops:
        return words
    return F.filter(words, lambda w: ~w.isin(stops))  # a hash lookup, where array_contains compares with every stop word
