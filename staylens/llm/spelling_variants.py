"""Spelling variants: words one letter apart, and the usual form of each.

Words are cut into grams of different lengths: a gram is as short as it can be while few
words hold it (a dictionary of the frequent grams says how far to read). One changed
letter reaches only the grams around it, so two words that are one edit apart agree in
all grams outside some short stretch. Every word is listed under what it holds outside
each such stretch; words that meet in a list are compared letter by letter.

A list's words differ only inside a stretch of about two letters, so lists stay short
however many words there are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import row_number, stored

LETTER = r"A-Za-zÀ-ÿ"
SHORTEST, LONGEST = 2, 4  # letters of a gram
# Marks around each word: every stretch of it has grams of its own, and grams at its ends differ from those inside.
BEFORE, AFTER = "^" * (LONGEST - 1), "." * LONGEST


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(``word``, ``n``): runs of letters in all texts, A-Z in lower case, with their number of occurrences."""
    run = re.compile(f"[{LETTER}]{{{least_letters},}}+")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(chain.from_iterable(run.findall(text.as_py() or "") for text in batch.column("text")))
            # Only ASCII letters change case in bytes.
            words = [word.encode().lower() for word in counts]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    words = docs.select("text").mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, most_words: int) -> set[str]:
    """Grams below the greatest length that stand more than ``most_words`` times in the words.

    There are at most as many as there are sequences of three letters.
    """
    def grams_of(size: int) -> Column:
        starts = F.sequence(F.lit(0), F.size("letters") - size)
        return F.transform(starts, lambda i: F.concat(*(F.get("letters", i + place) for place in range(size))))

    letters = words.select(F.split(F.concat(F.lit(BEFORE), "word", F.lit(AFTER)), "").alias("letters"))
    grams = letters.select(F.explode(F.concat(*map(grams_of, range(SHORTEST, LONGEST)))).alias("gram")).groupBy("gram").count()
    return {row.gram for row in grams.where(F.col("count") > most_words).select("gram").collect()}


def variable_grams(word: str, frequent: set[str]) -> list[tuple[int, int]]:
    """Start and end of the word's grams: from each letter on, read while the gram is frequent; drop those inside others."""
    grams, last = [], 0
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(len(word), start + LONGEST) and word[start:end] in frequent:
            end += 1
        if end > last:
            grams.append((start, end))
            last = end
    return grams


def outside_edits(word: str, frequent: set[str]) -> set[int]:
    """Checksums of what the word's grams hold outside the reach of each possible edit.

    A letter replaced or deleted at ``i`` leaves the grams that end before it, since reading
    them never looked further, and those that end more than ``LONGEST`` letters after it,
    since no changed gram can swallow them. For a letter inserted before ``i`` the reach is
    one shorter. Part of each checksum is which lengths the two words have.
    """
    marked = BEFORE + word + AFTER
    grams = variable_grams(marked, frequent)
    ends = [end for _, end in grams]

    # Python's hash of numbers is the same in every process.
    def running(letters: str) -> list[int]:
        return list(accumulate(map(ord, letters), lambda sum_so_far, letter: hash((sum_so_far, letter)), initial=0))

    upto, back_from = running(marked), running(marked[::-1])[::-1]

    def around(at: int, reach: int) -> tuple[int, int]:
        before, after = bisect_right(ends, at), bisect_right(ends, at + reach)
        return upto[ends[before - 1]] if before else 0, back_from[grams[after][0]] if after < len(grams) else 0

    letters = range(len(BEFORE), len(BEFORE) + len(word))
    kept = {around(i, LONGEST) for i in letters}
    longer = {around(i, LONGEST - 1) for i in range(letters.start, letters.stop + 1)}
    n = len(word)
    return {hash((n, n, *k)) for k in kept} | {hash((n - 1, n, *k)) for k in kept} | {hash((n, n + 1, *k)) for k in longer}


def near_words(words: DataFrame, most_words: int = 20) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``) for all words that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has each word once, with its number of occurrences ``n``.
    """
    frequent = frequent_grams(words, most_words)
    words = stored(words.select(row_number().alias("id"), "word", "n"), "numbered-words")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [outside_edits(word, frequent) for word in batch.column("word").to_pylist()]
            ids = np.repeat(batch.column("id").to_numpy(), [len(keys) for keys in lists])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(chain.from_iterable(lists)), pa.int64())], ["id", "list"])

    lists = words.select("id", "word").mapInArrow(listed, "id long, list long")
    # Spark takes the lists for as small as the words' file and would send them all through its driver; so merge.
    met = lists.join(lists.withColumnRenamed("id", "other").hint("merge"), "list").where("id < other").select("id", "other").distinct()
    others = words.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.join(words.hint("merge"), "id").join(others.hint("merge"), "other").where(F.levenshtein("word", "near", 1) == 1)
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached from ``word`` through ``form``, or the word itself if it has none.

    Each round doubles the length of the ways followed. ``forms`` must hold no circle.
    """
    ways = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if ways.where("moved").isEmpty():
            return forms.join(ways.select("word", "root").hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        ways = ways.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times_as_frequent: int = 5) -> DataFrame:
    """Words of all texts with their usual spelling.

    ``docs`` needs ``text``; other columns are ignored. Null and empty texts have no words,
    repeated rows count as often as they stand there. Returns one row per word that has at
    least ``least_letters`` letters and ``least_count`` occurrences:

    - ``n``: its occurrences; ``n_near``: how many other words are one edit away;
    - ``form``, ``form_n``: the most frequent of those (of equally frequent ones, the first in
      code-point order), if it is at least ``times_as_frequent`` times (2 or more) as
      frequent as the word, else null;
    - ``root``: where the forms lead in the end; the word itself if it has no form.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= times_as_frequent * F.col("n")
    forms = words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    return with_roots(stored(forms, "spellings")).select("word", "form", "root", "n", "n_near", "form_n")
