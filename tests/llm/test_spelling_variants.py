"""Spelling variants against brute force over words that the tests make up."""

from __future__ import annotations

import random

import pytest

from staylens.llm.spelling_variants import AFTER, BEFORE, LONGEST, near_words, outside_edits, spelling_variants, variable_grams

LETTERS = "abcé"


def one_edit_away(word: str, letters: str = LETTERS) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    return (out | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def made_up_words(rng: random.Random, n: int, letters: str = LETTERS) -> list[str]:
    return sorted({"".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(n)})


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_words_one_edit_apart_always_share_a_list(share):
    rng = random.Random(8)
    marked = LETTERS + BEFORE[0] + AFTER[0]
    grams = [a + b + c for a in marked for b in marked for c in ["", *marked]]
    for _ in range(60):
        frequent = {gram for gram in grams if rng.random() < share}
        word = "".join(rng.choices(LETTERS, k=rng.randint(1, 12)))
        lists = outside_edits(word, frequent)
        for other in one_edit_away(word):
            assert lists & outside_edits(other, frequent), (word, other)


def test_grams_are_read_while_they_are_frequent():
    assert variable_grams("abcdef", set()) == [(0, 2), (1, 3), (2, 4), (3, 5), (4, 6)]
    assert variable_grams("abcdef", {"ab", "abc", "de"}) == [(0, 4), (3, 6)]
    assert all(end - start <= LONGEST for start, end in variable_grams("aaaaaaa", {"aa", "aaa", "aaaa"}))


def test_near_words_equal_brute_force(spark):
    rng = random.Random(2)
    words = made_up_words(rng, 3000)
    known = set(words)
    frame = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    for most_words in (5, 10**6):
        found = near_words(frame, most_words).collect()
        assert len(found) == len(set(found))
        assert {(row.word, row.near) for row in found} == {(word, near) for word in words for near in one_edit_away(word) & known}
        assert all(words[row.n] == row.word and words[row.near_n] == row.near for row in found)


def test_forms_and_roots_equal_brute_force(spark):
    rng = random.Random(6)
    counts = {word: int(5 ** rng.uniform(0.5, 4)) for word in made_up_words(rng, 300, "ab")}
    counts |= {"a" * 12: 5, "a" * 11 + "b": 30, "a" * 10 + "bb": 200, "a" * 9 + "bbb": 1100}
    texts = [" ".join(rng.choice([word, word.replace("a", "A")]) for _ in range(n)) for word, n in counts.items()]
    docs = spark.createDataFrame([(text + " a1b-c", "clash") for text in texts] + [(None, ""), ("", "")], "text string, word string")
    found = {row.word: row for row in spelling_variants(docs).collect()}

    counts = {word: n for word, n in counts.items() if n >= 5}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in one_edit_away(word) if other in counts)
        usual = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        forms[word] = usual[1]
        row = found[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), usual[1], usual[0] and -usual[0])
    assert sum(form is not None and forms[form] is not None for form in forms.values()) >= 2
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words 123",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.limit(0)).collect() == []
    long_run = "x" * 100_000
    found = spelling_variants(spark.createDataFrame([(long_run,)] * 5, "text string")).collect()
    assert [(row.word == long_run, row.n, row.root == long_run) for row in found] == [(True, 5, True)]


def test_word_lists_are_not_sent_through_the_driver(spark):
    words = spark.createDataFrame([("letter", 9), ("lettre", 2), ("latter", 1)], "word string, n long")
    pairs = near_words(words)
    assert {(row.word, row.near) for row in pairs.collect()} == {("letter", "latter"), ("latter", "letter")}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
