"""Stages of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm.block_names import exact_duplicates
from staylens.llm.simhash_links import fingerprint

PASSAGE = "the quick brown fox jumps over the lazy dog near the old river bank"
STORY = " ".join(f"word{i} and then some other words follow here" for i in range(60))
# Made up: null ids, an id with two texts, repeated rows, null, empty and very long texts, copies and a benchmark passage.
ROWS = [
    (1, STORY, "en"), (2, STORY.replace(" ", "  "), "en"), (3, STORY + " end", None), (4, f"Intro. {PASSAGE}. Outro.", "en"),
    (4, "a clean text that shares its number with another one", "en"), (5, None, "en"), (6, "", None), (7, "12 34", "en"),
    (8, "same row twice", None), (8, "same row twice", None), (None, PASSAGE + " again", "en"), (None, "a text without a number", None),
    (9, "long " * 200_000, "en"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names the operators use inside.
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return rows.withColumns({"source": F.lit("s"), "key": F.lit(1), "row": F.lit(2), "kept": F.lit("x"), "bits": F.lit(3)})


@pytest.fixture()
def data_dir(spark, scratch):
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def kept(stage, spark, docs, data_dir=""):
    found = stage(spark, docs, data_dir)
    assert found.columns == docs.columns and stage(spark, docs.limit(0), data_dir).count() == 0
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def without(*gone):
    return sorted(((i, t) for at, (i, t, _) in enumerate(ROWS) if at not in gone), key=str)


def test_language_stage_drops_texts_without_letters(spark, docs):
    assert kept(corpus_pipeline.keep_known_languages, spark, docs) == without(5, 6, 7)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert kept(corpus_pipeline.keep_known_languages, spark, unlabelled) == without()


def test_language_stage_drops_texts_in_a_language_not_learnt(spark):
    # Made up: words of three invented languages, of which the last has no label.
    words = ["kato miru sano tike raku", "grosch flemp dwelk stronf plitz", "ubuvy yxezu ozyvu ivuxy ezoby"]
    texts = [" ".join(w.split()[(i * j + j) % 5] for j in range(40)) + "." for i in range(1, 5) for w in words]
    rows = [(i, t, ["aa", "bb", None][i % 3]) for i, t in enumerate(texts * 5)] + [(900, texts[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id for r in found} == {i for i, _, _ in rows if i % 3 < 2}


def test_exact_stage_keeps_one_row_of_each_text(spark, docs):
    assert kept(corpus_pipeline.drop_exact_copies, spark, docs) == without(1, 6, 9)


def test_near_stage_keeps_one_document_of_each_group(spark, docs):
    left = {(i, t) for i, t, _ in ROWS}
    expected = []
    while left:
        group = [left.pop()]
        for _, text in group:
            prints = fingerprint((text or "").encode())
            near = {r for r in left if ((prints ^ fingerprint((r[1] or "").encode())) % (1 << 64)).bit_count() <= 2}
            group += near
            left -= near
        expected.append(min(group, key=lambda r: (r[0] is None, r[0] or 0)))
    assert len(expected) < len({(i, t) for i, t, _ in ROWS})
    assert set(kept(corpus_pipeline.drop_near_copies, spark, docs)) == set(expected)


def test_benchmark_stage_drops_only_texts_with_a_passage(spark, docs, data_dir):
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, data_dir) == without(3, 10)


def test_all_stages(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, data_dir)
    assert {"doc_id", "size", "source_size", "target", "taken"} <= set(mixed.columns)
    assert {r.doc_id for r in mixed.collect()} >= {1, 4, 8, 9, None}


def test_a_row_without_an_id_gives_way_to_one_with_an_id(spark):
    rows = spark.createDataFrame([(None, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows).collect()}
    assert found == {(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)}
