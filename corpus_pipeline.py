"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept, and drops whole documents;
the last says how many words to take from each. ``run`` stores the result of every
stage, so a stage that fails can begin again from the one before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.benchmark_overlap import benchmark_overlap
from staylens.llm.block_names import exact_duplicates
from staylens.llm.common import stored
from staylens.llm.language_tags import UNDETERMINED, tag_languages
from staylens.llm.simhash_links import near_duplicates
from staylens.llm.source_mix import mix_sources
from staylens.sources.tables import read_table

# A document whose main language has a smaller share of its words is in no language.
LEAST_SHARE = 0.3
# A document without a label is in no learnt language if it has a smaller part of the known words expected.
LEAST_FIT = 0.3


def document_key(docs: DataFrame) -> Column:
    """Id and checksum of the text: tells rows apart that repeat an id, or have none, with another text.

    Keys sort by id, a missing id last.
    """
    return F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.xxhash64(docs["text"]).alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with ``document_key`` as their id."""
    return docs.select(document_key(docs).alias("doc_id"), docs["text"])


def labelled_key(docs: DataFrame) -> Column:
    """``document_key`` and whether the row's language is labelled."""
    return F.struct(document_key(docs).alias("row"), docs["lang"].isNotNull().alias("labelled"))


def without(docs: DataFrame, dropped: DataFrame, key_of: Callable[[DataFrame], Column] = document_key) -> DataFrame:
    """The documents whose key is not in ``dropped``. The keys are stored first, so that Spark knows their size."""
    gone = stored(dropped.select(F.col("doc_id").alias("key")).distinct(), "dropped")
    return docs.join(gone, key_of(docs) == gone["key"], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no learnt language.

    The model learns from ``lang`` where it is set. Where no language can be learnt, all documents stay. So do
    documents too short to tell, and labelled ones whose words are merely rare.
    """
    texts = docs.select(labelled_key(docs).alias("doc_id"), docs["text"])
    found = tag_languages(texts, docs).where(F.size("shares") > 0)
    foreign = ~F.col("doc_id.labelled") & (F.col("fit") < LEAST_FIT)
    return without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_SHARE) | foreign), labelled_key)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id; null texts count as empty."""
    found = stored(exact_duplicates(keyed(docs)).select("doc_id", "kept"), "copies")
    by_key = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    kept = without(docs, by_key.where("NOT kept"))
    repeated = stored(by_key.where("kept AND rows > 1").select(F.col("doc_id").alias("key")), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, document_key(kept) == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, document_key(kept) == repeated["key"], "left_anti").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of linked fingerprints. Rows that repeat id and text share their fate."""
    return without(docs, near_duplicates(keyed(docs)).where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null texts hold none."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return without(docs, benchmark_overlap(keyed(docs), benchmark).where(F.size("spans") > 0))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each remaining document."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
