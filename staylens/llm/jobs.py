"""Training-data jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.benchmark_overlap import benchmark_overlap, overlap_digest
from staylens.llm.block_names import exact_duplicates
from staylens.llm.host_reputation import judge_urls, url_path
from staylens.llm.insult_kernel import score_toxicity
from staylens.llm.language_tags import tag_languages
from staylens.llm.page_template import extract_main_text
from staylens.llm.personal_data import find_personal_data, span_digest
from staylens.llm.quality_rules import score_quality
from staylens.llm.simhash_links import near_duplicates
from staylens.llm.source_mix import mix_sources
from staylens.sources.tables import read_table

# URL rules: verdict, host, start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one of ``folds`` folds, dealt by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(``page_id``, ``good``) of the pages whose document is labelled.

    A page's path names the document it publishes: ``/<language>/<document id>``, at most
    followed by ``/`` or ``.html``. A
    page is good if its document has quality 1 and is not toxic.
    """
    document = F.try_to_number(F.regexp_extract(url_path(F.col("url")), r"\A/[a-z]++/([0-9]{1,18})(?:/|\.html)?\z", 1), F.lit("9" * 18))
    published = pages.select("page_id", document.cast("long").alias("doc_id"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return published.join(labels.select("doc_id", good.alias("good")), "doc_id").select("page_id", "good")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by rule, else by the reputation of its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, page_outcomes(pages, read_table(spark, data_dir, "labels")), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return overlap_digest(benchmark_overlap(read_table(spark, data_dir, "documents"), benchmark))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = tag_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the documents is held out from learning."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = score_quality(read_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents is held out from learning."""
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return span_digest(find_personal_data(read_table(spark, data_dir, "documents")))
