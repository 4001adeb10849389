"""Sentiment jobs: train the model once, classify every review, roll up per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import sentiment as S
from staylens.operators.listings import current_listings, with_price
from staylens.operators.market import neighbourhood_vibe
from staylens.plans.common import Workspace, store_at, write_and_read
from staylens.plans.sql_common import PRICED_LISTINGS, REVIEW_LABELS, REVIEW_TF, SENTIMENT_MODEL, tokens_sql, with_ctes
from staylens.sources.storage import input_stamp, is_committed
from staylens.sources.tables import read_table
from staylens.sources.text import write_delimited

# Reported model values are rounded: they come from logarithms and sums whose
# last bits depend on evaluation order. Weights keep 9 decimals; class scores,
# sums in the hundreds, keep 6.
REPORT_DECIMALS = 9
SCORE_DECIMALS = 6


def _rounded(col: str, decimals: int = REPORT_DECIMALS) -> F.Column:
    return F.round(F.col(col), decimals).alias(col)


class SentimentModel:
    """A stored sentiment model: vocabulary (with df, idf) and per-label log-weights."""

    def __init__(self, vocabulary: DataFrame, weights: DataFrame):
        self.vocabulary, self.weights = vocabulary, weights

    def terms(self) -> DataFrame:
        return S.model_terms(self.vocabulary, self.weights)


def train_sentiment_model(labelled: DataFrame, path: str) -> SentimentModel:
    """Fit the model on labelled text and store vocabulary and weights under ``path``."""
    docs = S.training_documents(labelled).cache()
    try:
        n_docs = docs.count()
        labels = sorted(r["label"] for r in docs.select("label").distinct().collect())  # at most {0, 1}
        tf = S.term_counts(docs, ["doc_id", "label"], "text")
        vocab = store_at(S.build_vocabulary(tf, n_docs), f"{path}/vocabulary")
        weighted = S.tfidf(tf, vocab).select("label", "term", "weight")
        weights = store_at(S.train_naive_bayes(weighted, vocab, labels), f"{path}/weights")
    finally:
        docs.unpersist()
    return SentimentModel(vocab, weights)


def load_sentiment_model(spark: SparkSession, path: str) -> SentimentModel:
    """Reload a stored model; it scores exactly as the model that was saved."""
    return SentimentModel(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/weights"))


def sentiment_model(spark: SparkSession, data_dir: str, ws: Workspace, refit: bool = False) -> SentimentModel:
    """The workspace's model: trained once for the present labelled text, then reused by every scoring job."""
    labelled = read_table(spark, data_dir, "labelled_reviews")
    path = ws.path("models", "sentiment", input_stamp(labelled))
    if not refit and is_committed(spark, f"{path}/weights"):
        return load_sentiment_model(spark, path)
    return train_sentiment_model(labelled, path)


def run_review_sentiment(reviews: DataFrame, model: SentimentModel, ws: Workspace) -> DataFrame:
    """Percent positive reviews per listing; scores also written as listing_id<TAB>positive_pct."""
    labels = S.classify_reviews(reviews, model.terms())
    result = write_and_read(S.positive_share(labels), ws.path("results", "review_sentiment"))
    write_delimited(result.select("listing_id", "positive_pct"), ws.path("exports", "sentiment_scores"), "\t")
    return result


# ---------------------------------------------------------------- query entry points
def sentiment_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model; one row per (label, vocabulary term)."""
    ws = Workspace(spark, data_dir)
    model = sentiment_model(spark, data_dir, ws, refit=True)
    return model.weights.join(model.vocabulary.select("term", "df", "n_docs"), "term").select(
        "label", "term", "df", "n_docs", _rounded("log_weight")
    )


def sentiment_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sentiment model labels text that it was not trained on: documents by true and predicted label."""
    ws = Workspace(spark, data_dir)
    found = S.held_out_confusion(read_table(spark, data_dir, "labelled_reviews"))
    return write_and_read(found, ws.path("results", "sentiment_evaluation"))


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the training corpus with its frequencies."""
    labelled = read_table(spark, data_dir, "labelled_reviews")
    docs = S.training_documents(labelled)
    tf = S.term_counts(docs, ["doc_id"], "text")
    vocab = S.build_vocabulary(tf, docs.count())
    return vocab.select("term", "total_tf", "df", "n_docs", _rounded("idf"))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies of each distinct review."""
    return S.review_term_counts(read_table(spark, data_dir, "reviews"))


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of review terms known to the training vocabulary."""
    ws = Workspace(spark, data_dir)
    model = sentiment_model(spark, data_dir, ws)
    tf = S.review_term_counts(read_table(spark, data_dir, "reviews"))
    return S.tfidf(tf, model.vocabulary).select("review_id", "term", _rounded("weight"))


def review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment label and both class scores of every distinct review."""
    ws = Workspace(spark, data_dir)
    model = sentiment_model(spark, data_dir, ws)
    labels = S.classify_reviews(read_table(spark, data_dir, "reviews"), model.terms())
    return labels.select(
        "review_id", "listing_id", "label",
        _rounded("score_positive", SCORE_DECIMALS), _rounded("score_negative", SCORE_DECIMALS),
    )


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent positive reviews per listing, exported as tab-separated text."""
    ws = Workspace(spark, data_dir)
    model = sentiment_model(spark, data_dir, ws)
    return run_review_sentiment(read_table(spark, data_dir, "reviews"), model, ws)


def neighbourhood_vibe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean price and share of positive reviews of each neighbourhood."""
    ws = Workspace(spark, data_dir)
    listings = read_table(spark, data_dir, "listings").select("listing_id", "scraped_at", "city", "neighbourhood", "price")
    labels = S.classify_reviews(read_table(spark, data_dir, "reviews"), sentiment_model(spark, data_dir, ws).terms())
    vibe = neighbourhood_vibe(with_price(current_listings(listings)), S.positive_share(labels))
    return write_and_read(vibe, ws.path("results", "neighbourhood_vibe"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
NEIGHBOURHOOD_VIBE_SQL = with_ctes(PRICED_LISTINGS, SENTIMENT_MODEL, REVIEW_LABELS) + """,
shares AS (SELECT listing_id, count(*) AS n, sum(label) AS n_positive FROM review_labels GROUP BY listing_id)
SELECT city, neighbourhood, count(*) AS n_listings,
       CAST(sum(price_value) AS DOUBLE) / nullif(count(price_value), 0) AS avg_price,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews,
       CAST(sum(n_positive) AS DOUBLE) * 100.0 / nullif(sum(n), 0) AS positive_pct
FROM priced LEFT JOIN shares USING (listing_id) WHERE neighbourhood IS NOT NULL GROUP BY city, neighbourhood"""

SENTIMENT_WEIGHTS_SQL = with_ctes(SENTIMENT_MODEL) + """
SELECT w.label, w.term, v.df, v.n_docs, round(w.log_weight, 9) AS log_weight
FROM weights w JOIN vocabulary v USING (term)"""

HELD_OUT_LABELS_SQL = f"""
WITH docs AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, label, text, length(text) % 5 AS fold
  FROM labelled_reviews WHERE label IN (0, 1) AND text IS NOT NULL
),
tf AS MATERIALIZED (
  SELECT doc, label, fold, term, count(*) AS tf
  FROM (SELECT doc, label, fold, unnest({tokens_sql('text')}) AS term FROM docs) GROUP BY ALL
),
folds AS (
  SELECT f.fold, count(*) AS n FROM (SELECT DISTINCT fold FROM docs) f JOIN docs d ON d.fold <> f.fold GROUP BY f.fold
),
vocabulary AS (
  SELECT f.fold, t.term, 1 + ln(CAST(n AS DOUBLE) / (count(*) + 1)) AS idf
  FROM folds f JOIN tf t ON t.fold <> f.fold GROUP BY f.fold, n, t.term HAVING sum(tf) >= 2 AND count(*) <= 0.99 * n
),
present AS (SELECT DISTINCT f.fold, d.label FROM folds f JOIN docs d ON d.fold <> f.fold),
sums AS (
  SELECT v.fold, v.term, p.label, v.idf, coalesce(sum(sqrt(t.tf) * v.idf), 0) AS w
  FROM vocabulary v JOIN present p USING (fold)
  LEFT JOIN tf t ON t.term = v.term AND t.fold <> v.fold AND t.label = p.label GROUP BY ALL
),
weights AS (SELECT *, ln((w + 1) / (sum(w) OVER (PARTITION BY fold, label) + count(*) OVER (PARTITION BY fold, label))) AS lw FROM sums),
scores AS (
  SELECT t.doc, sum(sqrt(tf) * idf * lw) FILTER (w.label = 1) AS sp, sum(sqrt(tf) * idf * lw) FILTER (w.label = 0) AS sn
  FROM tf t JOIN weights w ON w.fold = t.fold AND w.term = t.term GROUP BY t.doc
),
labelled AS (
  SELECT label, CASE WHEN sp IS NOT NULL AND (sn IS NULL OR sp > sn) THEN 1 ELSE 0 END AS predicted
  FROM docs LEFT JOIN scores USING (doc)
)
SELECT CAST(a.x AS INTEGER) AS label, CAST(b.x AS INTEGER) AS predicted,
       (SELECT count(*) FROM labelled WHERE label = a.x AND predicted = b.x) AS n_docs
FROM range(2) a(x), range(2) b(x)"""

TRAINING_VOCABULARY_SQL = with_ctes(SENTIMENT_MODEL) + """
SELECT term, total_tf, df, n_docs, round(idf, 9) AS idf FROM vocabulary"""

REVIEW_TERM_COUNTS_SQL = with_ctes(REVIEW_TF) + "SELECT review_id, listing_id, term, tf FROM review_tf"

REVIEW_TFIDF_SQL = with_ctes(SENTIMENT_MODEL, REVIEW_TF) + """
SELECT review_id, term, round(sqrt(tf) * idf, 9) AS weight FROM review_tf JOIN vocabulary USING (term)"""

REVIEW_LABELS_SQL = with_ctes(SENTIMENT_MODEL, REVIEW_LABELS) + """
SELECT review_id, listing_id, label, round(score_positive, 6) AS score_positive,
       round(score_negative, 6) AS score_negative
FROM review_labels"""

POSITIVE_SHARE_SQL = with_ctes(SENTIMENT_MODEL, REVIEW_LABELS) + """
SELECT listing_id, count(*) AS n_reviews, CAST(sum(label) AS BIGINT) AS n_positive,
       CAST(sum(label) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS positive_pct
FROM review_labels GROUP BY listing_id"""
