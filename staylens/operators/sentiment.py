"""Review sentiment: TF-IDF weighted multinomial naive Bayes, as joins and aggregates.

Training (labelled text):
  tf(d,t)     occurrences of term t in document d (stop words removed)
  V           terms with total tf ≥ 2 and df ≤ 0.99·N
  w(d,t)      sqrt(tf) · (1 + ln(N / (df + 1)))          (not normalised)
  W(c,t)      Σ w over documents of label c;  W(c) = Σ_t∈V W(c,t)
  lw(c,t)     ln((W(c,t) + 1) / (W(c) + |V|))
Scoring a review: score(c) = Σ_t w(d,t) · lw(c,t) over its known terms, no
class prior; label 1 only when its score is strictly higher (ties go to 0).

Everything is a DataFrame: the terms of each document are counted within its row
and then become (document, term) rows; the model is a table of one row per term.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import tokens

MIN_TOTAL_TF = 2
MAX_DF_FRACTION = 0.99


def training_documents(labelled: DataFrame) -> DataFrame:
    """Usable training rows (label 0 or 1, text present); repeats stay separate documents."""
    docs = labelled.where(F.col("label").isin(0, 1) & F.col("text").isNotNull())
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col("label").cast("int"), "text")


def term_counts(docs: DataFrame, ids: list[str], text: str, stop_words: list[str] | None = None) -> DataFrame:
    """(ids…, term, tf) for every term occurring in each document's text; each row is a document."""
    return term_counts_or_null(docs, ids, text, stop_words).where("term IS NOT NULL")


def term_counts_or_null(docs: DataFrame, ids: list[str], text: str, stop_words: list[str] | None = None) -> DataFrame:
    """As ``term_counts``, but a document without terms keeps one row, with a null term.

    A document is counted within its row, as runs of equal words, so a task never holds
    the terms of more than one document.
    """
    def let(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
        """``use(value)``, with ``value`` computed once however often it is used."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def counted(words: F.Column) -> F.Column:
        starts = F.array_compact(F.transform(words, lambda word, i: F.when((i == 0) | (word != F.get(words, i - 1)), i)))
        return let(starts, lambda at: F.transform(at, lambda start, k: F.struct(
            F.get(words, start).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(words)) - start).cast("bigint").alias("tf")
        )))

    return docs.select(*ids, F.inline_outer(let(F.sort_array(tokens(text, stop_words)), counted)))


def build_vocabulary(tf: DataFrame, n_docs: int, min_total: int = MIN_TOTAL_TF,
                     max_df_fraction: float = MAX_DF_FRACTION) -> DataFrame:
    """(term, total_tf, df, n_docs, idf) of the terms kept for training."""
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("df"))
    # df is a whole number, so df <= fraction * N  <=>  df <= floor(fraction * N), computed exactly
    # in decimal (0.99 * 100 must be 99, not the binary 98.999...).
    max_df = int((Decimal(str(max_df_fraction)) * n_docs).to_integral_value(rounding=ROUND_FLOOR))
    kept = stats.where((F.col("total_tf") >= min_total) & (F.col("df") <= F.lit(max_df)))
    n = F.lit(n_docs).cast("bigint")
    return kept.select(
        "term",
        "total_tf",
        "df",
        n.alias("n_docs"),
        (F.lit(1.0) + F.log(n.cast("double") / (F.col("df") + 1))).alias("idf"),
    )


def tfidf(tf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``weight`` = sqrt(tf)·idf for terms in the vocabulary; other terms drop out."""
    vocab = vocabulary.select("term", "idf")
    return tf.join(vocab, "term").withColumn("weight", F.sqrt("tf") * F.col("idf"))


def train_naive_bayes(weights: DataFrame, vocabulary: DataFrame, labels: list[int]) -> DataFrame:
    """(label, term, log_weight) for every label present and every vocabulary term.

    ``weights`` has (label, term, weight) per training document and term.
    """
    per_term = weights.groupBy("label", "term").agg(F.sum("weight").alias("w_ct"))
    grid = vocabulary.select("term", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    filled = grid.join(per_term, ["label", "term"], "left").fillna(0.0, subset=["w_ct"])
    totals = filled.groupBy("label").agg(F.sum("w_ct").alias("w_c"), F.count(F.lit(1)).alias("v"))
    # One row per label (at most two): a bounded broadcast.
    return filled.join(F.broadcast(totals), "label").select(
        F.col("label").cast("int").alias("label"),
        "term",
        F.log((F.col("w_ct") + 1.0) / (F.col("w_c") + F.col("v"))).alias("log_weight"),
    )


def model_terms(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per term: (term, idf, lw_neg, lw_pos) — the whole scoring model."""
    pivoted = weights.groupBy("term").agg(
        F.max(F.when(F.col("label") == 0, F.col("log_weight"))).alias("lw_neg"),
        F.max(F.when(F.col("label") == 1, F.col("log_weight"))).alias("lw_pos"),
    )
    return vocabulary.select("term", "idf").join(pivoted, "term")


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once (rows equal in review_id are copies).

    De-duplicating by review_id drops copies on the map side first (so even a
    review copied a huge number of times reaches the shuffle once per task),
    then shuffles by review_id. Every later step keyed by review_id (term
    counts, scores) reuses that partitioning: one shuffle for the scoring job.
    """
    return reviews.select("review_id", "listing_id", "comments").dropDuplicates(["review_id"])


def review_term_counts(reviews: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """(review_id, listing_id, term, tf) of distinct reviews.

    Each review is counted within its row, so counting adds no shuffle to that of
    the de-duplication.
    """
    return term_counts(distinct_reviews(reviews), ["review_id", "listing_id"], "comments", stop_words)


def classify_reviews(reviews: DataFrame, model: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """(review_id, listing_id, label, score_positive, score_negative) for every distinct review.

    Reviews without known terms (null, empty or unknown text) score 0 and get label 0.
    """
    tf = term_counts_or_null(distinct_reviews(reviews), ["review_id", "listing_id"], "comments", stop_words)
    return score_documents(tf, model, ["review_id", "listing_id"])


def score_documents(tf: DataFrame, model: DataFrame, ids: list[str], on: list[str] | None = None) -> DataFrame:
    """(ids…, label, score_positive, score_negative) from the term counts of documents.

    A document without known terms needs a row with a null term. ``on`` are the
    columns that ``tf`` and ``model`` share (default: the term).
    """
    scored = tf.join(model, on or ["term"], "left")
    w = F.sqrt("tf") * F.col("idf")
    sums = scored.groupBy(*ids).agg(
        F.coalesce(F.sum(w * F.col("lw_pos")), F.lit(0.0)).alias("score_positive"),
        F.coalesce(F.sum(w * F.col("lw_neg")), F.lit(0.0)).alias("score_negative"),
        # Known terms without a weight for a label: the training text had no such label.
        F.count("lw_pos").alias("n_pos"), F.count("lw_neg").alias("n_neg"),
    )
    positive = (F.col("n_pos") > 0) & ((F.col("n_neg") == 0) | (F.col("score_positive") > F.col("score_negative")))
    return sums.select(*ids, F.when(positive, F.lit(1)).otherwise(F.lit(0)).alias("label"), "score_positive", "score_negative")


def held_out_models(docs: DataFrame, tf: DataFrame, folds: int) -> DataFrame:
    """(fold, term, idf, lw_neg, lw_pos): for each fold, the model trained on the documents of all others.

    ``docs`` has (fold, label), ``tf`` has (fold, label, term, tf). The corpus is summed
    once by term, label and fold; each model adds up the sums of the other folds.
    """
    def others() -> F.Column:
        return F.explode(F.array(*[F.when(F.col("fold") != f, F.lit(f)) for f in range(folds)])).alias("held_out")

    # One row per fold.
    sizes = docs.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).select("label", "n", others()).groupBy("held_out").agg(
        F.sum("n").alias("n_docs"), *[F.max(F.col("label") == c).alias(f"has_{c}") for c in (0, 1)]
    )
    parts = tf.groupBy("term", "label", "fold").agg(
        F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("df"), F.sum(F.sqrt("tf")).alias("root")
    )
    terms = parts.select("term", "label", "total_tf", "df", "root", others()).where("held_out IS NOT NULL").groupBy("held_out", "term").agg(
        F.sum("total_tf").alias("total_tf"), F.sum("df").alias("df"),
        *[F.coalesce(F.sum(F.when(F.col("label") == c, F.col("root"))), F.lit(0.0)).alias(f"root_{c}") for c in (0, 1)],
    )
    most = F.lit(Decimal(str(MAX_DF_FRACTION))) * F.col("n_docs")  # decimal, so that 99 of 100 is exact
    kept = terms.join(F.broadcast(sizes), "held_out").where((F.col("total_tf") >= MIN_TOTAL_TF) & (F.col("df") <= most))
    weighted = kept.withColumn("idf", F.lit(1.0) + F.log(F.col("n_docs").cast("double") / (F.col("df") + 1)))
    totals = weighted.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("v"), *[F.sum(F.col("idf") * F.col(f"root_{c}")).alias(f"w_{c}") for c in (0, 1)]
    )

    def log_weight(c: int) -> F.Column:
        share = (F.col("idf") * F.col(f"root_{c}") + 1.0) / (F.col(f"w_{c}") + F.col("v"))
        return F.when(F.col(f"has_{c}"), F.log(share))

    return weighted.join(F.broadcast(totals), "held_out").select(
        F.col("held_out").alias("fold"), "term", "idf", log_weight(0).alias("lw_neg"), log_weight(1).alias("lw_pos")
    )


def held_out_confusion(labelled: DataFrame, folds: int = 5) -> DataFrame:
    """(label, predicted, n_docs): documents by true label and the label a model gives that has not seen their fold.

    A document's fold is the length of its text modulo ``folds``, so equal texts are
    never on both sides. All four pairs of labels have a row.
    """
    docs = training_documents(labelled).withColumn("fold", F.char_length("text") % folds)
    tf = term_counts_or_null(docs, ["doc_id", "label", "fold"], "text")
    models = held_out_models(docs, tf.where("term IS NOT NULL"), folds)
    scored = score_documents(tf.withColumnRenamed("label", "truth"), models, ["doc_id", "truth"], ["fold", "term"])
    counts = scored.groupBy(F.col("truth").alias("label"), F.col("label").alias("predicted")).agg(F.count(F.lit(1)).alias("n_docs"))
    pairs = labelled.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, predicted int")
    return pairs.join(counts, ["label", "predicted"], "left").fillna(0, ["n_docs"])


def positive_share(labels: DataFrame, compat: bool = False) -> DataFrame:
    """Per listing: reviews, positive reviews and their percentage."""
    from staylens.functions.prices import percent

    counts = labels.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("label").cast("bigint").alias("n_positive")
    )
    return counts.withColumn("positive_pct", percent("n_positive", "n_reviews", compat=compat))
