"""Model formulas agree with Spark ML's own estimators on the same inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from staylens.functions.text import tokens
from staylens.operators import sentiment as S
from tests.conftest import data_dir


def test_log_weights_equal_spark_naive_bayes_theta(spark):
    labelled = spark.read.parquet(f"{data_dir('sf0.01')}/labelled_reviews.parquet")
    docs = S.training_documents(labelled).cache()
    n_docs = docs.count()
    tf = S.term_counts(docs, ["doc_id", "label"], "text")
    vocab = S.build_vocabulary(tf, n_docs).cache()
    weighted = S.tfidf(tf, vocab)
    ours = S.train_naive_bayes(weighted.select("label", "term", "weight"), vocab, [0, 1])

    terms = sorted(r["term"] for r in vocab.select("term").collect())
    pos = {t: i for i, t in enumerate(terms)}
    per_doc = weighted.groupBy("doc_id", "label").agg(F.collect_list(F.struct("term", "weight")).alias("tw")).collect()
    rows = []
    for r in per_doc:
        items = sorted((pos[x["term"]], x["weight"]) for x in r["tw"])
        rows.append((float(r["label"]), SparseVector(len(terms), [i for i, _ in items], [w for _, w in items])))
    frame = spark.createDataFrame(rows, ["label", "features"])
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(frame)
    theta = model.theta.toArray()
    labels = [int(x) for x in model.labels.toArray()] if hasattr(model, "labels") else [0, 1]
    got = {(r["label"], r["term"]): r["log_weight"] for r in ours.collect()}
    for row, label in enumerate(labels):
        for t, i in pos.items():
            assert got[(label, t)] == pytest.approx(theta[row, i], rel=1e-9, abs=1e-9)
    docs.unpersist()


def test_saved_sentiment_model_scores_identically(spark, scratch):
    from staylens.plans.sentiment_jobs import load_sentiment_model, train_sentiment_model

    d = data_dir("odd")
    labelled = spark.read.parquet(f"{d}/labelled_reviews.parquet")
    reviews = spark.read.parquet(f"{d}/reviews.parquet")
    trained = train_sentiment_model(labelled, f"{scratch}/model")
    loaded = load_sentiment_model(spark, f"{scratch}/model")
    a = sorted(tuple(r) for r in S.classify_reviews(reviews, trained.terms()).collect())
    b = sorted(tuple(r) for r in S.classify_reviews(reviews, loaded.terms()).collect())
    assert len(a) > 0 and a == b


def test_terms_are_counted_within_each_document(spark):
    docs = spark.createDataFrame([(1, "b a b"), (2, None), (3, "B. b")], "doc_id int, text string")
    counts = S.term_counts(docs, ["doc_id"], "text", [])
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (3, "b", 2)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_stop_words_are_looked_up_and_odd_texts_kept(spark):
    texts = ["The stay was not that bad", "THE", "", None, "then thens", "it's it"]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", tokens("text").alias("words"))
    assert [row.words for row in found.orderBy("i").collect()] == [["stay", "bad"], [], [], [], ["thens"], ["it's"]]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "array_contains" not in plan
