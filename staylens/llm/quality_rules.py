"""Text quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root is a
rule: a conjunction of bounds on statistics. A logistic regression with a lasso
penalty keeps the useful rules, and these become one Spark column expression that
scores all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import SPACE_CLASS, picked_ids, stored


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares and averages that tell prose from junk; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def times(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    words = F.split(text, f"[{SPACE_CLASS}]++")
    n_words, n_chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    return {
        "log_words": F.log(n_words.cast("double")),
        "different_words": F.size(F.array_distinct(words)) / F.sqrt(n_words.cast("double")),
        "word_length": n_chars / n_words,
        "capitals": times("[A-Z]++") / n_chars,
        "symbols": times("[#$%&*+=<>@^~|_{}\\\\/\\[\\]-]++") / n_chars,
        "bars": times("[|]++") / n_words,
        "stops": times("[.,;:]++") / n_words,
        "cries": times("[!?]++") / n_words,
        "digits": times("[0-9]++") / n_chars,
        "lines": times("\n++") / n_words,
    }


@dataclass(frozen=True)
class Bound:
    """One condition of a rule: a statistic at most, or above, a value."""

    statistic: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.value if self.above else F.col(self.statistic) <= self.value


Rule = tuple[Bound, ...]


def rule_column(rule: Rule) -> Column:
    """True where all bounds of the rule hold."""
    holds = F.lit(True)
    for bound in rule:
        holds = holds & bound.column()
    return holds


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths from the root of a tree, from its printed form."""
    rules, path = [], []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line)
        if found:
            indent, feature, sign, value = found.groups()
            path = [(depth, bound) for depth, bound in path if depth < len(indent)]
            path.append((len(indent), Bound(names[int(feature)], sign == ">", float(value))))
            rules.append(tuple(bound for _, bound in path))
    return rules


def fit_rules(
    rows: DataFrame, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 0.002, seed: int = 3
) -> Column:
    """Learn from rows with statistics and a ``label`` of 0 or 1; returns the score as a column of the statistics.

    With one label only, or none, the score is constant.
    """
    shares = rows.agg(F.avg("label").alias("ones"), F.count("label").alias("n")).first()
    if not shares["n"] or shares["ones"] in (0, 1):
        return F.lit(float(shares["ones"] if shares["n"] else 0.5))
    label = F.col("label").cast("double").alias("label")
    learn = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select(*names, label))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(learn)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree.toDebugString, names)))
    if not rules:
        return F.lit(float(shares["ones"]))
    columns = [f"r{i}" for i in range(len(rules))]
    met = rows.select(label, *(rule_column(r).cast("double").alias(c) for r, c in zip(rules, columns)))
    met = VectorAssembler(inputCols=columns, outputCol="features").transform(met).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(met)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients):
        if weight:
            total = total + F.when(rule_column(rule), float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the likelihood that its quality label is 1.

    ``labels`` has rows (``doc_id``, ``label``); nulls are left out, and at most
    ``most_rows`` rows, picked by a hash of the id, are learnt from. Null and empty texts are scored
    as empty texts. Repeated rows are all returned. Other columns are ignored.
    """
    columns = text_statistics(F.col(text))
    measured = stored(docs.select(F.col(doc_id).alias("doc_id"), *(c.alias(n) for n, c in columns.items())), "statistics")
    known = picked_ids(labels.where("label IS NOT NULL").select("doc_id", "label"), most_rows)
    rows = stored(measured.join(known, "doc_id").repartition(8, "doc_id"), "labelled-statistics")
    return measured.select("doc_id", fit_rules(rows, list(columns)).alias("score"))
