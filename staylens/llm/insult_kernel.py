"""Toxicity by a support vector machine over a subsequence string kernel.

Two words are similar if they share letter triples in the same order, gaps allowed:
the wider a triple is spread, the less it counts. So an insult is still recognised
with letters put in between. The kernel is approximated by similarities to landmark
words (Nystroem), and as the machine is linear in them, it folds into one weight per
triple. A document is judged by its most suspicious words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import text_parts
from staylens.llm.common import picked_ids

BUCKETS = 1 << 18
DECAY = 0.6
# Places of a triple's second and third letter after the first: at most three letters lie in between.
GAPS = [(a, b) for b in range(2, 6) for a in range(1, b)]
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())
TOP = 3
SUSPECTS = 4  # words of a toxic text taken for insults while learning


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words; digits and ASCII signs inside them are taken out."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, NOT_LETTERS).split()


def triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, bucket, weight) of every triple; the squares of a word's weights add up to 1."""
    codes = np.frombuffer(" ".join(w.decode() for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = codes == 32
    owner = np.cumsum(space)
    found = []
    for a, b in GAPS:
        n = max(0, len(codes) - b)
        one_word = (owner[:n] == owner[b:]) & ~space[:n]
        at = np.flatnonzero(one_word)
        mixed = (codes[at] * np.uint64(1_000_003) + codes[at + a]) * np.uint64(1_000_003) + codes[at + b]
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)
        found.append((owner[at], mixed.astype(np.int64), np.full(len(at), DECAY ** (b - 2))))
    word, bucket, weight = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.bincount(word, weight**2, len(words)))
    return word, bucket, weight / norm[word]


def newton(rows: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float, logistic: bool) -> np.ndarray:
    """Weights of a linear machine (squared hinge) or logistic regression; the last column of ``rows`` is constant.

    ``target`` is 1 or -1.
    """
    found = np.zeros(rows.shape[1])
    keep = np.full(rows.shape[1], ridge)
    keep[-1] = 1e-6
    for _ in range(25):
        margin = target * (rows @ found)
        if logistic:
            miss = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, bend = weight * target * miss, weight * miss * (1 - miss)
        else:
            slope, bend = weight * target * np.maximum(1 - margin, 0), weight * (margin < 1)
        step = np.linalg.solve((rows * bend[:, None]).T @ rows + np.diag(keep), rows.T @ slope - keep * found)
        found += step
        if np.abs(step).max() < 1e-6:
            break
    return found


@dataclass
class InsultModel:
    by_triple: np.ndarray  # weight of each bucket
    shift: float
    judge: np.ndarray  # weights of the document features

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.float32)
        word, bucket, weight = triples(words)
        return (np.bincount(word, weight * self.by_triple[bucket], len(words)) + self.shift).astype(np.float32)


def fit_words(docs: list[tuple[int, list[bytes]]], landmarks: int, seed: int) -> tuple[np.ndarray, float]:
    """Weights of the triples, from (label, words) of documents or sentences.

    Which words make a toxic text toxic is not known. The first guess are those that
    are most typical of toxic texts; then the machine's own choice, twice.
    """
    rng = np.random.default_rng(seed)
    texts = [(label, set(words)) for label, words in docs]
    n_toxic = sum(label for label, _ in texts)
    toxic = Counter(w for label, ws in texts if label for w in ws)
    clean = Counter(w for label, ws in texts if not label for w in ws)
    odds = {w: np.log((n + 0.5) / (n_toxic + 1)) - np.log((clean[w] + 0.5) / (len(texts) - n_toxic + 1)) for w, n in toxic.items()}
    by_odds = [sorted(ws, key=lambda w: (-odds[w], w)) for label, ws in texts if label and ws]
    suspects = [w for ws in by_odds for w in ws[:SUSPECTS]]
    plain = sorted(clean)
    plain = [plain[i] for i in rng.permutation(len(plain))[:20_000]]
    typical = [w for w, _ in Counter(suspects).most_common(landmarks // 2)]
    marks = list(dict.fromkeys(typical + plain[: landmarks - len(typical)]))
    word, bucket, weight = triples(marks)
    # Row 0 stands for all triples that no landmark has.
    used, row = np.unique(bucket, return_inverse=True)
    row_of = np.zeros(BUCKETS, np.int32)
    row_of[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(used) + 1, len(marks)), np.float32)
    np.add.at(table, (row + 1, word), weight)

    def similar(words: list[bytes]) -> np.ndarray:
        found = np.zeros((len(words), len(marks)), np.float32)
        for at in range(0, len(words), 500):
            word, bucket, weight = triples(words[at : at + 500])
            order = np.argsort(word, kind="stable")
            first = np.flatnonzero(np.diff(word[order], prepend=-1))
            if len(first):
                shared = table[row_of[bucket[order]]] * weight[order][:, None].astype(np.float32)
                found[at + word[order][first]] = np.add.reduceat(shared, first)
        return found

    values, vectors = np.linalg.eigh(similar(marks) + 1e-3 * np.eye(len(marks)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    negative = np.hstack((similar(plain) @ whiten, np.ones((len(plain), 1))))
    often = np.array([clean[w] for w in plain], float)
    choices = sorted({w for ws in by_odds for w in ws[: 2 * SUSPECTS]})
    place = {w: i for i, w in enumerate(choices)}
    positive = np.hstack((similar(choices) @ whiten, np.ones((len(choices), 1))))
    for _ in range(3):
        picked = Counter(suspects)
        at = [place[w] for w in picked]
        times = np.array(list(picked.values()), float)
        rows = np.vstack((positive[at], negative))
        target = np.repeat([1.0, -1.0], [len(at), len(plain)])
        found = newton(rows, target, np.concatenate((times / times.sum(), often / often.sum())) * len(texts), 1.0, False)
        score = dict(zip(choices, positive @ found))
        suspects = [w for ws in by_odds for w in sorted(ws[: 2 * SUSPECTS], key=lambda w: (-score[w] - odds[w], w))[:SUSPECTS]]
    by_triple = np.zeros(BUCKETS, np.float32)
    by_triple[used] = (table @ (whiten @ found[:-1]))[1:]
    return by_triple, float(found[-1])


@dataclass
class Scorer:
    """Applies a model to texts and remembers the scores of words, up to ``most_words`` of them."""

    model: InsultModel
    most_words: int = 250_000
    seen: dict[bytes, float] = field(default_factory=dict)

    def features(self, texts: list[list[bytes]]) -> np.ndarray:
        """The highest word scores of each text, the logarithm of its number of words and a constant."""
        if len(self.seen) > self.most_words:
            self.seen = {}
        new = list({w for words in texts for w in words if w not in self.seen})
        self.seen.update(zip(new, self.model.word_scores(new).tolist()))
        found = np.full((len(texts), TOP + 2), -1.0)
        for row, words in enumerate(texts):
            scores = np.fromiter(map(self.seen.__getitem__, words), np.float32, len(words))
            top = np.sort(np.partition(scores, -TOP)[-TOP:] if len(scores) > TOP else scores)[::-1]
            found[row, : len(top)] = top
            found[row, TOP] = np.log1p(len(words))
        found[:, -1] = 1
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margin = self.features([split_words(t) for t in texts]) @ self.model.judge
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_insults(texts: list[tuple[int, str]], landmarks: int = 160, seed: int = 11) -> InsultModel:
    """Learn from (label, text): half of the texts teach the words, the other half how to judge a document."""
    one_copy: dict[bytes, bytes] = {}
    docs = [(label, [one_copy.setdefault(w, w) for w in split_words(text)]) for label, text in texts]
    half = [docs[0::2], docs[1::2]]
    if any(len({label for label, _ in part}) < 2 for part in half):
        share = sum(label for label, _ in docs) / len(docs) if docs else 0.0
        judge = np.zeros(TOP + 2)
        judge[-1] = np.log((share + 1e-4) / (1 - share + 1e-4))
        return InsultModel(np.zeros(BUCKETS, np.float32), 0.0, judge)
    model = InsultModel(*fit_words(half[0], landmarks, seed), np.zeros(TOP + 2))
    rows = Scorer(model).features([words for _, words in half[1]])
    target = np.array([1.0 if label else -1.0 for label, _ in half[1]])
    model.judge = newton(rows, target, np.ones(len(rows)), 0.1, True)
    return model


def score_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 4000, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the likelihood that it is toxic.

    ``labels`` has rows (``doc_id``, ``label``); nulls are left out, and at most
    ``most_rows`` of them, picked by a hash of the id, are learnt from. Null and empty texts are
    scored as texts without words. With one label only, or none, all scores are
    alike. Repeated rows are all returned. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    known = picked_ids(labels.where("label IS NOT NULL").select("doc_id", "label"), most_rows)
    # At most most_rows ids and labels are sent to the tasks.
    learn = rows.join(F.broadcast(known), "doc_id").orderBy("doc_id").select("label", "text").collect()
    sent = docs.sparkSession.sparkContext.broadcast(fit_insults([(r["label"], r["text"]) for r in learn]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            for part in text_parts(batch):
                score = pa.array(scorer.scores(part["text"].to_pylist()), pa.float64())
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": score})

    return rows.mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")
