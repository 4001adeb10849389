"""The language of every word, and so of every document, by a linear-chain conditional random field.

A word's score for each language comes from its affixes, its letter trigrams and
a lexicon of common words; learned transitions between neighbouring words carry
context, so a word that several languages share takes the language around it.
Forward-backward gives each word a probability per language. A document's language
is the one with the largest share of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import text_parts
from staylens.llm.common import picked_ids

# Byte by byte, for lower-cased text: sentence ends become 1, other ASCII characters but letters become spaces.
MARKS = bytes(1 if chr(b) in ".!?\n" else b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
END = b"\x01"
FEATURES = 1 << 17
AFFIXES = [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3)]  # (0 at the front or 1 at the back, letters)
LONGEST_CHAIN = 64  # a longer sentence goes on in the next chain
UNDETERMINED = "und"
LEAST_EXPECTED = 10  # known words that a text should have before their absence tells anything


def split_tokens(text: str | None) -> list[bytes]:
    """Lower-cased words and sentence ends of a text."""
    return (text or "").lower().encode("utf-8", "replace").translate(MARKS).replace(END, b" \x01 ").split()


def _hashed(codes: list[np.ndarray], kind: int) -> np.ndarray:
    mixed = np.full(codes[0].shape, kind + 1, np.uint64)
    for code in codes:
        mixed = (mixed ^ code) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(FEATURES)).astype(np.int64)


def word_features(words: list[bytes], lexicon: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, one after the other, and how many each has.

    A word has six affixes, its entry in the lexicon (or the mark of having none)
    and its letter trigrams, edges included.
    """
    text = "^" + "$^".join(w.decode() for w in words) + "$"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.diff(np.append(np.flatnonzero(codes == ord("^")), len(codes)))
    begin = np.cumsum(sizes) - sizes
    last = begin + sizes - 1
    affixes = [
        _hashed([codes[np.clip(last - i if back else begin + i, begin, last)] for i in range(1, n + 1)], 2 * n + back)
        for back, n in AFFIXES
    ]
    entries = np.fromiter(map(lexicon.get, words, repeat(0)), np.int64, len(words))
    fixed = np.stack([*affixes, FEATURES + entries], 1)
    inside = np.ones(len(codes), bool)
    inside[last] = inside[last - 1] = False
    at = np.flatnonzero(inside)
    counts = sizes - 2 + fixed.shape[1]
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    found = np.empty(len(place), np.int64)
    found[place < fixed.shape[1]] = fixed.ravel()
    found[place >= fixed.shape[1]] = _hashed([codes[at], codes[at + 1], codes[at + 2]], 0)
    return found, counts


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, start: np.ndarray, moves: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and the expected transitions if asked for.

    ``scores`` has a row per word, chain after chain. All chains advance together.
    """
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = begins[order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # chains longer than each step
    fit = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    for t in range(steps):
        at = begins[: active[t]] + t
        now = fit[at] * (np.exp(start) if t == 0 else ahead[at - 1] @ step)
        ahead[at] = now / now.sum(1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(steps - 2, -1, -1):
        at = begins[: active[t + 1]] + t
        later = fit[at + 1] * back[at + 1]
        if count_moves:
            both = ahead[at][:, :, None] * step * later[:, None, :]
            expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        now = later @ step.T
        back[at] = now / now.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(1, keepdims=True), expected


def chain_lengths(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut tokens into chains: (which tokens are words, chain lengths), from a mark at each sentence end."""
    words = ~ends
    sentence = np.cumsum(ends)[words]
    first = np.concatenate(([True], sentence[1:] != sentence[:-1])) if len(sentence) else np.zeros(0, bool)
    begin = np.flatnonzero(first)
    place = np.arange(len(sentence)) - np.repeat(begin, np.diff(np.append(begin, len(sentence))))
    cuts = np.flatnonzero(place % LONGEST_CHAIN == 0)
    return words, np.diff(np.append(cuts, len(sentence)))


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[bytes, int]
    weights: np.ndarray  # feature x language
    start: np.ndarray
    moves: np.ndarray
    usual: float = 0.0  # share of words in the lexicon, in the learnt language where it is lowest

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros((0, len(self.languages)), np.float32)
        found, counts = word_features(words, self.lexicon)
        return np.add.reduceat(self.weights[found], np.cumsum(counts) - counts)


def fit_languages(sentences: list[tuple[str, str]], rounds: int = 6, batch: int = 400, seed: int = 5) -> LanguageModel:
    """Learn from (language, sentence) pairs.

    Sentences are joined in random pairs, so that the transitions see languages
    change. Weights follow the gradient of the chains' log-likelihood (Adagrad).
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in sentences})
    n = len(languages)
    words_of = [(languages.index(lang), [w for w in split_tokens(s) if has_letter(w)]) for lang, s in sentences]
    split = [(lang, words[at : at + LONGEST_CHAIN]) for lang, words in words_of for at in range(0, len(words), LONGEST_CHAIN)]
    common = Counter(w for _, words in split for w in set(words))
    lexicon = {w: i for i, w in enumerate((w for w, times in common.items() if times >= 5), 1)}
    weights = np.zeros((FEATURES + len(lexicon) + 1, n), np.float32)
    known, total = np.zeros(n), np.zeros(n)
    for lang, words in split:
        known[lang] += sum(w in lexicon for w in words)
        total[lang] += len(words)
    usual = float((known / np.maximum(total, 1)).min(initial=1.0))
    model = LanguageModel(languages, lexicon, weights, np.zeros(n), np.zeros((n, n)), usual)
    if n < 2:
        return model
    found, counts = word_features(list(common), lexicon)
    features = dict(zip(common, np.split(found, np.cumsum(counts)[:-1])))
    sums = [np.full_like(a, 1e-2) for a in (model.weights, model.start, model.moves)]
    for _ in range(rounds):
        order = rng.permutation(len(split))
        for at in range(0, len(order), batch):
            mine = [split[i] for i in order[at : at + batch]]
            chains = [mine[i : i + 2] for i in range(0, len(mine), 2)]
            words = [features[w] for _, ws in mine for w in ws]
            label = np.repeat([lang for lang, _ in mine], [len(ws) for _, ws in mine])
            lengths = np.array([sum(len(ws) for _, ws in chain) for chain in chains])
            flat, sizes = np.concatenate(words), np.array([len(w) for w in words])
            scores = np.add.reduceat(model.weights[flat], np.cumsum(sizes) - sizes)
            likely, expected = forward_backward(scores.astype(np.float64), lengths, model.start, model.moves, True)
            error = np.eye(n)[label] - likely
            begins = np.cumsum(lengths) - lengths
            inner = np.ones(len(label), bool)
            inner[begins] = False
            seen = np.zeros((n, n))
            np.add.at(seen, (label[:-1][inner[1:]], label[1:][inner[1:]]), 1)
            used, slot = np.unique(flat, return_inverse=True)
            by_feature = np.stack([np.bincount(slot, np.repeat(error[:, k], sizes)) for k in range(n)], 1)
            for value, total, rows, change in (
                (model.weights, sums[0], used, by_feature), (model.start, sums[1], slice(None), error[begins].sum(0)),
                (model.moves, sums[2], slice(None), seen - expected),
            ):
                total[rows] += change**2
                value[rows] += 0.3 * change / np.sqrt(total[rows])
    return model


def has_letter(word: bytes) -> bool:
    """True for words with any letter; marks that belong to letters, as in Hindi, count for nothing."""
    return word.isalpha() or any(map(str.isalpha, word.decode()))


class SeenWords(dict):
    """Numbers of words, given on first sight; 0 is a sentence end, 1 anything without a letter."""

    def __init__(self):
        super().__init__({END: 0})
        self.new: list[bytes] = []
        self.size = 2

    def __missing__(self, word: bytes) -> int:
        if not has_letter(word):
            self[word] = 1
            return 1
        self[word] = number = self.size
        self.size += 1
        self.new.append(word)
        return number


@dataclass
class Tagger:
    """Applies a model to texts and remembers the scores of words, up to ``most_words`` of them."""

    model: LanguageModel
    most_words: int = 250_000
    seen: SeenWords = field(default_factory=SeenWords)
    scores: np.ndarray | None = None
    known: np.ndarray | None = None

    def shares(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in the words of each text, all zero for texts without a letter; and how well they fit.

        The fit is the number of words in the lexicon as a part of the number expected
        in a learnt language; 1 where too few are expected to tell.
        """
        n = len(self.model.languages)
        if self.scores is None or self.seen.size > self.most_words:
            self.seen, self.scores, self.known = SeenWords(), np.zeros((2, n), np.float32), np.zeros(2, bool)
        tokens = [split_tokens(t) for t in texts]
        counts = np.array([len(t) + 1 for t in tokens])
        numbers = np.concatenate([np.fromiter(map(self.seen.__getitem__, [*t, END]), np.int64, len(t) + 1) for t in tokens])
        self.scores = np.concatenate((self.scores, self.model.word_scores(self.seen.new)))
        self.known = np.concatenate((self.known, np.fromiter((w in self.model.lexicon for w in self.seen.new), bool)))
        self.seen.new = []
        owner = np.repeat(np.arange(len(texts)), counts)[numbers != 1]
        numbers = numbers[numbers != 1]
        words, lengths = chain_lengths(numbers == 0)
        likely, _ = forward_backward(self.scores[numbers[words]], lengths, self.model.start.astype(np.float32), self.model.moves.astype(np.float32))
        owner = owner[words]
        sums = np.stack([np.bincount(owner, likely[:, k], len(texts)) for k in range(n)], 1)
        size = np.bincount(owner, minlength=len(texts))
        expected = self.model.usual * size
        fit = np.bincount(owner, self.known[numbers[words]], len(texts)) / np.maximum(expected, 1)
        return sums / np.maximum(size, 1)[:, None], np.where(expected < LEAST_EXPECTED, 1.0, fit)


def sample_sentences(labelled: DataFrame, most_docs: int, most_sentences: int) -> list[tuple[str, str]]:
    """(language, sentence) pairs: up to ``most_sentences`` from each of ``most_docs`` documents, picked by hash."""
    known = labelled.where("lang IS NOT NULL")
    # At most most_docs ids are sent to the tasks.
    picked = known.join(F.broadcast(picked_ids(known.select("doc_id"), most_docs).distinct()), "doc_id", "left_semi")
    sentences = F.transform(F.split("text", r"[.!?\n]+"), lambda s: F.struct(F.xxhash64(s).alias("h"), s.alias("s")))
    rows = (
        picked.where("text IS NOT NULL")
        .select("doc_id", "lang", F.slice(F.array_sort(sentences), 1, most_sentences)["s"].alias("sentences"))
        .orderBy("doc_id", "sentences")
    )
    return [(r["lang"], s) for r in rows.collect() for s in r["sentences"]]


def tag_languages(
    docs: DataFrame, labelled: DataFrame, most_docs: int = 1500, most_sentences: int = 12, doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``shares`` and ``fit`` of every document.

    The model learns from a sample of ``labelled`` (``doc_id``, ``text``, ``lang``): at
    most ``most_sentences`` sentences from each of ``most_docs`` documents. ``shares``
    maps each language to its share of the document's words; ``lang_pred`` is the
    largest (ties: the first by name) and ``score`` its share. ``fit`` is near 1 or above for
    texts in a learnt language and near 0 for others, whose common words are not known; texts
    too short to tell have 1. Texts that are null or have no
    letter are ``und`` with score 0, as are all texts if no labelled one has a letter.
    Repeated rows are all returned. Other columns are ignored.
    """
    model = fit_languages(sample_sentences(labelled, most_docs, most_sentences))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(sent.value)
        languages = sent.value.languages
        for batch in batches:
            for part in text_parts(batch):
                n = part.num_rows
                shares, fit = tagger.shares(part["text"].to_pylist()) if languages else (np.zeros((n, 0)), np.ones(n))
                best = shares.argmax(1) if languages else np.zeros(n, int)
                score = shares.max(1, initial=0)
                names = [languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, score)]
                by_language = pa.MapArray.from_arrays(
                    pa.array(np.arange(n + 1) * len(languages), pa.int32()), pa.array(languages * n, pa.string()), pa.array(shares.ravel(), pa.float64())
                )
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(np.minimum(score, 1.0)), "shares": by_language, "fit": pa.array(fit)}
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, shares map<string,double>, fit double"
    )
