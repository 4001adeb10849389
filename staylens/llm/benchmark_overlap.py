"""Benchmark passages inside training documents.

Documents are indexed shard by shard, and every window of consecutive benchmark
words is searched in each index. The places found are merged into spans of
document words to remove. A stretch of a document can hold a window only if all of
its words occur in the benchmark, so the index leaves out all other words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import text_parts
from staylens.llm.word_index import WordIndex

# Byte by byte: A-Z become a-z, digits, a-z and all bytes of non-ASCII characters stay, the rest separates words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = "array<struct<start:int,length:int>>"


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split() if text else []


@dataclass
class Windows:
    """Different windows of benchmark words and the items that have them."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray  # a row for each window, its words at the right
    lengths: np.ndarray
    item_starts: np.ndarray  # items of window w: items[item_starts[w]:item_starts[w + 1]]
    items: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], width: int) -> Windows:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in enumerate(texts):
            words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + width]), set()).add(item)
        lengths = np.array([len(w) for w in owners], np.int64)
        patterns = np.zeros((len(owners), width), np.int64)
        for row, window in enumerate(owners):
            patterns[row, width - len(window) :] = window
        counts = [len(o) for o in owners.values()]
        items = np.array([i for o in owners.values() for i in sorted(o)], np.int64)
        return cls(vocabulary, patterns, lengths, np.concatenate(([0], np.cumsum(counts, dtype=np.int64))), items)


def keep_runs(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``least`` known words, each followed by a 0, and the place of each in ``words``."""
    known = np.concatenate(([0], words > 0, [0])).astype(np.int8)
    change = np.flatnonzero(np.diff(known))
    start, stop = change[::2], change[1::2]
    long = stop - start >= least
    start, stop = start[long], stop[long]
    sizes = stop - start + 1
    place = np.repeat(stop + 1 - np.cumsum(sizes), sizes) + np.arange(int(sizes.sum()))
    kept = words[np.minimum(place, len(words) - 1)]
    kept[np.cumsum(sizes) - 1] = 0
    return kept, place


def search_shard(words: np.ndarray, starts: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words of a shard are hit, and the different (document, item) pairs.

    ``words`` are word numbers, 0 where the benchmark lacks the word; a 0 stands after
    each document. ``starts`` are the documents' first places and the end.
    """
    hit = np.zeros(len(words) + 1, np.int64)
    none = np.zeros(0, np.int64)
    if not len(windows.lengths):
        return hit[:-1] > 0, none, none
    runs, place = keep_runs(words, int(windows.lengths.min()))
    if not len(runs):
        return hit[:-1] > 0, none, none
    window, at = WordIndex(runs, len(windows.vocabulary)).find(windows.patterns)
    at = place[at]
    hit += np.bincount(at, minlength=len(hit)) - np.bincount(at + windows.lengths[window], minlength=len(hit))
    doc = np.searchsorted(starts, at, side="right") - 1
    doc, window = np.unique(np.stack((doc, window)), axis=1)
    times = windows.item_starts[window + 1] - windows.item_starts[window]
    item_at = np.repeat(windows.item_starts[window + 1] - np.cumsum(times), times) + np.arange(int(times.sum()))
    doc, item = np.unique(np.stack((np.repeat(doc, times), windows.items[item_at])), axis=1)
    return np.cumsum(hit)[:-1] > 0, doc, item


def overlap_columns(texts: list[bytes | None], earlier: pa.Array, windows: Windows, ids: pa.Array) -> list[pa.Array]:
    """Number of words, merged spans and item ids of each text of one shard. ``earlier`` spans are merged in."""
    numbers, starts = [], [0]
    get = windows.vocabulary.get
    for text in texts:
        words = split_words(text)
        numbers.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
        numbers.append(np.zeros(1, np.int32))
        starts.append(starts[-1] + len(words) + 1)
    starts = np.array(starts, np.int64)
    hit, doc, item = search_shard(np.concatenate(numbers).astype(np.int64), starts, windows)
    for row in np.flatnonzero(np.diff(earlier.offsets.to_numpy())):
        for span in earlier[int(row)].as_py():
            hit[starts[row] + span["start"] :][: span["length"]] = True
    change = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])).astype(np.int8)))
    begin, end = change[::2], change[1::2]
    owner = np.searchsorted(starts, begin, side="right") - 1
    rows = np.arange(len(texts) + 1)
    spans = pa.StructArray.from_arrays(
        [pa.array(begin - starts[owner], pa.int32()), pa.array(end - begin, pa.int32())], ["start", "length"]
    )
    return [
        pa.array(np.diff(starts) - 1, pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, rows), pa.int32()), spans),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, rows), pa.int32()), ids.take(pa.array(item))),
    ]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, shard_bytes: int = 16_000_000, block_bytes: int = 16_000_000,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` of every document.

    A window is ``width`` consecutive words of an item; an item of fewer words is one
    window. ``spans`` (``start``, ``length`` in words) cover all occurrences of windows;
    ``items`` are the ids of the items they belong to, each once, without nulls.

    Shards take about ``shard_bytes`` of text. The benchmark is sent to the tasks in
    blocks of about ``block_bytes``, one pass over the documents for each. Null texts
    have no words. Repeated rows are all returned. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).alias("item"), F.encode(F.col(item_text), "UTF-8").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    id_type, item_type = (f.dataType.simpleString() for f in (docs.schema[doc_id], items.schema["item"]))
    found = docs.select(
        F.col(doc_id).alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("text"), F.array().cast(FOUND).alias("spans"),
        F.array().cast(f"array<{item_type}>").alias("items"),
    )
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        sent = spark.sparkContext.broadcast((Windows.of(mine["text"].to_pylist(), width), mine["item"].combine_chunks()))
        last = block == blocks - 1

        def run(batches: Iterator[pa.RecordBatch], sent=sent, last=last) -> Iterator[pa.RecordBatch]:
            windows, ids = sent.value
            for batch in batches:
                for shard in text_parts(batch, most=shard_bytes):
                    texts = shard["text"].to_pylist()
                    n_words, spans, more = overlap_columns(texts, shard["spans"], windows, ids)
                    items = [a + [i for i in b if i is not None] for a, b in zip(shard["items"].to_pylist(), more.to_pylist())]
                    columns = {"doc_id": shard["doc_id"], "text": pa.nulls(len(texts), pa.binary()) if last else shard["text"]}
                    columns |= {"n_words": n_words, "spans": spans, "items": pa.array(items, more.type)}
                    yield pa.RecordBatch.from_pydict(columns)

        found = found.mapInArrow(
            run, f"doc_id {id_type}, text binary, n_words long, spans {FOUND}, items array<{item_type}>"
        )
    return found.select("doc_id", "n_words", "spans", F.array_distinct("items").alias("items"))


def overlap_digest(found: DataFrame) -> DataFrame:
    """Counts of hit words and items per document, with a digest of the item ids."""
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
