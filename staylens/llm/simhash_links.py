"""Near-duplicate documents by SimHash fingerprints, found with a pigeonring filter.

A fingerprint's 64 bits are cut into a ring of ``max_bits + 1`` segments. If two
fingerprints differ in at most ``max_bits`` bits, the ring has a segment from which
every run of consecutive segments stays within its proportional share of the
differences: the first segment is equal, the first two differ in at most one bit,
and so on. Fingerprints meet in a join on two consecutive segments, one of them
with a bit flipped; the rest of the chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staylens.llm.common import stored
from staylens.llm.components import connected_components

BITS = 64
# Row v: the eight bits of byte v, lowest first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
BYTE_PLACE = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased; words are runs of characters other than ASCII white space.
    A bit is 1 if it is set in over half of the XXH64 hashes of all word shingles,
    repeats included. Fewer words than a shingle make one shingle; none give 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        pieces = [b" ".join(words)]
    else:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(seed)), np.uint64)
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACE).ravel(), minlength=2048)
    counts = np.einsum("pv,vb->pb", by_byte.reshape(8, 256), BYTE_BITS)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits.ravel(), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle: int, seed: int) -> DataFrame:
    """(``doc_id``, ``bits``) from (``doc_id``, ``text`` as bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of each segment of the ring."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(bits: Column, at: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(bits, at[0]).bitwiseAND(F.lit((1 << at[1]) - 1))


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of fingerprints that differ in 1 to ``max_bits`` bits, from distinct ``bits``.

    A pair may occur more than once. ``max_bits`` is 1 to 7.
    """
    ring = segments(max_bits)
    n = len(ring)
    exact, flipped = [], []
    for i in range(n):
        first, second = _segment(F.col("bits"), ring[i]), _segment(F.col("bits"), ring[(i + 1) % n])

        def key(value: Column, i: int = i, first: Column = first) -> Column:
            return F.struct(F.lit(i).alias("start"), first.alias("first"), value.alias("second"))

        exact.append(key(second))
        # Only zeros are flipped: of two segments that differ in one bit, one has the zero.
        flipped += [
            F.when(second.bitwiseAND(F.lit(1 << bit)) == 0, key(second + F.lit(1 << bit)))
            for bit in range(ring[(i + 1) % n][1])
        ]
    stored_side = prints.select(F.col("bits").alias("b"), F.explode(F.array(*exact)).alias("key"))
    asking = prints.select(F.col("bits").alias("a"), F.explode(F.array_compact(F.array(*exact, *flipped))).alias("key"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(True)
    for i in range(n):
        run = F.lit(0)
        for length in range(1, n + 1):
            run = run + F.bit_count(_segment(differ, ring[(i + length - 1) % n]))
            if length > 2:
                chain = chain & ((F.col("key.start") != i) | (run <= length * max_bits // n))
    met = asking.join(stored_side, "key").where("a <> b")
    return met.where(chain).where(F.bit_count(differ) <= max_bits).select("a", "b")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach. Each different fingerprint
    is compared once, however many documents have it. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows are all returned.
    Rows without an id link others too, and get the smallest id of their group, if any.
    Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.encode(F.col(text), "UTF-8").alias("text"))
    printed = stored(add_fingerprints(rows, shingle, seed), "fingerprints")
    prints = stored(printed.groupBy("bits").agg(F.min("doc_id").alias("least")), "different-fingerprints")
    links = stored(near_pairs(prints.select("bits"), max_bits), "near-fingerprints")
    # Links join fingerprints, not ids: a document without an id still connects its neighbours.
    found = connected_components(links)
    components = found.union(found.select("component", "component").distinct())
    linked = prints.join(components, prints["bits"] == components["node"]).select("bits", "least", "component")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    reached = linked.join(least, "component").select("bits", "component_id")
    groups = prints.join(reached, "bits", "left").select("bits", F.coalesce("component_id", "least").alias("component_id"))
    # Stored, so that Spark knows their size before it shuffles the documents, many of which may share a fingerprint.
    groups = stored(groups, "fingerprint-groups")
    return printed.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
