"""Exact duplicates by naming blocks.

Texts are cut into blocks of a fixed length. All different blocks are sorted and
numbered: a block's number is its name. Adjacent names are then paired, the
different pairs numbered in turn, and so on until one name is left per document.
Two documents get the same last name only if their texts are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import SPACE_CLASS, row_number, stored


PARTS = 1024  # of a group of equal texts


def one_spaced(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]++", " ")


def cut_blocks(text: Column, size: int) -> Column:
    """The text's UTF-8 bytes in blocks of ``size``; the last may be shorter. An empty text is one empty block."""

    def cut(data: Column) -> Column:
        last = F.greatest(F.floor((F.octet_length(data) - 1) / size), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))

    # The one-element array makes Spark compute the bytes once, not once per block.
    return F.flatten(F.transform(F.array(F.encode(text, "UTF-8")), cut))


def mark(block: Column, seed: int) -> Column:
    """A 128-bit checksum that stands for a block once ``name_blocks`` has shown that it tells all blocks apart."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(~seed)).alias("b"))


def number_sorted(different: DataFrame, by: list[str]) -> DataFrame:
    """Add ``name``: a whole number per row, rising in sort order inside each partition."""
    return different.sortWithinPartitions(*by).withColumn("name", row_number())


def name_blocks(texts: DataFrame, size: int, checksum=mark) -> tuple[DataFrame, DataFrame]:
    """The texts with the marks of their blocks, and the name and number of uses of each mark.

    Blocks are sorted and compared by content. Only afterwards are they looked up by
    mark, and only if no two different blocks share one; else other marks are tried.
    """
    for seed in count(1):
        blocks = texts.select(F.explode(cut_blocks(F.col("text"), size)).alias("block"))
        different = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("uses"))
        names = stored(
            number_sorted(different, ["block"]).select(checksum(F.col("block"), seed).alias("mark"), "name", "uses"),
            "block-names",
        )
        if names.groupBy("mark").count().where("count > 1").isEmpty():
            marks = F.transform(cut_blocks(F.col("text"), size), lambda b: checksum(b, seed))
            return texts.withColumn("marks", marks).drop("text"), names


def exact_duplicates(
    docs: DataFrame, size: int = 4096, doc_id: str = "doc_id", text: str = "text", checksum=mark
) -> DataFrame:
    """Group equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, one row per document.

    Texts are equal when they agree after each run of white space is replaced by
    one space; null counts as empty. ``keep_id`` is the smallest id of the group and
    ``kept`` marks its row. Of rows that repeat an id and a text, one is kept. A row
    without an id stays only if no equal text has one. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), one_spaced(F.col(text)).alias("text"))
    marked, names = name_blocks(texts.withColumn("text_sha256", F.sha2("text", 256)), size, checksum)
    rows = stored(marked.withColumn("row", row_number()), "marked-documents")
    # A document with a block that is used once has no equal. The others go on with the names of their blocks.
    shared = names.where("uses > 1").select("mark", "name")
    named = rows.select("row", F.size("marks").alias("n"), F.posexplode("marks").alias("at", "mark")).join(shared, "mark")
    whole = named.groupBy("row").agg(F.count(F.lit(1)).alias("found"))
    open_rows = named.join(whole, "row").where("found = n").select("row", "n", "at", "name")
    finished = None
    level = 0
    while True:
        open_rows = stored(open_rows, "names")
        done = open_rows.where("n = 1").select("row", F.lit(level).alias("level"), "name")
        finished = done if finished is None else finished.unionByName(done)
        going = open_rows.where("n > 1")
        if going.isEmpty():
            break
        half = F.floor(F.col("at") / 2).cast("int")
        pairs = going.groupBy("row", "n", half.alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pair_names = number_sorted(pairs.select("left", "right").distinct(), ["left", "right"])
        open_rows = pairs.join(pair_names, ["left", "right"]).select(
            "row", F.ceil(F.col("n") / 2).cast("int").alias("n"), "at", "name"
        )
        level += 1
    # A group may hold a large share of all rows, so its rows are dealt over parts that each get the group's result.
    identities = finished.join(rows.select("row", "doc_id"), "row").withColumn("part", F.pmod("row", F.lit(PARTS)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    parts = identities.groupBy("level", "name", "part").agg(first.alias("keep"), F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy("level", "name").agg(F.min("keep").alias("keep"), F.sum("n").alias("group_size"))
    results = parts.select("level", "name", "part").join(groups.where("group_size > 1"), ["level", "name"])
    members = identities.join(results, ["level", "name", "part"]).select("row", "keep", "group_size")
    return rows.select("row", "doc_id", "text_sha256").join(members, "row", "left").select(
        "doc_id",
        F.coalesce("keep.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep.row", "row") == F.col("row")).alias("kept"),
        "text_sha256",
    )
