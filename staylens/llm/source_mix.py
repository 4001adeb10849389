"""Mixing document sources to target weights in words.

Each source gets a target number of words. Equal blocks of words are apportioned
to the sources by highest quotients (Sainte-Lague), then, source by source, to its
shards of documents. Every shard puts its documents in seeded random order and
fills its blocks from the front, beginning again once it is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import SPACE_CLASS, stored

WEIGHTS = (3, 1, 2)


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target words of each source, from (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by them. No target exceeds ``most`` times its source's
    size; what is cut off goes to the others by weight. With sources ordered by
    limit per weight, those up to some place stop at their limit and the rest
    divide what is left, so running sums give all targets at once.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    place = (F.row_number().over(in_order) - 1) % len(weights)
    ranked = sizes.select(
        "source", "source_size", (F.col("source_size") * most).alias("limit"),
        F.get(F.array(*map(F.lit, weights)), place).cast("double").alias("weight"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(onwards)  # words per weight if this source and all after it are below their limit
    return (
        ranked.withColumn("rate", rate)
        .withColumn("free", F.col("rate") * F.col("weight") < F.col("limit"))
        # All free sources share the rate of the first free one.
        .withColumn("level", F.min_by(F.when(F.col("free"), F.col("rate")), F.when(F.col("free"), F.col("limit") / F.col("weight"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def apportion(claims: DataFrame, votes: str, seats: str, within: list[str], order: list[str]) -> DataFrame:
    """Add ``quota``: whole seats given by highest quotients votes/1, votes/3, votes/5, ...

    Rows that agree in ``within`` share the number in ``seats``. Divisors a little
    too large and too small give every row a least and a most number of seats; they
    differ by about two seats per row, so only those few quotients are ranked. Ties
    go by ``order``. Without votes there are no seats.
    """
    group = Window.partitionBy(*within)
    total, n = F.sum(votes).over(group), F.count(F.lit(1)).over(group)

    def rounded(divisor_seats: Column) -> Column:
        quota = F.col(votes) * F.greatest(divisor_seats, F.lit(0.0)) / total
        return F.when(total > 0, F.floor(quota + 0.5)).otherwise(0).cast("long")

    bounds = claims.withColumn("_least", rounded(F.col(seats) - n / 2 - 1)).withColumn("_most", rounded(F.col(seats) + n / 2 + 1))
    open_seats = bounds.withColumn("_open", F.col(seats) - F.sum("_least").over(group)).withColumn(
        "_seat", F.explode_outer(F.when(F.col("_most") > F.col("_least"), F.sequence(F.col("_least") + 1, F.col("_most"))))
    )
    quotient = F.col(votes) / (2 * F.col("_seat") - 1)
    rank = F.row_number().over(group.orderBy(F.desc_nulls_last(quotient), *order, "_seat"))
    won = open_seats.withColumn("_won", (F.col("_seat").isNotNull() & (rank <= F.col("_open"))).cast("long"))
    return won.groupBy(*claims.columns).agg((F.first("_least") + F.sum("_won")).alias("quota"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17,
    block_words: int = 128, shard_words: int = 1_000_000, doc_id: str = "doc_id", text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (both of the document's
    source) and ``taken``, repeats counted: at most ``most`` times the size. A
    source's taken words are within a block or two of its target; a block has at most
    ``block_words`` words and a fiftieth of the smallest target. Documents of a
    source are spread over shards of about ``shard_words`` words, so no source is
    handled by one task. The same documents and seed give the same mix.

    Null texts have size 0. A null source is a source of its own. Rows that repeat
    an id and a size are interchangeable. Other columns are ignored.
    """
    sized = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")),
        "sizes",
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.least(F.floor(smallest / 50), F.lit(block_words)), F.lit(1)).cast("long")
    targets = targets.withColumn("block", block)
    seats = F.round(F.sum("target").over(everything) / F.col("block")).cast("long")
    sources = stored(
        apportion(targets.withColumn("seats", seats), "target", "seats", [], ["source"])
        .withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).cast("long")),
        "source-quotas",
    )
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = (
        sized.join(
            sources.select(F.col("source").alias("_source"), "source_size", "target", "block", "shards", F.col("quota").alias("seats")),
            F.col("source").eqNullSafe(F.col("_source")),
        )
        .withColumn("place", place)
        .withColumn("shard", F.pmod("place", "shards"))
    )
    by_shard = placed.groupBy("source", "shard", "seats", "block").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(by_shard, "shard_size", "seats", ["source"], ["shard"]).select(
        F.col("source").alias("_source2"), F.col("shard").alias("_shard"), "shard_size",
        F.least(F.col("quota") * F.col("block"), F.floor(F.col("shard_size") * most)).cast("long").alias("words"),
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "place"), "doc_id", "size")
    start = F.sum("size").over(order) - F.col("size")
    laid = placed.withColumn("start", start).join(
        quotas, F.col("source").eqNullSafe(F.col("_source2")) & (F.col("shard") == F.col("_shard"))
    )
    # The blocks cover whole rounds through the shard and then its front.
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    front = F.col("words") - rounds * F.col("shard_size")
    rest = F.greatest(F.least(front - F.col("start"), F.col("size")), F.lit(0))
    return laid.select(
        "doc_id", "size", "source_size", "target", (rounds * F.col("size") + rest).cast("long").alias("taken")
    )
