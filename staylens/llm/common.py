"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import join, shared_root

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared folder and return the stored rows.

    Later steps read the stored rows, so a lost executor costs a re-read, and
    values such as row numbers stay as they were first written.
    """
    spark = df.sparkSession
    path = join(shared_root(spark), "staylens-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(col: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(col, UPPER, UPPER.lower())


def row_number() -> Column:
    """A distinct number per row. Store the rows before using it twice."""
    return F.monotonically_increasing_id()


def picked_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, those with the lowest hashes of ``doc_id``.

    The rows are counted first, so that each task hands on only its share of about
    twice as many. Give it few and narrow columns.
    """
    spread = 1 << 40
    place = F.pmod(F.xxhash64("doc_id"), F.lit(spread))
    below = min(spread, spread * (2 * most + 100) // max(1, rows.count()))
    return rows.where(place < below).orderBy(place, "doc_id").limit(most)
