"""Upserts into keyed tables: the listing catalogue and its per-scrape history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(current: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Insert or update rows by ``key``, touching only the columns ``updates`` supplies.

    For keys present in ``updates`` its columns replace the current values (a
    null in ``updates`` is written as null); all other columns and all other
    rows are kept. Columns new to the table are added. One shuffle join on the
    key; rerunning with the same updates gives the same table.
    """
    if current is None:
        return updates
    cur_cols = [c for c in current.columns if c != key]
    upd_cols = [c for c in updates.columns if c != key]
    c, u = current.alias("c"), updates.alias("u")
    joined = c.join(u, F.col(f"c.{key}") == F.col(f"u.{key}"), "full_outer")
    present = F.col(f"u.{key}").isNotNull()
    out = [F.coalesce(F.col(f"u.{key}"), F.col(f"c.{key}")).alias(key)]
    for col in cur_cols:
        if col in upd_cols:
            out.append(F.when(present, F.col(f"u.{col}")).otherwise(F.col(f"c.{col}")).alias(col))
        else:
            out.append(F.col(f"c.{col}").alias(col))
    out += [F.col(f"u.{col}").alias(col) for col in upd_cols if col not in cur_cols]
    return joined.select(*out)


def apply_scrape(current: DataFrame | None, scrape: DataFrame, key: str = "listing_id",
                 order: str = "scraped_at") -> DataFrame:
    """Merge one scrape into a history table with an ``n_scrapes`` count.

    A scrape row wins only when it is newer than the stored row. Each scrape that
    has the listing counts, late ones too, so apply a scrape only once.
    """
    fresh = scrape.withColumn("n_scrapes", F.lit(1))
    if current is None:
        return fresh
    cols = [c for c in current.columns if c not in (key, "n_scrapes")]
    c, u = current.alias("c"), fresh.alias("u")
    joined = c.join(u, F.col(f"c.{key}") == F.col(f"u.{key}"), "full_outer")
    newer = F.col(f"u.{key}").isNotNull() & (
        F.col(f"c.{key}").isNull() | (F.col(f"u.{order}") > F.col(f"c.{order}"))
    )
    out = [F.coalesce(F.col(f"c.{key}"), F.col(f"u.{key}")).alias(key)]
    out += [F.when(newer, F.col(f"u.{col}")).otherwise(F.col(f"c.{col}")).alias(col) for col in cols]
    count = F.coalesce(F.col("c.n_scrapes"), F.lit(0)) + F.when(F.col(f"u.{key}").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    out.append(count.cast("int").alias("n_scrapes"))
    return joined.select(*out)
