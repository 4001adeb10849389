"""Versioned Parquet tables: every change is written as a new version folder.

Parquet has no in-place merge, so an upsert reads the latest version and
writes the result as the next one. A job never overwrites the version it is
reading, and a failed write leaves the previous version as the latest
committed one (a version counts only once its _SUCCESS marker exists).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.storage import child_folders, is_committed, join

_PREFIX = "v="


def _committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, folder) of the committed versions under ``root``, oldest first."""
    out = []
    for name in child_folders(spark, root):
        number = name.removeprefix(_PREFIX).split("-")[0]
        if name.startswith(_PREFIX) and number.isdigit() and is_committed(spark, join(root, name)):
            out.append((int(number), name))
    return sorted(out)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    return [number for number, _ in _committed(spark, root)]


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version, or None when the table has none."""
    found = _committed(spark, root)
    return spark.read.parquet(join(root, found[-1][1])) if found else None


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return the stored rows.

    Every run writes a folder of its own. Two runs at once may take the same number;
    neither overwrites the other, and one of the two then counts as the latest.
    """
    spark = df.sparkSession
    vs = versions(spark, root)
    path = join(root, f"{_PREFIX}{(vs[-1] + 1) if vs else 1:08d}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
