"""Helpers shared by the job plans: workspace layout, write-then-read and rows kept for several outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from staylens.sources import versioned
from staylens.sources.storage import join, workspace


class Workspace:
    """Where the jobs over one data folder keep their tables.

    ``root`` defaults to a folder below the session's shared checkpoint folder,
    keyed by the data folder, so reruns over the same data reuse their tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root or workspace(spark, data_dir)

    def path(self, *parts: str) -> str:
        return join(self.root, *parts)

    def new_folder(self, *parts: str) -> str:
        """A folder that no earlier run has used, so that a table is never replaced under its readers."""
        return self.path(*parts, uuid.uuid4().hex)

    @property
    def metrics(self) -> str:
        return self.path("tables", "city_metrics")


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and return the stored rows.

    Earlier versions stay, so whoever still reads one is not disturbed.
    """
    return versioned.write_next(df, path)


def store_at(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` at ``path``, in place of what was there, and return the stored rows.

    Downstream steps then read the stored result instead of recomputing its
    lineage, and a lost executor costs a re-read, not a recomputation.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for a block that writes several outputs from it: the first one computes its rows, the others reread them.

    They stay on the executors' local disks, so any size fits and no memory is taken from the tasks.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()
