"""Versions written at the same time, and names for input files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from staylens.sources import versioned
from staylens.sources.storage import input_stamp


def test_runs_at_once_write_their_own_versions(spark, scratch):
    root = f"{scratch}/table"
    with ThreadPoolExecutor(4) as pool:
        stored = list(pool.map(lambda n: versioned.write_next(spark.range(n, n + 1), root), range(4)))
    assert [df.first().id for df in stored] == [0, 1, 2, 3]
    assert len(versioned.versions(spark, root)) == 4
    versioned.write_next(spark.range(9, 10), root)
    assert versioned.latest(spark, root).first().id == 9


def test_stamp_follows_only_the_files_read(spark, scratch):
    # A folder whose name is encoded in file addresses.
    folder = f"{scratch}/a table"
    spark.range(5).repartition(3).write.parquet(folder)
    first = input_stamp(spark.read.parquet(folder))
    spark.range(5).write.parquet(f"{scratch}/other")
    assert input_stamp(spark.read.parquet(folder)) == first != input_stamp(spark.read.parquet(f"{scratch}/other"))
    spark.range(1).write.mode("append").parquet(folder)
    assert input_stamp(spark.read.parquet(folder)) != first
