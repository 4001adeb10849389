"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores).

Jobs write their outputs below a shared folder. By default that is the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
shared file system every executor can reach.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join(*parts: str) -> str:
    """Join path parts with '/', keeping a URI scheme in the first part intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = out + "/" + str(p).strip("/")
    return out


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, join(path, "_SUCCESS"))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def input_stamp(df: DataFrame) -> str:
    """A name for the files behind ``df``: it changes when a file is added, removed or rewritten.

    Each folder is listed once, however many files it holds.
    """
    spark, folders = df.sparkSession, {}
    for name in df.inputFiles():
        folder, file = name.rsplit("/", 1)
        folders.setdefault(folder, set()).add(unquote(file))
    found = []
    for folder, files in sorted(folders.items()):
        fs, path = _fs_path(spark, unquote(folder))
        for status in fs.listStatus(path):
            file = status.getPath().getName()
            if file in files:
                found.append(f"{folder}/{file} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A local session (master ``local[...]``) without one gets a fresh
    temporary folder, since there the local disk is shared by all tasks. Any
    other session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root


def workspace(spark: SparkSession, data_dir: str) -> str:
    """The output folder for jobs over the tables in ``data_dir``.

    Each input folder gets its own workspace below the shared root, so results
    of different data sets never mix, and reruns over the same data reuse it.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return join(shared_root(spark), "staylens", tag)
