"""Where jobs put the tables and folders they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder so that concurrent or repeated runs never
touch each other's output. Only what a run made itself is ever removed.
"""

from __future__ import annotations

import uuid

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; fails when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for one run's output, unique to this call."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written to a new folder and read back: computed once, and without lineage."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def made_here(path: str) -> bool:
    """Whether :func:`new_folder` handed out ``path`` in this run."""
    return path in _made


def remove_inside(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Remove sub-folders of a folder that this run made."""
    if not made_here(folder):
        raise ValueError(f"{folder} was not made by this run")
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name in names:
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
