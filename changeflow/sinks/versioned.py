"""Versioned Parquet tables: every write is a new version, published atomically.

A table is a folder of version folders named by a zero-padded, increasing
number. Each write goes to a fresh attempt folder inside its version folder;
Spark's file committer writes ``_SUCCESS`` only after every task of the
write has committed, so readers take, for the highest complete version, the
attempt that has it. A half-written attempt is never visible, an older
version keeps serving until the next one is complete, and nothing is ever
deleted: a replayed write finds its version already complete and stops.
Rows are hash-partitioned by the table's keys so a later join or merge on
those keys finds each key in one file group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_WIDTH = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The completed attempt folder under ``base`` (the first, by name), if any."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return None
    done = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                done.append(name)
    return f"{base.rstrip('/')}/{sorted(done)[0]}" if done else None


def write_once(df: DataFrame, base: str, partition_by: tuple = (), fmt: str = "parquet",
               options: dict | None = None) -> str:
    """Write ``df`` under ``base`` unless a completed attempt exists; returns the attempt path.

    Each attempt gets its own folder, so a failed attempt is simply ignored
    and never has to be removed.
    """
    done = committed_attempt(df.sparkSession, base)
    if done:
        return done
    path = f"{base.rstrip('/')}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has completed, ascending."""
    fs, p, _ = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if committed_attempt(spark, st.getPath().toString()):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:0{VERSION_WIDTH}d}"


def write_version(df: DataFrame, root: str, version: int, keys: list[str] | None = None,
                  partitions: int | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``; returns the data path.

    Writing a version that is already complete (a replayed micro-batch) keeps
    the existing one, which holds the same rows.
    """
    if keys:
        df = (df.repartition(partitions, *keys) if partitions else df.repartition(*keys))
        df = df.sortWithinPartitions(*keys)
    return write_once(df, version_path(root, version))


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame | None:
    """Version ``version`` of the table at ``root``, or None if it is not complete."""
    path = committed_attempt(spark, version_path(root, version))
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest complete version of the table at ``root``, or None if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return read_version(spark, root, versions[-1], schema)
