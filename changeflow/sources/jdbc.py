"""Database tables over JDBC: parallel snapshot reads and batched appends.

Needs the database's JDBC driver on the class path; the rest of the package
does not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_table(spark: SparkSession, url: str, table: str, key: str, lower: int,
                   upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read every row of ``table`` in ``partitions`` parallel key ranges."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                 properties: dict | None = None) -> None:
    """Append rows to ``table`` with batched inserts, one connection per partition."""
    (df.write.option("batchsize", batch_size)
     .jdbc(url, table, mode="append", properties=properties or {}))
