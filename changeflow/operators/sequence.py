"""Ordered scans within a key that do not put a whole key into one task.

Version numbers, "next change" lookups, running maxima and "latest value so
far" are window computations over each key's ordered history. A plain window
``partitionBy(key)`` sends all of one key to one task, which stalls when a
single key holds a large share of the rows. These helpers split each key into
buckets of its ordering (a time or offset range): the window runs within
``(key, bucket)``, and a small per-bucket summary, one row per key and bucket,
carries counts and values across bucket boundaries.

Each helper reads its input twice (rows and summary); callers whose input is
expensive to compute materialize it first (``changeflow.session.materialize``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bucket of rows without an order value, which sort first.
NO_BUCKET = -2 ** 62


def _bucketed(df: DataFrame, bucket: Column, order: Column) -> DataFrame:
    return (df.withColumn("_bucket", F.coalesce(bucket, F.lit(NO_BUCKET)))
            .withColumn("_order", order))


def _before(keys, bucket):
    return (Window.partitionBy(*keys).orderBy(bucket)
            .rowsBetween(Window.unboundedPreceding, -1))


def number_and_next(df: DataFrame, keys: list[str], bucket: Column, order: Column,
                    carry: list[str], seq_name: str = "seq_no",
                    next_name: str = "next") -> DataFrame:
    """Add each row's 1-based position within ``keys`` and the following row's ``carry``.

    ``order`` must be unique within a key and ``bucket`` must not decrease
    along it. ``next_name`` is a struct of the ``carry`` columns, NULL for the
    last row of a key.
    """
    df = _bucketed(df, bucket, order)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    rows = (df.withColumn("_rn", F.row_number().over(w_in))
              .withColumn("_next_in", F.lead(F.struct(*carry)).over(w_in)))
    summary = (df.groupBy(*keys, "_bucket")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min_by(F.struct(*carry), "_order").alias("_first")))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    summary = (summary
               .withColumn("_offset", F.coalesce(F.sum("_n").over(_before(keys, "_bucket")),
                                                 F.lit(0)))
               .withColumn("_next_b", F.lead("_first").over(w_b))
               .drop("_n", "_first"))
    return (rows.join(summary, [*keys, "_bucket"])
            .withColumn(seq_name, (F.col("_rn") + F.col("_offset")).cast("int"))
            .withColumn(next_name, F.coalesce("_next_in", "_next_b"))
            .drop("_bucket", "_order", "_rn", "_next_in", "_offset", "_next_b"))


def running_last(df: DataFrame, keys: list[str], bucket: Column, order: Column,
                 cols: list[str], suffix: str = "_latest") -> DataFrame:
    """Add, per column, its last non-NULL value over the rows up to and including each row."""
    df = _bucketed(df, bucket, order)
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy("_order")
            .rowsBetween(Window.unboundedPreceding, 0))
    rows = df.select("*", *[F.last(c, ignorenulls=True).over(w_in).alias(f"_in_{c}")
                            for c in cols])
    summary = df.groupBy(*keys, "_bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_order"))).alias(f"_b_{c}")
          for c in cols])
    summary = summary.select(
        *keys, "_bucket",
        *[F.last(f"_b_{c}", ignorenulls=True).over(_before(keys, "_bucket")).alias(f"_carry_{c}")
          for c in cols])
    out = rows.join(summary, [*keys, "_bucket"])
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.coalesce(f"_in_{c}", f"_carry_{c}"))
    return out.drop("_bucket", "_order", *[f"_in_{c}" for c in cols],
                    *[f"_carry_{c}" for c in cols])


def running_max_before(df: DataFrame, keys: list[str], bucket: Column, order: Column,
                       col: str, name: str) -> DataFrame:
    """Add the maximum of ``col`` over the rows strictly before each row within ``keys``."""
    df = _bucketed(df, bucket, order)
    w_in = (Window.partitionBy(*keys, "_bucket").orderBy("_order")
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = df.withColumn("_in", F.max(col).over(w_in))
    summary = (df.groupBy(*keys, "_bucket").agg(F.max(col).alias("_bmax"))
               .select(*keys, "_bucket",
                       F.max("_bmax").over(_before(keys, "_bucket")).alias("_carry")))
    return (rows.join(summary, [*keys, "_bucket"])
            .withColumn(name, F.greatest("_in", "_carry"))
            .drop("_bucket", "_order", "_in", "_carry"))
