"""Operational measures of change topics: throughput, lag, skew, offsets, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import epoch_day, epoch_hour
from changeflow.operators.sequence import running_max_before
from changeflow.session import materialize

# Offsets per bucket when a topic partition is scanned in offset order.
OFFSET_BUCKET = 1 << 16


def counts_per_hour(changes: DataFrame) -> DataFrame:
    """Changes and distinct ids per topic, op and commit hour.

    ``changes`` holds one row per distinct message (topic, op, id, src_ms).
    """
    return (changes.where(F.col("src_ms").isNotNull())
            .groupBy("topic", "op", epoch_hour("src_ms").alias("hour"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_distinct("id").alias("distinct_ids")))


def lag_percentiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: the number of changes and approximate 50/90/99th percentiles of ``lag_ms``.

    ``percentile_approx`` keeps a bounded sketch per topic (rank error about
    1/accuracy) and merges sketches across tasks.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("changes"), q.alias("q"))
            .select("topic", "changes", F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p90_ms"),
                    F.col("q")[2].cast("double").alias("p99_ms")))


def heavy_keys(keys: DataFrame, share: float = 0.0075) -> DataFrame:
    """Keys whose count is at least ``share`` of all rows, with their exact counts.

    Counting is a map-side-combined aggregate; the total is a scalar subquery
    over the per-key counts, so the input is read once (the shuffle is reused).
    """
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share))


def distinct_keys_per_day(messages: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per topic and UTC day: exact message count and a HyperLogLog++ estimate of distinct ids."""
    return (messages.groupBy("topic", epoch_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("id", rsd).cast("double").alias("est_keys")))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, gaps, repeats, tombstones and time range."""
    per_offset = (messages.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.max(F.col("value").isNull().cast("int")).alias("tomb"),
                       F.min("timestamp").alias("ts")))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("rows").alias("rows"),
        F.sum("tomb").cast("bigint").alias("tombstones"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        "tombstones", "first_ts", "last_ts")


def late_messages(messages: DataFrame, delay_ms: int, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: messages more than ``delay_ms`` behind the running maximum time.

    The running maximum over earlier offsets is computed in offset buckets
    (see :mod:`changeflow.operators.sequence`), so one partition's history is
    spread over many tasks.
    """
    m = materialize(messages.select("topic", "partition", "offset",
                                    F.unix_millis("timestamp").alias("ms")))
    with_max = running_max_before(m, ["topic", "partition"], F.floor(F.col("offset") / bucket),
                                  F.col("offset"), "ms", "prev_max")
    behind = F.col("prev_max") - F.col("ms")
    return (with_max.groupBy("topic", "partition")
            .agg(F.count(F.when(behind > delay_ms, 1)).alias("late"),
                 F.coalesce(F.max(F.when(behind > 0, behind)), F.lit(0)).cast("bigint")
                 .alias("max_lateness_ms")))
