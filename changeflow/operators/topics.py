"""Operators on raw topic messages: de-duplication and log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.sources.topics import distinct_messages

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Collapse copies (same topic, key text, value text; NULLs equal) to their first copy.

    A redelivered row (same topic, partition, offset) is dropped first; the
    grouping aggregate then combines map-side, so a group holding many copies
    costs one partial row per task. Adds ``copies``.
    """
    first = F.min(F.struct("partition", "offset", "timestamp")).alias("first")
    return (distinct_messages(messages)
            .groupBy("topic", "key", "value")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select("topic", "first.partition", "first.offset", "first.timestamp",
                    "key", "value", "copies"))


def compact(messages: DataFrame) -> DataFrame:
    """The latest message per key (largest partition, then offset); tombstoned keys removed.

    Values are not parsed, so a malformed latest value is kept as it is.
    """
    latest = F.max_by(F.struct(*MESSAGE_COLUMNS), F.struct("partition", "offset"))
    return (messages.where(F.col("key").isNotNull())
            .groupBy("key").agg(latest.alias("m"))
            .where(F.col("m.value").isNotNull())
            .select(*[F.col(f"m.{c}").alias(c) for c in MESSAGE_COLUMNS]))
