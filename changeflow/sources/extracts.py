"""Table extracts: full reads of a source table taken at known times.

An extract table has one row per (``extracted_at``, key). The helpers pick
one extraction by time; the time itself is a scalar subquery, so the extract
rows are filtered on the executors and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_at(extract: DataFrame, which: str = "latest") -> DataFrame:
    """The rows of the earliest or latest extraction, without ``extracted_at``.

    The extraction time is a scalar subquery over the ``extracted_at`` column.
    """
    agg = F.max if which == "latest" else F.min
    when = extract.agg(agg("extracted_at")).scalar()
    return extract.where(F.col("extracted_at") == when).drop("extracted_at")


def extraction_times(extract: DataFrame) -> DataFrame:
    """The distinct extraction times (a handful of rows)."""
    return extract.select("extracted_at").distinct()


def read_key_ranges(table: DataFrame, key: str, lower: int, upper: int,
                    partitions: int) -> DataFrame:
    """Split a table into ``partitions`` contiguous key ranges read in parallel.

    The DataFrame counterpart of a partitioned JDBC read: rows are routed to
    the range holding their key, so each task scans one range. Keys outside
    [lower, upper) go to the first or last range, as with a JDBC read.
    """
    width = max(1, -(-(upper - lower) // partitions))
    part = F.least(F.greatest(F.floor((F.col(key) - lower) / width), F.lit(0)),
                   F.lit(partitions - 1)).cast("int")
    return table.repartitionByRange(partitions, part, F.col(key))
