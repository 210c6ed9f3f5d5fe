"""Simple sinks: CSV files, console output and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sinks.versioned import (
    committed_attempt, committed_versions, version_path, write_once,
)

# Headerless CSV that keeps every text: NULL is an empty field, empty text a quoted one.
CSV_OPTIONS = {"header": "false", "nullValue": "", "emptyValue": '""', "escape": '"',
               "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# Stands for an empty field while reading, as the reader would take empty text for NULL too.
# Unicode reserves this code point; it never stands for a character.
_NO_FIELD = "\uffff"


def export_csv(df: DataFrame, root: str) -> None:
    """Write ``df`` as the new headerless CSV export at ``root``.

    Readers see the earlier export until the new one is complete, and only the new one then.
    """
    done = committed_versions(df.sparkSession, root)
    write_once(df, version_path(root, done[-1] + 1 if done else 1), fmt="csv", options=CSV_OPTIONS)


def read_csv_export(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The latest complete export at ``root``; columns bind by position."""
    path = committed_attempt(spark, version_path(root, committed_versions(spark, root)[-1]))
    options = CSV_OPTIONS | {"nullValue": _NO_FIELD, "emptyValue": "", "multiLine": "true"}
    return spark.read.options(**options).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, names: list[str] | None = None) -> None:
    """Write headerless CSV to a new ``path``; NULL is an empty field; columns bind by position.

    The path must not exist yet: earlier results are never removed here, so
    each run writes to its own folder.
    """
    if names:
        df = df.toDF(*names)
    df.write.mode("errorifexists").option("header", "false").option("nullValue", "") \
        .option("emptyValue", "").csv(path)


def print_rows(df: DataFrame, n: int = 20) -> None:
    """Print result rows (a batch DataFrame) to standard output."""
    df.show(n, truncate=False)


def write_topic(df: DataFrame, path: str | None = None, bootstrap: str | None = None,
                topic: str | None = None) -> None:
    """Publish rows with ``key`` and ``value`` text columns to a topic.

    With ``bootstrap`` and ``topic`` the rows go to Kafka (needs the Kafka
    connector); otherwise they are appended to a file topic at ``path``.
    """
    if bootstrap:
        (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("topic", topic).save())
    else:
        df.write.mode("append").parquet(path)
