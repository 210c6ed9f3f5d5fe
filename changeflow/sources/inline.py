"""Bounded tables from literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def from_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A table from tuples; ``schema`` is a DDL string, StructType or list of names."""
    return spark.createDataFrame(rows, schema)
