"""Small document tables with odd rows, and a column for each name that operators use inside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ("text_hash", "print", "row", "name", "hash", "words", "ids", "start", "component_id",
            "root", "keep_id", "kept", "size", "length", "n", "pos", "item_id", "toxic_")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang]) as a documents table with extra columns."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", None, None) for r in rows]
    df = spark.createDataFrame(full, SCHEMA)
    return df.select("*", *[F.lit("x").alias(c) for c in CLASHING])
