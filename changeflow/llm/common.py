"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.session import run_dir

SLICE_BYTES = 2_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read from there.

    Cuts the lineage at files that outlive any executor, fixes generated row
    numbers, and lets Spark plan later joins with the table's true size.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_hash(df: DataFrame) -> Column:
    """Tells rows apart that share a ``doc_id`` or have none. NULL text counts as empty."""
    return F.xxhash64(F.coalesce(df["text"], F.lit("")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose (doc_id, text_hash) is not in ``dropped``."""
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"])
                     & (text_hash(docs) == dropped["text_hash"]), "left_anti")


def class_sample(rows: DataFrame, label: str, most_docs: int) -> tuple[DataFrame, dict]:
    """About ``most_docs`` rows of each class of ``label``, chosen by hash, and all classes' sizes.

    Rarer classes are taken whole, however large the table is.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    shares = [F.lit(x) for k, n in sizes.items() if n > most_docs for x in (k, most_docs / n)]
    if not shares:
        return rows, sizes
    share = F.coalesce(F.create_map(*shares)[F.col(label)], F.lit(1.0))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < share * (1 << 40)), sizes


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Arrow batches cut so that the texts of each slice hold about ``most`` bytes, NULL as ''."""
    for batch in batches:
        if not batch.num_rows:
            continue
        col = batch.column(column)
        part = np.cumsum(pc.fill_null(pc.binary_length(col), 0).to_numpy()) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a), [t or "" for t in col.slice(a, b - a).to_pylist()]
