"""Token counts of a corpus for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.common import stored
from changeflow.llm.tokens import encoded, tokenizer_spec
from changeflow.plans.tables import table
from changeflow.session import ship_package

_LENGTHS_TOGETHER = 4096


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every row's whole text; NULL counts as empty."""
    ship_package(docs.sparkSession)
    spec = tokenizer_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, ids in encoded(batches, spec):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) for x in ids], pa.int64())],
                ["doc_id", "n_tokens"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens bigint")


def length_table(lengths: DataFrame) -> DataFrame:
    """What each context limit keeps, from the exact histogram of document lengths.

    One row per length that occurs, taken as the limit: context_limit, n_docs (of just this
    length), docs_within and tokens_within (documents that fit), docs_longer, truncated_total
    (tokens left if longer documents are cut at the limit), quantile (share of documents that
    fit) and total_tokens. A limit L between two rows keeps tokens_within + L * docs_longer of
    the lower row. Sums run from the longest length down, in two steps over ranges of lengths,
    so no task sees the whole histogram. Lengths that are NULL are left out; an empty table
    gives an empty result.
    """
    bins = stored(lengths.where("n_tokens IS NOT NULL").groupBy("n_tokens")
                  .agg(F.count(F.lit(1)).alias("n_docs"))
                  .withColumn("range", F.floor(F.col("n_tokens") / _LENGTHS_TOGETHER)),
                  "length_histogram")
    tokens = F.col("n_tokens") * F.col("n_docs")
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = (bins.groupBy("range").agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
              .select("range", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_above"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_above"),
                      F.sum("d").over(everything).alias("all_docs"),
                      F.sum("t").over(everything).alias("total_tokens")))
    longer = (Window.partitionBy("range").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = bins.select("*", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("d"),
                       F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("t"))
    docs_longer, tokens_longer = F.col("d") + F.col("d_above"), F.col("t") + F.col("t_above")
    return (sums.join(ranges, "range")
            .select(F.col("n_tokens").alias("context_limit"), "n_docs",
                    (F.col("all_docs") - docs_longer).alias("docs_within"),
                    (F.col("total_tokens") - tokens_longer).alias("tokens_within"),
                    docs_longer.alias("docs_longer"),
                    (F.col("total_tokens") - tokens_longer + F.col("n_tokens") * docs_longer)
                    .alias("truncated_total"),
                    (1 - docs_longer / F.col("all_docs")).alias("quantile"), "total_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the documents' tokens for every context limit."""
    return length_table(token_lengths(table(spark, base_dir, "documents")))
