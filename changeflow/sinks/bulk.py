"""Bulk requests to a search index.

Documents are grouped, per Spark partition, into bulk requests of at most
``max_actions`` actions and ``max_bytes`` bytes, in the index's
newline-delimited format (an action line, then the document). Spark builds the
lines; tasks only join them into bodies, send these, and keep them as rows to
be written where there is nothing to send to. A request leaves as soon as its
Arrow batch has been read, and nothing waits for the next micro-batch: a stream
triggered every second flushes every second. A failed send is retried after
``backoff_s``. The bodies never leave the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import ship_package

MAX_ACTIONS = 32
MAX_BYTES = 42 * 1024 * 1024
BACKOFF_S = 1.0

REQUEST_SCHEMA = ("batch string, partition int, request_no int, actions int, bytes bigint, "
                  "first_doc_id string, last_doc_id string, body string")


def action_lines() -> Column:
    """One index action in bulk format: the action line and the document line."""
    head = F.to_json(F.struct(F.struct(F.col("index").alias("_index"),
                                       F.col("doc_id").alias("_id")).alias("index")))
    return F.concat(head, F.lit("\n"), F.col("document"), F.lit("\n"))


def plan_requests(sizes: list[int], max_actions: int = MAX_ACTIONS,
                  max_bytes: int = MAX_BYTES) -> list[tuple[int, int, int]]:
    """Cut a sequence of actions, given by size, into requests: (start, end, bytes) ranges."""
    out = []
    start, size = 0, 0
    for pos, n in enumerate(sizes):
        count = pos - start
        if count and (count >= max_actions or size + n > max_bytes):
            out.append((start, pos, size))
            start, size = pos, 0
        size += n
    if len(sizes) > start:
        out.append((start, len(sizes), size))
    return out


def _send_with_retry(send: Callable[[bytes], None], body: bytes, retries: int,
                     backoff_s: float) -> None:
    for attempt in range(retries + 1):
        try:
            send(body)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s)


def bulk_requests(docs: DataFrame, send: Callable[[bytes], None] | None = None,
                  max_actions: int = MAX_ACTIONS, max_bytes: int = MAX_BYTES,
                  backoff_s: float = BACKOFF_S, retries: int = 3,
                  batch: Column | None = None) -> DataFrame:
    """Group documents (index, doc_id, document) into bulk requests, one row per request.

    With ``send``, each request body is sent from its task (retried after
    ``backoff_s``). With ``batch``, no request mixes documents of two batches, and
    ``request_no`` counts from 0 in each batch and partition.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        next_no: dict[str, int] = {}
        for frame in frames:
            rows = []
            for name, docs_of in frame.groupby("batch", sort=False):
                ids, lines = docs_of["doc_id"].tolist(), docs_of["line"].tolist()
                sizes = docs_of["size"].tolist()
                for start, end, size in plan_requests(sizes, max_actions, max_bytes):
                    body = "".join(lines[start:end])
                    if send is not None:
                        _send_with_retry(send, body.encode("utf-8"), retries, backoff_s)
                    no = next_no.get(name, 0)
                    next_no[name] = no + 1
                    rows.append((name, part, no, end - start, size, ids[start], ids[end - 1], body))
            yield pd.DataFrame(rows, columns=["batch", "partition", "request_no", "actions",
                                              "bytes", "first_doc_id", "last_doc_id", "body"])

    ship_package(docs.sparkSession)
    name = F.lit("") if batch is None else batch.cast("string")
    lines = docs.select(name.alias("batch"), "doc_id", action_lines().alias("line"))
    return (lines.withColumn("size", F.octet_length("line")).sortWithinPartitions("batch")
            .mapInPandas(run, REQUEST_SCHEMA))


def sent_documents(requests: DataFrame) -> DataFrame:
    """The documents in the bodies of bulk requests: batch, doc_id, document, request.

    ``request`` numbers the requests of a batch from 0. Only a count per batch and partition
    is sorted for that.
    """
    before = Window.partitionBy("batch").orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = requests.groupBy("batch", "partition").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("batch", "partition",
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    lines = F.split("body", "\n")
    action = F.explode(F.transform(
        F.sequence(F.lit(0), F.col("actions") - 1),
        lambda i: F.struct(F.get(lines, i * 2).alias("head"), F.get(lines, i * 2 + 1).alias("doc"))))
    return (requests.join(starts, ["batch", "partition"])
            .select("batch", (F.col("start") + F.col("request_no")).alias("request"),
                    action.alias("a"))
            .select("batch", F.get_json_object("a.head", "$.index._id").alias("doc_id"),
                    F.col("a.doc").alias("document"), "request"))
