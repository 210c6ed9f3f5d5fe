"""Continuous jobs: each function is the one entry point that starts the whole job.

Each function starts its streaming query with a checkpoint and output folder
under ``run_root`` (by default a fresh folder in the shared work folder). By
default it catches up with the topics (``availableNow``) and returns what it
wrote; with ``processing_time`` (e.g. ``"1 second"``) it keeps running on that
trigger until the query is stopped. Called with the same ``run_root`` again,
a job resumes from its checkpoint.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.columns import epoch_day, row_json, text_key
from changeflow.operators.envelope import changes, image_columns
from changeflow.operators.joins import enrich_orders_spread, window_pairs
from changeflow.plans import duck
from changeflow.plans.enrichment import ORDER_ENRICHMENT_SQL, image_views, index_images
from changeflow.plans.monitoring import hot_join_keys_approx
from changeflow.plans.tables import parsed, topic
from changeflow.schemas import ORDERS, PRODUCTS, SHIPMENTS
from changeflow.session import run_dir
from changeflow.sinks.changelog import ChangeLog, latest_by
from changeflow.sinks.versioned import committed_attempt, write_once
from changeflow.streaming.index import index_table, index_writer, tagged_images
from changeflow.streaming.latest_pairs import latest_pairs_writer, pairs_table
from changeflow.streaming.sinks import (
    batch_folder_writer, print_lines, read_batches, run, run_counting_late, start,
)

log = logging.getLogger(__name__)

ENRICHED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("order_status", T.StringType()), T.StructField("shipping_address", T.StringType()),
])


def _root(spark, job, run_root):
    return run_root or run_dir(spark, job)


PRODUCT_SHARES = 8


def enrichment_stream(spark: SparkSession, base_dir: str, shares: int = PRODUCT_SHARES,
                      hot_orders=()) -> DataFrame:
    """The flagship join as a stream: decoded topics registered as views, joined in SQL.

    No watermark: every version is kept and a match is emitted however late its partner
    arrives. Popular products are dealt over ``shares`` tasks, and so are the order keys in
    ``hot_orders`` (``hot_join_keys_approx`` finds them). The stored state depends on both: keep
    them for the life of a checkpoint.
    """
    return enrich_orders_spread(spark, *image_views(spark, base_dir, streaming=True), shares,
                                hot_orders)


def hot_order_keys(spark: SparkSession, base_dir: str, root: str) -> list[str]:
    """Order keys with a large share of the shipment changes when the job below ``root`` first starts.

    They are at most one in the reciprocal of that share, and are stored beside the checkpoint:
    after a restart, the stream's state needs the same ones.
    """
    folder = f"{root}/hot_orders"
    path = committed_attempt(spark, folder) or write_once(
        hot_join_keys_approx(spark, base_dir).select("order_key"), folder)
    return sorted(r[0] for r in spark.read.parquet(path).collect())


def order_enrichment_stream(spark: SparkSession, base_dir: str, run_root: str | None = None,
                            print_rows: bool = True, processing_time: str | None = None,
                            shares: int = PRODUCT_SHARES, hot_orders=None) -> DataFrame:
    """Continuously join every order version with its product and shipment versions.

    Reads the three topics from their earliest message; each micro-batch's
    joined rows are written once to a folder named by the batch id (a replay
    finds it complete), optionally printed, and returned together at the end.
    ``shares`` and ``hot_orders`` are those of :func:`enrichment_stream`; by default
    hot orders are found at the first start.
    """
    root = _root(spark, "order_enrichment_stream", run_root)
    if hot_orders is None:
        hot_orders = hot_order_keys(spark, base_dir, root)
    q = start(enrichment_stream(spark, base_dir, shares, hot_orders), f"{root}/checkpoint",
              writer_fn=batch_folder_writer(f"{root}/out", print_rows),
              processing_time=processing_time)
    run(q)
    return read_batches(spark, f"{root}/out", ENRICHED_SCHEMA)


OUTPUT_TOPIC = "orders_shipments"


def enriched_messages(joined: DataFrame, topic_name: str = OUTPUT_TOPIC) -> DataFrame:
    """Joined rows as keyed JSON messages: key {"order_id": N}, value the whole row."""
    key = F.to_json(F.struct(F.col("order_id")))
    value = row_json(F.struct("order_id", "product_id", "order_status", "shipping_address"))
    return joined.select(F.lit(topic_name).alias("topic"), key.alias("key"), value.alias("value"))


def enriched_orders_topic(spark: SparkSession, base_dir: str, run_root: str | None = None,
                          processing_time: str | None = None, shares: int = PRODUCT_SHARES,
                          hot_orders=None) -> DataFrame:
    """Publish the flagship's joined rows to the output topic, exactly once across restarts.

    The topic is a file topic written by the streaming file sink, whose commit
    log makes every micro-batch visible exactly once.
    """
    root = _root(spark, "enriched_orders_topic", run_root)
    if hot_orders is None:
        hot_orders = hot_order_keys(spark, base_dir, root)
    out = f"{root}/topic"
    messages = enriched_messages(enrichment_stream(spark, base_dir, shares, hot_orders))
    q = start(messages, f"{root}/checkpoint", fmt="parquet", path=out,
              processing_time=processing_time)
    run(q)
    return spark.read.parquet(out).select("topic", "key", "value")


def _arrivals(spark, base_dir, max_files_per_trigger=None):
    after = F.col("payload")["after"]

    def side(spec, key, n):
        p = parsed(spark, base_dir, spec, streaming=True,
                   max_files_per_trigger=max_files_per_trigger)
        return (p.where(after.isNotNull() & key.isNotNull())
                .select("topic", "partition", "offset", key.alias("key"),
                        F.col("payload")["ts_ms"].alias("ts_ms"), F.lit(n).alias("side"),
                        F.get_json_object("value", "$.payload.after").alias("image"))
                .dropDuplicates(["topic", "partition", "offset"]))
    return side(ORDERS, text_key(after["id"]), 0).unionByName(
        side(SHIPMENTS, after["order_id"], 1))


PAIR_SCHEMA = T.StructType([
    T.StructField("arrival_topic", T.StringType()), T.StructField("arrival_partition", T.IntegerType()),
    T.StructField("arrival_offset", T.LongType()), T.StructField("order_key", T.StringType()),
    T.StructField("order_json", T.StringType()), T.StructField("shipment_json", T.StringType()),
    T.StructField("line", T.StringType()),
])


def order_shipment_latest_pairs(spark: SparkSession, base_dir: str, run_root: str | None = None,
                                print_rows: bool = True,
                                processing_time: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Per order key, pair each arriving order or shipment with the other side's latest image.

    Arrivals are kept below the run's folder and survive restarts. A message that is read late
    takes its place in capture order, and pairs that it changes are replaced, so the result does
    not depend on how the topics are divided into micro-batches. Each pair written is also printed
    as a ``Joined: ... with ...`` line. ``max_files_per_trigger`` bounds a micro-batch.
    """
    root = _root(spark, "order_shipment_latest_pairs", run_root)

    def show(path: str) -> None:
        print_lines(spark.read.parquet(path), "line")
    q = start(_arrivals(spark, base_dir, max_files_per_trigger), f"{root}/checkpoint",
              writer_fn=latest_pairs_writer(spark, root, show if print_rows else None),
              processing_time=processing_time)
    run(q)
    pairs = pairs_table(spark, f"{root}/pairs").read()
    if pairs is None:
        return spark.createDataFrame([], PAIR_SCHEMA)
    return pairs.select(*[f.name for f in PAIR_SCHEMA.fields])


WINDOW_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("shipment_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("order_partition", T.IntegerType()), T.StructField("order_offset", T.LongType()),
    T.StructField("shipment_partition", T.IntegerType()),
    T.StructField("shipment_offset", T.LongType()),
])
DEFAULT_LATENESS = "24 hours"


def window_pairs_stream(spark: SparkSession, base_dir: str, lateness: str = DEFAULT_LATENESS
                        ) -> DataFrame:
    """Orders and shipments paired within ten-minute windows, with watermarks on both sides.

    Rows more than ``lateness`` behind the largest time seen are dropped (and
    counted); closed windows free their join state.
    """
    after = F.col("payload")["after"]

    def side(spec, key):
        p = parsed(spark, base_dir, spec, streaming=True)
        return (p.where(after.isNotNull())
                .select("topic", "partition", "offset", "timestamp", key.alias("key"),
                        after["id"].alias("id"))
                .withWatermark("timestamp", lateness)
                .dropDuplicates(["partition", "offset", "timestamp"]))
    return window_pairs(side(ORDERS, text_key(after["id"])), side(SHIPMENTS, after["order_id"]))


def order_shipment_window_pairs(spark: SparkSession, base_dir: str, run_root: str | None = None,
                                lateness: str = DEFAULT_LATENESS,
                                print_rows: bool = True,
                                processing_time: str | None = None) -> DataFrame:
    """Continuously pair orders and shipments with the same key in the same window."""
    root = _root(spark, "order_shipment_window_pairs", run_root)
    q = start(window_pairs_stream(spark, base_dir, lateness), f"{root}/checkpoint",
              writer_fn=batch_folder_writer(f"{root}/out", print_rows),
              processing_time=processing_time)
    dropped = run_counting_late(q)
    # One row per run; their sum counts the late rows across restarts.
    (spark.createDataFrame([(dropped,)], "dropped_late bigint")
     .write.mode("append").parquet(f"{root}/metrics"))
    log.info("window pairs: %d rows dropped as late in this run", dropped)
    return read_batches(spark, f"{root}/out", WINDOW_SCHEMA)


ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "event_date"]


def topic_landing_archive(spark: SparkSession, base_dir: str, run_root: str | None = None,
                          processing_time: str | None = None) -> DataFrame:
    """Land every distinct raw message, unchanged, partitioned by topic and UTC day.

    Tombstones and malformed values are kept. The file sink's commit log and
    the de-duplication state in the checkpoint make the archive hold each
    (topic, partition, offset) exactly once across restarts.
    """
    root = _root(spark, "topic_landing_archive", run_root)
    out = f"{root}/archive"
    streams = [topic(spark, base_dir, s, streaming=True) for s in (ORDERS, SHIPMENTS, PRODUCTS)]
    messages = (reduce(DataFrame.unionByName, streams)
                .dropDuplicates(["topic", "partition", "offset"])
                .withColumn("event_date", epoch_day("timestamp")))
    q = start(messages, f"{root}/checkpoint", fmt="parquet", path=out,
              partition_by=("topic", "event_date"),
              processing_time=processing_time)
    run(q)
    return spark.read.parquet(out).select(*ARCHIVE_COLUMNS)


CURRENT_ORDERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()), T.StructField("order_status", T.StringType()),
    T.StructField("order_total", T.StringType()), T.StructField("order_quantity", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("updated_at", T.TimestampNTZType()),
])
_ORDER_KEYS = ["src_ms", "ts_ms", "partition", "offset"]


def current_orders_table(spark: SparkSession, root: str) -> ChangeLog:
    """Each order's latest change, deletes included, so that an older one cannot bring it back."""
    return ChangeLog(spark, root, ["id"], latest_by(["id"], lambda: F.struct(*_ORDER_KEYS)))


def merge_changes_writer(table: ChangeLog):
    """A ``foreachBatch`` function that adds each order's latest change in a micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        img = image_columns(F.col("after"), ORDERS)
        img.pop("id")
        table.append(batch_id, table.merge(batch.select("id", "op", *_ORDER_KEYS, *img.values())))
    return write


def current_orders_stream(spark: SparkSession, base_dir: str, run_root: str | None = None,
                          processing_time: str | None = None) -> DataFrame:
    """Keep the current orders table up to date from the orders topic, batch by batch.

    Each micro-batch appends the orders it changes; readers merge the complete ones and leave out
    deleted orders.
    """
    root = _root(spark, "current_orders_stream", run_root)
    keyed = current_orders_table(spark, f"{root}/table")
    ch = changes(parsed(spark, base_dir, ORDERS, streaming=True)).select(
        "id", "op", "src_ms", "ts_ms", "partition", "offset", "after")
    q = start(ch, f"{root}/checkpoint", writer_fn=merge_changes_writer(keyed),
              processing_time=processing_time)
    run(q)
    table = keyed.read()
    if table is None:
        return spark.createDataFrame([], CURRENT_ORDERS_SCHEMA).withColumn(
            "last_change_ms", F.lit(None).cast("bigint"))
    return table.where(F.col("op") != "d").select(
        *[f.name for f in CURRENT_ORDERS_SCHEMA.fields], F.col("src_ms").alias("last_change_ms"))


def _enriched_topic_sql() -> str:
    return f"""
SELECT 'orders_shipments' AS topic, to_json(struct_pack(order_id := order_id)) AS key,
  to_json(struct_pack(order_id := order_id, product_id := product_id,
                      order_status := order_status, shipping_address := shipping_address))
    AS value
FROM ({ORDER_ENRICHMENT_SQL}) j"""


ENRICHED_ORDERS_TOPIC_SQL = _enriched_topic_sql()

TOPIC_LANDING_ARCHIVE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
  key, value, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM (SELECT * FROM order_topic UNION ALL SELECT * FROM shipment_topic
      UNION ALL SELECT * FROM product_topic) t"""


INDEX_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("order_status", T.StringType()), T.StructField("shipping_address", T.StringType()),
])


def orders_shipments_index_stream(spark: SparkSession, base_dir: str, run_root: str | None = None,
                                  send=None,
                                  processing_time: str | None = None) -> DataFrame:
    """Maintain the keyed orders_shipments index from the three topics as a stream.

    Per micro-batch: add new after images to the per-key states, work out the
    affected orders' documents, and send those that changed as bulk requests
    (with ``send``, a function taking one request body). The bodies are also
    written below the run's folder. Replays and restarts leave the index unchanged.
    """
    root = _root(spark, "orders_shipments_index_stream", run_root)
    return maintain_index(spark, index_images(spark, base_dir, streaming=True), root, send,
                          processing_time)


def maintain_index(spark: SparkSession, images, root: str, send=None,
                   processing_time: str | None = None) -> DataFrame:
    """Keep the index below ``root`` up to date from order, product and shipment image streams."""
    q = start(tagged_images(*images), f"{root}/checkpoint",
              writer_fn=index_writer(spark, f"{root}/state", send),
              processing_time=processing_time)
    run(q)
    index = index_table(spark, f"{root}/state").read()
    if index is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return index.select(*[f.name for f in INDEX_SCHEMA.fields])


def _arrivals_sql(table: str, key: str, side: int) -> str:
    return f"""
SELECT topic, "partition", "offset", {key} AS k, {duck.num('j', '$.payload.ts_ms')} AS ts_ms,
  {side} AS side, CAST(j -> '$.payload.after' AS VARCHAR) AS img
FROM ({duck.messages(table)}) m
WHERE json_type(j, '$.payload.after') = 'OBJECT' AND {key} IS NOT NULL"""


ORDER_SHIPMENT_LATEST_PAIRS_SQL = f"""
WITH a AS (
  {_arrivals_sql('order_topic', f"CAST({duck.num('j', '$.payload.after.id')} AS VARCHAR)", 0)}
  UNION ALL
  {_arrivals_sql('shipment_topic', "(j ->> '$.payload.after.order_id')", 1)}),
w AS (
  SELECT *,
    last_value(CASE WHEN side = 0 THEN img END IGNORE NULLS) OVER win AS o_img,
    last_value(CASE WHEN side = 1 THEN img END IGNORE NULLS) OVER win AS s_img
  FROM a WINDOW win AS (PARTITION BY k ORDER BY ts_ms, side, "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic AS arrival_topic, "partition" AS arrival_partition, "offset" AS arrival_offset,
  k AS order_key, o_img AS order_json, s_img AS shipment_json,
  'Joined: ' || o_img || ' with ' || s_img AS line
FROM w WHERE o_img IS NOT NULL AND s_img IS NOT NULL"""
