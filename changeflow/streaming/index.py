"""The orders_shipments index kept up to date from the three topics.

Each micro-batch appends the latest order, product and shipment messages of its keys to a state
table, works out the documents of the orders that these can affect, and sends those that are new or
differ from the ones sent before. Documents sent make up the index table. Every write belongs to its
batch and happens once, so replaying a batch after a failure only sends its own documents again,
which replace themselves (same document id).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import text_key
from changeflow.operators.index import documents, keep_latest
from changeflow.sinks.bulk import REQUEST_SCHEMA, bulk_requests
from changeflow.sinks.changelog import ChangeLog, latest_by
from changeflow.sinks.versioned import committed_attempt, write_once

IMAGE_COLUMNS = ["side", "ts_ms", "partition", "offset", "timestamp", "id", "product_id",
                 "order_status", "order_id", "shipping_address"]
DOCUMENT = ["product_id", "order_status", "shipping_address"]


def tagged_images(orders: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    """The three image streams as one stream with a ``side`` tag ('o', 'p', 's')."""
    types = {"ts_ms": "bigint", "partition": "int", "offset": "bigint", "id": "bigint",
             "timestamp": "timestamp"}

    def norm(df, side):
        cols = []
        for c in IMAGE_COLUMNS[1:]:
            dtype = types.get(c, "string")
            cols.append(F.col(c).cast(dtype).alias(c) if c in df.columns
                        else F.lit(None).cast(dtype).alias(c))
        return df.select(F.lit(side).alias("side"), *cols)
    return norm(orders, "o").unionByName(norm(products, "p")).unionByName(norm(shipments, "s"))


def _latest(rows: DataFrame) -> DataFrame:
    """The latest message of each product and shipment key, and of each order and product."""
    return keep_latest(rows, ["side", "key", "product_id"], ["order_status", "shipping_address"])


def index_table(spark: SparkSession, root: str) -> ChangeLog:
    """The documents sent from the states below ``root``, the last one of each order."""
    return ChangeLog(spark, f"{root}/index", ["order_id"], latest_by(["order_id"], lambda: F.col("batch")))


def index_writer(spark: SparkSession, root: str, send: Callable[[bytes], None] | None = None):
    """A ``foreachBatch`` function maintaining the states, the index and the bulk output."""
    state = ChangeLog(spark, f"{root}/messages", ["key"], _latest)
    index = index_table(spark, root)

    def affected(new: DataFrame, n: int) -> DataFrame:
        """Keys of orders whose document can change.

        These are orders with a new order or shipment message and, for a product that was unknown
        before, its orders. Another message of a known product changes no document.
        """
        keys = new.where("side <> 'p'").select("key")
        products = new.where("side = 'p'").select("key")
        known = state.read(n, products)
        if known is not None:
            products = products.join(known.where("side = 'p'").select("key"), "key", "left_anti")
            if not products.isEmpty():
                orders = state.read(n).where("side = 'o'")
                keys = keys.unionAll(orders.join(products.select(F.col("key").alias("product_id")),
                                                 "product_id", "left_semi").select("key"))
        return keys.distinct()

    def current(keys: DataFrame, n: int) -> DataFrame:
        """The documents of these orders after batch ``n``."""
        rows = state.read(n + 1, keys)
        orders = rows.where("side = 'o'")
        products = state.read(n + 1).where("side = 'p'")  # no more than the catalog
        orders = keep_latest(orders.join(products.select(F.col("key").alias("product_id")), "product_id"),
                             ["key"], ["product_id", "order_status"])
        shipments = rows.where("side = 's'").select("key", "shipping_address")
        return orders.join(shipments, "key").select(F.col("key").cast("bigint").alias("order_id"), *DOCUMENT)

    def write(batch: DataFrame, n: int) -> None:
        side = F.col("side")
        rows = batch.select(
            "side", F.when(side == "s", F.col("order_id")).otherwise(text_key("id")).alias("key"),
            "product_id", "order_status", "shipping_address",
            F.struct("ts_ms", "partition", "offset").alias("seq"))
        rows = rows.where(F.col("key").isNotNull() & ((side != "o") | F.col("product_id").isNotNull()))
        new = spark.read.parquet(state.append(n, _latest(rows)))
        keys = affected(new, n).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            now, sent = current(keys, n), index.read(n, keys.select(
                F.col("key").try_cast("bigint").alias("order_id")))
            if sent is not None:
                sent = sent.select("order_id", F.struct(*DOCUMENT).alias("sent"))
                now = (now.join(sent, "order_id", "left")
                       .where(~F.struct(*DOCUMENT).eqNullSafe(F.col("sent"))).drop("sent"))
            path = index.append(n, now.withColumn("batch", F.lit(n)))
        finally:
            keys.unpersist()
        requests = bulk_requests(documents(spark.read.parquet(path)), send=send, batch=F.lit(n))
        write_once(requests, f"{root}/bulk/batch={n}")
    return write


def sent_requests(spark: SparkSession, root: str, batches: int) -> DataFrame:
    """The bulk requests of the first ``batches`` micro-batches, with their bodies."""
    paths = [committed_attempt(spark, f"{root}/bulk/batch={n}") for n in range(batches)]
    if not paths:
        return spark.createDataFrame([], REQUEST_SCHEMA)
    return spark.read.schema(REQUEST_SCHEMA).parquet(*paths)
