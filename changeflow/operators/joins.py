"""Joins of orders with their products and shipments.

Foreign keys are text on the order and shipment side, so keys compare as the
decimal text of the integer side: '03', ' 3' or 'unknown' never match 3.
All joins are equi-joins. The product side is bounded by the catalog size;
the planner (with adaptive execution) broadcasts it only when its measured
size is under the broadcast threshold and falls back to a shuffle join
otherwise. A hot order key is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import text_key
from changeflow.operators.sequence import running_last
from changeflow.session import materialize

# The flagship query: every order version with every version of its product and
# of its shipments (bag semantics: versions and copies multiply, deletes retract
# nothing). Views hold after images, one row per distinct message.
ENRICHMENT_SQL = """
SELECT o.id AS order_id, p.id AS product_id, o.order_status, s.shipping_address
FROM order_images o
JOIN product_images p ON CAST(p.id AS STRING) = o.product_id
JOIN shipment_images s ON CAST(o.id AS STRING) = s.order_id
"""


def after_images(parsed: DataFrame, fields: list[str], distinct: bool = True,
                 carry: tuple = ("partition", "offset")) -> DataFrame:
    """The after image of every message that has one, with ``fields`` flattened.

    With ``distinct``, a message delivered twice (same partition and offset)
    counts once; only the narrow projection is shuffled for that. On a stream
    the de-duplication state is keyed by the message position alone.
    """
    after = F.col("payload")["after"]
    images = parsed.where(after.isNotNull()).select(*carry, *[after[f].alias(f) for f in fields])
    if distinct:
        images = images.dropDuplicates(list(carry)) if images.isStreaming else images.distinct()
    return images


def register_images(spark: SparkSession, orders: DataFrame, products: DataFrame,
                    shipments: DataFrame) -> None:
    """Expose image tables under the view names the enrichment SQL uses."""
    orders.createOrReplaceTempView("order_images")
    products.createOrReplaceTempView("product_images")
    shipments.createOrReplaceTempView("shipment_images")


def enrich_orders_sql(spark: SparkSession, orders: DataFrame, products: DataFrame,
                      shipments: DataFrame) -> DataFrame:
    """The flagship join written in SQL over registered views (batch or streaming)."""
    register_images(spark, orders, products, shipments)
    return spark.sql(ENRICHMENT_SQL)


# The same join with every key divided into shares, so that one key's rows meet in many tasks.
SPREAD_ENRICHMENT_SQL = """
SELECT o.id AS order_id, p.id AS product_id, o.order_status, s.shipping_address
FROM order_images o
JOIN product_images p ON CAST(p.id AS STRING) = o.product_id AND p.share = o.product_share
JOIN shipment_images s ON CAST(o.id AS STRING) = s.order_id AND s.share = o.order_share
"""


def enrich_orders_spread(spark: SparkSession, orders: DataFrame, products: DataFrame,
                         shipments: DataFrame, shares: int, hot_orders=()) -> DataFrame:
    """The flagship join for streams, whose hot keys adaptive execution cannot split.

    A product's orders are dealt over ``shares`` tasks by message position, and each of them gets
    a copy of the product's images (the catalog is small). The shipments of the order keys in
    ``hot_orders`` are dealt in the same way, with a copy of these orders' images in each share.
    """
    dealt = F.pmod(F.xxhash64("partition", "offset"), F.lit(shares)).cast("int")
    every = F.sequence(F.lit(0), F.lit(shares - 1))

    def hot(key):
        return key.isin(*hot_orders) if hot_orders else F.lit(False)
    order_shares = F.when(hot(text_key("id")), every).otherwise(F.array(F.lit(0)))
    register_images(
        spark,
        orders.withColumn("product_share", dealt).withColumn("order_share", F.explode(order_shares)),
        products.withColumn("share", F.explode(every)),
        shipments.withColumn("share", F.when(hot(F.col("order_id")), dealt).otherwise(F.lit(0))))
    return spark.sql(SPREAD_ENRICHMENT_SQL)


def enrich_orders(orders: DataFrame, products: DataFrame, shipments: DataFrame,
                  order_cols=("order_status",), shipment_cols=("shipping_address",),
                  product_cols=()) -> DataFrame:
    """Orders ⋈ products ⋈ shipments on text keys (DataFrame form of the flagship).

    ``orders`` has id, product_id; ``products`` id; ``shipments`` order_id.
    Output: order_id, product_id, then the requested columns of each side
    (prefix-free names; callers keep them distinct).
    """
    o = orders.select(F.col("id").alias("order_id"), F.col("product_id").alias("_o_pkey"),
                      text_key("id").alias("_o_key"), *order_cols)
    p = products.select(F.col("id").alias("_p_id"), text_key("id").alias("_p_key"), *product_cols)
    s = shipments.select(F.col("order_id").alias("_s_key"), *shipment_cols)
    return (o.join(p, o["_o_pkey"] == p["_p_key"])
            .join(s, F.col("_o_key") == s["_s_key"])
            .select("order_id", F.col("_p_id").alias("product_id"), *order_cols,
                    *product_cols, *shipment_cols))


def latest_value_pairs(orders: DataFrame, shipments: DataFrame, bucket_ms: int) -> DataFrame:
    """Replay two sides in arrival order; pair each arrival with the other side's latest image.

    ``orders`` and ``shipments`` have key, ts_ms, partition, offset, topic and
    an ``image`` struct. Arrival order is (ts_ms, orders before shipments,
    partition, offset). Images are never cleared. Output: the arrival's
    topic, partition, offset, key, ``order_image`` and ``shipment_image``.

    The "latest image so far" is a running last-non-NULL computed in
    capture-time buckets per key, so a key with a long history is spread
    over many tasks (see :mod:`changeflow.operators.sequence`).
    """
    o = orders.select("topic", "partition", "offset", "key", "ts_ms", F.lit(0).alias("side"),
                      F.col("image").alias("o_img"),
                      F.lit(None).cast(shipments.schema["image"].dataType).alias("s_img"))
    s = shipments.select("topic", "partition", "offset", "key", "ts_ms", F.lit(1).alias("side"),
                         F.lit(None).cast(orders.schema["image"].dataType).alias("o_img"),
                         F.col("image").alias("s_img"))
    arrivals = materialize(o.unionByName(s))
    scanned = running_last(arrivals, ["key"], F.floor(F.col("ts_ms") / bucket_ms),
                           F.struct("ts_ms", "side", "partition", "offset"),
                           ["o_img", "s_img"])
    emit = F.col("o_img_latest").isNotNull() & F.col("s_img_latest").isNotNull()
    return scanned.where(emit).select(
        "topic", "partition", "offset", "key", F.col("o_img_latest").alias("order_image"),
        F.col("s_img_latest").alias("shipment_image"))


def window_pairs(orders: DataFrame, shipments: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Orders and shipments with the same key whose timestamps share a tumbling window.

    Windows are epoch-aligned and half-open. Both sides have key, timestamp,
    id, partition, offset. An equi-join on (key, window); the whole window column carries the
    watermark, by which a stream frees the rows of closed windows.
    """
    o = orders.select(F.col("key").alias("_ok"), F.window("timestamp", size).alias("w"),
                      F.col("id").alias("order_id"), F.col("partition").alias("order_partition"),
                      F.col("offset").alias("order_offset"))
    s = shipments.select(F.col("key").alias("_sk"), F.window("timestamp", size).alias("sw"),
                         F.col("id").alias("shipment_id"),
                         F.col("partition").alias("shipment_partition"),
                         F.col("offset").alias("shipment_offset"))
    j = o.join(s, (F.col("_ok") == F.col("_sk")) & (F.col("w") == F.col("sw")))
    return j.select("order_id", "shipment_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "order_partition", "order_offset",
                    "shipment_partition", "shipment_offset")


def tag_union(left: DataFrame, right: DataFrame, tag: str = "side",
              names: tuple = ("left", "right")) -> DataFrame:
    """Merge two differently shaped inputs (batch or stream), remembering each row's side.

    Columns missing on one side are NULL there.
    """
    return (left.withColumn(tag, F.lit(names[0]))
            .unionByName(right.withColumn(tag, F.lit(names[1])), allowMissingColumns=True))
