"""The keyed orders_shipments index: one document per order.

The document of an order is its winning joined row: the latest order message
(among those whose product exists), then the latest shipment message for
the order, then the latest product message for the order's product; a
message is later by (capture time, partition, offset). Because the shipment
and product choices depend only on their keys, the winner is found from
three small per-key states and two joins, without building every joined
combination first:

- products: the latest message per product key text;
- shipments: the latest message per order key text;
- orders: the latest message per (order id, product_id) — an older version
  with another product can win again if only its product exists.

The continuous job keeps the same states, to which each batch adds its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import row_json, text_key

INDEX_NAME = "orders_shipments"
KEY_DELIMITER = "$"


def _seq():
    return F.struct("ts_ms", "partition", "offset").alias("seq")


def keep_latest(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per ``keys``, the row with the largest ``seq`` (map-side combined arg-max)."""
    agg = F.max_by(F.struct(*values, "seq"), "seq").alias("_r")
    return df.groupBy(*keys).agg(agg).select(*keys, *[f"_r.{c}" for c in values], "_r.seq")


def order_versions(orders: DataFrame) -> DataFrame:
    """Order images (id, product_id, order_status, ts_ms, partition, offset) in state form."""
    rows = orders.where(F.col("id").isNotNull() & F.col("product_id").isNotNull())
    return keep_latest(rows.select("id", "product_id", "order_status", _seq()),
                       ["id", "product_id"], ["order_status"])


def product_versions(products: DataFrame) -> DataFrame:
    """Product images (id, ts_ms, partition, offset) as the latest per key text."""
    rows = products.where(F.col("id").isNotNull())
    return keep_latest(rows.select(text_key("id").alias("p_key"), "id", _seq()),
                       ["p_key"], ["id"])


def shipment_versions(shipments: DataFrame) -> DataFrame:
    """Shipment images (order_id, shipping_address, ts_ms, ...) as the latest per order key."""
    rows = shipments.where(F.col("order_id").isNotNull())
    return keep_latest(rows.select(F.col("order_id").alias("s_key"), "shipping_address", _seq()),
                       ["s_key"], ["shipping_address"])


def winners(o: DataFrame, p_state: DataFrame, s_state: DataFrame) -> DataFrame:
    """Index rows from the three states.

    Columns: order_id, product_id (text), order_status, shipping_address and the
    winner's ordering structs o_seq, s_seq, p_seq.
    """
    p = p_state.select("p_key", F.col("id").alias("p_id"), F.col("seq").alias("p_seq"))
    # Only order versions whose product exists compete; the product rides along.
    cand = o.join(p, F.col("product_id") == F.col("p_key"))
    o_win = keep_latest(cand, ["id"], ["product_id", "order_status", "p_id", "p_seq"])
    s = s_state.select("s_key", "shipping_address", F.col("seq").alias("s_seq"))
    j = o_win.join(s, text_key("id") == F.col("s_key"))
    return j.select(F.col("id").alias("order_id"), text_key("p_id").alias("product_id"),
                    "order_status", "shipping_address", F.col("seq").alias("o_seq"), "s_seq",
                    "p_seq")


def index_rows(orders: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per order with a joined row (bounded form over all messages).

    Inputs are after-image tables with ts_ms, partition, offset and: orders
    id, product_id, order_status; products id; shipments order_id,
    shipping_address.
    """
    return winners(order_versions(orders), product_versions(products),
                   shipment_versions(shipments))


def documents(index: DataFrame, keys=("order_id",), index_name: str = INDEX_NAME,
              carry=()) -> DataFrame:
    """Search documents: index name, id from the key columns joined by '$', JSON body."""
    doc = F.struct(F.col("order_id"), F.col("product_id"), F.col("order_status"),
                   F.col("shipping_address"))
    return index.select(F.lit(index_name).alias("index"),
                        F.concat_ws(KEY_DELIMITER, *[F.col(k).cast("string") for k in keys])
                        .alias("doc_id"),
                        row_json(doc).alias("document"), *carry)
