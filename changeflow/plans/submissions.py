"""The whole flow for newly submitted orders: load, capture, join, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import ntz_to_micros
from changeflow.operators.capture import encode_messages, image_json, with_positions
from changeflow.operators.envelope import parse_envelopes
from changeflow.operators.loading import admit_sequential, with_default_times
from changeflow.plans.capture import publish
from changeflow.plans.enrichment import PRODUCT_IMAGES_SQL, images_to_index
from changeflow.plans.loading import (
    ADMIT_PAIRS_SEQUENTIAL_SQL, ORDER_TIMES, SHIPMENT_TIMES, parse_time, screened,
)
from changeflow.plans.streams import maintain_index
from changeflow.plans.tables import parsed
from changeflow.schemas import ORDERS, PRODUCTS, SHIPMENTS, TableSpec
from changeflow.session import run_dir
from changeflow.sinks.versioned import write_once
from changeflow.sources.topics import read_topic


def load_pairs(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Insert the pairs a one-at-a-time loader accepts, order and shipment in one row.

    Rejected attempts go to a table beside them, with the reason. Pairs that an earlier run with
    the same ``root`` has inserted are kept as they are.
    """
    attempts = screened(spark, base_dir)
    free = attempts.where(F.col("reason").isNull()).select(
        "attempt_id", "submitted_at", "order_id", "shipment_id")
    accepted = admit_sequential(spark, free).select("attempt_id", F.lit(True).alias("accepted"))
    decided = attempts.join(accepted, "attempt_id", "left")
    pairs = decided.where("accepted").drop("accepted", "reason")
    pairs = with_default_times(pairs, ORDER_TIMES, struct_col="order")
    pairs = with_default_times(pairs, SHIPMENT_TIMES, struct_col="shipment")
    rejected = decided.where(F.col("accepted").isNull()).select(
        "attempt_id", "order_id", "shipment_id",
        F.coalesce("reason", F.lit("key_taken")).alias("reason"))
    write_once(rejected, f"{root}/rejected")
    return spark.read.parquet(write_once(pairs, f"{root}/accepted"))


def _wire_field(row, name: str, spec: TableSpec, types: dict):
    """A submitted value as the connector writes it: times in microseconds, else text or number."""
    value = row[name]
    if name in spec.micros:
        value = ntz_to_micros(parse_time(value) if types[name] == "string" else value)
    return value.cast(spec.wire[name].dataType).alias(name)


def insert_messages(pairs: DataFrame, side: str, spec: TableSpec) -> DataFrame:
    """The inserts of one side of the accepted pairs as change messages, in order of acceptance."""
    types = {f.name: f.dataType.simpleString() for f in pairs.schema[side].dataType.fields}
    row = F.struct(*[_wire_field(F.col(side), c, spec, types) for c in spec.columns])
    at = F.unix_millis(F.col("submitted_at").cast("timestamp"))
    events = pairs.select(
        "submitted_at", "attempt_id", F.col(side)["id"].alias("key_id"),
        F.lit(False).alias("is_tombstone"), F.lit("c").alias("op"),
        F.lit(None).cast("string").alias("before_json"), image_json(row).alias("after_json"),
        F.lit(False).alias("snapshot"), at.alias("src_ms"), at.alias("ts_ms"))
    return with_positions(encode_messages(events, spec), ["submitted_at", "attempt_id"])


def submissions_to_index(spark: SparkSession, base_dir: str, run_root: str | None = None,
                         send=None) -> DataFrame:
    """Load submitted pairs, publish their inserts, join them with products, index each order.

    The inserts go to one topic per table; the continuous index reads these and the products
    topic, and sends its documents as bulk requests. A second run with the same ``run_root``
    inserts, publishes and indexes nothing twice.
    """
    root = run_root or run_dir(spark, "submissions_to_index")
    pairs = load_pairs(spark, base_dir, root)

    def published(side, spec):
        path = publish(insert_messages(pairs, side, spec), spec, f"{root}/topics")
        return parse_envelopes(read_topic(spark, path, streaming=True), spec)
    images = images_to_index(published("order", ORDERS),
                             parsed(spark, base_dir, PRODUCTS, streaming=True),
                             published("shipment", SHIPMENTS))
    return maintain_index(spark, images, f"{root}/index", send)


SUBMISSIONS_TO_INDEX_SQL = f"""
WITH accepted AS (
  SELECT s.* FROM order_submissions s JOIN ({ADMIT_PAIRS_SEQUENTIAL_SQL}) a USING (attempt_id)),
products AS (SELECT DISTINCT id FROM ({PRODUCT_IMAGES_SQL}) p WHERE id IS NOT NULL)
SELECT o."order".id AS order_id, CAST(o."order".product_id AS VARCHAR) AS product_id,
  o."order".order_status, s.shipment.shipping_address
FROM accepted o JOIN accepted s ON s.shipment.order_id = o."order".id
WHERE o."order".product_id IN (SELECT id FROM products)
QUALIFY row_number() OVER (PARTITION BY o."order".id
  ORDER BY s.submitted_at DESC, s.attempt_id DESC) = 1"""
