"""Capture jobs: changes derived from table extracts, encoded as topic messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import ntz_to_micros
from changeflow.operators.capture import (
    capture_between, change_op, encode_messages, first_and_last, image_json, published_changes,
    route_changes, topic_name, wire_image, with_positions, with_snapshot_reads, with_tombstones,
)
from changeflow.plans.tables import TOPIC_TABLES, table
from changeflow.schemas import ORDERS, SHIPMENTS, TOPIC_SCHEMA, TableSpec
from changeflow.session import run_dir, table_path
from changeflow.sinks.versioned import write_once
from changeflow.sources.extracts import extract_at, read_key_ranges
from changeflow.sources.topics import read_topic

EXTRACTS = {"orders": "order_extract", "shipments": "shipment_extract"}


def capture_order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, updated and deleted orders between the earliest and latest extract."""
    return capture_between(table(spark, base_dir, EXTRACTS["orders"]), ["id"])


def _topic(spec: TableSpec) -> str:
    return topic_name(spec.prefix, spec.schema, spec.name, spec.database)


def _fields(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def publish(messages: DataFrame, spec: TableSpec, root: str) -> str:
    """Write encoded and positioned messages as ``spec``'s topic below ``root``; its path.

    Nothing is written if the topic is already complete. The folder ``root`` can then be read
    by every job that takes a folder of topics.
    """
    stamped = messages.withColumn("timestamp", F.timestamp_millis("ts_ms"))
    return write_once(stamped.select(*TOPIC_SCHEMA.names),
                      table_path(root, TOPIC_TABLES[spec.name]))


def _capture(spark: SparkSession, base_dir: str, root: str, include: list[str],
             snapshot: bool) -> DataFrame:
    """Publish the changes between two extracts of orders and shipments; the messages read back."""
    out = []
    for spec in (ORDERS, SHIPMENTS):
        extract = table(spark, base_dir, EXTRACTS[spec.name])
        fields = _fields(extract.drop("extracted_at"))
        rows = first_and_last(extract, ["id"])
        events = rows.select(
            F.lit(f"{spec.schema}.{spec.name}").alias("table"), F.col("id").alias("key_id"),
            change_op().alias("op"),
            image_json(wire_image(F.col("before"), fields)).alias("before_json"),
            image_json(wire_image(F.col("after"), fields)).alias("after_json"))
        events = route_changes(events, include)
        if snapshot:
            events = with_snapshot_reads(events)
        else:
            events = events.where(F.col("op").isNotNull()).withColumn("snapshot", F.lit(False))
        read_at, changed_at = [
            F.floor(ntz_to_micros(extract.agg(pick("extracted_at")).scalar()) / 1000)
            for pick in (F.min, F.max)]
        events = with_tombstones(events).withColumns({
            "src_ms": F.when(F.col("snapshot"), read_at).otherwise(changed_at),
            "ts_ms": F.unix_millis(F.current_timestamp())})
        messages = with_positions(encode_messages(events, spec),
                                  ["key_id", F.desc("snapshot"), "is_tombstone"], key="key_id")
        path = publish(messages, spec, root)
        out.append(published_changes(read_topic(spark, path)))
    return reduce(DataFrame.unionByName, out)


ALL_TABLES = [r"public\.orders", r"public\.shipments"]


def change_capture_publish(spark: SparkSession, base_dir: str, run_root: str | None = None,
                           include: list[str] = ALL_TABLES) -> DataFrame:
    """Change events between two extracts of orders and shipments, as keyed topic messages.

    Each table named by ``include`` (patterns of schema.table) goes to its own topic
    (prefix.schema.table); a tombstone follows every delete; images carry timestamps as
    epoch microseconds.
    """
    root = run_root or run_dir(spark, "change_capture_publish")
    return _capture(spark, base_dir, root, include, snapshot=False).select(
        "topic", "key_id", "is_tombstone", "op", "before_json", "after_json")


def capture_connector_run(spark: SparkSession, base_dir: str, run_root: str | None = None,
                          include: list[str] = ALL_TABLES) -> DataFrame:
    """A capture connector's first run: a read of every row of each table, then its changes.

    Returns the published messages as a consumer reads them, numbered per row id (``seq``).
    """
    root = run_root or run_dir(spark, "capture_connector_run")
    seq = F.row_number().over(Window.partitionBy("topic", "key_id").orderBy("offset"))
    return _capture(spark, base_dir, root, include, snapshot=True).select(
        "topic", F.col("key_id").alias("id"), seq.alias("seq"), "op", "before_json", "after_json",
        "source_table", "partition", "offset")


def source_table_snapshot_read(spark: SparkSession, base_dir: str,
                               partitions: int | None = None) -> DataFrame:
    """Every row of the latest orders and shipments tables as a snapshot-read ('r') event.

    Rows are read in parallel id ranges, as a partitioned JDBC read would, by default as many
    as the session has shuffle partitions; the result does not depend on how the range is split.
    """
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = []
    for spec in (ORDERS, SHIPMENTS):
        rows = extract_at(table(spark, base_dir, EXTRACTS[spec.name]), "latest")
        # Range bounds are two scalars, as for a partitioned database read.
        lo, hi = rows.agg(F.min("id"), F.max("id")).first()
        if lo is not None:
            rows = read_key_ranges(rows, "id", lo, hi + 1, partitions)
        fields = _fields(rows)
        image = wire_image(F.struct(*[F.col(n) for n, _ in fields]), fields)
        out.append(rows.select(F.lit(_topic(spec)).alias("topic"), F.col("id").alias("key_id"),
                               F.lit("r").alias("op"), image_json(image).alias("after_json")))
    return reduce(DataFrame.unionByName, out)


_ORDER_EXTRACT_COLS = ["id", "product_id", "order_date", "order_status", "order_total",
                       "order_quantity", "created_at", "updated_at"]
_SHIPMENT_EXTRACT_COLS = ["id", "order_id", "tracking_number", "shipment_date", "delivery_date",
                          "shipment_status", "shipping_mechanism", "shipping_address",
                          "created_at", "updated_at"]
_TIME_COLS = {"order_date", "created_at", "updated_at", "shipment_date", "delivery_date"}


def _extract_sql(table_name: str, which: str) -> str:
    return (f"SELECT * EXCLUDE (extracted_at) FROM {table_name} WHERE extracted_at = "
            f"(SELECT {which}(extracted_at) FROM {table_name})")


def _struct_sql(alias: str, cols: list[str], micros: bool = False) -> str:
    def v(c):
        return f"epoch_us({alias}.{c})" if micros and c in _TIME_COLS else f"{alias}.{c}"
    return "struct_pack(" + ", ".join(f"{c} := {v(c)}" for c in cols) + ")"


def _capture_sql(table_name: str, cols: list[str], micros: bool = False) -> str:
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in cols)
    return f"""
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  CASE WHEN o.id IS NOT NULL THEN {_struct_sql('o', cols, micros)} END AS before,
  CASE WHEN n.id IS NOT NULL THEN {_struct_sql('n', cols, micros)} END AS after
FROM ({_extract_sql(table_name, 'min')}) o
FULL OUTER JOIN ({_extract_sql(table_name, 'max')}) n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR {differs}"""


CAPTURE_ORDER_CHANGES_SQL = _capture_sql("order_extract", _ORDER_EXTRACT_COLS)


def _publish_sql(table_name: str, topic: str, cols: list[str]) -> str:
    return f"""
SELECT '{topic}' AS topic, id AS key_id, t.is_tombstone,
  CASE WHEN NOT t.is_tombstone THEN op END AS op,
  CASE WHEN NOT t.is_tombstone THEN to_json(before) END AS before_json,
  CASE WHEN NOT t.is_tombstone THEN to_json(after) END AS after_json
FROM ({_capture_sql(table_name, cols, micros=True)}) c
JOIN (VALUES (false), (true)) t(is_tombstone) ON NOT t.is_tombstone OR c.op = 'd'"""


CHANGE_CAPTURE_PUBLISH_SQL = (
    _publish_sql("order_extract", "orders.public.orders", _ORDER_EXTRACT_COLS)
    + "\nUNION ALL\n"
    + _publish_sql("shipment_extract", "orders.public.shipments", _SHIPMENT_EXTRACT_COLS))

SOURCE_TABLE_SNAPSHOT_READ_SQL = f"""
SELECT 'orders.public.orders' AS topic, id AS key_id, 'r' AS op,
  to_json({_struct_sql('x', _ORDER_EXTRACT_COLS, True)}) AS after_json
FROM ({_extract_sql('order_extract', 'max')}) x
UNION ALL
SELECT 'orders.public.shipments', id, 'r',
  to_json({_struct_sql('x', _SHIPMENT_EXTRACT_COLS, True)})
FROM ({_extract_sql('shipment_extract', 'max')}) x"""


# The messages of a connector's first run, without their partitions and offsets.
CAPTURE_CONNECTOR_RUN_SQL = "\nUNION ALL\n".join(f"""
SELECT '{topic}' AS topic, id, row_number() OVER (PARTITION BY id ORDER BY step) AS seq, op,
  before_json, after_json, CASE WHEN op IS NOT NULL THEN '{name}' END AS source_table
FROM (
  SELECT id, 1 AS step, 'r' AS op, NULL AS before_json,
    to_json({_struct_sql('o', cols, True)}) AS after_json
  FROM ({_extract_sql(extract, 'min')}) o
  UNION ALL
  SELECT id, 2, op, to_json(before), to_json(after) FROM ({_capture_sql(extract, cols, True)}) c
  UNION ALL
  SELECT id, 3, NULL, NULL, NULL FROM ({_capture_sql(extract, cols, True)}) d WHERE op = 'd') m"""
    for topic, name, extract, cols in (
        ("orders.public.orders", "orders", "order_extract", _ORDER_EXTRACT_COLS),
        ("orders.public.shipments", "shipments", "shipment_extract", _SHIPMENT_EXTRACT_COLS)))
