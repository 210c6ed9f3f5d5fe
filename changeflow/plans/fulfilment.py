"""Fulfilment reports: delivery times per carrier and the export of orders with their shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import text_key
from changeflow.operators.envelope import change_order, changes
from changeflow.plans import duck
from changeflow.plans.tables import parsed, table
from changeflow.schemas import SHIPMENTS
from changeflow.session import materialize, run_dir
from changeflow.sinks.files import export_csv, read_csv_export
from changeflow.sources.extracts import extract_at

HOUR_MS = 3_600_000
EXPORT_SCHEMA = ("order_id bigint, order_status string, order_date string, shipment_id bigint, "
                 "shipping_address string")


def _label(col) -> Column:
    return F.upper(F.trim(col))


def carrier_delivery_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier, how long shipments took from their creation to their first delivered change.

    The quantiles are exact: durations are counted per carrier and hour first, so that a busy
    carrier's deliveries are never sorted in one task.
    """
    log = changes(parsed(spark, base_dir, SHIPMENTS)).where("src_ms IS NOT NULL")
    delivered = F.when(_label(F.col("after.shipment_status")) == "DELIVERED", change_order())
    found = (log.groupBy("id")
             .agg(F.min_by(F.struct("op", "src_ms"), change_order()).alias("created"),
                  F.min_by(F.struct("src_ms", _label(F.col("after.shipping_mechanism"))
                                    .alias("carrier")), delivered).alias("done"))
             .where("created.op = 'c' AND done IS NOT NULL")
             .select("done.carrier", (F.col("done.src_ms") - F.col("created.src_ms")).alias("ms")))
    counts = materialize(found.groupBy("carrier", "ms").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("hour", F.floor(F.col("ms") / HOUR_MS)))
    by_carrier = Window.partitionBy("carrier")
    hours = (counts.groupBy("carrier", "hour").agg(F.sum("n").alias("in_hour"))
             .select(F.col("carrier").alias("c"), F.col("hour").alias("h"),
                     (F.sum("in_hour").over(by_carrier.orderBy("hour")) - F.col("in_hour"))
                     .alias("before"),
                     F.sum("in_hour").over(by_carrier).alias("total")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("carrier", "hour").orderBy("ms"))
    ranked = (counts.join(hours, F.col("carrier").eqNullSafe(F.col("c")) & (F.col("hour") == F.col("h")))
              .withColumn("upto", upto))

    def quantile(percent: int) -> Column:
        reached = F.col("upto") * 100 >= F.col("total") * percent
        return (F.min(F.when(reached, F.col("ms"))) / HOUR_MS).alias(f"p{percent}_hours")

    return ranked.groupBy("carrier").agg(
        F.sum("n").alias("deliveries"),
        (F.sum(F.col("ms") * F.col("n")) / F.sum("n") / HOUR_MS).alias("mean_hours"),
        quantile(50), quantile(90))


def fulfilment_csv_export(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every order with its shipments as headerless CSV files, read back by column position.

    With the same ``root`` again, a finished export takes the place of the earlier one.
    """
    orders = extract_at(table(spark, base_dir, "order_extract")).select(
        F.col("id").alias("order_id"), "order_status",
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss").alias("order_date"))
    shipments = extract_at(table(spark, base_dir, "shipment_extract")).select(
        F.col("id").alias("shipment_id"), F.col("order_id").alias("order_key"), "shipping_address")
    rows = orders.join(shipments, text_key("order_id") == F.col("order_key")).drop("order_key")
    root = root or run_dir(spark, "fulfilment_csv_export")
    export_csv(rows, root)
    return read_csv_export(spark, root, EXPORT_SCHEMA)


CARRIER_DELIVERY_TIMES_SQL = f"""
WITH c AS (
  SELECT *, {duck.txt('aft', '$.shipment_status')} AS status,
    upper(trim({duck.txt('aft', '$.shipping_mechanism')}, ' ')) AS carrier,
    row_number() OVER (PARTITION BY id
      ORDER BY src_ms, ts_ms NULLS FIRST, "partition", "offset") AS place
  FROM ({duck.changes('shipment_topic')}) x WHERE src_ms IS NOT NULL),
done AS (
  SELECT * FROM c WHERE upper(trim(status, ' ')) = 'DELIVERED'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1),
took AS (
  SELECT done.carrier, done.src_ms - c.src_ms AS ms
  FROM done JOIN c ON c.id = done.id AND c.place = 1 AND c.op = 'c'),
ranked AS (SELECT *, cume_dist() OVER (PARTITION BY carrier ORDER BY ms) AS share FROM took)
SELECT carrier, count(*) AS deliveries, avg(ms) / 3600000 AS mean_hours,
  min(ms) FILTER (share >= 0.5) / 3600000 AS p50_hours,
  min(ms) FILTER (share >= 0.9) / 3600000 AS p90_hours
FROM ranked GROUP BY carrier"""

FULFILMENT_CSV_EXPORT_SQL = """
SELECT o.id AS order_id, o.order_status, strftime(o.order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
  s.id AS shipment_id, s.shipping_address
FROM order_extract o JOIN shipment_extract s ON CAST(o.id AS VARCHAR) = s.order_id
WHERE o.extracted_at = (SELECT max(extracted_at) FROM order_extract)
  AND s.extracted_at = (SELECT max(extracted_at) FROM shipment_extract)"""
