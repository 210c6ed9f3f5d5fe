"""Continuous figures about orders: sales per product and overdue shipments.

Both jobs reduce each order to one small row of running minima and maxima. Spark combines these
before the shuffle, so a hot order costs one row per task, and a repeated, late or replayed
message changes nothing. After each micro-batch the published result is derived anew from these
rows, read from the stream's state; that costs a pass over one row per order and no message, so
choose a trigger interval to match. The runs resume from ``run_root`` like the other streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import coerce_int, exact_decimal, text_key
from changeflow.operators.envelope import changes
from changeflow.plans import duck
from changeflow.plans.tables import parsed
from changeflow.schemas import ORDERS, SHIPMENTS
from changeflow.session import run_dir
from changeflow.sinks.versioned import read_latest
from changeflow.streaming.sinks import result_writer, run, start

SALES_SCHEMA = "product_id string, orders bigint, units bigint, revenue decimal(38,2)"


def last_order_values(order_changes: DataFrame) -> DataFrame:
    """Per order id, its last change with the product, quantity and total it gives the order."""
    after = F.col("after")
    change = F.struct("src_ms", "ts_ms", "partition", "offset", "op",
                      after["product_id"].alias("product_id"),
                      coerce_int(after["order_quantity"]).alias("units"),
                      exact_decimal(after["order_total"]).alias("total"))
    return order_changes.groupBy("id").agg(F.max(change).alias("last"))


def product_totals(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per product text over orders that are not deleted."""
    total = F.sum(F.coalesce("last.total", F.lit(0)).cast("decimal(28,2)"))
    return (orders.where(F.col("last.op") != "d").groupBy("last.product_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.coalesce("last.units", F.lit(0)).cast("bigint")).alias("units"),
                 total.cast("decimal(38,2)").alias("revenue")))


def product_sales_stream(spark: SparkSession, base_dir: str, run_root: str | None = None,
                         processing_time: str | None = None) -> DataFrame:
    """Orders, units and revenue per product, corrected when an order changes or is deleted.

    Values that are not plain numbers of the column's size count as 0; orders without a
    product form one group.
    """
    root = run_root or run_dir(spark, "product_sales_stream")
    orders = last_order_values(changes(parsed(spark, base_dir, ORDERS, streaming=True)))
    run(start(orders, f"{root}/checkpoint", output_mode="complete",
              writer_fn=result_writer(f"{root}/totals", product_totals),
              processing_time=processing_time))
    totals = read_latest(spark, f"{root}/totals", SALES_SCHEMA)
    return spark.createDataFrame([], SALES_SCHEMA) if totals is None else totals


ALERT_SCHEMA = "order_id bigint, placed_at timestamp, deadline timestamp"
SHIPPED = ("SHIPPED", "DELIVERED")
ALLOWED_HOURS = 48


def shipping_progress(order_changes: DataFrame, shipment_changes: DataFrame) -> DataFrame:
    """Per order key: its first change, when it was first shipped or deleted, the last commit.

    Columns: key, first (struct), done_ms, last_ms.
    """
    first = F.struct("src_ms", "ts_ms", "partition", "offset", "op", "id")
    o = order_changes.select(text_key("id").alias("key"), first.alias("first"),
                             F.when(F.col("op") == "d", F.col("src_ms")).alias("done_ms"),
                             "src_ms")
    after = F.col("after")
    shipped = (F.col("op") != "d") & after["shipment_status"].isin(*SHIPPED)
    s = shipment_changes.select(after["order_id"].alias("key"),
                                F.when(shipped, F.col("src_ms")).alias("done_ms"), "src_ms")
    rows = o.unionByName(s, allowMissingColumns=True).where(F.col("src_ms").isNotNull())
    return rows.groupBy("key").agg(F.min("first").alias("first"), F.min("done_ms").alias("done_ms"),
                                   F.max("src_ms").alias("last_ms"))


def overdue(progress: DataFrame, allowed_ms: int) -> DataFrame:
    """Orders whose deadline has passed by the latest commit without a shipment or deletion."""
    now_ms = progress.agg(F.max("last_ms")).first()[0]
    placed = F.col("first.src_ms")
    deadline = placed + allowed_ms
    late = (deadline <= F.lit(now_ms)) & (F.col("done_ms").isNull() | (F.col("done_ms") > deadline))
    return (progress.where((F.col("first.op") == "c") & late)
            .select(F.col("first.id").alias("order_id"),
                    F.timestamp_millis(placed).alias("placed_at"),
                    F.timestamp_millis(deadline).alias("deadline")))


def unshipped_order_alerts(spark: SparkSession, base_dir: str, run_root: str | None = None,
                           allowed_hours: int = ALLOWED_HOURS,
                           processing_time: str | None = None) -> DataFrame:
    """Orders not shipped within ``allowed_hours`` of being placed.

    Time is the topics' own commit time. Every micro-batch publishes the alerts that hold after
    it, so an alert that a late message refutes is gone from the next version.
    """
    root = run_root or run_dir(spark, "unshipped_order_alerts")
    progress = shipping_progress(changes(parsed(spark, base_dir, ORDERS, streaming=True)),
                                 changes(parsed(spark, base_dir, SHIPMENTS, streaming=True)))

    def alerts(groups: DataFrame) -> DataFrame:
        return overdue(groups, allowed_hours * 3_600_000)
    run(start(progress, f"{root}/checkpoint", output_mode="complete",
              writer_fn=result_writer(f"{root}/alerts", alerts), processing_time=processing_time))
    found = read_latest(spark, f"{root}/alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found


_UNITS = duck.txt("aft", "$.order_quantity")
_TOTAL = duck.txt("aft", "$.order_total")
PRODUCT_SALES_SQL = f"""
SELECT {duck.txt('aft', '$.product_id')} AS product_id, count(*) AS orders,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(trim({_UNITS}), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim({_UNITS}) AS INTEGER) END, 0)) AS BIGINT) AS units,
  CAST(sum(coalesce(CASE WHEN regexp_full_match(trim({_TOTAL}), '[+-]?[0-9]+([.][0-9]{{1,2}}0*)?')
                         THEN TRY_CAST(trim({_TOTAL}) AS DECIMAL(10,2)) END, 0))
       AS DECIMAL(38,2)) AS revenue
FROM (SELECT * FROM ({duck.changes('order_topic')}) c
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_ms DESC NULLS LAST,
        ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1) l
WHERE op <> 'd' GROUP BY 1"""

UNSHIPPED_ORDERS_SQL = f"""
WITH o AS (SELECT * FROM ({duck.changes('order_topic')}) c WHERE src_ms IS NOT NULL),
s AS (SELECT * FROM ({duck.changes('shipment_topic')}) c WHERE src_ms IS NOT NULL),
placed AS (SELECT id, src_ms, src_ms + {ALLOWED_HOURS * 3_600_000} AS due
  FROM (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY src_ms, ts_ms NULLS FIRST, "partition", "offset") = 1) f WHERE op = 'c')
SELECT id AS order_id, make_timestamptz(src_ms * 1000) AS placed_at,
  make_timestamptz(due * 1000) AS deadline
FROM placed p
WHERE due <= (SELECT max(src_ms) FROM (SELECT src_ms FROM o UNION ALL SELECT src_ms FROM s) a)
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.id = p.id AND o.op = 'd' AND o.src_ms <= p.due)
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.op <> 'd' AND s.src_ms <= p.due
    AND {duck.txt('s.aft', '$.order_id')} = CAST(p.id AS VARCHAR)
    AND {duck.txt('s.aft', '$.shipment_status')} IN ('SHIPPED', 'DELIVERED'))"""
