"""The joined view of orders, products and shipments, kept as a table and published as changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.columns import epoch_day
from changeflow.operators.envelope import change_order, changes
from changeflow.plans import duck
from changeflow.plans.tables import parsed
from changeflow.schemas import ORDERS, PRODUCTS, SHIPMENTS
from changeflow.session import run_dir
from changeflow.streaming.order_view import VIEW_KEY, VIEW_VALUES, view_writer
from changeflow.streaming.sinks import read_batches, run, start

CHANGES_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()), T.StructField("shipment_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("order_status", T.StringType()),
    T.StructField("shipping_address", T.StringType()), T.StructField("batch", T.LongType()),
])
# What the view needs of each table: the reference to another table, and the text that it shows.
_SIDES = {"o": (ORDERS, "product_id", "order_status"), "p": (PRODUCTS, None, None),
          "s": (SHIPMENTS, "order_id", "shipping_address")}


def row_changes(spark: SparkSession, base_dir: str, streaming: bool = True) -> DataFrame:
    """The changes of all three topics, in the form that the view's writer takes."""
    def side(name, spec, ref, text):
        def field(column):
            return F.col("after")[column] if column else F.lit(None).cast("string")
        last = F.struct(change_order().alias("seq"), "op", field(ref).alias("ref"), field(text).alias("text"))
        return changes(parsed(spark, base_dir, spec, streaming)).select(
            F.lit(name).alias("side"), "id", F.unix_date(epoch_day("timestamp")).alias("day"),
            last.alias("last"))
    return reduce(DataFrame.unionByName, [side(name, *of) for name, of in _SIDES.items()])


def net_view_changes(published: DataFrame) -> DataFrame:
    """One change per date and key where several micro-batches published changes of one date."""
    days = published.groupBy("batch_date", *VIEW_KEY).agg(
        F.min_by("op", "batch").alias("first"), F.max_by(F.struct("op", *VIEW_VALUES), "batch").alias("last"))
    new, gone = F.col("first") == "c", F.col("last.op") == "d"
    op = F.when(new & gone, None).when(new, "c").when(gone, "d").otherwise("u")
    return (days.select("batch_date", op.alias("op"), *VIEW_KEY, *[f"last.{c}" for c in VIEW_VALUES])
            .where("op IS NOT NULL"))


def order_view_changes(spark: SparkSession, base_dir: str, run_root: str | None = None,
                       processing_time: str | None = None) -> DataFrame:
    """What each day changed in the view of live orders with their live products and shipments.

    The view has one row per order and shipment. A row that a day adds (c), alters (u) or removes (d)
    is published as one keyed message; days that leave it as it was publish nothing. Applied in the
    order of their dates, the changes give the current view. The run resumes from ``run_root``; a
    date that arrives in several micro-batches is summed up to one change per row when it is read.
    """
    root = run_root or run_dir(spark, "order_view_changes")
    run(start(row_changes(spark, base_dir), f"{root}/checkpoint",
              writer_fn=view_writer(spark, f"{root}/state"), processing_time=processing_time))
    return net_view_changes(read_batches(spark, f"{root}/state/view/changes", CHANGES_SCHEMA))


def _states_sql(table: str, fields: str) -> str:
    """Each id's last change among the messages up to each date, unless it is deleted."""
    return f"""
SELECT d.day, c.id{fields} FROM days d
JOIN (SELECT *, {duck.day()} AS day FROM ({duck.changes(table)}) x) c ON c.day <= d.day
QUALIFY row_number() OVER (PARTITION BY d.day, c.id ORDER BY src_ms DESC NULLS LAST,
  ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1 AND op <> 'd'"""


_ORDER_FIELDS = f", {duck.txt('aft', '$.product_id')} AS pkey, {duck.txt('aft', '$.order_status')} AS order_status"
_SHIPMENT_FIELDS = f", {duck.txt('aft', '$.order_id')} AS okey, {duck.txt('aft', '$.shipping_address')} AS shipping_address"
ORDER_VIEW_CHANGES_SQL = f"""
WITH days AS (
  SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (
    SELECT DISTINCT {duck.day()} AS day FROM (
      SELECT "timestamp" FROM order_topic UNION ALL SELECT "timestamp" FROM shipment_topic
      UNION ALL SELECT "timestamp" FROM product_topic) t) u),
v AS (
  SELECT o.day, o.id AS order_id, s.id AS shipment_id, p.id AS product_id, order_status, shipping_address
  FROM ({_states_sql('order_topic', _ORDER_FIELDS)}) o
  JOIN ({_states_sql('product_topic', '')}) p ON p.day = o.day AND CAST(p.id AS VARCHAR) = o.pkey
  JOIN ({_states_sql('shipment_topic', _SHIPMENT_FIELDS)}) s ON s.day = o.day AND CAST(o.id AS VARCHAR) = s.okey),
was AS (SELECT v.* REPLACE (next_day AS day) FROM v JOIN days USING (day) WHERE next_day IS NOT NULL)
SELECT coalesce(v.day, was.day) AS batch_date,
  CASE WHEN was.day IS NULL THEN 'c' WHEN v.day IS NULL THEN 'd' ELSE 'u' END AS op,
  coalesce(v.order_id, was.order_id) AS order_id, coalesce(v.shipment_id, was.shipment_id) AS shipment_id,
  v.product_id, v.order_status, v.shipping_address
FROM v FULL JOIN was ON v.day = was.day AND v.order_id = was.order_id AND v.shipment_id = was.shipment_id
WHERE v.day IS NULL OR was.day IS NULL OR v.product_id <> was.product_id
  OR v.order_status IS DISTINCT FROM was.order_status
  OR v.shipping_address IS DISTINCT FROM was.shipping_address"""
