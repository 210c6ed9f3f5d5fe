"""What became of orders over time: their milestones and the backlog at the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import millis_to_ts, text_key
from changeflow.operators.envelope import change_image, change_order, changes
from changeflow.operators.sequence import number_and_next
from changeflow.plans import duck
from changeflow.plans.tables import parsed
from changeflow.schemas import ORDERS, PRODUCTS, SHIPMENTS
from changeflow.session import materialize

DAY_MS = 86_400_000
MILESTONES = {"shipped_at": "SHIPPED", "delivered_at": "DELIVERED", "returned_at": "RETURNED"}


def _history(spark: SparkSession, base_dir: str, spec, *fields: str) -> DataFrame:
    """Changes with a commit time and some fields of the image that identifies their row."""
    extra = tuple(change_image()[f].alias(f) for f in fields)
    return changes(parsed(spark, base_dir, spec), extra=extra).where("src_ms IS NOT NULL").select(
        "id", "op", "src_ms", "ts_ms", "partition", "offset", *fields)


def _status() -> Column:
    return F.upper(F.trim("order_status"))


def order_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: when it was placed, shipped, delivered, returned and deleted.

    With the product and its price when the order was first seen, and the number of shipments that
    refer to it. A product's price is that of its last change by then; if its first known state is
    a snapshot read made later, that counts. Every aggregate is combined before the shuffle.
    """
    orders = _history(spark, base_dir, ORDERS, "product_id", "order_status")
    change = F.struct("op", "src_ms", "product_id")
    reached = [F.min(F.when(F.col("op").isin("c", "u") & (_status() == status), F.col("src_ms"))).alias(name)
               for name, status in MILESTONES.items()]
    facts = orders.groupBy("id").agg(F.min_by(change, change_order()).alias("first"),
                                     F.max_by(change, change_order()).alias("last"), *reached)
    products = _history(spark, base_dir, PRODUCTS, "price")
    state = F.struct("op", "id", "price")
    by_then = F.col("src_ms") <= F.col("at")
    ordered = facts.select(F.col("id").alias("order_id"), F.col("first.product_id").alias("key"),
                           F.col("first.src_ms").alias("at"))
    versions = products.withColumn("key", text_key("id"))
    priced = ordered.join(versions, "key").groupBy("order_id").agg(
        F.max_by(F.when(by_then, state), F.when(by_then, change_order())).alias("known"),
        F.min_by(state, change_order()).alias("earliest"))
    known = F.coalesce("known", F.when(F.col("earliest.op") == "r", F.col("earliest")))
    priced = priced.select("order_id", F.when(known["op"] != "d", known).alias("product"))
    shipments = (_history(spark, base_dir, SHIPMENTS, "order_id").where("order_id IS NOT NULL")
                 .select("id", F.col("order_id").alias("key")).distinct()
                 .groupBy("key").agg(F.count(F.lit(1)).alias("shipments")))
    return (facts.withColumnRenamed("id", "order_id").join(priced, "order_id", "left")
            .join(shipments, text_key("order_id") == F.col("key"), "left")
            .select("order_id",
                    millis_to_ts(F.when(F.col("first.op") == "c", F.col("first.src_ms"))).alias("placed_at"),
                    *[millis_to_ts(name).alias(name) for name in MILESTONES],
                    millis_to_ts(F.when(F.col("last.op") == "d", F.col("last.src_ms"))).alias("deleted_at"),
                    F.col("product.id").alias("product_id"), F.col("product.price").alias("price"),
                    F.coalesce("shipments", F.lit(0)).alias("shipments")))


def order_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders stand at each status at the end of each day, and for how long they have.

    An order's changes are reduced to runs of equal status. Runs that begin and end on the same two
    days are added up before they are copied to the days between, so the number of copies does not
    grow with the number of orders.
    """
    orders = _history(spark, base_dir, ORDERS, "order_status").withColumn(
        "state", F.struct((F.col("op") != "d").alias("live"), _status().alias("status")))
    bucket = F.floor(F.col("src_ms") / DAY_MS)
    steps = number_and_next(materialize(orders.select("id", "state", "src_ms", "ts_ms", "partition", "offset").distinct()),
                            ["id"], bucket, change_order(),
                            carry=["state", "src_ms", "ts_ms", "partition", "offset"])
    # A run begins with an order's first change and wherever the next change has another status.
    changed = F.when(F.col("next").isNotNull() & ~F.col("next.state").eqNullSafe(F.col("state")), F.col("next"))
    first = F.when(F.col("seq_no") == 1, F.struct("state", "src_ms", "ts_ms", "partition", "offset"))
    begins = steps.select("id", F.explode(F.filter(F.array(first, changed), lambda x: x.isNotNull())).alias("b"))
    runs = number_and_next(materialize(begins.select("id", "b.*")), ["id"], bucket, change_order(),
                           carry=["src_ms"])
    day = F.floor(F.col("src_ms") / DAY_MS)
    last_day = orders.agg(F.max(bucket)).scalar()
    until = F.coalesce(F.floor(F.col("next.src_ms") / DAY_MS) - 1, last_day)
    spans = (runs.where("state.live").select(F.col("state.status").alias("status"), day.alias("from"),
                                             until.alias("until"), "src_ms").where(F.col("until") >= F.col("from"))
             .groupBy("status", "from", "until")
             .agg(F.count(F.lit(1)).alias("n"), F.min("src_ms").alias("oldest"),
                  F.sum(F.col("src_ms") - F.col("from") * DAY_MS).alias("into_day")))
    ends = (F.col("day") + 1) * DAY_MS
    held = F.col("n") * (ends - F.col("from") * DAY_MS) - F.col("into_day")
    return (spans.withColumn("day", F.explode(F.sequence("from", "until")))
            .groupBy("day", "status").agg(F.sum("n").alias("orders"),
                                          (F.sum(held) / F.sum("n") / 3_600_000).alias("mean_hours"),
                                          (F.max(ends - F.col("oldest")) / 3_600_000).alias("max_hours"))
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "status", "orders",
                    "mean_hours", "max_hours"))


_ORDER = 'src_ms, ts_ms, "partition", "offset"'
_AT = "make_timestamptz({} * 1000)"
ORDER_MILESTONES_SQL = f"""
WITH o AS (SELECT *, {duck.txt('img', '$.product_id')} AS pkey,
             upper(trim({duck.txt('img', '$.order_status')}, ' ')) AS st,
             row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn,
             row_number() OVER (PARTITION BY id ORDER BY src_ms DESC, ts_ms DESC, "partition" DESC,
               "offset" DESC) AS back
           FROM ({duck.changes('order_topic')}) c WHERE src_ms IS NOT NULL),
p AS (SELECT *, {duck.dbl('img', '$.price')} AS price, CAST(id AS VARCHAR) AS pkey,
        row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn
      FROM ({duck.changes('product_topic')}) c WHERE src_ms IS NOT NULL),
s AS (SELECT {duck.txt('img', '$.order_id')} AS okey, count(DISTINCT id) AS n
      FROM ({duck.changes('shipment_topic')}) c WHERE src_ms IS NOT NULL GROUP BY 1),
f AS (
  SELECT id, min(src_ms) FILTER (rn = 1 AND op = 'c') AS placed,
    {", ".join(f"min(src_ms) FILTER (op IN ('c', 'u') AND st = '{s}') AS {n}" for n, s in MILESTONES.items())},
    min(src_ms) FILTER (back = 1 AND op = 'd') AS deleted,
    min(src_ms) FILTER (rn = 1) AS at, min(pkey) FILTER (rn = 1) AS pkey
  FROM o GROUP BY id),
pr AS (
  SELECT f.id AS oid, p.id, p.op, p.price FROM f JOIN p ON p.pkey = f.pkey
  WHERE p.src_ms <= f.at OR (p.rn = 1 AND p.op = 'r')
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY p.rn DESC) = 1)
SELECT f.id AS order_id, {_AT.format('placed')}, {", ".join(_AT.format(n) for n in MILESTONES)},
  {_AT.format('deleted')}, pr.id AS product_id, pr.price, coalesce(s.n, 0) AS shipments
FROM f LEFT JOIN pr ON pr.oid = f.id AND pr.op <> 'd' LEFT JOIN s ON s.okey = CAST(f.id AS VARCHAR)"""

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH c AS (SELECT id, op <> 'd' AS live, upper(trim({duck.txt('img', '$.order_status')}, ' ')) AS st,
             src_ms, ts_ms, "partition", "offset",
             row_number() OVER (PARTITION BY id ORDER BY {_ORDER}) AS rn
           FROM ({duck.changes('order_topic')}) x WHERE src_ms IS NOT NULL),
r AS (SELECT *, last_value(CASE WHEN fresh THEN src_ms END IGNORE NULLS) OVER (PARTITION BY id ORDER BY rn) AS since
      FROM (SELECT *, rn = 1 OR (live, st) IS DISTINCT FROM lag((live, st)) OVER (PARTITION BY id ORDER BY rn)
              AS fresh FROM c) y),
d AS (SELECT unnest(range(min(src_ms) // {DAY_MS}, max(src_ms) // {DAY_MS} + 1)) AS day FROM c),
e AS (SELECT d.day, r.* FROM d JOIN r ON r.src_ms < (d.day + 1) * {DAY_MS}
      QUALIFY row_number() OVER (PARTITION BY d.day, r.id ORDER BY r.rn DESC) = 1)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, st AS status, count(*) AS orders,
  avg((day + 1) * {DAY_MS} - since) / 3600000 AS mean_hours,
  max((day + 1) * {DAY_MS} - since) / 3600000 AS max_hours
FROM e WHERE live GROUP BY day, st"""
