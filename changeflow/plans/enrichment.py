"""Order enrichment jobs: orders with their products and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import epoch_day, text_key
from changeflow.operators.envelope import change_order, changes
from changeflow.operators.index import documents, index_rows
from changeflow.operators.joins import (
    after_images, enrich_orders, enrich_orders_sql, latest_value_pairs, window_pairs,
)
from changeflow.operators.sequence import number_and_next, running_last
from changeflow.operators.state import last_changes
from changeflow.plans import duck
from changeflow.plans.tables import parsed
from changeflow.schemas import ORDERS, PRODUCTS, SHIPMENTS
from changeflow.session import materialize, run_dir
from changeflow.sinks.bulk import bulk_requests, sent_documents
from changeflow.sinks.versioned import read_latest, write_version
from changeflow.streaming.index import index_writer, sent_requests, tagged_images


def image_views(spark: SparkSession, base_dir: str, streaming: bool = False):
    """After images of the three topics, one row per distinct message."""
    o = after_images(parsed(spark, base_dir, ORDERS, streaming),
                     ["id", "product_id", "order_status"])
    p = after_images(parsed(spark, base_dir, PRODUCTS, streaming), ["id"])
    s = after_images(parsed(spark, base_dir, SHIPMENTS, streaming),
                     ["id", "order_id", "shipping_address"])
    return o, p, s


def order_enrichment_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order version with every version of its product and of its shipments.

    The bounded form of the continuous enrichment: run once over whole topics
    for backfill or replay. Columns: order_id, product_id, order_status,
    shipping_address.
    """
    return enrich_orders_sql(spark, *image_views(spark, base_dir))


def _images_sql(table: str, cols: dict[str, str]) -> str:
    sel = ", ".join(f"{expr} AS {name}" for name, expr in cols.items())
    return (f"SELECT {sel} FROM ({duck.messages(table)}) m "
            f"WHERE json_type(j, '$.payload.after') = 'OBJECT'")


ORDER_IMAGES_SQL = _images_sql("order_topic", {
    "id": duck.num("j", "$.payload.after.id"),
    "product_id": duck.txt("j", "$.payload.after.product_id"),
    "order_status": duck.txt("j", "$.payload.after.order_status"),
    "ts_ms": duck.num("j", "$.payload.ts_ms"), "p": '"partition"', "o": '"offset"',
    "topic": "topic", "day": duck.day()})
PRODUCT_IMAGES_SQL = _images_sql("product_topic", {
    "id": duck.num("j", "$.payload.after.id"),
    "ts_ms": duck.num("j", "$.payload.ts_ms"), "p": '"partition"', "o": '"offset"',
    "topic": "topic", "day": duck.day()})
SHIPMENT_IMAGES_SQL = _images_sql("shipment_topic", {
    "id": duck.num("j", "$.payload.after.id"),
    "order_id": duck.txt("j", "$.payload.after.order_id"),
    "shipping_address": duck.txt("j", "$.payload.after.shipping_address"),
    "ts_ms": duck.num("j", "$.payload.ts_ms"), "p": '"partition"', "o": '"offset"',
    "topic": "topic", "day": duck.day()})

ORDER_ENRICHMENT_SQL = f"""
SELECT o.id AS order_id, pr.id AS product_id, o.order_status, s.shipping_address
FROM ({ORDER_IMAGES_SQL}) o
JOIN ({PRODUCT_IMAGES_SQL}) pr ON CAST(pr.id AS VARCHAR) = o.product_id
JOIN ({SHIPMENT_IMAGES_SQL}) s ON CAST(o.id AS VARCHAR) = s.order_id
"""


def order_enrichment_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship join over current state: live orders, live products, live shipments."""
    def live(spec):
        last = last_changes(changes(parsed(spark, base_dir, spec))).where(F.col("op") != "d")
        return last.select("id", F.col("after").alias("a"))
    o = live(ORDERS).select("id", F.col("a.product_id").alias("product_id"),
                            F.col("a.order_status").alias("order_status"))
    p = live(PRODUCTS).select("id")
    s = live(SHIPMENTS).select(F.col("id").alias("shipment_id"),
                               F.col("a.order_id").alias("order_id"),
                               F.col("a.shipping_address").alias("shipping_address"))
    j = enrich_orders(o, p, s, shipment_cols=("shipment_id", "shipping_address"))
    return j.select("order_id", "shipment_id", "product_id", "order_status", "shipping_address")


# Width of the commit-time buckets that split one key's history across tasks.
HISTORY_BUCKET_MS = 3_600_000


def _intervals(ch: DataFrame, fields: list[str]) -> DataFrame:
    """Distinct changes of each id with the commit time of the next change (or NULL)."""
    narrow = F.struct(*[F.col("after")[f].alias(f) for f in fields]).alias("after")
    distinct = (ch.select("id", "src_ms", "ts_ms", "partition", "offset", "op", narrow)
                .groupBy("id", "src_ms", "ts_ms")
                .agg(F.min_by(F.struct("op", "after", "partition", "offset"),
                              F.struct("partition", "offset")).alias("c"))
                .select("id", "src_ms", "ts_ms", "c.*"))
    n = number_and_next(materialize(distinct), ["id"],
                        F.floor(F.col("src_ms") / HISTORY_BUCKET_MS),
                        change_order(), carry=["src_ms"], next_name="nxt")
    return n.select("id", "op", "src_ms", F.col("nxt.src_ms").alias("until_ms"),
                    *[F.col("after")[f].alias(f) for f in fields])


def order_enrichment_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order version with the product version and the shipments current at its commit.

    Order versions are put among the changes of their product, in commit order, and take the last one
    before them. Shipment histories become validity intervals [commit, next commit); an order
    version committed at T joins the intervals of its order that contain T.
    """
    o = (changes(parsed(spark, base_dir, ORDERS))
         .groupBy("id", "src_ms", "ts_ms")
         .agg(F.min_by(F.struct("op", "after"), F.struct("partition", "offset")).alias("c"))
         .where(F.col("c.op") != "d")
         .select(F.col("id").alias("order_id"), F.col("src_ms").alias("order_commit_ms"),
                 F.col("ts_ms").alias("order_ts_ms"),
                 F.col("c.after.order_status").alias("order_status"),
                 F.col("c.after.product_id").alias("key")))
    p = (changes(parsed(spark, base_dir, PRODUCTS))
         .groupBy("id", "src_ms", "ts_ms")
         .agg(F.min_by(F.struct("op", "after.price"), F.struct("partition", "offset")).alias("c"),
              F.min(F.struct("partition", "offset")).alias("po")))
    p = p.select(text_key("id").alias("key"), F.struct("src_ms", "ts_ms", "po").alias("change"),
                 F.struct(F.col("id").alias("product_id"), "c.op", "c.price").alias("product"))
    s = _intervals(changes(parsed(spark, base_dir, SHIPMENTS)),
                   ["order_id", "shipping_address"]).where(F.col("op") != "d").select(
        F.col("id").alias("shipment_id"), F.col("order_id").alias("s_key"),
        F.col("src_ms").alias("s_from"), F.col("until_ms").alias("s_until"), "shipping_address")
    t = F.col("order_commit_ms")
    rows = materialize(o.where("key IS NOT NULL AND order_commit_ms IS NOT NULL")
                       .unionByName(p.where("change.src_ms IS NOT NULL"), allowMissingColumns=True))
    ms = F.coalesce(t, F.col("change.src_ms"))
    # At equal times, the product's change comes first.
    in_turn = F.struct(ms, F.col("product").isNull(), "change", "order_id", "order_ts_ms")
    with_p = running_last(rows, ["key"], F.floor(ms / HISTORY_BUCKET_MS), in_turn, ["product"])
    with_p = with_p.where(F.col("order_id").isNotNull() & (F.col("product_latest.op") != "d")).select(
        "order_id", "order_commit_ms", "order_ts_ms", "order_status", "product_latest.product_id",
        "product_latest.price")
    j = with_p.join(s, (text_key("order_id") == F.col("s_key")) & (F.col("s_from") <= t)
                    & (F.col("s_until").isNull() | (t < F.col("s_until"))))
    return j.select("order_id", "order_commit_ms", "order_ts_ms", "order_status", "product_id",
                    "price", "shipment_id", "shipping_address")


LATEST_BUCKET_MS = 3_600_000


def latest_pairs(spark: SparkSession, base_dir: str, order_fields, shipment_fields) -> DataFrame:
    """Arrivals of both topics paired with the other side's latest image (bounded replay)."""
    def side(spec, key, fields):
        p = parsed(spark, base_dir, spec)
        after = F.col("payload")["after"]
        img = [after[f].alias(f) for f in fields]
        rows = p.where(after.isNotNull() & key.isNotNull()).select(
            "topic", "partition", "offset", key.alias("key"),
            F.col("payload")["ts_ms"].alias("ts_ms"), F.struct(*img).alias("image"))
        return rows.distinct()
    after = F.col("payload")["after"]
    o = side(ORDERS, text_key(after["id"]), order_fields)
    s = side(SHIPMENTS, after["order_id"], shipment_fields)
    return latest_value_pairs(o, s, LATEST_BUCKET_MS)


def latest_pairs_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay orders and shipments in arrival order, pairing each arrival with the
    other side's latest image for its order key."""
    pairs = latest_pairs(spark, base_dir, ["id", "order_status"], ["id", "shipping_address"])
    return pairs.select(
        F.col("topic").alias("arrival_topic"), F.col("partition").alias("arrival_partition"),
        F.col("offset").alias("arrival_offset"), F.col("key").alias("order_key"),
        F.col("order_image.id").alias("order_id"), F.col("shipment_image.id").alias("shipment_id"),
        F.col("order_image.order_status").alias("order_status"),
        F.col("shipment_image.shipping_address").alias("shipping_address"))


def _window_sides(spark, base_dir, streaming=False):
    def side(spec, key):
        p = parsed(spark, base_dir, spec, streaming)
        after = F.col("payload")["after"]
        return p.where(after.isNotNull()).select(
            "topic", "partition", "offset", "timestamp", key.alias("key"),
            after["id"].alias("id"))
    after = F.col("payload")["after"]
    return side(ORDERS, text_key(after["id"])), side(SHIPMENTS, after["order_id"])


def window_pairs_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and shipments with the same key in the same ten-minute window (bounded form)."""
    o, s = _window_sides(spark, base_dir)
    o = o.distinct()
    s = s.distinct()
    return window_pairs(o, s)


def images_to_index(orders: DataFrame, products: DataFrame, shipments: DataFrame):
    """After images of three parsed topics with their message order (ts_ms, partition, offset)."""
    def images(p, fields):
        after = F.col("payload")["after"]
        return p.where(after.isNotNull()).select(
            F.col("payload")["ts_ms"].alias("ts_ms"), "partition", "offset", "timestamp",
            *[after[f].alias(f) for f in fields])
    return (images(orders, ["id", "product_id", "order_status"]), images(products, ["id"]),
            images(shipments, ["order_id", "shipping_address"]))


def index_images(spark: SparkSession, base_dir: str, streaming: bool = False):
    """:func:`images_to_index` of the three topics in a folder."""
    return images_to_index(*[parsed(spark, base_dir, spec, streaming)
                             for spec in (ORDERS, PRODUCTS, SHIPMENTS)])


def orders_shipments_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed orders_shipments index: one document per order, latest joined row wins.

    Written as a new version of the keyed table (hash-partitioned by
    order_id) and read back; a source delete does not remove a document.
    """
    rows = index_rows(*index_images(spark, base_dir))
    root = run_dir(spark, "orders_shipments_index")
    write_version(rows, root, 1, keys=["order_id"])
    return read_latest(spark, root).select("order_id", "product_id", "order_status",
                                           "shipping_address")


def orders_shipments_bulk_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index rendered as search documents for index orders_shipments."""
    return documents(index_rows(*index_images(spark, base_dir)))


def bulk_flush_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The index documents grouped into bulk requests of at most 32 actions or 42 MB."""
    return bulk_requests(documents(index_rows(*index_images(spark, base_dir))))


def index_documents_by_day(spark: SparkSession, base_dir: str, run_root: str | None = None,
                           send=None) -> DataFrame:
    """The documents that the continuous index sends if each day's messages are one micro-batch.

    Runs the index day by day and reads its bulk requests (also sent with ``send``, a function
    taking one body). A second run with the same ``run_root`` sends nothing again.
    """
    root = run_root or run_dir(spark, "index_documents_by_day")
    images = materialize(tagged_images(*index_images(spark, base_dir))
                         .withColumn("day", epoch_day("timestamp")))
    days = sorted(r[0] for r in images.select("day").distinct().collect())
    write = index_writer(spark, root, send)
    for n, day in enumerate(days):
        write(images.where(F.col("day") == F.lit(day)), n)
    date = F.get(F.array(*[F.lit(d) for d in days]).cast("array<date>"), F.col("batch").cast("int"))
    return sent_documents(sent_requests(spark, root, len(days))).select(
        date.alias("batch_date"), "doc_id", "document", "request")


def _live_images_sql(table_name: str, cols: dict[str, str]) -> str:
    sel = ", ".join(f"{e} AS {n}" for n, e in cols.items())
    return f"SELECT id, {sel} FROM ({duck.last_per_id(table_name)}) l WHERE op <> 'd'"


ORDER_ENRICHMENT_CURRENT_SQL = f"""
SELECT o.id AS order_id, s.id AS shipment_id, pr.id AS product_id, o.order_status,
  s.shipping_address
FROM ({_live_images_sql('order_topic', {'product_id': duck.txt('aft', '$.product_id'),
                                         'order_status': duck.txt('aft', '$.order_status')})}) o
JOIN ({_live_images_sql('product_topic', {'x': '1'})}) pr ON CAST(pr.id AS VARCHAR) = o.product_id
JOIN ({_live_images_sql('shipment_topic', {'order_id': duck.txt('aft', '$.order_id'),
       'shipping_address': duck.txt('aft', '$.shipping_address')})}) s
  ON CAST(o.id AS VARCHAR) = s.order_id"""


def _dedup_changes_sql(table_name: str) -> str:
    return f"""
SELECT * FROM ({duck.changes(table_name)}) c
QUALIFY row_number() OVER (PARTITION BY id, src_ms, ts_ms ORDER BY "partition", "offset") = 1"""


ORDER_ENRICHMENT_AS_OF_SQL = f"""
WITH oc AS (SELECT id, src_ms AS t, ts_ms, {duck.txt('aft', '$.order_status')} AS order_status,
              {duck.txt('aft', '$.product_id')} AS pkey
            FROM ({_dedup_changes_sql('order_topic')}) x WHERE op <> 'd'),
pc AS (SELECT id, src_ms, ts_ms, "partition", "offset", op, {duck.dbl('aft', '$.price')} AS price
       FROM ({_dedup_changes_sql('product_topic')}) x),
sc AS (SELECT id, src_ms, ts_ms, "partition", "offset", op,
         {duck.txt('aft', '$.order_id')} AS okey,
         {duck.txt('aft', '$.shipping_address')} AS shipping_address
       FROM ({_dedup_changes_sql('shipment_topic')}) x),
op AS (
  SELECT oc.*, pc.id AS product_id, pc.op AS pop, pc.price FROM oc
  JOIN pc ON CAST(pc.id AS VARCHAR) = oc.pkey AND pc.src_ms <= oc.t
  QUALIFY row_number() OVER (PARTITION BY oc.id, oc.t, oc.ts_ms
    ORDER BY pc.src_ms DESC, pc.ts_ms DESC, pc."partition" DESC, pc."offset" DESC) = 1),
cand AS (SELECT DISTINCT id AS sid, okey FROM sc WHERE okey IS NOT NULL),
os AS (
  SELECT op.*, sc.id AS shipment_id, sc.op AS sop, sc.okey AS sokey, sc.shipping_address
  FROM op JOIN cand ON cand.okey = CAST(op.id AS VARCHAR)
  JOIN sc ON sc.id = cand.sid AND sc.src_ms <= op.t
  QUALIFY row_number() OVER (PARTITION BY op.id, op.t, op.ts_ms, sc.id
    ORDER BY sc.src_ms DESC, sc.ts_ms DESC, sc."partition" DESC, sc."offset" DESC) = 1)
SELECT id AS order_id, t AS order_commit_ms, ts_ms AS order_ts_ms, order_status, product_id,
  price, shipment_id, shipping_address
FROM os WHERE pop <> 'd' AND sop <> 'd' AND sokey = CAST(id AS VARCHAR)"""

LATEST_PAIRS_BACKFILL_SQL = f"""
WITH a AS (
  SELECT topic, p AS "partition", o AS "offset", CAST(id AS VARCHAR) AS k, ts_ms, 0 AS side,
    struct_pack(id := id, st := order_status) AS oi, NULL AS si
  FROM ({ORDER_IMAGES_SQL}) x
  WHERE id IS NOT NULL
  UNION ALL
  SELECT topic, p, o, order_id, ts_ms, 1, NULL, struct_pack(id := id, addr := shipping_address)
  FROM ({SHIPMENT_IMAGES_SQL}) y
  WHERE order_id IS NOT NULL),
w AS (
  SELECT *,
    last_value(oi IGNORE NULLS) OVER win AS lo, last_value(si IGNORE NULLS) OVER win AS ls
  FROM a WINDOW win AS (PARTITION BY k ORDER BY ts_ms, side, "partition", "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT topic AS arrival_topic, "partition" AS arrival_partition, "offset" AS arrival_offset,
  k AS order_key, lo.id AS order_id, ls.id AS shipment_id, lo.st AS order_status,
  ls.addr AS shipping_address
FROM w WHERE lo IS NOT NULL AND ls IS NOT NULL"""

WINDOW_PAIRS_BACKFILL_SQL = f"""
WITH o AS (SELECT {duck.num('j', '$.payload.after.id')} AS id, "partition", "offset",
             epoch_ms("timestamp") AS ms
           FROM ({duck.messages('order_topic')}) m WHERE json_type(j, '$.payload.after') = 'OBJECT'),
s AS (SELECT {duck.num('j', '$.payload.after.id')} AS id,
        {duck.txt('j', '$.payload.after.order_id')} AS okey, "partition", "offset",
        epoch_ms("timestamp") AS ms
      FROM ({duck.messages('shipment_topic')}) m WHERE json_type(j, '$.payload.after') = 'OBJECT')
SELECT o.id AS order_id, s.id AS shipment_id,
  make_timestamptz((o.ms - o.ms % 600000) * 1000) AS window_start,
  make_timestamptz((o.ms - o.ms % 600000 + 600000) * 1000) AS window_end,
  o."partition" AS order_partition, o."offset" AS order_offset,
  s."partition" AS shipment_partition, s."offset" AS shipment_offset
FROM o JOIN s ON CAST(o.id AS VARCHAR) = s.okey AND o.ms // 600000 = s.ms // 600000"""

ORDERS_SHIPMENTS_INDEX_SQL = f"""
SELECT order_id, product_id, order_status, shipping_address FROM (
  SELECT o.id AS order_id, CAST(pr.id AS VARCHAR) AS product_id, o.order_status,
    s.shipping_address
  FROM ({ORDER_IMAGES_SQL}) o
  JOIN ({PRODUCT_IMAGES_SQL}) pr ON CAST(pr.id AS VARCHAR) = o.product_id
  JOIN ({SHIPMENT_IMAGES_SQL}) s ON CAST(o.id AS VARCHAR) = s.order_id
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY o.ts_ms DESC, o.p DESC, o.o DESC,
    s.ts_ms DESC, s.p DESC, s.o DESC, pr.ts_ms DESC, pr.p DESC, pr.o DESC) = 1) x"""

ORDERS_SHIPMENTS_BULK_DOCUMENTS_SQL = f"""
SELECT 'orders_shipments' AS "index", CAST(order_id AS VARCHAR) AS doc_id,
  to_json(struct_pack(order_id := order_id, product_id := product_id,
                      order_status := order_status, shipping_address := shipping_address))
    AS document
FROM ({ORDERS_SHIPMENTS_INDEX_SQL}) i"""

# Without the number of the request that carries each document.
INDEX_DOCUMENTS_BY_DAY_SQL = f"""
WITH j AS (
  SELECT o.id, greatest(o.day, pr.day, s.day) AS day, CAST(pr.id AS VARCHAR) AS product_id,
    o.order_status, s.shipping_address, o.ts_ms AS ot, o.p AS op, o.o AS oo,
    s.ts_ms AS st, s.p AS sp, s.o AS so, pr.ts_ms AS pt, pr.p AS pp, pr.o AS po
  FROM ({ORDER_IMAGES_SQL}) o
  JOIN ({PRODUCT_IMAGES_SQL}) pr ON CAST(pr.id AS VARCHAR) = o.product_id
  JOIN ({SHIPMENT_IMAGES_SQL}) s ON CAST(o.id AS VARCHAR) = s.order_id),
best AS (
  SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY
    ot DESC NULLS LAST, op DESC, oo DESC, st DESC NULLS LAST, sp DESC, so DESC,
    pt DESC NULLS LAST, pp DESC, po DESC) = 1),
days AS (
  SELECT d.day AS batch_date, b.* FROM (SELECT DISTINCT id, day FROM j) d
  JOIN best b ON b.id = d.id AND b.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.id, d.day ORDER BY
    ot DESC NULLS LAST, op DESC, oo DESC, st DESC NULLS LAST, sp DESC, so DESC,
    pt DESC NULLS LAST, pp DESC, po DESC) = 1),
docs AS (
  SELECT batch_date, id, to_json(struct_pack(order_id := id, product_id := product_id,
    order_status := order_status, shipping_address := shipping_address)) AS document FROM days)
SELECT batch_date, CAST(id AS VARCHAR) AS doc_id, document FROM docs
QUALIFY document IS DISTINCT FROM lag(document) OVER (PARTITION BY id ORDER BY batch_date)"""
