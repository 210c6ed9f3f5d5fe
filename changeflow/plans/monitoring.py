"""Monitoring and data-quality jobs over the change topics and extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import ntz_to_micros
from changeflow.operators.envelope import (
    change_image, change_order, changes, image_columns, json_object,
)
from changeflow.operators.monitoring import (
    counts_per_hour, distinct_keys_per_day, heavy_keys, lag_percentiles, late_messages,
    offset_ranges,
)
from changeflow.operators.quality import (
    AMOUNT, WHOLE_NUMBER, differing_columns, field_drift, invalid_fields, matches, one_of,
)
from changeflow.operators.state import last_changes
from changeflow.plans import duck
from changeflow.plans.tables import parsed, table, topic
from changeflow.schemas import (
    CARRIERS, ORDERS, PRODUCTS, RAW_IMAGE, SHIPMENTS, STATUSES, envelope_schema,
)
from changeflow.sources.topics import distinct_messages

ALL_SPECS = (ORDERS, SHIPMENTS, PRODUCTS)
TOPIC_TABLES = ("order_topic", "shipment_topic", "product_topic")


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def change_counts_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured changes and distinct ids per topic, operation and commit hour."""
    c = _union([changes(parsed(spark, base_dir, s)).select(
        "topic", "partition", "offset", "op", "id", "src_ms") for s in ALL_SPECS])
    return counts_per_hour(distinct_messages(c))


def change_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: approximate percentiles of the delay from commit to message time."""
    frames = []
    for s in ALL_SPECS:
        p = parsed(spark, base_dir, s)
        src = F.col("payload")["source"]["ts_ms"]
        frames.append(p.where(src.isNotNull()).select(
            "topic", "partition", "offset", (F.unix_millis("timestamp") - src).alias("lag_ms")))
    return lag_percentiles(distinct_messages(_union(frames)))


def hot_join_keys_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order keys carrying a large share (about 1% or more) of shipment changes."""
    p = parsed(spark, base_dir, SHIPMENTS)
    image = change_image()
    keyed = distinct_messages(
        p.where(F.col("payload").isNotNull() & image["order_id"].isNotNull())
        .select("topic", "partition", "offset", image["order_id"].alias("key")))
    return heavy_keys(keyed).select(F.col("key").alias("order_key"),
                                    F.col("n").alias("est_changes"))


def distinct_keys_per_day_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day: messages and an estimate of the distinct rows they change."""
    frames = []
    for s in ALL_SPECS:
        p = parsed(spark, base_dir, s)
        image = change_image()
        frames.append(p.where(F.col("payload").isNotNull() & image["id"].isNotNull())
                      .select("topic", "partition", "offset", "timestamp",
                              image["id"].alias("id")))
    return distinct_keys_per_day(distinct_messages(_union(frames)))


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offsets, gaps, repeats, tombstones and time range."""
    return offset_ranges(_union([topic(spark, base_dir, s) for s in ALL_SPECS]))


LATE_DELAY_MS = 10 * 60 * 1000


def late_message_count(spark: SparkSession, base_dir: str,
                       delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Per topic partition: messages more than ``delay_ms`` behind earlier offsets' times."""
    m = distinct_messages(_union([topic(spark, base_dir, s).select(
        "topic", "partition", "offset", "timestamp") for s in ALL_SPECS]))
    return late_messages(m, delay_ms)


ORDER_CHECKS = {
    "product_id": matches(WHOLE_NUMBER), "order_quantity": matches(WHOLE_NUMBER),
    "order_total": matches(AMOUNT), "order_status": one_of(STATUSES)}
SHIPMENT_CHECKS = {
    "order_id": matches(WHOLE_NUMBER), "shipment_status": one_of(STATUSES),
    "shipping_mechanism": one_of(CARRIERS)}


def invalid_field_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and shipment image fields whose raw text breaks the column's expected form."""
    frames = []
    for spec, checks in ((ORDERS, ORDER_CHECKS), (SHIPMENTS, SHIPMENT_CHECKS)):
        c = changes(parsed(spark, base_dir, spec)).where(F.col("op") != "d")
        frames.append(invalid_fields(c.select("topic", "partition", "offset", "id", "after"),
                                     checks))
    return _union(frames).distinct()


def unknown_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema drift: undeclared fields in images, declared fields missing from after images."""
    schema = envelope_schema(RAW_IMAGE)
    frames = []
    for spec in ALL_SPECS:
        t = topic(spark, base_dir, spec)
        env = json_object(F.col("value"), schema)
        p = t.select("topic", "partition", "offset", "timestamp",
                     F.explode(F.array(env)).alias("e")).where(F.col("e.payload").isNotNull())
        images = p.select("topic", "partition", "offset", "timestamp",
                          F.map_keys("e.payload.before").alias("before_keys"),
                          F.map_keys("e.payload.after").alias("after_keys"))
        frames.append(field_drift(images, spec.columns))
    return _union(frames)


EXTRACTS = {"orders": "order_extract", "shipments": "shipment_extract"}


def _reconcile(spark, base_dir, spec) -> DataFrame:
    extract = table(spark, base_dir, EXTRACTS[spec.name])
    cols = [c for c in extract.columns if c not in ("extracted_at", "id")]
    # Extraction times are a handful of scalars. A change is first seen by the earliest extraction at
    # or after its commit; the last one seen by each holds until an extraction sees a newer one.
    times = sorted(r[0] for r in extract.select(ntz_to_micros("extracted_at")).distinct().collect())
    all_times = F.array(*[F.lit(t) for t in times]).cast("array<bigint>")
    ch = changes(parsed(spark, base_dir, spec)).withColumn(
        "seen", F.get(F.filter(all_times, lambda e: e >= F.col("src_ms") * 1000), F.lit(0)))
    last = (ch.where("seen IS NOT NULL").groupBy("id", "seen")
            .agg(F.max_by(F.struct("op", "after"), change_order()).alias("l"))
            .withColumn("next", F.lead("seen").over(Window.partitionBy("id").orderBy("seen")))
            .where(F.col("l.op") != "d"))
    held = F.filter(all_times, lambda e: (e >= F.col("seen")) & (F.col("next").isNull() | (e < F.col("next"))))
    img = image_columns(F.col("l.after"), spec)
    log = (last.select("id", F.struct(*[img[c] for c in cols]).alias("log_row"), held.alias("held"))
           .select(F.explode("held").alias("e_us"), "id", "log_row"))
    ext = extract.select(ntz_to_micros("extracted_at").alias("e_us"), "id",
                         F.struct(*cols).alias("ext_row"))
    j = log.join(ext, ["e_us", "id"], "full_outer")
    kind = (F.when(F.col("log_row").isNull(), F.lit("missing_in_log"))
            .when(F.col("ext_row").isNull(), F.lit("missing_in_extract"))
            .when(~F.col("log_row").eqNullSafe(F.col("ext_row")), F.lit("values_differ")))
    diff = F.when(kind == "values_differ", differing_columns("log_row", "ext_row", cols)) \
        .otherwise(F.array().cast("array<string>"))
    return (j.select(F.lit(spec.name).alias("table_name"),
                     F.timestamp_add("MICROSECOND", F.col("e_us"),
                                     F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
                     .alias("extracted_at"),
                     "id", kind.alias("kind"), diff.alias("differing_columns"))
            .where(F.col("kind").isNotNull()))


def log_extract_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where the table rebuilt from its change log disagrees with an extract."""
    return _reconcile(spark, base_dir, ORDERS).unionByName(_reconcile(spark, base_dir, SHIPMENTS))


def orphan_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live shipments whose order reference matches no live order.

    reason 'deleted_order' when an order with that id ever existed in the log,
    else 'unknown_order' (also for NULL, padded or zero-prefixed references).
    """
    # One aggregate gives every order id ever changed and whether it is live.
    orders = (last_changes(changes(parsed(spark, base_dir, ORDERS)))
              .select(F.col("id").cast("string").alias("key"),
                      (F.col("op") != "d").alias("live")))
    ships = (last_changes(changes(parsed(spark, base_dir, SHIPMENTS))).where(F.col("op") != "d")
             .select(F.col("id").alias("shipment_id"), F.col("after")["order_id"].alias("order_id")))
    j = ships.join(orders, ships["order_id"] == orders["key"], "left")
    return (j.where(~F.coalesce(F.col("live"), F.lit(False)))
            .select("shipment_id", "order_id",
                    F.when(F.col("key").isNotNull(), F.lit("deleted_order"))
                    .otherwise(F.lit("unknown_order")).alias("reason")))


_ALL_DISTINCT = " UNION ALL ".join(f"({duck.messages(t)})" for t in TOPIC_TABLES)
_ALL_CHANGES = " UNION ALL ".join(f"({duck.changes(t)})" for t in TOPIC_TABLES)

CHANGE_COUNTS_PER_HOUR_SQL = f"""
SELECT topic, op, make_timestamptz((src_ms - src_ms % 3600000) * 1000) AS hour,
  count(*) AS changes, count(DISTINCT id) AS distinct_ids
FROM ({_ALL_CHANGES}) c WHERE src_ms IS NOT NULL
GROUP BY ALL"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
  count(DISTINCT "offset") AS messages,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
  count(*) - count(DISTINCT "offset") AS repeated_rows,
  count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT * FROM order_topic UNION ALL SELECT * FROM shipment_topic
      UNION ALL SELECT * FROM product_topic) t
GROUP BY topic, "partition\""""

LATE_MESSAGE_COUNT_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", epoch_ms("timestamp") AS ms,
    max(epoch_ms("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({_ALL_DISTINCT}) d)
SELECT topic, "partition", count(*) FILTER (WHERE prev_max - ms > {LATE_DELAY_MS}) AS late,
  coalesce(max(prev_max - ms) FILTER (WHERE prev_max - ms > 0), 0) AS max_lateness_ms
FROM m GROUP BY topic, "partition\""""


def _invalid_sql(table_name: str, checks: dict[str, str]) -> str:
    parts = []
    for field, cond in checks.items():
        v = duck.txt("aft", f"$.{field}")
        parts.append(f"""
SELECT topic, "partition", "offset", id, '{field}' AS field, {v} AS raw_value
FROM ({duck.changes(table_name)}) c
WHERE op <> 'd' AND {v} IS NOT NULL AND NOT ({cond.format(v=v)})""")
    return " UNION ALL ".join(parts)


def _in(values) -> str:
    return "{v} IN (" + ", ".join(f"'{x}'" for x in values) + ")"


_WHOLE = "regexp_full_match({v}, '(0|[1-9][0-9]*)')"
_AMOUNT = r"regexp_full_match({v}, '(0|[1-9][0-9]*)(\.[0-9]{{1,2}})?')"
INVALID_FIELD_VALUES_SQL = (
    _invalid_sql("order_topic", {"product_id": _WHOLE, "order_quantity": _WHOLE,
                                 "order_total": _AMOUNT, "order_status": _in(STATUSES)})
    + " UNION ALL "
    + _invalid_sql("shipment_topic", {"order_id": _WHOLE, "shipment_status": _in(STATUSES),
                                      "shipping_mechanism": _in(CARRIERS)}))


def _drift_sql(table_name: str, declared: list[str]) -> str:
    decl = "[" + ", ".join(f"'{d}'" for d in declared) + "]"
    return f"""
SELECT topic, "partition", "offset", "timestamp", f AS field, 'unknown' AS kind
FROM (SELECT *, unnest(list_distinct(
        coalesce(CASE WHEN json_type(j, '$.payload.before') = 'OBJECT'
                      THEN json_keys(j, '$.payload.before') END, []) ||
        coalesce(CASE WHEN json_type(j, '$.payload.after') = 'OBJECT'
                      THEN json_keys(j, '$.payload.after') END, []))) AS f
      FROM ({duck.messages(table_name)}) m WHERE json_type(j, '$.payload') = 'OBJECT') x
WHERE NOT list_contains({decl}, f)
UNION ALL
SELECT topic, "partition", "offset", "timestamp", f, 'missing'
FROM (SELECT *, unnest({decl}) AS f FROM ({duck.messages(table_name)}) m
      WHERE json_type(j, '$.payload.after') = 'OBJECT'
        AND len(json_keys(j, '$.payload.after')) > 0) x
WHERE NOT list_contains(json_keys(j, '$.payload.after'), f)"""


UNKNOWN_FIELD_REPORT_SQL = f"""
SELECT topic, field, kind, count(DISTINCT ("partition", "offset")) AS messages,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM ({' UNION ALL '.join(f'({_drift_sql(t, s.columns)})' for t, s in zip(TOPIC_TABLES, ALL_SPECS))}) d
GROUP BY ALL"""


def _recon_sql(name: str, topic_table: str, extract: str, cols: dict[str, str]) -> str:
    names = list(cols)
    differs = "list_sort(list_filter([" + ", ".join(
        f"CASE WHEN l.{c} IS DISTINCT FROM e.{c} THEN '{c}' END" for c in sorted(names)) + \
        "], lambda x: x IS NOT NULL))"
    any_diff = " OR ".join(f"l.{c} IS DISTINCT FROM e.{c}" for c in names)
    sel = ", ".join(f"{expr} AS {c}" for c, expr in cols.items())
    return f"""
SELECT '{name}' AS table_name, coalesce(l.extracted_at, e.extracted_at) AS extracted_at,
  coalesce(l.id, e.id) AS id,
  CASE WHEN l.id IS NULL THEN 'missing_in_log' WHEN e.id IS NULL THEN 'missing_in_extract'
       ELSE 'values_differ' END AS kind,
  CASE WHEN l.id IS NOT NULL AND e.id IS NOT NULL THEN {differs} ELSE [] END
    AS differing_columns
FROM (
  SELECT t.extracted_at, c.id, {sel}
  FROM (SELECT DISTINCT extracted_at FROM {extract}) t
  JOIN ({duck.changes(topic_table)}) c ON c.src_ms <= epoch_ms(t.extracted_at)
  QUALIFY row_number() OVER (PARTITION BY t.extracted_at, c.id
    ORDER BY src_ms DESC, ts_ms DESC, "partition" DESC, "offset" DESC) = 1 AND c.op <> 'd'
) l
FULL OUTER JOIN {extract} e ON l.extracted_at = e.extracted_at AND l.id = e.id
WHERE l.id IS NULL OR e.id IS NULL OR {any_diff}"""


def _cols(spec, micros):
    out = {}
    for f in spec.columns:
        if f == "id":
            continue
        out[f] = duck.micros("aft", f"$.{f}") if f in micros else duck.txt("aft", f"$.{f}")
    return out


LOG_EXTRACT_RECONCILIATION_SQL = (
    _recon_sql("orders", "order_topic", "order_extract", _cols(ORDERS, ORDERS.micros))
    + " UNION ALL "
    + _recon_sql("shipments", "shipment_topic", "shipment_extract",
                 _cols(SHIPMENTS, SHIPMENTS.micros)))

ORPHAN_SHIPMENTS_SQL = f"""
WITH lo AS (SELECT CAST(id AS VARCHAR) AS k FROM ({duck.last_per_id('order_topic')}) x
            WHERE op <> 'd'),
ever AS (SELECT DISTINCT CAST(id AS VARCHAR) AS k FROM ({duck.changes('order_topic')}) c),
ls AS (SELECT id AS shipment_id, {duck.txt('aft', '$.order_id')} AS order_id
       FROM ({duck.last_per_id('shipment_topic')}) x WHERE op <> 'd')
SELECT shipment_id, order_id,
  CASE WHEN order_id IN (SELECT k FROM ever) THEN 'deleted_order' ELSE 'unknown_order' END
    AS reason
FROM ls WHERE order_id IS NULL OR order_id NOT IN (SELECT k FROM lo)"""
