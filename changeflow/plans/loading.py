"""Loader jobs: admitting submitted order/shipment pairs, and stand-in data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.generate import order_pairs, product_catalog
from changeflow.operators.loading import (
    admit_first_come, admit_sequential, screen, with_default_times,
)
from changeflow.plans.tables import parsed, table
from changeflow.schemas import PRODUCTS
from changeflow.session import materialize, run_dir
from changeflow.sinks.changelog import ChangeLog
from changeflow.sinks.versioned import read_latest, write_version
from changeflow.sources.extracts import extract_at

DEFAULT_SEED = 42
# Timestamp columns of the source tables that the database fills when omitted.
ORDER_TIMES = ["order_date", "created_at", "updated_at"]
SHIPMENT_TIMES = ["shipment_date", "delivery_date", "created_at", "updated_at"]
SUBMITTED_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    subs = table(spark, base_dir, "order_submissions")
    return subs.select("attempt_id", "submitted_at", F.col("order.id").alias("order_id"),
                       F.col("shipment.id").alias("shipment_id"), "order", "shipment")


def screened(spark: SparkSession, base_dir: str, accepted: DataFrame | None = None,
             rejected: DataFrame | None = None) -> DataFrame:
    """All submitted pairs, with a reason where a key is NULL or already stored.

    With the attempts ``accepted`` and ``rejected`` by earlier loads, only the new ones, whose keys
    are checked against the accepted pairs too.
    """
    attempts = _attempts(spark, base_dir)
    stored_o = extract_at(table(spark, base_dir, "order_extract")).select("id")
    stored_s = extract_at(table(spark, base_dir, "shipment_extract")).select("id")
    for decided in (accepted, rejected):
        if decided is not None:
            attempts = attempts.join(decided.select("attempt_id"), "attempt_id", "left_anti")
    if accepted is not None:
        stored_o = stored_o.unionAll(accepted.select("order_id"))
        stored_s = stored_s.unionAll(accepted.select("shipment_id"))
    # Screened attempts feed several groupings and joins: compute them once.
    return materialize(screen(attempts, stored_o, stored_s))


def _decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return admit_first_come(screened(spark, base_dir))


def rejected_order_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted pairs the loader rejects, with the first reason.

    Reasons in order: null_key, order_exists, shipment_exists, order_repeated,
    shipment_repeated.
    """
    return (_decisions(spark, base_dir).where(F.col("reason").isNotNull())
            .select("attempt_id", "order_id", "shipment_id", "reason"))


def parse_time(c):
    """Wall-clock text to a zone-less timestamp, whatever the session's time zone; NULL if malformed."""
    return F.when(c.rlike(SUBMITTED_TIME), c.try_cast("timestamp_ntz"))


def order_pair_load(spark: SparkSession, base_dir: str, run_root: str | None = None) -> DataFrame:
    """Admit pairs whose keys are free (first come per key) and append them.

    Accepted orders and shipments are appended together to the table of loaded
    pairs (both rows of a pair or neither), which is returned; rejected attempts
    and their reasons go to a side table. Timestamp columns a submission omits
    take the load time. With the ``run_root`` of an earlier load, only attempts
    submitted since are decided, and the pairs loaded then hold their keys.
    """
    root = run_root or run_dir(spark, "order_pair_load")
    loaded = ChangeLog(spark, f"{root}/accepted", ["attempt_id"])
    refused = ChangeLog(spark, f"{root}/rejected", ["attempt_id"])
    decisions = admit_first_come(screened(spark, base_dir, loaded.read(), refused.read()))
    accepted = decisions.where(F.col("reason").isNull())
    pairs = accepted.select(
        "attempt_id", "order_id", "shipment_id",
        F.col("order.product_id").cast("string").alias("product_id"),
        F.col("order.order_status").alias("order_status"),
        F.col("order.order_total").cast("string").alias("order_total"),
        F.col("order.order_quantity").cast("string").alias("order_quantity"),
        parse_time(F.col("order.order_date")).alias("order_date"),
        F.col("shipment.shipping_address").alias("shipping_address"),
        F.struct("order.*").alias("order_row"), F.struct("shipment.*").alias("shipment_row"))
    pairs = with_default_times(pairs, ORDER_TIMES, struct_col="order_row")
    pairs = with_default_times(pairs, SHIPMENT_TIMES, struct_col="shipment_row")
    loaded.append(loaded.next_batch(), pairs)
    rejected = decisions.where(F.col("reason").isNotNull()).select(
        "attempt_id", "order_id", "shipment_id", "reason")
    refused.append(refused.next_batch(), rejected)
    return loaded.read().select(
        "attempt_id", "order_id", "shipment_id", "product_id", "order_status", "order_total",
        "order_quantity", "order_date", "shipping_address")


def admit_pairs_sequential(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs a one-at-a-time loader with rollback would accept (a rejected pair claims no key)."""
    remaining = (screened(spark, base_dir).where(F.col("reason").isNull())
                 .select("attempt_id", "submitted_at", "order_id", "shipment_id"))
    return admit_sequential(spark, remaining).select("attempt_id", "order_id", "shipment_id")


def generate_order_pairs(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED
                         ) -> DataFrame:
    """Stand-in order/shipment pairs, as many as there are submitted attempts."""
    n = table(spark, base_dir, "order_submissions").count()
    return order_pairs(spark, n, seed)


def product_catalog_load(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED
                         ) -> DataFrame:
    """A stand-in catalog as large as the captured one, appended to the products table.

    The size is the number of distinct product ids in the products topic.
    """
    p = parsed(spark, base_dir, PRODUCTS).where(F.col("payload").isNotNull())
    ids = F.array(F.col("payload")["after"]["id"], F.col("payload")["before"]["id"])
    n = (p.select(F.explode(ids).alias("id")).where(F.col("id").isNotNull())
         .distinct().count())
    rows = product_catalog(spark, n, seed)
    root = run_dir(spark, "product_catalog_load")
    rows.write.mode("append").parquet(root)
    return spark.read.parquet(root)


REJECTED_ORDER_PAIRS_SQL = """
WITH so AS (SELECT DISTINCT id FROM order_extract
            WHERE extracted_at = (SELECT max(extracted_at) FROM order_extract)),
ss AS (SELECT DISTINCT id FROM shipment_extract
       WHERE extracted_at = (SELECT max(extracted_at) FROM shipment_extract)),
a AS (SELECT attempt_id, submitted_at, "order".id AS order_id, shipment.id AS shipment_id,
        CASE WHEN "order".id IS NULL OR shipment.id IS NULL THEN 'null_key'
             WHEN "order".id IN (SELECT id FROM so) THEN 'order_exists'
             WHEN shipment.id IN (SELECT id FROM ss) THEN 'shipment_exists' END AS r0
      FROM order_submissions),
r AS (SELECT *,
        row_number() OVER (PARTITION BY order_id ORDER BY submitted_at, attempt_id) AS o_rank,
        row_number() OVER (PARTITION BY shipment_id ORDER BY submitted_at, attempt_id) AS s_rank
      FROM a WHERE r0 IS NULL)
SELECT attempt_id, order_id, shipment_id, r0 AS reason FROM a WHERE r0 IS NOT NULL
UNION ALL
SELECT attempt_id, order_id, shipment_id,
  CASE WHEN o_rank > 1 THEN 'order_repeated' ELSE 'shipment_repeated' END
FROM r WHERE o_rank > 1 OR s_rank > 1"""

ORDER_PAIR_LOAD_SQL = """
WITH so AS (SELECT DISTINCT id FROM order_extract
            WHERE extracted_at = (SELECT max(extracted_at) FROM order_extract)),
ss AS (SELECT DISTINCT id FROM shipment_extract
       WHERE extracted_at = (SELECT max(extracted_at) FROM shipment_extract)),
a AS (SELECT * FROM order_submissions
      WHERE "order".id IS NOT NULL AND shipment.id IS NOT NULL
        AND "order".id NOT IN (SELECT id FROM so) AND shipment.id NOT IN (SELECT id FROM ss)),
r AS (SELECT *,
        row_number() OVER (PARTITION BY "order".id ORDER BY submitted_at, attempt_id) AS o_rank,
        row_number() OVER (PARTITION BY shipment.id ORDER BY submitted_at, attempt_id) AS s_rank
      FROM a)
SELECT attempt_id, "order".id AS order_id, shipment.id AS shipment_id,
  CAST("order".product_id AS VARCHAR) AS product_id, "order".order_status,
  CAST("order".order_total AS VARCHAR) AS order_total,
  CAST("order".order_quantity AS VARCHAR) AS order_quantity,
  try_strptime("order".order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
  shipment.shipping_address
FROM r WHERE o_rank = 1 AND s_rank = 1"""

ADMIT_PAIRS_SEQUENTIAL_SQL = """
WITH RECURSIVE so AS (SELECT DISTINCT id FROM order_extract
            WHERE extracted_at = (SELECT max(extracted_at) FROM order_extract)),
ss AS (SELECT DISTINCT id FROM shipment_extract
       WHERE extracted_at = (SELECT max(extracted_at) FROM shipment_extract)),
a AS (SELECT row_number() OVER (ORDER BY submitted_at, attempt_id) AS n, attempt_id,
        "order".id AS order_id, shipment.id AS shipment_id
      FROM order_submissions
      WHERE "order".id IS NOT NULL AND shipment.id IS NOT NULL
        AND "order".id NOT IN (SELECT id FROM so) AND shipment.id NOT IN (SELECT id FROM ss)),
walk(n, attempt_id, order_id, shipment_id, ok, used_o, used_s) AS (
  SELECT 0, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, false, []::BIGINT[], []::BIGINT[]
  UNION ALL
  SELECT a.n, a.attempt_id, a.order_id, a.shipment_id,
    NOT list_contains(w.used_o, a.order_id) AND NOT list_contains(w.used_s, a.shipment_id),
    CASE WHEN NOT list_contains(w.used_o, a.order_id) AND NOT list_contains(w.used_s, a.shipment_id)
         THEN list_append(w.used_o, a.order_id) ELSE w.used_o END,
    CASE WHEN NOT list_contains(w.used_o, a.order_id) AND NOT list_contains(w.used_s, a.shipment_id)
         THEN list_append(w.used_s, a.shipment_id) ELSE w.used_s END
  FROM walk w JOIN a ON a.n = w.n + 1)
SELECT attempt_id, order_id, shipment_id FROM walk WHERE ok"""
