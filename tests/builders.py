"""Small hand-built topic messages for tests.

All values here are made up for the tests; they only mimic the shape of
change events written by a capture connector.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import TOPIC_SCHEMA

BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def envelope(op: str, after=None, before=None, ts_ms: int = BASE_MS, src_ms: int | None = None,
             tx: int | None = None, lsn: int | None = None) -> str:
    source = {"ts_ms": src_ms if src_ms is not None else ts_ms - 100, "txId": tx, "lsn": lsn,
              "db": "shop", "schema": "public"}
    return json.dumps({"schema": {"type": "struct"},
                       "payload": {"before": before, "after": after, "source": source, "op": op,
                                   "ts_ms": ts_ms}})


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def topic_rows(spark: SparkSession, topic: str, values: list, start_offset: int = 0,
               partition: int = 0, times: list[int] | None = None) -> DataFrame:
    """A topic DataFrame from values (strings or None), offsets counting up from ``start_offset``."""
    rows = []
    for i, v in enumerate(values):
        ms = times[i] if times else BASE_MS + i * 1000
        rows.append((topic, partition, start_offset + i, at(ms), json.dumps({"id": i}), v))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def order(id_, status="PENDING", product_id="1", total="250", qty="5",
          date_us=1_704_067_200_123_456, **extra) -> dict:
    row = {"id": id_, "product_id": product_id, "order_date": date_us, "order_status": status,
           "order_total": total, "order_quantity": qty, "created_at": 1_704_067_200_000_000,
           "updated_at": 1_704_067_200_000_000}
    row.update(extra)
    return row


def shipment(id_, order_id, address="1 Test Road\nTestville", status="PENDING") -> dict:
    return {"id": id_, "order_id": order_id, "tracking_number": None,
            "shipment_date": 1_704_067_200_000_000, "delivery_date": None,
            "shipment_status": status, "shipping_mechanism": "UPS",
            "shipping_address": address, "created_at": 1_704_067_200_000_000,
            "updated_at": 1_704_067_200_000_000}
