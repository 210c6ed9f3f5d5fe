"""Decoding single messages: typed fields, malformed input, quarantine reasons, raw images."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import tempfile

from pyspark.sql import functions as F

from changeflow.operators.envelope import (
    after_json, changes, decode_changes, parse_envelopes, quarantine,
)
from changeflow.plans import monitoring
from changeflow.schemas import ORDER_TOPIC, ORDERS, PRODUCTS
from tests.builders import envelope, order, topic_rows


def _decode(spark, values):
    msgs = topic_rows(spark, ORDER_TOPIC, values)
    return decode_changes(parse_envelopes(msgs, ORDERS), ORDERS).orderBy("offset").collect()


def test_typical_message_decodes_to_logical_types(spark):
    rows = _decode(spark, [envelope("c", after=order(7, total="250", qty="5"))])
    assert len(rows) == 1
    r = rows[0]
    assert r.id == 7 and r.op == "c"
    assert r.order_total == decimal.Decimal("250.00")
    assert r.order_quantity == 5
    assert r.order_date == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_text_numbers_with_blanks_junk_and_overflow(spark):
    cases = {" 250 ": decimal.Decimal("250.00"), "250.40": decimal.Decimal("250.40"),
             "250,00": None, "many": None, "123456789": None, "": None}
    values = [envelope("u", after=order(i, total=t)) for i, t in enumerate(cases)]
    got = [r.order_total for r in _decode(spark, values)]
    assert got == list(cases.values())
    qty = _decode(spark, [envelope("u", after=order(1, qty="ten")),
                          envelope("u", after=order(2, qty=" 7 "))])
    assert [r.order_quantity for r in qty] == [None, 7]


def test_deletes_keep_a_row_and_malformed_messages_are_dropped(spark):
    values = [
        envelope("d", before=order(3), after=None),
        None,                                   # tombstone
        "",                                     # empty value
        '{"payload": {"after": {"id": 5',       # truncated JSON
        "not a change event",                   # plain text
        json.dumps({"schema": {}}),             # no payload
        json.dumps({"payload": "text"}),        # payload is not an object
        envelope("c", after={}),                # empty image
    ]
    rows = _decode(spark, values)
    assert [(r.offset, r.op, r.id) for r in rows] == [(0, "d", None), (7, "c", None)]


def test_missing_or_wrong_fields_null_only_themselves(spark):
    img = order(9)
    del img["product_id"]
    img["coupon_code"] = "SAVE10"
    rows = _decode(spark, [envelope("c", after=img),
                           envelope("c", after=order(10, product_id="03"))])
    assert rows[0].product_id is None and rows[0].order_status == "PENDING"
    assert rows[1].product_id == "03"


def test_product_warranty_needs_exact_case(spark):
    good = {"id": 1, "name": "Lamp", "price": 10.5, "description": "d", "quantity": 3,
            "WARRANTY": "FULL", "created_at": 1_704_067_200_000, "updated_at": 1_704_067_200_000}
    bad = dict(good, id=2)
    bad["warranty"] = bad.pop("WARRANTY")
    msgs = topic_rows(spark, "products", [envelope("r", after=good), envelope("r", after=bad)])
    rows = decode_changes(parse_envelopes(msgs, PRODUCTS), PRODUCTS).orderBy("id").collect()
    assert [r.warranty for r in rows] == ["FULL", None]
    assert rows[0].created_at == dt.datetime(2024, 1, 1)


def test_quarantine_reasons_in_order(spark):
    values = [
        None, "", "plain text", '{"payload":', json.dumps({"x": 1}),
        json.dumps({"payload": "s"}), envelope("x", after=order(1)),
        envelope("u", after={"id": "1"}), envelope("d", before=None),
        envelope("c", after=order(2)),
    ]
    msgs = topic_rows(spark, ORDER_TOPIC, values)
    got = {r.offset: r.reason for r in quarantine(parse_envelopes(msgs, ORDERS)).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "not_json", 4: "no_payload",
                   5: "no_payload", 6: "bad_op", 7: "no_key", 8: "no_key"}
    valid = changes(parse_envelopes(msgs, ORDERS)).select("offset").collect()
    assert [r.offset for r in valid] == [9]


def test_after_image_text_cases(spark):
    values = [envelope("c", after=order(1)), envelope("c", after={}),
              envelope("d", before=order(1)), json.dumps({"payload": {"after": [1]}}),
              "broken", None]
    msgs = topic_rows(spark, ORDER_TOPIC, values)
    got = msgs.select("offset", after_json(F.col("value")).alias("j")).orderBy("offset").collect()
    assert json.loads(got[0].j) == order(1)
    assert [r.j for r in got[1:]] == [None] * 5


def test_all_readers_reject_the_same_texts(spark):
    """Every text here is a damaged copy of a good message, made up for the test."""
    good = envelope("c", after=order(1))
    bad = [good.replace('"', "'"), good.replace('"order_total": "250"', '"order_total": NaN'), good + " xyz",
           good + ', "x"', good + good, "[" + good + "]", good + ']}, "x"', good + '], [', good + ',{"~end":"1"}] x',
           good[:-1], "", "1", "null", '"text"', good + "]", "," + good]
    msgs = topic_rows(spark, ORDER_TOPIC, [good, f" {good}\n", *bad])
    ok = {0, 1}
    rows = parse_envelopes(msgs, ORDERS)
    assert {r.offset for r in decode_changes(rows, ORDERS).collect()} == ok
    rejected = {r.offset: r.reason for r in quarantine(rows).collect()}
    assert rejected == {i: "not_json" for i in range(2, len(bad) + 2)}
    images = msgs.select("offset", after_json(F.col("value")).alias("j")).where("j IS NOT NULL")
    assert {r.offset for r in images.collect()} == ok
    base = tempfile.mkdtemp()
    for spec in ("order", "shipment", "product"):
        msgs.write.parquet(f"{base}/{spec}_topic.parquet")
    drift = monitoring.unknown_field_report(spark, base).collect()
    assert {r.messages for r in drift if r.field == "id" or r.messages} <= {len(ok)}
