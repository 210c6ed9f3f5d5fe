"""Column expressions: text keys, coercions, time conversions, JSON helpers, routing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changeflow.functions.columns import (
    coerce_decimal, coerce_int, describe_pair, epoch_day, epoch_hour, format_timestamp,
    json_field, micros_to_ntz, millis_to_ntz, ntz_to_micros, round_price, row_json, text_key,
)
from changeflow.operators.capture import route_changes, topic_name
from changeflow.operators.joins import tag_union


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(7, " 12.5 ", "x", 1_704_067_200_123_456, 1_704_067_200_123, 0.125, '{"id": 7}')],
        "k long, t string, q string, us long, ms long, price double, j string")
    r = df.select(
        text_key("k").alias("key"), coerce_decimal("t").alias("dec"), coerce_int("q").alias("i"),
        micros_to_ntz("us").alias("exact"), micros_to_ntz("us", True).alias("cut"),
        millis_to_ntz("ms").alias("ms_ts"), json_field("j", "id").alias("jid"),
        round_price("price").alias("p"), epoch_day(F.timestamp_millis("ms")).alias("day"),
        epoch_hour("ms").alias("hour"),
        format_timestamp(micros_to_ntz("us")).alias("fmt"),
        row_json(F.struct(F.col("k"), F.lit(None).cast("string").alias("n"))).alias("rj"),
        describe_pair(F.lit("{}"), F.lit("[]")).alias("line")).first()
    assert r.key == "7" and str(r.dec) == "12.50" and r.i is None
    assert r.exact == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert r.cut == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert r.ms_ts == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
    assert r.jid == "7" and r.p == 0.12 and r.day == dt.date(2024, 1, 1)
    assert r.hour == dt.datetime(2024, 1, 1, 0, 0)
    assert r.fmt == "2024-01-01 00:00:00"
    assert r.rj == '{"k":7,"n":null}' and r.line == "Joined: {} with []"
    back = df.select(ntz_to_micros(micros_to_ntz("us")).alias("us")).first().us
    assert back == 1_704_067_200_123_456


def test_time_conversions_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1_704_067_200_000_000,)], "us long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(micros_to_ntz("us").alias("t"),
                      epoch_day(F.timestamp_micros("us")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.t == dt.datetime(2024, 1, 1) and r.d == dt.date(2024, 1, 1)


def test_topic_names_and_routing(spark):
    assert topic_name("orders", "public", "orders") == "orders.public.orders"
    assert topic_name("products", "dbo", "products", "catalogdb") == \
        "products.catalogdb.dbo.products"
    events = spark.createDataFrame([("public.orders",), ("public.shipments",),
                                    ("public.orders_archive",)], "table string")
    kept = [r.table for r in route_changes(events, [r"public\.orders", r"public\.shipments"])
            .collect()]
    assert sorted(kept) == ["public.orders", "public.shipments"]


def test_tag_union_keeps_each_side(spark):
    a = spark.createDataFrame([(1, "x")], "id long, status string")
    b = spark.createDataFrame([(2, "addr")], "order_id long, address string")
    rows = tag_union(a, b, names=("order", "shipment")).orderBy("side").collect()
    assert [(r.side, r.id, r.order_id) for r in rows] == [("order", 1, None),
                                                          ("shipment", None, 2)]


def test_live_topics_go_through_the_kafka_reader(spark):
    import pytest
    from changeflow.plans.tables import topic
    from changeflow.schemas import ORDERS
    try:
        df = topic(spark, "kafka://broker:9092", ORDERS)
    except Exception as err:  # the connector is not on this class path
        assert "kafka" in str(err).lower()
        return
    pytest.skip(f"Kafka connector present; columns {df.columns}")


def test_text_number_coercion_matches_a_plain_rule(spark):
    import decimal
    import re
    # odd made-up texts: blanks, signs, separators, words, overflow
    texts = ["250", " 250 ", "250.4", "250.40", "250.405", "-3", "+7", "250,00", "2 50", "",
             " ", "many", "1e3", ".5", "5.", "99999999.99", "100000000", "007", None]

    def rule_dec(t):
        if t is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t.strip(" ")):
            return None
        v = decimal.Decimal(t.strip(" ")).quantize(decimal.Decimal("0.01"),
                                                    rounding=decimal.ROUND_HALF_UP)
        return v if abs(v) < decimal.Decimal("100000000") else None

    def rule_int(t):
        if t is None or not re.fullmatch(r"[+-]?[0-9]+", t.strip(" ")):
            return None
        v = int(t.strip(" "))
        return v if -2**31 <= v < 2**31 else None
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(coerce_decimal("t").alias("d"), coerce_int("t").alias("i")).collect()
    assert [r.d for r in got] == [rule_dec(t) for t in texts]
    assert [r.i for r in got] == [rule_int(t) for t in texts]
