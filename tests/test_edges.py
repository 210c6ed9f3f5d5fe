"""Messages and values at the edges: stray text, missing times, extreme numbers, closed windows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from changeflow.functions.columns import coerce_int, micros_to_ntz, millis_to_ntz
from changeflow.operators.envelope import after_json, decode_changes, parse_envelopes, quarantine
from changeflow.operators.generate import unique_key
from changeflow.operators.quality import AMOUNT, WHOLE_NUMBER
from changeflow.plans import loading, streams
from changeflow.schemas import ORDERS, SHIPMENTS
from changeflow.streaming.sinks import batch_folder_writer, run, start
from tests.builders import BASE_MS, envelope, order, shipment, topic_rows

DAY_MS = 86_400_000


def test_text_around_a_message_makes_it_malformed_everywhere(spark):
    good = envelope("c", after=order(1, note="a }] b"))
    # Deliberately damaged variants of one message.
    bad = [good + " xyz", good + "] x", good + "]", good + "}", good + good, good + "," + good,
           good[:-1], "[" + good + "]", "x" + good]
    msgs = topic_rows(spark, ORDERS.topic, [good, " " + good + "\n", *bad])
    parsed = parse_envelopes(msgs, ORDERS)
    assert decode_changes(parsed, ORDERS).count() == 2
    reasons = {r.offset: r.reason for r in quarantine(parsed).collect()}
    assert reasons == {i + 2: "not_json" for i in range(len(bad))}
    images = msgs.select(after_json(F.col("value")).alias("j")).collect()
    assert [r.j is not None for r in images] == [True, True] + [False] * len(bad)


def test_text_that_looks_like_an_image_is_none(spark):
    values = [json.dumps({"payload": {"after": x}}) for x in ("{abc", '{"id": 1}', {"id": 1})]
    got = topic_rows(spark, ORDERS.topic, values).select(after_json(F.col("value")).alias("j"))
    assert [r.j for r in got.collect()] == [None, None, '{"id":1}']


def test_extreme_times_and_trailing_line_breaks(spark):
    last = 253_402_300_799_999_999
    df = spark.createDataFrame([(last,), (last + 1,), (2 ** 63 - 1,), (-2 ** 63,), (-1,)], "us long")
    rows = df.select(micros_to_ntz("us", to_millis=True).alias("a"), micros_to_ntz("us").alias("b"),
                     millis_to_ntz("us").alias("c")).collect()
    assert rows[0][:2] == (dt.datetime(9999, 12, 31, 23, 59, 59, 999000),
                           dt.datetime(9999, 12, 31, 23, 59, 59, 999999))
    assert [tuple(r) for r in rows[1:4]] == [(None, None, None)] * 3
    assert rows[4].a == dt.datetime(1969, 12, 31, 23, 59, 59, 999000)
    text = spark.createDataFrame([("5\n",), ("5",)], "t string").select(
        F.col("t").rlike(WHOLE_NUMBER), F.col("t").rlike(AMOUNT), coerce_int("t")).collect()
    assert [tuple(r) for r in text] == [(False, False, None), (True, True, 5)]


def test_submitted_times_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([("2026-03-29 02:30:00",), ("2026-3-29",), ("no",)], "t string")
        got = [r[0] for r in df.select(loading.parse_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2026, 3, 29, 2, 30), None, None]


def test_generated_keys_stay_unique_beyond_one_key_space(spark):
    ids = spark.range(50).unionAll(spark.range(2 ** 31 - 20, 2 ** 31 + 50)).unionAll(
        spark.range(2 ** 40, 2 ** 40 + 50))
    assert ids.select(unique_key(11)).distinct().count() == 170


def without_time(message, *path):
    body = json.loads(message)
    part = body["payload"]
    for p in path:
        part = part[p]
    del part["ts_ms"]
    return json.dumps(body)


def test_closed_windows_are_freed_and_late_rows_counted(spark, tmp_path):
    base, root = str(tmp_path / "topics"), str(tmp_path / "run")

    def day(n, key):
        times = [BASE_MS + n * DAY_MS + i for i in range(40)]
        at = key * 1000
        topic_rows(spark, ORDERS.topic, [envelope("c", after=order(at + i)) for i in range(40)],
                   start_offset=at, times=times).write.mode("append").parquet(f"{base}/order_topic.parquet")
        topic_rows(spark, SHIPMENTS.topic,
                   [envelope("c", after=shipment(at + i, str(at + i))) for i in range(40)],
                   start_offset=at, times=times).write.mode("append").parquet(
                       f"{base}/shipment_topic.parquet")

    held = []
    for n in range(4):
        day(n, n)
        q = start(streams.window_pairs_stream(spark, base, "1 hour"), f"{root}/plain",
                  writer_fn=batch_folder_writer(f"{root}/rows"))
        run(q)
        held.append(q.lastProgress["stateOperators"][0]["numRowsTotal"])
        got = streams.order_shipment_window_pairs(spark, base, run_root=f"{root}/job", lateness="1 hour")
        assert got.count() == 40 * (n + 1)
    assert max(held) <= 80  # one day's rows of both sides
    day(0, 9)
    got = streams.order_shipment_window_pairs(spark, base, run_root=f"{root}/job", lateness="1 hour")
    assert got.count() == 160
    late = spark.read.parquet(f"{root}/job/metrics").agg(F.sum("dropped_late")).first()[0]
    assert late == 80
