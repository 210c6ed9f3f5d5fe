"""Streams resume from their checkpoints without loss or repeats and equal the batch jobs."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from changeflow.plans import enrichment, streams
from changeflow.session import table_path
from tests.compare import assert_same_rows
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
TOPICS = ("order_topic", "shipment_topic", "product_topic")


def _split_topics(spark, cut_ms):
    """Copy the topics into folders of files; return (folder, add_rest) for a two-step run.

    Both topics are cut at the same capture time, so arrivals in the second
    step are all later than those in the first.
    """
    base = tempfile.mkdtemp(prefix="changeflow-topics-")
    rest = {}
    for t in TOPICS:
        df = spark.read.parquet(table_path(SMALL, t))
        ts = F.coalesce(F.get_json_object("value", "$.payload.ts_ms").cast("long"),
                        F.unix_millis("timestamp"))
        df.where(ts < cut_ms).write.parquet(f"{base}/{t}.parquet/part=1")
        rest[t] = df.where(~(ts < cut_ms))

    def add_rest():
        for t, df in rest.items():
            df.write.parquet(f"{base}/{t}.parquet/part=2")
    return base, add_rest


def _cut(spark):
    df = spark.read.parquet(table_path(SMALL, "order_topic"))
    return df.select(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]


def test_enrichment_stream_resumes_without_loss_or_repeats(spark):
    base, add_rest = _split_topics(spark, _cut(spark))
    root = tempfile.mkdtemp(prefix="changeflow-stream-")
    first = streams.order_enrichment_stream(spark, base, run_root=root).count()
    add_rest()
    full = streams.order_enrichment_stream(spark, base, run_root=root).collect()
    assert first <= len(full)
    assert_same_rows(full, enrichment.order_enrichment_backfill(spark, SMALL).collect())


def test_dealing_hot_keys_over_tasks_changes_no_row(spark):
    """One made-up order of one product has half of all rows; the second half comes after a restart."""
    from tests.builders import envelope, order, shipment, topic_rows
    base, root = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(first):
        rows = {
            "order": [envelope("u", order(i % 2 * i, status=f"v{i}")) for i in range(first, first + 20)],
            "product": [envelope("u", {"id": i % 3, "name": "x"}) for i in range(first, first + 6)],
            "shipment": [envelope("c", shipment(i, str(i % 2 * i))) for i in range(first, first + 20)]}
        for name, values in rows.items():
            topic_rows(spark, name, values, start_offset=first).coalesce(1).write.mode(
                "append").parquet(f"{base}/{name}_topic.parquet")
        return streams.order_enrichment_stream(spark, base, run_root=root, print_rows=False,
                                               shares=3).collect()
    run(0)
    assert streams.hot_order_keys(spark, "nowhere", root)[0] == "0"  # stored, not looked for again
    got = run(20)
    assert len(got) > 1000
    assert_same_rows(got, enrichment.order_enrichment_backfill(spark, base).collect())


def _images(pairs):
    """The pairs of the stream with the columns of the bounded job."""
    return pairs.select(
        "arrival_topic", "arrival_partition", "arrival_offset", "order_key",
        *[F.get_json_object(side, f"$.{f}").cast(kind).alias(name) for side, f, kind, name in (
            ("order_json", "id", "long", "order_id"), ("shipment_json", "id", "long", "shipment_id"),
            ("order_json", "order_status", "string", "order_status"),
            ("shipment_json", "shipping_address", "string", "shipping_address"))])


def test_latest_pairs_stream_equals_backfill(spark):
    base, add_rest = _split_topics(spark, _cut(spark))
    root = tempfile.mkdtemp()
    streams.order_shipment_latest_pairs(spark, base, run_root=root)
    add_rest()
    got = streams.order_shipment_latest_pairs(spark, base, run_root=root)
    assert_same_rows(_images(got).collect(), enrichment.latest_pairs_backfill(spark, SMALL).collect())
    line = got.first()
    assert line.line == f"Joined: {line.order_json} with {line.shipment_json}"


def test_late_messages_correct_earlier_pairs(spark):
    """Made-up messages in random micro-batches give the pairs of one bounded replay."""
    import random

    from tests.builders import BASE_MS, envelope, order, shipment, topic_rows
    rng = random.Random(3)
    base, offset = tempfile.mkdtemp(), 0
    for _ in range(5):
        times = [BASE_MS + rng.randrange(8) * 1_800_000 for _ in range(24)]
        orders = [envelope("u", order(rng.choice([1, 1, 1, 2, 3]), status=f"o{offset}-{i}"), ts_ms=t)
                  for i, t in enumerate(times)]
        shipments = [envelope("u", shipment(i, str(rng.choice([1, 1, 1, 2, 3])), f"s{offset}-{i}"), ts_ms=t)
                     for i, t in enumerate(reversed(times))]
        for name, values in (("order", orders), ("shipment", shipments)):
            topic_rows(spark, name, values, start_offset=offset).coalesce(1).write.mode("append").parquet(
                f"{base}/{name}_topic.parquet")
        offset += 100
    got = streams.order_shipment_latest_pairs(spark, base, max_files_per_trigger=1, print_rows=False)
    assert_same_rows(_images(got).collect(), enrichment.latest_pairs_backfill(spark, base).collect())


def test_window_stream_drops_rows_behind_the_watermark(spark):
    got = streams.order_shipment_window_pairs(spark, SMALL, lateness="0 seconds").count()
    assert got <= enrichment.window_pairs_backfill(spark, SMALL).count()


def test_index_stream_resumes_and_sends_each_changed_document(spark):
    base, add_rest = _split_topics(spark, _cut(spark))
    root = tempfile.mkdtemp()
    sent_dir = tempfile.mkdtemp()

    def send(body: bytes) -> None:
        import uuid
        with open(f"{sent_dir}/{uuid.uuid4().hex}", "wb") as f:
            f.write(body)

    streams.orders_shipments_index_stream(spark, base, run_root=root, send=send)
    add_rest()
    got = streams.orders_shipments_index_stream(spark, base, run_root=root, send=send)
    assert_same_rows(got.collect(), enrichment.orders_shipments_index(spark, SMALL).collect())
    # Products that are known already change no document.
    sent = len(os.listdir(sent_dir))
    products = spark.read.parquet(f"{base}/product_topic.parquet/part=1")
    products.withColumn("offset", F.col("offset") + 10 ** 6).write.parquet(f"{base}/product_topic.parquet/part=3")
    streams.orders_shipments_index_stream(spark, base, run_root=root, send=send)
    assert len(os.listdir(sent_dir)) == sent
    ids = set()
    for name in os.listdir(sent_dir):
        lines = open(f"{sent_dir}/{name}", encoding="utf-8").read().splitlines()
        assert len(lines) <= 64
        ids |= {json.loads(a)["index"]["_id"] for a in lines[0::2]}
    assert ids == {str(r.order_id) for r in got.collect()}


def test_a_continuous_run_keeps_going_until_stopped(spark):
    import threading
    import time
    result = {}
    root = tempfile.mkdtemp()

    def job():
        result["df"] = streams.topic_landing_archive(spark, SMALL, run_root=root,
                                                     processing_time="1 second")
    t = threading.Thread(target=job)
    t.start()
    deadline = time.time() + 120
    while time.time() < deadline:
        active = spark.streams.active
        if active and active[0].lastProgress and active[0].lastProgress["numInputRows"] == 0:
            break
        time.sleep(0.5)
    assert t.is_alive()
    for q in spark.streams.active:
        q.stop()
    t.join(60)
    raw = spark.read.parquet(*[table_path(SMALL, n) for n in TOPICS])
    assert result["df"].count() == raw.select("topic", "partition", "offset").distinct().count()


def test_window_stream_over_two_batches_equals_backfill(spark):
    base, add_rest = _split_topics(spark, _cut(spark))
    root = tempfile.mkdtemp()
    streams.order_shipment_window_pairs(spark, base, run_root=root, lateness="7 days",
                                        print_rows=False)
    add_rest()
    got = streams.order_shipment_window_pairs(spark, base, run_root=root, lateness="7 days",
                                              print_rows=False)
    assert_same_rows(got.collect(), enrichment.window_pairs_backfill(spark, SMALL).collect())
