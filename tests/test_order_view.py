"""The published changes of the joined view equal a day-by-day comparison and rebuild the view."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from changeflow.plans import enrichment, order_view
from changeflow.streaming.order_view import view_writer
from changeflow.streaming.sinks import read_batches
from tests.builders import BASE_MS, envelope, order, shipment, topic_rows
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

DAY_MS = 86_400_000


def applied(rows) -> list[tuple]:
    """The view after all changes, one date after the other."""
    view = {}
    for r in sorted(rows, key=lambda r: r.batch_date):
        key = (r.order_id, r.shipment_id)
        assert (key in view) == (r.op != "c")
        view.pop(key, None)
        if r.op != "d":
            view[key] = (*key, r.product_id, r.order_status, r.shipping_address)
    return list(view.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_reference_sql_and_rebuild_the_view(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = order_view.order_view_changes(spark, base).collect()
    assert_same_rows(rows, duck_for(base).execute(order_view.ORDER_VIEW_CHANGES_SQL).fetchall())
    assert_same_rows(applied(rows), enrichment.order_enrichment_current(spark, base).collect())


def random_topics(spark, seed: int) -> str:
    """Made-up topics in which orders, shipments and products come, move, change and go."""
    rng, base = random.Random(seed), tempfile.mkdtemp()
    for name in ("order", "shipment", "product"):
        values, times = [], []
        for n in range(60):
            id_, other, word = rng.randint(1, 5), str(rng.randint(1, 5)), rng.choice("AB")
            row = {"order": order(id_, product_id=other, status=word),
                   "shipment": shipment(id_, other, address=word), "product": {"id": id_, "name": word}}[name]
            gone = rng.random() < 0.25
            times.append(BASE_MS + n * DAY_MS // 10)
            late = rng.choice([0, 0, 0, 2 * DAY_MS])  # committed before messages that came earlier
            values.append(envelope("d" if gone else "u", None if gone else row, row if gone else None,
                                   ts_ms=times[-1], src_ms=times[-1] - late))
        topic_rows(spark, f"test.{name}s", values, times=times).write.parquet(f"{base}/{name}_topic.parquet")
    return base


def test_any_division_into_micro_batches_rebuilds_the_view(spark):
    base = random_topics(spark, 7)
    expected = enrichment.order_enrichment_current(spark, base).collect()
    whole = order_view.order_view_changes(spark, base).collect()
    assert_same_rows(whole, duck_for_topics(base).execute(order_view.ORDER_VIEW_CHANGES_SQL).fetchall())
    assert_same_rows(applied(whole), expected)

    root = tempfile.mkdtemp()
    write = view_writer(spark, root)
    messages = order_view.row_changes(spark, base, streaming=False).withColumn(
        "part", F.pmod(F.hash("side", "last"), F.lit(4))).persist()
    for n in range(4):
        write(messages.where(F.col("part") == n).drop("part"), n)
    write(messages.where("part = 3").drop("part"), 3)  # a replay changes nothing
    published = read_batches(spark, f"{root}/view/changes", order_view.CHANGES_SCHEMA)
    assert published.select("batch").distinct().count() == 4
    assert_same_rows(applied(order_view.net_view_changes(published).collect()), expected)
    sent = spark.read.parquet(f"{root}/topic/*/*")
    assert sent.count() == published.count()


def duck_for_topics(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("order", "shipment", "product"):
        con.execute(f"CREATE VIEW {name}_topic AS SELECT * FROM '{base}/{name}_topic.parquet/*.parquet'")
    return con


def test_a_stopped_run_goes_on_without_repeats(spark):
    base, root = random_topics(spark, 3), tempfile.mkdtemp()
    first = order_view.order_view_changes(spark, base, run_root=root).collect()
    assert first
    assert_same_rows(order_view.order_view_changes(spark, base, run_root=root).collect(), first)
