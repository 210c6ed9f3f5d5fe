"""What leaves the jobs: published change topics, bulk requests, alerts and running totals."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from changeflow.plans import capture, enrichment, order_monitor
from changeflow.sinks.bulk import bulk_requests
from tests.builders import BASE_MS, envelope, order, shipment, topic_rows
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

FOLDERS = ["sf0.001", "odd"]
HOUR = 3_600_000


def test_only_included_tables_are_captured(spark):
    base = os.path.join(data_root(), "sf0.001")
    got = capture.capture_connector_run(spark, base, include=[r"public\.ship.*"])
    assert [r.topic for r in got.select("topic").distinct().collect()] == ["orders.public.shipments"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_requests_carry_each_changed_document_once(spark, folder):
    base = os.path.join(data_root(), folder)
    root = tempfile.mkdtemp()
    sent = enrichment.index_documents_by_day(spark, base, run_root=root)
    rows = sent.collect()
    assert_same_rows(sent.drop("request").collect(),
                     duck_for(base).execute(enrichment.INDEX_DOCUMENTS_BY_DAY_SQL).fetchall())
    for day in {r.batch_date for r in rows}:
        sizes = [sum(r.request == n for r in rows if r.batch_date == day)
                 for n in range(1 + max(r.request for r in rows if r.batch_date == day))]
        assert 1 <= min(sizes) and max(sizes) <= 32
    final = {r.doc_id: json.loads(r.document) for r in sorted(rows, key=lambda r: r.batch_date)}
    index = enrichment.orders_shipments_index(spark, base).collect()
    assert final == {str(r.order_id): r.asDict() for r in index}
    assert sorted(enrichment.index_documents_by_day(spark, base, run_root=root).collect()) == \
        sorted(rows)


def test_a_failed_request_is_sent_again(spark):
    tries = tempfile.mkdtemp()

    def send(body: bytes) -> None:
        with open(f"{tries}/{len(os.listdir(tries))}", "wb") as f:
            f.write(body)
        if len(os.listdir(tries)) == 1:
            raise OSError("refused")
    docs = spark.createDataFrame([("i", "1", '{"a":"é"}')], "index string, doc_id string, document string")
    request = bulk_requests(docs.coalesce(1), send=send, backoff_s=0.01).collect()[0]
    bodies = [open(f"{tries}/{n}", encoding="utf-8").read() for n in "01"]
    assert bodies[0] == bodies[1] == request.body
    assert request.bytes == len(request.body.encode("utf-8"))


def _topics(spark, orders, shipments, base=None, start=0):
    """Made-up messages as two folders of topic files."""
    base = base or tempfile.mkdtemp()
    for name, values in (("order", orders), ("shipment", shipments)):
        (topic_rows(spark, name, values, start_offset=start).coalesce(1)
         .write.mode("append").parquet(f"{base}/{name}_topic.parquet"))
    return base


def _at(hours):
    return {"ts_ms": BASE_MS + hours * HOUR, "src_ms": BASE_MS + hours * HOUR}


def test_a_late_message_withdraws_an_alert(spark):
    base = _topics(spark, [envelope("c", order(1), **_at(0)), envelope("c", order(2), **_at(0)),
                           envelope("r", order(3), **_at(0)), envelope("c", order(4), **_at(60))],
                   [envelope("c", shipment(9, "4"), **_at(60)), None, "not a message"])
    root = tempfile.mkdtemp()
    first = order_monitor.unshipped_order_alerts(spark, base, run_root=root).collect()
    assert sorted(r.order_id for r in first) == [1, 2]
    late = envelope("u", shipment(8, "1", status="SHIPPED"), **_at(48))
    too_late = envelope("u", shipment(7, "2", status="SHIPPED"), **_at(49))
    _topics(spark, [None], [late, too_late], base, start=100)
    second = order_monitor.unshipped_order_alerts(spark, base, run_root=root).collect()
    assert [r.order_id for r in second] == [2]


def test_totals_take_back_changed_and_deleted_orders(spark):
    base = _topics(spark, [envelope("c", order(1, total=" 10.50 ", qty="2"), **_at(0)),
                           envelope("c", order(2, total="10.555", qty="two"), **_at(0)),
                           envelope("c", order(3, product_id=None, total="7"), **_at(0))], [None])
    root = tempfile.mkdtemp()

    def totals():
        rows = order_monitor.product_sales_stream(spark, base, run_root=root).collect()
        return {r.product_id: (r.orders, r.units, float(r.revenue)) for r in rows}
    assert totals() == {"1": (2, 2, 10.5), None: (1, 5, 7.0)}
    moved = envelope("u", order(1, product_id="5", total="11", qty="3"), **_at(1))
    gone = envelope("d", before=order(2), **_at(1))
    _topics(spark, [moved, gone, envelope("u", order(1, total="99"), **_at(0))], [None], base, 100)
    assert totals() == {"5": (1, 3, 11.0), None: (1, 5, 7.0)}
    assert totals() == {"5": (1, 3, 11.0), None: (1, 5, 7.0)}
