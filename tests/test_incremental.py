"""A snapshot read in ranges while changes arrive equals the table, for any size of the ranges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from changeflow.plans import incremental
from changeflow.plans.tables import table
from changeflow.sources.extracts import extract_at
from tests.builders import BASE_MS, envelope, shipment, topic_rows
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("range_ids, at_once", [(50_000, 1), (7, 6_000)])
def test_replica_equals_the_latest_extract(spark, range_ids, at_once):
    root = tempfile.mkdtemp()

    def replica():
        return incremental.incremental_snapshot_shipments(
            spark, SMALL, run_root=root, range_ids=range_ids, ranges_at_once=at_once)
    got = {r.id: r for r in replica().collect()}
    expected = {r.id: r for r in extract_at(table(spark, SMALL, "shipment_extract")).collect()}
    assert got.keys() == expected.keys()
    assert {r.from_log for r in got.values()} == {True, False}
    for i, row in expected.items():
        # Images may lack a field.
        assert all(got[i][c] in (row[c], None) for c in row.asDict()), i
    assert {r.id: r for r in replica().collect()} == got  # a finished run is not repeated


def test_a_stopped_snapshot_goes_on_at_its_first_unread_range(spark, monkeypatch):
    root, append, written = tempfile.mkdtemp(), incremental.ChangeLog.append, []

    def stopping(self, batch, rows):
        if len(written) == 2:
            raise KeyboardInterrupt
        written.append(batch)
        return append(self, batch, rows)

    def run():
        return incremental.incremental_snapshot_shipments(spark, SMALL, run_root=root, range_ids=10_000,
                                                          ranges_at_once=3)
    monkeypatch.setattr(incremental.ChangeLog, "append", stopping)
    with pytest.raises(KeyboardInterrupt):
        run()
    monkeypatch.setattr(incremental.ChangeLog, "append", append)
    done = {n: os.listdir(f"{root}/replica/changes/{n}") for n in os.listdir(f"{root}/replica/changes")}
    ids = sorted(r.id for r in run().collect())
    assert ids == sorted(r.id for r in extract_at(table(spark, SMALL, "shipment_extract")).collect())
    assert len(done) == 2 and all(os.listdir(f"{root}/replica/changes/{n}") == f for n, f in done.items())


def test_writes_do_not_grow_in_number_with_the_ids(spark):
    """Twenty made-up shipments whose ids lie two million apart."""
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    times = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)]
    ids = [i * 2_000_500 for i in range(20)]
    gone, changed, unknown = set(ids[5:7]), set(ids[2:5]), ids[-1] + 5_002_000
    day = dt.datetime(2024, 1, 1)

    def status(i, n):
        return "SHIPPED" if n and i in changed else "PENDING"
    spark.createDataFrame(
        [(t, i, "1", None, day, None, status(i, n), "UPS", "1 Test Road\nTestville", day, day)
         for n, t in enumerate(times) for i in ids if not (n and i in gone)],
        "extracted_at timestamp_ntz, id bigint, order_id string, tracking_number string,"
        " shipment_date timestamp_ntz, delivery_date timestamp_ntz, shipment_status string,"
        " shipping_mechanism string, shipping_address string, created_at timestamp_ntz,"
        " updated_at timestamp_ntz").write.parquet(f"{folder}/shipment_extract.parquet")
    later = BASE_MS + 3_600_000
    topic_rows(spark, "shipments", [
        *[envelope("d", before=shipment(i, "1"), ts_ms=later) for i in sorted(gone)],
        *[envelope("u", after=shipment(i, "1", status="SHIPPED"), ts_ms=later) for i in sorted(changed)],
        # The latest extract lacks this row, which belongs to a range that is read from it.
        envelope("c", after=shipment(unknown, "1"), ts_ms=later),
    ]).write.parquet(f"{folder}/shipment_topic.parquet")

    got = incremental.incremental_snapshot_shipments(spark, folder, run_root=root)
    expected = extract_at(table(spark, folder, "shipment_extract"))
    assert sorted(got.drop("from_log").collect()) == sorted(expected.collect())
    # Ranges with even numbers come from the first extract and the log, odd ones from the latest.
    assert {r.id for r in got.where("from_log").collect()} == {i for i in changed if i // 1000 % 2 == 0}
    assert len(os.listdir(f"{root}/replica/changes")) <= 20
