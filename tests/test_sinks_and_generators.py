"""Sinks, stand-in data generators and the approximate monitoring jobs."""

from __future__ import annotations

import collections
import glob
import os
import tempfile

from pyspark.sql import functions as F

from changeflow.plans import loading, monitoring
from changeflow.plans.tables import parsed
from changeflow.schemas import CARRIERS, SHIPMENTS, STATUSES, WARRANTIES
from changeflow.sinks.bulk import plan_requests
from changeflow.sinks.files import write_csv
from changeflow.sinks.versioned import committed_versions, read_latest, write_version
from changeflow.sources.inline import from_rows
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def test_inner_join_to_csv_golden_case(spark):
    left = from_rows(spark, [(1, "1a", "1laa"), (2, "2a", "2aa"), (3, None, "3aa"),
                             (2, "4b", "4bb"), (5, "5a", "5aa")], "a long, b string, c string")
    right = from_rows(spark, [(1, "1b", "1bb"), (2, None, "2bb"), (1, "3b", "3bb"),
                              (4, "4b", "4bb")], "d long, e string, f string")
    result = left.join(right).where(F.col("a") == F.col("d")).select("a", "b", "e")
    out = tempfile.mkdtemp() + "/result"
    write_csv(result, out, ["a", "b", "c"])
    lines = []
    for f in glob.glob(f"{out}/part-*"):
        lines += open(f).read().splitlines()
    assert sorted(lines) == ["1,1a,1b", "1,1a,3b", "2,2a,", "2,4b,"]


def test_bulk_requests_respect_action_and_size_limits():
    sizes = [80 + i % 50 for i in range(200)]
    for max_actions, max_bytes in ((32, 42 * 1024 * 1024), (32, 500), (5, 10_000)):
        reqs = plan_requests(sizes, max_actions, max_bytes)
        assert reqs[0][0] == 0 and reqs[-1][1] == len(sizes)
        for (s, e, b), nxt in zip(reqs, reqs[1:] + [(len(sizes), None, None)]):
            assert e == nxt[0] and 0 < e - s <= max_actions
            assert b == sum(sizes[s:e]) and (b <= max_bytes or e - s == 1)


def test_bulk_flush_batches_cover_every_document_once(spark):
    from changeflow.plans import enrichment
    reqs = enrichment.bulk_flush_batches(spark, SMALL).collect()
    docs = enrichment.orders_shipments_bulk_documents(spark, SMALL).count()
    assert sum(r.actions for r in reqs) == docs
    assert all(r.actions <= 32 and r.bytes <= 42 * 1024 * 1024 for r in reqs)


def test_versions_are_visible_only_when_complete(spark):
    root = tempfile.mkdtemp()
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    write_version(df, root, 1, keys=["id"])
    os.makedirs(f"{root}/v=000000000002")  # a version whose write never finished
    assert committed_versions(spark, root) == [1]
    assert read_latest(spark, root).collect()[0].v == "a"


def test_generated_pairs_are_unique_in_domain_and_repeatable(spark):
    a = loading.generate_order_pairs(spark, SMALL, seed=3)
    rows = a.collect()
    n = spark.read.parquet(f"{SMALL}/order_submissions.parquet").count()
    assert len(rows) == n
    assert len({r.order_id for r in rows}) == n and len({r.shipment_id for r in rows}) == n
    for r in rows:
        assert r.shipment_order_id == str(r.order_id)
        assert 1 <= int(r.product_id) <= 10 and 100 <= int(r.order_total) <= 1000
        assert 1 <= int(r.order_quantity) <= 10 and len(r.tracking_number) <= 10
        assert r.order_status in STATUSES and r.shipment_status in STATUSES
        assert r.shipping_mechanism in CARRIERS and r.shipping_address.count("\n") >= 1
        assert all(v is not None for v in r)
    assert sorted(rows) == sorted(loading.generate_order_pairs(spark, SMALL, seed=3).collect())


def test_product_catalog_matches_the_captured_size(spark):
    from tests.conftest import duck_for
    rows = loading.product_catalog_load(spark, SMALL, seed=1).collect()
    assert sorted(r.id for r in rows) == list(range(len(rows)))
    n = duck_for(SMALL).execute("""
        SELECT count(DISTINCT id) FROM (
          SELECT CASE WHEN json_type(v, '$.payload.after.id') IN ('UBIGINT', 'BIGINT')
                      THEN CAST(v ->> '$.payload.after.id' AS BIGINT) END AS id
          FROM (SELECT TRY_CAST(value AS JSON) AS v FROM product_topic)
          UNION ALL
          SELECT CASE WHEN json_type(v, '$.payload.before.id') IN ('UBIGINT', 'BIGINT')
                      THEN CAST(v ->> '$.payload.before.id' AS BIGINT) END
          FROM (SELECT TRY_CAST(value AS JSON) AS v FROM product_topic))""").fetchone()[0]
    assert len(rows) == n
    for r in rows:
        assert r.name and 0 <= r.price <= 999 and r.price == int(r.price)
        assert len(r.description) <= 255 and 0 <= r.quantity <= 99
        assert r.warranty in WARRANTIES and r.created_at.year == r.updated_at.year


def _exact_shipment_key_counts(spark):
    p = parsed(spark, SMALL, SHIPMENTS)
    image = F.when(F.col("payload.op") == "d", F.col("payload.before")).otherwise(
        F.col("payload.after"))
    rows = (p.where(F.col("payload").isNotNull() & image["order_id"].isNotNull())
            .dropDuplicates(["partition", "offset"]).select(image["order_id"].alias("k"))
            .collect())
    return collections.Counter(r.k for r in rows)


def test_hot_keys_within_tolerance(spark):
    counts = _exact_shipment_key_counts(spark)
    n = sum(counts.values())
    got = {r.order_key: r.est_changes for r in monitoring.hot_join_keys_approx(spark, SMALL).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_distinct_keys_and_lag_percentiles_within_tolerance(spark):
    est = monitoring.distinct_keys_per_day_approx(spark, SMALL).collect()
    for topic_table in ("order_topic", "shipment_topic", "product_topic"):
        df = spark.read.parquet(f"{SMALL}/{topic_table}.parquet").dropDuplicates(
            ["partition", "offset"])
        img = F.when(F.get_json_object("value", "$.payload.op") == "d",
                     F.get_json_object("value", "$.payload.before.id")) \
            .otherwise(F.get_json_object("value", "$.payload.after.id"))
        exact = (df.where(img.isNotNull()).groupBy(F.to_date("timestamp").alias("day"))
                 .agg(F.countDistinct(img).alias("n")).collect())
        topic_name = df.first().topic
        mine = {r.day: r.est_keys for r in est if r.topic == topic_name}
        for r in exact:
            assert abs(mine[r.day] - r.n) <= 0.02 * r.n
    for r in monitoring.change_lag_percentiles(spark, SMALL).collect():
        assert r.changes > 0 and r.p50_ms <= r.p90_ms <= r.p99_ms


def test_appended_changes_read_as_the_latest_rows(spark, monkeypatch):
    from changeflow.sinks import changelog
    monkeypatch.setattr(changelog, "BUCKET_ROWS", 20)
    root = tempfile.mkdtemp()
    table = changelog.ChangeLog(spark, root, ["id"], changelog.latest_by(["id"], lambda: F.col("n")),
                                compact_after=2)
    assert table.read() is None
    expected = {}
    for n in range(5):
        new = {i: f"v{n}" for i in range(n, 60, n + 1)}
        rows = spark.createDataFrame([(i, v, n) for i, v in new.items()], "id long, v string, n int")
        path = table.append(n, rows)
        assert spark.read.parquet(path).count() == len(new)  # a batch writes its own rows only
        assert table.append(n, rows.limit(0)) == path        # and a replayed one nothing
        expected.update(new)
        assert {r.id: r.v for r in table.read().collect()} == expected
    some = spark.createDataFrame([(3,), (3,), (7,), (1000,)], "id long")
    assert {r.id: r.v for r in table.read(keys=some).collect()} == {i: expected[i] for i in (3, 7)}
    assert {r.v for r in table.read(before=1).collect()} == {"v0"}
