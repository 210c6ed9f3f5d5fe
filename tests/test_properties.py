"""Laws that tie jobs together: capture round trip, net changes, replay, de-duplication."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from changeflow.operators.capture import capture_changes
from changeflow.operators.envelope import changes
from changeflow.plans import enrichment
from changeflow.plans.tables import topic
from changeflow.streaming.index import index_table, index_writer, sent_requests, tagged_images
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
SCHEMA = "id long, name string, qty int, at timestamp_ntz"


def _apply(old, ch):
    """Apply captured changes to a snapshot: insert c, replace u, remove d."""
    kept = old.join(ch.select("id"), "id", "left_anti")
    added = ch.where(F.col("op") != "d").select("after.*")
    return kept.unionByName(added)


def test_capture_then_apply_gives_new_snapshot(spark):
    t = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, "a", 1, t), (2, "b", None, t), (3, None, 3, None),
                                 (4, "same", 4, t), (6, "B ", 6, t)], SCHEMA)
    new = spark.createDataFrame([(1, "a", 2, t), (2, "b", None, t), (3, None, 3, None),
                                 (5, "new", None, None), (6, "b", 6, t)], SCHEMA)
    ch = capture_changes(old, new, ["id"])
    assert {(r.id, r.op) for r in ch.collect()} == {(1, "u"), (4, "d"), (5, "c"), (6, "u")}
    assert sorted(_apply(old, ch).collect()) == sorted(new.collect())


def test_replaying_a_batch_into_the_index_changes_nothing(spark):
    root, images = tempfile.mkdtemp(), tagged_images(*enrichment.index_images(spark, SMALL))
    write = index_writer(spark, root)
    write(images, 0)
    once = sorted(index_table(spark, root).read().collect())
    write(images, 0)
    assert sorted(index_table(spark, root).read().collect()) == once
    write(images, 1)  # nothing in it is new
    assert sorted(index_table(spark, root).read().collect()) == once
    assert sent_requests(spark, root, 2).select("batch").distinct().count() == 1


def test_sequential_admission_accepts_everything_first_come_does(spark):
    from changeflow.plans import loading
    seq = {r.attempt_id for r in loading.admit_pairs_sequential(spark, SMALL).collect()}
    first = {r.attempt_id for r in loading.order_pair_load(spark, SMALL).collect()}
    assert first <= seq


def test_later_submissions_are_appended_to_loaded_pairs(spark):
    from changeflow.plans import loading
    base, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    for name in ("order_extract", "shipment_extract"):
        os.symlink(f"{SMALL}/{name}.parquet", f"{base}/{name}.parquet")
    attempts = spark.read.parquet(f"{SMALL}/order_submissions.parquet")
    middle = attempts.agg(F.percentile_approx(F.unix_millis("submitted_at"), 0.5)).first()[0]
    early = F.unix_millis("submitted_at") < middle

    def load(part):
        part.write.mode("append").parquet(f"{base}/order_submissions.parquet")
        return sorted(r.attempt_id for r in loading.order_pair_load(spark, base, run_root=root).collect())
    first, second = load(attempts.where(early)), load(attempts.where(~early))
    assert set(first) < set(second)
    # Keys that a refused pair had claimed in the first load are free again in the second.
    at_once = {r.attempt_id for r in loading.order_pair_load(spark, SMALL).collect()}
    assert at_once <= set(second)
    assert load(attempts.where("false")) == second


def test_sequential_admission_frees_keys_of_rejected_pairs(spark):
    from changeflow.operators.loading import admit_sequential
    t = dt.datetime(2026, 6, 15)
    # made-up attempts: 2 loses order 10 to 1, so shipment 21 stays free for 3
    rows = [(1, t, 10, 20), (2, t + dt.timedelta(seconds=1), 10, 21),
            (3, t + dt.timedelta(seconds=2), 11, 21), (4, t + dt.timedelta(seconds=3), 12, 20)]
    df = spark.createDataFrame(rows, "attempt_id long, submitted_at timestamp, order_id long, "
                                     "shipment_id long")
    got = sorted(r.attempt_id for r in admit_sequential(spark, df).collect())
    assert got == [1, 3]


def test_omitted_times_take_the_load_time_and_nulls_stay(spark):
    from changeflow.operators.loading import with_default_times
    now = F.lit(dt.datetime(2026, 6, 15, 1, 0)).cast("timestamp_ntz")
    df = spark.createDataFrame([(1, (7, None))], "id long, row struct<id:long, created_at:string>")
    out = with_default_times(df, ["created_at", "updated_at"], now, struct_col="row").first()
    assert out.row.created_at is None
    assert out.row.updated_at == dt.datetime(2026, 6, 15, 1, 0)
    top = with_default_times(df.select("id"), ["loaded_at"], now).first()
    assert top.loaded_at == dt.datetime(2026, 6, 15, 1, 0)
