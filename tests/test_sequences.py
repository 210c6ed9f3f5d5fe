"""Ordered behaviour: latest-value pairing, window boundaries, net changes, bucketed scans."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.functions.columns import text_key
from changeflow.operators.envelope import changes
from changeflow.operators.joins import latest_value_pairs, window_pairs
from changeflow.operators.sequence import number_and_next, running_last, running_max_before
from tests.builders import BASE_MS, at


def _sides(spark, events):
    """events: (side, image id, ts_ms); key '1' for all."""
    rows = [("o" if s == "o" else "s", 0, i, "1", ts, (iid,)) for i, (s, iid, ts) in
            enumerate(events)]
    schema = "topic string, partition int, offset long, key string, ts_ms long, image struct<id:long>"
    df = spark.createDataFrame(rows, schema)
    return df.where("topic = 'o'"), df.where("topic = 's'")


@pytest.mark.parametrize("events,expected", [
    ([("o", 1, 1), ("s", 11, 2), ("o", 2, 3), ("s", 12, 4)], [(1, 11), (2, 11), (2, 12)]),
    ([("s", 11, 1), ("s", 12, 2), ("o", 1, 3)], [(1, 12)]),
    ([("o", 1, 1), ("s", 11, 3)], [(1, 11)]),
    # equal capture times: the order arrives first
    ([("s", 11, 5), ("o", 1, 5)], [(1, 11)]),
])
def test_latest_value_pairs(spark, events, expected):
    o, s = _sides(spark, events)
    for bucket in (1, 2, 1000):
        got = latest_value_pairs(o, s, bucket).orderBy("offset").collect()
        assert [(r.order_image.id, r.shipment_image.id) for r in got] == expected


def test_window_boundaries(spark):
    schema = "key string, timestamp timestamp, id long, partition int, offset long"
    o = spark.createDataFrame([("1", at(BASE_MS + 60_000), 1, 0, 0),
                               ("2", at(BASE_MS + 540_000), 2, 0, 1)], schema)
    s = spark.createDataFrame([("1", at(BASE_MS + 540_000), 11, 0, 0),
                               ("2", at(BASE_MS + 600_000), 12, 0, 1)], schema)
    got = window_pairs(o, s).collect()
    assert [(r.order_id, r.shipment_id) for r in got] == [(1, 11)]


def _random_rows(n_keys=5, n=300, seed=7):
    rnd = random.Random(seed)
    return [(rnd.randrange(n_keys), i, rnd.randrange(50), rnd.choice([None, rnd.randrange(100)]))
            for i in range(n)]


@pytest.mark.parametrize("bucket", [1, 3, 17, 1000])
def test_bucketed_scans_equal_plain_windows(spark, bucket):
    df = spark.createDataFrame(_random_rows(), "k int, seq long, t long, v long")
    w = Window.partitionBy("k").orderBy("seq")
    expected = df.select(
        "k", "seq", F.row_number().over(w).alias("n"), F.lead("v").over(w).alias("nxt"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("l"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    b = F.floor(F.col("seq") / bucket)
    got = number_and_next(df, ["k"], b, F.col("seq"), carry=["v"])
    got = running_last(got, ["k"], b, F.col("seq"), ["v"])
    got = running_max_before(got, ["k"], b, F.col("seq"), "v", "m")
    got = got.select("k", "seq", F.col("seq_no").alias("n"), F.col("next.v").alias("nxt"),
                     F.col("v_latest").alias("l"), "m")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_text_keys_do_not_match_padded_text(spark):
    df = spark.createDataFrame([(3,)], "id long")
    keys = [r[0] for r in df.select(text_key("id")).collect()]
    assert keys == ["3"] and "03" not in keys and " 3" not in keys
