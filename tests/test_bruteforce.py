"""Operators checked against plain Python loops over small random inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from changeflow.operators.joins import latest_value_pairs, window_pairs
from changeflow.operators import loading
from changeflow.operators.loading import admit_sequential

T0 = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sequential_admission_equals_a_sequential_loop(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(120):
        # few distinct keys, repeated timestamps: many conflicts and ties
        rows.append((i, T0 + dt.timedelta(seconds=rnd.randrange(40)), rnd.randrange(30),
                     rnd.randrange(30)))
    df = spark.createDataFrame(rows, "attempt_id long, submitted_at timestamp, order_id long, "
                                     "shipment_id long")
    used_o, used_s, expected = set(), set(), []
    for a, _, o, s in sorted(rows, key=lambda r: (r[1], r[0])):
        if o not in used_o and s not in used_s:
            used_o.add(o)
            used_s.add(s)
            expected.append(a)
    got = sorted(r.attempt_id for r in admit_sequential(spark, df).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("group_rows", [10_000, 10])
def test_long_conflict_chains_are_settled_in_few_steps(spark, monkeypatch, group_rows):
    monkeypatch.setattr(loading, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(loading, "first_come", lambda df, f=loading.first_come: rounds.append(1) or f(df))
    rounds, rows = [], []
    for chain, length in enumerate((1000, 25, 1)):
        if length < group_rows * 3:  # longer ones would need a round for each link
            rows += [(len(rows) + i, T0 + dt.timedelta(seconds=i), chain * 10_000 + (i + 1) // 2,
                      chain * 10_000 + i // 2) for i in range(length)]
    df = spark.createDataFrame(rows, "attempt_id long, submitted_at timestamp, order_id long, "
                                     "shipment_id long")
    used_o, used_s, expected = set(), set(), []
    for a, _, o, s in sorted(rows, key=lambda r: (r[1], r[0])):
        if o not in used_o and s not in used_s:
            used_o.add(o)
            used_s.add(s)
            expected.append(a)
    assert sorted(r.attempt_id for r in admit_sequential(spark, df).collect()) == sorted(expected)
    assert len(rounds) == 1 if group_rows > 1000 else 1 < len(rounds) < 12


@pytest.mark.parametrize("seed", [4, 5])
def test_latest_value_pairs_equal_a_replay_loop(spark, seed):
    rnd = random.Random(seed)
    events = []
    for i in range(200):
        side = rnd.choice("os")
        events.append((side, 0 if side == "o" else 1, rnd.randrange(3), i, str(rnd.randrange(6)),
                       rnd.randrange(50), i))
    schema = ("topic string, partition int, offset long, key string, ts_ms long, "
              "image struct<id:long>")

    def frame(side):
        return spark.createDataFrame(
            [(s, p, off, k, ts, (iid,)) for s, _, p, off, k, ts, iid in events if s == side],
            schema)
    slots, expected = {}, set()
    for s, side_no, p, off, k, ts, iid in sorted(events, key=lambda e: (e[5], e[1], e[2], e[3])):
        o, sh = slots.get(k, (None, None))
        if s == "o":
            o = iid
        else:
            sh = iid
        slots[k] = (o, sh)
        if o is not None and sh is not None:
            expected.add((s, p, off, o, sh))
    for bucket in (1, 7, 100):
        got = {(r.topic, r.partition, r.offset, r.order_image.id, r.shipment_image.id)
               for r in latest_value_pairs(frame("o"), frame("s"), bucket).collect()}
        assert got == expected


def test_window_pairs_equal_a_nested_loop(spark):
    rnd = random.Random(9)
    schema = "key string, timestamp timestamp, id long, partition int, offset long"

    def side(n, salt):
        return [(str(rnd.randrange(4)), T0 + dt.timedelta(seconds=rnd.randrange(3600)),
                 salt + i, 0, i) for i in range(n)]
    o, s = side(60, 0), side(80, 1000)
    expected = set()
    for ok, ot, oid, _, ooff in o:
        for sk, st, sid, _, soff in s:
            if ok == sk and int(ot.timestamp()) // 600 == int(st.timestamp()) // 600:
                expected.add((oid, sid, ooff, soff))
    got = {(r.order_id, r.shipment_id, r.order_offset, r.shipment_offset)
           for r in window_pairs(spark.createDataFrame(o, schema),
                                 spark.createDataFrame(s, schema)).collect()}
    assert got == expected
