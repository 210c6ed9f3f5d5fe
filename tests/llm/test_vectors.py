"""Clusters and near duplicates of embeddings against brute force. All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from changeflow.llm import centroids, pivots

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, key string, n string"


def _table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v],
                                   label, "x", "x", "x") for i, v, label in rows], SCHEMA)


def _near(rng, v, cosine):
    r = rng.normal(size=len(v))
    v = v / np.linalg.norm(v)
    r -= (r @ v) * v
    return cosine * v + np.sqrt(1 - cosine ** 2) * r / np.linalg.norm(r)


ODD = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] + [1.0] * 63,
       [float("inf")] + [1.0] * 63, [1.0] * 3]


def _clusters_by_hand(rows, k, rounds):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()]
    first = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    middle = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))
                for _, v in kept]
    for _ in range(rounds):
        at = assign()
        for n in range(len(middle)):
            own = [v for (_, v), (_, m) in zip(kept, at) if m == n]
            if own:
                middle[n] = [sum(c) // len(own) for c in zip(*own)]
    at = assign()
    total = sum(d for d, _ in at)
    return sorted(((i or -1, n, d, sum(x for x, m in at if m == n), total,
                    hashlib.sha256(",".join(map(str, middle[n])).encode()).hexdigest())
                   for (i, _), (d, n) in zip(kept, at)))


@pytest.mark.parametrize("k", [7, 500])
def test_clusters_equal_brute_force(spark, k):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=64) / 8, 0) for i in range(60)]
    rows += [(100 + i, np.full(64, i % 3), 0) for i in range(9)] + [(1, rows[1][1], 0), (None, rows[2][1], 0)]
    rows += [(200 + i, v, 0) for i, v in enumerate(ODD)] + [(300, np.full(64, 2.0 ** 18), 0)]
    got = centroids.clusters(_table(spark, rows), k=k, rounds=3).collect()
    assert sorted((r[0] or -1, *r[1:]) for r in got) == _clusters_by_hand(rows, k, 3)


def test_clusters_of_no_vectors_and_of_huge_ones(spark):
    assert centroids.clusters(_table(spark, [(1, None, 0)])).count() == 0
    assert centroids.clusters(_table(spark, [])).count() == 0
    huge = _table(spark, [(i, np.full(64, s * 3e38), 0) for i, s in enumerate((1, -1, 1))])
    found = centroids.clusters(huge, k=1).collect()
    assert len(found) == 3 and all(0 <= r["distance"] <= r["inertia"] for r in found)


def _links_by_hand(rows, least=0.93):
    usable = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all())
              and bool(np.any(v)) and label is not None for _, v, label in rows]
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if u else None
            for (_, v, _), u in zip(rows, usable)]
    return {(a, b) for a in range(len(rows)) for b in range(len(rows))
            if a != b and usable[a] and usable[b] and rows[a][2] == rows[b][2]
            and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= least}


def _components_by_hand(rows, links):
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None),
                  default=None) for r in set(root)}
    return [ids[r] for r in root]


def test_close_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivots, "BLOCK", 16)  # so that lists are cut into blocks
    rng = np.random.default_rng(2)
    rows = []
    for i in range(40):
        v = rng.normal(size=64)
        rows.append((1000 - i, v, i % 3))
        for cosine in rng.choice([0.88, 0.985, 1.0], size=rng.integers(0, 6)):
            rows.append((int(rng.integers(5000, 1 << 40)), _near(rng, v, cosine) * rng.integers(1, 9), i % 3))
    hot = rng.normal(size=64)
    rows += [(2000 + i, _near(rng, hot, 0.995), 1) for i in range(60)] + [(3000 + i, hot, 1) for i in range(50)]
    rows += [(None, hot, 1), (None, None, 1), (7, hot, None), (8, hot, None), (9, hot, 2), (9, hot, 2)]
    rows += [(100 + i, v, 0) for i, v in enumerate(ODD + ODD)]
    links = _links_by_hand(rows)
    expected = sorted((rows[i][0] or -1, sum(a == i for a, _ in links), c or -1, rows[i][0] == c)
                      for i, c in enumerate(_components_by_hand(rows, links)))
    got = pivots.near_vectors(_table(spark, rows)).collect()
    assert sorted((r[0] or -1, r[1], r[2] or -1, r[3]) for r in got) == expected
    assert pivots.near_vectors(_table(spark, [])).count() == 0


def test_most_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(1500):
        v = rng.normal(size=64)
        rows += [(2 * i, v, 0), (2 * i + 1, _near(rng, v, 0.9301), 0)]
    got = pivots.near_vectors(_table(spark, rows)).where("n_links > 0").count()
    assert 0.9 * len(rows) <= got <= len(rows)
