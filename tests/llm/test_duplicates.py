"""Exact and near duplicates and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re

import duckdb
import xxhash

from changeflow.llm import components, decontamination, exact_dedup, simhash
from tests.compare import assert_same_rows
from tests.llm.rows import documents

LONG = "".join(random.Random(1).choices("abcde ", k=20_000))
COPIES = [(1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"),
          (8, LONG), (9, LONG.upper()), (10, LONG[:-1] + "x"), (11, LONG[:4096]), (12, LONG[:8192]),
          (13, LONG[:4096] * 2), (14, "É"), (15, "x" * 4096), (16, "x" * 8192), (17, "x" * 12_288),
          (18, LONG[4096:8192] + LONG[:4096])]
ODD = [(None, "same text"), (None, "alone"), (None, "alone"), (2, "same TEXT"), (9, "other text, same id")]


def test_exact_duplicates_match_the_reference_query(spark):
    for rows in (COPIES, COPIES + ODD, []):
        docs = documents(spark, rows)
        con = duckdb.connect()
        con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
        for r in rows:
            con.execute("INSERT INTO documents VALUES (?, ?)", r)
        expected = con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
        assert_same_rows(exact_dedup.exact_duplicates(docs).drop("text_hash").collect(), expected)


def test_one_row_stays_of_each_text(spark):
    docs = documents(spark, COPIES + ODD)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    kept = [(r["doc_id"], r["text"]) for r in left.collect()]
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(t or "").translate(fold) for _, t in kept]
    assert sorted(texts) == sorted({(t or "").translate(fold) for _, t in COPIES + ODD})
    assert {d for d, t in kept if t and t.lower() == LONG} == {9}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the quick Brown fox jumps\tover the\nlazy dog the quick brown fox".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("the quick Brown fox jumps\tover the\nlazy dog the quick brown fox") \
        % (1 << 64) == expected
    assert simhash.fingerprint("two words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == 0


def test_close_fingerprints_are_connected_as_by_brute_force(spark):
    rng = random.Random(2)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        v = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            values.add(v)
            for _ in range(rng.randint(1, 3)):
                v ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "print long")
    roots = {r["node"]: r["root"] for r in components.components(simhash.close_prints(df)).collect()}
    group = {v: v for v in signed}

    def find(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in signed:
        for b in signed:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                group[y] = x
    assert {v: roots.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_long_chains_become_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (5, 5)], "u long, v long")
    roots = {r["node"]: r["root"] for r in components.components(edges).collect()}
    assert roots == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_near_duplicates_keep_one_document(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, base), (3, base + " end"), (8, "quite another text altogether"), (9, None), (10, " "),
            (None, base), (11, "ONE two three"), (12, "one two three"), (12, "one two three")]
    docs = documents(spark, rows)
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (None, 3), (8, 8), (9, 9), (10, 9), (11, 11), (12, 11)}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 8, 9, 11]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_contained_items_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(400)]

    def say(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, say(rng.randint(5, 60))) for i in range(30)] + [(40, None), (41, "too short"), (None, say(9)),
                                                                 (3, "the same id with another text here")]
    texts = []
    for i in range(60):
        item = items[i % 30][1].split()
        keep = item[:max(5, int(len(item) * rng.choice([0.5, 0.8, 0.9, 1])))]
        texts.append((i, f"{say(300)}. {', '.join(keep).upper()}! {say(rng.choice([0, 2000]))}"))
    texts += [(100, None), (101, ""), (None, items[0][1]), (102, items[32][1]), (102, items[32][1]),
              (103, items[-1][1])]

    def shingles(text):
        w = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    expected = set()
    for d, t in texts:
        for i, item in items:
            s = shingles(item)
            if s and len(s & shingles(t)) >= 0.8 * len(s) - 1e-9:
                expected.add((d, i, len(s & shingles(t)), len(s)))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(docs, benchmark)
    assert {(r["doc_id"], r["item_id"], r["shared_shingles"], r["item_shingles"])
            for r in found.collect()} == expected
    assert len(expected) > 20
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {d for d, _ in texts} - {d for d, *_ in expected}
    assert decontamination.contained_items(docs, benchmark.where("false")).count() == 0
    assert decontamination.contained_items(documents(spark, []), benchmark).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark):
    han, thai = "床前明月光疑是地上霜举头望明月低头思故乡", "สวัสดีชาวโลกทุกคนวันนี้อากาศดี"
    items = spark.createDataFrame([(1, "To be, or"), (2, han), (3, thai), (4, "word"), (5, "..."), (6, "春眠不"),
                                   (7, "one two three four five")], "item_id long, text string")
    docs = [(1, "whether to be or not"), (2, f"诗云{han}。完"), (3, f"ก {thai}"), (4, "to be nor"), (5, "a Word"),
            (6, han[::-1]), (7, "words"), (8, "春眠不觉晓"), (9, "zero one two three four five"), (10, None)]
    found = decontamination.contained_items(documents(spark, docs), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 2), (3, 3), (5, 4), (8, 6), (9, 7)]
    assert all(r["containment"] == 1 for r in found)
