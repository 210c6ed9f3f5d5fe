"""Languages, secrets, toxicity, web archives and the whole pipeline on small rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import random
import time
import zipfile

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from changeflow.llm import archives, language, secrets, toxicity
from tests.llm.rows import documents

SYLLABLES = {"aa": ["the", "ing", "and", "wh"], "bb": ["que", "ción", "ños", "ll"], "cc": ["жен", "ски", "ово"]}


def prose(lang, n, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_best_path_matches_brute_force():
    rng = np.random.default_rng(6)
    sizes = np.array([4, 0, 6, 1, 4])
    scores = rng.normal(size=(15, 3)).astype(np.float32) * 3
    path = language.best_path(scores, sizes, penalty=2.0)
    at = 0
    for n in sizes:
        own = scores[at:at + n]

        def value(p, own=own):
            return sum(own[i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))

        if n:
            best = max(map(value, itertools.product(range(3), repeat=int(n))))
            assert value(path[at:at + n].tolist()) == pytest.approx(best, abs=1e-4)
        at += n


def test_languages_of_whole_texts(spark):
    rng = random.Random(7)
    train = [(i, prose(lang, 60, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    train += [(900, None, "aa"), (901, "the and", None), (902, "İ the", "aa")]
    model = language.train(documents(spark, train))
    assert model.languages == sorted(SYLLABLES)
    first, second = prose("aa", 30, rng), prose("bb", 50, rng)
    rows = [(i, prose(lang, 40, rng)) for i, lang in enumerate(list(SYLLABLES) * 3)]
    rows += [(20, f"{first}. {second}!"), (21, None), (22, ""), (23, "123 ... 4"), (None, "жен"), (24, "日本"),
             (25, "İİ " + prose("aa", 5, rng)), (26, prose("bb", 300_000, rng))]
    got = {r["doc_id"]: r for r in language.languages(documents(spark, rows), model).collect()}
    assert [got[i]["lang_pred"] for i in range(9)] == list(SYLLABLES) * 3
    a, b = got[20]["spans"]
    assert (a["lang"], b["lang"], got[20]["lang_pred"]) == ("aa", "bb", "bb")
    assert abs(a["end"] - len(first)) < 12 and b["end"] == len(first) + 2 + len(second)
    for i in (21, 22, 23):
        assert (got[i]["lang_pred"], got[i]["score"], got[i]["spans"]) == ("und", 0.0, [])
    assert got[None]["lang_pred"] == "cc" and got[24]["lang_pred"] in SYLLABLES
    assert got[25]["lang_pred"] == "aa" and got[26]["lang_pred"] == "bb"
    blank = language.train(documents(spark, []))
    assert {r["lang_pred"] for r in language.languages(documents(spark, rows[:2]), blank).collect()} == {"und"}
    assert language.languages(documents(spark, []), model).count() == 0


def test_symbols_with_hardly_a_letter_are_in_no_language(spark):
    rng = random.Random(13)
    rows = [(i, prose(lang, 40, rng), lang) for i, lang in enumerate(["aa", "bb"] * 10)]
    rows += [(50, "#1 = " * 2500 + "x", "aa"), (51, "x" + " " * 5000, "aa"), (52, "1, 2: the 3", "bb")]
    kept = language.drop_without_language(documents(spark, rows)).collect()
    assert {r["doc_id"] for r in kept} == {r[0] for r in rows} - {50}
    unlabelled = documents(spark, [(i, t, None) for i, t, _ in rows] + [(60, "123", None)])
    assert language.drop_without_language(unlabelled).count() == len(rows)


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure(spark):
    # All keys, tokens and passwords here are made up for the test.
    rng = random.Random(8)
    number = der(2, b"\x01" + rng.randbytes(60))
    rsa = der(0x30, der(2, b"\0"), *[number] * 8)
    wrapped = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x03")), der(4, b"k" * 40))
    ssh = b"".join(len(x).to_bytes(4, "big") + x for x in (b"ssh-rsa", b"\1\0\1", rng.randbytes(90)))
    web = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (
        json.dumps({"alg": "HS256"}).encode(), b'{"sub": "nobody"}', b"signature"))
    unsigned = web.replace(web.split(".")[0], base64.b64encode(b'{"typ": "none!!"}').decode().rstrip("="))
    armoured = ("-----BEGIN PRIVATE KEY-----\n" + base64.encodebytes(wrapped).decode()
                + "-----END PRIVATE KEY-----")
    b64 = base64.b64encode
    cases = {
        "é PassWord = 'hunter2hunter2' x": ["assign:2:28"],
        "token: short api_key=abcdefgh": ["assign:13:29"],
        "ſecret=abcdefgh1": [],
        "id AKIA" + "B" * 12 + " AKIASHORT": ["access:3:19"],
        "0" * 32 + "g" + "1" * 31: ["hex:0:32"],
        f"key {b64(rsa).decode()} end": [f"der_key:4:{4 + len(b64(rsa))}"],
        f"bad {b64(rsa[:-1]).decode()} end": [],
        f"x {rsa.hex().upper()} y": [f"der_key:2:{2 + 2 * len(rsa)}"],
        f"a {b64(ssh).decode()}": [f"ssh_key:2:{2 + len(b64(ssh))}"],
        f"b {armoured}": [f"der_key:2:{2 + len(armoured)}"],
        f"c {web}": [f"signed_token:2:{2 + len(web)}"],
        f"d {unsigned}": [],
        "A" * 200 + " and " + "/" * 100: [],
    }
    rows = [(i, t) for i, t in enumerate(cases)] + [(90, None), (91, ""), (None, "AKIA" + "C" * 12)]
    got = {r["doc_id"]: r["secrets"] for r in secrets.secret_spans(documents(spark, rows)).collect()}
    for i, (text, expected) in enumerate(cases.items()):
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in got[i]] == expected, text
        assert all(text[s["start"]:s["end"]] == s["secret"] for s in got[i])
    assert got[90] == got[91] == [] and len(got[None]) == 1
    assert secrets.secret_spans(documents(spark, [])).count() == 0


def test_keys_are_found_in_every_wrapping():
    # All keys here are made up for the test.
    rng = random.Random(11)
    number = der(2, b"\x01" + rng.randbytes(60))
    algorithm = der(0x30, der(6, b"\x2a\x03"), der(0x30, der(4, b"salt")))
    ssh = b"openssh-key-v1\0" + b"".join(
        len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + b"".join(
        len(x).to_bytes(4, "big") + x for x in (rng.randbytes(51), rng.randbytes(136)))
    keys = {"rsa": der(0x30, der(2, b"\0"), *[number] * 8), "dsa": der(0x30, der(2, b"\0"), *[number] * 5),
            "encrypted": der(0x30, algorithm, der(4, rng.randbytes(120))), "ssh": ssh}
    for name, key in keys.items():
        kind = "ssh_key" if name == "ssh" else "der_key"
        lines = base64.encodebytes(key).decode().strip()
        pem = f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----"
        escaped = json.dumps(pem)[1:-1]
        whole = base64.b64encode(f"{pem}\n".encode()).decode()
        account = base64.b64encode(json.dumps({"type": "none", "key": pem}).encode()).decode()
        wrapped = base64.encodebytes(pem.encode()).decode().strip()
        for secret in (pem, escaped, json.dumps(escaped)[1:-1], whole, account, wrapped, lines,
                       lines.replace("\n", "\n    "), json.dumps(lines)[1:-1], lines.replace("\n", "")):
            text = f'é {{"k": "{secret}"\nwords\nafter'
            assert secrets.find_secrets(text) == [(9, 9 + len(secret), kind)], (name, secret)
            text = f"{'Z' * 64}\n{secret}\n\nwords"
            found = [(b, k) for _, b, k in secrets.find_secrets(text)]
            assert found == [(65 + len(secret), kind)], (name, secret)
    legacy = ("-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
              + base64.encodebytes(rng.randbytes(160)).decode() + "-----END RSA PRIVATE KEY-----")
    for secret in (legacy, json.dumps(legacy)[1:-1]):
        assert secrets.find_secrets(f"a {secret} b") == [(2, 2 + len(secret), "der_key")]
    digest = der(0x30, der(0x30, der(6, b"\x2a\x03"), der(5)), der(4, rng.randbytes(32)))
    for data in (digest, keys["rsa"][:-1], rng.randbytes(300), b"0" * 300):
        assert secrets.find_secrets(base64.encodebytes(data).decode()) == []


def test_severity_orders_texts(spark):
    rng = random.Random(9)
    # Made-up words stand for insults.
    bad = [f"grr{c}" for c in "abcdefgh"]
    rows = []
    for i in range(600):
        k = [0, 0, 0, 1, 3, 6][i % 6]
        w = prose("aa", 40, rng).split() + rng.sample(bad, k)
        rng.shuffle(w)
        rows.append((i, " ".join(w), int(k > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    model = toxicity.train(docs, docs.where("doc_id < 480"))
    assert np.all(np.diff(model.thresholds) > 0)
    held_out = documents(spark, [r[:2] for r in rows[480:]] + [(900, None), (901, ""), (None, "grra grrb grrc")])
    got = {r["doc_id"]: r for r in toxicity.severities(held_out, model).collect()}
    assert np.mean([got[i]["toxic"] == bool(rows[i][2]) for i in range(480, 600)]) > 0.97
    means = [np.mean([got[i]["severity"] for i in range(480, 600) if i % 6 == k]) for k in (0, 3, 4, 5)]
    assert means == sorted(means) and means[0] < 0.3 and means[3] > 2.3
    assert not got[900]["toxic"] and not got[901]["toxic"] and got[None]["toxic"]
    nothing = toxicity.train(docs, docs.where("toxic = 0"))
    assert not any(r["toxic"] for r in toxicity.severities(held_out, nothing).collect())
    assert toxicity.severities(documents(spark, []), model).count() == 0


def test_rare_classes_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(12)
    # Made-up words stand for insults.
    bad = [f"grr{c}" for c in "abcdefgh"]
    rows = [(i, prose("aa", 20, rng) + (" " + " ".join(rng.sample(bad, 5)) if i % 250 == 7 else ""),
             int(i % 250 == 7)) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    model = toxicity.train(docs, docs, most_docs=200)
    assert 15 < model.rarity < 40
    got = {r["doc_id"]: r["toxic"] for r in toxicity.severities(docs, model).collect()}
    assert np.mean([got[i] for i, _, toxic in rows if toxic]) > 0.9
    assert np.mean([got[i] for i, _, toxic in rows if not toxic]) < 0.001
    mixed = [(i, prose("bb" if i % 1000 == 7 else "aa", 20, rng), "bb" if i % 1000 == 7 else "aa")
             for i in range(5000)]
    model = language.train(documents(spark, mixed), most_docs=50)
    assert model.languages == ["aa", "bb"]
    got = {r["doc_id"]: r["lang_pred"] for r in language.languages(documents(spark, mixed), model).collect()}
    assert all(got[i] == "bb" for i, _, lang in mixed if lang == "bb")


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'x' AS sha", "'x' AS refers_to", "'x' AS response", "1 AS copies")


def test_archives_round_trip(spark, tmp_root):
    rows = [(1, "http://a/é b\r\nX: y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://c", None),
            (4, "http://d", ""), (5, "http://e", "é\r\n\r\n" * 5000), (None, "http://f", "<p>one</p>"),
            (None, None, "only here"), (2, None, "<p>one</p>"), (7, "", "WARC/1.1\r\n\r\n")]
    path = f"{tmp_root}/archives"
    packages = archives.write_packages(pages(spark, rows), path)
    got = archives.read_packages(archives.record_index(packages, path), path).collect()
    html = {r[0]: (r[2] or "").encode() for r in rows if r[0]}
    response_of = {1: 2, 3: 4, None: 2}
    assert len(got) == len(rows)
    for r in got:
        if r["page_id"] is None and r["record_type"] == "response":
            assert bytes(r["payload"]) == b"only here"
            continue
        body = html[r["page_id"] or 1]
        assert r["refers_to"] == response_of.get(r["page_id"])
        assert r["record_type"] == ("revisit" if r["refers_to"] else "response")
        assert r["payload_bytes"] == len(body)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert r["payload"] is None if r["refers_to"] else bytes(r["payload"]) == body
    none = archives.write_packages(pages(spark, []), f"{tmp_root}/no-archives")
    assert archives.record_index(none, f"{tmp_root}/no-archives").count() == 0


def test_directory_reads_zip64_and_skips_compressed_members(tmp_path, monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", limit)
        file = tmp_path / f"{limit}.zip"
        with zipfile.ZipFile(file, "w") as z:
            for i in range(12):
                z.writestr(f"é{i}.txt", f"content {i} " * 9)
            z.writestr("packed.txt", "zzz" * 100, compress_type=zipfile.ZIP_DEFLATED)
            z.comment = b"a comment"
        with pa.OSFile(str(file)) as f:
            members = archives.directory(f)
            assert len(members) == 12
            for i in range(12):
                assert archives._at(f, *members[f"é{i}.txt"]) == f"content {i} ".encode() * 9


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(10)
    clean = [(i, prose(lang, 80, rng), lang) for i, lang in enumerate(["aa", "bb"] * 10)]
    item = prose("aa", 30, rng)
    spoiled = [(50, clean[3][1].upper().replace("Ó", "ó").replace("Ñ", "ñ"), "bb"), (51, None, "aa"),
               (52, "123 456", "aa"), (53, f"{clean[5][1]} {item}", "aa"), (54, clean[4][1] + " ", None)]
    documents(spark, clean + spoiled).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    kept = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.collect()})
    everything = {r[0] for r in clean + spoiled}
    assert kept[0] == everything - {51, 52}
    assert kept[1] == kept[0] - {3}       # a copy but for case; the larger id stays
    assert kept[2] == kept[1] - {54}      # a blank more; the smaller id stays
    assert kept[3] == kept[2] - {53}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == kept[3]
    docs.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(
        str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_any_letter_gives_a_language_and_marks_alone_do_not(spark):
    rng = random.Random(12)
    model = language.train(documents(spark, [(i, prose("aa", 50, rng), "aa") for i in range(20)]))
    texts = ["#1= " * 100 + "a", "❤️", "1️⃣ 2️⃣", "\U00031350", "?!", "❤️ a"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in
           language.languages(documents(spark, list(enumerate(texts))), model).collect()}
    assert [got[i][0] for i in range(6)] == ["aa", "und", "und", "aa", "und", "aa"]
    assert got[1][1] == got[2][1] == 0


def test_long_lists_of_keys_and_headers_take_seconds():
    # All keys here are made up for the test.
    rng = random.Random(13)

    def field(x):
        return len(x).to_bytes(4, "big") + x
    public = [base64.b64encode(field(b"ssh-ed25519") + field(rng.randbytes(32))).decode() for _ in range(500)]
    certificate = base64.b64encode(b"-----BEGIN CERTIFICATE-----\n" + b"A" * 80).decode().rstrip("=")
    begin = time.monotonic()
    found = secrets.find_secrets("\n".join(public * 200))
    assert len(found) == 100_000 and {k for *_, k in found} == {"ssh_key"}
    for text in ("-----BEGIN RSA KEY-----" + "a:" * 50_000, "-----BEGIN RSA KEY-----\n" + "a: b\n" * 20_000,
                 "-----BEGIN RSA KEY-----a:" * 20_000, "\n".join([certificate] * 50_000)):
        assert secrets.find_secrets(text) == []
    assert time.monotonic() - begin < 60
