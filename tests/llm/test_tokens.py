"""Token ids, token records, packed sequences and length tables against plain encoding."""

from __future__ import annotations

import json
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from changeflow.llm import packing, records, token_counts, tokens
from tests.llm.rows import documents

TEXTS = ["", " ", "one", "one two, three.", " lead", "trail ", "a  b", "a   b  \n c", "x\n y", "x \ny",
         "tab\t z", "¿Qué ñandú?  ", "it's we'll 's", "日本語 テキスト", "a  b  c", "\n\n \n",
         "<|endoftext|> plain", "a b<|endoftext|> c", "a  <|endoftext|>  c <|endoftext|>", "<|endoftext|>",
         "word " * 50, "12 345 6,7", "a\x1c b"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_str(tokens.tokenizer_spec())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_give_the_tokenizers_ids(plain, monkeypatch):
    encoder = tokens.Encoder(tokens.tokenizer_spec())
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(TEXTS)] == [plain(t) for t in TEXTS]
    monkeypatch.setattr(tokens, "LONG_TEXT", 7)
    monkeypatch.setattr(tokens, "WORDS_KEPT", 3)
    long = " ".join(TEXTS) * 2
    assert encoder.encode([long, ""])[0].tolist() == plain(long)


def test_added_tokens_have_their_own_id(plain):
    spec = json.loads(tokens.tokenizer_spec())
    end, = spec["added_tokens"]
    text = f"a b{end['content']} c"
    ids, = tokens.Encoder(json.dumps(spec)).encode([text])
    assert ids.tolist() == plain("a b") + [end["id"]] + plain(" c")
    for change in ({"rstrip": True}, {"lstrip": True}, {"content": "b c"}, {"content": " b"}):
        spec["added_tokens"] = [end | change]
        spec["model"]["vocab"] = {k: v for k, v in spec["model"]["vocab"].items() if v != end["id"]}
        own = Tokenizer.from_str(json.dumps(spec))
        texts = [text, "a b c", "b c", f"a {end['content']} c", "a b", "c d"]
        assert [x.tolist() for x in tokens.Encoder(json.dumps(spec)).encode(texts)] == [
            own.encode(t, add_special_tokens=False).ids for t in texts], change


def test_checksum_of_the_standard_example():
    crc = 0xE3069283  # CRC-32C of these nine digits
    mask = (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    assert records.checksums([b"123456789"]).tolist() == [mask]
    blob = np.random.default_rng(1).bytes(5000)
    table = records._tables()[0].tolist()
    plain_crc = 0xFFFFFFFF
    for b in blob:
        plain_crc = table[(plain_crc ^ b) & 255] ^ (plain_crc >> 8)
    plain_crc ^= 0xFFFFFFFF
    mask = (((plain_crc >> 15) | (plain_crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF
    assert records.checksums([b"123456789", blob])[1] == mask


def test_records_round_trip_in_id_order(spark, tmp_root, plain):
    rows = [(i * 7 % 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (50, None), (3, TEXTS[9])]
    path = f"{tmp_root}/records"
    index = records.write_records(documents(spark, rows), path)
    read = records.read_records(index.orderBy("n_tokens"), path).collect()
    got = sorted((r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read)
    assert sorted((repr(d), ids) for _, d, ids in got) == sorted(
        (repr(d), plain(t) + [records.END_ID]) for d, t in rows)
    at = 0
    for start, _, ids in got:
        assert start == at
        at += len(ids)
    known = [d for _, d, _ in got if d is not None]
    assert got[0][1] is None and known == sorted(known)


def test_damaged_record_is_an_error(spark, tmp_root):
    path = f"{tmp_root}/damaged"
    index = records.write_records(documents(spark, [(1, "some words")]), path)
    file = f"{path}/{index.first()['file']}"
    data = bytearray(open(file, "rb").read())
    data[-6] ^= 1
    open(file, "wb").write(data)
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index, path).collect()


def test_empty_table_gives_no_records(spark, tmp_root):
    path = f"{tmp_root}/no-records"
    assert records.read_records(records.write_records(documents(spark, []), path), path).count() == 0


@pytest.mark.parametrize("sizes", [[], [1], [2048], [5000, 3], [700] * 40 + [1348] * 9 + [2047, 1]])
def test_packing_places_every_token_once(sizes):
    check_sequences(sizes, packing.pack(sizes))


def test_packing_random_sizes_needs_few_cuts():
    sizes = np.random.default_rng(3).lognormal(6, 1, 3000).astype(int).tolist()
    sequences = packing.pack(sizes)
    check_sequences(sizes, sequences)
    needed = sum(-(-n // packing.WINDOW) for n in sizes)
    assert sum(map(len, sequences)) < 1.15 * needed


def check_sequences(sizes, sequences):
    held = defaultdict(list)
    for s in sequences:
        total = sum(n for _, _, n in s)
        assert total == packing.WINDOW or total < packing.WINDOW and total & (total - 1) == 0
        for i, start, n in s:
            held[i].append((start, n))
    for i, n in enumerate(sizes):
        at = 0
        for start, length in sorted(held[i]):
            assert start == at and length > 0
            at += length
        assert at == n


def test_least_squares_meets_a_histogram_that_combinations_can_fill():
    counts = np.zeros(2049, int)
    counts[[500, 1548, 1024]] = [6, 6, 4]
    combos = packing.combinations(counts, 2048)
    used = np.zeros(2049)
    for c, n in zip(combos, packing.repeat_counts(combos, counts)):
        for x in c:
            used[x] += n
    assert np.allclose(used, counts, atol=0.3)


def test_packed_sequences_hold_the_texts(spark, plain):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(90, "long text " * 3000), (91, None), (None, "x")]
    pieces = packing.packed_sequences(documents(spark, rows)).collect()
    text = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(p["ids"]) == 4 * p["length"]
        text[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert text == {d: plain(t) + [packing.END_ID] for d, t in rows}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for s in sequences.values():
        at = 0
        for offset, length in sorted(s):
            assert offset == at
            at += length
    assert packing.packed_sequences(documents(spark, [])).count() == 0


def test_many_small_partitions_leave_few_short_sequences(spark):
    rows = [(i, "some words " * (20 + 7 * i % 90)) for i in range(400)]
    docs = documents(spark, rows).repartition(40)
    pieces = packing.packed_sequences(docs).collect()
    sizes = defaultdict(int)
    for p in pieces:
        sizes[p["sequence_id"]] += p["length"]
    assert sum(n < packing.WINDOW for n in sizes.values()) <= 11
    assert max(sizes.values()) == packing.WINDOW
    held = defaultdict(int)
    for p in pieces:
        held[p["doc_id"], p["doc_tokens"]] += p["length"]
    assert len(held) == 400 and all(n == total for (_, total), n in held.items())


def test_length_table_answers_every_limit(spark):
    lengths = np.random.default_rng(5).integers(0, 9000, 400).tolist() + [7, 7, 30_000]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)] + [(-1, None)],
                               "doc_id long, n_tokens long")
    rows = token_counts.length_table(df).collect()
    assert {r["context_limit"] for r in rows} == set(lengths)
    for r in rows:
        limit = r["context_limit"]
        within = [n for n in lengths if n <= limit]
        assert (r["n_docs"], r["docs_within"], r["tokens_within"], r["docs_longer"]) == (
            lengths.count(limit), len(within), sum(within), len(lengths) - len(within))
        assert r["truncated_total"] == sum(min(n, limit) for n in lengths)
        assert r["quantile"] == pytest.approx(len(within) / len(lengths))
        assert r["total_tokens"] == sum(lengths)
    assert token_counts.length_table(df.where("false")).count() == 0


def test_token_lengths_of_whole_texts(spark, plain):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None])]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_lengths(documents(spark, rows)).collect()}
    assert got == {d: len(plain(t)) for d, t in rows}


def test_piece_checksums_cover_the_ids():
    ids = np.array([1, 2, 70_000], "<u4")
    assert zlib.crc32(ids.tobytes()) == zlib.crc32(b"\1\0\0\0\2\0\0\0p\x11\1\0")
