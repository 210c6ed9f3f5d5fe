"""Finds secrets in texts: known forms, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.common import text_hash, text_slices
from changeflow.plans.tables import table
from changeflow.session import ship_package

KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Line breaks may be escaped, as in JSON. Header lines name the cipher of an encrypted key; each
# is taken whole or not at all, so that a text can match in one way only.
ARMOUR = re.compile(r"-----BEGIN [A-Z ]*KEY-----((?>(?:\s|\\+[nr])*+[A-Za-z-]{1,80}+:[^\n\\]{0,400}+)*+)"
                    r"([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]*KEY-----")
ESCAPES = re.compile(r"\\+[nrt]?")
LINE = re.compile(r"(?!(?<=\\)[nr])[A-Za-z0-9+/_-]+")
WRAPPED = re.compile(r"(?!(?<=\\)[nr])[A-Za-z0-9+/_-]{16,}"
                     r"(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
MIN_ENCODED = 40  # base64 characters of a key
MAX_ENCODED = 1 << 17
MAX_FIELDS = 20   # of an OpenSSH key or certificate
LONG_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

INTEGER, BIT_STRING, OCTET_STRING, NULL, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x05, 0x06, 0x30
_SSH_MAGIC = b"openssh-key-v1\0"
_SSH_TYPES = (b"ssh-", b"ecdsa-", b"sk-")
_ENCODED_BEGIN = "LS0tLS1CRUdJTi"  # -----BEGIN in base64


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet, with or without padding and line breaks; b'' if it is none."""
    text = "".join(text.split()).rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if their lengths don't fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            n = size - 0x80
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out as a private or public key.

    These are: version and at least eight numbers (RSA), version and five numbers (DSA), version,
    algorithm and wrapped key, version and elliptic-curve secret, algorithm and encrypted key, and
    algorithm and bit string (public). A digest is laid out like an encrypted key, but its
    algorithm has NULL for parameters.
    """
    outer = der_items(data) if data[:1] == b"\x30" else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [t for t, _ in inner]

    def algorithm(k: int) -> bool:
        return (der_items(inner[k][1]) or [(0, b"")])[0][0] == OBJECT_ID

    def digest() -> bool:
        return [t for t, _ in der_items(inner[0][1])[1:]] == [NULL]

    return (len(tags) >= 9 and set(tags[:9]) == {INTEGER}
            or tags == [INTEGER] * 6 and inner[0][1] == b"\0"
            or tags[:3] == [INTEGER, SEQUENCE, OCTET_STRING] and algorithm(1)
            or tags[:2] == [INTEGER, OCTET_STRING] and inner[0][1] == b"\x01"
            or tags == [SEQUENCE, OCTET_STRING] and algorithm(0) and not digest()
            or tags == [SEQUENCE, BIT_STRING] and algorithm(0))


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH key: its length-prefixed fields fit and name a key type."""
    private = data.startswith(_SSH_MAGIC)
    at, fields = len(_SSH_MAGIC) if private else 0, []
    while at + 4 <= len(data) and len(fields) < 3:
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    return len(fields) >= 2 and (private or fields[0].startswith(_SSH_TYPES))


def _ssh_ends(data: bytes, start: int) -> Iterator[int]:
    """Where the OpenSSH key that begins at ``start`` may end: after a field, the key complete."""
    private = data.startswith(_SSH_MAGIC, start)
    at, fields = start + len(_SSH_MAGIC) * private, 0
    while at + 4 <= len(data) and fields < MAX_FIELDS:
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        fields += 1
        if at > len(data):
            return
        if private and fields == 3:
            at += 4  # the number of keys
        if fields >= (5 if private else 2):
            yield at


def _armoured_kind(m: re.Match) -> str | None:
    """The kind of the key between BEGIN and END, or None if there is none.

    A key encrypted as a whole has no structure left; its headers and whole cipher blocks count.
    """
    data = _decoded(ESCAPES.sub("", m[2]))
    if "ENCRYPTED" in m[1] and "DEK-Info:" in m[1]:
        return "der_key" if data and len(data) % 8 == 0 else None
    return "ssh_key" if is_ssh_key(data) else "der_key" if is_der_key(data) else None


class _Run:
    """Consecutive lines of base64, in which a key may begin at any line.

    They are decoded once for each of the four ways to begin, not once for each line.
    """

    def __init__(self, text: str, ends: list[int]):
        self.text, self.ends = text, ends
        self._data: dict[int, bytes] = {}
        self._files: dict[int, list[tuple[int, int, str]]] = {}

    def data(self, at: int) -> tuple[bytes, int]:
        """The decoded lines and where in them the character ``at`` begins."""
        first = at % 4
        if first not in self._data:
            rest = self.text[first:]
            self._data[first] = _decoded(rest[:len(rest) - (len(rest) % 4 == 1)])
        return self._data[first], (at - first) // 4 * 3

    def _keys_after(self, at: int) -> list[tuple[int, int, str]]:
        """Begin, end and kind of the keys between BEGIN and END in the decoded lines from ``at``."""
        data, start = self.data(at)
        if at % 4 not in self._files:
            self._files[at % 4] = [
                (*m.span(), kind) for m in ARMOUR.finditer(data.decode("latin-1"))
                if (kind := _armoured_kind(m))] if b"-----BEGIN " in data else []
        keys = self._files[at % 4]
        return keys[bisect_left(keys, (start,)):][:1] + keys[-1:] if keys and keys[-1][0] >= start else []

    def _ends_line(self, at: int, end: int) -> bool:
        ends = self.ends
        return (MIN_ENCODED <= end - at <= MAX_ENCODED
                and ends[bisect_left(ends, end, hi=len(ends) - 1)] == end)

    def key_from(self, at: int) -> tuple[int, str] | None:
        """Where the key ends whose base64 begins at ``at``, and its kind; None if there is none.

        A key ends where its own lengths say, which must be the end of a line. A file in base64
        that holds a key between BEGIN and END counts up to the line in which that key ends.
        """
        def characters(size: int) -> int:
            return at + -(-4 * size // 3)

        if len(self.text) - at < MIN_ENCODED:
            return None
        head = _decoded(self.text[at:at + 20])
        if head[:1] == b"\x30":
            n = max(0, head[1] - 0x80)
            end = characters(2 + n + (int.from_bytes(head[2:2 + n], "big") if n else head[1]))
            if n <= 4 and self._ends_line(at, end) and is_der_key(_decoded(self.text[at:end])):
                return end, "der_key"
        elif head.startswith(_SSH_MAGIC) or head[4:].startswith(_SSH_TYPES):
            data, start = self.data(at)
            for end in _ssh_ends(data, start):
                if self._ends_line(at, characters(end - start)):
                    return characters(end - start), "ssh_key"
            end = self.ends[bisect_left(self.ends, at + 1)]
            if end - at >= MIN_ENCODED and is_ssh_key(_decoded(self.text[at:end])):
                return end, "ssh_key"
        if at == 0 or self.text.startswith(_ENCODED_BEGIN, at):
            keys = self._keys_after(at)
            if keys:
                end = characters(keys[-1][1] - self.data(at)[1])
                return self.ends[bisect_left(self.ends, end)], keys[0][2]
        return None


def encoded_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the keys in base64, on one line or wrapped over several."""
    for m in WRAPPED.finditer(text):
        lines = [x.span() for x in LINE.finditer(text, *m.span())]
        ends = list(accumulate(b - a for a, b in lines))
        run, done = _Run("".join(text[a:b] for a, b in lines), ends), 0
        for (a, b), end_of_line in zip(lines, ends):
            at = end_of_line - (b - a)
            key = run.key_from(at) if at >= done else None
            if key:
                done, kind = key
                yield a, m.end() if done == ends[-1] else lines[bisect_left(ends, done)][1], kind


def is_signed_token(text: str) -> bool:
    """Whether the header and the claims of a dotted token are JSON objects, with an algorithm."""
    try:
        head, claims = (json.loads(_decoded(x)) for x in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(claims, dict) and "alg" in head


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets in a text, by start, then in the order of KINDS."""
    found = {(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8}
    found |= {(*m.span(), "access") for m in ACCESS.finditer(text)}
    found |= {(*m.span(), "hex") for m in HEX.finditer(text)}
    found |= {(*m.span(), "signed_token") for m in SIGNED.finditer(text) if is_signed_token(m[0])}
    armoured = [(*m.span(), kind) for m in ARMOUR.finditer(text) if (kind := _armoured_kind(m))]
    begins = [a for a, _, _ in armoured]

    def inside(at: int) -> bool:
        i = bisect_right(begins, at)
        return i > 0 and at < armoured[i - 1][1]

    found |= {*armoured, *(key for key in encoded_keys(text) if not inside(key[0]))}
    for m in LONG_HEX.finditer(text):
        if len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            found.add((*m.span(), "der_key"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """The secrets in every row's whole text.

    Assignments, access keys and long hexadecimal runs count by their form alone. Base64 and
    hexadecimal candidates are decoded and count only if they parse as a key, its nested lengths
    included, or as a signed token. Base64 may be wrapped over lines, with real or escaped line
    breaks, and may hold a whole file with a key between BEGIN and END. Returns doc_id, text_hash
    and secrets, an array of start, end (code points, end exclusive), kind and the secret's text.
    NULL and empty texts have an empty array; repeated rows get equal results; an empty table gives
    an empty result.
    """
    ship_package(docs.sparkSession)
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                      ("secret", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"),
                 pa.array([[{"start": a, "end": b, "kind": k, "secret": t[a:b]}
                            for a, b, k in find_secrets(t)] for t in texts], pa.list_(item))],
                ["doc_id", "text_hash", "secrets"])

    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash bigint, "
                           "secrets array<struct<start: bigint, end: bigint, kind: string, "
                           "secret: string>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts, all spans, and a digest of those found by form alone."""
    found = secret_spans(table(spark, base_dir, "documents"))
    return found.selectExpr(
        "doc_id", *[f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}"
                    for k in KINDS[:3]],
        "sha2(array_join(transform(filter(secrets, s -> s.kind IN ('assign', 'access', 'hex')), "
        "s -> concat_ws(':', s.kind, s.start, s.end)), ','), 256) AS base_sha256",
        "array_join(transform(secrets, s -> concat_ws(':', s.kind, s.start, s.end)), ',') AS spans")
