"""Web archives in ZIP packages: written once, then read record by record without extraction.

A package holds one WARC file, ``archive/data.warc.gz``, and an index of its records,
``indexes/index.cdxj``. Both are stored uncompressed in the package (each record is compressed
by itself), so a record is a byte range of the package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored, text_slices
from changeflow.plans.tables import table
from changeflow.session import run_dir, ship_package

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
MIN_REVISIT_BYTES = 0
CAPTURE_DATE = "1970-01-01T00:00:00Z"  # the pages carry no capture time

_END = struct.Struct("<4s4H2LH")             # end of central directory
_END64_PLACE = struct.Struct("<4sLQL")       # where the ZIP64 end record is
_END64 = struct.Struct("<4sQ2H2L4Q")         # ZIP64 end of central directory
_ENTRY = struct.Struct("<4s6H3L5H2L")        # central directory entry
_LOCAL = struct.Struct("<4s5H3L2H")          # local file header


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that leaves the payload out."""
    revisit = refers_to is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    own = uuid.uuid4().urn if page_id is None else f"urn:page:{page_id}"
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{own}>",
            "WARC-Date": CAPTURE_DATE, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def with_first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, html and refers_to: for a copy, the largest page_id with the same payload.

    Payloads with copies are listed in a table first. The pages then need no shuffle if that is small
    enough to broadcast; if not, the join can deal one payload's pages over several tasks.
    """
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"))
    same = (pages.select("page_id", F.sha2(html, 256).alias("sha"), F.octet_length(html).alias("n"))
            .where(F.col("n") >= min_bytes).groupBy("sha")
            .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
            .where("copies > 1").select("sha", "response"))
    same = stored(same, "page_copies")
    return (rows.join(same, F.sha2(rows["html"], 256) == same["sha"], "left")
            .withColumn("refers_to", F.expr("IF(page_id <=> response, NULL, response)"))
            .select("page_id", "url", "html", "refers_to"))


def write_packages(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes every page as a WARC record, one package per task, below the new folder ``path``.

    Of pages with equal payloads of ``min_bytes`` or more, that with the largest page_id becomes
    a response; the others revisit it. Pages without page_id revisit a page that has one, or are
    responses. NULL html counts as empty. ``path`` must be in storage that all executors reach.
    Returns one row per package (file, records) of the tasks that counted.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name = f"packages/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.wacz"
        slices = text_slices(batches, "html")
        first = next(slices, None)
        if first is None:
            return
        store.create_dir(f"{folder}/packages")
        index, at = [], 0
        with store.open_output_stream(f"{folder}/{name}") as out, \
                zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                for part, texts in (x for some in ([first], slices) for x in some):
                    for page, url, refers, html in zip(*(part.column(c).to_pylist() for c in (
                            "page_id", "url", "refers_to")), texts):
                        data = gzip.compress(warc_record(page, url, html.encode("utf-8", "replace"),
                                                         refers), 1, mtime=0)
                        warc.write(data)
                        index.append(json.dumps({"page_id": page, "offset": at, "length": len(data)}))
                        at += len(data)
            package.writestr(INDEX_MEMBER, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(index)])],
                                         ["file", "records"])

    packages = with_first_copies(pages, min_bytes).mapInArrow(run, "file string, records bigint")
    packages.write.parquet(f"{path}/packages_written")
    return pages.sparkSession.read.parquet(f"{path}/packages_written")


def _at(f: pa.NativeFile, offset: int, size: int) -> bytes:
    f.seek(offset)
    return f.read(size)


def directory(f: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Each stored member's (first byte, size) in a ZIP file, from its central directory.

    Reads the end of the file for the directory's place, in the ZIP64 end record if there is
    one, then the directory with the 64-bit values in its extra fields.
    """
    size = f.size()
    tail_at = max(0, size - _END.size - 0xFFFF)
    tail = _at(f, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    *_, length, start, _ = _END.unpack_from(tail, end)
    place = tail_at + end - _END64_PLACE.size
    if place >= 0:
        mark, _, end64, _ = _END64_PLACE.unpack(_at(f, place, _END64_PLACE.size))
        if mark == b"PK\x06\x07":
            *_, length, start = _END64.unpack(_at(f, end64, _END64.size))
    entries, at, members = _at(f, start, length), 0, {}
    while at < len(entries):
        (_, _, _, _, method, _, _, _, packed, plain, n_name, n_extra, n_note, *_,
         local) = _ENTRY.unpack_from(entries, at)
        name = entries[at + _ENTRY.size:at + _ENTRY.size + n_name].decode()
        extra = entries[at + _ENTRY.size + n_name:at + _ENTRY.size + n_name + n_extra]
        wide = iter(_zip64_values(extra))
        plain, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, local))
        if method == zipfile.ZIP_STORED:
            *_, local_name, local_extra = _LOCAL.unpack(_at(f, local, _LOCAL.size))
            members[name] = (local + _LOCAL.size + local_name + local_extra, packed)
        at += _ENTRY.size + n_name + n_extra + n_note
    return members


def _zip64_values(extra: bytes) -> list[int]:
    """The 64-bit values of the extra field with number 1."""
    at = 0
    while at + 4 <= len(extra):
        number, size = struct.unpack_from("<2H", extra, at)
        if number == 1:
            return list(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return []


def record_index(packages: DataFrame, path: str) -> DataFrame:
    """One row per record (file, offset, length), from the index member of each package."""
    ship_package(packages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for name in (x for b in batches for x in b.column("file").to_pylist()):
            with store.open_input_file(f"{folder}/{name}") as f:
                members = directory(f)
                rows = [json.loads(x) for x in _at(f, *members[INDEX_MEMBER]).splitlines()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(rows), pa.string()),
                 pa.array([r["offset"] + members[WARC_MEMBER][0] for r in rows], pa.int64()),
                 pa.array([r["length"] for r in rows], pa.int64())], ["file", "offset", "length"])

    return packages.select("file").mapInArrow(run, "file string, offset bigint, length bigint")


def read_packages(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` lists, read by byte range.

    Returns page_id, url, record_type, payload_bytes and payload_digest (of the full payload,
    also where a revisit leaves it out), refers_to and payload.
    """
    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                yield _records(store, folder, batch.slice(k, 500).to_pylist())

    return (index.select("file", "offset", "length")
            .mapInArrow(run, "page_id bigint, url string, record_type string, payload_bytes bigint, "
                             "payload_digest string, refers_to bigint, payload binary"))


def _records(store: fs.FileSystem, folder: str, rows: list[dict]) -> pa.RecordBatch:
    out, file, name = [], None, None
    for row in rows:
        if row["file"] != name:
            if file:
                file.close()
            name = row["file"]
            file = store.open_input_file(f"{folder}/{name}")
        warc, http, payload = parse_record(zlib.decompress(_at(file, row["offset"], row["length"]), 31))
        page, refers = (x.strip("<>").removeprefix("urn:page:") if x else None
                        for x in (warc["WARC-Record-ID"], warc.get("WARC-Refers-To")))
        revisit = warc["WARC-Type"] == "revisit"
        out.append((None if page.startswith("urn:uuid:") else int(page), warc.get("WARC-Target-URI"),
                    warc["WARC-Type"], int(http["Content-Length"]),
                    warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(refers) if refers else None,
                    None if revisit else payload))
    if file:
        file.close()
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[c] for r in out], kind) for c, kind in enumerate(kinds)],
        ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages in packages and reads them back: type, size and digest of each record."""
    path = run_dir(spark, "page_archives")
    packages = write_packages(table(spark, base_dir, "pages"), path)
    return read_packages(record_index(packages, path), path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
