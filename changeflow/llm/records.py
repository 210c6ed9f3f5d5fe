"""Token sequences as length-delimited binary records with a separate offset index.

A record is: payload length (8 bytes), masked CRC-32C of these 8 bytes (4), payload, masked
CRC-32C of the payload (4), all little-endian; this is the framing that common training
readers expect. The payload is: bytes per id (1), whether the document has an id (1), the
document's id (8), token ids.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.tokens import encoded, tokenizer_spec
from changeflow.plans.tables import table
from changeflow.session import run_dir, ship_package

END_ID = 2
LANE = 512                 # bytes checksummed side by side
READ_AT_ONCE = 16_000_000
_HEAD = struct.Struct("<BBq")
_POLYNOMIAL = 0x82F63B78   # CRC-32C, reflected
_MASK = 0xA282EAD8


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of each byte, and what LANE zero bytes make of each byte of a checksum."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> 1) ^ (np.uint32(_POLYNOMIAL) * (byte & 1))
    skip = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for _ in range(LANE):
        skip = byte[skip & 255] ^ (skip >> 8)
    return byte, skip


def checksums(blobs: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each blob of at least four bytes.

    Blobs are cut into lanes that numpy runs through side by side. The first lane is filled up
    with zeros in front, which do not change a checksum that starts from zero; the usual start
    with all ones is the same as inverting the first four bytes.
    """
    byte, skip = _tables()
    sizes = np.array([len(b) for b in blobs])
    lanes = -(-sizes // LANE)
    ends = np.cumsum(lanes)
    flat = np.zeros(int(lanes.sum()) * LANE, np.uint8)
    for b, n, end in zip(blobs, sizes.tolist(), (ends * LANE).tolist()):
        flat[end - n:end] = np.frombuffer(b, np.uint8)
        flat[end - n:end - n + 4] ^= 255
    crc = np.zeros(len(flat) // LANE, np.uint32)
    for column in np.ascontiguousarray(flat.reshape(-1, LANE).T):
        crc = byte[(crc ^ column) & 255] ^ (crc >> 8)
    out = np.zeros(len(blobs), np.uint32)
    for k in range(int(lanes.max(initial=0))):
        on = np.flatnonzero(lanes > k)
        c = out[on]
        out[on] = (skip[0][c & 255] ^ skip[1][(c >> 8) & 255] ^ skip[2][(c >> 16) & 255]
                   ^ skip[3][c >> 24] ^ crc[(ends - lanes)[on] + k])
    out ^= np.uint32(0xFFFFFFFF)
    return ((out >> 15) | (out << 17)) + np.uint32(_MASK)


def _payload(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return _HEAD.pack(width, doc_id is not None, doc_id or 0) + ids.astype(f"<u{width}").tobytes()


def _document(payload: bytes) -> tuple[int | None, np.ndarray]:
    width, known, doc_id = _HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEAD.size).astype("<u4")
    return doc_id if known else None, ids


def _frames(payloads: list[bytes]) -> list[bytes]:
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    return [h + struct.pack("<I", a) + p + struct.pack("<I", b) for h, a, p, b in
            zip(heads, checksums(heads).tolist(), payloads, checksums(payloads).tolist())]


def write_records(docs: DataFrame, path: str, end_id: int = END_ID,
                  tokenizer: str | None = None) -> DataFrame:
    """Encodes the texts and writes them as record files in ascending doc_id order.

    ``path`` is a new folder in storage that all executors reach. Tasks write ``path/records``;
    the index, ``path/index``, has one row per record (file_no, file, record, offset, size,
    n_tokens). Spark commits the index rows of one attempt per task, so files of lost or
    repeated attempts are never read. Returns the index. NULL text counts as empty: just
    ``end_id``. Rows without doc_id come first, repeated rows one after another.
    """
    ship_package(docs.sparkSession)
    spec = tokenizer_spec(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, record, at = TaskContext.get().partitionId(), 0, 0
        store, folder = fs.FileSystem.from_uri(path)
        name = f"records/part-{number:06d}-{uuid.uuid4().hex}.records"
        out = None
        for part, ids in encoded(batches, spec):
            if out is None:
                store.create_dir(f"{folder}/records")
                out = store.open_output_stream(f"{folder}/{name}")
            frames = _frames([_payload(d, np.append(x, np.uint32(end_id)))
                              for d, x in zip(part.column("doc_id").to_pylist(), ids)])
            out.write(b"".join(frames))
            sizes = np.array([len(f) for f in frames])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(ids), pa.int64()), pa.array([name] * len(ids)),
                 pa.array(np.arange(record, record + len(ids))),
                 pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([len(x) + 1 for x in ids], pa.int64())],
                ["file_no", "file", "record", "offset", "size", "n_tokens"])
            record, at = record + len(ids), at + int(sizes.sum())
        if out is not None:
            out.close()

    index = (docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
             .mapInArrow(run, "file_no bigint, file string, record bigint, offset bigint, "
                              "size bigint, n_tokens bigint"))
    index.write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The offset index, with ``start``: the number of tokens in all records before."""
    index = spark.read.parquet(f"{path}/index")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))  # one row per file
             .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    here = Window.partitionBy("file_no").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    return (index.withColumn("here", F.coalesce(F.sum("n_tokens").over(here), F.lit(0)))
            .join(files, "file_no").withColumn("start", F.col("first") + F.col("here"))
            .drop("first", "here"))


def _payloads(store: fs.FileSystem, folder: str, rows: list[dict]) -> Iterator[bytes]:
    """The payloads of the index rows, checked; neighbouring records are read together."""
    run: list[dict] = []
    for row in [*rows, None]:
        if run and (row is None or row["file"] != run[0]["file"]
                    or row["offset"] != run[-1]["offset"] + run[-1]["size"]
                    or row["offset"] - run[0]["offset"] > READ_AT_ONCE):
            with store.open_input_file(f"{folder}/{run[0]['file']}") as f:
                f.seek(run[0]["offset"])
                data = f.read(run[-1]["offset"] + run[-1]["size"] - run[0]["offset"])
            at = np.cumsum([0, *(r["size"] for r in run)]).tolist()
            frames = [data[a:b] for a, b in zip(at, at[1:])]
            heads, payloads = [x[:8] for x in frames], [x[12:-4] for x in frames]
            found = [(struct.unpack("<I", x[8:12])[0], struct.unpack("<I", x[-4:])[0]) for x in frames]
            if found != list(zip(checksums(heads).tolist(), checksums(payloads).tolist())) or any(
                    struct.unpack("<Q", h)[0] != len(p) for h, p in zip(heads, payloads)):
                raise ValueError(f"damaged record in {run[0]['file']}")
            yield from payloads
            run = []
        run.append(row)


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` lists, in its order, read by their offsets.

    Any selection or order of index rows will do, such as a shuffled one. Returns doc_id,
    start, n_tokens and ids (unsigned 32-bit little-endian); a damaged record is an error.
    """
    ship_package(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                rows = batch.slice(k, 1000).to_pylist()
                docs, ids = zip(*map(_document, _payloads(store, folder, rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array([r["start"] for r in rows], pa.int64()),
                     pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (index.select("file", "offset", "size", "start")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def document_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token records and reads them back: place and checksum of each."""
    path = run_dir(spark, "token_records")
    index = write_records(table(spark, base_dir, "documents"), path)
    return read_records(index, path).select("doc_id", "start", "n_tokens",
                                            F.crc32("ids").alias("ids_crc32"))
