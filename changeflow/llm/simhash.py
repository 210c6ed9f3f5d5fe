"""Near-duplicate detection by 64-bit similarity fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored, text_hash, text_slices, without
from changeflow.llm.components import components
from changeflow.plans.tables import table
from changeflow.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_ONE_PER_SEGMENT = 0x5555555555555555
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The majority bit, in each of 64 places, of the hashes of the text's word shingles.

    Only A-Z are lower-cased and only ASCII white space parts words. A text with fewer
    words has one shingle, a text without words the fingerprint 0.
    """
    w = text.encode("utf-8", "surrogatepass").lower().split()
    if not w:
        return 0
    n = max(1, len(w) - words + 1)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, _HASHES_AT_ONCE):
        h = np.array([xxhash.xxh64_intdigest(b" ".join(w[i:i + words]), SEED)
                      for i in range(a, min(n, a + _HASHES_AT_ONCE))], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and the fingerprint (a signed long) of each row's whole text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"),
                 pa.array([fingerprint(t, words) for t in texts], pa.int64())],
                ["doc_id", "text_hash", "print"])

    rows = docs.select("doc_id", text_hash(docs).alias("text_hash"), "text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash bigint, print bigint")


def _bit(place: int) -> Column:
    return F.expr(f"shiftleft(1L, {place})")


def segment_counts(bits: Column) -> Column:
    """The number of ones in each two-bit segment, in that segment's place as 00, 01 or 11."""
    low = F.lit(_ONE_PER_SEGMENT)
    other = F.shiftrightunsigned(bits, 1)
    return (F.shiftleft(bits.bitwiseAND(other).bitwiseAND(low), 1)
            .bitwiseOR(bits.bitwiseOR(other).bitwiseAND(low)))


def _cells(counts: Column) -> Column:
    """The grid cells within Manhattan distance 1 of a vector of segment counts."""
    cells = [counts]
    for i in range(0, 64, 2):
        here = F.shiftrightunsigned(counts, i).bitwiseAND(F.lit(3))
        cells += [F.when(here != 3, counts.bitwiseXOR(_bit(i))),
                  F.when(here != 0, counts.bitwiseXOR(_bit(i + 1)))]
    return F.array(*cells)


def close_prints(prints: DataFrame) -> DataFrame:
    """Edges (u, v) that connect the distinct values of ``print`` within MAX_BITS of each other.

    A fingerprint is mapped to its 32 segments' bit counts, so that few others share its cells by chance. One differing bit moves one count
    by one, so the Manhattan distance of the counts never exceeds the number of differing bits,
    and vectors within distance 2 share a grid cell at distance 1 or less from both. Each
    fingerprint enters its at most 65 cells; only those that meet another one go on. These are
    verified exactly: two values differ in at most two bits if and only if they share a value
    that differs from each in at most one. At most 65 distinct values can meet there, so no
    group grows with the data and no pairs are written out.
    """
    cells = prints.select("print", F.explode(_cells(segment_counts(F.col("print")))).alias("cell"))
    cells = cells.where("cell IS NOT NULL")
    shared = (cells.groupBy("cell").agg(F.min("print").alias("a"), F.max("print").alias("b"))
              .where("a < b").select("cell"))
    near = cells.join(shared, "cell", "left_semi").select("print").distinct()
    flips = [F.col("print")] + [F.col("print").bitwiseXOR(_bit(i)) for i in range(64)]
    met = (near.select("print", F.explode(F.array(*flips)).alias("between"))
           .groupBy("between").agg(F.sort_array(F.collect_set("print")).alias("g"))
           .where("size(g) > 1"))
    return met.select(F.col("g")[0].alias("u"), F.explode(F.slice("g", 2, 64)).alias("v")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's fingerprint and the component of fingerprints that it is linked to.

    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id reachable
    over links of at most MAX_BITS differing bits) and text_hash. NULL text counts as empty;
    texts without words have fingerprint 0 and link like any other. Rows without doc_id take
    part but name a component only if no row in it has an id (then it is NULL). Repeated rows
    get equal results; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, words), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_prints(prints))
    named = stored(prints.join(roots, prints["print"] == roots["node"], "left")
                   .select("print", "first_id", F.coalesce("root", "print").alias("root")),
                   "print_roots")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(smallest, "root").select("print", "component_id")
    return rows.join(by_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id",
        "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one document of each component: that with the smallest doc_id.

    Rows that repeat this doc_id stay; rows without an id stay where no row of the component
    has one.
    """
    found = near_duplicates(docs)
    return without(docs, stored(found.where("NOT (doc_id <=> component_id)")
                                .select("doc_id", "text_hash").distinct(), "near_duplicates"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(table(spark, base_dir, "documents")).drop("text_hash")
