"""Exact de-duplication: every text gets one integer name, equal texts the same one."""

from __future__ import annotations

from itertools import count
from math import ceil, log2
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored, without
from changeflow.plans.tables import table

BLOCK_BYTES = 4096

EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM documents),
g AS (SELECT folded, max(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY folded)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept,
       sha256(folded) AS text_sha256
FROM t JOIN g USING (folded)
"""


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; NULL as ''."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def _blocks(text: Column, each) -> Column:
    """``each`` of the text's fixed-size byte blocks, in order; the last may be shorter."""
    def cut(b: Column) -> Column:
        last = F.floor((F.greatest(F.octet_length(b), F.lit(1)) - 1) / BLOCK_BYTES).cast("int")
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: each(F.substring(b, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES))))
    return F.transform(F.array(text.cast("binary")), cut)[0]  # evaluates the text once


def _named(things: DataFrame, by: list[str]) -> DataFrame:
    """The distinct rows of ``things`` with a ``name`` each: their rank in sorted partitions."""
    return (things.distinct().sortWithinPartitions(*by)
            .withColumn("name", F.monotonically_increasing_id()))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z.

    Texts are cut into fixed-size blocks. The distinct blocks are sorted and numbered;
    then adjacent pairs of numbers are numbered in the same way, level by level, until one
    number stands for the whole text. Texts that need the same number of levels have the
    same number exactly if they are equal. Blocks travel once, for the first numbering; after
    it a 128-bit hash stands for a block, and the numbering proves that no two blocks share
    one (else it starts again with another seed).

    Returns one row per row of ``docs``: doc_id, keep_id (largest doc_id of the group),
    group_size, kept, text_sha256 and text_hash. NULL text counts as empty. Rows that repeat
    the kept doc_id are all kept; rows without doc_id are kept only in groups where none has
    one. An empty table gives an empty result; other columns are not read.
    """
    text = folded(docs["text"])
    for seed in count(0, 2):
        def key(b: Column, seed: int = seed) -> Column:
            return F.struct(F.xxhash64(F.lit(seed), b).alias("a"),
                            F.xxhash64(F.lit(seed + 1), b).alias("b"))

        blocks = docs.select(F.explode(_blocks(text, lambda b: b)).alias("block"))
        names = stored(_named(blocks, ["block"]).select(key(F.col("block")).alias("k"), "name")
                       .select("k.*", "name"), "block_names")
        if names.groupBy("a", "b").count().where("count > 1").isEmpty():
            break

    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.sha2(text, 256).alias("text_sha256"), _blocks(text, key).alias("blocks")), "block_rows")
    most = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    level = (rows.select("row", "doc_id", F.size("blocks").alias("n"), F.posexplode("blocks"))
             .select("row", "doc_id", "n", "pos", "col.*").join(names, ["a", "b"])
             .select("row", "doc_id", "n", "pos", "name"))
    whole = []
    for depth in range(ceil(log2(most)) + 1):
        if depth:
            pairs = (level.where("n > 1")
                     .groupBy("row", "doc_id", F.ceil(F.col("n") / 2).cast("int").alias("n"),
                              F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                     .agg(F.max(F.expr("IF(pos % 2 = 0, name, -1)")).alias("a"),
                          F.max(F.expr("IF(pos % 2 = 1, name, -1)")).alias("b")))
            names = _named(pairs.select("a", "b"), ["a", "b"])
            level = pairs.join(names, ["a", "b"]).select("row", "doc_id", "n", "pos", "name")
        level = stored(level, "block_level")
        whole.append(level.where("n = 1").select("row", "doc_id", F.lit(depth).alias("depth"), "name"))
    named = whole[0]
    for w in whole[1:]:
        named = named.unionAll(w)
    # Only texts with copies are listed. That table is broadcast if it is small enough; if not, the
    # join can deal the rows of one large group over several tasks.
    groups = stored(named.groupBy("depth", "name")
                    .agg(F.max("doc_id").alias("largest"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "text_copies")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return (named.join(groups, ["depth", "name"], "left")
            .select("row", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"))
            .join(rows, "row")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
                    "text_hash"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one document of each group of equal texts.

    The largest doc_id stays. Where several rows share it, or no row of the group has a
    doc_id, one of these rows stays.
    """
    found = stored(exact_duplicates(docs), "exact_duplicates")
    left = without(docs, found.where("NOT kept").select("doc_id", "text_hash"))
    tied = (found.where("kept").groupBy("text_sha256").count().where("count > 1")
            .select("text_sha256"))
    if tied.isEmpty():
        return left
    sha = F.sha2(folded(left["text"]), 256)
    repeated = left.join(tied, sha == tied["text_sha256"], "left_semi")
    return (left.join(tied, sha == tied["text_sha256"], "left_anti")
            .unionAll(repeated.withColumn("_folded", folded(repeated["text"]))
                      .dropDuplicates(["_folded"]).drop("_folded")))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_duplicates(table(spark, base_dir, "documents")).drop("text_hash")
