"""Finds benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import stored, text_hash, without
from changeflow.plans.tables import table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# A Thai, Lao, Burmese, Khmer, Chinese or Japanese character with its marks.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF"
            r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]\p{M}*")


def _of_words(text: Column, make) -> Column:
    """``make`` of the text's words: runs of letters, marks and digits, in lower case.

    In scripts written without spaces, each character is a word.
    """
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    words = F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(F.array(words), make)[0]  # splits the text once


def _runs(words: Column, length: int, each) -> Column:
    """``each`` of the runs of ``length`` words; NULL if there are fewer words."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))),
        lambda i: each(F.slice(words, i, length))))


def _shingles(text: Column, each, lengths: list[int]) -> Column:
    """``each`` of the text's runs of as many words as ``lengths`` says; NULL or empty if none."""
    def runs(w: Column) -> Column:
        if len(lengths) == 1:
            return _runs(w, lengths[0], each)
        return F.flatten(F.filter(F.array(*[_runs(w, n, each) for n in lengths]), F.isnotnull))
    return _of_words(text, runs)


def _item_shingles(text: Column) -> Column:
    """The item's runs of five words; all its words as one run if it has fewer."""
    return _of_words(text, lambda w: F.coalesce(
        _runs(w, SHINGLE_WORDS, _spelled), F.when(F.size(w) > 0, F.array(_spelled(w)))))


def _spelled(run: Column) -> Column:
    return F.array_join(run, " ")


def item_shingles(items: DataFrame) -> DataFrame:
    """The distinct shingles of each benchmark item, in MinHash order (``place`` from 1).

    ``needed`` is the number of shingles that a document must share, and ``band`` the item's
    size band: the power of two below its number of shingles.
    """
    found = (items.where("text IS NOT NULL").select("item_id", text_hash(items).alias("item_hash"),
                                                    "text").distinct()
             .select("item_id", "item_hash",
                     F.array_distinct(_item_shingles(F.col("text"))).alias("runs"))
             .where("size(runs) > 0"))
    hashed = F.array_sort(F.transform("runs", lambda r: F.struct(
        F.xxhash64(F.split(r, " ")).alias("hash"), r.alias("shingle"))))
    return (found.select("item_id", "item_hash", F.size("runs").alias("item_shingles"),
                         F.posexplode(hashed))
            .select("item_id", "item_hash", "item_shingles", (F.col("pos") + 1).alias("place"),
                    F.ceil(F.col("item_shingles") * MIN_CONTAINMENT - 1e-9).cast("int")
                    .alias("needed"),
                    F.floor(F.log2("item_shingles")).cast("int").alias("band"), "col.*"))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item of which it contains 0.8 or more.

    Containment is the share of the item's distinct five-word shingles that occur anywhere in
    the document. A document's similarity to a short item shrinks with its length, so items are
    searched by size: of an item with n shingles, m of which are needed, the n - m + 1 with the
    smallest hashes form its MinHash sketch. A document that holds none of these lacks too many
    shingles, so looking for the sketches misses nothing; documents too short for a size band
    are passed over. The few documents found are read again and compared exactly, by the
    shingles' text. Spark broadcasts the sketches if they are small and else joins by hash.

    An item of fewer than five words is one shingle of that length, so every document in which
    its words follow each other contains it; leave out items that are too common to search.

    Returns doc_id, item_id, shared_shingles, item_shingles, containment and text_hash. Texts
    that are NULL or without words contain nothing and are contained in nothing. Repeated
    rows give one pair. Rows without an id take part under the id NULL, told apart by text.
    """
    shingles = stored(item_shingles(items), "item_shingles")
    words = F.size(F.split("shingle", " "))
    short = shingles.where(words < SHINGLE_WORDS).select(words).distinct().collect()
    lengths = [SHINGLE_WORDS, *sorted(n for n, in short)]
    sketches = (shingles.where("place <= item_shingles - needed + 1")
                .groupBy("hash").agg(F.min(F.expr("shiftleft(1, band) * 0.8D")).alias("least_size")))
    hashes = docs.where("text IS NOT NULL").select(
        "doc_id", text_hash(docs).alias("text_hash"),
        _shingles(docs["text"], F.xxhash64, lengths).alias("hashes")).where("size(hashes) > 0")
    hits = (hashes.select("doc_id", "text_hash", F.size("hashes").alias("size"),
                          F.explode("hashes").alias("hash"))
            .join(sketches, "hash").where("size >= least_size")
            .select("doc_id", "text_hash").distinct())
    hits = stored(hits, "sketch_hits")
    again = docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"])
                      & (text_hash(docs) == hits["text_hash"]), "left_semi")
    runs = (again.select("doc_id", text_hash(again).alias("text_hash"), "text")
            .dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", F.explode(F.array_distinct(
                _shingles(F.col("text"), _spelled, lengths))).alias("shingle")))
    return (runs.join(shingles, "shingle")
            .groupBy("doc_id", "text_hash", "item_id", "item_hash", "item_shingles", "needed")
            .agg(F.count(F.lit(1)).alias("shared_shingles")).where("shared_shingles >= needed")
            .select("doc_id", "item_id", "shared_shingles", "item_shingles",
                    (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
                    "text_hash"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark item."""
    return without(docs, stored(contained_items(docs, items).select("doc_id", "text_hash")
                                .distinct(), "contaminated"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contained_items(table(spark, base_dir, "documents"),
                           table(spark, base_dir, "benchmark")).drop("text_hash")
