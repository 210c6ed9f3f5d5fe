"""Cleans a corpus and packs it into training sequences, stage by stage.

Each stage is a function of (spark, docs, folder of tables). Its result is written before the
next stage reads it, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.common import stored
from changeflow.llm.decontamination import drop_contaminated
from changeflow.llm.exact_dedup import drop_exact_duplicates
from changeflow.llm.language import drop_without_language
from changeflow.llm.packing import packed_sequences
from changeflow.llm.simhash import drop_near_duplicates
from changeflow.plans.tables import table

# The packing workers also hold what the earlier stages loaded, so they remember fewer words.
WORDS_KEPT = 250_000


def language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with words in some language."""
    return drop_without_language(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens in sequences of equal length."""
    return packed_sequences(docs, words_kept=WORDS_KEPT)


STAGES = [("language", language), ("exact_duplicates", exact_duplicates),
          ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("packing", packing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
