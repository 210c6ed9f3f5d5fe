"""Topic readers.

A topic is read as rows of ``(topic, partition, offset, timestamp, key, value)``.
Offline, a topic is a folder of Parquet (or JSON lines) files with those
columns; with the Kafka connector on the class path, the same reader takes a
broker address instead. Both give batch or streaming DataFrames, so every job
can run once over a dump or continuously over the live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import TOPIC_SCHEMA


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_topic(spark: SparkSession, path: str, streaming: bool = False,
               fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a file-backed topic (a Parquet file or a folder of them).

    As a stream, new files appearing in the folder are new messages; the
    streaming checkpoint records which files were consumed. A single file is
    streamed from its folder with a file-name filter.
    """
    if streaming:
        reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if not _is_dir(spark, path):
            folder, name = path.rstrip("/").rsplit("/", 1)
            return reader.option("pathGlobFilter", name).load(folder)
        return reader.load(path)
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).load(path)


def read_kafka_topic(spark: SparkSession, bootstrap: str, topic: str, streaming: bool = True,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Read a Kafka topic from its earliest message (needs the Kafka connector).

    Keys and values arrive as bytes and are cast to text; each consumer keeps its
    own position through the streaming checkpoint, not through a group id.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a redelivered copy counts once.

    Rows sharing (topic, partition, offset) are whole copies of one message,
    so a distinct over the (preferably already narrowed) columns removes them
    with a map-side-combined hash aggregate.
    """
    return messages.distinct()
