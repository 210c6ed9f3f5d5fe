"""Loading the captured tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators.envelope import parse_envelopes
from changeflow.schemas import ORDERS, PRODUCTS, SHIPMENTS, TableSpec
from changeflow.session import table_path
from changeflow.sources.topics import read_kafka_topic, read_topic

TOPIC_TABLES = {"orders": "order_topic", "shipments": "shipment_topic",
                "products": "product_topic"}
SPEC_BY_TOPIC_TABLE = {"order_topic": ORDERS, "shipment_topic": SHIPMENTS,
                       "product_topic": PRODUCTS}


KAFKA_SCHEME = "kafka://"


def topic(spark: SparkSession, base_dir: str, spec: TableSpec, streaming: bool = False,
          max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw messages of ``spec``'s topic.

    ``base_dir`` is a folder of topic dumps, or ``kafka://host:port[,host:port]``
    to read the live topics (by their connector names) from a Kafka cluster.
    """
    if base_dir.startswith(KAFKA_SCHEME):
        return read_kafka_topic(spark, base_dir[len(KAFKA_SCHEME):], spec.topic,
                                streaming=streaming)
    return read_topic(spark, table_path(base_dir, TOPIC_TABLES[spec.name]), streaming=streaming,
                      max_files_per_trigger=max_files_per_trigger)


def parsed(spark: SparkSession, base_dir: str, spec: TableSpec, streaming: bool = False,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of ``spec``'s topic with their parsed payload.

    ``max_files_per_trigger`` bounds a stream's micro-batches (file topics).
    """
    return parse_envelopes(topic(spark, base_dir, spec, streaming, max_files_per_trigger), spec)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Any other table of the folder (extracts, submissions)."""
    return spark.read.parquet(table_path(base_dir, name))
