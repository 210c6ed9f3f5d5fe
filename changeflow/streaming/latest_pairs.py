"""Latest-value pairing of orders and shipments, continued from batch to batch.

Each order key has two slots: the latest order image and the latest shipment image. An arrival
overwrites its own slot and, if the other slot is filled, gives one pair. Slots never expire and
deletes do not clear them. Arrivals are ordered by capture time, orders before shipments, then by
partition and offset, however late a message is read.

All arrivals are kept. A micro-batch replays its keys from their first new arrival on; what came
before is reduced to the two slots. Pairs of earlier arrivals that a late message changes are
written again and replace the old ones. A hot key is replayed in time buckets by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import describe_pair
from changeflow.operators.sequence import running_last
from changeflow.session import materialize
from changeflow.sinks.changelog import ChangeLog, latest_by

ORDER_SIDE, SHIPMENT_SIDE = 0, 1
BUCKET_MS = 3_600_000
ARRIVAL = ["arrival_topic", "arrival_partition", "arrival_offset"]
_SIDES = ["order", "shipment"]


def pairs_table(spark: SparkSession, root: str) -> ChangeLog:
    """The pairs below ``root``, one for each emitting arrival: that written last."""
    return ChangeLog(spark, root, ARRIVAL, latest_by(ARRIVAL, lambda: F.col("batch")))


def latest_pairs_writer(spark: SparkSession, root: str, written: Callable[[str], None] | None = None):
    """A ``foreachBatch`` function that pairs arrivals and keeps arrivals and pairs below ``root``.

    Arrivals have topic, partition, offset, key, ts_ms, side and image. ``written`` gets the folder
    of each batch's pairs, in which ``line`` renders a pair as ``Joined: <order> with <shipment>``.
    A replayed batch reads the same earlier arrivals again and writes nothing twice.
    """
    arrivals = ChangeLog(spark, f"{root}/arrivals", ["key"])
    pairs = pairs_table(spark, f"{root}/pairs")
    order = F.struct("ts_ms", "side", "partition", "offset")

    def replayed(new: DataFrame, batch_id: int) -> DataFrame:
        first = new.groupBy("key").agg(F.min(order).alias("first"))
        old = arrivals.read(batch_id, new.select("key"))
        if old is None:
            return new
        old = old.join(first, "key").withColumn("fresh", F.lit(False))
        later = old.where(order > F.col("first")).drop("first").withColumn("slot", F.lit(False))
        slots = (old.where(order < F.col("first")).groupBy("key", "side")
                 .agg(F.max_by(F.struct(*[c for c in later.columns if c not in ("key", "side")
                                          and c != "slot"]), order).alias("s"))
                 .select("key", "side", "s.*", F.lit(True).alias("slot")))
        return new.unionByName(later).unionByName(slots)

    def write(batch: DataFrame, batch_id: int) -> None:
        columns = ["topic", "partition", "offset", "key", "ts_ms", "side", "image"]
        new = spark.read.parquet(arrivals.append(batch_id, batch.select(*columns))).select(
            *columns, F.lit(True).alias("fresh"), F.lit(False).alias("slot"))
        image = F.struct("image", "fresh")
        rows = materialize(replayed(new, batch_id).select("*", *[
            F.when(F.col("side") == n, image).alias(name) for n, name in enumerate(_SIDES)]))
        scanned = running_last(rows, ["key"], F.floor(F.col("ts_ms") / BUCKET_MS), order, _SIDES)
        # An earlier arrival's pair changes only if one of its images came with this batch.
        changed = F.col("order_latest.fresh") | F.col("shipment_latest.fresh")
        found = scanned.where(~F.col("slot") & changed).select(
            F.col("topic").alias("arrival_topic"), F.col("partition").alias("arrival_partition"),
            F.col("offset").alias("arrival_offset"), F.col("key").alias("order_key"),
            F.col("order_latest.image").alias("order_json"),
            F.col("shipment_latest.image").alias("shipment_json"))
        found = found.where("order_json IS NOT NULL AND shipment_json IS NOT NULL").select(
            "*", describe_pair("order_json", "shipment_json").alias("line"), F.lit(batch_id).alias("batch"))
        path = pairs.append(batch_id, found)
        if written:
            written(path)
    return write
