"""Adding a table to a running capture: its rows are read range by range while changes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import ntz_to_micros
from changeflow.operators.envelope import changes, image_columns
from changeflow.plans import duck
from changeflow.plans.state import SHIPMENT_COLUMNS_SQL
from changeflow.plans.tables import parsed, table
from changeflow.schemas import SHIPMENTS
from changeflow.session import run_dir
from changeflow.sinks.changelog import ChangeLog, latest_by

RANGE_IDS = 1_000
RANGES_AT_ONCE = 1_000
WRITES_A_PASS = 8
_PLACE = ["src_ms", "was_read", "ts_ms", "partition", "offset"]


def replica_table(spark: SparkSession, root: str) -> ChangeLog:
    """Each id's last change or read. A read comes after all changes committed before it."""
    return ChangeLog(spark, root, ["id"], latest_by(["id"], lambda: F.struct(*_PLACE)))


def incremental_snapshot_shipments(spark: SparkSession, base_dir: str, run_root: str | None = None,
                                   range_ids: int = RANGE_IDS,
                                   ranges_at_once: int | None = None) -> DataFrame:
    """The shipments table as of the latest extract, from range reads and the changes around them.

    Ranges of ``range_ids`` ids with even numbers are read from the earliest extract, odd ones from
    the latest. Changes committed between the two are applied while the odd ranges are still unread.
    A read range replaces what earlier changes left of it, rows that are gone included, and later
    changes win over it, so the replica is exact for any size of the ranges. ``ranges_at_once``
    ranges are one write; a run with the ``run_root`` of a stopped one goes on after its last write.
    Each write scans the extract, so their number must not grow with the ids: by default a write
    takes ``RANGES_AT_ONCE`` ranges or, where that is more, its share of ``WRITES_A_PASS`` writes.
    ``from_log`` tells whether a row comes from a change.
    """
    extract = table(spark, base_dir, "shipment_extract")
    read_ms = F.floor(ntz_to_micros("extracted_at") / 1000)
    first, last, low, high = extract.agg(F.min(read_ms), F.max(read_ms), F.min("id"), F.max("id")).first()
    starts, width = range(0), 0
    if low is not None:
        ranges = high // range_ids - low // range_ids + 1
        width = range_ids * (ranges_at_once or max(RANGES_AT_ONCE, -(-ranges // WRITES_A_PASS)))
        starts = range(low // width * width, high + 1, width)
    replica = replica_table(spark, f"{run_root or run_dir(spark, 'incremental_snapshot')}/replica")
    fields = [c for c in extract.columns if c not in ("extracted_at", "id")]
    even = F.pmod(F.col("id"), F.lit(2 * range_ids)) < range_ids

    def placed(rows: DataFrame, at, deleted: bool) -> DataFrame:
        null = F.lit(None)
        return rows.select("id", *fields, F.lit(False).alias("from_log"), F.lit(deleted).alias("deleted"),
                           F.lit(at).cast("bigint").alias("src_ms"), F.lit(True).alias("was_read"),
                           null.cast("bigint").alias("ts_ms"), null.cast("int").alias("partition"),
                           null.cast("bigint").alias("offset"))

    def read_ranges(batch: int, at: int, due, changed: DataFrame | None = None) -> int:
        for start in starts:
            here = due
            # Changed ids below or above all those of the extract belong to the first or last write.
            if start != starts[0]:
                here &= F.col("id") >= start
            if start != starts[-1]:
                here &= F.col("id") < start + width
            rows = extract.where((read_ms == at) & here)
            new = placed(rows, at, False)
            if changed is not None:
                new = new.unionByName(placed(changed.where(here & ~F.col("deleted"))
                                             .join(rows.select("id"), "id", "left_anti"), at, True))
            replica.append(batch, new)
            batch += 1
        return batch

    batch = read_ranges(0, first, even)
    cols = image_columns(F.col("after"), SHIPMENTS)
    log = changes(parsed(spark, base_dir, SHIPMENTS)).where(F.col("src_ms").between(
        F.lit(first) + 1, F.lit(last)))
    changed = replica.append(batch, replica.merge(log.select(
        "id", *[cols[c] for c in fields], F.lit(True).alias("from_log"), (F.col("op") == "d").alias("deleted"),
        "src_ms", F.lit(False).alias("was_read"), "ts_ms", "partition", "offset")))
    read_ranges(batch + 1, last, ~even, spark.read.parquet(changed))
    return replica.read().where(~F.col("deleted")).select("id", *fields, "from_log")


_BOUNDS_SQL = "SELECT min(extracted_at) AS a, max(extracted_at) AS e FROM shipment_extract"
INCREMENTAL_SNAPSHOT_SHIPMENTS_SQL = f"""
WITH t AS ({_BOUNDS_SQL}),
c AS (
  SELECT c.* FROM ({duck.changes('shipment_topic')}) c, t
  WHERE (id // 1000) % 2 = 0 AND src_ms > epoch_ms(t.a) AND src_ms <= epoch_ms(t.e)
  QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY src_ms DESC, ts_ms DESC, "partition" DESC, "offset" DESC) = 1)
SELECT s.* EXCLUDE (extracted_at), false AS from_log FROM shipment_extract s, t
WHERE s.extracted_at = CASE WHEN (s.id // 1000) % 2 = 0 THEN t.a ELSE t.e END
  AND s.id NOT IN (SELECT id FROM c)
UNION ALL
SELECT id, {", ".join(f"{e} AS {n}" for n, e in SHIPMENT_COLUMNS_SQL.items())}, true
FROM c WHERE op <> 'd'"""
