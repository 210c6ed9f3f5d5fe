"""Change capture from table snapshots, and change-event encoding.

Instead of reading a database log, changes are derived by comparing two
keyed snapshots of a table, grouped together by key (one shuffle): rows only
in the new snapshot are inserts, rows only in the old one deletes, rows whose
columns differ (NULL-safe, text exact) updates. The events are then encoded
as the capture connector's JSON envelopes, with a tombstone after each delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.columns import ntz_to_micros
from changeflow.schemas import TableSpec
from changeflow.session import run_dir


def change_op() -> Column:
    """The operation that turns ``before`` into ``after``; NULL if they are equal."""
    return (F.when(F.col("before").isNull(), F.lit("c"))
            .when(F.col("after").isNull(), F.lit("d"))
            .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))


def _classify(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return (pairs.select(*keys, change_op().alias("op"), "before", "after")
            .where(F.col("op").isNotNull()))


def capture_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Inserted, updated and deleted rows between two snapshots.

    Columns: the key columns, op ('c', 'u', 'd'), before and after (structs
    of every column, NULL where the row is absent). Identical rows give nothing.
    Both snapshots go through one grouping by key (a single shuffle).
    """
    row = F.struct(*old.columns)
    tagged = (old.select(*keys, row.alias("before"), F.lit(None).cast(row_type(old)).alias("after"))
              .unionByName(new.select(*keys, F.lit(None).cast(row_type(new)).alias("before"),
                                      F.struct(*new.columns).alias("after"))))
    pairs = tagged.groupBy(*keys).agg(F.first("before", ignorenulls=True).alias("before"),
                                      F.first("after", ignorenulls=True).alias("after"))
    return _classify(pairs, keys)


def row_type(df: DataFrame) -> str:
    return df.select(F.struct(*df.columns).alias("r")).schema["r"].dataType.simpleString()


def capture_between(snapshots: DataFrame, keys: list[str], time_col: str = "extracted_at"
                    ) -> DataFrame:
    """Changes between the earliest and the latest snapshot in one table of snapshots.

    Keys and digests of the rows are compared first. Only rows whose digest changed are then
    fetched in full: the changed keys are written, so that Spark knows their number and sends few
    of them to the scan instead of shuffling the table.
    """
    spark, at = snapshots.sparkSession, F.col(time_col)
    first, last = snapshots.agg(F.min(time_col), F.max(time_col)).first()
    values = [x for c in snapshots.columns if c != time_col for x in (F.col(c), F.col(c).isNull())]
    digest = F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (0, 1)])
    seen = snapshots.where((at == first) | (at == last)).groupBy(*keys).agg(*[
        F.max(F.when(at == t, digest)).alias(name) for t, name in ((first, "old"), (last, "new"))])
    path = run_dir(spark, "changed_keys")
    seen.where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys).write.parquet(path)
    changed = snapshots.join(spark.read.parquet(path), keys, "left_semi")
    row = F.struct(*[c for c in snapshots.columns if c != time_col])
    return _classify(changed.groupBy(*keys).agg(*[
        F.first(F.when(at == t, row), ignorenulls=True).alias(name)
        for t, name in ((first, "before"), (last, "after"))]), keys)


def first_and_last(snapshots: DataFrame, keys: list[str], time_col: str = "extracted_at"
                   ) -> DataFrame:
    """Per key, its row in the earliest (``before``) and in the latest snapshot (``after``).

    ``snapshots`` holds one row per (``time_col``, key). The table is scanned
    once; the two times come from scalar subqueries over ``time_col`` alone.
    """
    cols = [c for c in snapshots.columns if c != time_col]
    first = snapshots.agg(F.min(time_col)).scalar()
    last = snapshots.agg(F.max(time_col)).scalar()
    at = F.col(time_col)
    row = F.struct(*cols)
    rows = snapshots.where((at == first) | (at == last))
    return rows.groupBy(*keys).agg(
        F.first(F.when(at == first, row), ignorenulls=True).alias("before"),
        F.first(F.when(at == last, row), ignorenulls=True).alias("after"))


def with_snapshot_reads(changes: DataFrame) -> DataFrame:
    """Put an initial read ('r') of every row that existed before its change, if any.

    ``changes`` has one row per key with op (NULL if nothing changed), before_json and
    after_json. Adds ``snapshot``, true for the reads.
    """
    none = F.lit(None).cast("string")

    def event(snapshot, op, before, after):
        return F.struct(F.lit(snapshot).alias("snapshot"), op.alias("op"),
                        before.alias("before_json"), after.alias("after_json"))
    before, after = F.col("before_json"), F.col("after_json")
    read = F.when(before.isNotNull(), event(True, F.lit("r"), none, before))
    change = F.when(F.col("op").isNotNull(), event(False, F.col("op"), before, after))
    return (changes.withColumn("_e", F.explode(F.array_compact(F.array(read, change))))
            .select(*[c for c in changes.columns if c not in ("op", "before_json", "after_json")],
                    "_e.*"))


def wire_image(image: Column, fields: list[tuple[str, str]]) -> Column:
    """A row image as the connector writes it: timestamps as epoch microseconds.

    ``fields`` lists (name, type) pairs; ``timestamp_ntz`` fields are converted.
    """
    parts = []
    for name, typ in fields:
        c = image[name]
        if typ == "timestamp_ntz":
            c = ntz_to_micros(c)
        parts.append(c.alias(name))
    return F.when(image.isNotNull(), F.struct(*parts))


def image_json(image: Column) -> Column:
    """A row image as JSON text with every column, NULLs written as null."""
    return F.to_json(image, {"ignoreNullFields": "false"})


def with_tombstones(events: DataFrame) -> DataFrame:
    """Add a tombstone (``is_tombstone`` true, no op or images) after every delete."""
    marks = F.when(F.col("op") == "d", F.array(F.lit(False), F.lit(True))) \
        .otherwise(F.array(F.lit(False)))
    out = events.withColumn("is_tombstone", F.explode(marks))
    t = F.col("is_tombstone")
    return (out.withColumn("op", F.when(~t, F.col("op")))
            .withColumn("before_json", F.when(~t, F.col("before_json")))
            .withColumn("after_json", F.when(~t, F.col("after_json"))))


def topic_name(prefix: str, schema: str, table: str, database: str | None = None) -> str:
    """The connector's topic naming rule: prefix[.database].schema.table."""
    return ".".join(p for p in (prefix, database, schema, table) if p)


def encode_messages(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds topic, key and value: the events as the connector's messages on ``spec``'s topic.

    Events have key_id, is_tombstone, op, before_json, after_json, snapshot, src_ms (commit
    time) and ts_ms (capture time). Key: ``{"payload":{"id":N}}``; value: the change
    envelope, or NULL for a tombstone.
    """
    key = F.concat(F.lit('{"payload":{"id":'), F.col("key_id").cast("string"), F.lit("}}"))
    source = F.to_json(F.struct(
        F.lit(spec.database).cast("string").alias("db"), F.lit(spec.schema).alias("schema"),
        F.lit(spec.name).alias("table"), F.col("src_ms").alias("ts_ms"),
        F.col("snapshot").cast("string").alias("snapshot")))
    env = F.concat(F.lit('{"payload":{"before":'), F.coalesce("before_json", F.lit("null")),
                   F.lit(',"after":'), F.coalesce("after_json", F.lit("null")),
                   F.lit(',"source":'), source,
                   F.lit(',"op":"'), F.col("op"), F.lit('","ts_ms":'),
                   F.col("ts_ms").cast("string"), F.lit("}}"))
    topic = topic_name(spec.prefix, spec.schema, spec.name, spec.database)
    return events.withColumns({"topic": F.lit(topic), "key": key,
                               "value": F.when(~F.col("is_tombstone"), env)})


def with_positions(messages: DataFrame, order: list[str], key: str | None = None) -> DataFrame:
    """Add ``partition`` and ``offset`` (gapless from 0 in each partition, rising with ``order``).

    With ``key``, all messages of a key share a partition. Without, the partitions follow
    ``order`` too, so that (partition, offset) sorts all messages by it.
    """
    n = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = messages.repartition(n, key) if key else messages.repartitionByRange(n, *order)
    row_number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return spread.sortWithinPartitions(*order).withColumns(
        {"partition": F.spark_partition_id(), "offset": row_number})


def published_changes(messages: DataFrame) -> DataFrame:
    """Messages written by :func:`encode_messages`, read back: one row per message.

    Columns: topic, partition, offset, key_id, is_tombstone, op, before_json, after_json,
    source_table.
    """
    def field(path):
        return F.get_json_object("value", f"$.payload.{path}")
    return messages.select(
        "topic", "partition", "offset",
        F.get_json_object("key", "$.payload.id").cast("long").alias("key_id"),
        F.col("value").isNull().alias("is_tombstone"), field("op").alias("op"),
        field("before").alias("before_json"), field("after").alias("after_json"),
        field("source.table").alias("source_table"))


def route_changes(events: DataFrame, include: list[str], table_col: str = "table") -> DataFrame:
    """Keep only events of included tables.

    ``include`` holds regular expressions matched against the whole
    ``schema.table`` name, as a capture connector's table include list does.
    """
    pattern = "^(" + "|".join(f"(?:{p})" for p in include) + ")$"
    return events.where(F.col(table_col).rlike(pattern))
