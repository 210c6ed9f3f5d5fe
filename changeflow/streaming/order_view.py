"""The joined view of live orders, products and shipments, and what each day changes in it.

A micro-batch is reduced to the last change of each row on each day. From these follow the spells of
days in which a row stood unchanged; spells that overlap are joined, and where a joined spell begins
or ends, the view changes. All days of a micro-batch are thus worked out at once, however many a
catch-up brings.

Later micro-batches read only the rows that their changes can affect: those that changed, the orders
of a product that appears or is deleted, an order's shipments, and the rows that all these refer to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import row_json, text_key
from changeflow.session import materialize
from changeflow.sinks.changelog import ChangeLog, latest_by
from changeflow.sinks.versioned import write_once

ROW = ["side", "id"]
VIEW_KEY = ["order_id", "shipment_id"]
VIEW_VALUES = ["product_id", "order_status", "shipping_address"]
VIEW_TOPIC = "order_view"
BEFORE, OPEN = -2 ** 31, 2 ** 31 - 1  # days: before the micro-batch, and not ended yet


def spells(daily: DataFrame) -> DataFrame:
    """When each row stood unchanged: side, id, ref, text, since and until (a day, or OPEN).

    ``daily`` has one row per side, id and day with ``last``, the day's last change. A change that is
    older than one of an earlier day counts for nothing. Days on which the row is deleted are left out.
    """
    days = Window.partitionBy(*ROW).orderBy("day")
    so_far = daily.select(*ROW, "day", F.max("last").over(days).alias("last"))
    state = F.when(F.col("last.op") != "d", F.struct("last.ref", "last.text"))
    states = so_far.select(*ROW, "day", state.alias("state"))
    states = states.select("*", F.lag("state").over(days).alias("earlier"))
    begun = states.where(~F.col("state").eqNullSafe(F.col("earlier")))
    return (begun.select(*ROW, "state", F.col("day").alias("since"),
                         F.lead("day", 1, OPEN).over(days).alias("until"))
            .where("state IS NOT NULL").select(*ROW, "state.*", "since", "until"))


def _join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows with equal keys for the days that both stood."""
    right = right.withColumnsRenamed({"since": "_since", "until": "_until"})
    both = (F.greatest("since", "_since"), F.least("until", "_until"))
    return (left.join(right, key).where(both[0] < both[1])
            .withColumns({"since": both[0], "until": both[1]}).drop("_since", "_until", key))


def view_spells(rows: DataFrame) -> DataFrame:
    """The view's rows with the days that they stood, from the spells of the three tables."""
    def side(name: str, **columns: Column | str) -> DataFrame:
        cols = [(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()]
        return rows.where(F.col("side") == name).select(*cols, "since", "until")

    key = text_key("id")
    orders = side("o", order_id="id", order_key=key, product_key="ref", order_status="text")
    products = side("p", product_id="id", product_key=key)
    shipments = side("s", shipment_id="id", order_key="ref", shipping_address="text")
    return _join(_join(orders, products, "product_key"), shipments, "order_key")


def view_changes(stood: DataFrame) -> DataFrame:
    """What changes in the view: day, op (c, u, d), its key and values (NULL for d)."""
    of_row = Window.partitionBy(*VIEW_KEY).orderBy("since")
    values = F.struct(*VIEW_VALUES)
    rows = stood.select("*", F.lag(F.struct("until", values.alias("values"))).over(of_row).alias("was"),
                        F.lead("since").over(of_row).alias("next"))
    stays = F.coalesce(F.col("was.until") == F.col("since"), F.lit(False))
    begins = (F.when(F.col("since") == BEFORE, None).when(~stays, "c")
              .when(~values.eqNullSafe(F.col("was.values")), "u"))
    gone = (F.col("until") != OPEN) & ~F.col("until").eqNullSafe(F.col("next"))
    events = F.array(F.struct(F.col("since").alias("day"), begins.alias("op")),
                     F.struct(F.col("until").alias("day"), F.when(gone, "d").alias("op")))
    return (rows.select(*VIEW_KEY, *VIEW_VALUES, F.explode(events).alias("e")).where("e.op IS NOT NULL")
            .select("e.*", *VIEW_KEY, *[F.when(F.col("e.op") != "d", F.col(c)).alias(c)
                                        for c in VIEW_VALUES]))


def view_table(spark: SparkSession, root: str) -> ChangeLog:
    """The view below ``root``: the last change of each key, removals included."""
    return ChangeLog(spark, f"{root}/view", VIEW_KEY,
                     latest_by(VIEW_KEY, lambda: F.struct("batch", "batch_date")))


def view_messages(changes: DataFrame) -> DataFrame:
    """Changes of the view as JSON messages with the view's key."""
    return changes.select(F.lit(VIEW_TOPIC).alias("topic"), row_json(F.struct(*VIEW_KEY)).alias("key"),
                          row_json(F.struct("batch_date", "op", *VIEW_KEY, *VIEW_VALUES)).alias("value"))


def view_writer(spark: SparkSession, root: str):
    """A ``foreachBatch`` function that keeps the view below ``root`` and publishes its changes.

    Batches have side ('o', 'p', 's'), id, day and ``last``, a struct of the change's place in the
    row's history (seq), op, ref (an order's product, a shipment's order) and text (status, address).
    A replayed batch finds everything written and publishes nothing again. Days before the last one
    published count as that day, so that changes can be applied in the order of their dates.
    """
    rows = ChangeLog(spark, f"{root}/rows", ROW, latest_by(ROW, lambda: F.col("last")))
    refs = ChangeLog(spark, f"{root}/refs", ["side", "ref"], DataFrame.distinct)
    clock = ChangeLog(spark, f"{root}/clock", ["day"], lambda days: days.agg(F.max("day").alias("day")))
    view = view_table(spark, root)

    def history(keys: DataFrame, new: DataFrame, n: int) -> DataFrame:
        """The rows' days in this batch, and their last change before it."""
        keys = keys.distinct()
        new, old = new.join(keys, ROW, "left_semi"), rows.read(n, keys)
        return new if old is None else new.unionByName(old.withColumn("day", F.lit(BEFORE)))

    def referring(side: str, to: DataFrame, n: int) -> DataFrame:
        """Rows that refer to these, or once did."""
        return refs.read(n + 1, to.select(F.lit(side).alias("side"), text_key("id").alias("ref"))).select(*ROW)

    def referred(side: str, by: DataFrame) -> DataFrame:
        return by.select(F.lit(side).alias("side"), F.col("last.ref").try_cast("bigint").alias("id")).dropna()

    def affected(new: DataFrame, n: int) -> DataFrame:
        def changed(side: str) -> DataFrame:
            return new.where(F.col("side") == side).select(*ROW)
        lasting = spells(history(changed("p"), new, n)).where((F.col("since") == BEFORE) & (F.col("until") == OPEN))
        products = changed("p").join(lasting, ROW, "left_anti")
        orders = materialize(changed("o").unionAll(referring("o", products, n)).distinct())
        shipments = materialize(history(changed("s").unionAll(referring("s", orders, n)), new, n))
        orders = materialize(history(orders.unionAll(referred("o", shipments)), new, n))
        return orders.unionAll(shipments).unionAll(history(referred("p", orders), new, n))

    def write(batch: DataFrame, n: int) -> None:
        earlier = clock.read(n)
        day = F.greatest("day", F.lit(earlier.first()[0] if earlier else None).cast("int"))
        daily = batch.groupBy(*ROW, day.alias("day")).agg(F.max("last").alias("last"))
        new = spark.read.parquet(rows.append(n, daily))
        refs.append(n, new.where("last.ref IS NOT NULL").select("side", "last.ref", "id").distinct())
        clock.append(n, new.agg(F.max("day").alias("day")))
        changes = view_changes(view_spells(spells(affected(new, n) if earlier else new)))
        path = view.append(n, changes.select(F.date_from_unix_date("day").alias("batch_date"), "op", *VIEW_KEY,
                                             *VIEW_VALUES, F.lit(n).cast("bigint").alias("batch")))
        write_once(view_messages(spark.read.parquet(path)), f"{root}/topic/batch={n}")
    return write
