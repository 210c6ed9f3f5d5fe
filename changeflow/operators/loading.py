"""Loading new rows into the source tables: pair admission and stand-in data.

Submitted order/shipment pairs are admitted only if their keys are free.
Two rules are offered. First-come admission accepts a pair that is the
earliest remaining attempt for both of its keys; it needs two grouped
minima and joins. Sequential admission reproduces a one-at-a-time loader
with rollback exactly (a rejected pair frees its keys for later pairs). A
round accepts every attempt that is the earliest undecided one for both of
its keys, which is the order a sequential walk would reach them in. What is
left over is divided into groups of attempts that conflict with each other,
and each small group is walked through in one step.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.groups import linked_groups
from changeflow.session import ship_package, work_dir


def _seq() -> Column:
    return F.struct("submitted_at", "attempt_id")


def screen(attempts: DataFrame, stored_orders: DataFrame, stored_shipments: DataFrame) -> DataFrame:
    """Flag attempts with a NULL key or a key that is already stored.

    ``attempts`` has attempt_id, submitted_at, order_id, shipment_id; the
    stored frames have one column ``id``. Adds ``reason`` (NULL if neither).
    """
    so = stored_orders.select(F.col("id").alias("_so")).distinct().withColumn("_o_stored", F.lit(True))
    ss = stored_shipments.select(F.col("id").alias("_ss")).distinct() \
        .withColumn("_s_stored", F.lit(True))
    j = (attempts.join(so, attempts["order_id"] == so["_so"], "left")
         .join(ss, F.col("shipment_id") == ss["_ss"], "left"))
    reason = (F.when(F.col("order_id").isNull() | F.col("shipment_id").isNull(), F.lit("null_key"))
              .when(F.col("_o_stored"), F.lit("order_exists"))
              .when(F.col("_s_stored"), F.lit("shipment_exists")))
    return j.withColumn("reason", reason).drop("_so", "_ss", "_o_stored", "_s_stored")


def first_come(remaining: DataFrame) -> DataFrame:
    """Add ``o_first`` / ``s_first``: whether an attempt is the earliest remaining one for its key."""
    o_min = remaining.groupBy("order_id").agg(F.min(_seq()).alias("_o_min"))
    s_min = remaining.groupBy("shipment_id").agg(F.min(_seq()).alias("_s_min"))
    return (remaining.join(o_min, "order_id").join(s_min, "shipment_id")
            .withColumn("o_first", _seq() == F.col("_o_min"))
            .withColumn("s_first", _seq() == F.col("_s_min"))
            .drop("_o_min", "_s_min"))


def admit_first_come(screened: DataFrame) -> DataFrame:
    """Decide every attempt: accepted (reason NULL) or the first reason it is rejected."""
    ok = screened.where(F.col("reason").isNull())
    decided = first_come(ok.drop("reason"))
    reason = (F.when(~F.col("o_first"), F.lit("order_repeated"))
              .when(~F.col("s_first"), F.lit("shipment_repeated")))
    decided = decided.withColumn("reason", reason).drop("o_first", "s_first")
    return screened.where(F.col("reason").isNotNull()).unionByName(decided)


GROUP_ROWS = 10_000


def _walk(attempts: pd.DataFrame) -> pd.DataFrame:
    """The attempts of one conflict group that a sequential loader accepts."""
    orders, shipments, accepted = set(), set(), []
    for row in attempts.sort_values(["submitted_at", "attempt_id"]).itertuples():
        if row.order_id not in orders and row.shipment_id not in shipments:
            orders.add(row.order_id)
            shipments.add(row.shipment_id)
            accepted.append(row.Index)
    return attempts.loc[accepted].drop(columns=["root", "n"])


def _conflict_groups(attempts: DataFrame) -> DataFrame:
    """``attempts`` with ``root``, equal for those that share keys directly or over others, and its size."""
    links = [attempts.join(attempts.groupBy(key).agg(F.min("attempt_id").alias("b")), key)
             .select(F.col("attempt_id").alias("a"), "b") for key in ("order_id", "shipment_id")]
    roots = linked_groups(links[0].unionAll(links[1]))
    grouped = attempts.join(roots, attempts["attempt_id"] == roots["node"]).drop("node").checkpoint()
    return grouped.join(grouped.groupBy("root").agg(F.count(F.lit(1)).alias("n")), "root")


def admit_sequential(spark: SparkSession, remaining: DataFrame) -> DataFrame:
    """Accepted attempts of a one-at-a-time loader with rollback.

    ``remaining`` holds attempts with free, non-NULL keys. Each round accepts
    the attempts that are earliest among the undecided ones for both keys
    and rejects the undecided attempts that share a key with them. Conflict
    groups of up to ``GROUP_ROWS`` of the rest are then settled at once, each in
    a task of its own; larger ones go to the next round. Every round's state is
    checkpointed to the shared checkpoint folder, so a lost executor costs one round.
    """
    work_dir(spark)
    ship_package(spark)
    accepted = []
    current = remaining.checkpoint()
    while not current.isEmpty():
        decided = first_come(current).checkpoint()
        new = decided.where("o_first AND s_first").drop("o_first", "s_first").checkpoint()
        accepted.append(new)
        claimed_o = new.select(F.col("order_id").alias("_co"))
        claimed_s = new.select(F.col("shipment_id").alias("_cs"))
        rest = (decided.where(~(F.col("o_first") & F.col("s_first"))).drop("o_first", "s_first"))
        rest = (rest.join(claimed_o, rest["order_id"] == claimed_o["_co"], "left_anti")
                .join(claimed_s, F.col("shipment_id") == claimed_s["_cs"], "left_anti")).checkpoint()
        if rest.isEmpty():
            break
        grouped = _conflict_groups(rest).select(*remaining.columns, "root", "n").checkpoint()
        accepted.append(grouped.where(F.col("n") <= GROUP_ROWS).groupBy("root")
                        .applyInPandas(_walk, remaining.schema).checkpoint())
        current = grouped.where(F.col("n") > GROUP_ROWS).drop("root", "n")
    if not accepted:
        return remaining.limit(0)
    return reduce(DataFrame.unionByName, accepted)


def with_default_times(df: DataFrame, columns: list[str], now: Column | None = None,
                       struct_col: str | None = None) -> DataFrame:
    """Give timestamp columns that the input omits the load time; explicit NULLs stay NULL.

    With ``struct_col``, the columns are fields of that struct column (a row
    image); otherwise top-level columns. ``now`` defaults to the load time.
    """
    now = now if now is not None else F.current_timestamp().cast("timestamp_ntz")
    if struct_col is None:
        for c in columns:
            if c not in df.columns:
                df = df.withColumn(c, now)
        return df
    present = set(df.schema[struct_col].dataType.fieldNames())
    row = F.col(struct_col)
    for c in columns:
        if c not in present:
            row = row.withField(c, now)
    return df.withColumn(struct_col, row)
