"""Data-quality checks on change images and on the log against table extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text forms a well-formed value takes: a whole number without leading zeros,
# and such a number with one or two decimals.
WHOLE_NUMBER = r"^(0|[1-9][0-9]*)\z"
AMOUNT = r"^(0|[1-9][0-9]*)(\.[0-9]{1,2})?\z"


def matches(pattern: str):
    return lambda c: c.rlike(pattern)


def one_of(values):
    return lambda c: c.isin(*values)


def invalid_fields(images: DataFrame, checks: dict) -> DataFrame:
    """One row per image and failing field: field name and its raw text.

    ``images`` has topic, partition, offset, id and an ``after`` struct;
    ``checks`` maps field names to predicates on their text. NULLs pass.
    """
    after = F.col("after")
    entries = F.array(*[
        F.struct(F.lit(name).alias("field"), after[name].alias("raw_value"),
                 (after[name].isNotNull() & ~pred(after[name])).alias("bad"))
        for name, pred in checks.items()])
    return (images.select("topic", "partition", "offset", "id", F.inline(entries))
            .where("bad").drop("bad"))


def field_drift(images: DataFrame, declared: list[str]) -> DataFrame:
    """Fields present in images but not declared ('unknown'), and declared fields
    absent from a non-empty after image ('missing'), with message counts and times.

    ``images`` has topic, partition, offset, timestamp and ``before_keys`` /
    ``after_keys`` (field names of each image, NULL when not an object).
    """
    decl = F.array(*[F.lit(d) for d in declared])
    present = F.array_union(F.coalesce("before_keys", F.array().cast("array<string>")),
                            F.coalesce("after_keys", F.array().cast("array<string>")))
    unknown = F.transform(F.array_except(present, decl),
                          lambda f: F.struct(f.alias("field"), F.lit("unknown").alias("kind")))
    missing = F.when(F.size("after_keys") > 0,
                     F.transform(F.array_except(decl, F.col("after_keys")),
                                 lambda f: F.struct(f.alias("field"), F.lit("missing").alias("kind"))))
    empty = F.array().cast("array<struct<field:string,kind:string>>")
    rows = images.select("topic", "partition", "offset", "timestamp",
                         F.inline(F.concat(unknown, F.coalesce(missing, empty))))
    per_message = rows.distinct()
    return per_message.groupBy("topic", "field", "kind").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def differing_columns(left: str, right: str, cols: list[str]) -> Column:
    """Sorted names of the columns whose values differ (NULL-safe) between two structs."""
    names = [F.when(~F.col(left)[c].eqNullSafe(F.col(right)[c]), F.lit(c)) for c in sorted(cols)]
    return F.array_compact(F.array(*names))
