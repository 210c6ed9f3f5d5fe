"""Stand-in rows for load tests of the capture flow.

Values are drawn from seeded hashes of the row number, so the same seed
gives the same rows on any cluster and any partitioning, and every row is
generated independently on the executors (``spark.range``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.columns import round_price
from changeflow.schemas import CARRIERS, STATUSES, WARRANTIES

# Syllables that invented words, names and streets are made of.
SYLLABLES = ("ka", "lo", "mi", "ren", "tor", "vel", "zu", "pa", "quin", "sel", "dor", "fi",
             "na", "gar", "bel", "ost", "rim", "ta", "vo", "lex")
STREET_KINDS = ("Street", "Avenue", "Road", "Lane", "Way", "Court", "Place", "Drive")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# An odd multiplier makes id -> id * M + seed a bijection modulo 2**31.
KEY_MULTIPLIER = 1_103_515_245
KEY_SPACE = 2 ** 31


def draw(seed: int, name: str, n: int, *salt) -> Column:
    """A seeded draw in [0, n) for the current row (``id`` column) and ``name``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name), *salt), F.lit(n))


def pick(values, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def word(seed: int, name: str, syllables: int, *salt) -> Column:
    parts = [pick(SYLLABLES, draw(seed, f"{name}{i}", len(SYLLABLES), *salt))
             for i in range(syllables)]
    return F.concat(*parts)


def capitalized(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), c.substr(F.lit(2), F.char_length(c)))


def unique_key(seed: int) -> Column:
    """Distinct positive keys for distinct row numbers, shuffled within each 2**31 rows."""
    place = F.pmod(F.col("id"), F.lit(KEY_SPACE))
    return (F.col("id") - place
            + F.pmod(place * KEY_MULTIPLIER + F.lit(seed), F.lit(KEY_SPACE)) + 1)


def time_in_year(seed: int, name: str) -> Column:
    """Whole seconds within the calendar year of the run (zone-less)."""
    year = F.year(F.current_date())
    start = F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    days = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))
    return F.timestamp_add("SECOND", F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name)),
                                            days * 86_400), start)


def address(seed: int) -> Column:
    """A two- or three-line postal address."""
    street = F.concat_ws(" ", (draw(seed, "no", 9_899) + 100).cast("string"),
                         capitalized(word(seed, "street", 2)),
                         pick(STREET_KINDS, draw(seed, "kind", len(STREET_KINDS))))
    unit = F.when(draw(seed, "unit?", 3) == 0,
                  F.concat(F.lit("Unit "), (draw(seed, "unit", 900) + 1).cast("string")))
    state = F.concat(pick(LETTERS, draw(seed, "s1", 26)), pick(LETTERS, draw(seed, "s2", 26)))
    city = F.concat(capitalized(word(seed, "city", 3)), F.lit(", "), state, F.lit(" "),
                    F.lpad((draw(seed, "zip", 100_000)).cast("string"), 5, "0"))
    return F.concat_ws("\n", street, unit, city)


def paragraph(seed: int, max_chars: int = 255) -> Column:
    """One sentence-paragraph of invented words, at most ``max_chars`` characters."""
    n = (draw(seed, "words", 20) + 6).cast("int")
    words = F.transform(F.sequence(F.lit(1), n),
                        lambda i: word(seed, "w", 2, i))
    text = F.concat(capitalized(F.array_join(words, " ")), F.lit("."))
    return F.substring(text, 1, max_chars)


def order_pairs(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` orders, each with one shipment that refers to it, with unique keys."""
    rows = spark.range(n)
    order_id = unique_key(seed)
    return rows.select(
        order_id.alias("order_id"), unique_key(seed + 7).alias("shipment_id"),
        order_id.cast("string").alias("shipment_order_id"),
        (draw(seed, "product", 10) + 1).cast("string").alias("product_id"),
        pick(STATUSES, draw(seed, "ostatus", len(STATUSES))).alias("order_status"),
        (draw(seed, "total", 901) + 100).cast("string").alias("order_total"),
        (draw(seed, "qty", 10) + 1).cast("string").alias("order_quantity"),
        time_in_year(seed, "order_date").alias("order_date"),
        draw(seed, "tracking", 10_000_000_000).cast("string").alias("tracking_number"),
        pick(STATUSES, draw(seed, "sstatus", len(STATUSES))).alias("shipment_status"),
        pick(CARRIERS, draw(seed, "carrier", len(CARRIERS))).alias("shipping_mechanism"),
        address(seed).alias("shipping_address"))


def product_catalog(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Products with dense ids 0 to n-1."""
    return spark.range(n).select(
        F.col("id"),
        capitalized(word(seed, "name", 3)).alias("name"),
        round_price(draw(seed, "price", 1_000).cast("double")).alias("price"),
        paragraph(seed).alias("description"),
        draw(seed, "qty", 100).cast("int").alias("quantity"),
        pick(WARRANTIES, draw(seed, "warranty", len(WARRANTIES))).alias("warranty"),
        time_in_year(seed, "created").alias("created_at"),
        time_in_year(seed, "updated").alias("updated_at"))
