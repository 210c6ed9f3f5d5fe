"""Scalar column expressions.

Everything here is a JVM-side expression, so it stays inside whole-stage code
generation. Time conversions never depend on the session time zone: zone-less
timestamps are built by adding an epoch offset to 1970-01-01 00:00, and instants
come from epoch numbers directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The first and last epoch milliseconds of the years 1 to 9999.
FIRST_MILLI, LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999

# A plain signed decimal number: digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A plain signed whole number.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_key(col) -> Column:
    """An integer key as decimal text, the way text-typed foreign keys compare."""
    return _c(col).cast("string")


def coerce_decimal(col, precision: int = 10, scale: int = 2) -> Column:
    """Text to DECIMAL(p, s): blanks around it ignored; NULL unless plain and fitting."""
    t = F.trim(_c(col))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def exact_decimal(col, precision: int = 10, scale: int = 2) -> Column:
    """As :func:`coerce_decimal`, but NULL where the value would have to be rounded."""
    t = F.trim(_c(col))
    exact = t.rlike(rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}}0*)?\z")
    return F.when(exact, t.try_cast(f"decimal({precision},{scale})"))


def coerce_int(col) -> Column:
    """Text to INT: blanks around it ignored; NULL unless a plain whole number that fits."""
    t = F.trim(_c(col))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def micros_to_ntz(col, to_millis: bool = False) -> Column:
    """Epoch microseconds to a zone-less UTC timestamp, optionally cut to milliseconds.

    Times outside the years 1 to 9999 give NULL.
    """
    c = _c(col)
    c = F.when(c.between(FIRST_MILLI * 1000, LAST_MILLI * 1000 + 999), c)
    if to_millis:
        c = c - F.pmod(c, F.lit(1000))
    return F.timestamp_add("MICROSECOND", c, F.expr(_EPOCH_NTZ))


def millis_to_ntz(col) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp; NULL outside the years 1 to 9999."""
    c = _c(col)
    return F.timestamp_add("MILLISECOND", F.when(c.between(FIRST_MILLI, LAST_MILLI), c),
                           F.expr(_EPOCH_NTZ))


def ntz_to_micros(col) -> Column:
    """A zone-less UTC timestamp to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(col))


def millis_to_ts(col) -> Column:
    """Epoch milliseconds to an instant (TIMESTAMP)."""
    return F.timestamp_millis(_c(col))


def ts_to_millis(col) -> Column:
    """An instant (TIMESTAMP) to epoch milliseconds."""
    return F.unix_millis(_c(col))


def epoch_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(_c(ts)) / 86_400_000).cast("int"))


def epoch_hour(millis) -> Column:
    """Start of the UTC hour containing an epoch-millisecond time, as an instant."""
    m = _c(millis)
    return F.timestamp_millis(m - F.pmod(m, F.lit(3_600_000)))


def format_timestamp(col) -> Column:
    """A timestamp rendered to the second: ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss")


def json_field(col, name: str) -> Column:
    """One top-level field of JSON text, as text."""
    return F.get_json_object(_c(col), f"$.{name}")


def row_json(col) -> Column:
    """A struct as JSON text with every field, NULLs written as null."""
    return F.to_json(_c(col), {"ignoreNullFields": "false"})


def describe_pair(left, right) -> Column:
    """``Joined: <left> with <right>`` from two JSON texts."""
    return F.concat(F.lit("Joined: "), _c(left), F.lit(" with "), _c(right))


def round_price(col) -> Column:
    """A price rounded half-even (on its decimal value) to two places."""
    return F.bround(_c(col), 2)


def order_struct(*cols) -> Column:
    """A struct whose natural ordering is the change order of ``cols``."""
    return F.struct(*[_c(c) for c in cols])
