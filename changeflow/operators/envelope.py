"""Change envelopes: parse once, classify, decode.

Every job starts from :func:`parse_envelopes`, which runs ``from_json`` once
per message with the table's wire schema. The parsed struct is produced by a
one-element ``explode`` so that Catalyst cannot copy the parser into every
filter and projection that reads a field of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.columns import (
    coerce_decimal, coerce_int, micros_to_ntz, millis_to_ntz,
)
from changeflow.schemas import TableSpec, envelope_schema

TOPIC_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")
CHANGE_OPS = ("r", "c", "u", "d")


# JSON as the standard has it: double quotes only, and no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARK = "~end"


def _json_items(text: Column, schema: T.StructType | T.MapType) -> Column:
    """``text`` as the first of two items of a JSON list; the second holds the text's own hash.

    The plain parser ignores whatever follows the first value. Here such text breaks the list, adds
    items or ends it before the hash, which no text can hold of itself.
    """
    mark = F.xxhash64(text).cast("string")
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(_MARK, T.StringType())])
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":"'), mark, F.lit('"}]'))
    return F.from_json(marked, T.ArrayType(schema), STRICT)


def _only(items: Column, text: Column) -> Column:
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1))[_MARK] == F.xxhash64(text).cast("string"))
    return F.when(whole, F.get(items, F.lit(0)))


def json_object(text: Column, schema: T.StructType | T.MapType) -> Column:
    """``text`` parsed as exactly one JSON object with ``schema``, else NULL."""
    return F.transform(F.array(_json_items(text, schema)), lambda x: _only(x, text))[0]  # parses once


def parse_envelopes(messages: DataFrame, image: TableSpec | T.DataType, keep=TOPIC_COLUMNS) -> DataFrame:
    """Add ``payload``: the envelope's payload, its images of a table's wire schema or a given type.

    Tombstones, text that is not JSON and envelopes whose payload is absent or
    not an object all get a NULL payload; a field of the wrong wire type becomes
    NULL while its siblings survive.
    """
    image = image.wire if isinstance(image, TableSpec) else image
    items = _json_items(F.col("value"), envelope_schema(image))
    return (messages
            .select("value", *[c for c in keep if c != "value"], F.explode(F.array(items)).alias("_items"))
            .select(*keep, _only(F.col("_items"), F.col("value"))["payload"].alias("payload")))


def change_image() -> Column:
    """The image that identifies a change's row: ``before`` for deletes, else ``after``."""
    p = F.col("payload")
    return F.when(p["op"] == "d", p["before"]).otherwise(p["after"])


def is_change() -> Column:
    """An object payload with a known op and a numeric id in the op's image."""
    p = F.col("payload")
    return p.isNotNull() & p["op"].isin(*CHANGE_OPS) & change_image()["id"].isNotNull()


def changes(parsed: DataFrame, extra: tuple = ()) -> DataFrame:
    """Valid changes with their ordering columns.

    Columns: topic, partition, offset, timestamp, id, op, src_ms (commit time),
    ts_ms (capture time), before, after, plus ``extra`` columns of ``parsed``.
    A change's place in its row's history is (src_ms, ts_ms, partition, offset).
    """
    p = F.col("payload")
    return (parsed.where(is_change())
            .select("topic", "partition", "offset", "timestamp",
                    change_image()["id"].alias("id"), p["op"].alias("op"),
                    p["source"]["ts_ms"].alias("src_ms"), p["ts_ms"].alias("ts_ms"),
                    p["before"].alias("before"), p["after"].alias("after"),
                    p["source"].alias("source"), *extra))


def text_changes(messages: DataFrame) -> DataFrame:
    """Valid changes with their images as JSON text: before_json and after_json.

    Also id, op, src_ms, ts_ms, partition and offset. A message is parsed once; only the image that
    identifies the row is then read again, for its id.
    """
    p = F.col("payload")
    parsed = parse_envelopes(messages, T.StringType(), ("partition", "offset", "value"))

    def image(name: str) -> Column:
        return F.when(p[name].startswith("{"), p[name]).alias(f"{name}_json")

    identity = F.when(p["op"] == "d", image("before")).otherwise(image("after"))
    row = F.from_json(identity, T.StructType([T.StructField("id", T.LongType())]), STRICT)
    return (parsed.where(p["op"].isin(*CHANGE_OPS))
            .select("partition", "offset", p["op"].alias("op"), p["source"]["ts_ms"].alias("src_ms"),
                    p["ts_ms"].alias("ts_ms"), image("before"), image("after"),
                    F.explode(F.array(row["id"])).alias("id"))
            .where("id IS NOT NULL"))


def change_order() -> Column:
    """Sort key of a change within its row's history."""
    return F.struct("src_ms", "ts_ms", "partition", "offset")


# Typed conversions of text columns when a change table is decoded.
_TYPED_TEXT = {
    ("orders", "order_total"): coerce_decimal,
    ("orders", "order_quantity"): coerce_int,
}


def image_columns(image: Column, spec: TableSpec, typed: bool = False,
                  cut_to_millis: bool = False) -> dict[str, Column]:
    """Logical columns of a row image, keyed by logical name, in wire order.

    Epoch columns become zone-less UTC timestamps; with ``typed``, text columns
    that hold numbers become numbers; otherwise text stays verbatim.
    """
    out = {}
    for f in spec.wire.fields:
        c = image[f.name]
        if f.name in spec.micros:
            c = micros_to_ntz(c, to_millis=cut_to_millis)
        elif f.name in spec.millis:
            c = millis_to_ntz(c)
        elif typed and (spec.name, f.name) in _TYPED_TEXT:
            c = _TYPED_TEXT[(spec.name, f.name)](c)
        name = spec.logical_name(f.name)
        out[name] = c.alias(name)
    return out


# Column order of each decoded change table.
DECODED_ORDER = {
    "orders": ["id", "product_id", "order_status", "order_total", "order_quantity",
               "order_date", "created_at", "updated_at"],
}


def decode_changes(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """A typed change table: one row per message with an object payload.

    Columns: partition, offset, timestamp, op, ts_ms, then the after image's
    columns (NULL for deletes). Numbers held as text are converted, epoch
    times are cut to milliseconds, everything else is kept verbatim.
    """
    p = F.col("payload")
    cols = image_columns(p["after"], spec, typed=True, cut_to_millis=True)
    order = DECODED_ORDER.get(spec.name, list(cols))
    return (parsed.where(p.isNotNull())
            .select("partition", "offset", "timestamp", p["op"].alias("op"),
                    p["ts_ms"].alias("ts_ms"), *[cols[n] for n in order]))


def after_json(value: Column) -> Column:
    """``payload.after`` of a message as JSON text; NULL unless a non-empty object."""
    texts = T.MapType(T.StringType(), T.StringType())
    after = T.StructType([T.StructField("after", texts)])
    parsed = json_object(value, T.StructType([T.StructField("payload", after)]))
    return F.when(F.size(parsed["payload"]["after"]) > 0, F.get_json_object(value, "$.payload.after"))


def quarantine_reason(parsed: DataFrame) -> Column:
    """Why a non-tombstone message is not a valid change event, or NULL if it is.

    A parsed payload implies a JSON object value, so the value is checked
    again (not JSON at all, or an object without a payload) only for the few
    messages whose payload did not parse.
    """
    p = F.col("payload")
    image = change_image()
    no_payload = (F.when(json_object(F.col("value"), T.MapType(T.StringType(), T.StringType()))
                         .isNull(), F.lit("not_json"))
                  .otherwise(F.lit("no_payload")))
    return (F.when(p.isNull(), no_payload)
            .when(~F.coalesce(p["op"].isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op"))
            .when(image.isNull() | image["id"].isNull(), F.lit("no_key")))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Messages that are not valid change events, with the first failing reason."""
    return (parsed.where(F.col("value").isNotNull())
            .withColumn("reason", quarantine_reason(parsed))
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", "value"))

