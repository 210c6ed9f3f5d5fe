"""Table specs: how each captured table looks on the wire and once decoded.

A change event carries row images as JSON. Values keep their wire types when
parsed (text stays text, epoch numbers stay numbers) and are converted to
logical types afterwards, so a bad field turns into NULL instead of corrupting
its neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Topic names follow the capture connector's rule: prefix, [database,] schema, table.
ORDER_TOPIC = "orders.public.orders"
SHIPMENT_TOPIC = "orders.public.shipments"
PRODUCT_TOPIC = "products.catalogdb.dbo.products"

# Columns of a topic as a topic reader returns them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Value domains of the source tables: order and shipment statuses, carriers, product warranties.
STATUSES = ("PENDING", "SHIPPED", "DELIVERED", "RETURNED")
CARRIERS = ("UPS", "FedEx", "DHL", "USPS", "Amazon")
WARRANTIES = ("FULL", "HALF", "3 MONTHS", "6 MONTHS", "1 YEAR", "2 YEARS", "3 YEARS",
              "5 YEARS", "10 YEARS")


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass(frozen=True)
class TableSpec:
    """One captured table: its topic, key, wire image and epoch-time columns."""

    name: str
    topic: str
    prefix: str
    database: str | None
    schema: str
    wire: T.StructType
    micros: tuple[str, ...] = ()
    millis: tuple[str, ...] = ()
    keys: tuple[str, ...] = ("id",)
    renames: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.wire.fields]

    def logical_name(self, wire_name: str) -> str:
        return self.renames.get(wire_name, wire_name)


ORDERS = TableSpec(
    name="orders", topic=ORDER_TOPIC, prefix="orders", database=None, schema="public",
    wire=_struct([
        ("id", T.LongType()), ("product_id", T.StringType()), ("order_date", T.LongType()),
        ("order_status", T.StringType()), ("order_total", T.StringType()),
        ("order_quantity", T.StringType()), ("created_at", T.LongType()),
        ("updated_at", T.LongType()),
    ]),
    micros=("order_date", "created_at", "updated_at"),
)

SHIPMENTS = TableSpec(
    name="shipments", topic=SHIPMENT_TOPIC, prefix="orders", database=None, schema="public",
    wire=_struct([
        ("id", T.LongType()), ("order_id", T.StringType()), ("tracking_number", T.StringType()),
        ("shipment_date", T.LongType()), ("delivery_date", T.LongType()),
        ("shipment_status", T.StringType()), ("shipping_mechanism", T.StringType()),
        ("shipping_address", T.StringType()), ("created_at", T.LongType()),
        ("updated_at", T.LongType()),
    ]),
    micros=("shipment_date", "delivery_date", "created_at", "updated_at"),
)

PRODUCTS = TableSpec(
    name="products", topic=PRODUCT_TOPIC, prefix="products", database="catalogdb", schema="dbo",
    wire=_struct([
        ("id", T.LongType()), ("name", T.StringType()), ("price", T.DoubleType()),
        ("description", T.StringType()), ("quantity", T.IntegerType()),
        ("WARRANTY", T.StringType()), ("created_at", T.LongType()), ("updated_at", T.LongType()),
    ]),
    millis=("created_at", "updated_at"),
    renames={"WARRANTY": "warranty"},
)

SPECS = {s.name: s for s in (ORDERS, SHIPMENTS, PRODUCTS)}

SOURCE_SCHEMA = _struct([
    ("ts_ms", T.LongType()), ("txId", T.LongType()), ("lsn", T.LongType()),
    ("change_lsn", T.StringType()), ("commit_lsn", T.StringType()),
    ("snapshot", T.StringType()), ("db", T.StringType()), ("schema", T.StringType()),
    ("table", T.StringType()),
])


def envelope_schema(image: T.DataType) -> T.StructType:
    """The change envelope with row images of type ``image``."""
    return _struct([("payload", _struct([
        ("before", image), ("after", image), ("source", SOURCE_SCHEMA),
        ("op", T.StringType()), ("ts_ms", T.LongType()),
    ]))])


# Images read as text maps: every field name present, values as raw JSON text.
RAW_IMAGE = T.MapType(T.StringType(), T.StringType())
