"""Declared schemas: raw nested visits, the flat event table, the export and the audit logs.

Reading visits with a declared schema keeps the scan from inferring anything and lets the
jobs prune nested fields they do not use.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT = _struct(
    ("productSKU", StringType()),
    ("v2ProductName", StringType()),
    ("v2ProductCategory", StringType()),
    ("productPrice", LongType()),
    ("productQuantity", LongType()),
    ("isImpression", BooleanType()),
)

HIT = _struct(
    ("hitNumber", LongType()),
    ("time", LongType()),
    ("type", StringType()),
    ("page", _struct(("pagePath", StringType()), ("hostname", StringType()))),
    (
        "eventInfo",
        _struct(("eventCategory", StringType()), ("eventAction", StringType()), ("eventLabel", StringType())),
    ),
    (
        "transaction",
        _struct(
            ("transactionId", StringType()),
            ("transactionRevenue", LongType()),
            ("transactionTax", LongType()),
            ("currencyCode", StringType()),
        ),
    ),
    ("product", ArrayType(PRODUCT, True)),
)

SESSIONS = _struct(
    ("fullVisitorId", StringType()),
    ("visitId", LongType()),
    ("visitNumber", LongType()),
    ("visitStartTime", LongType()),
    ("date", StringType()),
    (
        "trafficSource",
        _struct(("source", StringType()), ("medium", StringType()), ("campaign", StringType()), ("keyword", StringType())),
    ),
    ("device", _struct(("deviceCategory", StringType()), ("browser", StringType()), ("operatingSystem", StringType()))),
    ("geoNetwork", _struct(("country", StringType()), ("continent", StringType()))),
    ("hits", ArrayType(HIT, True)),
)

# Column order of the flat event table (one row per event hit and product).
EVENT_COLUMNS = (
    "event_timestamp_utc",
    "event_category",
    "event_action",
    "event_label",
    "item_sku",
    "item_name",
    "item_category",
    "item_category_l1",
    "item_category_l2",
    "item_category_l3",
    "item_price",
    "item_quantity",
    "visitor_id",
    "visit_id",
    "traffic_source",
    "traffic_medium",
    "transaction_id",
    "transaction_revenue_currency",
    "user_country",
    "device_category",
)

# The order-side export holds the same columns, all as text.
TRANSACTIONS = _struct(*[(name, StringType()) for name in EVENT_COLUMNS])

CATALOG = _struct(
    ("sku", StringType()),
    ("product_name", StringType()),
    ("category_path", StringType()),
    ("list_price_micros", LongType()),
    ("currency_code", StringType()),
    ("brand", StringType()),
    ("is_active", BooleanType()),
    ("updated_at", TimestampType()),
)

SHAPE = _struct(("rows", LongType()), ("cols", IntegerType()))

IMPORT_LOG = _struct(
    ("source", StringType()),
    ("query", StringType()),
    ("row_count", LongType()),
    ("col_count", IntegerType()),
    ("data_mb", DoubleType()),
    ("time_sec", DoubleType()),
    ("timestamp", TimestampType()),
)

JOIN_LOG = _struct(
    ("df1_shape", SHAPE),
    ("df2_shape", SHAPE),
    ("join_columns", ArrayType(StringType(), True)),
    ("output_columns", ArrayType(StringType(), True)),
    ("result_shape", SHAPE),
    ("duplicated_rows", LongType()),
    ("timestamp", TimestampType()),
)


def narrow(schema: StructType, keep: dict | list | tuple) -> StructType:
    """A copy of ``schema`` with only the listed fields, nested through structs and arrays.

    ``keep`` maps a field name to its own ``keep`` (for a struct or an array of structs), or
    lists leaf names. Used to read only what a job needs from the nested visits.
    """
    if isinstance(keep, (list, tuple)):
        keep = {k: None for k in keep}
    fields = []
    for f in schema.fields:
        if f.name not in keep:
            continue
        sub = keep[f.name]
        dtype = f.dataType
        if sub is not None:
            if isinstance(dtype, ArrayType):
                dtype = ArrayType(narrow(dtype.elementType, sub), dtype.containsNull)
            else:
                dtype = narrow(dtype, sub)
        fields.append(StructField(f.name, dtype, f.nullable))
    return StructType(fields)


# The fields the event-table flatten reads.
FLATTEN_FIELDS = {
    "fullVisitorId": None,
    "visitId": None,
    "visitStartTime": None,
    "trafficSource": ["source", "medium"],
    "geoNetwork": ["country"],
    "device": ["deviceCategory"],
    "hits": {
        "type": None,
        "eventInfo": None,
        "transaction": ["transactionId", "transactionRevenue"],
        "product": ["productSKU", "v2ProductName", "v2ProductCategory", "productPrice", "productQuantity"],
    },
}
FLATTEN_SESSIONS = narrow(SESSIONS, FLATTEN_FIELDS)
