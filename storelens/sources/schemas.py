"""Declared schemas of the store's raw extracts.

Every table is read with one of these schemas and never inferred. All fields
are nullable: the extracts arrive uncleaned, and a NULL key or time is a data
quality finding, not a load failure.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEBSITE_SESSIONS = _schema(
    ("website_session_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("is_repeat_session", T.IntegerType()),
    ("utm_source", T.StringType()),
    ("utm_campaign", T.StringType()),
    ("utm_content", T.StringType()),
    ("device_type", T.StringType()),
    ("http_referer", T.StringType()),
)

WEBSITE_PAGEVIEWS = _schema(
    ("website_pageview_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("website_session_id", T.LongType()),
    ("pageview_url", T.StringType()),
)

STORE_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("website_session_id", T.LongType()),
    ("user_id", T.LongType()),
    ("primary_product_id", T.LongType()),
    ("items_purchased", T.IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEMS = _schema(
    ("order_item_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("order_id", T.LongType()),
    ("product_id", T.LongType()),
    ("is_primary_item", T.IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEM_REFUNDS = _schema(
    ("order_item_refund_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("order_item_id", T.LongType()),
    ("order_id", T.LongType()),
    ("refund_amount_usd", MONEY),
    ("refund_reason", T.StringType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("list_price_usd", MONEY),
    ("unit_cogs_usd", MONEY),
)

USER_SEGMENTS = _schema(
    ("user_id", T.LongType()),
    ("segment", T.StringType()),
    ("assigned_at", T.TimestampNTZType()),
)

# Counts per warehouse, kept beside the seven store tables.
STOCK_LEVELS = _schema(
    ("stock_level_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
    ("warehouse_id", T.LongType()),
    ("product_id", T.LongType()),
    ("units_on_hand", T.IntegerType()),
    ("units_received", T.IntegerType()),
)

# Logical table name -> (file stem, schema, time column). The orders extract is
# stored as ``store_orders`` because a shared warehouse already owns ``orders``.
TABLES: dict[str, tuple[str, T.StructType, str]] = {
    "website_sessions": ("website_sessions", WEBSITE_SESSIONS, "created_at"),
    "website_pageviews": ("website_pageviews", WEBSITE_PAGEVIEWS, "created_at"),
    "store_orders": ("store_orders", STORE_ORDERS, "created_at"),
    "order_items": ("order_items", ORDER_ITEMS, "created_at"),
    "order_item_refunds": ("order_item_refunds", ORDER_ITEM_REFUNDS, "created_at"),
    "products": ("products", PRODUCTS, "created_at"),
    "user_segments": ("user_segments", USER_SEGMENTS, "assigned_at"),
}
