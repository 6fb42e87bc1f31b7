"""Declared schemas of the nine raw marketplace tables and their stored names.

Every raw table is read under a declared type for each column the jobs name;
any other column in the files passes through with its own type. Money is
DECIMAL(18,2) so sums are exact and independent of partitioning; times are
zone-less TIMESTAMP_NTZ so no session time zone can shift them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    *[(name, TS) for name in ORDER_TIMESTAMPS],
)
# The order feed: order rows in order of arrival, each with the time it arrived.
ORDER_FEED = T.StructType([T.StructField("feed_id", T.LongType()), T.StructField("arrived_at", TS), *ORDERS.fields])
# What visitors of the shop did.
EVENTS = T.StructType([T.StructField("ts", TS), T.StructField("user_id", T.LongType()), T.StructField("event_type", S)])
CUSTOMERS = _struct(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
    ("customer_city", S), ("customer_state", S),
)
SELLERS = _struct(
    ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
)
PRODUCTS = _struct(
    ("product_id", S), ("product_category_name", S), ("product_name_length", I),
    ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
    ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
)
ORDER_ITEMS = _struct(
    ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
)
PAYMENTS = _struct(
    ("order_id", S), ("payment_sequential", I), ("payment_type", S),
    ("payment_installments", I), ("payment_value", MONEY),
)
REVIEWS = _struct(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
)
GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
    ("geolocation_city", S), ("geolocation_state", S),
)
CATEGORIES = _struct(
    ("product_category_name", S), ("product_category_name_english", S),
)

# The four columns the load job derives for every order row.
FEATURE_COLUMNS = ["delivery_time_days", "approved_flag", "delivered_flag", "late_delivery_flag"]


@dataclass(frozen=True)
class TableSpec:
    """One raw input: its bundle key, file name, declared schema and outputs.

    ``stored`` is the warehouse table it becomes (None when it is not stored)
    and ``export`` the name of its CSV export folder (``<role>_clean``, with
    the geolocation table exported as ``geolocation_clean``).
    """

    key: str
    raw: str
    schema: T.StructType
    stored: str | None
    export: str | None


RAW_TABLES: list[TableSpec] = [
    TableSpec("orders", "market_orders", ORDERS, "orders_fact", "orders_clean"),
    TableSpec("customers", "shop_customers", CUSTOMERS, "customers_dim", "customers_clean"),
    TableSpec("sellers", "shop_sellers", SELLERS, "sellers_dim", "sellers_clean"),
    TableSpec("products", "shop_products", PRODUCTS, "products_dim", "products_clean"),
    TableSpec("order_items", "order_lines", ORDER_ITEMS, "order_items_fact", "order_items_clean"),
    TableSpec("payments", "order_payments", PAYMENTS, "payments_fact", "payments_clean"),
    TableSpec("reviews", "order_reviews", REVIEWS, "reviews_fact", "reviews_clean"),
    TableSpec("geo", "geolocation", GEOLOCATION, "geolocation_dim", "geolocation_clean"),
    TableSpec("categories", "category_names", CATEGORIES, None, None),
]

SPEC_BY_KEY = {spec.key: spec for spec in RAW_TABLES}
SPEC_BY_RAW = {spec.raw: spec for spec in RAW_TABLES}
SPEC_BY_STORED = {spec.stored: spec for spec in RAW_TABLES if spec.stored}
