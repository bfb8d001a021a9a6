"""Declared specifications of the shop's tables, change log and event topics.

One :class:`TableSpec` per entity drives decoding, validation and replication:
its schema, key, not-null columns, replica column limits and domains, and the
foreign keys between the tables. The ``storage`` profile holds the rules the
stores enforce; the ``strict`` profile adds the row validators that batch
loads apply (see :mod:`shoplane.plans.quality`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

# Loyalty tiers and order statuses as the source store spells them.
SOURCE_TIERS = ("Gold", "Silver", "Bronze")
SOURCE_STATUSES = (
    "Pending", "Completed", "Canceled", "Processing",
    "Shipped", "Delivered", "Returned", "Failed",
)
# The replica stores both domains in lower case.
REPLICA_TIERS = tuple(t.lower() for t in SOURCE_TIERS)
REPLICA_STATUSES = tuple(s.lower() for s in SOURCE_STATUSES)

# Topics of the event stream.
USER_TOPIC = "shop.user.created"
REVIEW_TOPIC = "shop.review.created"
TOPIC_HANDLERS = {USER_TOPIC: "users", REVIEW_TOPIC: "reviews"}


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


@dataclass(frozen=True)
class TableSpec:
    """One shop entity as the source logs it and the replica stores it."""

    name: str                      # table name in the change log
    replica: str                   # replica (staging) table name
    schema: T.StructType
    required: tuple[str, ...]      # not null in the stores
    max_lengths: dict[str, int] = field(default_factory=dict)   # replica column widths
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)  # replica enums
    non_negative: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    case_blind_unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def timestamps(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]


USERS = TableSpec(
    name="users",
    replica="rep_users",
    schema=T.StructType([
        _f("user_id", T.LongType()), _f("first_name", T.StringType()),
        _f("last_name", T.StringType()), _f("email", T.StringType()),
        _f("phone", T.StringType()), _f("registration_date", TS),
        _f("loyalty_status", T.StringType()),
    ]),
    required=("user_id", "first_name", "last_name", "email", "registration_date"),
    max_lengths={"first_name": 100, "last_name": 100, "email": 255, "phone": 20},
    domains={"loyalty_status": REPLICA_TIERS},
    case_blind_unique=("email",),
)

CATEGORIES = TableSpec(
    name="productcategories",
    replica="rep_categories",
    schema=T.StructType([
        _f("category_id", T.LongType()), _f("name", T.StringType()),
        _f("parent_category_id", T.LongType()),
    ]),
    required=("category_id", "name"),
    max_lengths={"name": 100},
)

PRODUCTS = TableSpec(
    name="products",
    replica="rep_products",
    schema=T.StructType([
        _f("product_id", T.LongType()), _f("name", T.StringType()),
        _f("description", T.StringType()), _f("category_id", T.LongType()),
        _f("price", MONEY), _f("stock_quantity", T.IntegerType()),
        _f("creation_date", TS),
    ]),
    required=("product_id", "name", "price", "stock_quantity"),
    max_lengths={"name": 100},
    non_negative=("price", "stock_quantity"),
)

ORDERS = TableSpec(
    name="orders",
    replica="rep_orders",
    schema=T.StructType([
        _f("order_id", T.LongType()), _f("user_id", T.LongType()),
        _f("order_date", TS), _f("total_amount", MONEY),
        _f("status", T.StringType()), _f("delivery_date", TS),
    ]),
    required=("order_id", "order_date", "total_amount", "status"),
    domains={"status": REPLICA_STATUSES},
    non_negative=("total_amount",),
)

ORDER_DETAILS = TableSpec(
    name="orderdetails",
    replica="rep_orderdetails",
    schema=T.StructType([
        _f("order_detail_id", T.LongType()), _f("order_id", T.LongType()),
        _f("product_id", T.LongType()), _f("quantity", T.IntegerType()),
        _f("price_per_unit", MONEY), _f("total_price", MONEY),
    ]),
    required=("order_detail_id", "quantity", "price_per_unit", "total_price"),
    non_negative=("price_per_unit", "total_price"),
    positive=("quantity",),
)

REVIEWS = TableSpec(
    name="reviews",
    replica="rep_reviews",
    schema=T.StructType([
        _f("review_id", T.LongType()), _f("user_id", T.LongType()),
        _f("product_id", T.LongType()), _f("rating", T.IntegerType()),
        _f("review_text", T.StringType()), _f("created_at", TS),
    ]),
    required=("review_id", "user_id", "product_id", "rating"),
    ranges={"rating": (1, 5)},
)

LOYALTY = TableSpec(
    name="loyaltypoints",
    replica="rep_loyaltypoints",
    schema=T.StructType([
        _f("loyalty_id", T.LongType()), _f("user_id", T.LongType()),
        _f("points", T.IntegerType()), _f("reason", T.StringType()),
        _f("created_at", TS),
    ]),
    required=("loyalty_id", "user_id", "points", "reason"),
    max_lengths={"reason": 255},
)

SHOP_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (USERS, CATEGORIES, PRODUCTS, ORDERS, ORDER_DETAILS, REVIEWS, LOYALTY)
}
BY_REPLICA: dict[str, TableSpec] = {spec.replica: spec for spec in SHOP_TABLES.values()}

# Foreign keys between replica tables: (child, column, parent).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("rep_orders", "user_id", "rep_users"),
    ("rep_orderdetails", "order_id", "rep_orders"),
    ("rep_orderdetails", "product_id", "rep_products"),
    ("rep_reviews", "user_id", "rep_users"),
    ("rep_reviews", "product_id", "rep_products"),
    ("rep_loyaltypoints", "user_id", "rep_users"),
    ("rep_products", "category_id", "rep_categories"),
    ("rep_categories", "parent_category_id", "rep_categories"),
)

AUDIT_LOG = T.StructType([
    _f("log_id", T.LongType()), _f("change_id", T.LongType()),
    _f("table_name", T.StringType()), _f("operation", T.StringType()),
    _f("user_id", T.LongType()), _f("operation_time", TS),
    _f("old_data", T.StringType()), _f("new_data", T.StringType()),
    _f("is_processed", T.BooleanType()),
])

TOPIC_MESSAGES = T.StructType([
    _f("topic", T.StringType()), _f("partition", T.IntegerType()),
    _f("offset", T.LongType()), _f("value", T.StringType()),
    _f("broker_time", TS),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **{spec.replica: spec.schema for spec in SHOP_TABLES.values()},
    "audit_log": AUDIT_LOG,
    "category_log": AUDIT_LOG,
    "topic_messages": TOPIC_MESSAGES,
}

# Declared event fields: name -> (kind, required). Kinds: "string", "integer",
# "timestamp" (an ISO text). Every key must be present; "required" also
# forbids a JSON null.
USER_EVENT_FIELDS: dict[str, tuple[str, bool]] = {
    "first_name": ("string", True),
    "last_name": ("string", True),
    "email": ("string", True),
    "phone": ("string", False),
    "registration_date": ("timestamp", True),
    "loyalty_status": ("string", False),
}
REVIEW_EVENT_FIELDS: dict[str, tuple[str, bool]] = {
    "user_id": ("integer", True),
    "product_id": ("integer", True),
    "rating": ("integer", True),
    "review_text": ("string", False),
    "created_at": ("timestamp", False),
}
EVENT_FIELDS = {USER_TOPIC: USER_EVENT_FIELDS, REVIEW_TOPIC: REVIEW_EVENT_FIELDS}

# Limits a user event must respect to be stored (the store's column widths).
USER_EVENT_LENGTHS = {"first_name": 100, "last_name": 100, "email": 255, "phone": 20}

# The strict profile's text limits (row validators of batch loads).
STRICT_LENGTHS: dict[str, dict[str, int]] = {
    "rep_users": {"first_name": 50, "last_name": 50, "email": 255, "phone": 20},
    "rep_categories": {"name": 100},
    "rep_products": {"name": 100},
    "rep_loyaltypoints": {"reason": 255},
}
