"""Schemas of the landed feeds and the six stored tables.

Column names are English; the stored tables keep the data values of the
original application (status words such as ``NOVO``).  Text limits are
checked by the quality operators, since Spark does not enforce varchar
lengths on Parquet.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order statuses: new, fulfilled, awaiting purchase.
STATUS_NEW = "NOVO"
STATUS_FULFILLED = "PROCESSADO"
STATUS_AWAITING_PURCHASE = "PENDENTE_COMPRA"
ORDER_STATUSES = (STATUS_NEW, STATUS_FULFILLED, STATUS_AWAITING_PURCHASE)

# Purchase request status written with every new request.
REQUEST_PENDING = "PENDENTE"
REQUEST_CLOSED = "ATENDIDO"  # the order that needed it has been shipped

# Name prefix for products first registered by a supplier receipt.
PLACEHOLDER_NAME_PREFIX = "Produto "

QUANTITY = T.DecimalType(10, 2)
MONEY = T.DecimalType(15, 2)

# The 22 text columns of a marketplace order file, in file order.
ORDER_FEED_COLUMNS = (
    "order_id", "order_item_id", "purchase_date", "payments_date", "buyer_email", "buyer_name", "cpf",
    "buyer_phone_number", "sku", "upc", "product_name", "quantity_purchased", "currency", "item_price",
    "ship_service_level", "ship_address_1", "ship_address_2", "ship_address_3", "ship_city", "ship_state",
    "ship_postal_code", "ship_country",
)
SUPPLIER_FEED_COLUMNS = ("sku", "quantity_received")

LANDING_FIELDS = [
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("landed_at", T.TimestampNTZType(), False),
]

ORDER_FEED = T.StructType(LANDING_FIELDS + [T.StructField(c, T.StringType()) for c in ORDER_FEED_COLUMNS])
SUPPLIER_FEED = T.StructType(LANDING_FIELDS + [T.StructField(c, T.StringType()) for c in SUPPLIER_FEED_COLUMNS])

RETURN_FEED = T.StructType(LANDING_FIELDS + [T.StructField(c, T.StringType()) for c in ("order_item_id", "quantity_returned", "reason")])

PRODUCTS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stock", QUANTITY),
])
STOCK_SEED = PRODUCTS

CUSTOMERS = T.StructType([
    T.StructField("cpf", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_cpf", T.StringType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
    T.StructField("total_value", MONEY),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", QUANTITY),
    T.StructField("unit_price", MONEY),
])

STOCK_MOVEMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("quantity_debited", QUANTITY),
    T.StructField("balance_before", QUANTITY),
    T.StructField("balance_after", QUANTITY),
    T.StructField("moved_at", T.TimestampNTZType()),
])

PURCHASE_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity_needed", QUANTITY),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])

# Stored table name -> (schema, key column).  The names are those of the
# stored-state folder; ``STATE_TABLES`` maps them to the logical table names.
STORED_TABLES = {
    "customer_book": (CUSTOMERS, "cpf"),
    "product_stock": (PRODUCTS, "sku"),
    "order_book": (ORDERS, "order_id"),
    "order_book_lines": (ORDER_ITEMS, "order_item_id"),
    "movement_history": (STOCK_MOVEMENTS, "id"),
    "request_history": (PURCHASE_REQUESTS, "id"),
}
LANDED_TABLES = {
    "order_feed": ORDER_FEED,
    "partner_feed": ORDER_FEED,
    "supplier_feed": SUPPLIER_FEED,
    "stock_seed": STOCK_SEED,
    "return_feed": RETURN_FEED,
}

# Logical name of each stored table, as used in snapshots and reports.
STATE_TABLES = {
    "customers": "customer_book",
    "products": "product_stock",
    "orders": "order_book",
    "order_items": "order_book_lines",
    "stock_movements": "movement_history",
    "purchase_requests": "request_history",
}

# Text length limits of the stored tables (characters).
LENGTH_LIMITS = {
    "customers": {"cpf": 20, "name": 150, "email": 150, "phone": 50},
    "products": {"sku": 50, "name": 150},
    "orders": {"order_id": 50, "customer_cpf": 20, "status": 50},
    "order_items": {"order_item_id": 50, "order_id": 50, "sku": 50},
}


# Values a stored table fills in when an insert omits the column.  An explicit
# null stays null; only absent columns take these.
DEFAULTS = {
    "products": {"stock": "0"},
    "orders": {"total_value": "0", "status": STATUS_NEW},
    "stock_movements": {"moved_at": None},
    "purchase_requests": {"requested_at": None, "status": REQUEST_PENDING},
}
