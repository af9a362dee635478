"""Order feed jobs: staging, typing, validation, and the insert-if-absent loads
of customers, products, orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import intake as I
from stockflow.operators import normalize as N
from stockflow.operators.batch import recover_refused
from stockflow.plans.common import published, tables, written
from stockflow.session import own_run, work_path
from stockflow.sources import schemas as S
from stockflow.sources import snapshots as SN
from stockflow.sources.feeds import read_order_files, read_supplier_files
from stockflow.sources.tables import read_state

STAGED_COLUMNS = ["file_name", "line_no", "landed_at", *S.ORDER_FEED_COLUMNS]


def staged_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    feed, = tables(spark, state_dir, "order_feed")
    return I.clean_order_feed(feed)


def checked_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Cleaned feed with one row per landing key."""
    return I.one_per_landing(staged_feed(spark, state_dir))


def usable_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    return I.usable_lines(checked_feed(spark, state_dir))


def stage_order_feed(spark: SparkSession, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every landed order line as text, with cpf, quantity and price cleaned."""
    return written(spark, "staged-orders", lambda: staged_feed(spark, state_dir).select(STAGED_COLUMNS), out_dir)


STAGE_ORDER_FEED_SQL = """
SELECT file_name, line_no, landed_at, order_id, order_item_id, purchase_date, payments_date, buyer_email,
       buyer_name, replace(replace(cpf, '.', ''), '-', '') AS cpf, buyer_phone_number, sku, upc, product_name,
       replace(quantity_purchased, ',', '.') AS quantity_purchased, currency, replace(item_price, ',', '.') AS item_price,
       ship_service_level, ship_address_1, ship_address_2, ship_address_3, ship_city, ship_state,
       ship_postal_code, ship_country
FROM order_feed
"""


def stage_order_files(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Landed order CSV files read by position and cleaned, as ``stage_order_feed`` rows."""
    return I.clean_order_feed(read_order_files(spark, paths, strict).rows).select(STAGED_COLUMNS)


def stage_supplier_files(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Landed supplier CSV files read by position, values unchanged."""
    return read_supplier_files(spark, paths, strict).rows


def stage_supplier_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every landed supplier receipt as text, unchanged."""
    feed, = tables(spark, state_dir, "supplier_feed")
    return feed


STAGE_SUPPLIER_FEED_SQL = """
SELECT file_name, line_no, landed_at, sku, quantity_received FROM supplier_feed
"""


def parse_feed_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Typed view of every landed line, repeats kept."""
    typed = I.typed_lines(staged_feed(spark, state_dir))
    return typed.select("file_name", "line_no", "order_id", "order_item_id", "customer_cpf", "purchased_at",
                        "sku", "quantity", "unit_price", "line_value")


# Shared DuckDB building blocks: the cleaned feed, its typed numbers and times.
FEED_TYPED_CTE = r"""
cleaned AS (
  SELECT *, replace(replace(cpf_raw, '.', ''), '-', '') AS cpf,
         replace(qty_raw, ',', '.') AS qty_txt, replace(price_raw, ',', '.') AS price_txt
  FROM (SELECT * RENAME (cpf AS cpf_raw, quantity_purchased AS qty_raw, item_price AS price_raw) FROM order_feed)
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(qty_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$') THEN TRY_CAST(trim(qty_txt) AS DECIMAL(16,8)) END AS q,
    CASE WHEN regexp_matches(price_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$') THEN TRY_CAST(trim(price_txt) AS DECIMAL(21,8)) END AS p,
    CASE WHEN regexp_matches(purchase_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$')
         THEN TRY_CAST(purchase_date AS TIMESTAMP) END AS ts
  FROM cleaned
)"""

PARSE_FEED_LINES_SQL = "WITH " + FEED_TYPED_CTE + r"""
SELECT file_name, line_no, order_id, order_item_id, cpf AS customer_cpf, ts AS purchased_at, sku,
       TRY_CAST(round(q, 2) AS DECIMAL(10,2)) AS quantity, TRY_CAST(round(p, 2) AS DECIMAL(15,2)) AS unit_price,
       TRY_CAST(round(CASE WHEN regexp_matches(qty_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$') THEN TRY_CAST(trim(qty_txt) AS DECIMAL(17,8)) END * p, 2)
                AS DECIMAL(28,2)) AS line_value
FROM typed
"""

# Violations of one landed line (one row per landing key), as DuckDB SQL.
VIOLATIONS_CTE = FEED_TYPED_CTE + r""",
landed AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) = 1),
checks AS (
  SELECT file_name, line_no, order_id, unnest([
    CASE WHEN order_id IS NULL THEN {'rule': 'missing', 'column_name': 'order_id'} END,
    CASE WHEN order_item_id IS NULL THEN {'rule': 'missing', 'column_name': 'order_item_id'} END,
    CASE WHEN sku IS NULL THEN {'rule': 'missing', 'column_name': 'sku'} END,
    CASE WHEN qty_txt IS NULL THEN {'rule': 'missing', 'column_name': 'quantity_purchased'} END,
    CASE WHEN price_txt IS NULL THEN {'rule': 'missing', 'column_name': 'item_price'} END,
    CASE WHEN qty_txt IS NOT NULL AND NOT regexp_matches(qty_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$') THEN {'rule': 'number', 'column_name': 'quantity_purchased'} END,
    CASE WHEN price_txt IS NOT NULL AND NOT regexp_matches(price_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$') THEN {'rule': 'number', 'column_name': 'item_price'} END,
    CASE WHEN regexp_matches(qty_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$')
          AND COALESCE(abs(round(TRY_CAST(trim(qty_txt) AS DECIMAL(38,8)), 2)) >= 100000000, true) THEN {'rule': 'range', 'column_name': 'quantity_purchased'} END,
    CASE WHEN regexp_matches(price_txt, '^ *[+-]?[0-9]+(\.[0-9]{1,8})? *$')
          AND COALESCE(abs(round(TRY_CAST(trim(price_txt) AS DECIMAL(38,8)), 2)) >= 10000000000000, true) THEN {'rule': 'range', 'column_name': 'item_price'} END,
    CASE WHEN purchase_date IS NOT NULL AND ts IS NULL THEN {'rule': 'date', 'column_name': 'purchase_date'} END,
    CASE WHEN length(order_id) > 50 THEN {'rule': 'length', 'column_name': 'order_id'} END,
    CASE WHEN length(order_item_id) > 50 THEN {'rule': 'length', 'column_name': 'order_item_id'} END,
    CASE WHEN length(sku) > 50 THEN {'rule': 'length', 'column_name': 'sku'} END,
    CASE WHEN length(cpf) > 20 THEN {'rule': 'length', 'column_name': 'cpf'} END,
    CASE WHEN length(buyer_name) > 150 THEN {'rule': 'length', 'column_name': 'buyer_name'} END,
    CASE WHEN length(buyer_email) > 150 THEN {'rule': 'length', 'column_name': 'buyer_email'} END,
    CASE WHEN length(product_name) > 150 THEN {'rule': 'length', 'column_name': 'product_name'} END,
    CASE WHEN length(buyer_phone_number) > 50 THEN {'rule': 'length', 'column_name': 'buyer_phone_number'} END
  ]) AS v
  FROM landed
),
violations AS (SELECT file_name, line_no, order_id, v.rule AS rule, v.column_name AS column_name FROM checks WHERE v IS NOT NULL),
usable AS (
  SELECT * FROM landed
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM violations WHERE order_id IS NOT NULL)
)"""


def validate_order_feed(spark: SparkSession, state_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Write every rule a landed line breaks; with ``strict`` the job then raises when any exists."""
    find = lambda: I.line_violations(checked_feed(spark, state_dir)).select("file_name", "line_no", "rule", "column_name")
    violations = written(spark, "feed-violations", find, out_dir)
    if strict and not violations.isEmpty():
        raise ValueError("the order feed breaks the stored-table rules; see validate_order_feed")
    return violations


VALIDATE_ORDER_FEED_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT file_name, line_no, rule, column_name FROM violations
"""


def distinct_customers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct buyer records (cleaned cpf, name, email, phone) of the whole feed."""
    feed = staged_feed(spark, state_dir)
    return (feed.filter(F.col("cpf").isNotNull() & (F.col("cpf") != ""))
            .select("cpf", F.col("buyer_name").alias("name"), F.col("buyer_email").alias("email"),
                    F.col("buyer_phone_number").alias("phone")).distinct())


DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT replace(replace(cpf, '.', ''), '-', '') AS cpf, buyer_name AS name, buyer_email AS email,
       buyer_phone_number AS phone
FROM order_feed
WHERE replace(replace(cpf, '.', ''), '-', '') <> ''
"""


def distinct_products(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct (sku, product name) pairs of the whole feed, each with stock 0."""
    feed, = tables(spark, state_dir, "order_feed")
    return (feed.filter(F.col("sku").isNotNull()).select("sku", F.col("product_name").alias("name")).distinct()
            .withColumn("stock", F.lit(0).cast(S.QUANTITY)))


DISTINCT_PRODUCTS_SQL = """
SELECT DISTINCT sku, product_name AS name, CAST(0 AS DECIMAL(10,2)) AS stock FROM order_feed WHERE sku IS NOT NULL
"""


def order_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """One header per order id of the usable lines, stored or not."""
    return N.feed_orders(usable_feed(spark, state_dir)).select(
        "order_id", "customer_cpf", "purchased_at", F.col("lines").cast("long").alias("lines"), "total_value")


ORDER_TOTALS_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT order_id, max(cpf) AS customer_cpf, max(ts) AS purchased_at, count(*) AS lines,
       CAST(round(sum(q * p), 2) AS DECIMAL(15,2)) AS total_value
FROM usable GROUP BY order_id
"""


def _load(spark: SparkSession, state_dir: str, table: str, out_dir: str | None) -> DataFrame:
    """One stored table with the rows first seen in the usable feed lines, published with the other tables unchanged."""
    state = read_state(spark, state_dir)
    load = lambda: state.adding(**{table: N.first_seen(state, usable_feed(spark, state_dir))[table]})
    return getattr(SN.read_snapshot(spark, published(spark, f"load-{table}", load, out_dir)), table)


def load_customers(spark: SparkSession, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored customers plus those first seen in the usable feed lines."""
    return _load(spark, state_dir, "customers", out_dir)


LOAD_CUSTOMERS_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT cpf, name, email, phone FROM customer_book
UNION ALL
SELECT cpf, m.name, m.email, m.phone FROM (
  SELECT cpf, min({'n0': buyer_name IS NOT NULL, 'name': buyer_name, 'e0': buyer_email IS NOT NULL,
                   'email': buyer_email, 'p0': buyer_phone_number IS NOT NULL, 'phone': buyer_phone_number}) AS m
  FROM usable WHERE cpf IS NOT NULL AND cpf <> '' AND cpf NOT IN (SELECT cpf FROM customer_book)
  GROUP BY cpf)
"""


def load_products(spark: SparkSession, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored products plus skus first seen in the usable feed lines, at zero stock."""
    return _load(spark, state_dir, "products", out_dir)


LOAD_PRODUCTS_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT sku, name, stock FROM product_stock
UNION ALL
SELECT sku, CASE WHEN count(*) > count(product_name) THEN NULL ELSE min(product_name) END AS name,
       CAST(0 AS DECIMAL(10,2)) AS stock
FROM usable WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_stock)
GROUP BY sku
"""


def load_orders(spark: SparkSession, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored orders plus headers of orders first seen in the usable feed lines."""
    return _load(spark, state_dir, "orders", out_dir)


LOAD_ORDERS_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT order_id, customer_cpf, purchased_at, total_value, status FROM order_book
UNION ALL
SELECT order_id, max(cpf), max(ts), CAST(round(sum(q * p), 2) AS DECIMAL(15,2)), 'NOVO'
FROM usable WHERE order_id NOT IN (SELECT order_id FROM order_book)
GROUP BY order_id
"""


def load_order_items(spark: SparkSession, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored order lines plus lines whose item id is new, typed and rounded."""
    return _load(spark, state_dir, "order_items", out_dir)


LOAD_ORDER_ITEMS_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT order_item_id, order_id, sku, quantity, unit_price FROM order_book_lines
UNION ALL
SELECT order_item_id, m.order_id, m.sku, m.quantity, m.unit_price FROM (
  SELECT order_item_id,
         min({'order_id': order_id, 'sku': sku, 'quantity': CAST(round(q, 2) AS DECIMAL(10,2)),
              'unit_price': CAST(round(p, 2) AS DECIMAL(15,2))}) AS m
  FROM usable WHERE order_item_id NOT IN (SELECT order_item_id FROM order_book_lines)
  GROUP BY order_item_id)
"""


def recover_refused_orders(spark: SparkSession, state_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair known misspellings in refused orders; returns the orders that can then be loaded.

    Writes their repaired lines to ``lines``, in the columns of the feed, and what
    the other orders still break to ``violations``.
    """
    feed, = tables(spark, state_dir, "order_feed")
    target = out_dir or work_path(spark, "recovered-orders")
    with own_run(spark, "recovery-run"):
        found = recover_refused(feed)
        found.lines.write.mode("errorifexists").parquet(f"{target}/lines")
        found.violations.write.mode("errorifexists").parquet(f"{target}/violations")
        found.orders.write.mode("errorifexists").parquet(f"{target}/orders")
    return spark.read.parquet(f"{target}/orders").select("order_id", "customer_cpf", "purchased_at", "lines", "total_value", "repaired_lines")


# The same feed once more, with repaired texts for the orders that the rules refuse.
RECOVER_REFUSED_ORDERS_SQL = r"""
WITH judged AS (FROM ({violations}) SELECT DISTINCT order_id),
blank AS (SELECT order_id FROM order_feed GROUP BY order_id HAVING max(replace(replace(cpf, '.', ''), '-', '')) = ''),
plain AS (
  SELECT *, regexp_replace(quantity_purchased, '^R\$ *', '') AS q0, regexp_replace(item_price, '^R\$ *', '') AS p0
  FROM order_feed WHERE order_id IN (SELECT order_id FROM judged) AND order_id NOT IN (SELECT order_id FROM blank WHERE order_id IS NOT NULL)),
fixed AS (
  SELECT * REPLACE (
    regexp_replace(purchase_date, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})$', '\3-\2-\1') AS purchase_date,
    CASE WHEN regexp_matches(q0, '^[+-]?[0-9]{{1,3}}(\.[0-9]{{3}})+,[0-9]+$') THEN replace(q0, '.', '') ELSE q0 END AS quantity_purchased,
    CASE WHEN regexp_matches(p0, '^[+-]?[0-9]{{1,3}}(\.[0-9]{{3}})+,[0-9]+$') THEN replace(p0, '.', '') ELSE p0 END AS item_price),
    purchase_date AS d1, quantity_purchased AS q1, item_price AS p1
  FROM plain),
{again}
SELECT order_id, max(cpf) AS customer_cpf, max(ts) AS purchased_at, count(*) AS lines, CAST(round(sum(q * p), 2) AS DECIMAL(15,2)) AS total_value,
       count(*) FILTER (WHERE purchase_date IS DISTINCT FROM d1 OR qty_raw IS DISTINCT FROM q1 OR price_raw IS DISTINCT FROM p1) AS repaired_lines
FROM usable GROUP BY order_id
""".format(violations="WITH " + VIOLATIONS_CTE + " SELECT order_id FROM violations WHERE order_id IS NOT NULL",
           again=VIOLATIONS_CTE.replace("FROM order_feed", "FROM fixed"))
