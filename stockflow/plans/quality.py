"""Data-quality jobs over the stored tables and the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import text as X
from stockflow.operators import intake as I
from stockflow.operators import quality as Q
from stockflow.operators.prefix import previous_in_group
from stockflow.plans.common import tables
from stockflow.plans.intake import VIOLATIONS_CTE
from stockflow.sources import schemas as S


def check_primary_keys(spark: SparkSession, state_dir: str) -> DataFrame:
    """Null or repeated keys in the six stored tables."""
    frames = []
    for name, (_, key) in S.STORED_TABLES.items():
        df, = tables(spark, state_dir, name)
        frames.append(Q.primary_key_violations(df, name, key))
    return Q.union_all(frames)


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{k}' AS column_name, CAST({k} AS VARCHAR) AS row_key "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (("customer_book", "cpf"), ("product_stock", "sku"), ("order_book", "order_id"),
                 ("order_book_lines", "order_item_id"), ("movement_history", "id"), ("request_history", "id")))

# (child table, referencing column, child key, parent table, parent key)
FOREIGN_KEYS = (
    ("order_book", "customer_cpf", "order_id", "customer_book", "cpf"),
    ("order_book_lines", "order_id", "order_item_id", "order_book", "order_id"),
    ("movement_history", "order_id", "id", "order_book", "order_id"),
    ("request_history", "order_id", "id", "order_book", "order_id"),
    ("order_book_lines", "sku", "order_item_id", "product_stock", "sku"),
    ("movement_history", "sku", "id", "product_stock", "sku"),
    ("request_history", "sku", "id", "product_stock", "sku"),
)


def check_foreign_keys(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored rows whose reference to customers, orders or products does not resolve."""
    frames = []
    for child, column, child_key, parent, parent_key in FOREIGN_KEYS:
        c, p = tables(spark, state_dir, child, parent)
        frames.append(Q.foreign_key_violations(c, child, column, child_key, p, parent_key))
    return Q.union_all(frames)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, 'foreign_key' AS rule, '{col}' AS column_name, CAST({ck} AS VARCHAR) AS row_key "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, col, ck, p, pk in FOREIGN_KEYS)


def check_status_domain(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored orders whose status is not one of the three allowed words (null passes)."""
    orders, = tables(spark, state_dir, "order_book")
    return Q.domain_violations(orders, "status", S.ORDER_STATUSES).select("order_id", "status")


CHECK_STATUS_DOMAIN_SQL = """
SELECT order_id, status FROM order_book
WHERE status IS NOT NULL AND status NOT IN ('NOVO', 'PROCESSADO', 'PENDENTE_COMPRA')
"""


def ledger_chain_check(spark: SparkSession, state_dir: str) -> DataFrame:
    """Ledger rows whose balances do not add up, or do not chain to the
    previous row of the same sku within one run (same moved_at)."""
    moves, = tables(spark, state_dir, "movement_history")
    arithmetic = (moves.filter(F.col("balance_after") != F.col("balance_before") - F.col("quantity_debited"))
                  .select("id", "sku", F.lit("arithmetic").alias("rule")))
    chained = previous_in_group(moves, ["sku", "moved_at"], "id", ["balance_after"])
    chain = (chained.filter(F.col("_has_prev") & (F.col("balance_before") != F.col("prev_balance_after")))
             .select("id", "sku", F.lit("chain").alias("rule")))
    return arithmetic.unionByName(chain)


LEDGER_CHAIN_CHECK_SQL = """
SELECT id, sku, 'arithmetic' AS rule FROM movement_history WHERE balance_after <> balance_before - quantity_debited
UNION ALL
SELECT id, sku, 'chain' FROM (
  SELECT id, sku, balance_before,
         lag(balance_after) OVER (PARTITION BY sku, moved_at ORDER BY id) AS prev_after,
         lag(id) OVER (PARTITION BY sku, moved_at ORDER BY id) AS prev_id
  FROM movement_history)
WHERE prev_id IS NOT NULL AND balance_before <> prev_after
"""


def orders_without_items(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored orders that have no order lines at all."""
    orders, items = tables(spark, state_dir, "order_book", "order_book_lines")
    return orders.join(items.select("order_id"), "order_id", "left_anti").select("order_id", "status", "total_value")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, status, total_value FROM order_book o
WHERE NOT EXISTS (SELECT 1 FROM order_book_lines l WHERE l.order_id = o.order_id)
"""


def order_total_mismatch(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored orders whose total differs from the value of their stored lines."""
    orders, items = tables(spark, state_dir, "order_book", "order_book_lines")
    values = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,4)").alias("lines_value"))
    joined = orders.join(values, "order_id")
    return (joined.filter(F.col("total_value").isNull() | (F.col("total_value") != F.col("lines_value")))
            .select("order_id", "total_value", "lines_value",
                    (F.col("total_value") - F.col("lines_value")).cast("decimal(38,4)").alias("difference")))


ORDER_TOTAL_MISMATCH_SQL = """
SELECT o.order_id, o.total_value, CAST(v.lines_value AS DECIMAL(38,4)) AS lines_value,
       CAST(o.total_value - v.lines_value AS DECIMAL(38,4)) AS difference
FROM order_book o JOIN (SELECT order_id, sum(quantity * unit_price) AS lines_value FROM order_book_lines GROUP BY order_id) v
  ON v.order_id = o.order_id
WHERE o.total_value IS NULL OR o.total_value <> v.lines_value
"""


def duplicate_feed_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Item ids on several landed lines (or landed twice), and whether the lines disagree."""
    feed, = tables(spark, state_dir, "order_feed")
    per_landing = (feed.filter(F.col("order_item_id").isNotNull())
                   .groupBy("order_item_id", "file_name", "line_no")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.first(F.struct("order_id", "sku", "quantity_purchased", "item_price")).alias("_v")))
    per_item = per_landing.groupBy("order_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct(F.col("_v")).alias("variants"))
    return (per_item.filter((F.col("lines") > 1) | (F.col("repeated_rows") > 0))
            .select("order_item_id", "lines", F.col("repeated_rows").cast("long").alias("repeated_rows"),
                    "variants", (F.col("variants") > 1).alias("conflicting")))


DUPLICATE_FEED_LINES_SQL = """
WITH per_landing AS (
  SELECT order_item_id, file_name, line_no, count(*) AS rows_,
         any_value({'o': order_id, 's': sku, 'q': quantity_purchased, 'p': item_price}) AS v
  FROM order_feed WHERE order_item_id IS NOT NULL GROUP BY ALL)
SELECT order_item_id, count(*) AS lines, CAST(sum(rows_) - count(*) AS BIGINT) AS repeated_rows,
       count(DISTINCT v) AS variants, count(DISTINCT v) > 1 AS conflicting
FROM per_landing GROUP BY order_item_id
HAVING count(*) > 1 OR sum(rows_) > count(*)
"""


def conflicting_product_names(spark: SparkSession, state_dir: str) -> DataFrame:
    """Skus sold under two or more distinct names, with the names in binary order."""
    feed, = tables(spark, state_dir, "order_feed")
    pairs = feed.filter(F.col("sku").isNotNull() & F.col("product_name").isNotNull()).select("sku", "product_name").distinct()
    per_sku = pairs.groupBy("sku").agg(F.count(F.lit(1)).alias("name_count"),
                                       F.array_sort(F.collect_list("product_name")).alias("names"))
    return per_sku.filter(F.col("name_count") >= 2).select("sku", "name_count", "names")


CONFLICTING_PRODUCT_NAMES_SQL = """
SELECT sku, count(DISTINCT product_name) AS name_count, list_sort(list(DISTINCT product_name)) AS names
FROM order_feed WHERE sku IS NOT NULL AND product_name IS NOT NULL
GROUP BY sku HAVING count(DISTINCT product_name) >= 2
"""


def cpf_format_issues(spark: SparkSession, state_dir: str) -> DataFrame:
    """Landed lines whose cpf, without dots and dashes, is not exactly eleven digits."""
    feed, = tables(spark, state_dir, "order_feed")
    lines = I.one_per_landing(feed.select("file_name", "line_no", "cpf"))
    cleaned = X.strip_cpf(F.col("cpf"))
    return (lines.filter(F.col("cpf").isNotNull() & ~cleaned.rlike(X.CPF_DIGITS_PATTERN))
            .select("file_name", "line_no", "cpf", cleaned.alias("cleaned")))


CPF_FORMAT_ISSUES_SQL = """
SELECT DISTINCT file_name, line_no, cpf, replace(replace(cpf, '.', ''), '-', '') AS cleaned
FROM order_feed
WHERE cpf IS NOT NULL AND NOT regexp_matches(replace(replace(cpf, '.', ''), '-', ''), '^[0-9]{11}$')
"""


def customer_contact_drift(spark: SparkSession, state_dir: str) -> DataFrame:
    """Buyer name, email or phone in the feed that differ from the stored customer."""
    feed, customers = tables(spark, state_dir, "order_feed", "customer_book")
    # Collapse repeated buyer records first (map-side), so a guest cpf shared by
    # many rows reaches the join as a handful of rows.
    seen = (feed.select(X.strip_cpf(F.col("cpf")).alias("cpf"), "buyer_name", "buyer_email", "buyer_phone_number")
            .groupBy("cpf", "buyer_name", "buyer_email", "buyer_phone_number").agg(F.count(F.lit(1)).alias("rows")))
    joined = seen.join(customers, "cpf")
    pairs = joined.select(
        "cpf", "rows",
        F.explode(F.array(
            F.struct(F.lit("name").alias("column_name"), F.col("name").alias("stored_value"), F.col("buyer_name").alias("feed_value")),
            F.struct(F.lit("email").alias("column_name"), F.col("email").alias("stored_value"), F.col("buyer_email").alias("feed_value")),
            F.struct(F.lit("phone").alias("column_name"), F.col("phone").alias("stored_value"), F.col("buyer_phone_number").alias("feed_value")),
        )).alias("c"))
    diffs = pairs.filter(F.col("c.stored_value").isNotNull() & F.col("c.feed_value").isNotNull()
                         & (F.col("c.stored_value") != F.col("c.feed_value")))
    return (diffs.groupBy("cpf", F.col("c.column_name").alias("column_name"), F.col("c.stored_value").alias("stored_value"),
                          F.col("c.feed_value").alias("feed_value"))
            .agg(F.sum("rows").cast("long").alias("rows")))


CUSTOMER_CONTACT_DRIFT_SQL = """
WITH f AS (SELECT replace(replace(cpf, '.', ''), '-', '') AS cpf, buyer_name, buyer_email, buyer_phone_number FROM order_feed),
j AS (SELECT f.*, c.name, c.email, c.phone FROM f JOIN customer_book c ON c.cpf = f.cpf)
SELECT cpf, column_name, stored_value, feed_value, count(*) AS rows FROM (
  SELECT cpf, 'name' AS column_name, name AS stored_value, buyer_name AS feed_value FROM j
  UNION ALL SELECT cpf, 'email', email, buyer_email FROM j
  UNION ALL SELECT cpf, 'phone', phone, buyer_phone_number FROM j)
WHERE stored_value IS NOT NULL AND feed_value IS NOT NULL AND stored_value <> feed_value
GROUP BY ALL
"""


def late_lines_for_finished_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Feed lines adding new items to orders already decided (status other than 'NOVO')."""
    feed, orders, items = tables(spark, state_dir, "order_feed", "order_book", "order_book_lines")
    lines = I.one_per_landing(feed.select("file_name", "line_no", "order_id", "order_item_id", "sku", "quantity_purchased"))
    decided = orders.filter(~F.col("status").eqNullSafe(F.lit(S.STATUS_NEW))).select("order_id", F.col("status").alias("order_status"))
    return (lines.filter(F.col("order_item_id").isNotNull())
            .join(decided, "order_id")
            .join(items.select("order_item_id"), "order_item_id", "left_anti")
            .select("file_name", "line_no", "order_id", "order_item_id", "sku", "quantity_purchased", "order_status"))


LATE_LINES_FOR_FINISHED_ORDERS_SQL = """
SELECT DISTINCT f.file_name, f.line_no, f.order_id, f.order_item_id, f.sku, f.quantity_purchased, o.status AS order_status
FROM order_feed f JOIN order_book o ON o.order_id = f.order_id AND o.status IS DISTINCT FROM 'NOVO'
WHERE f.order_item_id IS NOT NULL AND f.order_item_id NOT IN (SELECT order_item_id FROM order_book_lines)
"""


def feed_file_audit(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per landed file: rows, distinct lines, repeats, orders and lines breaking validation."""
    staged = I.clean_order_feed(tables(spark, state_dir, "order_feed")[0])
    per_file = staged.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"), F.count_distinct("order_id").alias("orders"))
    invalid = (I.line_violations(I.one_per_landing(staged)).groupBy("file_name")
               .agg(F.count_distinct("line_no").alias("invalid_lines")))
    return (per_file.join(invalid, "file_name", "left")
            .select("file_name", "landed_at", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated_rows"),
                    "orders", F.coalesce(F.col("invalid_lines"), F.lit(0)).cast("long").alias("invalid_lines")))


FEED_FILE_AUDIT_SQL = "WITH " + VIOLATIONS_CTE + """
SELECT f.file_name, f.landed_at, f.rows, f.lines, f.rows - f.lines AS repeated_rows, f.orders,
       COALESCE(v.invalid_lines, 0) AS invalid_lines
FROM (SELECT file_name, max(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT line_no) AS lines,
             count(DISTINCT order_id) AS orders FROM order_feed GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(DISTINCT line_no) AS invalid_lines FROM violations GROUP BY file_name) v
  ON v.file_name = f.file_name
"""


def reconcile_orders_with_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Fulfilled orders not debited for exactly their lines, other orders that were debited, and waiting ones without a request."""
    return Q.unreconciled_orders(*tables(spark, state_dir, "order_book", "order_book_lines", "movement_history", "request_history"))


RECONCILE_ORDERS_WITH_LEDGER_SQL = """
WITH ordered AS (SELECT order_id, sku, sum(quantity) AS q FROM order_book_lines GROUP BY ALL),
debited AS (SELECT order_id, sku, sum(quantity_debited) AS q FROM movement_history GROUP BY ALL),
amounts AS (
  SELECT o.order_id, k.sku, o.status, d.order_id IS NOT NULL AS moved,
         CAST(coalesce(l.q, 0) AS DECIMAL(20,2)) AS ordered, CAST(coalesce(d.q, 0) AS DECIMAL(20,2)) AS debited
  FROM (SELECT order_id, sku FROM ordered UNION SELECT order_id, sku FROM debited) k JOIN order_book o ON o.order_id = k.order_id
  LEFT JOIN ordered l ON l.order_id = k.order_id AND l.sku IS NOT DISTINCT FROM k.sku
  LEFT JOIN debited d ON d.order_id = k.order_id AND d.sku IS NOT DISTINCT FROM k.sku)
SELECT order_id, 'debit' AS rule, sku, status, ordered, debited FROM amounts WHERE status = 'PROCESSADO' AND ordered <> debited
UNION ALL
SELECT order_id, 'not_fulfilled', sku, status, ordered, debited FROM amounts WHERE status IS DISTINCT FROM 'PROCESSADO' AND moved
UNION ALL
SELECT order_id, 'no_request', NULL, status, NULL, NULL FROM order_book o
WHERE status = 'PENDENTE_COMPRA' AND NOT EXISTS (SELECT 1 FROM request_history r WHERE r.order_id = o.order_id)
"""
