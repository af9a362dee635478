"""Allocation jobs over the stored tables: the work queue, the verdicts and
everything an allocation writes (ledger, purchase requests, statuses, stock).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import allocation as A
from stockflow.operators import ledger as L
from stockflow.plans.common import published, run_timestamp, tables
from stockflow.sources import schemas as S
from stockflow.sources import snapshots as SN
from stockflow.sources.tables import State, read_state


def allocation_inputs(spark: SparkSession, state_dir: str):
    return tables(spark, state_dir, "order_book", "order_book_lines", "product_stock")


def run_allocation(spark: SparkSession, state_dir: str) -> A.Allocation:
    """Allocate the new orders of a state folder as it stands now.

    A caller that wants several outputs passes one result to the functions in
    ``stockflow.operators.ledger``.
    """
    return A.allocate(*allocation_inputs(spark, state_dir))


def prioritize_new_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """New orders as a work queue: value descending (unknown first), then order id."""
    orders, = tables(spark, state_dir, "order_book")
    return A.work_queue(orders).select("order_id", "total_value", "priority").orderBy("priority")


PRIORITIZE_NEW_ORDERS_SQL = """
SELECT order_id, total_value,
       row_number() OVER (ORDER BY total_value DESC NULLS FIRST, order_id ASC) AS priority
FROM order_book WHERE status = 'NOVO'
ORDER BY priority
"""


def allocate_new_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Verdict of every new order: accepted ('PROCESSADO') or awaiting purchase."""
    alloc = run_allocation(spark, state_dir)
    return alloc.verdicts.select("order_id", "total_value", "status")


def flag_short_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each line of a new order with its sku's opening stock and whether that
    stock alone is too small; earlier orders are not considered."""
    orders, items, products = allocation_inputs(spark, state_dir)
    lines = items.join(A.new_orders(orders).select("order_id"), "order_id", "left_semi")
    lines = A.with_opening(lines, products)
    return lines.select(
        "order_id", "order_item_id", "sku", "quantity", F.col("opening").alias("opening_stock"),
        F.coalesce(F.col("opening") < F.col("quantity"), F.lit(False)).alias("is_short"))


FLAG_SHORT_LINES_SQL = """
SELECT l.order_id, l.order_item_id, l.sku, l.quantity,
       CASE WHEN p.sku IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE p.stock END AS opening_stock,
       COALESCE(CASE WHEN p.sku IS NULL THEN 0 ELSE p.stock END < l.quantity, false) AS is_short
FROM order_book_lines l
JOIN order_book o ON o.order_id = l.order_id AND o.status = 'NOVO'
LEFT JOIN product_stock p ON p.sku = l.sku
"""


def fulfillable_orders_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """Whether current stock could ship each new order whole if it were alone."""
    orders, items, products = allocation_inputs(spark, state_dir)
    queue = A.new_orders(orders).select("order_id")
    lines = A.with_opening(items.join(queue, "order_id", "left_semi"), products)
    short = (lines.groupBy("order_id")
             .agg(F.count(F.when(F.coalesce(F.col("opening") < F.col("quantity"), F.lit(False)), 1)).alias("short_lines")))
    return (queue.join(short, "order_id", "left")
            .select("order_id", F.coalesce(F.col("short_lines"), F.lit(0)).cast("long").alias("short_lines"))
            .select("order_id", (F.col("short_lines") == 0).alias("fits"), "short_lines"))


FULFILLABLE_ORDERS_NOW_SQL = """
SELECT o.order_id,
       count(*) FILTER (WHERE COALESCE(CASE WHEN p.sku IS NULL THEN 0 ELSE p.stock END < l.quantity, false)) = 0 AS fits,
       count(*) FILTER (WHERE COALESCE(CASE WHEN p.sku IS NULL THEN 0 ELSE p.stock END < l.quantity, false)) AS short_lines
FROM order_book o
LEFT JOIN order_book_lines l ON l.order_id = o.order_id
LEFT JOIN product_stock p ON p.sku = l.sku
WHERE o.status = 'NOVO'
GROUP BY o.order_id
"""


def stock_at_turn(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each line of a new order with the stock its sku had when the order's turn came."""
    alloc = run_allocation(spark, state_dir)
    _, items, _ = allocation_inputs(spark, state_dir)
    return L.stock_at_turn(alloc, items)


def stock_after_allocation(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every product's stock after the accepted orders are debited."""
    orders, items, products = allocation_inputs(spark, state_dir)
    alloc = run_allocation(spark, state_dir)
    return L.stock_after(alloc, items, products)


def stock_ledger_entries(spark: SparkSession, state_dir: str, run_ts: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Append the ledger rows of an allocation to the stored ledger, and return them."""
    state = read_state(spark, state_dir)

    def append() -> State:
        alloc = run_allocation(spark, state_dir)
        return state.adding(stock_movements=L.ledger_entries(alloc, state.order_items, state.products, state.stock_movements,
                                                             run_timestamp(run_ts)))

    return SN.newest_rows(spark, published(spark, "ledger", append, out_dir), "stock_movements")


def purchase_shortages(spark: SparkSession, state_dir: str, run_ts: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Append the purchase requests of an allocation to the stored ones, and return them."""
    state = read_state(spark, state_dir)

    def append() -> State:
        alloc = run_allocation(spark, state_dir)
        return state.adding(purchase_requests=L.purchase_shortages(alloc, state.order_items, state.purchase_requests,
                                                                   run_timestamp(run_ts)))

    return SN.newest_rows(spark, published(spark, "requests", append, out_dir), "purchase_requests")


def update_order_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stored orders with new orders' statuses replaced by their verdicts."""
    orders, items, products = allocation_inputs(spark, state_dir)
    alloc = run_allocation(spark, state_dir)
    return L.updated_orders(alloc, orders)


def decision_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """One readable message per allocated order, in queue order."""
    return L.decision_log(run_allocation(spark, state_dir)).orderBy("position")


def overdrawn_skus(spark: SparkSession, state_dir: str) -> DataFrame:
    """Skus that end below zero because lines of one order are checked separately."""
    orders, items, products = allocation_inputs(spark, state_dir)
    alloc = run_allocation(spark, state_dir)
    after = L.stock_after(alloc, items, products)
    opening = A.with_opening(after.select("sku"), products).select("sku", F.col("opening").alias("opening_stock"))
    accepted_orders = (L.new_order_lines(alloc, items).filter(F.col("accepted"))
                       .groupBy("sku").agg(F.countDistinct("order_id").alias("accepted_orders")))
    return (after.filter(F.col("stock") < 0)
            .join(opening, "sku")
            .join(accepted_orders, "sku", "left")
            .select("sku", "opening_stock", F.col("stock").alias("final_stock"),
                    F.coalesce(F.col("accepted_orders"), F.lit(0)).cast("long").alias("accepted_orders")))


def fill_rate_by_day(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per purchase day, the share of new orders and of their value that allocation accepts."""
    orders, items, products = allocation_inputs(spark, state_dir)
    alloc = run_allocation(spark, state_dir)
    days = A.new_orders(orders).select("order_id", F.to_date("purchased_at").alias("day"))
    v = alloc.verdicts.join(days, "order_id")
    agg = v.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.sum("total_value").cast("decimal(25,2)").alias("value"),
        F.sum(F.when(F.col("accepted"), F.col("total_value"))).cast("decimal(25,2)").alias("accepted_value"))
    return agg.select(
        "day", "orders", "accepted", "value",
        "accepted_value",
        F.when(F.col("value") != 0, F.coalesce(F.col("accepted_value"), F.lit(0)).cast("double") / F.col("value").cast("double")).alias("fill_rate"))


def sku_demand_vs_stock(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per sku, what new orders ask for against the stock on hand, before allocation."""
    orders, items, products = allocation_inputs(spark, state_dir)
    lines = items.join(A.new_orders(orders).select("order_id"), "order_id", "left_semi")
    per_sku = lines.groupBy("sku").agg(F.countDistinct("order_id").alias("new_orders"),
                                       F.sum("quantity").cast("decimal(20,2)").alias("demand"))
    with_stock = A.with_opening(per_sku, products).withColumnRenamed("opening", "stock")
    gap = F.col("demand") - F.col("stock")
    return with_stock.select(
        "sku", "new_orders", "demand", F.col("stock").cast(S.QUANTITY).alias("stock"),
        F.when(F.col("stock").isNull(), F.lit(None)).when(gap > 0, gap).otherwise(F.lit(0)).cast("decimal(21,2)").alias("shortfall"))


SKU_DEMAND_VS_STOCK_SQL = """
SELECT l.sku, count(DISTINCT l.order_id) AS new_orders, CAST(sum(l.quantity) AS DECIMAL(20,2)) AS demand,
       CASE WHEN max(p.sku) IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE max(p.stock) END AS stock,
       CAST(CASE WHEN max(p.sku) IS NOT NULL AND max(p.stock) IS NULL THEN NULL
            WHEN sum(l.quantity) - COALESCE(max(p.stock), 0) > 0 THEN sum(l.quantity) - COALESCE(max(p.stock), 0)
            ELSE 0 END AS DECIMAL(21,2)) AS shortfall
FROM order_book_lines l
JOIN order_book o ON o.order_id = l.order_id AND o.status = 'NOVO'
LEFT JOIN product_stock p ON p.sku = l.sku
GROUP BY l.sku
"""


# The sequential allocation as a DuckDB recursive query: step k walks the
# stock of every sku past the k-th new order.  It is a test of the distributed
# plan above, written the slow, obvious way.
ALLOCATION_WALK_CTE = """
q AS (SELECT order_id, total_value,
             row_number() OVER (ORDER BY total_value DESC NULLS FIRST, order_id) AS k
      FROM order_book WHERE status = 'NOVO'),
d AS (SELECT q.k, l.sku, max(l.quantity) AS need, sum(l.quantity) AS debit
      FROM order_book_lines l JOIN q ON q.order_id = l.order_id GROUP BY q.k, l.sku),
s0 AS (SELECT DISTINCT d.sku, CAST(CASE WHEN p.sku IS NULL THEN 0 ELSE p.stock END AS DECIMAL(30,2)) AS stock
       FROM d LEFT JOIN product_stock p ON p.sku = d.sku
       UNION ALL SELECT NULL, CAST(0 AS DECIMAL(30,2))),
walk(k, sku, stock, fits) AS (
  SELECT 0, sku, stock, true FROM s0
  UNION ALL
  SELECT k + 1, sku, CASE WHEN fits THEN stock - COALESCE(debit, 0) ELSE stock END, fits
  FROM (SELECT w.k, w.sku, w.stock, dd.debit,
               bool_and(dd.need IS NULL OR NOT COALESCE(w.stock < dd.need, false)) OVER () AS fits
        FROM walk w LEFT JOIN d dd ON dd.k = w.k + 1 AND dd.sku = w.sku
        WHERE w.k < (SELECT count(*) FROM q))
),
verdicts AS (SELECT q.order_id, q.total_value, q.k, v.fits
             FROM q JOIN (SELECT DISTINCT k, fits FROM walk WHERE k > 0) v ON v.k = q.k)"""

ALLOCATE_NEW_ORDERS_SQL = "WITH RECURSIVE " + ALLOCATION_WALK_CTE + """
SELECT order_id, total_value, CASE WHEN fits THEN 'PROCESSADO' ELSE 'PENDENTE_COMPRA' END AS status FROM verdicts
"""

# Lines of new orders with the stock their sku had at the order's turn.
AT_TURN_CTE = ALLOCATION_WALK_CTE + """,
turn AS (
  SELECT l.order_id, l.order_item_id, l.sku, l.quantity, v.k, v.fits, CAST(w.stock AS DECIMAL(10,2)) AS available
  FROM order_book_lines l JOIN verdicts v ON v.order_id = l.order_id
  JOIN walk w ON w.k = v.k - 1 AND w.sku = l.sku)"""

STOCK_AT_TURN_SQL = "WITH RECURSIVE " + AT_TURN_CTE + """
SELECT order_id, order_item_id, sku, quantity, available, COALESCE(available < quantity, false) AS is_short,
       fits AS accepted
FROM turn
"""

STOCK_AFTER_ALLOCATION_SQL = "WITH RECURSIVE " + ALLOCATION_WALK_CTE + """,
final AS (SELECT sku, stock FROM walk WHERE k = (SELECT count(*) FROM q) AND sku IS NOT NULL)
SELECT COALESCE(p.sku, f.sku) AS sku, p.name,
       CAST(CASE WHEN f.sku IS NOT NULL THEN f.stock ELSE p.stock END AS DECIMAL(10,2)) AS stock
FROM product_stock p FULL JOIN final f ON f.sku = p.sku
"""

STOCK_LEDGER_ENTRIES_SQL = "WITH RECURSIVE " + AT_TURN_CTE + """,
applied AS (
  SELECT *, available - COALESCE(sum(quantity) OVER (PARTITION BY order_id, sku ORDER BY order_item_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM turn WHERE fits)
SELECT (SELECT COALESCE(max(id), 0) FROM movement_history) + row_number() OVER (ORDER BY k, order_item_id) AS id,
       sku, order_id, quantity AS quantity_debited, CAST(before AS DECIMAL(10,2)) AS balance_before,
       CAST(before - quantity AS DECIMAL(10,2)) AS balance_after, TIMESTAMP '2026-07-01 00:00:00' AS moved_at
FROM applied
"""

PURCHASE_SHORTAGES_SQL = "WITH RECURSIVE " + AT_TURN_CTE + """
SELECT (SELECT COALESCE(max(id), 0) FROM request_history) + row_number() OVER (ORDER BY k, order_item_id) AS id,
       order_id, sku, CAST(quantity - available AS DECIMAL(10,2)) AS quantity_needed,
       TIMESTAMP '2026-07-01 00:00:00' AS requested_at, 'PENDENTE' AS status
FROM turn WHERE NOT fits AND available < quantity
"""

UPDATE_ORDER_STATUS_SQL = "WITH RECURSIVE " + ALLOCATION_WALK_CTE + """
SELECT o.order_id, o.customer_cpf, o.purchased_at, o.total_value,
       CASE WHEN v.order_id IS NULL THEN o.status WHEN v.fits THEN 'PROCESSADO' ELSE 'PENDENTE_COMPRA' END AS status
FROM order_book o LEFT JOIN verdicts v ON v.order_id = o.order_id
"""

DECISION_LOG_SQL = "WITH RECURSIVE " + ALLOCATION_WALK_CTE + """
SELECT order_id, k AS position,
       'Pedido ' || order_id || ' (R$ ' || COALESCE(CAST(total_value AS VARCHAR), '<NULL>') || '): '
       || CASE WHEN fits THEN 'PROCESSADO' ELSE 'PENDENTE_COMPRA' END || '.' AS message
FROM verdicts
"""

FILL_RATE_BY_DAY_SQL = "WITH RECURSIVE " + ALLOCATION_WALK_CTE + """
SELECT CAST(o.purchased_at AS DATE) AS day, count(*) AS orders, count(*) FILTER (WHERE v.fits) AS accepted,
       CAST(sum(v.total_value) AS DECIMAL(25,2)) AS value,
       CAST(sum(v.total_value) FILTER (WHERE v.fits) AS DECIMAL(25,2)) AS accepted_value,
       CASE WHEN sum(v.total_value) <> 0
            THEN CAST(COALESCE(sum(v.total_value) FILTER (WHERE v.fits), 0) AS DOUBLE) / CAST(sum(v.total_value) AS DOUBLE) END AS fill_rate
FROM verdicts v JOIN order_book o ON o.order_id = v.order_id
GROUP BY 1
"""

OVERDRAWN_SKUS_SQL = "WITH RECURSIVE " + ALLOCATION_WALK_CTE + """,
final AS (SELECT sku, stock FROM walk WHERE k = (SELECT count(*) FROM q) AND sku IS NOT NULL)
SELECT f.sku, CAST(CASE WHEN p.sku IS NULL THEN 0 ELSE p.stock END AS DECIMAL(10,2)) AS opening_stock,
       CAST(f.stock AS DECIMAL(10,2)) AS final_stock,
       (SELECT count(DISTINCT l.order_id) FROM order_book_lines l JOIN verdicts v ON v.order_id = l.order_id
        WHERE v.fits AND l.sku = f.sku) AS accepted_orders
FROM final f LEFT JOIN product_stock p ON p.sku = f.sku
WHERE f.stock < 0
"""
