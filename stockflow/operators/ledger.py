"""What an allocation writes: stock at each order's turn, debits, ledger rows,
purchase requests, new statuses and decision messages.

Once the verdicts are known every output is a single pass: a skew-proof
running sum per sku (see ``prefix``) and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.messages import decision_message
from stockflow.operators.allocation import Allocation, with_opening
from stockflow.operators.lineage import cut_lineage
from stockflow.operators.numbering import number_rows
from stockflow.operators.prefix import exclusive_running_sums
from stockflow.sources import schemas as S


def demand_at_turn(alloc: Allocation) -> DataFrame:
    """(order_id, sku, available): the sku's stock when the order's turn came, i.e.
    opening stock minus the debits of accepted orders of higher priority."""
    rows = alloc.demand.join(alloc.verdicts.select("order_id", "accepted"), "order_id")
    sums = exclusive_running_sums(rows, "sku", alloc.bucket, [F.col("priority")],
                                  {"taken": F.when(F.col("accepted"), F.col("debit"))})
    return sums.select("order_id", "sku", (F.col("opening") - F.col("taken")).cast(S.QUANTITY).alias("available"))


def new_order_lines(alloc: Allocation, items: DataFrame) -> DataFrame:
    """Lines of new orders with their order's priority, bucket and verdict."""
    return items.join(alloc.verdicts.select("order_id", "priority", "bucket", "accepted"), "order_id")


def stock_at_turn(alloc: Allocation, items: DataFrame) -> DataFrame:
    """Every line of a new order with the stock its sku had at the order's turn."""
    lines = new_order_lines(alloc, items).join(demand_at_turn(alloc), ["order_id", "sku"])
    return lines.select(
        "order_id", "order_item_id", "sku", "quantity", "available",
        F.coalesce(F.col("available") < F.col("quantity"), F.lit(False)).alias("is_short"),
        "accepted",
    )


def stock_after(alloc: Allocation, items: DataFrame, products: DataFrame) -> DataFrame:
    """Products after the accepted debits; skus used by new orders but never
    stored appear with a null name and opening stock 0."""
    lines = new_order_lines(alloc, items)
    debits = (lines.filter(F.col("accepted")).groupBy("sku").agg(F.sum("quantity").alias("debited")))
    unseen = (lines.select("sku").distinct().join(products.select("sku"), "sku", "left_anti")
              .select("sku", F.lit(None).cast("string").alias("name"), F.lit(0).cast(S.QUANTITY).alias("stock")))
    catalogue = products.select("sku", "name", "stock").unionByName(unseen)
    return (catalogue.join(debits, "sku", "left")
            .select("sku", "name", (F.col("stock") - F.coalesce(F.col("debited"), F.lit(0))).cast(S.QUANTITY).alias("stock")))


def stored_max_id(history: DataFrame) -> int:
    """The largest stored id, 0 for an empty history (one scalar aggregate)."""
    return int(history.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).first()[0])


def ledger_entries(alloc: Allocation, items: DataFrame, products: DataFrame, history: DataFrame,
                   run_ts: Column) -> DataFrame:
    """One stock movement per line of each accepted order, applied in priority
    order and by item id within an order, numbered after the stored ledger."""
    lines = with_opening(new_order_lines(alloc, items).filter(F.col("accepted")), products)
    order = [F.col("priority"), F.col("order_item_id")]
    sums = exclusive_running_sums(lines, "sku", alloc.bucket, order, {"before": F.col("quantity")})
    moved = sums.select(
        "priority", "order_item_id", "sku", "order_id",
        F.col("quantity").alias("quantity_debited"),
        (F.col("opening") - F.col("before")).cast(S.QUANTITY).alias("balance_before"),
    ).withColumn("balance_after", (F.col("balance_before") - F.col("quantity_debited")).cast(S.QUANTITY))
    # Numbering reads its rows twice, so they are worked out and written before.
    numbered = number_rows(cut_lineage(moved, "movements"), order, "_pos", start=stored_max_id(history))
    return (numbered
            .select(F.col("_pos").alias("id"), "sku", "order_id", "quantity_debited",
                    "balance_before", "balance_after", run_ts.cast("timestamp_ntz").alias("moved_at")))


def purchase_shortages(alloc: Allocation, items: DataFrame, history: DataFrame, run_ts: Column) -> DataFrame:
    """One purchase request per short line of each rejected order, for the
    quantity the sku lacked at the order's turn; numbered after the stored requests."""
    lines = new_order_lines(alloc, items).filter(~F.col("accepted")).join(demand_at_turn(alloc), ["order_id", "sku"])
    short = lines.filter(F.col("available") < F.col("quantity")).select(
        "priority", "order_item_id", "order_id", "sku",
        (F.col("quantity") - F.col("available")).cast(S.QUANTITY).alias("quantity_needed"))
    numbered = number_rows(cut_lineage(short, "short-lines"), [F.col("priority"), F.col("order_item_id")], "_pos", start=stored_max_id(history))
    return (numbered
            .select(F.col("_pos").alias("id"), "order_id", "sku", "quantity_needed",
                    run_ts.cast("timestamp_ntz").alias("requested_at"), F.lit(S.REQUEST_PENDING).alias("status")))


def updated_orders(alloc: Allocation, orders: DataFrame) -> DataFrame:
    """Stored orders with each new order's status replaced by its verdict."""
    verdicts = alloc.verdicts.select("order_id", F.col("status").alias("_verdict"))
    return (orders.join(verdicts, "order_id", "left")
            .select("order_id", "customer_cpf", "purchased_at", "total_value",
                    F.coalesce(F.col("_verdict"), F.col("status")).alias("status")))


def decision_log(alloc: Allocation) -> DataFrame:
    """One readable message per decided order, with its place in the queue."""
    v = alloc.verdicts
    return v.select("order_id", F.col("priority").alias("position"),
                    decision_message(F.col("order_id"), F.col("total_value"), F.col("status")).alias("message"))


def last_run_time(ledger: DataFrame, requests: DataFrame) -> Column:
    """The latest time in the ledger and the purchase requests, as a literal; null if neither has one."""
    times = ledger.select("moved_at").union(requests.select("requested_at"))
    return F.lit(times.agg(F.max("moved_at").cast("string")).first()[0]).cast("timestamp_ntz")


def reopened_orders(orders: DataFrame, ledger: DataFrame, requests: DataFrame, undone: Column) -> DataFrame:
    """(order_id, reopened, movements, requests): orders named by rows of the run at ``undone``.

    ``reopened`` is the status that the other rows show; a status that no allocation gives stays.
    """
    rows = (ledger.select("order_id", F.col("moved_at").alias("at"), F.lit(True).alias("moved"))
            .union(requests.select("order_id", F.col("requested_at").alias("at"), F.lit(False).alias("moved"))))
    gone, moved = F.coalesce(F.col("at") == undone, F.lit(False)), F.col("moved")
    per_order = rows.groupBy("order_id").agg(
        F.count_if(gone & moved).alias("movements"), F.count_if(gone & ~moved).alias("requests"),
        F.bool_or(~gone & moved).alias("still_moved"), F.bool_or(~gone & ~moved).alias("still_asked"))
    shown = (F.when(F.col("still_moved"), S.STATUS_FULFILLED).when(F.col("still_asked"), S.STATUS_AWAITING_PURCHASE).otherwise(S.STATUS_NEW))
    decided = F.coalesce(F.col("status").isin(S.STATUS_FULFILLED, S.STATUS_AWAITING_PURCHASE), F.lit(False))
    return (orders.select("order_id", "status").join(per_order.filter("movements + requests > 0"), "order_id")
            .select("order_id", F.when(decided, shown).otherwise(F.col("status")).alias("reopened"), "movements", "requests"))


def returned_stock(products: DataFrame, removed: DataFrame) -> DataFrame:
    """Products with the quantities of ``removed`` ledger rows added back; an unknown stock stays unknown."""
    back = removed.groupBy("sku").agg(F.sum("quantity_debited").alias("_back"))
    return (products.join(back, "sku", "left")
            .select("sku", "name", (F.col("stock") + F.coalesce("_back", F.lit(0))).cast(S.QUANTITY).alias("stock")))
