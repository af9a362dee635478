"""A sequence of landed files processed as consecutive all-or-nothing batches.

Processing files one by one (normalise, then allocate all new orders against
the stock left by earlier files) is equivalent to one pass over all files:

* a file with any invalid line, or an order without a customer, is quarantined whole;
* every key is decided by the earliest file that holds it (stored rows win),
  so each new row remembers the rank of the file that created it;
* an order is allocated with the batch of the file that created it (stored
  new orders with the first accepted file), seeing only the lines present by
  then; allocation runs once, in (file rank, value priority) order.

The result is the same as a loop over files, but costs one allocation run
instead of one per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators import allocation as A
from stockflow.operators import intake as I
from stockflow.operators import ledger as L
from stockflow.operators.batch import checked_lines, debit_products
from stockflow.operators.lineage import cut_lineage
from stockflow.operators.normalize import absent, insert_if_absent, typed_lines
from stockflow.operators.numbering import number_rows
from stockflow.sources import schemas as S
from stockflow.sources.tables import State

RANK = "file_rank"


@dataclass(frozen=True)
class FileRun:
    state: State              # tables after the last file
    files: DataFrame          # (file_name, landed_at, file_rank, quarantined)
    violations: DataFrame     # line violations of quarantined files


def rank_files(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at, file_rank): files in landing order, then by name."""
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return number_rows(files, [F.col("landed_at").asc(), F.col("file_name").asc()], RANK)


def _first_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row of the earliest file holding the key; within it, the smallest row."""
    return (df.groupBy(key).agg(F.min(F.struct(RANK, *columns)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in [RANK, *columns]]))


def process_files(state: State, feed: DataFrame, run_ts: Column) -> FileRun:
    """Process every landed file of ``feed`` in landing order, each as one batch."""
    checked = checked_lines(feed)
    files = cut_lineage(rank_files(checked), "file-ranks")
    # An order whose greatest cpf is '' points at no customer, which stops its file like a broken rule.
    blank = (checked.filter(F.col("order_id").isNotNull()).groupBy("file_name", "order_id")
             .agg(F.max("cpf").alias("_cpf"), F.min("line_no").alias("line_no")).filter(F.col("_cpf") == "")
             .select("file_name", "line_no", "order_id", F.lit("missing").alias("rule"), F.lit("cpf").alias("column_name")))
    violations = I.line_violations(checked, F.col("_broken")).unionByName(blank)
    bad_files = violations.select("file_name").distinct().withColumn("quarantined", F.lit(True))
    files = files.join(bad_files, "file_name", "left").withColumn("quarantined", F.coalesce("quarantined", F.lit(False)))
    lines = checked.drop("_broken").join(files.filter(~F.col("quarantined")).select("file_name", RANK), "file_name")
    usable = cut_lineage(lines, "file-usable")
    typed = typed_lines(usable)

    customers = _first_per_key(
        usable.filter(F.col("cpf").isNotNull() & (F.col("cpf") != ""))
        .select(RANK, "cpf", F.col("buyer_name").alias("name"), F.col("buyer_email").alias("email"),
                F.col("buyer_phone_number").alias("phone")), "cpf", ["name", "email", "phone"]).drop(RANK)
    products = (_first_per_key(usable.filter(F.col("sku").isNotNull()).select(RANK, "sku", F.col("product_name").alias("name")),
                               "sku", ["name"]).drop(RANK).withColumn("stock", F.lit(0).cast(S.QUANTITY)))
    per_file_orders = typed.groupBy("order_id", RANK).agg(
        F.max("customer_cpf").alias("customer_cpf"), F.max("purchased_at").alias("purchased_at"),
        F.round(F.sum(F.col("_q") * F.col("_p")), 2).cast(S.MONEY).alias("total_value"))
    orders = (_first_per_key(per_file_orders, "order_id", ["customer_cpf", "purchased_at", "total_value"])
              .withColumn("status", F.lit(S.STATUS_NEW)))
    items = _first_per_key(typed.select(RANK, "order_item_id", "order_id", "sku", "quantity", "unit_price"),
                           "order_item_id", ["order_id", "sku", "quantity", "unit_price"])

    stored_orders = state.orders.withColumn(RANK, F.lit(0).cast("long"))
    stored_items = state.order_items.withColumn(RANK, F.lit(0).cast("long"))
    all_orders = cut_lineage(insert_if_absent(stored_orders, orders, "order_id"), "file-orders")
    all_items = cut_lineage(insert_if_absent(stored_items, items.select(stored_items.columns), "order_item_id"), "file-items")
    loaded = state.adding(customers=absent(state.customers, customers, "cpf")).with_tables(
        products=cut_lineage(insert_if_absent(state.products, products, "sku"), "file-products"),
        orders=all_orders.drop(RANK),
        order_items=all_items.drop(RANK),
    )

    # Stored new orders go with the first accepted file; none is allocated without one.
    first_rank = files.filter(~F.col("quarantined")).agg(F.min(RANK)).first()[0]
    if first_rank is None:
        queue = all_orders.limit(0).withColumn("_batch", F.col(RANK))
    else:
        queue = all_orders.withColumn("_batch", F.when(F.col(RANK) == 0, F.lit(first_rank)).otherwise(F.col(RANK)))
    visible_items = (all_items.join(queue.select("order_id", F.col("_batch")), "order_id")
                     .filter(F.col(RANK) <= F.col("_batch")).select(S.ORDER_ITEMS.fieldNames()))
    alloc = A.allocate(queue, visible_items, loaded.products, batch_column="_batch")
    ledger = L.ledger_entries(alloc, visible_items, loaded.products, state.stock_movements, run_ts)
    requests = L.purchase_shortages(alloc, visible_items, state.purchase_requests, run_ts)
    final = loaded.with_tables(
        products=debit_products(alloc, visible_items, loaded.products),
        orders=L.updated_orders(alloc, loaded.orders),
    ).adding(stock_movements=ledger, purchase_requests=requests)
    quarantined_files = files.filter(F.col("quarantined")).select("file_name")
    return FileRun(state=final, files=files, violations=violations.join(quarantined_files, "file_name", "left_semi"))
