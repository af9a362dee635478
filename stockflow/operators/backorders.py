"""Orders awaiting purchase: which they are, what holds them back, and their requests once they ship."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.allocation import with_opening
from stockflow.operators.numbering import number_rows
from stockflow.sources import schemas as S

VALUE_SUM = "decimal(25,2)"


def waiting_orders(orders: DataFrame) -> DataFrame:
    """Orders with status exactly 'PENDENTE_COMPRA'."""
    return orders.filter(F.col("status") == S.STATUS_AWAITING_PURCHASE)


def close_requests(requests: DataFrame, released: DataFrame) -> DataFrame:
    """All purchase requests, those of the ``released`` orders marked as closed."""
    done = released.select("order_id", F.lit(S.REQUEST_CLOSED).alias("_closed"))
    return (requests.join(done, "order_id", "left").withColumn("status", F.coalesce("_closed", "status"))
            .select(*S.PURCHASE_REQUESTS.fieldNames()))


def blocked_value(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(rank, sku, orders, value, sole_orders, sole_value): skus by the value of the waiting orders they are short for.

    Each line is compared with the stock alone.  The ``sole`` columns count the orders
    that are short of nothing else, which buying this sku would free.
    """
    waiting = waiting_orders(orders).select("order_id", F.coalesce("total_value", F.lit(0)).cast("decimal(15,2)").alias("total"))
    lines = with_opening(items.join(waiting, "order_id"), products)
    short = lines.filter(F.col("opening") < F.col("quantity")).select("order_id", "total", "sku").distinct()
    totals = lambda count, value: (F.count("*").alias(count), F.sum("total").cast(VALUE_SUM).alias(value))
    sole = (short.groupBy("order_id", "total").agg(F.min("sku").alias("sku"), F.max("sku").alias("last"))
            .filter("sku = last").groupBy("sku").agg(*totals("sole_orders", "sole_value")))
    per_sku = (short.groupBy("sku").agg(*totals("orders", "value")).join(sole, "sku", "left")
               .withColumn("sole_orders", F.coalesce("sole_orders", F.lit(0)).cast("long"))
               .withColumn("sole_value", F.coalesce("sole_value", F.lit(0)).cast(VALUE_SUM)))
    return (number_rows(per_sku, [F.col("value").desc(), F.col("sku").asc()], "rank")
            .select("rank", "sku", "orders", "value", "sole_orders", "sole_value"))
