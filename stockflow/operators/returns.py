"""Returned and cancelled goods: back into stock, with a ledger entry each.

Returns of one order line add up to at most its quantity.  With running sums of
what was asked for, the total credited after each return is the smaller of that
sum and the line's quantity, so each credit is a difference of two such totals and
no return has to wait for the one before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import text as X
from stockflow.operators.intake import WIDE_NUMBER, one_per_landing
from stockflow.operators.ledger import stored_max_id
from stockflow.operators.lineage import cut_lineage
from stockflow.operators.numbering import number_rows
from stockflow.operators.prefix import exclusive_running_sums, range_buckets
from stockflow.sources import schemas as S

LANDING_ORDER = ["landed_at", "file_name", "line_no"]


@dataclass(frozen=True)
class Returned:
    ledger: DataFrame       # the new ledger entries
    products: DataFrame     # products with the returned goods
    quarantine: DataFrame   # landed rows that credit nothing, with their reason


def returnable_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_item_id, order_id, sku, sold): lines of fulfilled orders whose product is stored."""
    fulfilled = orders.filter(F.col("status") == S.STATUS_FULFILLED).select("order_id")
    return (items.join(fulfilled, "order_id", "left_semi").join(products.select("sku"), "sku", "left_semi")
            .select("order_item_id", "order_id", "sku", F.greatest("quantity", F.lit(0).cast(S.QUANTITY)).alias("sold")))


def credits(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """The landed returns with ``credit``, what each one gives back, and ``reason`` where it gives nothing."""
    text = X.decimal_comma(F.col("quantity_returned"))
    asked = F.round(F.trim(text).try_cast(WIDE_NUMBER), 2)
    # A readable number too large for any decimal still asks for the whole line.
    too_large = asked.isNull() & ~F.trim(text).startswith("-")
    judged = (one_per_landing(returns).join(lines, "order_item_id", "left")
              .withColumn("reason", F.when(~F.coalesce(X.is_feed_number(text), F.lit(False)), "unreadable quantity")
                          .when(~too_large & ~F.coalesce(asked > 0, F.lit(False)), "no quantity")
                          .when(F.col("sold").isNull(), "no line of a fulfilled order"))
              .withColumn("asked", F.when(F.col("reason").isNull(), F.least(F.coalesce(asked, "sold"), "sold")).cast(S.QUANTITY)))
    judged = cut_lineage(judged, "returns")
    order = [F.col(c) for c in LANDING_ORDER]
    sound = range_buckets(judged.filter("reason IS NULL"), "order_item_id", order)
    summed = exclusive_running_sums(sound, "order_item_id", "_bucket", order, {"earlier": F.col("asked")}).drop("_bucket")
    given = (F.least("sold", F.col("earlier") + F.col("asked")) - F.least("sold", "earlier")).cast(S.QUANTITY)
    credited = (summed.withColumn("credit", given).drop("earlier")
                .withColumn("reason", F.when(F.col("credit") <= 0, "nothing left to return")))
    refused = judged.filter("reason IS NOT NULL").withColumn("credit", F.lit(0).cast(S.QUANTITY))
    return credited.unionByName(refused)


def take_back(returns: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, history: DataFrame,
              run_ts: Column) -> Returned:
    """Credit the returned goods in landing order, each at most with what is left of its order line."""
    judged = cut_lineage(credits(returns, returnable_lines(orders, items, products)), "credits")
    sound = judged.filter("reason IS NULL").select(*LANDING_ORDER, "order_id", "sku", "credit")
    order = [F.col(c) for c in LANDING_ORDER]
    before = exclusive_running_sums(range_buckets(sound, "sku", order), "sku", "_bucket", order, {"back": F.col("credit")})
    balance = (F.col("stock") + F.col("back")).cast(S.QUANTITY)
    moved = (before.join(products.select("sku", "stock"), "sku")
             .select(*LANDING_ORDER, "sku", "order_id", (-F.col("credit")).cast(S.QUANTITY).alias("quantity_debited"),
                     balance.alias("balance_before"), (balance + F.col("credit")).cast(S.QUANTITY).alias("balance_after"),
                     run_ts.cast("timestamp_ntz").alias("moved_at")))
    ledger = number_rows(moved, order, "id", start=stored_max_id(history)).select(*S.STOCK_MOVEMENTS.fieldNames())
    back = sound.groupBy("sku").agg(F.sum("credit").alias("back"))
    restocked = (products.join(back, "sku", "left")
                 .select("sku", "name", (F.col("stock") + F.coalesce("back", F.lit(0))).cast(S.QUANTITY).alias("stock")))
    quarantine = judged.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "landed_at", "order_item_id", "quantity_returned", "reason")
    return Returned(ledger=ledger, products=restocked, quarantine=quarantine)
