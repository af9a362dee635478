"""Per-order features of stock pressure, shared by the risk model.

Every feature is an aggregate over the order's lines joined to the stock of
their skus and to the demand of all new orders on those skus, so it is one
shuffle per input and combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.allocation import new_orders, with_opening

FEATURES = ["lines", "skus", "log_value", "short_lines", "worst_cover", "mean_cover", "max_contention",
            "hot_share"]


def order_features(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, status, features...) for every order that has lines.

    cover = opening stock / quantity of a line (capped at 10; null stock counts
    as plenty); contention = demand of all new orders on the sku / its stock.
    """
    demand = (items.join(new_orders(orders).select("order_id"), "order_id", "left_semi")
              .groupBy("sku").agg(F.sum("quantity").alias("_demand"), F.count(F.lit(1)).alias("_lines")))
    total_lines = max(items.count(), 1)
    lines = with_opening(items.select("order_id", "sku", "quantity"), products).join(demand, "sku", "left")
    stock = F.col("opening").cast("double")
    qty = F.col("quantity").cast("double")
    cover = F.when(stock.isNull(), F.lit(10.0)).when(qty <= 0, F.lit(10.0)).otherwise(F.least(stock / qty, F.lit(10.0)))
    contention = F.when(stock.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.col("_demand").cast("double"), F.lit(0.0)) / F.greatest(stock, F.lit(1.0)))
    per_order = (lines
                 .groupBy("order_id").agg(
                     F.count(F.lit(1)).cast("double").alias("lines"),
                     F.count_distinct("sku").cast("double").alias("skus"),
                     F.sum(F.when(F.coalesce(F.col("opening") < F.col("quantity"), F.lit(False)), 1).otherwise(0)).cast("double").alias("short_lines"),
                     F.min(cover).alias("worst_cover"),
                     F.avg(cover).alias("mean_cover"),
                     F.max(F.least(contention, F.lit(100.0))).alias("max_contention"),
                     F.max(F.coalesce(F.col("_lines"), F.lit(0)) / F.lit(total_lines)).cast("double").alias("hot_share")))
    return (orders.select("order_id", "status", "total_value").join(per_order, "order_id")
            .withColumn("log_value", F.log1p(F.greatest(F.coalesce(F.col("total_value").cast("double"), F.lit(0.0)), F.lit(0.0))))
            .drop("total_value"))
