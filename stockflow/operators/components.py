"""Connected components of the order-sku graph, by label propagation.

Orders that share a sku compete for its stock; the groups of orders linked
through shared skus (transitively) can be allocated independently.  Labels
start as the order's own id; each round a sku takes the smallest label of
its orders, an order takes the smallest label of its skus, and then jumps to
its label's label (pointer jumping), which halves long chains every round.
All steps are min-aggregations and equi-joins, so a sku used by a third of
all orders is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.lineage import cut_lineage


def order_components(orders: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(order_id, group_id) where group_id is the smallest order id of its component.

    ``orders`` holds order_id; ``edges`` holds (order_id, sku) links.
    """
    links = cut_lineage(edges.select("order_id", "sku").distinct(), "component-edges")
    labels = cut_lineage(orders.select("order_id", F.col("order_id").alias("label")).distinct(), "component-labels")
    for _ in range(max_rounds):
        sku_label = links.join(labels, "order_id").groupBy("sku").agg(F.min("label").alias("sku_label"))
        offered = links.join(sku_label, "sku").groupBy("order_id").agg(F.min("sku_label").alias("offered"))
        stepped = (labels.join(offered, "order_id", "left")
                   .select("order_id", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label")))
        parent = stepped.select(F.col("order_id").alias("label"), F.col("label").alias("parent_label"))
        jumped = (stepped.join(parent, "label", "left")
                  .select("order_id", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")))
        new_labels = cut_lineage(jumped, "component-labels")
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "order_id")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")
    raise RuntimeError("label propagation did not converge")


def component_summary(orders: DataFrame, edges: DataFrame) -> DataFrame:
    """(order_id, group_id, group_size, group_skus) for every order."""
    groups = order_components(orders, edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    skus = (edges.select("order_id", "sku").join(groups, "order_id").select("group_id", "sku").distinct()
            .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_skus")))
    return (groups.join(sizes, "group_id").join(skus, "group_id", "left")
            .select("order_id", "group_id", "group_size",
                    F.coalesce(F.col("group_skus"), F.lit(0)).cast("long").alias("group_skus")))
