"""Contention groups: which new orders compete for the same stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import allocation as A
from stockflow.operators.components import component_summary
from stockflow.plans.common import tables


def contention_groups(spark: SparkSession, state_dir: str) -> DataFrame:
    """New orders split into groups linked through shared skus."""
    orders, items = tables(spark, state_dir, "order_book", "order_book_lines")
    queue = A.new_orders(orders).select("order_id")
    edges = items.join(queue, "order_id", "left_semi").select("order_id", "sku")
    return component_summary(queue, edges)


CONTENTION_GROUPS_SQL = """
WITH RECURSIVE
new_orders AS (SELECT order_id FROM order_book WHERE status = 'NOVO'),
e AS (SELECT DISTINCT l.order_id, l.sku FROM order_book_lines l JOIN new_orders n ON n.order_id = l.order_id),
reach(order_id, sku) AS (
  SELECT order_id, sku FROM e
  UNION
  SELECT r.order_id, e2.sku FROM reach r JOIN e e1 ON e1.sku = r.sku JOIN e e2 ON e2.order_id = e1.order_id
),
g AS (
  SELECT n.order_id,
         COALESCE((SELECT min(e.order_id) FROM reach r JOIN e ON e.sku = r.sku WHERE r.order_id = n.order_id), n.order_id) AS group_id,
         (SELECT count(DISTINCT r.sku) FROM reach r WHERE r.order_id = n.order_id) AS group_skus
  FROM new_orders n
)
SELECT order_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_skus FROM g
"""
