"""Readable allocation messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(value: Column) -> Column:
    """A decimal(15,2) written with a point, two decimals, no grouping; '<NULL>' for null."""
    return F.coalesce(value.cast("string"), F.lit("<NULL>"))


def decision_message(order_id: Column, total_value: Column, status: Column) -> Column:
    """'Pedido <id> (R$ <value>): <status>.' - the allocation notice of one order."""
    return F.concat(F.lit("Pedido "), F.coalesce(order_id, F.lit("<NULL>")), F.lit(" (R$ "),
                    money_text(total_value), F.lit("): "), status, F.lit("."))
