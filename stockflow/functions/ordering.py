"""Sort keys shared by the allocation, the reports and the numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def priority_keys(value: str = "total_value", order_id: str = "order_id") -> list[Column]:
    """Work-queue order: value descending with unknown values first, then order id.

    String comparison in Spark is binary (UTF-8 bytes, i.e. code point order),
    which makes the tie-break independent of any locale.
    """
    return [F.col(value).desc_nulls_first(), F.col(order_id).asc_nulls_first()]
