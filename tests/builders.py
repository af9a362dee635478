"""Small stored states and feeds built inside the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from stockflow.sources import schemas as S

EMPTY_FEED_ROW = {c: None for c in S.ORDER_FEED_COLUMNS}
LANDED = dt.datetime(2026, 1, 5, 10, 0, 0)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def write_state(spark, folder: str, **tables) -> str:
    """Write the given tables (lists of tuples or dicts) as Parquet; the rest empty."""
    schemas = {**{k: v[0] for k, v in S.STORED_TABLES.items()}, **S.LANDED_TABLES}
    os.makedirs(folder, exist_ok=True)
    for name, schema in schemas.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def orders(*specs):
    """specs: (order_id, total_value[, status]) -> order_book rows."""
    out = []
    for spec in specs:
        oid, value = spec[0], spec[1]
        status = spec[2] if len(spec) > 2 else S.STATUS_NEW
        out.append((oid, None, dt.datetime(2026, 1, 1), d(value), status))
    return out


def lines(*specs):
    """specs: (order_item_id, order_id, sku, quantity[, price]) -> order_book_lines rows."""
    return [(s[0], s[1], s[2], d(s[3]), d(s[4] if len(s) > 4 else 1)) for s in specs]


def stock(**skus):
    return [(sku, sku.upper(), d(q)) for sku, q in skus.items()]


def feed_row(file_name="f1.csv", line_no=2, landed_at=LANDED, **values):
    row = dict(EMPTY_FEED_ROW)
    row.update(values)
    return (file_name, line_no, landed_at, *[row[c] for c in S.ORDER_FEED_COLUMNS])
