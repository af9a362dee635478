"""State helpers: defaults for omitted columns and the combined integrity rules."""

from decimal import Decimal

from pyspark.sql import functions as F
from stockflow.sources.tables import rows_to_table


def test_omitted_columns_take_defaults_explicit_nulls_stay(spark):
    products = rows_to_table(spark, "products", [{"sku": "A", "name": "Shirt"}, {"sku": "B", "name": None}])
    assert {r.sku: r.stock for r in products.collect()} == {"A": Decimal("0.00"), "B": Decimal("0.00")}
    orders = rows_to_table(spark, "orders", [{"order_id": "X", "status": None}])
    row = orders.first()
    assert row.total_value == Decimal("0.00") and row.status is None
    requests = rows_to_table(spark, "purchase_requests", [{"id": 1, "sku": "A"}],
                             run_ts=F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    r = requests.first()
    assert r.status == "PENDENTE" and r.requested_at.year == 2026
