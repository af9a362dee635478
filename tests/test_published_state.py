"""What batches leave behind: grown tables, checked rows and no intermediate data."""

import os

import pytest
from pyspark.sql import functions as F

from stockflow.plans import allocation, intake
from stockflow.session import own_run, work_path
from stockflow.sources import snapshots as SN
from stockflow.sources.tables import read_state, read_table
from tests.builders import feed_row, lines, orders, stock
from tests.oracle import rows_of_spark


def _line(order, item, **values):
    return feed_row(line_no=int(item[1:]), **({"order_id": order, "order_item_id": item, "sku": "A", "quantity_purchased": "1",
                                              "item_price": "2", "purchase_date": "2026-01-05", "cpf": "123"} | values))


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


@pytest.fixture
def work(spark):
    """Names of the work folder's entries."""
    folder = os.path.dirname(work_path(spark, "x")).removeprefix("file:")
    return lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_intermediate_data_goes_after_a_failure(spark, work):
    left = work()
    with pytest.raises(ZeroDivisionError):
        with own_run(spark, "fails"):
            spark.range(3).write.parquet(work_path(spark, "rows"))
            assert work() != left
            raise ZeroDivisionError
    assert work() == left


def test_tables_are_written(spark, sf_small, tmp_path):
    ledger = allocation.stock_ledger_entries(spark, sf_small, out_dir=str(tmp_path / "ledger"))
    stored = read_state(spark, sf_small).stock_movements
    after = SN.read_snapshot(spark, str(tmp_path / "ledger/state")).stock_movements
    assert rows_of_spark(after) == rows_of_spark(stored) + rows_of_spark(ledger)
    loaded = intake.load_customers(spark, sf_small, out_dir=str(tmp_path / "customers"))
    assert rows_of_spark(loaded) == rows_of_spark(SN.read_snapshot(spark, str(tmp_path / "customers/state")).customers)


def test_recovered_orders_can_be_loaded(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    recovered = intake.recover_refused_orders(spark, folder, out_dir=str(tmp_path)).drop("repaired_lines")
    assert recovered.join(intake.order_totals(spark, folder), "order_id", "left_semi").isEmpty()
    spark.read.parquet(f"{tmp_path}/lines").write.parquet(f"{tmp_path}/again/order_feed.parquet")
    again = intake.order_totals(spark, f"{tmp_path}/again").select(recovered.columns)
    assert recovered.count() > 0 and rows_of_spark(again) == rows_of_spark(recovered)
    refused = spark.read.parquet(f"{tmp_path}/violations").select("order_id").distinct()
    feed = read_table(spark, folder, "order_feed").filter(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    assert refused.count() + recovered.count() + intake.order_totals(spark, folder).join(refused, "order_id", "left_anti").count() == feed
