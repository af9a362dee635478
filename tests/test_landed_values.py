"""Landed texts and the values they stand for, written out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from stockflow.functions import text as X
from stockflow.operators.intake import WIDE_NUMBER, line_violations, typed_lines
from stockflow.sources import schemas as S
from tests.builders import feed_row, stock

TIMES = {
    "2026-03-01": dt.datetime(2026, 3, 1),
    "2026-03-01T10:20:30": dt.datetime(2026, 3, 1, 10, 20, 30),
    "2026-03-01T10:20:30.5": dt.datetime(2026, 3, 1, 10, 20, 30, 500000),
    "2026-03-01T10:20:30.123456": dt.datetime(2026, 3, 1, 10, 20, 30, 123456),
    "2026-03-01T10:20:30.": None,
    "2026-03-01T10:20:30.1234567": None,
    "2026-03-01T25:20:30": None,
    "2026-02-30": None,
    "01/03/2026": None,
    "2026-03-01\n": None,
    "": None,
}


def test_purchase_times(spark):
    rows = [feed_row(line_no=i + 2, order_id="o", order_item_id="i", sku="s", quantity_purchased="1", item_price="1", purchase_date=t)
            for i, t in enumerate(TIMES)]
    feed = spark.createDataFrame(rows, S.ORDER_FEED)
    assert {r.purchase_date: r.purchased_at for r in typed_lines(feed).collect()} == TIMES
    refused = {r.line_no for r in line_violations(feed).collect()}
    assert refused == {i + 2 for i, t in enumerate(TIMES.values()) if t is None}


@pytest.mark.parametrize("quantity,price,value", [
    ("300000000", "2.00", D("600000000.00")), ("1.25", "84.09", D("105.11")), ("-1.5", "0.35", D("-0.53")), ("0.00000001", "0.00000001", D("0.00")),
    ("99999999999999.99999999", "999999999.99999999", D("99999999999999998999990.00")), ("-3", "-2", D("6.00")), ("0", "5", D("0.00")),
    ("99999999999999999999999999", "100", None), ("x", "1", None), (None, "1", None)])
def test_line_values(spark, quantity, price, value):
    row = feed_row(order_id="o", quantity_purchased=quantity, item_price=price)
    assert typed_lines(spark.createDataFrame([row], S.ORDER_FEED)).first().line_value == value


def test_exact_product_equals_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, localcontext
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    rng = random.Random(7)
    pick = lambda: D(rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 20))).scaleb(-8)
    pairs = [(pick(), pick()) for _ in range(500)] + [(D("0.05"), D("0.1")), (D("-0.05"), D("0.1")), (D("1.005"), D("1"))]
    df = spark.createDataFrame(pairs, T.StructType([T.StructField("a", WIDE_NUMBER), T.StructField("b", WIDE_NUMBER)]))
    with localcontext() as context:
        context.prec = 80
        for r in df.withColumn("value", X.exact_product(F.col("a"), F.col("b"), T.DecimalType(28, 2))).collect():
            assert r.value == (r.a * r.b).quantize(D("0.01"), ROUND_HALF_UP), (r.a, r.b)
