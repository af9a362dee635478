"""Receipts against requests and returned goods, each against a plain loop on made-up random rows."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Context, InvalidOperation
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from stockflow.operators.returns import take_back
from stockflow.sources import schemas as S
from tests.builders import LANDED, lines, orders, stock

RUN = dt.datetime(2026, 7, 1)


def _loop_match(requests, receipts):
    out, left = [], {}
    for landed, name, sku, amount in sorted((r[2], r[0], r[1], r[3]) for r in receipts):
        left.setdefault(sku, []).append([landed, name, amount])
    for request, sku, need in sorted(requests):
        queue = left.get(sku, [])
        while need and queue:
            part = min(need, queue[0][2])
            need -= part
            queue[0][2] -= part
            out.append((request, queue[0][1], sku, queue[0][0], part, need == 0))
            if not queue[0][2]:
                queue.pop(0)
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_returns_equal_a_loop(spark, seed):
    rng = random.Random(seed)
    skus = ["A", "B", "C"]
    sold = {f"i{n}": (f"o{n // 3}", rng.choice(skus), rng.randint(-1, 6)) for n in range(30)}
    statuses = {f"o{n}": rng.choice(["PROCESSADO", "PROCESSADO", "NOVO", "Processado "]) for n in range(10)}
    stored = {"A": D(5), "B": None}
    texts = ["1", " 2", "2,5", "0", "-1", "", None, "2 un", "0,004", "9" * 60, "1.000"]
    rows = [(f"f{rng.randint(0, 4)}", n, LANDED + dt.timedelta(days=rng.randint(0, 3)), rng.choice([*sold, *sold, "I1", None]), rng.choice(texts), None)
            for n in range(150)]
    given, balance, expected, context = {}, dict(stored), [], Context(prec=80)
    for name, number, landed, item, text, _ in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        order, sku, quantity = sold.get(item, (None, None, 0))
        try:
            asked = D((text or "none").replace(",", ".").strip()).quantize(D("0.01"), ROUND_HALF_UP, context)
        except InvalidOperation:
            continue
        credit = min(asked, max(quantity, 0) - given.get(item, 0))
        if statuses.get(order) != "PROCESSADO" or sku not in stored or credit <= 0:
            continue
        given[item] = given.get(item, 0) + credit
        before = balance[sku]
        balance[sku] = None if before is None else before + credit
        expected.append((8 + len(expected), sku, order, -credit, before, balance[sku], RUN))
    history = spark.createDataFrame([(7, "A", None, None, None, None, RUN)], S.STOCK_MOVEMENTS)
    done = take_back(
        spark.createDataFrame(rows + rows[:20], S.RETURN_FEED), spark.createDataFrame(orders(*[(o, 1, s) for o, s in statuses.items()]), S.ORDERS),
        spark.createDataFrame(lines(*[(i, *v) for i, v in sold.items()]), S.ORDER_ITEMS),
        spark.createDataFrame([(s, s, q) for s, q in stored.items()], S.PRODUCTS), history, F.lit(str(RUN)))
    assert expected and sorted(map(tuple, done.ledger.collect())) == expected
    assert {r.sku: r.stock for r in done.products.collect()} == balance
    assert done.quarantine.count() == len(rows) - len(expected)
    assert done.quarantine.filter("reason IS NULL").isEmpty()


def test_no_returns(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    done = take_back(empty(S.RETURN_FEED), empty(S.ORDERS), empty(S.ORDER_ITEMS), spark.createDataFrame(stock(A=1), S.PRODUCTS),
                     empty(S.STOCK_MOVEMENTS), F.lit(str(RUN)))
    assert done.ledger.isEmpty() and [r.stock for r in done.products.collect()] == [D(1)]
