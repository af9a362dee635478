"""Allocation rules on small hand-built cases, and a random comparison with
the one-order-at-a-time model in ``sequential_model``."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockflow.operators import allocation as A
from stockflow.operators import ledger as L
from stockflow.plans import allocation as P
from stockflow.plans.common import run_timestamp
from stockflow.sources.tables import read_table
from tests.builders import d, lines, orders, stock, write_state
from tests.sequential_model import allocate as sequential


def verdicts(spark, folder, tail_rows=None, bucket_orders=A.MIN_BUCKET_ORDERS):
    o, i, p = (read_table(spark, folder, n) for n in ("order_book", "order_book_lines", "product_stock"))
    alloc = A.allocate(o, i, p, tail_rows=tail_rows, bucket_orders=bucket_orders)
    return alloc, {r.order_id: r.status for r in alloc.verdicts.collect()}


def stock_after(spark, folder, alloc):
    i, p = (read_table(spark, folder, n) for n in ("order_book_lines", "product_stock"))
    return {r.sku: r.stock for r in L.stock_after(alloc, i, p).collect()}


@pytest.fixture(params=[None, 0], ids=["tail", "rounds-only"])
def tail(request):
    return request.param


def test_higher_value_first_and_exact_fit(spark, tmp_path, tail):
    # Y was bought earlier but is worth less: value decides, not date.
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20), ("Y", 10)),
                         order_book_lines=lines(("x1", "X", "A", 6), ("y1", "Y", "A", 6)), product_stock=stock(A=10))
    alloc, v = verdicts(spark, folder, tail)
    assert v == {"X": "PROCESSADO", "Y": "PENDENTE_COMPRA"}
    assert stock_after(spark, folder, alloc)["A"] == d(4)


def test_equal_totals_break_ties_by_order_id(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("Y", 10), ("X", 10)),
                         order_book_lines=lines(("x1", "X", "A", 5), ("y1", "Y", "A", 5)), product_stock=stock(A=5))
    _, v = verdicts(spark, folder, tail)
    assert v == {"X": "PROCESSADO", "Y": "PENDENTE_COMPRA"}


def test_all_or_nothing_leaves_stock_for_later_orders(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20), ("Y", 10)),
                         order_book_lines=lines(("x1", "X", "A", 5), ("x2", "X", "B", 1), ("y1", "Y", "A", 5)),
                         product_stock=stock(A=5, B=0))
    alloc, v = verdicts(spark, folder, tail)
    assert v == {"X": "PENDENTE_COMPRA", "Y": "PROCESSADO"}
    i, p, h = (read_table(spark, folder, n) for n in ("order_book_lines", "product_stock", "request_history"))
    requests = L.purchase_shortages(alloc, i, h, run_timestamp(None)).collect()
    assert [(r.order_id, r.sku, r.quantity_needed) for r in requests] == [("X", "B", d(1))]


def test_rejected_order_reserves_nothing(spark, tmp_path, tail):
    # A running sum per sku would wrongly reject Z.
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 30), ("Y", 20), ("Z", 10)),
                         order_book_lines=lines(("x1", "X", "A", 6), ("y1", "Y", "A", 6), ("z1", "Z", "A", 4)),
                         product_stock=stock(A=10))
    alloc, v = verdicts(spark, folder, tail)
    assert v == {"X": "PROCESSADO", "Y": "PENDENTE_COMPRA", "Z": "PROCESSADO"}
    assert stock_after(spark, folder, alloc)["A"] == d(0)


def test_fractional_quantities(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20), ("Y", 10)),
                         order_book_lines=lines(("x1", "X", "A", "0.10"), ("y1", "Y", "A", "0.20")),
                         product_stock=stock(A="0.30"))
    alloc, v = verdicts(spark, folder, tail)
    assert set(v.values()) == {"PROCESSADO"}
    assert stock_after(spark, folder, alloc)["A"] == d(0)


def test_chain_of_orders_worst_case(spark, tmp_path, tail):
    # Order i wants one of sku i and one of sku i+1; each has one unit.
    n = 40
    o = orders(*[(f"O{i:02d}", 1000 - i) for i in range(1, n + 1)])
    li = []
    for i in range(1, n + 1):
        li += [(f"O{i:02d}-a", f"O{i:02d}", f"S{i:02d}", 1), (f"O{i:02d}-b", f"O{i:02d}", f"S{i + 1:02d}", 1)]
    folder = write_state(spark, str(tmp_path), order_book=o, order_book_lines=lines(*li),
                         product_stock=stock(**{f"S{i:02d}": 1 for i in range(1, n + 2)}))
    _, v = verdicts(spark, folder, tail)
    assert all(v[f"O{i:02d}"] == ("PROCESSADO" if i % 2 else "PENDENTE_COMPRA") for i in range(1, n + 1))


def test_orders_in_line_for_one_sku_need_few_rounds(spark, tmp_path):
    # One unit, then all that was left before it: each large order hangs on the small one just ahead.
    n = 24
    needs = [q for left in range(n, 0, -1) for q in (1, left)]
    folder = write_state(spark, str(tmp_path), order_book=orders(*[(f"O{k:02d}", 1000 - k) for k in range(2 * n)]),
                         order_book_lines=lines(*[(f"i{k:02d}", f"O{k:02d}", "A", q) for k, q in enumerate(needs)]),
                         product_stock=stock(A=n))
    alloc, v = verdicts(spark, folder, 0)
    assert [k for k in range(2 * n) if v[f"O{k:02d}"] == "PROCESSADO"] == [*range(0, 2 * n, 2)]
    assert alloc.rounds <= 3


def test_long_chains_are_decided_range_by_range(spark, tmp_path):
    # As many chains as in the test above have links: verdict i hangs on verdict i - 1, so walks alone need one for each.
    n, chains = 30, 40
    o = orders(*[(f"O{c:02d}-{i:02d}", 1000 - i) for i in range(n) for c in range(chains)])
    li = [(f"i{c:02d}-{i:02d}-{k}", f"O{c:02d}-{i:02d}", f"S{c:02d}-{i + k:02d}", 1)
          for i in range(n) for c in range(chains) for k in (0, 1)]
    folder = write_state(spark, str(tmp_path), order_book=o, order_book_lines=lines(*li),
                         product_stock=stock(**{f"S{c:02d}-{i:02d}": 1 for c in range(chains) for i in range(n + 1)}))
    alloc, v = verdicts(spark, folder, tail_rows=500)
    assert all(status == ("PENDENTE_COMPRA" if int(order[-2:]) % 2 else "PROCESSADO") for order, status in v.items())
    assert alloc.rounds <= 2


def test_lines_of_one_order_are_checked_alone(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20), ("Y", 10)),
                         order_book_lines=lines(("x1", "X", "A", 6), ("x2", "X", "A", 6), ("y1", "Y", "A", 1)),
                         product_stock=stock(A=10))
    alloc, v = verdicts(spark, folder, tail)
    assert v == {"X": "PROCESSADO", "Y": "PENDENTE_COMPRA"}
    i, p, h = (read_table(spark, folder, n) for n in ("order_book_lines", "product_stock", "movement_history"))
    ledger = sorted((r.id, r.balance_before, r.balance_after) for r in
                    L.ledger_entries(alloc, i, p, h, run_timestamp(None)).collect())
    assert ledger == [(1, d(10), d(4)), (2, d(4), d(-2))]
    assert stock_after(spark, folder, alloc)["A"] == d(-2)


def test_shortages_count_the_same_leftover(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20), ("Y", 10)),
                         order_book_lines=lines(("x1", "X", "A", 6), ("y1", "Y", "A", 5)), product_stock=stock(A=4))
    alloc, _ = verdicts(spark, folder, tail)
    i, h = (read_table(spark, folder, n) for n in ("order_book_lines", "request_history"))
    needs = sorted(r.quantity_needed for r in L.purchase_shortages(alloc, i, h, run_timestamp(None)).collect())
    assert needs == [d(1), d(2)]


def test_order_without_lines_is_accepted(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20)), product_stock=stock(A=1))
    _, v = verdicts(spark, folder, tail)
    assert v == {"X": "PROCESSADO"}


def test_null_stock_never_falls_short(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20)),
                         order_book_lines=lines(("x1", "X", "A", 99)), product_stock=[("A", "a", None)])
    alloc, v = verdicts(spark, folder, tail)
    assert v == {"X": "PROCESSADO"}
    assert stock_after(spark, folder, alloc)["A"] is None


def test_negative_quantity_credits_stock(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20), ("Y", 10)),
                         order_book_lines=lines(("x1", "X", "A", -3), ("x2", "X", "B", 1), ("y1", "Y", "A", 3)),
                         product_stock=stock(A=0, B=1))
    alloc, v = verdicts(spark, folder, tail)
    assert set(v.values()) == {"PROCESSADO"}
    assert stock_after(spark, folder, alloc)["A"] == d(0)


def test_only_exact_new_status_is_allocated(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20, "novo"), ("Y", 10, "NOVO"), ("Z", 5, None)),
                         order_book_lines=lines(("x1", "X", "A", 1), ("y1", "Y", "A", 1)), product_stock=stock(A=1))
    _, v = verdicts(spark, folder, tail)
    assert v == {"Y": "PROCESSADO"}


def test_unknown_sku_has_zero_stock(spark, tmp_path, tail):
    folder = write_state(spark, str(tmp_path), order_book=orders(("X", 20)),
                         order_book_lines=lines(("x1", "X", "NEW", 1)), product_stock=stock(A=1))
    alloc, v = verdicts(spark, folder, tail)
    assert v == {"X": "PENDENTE_COMPRA"}
    assert stock_after(spark, folder, alloc)["NEW"] == d(0)


def test_work_queue_positions(spark, tmp_path):
    folder = write_state(spark, str(tmp_path), order_book=orders(("A", 5), ("B", None), ("C", 7), ("D", 7)))
    got = [(r.order_id, r.priority) for r in P.prioritize_new_orders(spark, folder).collect()]
    assert got == [("B", 1), ("C", 2), ("D", 3), ("A", 4)]


def test_decision_message_format(spark, tmp_path):
    folder = write_state(spark, str(tmp_path), order_book=orders(("A1", "150"), ("B2", "-3.5"), ("C3", None)))
    msgs = {r.order_id: r.message for r in P.decision_log(spark, folder).collect()}
    assert msgs == {"A1": "Pedido A1 (R$ 150.00): PROCESSADO.", "B2": "Pedido B2 (R$ -3.50): PROCESSADO.",
                    "C3": "Pedido C3 (R$ <NULL>): PROCESSADO."}


case = st.tuples(
    st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 30))), min_size=1, max_size=9),
    st.lists(st.tuples(st.integers(0, 8), st.sampled_from("ABCD"), st.integers(-2, 6)), max_size=20),
    st.dictionaries(st.sampled_from("ABCD"), st.one_of(st.none(), st.integers(0, 10)), max_size=4),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(case=case)
def test_matches_the_sequential_model(spark, tmp_path_factory, case):
    raw_orders, raw_lines, raw_stock = case
    order_rows = [(f"o{k}", v) for k, (_, v) in enumerate(raw_orders)]
    line_rows = [(f"i{n:02d}", f"o{o % len(order_rows)}", sku, Decimal(q)) for n, (o, sku, q) in enumerate(raw_lines)]
    stock_rows = {sku: (None if q is None else Decimal(q)) for sku, q in raw_stock.items()}
    folder = write_state(spark, str(tmp_path_factory.mktemp("case")),
                         order_book=orders(*order_rows), order_book_lines=lines(*line_rows),
                         product_stock=[(s, s, d(q)) for s, q in stock_rows.items()])
    expected, _, _, _, final = sequential([(o, d(v)) for o, v in order_rows], line_rows, stock_rows)
    # Whole remainder in one task; rounds only; rounds with priority buckets of two orders; ranges of three rows.
    for tail_rows, bucket_orders in ((None, A.MIN_BUCKET_ORDERS), (0, A.MIN_BUCKET_ORDERS), (0, 2), (3, A.MIN_BUCKET_ORDERS)):
        alloc, v = verdicts(spark, folder, tail_rows, bucket_orders)
        assert v == {o: ("PROCESSADO" if ok else "PENDENTE_COMPRA") for o, ok in expected.items()}
        after = stock_after(spark, folder, alloc)
        for sku, q in final.items():
            assert after[sku] == (None if q is None else d(q))
