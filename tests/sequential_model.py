"""A plain-Python, one-order-at-a-time model of value-priority allocation.

It is the specification the distributed allocation is tested against: it
walks the new orders in priority order and keeps a stock dictionary, exactly
as a cursor loop would.
"""

from __future__ import annotations

from decimal import Decimal


def priority_sorted(orders):
    """orders: iterable of (order_id, total_value). Value descending, None first, then id."""
    def key(o):
        oid, value = o
        return (0 if value is None else 1, -(value if value is not None else 0), oid.encode("utf-8"))
    return sorted(orders, key=key)


def allocate(orders, lines, stock):
    """orders: [(order_id, total_value)] of new orders; lines: [(order_item_id, order_id, sku, qty)];
    stock: {sku: Decimal | None}.  Returns (verdicts, available_at_turn, ledger, requests, final_stock)."""
    by_order = {}
    for item_id, oid, sku, qty in lines:
        by_order.setdefault(oid, []).append((item_id, sku, qty))
    current = dict(stock)
    verdicts = {}
    at_turn = {}
    ledger = []
    requests = []
    for oid, _value in priority_sorted(orders):
        its = sorted(by_order.get(oid, []), key=lambda t: t[0].encode("utf-8"))
        seen = {sku: current.get(sku, Decimal(0)) for _, sku, _ in its}
        for item_id, sku, _ in its:
            at_turn[item_id] = seen[sku]
        ok = all(not (seen[sku] is not None and seen[sku] < qty) for _, sku, qty in its)
        verdicts[oid] = ok
        if ok:
            for item_id, sku, qty in its:
                before = current.get(sku, Decimal(0))
                after = None if before is None else before - qty
                current[sku] = after
                ledger.append((sku, oid, qty, before, after))
        else:
            for item_id, sku, qty in its:
                avail = seen[sku]
                if avail is not None and avail < qty:
                    requests.append((oid, sku, qty - avail))
    return verdicts, at_turn, ledger, requests, current
