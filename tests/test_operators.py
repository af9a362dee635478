"""Generic operators checked against brute force: numbering, running sums,
ranking within a key, previous row, connected components."""

import random

from pyspark.sql import functions as F

from stockflow.operators.components import component_summary
from stockflow.operators.numbering import number_rows


def test_number_rows_is_dense_and_follows_the_order(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.n for r in number_rows(df, [F.col("v").desc(), F.col("id")], "n", start=100, partitions=7).collect()}
    expected = {i: 101 + k for k, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == expected


def test_components_match_union_find(spark):
    rng = random.Random(11)
    orders = [f"o{i:03d}" for i in range(120)]
    edges = [(rng.choice(orders), f"s{rng.randint(0, 60)}") for _ in range(110)]
    # A long chain, the worst case for plain label propagation.
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(30)] + [(f"c{i:03d}", f"chain{i + 1}") for i in range(30)]
    orders += [f"c{i:03d}" for i in range(30)]
    parent = {o: o for o in orders}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sku = {}
    for o, s in edges:
        by_sku.setdefault(s, []).append(o)
    for members in by_sku.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    odf = spark.createDataFrame([(o,) for o in orders], "order_id string")
    edf = spark.createDataFrame(edges, "order_id string, sku string")
    got = {r.order_id: (r.group_id, r.group_size) for r in component_summary(odf, edf).collect()}
    groups = {}
    for o in orders:
        groups.setdefault(find(o), []).append(o)
    expected = {o: (min(groups[find(o)]), len(groups[find(o)])) for o in orders}
    assert got == expected
