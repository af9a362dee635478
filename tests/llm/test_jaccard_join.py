"""The similarity join against all pairs, on rows made up for the test."""

import random
import re

import pytest

from stockflow.llm import jaccard_join
from stockflow.llm.jaccard_join import common_needed, similar_groups, subset_sizes
from stockflow.llm.near_copies import smallest_reachable

SCHEMA = "doc_id long, text string, size string, class int"


def _grams(text):
    found = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def _all_pairs(rows, percent):
    sets = [_grams(text) for _, text in rows]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            first[g] = min(doc_id, first.get(g, doc_id))
    return sorted(((doc_id, len(s), first.get(g)) for (doc_id, _), s, g in zip(rows, sets, group)), key=repr)


def _texts(seed):
    """Short and long texts in chains and stars of small edits, around passages that many of them share."""
    rng = random.Random(seed)
    word = lambda: rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("lmnrst")
    common = [word() for _ in range(40)]
    out = []
    for n in [4, 5, 6, 8, 9, 10, 12, 14, 15, 17, 19, 20, 22, 25, 40, 80, 200]:
        for _ in range(3):
            base = [word() for _ in range(n)]
            out.append(base)
            for _ in range(6):
                copy = list(rng.choice(out[-4:]))
                where = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                copy[where:where + rng.choice([0, 1])] = [word() for _ in range(rng.choice([0, 1, 1, 2]))]
                out.append(copy)
    out += [common + [word() for _ in range(rng.randint(1, 15))] for _ in range(40)]
    return [" ".join(words) for words in out]


@pytest.mark.parametrize("percent,smallest", [(80, None), (80, 0), (80, 16), (85, 9), (60, 7)])
def test_groups_equal_all_pairs(spark, monkeypatch, percent, smallest):
    """The boundary between small and large sets must not change a link."""
    if smallest is not None:
        monkeypatch.setattr(jaccard_join, "largest_small_set", lambda *_: smallest)
    texts = _texts(percent)
    rows = [(2**53 + 1 + 2 * i, t) for i, t in enumerate(texts)]
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "ONE"), (5, "one"), (None, "one"), (None, None), (None, texts[60]), (None, "no id at all"),
             (6, "x" * 30_000), (7, texts[-1]), (7, texts[3]), (7, texts[3])]
    found = similar_groups(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA), percent).collect()
    expected = _all_pairs(rows, percent)
    empty = {(r[0], 0, None) for r in expected if r[1] == 0}
    expected = [(a, n, a if (a, n, None) in empty or n == 0 else c) for a, n, c in expected]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_copies_of_one_text_are_not_compared_with_each_other(spark):
    """Copies that are linked with the text they were made from, but not with each other."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = [base]
    for i in range(40):
        copy = list(base)
        for at in rng.sample(range(5, 195, 10), 4):
            copy[at] = f"new{i}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    every = jaccard_join.gram_sets(docs)
    sets = jaccard_join._full_sets(docs, every, every.select("class")).cache()
    lists = jaccard_join.inverted_lists(sets, 80).cache()
    links = jaccard_join.confirm(jaccard_join.list_pairs(lists, 0, 80), sets, 80).cache()
    assert links.count() == 40
    assert jaccard_join.open_pairs(lists, smallest_reachable(links), 0, 80).count() == 0


def test_subsets_reach_every_partner():
    for percent in (60, 80, 85, 100):
        for a in range(1, 17):
            for b in range(a, 17):
                needed = common_needed(a, b, percent)
                if needed <= a:
                    assert needed in subset_sizes(a, percent) and needed in subset_sizes(b, percent)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0
