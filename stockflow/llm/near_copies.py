"""Near-duplicate documents from bottom-k sketches of their word shingles.

Every document is the set of its distinct five-word shingles, hashed once.
The k smallest hashes are its sketch.  Documents with equal sets become one
class first, so exact copies cost one row.  Classes that may be similar meet
in inverted lists of sketch values: of two sets at the threshold, at least
``shared_at_least`` of the smallest k values of the union are common (all but
one pair in a million), so each class is listed only under its rarest
``k - shared_at_least + 1`` values, and text that thousands of documents quote
rarely makes a list.  In a list every class is compared with one centre, which
joins a large group of copies with as many pairs as it has members.  Classes
that still meet others in a list are indexed again by their whole sets, where
the rarest ``100 - percent`` percent of the shingles must hold a common one.  The sketch of the
union estimates the similarity of a pair, and the full sets confirm it.

Rows without text or words are linked with nothing.  Rows that share an id are
one document with several texts.  Rows without an id stay alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.text import Words, groups, mix64
from stockflow.operators.lineage import cut_lineage

WORDS = 5
SKETCH = 32
MISS = 1e-6
_TOP_BIT = np.uint64(1 << 63)


def shared_at_least(size: int, percent: int, miss: float = MISS) -> int:
    """The count of common values among the union's smallest ``size`` that similar sets fall below with chance ``miss``."""
    p, below = percent / 100, 0.0
    for hits in range(size + 1):
        below += comb(size, hits) * p**hits * (1 - p) ** (size - hits)
        if below > miss:
            return max(1, hits)
    return size


def shingle_profiles(docs: DataFrame, size: int = SKETCH) -> DataFrame:
    """(doc_id, n_shingles, sum_a, sum_b, sketch) per row; equal sets have equal sums.

    The hashes of a sketch have their top bit flipped, so that signed numbers sort
    as the hashes do and the smallest of a union are the union's sketch.
    """

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in groups(frames):
            words = Words(texts, lower=True)
            sets = [np.unique(words.shingles(i, WORDS)) for i in range(len(texts))]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy(),
                "n_shingles": [len(s) for s in sets],
                "sum_a": [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                "sum_b": [int(mix64(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                "sketch": [(s[:size] ^ _TOP_BIT).view(np.int64) for s in sets],
            })

    return docs.select("doc_id", "text").mapInPandas(
        profile, "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>")


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given nodes: the sorted distinct shingle hashes."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in groups(frames):
            words = Words(texts, lower=True)
            yield pd.DataFrame({"node": frame["doc_id"].to_numpy(),
                                "shingles": [np.unique(words.shingles(i, WORDS)).view(np.int64) for i in range(len(texts))]})

    # The nodes grow with the documents, so they are never broadcast.
    wanted = nodes.select(F.col("node").alias("doc_id")).distinct().hint("merge")
    chosen = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    return cut_lineage(chosen.mapInPandas(build, "node long, shingles array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``percent``, after the union sketch has ruled out most others."""
    side = lambda c: classes.select(F.col("node").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .withColumn("seen", F.size(union)).withColumn("common", common))
    limits = F.array(*[F.lit(shared_at_least(n, percent)) for n in range(1, SKETCH + 1)])
    # A union no larger than the sketch is complete, so its count is exact.
    likely = likely.filter(F.col("common") >= F.element_at(limits, F.col("seen"))).select("a", "b")
    likely = cut_lineage(likely, "likely-pairs")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for x, y in zip(frame["set_a"], frame["set_b"]):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[keep, ["a", "b"]]

    return (likely.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .mapInPandas(compare, "a long, b long").distinct())


def _rarest(values: DataFrame, shared: Column) -> DataFrame:
    """The rows (value, node, n_shingles, alone, place) that an index needs when linked sets have ``shared`` values in common.

    Of a node's ``size`` values the ``size - shared + 1`` rarest stay, without the ``alone``
    values that no other node has; ``place`` counts from the rarest.
    """
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    own = Window.partitionBy("node", "n_shingles")
    return (values.join(counts, "value")
            .withColumn("alone", F.col("size") - F.count(F.lit(1)).over(own))
            .withColumn("place", F.col("alone") + F.row_number().over(own.orderBy("n", "value")))
            .filter(F.col("place") <= F.col("size") - shared + 1)
            .select("value", "node", "n_shingles", "alone", "place"))


def _apart(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of those lists that still hold nodes of several groups, with each node's group."""
    placed = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    several = placed.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    return placed.join(several.select("value"), "value")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of the links (a, b) can reach, itself included."""
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = cut_lineage(labels, "labels")
    while True:
        offered = (edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node"))
                   .agg(F.min("label").alias("offered")))
        stepped = labels.join(offered, "node").select("node", F.col("label").alias("old"),
                                                      F.least("label", "offered").alias("label"))
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        stepped = stepped.join(parents, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("parent", "label")).alias("label"))
        stepped = cut_lineage(stepped, "labels")
        labels = stepped.select("node", "label")
        if stepped.filter("label < old").limit(1).count() == 0:
            return labels


def near_copy_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents whose sets share at least ``percent`` of their union are linked;
    ``component_id`` is the smallest id that a document reaches over links,
    and the document with that id is kept.
    """
    profiles = cut_lineage(shingle_profiles(docs), "shingle-profiles")
    classes = (profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("n_shingles", "sum_a", "sum_b")
               .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")))
    classes = cut_lineage(classes, "shingle-classes")

    values = classes.select("node", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    limits = F.array(*[F.lit(shared_at_least(n, percent)) for n in range(1, SKETCH + 1)])
    lists = cut_lineage(_rarest(values, F.element_at(limits, F.col("size"))), "inverted-lists")
    sets = _full_sets(docs, lists)

    centres = lists.groupBy("value").agg(F.min(F.struct("node", "n_shingles")).alias("centre"))
    fits = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent
    near = (lists.join(centres, "value")
            .filter((F.col("centre.node") < F.col("node")) & fits(F.col("centre.n_shingles"), F.col("n_shingles")))
            .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
    links = cut_lineage(_confirmed(near, classes, sets, percent), "near-links")
    labels = smallest_reachable(links)

    whole = (sets.join(_apart(lists, labels), "node", "left_semi")
             .select("node", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("value"))
             .withColumn("size", F.col("n_shingles")))
    placed = cut_lineage(_apart(_rarest(whole, F.ceil(F.col("size") * percent / 100)), labels), "lists-apart")
    x, y = placed.alias("x"), placed.alias("y")
    # The first value that two sets share bounds their intersection, and values that no other set has only add to the union.
    common = F.expr("least(x.n_shingles - x.place, y.n_shingles - y.place) + 1")
    union = F.greatest(F.expr("x.n_shingles + y.n_shingles") - common,
                       F.expr("x.n_shingles + y.alone"), F.expr("y.n_shingles + x.alone"))
    rest = (x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.label") != F.col("y.label"))
                   & (F.col("x.node") < F.col("y.node")) & (common * 100 >= union * percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
            .join(near, ["a", "b"], "left_anti"))
    more = _confirmed(rest, classes, sets, percent)
    labels = smallest_reachable(links.union(more))

    groups_ = (classes.join(labels, "node", "left")
               .select("n_shingles", "sum_a", "sum_b", F.coalesce("label", "node").alias("component_id")))
    return (profiles.drop("sketch").join(groups_, ["n_shingles", "sum_a", "sum_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
