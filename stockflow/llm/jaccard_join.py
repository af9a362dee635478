"""Groups of texts whose word n-gram sets are similar, by a join that treats small and large sets differently.

Two sets are linked when their intersection holds at least ``percent`` percent of
their union.  Equal sets are one class.  A linked set shares at least that part of
its own grams, so classes with more grams of their own than the rest allows leave
first; grams are counted over a fixed part of the hash space for that, which is
exact for the grams in it.

Small sets meet in their subsets: two linked sets of given sizes have a common
subset of a size that follows from both.  All sets with a common subset of that
size are linked to the smallest of them, so a group needs one pair for each member.

Large sets scan inverted lists.  Of every set only the rarest grams are listed: one
of them must be common to both.  Lists first compare their members with the most
typical one, so that a large group of edited copies is found with one pair for each.
Where members of different groups remain, they are compared with each other.

The size up to which sets count as small is the one with the least work: subsets to
write against list entries to scan.  It changes the work, never the links.  Every
pair is confirmed on the full sets.

Texts that are null, empty or blank have no grams and are linked with nothing.
Repeated rows are documents of their own, also when they share an id.  Rows without
an id belong to the group of their text, which may have no id at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.near_copies import smallest_reachable
from stockflow.llm.text import Words, groups, mix64
from stockflow.operators.lineage import cut_lineage

WORDS = 5
COUNTED_PART = 0.3
LARGEST_SMALL = 16


def common_needed(a: int, b: int, percent: int) -> int:
    """The grams that sets of sizes ``a`` and ``b`` must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


@cache
def subset_sizes(size: int, percent: int) -> tuple[int, ...]:
    """The sizes of common subsets by which a set of ``size`` meets all sizes that it can be linked with."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return tuple(sorted({common_needed(size, other, percent) for other in partners}))


@cache
def _choices(size: int, percent: int) -> tuple[tuple[int, np.ndarray], ...]:
    return tuple((k, np.array(list(combinations(range(size), k)))) for k in subset_sizes(size, percent))


def subsets_of(size: int, percent: int) -> int:
    """How many subsets a set of ``size`` writes."""
    return sum(len(chosen) for _, chosen in _choices(size, percent))


def gram_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, size, class, counted) per row; equal sets share a class, ``counted`` are the hashes in the counted part."""
    limit = np.uint64(int(COUNTED_PART * 2**64))

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in groups(frames):
            words = Words(texts, lower=True)
            sets = [np.unique(words.shingles(i, WORDS)) for i in range(len(texts))]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].array,
                "size": [len(s) for s in sets],
                "class": [_class_of(s) for s in sets],
                "counted": [s[:np.searchsorted(s, limit)].view(np.int64) for s in sets],
            })

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        build, "doc_id string, size long, class long, counted array<long>").withColumn("doc_id", F.col("doc_id").cast("long"))


def _class_of(grams: np.ndarray) -> int:
    return int(mix64(mix64(grams + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _joinable(sets: DataFrame, percent: int) -> DataFrame:
    """(class, size) of the classes that may be linked."""
    alone = (sets.select("class", F.explode("counted").alias("gram")).groupBy("gram")
             .agg(F.min("class").alias("class"), F.max("class").alias("last")).filter(F.col("class") == F.col("last"))
             .groupBy("class").agg(F.count(F.lit(1)).alias("alone")))
    classes = sets.filter("size > 0").groupBy("class").agg(F.first("size").alias("size"))
    return (classes.join(alone, "class", "left")
            .filter(F.coalesce("alone", F.lit(0)) * 100 <= F.col("size") * (100 - percent)).select("class", "size"))


def _full_sets(docs: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """(class, size, grams) of the given classes, each built from the text of one of its documents."""
    chosen = sets.join(classes.select("class"), "class").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    ids = chosen.select("doc_id").distinct()

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts in groups(frames):
            words = Words(texts, lower=True)
            grams = [np.unique(words.shingles(i, WORDS)) for i in range(len(texts))]
            yield pd.DataFrame({"class": [_class_of(g) for g in grams], "size": [len(g) for g in grams],
                                "grams": [g.view(np.int64) for g in grams]})

    texts = docs.select("doc_id", "text").join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select("text")
    built = texts.mapInPandas(build, "class long, size long, grams array<long>")
    # Rows without an id, or with a repeated one, may bring texts of other classes and the same one again.
    return built.join(classes.select("class"), "class", "left_semi").groupBy("class").agg(
        F.first("size").alias("size"), F.first("grams").alias("grams"))


def inverted_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, class, size, alone, place, listed) for the rarest grams of each set, without those that no other set has.

    ``place`` counts a set's grams from the rarest, ``alone`` says how many it shares with no set,
    ``listed`` how many sets hold the gram.
    """
    grams = sets.select("class", "size", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("listed")).filter("listed > 1")
    own = Window.partitionBy("class")
    return (grams.join(shared, "gram")
            .withColumn("alone", F.col("size") - F.count(F.lit(1)).over(own))
            .withColumn("place", F.col("alone") + F.row_number().over(own.orderBy("listed", "gram")))
            .filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1))


def largest_small_set(lists: DataFrame, percent: int) -> int:
    """The size up to which writing subsets is less work than scanning lists."""
    small = (lists.filter(F.col("size") <= LARGEST_SMALL).groupBy("size", "class").agg(F.sum("listed").alias("scanned"))
             .groupBy("size").agg(F.sum("scanned").alias("scanned"), F.count(F.lit(1)).alias("sets")).collect())
    gain = {row["size"]: row["scanned"] - row["sets"] * subsets_of(row["size"], percent) for row in small}
    saved = np.cumsum([gain.get(size, 0) for size in range(LARGEST_SMALL + 1)])
    return int(saved.argmax())


def subset_pairs(sets: DataFrame, largest: int, percent: int) -> DataFrame:
    """(a, b): each set of at most ``largest`` grams with the smallest set that has a needed subset in common."""

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, same in frame.groupby("size"):
                grams = mix64(np.stack(same["grams"].to_list()).view(np.uint64))
                for k, chosen in _choices(int(size), percent):
                    for at in range(0, len(same), 1000):
                        keys = mix64(grams[at:at + 1000][:, chosen].sum(axis=2, dtype=np.uint64) + np.uint64(k))
                        yield pd.DataFrame({"subset": keys.view(np.int64).ravel(), "size": size,
                                            "class": np.repeat(same["class"].to_numpy()[at:at + 1000], len(chosen))})

    met = sets.filter(F.col("size") <= largest).mapInPandas(write, "subset long, size long, class long")
    smallest = met.groupBy("subset").agg(F.min(F.struct("size", "class")).alias("to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (met.join(smallest, "subset").select(F.col("to.class").alias("a"), F.col("class").alias("b"))
            .filter("a <> b").distinct())


def _may_link(x: str, y: str, largest: int, percent: int) -> str:
    """Whether two members of a list can be linked if the list's gram is the first they share."""
    common = f"(least({x}.size - {x}.place, {y}.size - {y}.place) + 1)"
    union = f"greatest({x}.size + {y}.size - {common}, {x}.size + {y}.alone, {y}.size + {x}.alone)"
    return (f"greatest({x}.size, {y}.size) > {largest} AND least({x}.size, {y}.size) * 100 >= greatest({x}.size, {y}.size) * {percent}"
            f" AND {common} * 100 >= {union} * {percent}")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are linked."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = np.zeros(len(frame), dtype=bool)
            for i, (x, y) in enumerate(zip(frame["grams_a"], frame["grams_b"])):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield frame.loc[keep, ["a", "b"]]

    return (pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("grams").alias("grams_b")), "b")
            .mapInPandas(compare, "a long, b long"))


def list_pairs(lists: DataFrame, largest: int, percent: int) -> DataFrame:
    """(a, b): the members of each list with its centre, where a large set is among the two.

    The centre is the set with the fewest grams that no other has.  Among edited copies
    of one text that is the text itself or its least changed copy, which most others are
    linked with, though often not with each other.
    """
    centres = lists.groupBy("gram").agg(F.min(F.struct("alone", "class", "size", "place")).alias("centre"))
    return (lists.join(centres, "gram").filter(F.col("class") != F.col("centre.class"))
            .withColumn("member", F.struct("size", "place", "alone"))
            .filter(_may_link("member", "centre", largest, percent))
            .select(F.col("centre.class").alias("a"), F.col("class").alias("b")).distinct())


def open_pairs(lists: DataFrame, labels: DataFrame, largest: int, percent: int) -> DataFrame:
    """(a, b): the pairs of each list that lie in different groups so far and can still be linked."""
    placed = (lists.join(labels.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("label", F.coalesce("label", "class")))
    several = placed.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    placed = cut_lineage(placed.join(several.select("gram"), "gram"), "open-lists")
    x, y = placed.alias("x"), placed.alias("y")
    return (x.join(y, (F.col("x.gram") == F.col("y.gram")) & F.expr("x.label <> y.label AND x.class < y.class")
                   & F.expr(_may_link("x", "y", largest, percent)))
            .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct())


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that a document reaches over links, itself included.
    """
    every = cut_lineage(gram_sets(docs), "gram-sets")
    sets = cut_lineage(_full_sets(docs, every, cut_lineage(_joinable(every, percent), "joinable")), "full-sets")
    lists = cut_lineage(inverted_lists(sets, percent), "inverted-lists")
    largest = largest_small_set(lists, percent)

    pairs = subset_pairs(sets, largest, percent).union(list_pairs(lists, largest, percent)).distinct()
    pairs = cut_lineage(pairs, "pairs")
    links = cut_lineage(confirm(pairs, sets, percent), "links")
    rest = open_pairs(lists, smallest_reachable(links), largest, percent).join(pairs, ["a", "b"], "left_anti")
    more = confirm(rest, sets, percent)
    labels = smallest_reachable(links.union(more))

    classes = (every.filter("size > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"))
               .join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("label", F.coalesce("label", "class")))
    classes = cut_lineage(classes, "classes")
    smallest = classes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = classes.join(smallest, "label").select("class", "component_id")
    return (every.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("class")).alias("class"))
            .join(found, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
