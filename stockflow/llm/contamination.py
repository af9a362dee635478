"""Benchmark passages in documents, found by latent semantic retrieval.

Benchmark items are cut into passages of at most 32 words.  A randomised
singular value decomposition of their TF-IDF matrix, with document frequencies
from the whole corpus, gives every hashed word a short vector.  Windows of all
documents are candidates for the passages whose weight in that space they
cover, whatever words stand around them; a longest common subsequence of words
confirms a candidate.  Where only half to four
fifths of a passage's words return in order, most of its answer terms (the
rarest words) must be there as well, which tells a paraphrase from chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import Words, groups
from stockflow.operators.lineage import cut_lineage

BUCKETS = 1 << 16
RANK = 128
PASSAGE = 32
STEP = 12
WINDOW = 4  # steps; a passage that starts in the first one ends inside the window
MIN_COVER = 0.3  # of what the space keeps of the passage; other words can take some away, as the space is small
COPY, PARAPHRASE = 0.8, 0.5
ANSWER_TERMS = 5
BATCH = 20_000  # passages compared at a time


def _buckets(words: Words) -> np.ndarray:
    n = int(words.first[-1])
    return (words.runs(np.arange(n), 1) >> np.uint64(48)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold a word of each bucket, and number of texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = np.zeros(BUCKETS + 1, np.int64)
        for _, texts in groups(frames):
            words = Words(texts, lower=True)
            owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
            seen = np.unique(owner * BUCKETS + _buckets(words))
            hits[:BUCKETS] += np.bincount(seen % BUCKETS, minlength=BUCKETS)
            hits[BUCKETS] += len(texts)
        used = np.flatnonzero(hits)
        yield pd.DataFrame({"bucket": used, "n": hits[used]})

    rows = (docs.select("text").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    hits = np.zeros(BUCKETS + 1)
    hits[rows["bucket"]] = rows["n"]
    return hits[:BUCKETS], int(hits[BUCKETS])


def _weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A passage's distinct buckets and their TF-IDF weights."""
    used, times = np.unique(_buckets(Words([text], lower=True)), return_counts=True)
    return used, times * idf[used]


def latent_space(passages: DataFrame, idf: np.ndarray, rank: int = RANK, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """An orthonormal basis of the passages' main directions: each bucket's row, and the rows (row 0 is zero).

    Each round multiplies the basis by the passages' matrix and its transpose,
    whose rows Spark sums over all partitions.
    """
    spark = passages.sparkSession
    used, basis = np.zeros(0, np.int64), np.zeros((0, rank), np.float32)
    for _ in range(rounds):
        # Only words of passages have a row; the random start is drawn where it is used.
        shared = spark.sparkContext.broadcast((idf, used, basis))

        def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            idf, rows, values = shared.value
            basis = np.random.default_rng(11).standard_normal((BUCKETS, rank), dtype=np.float32)
            if len(rows):
                basis[:] = 0
                basis[rows] = values
            total = np.zeros_like(basis)
            for frame in frames:
                for text in frame["passage"]:
                    used, weight = _weighted(text, idf)
                    weight = weight / np.linalg.norm(weight)
                    total[used] += np.outer(weight, weight @ basis[used])
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"bucket": np.repeat(used, rank), "place": np.tile(np.arange(rank), len(used)),
                                "value": total[used].ravel().astype(float)})

        rows = (passages.select("passage").mapInPandas(multiply, "bucket int, place int, value double")
                .groupBy("bucket", "place").agg(F.sum("value").alias("value")).toArrow().to_pandas())
        used, at = np.unique(rows["bucket"].to_numpy(np.int64), return_inverse=True)
        # At least ``rank`` rows, so that the basis keeps its width.
        sums = np.zeros((max(len(used), rank), rank), np.float32)
        sums[at, rows["place"]] = rows["value"]
        basis = np.linalg.qr(sums)[0][:len(used)]
        shared.unpersist()
    row_of = np.zeros(BUCKETS + 1, np.int32)
    row_of[used] = np.arange(1, len(used) + 1)
    return row_of, np.vstack([np.zeros((1, rank), np.float32), basis])


def common_in_order(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, 64 and more positions at a time as bits of one integer."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for word in b:
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(a) - open_.bit_count()


def cut_passages(items: DataFrame) -> DataFrame:
    """(item_id, part, passage): items in parts of equal length, none over 32 words; empty items have none."""
    words = F.filter(F.split("text", "[ \t\n\x0b\f\r]+"), lambda w: w != "")
    parts = F.ceil(F.size("words") / PASSAGE)
    length = F.ceil(F.size("words") / F.col("parts")).cast("int")
    return (items.select("item_id", words.alias("words")).filter(F.size("words") > 0)
            .withColumn("parts", parts.cast("int")).withColumn("length", length)
            .select("item_id", "words", "length", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
            .select("item_id", "part", F.array_join(F.slice("words", F.col("part") * F.col("length") + 1, F.col("length")), " ").alias("passage"))
            .filter("passage <> ''"))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, share): every document of ``docs`` (doc_id, text) that holds a passage of ``items``.

    ``share`` is the part of the passage's words that return in order, of the
    item's best passage.  Null and empty texts hold nothing and are found nowhere.
    """
    spark = docs.sparkSession
    passages = cut_lineage(cut_passages(items), "passages")
    seen, n_docs = document_frequencies(docs)
    # A word that no document has can't help to find one.
    idf = np.where(seen > 0, np.log((n_docs + 1) / (seen + 0.5)), 0).clip(0.01).astype(np.float32)
    space = latent_space(passages, idf)
    n = passages.count()
    slices = max(1, -(-n // BATCH))
    found = None
    for i in range(slices):
        part = passages if slices == 1 else passages.filter(F.pmod(F.xxhash64("item_id", "part"), F.lit(slices)) == i)
        # At most about BATCH passages of at most 32 words.
        hits = _search(docs, part.toArrow().to_pandas(), idf, *space)
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share"))


def _search(docs: DataFrame, passages: pd.DataFrame, idf: np.ndarray, row_of: np.ndarray, basis: np.ndarray) -> DataFrame:
    split = [p.encode("utf-8", "replace").lower().split() for p in passages["passage"]]
    latent, lengths, rare = np.zeros((len(split), basis.shape[1]), np.float32), np.zeros(len(split), np.float32), []
    for i, text in enumerate(passages["passage"]):
        used, weight = _weighted(text, idf)
        latent[i], lengths[i] = weight @ basis[row_of[used]], np.linalg.norm(weight)
        words = sorted(set(split[i]), key=lambda w: (-idf[_buckets(Words([w.decode("utf-8", "replace")], lower=True))[0]], w))
        rare.append(set(words[:ANSWER_TERMS]))
    # A product with a window then is the part of the passage that the window covers.
    latent /= np.maximum((latent ** 2).sum(axis=1, keepdims=True), 1e-9)
    known = np.flatnonzero(row_of)
    shared = docs.sparkSession.sparkContext.broadcast(
        (passages["item_id"].tolist(), split, rare, latent, lengths, np.append(idf, np.float32(0)), row_of,
         basis * np.append(np.float32(0), idf[known])[:, None]))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, split, rare, latent, lengths, weights, row_of, vectors = shared.value
        for frame, texts in groups(frames, max_chars=300_000):
            words = Words(texts, lower=True)
            sizes = np.diff(words.first)
            has = np.flatnonzero(sizes)
            if not len(has) or not len(split):
                continue
            # Sums over steps of 12 words; each window joins neighbours of one text.
            n = -(-sizes[has] // STEP)
            owner = np.repeat(has, n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            inside = (words.first[owner] + place * STEP)[:, None] + np.arange(STEP)
            # Bucket BUCKETS stands for no word, past the end of a text.
            buckets = np.append(_buckets(words), BUCKETS)
            buckets = buckets[np.where(inside < words.first[owner + 1][:, None], inside, len(buckets) - 1)]
            sums = np.zeros((len(owner), latent.shape[1]), np.float32)
            for step in row_of[buckets].T:
                sums += vectors[step]
            for k in (1, 2):  # pairs of steps, then pairs of pairs
                sums[:-k] += sums[k:] * (owner[k:] == owner[:-k])[:, None]
            cover = sums @ latent.T
            rows, columns = np.nonzero(cover >= MIN_COVER)
            out, done = [], {}
            for row, column in zip(rows.tolist(), columns.tolist()):
                i, passage = int(owner[row]), split[column]
                if done.get((i, column), 0) >= 1:
                    continue
                if i not in done:
                    done[i] = texts[i].encode("utf-8", "replace").lower().split()
                at = int(place[row]) * STEP
                region = done[i][at:at + WINDOW * STEP + len(passage)]
                share = common_in_order(passage, region) / len(passage)
                if share >= COPY or share >= PARAPHRASE and 2 * len(rare[column] & set(region)) > len(rare[column]):
                    done[i, column] = share
                    window = buckets[row:row + WINDOW][owner[row:row + WINDOW] == i]
                    # The squares miss how often a word returns, so repetition can't raise a cosine above 1.
                    norm = max(np.sqrt((weights[window] ** 2).sum()), np.linalg.norm(sums[row]))
                    out.append((frame["doc_id"].iloc[i], items[column], float(cover[row, column] * lengths[column] / norm), share))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "cosine", "share"])

    return docs.select("doc_id", "text").mapInPandas(search, "doc_id long, item_id long, cosine double, share double")
