"""Quality rules: repetition and length counts, and bands of n-gram perplexity per language.

The language model counts pairs of neighbouring words: for every pair of every
text, how many other texts of the language hold it.  A text of unusual words, or of
usual words in no order, has few pairs in common with others and a high perplexity.
The pairs are spread over parts of about equal size.  Each part counts its pairs
over the whole corpus and returns what they add to the texts that hold them, so the
model grows with the corpus and no task holds more than one part of it.

Spelling is judged as well, by a character trigram model with modified Kneser-Ney
smoothing.  Characters fold to seven bits (plain letters, digits and signs stay
apart, all others share the free codes), so a language has at most 2**21 trigrams.
It tells broken words from rare ones; scripts beyond Latin rely on the word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import BLANKS, Words, code_points, groups, mix64
from stockflow.operators.lineage import cut_lineage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
BAND = 6.0  # median absolute deviations on either side of a language's median log-perplexity
NOISE = 2.0  # a text of n characters may stray by this over the square root of n on top
BLOCK = 512
UNSEEN = 0.1  # what a word pair of no other text counts as
PAIR_NOISE = 10.0  # a text of n word pairs may stray by this over the square root of n on top
PART_CHARS = 200_000_000  # of text for each part of the word pairs
FEWEST_PARTS = 32


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Seven-bit character trigrams as integers, one per character and one for each end, and where each text starts."""
    padded = ["\n\n" + t.lower() + "\n" for t in texts]
    chars = code_points("".join(padded))
    # Codes 65 to 90 are free, as the text is in lower case.
    codes = np.where(chars < 128, chars, 65 + chars * np.uint32(0x9E3779B1) % np.uint32(26)).astype(np.int32)
    keys = (codes[:-2] << 14) | (codes[1:-1] << 7) | codes[2:]
    sizes = np.array([len(p) for p in padded])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return np.concatenate([keys, np.zeros(2, np.int32)]), starts


@dataclass(frozen=True)
class TrigramModel:
    """Sorted keys and values: full log-probabilities of trigrams and pairs, and what an unseen pair leaves over."""

    trigrams: np.ndarray
    trigram_logp: np.ndarray
    pairs: np.ndarray
    pair_logp: np.ndarray
    spare: np.ndarray  # log-weight that each context of two characters leaves to the shorter model
    single_logp: np.ndarray
    single_spare: np.ndarray

    def logp(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.trigrams, keys), len(self.trigrams) - 1)
        out = self.trigram_logp[at]
        new = np.flatnonzero(self.trigrams[at] != keys)
        if len(new):
            rest = keys[new]
            pair, context = rest & 0x3FFF, rest >> 7
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            value = np.where(self.pairs[at] == pair, self.pair_logp[at],
                             self.single_spare[pair >> 7] + self.single_logp[pair & 127])
            out[new] = value + self.spare[context]
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of one, two and more."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def fit_trigrams(keys: np.ndarray, counts: np.ndarray) -> TrigramModel:
    """Smooth trigram counts (distinct keys) into a model."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]

    def smooth(context: np.ndarray, counts: np.ndarray, size: int, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = _discounts(counts)[np.minimum(counts, 3)]
        total = np.bincount(context, counts, minlength=size)
        spare = np.bincount(context, cut, minlength=size) / np.maximum(total, 1)
        spare[total == 0] = 1.0
        return np.log((counts - cut) / total[context] + spare[context] * np.exp(lower)), np.log(spare)

    pairs, kinds = np.unique(keys & 0x3FFF, return_counts=True)
    singles = np.bincount(pairs & 127, minlength=128)
    single_logp = np.log((singles + 0.5) / (singles.sum() + 64))
    pair_logp, single_spare = smooth(pairs >> 7, kinds, 128, single_logp[pairs & 127])
    trigram_logp, spare = smooth(keys >> 7, counts, 1 << 14, pair_logp[np.searchsorted(pairs, keys & 0x3FFF)])
    return TrigramModel(keys, trigram_logp, pairs, pair_logp, spare, single_logp, single_spare)


def train_trigrams(docs: DataFrame) -> dict[str, TrigramModel]:
    """One model per language from every row of ``docs`` (text, lang)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame, texts in groups(frames):
            langs = frame["lang"].to_numpy()
            for lang in pd.unique(langs):
                keys, _ = _trigrams([t for t, x in zip(texts, langs) if x == lang])
                if lang not in sums:
                    sums[lang] = np.zeros(1 << 21, np.int64)
                sums[lang] += np.bincount(keys, minlength=1 << 21)
        for lang, values in sums.items():
            used = np.flatnonzero(values)
            yield pd.DataFrame({"lang": lang, "gram": used, "n": values[used]})

    rows = (docs.select("text", "lang").mapInPandas(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    return {lang: fit_trigrams(own["gram"].to_numpy(), own["n"].to_numpy()) for lang, own in rows.groupby("lang")}


def _text_losses(logp: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quartiles of each text's mean loss a character over its blocks of 512 characters.

    The upper one exceeds a limit only if more than a quarter of the blocks do, so a
    short quotation in another language doesn't decide about the whole text.
    """
    sizes = np.diff(np.append(first, len(logp)))
    n = np.maximum(1, sizes // BLOCK)
    owner = np.repeat(np.arange(len(first)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = first[owner] + place * BLOCK
    means = -np.add.reduceat(logp, starts) / np.diff(np.append(starts, len(logp)))
    means = means[np.lexsort([means, owner])]
    begin = np.cumsum(n) - n
    return means[begin + n // 4], means[begin + (3 * n - 1) // 4]


def _pack(values: np.ndarray) -> bytes:
    """32-bit numbers with their bytes of equal rank side by side, as small numbers compress well that way."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _word_pairs(words: Words, langs: np.ndarray, parts: int) -> tuple[np.ndarray, pd.DataFrame]:
    """How many different word pairs each text has, and the pairs as (part, pairs, sizes).

    ``pairs`` are hashes, text after text, ``sizes`` says how many of them belong to each text.
    """
    n = len(langs)
    owner = np.repeat(np.arange(n), np.diff(words.first))
    begin = np.flatnonzero(owner[:-1] == owner[1:])
    owner = owner[begin].astype(np.uint64)
    codes = np.array([crc32(lang.encode()) for lang in langs], dtype=np.uint64)
    hashes = mix64(words.runs(begin, 2) + codes[owner])
    half, above = np.uint64(32), np.uint64(32 + n.bit_length())
    pairs = np.unique(((hashes >> half) * np.uint64(parts) >> half) << above | owner << half | hashes & np.uint64(0xFFFFFFFF))
    owner = (pairs >> half & np.uint64((1 << n.bit_length()) - 1)).astype(np.int64)
    cuts = np.searchsorted((pairs >> above).astype(np.int64), np.arange(parts + 1)).tolist()
    pairs = pairs.astype(np.uint32)
    rows = [(part, pairs[a:b].tobytes(), _pack(np.bincount(owner[a:b], minlength=n)))
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return np.bincount(owner, minlength=n), pd.DataFrame(rows, columns=["part", "pairs", "sizes"])


def _weigh_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """What the pairs of one part add to the log-probability of each text, in sixteenths; rows without pairs stay."""
    held = rows["pairs"].notna()
    if not held.any():
        return rows.drop(columns=["part", "pairs", "sizes"])
    known, texts = np.unique(np.concatenate([np.frombuffer(p, np.uint32) for p in rows.loc[held, "pairs"]]), return_counts=True)
    gains = 16 * np.log1p((texts - 1) / UNSEEN)

    def weigh(pairs: bytes, sizes: bytes) -> bytes:
        sums = np.concatenate([[0], np.cumsum(gains[np.searchsorted(known, np.frombuffer(pairs, np.uint32))])])
        return _pack(np.rint(np.diff(sums[np.concatenate([[0], np.cumsum(_unpack(sizes), dtype=np.int64)])])))

    rows.loc[held, "gains"] = [weigh(p, s) for p, s in zip(rows.loc[held, "pairs"], rows.loc[held, "sizes"])]
    return rows.drop(columns=["part", "pairs", "sizes"])


def _base_counts(text: str, words: Words, i: int) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in windows that occur more than once."""
    n = int(words.first[i + 1] - words.first[i])
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            repeated_lines += line in seen
            seen.add(line)
    repeated_words = 0
    if n > REPEAT_WINDOW:
        _, which, times = np.unique(words.shingles(i, REPEAT_WINDOW), return_inverse=True, return_counts=True)
        again = np.concatenate([times[which] > 1, np.zeros(REPEAT_WINDOW, bool)]).astype(np.int32)
        ends = np.roll(again, REPEAT_WINDOW)
        repeated_words = int((np.cumsum(again - ends) > 0).sum())
    return (n, len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeated_lines, repeated_words)


def quality_report(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Counts, log-perplexity and verdict for every row of ``docs`` (doc_id, text, lang).

    Base rules fail a text of fewer than 20 words or with more than 30 percent
    of its words in repeated windows of eight.  Of the rest, those whose word pairs
    are less usual than their language's band around the median allows are rejected,
    and those whose spelling lies outside its band, or above it in more than a quarter
    of their blocks.  A null text counts as empty; rows without a language share a model.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    models = docs.sparkSession.sparkContext.broadcast(train_trigrams(docs))
    parts = max(FEWEST_PARTS, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    numbers = [*columns, "n_pairs"]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        for number, (frame, texts) in enumerate(groups(frames)):
            words = Words(texts, lower=False)
            counts = np.array([_base_counts(t, words, i) for i, t in enumerate(texts)])
            langs, losses, worse = frame["lang"].to_numpy(), np.zeros(len(texts)), np.zeros(len(texts))
            for lang in pd.unique(langs):
                own = np.flatnonzero(langs == lang)
                keys, first = _trigrams([texts[i] for i in own])
                losses[own], worse[own] = _text_losses(models.value[lang].logp(keys), first)
            n_pairs, pairs = _word_pairs(words, langs, parts)
            about = pd.DataFrame({"part": [number % parts], "doc_id": [frame["doc_id"].to_numpy()], "lang": [langs],
                                  "counts": [np.column_stack([counts, n_pairs]).ravel()], "losses": [np.concatenate([losses, worse])]})
            # Missing values must be None here, which joining both frames would not keep.
            for rows in (about, pairs):
                yield rows.assign(block=task << 32 | number, **dict.fromkeys(fields.difference(rows.columns)))

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["doc_id"].notna()].iloc[0]
        out = pd.DataFrame(about["counts"].reshape(-1, len(numbers)), columns=numbers)
        losses, worse = about["losses"].reshape(2, -1)
        gains = sum((_unpack(g) / 16 for g in rows["gains"].dropna()), np.zeros(len(out)))
        return out.assign(doc_id=about["doc_id"], lang=about["lang"], log_perplexity=losses, worse=worse, gains=gains)

    # Ids travel as text: beside a missing one, pandas would round large numbers.
    block = "block long, doc_id array<string>, lang array<string>, counts array<long>, losses array<double>, gains binary"
    fields = {"pairs", "sizes", "doc_id", "lang", "counts", "losses", "gains"}
    scored = (docs.withColumn("doc_id", F.col("doc_id").cast("string"))
              .mapInPandas(score, f"part int, pairs binary, sizes binary, {block}")
              .groupBy("part").applyInPandas(_weigh_pairs, block)
              .groupBy("block").applyInPandas(finish, ", ".join(f"{c} long" for c in numbers)
                                              + ", doc_id string, lang string, log_perplexity double, worse double, gains double"))
    scored = cut_lineage(scored.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")), "quality-counts")
    # One row per language.
    sizes = scored.groupBy("lang").agg(F.greatest(F.sum("n_pairs"), F.lit(1)).alias("all_pairs"))
    scored = scored.join(F.broadcast(sizes), "lang").withColumn(
        "pair_log_perplexity", F.log(F.col("all_pairs") / UNSEEN) - F.col("gains") / F.greatest("n_pairs", F.lit(1)))
    sound = scored.filter("NOT base_failed")
    median = lambda value: F.percentile_approx(value, 0.5, 10_000)
    middle = sound.groupBy("lang").agg(median("log_perplexity").alias("middle"), median("pair_log_perplexity").alias("usual"))
    spread = (sound.join(F.broadcast(middle), "lang").groupBy("lang", "middle", "usual")
              .agg(median(F.abs(F.col("log_perplexity") - F.col("middle"))).alias("spread"),
                   median(F.abs(F.col("pair_log_perplexity") - F.col("usual"))).alias("usual_spread")))
    limits = spread.select("lang", (F.col("middle") - band * F.col("spread")).alias("lower"),
                           (F.col("middle") + band * F.col("spread")).alias("upper"),
                           (F.col("usual") + band * F.col("usual_spread")).alias("pair_upper"))
    noise = lambda size, most=NOISE: most / F.sqrt(F.greatest(size, F.lit(1)))
    # Copies make the pairs of a text common, so a low perplexity of words is no fault.
    fluent = F.col("pair_log_perplexity") <= F.col("pair_upper") + noise("n_pairs", PAIR_NOISE)
    spelt = F.col("log_perplexity").between(F.col("lower") - noise("word_chars"), F.col("upper") + noise("word_chars"))
    throughout = F.col("worse") <= F.col("upper") + noise(F.least("word_chars", F.lit(BLOCK)))
    return (scored.join(F.broadcast(limits), "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & fluent & spelt & throughout)
            .select("doc_id", *columns, "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"),
                    "lang", "log_perplexity", "lower", "upper", "pair_log_perplexity", "pair_upper"))
