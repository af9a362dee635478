"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts hashed two- and three-character n-grams per language over all
labelled texts.  The log-probability matrix (buckets by languages) has a fixed
number of buckets, so its size depends on the number of languages alone, and
is broadcast; batches of texts are scored as sums of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import code_points, groups

BUCKETS = 1 << 15
_GAP = "\0\0"  # keeps the n-grams of neighbouring texts apart


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the two- and three-character n-grams that start at each position, and where each text starts."""
    padded = [t.lower() + _GAP for t in texts]
    chars = code_points("".join(padded))
    chars = np.concatenate([chars, np.zeros(2, np.uint32)])
    first = np.cumsum([0] + [len(p) for p in padded[:-1]])
    a, b, c = chars[:-2], chars[1:-1], chars[2:]
    two = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    three = two + c * np.uint32(0xC2B2AE3D)
    bucket = lambda h: ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
    return bucket(two), bucket(three ^ np.uint32(0x5BD1E995)), first


@dataclass(frozen=True)
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # float32, BUCKETS x labels
    priors: np.ndarray


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on every row of ``labelled`` (text, lang) with both values; without any, every text is ``und``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        texts_of: dict[str, int] = {}
        for frame, texts in groups(frames):
            langs = frame["lang"].to_numpy()
            for lang in pd.unique(langs):
                two, three, _ = _grams([t for t, x in zip(texts, langs) if x == lang])
                sums[lang] = (sums.get(lang, 0) + np.bincount(two, minlength=BUCKETS)
                              + np.bincount(three, minlength=BUCKETS))
                texts_of[lang] = texts_of.get(lang, 0) + int((langs == lang).sum())
        for lang, values in sums.items():
            used = np.flatnonzero(values)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1),
                                "n": np.append(values[used], texts_of[lang])})

    rows = (labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if rows.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    labels = sorted(rows["lang"].unique())
    column = rows["lang"].map({lang: i for i, lang in enumerate(labels)}).to_numpy()
    is_gram = (rows["bucket"] >= 0).to_numpy()
    counts, texts = np.full((BUCKETS, len(labels)), 0.5), np.zeros(len(labels))
    counts[rows["bucket"][is_gram], column[is_gram]] += rows["n"][is_gram]
    texts[column[~is_gram]] = rows["n"][~is_gram]
    return LanguageModel(labels, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(texts / texts.sum()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred`` and ``score``, the model's probability of it, to every row of ``docs``.

    A null text or one without a letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    other = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        labels = np.array([*model.labels, "und"], dtype=object)
        for frame, texts in groups(frames):
            if not model.labels:
                yield frame[other].assign(lang_pred="und", score=0.0)
                continue
            two, three, first = _grams(texts)
            totals = np.add.reduceat(model.weights[two] + model.weights[three], first, axis=0, dtype=np.float64)
            totals += model.priors
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            score = 1 / odds.sum(axis=1)
            silent = ~frame["has_letter"].to_numpy(dtype=bool)
            best[silent], score[silent] = len(model.labels), 0.0
            yield frame[other].assign(lang_pred=labels[best], score=score)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in other)
    rows = docs.select(*other, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInPandas(predict, f"{fields}, lang_pred string, score double")
