"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers encode every whole text.  Where a token of each ends at the same
byte, the tokens since the last such place form a group, and the two tokens that
end there are linked.  How often two ids are linked in the whole corpus tells how
well one stands for the other, as vocabulary transfer and distillation need it.

Link counts are summed over the corpus and joined back for blocks of documents:
a block asks once for each pair of ids that its documents hold, so frequent pairs
cost one row for each block instead of one for each document.

Texts that are null, empty or not restored exactly by both tokenizers have no
tokens: their numbers are zero and their hash is empty.  Repeated rows are
documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.text import groups
from stockflow.operators.lineage import cut_lineage

BLOCK_CHARS = 4_000_000
_LONG_BLANK = re.compile(r"\s{50000}")
# The published split pattern of the byte-level vocabulary.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_OUTPUT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """A byte-level BPE tokenizer from its JSON file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self._json = file.read()

    def __getstate__(self) -> dict[str, str]:
        return {"_json": self._json}

    @cached_property
    def _slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def entries(self) -> list[bytes]:
        """The bytes of every id."""
        letters = _byte_of_letter()
        special = {t["id"]: t["content"].encode() for t in json.loads(self._json)["added_tokens"]}
        return [special.get(i) or bytes(letters[c] for c in self._slow.id_to_token(i)) for i in range(self._slow.get_vocab_size())]

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        """The same tokenizer as merge ranks, which is faster, if its merges stand in the order of their ids."""
        config = json.loads(self._json)
        model, vocab = config["model"], config["model"]["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        plain = config["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if not plain or config["normalizer"] or model.get("dropout") or model.get("ignore_merges") or merged != sorted(merged):
            return None
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in entry): i for entry, i in vocab.items()}
        return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: Sequence[str]) -> Iterator[list[int]]:
        """The ids of each text after a space; strings of special tokens are plain text."""
        for text in texts:
            # Very long runs of blanks exceed what the fast splitter can look back over.
            if not self._fast or len(text) > 50_000 and _LONG_BLANK.search(text):
                yield self._slow.encode(" " + text, add_special_tokens=False).ids
            else:
                yield self._fast.encode_ordinary(" " + text)


class PieceVocabulary:
    """A sentencepiece tokenizer from its model file; it puts a space before a text by itself."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self._model = file.read()

    def __getstate__(self) -> dict[str, bytes]:
        return {"_model": self._model}

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def entries(self) -> list[bytes]:
        """The bytes of every id."""
        pieces = self._pieces
        return [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self._pieces.encode(list(texts), num_threads=1)


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary) -> None:
        self._a, self._b = a, b
        self._bytes_a, self._bytes_b = a.entries, b.entries
        self._sizes_a, self._sizes_b = (np.array([len(e) for e in v.entries], dtype=np.int64) for v in (a, b))
        # Each id as text with the sign that follows it: within a group, between its halves, at its end.
        self._written = [b"%d%c" % (i, sign) for i in range(max(len(a.entries), len(b.entries))) for sign in b",|;"]

    def _align(self, text: str, a: list[int], b: list[int]) -> tuple[bytes, np.ndarray] | None:
        data = b" " + text.encode("utf-8", "replace")
        if b"".join(map(self._bytes_a.__getitem__, a)) != data or b"".join(map(self._bytes_b.__getitem__, b)) != data:
            return None
        ids_a, ids_b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends_a, ends_b = np.cumsum(self._sizes_a[ids_a]), np.cumsum(self._sizes_b[ids_b])
        near = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[near] == ends_a)
        last_b = near[last_a]
        links = ids_a[last_a] << 32 | ids_b[last_b]
        # The tokens of both in the order of their groups.
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        signs_a, signs_b = 3 * ids_a, 3 * ids_b
        signs_a[last_a] += 1
        signs_b[last_b] += 2
        both = np.empty(len(a) + len(b), dtype=np.int64)
        both[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = signs_a
        both[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = signs_b
        return b"".join(map(self._written.__getitem__, both.tolist()))[:-1], links

    def align(self, texts: Sequence[str]) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """For each text its numbers of tokens, its groups as ``a1,a2|b1;a3|b2,b3`` and its links."""
        for text, a, b in zip(texts, self._a.encode(texts), self._b.encode(texts)):
            found = self._align(text, a, b) if text else None
            yield (len(a), len(b), *found) if found else (0, 0, b"", np.zeros(0, dtype=np.int64))


def document_links(docs: DataFrame, a: ByteVocabulary, b: PieceVocabulary) -> DataFrame:
    """(block, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) for each row of ``docs`` (doc_id, text).

    ``pairs`` are the linked ids, that of ``a`` in the high 32 bits, ``times`` says how often each is linked in the document.
    """

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(a, b)
        part = TaskContext.get().partitionId()
        for number, (frame, texts) in enumerate(groups(frames, max_chars=BLOCK_CHARS)):
            rows = []
            for n_a, n_b, text, links in aligner.align(texts):
                pairs, times = np.unique(links, return_counts=True)
                rows.append((n_a, n_b, len(links), len(links), hashlib.sha256(text).hexdigest() if text else "", pairs, times))
            out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            out.insert(0, "block", part << 32 | number)
            yield out

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        link, "block long, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<int>")


def count_pairs(links: DataFrame) -> DataFrame:
    """(pair, a, b, n, best): how often two ids are linked in the corpus; ``best`` if no id is linked with ``b`` more often."""
    each = links.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    pairs = (each.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n"))
             .select("pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n"))
    return pairs.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def _sum_links(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """The sums of one block's documents over the counts of its pairs."""
    sizes = docs["pairs"].str.len().to_numpy()
    counts = counts.sort_values("pair")
    at = np.searchsorted(counts["pair"].to_numpy(), np.concatenate([*docs["pairs"], np.zeros(0, dtype=np.int64)]))
    times = np.concatenate([*docs["times"], np.zeros(0, dtype=np.int64)]).astype(np.int64)
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)])])
    return docs.assign(n_best=sums(times * counts["best"].to_numpy(dtype=np.int64)[at]),
                       count_sum=sums(times * counts["n"].to_numpy(dtype=np.int64)[at]))[list(_OUTPUT)]


def align_tokenizers(docs: DataFrame, a: ByteVocabulary, b: PieceVocabulary) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for each row of ``docs`` (doc_id, text).

    ``n_best`` counts the links of a document whose pair is the most frequent of its ``b`` id,
    ``count_sum`` adds up the corpus-wide counts of all its links.
    """
    links = cut_lineage(document_links(docs, a, b), "document-links")
    counts = cut_lineage(count_pairs(links), "pair-counts")
    asked = links.select(F.col("block").alias("asked_by"), F.explode("pairs").alias("pair")).distinct()
    answers = asked.join(counts.select("pair", "n", "best"), "pair")
    return (links.groupBy("block").cogroup(answers.groupBy("asked_by"))
            .applyInPandas(_sum_links, "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                       "count_sum long, groups_sha256 string")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
