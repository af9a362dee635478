"""Token alignment against a plain walk over both encodings."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockflow.llm.alignment import ByteVocabulary, PieceVocabulary, align_tokenizers

SCHEMA = "doc_id long, text string, block string, pairs int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _plain(rows, files):
    """The same numbers from the libraries' own offsets and a loop."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = {}
    for i in range(256):
        shown = 0x21 <= i < 0x7F or 0xA1 <= i < 0xAD or 0xAE <= i
        letters[chr(i) if shown else chr(0x100 + sum(not (0x21 <= j < 0x7F or 0xA1 <= j < 0xAD or 0xAE <= j) for j in range(i)))] = i
    counts, out = Counter(), []
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
                   for p in map(b.id_to_piece, ids_b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            out.append((doc_id, 0, 0, [], ""))
            continue
        groups, links, j, end_a, end_b, group_a, group_b = [], [], 0, 0, 0, [], []
        for i, data in zip(ids_a, bytes_a):
            end_a += len(data)
            group_a.append(i)
            while end_b < end_a:
                end_b += len(bytes_b[j])
                group_b.append(ids_b[j])
                j += 1
            if end_b == end_a:
                links.append((i, group_b[-1]))
                groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
                group_a, group_b = [], []
        counts.update(links)
        out.append((doc_id, len(ids_a), len(ids_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    return sorted(((d, n, m, len(ls), len(ls), sum(counts[x] == top[x[1]] for x in ls), sum(counts[x] for x in ls), h)
                   for d, n, m, ls, h in out), key=repr)


def _found(spark, rows, files):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    got = align_tokenizers(docs, ByteVocabulary(files[0]), PieceVocabulary(files[1]))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return sorted(map(tuple, got.collect()), key=repr)


def test_odd_texts(spark, files):
    texts = [None, "", " ", "\n", "a", "  two  spaces ", "tab\tand\r\nline\n\n", "<|endoftext|> </s> <unk> <0x41>", "▁ lower block", "naïve café — “quotes”",
             "é combining", "日本語のテキスト", "🙂🙂 emoji🙂", "\x00 null \x7f", "　wide blank", "don't can't I'll", "x = foo(bar[1:2]);  # ok",
             "same text", "same text", "12345 67.89", "long " * 20_000, "a" * 5000]
    rows = [(2**53 + 1 + i, t) for i, t in enumerate(texts)] + [(None, "no id"), (5, "same id"), (5, "same id again")]
    assert _found(spark, rows, files) == _plain(rows, files)


def test_given_documents(spark, sf_small, files):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    assert _found(spark, rows, files) == _plain(rows, files)


def test_very_long_blanks(files):
    """Runs of blanks that the fast splitter cannot look back over."""
    text = "a" + " \n" * 600_000 + "b"
    vocabulary = ByteVocabulary(files[0])
    assert b"".join(vocabulary.entries[i] for i in next(vocabulary.encode([text]))) == b" " + text.encode()


def test_empty_table(spark, files):
    assert _found(spark, [], files) == []
