"""Corpus operators against plain versions of the same rules, on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from stockflow.llm.contamination import common_in_order, find_contamination
from stockflow.llm.language import identify_language, train_language_model
from stockflow.llm.mixing import fly, mix_sources
from stockflow.llm.near_copies import SKETCH, near_copy_groups, shingle_profiles
from stockflow.llm.quality import fit_trigrams, quality_report
from stockflow.llm.repeats import SHARD_BYTES, remove_repeats
from stockflow.llm.secrets import MASK, example_findings, mask_secrets, train_secret_filter
from stockflow.llm.toxicity import score_toxicity, train_toxicity
from stockflow.llm.transcripts import parse_transcripts
from stockflow.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score int"


def words(rng, n, stems="abcdefgh"):
    return [rng.choice(stems) + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random prose with exact and near copies, a shared passage, and null, empty, blank and very short rows."""
    rng = random.Random(3)
    base = [words(rng, rng.randint(30, 120)) for _ in range(30)]
    shared = words(rng, 14)
    out = [" ".join(b) for b in base]
    for b in base[:12]:
        for edits in (0, 1, 2, 4):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(("\n" if edits else " ").join(copy))
    out += [" ".join(words(rng, 20) + shared + words(rng, 9)) for _ in range(6)]
    return [*out, None, "", " \n\t", "one", "ONE", "one two", "é" * 80, "é" * 80, "x" * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, ("en", "de", None)[i % 3], ("s1", "s2", None)[i % 3], "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_equal_all_pairs(docs, texts, nothing):
    def shingles(t):
        w = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [min(old, new) if g in (old, new) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copy_groups(docs, 85).collect()}
    assert found == {i * 3: (len(s), g * 3, g == i) for i, (s, g) in enumerate(zip(sets, group))}
    assert near_copy_groups(nothing).count() == 0


def test_sketches_of_parts_give_the_sketch_of_the_whole(spark):
    text = words(random.Random(13), 64)
    rows = [(0, " ".join(text)), (1, " ".join(text[:54])), (2, " ".join(text[10:]))]
    whole, a, b = (r.sketch for r in shingle_profiles(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect())
    assert sorted({*a, *b})[:SKETCH] == whole


def test_repeats_equal_a_search_of_every_window(docs, texts, nothing):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected[i * 3] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept)
    for shard_bytes in (SHARD_BYTES, 150):  # with small shards, every frequent anchor fills several
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept_text))
                for r in remove_repeats(docs, shard_bytes).collect()} == expected
    assert remove_repeats(nothing).count() == 0


def test_quality_keeps_large_ids_beside_missing_ones(spark):
    rows = [(2**53 + 1, "one two", "en"), (None, "three", "en"), (2**53 + 3, "", None)]
    found = quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)).collect()
    assert {r.doc_id: r.n_words for r in found} == {2**53 + 1: 2, None: 1, 2**53 + 3: 0}


def test_repeats_keep_large_ids_beside_missing_ones(spark):
    text = "A passage made up for this test, long enough to fill more than one window of bytes."
    rows = [(2**53 + 1, text), (2**53 + 2, text), (None, text)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.n_removed for r in found} == {2**53 + 1: 0, 2**53 + 2: len(text), None: 0}


def test_url_rules_equal_a_loop_over_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "", "block"), ("org", "/x", "block"), ("", "/", "block")]
    urls = ["http://a.net/en/1", "http://A.NET/en?x", "https://c.b.a.net", "http://net", "http://xa.net/en/", "ftp://o.org/x#y",
            "no scheme", None, "", "http://a.net/en/1", "://", "http://a-b.net/?q=http://org/x"]
    pages = spark.createDataFrame([(i // 2, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")

    def judge(url):
        _, sign, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest if sign else "").groups()
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if h and (host.lower() == h or host.lower().endswith("." + h)) and path.startswith(p)]
        return (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))

    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()
    assert sorted(map(str, [tuple(r) for r in found])) == sorted(str((i // 2, *judge(u))) for i, u in enumerate(urls))


def test_url_rules_keep_large_ids(spark):
    """Ids above 2**53 beside missing ones, and an empty table."""
    schema, rules = "page_id long, url string", spark.createDataFrame([("a.net", "/", "block")], "host string, path string, action string")
    ids = [2**53 + 1, 2**53 + 3, None, 2**62 + 1, None]
    found = judge_urls(spark.createDataFrame([(i, "http://a.net/") for i in ids], schema), rules).collect()
    assert sorted((r.page_id for r in found), key=str) == sorted(ids, key=str)
    assert judge_urls(spark.createDataFrame([], schema), rules).count() == 0


def test_flight_keeps_both_totals():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 900) for _ in range(500)), reverse=True)
    taken = fly([0.3] * 500, sizes, 5, land=True)
    assert set(taken) <= {0.0, 1.0}
    assert abs(sum(taken) - 150) <= 3 and abs(sum(t * s for t, s in zip(taken, sizes)) - 0.3 * sum(sizes)) <= 20


def test_mix_reaches_its_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(1, 60))), "en", s, "", 0) for i, s in enumerate(["a"] * 300 + ["b"] * 100 + [None] * 60)]
    docs = spark.createDataFrame(rows + [(999, None, "en", "a", "", 0)], SCHEMA)
    found = mix_sources(docs).collect()
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs).collect()))
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert max(r.copies for r in own) <= 3
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))
    assert mix_sources(nothing).count() == 0


def test_language_and_toxicity_on_held_out_rows(spark, nothing):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text = words(rng, rng.randint(5, 80), "abcd" if i % 2 else "wxyz")
        if i % 5 == 0:  # a made-up insult with a new ending each time
            text[rng.randrange(len(text))] = "grumbl" + "".join(words(rng, 1))
        rows.append((i, " ".join(text), "l1" if i % 2 else "l2", "s", "", int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, SCHEMA)
    train, test = docs.filter("doc_id < 300"), docs.filter("doc_id >= 300")
    model = train_language_model(train)
    assert all((r.lang_pred == "l1") == (r.doc_id % 2 == 1) for r in identify_language(test.drop("lang"), model).collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "abab " * 40_000)], "doc_id long, text string")
    assert [r.lang_pred for r in identify_language(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "l1"]
    toxic = train_toxicity(train, train.selectExpr("doc_id", "score AS toxic"))
    right = [(r.tox >= 0.5) == (r.doc_id % 5 == 0) for r in score_toxicity(test, toxic, "tox").collect()]
    assert np.mean(right) >= 0.95
    assert [r.score for r in score_toxicity(odd, toxic).orderBy("doc_id").collect()][:2] == [0, 0]
    blank = train_toxicity(nothing, nothing.selectExpr("doc_id", "score AS toxic"))
    assert {r.score for r in score_toxicity(odd, blank).collect()} == {0}
    assert {r.lang_pred for r in identify_language(odd, train_language_model(nothing)).collect()} == {"und"}


def test_trigram_probabilities_sum_to_one():
    rng = np.random.default_rng(6)
    keys, counts = np.unique(rng.integers(97, 105, 3000) << 14 | rng.integers(97, 105, 3000) << 7 | rng.integers(97, 110, 3000),
                             return_counts=True)
    model = fit_trigrams(keys, counts)
    for context in (97 << 7 | 98, 97 << 7 | 109, 5):  # seen, half seen, unseen
        total = np.exp(model.logp((context << 7) + np.arange(128))).sum()
        assert total == pytest.approx(1, abs=0.01)


def test_quality_counts(spark, docs, texts, nothing):
    found = {r.doc_id: r for r in quality_report(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^ \t-\r]+", text or "")
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        again = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        r = found[i * 3]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(again), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w)) and not (r.base_failed and r.kept)
    assert quality_report(nothing).count() == 0


def test_quality_judges_all_parts_of_a_long_text(spark):
    rng = random.Random(12)
    # Gibberish made up for this test: random characters in place of the last words.
    junk = lambda n: ["".join(rng.choices("0123456789vwxyz", k=4)) for _ in range(n)]
    rows = [(i, " ".join(words(rng, 840 - n) + junk(n)), "en") for i, n in enumerate([0] * 60 + [420, 550, 60])]
    kept = {r.doc_id: r.kept for r in quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [kept[i] for i in (60, 61, 62)] == [False, False, True]


def test_quality_rejects_words_in_no_order(spark):
    """Texts of made-up sentences, and three of them with their words shuffled."""
    rng = random.Random(21)
    sentences = [words(rng, 12) for _ in range(150)]
    rows = [[w for s in rng.sample(sentences, 30) for w in s] for _ in range(80)]
    shuffled = [rng.sample(r, len(r)) for r in rows[:3]]
    # Other scripts count as well: the same sentences in Cyrillic letters.
    cyrillic = str.maketrans("abcdefghilmnorstu", "абцдефгхилмнорсту")
    docs = [(i, " ".join(r), "en") for i, r in enumerate(rows + shuffled)]
    docs += [(100 + i, text.translate(cyrillic), "ru") for i, text, _ in docs]
    kept = {r.doc_id: r.kept for r in quality_report(spark.createDataFrame(docs, "doc_id long, text string, lang string")).collect()}
    assert [i for i, k in kept.items() if not k and i % 100 < 80] == [] and not any(kept[i] for i in (80, 81, 82, 180, 181, 182))


def test_benchmark_copies_and_paraphrases(spark, nothing):
    rng = random.Random(8)
    items = [words(rng, n, "klmnpqrst") for n in (15, 30, 90)]
    filler = lambda n: words(rng, n, "abcdef")
    loose = [w for i, w in enumerate(items[1]) if i % 4]  # a quarter of the words left out
    rows = [(1, filler(50) + items[0] + filler(50)), (2, filler(7) + items[2]), (3, filler(70) + loose + filler(5)), (4, filler(300))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows] + [(5, None), (6, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (8, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()} == {(1, 0), (2, 2), (3, 1)}
    assert find_contamination(docs, bench.limit(0)).count() == 0 == find_contamination(nothing, bench).count()
    assert common_in_order([b"a", b"b", b"c", b"b"], [b"b", b"x", b"c", b"a", b"b"]) == 3


def test_benchmark_items_that_many_documents_quote_or_that_are_short(spark):
    rng = random.Random(9)
    filler = lambda n: ["".join(rng.choices("abcdefghij", k=7)) for _ in range(n)]  # words of one document each
    often, short = words(rng, 9, "klmnpqrst"), ["zuvo", "zawe", "zexi", "zoyu"]
    rows = [(i, " ".join(filler(40 + i % 12) + (often if i % 3 == 0 else short if i % 30 == 1 else []) + filler(40))) for i in range(90)]
    bench = spark.createDataFrame([(0, " ".join(often)), (1, " ".join(short))], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 0) for i in range(0, 90, 3)} | {(i, 1) for i in range(1, 90, 30)}


def test_secrets_are_masked_and_lookalikes_stay(spark):
    key = hashlib.sha1(b"made up for this test").hexdigest()
    rows = [(1, f'set token = "{key}" here'), (2, f"commit {key} fixed it"), (3, "card 4916123412341234 and https://example.com/report-2024-01-02-final.html"),
            (4, None), (5, ""), (1, f'set token = "{key}" here')]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    found = mask_secrets(docs, train_secret_filter(example_findings(spark))).collect()
    expected = [(i, t.replace(key, MASK) if i == 1 else t, "clash") for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_short_passwords_and_keys_with_slashes_are_masked(spark, nothing):
    # All secrets are made up for this test.
    secrets = ["mapleriverdune", "quietotterlamphillsideview", "k7Gd2pQz", "wJa9/xUt1nFEMI/K7MDENGbPxRfiCYzQ4tLm0ks2", "tR!8vq#Lm2"]
    forms = ['password = "{}" # local', "db_password: {} for tests", "connect with pwd={} now", 'secret_key = "{}"', "password: '{}'"]
    rows = [(i if i % 2 else None, form.format(secret)) for i, (form, secret) in enumerate(zip(forms, secrets))]
    clean = [(None, "Enter your password: please wait"), (None, "token: null and secret = None"), (8, "see usr/share/parser2/readme.txt and tool-1.24.3-x86_64"),
             (9, "The auth token expired at 10:15, reset the password."), (None, None), (None, "")]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string")
    model = train_secret_filter(example_findings(spark))
    expected = [(i, form.format(MASK)) for (i, _), form in zip(rows, forms)] + clean
    assert sorted(map(str, map(tuple, mask_secrets(docs, model).collect()))) == sorted(map(str, expected))
    assert mask_secrets(nothing, model).count() == 0


def test_transcripts_in_pieces_equal_the_whole(spark):
    # A made-up chat; every third turn has lost its marker.
    lines = []
    for turn in range(60):
        mark = "" if turn % 3 == 2 else ("Human: ", "AI: ")[turn % 2]
        lines += [mark + ("what now?" if turn % 2 == 0 else "do this."), *(["and more."] * (turn % 2))]
    rows = [(1, i, t) for i, t in enumerate(lines)] + [(2, 0, None), (None, 1, "x"), (3, 5, "System: be kind"), (3, 6, "Q: why?")]
    frame = spark.createDataFrame(rows, "conv_id long, line_no long, text string")
    whole = sorted(map(str, parse_transcripts(frame, span=10_000).collect()))
    assert whole == sorted(map(str, parse_transcripts(frame, span=7).collect())) and len(whole) == len(lines) + 3
    found = {r.line_no: r for r in parse_transcripts(frame).collect() if r.conv_id == 1}
    marked = [(i, t) for i, t in enumerate(lines) if t.startswith(("Human", "AI"))]
    assert all(found[i].role == ("user" if t.startswith("Human") else "assistant") for i, t in marked)
    assert found[0].rendered == "<|im_start|>user\nwhat now?"
