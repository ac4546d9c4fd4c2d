"""Operators that compare documents or learn from the corpus, against brute force.

All texts, benchmark items and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tamis.llm import context_tree, decontaminate, ngram_join
from tamis.llm import personal_data as personal
from tamis.llm.components import connected_components
from tamis.llm.language import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 7) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, id string, n int")


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return out


# -- similarity join ------------------------------------------------------------------------

def brute_components(texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, size, percent):
    rng = random.Random(size)
    line = words(rng, 30)
    texts = [words(rng, rng.randint(1, 80), 9) for _ in range(60)]
    base = words(rng, 120)
    texts += [edited(rng, base, rng.randint(0, 7)) for _ in range(120)]  # a chain of near copies
    texts += [words(rng, 12) + line for _ in range(40)] + [base] * 30
    texts = [" ".join(t) for t in texts] + [None, "", "  \n", "one", "ONE", "one two", "x " * 30_000]
    rows = ngram_join.join_similar(documents(spark, texts), size, percent).collect()
    assert {r.id: (r.n_shingles, r.component) for r in rows} == brute_components(
        texts, size, percent)


def test_similar_documents_with_prefixes_of_unequal_length(spark):
    """A longer prefix may share only as many shingles as the shorter one asks for."""
    rare, copied = ([f"{name}{i}" for i in range(n)] for name, n in (("rare", 12), ("hot", 21)))
    texts = [rare[:11], rare, *[copied[:20]] * 100, copied]
    rng = random.Random(4)
    for k in range(60):
        text = [f"own{k}x{i}" for i in range(rng.randint(8, 40))]
        texts += [text] * rng.choice([1, 1, 30]) + [text + ["more"], ["less"] + text]
    texts = [" ".join(t) for t in texts]
    rows = ngram_join.join_similar(documents(spark, texts), 3, 90).collect()
    assert {r.id: (r.n_shingles, r.component) for r in rows} == brute_components(texts, 3, 90)


def test_similar_documents_of_none(spark):
    assert ngram_join.join_similar(documents(spark, ["a"]).where("doc_id > 1")).count() == 0


def test_pairs_within_one_table_are_met_from_one_side(spark):
    prefixes = spark.createDataFrame([(i, 10, [7]) for i in range(6)],
                                     "id bigint, n bigint, prefix array<bigint>")
    table = prefixes.selectExpr("id", "n", "7L AS shingle", "0 AS place", "id div 2 AS group")
    once = ngram_join.candidate_pairs(table, table, prefixes, 90, same=True)
    assert sorted(map(tuple, once.collect())) == [
        (a, b) for a in range(6) for b in range(a + 1, 6) if a // 2 != b // 2]
    both = ngram_join.candidate_pairs(table, table, prefixes, 90)
    assert sorted(both.collect()) == sorted(once.collect())


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    random.Random(1).shuffle(edges)
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in rows} == (
        {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)})
    assert len(rows) == 51 + 60


# -- benchmark items ------------------------------------------------------------------------

def test_leaks_are_found_with_their_place(spark):
    rng = random.Random(8)
    items = [words(rng, n) for n in (12, 25, 60, 90, 3, 1)]
    texts, expected = [], {}
    for i in range(60):
        text = words(rng, rng.randint(0, 300), 10**6)
        if i % 3 == 0:
            k = i // 3 % 5
            leak = edited(rng, items[k], 1) if k == 3 else items[k]
            at = rng.randint(0, len(text))
            text[at:at] = leak
            expected[i] = (k, at)
        texts.append(", ".join(text).upper())
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items[:5])]
                                  + [(8, None), (9, " - ")], "item_id bigint, text string")
    df = documents(spark, texts + [None, ""])
    rows = decontaminate.find_leaks(df, bench).select("doc_id", F.inline("leaks")).collect()
    assert {r.doc_id: (r.item, r.start_word) for r in rows} == expected
    assert all(r.similarity == 1 or r.item == 3 and r.similarity >= 0.8 for r in rows)
    nothing = decontaminate.find_leaks(df, bench.where("item_id > 99"))
    assert nothing.where(F.size("leaks") > 0).count() == 0 and nothing.count() == len(texts) + 2


def test_leaks_shorter_than_their_item_are_found(spark):
    rng = random.Random(12)
    items = [words(rng, n, 10**6) for n in (59, 30, 12)]
    texts = [" ".join(t) for item in items for t in (item[:-1], item[1:], item[:len(item) // 2])]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                  "item_id bigint, text string")
    rows = decontaminate.find_leaks(documents(spark, texts), bench).select(
        "doc_id", F.inline("leaks")).collect()
    assert {r.doc_id: (r.item, r.start_word, r.n_words) for r in rows} == {
        3 * i + k: (i, 0, len(item) - 1) for i, item in enumerate(items) for k in (0, 1)}
    assert {r.similarity for r in rows if r.item == 0} == {54 / 55}


def test_leaks_just_over_the_limit_are_all_found(spark):
    rng = random.Random(13)
    items = [words(rng, 200, 10**6) for _ in range(400)]
    texts = [" ".join(words(rng, 5, 10**6) + item[:179] + words(rng, 30, 10**6)) for item in items]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                  "item_id bigint, text string")
    rows = decontaminate.find_leaks(documents(spark, texts), bench).select(
        "doc_id", F.inline("leaks")).collect()
    assert {(r.doc_id, r.item, r.start_word) for r in rows} == {(i, i, 5) for i in range(400)}


def test_leaks_followed_by_one_repeated_word_are_found(spark):
    rng = random.Random(15)
    items = [words(rng, 200, 10**6) for _ in range(100)]
    texts = [" ".join(item[:180] + ["again"] * 40) for item in items]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                  "item_id bigint, text string")
    rows = decontaminate.find_leaks(documents(spark, texts), bench).select(
        "doc_id", F.inline("leaks")).collect()
    assert {(r.doc_id, r.item, r.start_word) for r in rows} == {(i, i, 0) for i in range(100)}


def test_every_fingerprint_within_the_radius_is_found():
    rng = random.Random(16)
    items = [" ".join(words(rng, rng.randint(5, 90), 60)) for _ in range(500)]
    index = decontaminate.ItemIndex(list(range(500)), items)
    for own in index.prints[:50]:
        for flips in (0, 20, 39, 45):
            bits = np.unpackbits(own.view(np.uint8))
            bits[rng.sample(range(128), flips)] ^= 1
            changed = np.packbits(bits).view(np.uint16)
            differ = np.bitwise_count(index.prints ^ changed).sum(axis=1)
            assert index.within_radius(changed) == np.flatnonzero(differ <= 39).tolist()


def test_leaks_of_a_benchmark_in_parts(spark, monkeypatch):
    rng = random.Random(14)
    items = [words(rng, 20, 10**6) for _ in range(40)]
    df = documents(spark, [" ".join(items[i] + items[(i + 1) % 40]) for i in range(40)])
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                  "item_id bigint, text string")
    parts, finder = [], decontaminate._finder

    def spy(part, threshold):
        parts.append(sum(len(text) for _, text in part.value))
        return finder(part, threshold)
    monkeypatch.setattr(decontaminate, "_finder", spy)
    monkeypatch.setattr(decontaminate, "BYTES_AT_ONCE", 2500)
    rows = decontaminate.find_leaks(df, bench).select("doc_id", F.inline("leaks")).collect()
    assert {(r.doc_id, r.item) for r in rows} == {(i, (i + k) % 40) for i in range(40) for k in (0, 1)}
    assert len(rows) == 80 and len(parts) == 3 and max(parts) < sum(parts)


# -- language model -------------------------------------------------------------------------

def test_scores_equal_counts_and_form_a_distribution(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, rng.randint(1, 60), 50)).title() for _ in range(200)]
    texts += [None, "", "\n", "unseen words Ünïcode", "w1 " * 20_000]
    rows = {r.id: r for r in context_tree.score_texts(
        documents(spark, texts), ~held_out("doc_id", 7, 2)).collect()}
    tokens = [WORD.findall((t or "").lower()) + ["</end>"] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2
                   for w in t)
    total = seen.total()
    for i, t in enumerate(tokens):
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in seen for w in t), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t))
        assert r.score < 0
    assert rows[203].score / rows[203].n_bytes < rows[0].score / rows[0].n_bytes


def test_byte_sequences_are_numbered_once_each():
    texts = ["abab ABAB", None, "", "é", "abab"]
    grams, sizes = context_tree.byte_grams(pa.array(texts))
    expected = []
    for text in texts:
        raw = bytes(4) + (text or "").lower().encode() + b"\0"
        expected += [int.from_bytes(raw[i - 4:i + 1], "big") for i in range(4, len(raw))]
    assert grams.tolist() == expected and sizes.tolist() == [10, 1, 1, 3, 5]
    found, place = context_tree.coded(grams)
    assert found[place].tolist() == expected
    assert found.tolist() == list(dict.fromkeys(expected))


def test_prices_of_a_context_sum_to_one(spark):
    counts = [(97 << 8 | b, n) for b, n in ((98, 5), (99, 2), (0, 1))]
    every = spark.createDataFrame([(97 << 8 | b, dict(counts).get(97 << 8 | b, 0))
                                   for b in range(256)], "gram bigint, n bigint")
    prices = {r.gram & 255: 10 ** r.price for r in context_tree.gram_prices(every).collect()}
    assert sum(prices.values()) == pytest.approx(1)
    assert prices[98] > prices[99] > prices[0] > prices[50]


# -- personal data --------------------------------------------------------------------------

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in EMAIL.finditer(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and personal.luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(digits(m)) <= 15]


def test_fixed_spans_equal_the_patterns():
    rng = random.Random(3)
    parts = ["@", "a.b", "a", "1", "23", ".", "+1", "-", " ", "(", "4539578763621486", "\n", "é",
             "255.1.2.3", "+1 (222) 333-4444"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert personal.fixed_spans(text) == plain_spans(text), text
    assert personal.luhn("4539578763621486") and not personal.luhn("4539578763621487")


def test_long_runs_take_linear_time():
    text = "a" * 2_000_000 + " " + "1" * 2_000_000 + "@"
    assert personal.fixed_spans(text) == []


def test_credentials_are_learned_without_labels(spark):
    rng = random.Random(6)
    def code(k):
        return "".join(rng.choices("0123456789abcdef", k=k))
    texts = [f"some words password={code(24)} and more" for _ in range(40)]
    texts += [f"invoice 1234567890{rng.randrange(10**6)} was paid" for _ in range(40)]
    texts += ["The Quick Fox and John Smith met", None, "", "write to ann@example.com now"]
    rows = {r.doc_id: r for r in personal.find_personal_data(documents(spark, texts)).collect()}
    for i in range(40):
        assert [(s.kind, s.start) for s in rows[i].spans] == [("credential", 20)]
        assert {s.kind for s in rows[40 + i].spans} <= {"card"}  # some numbers pass as cards
    assert rows[81].spans == rows[82].spans == []
    assert [tuple(s) for s in rows[83].base] == [("email", 9, 24)] == [
        tuple(s) for s in rows[83].spans]


def test_nothing_is_added_inside_a_fixed_span():
    text = "password: 1.1.1.1.2.2.2.2.3.3.3.3.4.4.4.4.5.5.5.5k9Xq@example.org"  # made up
    fixed = personal.fixed_spans(text)
    assert len(fixed) > 5
    assert all(end <= a or begin >= b for _, begin, end, *_ in personal.candidates(text, fixed)
               for _, a, b in fixed)
