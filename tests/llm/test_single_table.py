"""Operators that look at one table: results against brute force, and odd rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tamis.llm import language, line_dedup, mixing, token_counts, top_k, warc

DOCUMENTS = "doc_id bigint, text string, lang string, source string, doc string, name int"


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i), columns.get("source", {}).get(i), "extra", 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# -- nearest vectors ------------------------------------------------------------------------

def brute_top_k(vectors, asked, k):
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors if v is not None
             and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in asked:
        if q in whole:
            hits = sorted((-sum(a * b for a, b in zip(whole[q], v)), i)
                          for i, v in whole.items() if i != q)[:k]
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(hits, 1)}
    return out


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=40)]) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(20)]  # ties
    vectors += [(400, None), (401, [float("nan")] * 40), (402, [None] * 40),
                (403, [float("inf")] * 40), (404, []), (405, [1.0, 2.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    found = top_k.top_k(df, F.col("vec_id") % 10 == 0)
    assert ({tuple(r) for r in found.collect()}
            == brute_top_k(vectors, range(0, 410, 10), 5))


def test_top_k_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in top_k.top_k(df, F.col("vec_id") == 0).collect()] == [
        (0, 1, 1, 256 * 128)]
    assert top_k.top_k(df.where("vec_id > 5"), F.lit(True)).count() == 0


# -- token counts ---------------------------------------------------------------------------

def test_token_counts_equal_the_library(spark, tokenizer_path):
    rng = random.Random(1)
    texts = ["", None, " ", "a  b ", "x<|endoftext|> y", "it's 12345", "é 日本　語\n\n ok", "word " * 5000]
    texts += ["".join(rng.choice(" \n\tab1'.sé\x85\x1c!") for _ in range(rng.randint(0, 14)))
              for _ in range(2000)]
    df = documents(spark, texts).withColumn("n_tokens", F.lit("old"))
    library = Tokenizer.from_file(tokenizer_path)
    rows = token_counts.count_tokens(df, tokenizer_path).select("doc_id", "n_tokens").collect()
    for i, n in rows:
        assert n == len(library.encode(texts[i] or "", add_special_tokens=False)), texts[i]


# -- repeated lines -------------------------------------------------------------------------

def brute_lines(texts, min_chars=40, min_docs=5):
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in bare)
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    pool = [c * 40 for c in "abcdefgh"] + ["É" * 40, "É" * 39 + "é", "short", "", " " * 60, "Z" * 39]
    texts = ["\n".join(rng.choice((str.upper, str.lower, str))(rng.choice(pool))
                       + rng.choice(("", " \t")) for _ in range(rng.randint(1, 6)))
             for _ in range(60)] + [None, "", "\n", "a" * 40, "\n".join(["b" * 40] * 3000)]
    rows = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in rows} == brute_lines(texts)
    assert {(r.doc, r.name) for r in rows} == {("extra", 7)}


def test_repeated_documents_lose_the_same_lines(spark):
    shared = "a line long enough to be compared with others"
    df = documents(spark, [f"own {i}\n{shared}\n{shared}" for i in range(6)])
    found = line_dedup.drop_repeated_lines(df.unionByName(df.limit(3))).collect()
    assert sorted((r.doc_id, r.text.count(shared), r.n_dropped) for r in found) == [
        (i, 0, 2) for i in (0, 0, 1, 1, 2, 2, 3, 4)] + [(5, 2, 0)]


def test_repeated_lines_of_no_documents(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, ["x"]).where("doc_id > 1")).count() == 0


# -- languages ------------------------------------------------------------------------------

WORDS = {"xx": "karo miluta besh torani".split(), "yy": "øvrig skjold blåbær hvorfor".split()}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    lang = {i: rng.choice(list(WORDS)) for i in range(300)}
    texts = [" ".join(rng.choices(WORDS[lang[i]], k=12)) for i in range(300)]
    df = documents(spark, texts + [None, "", "12 34 !"], lang=lang)
    held_out = language.held_out("doc_id", 5, 0)
    samples = language.language_samples(df.where(~held_out))
    rows = language.identify_language(df.drop("lang"), samples, min_score=0.6).where(held_out)
    right = [r.lang_pred == lang[r.doc_id] for r in rows.collect() if r.doc_id < 300]
    assert len(right) > 30 and np.mean(right) > 0.97
    odd = language.identify_language(df, samples, min_score=0.6).where("doc_id >= 300").collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in odd} == {("und", 0.0, False)}


def test_language_samples_hold_more_than_common_headers(spark):
    texts = ["licence " * 100 + f"body{i} " * 400 for i in range(50)]
    sample = language.language_samples(documents(spark, texts, lang=dict.fromkeys(range(50), "xx")))["xx"].decode()
    assert sum(f"body{i} " in sample for i in range(50)) > 25


def test_texts_that_suit_two_languages_are_rejected(spark):
    samples = {"aa": b"one two three four", "bb": b"one two three four", "cc": b"quend yazzip wuxor"}
    df = documents(spark, ["three", "quend yazzip", "three " * 50_000, "yazzip wuxor " * 50_000])
    rows = {r.doc_id: r for r in language.identify_language(df, samples).collect()}
    assert [rows[i].accepted for i in range(4)] == [False, True, False, True]
    assert rows[0].score <= 0.5 and (rows[1].lang_pred, rows[3].lang_pred) == ("cc", "cc")


def test_sizes_equal_those_of_the_plain_compressor():
    sample = b"the quick brown fox jumps over the lazy dog"
    text = "The lazy fox. " * 400
    raw = text.lower().encode()
    plain = zstandard.ZstdCompressor(
        level=language.LEVEL, write_content_size=False, write_dict_id=False,
        dict_data=zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    packed = [plain.compress(raw[i:i + language.PIECE] + language.TAIL)
              for i in range(0, len(raw), language.PIECE)]
    assert language.LanguageModel({"en": sample}).sizes(text) == [sum(map(len, packed))]


def test_languages_without_labels(spark):
    df = documents(spark, ["some text"])
    assert language.language_samples(df) == {}
    assert language.identify_language(df, {}).first().lang_pred == "und"


# -- archives -------------------------------------------------------------------------------

def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://example.org/{i}", h) for i, h in enumerate(
        ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 500_000,
         "x" * 500_000])] + [(90, None, "<p>a</p>"), (91, "http://é\r\nx: y", "\x00")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    files = warc.write_archives(df, f"file://{scratch}/archives")
    rows = {r.page_id: r for r in warc.read_archives(files, f"file://{scratch}").collect()}
    first = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    assert len(rows) == len(pages) == files.agg(F.sum("records")).first()[0]
    for page, _, html in pages:
        raw, r, original = (html or "").encode(), rows[page], first[html or ""]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), warc.digest(raw)) and r.intact
        assert (r.record_type, r.refers_to) == (
            ("response", None) if original == page else ("revisit", original))
        assert r.payload == (raw if original == page else None)


def test_repeated_pages_get_a_record_each(spark, scratch):
    pages = [(1, "u", "a"), (2, "u", "a"), (2, "u", "a"), (3, "u", "b")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    out = f"file://{scratch}/archives"
    rows = warc.read_archives(warc.write_archives(df, out), out).collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in rows) == [(1, 0), (2, 1), (2, 1), (3, 0)]


def test_archives_tell_damage():
    record = warc.build_record(1, "u", b"payload", None)
    (headers, block), = warc.read_records(io.BytesIO(record))
    assert warc.parse_page(headers, block)[-1]
    assert not warc.parse_page(headers, block.replace(b"payload", b"Payload"))[-1]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_archives_of_no_pages(spark, scratch):
    df = spark.createDataFrame([], "page_id bigint, url string, html string")
    out = f"file://{scratch}/archives"
    assert warc.read_archives(warc.write_archives(df, out), out).count() == 0


# -- mixing ---------------------------------------------------------------------------------

def test_exponent_meets_its_limits():
    tokens = [900, 80, 20]
    by_passes = mixing.find_exponent(tokens, max_passes=3)
    assert max(mixing.passes_at(tokens, by_passes)) == pytest.approx(3)
    by_entropy = mixing.find_exponent(tokens, target_entropy=0.8)
    assert mixing.entropy(mixing.weights_at(tokens, by_entropy)) == pytest.approx(0.8 * np.log(3))
    assert mixing.find_exponent(tokens) == 0


@pytest.mark.parametrize("budget", [None, 9000])
def test_mixture_meets_its_budgets(spark, budget):
    rng = random.Random(4)
    source = {i: "big" if i % 3 else rng.choice(["a", "b", None]) for i in range(1500)}
    texts = ["w " * rng.randint(0, 20) for _ in range(1500)]
    df = documents(spark, texts, source=source)
    rows = mixing.mix_sources(df, budget=budget, block_tokens=3000).collect()
    tokens, read = Counter(), Counter()
    for i, t in enumerate(texts):
        tokens[source[i]] += len(t.split())
    for r in rows:
        read[r.source] += r.n_tokens
    names = list(tokens)
    sizes = [tokens[n] for n in names]
    weights = mixing.weights_at(sizes, mixing.find_exponent(sizes, 2.0))
    total = budget or max(t / w for t, w in zip(sizes, weights))
    for name, weight in zip(names, weights):
        assert total * weight - 20 <= read[name] <= total * weight + 1e-6
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    if budget is None:
        assert {r.doc_id for r in rows} == set(range(1500))
    assert {(r.doc, r.name) for r in rows} == {("extra", 7)}


def test_mixture_of_odd_documents(spark):
    df = documents(spark, [None, "", "a b"], source={2: "s"})
    assert sorted(r.doc_id for r in mixing.mix_sources(df).collect()) == [0, 1, 2]
    assert mixing.mix_sources(df.where("doc_id > 5")).count() == 0


def test_warc_reads_archives_of_other_writers(spark, scratch):
    # Made-up records with only the headers that every WARC record must have.
    def record(kind, block, **more):
        headers = {"WARC-Type": kind, "Content-Length": len(block), **more}
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in headers.items())
        return gzip.compress(f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\n\r\n<p>hello"
    path = f"{scratch}/other.warc.gz"
    with open(path, "wb") as file:
        file.write(record("warcinfo", b"software: other\r\n")
                   + record("response", page, WARC_Target_URI="http://a.example/")
                   + record("request", b"GET / HTTP/1.1\r\n\r\n")
                   + record("response", page, WARC_Payload_Digest="sha1:WRONG")
                   + record("response", page, WARC_Payload_Digest="md5:00")
                   + record("revisit", b"HTTP/1.1 200 OK\r\n\r\n"))
    files = spark.createDataFrame([(path,)], "path string")
    rows = warc.read_archives(files, f"file://{scratch}").collect()
    hello = warc.digest(b"<p>hello")
    assert [(r.page_id, r.url, r.record_type, r.payload_bytes, r.payload_digest, r.intact) for r in rows] == [
        (None, "http://a.example/", "response", 8, hello, True), (None, None, "response", 8, "WRONG", False),
        (None, None, "response", 8, "md5:00", True), (None, None, "revisit", None, None, True)]


def test_pieces_of_a_language_are_gathered_over_batches():
    from tamis.llm.words import pieces_by

    def batches(n, langs):
        for i in range(n):
            yield pa.record_batch([[f"{i:03}" * 10] * langs, [f"l{j}" for j in range(langs)]], ["text", "lang"])

    found = [(name, piece.column("text").to_pylist())
             for name, piece in pieces_by(batches(20, 3), "text", "lang", 1 << 12)]
    assert found == [(f"l{j}", [f"{i:03}" * 10 for i in range(20)]) for j in range(3)]
    # Many languages: each row comes once, though not all can wait for the end.
    some = list(pieces_by(batches(20, 30), "text", "lang", 1 << 11))
    assert len(some) > 30 and all(set(piece.column("lang").to_pylist()) == {name} for name, piece in some)
    assert sorted((name, t) for name, piece in some for t in piece.column("text").to_pylist()) == sorted(
        (f"l{j}", f"{i:03}" * 10) for i in range(20) for j in range(30))
