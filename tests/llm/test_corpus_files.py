"""Token files, phrase mining and the source audit: results against brute force, and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tamis.llm import divergence, jobs, phrases, token_files
from tamis.llm.perfect_hash import PerfectHash
from tamis.llm.token_ids import IdEncoder
from tests.conftest import scale_dir

# Columns named as the operators name their own.
ROWS = "doc_id bigint, text string, lang string, source string, n int, key int, hash int, words int"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], ROWS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["red", "Red", "fox", "é", "Été", "a", "a", "don't", "x1", "über", "of", "the", "the"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",", "\n", "\t"])
                      for _ in range(rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " \n ", "red fox " * 3000, "Z" * 70_000, "..;", "中文字" * 50]
    made = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]))
            for i, t in enumerate(texts)]
    return made + made[:15] + [(500, "red", "xx", "alone")]  # repeated rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# -- token files ----------------------------------------------------------------------------

def test_ids_equal_the_library(tokenizer_path):
    rng = random.Random(1)
    signs = "ab'SsTt .,!1é́Ñ̸= \n<|>_-中Σ"
    texts = ["it's don't 'same x's!", None, "", "<|endoftext|> a <|ENDOFTEXT|>", "x" * 9000]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(5000)]
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = IdEncoder(file.read())
    assert encoder.by_word
    ids, bounds = encoder.encode(pa.array(texts))
    library = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[bounds[i]:bounds[i + 1]].tolist() == expected, text


def test_other_tokenizers_get_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = IdEncoder(file.read())
    assert not encoder.by_word
    ids, bounds = encoder.encode(pa.array(["Two words", None, " 3"]))
    library = Tokenizer.from_file(path)
    assert ids.tolist() == library.encode("Two words").ids + library.encode(" 3").ids
    assert bounds[1] == bounds[2]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 20_000).astype(np.uint64))
    made = PerfectHash.build(keys)
    assert sorted(made.lookup(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).lookup(keys)) == len(keys)
    with pytest.raises(ValueError):
        PerfectHash.build(keys[[0, 0]])


def test_token_files_round_trip(spark, scratch, tokenizer_path, rows, monkeypatch):
    monkeypatch.setattr(token_files, "KEYS_AN_INDEX", 16)
    made = table(spark, [*rows, (None, "no key", "en", "s1")])
    out = f"file://{scratch}/tokens"
    token_files.write_token_files(made.repartition(5), tokenizer_path, out, 2)
    found = sorted(token_files.find_documents(made.select("doc_id"), out).collect(),
                   key=lambda r: r["start"])
    library = Tokenizer.from_file(tokenizer_path)
    texts = defaultdict(list)
    for key, text, *_ in [*rows, (None, "no key")]:
        texts[key].append(tuple(library.encode(text or "", add_special_tokens=False).ids) + (2,))
    ids = [tuple(np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert [r["start"] for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert [r["key"] for r in found] == [None, *sorted(r[0] for r in rows)]
    back = defaultdict(list)
    for row, own in zip(found, ids):
        back[row["key"]].append(own)
    assert {k: sorted(v) for k, v in back.items()} == {k: sorted(v) for k, v in texts.items()}
    assert token_files.find_documents(spark.range(7000, 7050).toDF("doc_id"), out).count() == 0


def test_empty_token_files(spark, scratch, tokenizer_path):
    out = f"file://{scratch}/none"
    token_files.write_token_files(table(spark, []), tokenizer_path, out, 2)
    assert token_files.find_documents(spark.range(3).toDF("doc_id"), out).count() == 0


def test_token_archive_job(spark, tokenizer_path):
    root = scale_dir("sf0.001")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.token_archive(spark, root).collect()}
    library, start = Tokenizer.from_file(tokenizer_path), 0
    for key, text in sorted(spark.read.parquet(f"{root}/documents.parquet")
                            .select("doc_id", "text").collect()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert found.pop(key) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


# -- phrases --------------------------------------------------------------------------------

def brute_phrases(rows, longest, at_least, covered, top):
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1)
                                        for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= at_least}
        longer = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        ranked = []
        for p, a in often.items():
            if 100 * longer[p] < covered * a:
                score, cut = min((a * a * 1_000_000 // (counts[p[:k]] * counts[p[k:]]), k)
                                 for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest,at_least", [(3, 10), (5, 3)])
def test_phrases_equal_brute_force(spark, rows, longest, at_least):
    found = phrases.mine_phrases(table(spark, rows).repartition(4), longest, at_least, top=200)
    expected = brute_phrases([(r[1], r[2]) for r in rows], longest, at_least, 50, 200)
    assert sorted(map(tuple, found.collect())) == expected


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    score = F.expr("(cast(a as decimal(19)) * a * 1000000) div (cast(l as decimal(19)) * r)")
    a, l, r = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    row = spark.createDataFrame([(a, l, r)], "a bigint, l bigint, r bigint").select(score).first()
    assert row[0] == a * a * 1_000_000 // (l * r)


def test_no_phrases_without_rows(spark):
    assert phrases.mine_phrases(table(spark, [])).count() == 0
    assert phrases.mine_phrases(table(spark, [(1, None, None, None)])).count() == 0


# -- source audit ---------------------------------------------------------------------------

def brute_audit(rows, at_least, top):
    documents, times, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [lower(t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        documents[lang].update(set(terms))
        times[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= at_least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(times[lang, s]) for s in sources}
        whole = shares(sum((times[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o) for o in sources - {s}]
            terms = [(-apart(own[s][t], whole[t]), t) for t in kept
                     if times[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -v, i) for i, (v, item) in enumerate(items, 1)]
    return sorted(out)


def test_audit_equals_brute_force(spark, rows):
    found = divergence.audit_sources(table(spark, rows).repartition(4), at_least=10, top=3)
    assert sorted(map(tuple, found.collect())) == brute_audit([r[1:4] for r in rows], 10, 3)


def test_audit_of_no_rows(spark):
    assert divergence.audit_sources(table(spark, [])).count() == 0


def test_shares_are_exact_for_large_counts():
    part, whole = np.array([8_999_999_999_999_998, 1]), np.array([8_999_999_999_999_999] * 2)
    assert divergence.share(part, whole).tolist() == [
        1 + 10**9 * int(a) // int(b) for a, b in zip(part, whole)]


def test_phrase_indexes_are_read_one_by_one(spark):
    texts = spark.createDataFrame([("a b", "en"), ("c d", "de"), ("a b", "en")], "text string, lang string")
    index = phrases.index_phrases(texts.coalesce(1), 3)
    assert sorted((r.lang, r.n_words) for r in index.collect()) == [("de", 2), ("en", 4)]
    assert len(index.inputFiles()) == 2  # else a task would hold both
