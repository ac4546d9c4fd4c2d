"""The corpus pipeline on made-up documents with one of each defect."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"aa": "karo miluta besh torani", "bb": "øvrig skjold blåbær hvorfor",
         "cc": "quend yazzip wuxor fneg", "dd": "ciudo llapez ñandil jovque"}


def test_stages_keep_clean_documents_and_drop_defects(spark, scratch):
    rng = random.Random(0)

    def text(n=60):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))
    item, line, copied = text(30), "this notice stands in many of the documents", text(80)
    clean = {i: text() for i in range(40)}
    texts = clean | {100 + i: f"{line}\n{text()}" for i in range(6)}
    texts |= {200: "12345 !!", 201: None, 202: line, 210: copied, 211: copied + " x", 212: copied,
              220: f"{text()} {item} {text()}"}
    rows = [(i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                "n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(clean) | {100 + i for i in range(6)} | {202, 210}
    assert all(found[i].text == t for i, t in clean.items())
    assert all("\n" not in found[100 + i].text for i in range(6)) and found[202].text == line


def test_short_clean_documents_of_four_languages_are_kept(spark):
    rng = random.Random(5)
    rows = [(lang, " ".join(rng.choices(own.split(), k=30))) for lang, own in WORDS.items()
            for _ in range(50)]
    short = [(lang, word) for lang, own in WORDS.items() for word in own.split()]
    short += [(lang, " ".join(own.split()[:2])) for lang, own in WORDS.items()]
    rows = [(i, text, lang if i < 200 else None) for i, (lang, text) in enumerate(rows + short)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = corpus_pipeline.identify_language(spark, df, "").where("doc_id >= 200").collect()
    assert {r.doc_id: r.lang for r in found} == {200 + i: lang for i, (lang, _) in enumerate(short)}
