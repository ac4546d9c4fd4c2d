"""Source divergence audit: which sources of a language use other words than the rest.

Rare terms say nothing about a source, so only terms found in enough documents of their language
take part. They are found by refining prefixes: count the documents that hold any term with a given
first 2 bytes, go on to 4 bytes for the prefixes found often enough, then to 8, and so on until only
whole terms are left. A prefix is at least as frequent as the terms it begins, so none is lost, and
the many long strings that occur once are given up after their first bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamis.llm.sieve import frequent, passes, shorten
from tamis.llm.words import hash_spans, mix, pieces_by, split_words
from tamis.session import run_path, stage

# A term is a run of letters A-Z and characters beyond ASCII.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
SHARD_BYTES = 4 << 20  # of text, unless one text is longer
FIRST_BYTES = 2
SMALL_GROUPS = {"parquet.block.size": 8 << 20, "parquet.block.size.row.check.min": 1}
UNIT = 1_000_000_000  # shares are whole billionths
CELLS = 1 << 20  # terms times sources compared at a time

SHARDS = pa.schema([("lang", pa.string()), ("sources", pa.list_(pa.string())),
                    ("source", pa.binary()), ("terms", pa.large_string()),
                    ("documents", pa.binary()), ("document", pa.large_binary()),
                    ("times", pa.large_binary())])
PREFIXES = pa.schema([("hash", pa.int64()), ("n", pa.int64()), ("longer", pa.bool_())])
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                    ("documents", pa.int64()), ("n", pa.int64())])
VALUES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()),
                    ("item", pa.string()), ("value", pa.int64())])


def _sql(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.large_string(): "string", pa.int64(): "bigint",
             pa.bool_(): "boolean", pa.binary(): "binary", pa.large_binary(): "binary",
             pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def index_terms(lang: str, texts: pa.Array, sources: pa.Array) -> pa.RecordBatch:
    """The terms of some documents in byte order, and which documents hold each how many times."""
    found = split_words(texts, NO_LETTERS)
    numbers, different = pd.factorize(found.hashes)
    first = np.empty(len(different), np.int64)
    first[numbers[::-1]] = np.arange(len(numbers) - 1, -1, -1)
    terms = [found.data[found.starts[i]:found.ends[i]].tobytes().lower() for i in first]
    order = sorted(range(len(terms)), key=terms.__getitem__)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))

    document = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    pairs = np.sort(place[numbers] << 32 | document) if len(numbers) else np.empty(0, np.int64)
    begins = _runs(pairs)
    times = np.diff(np.append(begins, len(pairs)))
    pairs = pairs[begins]
    names = sources.dictionary_encode()
    arrays = [names.indices.to_numpy(), np.bincount(pairs >> 32, minlength=len(terms)),
              pairs & (1 << 32) - 1, times]
    source, documents, document, times = (a.astype("<i4").tobytes() for a in arrays)
    return pa.record_batch([[lang], [names.dictionary.to_pylist()], [source],
                            [b"\n".join(terms[i] for i in order).decode()], [documents], [document],
                            [times]], schema=SHARDS)


class TermShard:
    def __init__(self, row: dict):
        self.lang, self.sources = row["lang"].as_py(), row["sources"].as_py()
        self.source, documents, self.document, self.times = (
            np.frombuffer(row[c].as_buffer(), "<i4")
            for c in ("source", "documents", "document", "times"))
        text = row["terms"].as_py()
        self.terms = pa.array(text.split("\n") if len(documents) else [], pa.string())
        self.term = np.repeat(np.arange(len(documents)), documents)  # of each (term, document)
        self.raw = np.frombuffer(text.encode(), np.uint8)
        breaks = np.flatnonzero(self.raw == ord("\n"))
        self.starts = np.concatenate([[0], breaks + 1])[:len(documents)]
        self.ends = np.append(breaks, len(self.raw))[:len(documents)]
        own = hashlib.blake2b(self.lang.encode(), digest_size=8).digest()
        self.own = np.uint64(int.from_bytes(own, "big"))

    def prefixes(self, length: int) -> np.ndarray:
        """Hash of the language and the first ``length`` bytes of each term."""
        ends = np.minimum(self.ends, self.starts + length)
        return mix(hash_spans(self.raw, self.starts, ends) ^ self.own)

    def refine(self, length: int, before: np.ndarray | None) -> pa.RecordBatch:
        """In how many documents each prefix of ``length`` bytes occurs, of terms whose prefix of
        half that length is frequent."""
        hashes = self.prefixes(length)
        alive = (np.ones(len(hashes), bool) if before is None
                 else passes(before, self.prefixes(length // 2)))
        begins = _runs(hashes)
        group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(hashes))))
        keep = alive[self.term]
        pairs = np.sort(group[self.term[keep]] << 32 | self.document[keep])
        n = np.bincount(pairs[_runs(pairs)] >> 32, minlength=len(begins))
        longer = np.logical_or.reduceat(self.ends - self.starts > length, begins) if len(begins) else []
        some = n > 0
        return pa.record_batch([shorten(hashes[begins][some]), n[some],
                                pa.array(longer, pa.bool_()).filter(pa.array(some))], schema=PREFIXES)

    def count(self, length: int, sieve: np.ndarray) -> pa.RecordBatch:
        """Documents and occurrences of the frequent terms in each source."""
        keep = passes(sieve, self.prefixes(length))[self.term]
        cell = self.term[keep] * len(self.sources) + self.source[self.document[keep]]
        order = np.argsort(cell, kind="stable")
        cell, begins = cell[order], _runs(cell[order])
        n = np.add.reduceat(self.times[keep][order].astype(np.int64), begins) if len(begins) else []
        term, source = np.divmod(cell[begins], max(1, len(self.sources)))
        return pa.record_batch([
            pa.array([self.lang]).take(pa.array(np.zeros(len(begins), np.int32))),
            pa.array(self.sources, pa.string()).take(pa.array(source)), self.terms.take(pa.array(term)),
            np.diff(np.append(begins, len(cell))), pa.array(n, pa.int64())], schema=COUNTS)


def frequent_terms(documents: DataFrame, at_least: int) -> DataFrame:
    """``lang, term, n, counts`` of each term in ``at_least`` documents of its language; ``counts``
    holds its occurrences in each source. ``documents`` has ``text, lang, source`` without NULLs."""
    spark = documents.sparkSession

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, own in pieces_by(batches, "text", "lang", SHARD_BYTES):
            yield index_terms(name, own.column("text"), own.column("source"))

    path = run_path(spark, "term_index")
    documents.mapInArrow(build, _sql(SHARDS)).write.options(**SMALL_GROUPS).parquet(path)
    shards = spark.read.parquet(path)

    def each(function: str, length: int, sieve: np.ndarray | None, schema: pa.Schema) -> DataFrame:
        shared = spark.sparkContext.broadcast(sieve)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    shard = TermShard({n: batch.column(n)[i] for n in batch.schema.names})
                    yield getattr(shard, function)(length, shared.value)

        return shards.mapInArrow(apply, _sql(schema))

    length, sieve, longer = FIRST_BYTES // 2, None, True
    while longer:
        length *= 2
        sieve, longer = frequent(each("refine", length, sieve, PREFIXES), at_least, "longer")
    counted = (each("count", length, sieve, COUNTS).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"),
                                                      F.sum("n").alias("n"))
               .groupBy("lang", "term").agg(F.sum("documents").alias("documents"),
                                            F.sum("n").alias("n"),
                                            F.collect_list(F.struct("source", "n")).alias("counts")))
    return stage(counted.where(F.col("documents") >= at_least).drop("documents"), "frequent_terms")


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + part * UNIT // whole``, exact for numbers up to 9e15 though the product isn't."""
    found, rest = 0, part
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        found = found * 1000 + digit
    return found + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Sums of distances between sources over the terms of a task, and the terms that may be among
    the ``top`` of a source."""
    sums: dict[str, tuple[list[str], np.ndarray]] = {}
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            names = own.column("sources")[0].as_py()
            totals = np.array(own.column("totals")[0].as_py(), np.int64)
            terms, all_words = own.column("n_terms")[0].as_py(), own.column("n_words")[0].as_py()
            _, total = sums.setdefault(lang, (names, np.zeros((len(names), len(names)), np.int64)))
            size = max(1, CELLS // len(names))
            for at in range(0, len(own), size):
                block = own.slice(at, size)
                counts = block.column("counts")
                n = np.zeros((len(block), len(names)), np.int64)
                cells = counts.flatten()
                row = np.repeat(np.arange(len(block)), pc.list_value_length(counts).to_numpy(False))
                n[row, pc.index_in(cells.field("source"), pa.array(names)).to_numpy(False)] = \
                    cells.field("n").to_numpy(False)
                p = share(n + 2, totals + 2 * terms)
                q = share(block.column("n").to_numpy(False) + 2, np.int64(all_words + 2 * terms))
                for i, name in enumerate(names):
                    total[i, i + 1:] += distance(p[:, i + 1:], p[:, i:i + 1]).sum(0)
                    typical = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
                    value = distance(p[typical, i], q[typical])
                    if len(value) > top:
                        best = value >= np.partition(value, -top)[-top]
                        typical, value = typical[best], value[best]
                    yield pa.record_batch([[lang] * len(value), [name] * len(value),
                                           ["term"] * len(value),
                                           block.column("term").take(pa.array(typical)), value], VALUES)
    for lang, (names, total) in sums.items():
        total += total.T
        for i, name in enumerate(names):
            others = [j for j in range(len(names)) if j != i]
            yield pa.record_batch([[lang] * len(others), [name] * len(others), ["pair"] * len(others),
                                   [names[j] for j in others], total[i, others]], VALUES)


def audit_sources(documents: DataFrame, at_least: int = 10, top: int = 10, text: str = "text",
                  lang: str = "lang", source: str = "source") -> DataFrame:
    """How far the words of each source lie from those of the other sources of its language.

    Only terms in ``at_least`` documents of the language count. A term found ``count`` times among
    ``N`` has the share ``p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))``, with ``V`` terms in the
    language, and two shares are ``floor((p - q)**2 / (p + q))`` apart. Output: ``lang, source, part,
    item, value, rank``. Part ``pair`` has every other source with the sum over all terms, part
    ``term`` the ``top`` terms that the source uses more than its language does.

    NULL in any column is empty text. Each row is a document, repeated or not. A source without
    frequent terms still has its pairs. Work and result grow with the square of the number of sources
    in a language.
    """
    def column(name: str, alias: str) -> Column:
        return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(alias)

    rows = documents.select(column(text, "text"), column(lang, "lang"), column(source, "source"))
    kept = frequent_terms(rows, at_least)
    used = (kept.select("lang", F.inline("counts")).groupBy("lang", "source")
            .agg(F.sum("n").alias("n")))
    sources = stage(rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                    .fillna(0, "n"), "source_totals")
    langs = (sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("all"))
             .select("lang", F.col("all.source").alias("sources"), F.col("all.n").alias("totals"))
             .join(kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("n_words")),
                   "lang"))
    # A few bytes for each source, where the result has a row for each pair of them.
    values = stage(kept.join(F.broadcast(langs), "lang").mapInArrow(lambda b: _compare(b, top), _sql(VALUES)),
                   "source_distances")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    summed = (values.where("part = 'pair'").groupBy("lang", "source", "item")
              .agg(F.sum("value").alias("value")))
    pairs = (sources.select("lang", "source")
             .join(sources.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item").join(summed, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    terms = values.where("part = 'term'").withColumn("rank", F.row_number().over(order))
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.where(F.col("rank") <= top)))
