"""Phrase mining: word sequences that occur far more often than their parts suggest.

Documents are cut into shards, and each shard gets an FM-index over word numbers: the word before
each suffix, in the order of the suffixes (its Burrows-Wheeler transform). All suffixes that begin
with a phrase are neighbours, so a phrase is an interval and its size is the count.

``count_phrases`` extends all phrases of a shard by one word at a time. A phrase is extended only if
both what is left without its first word and what is left without its last word are frequent over
all shards. Between two lengths the shards exchange hashes and counts only; the words themselves
travel at the end, for the phrases that may be frequent.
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

from tamis.llm.sieve import add_up, frequent, passes
from tamis.llm.words import hash_spans, mix, pieces_by, split_words
from tamis.session import run_path, stage

SPACES = b" \t"
STOPS = b".,;:!?\n\x0b\x0c\r"  # no phrase reaches across these
SHARD_BYTES = 8 << 20  # of text, unless one text is longer
SPELLED = 1 << 17  # phrases written out at a time
NO_LANGUAGE = "und"

INDEX = pa.schema([("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.large_string()),
                   ("before", pa.large_binary())])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()),
                     ("n", pa.int64())])
_JOIN = np.uint64(0xA24BAED4963EE407)


def index_texts(texts: pa.Array, longest: int) -> tuple[int, str, np.ndarray]:
    """Number of words, different words (one a line) and Burrows-Wheeler transform of ``texts``.

    Words are numbered from 1; 0 stands before each run of words without a stop between them.
    Suffixes are ordered by as many words as phrases up to ``longest`` words need.
    """
    found = split_words(texts, SPACES + STOPS)
    if not len(found.starts):
        return 0, "", np.empty(0, np.int32)
    numbers, different = pd.factorize(found.hashes)
    first = np.empty(len(different), np.int64)
    first[numbers[::-1]] = np.arange(len(numbers) - 1, -1, -1)
    words = b"\n".join(found.data[found.starts[i]:found.ends[i]].tobytes().lower() for i in first)

    stop = np.zeros(256, bool)
    stop[list(STOPS)] = True
    run = np.cumsum(stop[found.data], dtype=np.int32)[found.starts]
    begins = np.concatenate([[True], np.diff(run) > 0])
    begins[found.bounds[:-1][found.bounds[:-1] < len(begins)]] = True
    sequence = np.insert(numbers + 1, np.flatnonzero(begins), 0)

    keys = [np.roll(sequence, -i) for i in range(max(1, longest - 1))] + [np.roll(sequence, 1)]
    width = len(different).bit_length()
    if width * len(keys) < 64:  # one number holds the key and the word before
        packed = keys[0]
        for key in keys[1:]:
            packed = packed << width | key
        before = np.sort(packed) & (1 << width) - 1
    else:
        before = keys[-1][np.lexsort(keys[-2::-1])]
    return len(numbers), words.decode(), before.astype("<i4")


class PhraseIndex:
    """The FM-index of a shard, ready to extend phrases."""

    def __init__(self, lang: str, words: str, before: bytes):
        self.words = pa.array(["", *words.split("\n")])
        before = np.frombuffer(before, "<i4")
        count = np.bincount(before, minlength=len(self.words))
        # Row r begins with word first[r]; the suffix one word on is row after[r].
        self.first = np.repeat(np.arange(len(count), dtype=np.int32), count)
        self.after = np.sort(before.astype(np.int64) << 32 | np.arange(len(before))) & (1 << 32) - 1
        raw = np.frombuffer(words.encode(), np.uint8)
        breaks = np.flatnonzero(raw == ord("\n"))
        hashes = hash_spans(raw, np.concatenate([[0], breaks + 1]), np.append(breaks, len(raw)))
        own = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big")
        self.hashes = np.concatenate([np.zeros(1, np.uint64), mix(hashes ^ np.uint64(own))])

    def extend(self, sieves: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First row, count and hash of each phrase of 1, 2, ... words, up to one more than there are
        ``sieves``; only phrases whose parts pass them."""
        word = self.hashes[self.first]
        alive, last, hashed = self.first > 0, np.arange(len(self.first)), word
        for size in range(len(sieves) + 1):
            if size:
                alive = passes(sieves[size - 1], hashed) & alive
                alive &= alive[self.after]
                last = self.after[last]
                hashed = mix(hashed * _JOIN + word[last])
            rows = np.flatnonzero(alive)
            found = hashed[rows]
            begins = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
            yield rows[begins], np.diff(np.append(begins, len(rows))), found[begins]

    def spell(self, rows: np.ndarray, size: int) -> pa.Array:
        """The first ``size`` words of some rows, with spaces between."""
        words = []
        for _ in range(size):
            words.append(self.words.take(pa.array(self.first[rows])))
            rows = self.after[rows]
        return pc.binary_join_element_wise(*words, " ")


def index_phrases(documents: DataFrame, longest: int, text: str = "text",
                  lang: str = "lang") -> DataFrame:
    """FM-indexes of all texts, one for each language and shard, written to shared storage."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, own in pieces_by(batches, "text", "lang", SHARD_BYTES):
            count, words, before = index_texts(own.column("text"), longest)
            if count:
                yield pa.record_batch([[name], [count], [words], [before.tobytes()]], schema=INDEX)

    rows = documents.select(F.col(f"`{text}`").alias("text"),
                            F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"))
    index = rows.mapInArrow(build, "lang string, n_words bigint, words string, before binary")
    path = run_path(documents.sparkSession, "phrase_index")
    # A task holds all rows that it reads back at once. They are large, and it gets fewer small files.
    index.write.option("maxRecordsPerFile", 1).parquet(path)
    return documents.sparkSession.read.schema(index.schema).parquet(path)


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, PhraseIndex]]:
    for batch in batches:
        for lang, words, before in zip(*(batch.column(c) for c in ("lang", "words", "before"))):
            yield lang.as_py(), PhraseIndex(lang.as_py(), words.as_py(), before.as_buffer())


def count_phrases(index: DataFrame, longest: int, at_least: int) -> DataFrame:
    """``lang, phrase, words, n`` of every phrase of up to ``longest`` words that occurs
    ``at_least`` times in its language. Overlapping occurrences count."""
    context = index.sparkSession.sparkContext
    sieves: list[np.ndarray] = []
    for _ in range(longest):
        shared = context.broadcast(sieves)

        def hashes(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            def longest_only() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for _, found in _indexes(batches):
                    for _, count, hashed in found.extend(shared.value):
                        pass
                    yield hashed, count
            return add_up(longest_only(), at_least)

        table, _ = frequent(index.mapInArrow(hashes, "hash bigint, n bigint"), at_least)
        sieves = [*sieves, table]
        shared.unpersist()
    shared = context.broadcast(sieves)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _indexes(batches):
            for size, (rows, count, hashed) in zip(range(1, longest + 1), found.extend(shared.value)):
                keep = np.flatnonzero(passes(shared.value[size - 1], hashed))
                for some in np.array_split(keep, len(keep) // SPELLED + 1):
                    yield pa.record_batch([pa.array([lang]).take(pa.array(np.zeros(len(some), np.int32))),
                                           found.spell(rows[some], size),
                                           pa.array(np.full(len(some), size, np.int32)),
                                           pa.array(count[some])], PHRASES)

    counts = index.mapInArrow(spelled, "lang string, phrase string, words int, n bigint")
    return (counts.repartition("lang", "phrase").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= at_least))


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def mine_phrases(documents: DataFrame, longest: int = 3, at_least: int = 10, covered: int = 50,
                 top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    Words are what lies between spaces and tabs, with A-Z in lower case, and a phrase never reaches
    across ``.,;:!?`` or a line end. A phrase found ``a`` times is cut in two where the parts, found
    ``l`` and ``r`` times, make the least of ``score = a * a * 1000000 div (l * r)``. Phrases found
    fewer than ``at_least`` times are left out, and those of whose occurrences a single longer phrase
    covers ``covered`` percent. ``n`` is the number of words in the language.

    A NULL language is ``und``; a NULL or empty text has no words. Repeated rows count each time.
    """
    index = index_phrases(documents, longest, text, lang)
    counts = stage(count_phrases(index, longest, at_least), "phrase_counts")

    # Every phrase of two words or more inside a longer one.
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1),
                                 lambda at: _part(at, size))))
    longer = (counts.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (counts.where("words > 1").join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered)))

    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("*", _part(F.lit(1), F.col("cut")).alias("first"),
                       _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)),
                         ["lang", part])
    # Decimals hold the products exactly.
    score = F.expr("(cast(a as decimal(19)) * a * 1000000) div (cast(l as decimal(19)) * r)")
    scored = (cuts.groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = index.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
