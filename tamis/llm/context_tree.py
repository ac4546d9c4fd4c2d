"""Language-model scores of whole texts by context-tree weighting over bytes.

A byte is eight binary decisions. For every context of up to ``DEPTH`` preceding bytes the
training texts give counts of both outcomes of each decision, and with them a
Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of all depths by how well
each context predicted the training texts. The result is a code length for every byte.

Texts are packed into blocks of bounded size in one pass, together with the distinct words and
byte sequences each block needs. Their prices are computed once for the whole corpus by joins and
sent back to the blocks, so neither the vocabulary nor the tree has to fit into one process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.llm.words import pieces, split_words, text_bytes
from tamis.session import stage

DEPTH = 4  # context bytes; with the byte itself they fit a 64-bit number
BLOCK_BYTES = 16 << 20
END = np.uint64(0x656E64)  # stands for the end of a text among the word hashes
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_ID, _LONGS = pa.field("ids", pa.list_(pa.int64())), pa.list_(pa.int64())
PACKED = pa.schema([("block", pa.int64()), _ID, ("train", pa.list_(pa.bool_())),
                    ("texts", pa.binary()), ("words", _LONGS), ("word_counts", _LONGS),
                    ("grams", _LONGS), ("gram_counts", _LONGS)])
PACKED_SQL = ("block bigint, ids array<bigint>, train array<boolean>, texts binary, "
              "words array<bigint>, word_counts array<bigint>, grams array<bigint>, "
              "gram_counts array<bigint>")


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its ``DEPTH`` predecessors as one number, and how many each text has.

    Zeros stand before a text, and one zero after it is its end.
    """
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    padded = np.zeros(len(data) + DEPTH * (len(lengths) + 1), np.uint8)
    place = np.arange(len(data)) + DEPTH * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    padded[place] = LOWER[data]
    scored = np.zeros(len(padded), bool)
    scored[place] = True
    scored[offsets[1:] + DEPTH * np.arange(1, len(lengths) + 1)] = True
    grams = np.zeros(len(padded), np.int64)
    for back in range(DEPTH, -1, -1):
        grams <<= 8
        grams[back:] |= padded[:len(padded) - back]
    return grams[scored], lengths + 1


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text closed by ``END``, and how many each text has."""
    words = split_words(texts)
    counts = np.diff(words.bounds)
    return np.insert(words.hashes, words.bounds[1:], END).view(np.int64), counts + 1


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(int)


def coded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in the order they first occur, and the number of each key among them.

    Few byte sequences are distinct, so a hash table of them is much faster than sorting all.
    """
    found = pa.array(keys).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def _distinct(keys: np.ndarray, sizes: np.ndarray, train: np.ndarray):
    """The distinct keys of a piece and how often training texts hold each."""
    found, place = coded(keys)
    return found, np.bincount(place, np.repeat(train, sizes), len(found))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    held: list[tuple[pa.RecordBatch, tuple, tuple]] = []

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches([b for b, _, _ in held]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("text", pa.large_string())])) as writer:
            for part in held:
                writer.write(pa.record_batch([part[0].column("text").cast(pa.large_string())],
                                             ["text"]))
        packed = zstandard.ZstdCompressor(level=1).compress(sink.getvalue())
        words, grams = _tally([w for _, w, _ in held]), _tally([g for _, _, g in held])
        row = [(task << 33) | number, table["id"].to_pylist(), table["train"].to_pylist(), packed,
               *words, *grams]
        return pa.record_batch([pa.array([x], f.type) for x, f in zip(row, PACKED)], schema=PACKED)

    size = 0
    for piece in pieces(batches, "text"):
        texts, train = piece.column("text"), piece.column("train").to_numpy(False).astype(int)
        held.append((piece, _distinct(*word_tokens(texts), train),
                     _distinct(*byte_grams(texts), train)))
        size += len(text_bytes(texts)[0])
        if size >= BLOCK_BYTES or sum(len(b) for b, _, _ in held) >= 1 << 17:
            yield block()
            held, size, number = [], 0, number + 1
    if held:
        yield block()


def log_gamma(z: Column) -> Column:
    """Logarithm of the gamma function for z >= 1/2, by Stirling's series from z + 7."""
    far = z + 7
    series = (far - 0.5) * F.log(far) - far + 0.9189385332046727 + 1 / (12 * far) - 1 / (
        360 * far * far * far)
    return series - reduce(lambda a, b: a + b, [F.log(z + i) for i in range(7)])


def _estimated(nodes: DataFrame, deepest: bool) -> DataFrame:
    """Add the estimate of a one, and the weight of stopping at this depth."""
    zeros, ones = F.col("zeros"), F.col("ones")
    own = (log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0)
           - float(np.log(np.pi)))
    nodes = nodes.withColumn("own", own)
    if deepest:
        weighted, stop = F.col("own"), F.lit(1.0)
    else:  # log of the mean of both, and the share of the first in it
        gap = F.col("below") - F.col("own")
        top = F.greatest("below", "own")
        weighted = top + F.log1p(F.exp(-F.abs(gap))) - float(np.log(2))
        stop = 1 / (1 + F.exp(F.least(gap, F.lit(700.0))))
    return nodes.withColumns({"weighted": weighted, "stop": stop,
                              "one": (ones + 0.5) / (zeros + ones + 1)})


def gram_prices(grams: DataFrame) -> DataFrame:
    """``gram, price``: log10 probability of each gram's last byte after the bytes before it.

    ``grams`` has ``gram`` and its count ``n`` in the training texts, which may be 0. Depths whose
    context the training texts lack take no part in the mixture.
    """
    byte, i = F.col("gram").bitwiseAND(255), F.col("i")
    decisions = grams.select("gram", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i"))
    decisions = decisions.select(
        "gram", "n", F.shiftright("gram", 8).alias("context"),
        F.expr("(1 << i) | cast((gram & 255) >> (8 - i) as int)").alias("node"),
        F.expr("cast((gram & 255) >> (7 - i) as int) & 1").alias("bit"))
    nodes = decisions.where("n > 0").groupBy("context", "node").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("n") * F.col("bit")).alias("ones"))
    levels = [stage(_estimated(nodes, True), "context_tree")]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("context").bitwiseAND((1 << 8 * depth) - 1).alias("context")
        nodes = levels[-1].groupBy(shorter, "node").agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
            F.sum("weighted").alias("below"))
        levels.append(stage(_estimated(nodes, False), "context_tree"))

    priced, one = decisions, F.lit(None).cast("double")
    for depth, level in zip(range(DEPTH, -1, -1), levels):
        known = level.select(F.col("context").alias(f"c{depth}"), F.col("node").alias(f"n{depth}"),
                             F.col("one").alias(f"one{depth}"), F.col("stop").alias(f"stop{depth}"))
        short = F.col("context").bitwiseAND((1 << 8 * depth) - 1)
        priced = priced.join(known, (short == F.col(f"c{depth}"))
                             & (F.col("node") == F.col(f"n{depth}")), "left")
        own, stop = F.col(f"one{depth}"), F.col(f"stop{depth}")
        one = stop * own + (1 - stop) * F.coalesce(one, own)
    one = F.coalesce(one, F.lit(0.5))
    right = F.when(F.col("bit") == 1, one).otherwise(1 - one)
    return priced.groupBy("gram").agg(F.sum(F.log10(right)).alias("price"))


def _counted(blocks: DataFrame, keys: str, counts: str, name: str) -> DataFrame:
    return blocks.select(F.inline(F.arrays_zip(keys, counts))).groupBy(
        F.col(keys).alias(name)).agg(F.sum(counts).alias("n"))


def _score(tokens_seen: int, vocabulary: int):
    floor = np.log10(tokens_seen + vocabulary + 1.0)

    def score(blocks: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
        tables = []
        for is_word in (True, False):
            part = prices[prices["is_word"] == is_word].sort_values("key")
            tables.append((part["key"].to_numpy(np.int64), part["value"].to_numpy(float)))

        def look_up(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
            if not len(table[0]):
                return np.zeros(len(keys))
            found, place = coded(keys)
            at = np.minimum(np.searchsorted(table[0], found), len(table[0]) - 1)
            return np.where(table[0][at] == found, table[1][at], 0.0)[place]

        rows = []
        for ids, train, packed in zip(blocks["ids"], blocks["train"], blocks["texts"]):
            raw = zstandard.ZstdDecompressor().decompress(packed)
            parts = []
            for piece in pieces(pa.ipc.open_stream(raw), "text", 1 << 20):
                texts = piece.column("text")
                words, sizes = word_tokens(texts)
                seen, first = look_up(words, tables[0]), np.cumsum(sizes) - sizes
                grams, lengths = byte_grams(texts)
                parts.append(pd.DataFrame({
                    "n_tokens": sizes,
                    "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                    "base_score": np.add.reduceat(np.log10(seen + 1) - floor, first),
                    "score": np.add.reduceat(look_up(grams, tables[1]),
                                             np.cumsum(lengths) - lengths),
                    "n_bytes": lengths - 1}))
            rows.append(pd.concat(parts).assign(id=ids, train=train))
        return pd.concat(rows).assign(train_tokens=tokens_seen)
    return score


SCORES = ("id bigint, train boolean, n_bytes bigint, n_tokens bigint, n_known bigint, "
          "train_tokens bigint, base_score double, score double")


def score_texts(documents: DataFrame, train: Column, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Score every text with a model of those that ``train`` selects; see ``SCORES``.

    ``score`` is the log10 probability of the text's bytes and its end, A-Z counting as a-z.
    ``base_score`` is that of its words and its end under add-one smoothed word frequencies of the
    training texts; ``n_known`` of its ``n_tokens`` occur there. NULL texts count as empty.
    Without training texts every binary decision has probability one half.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.coalesce(train, F.lit(False)).alias("train"))
    blocks = stage(rows.mapInArrow(_pack, PACKED_SQL), "text_blocks")
    words = stage(_counted(blocks, "words", "word_counts", "key").where("n > 0"), "word_counts")
    seen, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = stage(_counted(blocks, "grams", "gram_counts", "gram"), "gram_counts")
    prices = stage(gram_prices(grams), "gram_prices")

    asked = blocks.select("block", F.explode("words").alias("key")).join(words, "key").select(
        "block", F.lit(True).alias("is_word"), "key", F.col("n").cast("double").alias("value"))
    asked = asked.unionByName(
        blocks.select("block", F.explode("grams").alias("gram")).join(prices, "gram").select(
            "block", F.lit(False).alias("is_word"), F.col("gram").alias("key"),
            F.col("price").alias("value")))
    texts = blocks.select(F.col("block").alias("home"), "ids", "train", "texts")
    return texts.groupBy("home").cogroup(asked.groupBy("block")).applyInPandas(
        _score(seen, vocabulary), SCORES)
