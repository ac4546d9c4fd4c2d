"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two documents can only be similar if the rarest shingles of each, their prefixes, have shingles in
common. A prefix that would meet many candidates is made longer, and the documents must then share
correspondingly more of it before their whole texts are compared. Documents with equal shingle sets
are joined once for all of them, and documents already known to be linked are not compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.llm.components import connected_components
from tamis.llm.words import pieces, shingle_hashes, split_words
from tamis.session import stage

# At most this many shingles are told apart as frequent: those with this share of all shingles.
FREQUENT = 1 << 21
CHUNK = 1 << 22  # shingles counted at a time
LONGEST = 8  # matches that the longest prefixes ask for
COMPARING = 50.0  # cost of comparing two documents, in shingles looked up
BUCKETS = 1 << 20
HUBS = 4  # documents of a group with a common shingle that all others are compared with first

RECORDS = "id bigint, n bigint, digest binary, matches int, prefix array<bigint>"


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int,
                 ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sorted distinct shingles of each text, piece by piece."""
    for piece in pieces(batches, "text"):
        words = split_words(piece.column("text"))
        yield piece, [np.unique(shingle_hashes(words.hashes[a:b], size))
                      for a, b in zip(words.bounds, words.bounds[1:])]


def frequent_shingles(documents: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that hold a notable share of all, sorted, and in how many documents they are.

    A shingle above the share overall is above it in some chunk too, so chunks report only what
    repeats within them. The counts order the shingles; results do not depend on their precision.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n > 2
            return pa.record_batch([
                pa.array(np.append(found[often].view(np.int64), 0)),
                pa.array(np.append(n[often], 0)),
                pa.array(np.append(np.zeros(often.sum(), np.int64), n.sum()))],
                ["shingle", "n", "total"])
        held, total = [], 0
        for _, sets in shingle_sets(batches, size):
            held += sets
            total += sum(map(len, sets))
            if total >= CHUNK:
                yield repeated(held)
                held, total = [], 0
        if held:
            yield repeated(held)

    counts = stage(documents.select("text").mapInArrow(count, "shingle bigint, n bigint, total bigint"),
                   "shingle_counts")
    total = counts.agg(F.sum("total")).first()[0] or 0
    rows = (counts.where("n > 0").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") * FREQUENT >= total).toArrow())
    keys = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["n"].to_numpy()[order]


def choose_prefix(shingles: np.ndarray, counts: np.ndarray, needed: int) -> tuple[np.ndarray, int]:
    """The prefix of a document and the number of matches it asks for.

    ``needed`` shingles at least are shared with any similar document. The first
    ``len - needed + m`` shingles of two similar documents, in one common order, have ``m`` in
    common; ``m`` is chosen for the least estimated cost of lookups and comparisons. ``counts`` are
    the documents known to hold each shingle, besides which every shingle may meet one by chance.
    """
    order = np.lexsort((shingles, counts))
    first = len(shingles) - needed + 1
    longest = min(LONGEST, needed)
    met = np.cumsum(counts[order[:first + longest - 1]] + 1)
    matches = np.arange(1, longest + 1)
    lookups = met[first - 1:first - 1 + longest]
    best = int(np.argmin(lookups + COMPARING * lookups / matches)) + 1
    return shingles[order[:first + best - 1]], best


def prefix_records(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``RECORDS`` of all documents; the digest tells shingle sets apart."""
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, size))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = frequent.value
        for piece, sets in shingle_sets(batches, size):
            rows = []
            for own in sets:
                counts = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    counts = np.where(known[at] == own, numbers[at], 0)
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                prefix, matches = (choose_prefix(own, counts, -(-percent * len(own) // 100))
                                   if len(own) else (own, 0))
                rows.append((len(own), digest, matches, prefix.view(np.int64)))
            n, digest, matches, prefix = zip(*rows)
            yield pa.record_batch([piece.column("id"), pa.array(n, pa.int64()),
                                   pa.array(digest, pa.binary()), pa.array(matches, pa.int32()),
                                   pa.array(prefix, pa.list_(pa.int64()))],
                                  ["id", "n", "digest", "matches", "prefix"])
    return documents.select("id", "text").mapInArrow(records, RECORDS)


def shared_postings(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prefix shingles that several documents hold, and the documents that may be similar to any.

    The first table has a row per document and such shingle, ``place`` being its position in the
    prefix. A pair must share at least the smaller number of matches that its two documents ask
    for, so documents with fewer such shingles (``met``) than any holder of one asks for (``least``)
    are left out of both. Only shingle, key and matches are shuffled for all documents.
    """
    postings = classes.select("id", "matches", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(
        F.count("*").alias("held"), F.min("matches").alias("least")).where("held > 1")
    found = stage(postings.join(shared, "shingle").select("shingle", "id", "least"),
                  "shared_shingles")
    met = found.groupBy("id").agg(F.count("*").alias("met"), F.min("least").alias("least"))
    prefixes = stage(classes.join(met.where("met >= least"), "id")
                     .select("id", "n", "prefix", "met"), "prefixes")
    place = F.array_position("prefix", F.col("shingle")) - 1
    postings = found.join(prefixes, "id").select("shingle", "id", "n", "met", place.alias("place"))
    return stage(postings, "shared_shingles"), prefixes.drop("met")


def texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` is among ``wanted``.

    Rows are first held against the hash buckets of the wanted keys, at most ``BUCKETS`` numbers
    that every task can hold, so that few texts are shuffled where few are wanted.
    """
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("bucket")
    buckets = F.broadcast(wanted.select(bucket).distinct())
    near = rows.withColumn("bucket", bucket).join(buckets, "bucket", "left_semi").drop("bucket")
    return near.join(wanted.hint("merge"), "id", "left_semi")


def _overlap(percent: int) -> Column:
    """Shingles that two similar documents of sizes ``n`` and ``other_n`` share at least."""
    return F.ceil(percent * (F.col("n") + F.col("other_n")) / (100 + percent))


def candidate_pairs(postings: DataFrame, others: DataFrame, prefixes: DataFrame, percent: int,
                    same: bool = False) -> DataFrame:
    """Pairs ``a, b`` of documents, one from each table, whose prefixes have enough in common.

    The sizes of two documents tell how much they must share, and so how short the prefixes are
    that must have one shingle in common. Such pairs are then held to the number of matches that
    the whole stored prefixes of both allow to ask for. With ``same`` both tables are the same one,
    and each pair is met from one side only.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.select([F.col(c).alias(f"other_{c}") for c in df.columns])

    overlap = _overlap(percent)
    met = postings.join(named(others), F.col("shingle") == F.col("other_shingle")).where(
        (F.col("group") != F.col("other_group"))
        & (F.col("id") < F.col("other_id") if same else F.lit(True))
        & (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
        & (F.col("place") <= F.col("n") - overlap)
        & (F.col("other_place") <= F.col("other_n") - overlap))
    pairs = met.select(F.least("id", "other_id").alias("id"),
                       F.greatest("id", "other_id").alias("other_id")).distinct()
    matches = overlap + F.least(F.size("prefix") - F.col("n"),
                                F.size("other_prefix") - F.col("other_n"))
    first = F.slice("prefix", 1, (F.col("n") - overlap + matches).cast("int"))
    second = F.slice("other_prefix", 1, (F.col("other_n") - overlap + matches).cast("int"))
    return (pairs.join(prefixes, "id").join(named(prefixes), "other_id")
            .where(F.size(F.array_intersect(first, second)) >= matches)
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")))


def similar_pairs(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole texts in ``rows`` are similar."""
    pairs = stage(pairs, "candidate_pairs")
    wanted = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared_keys")
    texts = stage(texts_of(rows, wanted), "compared_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, left in shingle_sets(iter([batch]), size):
                other = pa.record_batch([piece.column("other")], ["text"])
                right = [own for _, part in shingle_sets(iter([other]), size) for own in part]
                shared = [len(np.intersect1d(a, b, assume_unique=True))
                          for a, b in zip(left, right)]
                keep = [100 * s >= percent * (len(a) + len(b) - s)
                        for s, a, b in zip(shared, left, right)]
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    first = texts.select(F.col("id").alias("a"), "text")
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("other"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other").mapInArrow(
        compare, "a bigint, b bigint")


def join_similar(documents: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``id, n_shingles, component`` for every document.

    Two documents are linked when the distinct shingles of ``size`` words that they share make up
    at least ``percent`` percent of those that either has; fewer words make one shingle. The
    component is the smallest key reachable by links. Documents without words are linked with
    nothing. Keys must be unique.

    The documents of a group with a common shingle are first compared with a few hubs of the group.
    What that links needs no further comparison, so large groups of near copies cost a few
    comparisons each; all other candidates are then compared with each other.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    records = stage(prefix_records(rows, size, percent), "prefixes")
    classes = records.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by(F.struct("n", "matches", "prefix"), "id").alias("first"))
    classes = stage(classes.select("digest", "id", "first.*"), "shingle_classes")
    postings, prefixes = shared_postings(classes)
    alone = postings.withColumn("group", F.col("id"))
    columns = F.struct(*alone.columns)
    # Documents with little of their own come first.
    central = [F.struct(-F.col("met"), F.xxhash64("id", F.lit(turn))) for turn in range(HUBS)]
    hubs = alone.groupBy("shingle").agg(
        F.array_distinct(F.array(*[F.min_by(columns, order) for order in central])).alias("hubs"))
    near_hubs = candidate_pairs(alone, hubs.select(F.inline("hubs")), prefixes, percent)
    links = stage(similar_pairs(near_hubs, rows, size, percent), "links")

    known = connected_components(links)
    grouped = postings.join(known, "id", "left").withColumn(
        "group", F.coalesce("component", "id")).drop("component")
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    open_shingles = mixed.where("low < high").select("shingle")
    rest = stage(grouped.join(open_shingles, "shingle", "left_semi"), "open_shingles")
    others = candidate_pairs(rest, rest, prefixes, percent, same=True)
    more = stage(similar_pairs(others, rows, size, percent), "links")

    parts = stage(connected_components(links.unionByName(more)), "components")
    named = classes.select("digest", F.col("id").alias("first")).join(
        parts.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return records.select("id", "n", "digest").join(named, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
