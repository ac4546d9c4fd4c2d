"""Find benchmark items inside documents.

Windows of a document are as long as an item and laid so that a shingle of words stands at the
same place in both; a document shorter than the item is one window as a whole. A window similar to
an item shares most of its own shingles with it, so windows with fewer known shingles are passed
over. Every other window gets a SimHash fingerprint, cut into blocks: if two fingerprints differ in
at most ``RADIUS`` bits, some block differs in at most ``RADIUS // BLOCKS``, so probing each block
within that distance finds all items in the radius. The exact similarity of the weighted shingles
then decides.

Fingerprints take the n-th copy of a shingle as a shingle of its own, so that no repeated word
outweighs the rest. At a similarity of 0.8 they then differ in 19 of 128 bits on average, with a
standard deviation of 4; about one window in a million lies beyond the radius. A lower
``threshold`` loses more of those just over it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis.llm.words import NOT_ALPHANUMERIC, mix, pieces, shingle_hashes, split_words
from tamis.session import stage

SHINGLE = 5
BLOCKS, BLOCK_BITS, RADIUS = 8, 16, 39
# Bytes of benchmark text searched for in one scan of the documents; more text takes more scans.
BYTES_AT_ONCE = 1 << 22
LEAKS = "array<struct<item: bigint, similarity: double, start_word: bigint, n_words: bigint>>"
_LEAKS = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64()),
                             ("start_word", pa.int64()), ("n_words", pa.int64())]))

# All ways in which a block may differ, as bits to flip.
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                   for bits in combinations(range(BLOCK_BITS), n)])
_EVERY_BLOCK = np.arange(BLOCKS)[:, None]


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """SimHash of a bag of shingle hashes: for each bit, what most of them have. In blocks."""
    ordered = np.sort(shingles)
    copy = np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
    own = mix(ordered + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    hashes = np.stack([own, mix(own ^ np.uint64(0xA24BAED4963EE407))], axis=1)
    ones = np.unpackbits(hashes.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(own)).view(np.uint16)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared weight over joint weight."""
    shared = sum(min(n, b[x]) for x, n in a.items() if x in b)
    return shared / (a.total() + b.total() - shared)


class ItemIndex:
    """Benchmark items by shingle and by fingerprint block."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = split_words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC)
        self.ids, self.sizes, self.shingles, prints = [], [], [], []
        places = defaultdict(set)
        for item, a, b in zip(ids, words.bounds, words.bounds[1:]):
            if a == b:
                continue
            own = shingle_hashes(words.hashes[a:b], SHINGLE)
            self.ids.append(item)
            self.sizes.append(int(b - a))
            self.shingles.append(Counter(own.tolist()))
            prints.append(fingerprint(own))
            for i, shingle in enumerate(own.tolist()):
                places[shingle].add((int(b - a), i))
        self.places = {k: sorted(v) for k, v in places.items()}
        self.known = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.widths = sorted({min(SHINGLE, n) for n in self.sizes})
        self.prints = np.array(prints, np.uint16).reshape(-1, BLOCKS)
        # Items by the value of each block; those of value v stand at starts[v]:starts[v + 1].
        self.order = np.argsort(self.prints, axis=0, kind="stable").T
        self.starts = np.stack([np.searchsorted(np.sort(block), np.arange((1 << BLOCK_BITS) + 1))
                                for block in self.prints.T])

    def within_radius(self, print_: np.ndarray) -> list[int]:
        """Positions of all items whose fingerprint differs in at most ``RADIUS`` bits."""
        probes = print_[:, None] ^ _FLIPS
        first, last = self.starts[_EVERY_BLOCK, probes], self.starts[_EVERY_BLOCK, probes + 1]
        near = [self.order[block, first[block, i]:last[block, i]]
                for block, i in np.argwhere(last > first)]
        near = np.unique(np.concatenate(near)) if near else np.empty(0, np.int64)
        differ = np.bitwise_count(self.prints[near] ^ print_).sum(axis=1)
        return near[differ <= RADIUS].tolist()

    def shared_places(self, hashes: np.ndarray) -> np.ndarray:
        """Word positions at which a shingle of some item begins."""
        hits = []
        for width in self.widths:
            if len(hashes) >= width:
                own = shingle_hashes(hashes, width)
                at = np.flatnonzero(self.maybe[own >> np.uint64(44)])
                where = np.minimum(np.searchsorted(self.known, own[at]), len(self.known) - 1)
                at = at[self.known[where] == own[at]]
                hits.append(np.stack([at, own[at].view(np.int64)]))
        return np.concatenate(hits, axis=1) if hits else np.empty((2, 0), np.int64)

    def search(self, words: np.ndarray, hits: np.ndarray, threshold: float) -> list[dict]:
        """The best window for each item found in one document."""
        windows = defaultdict(set)
        for at, shingle in zip(hits[0].tolist(), hits[1].view(np.uint64).tolist()):
            for size, place in self.places[shingle]:
                size = min(size, len(words))
                windows[size].add(min(max(at - place, 0), len(words) - size))
        best: dict[int, tuple] = {}
        for size, starts in windows.items():
            starts = np.array(sorted(starts))
            weight = size - min(SHINGLE, size) + 1
            least = threshold * weight - 1e-6
            held = np.searchsorted(hits[0], starts + weight) - np.searchsorted(hits[0], starts)
            for start in starts[held >= least].tolist():
                hashes = shingle_hashes(words[start:start + size], SHINGLE)
                own = Counter(hashes.tolist())
                for item in self.within_radius(fingerprint(hashes)):
                    rate = similarity(own, self.shingles[item])
                    if rate >= threshold and rate > best.get(item, (0,))[0]:
                        best[item] = (rate, start, size)
        return [{"item": self.ids[i], "similarity": s, "start_word": a, "n_words": n}
                for i, (s, a, n) in sorted(best.items())]


def find_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``documents`` with ``leaks``, the benchmark items found in each text (see ``LEAKS``).

    Texts are compared by words of letters and digits, without case, in shingles of five; an item
    of fewer words is one shingle. Items without words are never found, and NULL texts hold none.
    An existing ``leaks`` column is replaced.

    A large benchmark is searched for in parts, of which the driver and the executors hold one at a
    time; the documents are written with the leaks found so far between two parts.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_key).cast("bigint").alias("id"), F.col(item_text).alias("text"))
    scans = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_AT_ONCE)
    found = documents.withColumn("leaks", F.array().cast(LEAKS))
    for scan in range(scans):
        dealt = F.pmod(F.xxhash64("id", "text"), F.lit(scans)) == scan
        rows = sorted(tuple(r) for r in items.where(dealt).collect())
        part = spark.sparkContext.broadcast(rows)
        found = found.withColumn("leaks", F.concat("leaks", _finder(part, threshold)(F.col(text))))
        if scan < scans - 1:
            found = stage(found, "leaks")
            part.destroy()
    return found


_INDEXES: dict[int, tuple[list, ItemIndex]] = {}


def worker_index(items: list[tuple[int, str]]) -> ItemIndex:
    """The index of this Python process over ``items``, built once while they stay loaded."""
    held = _INDEXES.get(id(items))
    if held is None or held[0] is not items:
        _INDEXES.clear()
        held = _INDEXES[id(items)] = items, ItemIndex([i for i, _ in items], [t for _, t in items])
    return held[1]


def _finder(items, threshold: float):
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        index, out = worker_index(items.value), []
        for piece in pieces([pa.record_batch([texts], ["text"])], "text"):
            words = split_words(piece.column("text"), NOT_ALPHANUMERIC)
            hits = index.shared_places(words.hashes)
            hits = hits[:, np.argsort(hits[0], kind="stable")]
            cuts = np.searchsorted(hits[0], words.bounds)
            for a, b, i, j in zip(words.bounds, words.bounds[1:], cuts, cuts[1:]):
                own = hits[:, i:j] - np.array([[a], [0]])
                out.append(index.search(words.hashes[a:b], own, threshold) if i < j else [])
        return pa.array(out, _LEAKS)
    return leaks

