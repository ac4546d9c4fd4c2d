"""Words and word shingles of whole texts, hashed in bulk from Arrow string columns.

A word is a run of bytes that are not separators; letters A-Z count as a-z. Every function
works on a whole Arrow batch at a time with numpy, so a document costs a few array passes
rather than one Python object per word. Hashes are 64 bits wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space and the control characters from tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN = 1 << 18  # bytes hashed at a time
_LONG = 1 << 12  # longer words are hashed one by one


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _SPAN + _LONG + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _SPAN + _LONG + 1)
_BYTE = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=8).digest(), "big")
                  for b in range(256)], np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Words of a batch: word ``i`` spans bytes ``starts[i]:ends[i]`` of ``data``; the words of
    text ``d`` are ``bounds[d]:bounds[d + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins and ends; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = offsets[0] if len(offsets) else 0
    return data[first:offsets[-1] if len(offsets) else 0], offsets - first


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    data, offsets = text_bytes(texts)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # neighbouring texts have nothing between them
    begins[edges] = inside[1:-1][edges]
    last = edges[edges > 0] - 1
    stops[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets),
                 hash_spans(data, starts, ends))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, A-Z counting as a-z."""
    out = np.empty(len(starts), np.uint64)
    long = (ends - starts) > _LONG
    for i in np.flatnonzero(long):
        raw = data[starts[i]:ends[i]].tobytes().lower()
        out[i] = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "big")
    short = np.flatnonzero(~long)
    at = 0
    while at < len(short):
        base = starts[short[at]]
        to = at + np.searchsorted(starts[short[at:at + _SPAN]], base + _SPAN)
        own = short[at:to]
        s, e = starts[own] - base, ends[own] - base
        part = data[base:base + e[-1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _POW[:len(part)], out=total[1:])
        out[own] = mix((total[e] - total[s]) * _INVERSE[s])
        at = to
    return out


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words (but at least one) make one shingle."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    out = np.full(n - width + 1, width, np.uint64)
    for j in range(width):
        out = out * np.uint64(0xA24BAED4963EE407) + hashes[j:n - width + 1 + j]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22,
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes, or are one text."""
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def pieces_by(batches: Iterator[pa.RecordBatch], column: str, by: str, size: int,
              ) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Each value of ``by`` with pieces of its own rows, which hold about ``size`` bytes or are the last.

    Rows wait until there are enough of their value. With many values the largest piece is given out
    early, so that no more than about ``4 * size`` bytes wait.
    """
    waiting: dict[str, list[pa.RecordBatch]] = {}
    held: dict[str, int] = {}

    def take(name: str) -> Iterator[tuple[str, pa.RecordBatch]]:
        del held[name]
        for piece in pa.Table.from_batches(waiting.pop(name)).combine_chunks().to_batches():
            yield name, piece

    for batch in pieces(batches, column, size):
        for name in pc.unique(batch.column(by)).to_pylist():
            own = batch.filter(pc.equal(batch.column(by), name))
            waiting.setdefault(name, []).append(own)
            held[name] = held.get(name, 0) + own.nbytes
        while held and (max(held.values()) >= size or sum(held.values()) >= 4 * size):
            yield from take(max(held, key=held.__getitem__))
    for name in list(held):
        yield from take(name)
