"""A minimal perfect hash: numbers n different keys from 0 to n - 1 without storing them.

Keys are 64-bit hashes. Each level is a bit table twice as large as the keys left to it; a key that
is alone at its place stays there, the others go on to the next level. A key's number is the count
of bits set before its own, so a lookup takes a few steps, however many keys there are. A key that
was never stored may get a number too; a stored fingerprint tells it apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tamis.llm.words import mix

PLACES_A_KEY = 2
_STEP = 0x9E3779B97F4A7C15


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(hashes + np.uint64((level + 1) * _STEP & (1 << 64) - 1)) % np.uint64(size)


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """32 bits that don't depend on a key's place."""
    return (mix(hashes ^ np.uint64(_STEP)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    bits: np.ndarray  # all levels, one after another, 8 places to a byte
    sizes: np.ndarray  # places of each level

    def __post_init__(self):
        places = np.unpackbits(self.bits, count=int(self.sizes.sum()))
        self._number = np.cumsum(places, dtype=np.int64) - 1
        self._taken = places.astype(bool)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        """``hashes`` must differ from each other."""
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("a key occurs twice")
        left, levels = hashes.astype(np.uint64), []
        while len(left):
            place = _place(left, len(levels), PLACES_A_KEY * len(left)).astype(np.int64)
            alone = np.bincount(place, minlength=PLACES_A_KEY * len(left)) == 1
            levels.append(alone)
            left = left[~alone[place]]
        return cls(np.packbits(np.concatenate(levels)) if levels else np.empty(0, np.uint8),
                   np.array([len(x) for x in levels], np.int64))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for some of those that were never stored."""
        found = np.full(len(hashes), -1, np.int64)
        left, first = np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = first + _place(hashes[left].astype(np.uint64), level, size).astype(np.int64)
            here = self._taken[place]
            found[left[here]] = self._number[place[here]]
            left, first = left[~here], first + size
        return found
