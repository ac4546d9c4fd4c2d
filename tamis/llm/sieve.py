"""Tell the tasks which of very many things are frequent, in a few megabytes.

Tasks send a short hash and a count for everything they meet. The hashes whose counts add up to the limit
are marked in a bit table of fixed size, which goes back to the tasks. All frequent things pass it.
Rare ones pass it only where they share a bit with a frequent one, so they must be counted exactly
in the end. However full the table gets, only the saving depends on it, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_BITS = 26  # 8 MB
HASH_BITS = 40
COUNT_BITS = 64 - HASH_BITS
MERGED = 1 << 19  # hashes that a task adds up before it sends them


def shorten(hashes: np.ndarray) -> np.ndarray:
    """What ``frequent`` takes for 64-bit hashes."""
    return (hashes >> np.uint64(COUNT_BITS)).view(np.int64)


def add_up(found: Iterator[tuple[np.ndarray, np.ndarray]], at_least: int) -> Iterator[pa.RecordBatch]:
    """``hash`` and ``n`` of pairs of 64-bit hashes and counts, equal hashes of a task mostly once.

    A count over ``at_least`` is sent as that, which is enough to tell that it is reached.
    """
    if at_least >> COUNT_BITS:
        raise ValueError(f"a limit below {1 << COUNT_BITS} is needed")
    waiting, size = [], 0

    def send() -> pa.RecordBatch:
        packed = np.sort(np.concatenate(waiting))
        hashes = shorten(packed)
        begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        n = np.add.reduceat(packed & np.uint64((1 << COUNT_BITS) - 1), begins)
        return pa.record_batch([pa.array(hashes[begins]), pa.array(n.astype(np.int64))], ["hash", "n"])

    for hashes, counts in found:
        if len(hashes):
            waiting.append(hashes >> np.uint64(COUNT_BITS) << np.uint64(COUNT_BITS)
                           | np.minimum(counts, at_least).astype(np.uint64))
            size += len(hashes)
        if size > MERGED:
            yield send()
            waiting, size = [], 0
    if size:
        yield send()


def frequent(counts: DataFrame, at_least: int, flag: str | None = None,
             ) -> tuple[np.ndarray, bool]:
    """The bit table of all short ``hash`` whose ``n`` add up to ``at_least``, and whether ``flag`` is set
    for any of them. A task should send each hash about once, as nothing is added up before the
    shuffle."""
    place = F.shiftright("hash", HASH_BITS - PLACE_BITS)
    flags = [F.max(flag).alias(flag)] if flag else []
    bits = (counts.repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"), *flags).where(F.col("n") >= at_least)
            .groupBy(F.shiftright(place, 6).alias("cell"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                          place.bitwiseAND(63).cast("int"))).alias("bits"), *flags))
    found = bits.toArrow()  # at most one row for each 64 bits of the table
    table = np.zeros(1 << PLACE_BITS - 6, np.int64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table, flag is not None and any(found[flag].to_pylist())


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` may be frequent."""
    place = hashes.astype(np.uint64) >> np.uint64(64 - PLACE_BITS)
    return (table.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1
