"""Token files: the ids of all documents in key order, with an index that finds any of them at once.

``write_token_files`` encodes whole texts and makes, in one folder:

* ``NAME.ids``, a shard: the bare ids of its documents, 2 or 4 bytes each, and ``NAME.ends``, where
  each document ends (8 bytes each, in ids);
* ``index-*.npz``, one for each range of key hashes: a minimal perfect hash that maps a key to its
  row of (fingerprint, shard, document, copies);
* ``manifest.json``, the shards in order with their sizes, and the index files.

All numbers are little-endian. Finding a key takes the same few steps however many there are. A key
that was never written is told apart by 32 bits of its hash, so one in four billion may be mistaken.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tamis.llm.perfect_hash import PerfectHash, fingerprint
from tamis.llm.token_ids import worker_encoder
from tamis.llm.words import pieces
from tamis.session import stage

NO_KEY = -1 << 63  # stands for NULL, which comes first
KEYS_AN_INDEX = 1 << 16
READ_BYTES = 8 << 20  # of ids handed to Spark at a time
PLACES = pa.schema([("key", pa.int64()), ("shard", pa.int32()), ("file", pa.string()),
                    ("document", pa.int64()), ("ids", pa.int64())])
FOUND = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _key(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("bigint"), F.lit(NO_KEY)).alias("key")


def _write_shards(documents: DataFrame, definition: str, out: str, end_id: int,
                  kind: str) -> DataFrame:
    """Write the ids of each partition to a shard; return where each document went.

    A task attempt names its own files, and the returned table lists those of the attempts that
    counted, so a repeated task neither loses nor doubles documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, payload, ends = worker_encoder(shared.value), TaskContext.get(), None, []
        system, folder = fs.FileSystem.from_uri(out)
        shard, count, size = task.partitionId(), 0, 0
        name = f"shard-{shard:06d}-{task.taskAttemptId()}"
        for batch in pieces(batches, "text"):
            if payload is None:
                system.create_dir(folder, recursive=True)
                payload = system.open_output_stream(f"{folder}/{name}.ids", compression=None)
            ids, bounds = encoder.encode(batch.column("text"))
            payload.write(np.insert(ids, bounds[1:], end_id).astype(kind).tobytes())
            n, lengths = len(batch), np.diff(bounds) + 1
            ends.append(size + np.cumsum(lengths))
            yield pa.record_batch([batch.column("key"), pa.array(np.full(n, shard, np.int32)),
                                   pa.array([name] * n), pa.array(count + np.arange(n)),
                                   pa.array(lengths)], schema=PLACES)
            count, size = count + n, int(ends[-1][-1])
        if payload is not None:
            payload.close()
            with system.open_output_stream(f"{folder}/{name}.ends", compression=None) as file:
                file.write(np.concatenate(ends).astype("<i8").tobytes())

    return documents.select("key", "text").mapInArrow(
        write, "key bigint, shard int, file string, document bigint, ids bigint")


def _write_index(places: DataFrame, out: str, bits: int) -> DataFrame:
    """Write an index file for each range of key hashes; return ``part, file``."""
    def write(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        table = PerfectHash.build(hashes)
        order = np.argsort(table.lookup(hashes))
        buffer = io.BytesIO()
        np.savez(buffer, bits=table.bits, sizes=table.sizes, fingerprint=fingerprint(hashes)[order],
                 **{c: rows[c].to_numpy()[order] for c in ("shard", "document", "copies")})
        system, folder = fs.FileSystem.from_uri(out)
        name = f"index-{rows['part'][0]:06d}-{TaskContext.get().taskAttemptId()}.npz"
        with system.open_output_stream(f"{folder}/{name}", compression=None) as file:
            file.write(buffer.getvalue())
        return pd.DataFrame({"part": rows["part"][:1], "file": [name]})

    keys = places.groupBy("key").agg(F.min(F.struct("shard", "document")).alias("first"),
                                     F.count("*").alias("copies"))
    return (keys.select(F.xxhash64("key").alias("hash"), "first.*", "copies")
            .withColumn("part", _part(F.col("hash"), bits))
            .groupBy("part").applyInPandas(write, "part bigint, file string"))


def _part(hashed: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("bigint")


def write_token_files(documents: DataFrame, tokenizer_path: str, out: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to token files in ``out``.

    No special tokens are added; a NULL text is empty. Documents are written in ascending order of
    their integer key. Rows that share a key are documents of their own, side by side. NULL is a key
    like any other and comes first. ``out`` is a new folder that all executors can write to, by any
    scheme that pyarrow's file systems know.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    kind = "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"
    # The row number lets Spark spread a key that very many rows share over several shards.
    rows = documents.select(_key(key), F.col(f"`{text}`").alias("text"),
                            F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    places = stage(_write_shards(ordered, definition, out, end_id, kind), "token_places")
    shards = (places.groupBy("shard", "file").agg(F.count("*").alias("documents"),
                                                  F.sum("ids").alias("ids"))
              .orderBy("shard").collect())
    n = sum(s["documents"] for s in shards)
    bits = max(0, (n - 1) // KEYS_AN_INDEX).bit_length()
    parts = {r["part"]: r["file"] for r in _write_index(places, out, bits).collect()}
    manifest = {"id_type": kind, "end_id": end_id, "index_bits": bits, "index": parts,
                "shards": [[s["shard"], s["file"], s["documents"], s["ids"]] for s in shards]}
    system, folder = fs.FileSystem.from_uri(out)
    system.create_dir(folder, recursive=True)
    with system.open_output_stream(f"{folder}/manifest.json", compression=None) as file:
        file.write(json.dumps(manifest).encode())


class TokenFiles:
    """Keyed access to the token files in a folder."""

    def __init__(self, out: str):
        self.system, self.folder = fs.FileSystem.from_uri(out)
        manifest = json.loads(self._read("manifest.json"))
        self.id_type, self.bits = np.dtype(manifest["id_type"]), manifest["index_bits"]
        self.index_files = {int(part): name for part, name in manifest["index"].items()}
        self.shards = manifest["shards"]
        self.position = {s[0]: i for i, s in enumerate(self.shards)}
        self.first_id = np.concatenate([[0], np.cumsum([s[3] for s in self.shards], dtype=np.int64)])
        self.index = lru_cache(4)(self._index)
        self.shard = lru_cache(4)(self._shard)

    def _read(self, name: str) -> bytes:
        with self.system.open_input_stream(f"{self.folder}/{name}", compression=None) as file:
            return file.read()

    def _index(self, part: int) -> tuple[PerfectHash, dict[str, np.ndarray]]:
        with np.load(io.BytesIO(self._read(self.index_files[part]))) as stored:
            arrays = {name: stored[name] for name in stored.files}
        return PerfectHash(arrays.pop("bits"), arrays.pop("sizes")), arrays

    def _shard(self, position: int) -> tuple[pa.NativeFile, np.ndarray]:
        name = self.shards[position][1]
        ends = np.frombuffer(self._read(f"{name}.ends"), "<i8")
        return (self.system.open_input_file(f"{self.folder}/{name}.ids"),
                np.concatenate([[0], ends]))

    def locate(self, hashes: np.ndarray) -> pd.DataFrame:
        """Where the documents of each key begin and end: row of ``hashes``, shard, first, last.

        ``hashes`` are what Spark's ``xxhash64`` gives for the keys. Keys that were never written
        have no row; one whose documents fill several shards has a row for each.
        """
        found = []
        parts = hashes >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(hashes), np.int64)
        for part in np.unique(parts).tolist():
            if part not in self.index_files:
                continue
            rows = np.flatnonzero(parts == part)
            table, stored = self.index(part)
            number = table.lookup(hashes[rows])
            known = (number >= 0) & (stored["fingerprint"][number] == fingerprint(hashes[rows]))
            for row, i in zip(rows[known].tolist(), number[known].tolist()):
                at, first = self.position[int(stored["shard"][i])], int(stored["document"][i])
                copies = int(stored["copies"][i])
                while copies:
                    last = min(first + copies, self.shards[at][2])
                    found.append((row, at, first, last))
                    at, copies, first = at + 1, copies - (last - first), 0
        return pd.DataFrame(found, columns=["row", "shard", "first", "last"], dtype="int64")

    def read(self, shard: int, first: int, last: int) -> Iterator[tuple[int, np.ndarray]]:
        """The ids of documents ``first`` to ``last`` (exclusive) of a shard, each with the number
        of ids in all documents before it."""
        file, ends = self.shard(shard)
        for i in range(first, last):
            file.seek(int(ends[i]) * self.id_type.itemsize)
            raw = file.read(int(ends[i + 1] - ends[i]) * self.id_type.itemsize)
            yield int(self.first_id[shard] + ends[i]), np.frombuffer(raw, self.id_type)


def find_documents(keys: DataFrame, out: str, key: str = "doc_id") -> DataFrame:
    """Look up every different key of ``keys`` in the token files: ``key, start, ids``.

    A document has a row each: ``start`` counts the ids of all documents before it, ``ids`` holds its
    own as little-endian 32-bit integers. Keys that were never written have no row.
    """
    system, folder = fs.FileSystem.from_uri(out)
    with system.open_input_stream(f"{folder}/manifest.json", compression=None) as file:
        manifest = json.loads(file.read())
    bits, shards = manifest["index_bits"], len(manifest["shards"])

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = TokenFiles(out)
        for batch in batches:
            found = files.locate(batch["hash"].to_numpy().view(np.uint64))
            yield pd.DataFrame({"key": batch["key"].to_numpy()[found.pop("row")], **found})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, rows, size = TokenFiles(out), [], 0
        for batch in batches:
            for key_, shard, first, last in zip(*(c.to_pylist() for c in batch.columns)):
                for start, ids in files.read(shard, first, last):
                    rows.append((None if key_ == NO_KEY else key_, start, ids.astype("<u4").tobytes()))
                    size += 4 * len(ids)
                    if size > READ_BYTES:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=FOUND)
                        rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema=FOUND)

    hashed = keys.select(_key(key)).distinct().withColumn("hash", F.xxhash64("key"))
    places = (hashed.repartition(1 << bits, _part(F.col("hash"), bits))
              .mapInPandas(locate, "key bigint, shard bigint, first bigint, last bigint"))
    return (places.repartition(max(1, shards), "shard").sortWithinPartitions("shard", "first")
            .mapInArrow(read, "key bigint, start bigint, ids binary"))
