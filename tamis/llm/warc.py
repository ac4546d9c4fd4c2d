"""WARC archives: write web pages as records, and read archives back record by record.

Each record is one gzip member. A page whose payload another page already has becomes a revisit
record that refers to it. The reader inflates a file piece by piece, frames records by their
content length and checks the digests, so its memory is that of one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.session import run_path, stage

ARCHIVE_BYTES = 64 << 20  # an archive file is closed once it is this large
READ = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, "
          "payload_bytes bigint, payload_digest string, payload binary, intact boolean")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def payload_digest(payload: Column) -> Column:
    """Hexadecimal SHA-1 of a payload, computed by Spark."""
    return F.sha1(payload)


def record_id(page: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def build_record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a response record, or a revisit where ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
        "Page-ID": str(page),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE,
                    "Refers-To-Page-ID": str(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")
            + packer.flush())


def inflate_members(file: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of ``file``, read in pieces."""
    raw = file.read(READ)
    while raw:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not raw:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(raw))
            raw = member.unused_data or (b"" if member.eof else file.read(READ))
        yield b"".join(parts)
        raw = raw or file.read(READ)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, framed by its content length."""
    for member in inflate_members(file):
        at = 0
        while at < len(member):
            end = member.index(b"\r\n\r\n", at)
            version, *lines = member[at:end].decode("utf-8").split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"no record begins at byte {at} of a member")
            headers = {k.strip().lower(): v.strip() for k, _, v in
                       (line.partition(":") for line in lines)}
            start = end + 4
            at = start + int(headers["content-length"])
            if member[at:at + 4] != b"\r\n\r\n":
                raise ValueError("a record is longer or shorter than its content length")
            yield headers, member[start:at]
            at += 4


def parse_page(headers: dict[str, str], block: bytes) -> tuple:
    """A row of ``RECORD``; ``intact`` tells whether the digests match what was read.

    Archives of other writers may lack page numbers, digests or the length of a page. What a record
    does not say is NULL where it can't be told from the payload, and doesn't count as damage.
    """
    http, payload = b"", block
    if headers.get("content-type", "application/http").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["warc-type"] == "revisit"
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    size = int(length[1]) if length else None if revisit else len(payload)
    said = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    whole = headers.get("warc-block-digest", "")
    intact = not whole.startswith("sha1:") or whole == f"sha1:{digest(block)}"
    if not revisit:
        found = digest(payload)
        said = said or found
        # Digests of other kinds name their kind and can't be compared.
        intact = intact and size == len(payload) and (":" in said or said == found)
    page, refers = headers.get("page-id"), headers.get("refers-to-page-id")
    return (int(page) if page else None, headers.get("warc-target-uri"), headers["warc-type"],
            int(refers) if refers else None, size, said, None if revisit else payload, intact)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload, NULL for itself.

    Payloads are compared by digest and length, so only those are shuffled. Payloads under
    ``min_bytes`` bytes are never revisits.
    """
    keys = pages.select("page_id", payload_digest(F.col("payload")).alias("digest"),
                        F.octet_length("payload").alias("size")).where(F.col("size") >= min_bytes)
    keys = stage(keys, "page_digests")
    first = (keys.groupBy("digest", "size")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where(F.col("n") > 1).drop("n"))
    again = (keys.join(first, ["digest", "size"]).where(F.col("page_id") != F.col("refers_to"))
             .select("page_id", "refers_to").distinct())
    return pages.join(again, "page_id", "left")


def write_archives(pages: DataFrame, out: str, key: str = "page_id", url: str = "url",
                   html: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write a record for each page into archive files under ``out``; return ``path, records``.

    A NULL page has an empty payload, and a repeated row a record of its own. Rows without a key are left out, as records need one. A
    task attempt names its own files and the returned table lists those of the attempts that
    counted, so a repeated task neither loses nor doubles records. ``out`` is a folder that all
    executors can write to, by any scheme that pyarrow's file systems know.
    """
    rows = mark_revisits(pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload")), min_bytes)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = fs.FileSystem.from_uri(out)
        system.create_dir(folder, recursive=True)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}"
        file, count, size, number = None, 0, 0, 0
        for batch in batches:
            for page, link, payload, refers in batch[
                    ["page_id", "url", "payload", "refers_to"]].itertuples(index=False):
                if file is None:
                    path = f"{folder}/{name}-{number:04d}.warc.gz"
                    file, count, size = system.open_output_stream(path, compression=None), 0, 0
                record = build_record(page, link, payload, None if pd.isna(refers) else int(refers))
                file.write(record)
                count, size = count + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    file.close()
                    yield pd.DataFrame({"path": [path], "records": [count]})
                    file, number = None, number + 1
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    return stage(rows.mapInPandas(write, "path string, records bigint"), "warc_files")


def read_archives(files: DataFrame, out: str) -> DataFrame:
    """The pages in the archives whose paths ``files`` lists, as rows of ``RECORD``.

    Records that hold no page, such as requests and notes on the crawl, are left out.
    """
    whole_numbers = dict.fromkeys(["page_id", "refers_to", "payload_bytes"], "Int64")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(out)
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as file:
                    for headers, block in read_records(file):
                        if headers.get("warc-type") not in ("response", "revisit"):
                            continue
                        rows.append(parse_page(headers, block))
                        size += len(block)
                        if size > 8 << 20 or len(rows) >= 5000:
                            yield pd.DataFrame(rows, columns=names).astype(whole_numbers)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype(whole_numbers)

    # A stated number of partitions, as Spark would merge these few small rows into one task.
    tasks = min(files.count(), 8 * files.sparkSession.sparkContext.defaultParallelism)
    return files.repartition(max(1, tasks), "path").mapInPandas(read, RECORD)
