"""WARC archives of web pages, and an index to look captures up by address.

Every record is a gzip member of its own, so it can be read alone.  The index
has two levels.  Its lines are sorted by the address with the host reversed
(com,example,www)/path), which keeps a site together, and packed into
compressed blocks.  A sparse directory names each block's first key and place.
A lookup searches the directory by bisection, reads the blocks that can hold
the key, and then the records by their byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.functions.lineage import shared_path, written
from tradefloor.sources.tables import read_table

BLOCK_LINES = 3000
READ_TOGETHER = 32 << 20
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY_SCHEMA = "key STRING, file STRING, offset BIGINT, length BIGINT"
CAPTURE_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_digest STRING, payload_bytes BIGINT, payload BINARY"
)


def sort_key(url: str | None) -> str:
    """The address without scheme and fragment, its host reversed; empty for a null one."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
        key = f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else url or ""
    except ValueError:
        key = url or ""
    return quote(key, safe="/:?#[]@!$&'()*+,;=%~")


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path there."""
    path = re.sub("^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _new_file(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    """A file that no other attempt of a task writes."""
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    file = f"{name}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.gz"
    return f"{folder}/{file}", system.open_output_stream(f"{path}/{file}", compression=None)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", *([f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}"] if url is not None else []), f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The values of CAPTURE_SCHEMA from a record's bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix(f"<{PAGE_URN}").rstrip(">")) else None
    kind = fields["WARC-Type"]
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"Payload of {fields['WARC-Record-ID']} doesn't have its digest")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), digest, size, payload if kind == "response" else None


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files in ``folder``; returns index entries.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest page_id holds the payload and the others refer to it.  A
    null html is an empty payload and a null url leaves the address out.  Rows
    with a null page_id always hold their payload; rows that repeat a page_id
    are records of their own, and the digest tells which of them a revisit
    refers to.  Other columns are ignored; an empty table writes no records.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    prints = written(pages.select("page_id", "digest", F.octet_length("payload").alias("size")), "payload-digests")
    groups = prints.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = prints.where(F.col("size") >= min_revisit_bytes).join(groups, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, offset = None, None, 0
        for batch in batches:
            entries = []
            for page_id, url, payload, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to"))):
                if out is None:
                    name, out = _new_file(folder, "pages.warc")
                record = gzip.compress(warc_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date), mtime=0)
                out.write(record)
                entries.append((sort_key(url.as_py()), name, offset, len(record)))
                offset += len(record)
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], ["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    return written(pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(write, ENTRY_SCHEMA), "warc-entries")


def write_index(entries: DataFrame, folder: str) -> str:
    """Write ``entries`` as sorted, compressed blocks in ``folder``; returns the path of their directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, offset = None, None, 0
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            blocks = []
            for k in range(0, len(rows), BLOCK_LINES):
                if out is None:
                    name, out = _new_file(folder, "index")
                lines = rows[k : k + BLOCK_LINES]
                block = gzip.compress("".join("\t".join(map(str, line)) + "\n" for line in lines).encode(), mtime=0)
                out.write(block)
                blocks.append((lines[0][0], name, offset, len(block)))
                offset += len(block)
            if blocks:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    order = ["key", "file", "offset"]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, ENTRY_SCHEMA).write.parquet(f"{folder}/directory")
    return f"{folder}/directory"


def _directory(path: str) -> tuple[list[str], list[tuple]]:
    system, place = _file_system(path)
    rows = sorted(zip(*(c.to_pylist() for c in pyarrow.dataset.dataset(place, filesystem=system).to_table().columns)))
    return [r[0] for r in rows], rows


def find_entries(urls: DataFrame, directory: str) -> DataFrame:
    """Index entries of all captures of each address in ``urls`` (url); repeated addresses are looked up once."""
    key = F.pandas_udf(lambda urls: urls.map(sort_key), "string")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, blocks = _directory(directory)
        held: tuple[int, dict[str, list[list[str]]]] = (-1, {})
        for batch in batches:
            for key in batch.column(0).to_pylist():
                at = max(0, bisect_left(firsts, key) - 1)  # the block before may end with this key
                while at < len(blocks) and firsts[at] <= key:
                    if held[0] != at:
                        _, file, offset, length = blocks[at]
                        lines: dict[str, list[list[str]]] = {}
                        for line in gzip.decompress(_read(file, [(offset, length)])[0]).decode().splitlines():
                            lines.setdefault(line.split("\t", 1)[0], []).append(line.split("\t"))
                        held = (at, lines)
                    if found := held[1].get(key):
                        keys, files, offsets, lengths = zip(*found)
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(files), pa.array(map(int, offsets)), pa.array(map(int, lengths))], ["key", "file", "offset", "length"])
                    at += 1

    keys = urls.select(key(F.col("url").cast("string")).alias("key")).distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find, ENTRY_SCHEMA)


def _read(file: str, ranges: list[tuple[int, int]]) -> list[bytes]:
    system, path = _file_system(file)
    with system.open_input_file(path) as source:
        return [source.read_at(length, offset) for offset, length in ranges]


def read_captures(entries: DataFrame) -> DataFrame:
    """The records that index ``entries`` point to, with the columns of CAPTURE_SCHEMA; revisits have no payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                places.setdefault(file, []).append((offset, length))
            for file, ranges in places.items():
                for k in range(0, len(ranges), 500):
                    rows = [parse_record(gzip.decompress(r)) for r in _read(file, ranges[k : k + 500])]
                    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    near = F.floor(F.col("offset") / READ_TOGETHER)
    return entries.repartition("file", near).sortWithinPartitions("file", "offset").mapInArrow(read, CAPTURE_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then look every address up in the index and read its records back."""
    pages = read_table(spark, sf_dir, "pages")
    folder = shared_path(spark, "archives")
    directory = write_index(write_archives(pages, f"{folder}/warc"), f"{folder}/index")
    captures = read_captures(find_entries(pages, directory))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
