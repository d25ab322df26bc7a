"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own so that it can
be read alone.  The index has one line per capture, sorted by the URL with
its host reversed (``com,example)/path``), which keeps a site's pages
together.  Its lines lie in compressed blocks, and a sparse directory beside
each index file holds the first key of each block.  A search halves the list
of files, the directory of one file and one block, and then reads just the
bytes of the record.

A page whose payload another page already has in full is written as a short
*revisit* record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import materialize, scratch_path, shuffle_partitions
from fleetstream.sources.tables import table_path

#: Payloads under this size are always written in full.
MIN_REVISIT_BYTES = 1000
#: Lines in a block of the index.
BLOCK_LINES = 1000
#: Added to the name of an index file for the directory of its blocks.
_DIRECTORY = ".blocks"
_END = b"\r\n"
_KEY = itemgetter("key")


def url_key(url: str | None) -> str:
    """The URL without scheme and with its host reversed; an unparsable URL is its own key and a missing one is empty."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return " ".join((url or "").split())
    if not host:
        return " ".join((url or "").split())
    return "".join(f"{host}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}".split())


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    target = "".join((url or "").split()) or f"urn:page:{page_id}"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date, "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    block = http + payload
    lines = "".join(f"{name}: {value}\r\n" for name, value in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + _END + block + _END + _END


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of one uncompressed record; the payload is checked against its digest."""
    head, _, rest = data.partition(_END + _END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(_END + _END)[2]
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != fields["WARC-Payload-Digest"].removeprefix("sha1:"):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, payload


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload a page with a larger id has too."""
    known = pages.select("page_id", F.sha1("payload").alias("digest")).where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    shared = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return known.join(shared, "digest").where("page_id < refers_to").distinct()


@dataclass(frozen=True)
class Archive:
    """Archive files in a shared folder, and the directory of their index."""

    folder: str
    directory: DataFrame

    @cached_property
    def _files(self) -> list[Row]:
        """The index files in order of their first line; there is one per range that the index was sorted in."""
        return self.directory.groupBy("file").agg(F.min("first").alias("first")).orderBy("first").collect()

    def captures(self, url: str) -> Iterator[tuple[dict[str, str], bytes]]:
        """The captures of one URL, read one by one.

        A lookup needs no Spark job, but for the list of index files, which is
        kept.  It searches that list, the directory of one file and one block;
        only a URL whose captures go on into further blocks needs those too.
        """
        key = url_key(url)
        for file in _may_hold(self._files, key, lambda row: row["first"]["key"]):
            for block in _may_hold(read_directory(self.folder, file["file"]), key, _KEY):
                lines = read_block(self.folder, file["file"], block["offset"], block["length"])
                found = lines[bisect_left(lines, key, key=_KEY) : bisect_right(lines, key, key=_KEY)]
                yield from map(parse_record, read_records(self.folder, found))

    def find(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """All captures of one URL."""
        return list(self.captures(url))


def _may_hold(parts: list, key: str, first_key: Callable[[Any], str]) -> list:
    """The sorted parts that can have lines of ``key``: those that begin with it, and the one before them."""
    return parts[max(bisect_left(parts, key, key=first_key) - 1, 0) : bisect_right(parts, key, key=first_key)]


def read_directory(folder: str, file: str) -> list[dict]:
    """The first key and the place of each block of an index file, in order."""
    system, path = _open(f"{folder}/{file}{_DIRECTORY}")
    with system.open_input_file(path) as source:
        return [json.loads(line) for line in zlib.decompress(source.read()).splitlines()]


def read_block(folder: str, file: str, offset: int, length: int) -> list[dict]:
    """The sorted lines of one index block."""
    system, path = _open(f"{folder}/{file}")
    with system.open_input_file(path) as source:
        return [json.loads(line) for line in zlib.decompress(source.read_at(length, offset)).decode().splitlines()]


def read_records(folder: str, lines: list[dict]) -> Iterator[bytes]:
    """The records that index lines name, by range reads in file order."""
    opened, source = "", None
    for line in sorted(lines, key=lambda x: (x["file"], x["offset"])):
        if line["file"] != opened:
            if source:
                source.close()
            system, path = _open(f"{folder}/{line['file']}")
            opened, source = line["file"], system.open_input_file(path)
        yield zlib.decompress(source.read_at(line["length"], line["offset"]), wbits=31)
    if source:
        source.close()


def write_archive(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> Archive:
    """Write ``page_id, url, html`` as records below ``folder``, and index them.

    Each task writes a file under a new name and returns its index lines,
    so a task that runs twice leaves a file that no line names.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    revisits = find_revisits(pages).withColumnRenamed("page_id", "id").withColumnRenamed("digest", "of")
    digest = pages.withColumn("digest", F.sha1("payload"))
    planned = digest.join(revisits, (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("of")), "left").drop("id", "of")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        system, path = _open(f"{folder}/{name}")
        system.create_dir(path.rpartition("/")[0])
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                lines = []
                for page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                    packer = zlib.compressobj(4, wbits=31)
                    data = packer.compress(_record(*page, date)) + packer.flush()
                    out.write(data)
                    lines.append((url_key(page[1]), page[0], name, offset, len(data)))
                    offset += len(data)
                yield pa.record_batch([pa.array(x) for x in zip(*lines, strict=True)] if lines else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())], ["key", "page_id", "file", "offset", "length"])

    lines = materialize(planned.mapInArrow(write, "key string, page_id bigint, file string, offset bigint, length bigint"), "captures")
    return Archive(folder, index_captures(lines, folder))


def index_captures(lines: DataFrame, folder: str) -> DataFrame:
    """Write sorted index lines in compressed blocks; return the directory, one row per block.

    ``first`` has all that the first line is sorted by, since a URL with many
    captures can begin several blocks, in several files.
    """
    order = ["key", "page_id", "file", "offset"]
    ranges = lines.repartitionByRange(shuffle_partitions(lines.sparkSession), *order).sortWithinPartitions(*order)
    first = pa.struct([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64())])
    schema = pa.schema([("first", first), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, offset, waiting, directory = f"index-{uuid.uuid4().hex}.gz", 0, [], []
        system, path = _open(f"{folder}/{name}")
        with system.open_output_stream(path, compression=None) as out:

            def block(rows: list[dict]) -> pa.RecordBatch:
                nonlocal offset
                data = zlib.compress("\n".join(map(json.dumps, rows)).encode())
                out.write(data)
                directory.append({"key": rows[0]["key"], "offset": offset, "length": len(data)})
                offset += len(data)
                return pa.RecordBatch.from_pylist([{"first": {c: rows[0][c] for c in order}, "file": name, "offset": offset - len(data), "length": len(data)}], schema)

            for batch in batches:
                waiting += batch.to_pylist()
                while len(waiting) >= BLOCK_LINES:
                    yield block(waiting[:BLOCK_LINES])
                    waiting = waiting[BLOCK_LINES:]
            if waiting:
                yield block(waiting)
        with system.open_output_stream(path + _DIRECTORY, compression=None) as out:
            out.write(zlib.compress("\n".join(map(json.dumps, directory)).encode()))

    return materialize(ranges.mapInArrow(write, "first struct<key: string, page_id: bigint, file: string, offset: bigint>, file string, offset bigint, length bigint"), "directory")


def read_archive(archive: Archive) -> DataFrame:
    """Every capture, read back from the archive through its index.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for revisits, which store none.
    """
    folder = archive.folder

    def number(identifier: str | None) -> int | None:
        return int(identifier[len("<urn:page:") : -1]) if identifier and not identifier.endswith(":None>") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                rows = []
                for data in read_records(folder, read_block(folder, block["file"], block["offset"], block["length"])):
                    fields, _ = parse_record(data)
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((number(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To"))))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    blocks = archive.directory.repartition(shuffle_partitions(archive.directory.sparkSession), "file", "offset")
    return blocks.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder and read it back."""
    return read_archive(write_archive(spark.read.parquet(table_path(data_dir, "pages")), scratch_path(spark, "archive")))
