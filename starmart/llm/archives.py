"""Web archives with one compressed frame per record and a shared dictionary.

A Zstandard dictionary is built from a sample of the records to be archived.
Every archive file starts with it in a skippable frame, so a file can be read
on its own, and every record is compressed by itself, so one record can be
read without the others.

Files are written and read with :mod:`pyarrow.fs`, which knows local and
mounted folders and common object stores.  A file gets a name of its own in
each attempt of a task, and only the files of tasks that ended well are in the
returned list; a retried task therefore neither doubles nor loses records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_path
from .store import stored

#: First bytes of a skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: How much of a page serves to build the dictionary.
SAMPLE_CHARS = 1 << 15
_READ_BYTES = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    """The page that a record id names; a page without an id is ``none``."""
    number = record_id and record_id.removeprefix("<urn:page:")[:-1]
    return int(number) if number and number != "none" else None


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record: a response with its payload, or a revisit that
    names the record with the same payload and keeps only the HTTP head."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The facts of a record; payload_bytes and payload_digest are those of
    the full payload also where a revisit leaves it out."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": _page_id(fields.get("WARC-Refers-To")),
            "url": fields.get("WARC-Target-URI"), "payload": payload if fields["WARC-Type"] == "response" else None}


def build_dictionary(records: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary from sample records; too few or too uniform samples to
    train on serve as they are, and no samples give an empty dictionary."""
    if not records:
        return b""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def _open(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a URI; Spark's name for S3 is understood."""
    return pa.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of one archive file, read in small parts.  A file that was
    cut within a record raises an error."""
    files, path = _open(uri)
    # The frames are read here; by the ending of its name the file would be
    # decompressed as a whole.
    with files.open_input_stream(path, compression=None) as stream:
        magic, size = struct.unpack("<II", stream.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{uri} does not start with a dictionary")
        dictionary = stream.read(size)
        context = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frame, parts, begun = context.decompressobj(), [], False
        while data := stream.read(_READ_BYTES):
            while data:
                parts.append(frame.decompress(data))
                data, begun = b"", True
                if frame.eof:
                    yield b"".join(parts)
                    data, frame, parts, begun = frame.unused_data, context.decompressobj(), [], False
        if begun:
            raise ValueError(f"{uri} ends within a record")


def _digest() -> Column:
    return F.sha1(F.coalesce("html", F.lit("")).cast("binary"))


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """(repeat_id, repeat_digest, refers_to), once for every page and payload
    that also belongs to a page with a larger id; refers_to is the largest.  A
    null id is smaller than all others."""
    digests = stored(pages.select("page_id", _digest().alias("digest")).distinct(), "digests")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    return (digests.join(last, "digest").where("page_id < refers_to or page_id is null and refers_to is not null")
            .select(F.col("page_id").alias("repeat_id"), F.col("digest").alias("repeat_digest"), "refers_to"))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 28, sample_rows: int = 400) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``.

    Of pages with equal payloads the one with the largest id is a response
    and the others revisit it.  Rows that share a page_id are told apart by
    their payloads, and every row gives one record; a page without an id counts
    as the smallest.  A null html is an empty payload; a null url is left out.
    Files hold about ``file_bytes`` of compressed records.  About
    ``sample_rows`` records, picked by a hash of their id, make the dictionary,
    each with its first ``SAMPLE_CHARS`` characters.
    Returns the files as (file, records).
    """
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    share = min(1.0, sample_rows / max(pages.count(), 1))
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(2 * sample_rows)
    dictionary = build_dictionary([format_record(row.page_id, row.url, (row.html or "").encode(), None, date)
                                   for row in sample.withColumn("html", F.left("html", F.lit(SAMPLE_CHARS))).collect()])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=data)
        stream, name, size, written = None, None, 0, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column for column in batch.columns)):
                if stream is None or size >= file_bytes:
                    if stream:
                        stream.close()
                    name = join_path(folder, f"{uuid.uuid4().hex}.warc.zst")
                    where, path = _open(name)
                    stream, size = where.open_output_stream(path, compression=None), 0
                    stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    written.append([name, 0])
                frame = compressor.compress(format_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                                          refers_to.as_py(), date))
                stream.write(frame)
                size += len(frame)
                written[-1][1] += 1
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"file": [name for name, _ in written],
                                              "records": pa.array([n for _, n in written], pa.int64())})

    # By page as well as payload: a payload that many pages share stays spread.
    rows = pages.join(repeated_payloads(pages), F.col("page_id").eqNullSafe(F.col("repeat_id"))
                      & (_digest() == F.col("repeat_digest")), "left")
    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "file string, records long"),
                  "archive-files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``files.file``, one row each: page_id,
    payload_bytes, payload_digest, record_type, refers_to, url and payload
    (null for revisits, and everywhere without ``with_payload``)."""
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary()}

    def rows(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: pa.array([row[name] for row in found], kind)
                                           for name, kind in kinds.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, size = [], 0
                for record in read_archive(name):
                    found.append(parse_record(record))
                    if not with_payload:
                        found[-1]["payload"] = None
                    size += 500 + len(found[-1]["payload"] or b"")
                    if size > 1 << 22:
                        yield rows(found)
                        found, size = [], 0
                if found:
                    yield rows(found)

    # A number of partitions of its own: by the size of the names alone, all
    # files would be read by one task.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, payload binary")
