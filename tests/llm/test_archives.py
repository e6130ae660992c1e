"""Archives: exact round trip, revisits, and files that can be read alone."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections import Counter

import pytest
import zstandard

from starmart.llm.archives import read_archive, read_archives, write_archives


def test_round_trip(spark, scratch):
    rows = [(i, f"http://example.org/{i}?q=é\r\nX: y", f"<p>Page {i % 37} text é</p>" * (i % 5 + 1)) for i in range(400)]
    rows += [(900, None, None), (901, "http://example.org/", ""), (902, "u", "x\r\n\r\ny" * 60_000)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, refers_to string")
    files = write_archives(pages, scratch + "/archives", file_bytes=4000)
    assert files.count() > 2
    got = {r.page_id: r for r in read_archives(files).collect()}
    assert set(got) == {r[0] for r in rows}
    last = {html or "": i for i, _, html in rows}
    for i, _, html in rows:
        payload, row = (html or "").encode(), got[i]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[html or ""] == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", last[html or ""], None)
    one = list(read_archive(files.first().file))
    assert len(one) == files.first().records and one[0].startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_pages_that_share_an_id_or_have_none(spark, scratch):
    rows = [(1, "x"), (1, "y"), (2, "x"), (3, "z"), (3, "z"), (3, "z"), (4, "z"), (None, "x"), (None, "n"), (5, "e"), (5, "e")]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id long, url string, html string")
    got = read_archives(write_archives(pages, scratch + "/shared")).collect()
    found = Counter((r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in got)
    assert found == Counter([(1, 2, None), (1, None, "y"), (2, None, "x"), (3, 4, None), (3, 4, None), (3, 4, None),
                             (4, None, "z"), (None, 2, None), (None, None, "n"), (5, None, "e"), (5, None, "e")])


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, scratch + "/none")).count() == 0


def test_raw_bytes_hold_the_dictionary_and_records_that_are_read_alone(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"<p>Page {i} of a long series of pages</p>" * 9) for i in range(50)],
                                  "page_id long, url string, html string")
    file = write_archives(pages.coalesce(1), scratch + "/raw").first()
    path = file.file.removeprefix("file:")
    data = open(path, "rb").read()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    # Skip to the fourth record by its offset and decode nothing else.
    offsets = [8 + size]
    while offsets[-1] < len(data):
        frame = reader.decompressobj()
        frame.decompress(data[offsets[-1]:])
        offsets.append(len(data) - len(frame.unused_data))
    assert len(offsets) == file.records + 1 == 51
    record = reader.decompress(data[offsets[3]:offsets[4]])
    assert record == list(read_archive(file.file))[3] and record.startswith(b"WARC/1.1\r\n")
    for cut in (offsets[-2] + 1, offsets[-2] + 5, len(data) - 1):
        with open(scratch + "/cut.warc.zst", "wb") as copy:
            copy.write(data[:cut])
        with pytest.raises(ValueError, match="ends within a record"):
            list(read_archive(scratch + "/cut.warc.zst"))


def test_unknown_storage_fails_before_any_work(spark):
    with pytest.raises(ValueError):
        write_archives(spark.range(1), "nowhere://bucket/archives")
