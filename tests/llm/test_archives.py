"""Web archives: exact round trips, also of payloads that look like records."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from encore.llm.web_archives import archived_pages, read_archives, write_archives

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_round_trip(spark, scratch):
    # Invented payloads, some of them made to look like archive records.
    pages = [
        (1, "http://a/", "x" * 200), (2, None, "a\r\n\r\n" + RECORD * 2 + "tail"), (3, "u\r\n\r\nWARC/1.1\r\n", "x" * 200),
        (4, "v", "\r\n\r\n" + RECORD + "WARC/1.1\r\n"), (5, "v", None), (None, "v", "x" * 200), (6, "w", "\r\n\r\n" + RECORD[:-4]),
        (7, "w", "é" * 300), (8, "w", "short"), (9, "w", "short"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    write_archives(table, f"{scratch}/archives")
    want = []
    for i, _, html in pages:
        raw = (html or "").encode()
        revisit = html == "x" * 200 and i != 1
        want.append((i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None))
    assert sorted(map(tuple, archived_pages(spark, f"{scratch}/archives").collect()), key=str) == sorted(want, key=str)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archives")
    assert read_archives(spark, f"{scratch}/archives").count() == 0


def test_line_ends_at_any_place_of_the_read_buffer(spark, scratch):
    # Made-up archives; each has the line ends between its first two records one byte further past 64 KB.
    def record(payload: bytes) -> bytes:
        head = b"WARC/1.1\r\nWARC-Target-URI: http://a/WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return head + payload + b"\r\n\r\n"

    first = 65536 - len(record(b"")) - 20
    for i in range(40):
        data = record(b"x" * (first + i) + b"\r\n" * 4) + record(b"") + record(b"last")
        Path(scratch, f"{i}.gz").write_bytes(gzip.compress(data))
    sizes = [len(r.payload) for r in read_archives(spark, scratch).collect()]
    assert sorted(sizes) == [0] * 40 + [4] * 40 + [first + i + 8 for i in range(40)]


@pytest.mark.parametrize(
    "damaged",
    [RECORD + RECORD.replace(": 3", ": 2") + RECORD, RECORD.replace("Content-Length", "Length") + RECORD, RECORD + RECORD[:-5]],
)
def test_damaged_archive_is_an_error(spark, scratch, damaged):
    # Made-up archives, deliberately damaged: a wrong length, no length, a payload cut short.
    Path(scratch, "0.gz").write_bytes(gzip.compress(damaged.encode()))
    with pytest.raises(Exception, match="can't be read past its record at byte"):
        read_archives(spark, scratch).collect()
