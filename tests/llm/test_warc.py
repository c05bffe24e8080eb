"""Round trips through archives that the tests write."""

from __future__ import annotations

import gzip

from linkrank.llm import warc
from linkrank.session import scratch_path

COLUMNS = "page_id long, url string, html string, file string"


def test_round_trip(spark):
    rows = [(3, "https://a/é b\r\nX: y", "<p>é\r\n\r\n</p>", "f"), (1, "u", "same", "f"), (2, None, "same", "f"), (None, "n", "same", "f"),
            (4, "u", None, "f"), (5, "u", "", "f"), (1, "u", "same", "f"), (9, "big", "x" * 3_000_000, "f")]
    folder = scratch_path(spark, "warc_test")
    index = warc.write_archives(spark.createDataFrame(rows, COLUMNS), folder)
    found = sorted(warc.read_records(index, folder).collect(), key=lambda r: (r.page_id is None, r.page_id or 0))
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (1, "response", None), (1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "response", None),
        (5, "revisit", 4), (9, "response", None), (None, "revisit", 1)]
    assert all(r.payload is None or bytes(r.payload) == dict((i, h or "") for i, _, h, _ in rows)[r.page_id].encode() for r in found)
    assert all(r.digest == warc.base32_sha1(b"same") and r.payload_bytes == 4 for r in found if r.page_id in (1, 2, None))
    few = warc.read_records(index.where("url = 'big'"), folder).collect()
    assert len(few) == 1 and few[0].payload_bytes == 3_000_000


def test_small_payloads_are_never_revisits(spark):
    folder = scratch_path(spark, "warc_test")
    rows = [(1, "u", "ab", "f"), (2, "u", "ab", "f"), (3, "u", "abc", "f"), (4, "u", "abc", "f")]
    index = warc.write_archives(spark.createDataFrame(rows, COLUMNS), folder, min_bytes=3)
    assert {r.page_id: r.record_type for r in index.collect()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    empty = warc.write_archives(spark.createDataFrame([], COLUMNS), folder)
    assert warc.read_records(empty, folder).count() == 0


def test_files_are_plain_gzip_members():
    record = warc.record_bytes(7, "https://a/", b"hello", warc.base32_sha1(b"hello"), None, "2026-01-01T00:00:00Z")
    both = gzip.decompress(gzip.compress(record) + gzip.compress(record))
    assert both == record * 2 and warc.parse_record(record)["payload"] == b"hello"


def test_neighbouring_ranges_are_joined():
    ranges = [(0, 10), (10, 10), (25, 5), (100, 5), (105, 50)]
    assert [(a, b, len(m)) for a, b, m in warc.joined_ranges(ranges, gap=5, most=40)] == [(0, 30, 3), (100, 105, 1), (105, 155, 1)]
