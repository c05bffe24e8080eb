"""Dump files cut into page records, whatever splits they are read in."""

from __future__ import annotations

import re

import pytest

from linkrank.sources.dumps import scan_tagged_records

# A made-up dump: CRLF lines, a start tag with an id, comments between pages, two starts before one end, and a last page that breaks off.
PAGES = [f"<page>\r\n  <title>Page {i}</title>\r\n  <text>{'é' * (i * 7 % 50)} [[Page {i + 1}]]</text>\r\n</page>" for i in range(60)]
DUMP = ("<mediawiki>\n<siteinfo/>\n</page>\n" + "\n".join(PAGES[:20]) + '\n<page id="7"><title>No record</title></page>\n<!-- a comment -->'
        + "".join(PAGES[20:59]) + f"<page><title>Never ended</title>\n{PAGES[59]}<page>\n<title>Broken off</title>\n<text>abc")


def expected(text: str) -> list[str]:
    """Every start tag up to the first end tag after it, unless another start comes first."""
    parts = text.split("<page>")[1:]
    return [f"<page>{p.split('</page>')[0]}</page>" for p in parts if "</page>" in p]


@pytest.fixture(scope="module")
def dump_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dumps")
    (folder / "a.xml").write_bytes(DUMP.encode())
    (folder / "b.xml").write_bytes(PAGES[3].encode())
    (folder / "empty.xml").write_bytes(b"")
    return str(folder)


@pytest.mark.parametrize("split_bytes", [64, 100, 777, 4096, 1 << 20])
def test_records_do_not_depend_on_splits(spark, dump_folder, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        rows = scan_tagged_records(spark, dump_folder)
        assert split_bytes > 1000 or rows.select("xml").rdd.getNumPartitions() > 1
        found = sorted((r.file_name, r.record_no, r.xml) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    records = expected(DUMP)
    assert PAGES[:59] == [r for r in records if re.search("<title>Page (?!59)", r)] and len(records) == 60
    assert found == [("a.xml", i, r) for i, r in enumerate(records, 1)] + [("b.xml", 1, PAGES[3])]


def test_other_tags(spark, tmp_path):
    (tmp_path / "x.txt").write_text("<doc>1</doc> <doc>2</doc><doc>3")
    rows = scan_tagged_records(spark, str(tmp_path), "<doc>", "</doc>").orderBy("record_no").collect()
    assert [(r.record_no, r.xml) for r in rows] == [(1, "<doc>1</doc>"), (2, "<doc>2</doc>")]
