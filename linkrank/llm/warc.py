"""WARC archives with an index that is written first and drives every read.

Writing packs each page into a gzip member of its own and keeps one index row
per record: file, offset, length, URL and payload digest.  A task writes one
new file; its index rows count only if the task succeeds, so files of lost or
repeated tasks are never read.

Reading starts from any selection of index rows.  They are sorted by file and
offset, neighbouring byte ranges are joined into one read, and each record is
parsed from its bytes.

Of pages with equal payloads of at least ``min_bytes``, the one with the
smallest id is stored in full.  The others become *revisit* records that
refer to it.

The folder must be one that every executor reaches: a shared mount, or a
store that pyarrow opens by URI (``hdfs://``, ``s3://``, ``gs://``).

Defined cases: a null page is an empty payload; a null URL leaves out the
record's target; repeated rows of the smallest id are all stored in full; a
page without id is a revisit if any page with an id has its payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import scratch_path
from linkrank.sources.staging import save_table
from linkrank.sources.tables import read_table

#: Unneeded bytes between two records that are read rather than skipped.
GAP_BYTES = 64 << 10
#: Bytes that one read joins at most; a longer record is read alone.
READ_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-page:"
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"


#: Compressed records that a task reads on average.
TASK_BYTES = 4 << 20


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit if ``refers_to`` is given."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block += b"" if revisit else payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", f"<{ID_PREFIX}{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]|")))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {k.lower(): v.strip() for k, v in pairs}


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def parse_record(data: bytes) -> dict:
    """Fields of ``RECORD``; raises if the payload doesn't match its digest."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and base32_sha1(payload) != digest:
        raise ValueError(f"record {fields['warc-record-id']}: the payload doesn't match its digest")
    url = fields.get("warc-target-uri")
    return {"page_id": _page_of(fields["warc-record-id"]), "url": url, "record_type": fields["warc-type"],
            "refers_to": _page_of(fields.get("warc-refers-to")), "digest": digest,
            "payload_bytes": int(_fields(http)["content-length"]), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) into new files of ``folder``; return the saved index."""
    rows = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
            .withColumn("sha1", F.unhex(F.sha1(F.col("html").cast("binary")))))
    firsts = (rows.where(F.octet_length("html") >= min_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("sha1", "first"))
    target = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        store, path = _open_folder(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None:
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    payload = row["html"].encode()
                    digest = base64.b32encode(row["sha1"]).decode()
                    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                    member = pack.compress(record_bytes(row["page_id"], row["url"], payload, digest, row["refers_to"], date)) + pack.flush()
                    out.write(member)
                    index.append({"page_id": row["page_id"], "url": row["url"], "digest": digest,
                                  "record_type": "response" if row["refers_to"] is None else "revisit",
                                  "file": name, "offset": at, "length": len(member)})
                    at += len(member)
                if index:
                    yield pa.RecordBatch.from_pylist(index, INDEX_ARROW)
        finally:
            if out is not None:
                out.close()

    written = (rows.join(firsts, "sha1", "left").select("page_id", "url", "html", "sha1", target.alias("refers_to"))
               .mapInArrow(of_partition, INDEX))
    return save_table(written, "warc_index")


INDEX_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string()),
                         ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                          ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def joined_ranges(ranges: list[tuple[int, int]], gap: int = GAP_BYTES, most: int = READ_BYTES) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Start, end and members of the reads that cover sorted ``(offset, length)`` ranges."""
    start = end = 0
    members: list[tuple[int, int]] = []
    for offset, length in ranges:
        if members and (offset - end > gap or offset + length - start > most):
            yield start, end, members
            members = []
        if not members:
            start = end = offset
        end = max(end, offset + length)
        members.append((offset, length))
    if members:
        yield start, end, members


def read_records(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of ``selected`` index rows, read from ``folder`` by byte range."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            wanted: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                wanted.setdefault(name, []).append((offset, length))
            for name, ranges in wanted.items():
                with store.open_input_file(f"{path}/{name}") as source:
                    for start, end, members in joined_ranges(ranges):
                        data = source.read_at(end - start, start)
                        found = [parse_record(zlib.decompress(data[o - start:o - start + n], 31)) for o, n in members]
                        if not with_payload:
                            found = [r | {"payload": None} for r in found]
                        yield pa.RecordBatch.from_pylist(found, RECORD_ARROW)

    # Tasks are dealt stretches of the archives, as many as the records' bytes need: the index says little of the work.
    ranges = selected.select("file", "offset", "length")
    tasks = -(-(ranges.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    return (ranges.repartition(tasks, "file", F.floor(F.col("offset") / TASK_BYTES)).sortWithinPartitions("file", "offset")
            .mapInArrow(of_partition, RECORD))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every record back: size, digest, type and reference."""
    folder = scratch_path(spark, "warc")
    index = write_archives(read_table(spark, root, "pages"), folder)
    return (read_records(index, folder, with_payload=False)
            .select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"))
