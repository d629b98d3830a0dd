"""Writes web pages to WARC archives and reads selected records back through an index.

Writing yields the index: for every record its archive, offset, length, URL and
digest.  Reading starts from the index, so any selection of records costs only
their own bytes: ranges are sorted by offset, and those that lie close together
are read in one go.  Records are gzip members of their own, as the format wants.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads under this many bytes are always stored in full.
MIN_REVISIT_BYTES = 1000
#: Records at most this far apart are read together, up to READ_BYTES at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

INDEX = "page_id long, archive string, offset long, length long, url string, payload_digest string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
END = b"\r\n"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, a local path or a URI, and the path within it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One WARC record: the full response, or a revisit that names the response with the same payload."""
    payload = (html or "").encode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
           b"Content-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in fields.items() if v is not None)]
    return END.join(lines) + END + END + block + END + END


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {k.decode().lower(): v.strip().decode() for k, _, v in (line.partition(b":") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """The values of RECORD for one compressed record."""
    head, _, rest = gzip.decompress(data).partition(END + END)
    fields = _fields(head.split(END)[1:])
    http, _, payload = rest[:int(fields["content-length"])].partition(END + END)
    page, refers_to = (int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
                       for name in ("warc-record-id", "warc-refers-to"))
    if fields["warc-type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(_fields(http.split(END)[1:])["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    return page, size, digest, fields["warc-type"], refers_to, payload


def revisited(pages: DataFrame) -> DataFrame:
    """``pages`` with payload_digest and, where another page keeps the same payload, refers_to.

    Of pages with equal payloads of MIN_REVISIT_BYTES or more, the one with
    the largest id keeps it.  Pages without an id, and copies of the keeping
    page's own row, are stored in full.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html").withColumn("payload_digest", F.sha1(html.cast("binary")))
    keepers = (pages.filter(F.octet_length(html) >= MIN_REVISIT_BYTES).groupBy("payload_digest")
               .agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("least")).filter("least < keeper")
               .select("payload_digest", "keeper"))
    return (pages.join(keepers.hint("shuffle_hash"), "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("keeper"), F.col("keeper"))))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to archives under ``folder``; gives their INDEX rows.

    ``folder`` must be one that every executor can write to.  Each task writes
    an archive of its own under a new name, so a task that runs again leaves at
    most an archive that no index names.  The result is lazy: store it before
    reading it twice.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        path = os.path.join(root, f"pages-{uuid.uuid4().hex}.warc.gz")
        offset = 0
        with system.open_output_stream(path, compression=None) as archive:
            for batch in batches:
                index = []
                for page_id, url, html, digest, refers_to in zip(*batch.columns):
                    data = gzip.compress(_record(page_id.as_py(), url.as_py(), html.as_py(), digest.as_py(),
                                                 refers_to.as_py(), date), compresslevel=4, mtime=0)
                    archive.write(data)
                    index.append((path, offset, len(data)))
                    offset += len(data)
                where = [pa.array(c, t) for c, t in zip(zip(*index) if index else [[]] * 3,
                                                        (pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *where, batch.column(1), batch.column(3)],
                                                 names=["page_id", "archive", "offset", "length", "url",
                                                        "payload_digest"])

    columns = ["page_id", "url", "html", "payload_digest", "refers_to"]
    return revisited(pages).select(F.col("page_id").cast("long"), *columns[1:]).mapInArrow(write, INDEX)


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) ranges in groups that are each read at once."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The RECORD rows of the records in ``index``, any selection of what ``write_archives`` gave.

    Archives are read in stretches of about READ_BYTES, so a large archive is
    shared by many tasks.  Their number follows the bytes to read, as the index
    itself is too small to tell.  Digests of full records are taken from the bytes
    read.  With ``payloads=False`` the payload column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(folder)
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            rows = batch.to_pydict()
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for path, offset, length in zip(rows["archive"], rows["offset"], rows["length"]):
                by_archive.setdefault(path, []).append((offset, length))
            for path, ranges in by_archive.items():
                with system.open_input_file(path) as archive:
                    for group in coalesced(sorted(ranges)):
                        first = group[0][0]
                        data = archive.read_at(sum(group[-1]) - first, first)
                        records = [parse_record(data[at - first:at - first + n]) for at, n in group]
                        if not payloads:
                            records = [(*record[:-1], None) for record in records]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*records), types)], names=names)

    stretch = F.floor(F.col("offset") / READ_BYTES)
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES) or 1
    return (index.select("archive", "offset", "length").repartition(tasks, "archive", stretch)
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD))
