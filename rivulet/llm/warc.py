"""WARC archives: written by all tasks at once, and read back in byte ranges.

Each record is a gzip member of its own, as the format recommends, so a large
archive can be split. A task scans its range for the bytes that start a gzip member, takes one for real
if it decodes to a WARC header, and owns the records that start in its range, also
where they end beyond it. Files are opened through pyarrow, which reaches shared
folders, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.storage import full_path, limit_batches, own_folder
from rivulet.sources.tables import read_table

#: Equal payloads of this many bytes are stored once; shorter ones cost less than a reference.
LEAST_SHARED = 1000
RANGE_BYTES, READ_BYTES, ROWS = 32 << 20, 1 << 20, 500
_MAGIC, _VERSION, _ID = b"\x1f\x8b\x08", b"WARC/1.", "urn:page:"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One compressed record; a revisit has headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http + payload if refers_to is None else http
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(_VERSION + b"1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str):
    """Write a task's pages to a new file, which gets its final name when complete; a task that is run again leaves no half file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = fs.FileSystem.from_uri(folder)
        name = f"{path}/{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{name}.part", compression=None) as out:
            for batch in batches:
                for page_id, url, html, digest, first in zip(batch["page_id"], batch["url"], batch["html"], batch["digest"], batch["first"]):
                    number = None if pd.isna(page_id) else int(page_id)
                    out.write(_record(number, url, (html or "").encode(), digest, None if pd.isna(first) or number == first else int(first)))
            size = out.tell()
        files.move(f"{name}.part", name)
        yield pd.DataFrame({"file": [f"{folder}/{name.rsplit('/', 1)[1]}"], "size": [size]})

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` under ``folder``; returns ``(file, size)`` of each archive.

    The payload is the page in UTF-8, empty for null. Of equal payloads of at least 1000 bytes only the one with the
    largest ``page_id`` is stored, and the others refer to it. Only files in the result belong to the archive.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = shared.where("copies > 1").drop("copies")
    return rows.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", "first").mapInPandas(_write(folder), "file string, size long")


class _Window:
    """Bytes of a file from a moving start, read as far as they are needed."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, count: int) -> None:
        self.data, self.start = self.data[count:], self.start + count


def _member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at ``at`` and the member's length, or None if there is none."""
    unpacker, parts, fed, checked = zlib.decompressobj(31), [], at, False
    while not unpacker.eof:
        if fed == len(window.data) and not window.more():
            return None
        end = len(window.data) if checked else min(len(window.data), fed + 256)
        try:
            parts.append(unpacker.decompress(window.data[fed:end]))
        except zlib.error:
            return None
        fed = end
        if not checked and sum(map(len, parts)) >= len(_VERSION):
            if not b"".join(parts).startswith(_VERSION):
                return None
            checked = True
    return (b"".join(parts), fed - len(unpacker.unused_data) - at) if checked else None


def records(file, start: int, end: int) -> Iterator[bytes]:
    """The WARC records of an open archive whose members start in ``start`` to ``end``."""
    window, at = _Window(file, start), 0
    while True:
        found = window.data.find(_MAGIC, at)
        if found < 0:
            window.drop(max(0, len(window.data) - len(_MAGIC) + 1))
            at = 0
            if window.start >= end or not window.more():
                return
            continue
        if window.start + found >= end:
            return
        record = _member(window, found)
        if record:
            yield record[0]
        at = found + (record[1] if record else 1)
        if at > READ_BYTES:
            window.drop(at)
            at = 0


def parse_record(record: bytes) -> tuple:
    """Page, payload size and digest, type, page referred to and URL. What a response holds is measured, not believed."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(_ID)).lstrip("-").isdigit() else None
    if fields["WARC-Type"] == "response":
        payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size, digest = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To"), fields["WARC-Target-URI"]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _RECORD.split(", ")]
    for batch in batches:
        for name, start, end in zip(batch["file"], batch["start"], batch["end"]):
            files, path = fs.FileSystem.from_uri(name)
            rows = []
            with files.open_input_file(path) as file:
                for record in records(file, start, end):
                    rows.append(parse_record(record))
                    if len(rows) == ROWS:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A row per record of the archives ``(file, size)``, read in ranges of ``range_bytes`` by as many tasks."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("file", starts.alias("start")).withColumn("end", F.col("start") + range_bytes)
    # The number is given, as Spark would put the few bytes of many ranges into one task.
    return ranges.repartition(max(1, ranges.count()), "file", "start").mapInPandas(_read, _RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in shared storage and return what the archives hold, a row per page.

    Repeated rows have a record each; those that repeat the stored page are responses too. Rows
    with a null id are archived without one. No rows give no rows; further columns are ignored.
    """
    spark = pages.sparkSession
    limit_batches(spark)
    folder = full_path(spark, own_folder(spark, "archives"))
    files = [tuple(row) for row in write_archives(pages, folder).collect()]  # a name per task
    return read_archives(spark.createDataFrame(files, "file string, size long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages through WARC archives and back, each payload stored once."""
    return archive_pages(read_table(spark, folder, "pages"))
