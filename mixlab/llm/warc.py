"""Web pages as WARC archives, and the normaliser that makes any record of an archive readable by itself.

Crawlers often leave archives that are one gzip stream over the whole file, of which no part
can be read without all before it. The normaliser inflates such a stream once, in pieces,
and writes every record as a gzip member of its own, with a sidecar index of where each one
lies. Records whose payload an earlier record has already are written as revisits of it.

Files go through the file system of their address, so a shared folder of any kind serves.
Their names are new for every attempt of a task; only files that a finished task reports are
read, so a lost executor leaves at most a file that nobody uses.

Null pages are empty. Null ids come last when the response among equal payloads is chosen. Of
rows with the same id and payload one is the response. An empty table gives no archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlab.llm.batches import map_rows
from mixlab.llm.tables import stored
from mixlab.session import scratch_path

#: Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 32 << 20
PIECE = 1 << 20
#: A payload that more than one in this many records share is joined by broadcast; there can be no more of these.
COMMON = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
INDEX = "archive string, page_id long, offset long, length long"


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address) if "://" in address or address.startswith("file:") else (fs.LocalFileSystem(), address)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_lines(fields: dict[str, str]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def response(page_id: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """One response record. The page's id is part of the record's; white space in addresses is escaped."""
    http = b"HTTP/1.1 200 OK\r\n" + header_lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(payload)),
    }
    return b"WARC/1.1\r\n" + header_lines(fields) + b"\r\n" + http + payload + b"\r\n\r\n"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_fields(block: bytes) -> dict[str, str]:
    """Named fields below the first line of a header."""
    lines = block.decode("utf-8").split("\r\n")[1:]
    return {name: value.strip() for name, value in (line.split(":", 1) for line in lines if ":" in line)}


def split_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and content of each record of an uncompressed stream, one at a time."""
    while True:
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b""):
            lines.append(line)
        if lines:
            fields = read_fields(b"".join(lines))
            size = int(fields["Content-Length"])
            content = stream.read(size)
            if len(content) < size:
                raise ValueError(f"archive ends within {fields.get('WARC-Record-ID')}")
            yield fields, content
        elif line == b"":
            return


def as_revisit(fields: dict[str, str], content: bytes, first: int | None) -> tuple[dict[str, str], bytes]:
    """A response without its payload, as a revisit of the record of page ``first``."""
    http = content[: content.index(b"\r\n\r\n") + 4]
    changed = {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": record_id(first), "Content-Length": str(len(http))}
    return fields | changed, http


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """All pages as responses in archives that are one gzip stream each; where every record went, and its digest."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        files, _ = file_system(folder)
        out, name, size, place = None, "", 0, 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*batch):
                    if out is None or size >= archive_bytes:
                        if out:
                            out.close()
                        name, size, place = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = gzip.GzipFile(fileobj=Closing(files.open_output_stream(file_system(name)[1], compression=None)), mode="wb", compresslevel=1)
                    payload = (html or "").encode("utf-8", "surrogatepass")
                    out.write(response(page_id, url, payload, date))
                    rows.append((name, place, page_id, digest_of(payload)))
                    size, place = size + len(payload), place + 1
                yield rows
        finally:
            if out:
                out.close()

    make_folder(folder)
    named = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
    return stored(map_rows(named, step, "archive string, place long, page_id long, digest string"), "archived-records")


class Closing(io.RawIOBase):
    """An Arrow output stream that a gzip file closes with itself."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        return len(data)


def make_folder(folder: str) -> None:
    files, path = file_system(folder)
    files.create_dir(path, recursive=True)


def repeats(records: DataFrame) -> DataFrame:
    """The records whose payload another one has first: ``archive``, ``place`` and ``first``, the id of that one's page."""
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "archive", "place")
    groups = stored(records.groupBy("digest").agg(F.count("*").alias("n"), F.min(order).alias("first")).filter("n > 1"), "repeated-payloads")
    common = groups.filter(F.col("n") > records.count() // COMMON)
    rare = groups.join(F.broadcast(common.select("digest")), "digest", "left_anti")
    hot = records.join(F.broadcast(common), "digest")
    cold = records.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(rare, "digest")
    later = (F.col("archive") != F.col("first.archive")) | (F.col("place") != F.col("first.place"))
    return hot.union(cold).filter(later).select("archive", "place", F.col("first.page_id").alias("first"))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Every archive (``archive``, ``revisits``: array of place and first) with one gzip member per record, and its index.

    Each archive is one row and, apart from its list of revisits, is read and written in pieces. The
    index also lies beside each new archive, a line of JSON per record.
    """

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        for batch in batches:
            for archive, revisits in zip(*batch):
                first = {r["place"]: r["first"] for r in revisits or []}
                name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                source, path = file_system(archive)
                target, new_path = file_system(name)
                rows, offset = [], 0
                with source.open_input_stream(path, compression=None) as packed, target.open_output_stream(new_path, compression=None) as out:
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=packed), PIECE)
                    for place, (fields, content) in enumerate(split_records(stream)):
                        if place in first:
                            fields, content = as_revisit(fields, content, first[place])
                        packer = zlib.compressobj(wbits=31)
                        member = packer.compress(b"WARC/1.1\r\n" + header_lines(fields) + b"\r\n" + content + b"\r\n\r\n") + packer.flush()
                        out.write(member)
                        rows.append((name, page_of(fields["WARC-Record-ID"]), offset, len(member)))
                        offset += len(member)
                with target.open_output_stream(f"{new_path}.index") as index:
                    index.write("".join(json.dumps({"page_id": p, "offset": o, "length": n}) + "\n" for _, p, o, n in rows).encode())
                yield rows

    make_folder(folder)
    return stored(map_rows(archives.select("archive", "revisits"), step, INDEX, 1), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index lists, each read from its own place: what it holds and what it refers to.

    Fails where a payload does not have the digest that its record names.
    """

    def step(batches: Iterator[list[list]]) -> Iterator[list[tuple]]:
        opened, file = None, None
        for batch in batches:
            rows = []
            for archive, page_id, offset, length in zip(*batch):
                if archive != opened:
                    if file:
                        file.close()
                    files, path = file_system(archive)
                    opened, file = archive, files.open_input_file(path)
                file.seek(offset)
                fields, content = next(split_records(io.BytesIO(zlib.decompress(file.read(length), wbits=31))))
                http, payload = content.split(b"\r\n\r\n", 1)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and digest_of(payload) != digest:
                    raise ValueError(f"payload of page {page_id} in {archive} is damaged")
                refers_to = page_of(fields.get("WARC-Refers-To"))
                rows.append((page_id, int(read_fields(http)["Content-Length"]), digest, fields["WARC-Type"], refers_to))
            yield rows
        if file:
            file.close()

    return map_rows(index.select("archive", "page_id", "offset", "length"), step, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long", 256)


def archive_pages(pages: DataFrame, folder: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """All pages written as archives, normalised, and read back: one row per record. ``folder`` keeps the archives."""
    folder = folder or scratch_path(pages.sparkSession, "archives")
    records = write_archives(pages, os.path.join(folder, "streams"), archive_bytes=archive_bytes)
    revisits = repeats(records).groupBy("archive").agg(F.collect_list(F.struct("place", "first")).alias("revisits"))
    archives = stored(records.select("archive").distinct().join(revisits, "archive", "left"), "archives")
    # One archive is work enough for a task; by their few bytes here, Spark would put many into one.
    return read_records(normalise(archives.repartition(max(1, archives.count())), os.path.join(folder, "records")))
