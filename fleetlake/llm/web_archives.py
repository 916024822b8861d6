"""Writes pages as WARC archives and reads such archives back.

Every record is a gzip member of its own, so that an archive can be read from
any record on. The reader goes through an archive once: it inflates piece by
piece, takes as many bytes as Content-Length says, and checks each payload's
digest. A page whose payload another page already has becomes a revisit record,
which names that page and holds no payload.

Archives are files in a folder that all executors share. Each task writes under
names of its own and reports them; only reported archives are read, so that
those of a lost or repeated task do no harm.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from urllib.parse import quote, unquote

from fleetlake.sources import storage

#: An archive is closed once it has so many bytes.
ARCHIVE_BYTES = 64 << 20
#: Shorter payloads are always stored.
LEAST_SHARED = 100
PIECE = 1 << 16

RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
_PAGE = "urn:page:"


class BrokenArchive(ValueError):
    """A record that doesn't follow the format or doesn't match its digest."""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or with a revisit record if ``refers_to`` is given."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{_PAGE}{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="/:?#[]@!$&'()*+,;=~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_PAGE}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


class _Inflated:
    """The bytes of one gzip member after another."""

    def __init__(self, source):
        self.source, self.left, self.ready, self.member = source, b"", bytearray(), None

    def next_member(self) -> bool:
        if self.member is not None and (self.ready or not self.member.eof):
            raise BrokenArchive("bytes after the end of a record")
        self.left = self.left or self.source.read(PIECE)
        self.member = zlib.decompressobj(31)
        return bool(self.left)

    def more(self) -> bool:
        """Inflates another piece; False at the member's end."""
        while not self.member.eof:
            data = self.left or self.source.read(PIECE)
            if not data:
                raise BrokenArchive("the archive ends inside a record")
            try:
                out = self.member.decompress(data, PIECE)
            except zlib.error as error:
                raise BrokenArchive(str(error)) from error
            self.left = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if out:
                self.ready += out
                return True
        return False

    def head(self) -> list[str]:
        """Lines up to an empty one."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise BrokenArchive("a record without an end of its header")
        lines = bytes(self.ready[:end]).decode("utf-8").split("\r\n")
        del self.ready[:end + 4]
        return lines

    def take(self, count: int) -> Iterator[bytes]:
        """Exactly ``count`` bytes, piece by piece."""
        while count:
            if not self.ready and not self.more():
                raise BrokenArchive("a record shorter than its Content-Length")
            piece = bytes(self.ready[:count])
            del self.ready[:count]
            count -= len(piece)
            yield piece


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_archive(source) -> Iterator[tuple[dict, bytes]]:
    """Every record of an open archive and its payload, in file order; raises BrokenArchive at the first fault."""
    data = _Inflated(source)
    while data.next_member():
        lines = data.head()
        if not lines[0].startswith("WARC/"):
            raise BrokenArchive("not a WARC record")
        fields = _fields(lines)
        length, http, digest, payload = int(fields["content-length"]), None, hashlib.sha256(), bytearray()
        body = bytearray()
        for piece in data.take(length):
            if http is None:
                body += piece
                if (end := body.find(b"\r\n\r\n")) < 0:
                    continue
                http, piece = _fields(bytes(body[:end]).decode("utf-8").split("\r\n")), bytes(body[end + 4:])
            digest.update(piece)
            payload += piece
        if b"".join(data.take(4)) != b"\r\n\r\n":
            raise BrokenArchive("a record without its end mark")
        while data.more():
            pass
        told = fields["warc-payload-digest"].removeprefix("sha256:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and digest.hexdigest() != told:
            raise BrokenArchive(f"the digest of {fields['warc-record-id']} doesn't match")
        number = lambda key: int(x) if (x := fields.get(key, "").strip("<>").removeprefix(_PAGE)) else None
        url = fields.get("warc-target-uri")
        yield {"page_id": number("warc-record-id"), "url": None if url is None else unquote(url),
               "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
               "payload_bytes": int((http or {}).get("content-length", len(payload))), "payload_digest": told}, bytes(payload)


def _writer(folder: str, date: str, archive_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, size, names = None, 0, []
        try:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    if out is None or size >= archive_bytes:
                        if out is not None:
                            out.close()
                        names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                        out, size = files.open_output_stream(f"{base}/{names[-1]}", compression=None), 0
                    size += out.write(record(page_id.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py(), date))
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["path"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html) and returns the archives' paths.

    ``date`` is the records' WARC-Date. A null html is an empty payload. Among
    equal payloads of at least 100 bytes, the smallest page_id is stored and the
    others revisit it. Rows without an id revisit it too, and are stored when no
    equal payload has an id.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    known = rows.where(F.octet_length("html") >= LEAST_SHARED).select("page_id", F.sha2("html", 256).alias("digest"))
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    first = storage.stored(first.select("digest", "refers_to"), "payloads")
    digest = F.when(F.octet_length("html") >= LEAST_SHARED, F.sha2("html", 256))
    linked = rows.withColumn("digest", digest).join(first, "digest", "left")
    linked = linked.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")))
    return storage.stored(linked.mapInArrow(_writer(folder, date, archive_bytes), "path string"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in the column ``path``, with its payload unless that isn't wanted."""
    schema = StructType.fromDDL(RECORD + ", payload binary" * payloads)
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as source:
                    rows, size = [], 0
                    for found, payload in read_archive(source):
                        rows.append(found | {"payload": payload} if payloads else found)
                        size += len(payload) * payloads + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, fields)

    return archives.repartition("path").mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives all pages in the shared folder and returns what the archives say about each."""
    folder = storage.scratch_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, date), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
