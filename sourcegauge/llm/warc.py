"""WARC archives: writing records, splitting archives into single-record gzip members, reading by offset.

Some crawlers compress a whole archive as one gzip stream, which can only be read
from its start. ``normalise`` inflates such a stream once and writes every record
as a gzip member of its own, with a side file that lists each record's offset and
length. ``read_records`` then fetches any record on its own, so reading splits
over as many tasks as wanted.

Archives live in a folder that all executors reach, named by any address that
``pyarrow.fs`` opens (a mounted path, HDFS, S3, ...).
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.session import materialise

ship_by_value(__name__)

PIECE = 1 << 20
GZIP = 31  # zlib's window setting for the gzip format
LEVEL = 3
ARCHIVE_BYTES = 256 << 20
INDEX_SCHEMA = "archive string, record_id string, offset bigint, length bigint"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address if "://" in address else "file://" + address.removeprefix("file:"))


def _header(value: object) -> str:
    """``value`` as header text: control characters would end the line, so they are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One uncompressed record of an HTTP exchange.

    With ``refers_to`` it is a revisit: it keeps the HTTP header, which tells the
    payload's length, and leaves the payload to the record that it names.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_header(record_id)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _header(url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields["WARC-Refers-To"] = f"<{_header(refers_to)}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: for payloads of at least ``least_bytes`` that occur more
    than once, the largest id holding them, except on that page itself. An existing column
    of that name is replaced."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    keys = pages.select(F.col(id_col).alias("__id"), F.sha1(payload).alias("h"), F.length(payload).alias("n"))
    shared = keys.where(F.col("n") >= least_bytes).groupBy("h").agg(F.max("__id").alias("refers_to"), F.count("*").alias("k"))
    links = keys.where(F.col("n") >= least_bytes).join(shared.where("k > 1"), "h").where("__id < refers_to")
    links = links.select("__id", "refers_to").distinct()
    return pages.drop("refers_to").join(links, F.col(id_col) == F.col("__id"), "left").drop("__id")


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Write ``pages`` (with ``refers_to``) as archives of one gzip stream each; returns their ``archive`` addresses.

    Only archives of tasks that succeeded are listed, so a repeated task leaves
    no record twice. An archive is closed once it holds ``ARCHIVE_BYTES`` of records.
    """
    rows = pages.select(
        F.col(id_col).cast("string"),
        F.col(url_col),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary"),
        F.col("refers_to").cast("string"),
    )

    def run(batches):
        files, base = _filesystem(folder)
        files.create_dir(base, recursive=True)
        name, out, packer, size = None, None, None, 0
        for batch in batches:
            for page, url, payload, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, packer, size = files.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=GZIP), 0
                data = record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py())
                out.write(packer.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return materialise(rows.mapInArrow(run, "archive string"), "archive-list")


class Inflated:
    """Reads the bytes of a gzip file of one or more members in order, a piece at a time."""

    def __init__(self, source):
        self.source, self.ready, self.stream = source, b"", zlib.decompressobj(GZIP)

    def _more(self) -> bool:
        while True:
            data = self.stream.unconsumed_tail or (self.stream.unused_data if self.stream.eof else b"") or self.source.read(PIECE)
            if not data:
                return False
            if self.stream.eof:
                self.stream = zlib.decompressobj(GZIP)
            piece = self.stream.decompress(data, PIECE)
            if piece:
                self.ready += piece
                return True

    def head(self) -> bytes:
        """The next record's header with its blank line; empty at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.ready.strip():
                    raise ValueError("the archive ends within a record")
                return b""
        head, self.ready = self.ready[: end + 4], self.ready[end + 4 :]
        return head

    def pieces(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self._more():
                raise ValueError("the archive ends within a record")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def split_archive(source, sink) -> Iterator[tuple[str, int, int]]:
    """Rewrite one archive with a gzip member per record; yields record id, offset and length of each."""
    reader, offset = Inflated(source), 0
    while head := reader.head():
        fields = header_fields(head)
        packer = zlib.compressobj(LEVEL, wbits=GZIP)
        length = sink.write(packer.compress(head))
        # The block is followed by two line ends.
        for piece in reader.pieces(int(fields["content-length"]) + 4):
            length += sink.write(packer.compress(piece))
        length += sink.write(packer.flush())
        yield fields["warc-record-id"].strip("<>"), offset, length
        offset += length


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Split every ``archive`` into single-record members in ``folder``; returns the offset index.

    Beside each new archive lies ``<archive>.idx``, one JSON line per record with the
    same columns as the returned rows. An archive is read as a stream, so its size
    does not matter; one task reads each, since a gzip stream has no other start.
    """

    def run(batches):
        for batch in batches:
            for address in batch.column(0).to_pylist():
                files, path = _filesystem(address)
                out_files, base = _filesystem(folder)
                out_files.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with (
                    files.open_input_stream(path, compression=None) as source,
                    out_files.open_output_stream(f"{base}/{name}", compression=None) as sink,
                    out_files.open_output_stream(f"{base}/{name}.idx", compression=None) as index,
                ):
                    rows = []
                    for record_id, offset, length in split_archive(source, sink):
                        rows.append({"archive": f"{folder}/{name}", "record_id": record_id, "offset": offset, "length": length})
                        index.write(json.dumps(rows[-1]).encode() + b"\n")
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows)

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return materialise(spread.mapInArrow(run, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each fetched by its offset.

    ``record_id, record_type, url, refers_to, payload_bytes, payload_digest, payload``;
    a revisit has a null payload, and length and digest of the payload that it refers
    to. A payload that does not match its digest raises.
    """
    schema = (
        "record_id string, record_type string, url string, refers_to string,"
        " payload_bytes bigint, payload_digest string, payload binary"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def parse(data: bytes) -> tuple:
        head, _, block = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
        fields = header_fields(head)
        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and payload_digest(payload) != digest:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        size = int(header_fields(http)["content-length"]) if revisit else len(payload)
        named = fields["warc-refers-to"].strip("<>") if revisit else None
        return (
            fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"],
            named, size, digest, None if revisit else payload,
        )

    def run(batches):
        address, source = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["archive"] != address:
                    address = row["archive"]
                    files, path = _filesystem(address)
                    source = files.open_input_file(path)
                source.seek(row["offset"])
                rows.append(parse(source.read(row["length"])))
                size += rows[-1][4]
                if size > 16 * PIECE:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    return index.select("archive", "offset", "length").mapInArrow(run, schema)
