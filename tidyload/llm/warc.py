"""Web archives (WARC 1.1) compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the dictionary its records are
compressed with; every record is a frame of its own, so a reader decodes one record
at a time in bounded memory. A page whose payload another page also has is written as
a revisit record that names the full record and carries no payload.

Each writing task makes files of its own under new names and reports them; only files
in that report are read back, so a task that is run again leaves no double records.
Files are opened through Arrow's filesystems, which know local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import read, written
from tidyload.session import work_dir

# The skippable frame that opens an archive with a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
# Records at the start of an archive that its dictionary is trained on, in bytes.
TRAINING_BYTES = 1 << 20
# Size at which a task starts its next archive, and size of one read.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def _open(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    # Hadoop also writes local URIs with a single slash.
    return arrow_fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def record(page_id, url: str | None, payload: bytes | None, length: int, sha1: str, refers_to) -> bytes:
    """One WARC record; a revisit, without payload, if ``refers_to`` is not None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (payload or b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return None  # too few or too uniform records for a dictionary


class _Archive:
    """One archive being written. Its first records wait until its dictionary is trained on them."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = _open(self.uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.zstd = files.open_output_stream(path, compression=None), None
        self.waiting, self.held, self.size, self.records = [], 0, 0, 0

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.zstd:
            self._put(self.zstd.compress(data))
            return
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= TRAINING_BYTES:
            self._begin()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _begin(self) -> None:
        dictionary = _train(self.waiting)
        if dictionary:
            content = dictionary.as_bytes()
            self._put(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        self.zstd = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for data in self.waiting:
            self._put(self.zstd.compress(data))
        self.waiting = []

    def close(self) -> tuple[str, int, int]:
        if not self.zstd:
            self._begin()
        self.out.close()
        return self.uri, self.records, self.size


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``); return ``archive, records, bytes``.

    A NULL html is an empty payload and a NULL url becomes ``about:blank``. Of the pages with one
    payload of at least ``min_payload`` bytes, the largest page_id gets the response record and
    the others revisit it; rows that repeat this page_id, and rows without one, are responses too. Other columns are
    left out. An empty table gives no archives.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    large = F.octet_length("html") >= min_payload
    copies = pages.filter(large).groupBy("sha1").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = written(copies.filter("n > 1 and first is not null").drop("n"), "warc-copies")
    rows = pages.join(copies, "sha1", "left").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))
    rows = rows.select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"),
        F.octet_length("html").alias("length"), "sha1", "refers_to",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for b in batches:
            for row in zip(*b.columns, strict=True):
                page_id, url, text, length, sha1, refers_to = (x.as_py() for x in row)
                archive = archive or _Archive(folder)
                archive.add(record(page_id, url, text.encode() if text else None, length, sha1, refers_to))
                if archive.size >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["archive", "records", "bytes"])

    return written(rows.mapInArrow(run, "archive string, records long, bytes long"), "warc-files")


def frames(stream, name: str) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary of its leading skippable frame."""
    held, dictionary = stream.read(8), None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", held[4:])[0]
        content = stream.read(size)
        if len(content) != size:
            raise ValueError(f"{name}: the dictionary ends early")
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.decompress(content)
        dictionary, held = zstandard.ZstdCompressionDict(content), b""
    zstd = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    while held := held or stream.read(READ_BYTES):
        frame, parts = zstd.decompressobj(), []
        while not frame.eof:
            if not held:
                raise ValueError(f"{name}: the last record ends early")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else stream.read(READ_BYTES)
        yield b"".join(parts)


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space continues the one before."""
    out, last = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if text[:1] in (" ", "\t") and last:
            out[last] += " " + text.strip()
        elif ":" in text:
            last, _, value = text.partition(":")
            last = last.strip().lower()
            out[last] = value.strip()
    return out


def parse(data: bytes, name: str) -> dict:
    """Headers and payload of one record, after checking its version, lengths, ending and payload digest.

    The payload is what follows the HTTP headers, or the whole block of a record without any, such as ``warcinfo``. HTTP
    headers may leave out the length, and it may differ where the payload was encoded for transfer or cut by the
    crawler. Without a payload digest, one is computed for all but revisits. Digests other than SHA-1 are not checked.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError(f"{name}: not a WARC record: {version[:40]!r}")
    headers = _fields(lines)
    record, kind = headers.get("warc-record-id", "a record without id"), headers.get("warc-type")
    if not headers.get("content-length", "").isdigit():
        raise ValueError(f"{name}: {record} states no length")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name}: {record} has {len(rest) - 4} bytes and states {length}")
    http, payload = {}, rest[:length]
    if headers.get("content-type", "").startswith("application/http") or kind in ("response", "request", "revisit") and payload[:5] == b"HTTP/":
        front, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(front.split(b"\r\n")[1:])
    stated = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    digest = headers.get("warc-payload-digest", "")
    digest = digest[5:].upper() if digest.lower().startswith("sha1:") else digest or None
    if kind != "revisit":
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        recoded = "warc-truncated" in headers or "transfer-encoding" in http or "content-encoding" in http
        if (stated not in (None, len(payload)) and not recoded) or (digest and ":" not in digest and len(digest) == 32 and digest != own):
            raise ValueError(f"{name}: the payload of {record} differs from its headers")
        stated, digest = len(payload), digest or own
    return {"headers": headers, "payload": payload, "payload_bytes": stated, "payload_digest": digest}


def _page(uri: str | None) -> int | None:
    """The page number in an id that ``write_archives`` made; NULL for other ids."""
    uri = (uri or "").strip("<>")
    number = uri.removeprefix(PAGE_URN)
    return int(number) if uri.startswith(PAGE_URN) and number.lstrip("-").isdigit() else None


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the files named in column ``archive``, checked; each file is read by one task.

    Returns ``page_id, record_type, refers_to, url, payload_bytes, payload_digest, payload, record_id``; the
    payload is NULL for revisits and, with ``payloads=False``, for all records. ``page_id`` and ``refers_to`` are NULL in archives that
    others wrote, and a record without a URL, such as ``warcinfo``, has a NULL one. A damaged record raises an error that names its file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x.as_py() for b in batches for x in b.column(0)):
            files, path = _open(name)
            with files.open_input_stream(path, compression=None) as stream:
                rows, size = [], 0
                for r in (parse(x, name) for x in frames(stream, name)):
                    h = r["headers"]
                    full = payloads and h.get("warc-type") != "revisit"
                    rows.append((_page(h.get("warc-record-id")), h.get("warc-type"), _page(h.get("warc-refers-to")), h.get("warc-target-uri"),
                                 r["payload_bytes"], r["payload_digest"], r["payload"] if full else None, h.get("warc-record-id")))
                    size += len(r["payload"]) if full else 0
                    if len(rows) >= 10_000 or size >= 16 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string()]
    names = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload", "record_id"]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary, record_id string")


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives under the shared folder and read every record back."""
    archives = write_archives(read(spark, folder, "pages"), work_dir(spark, "warc"))
    return read_archives(archives, payloads=False).drop("payload", "url", "record_id")
