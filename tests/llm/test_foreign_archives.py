"""Archives as other tools write them. Records and sites are made up for the tests."""

from __future__ import annotations

import pytest
import zstandard

from tidyload.llm import warc

HTTP = "Content-Type: application/http; msgtype=response\r\n"


def record(kind: str, block: bytes, more: str = "", version: str = "WARC/1.0") -> bytes:
    head = f"{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive(spark, path, records):
    path.write_bytes(b"".join(zstandard.compress(r) for r in records))
    return spark.createDataFrame([(str(path),)], "archive string")


def test_records_of_all_kinds(spark, tmp_path):
    url = "WARC-Target-URI: http://example.com/\r\n"
    records = [
        record("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields\r\n"),
        record("request", b"GET / HTTP/1.1\r\nHost: example.com\r\n\r\n", url + HTTP),
        record("response", b"HTTP/1.1 200 OK\r\nX-Long: a\r\n  b\r\n\r\n<p>hi</p>", url + HTTP),
        record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\nContent-Encoding: gzip\r\n\r\nlonger", url + HTTP),
        record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", url + HTTP + "WARC-Refers-To: <urn:uuid:response>\r\n", "WARC/1.1"),
        record("metadata", b"", url),
    ]
    rows = warc.read_archives(archive(spark, tmp_path / "a.warc.zst", records)).collect()
    assert [r.record_type for r in rows] == ["warcinfo", "request", "response", "response", "revisit", "metadata"]
    assert [None if r.payload is None else bytes(r.payload) for r in rows] == [b"software: made up\r\n", b"", b"<p>hi</p>", b"longer", None, b""]
    assert {r.page_id for r in rows} == {None} and rows[0].url is None and rows[2].record_id == "<urn:uuid:response>"
    assert rows[4].payload_bytes is None and len(rows[2].payload_digest) == 32


@pytest.mark.parametrize("damaged", [
    record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nhi", HTTP),
    record("response", b"HTTP/1.1 200 OK\r\n\r\nhi", HTTP + "WARC-Payload-Digest: sha1:AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA\r\n"),
    record("resource", b"abc")[:-5], b"GET / HTTP/1.0\r\n\r\n", b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n\r\n\r\n",
])
def test_damage_names_the_file(damaged):
    with pytest.raises(ValueError, match="a.warc.zst"):
        warc.parse(damaged, "a.warc.zst")
