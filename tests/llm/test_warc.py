"""Derived WARC records read back; the pages are made up for the tests."""

import time

import pytest

from scoreline.llm.warc import build_derivatives, digest, plain_text

SCHEMA = "record_id string, target_uri string, date string, block binary, record string"


def _parse(record):
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    headers = dict(line.split(": ", 1) for line in lines)
    assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
    return headers, rest[: int(headers["Content-Length"])]


def test_records_link_to_their_source(spark):
    page = "<html><head><title>no</title></head><body><script>x</script><p>Grüße &amp; more</p>1 < 2<br>two  words<!-- c --></body></html>".encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nX-A: b\r\n\r\n" + page
    rows = [("urn:uuid:1", "http://a.example/", "2024-01-01T00:00:00Z", block, None)]
    meta, text = sorted(build_derivatives(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.warc_type, reverse=True)
    headers, body = _parse(text.record)
    assert body.decode() == "Grüße & more\n1 < 2\ntwo words"
    assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and text.refers_to == "urn:uuid:1"
    assert headers["WARC-Block-Digest"] == headers["WARC-Payload-Digest"] == digest(body) == text.payload_digest
    headers, body = _parse(meta.record)
    assert b"source-header: X-A: b\r\n" in body and f"source-payload-digest: {digest(page)}".encode() in body
    assert f"source-block-digest: {digest(block)}".encode() in body and headers["WARC-Type"] == "metadata"


def test_odd_tables(spark):
    assert build_derivatives(spark.createDataFrame([], SCHEMA)).collect() == []
    long = b"HTTP/1.1 200 OK\r\n\r\n" + b"<p>word " * 300_000
    rows = [(None, None, None, None, "x"), ("r", "u", "d", b"no headers", "x"), ("r", "u", "d", b"no headers", "x"), ("s", "u", "d", long, None)]
    got = build_derivatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 8 and len({r.record_id for r in got}) == 6
    assert [_parse(r.record)[1] for r in got if r.warc_type == "conversion"][:2] == [b"", b"no headers"]


@pytest.mark.parametrize("broken", ["<!--", "<script ", "<p ", "<", "<script>", "<style><!-- ", "</", "&"])
def test_broken_pages_take_linear_time(broken):
    page = f"<p>Shown</p>{broken * (1_000_000 // len(broken))}"
    began = time.process_time()
    assert plain_text(page).startswith("Shown")
    assert time.process_time() - began < 10
