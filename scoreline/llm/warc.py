"""Build linked metadata and plain-text records from WARC response records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b[^>]*>)", re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|section|article|header|footer|nav|aside|main|h[1-6]|ul|ol|li|table|tr|pre|blockquote|form|dl|dt|dd|figure)\b[^>]*|[bh]r\b[^>]*)>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_FIELDS = ("record_id", "warc_type", "refers_to", "target_uri", "date", "content_type", "block_digest", "payload_digest", "record")


def _without_hidden(html: str) -> str:
    """The page with a space for each comment and for each element that browsers don't show as text.

    One that is never closed hides nothing but its own tag, and no later one of its kind is searched for an end.
    """
    parts, at, unclosed = [], 0, set()
    for found in _HIDDEN.finditer(html):
        kind = (found[1] or found[2]).lower()
        if found.start() < at or kind in unclosed:
            continue
        end = re.compile("-->" if found[1] else rf"</{kind}\s*>", re.I).search(html, found.end())
        if end is None:
            unclosed.add(kind)
            continue
        parts += [html[at : found.start()], " "]
        at = end.end()
    return "".join([*parts, html[at:]])


def plain_text(html: str) -> str:
    """The visible text of a page, a line for each block element."""
    # No tag ends after the last ">", so none is searched for there.
    end = html.rfind(">") + 1
    text = _TAG.sub("", _BREAK.sub("\n", _without_hidden(html[:end]))) + html[end:]
    lines = (line.strip() for line in _BLANKS.sub(" ", unescape(text)).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """A digest in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _decode(payload: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def _derived(source: dict, kind: str, content_type: str, block: bytes, payload_digest: str) -> dict:
    """A record that refers to its source, with its serialised form."""
    record = {
        "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{source['record_id']} {kind}").urn, "warc_type": kind, "refers_to": source["record_id"],
        "target_uri": source["target_uri"], "date": source["date"], "content_type": content_type, "block_digest": digest(block), "payload_digest": payload_digest,
    }
    names = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record['record_id']}>", "WARC-Refers-To": source["record_id"] and f"<{source['record_id']}>",
        "WARC-Target-URI": source["target_uri"], "WARC-Date": source["date"], "WARC-Block-Digest": record["block_digest"],
        "WARC-Payload-Digest": payload_digest if kind == "conversion" else None, "Content-Type": content_type,
    }
    lines = ["WARC/1.1", *(f"{k}: {_one_line(v)}" for k, v in names.items() if v), f"Content-Length: {len(block)}", "", ""]
    return record | {"record": "\r\n".join(lines).encode() + block + b"\r\n\r\n"}


def derive(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    head, gap, payload = (source["block"] or b"").partition(b"\r\n\r\n")
    status, *headers = head.decode("latin-1").split("\r\n") if gap else [""]
    if not gap:
        payload = source["block"] or b""
    content_type = next((h.partition(":")[2].strip() for h in headers if h.lower().startswith("content-type:")), "")
    text = plain_text(_decode(payload, content_type)).encode()
    fields = [("source-status", status), *(("source-header", h) for h in headers), ("source-block-digest", digest(source["block"] or b"")), ("source-payload-digest", digest(payload))]
    about = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields).encode()
    return [
        _derived(source, "metadata", "application/warc-fields", about, digest(payload)),
        _derived(source, "conversion", "text/plain; charset=utf-8", text, digest(text)),
    ]


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response: its metadata and its plain text.

    ``responses`` has record_id (a URN), target_uri, date (ISO 8601) and block (the HTTP response: status
    line, headers, empty line, payload).  Both records refer to the response.  The metadata record holds the
    source's status line, headers and digests; the conversion record holds the text of the page.  Returns
    record_id, warc_type, refers_to, target_uri, date, content_type, block_digest, payload_digest (of the
    source for metadata, of the text for conversion) and record, the serialised WARC record.  Records joined
    in any order are a WARC file.

    A block without an empty line is all payload.  A null block counts as an empty one, and a header whose
    value is null is left out.  Record ids follow from the response's, so reruns and repeated rows agree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(x, pa.binary() if x == "record" else pa.string()) for x in _FIELDS])
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = [record for source in batch.slice(at, 200).to_pylist() for record in derive(source)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ", ".join(f"{x} {'binary' if x == 'record' else 'string'}" for x in _FIELDS)
    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(run, columns)
