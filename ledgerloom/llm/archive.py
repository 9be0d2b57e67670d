"""Derive metadata and plain-text records from archived web responses.

Input rows are WARC response records: ``record_id``, ``target_uri``, ``date`` (text)
and ``block``, the HTTP response as bytes. Each gives two linked records:

* ``metadata``: JSON with the response's status, headers, title, links and digests;
* ``conversion``: the page's visible text.

Both name the response in WARC-Refers-To and carry its URI, date and payload digest.
Record ids are derived from the response's id, so a repeated run gives equal records.

Odd input: a block without an HTTP head is taken as the page itself. A NULL block is
an empty response, a NULL URI or date leaves its header out. Undecodable bytes become
replacement characters. Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm import textscan as ts

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript|head)\b.*?</\1\s*>", re.I | re.S)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|blockquote|pre|hr)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
SPACE = re.compile(r"[ \t\r\f\v]+")
BLANK = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)""", re.I)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible_text(page: str) -> str:
    """The text of a page, one line for each block of it."""
    plain = html.unescape(TAG.sub("", BREAKS.sub("\n", HIDDEN.sub("", page))))
    return BLANK.sub("\n", SPACE.sub(" ", plain)).strip()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], payload


def decoded(payload: bytes, headers: list[tuple[str, str]]) -> str:
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    named = CHARSET.search(kind)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> Iterator[tuple]:
    """The two records of one response: type, id, refers-to, URI, headers and block."""
    status, http, payload = split_response(block or b"")
    page = decoded(payload, http)
    title = TITLE.search(page)
    about = {
        "status": status, "headers": http, "title": title and html.unescape(title[1]).strip(),
        "links": [html.unescape(x) for x in LINK.findall(page)], "payload-digest": digest(payload), "payload-length": len(payload),
    }
    parts = {
        "metadata": ("application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace")),
        "conversion": ("text/plain; charset=utf-8", visible_text(page).encode("utf-8", "replace")),
    }
    for kind, (content_type, body) in parts.items():
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {uri}')}>"
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": record_id, "WARC-Target-URI": uri, "WARC-Date": date,
            "WARC-Refers-To-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(body),
            "Content-Type": content_type, "Content-Length": str(len(body)),
        }
        yield kind, own, record_id, uri, [(k, v) for k, v in headers.items() if v is not None], body


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = [r for values in zip(*(c.to_pylist() for c in batch.columns)) for r in derived(*values)]
        kinds = [pa.string()] * 4 + [pa.map_(pa.string(), pa.string()), pa.binary()]
        names = ["warc_type", "record_id", "refers_to", "target_uri", "headers", "block"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "warc_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block binary"
    return ts.map_batches(responses, ["record_id", "target_uri", "date", "block"], scan, schema)


def serialised(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
