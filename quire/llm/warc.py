"""Metadata and plain-text records derived from archived responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)

_TAG = re.compile(r"[/!?]?([a-zA-Z][a-zA-Z0-9]*)")
_SPACE = re.compile(r"[ \t\r\f\v]+")
_BLANK = re.compile(r" ?\n[ \n]*")
#: Elements whose content is not text, and those that end a line.
_SILENT = {"script", "style", "template", "noscript"}
_BREAKS = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
    "table", "td", "th", "title", "tr", "ul",
}


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, in a single pass."""
    parts: list[str] = []
    at, size = 0, len(page)
    while at < size:
        tag = page.find("<", at)
        if tag < 0:
            parts.append(page[at:])
            break
        parts.append(page[at:tag])
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = size if end < 0 else end + 3
            continue
        name = _TAG.match(page, tag + 1)
        if not name and page[tag + 1 : tag + 2] not in ("!", "?"):
            parts.append("<")
            at = tag + 1
            continue
        end = page.find(">", tag)
        at = size if end < 0 else end + 1
        word = name.group(1).lower() if name else ""
        if word in _BREAKS:
            parts.append("\n")
        if word in _SILENT and page[tag + 1] != "/":
            close = re.compile(rf"</{word}[\s/>]", re.IGNORECASE).search(page, at)
            at = close.start() if close else size
    text = html.unescape("".join(parts)).replace("\xa0", " ")
    return _BLANK.sub("\n", _SPACE.sub(" ", text)).strip()


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_id(*parts: str) -> str:
    """The same identifier for the same parts, so that a retried task repeats it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC 1.1 record; line ends inside values become spaces."""
    lines = [f"{name}: {_one_line(value)}" for name, value in [*fields, ("Content-Length", str(len(block)))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def derivatives(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each archived response.

    ``responses`` has ``record_id`` (the response's WARC-Record-ID),
    ``target_uri``, ``date`` (ISO 8601), ``headers`` (its HTTP header lines) and
    ``payload`` (the HTML).  Returns ``refers_to``, ``type`` (``metadata`` or
    ``conversion``), ``derived_id``, ``payload_digest`` (of the source payload),
    ``block_digest``, ``text`` (the plain text; null for metadata) and
    ``warc``, the record's bytes, which can be written one after another.

    Both records refer to the response and carry its URI and date.  The metadata
    block repeats the source's headers and digest and names the conversion.
    Null payloads, URIs and headers count as empty.  Repeated rows give repeated
    records with the same identifiers.  Other columns are ignored."""

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for source, uri, date, headers, payload in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    rows.extend(_derive(source or "", uri or "", date or "", headers or "", payload or ""))
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    columns = [F.col(c).cast("string").alias(c) for c in ("record_id", "target_uri", "date", "headers", "payload")]
    return responses.select(*columns).mapInArrow(
        derive, "refers_to string, type string, derived_id string, payload_digest string, block_digest string, text string, warc binary"
    )


_SCHEMA = pa.schema([(name, pa.string()) for name in ("refers_to", "type", "derived_id", "payload_digest", "block_digest", "text")] + [("warc", pa.binary())])


def _derive(source: str, uri: str, date: str, headers: str, payload: str) -> Iterator[dict]:
    payload_digest = digest(payload.encode())
    text = plain_text(payload)
    conversion_id = record_id(source, uri, "conversion")
    about = [("source-payload-digest", payload_digest), ("conversion", conversion_id), ("text-characters", str(len(text)))]
    about += [("source-header", line) for line in headers.splitlines() if line.strip()]
    fields = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in about)
    kinds = [
        ("metadata", record_id(source, uri, "metadata"), "application/warc-fields", fields.encode(), None),
        ("conversion", conversion_id, "text/plain; charset=utf-8", text.encode(), text),
    ]
    for kind, own_id, content_type, block, content in kinds:
        head = [
            ("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Date", date), ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source), ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
        ]
        yield {
            "refers_to": source, "type": kind, "derived_id": own_id, "payload_digest": payload_digest,
            "block_digest": digest(block), "text": content, "warc": record(head, block),
        }
