"""WARC derivatives: a metadata and a plain-text conversion record for every response record.

Both new records name the response in ``WARC-Refers-To`` and keep its target address and date. The
metadata record lists the response's own WARC and HTTP headers, digests included; the conversion
record holds the page's visible text. Record ids follow from the response's id, so a repeated run
makes the same records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = "record_id string, record_type string, refers_to string, headers map<string,string>, content string"
_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("content", pa.string()),
    ]
)
#: A head needs no pattern: what it holds is listed here or has no text, and its closing tag may be left out.
_NOT_SHOWN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|noscript|template)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|aside|br|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def visible_text(html: str) -> str:
    """The text a reader sees, one line for each block of the page."""
    shown = _TAG.sub("", _BREAK.sub("\n", _NOT_SHOWN.sub(" ", html).replace("\n", " ")))
    lines = (" ".join(line.split()) for line in unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def parse_response(content: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and decoded body of an HTTP response; a damaged body is kept as it is."""
    head, _, body = content.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(k.strip(), v.strip()) for k, colon, v in (line.partition(":") for line in lines) if colon]
    known = {k.lower(): v.lower() for k, v in headers}
    if "chunked" in known.get("transfer-encoding", ""):
        body = _unchunked(body)
    if known.get("content-encoding") in ("gzip", "x-gzip", "deflate"):
        try:
            body = _unpacked(body)
        except zlib.error:
            pass
    return status, headers, body


def _unpacked(body: bytes) -> bytes:
    """All members of a compressed body; what follows the last one and is not compressed is left out."""
    parts = []
    while body:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = member.unused_data
    return b"".join(parts)


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return body
        n = int(size, 16)
        if not n:
            break
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 4 + n
    return b"".join(parts)


def decode(body: bytes, content_type: str) -> str:
    """The body as text, by the charset of its header, then of the page, then UTF-8."""
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict, content_type: str, content: str, more: dict) -> dict:
    data = content.encode()
    refers_to = source.get("WARC-Record-ID")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {source.get("WARC-Target-URI")} {kind}')}>"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Block-Digest": digest(data),
        **more,
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    headers = [(k, v) for k, v in headers.items() if v is not None]
    return {"record_id": record_id, "record_type": kind, "refers_to": refers_to, "headers": headers, "content": content}


def derive(headers: dict, content: bytes) -> Iterator[dict]:
    """The metadata record of one response and, if its body is text, the conversion record."""
    status, fields, body = parse_response(content)
    payload = headers.get("WARC-Payload-Digest") or digest(content.partition(b"\r\n\r\n")[2])
    lines = [("status", status), ("payload-digest", payload)]
    lines += [(f"source-{k}", v) for k, v in headers.items()] + [(f"http-{k}", v) for k, v in fields]
    listed = "".join(f"{k}: {' '.join((v or '').split())}\r\n" for k, v in lines)
    yield _record("metadata", headers, "application/warc-fields", listed, {})
    kind = {k.lower(): v for k, v in fields}.get("content-type", "text/html")
    if kind.lower().startswith(("text/", "application/xhtml")):
        text = decode(body, kind)
        plain = text if kind.lower().startswith("text/plain") else visible_text(text)
        yield _record("conversion", headers, "text/plain; charset=utf-8", plain, {"WARC-Source-Payload-Digest": payload})


def derive_records(records: DataFrame) -> DataFrame:
    """Derived records for all responses in ``records`` (``headers`` map, ``content`` bytes).

    Returns ``record_id``, ``record_type``, ``refers_to``, ``headers`` and ``content``. Records of other
    types and rows without headers are passed over. A null or empty response still gets both
    records, the text being empty; a body that isn't text gets metadata only. Repeated responses give
    repeated records. Other columns are ignored. An empty table gives no records.
    """

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                made = [r for row in rows for r in derive(dict(row["headers"]), row["content"] or b"")]
                yield pa.RecordBatch.from_pylist(made, _SCHEMA)

    responses = records.where(F.col("headers")["WARC-Type"] == "response")
    return responses.select("headers", "content").mapInArrow(derived, RECORD)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes derived records as gzipped WARC files, one for each partition, to the new folder ``path``."""
    fields = F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(fields, "\r\n"), F.lit("\r\n\r\n"))
    lines = records.select(F.concat(head, F.col("content")).alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
