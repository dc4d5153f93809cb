"""Derive metadata and plain-text records from archived web responses.

Every WARC response record gives two records that refer to it: *metadata* with
its source headers, title, language, links and digests, and a *conversion*
with the readable text.  Both keep the response's target and date, and their
ids follow from its id, so a second run derives equal records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoppulse.llm.common import slices

CRLF = "\r\n"
#: Types whose text is taken from HTML; other texts are taken as they are.
HTML_TYPES = ("text/html", "application/xhtml+xml", "")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<(/?[a-zA-Z][a-zA-Z0-9]*)[^<>]*>|<[!?][^<>]*>",
    re.DOTALL | re.IGNORECASE)
#: Tags of elements that show no text if they are closed, and what can hold such tags as mere characters.
_PAIRED = re.compile(r"<(/?)(script|noscript|template|svg|title)\b[^<>]*>|<!--|-->", re.IGNORECASE)
_HEAD_END = re.compile(r"<(?:/head\s*>|body\b)", re.IGNORECASE)
_IN_HEAD = frozenset("html head title meta link base basefont bgsound noframes noscript template".split())
_BLOCKS = frozenset("""address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul""".split())
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*+(?:<(?!/title|title)[^<]*+)*+)</title\s*>", re.IGNORECASE)
_LANG = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z0-9-]+)", re.IGNORECASE)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_-]+)", re.IGNORECASE)
_DROPPED = re.compile(r"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<(?:noscript|template)\b[^<>]*>",
                      re.DOTALL | re.IGNORECASE)
_SPACES = re.compile(r"[ \t\r\f\v\xa0]+")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(record_id: str, kind: str) -> str:
    """The same id for the same response and kind of record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {record_id}')}>"


def _closed(page: str) -> dict[int, int]:
    """Start and end of every closed element that shows no text; a closing tag belongs to the last open one."""
    tags, inside = [], None
    for m in _PAIRED.finditer(page):
        if m[2] and m[2].lower() != "script":
            tags.append(m)
        elif m[1] or m[0] == "-->":
            if inside is not None:
                del tags[inside:]
            inside = None
        else:
            inside = len(tags)
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {"noscript": [], "template": [], "svg": [], "title": []}
    for m in tags:
        name = m[2].lower()
        if m[1]:
            if opened[name]:
                ends[opened[name].pop()] = m.end()
        elif name != "svg" or not m[0].endswith("/>"):
            opened[name].append(m.start())
    return ends


def _shown(page: str, closed_head: bool = False) -> str:
    """``page`` without tags and hidden elements; ``closed_head`` if it stops where a head is closed."""
    ends, pieces, at, head = _closed(page), [], 0, None
    while m := _TOKEN.search(page, at):
        pieces.append(page[at:m.start()])
        at = ends.get(m.start(), m.end())
        name = (m[2] or "").lstrip("/").lower()
        if name in _BLOCKS:
            pieces.append("\n")
        if name == "head":
            head = len(pieces) if head is None else head
        elif name and name not in _IN_HEAD:
            head = None
    pieces.append(page[at:])
    return "".join(pieces[:head] if closed_head else pieces)


def plain_text(page: str) -> str:
    """Readable text of an HTML page: a line per block, without scripts, styles and head.

    A head ends at the first tag that cannot stand in it, closed or not.  Of
    an svg, noscript or template that is never closed only the tag is left out.
    """
    page = page.replace("\n", " ")
    end = _HEAD_END.search(page)
    if end and end[0][1] == "/":
        text = _shown(page[:end.start()], closed_head=True) + _shown(page[end.end():])
    else:
        text = _shown(page)
    lines = (_SPACES.sub(" ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(filter(None, lines))


def _without_hidden(page: str) -> str:
    """``page`` with its tags, but without comments, scripts, styles and closed noscript and template elements."""
    ends, pieces, at = _closed(page), [], 0
    while m := _DROPPED.search(page, at):
        pieces.append(page[at:m.start()])
        at = ends.get(m.start(), m.end())
    return "".join(pieces) + page[at:]


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order (lower-case names) and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("utf-8", "replace").split(CRLF)
    return status, [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], body


def _unchunked(body: bytes) -> bytes:
    """The data of a chunked body; a body that is not chunked after all stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            return b"".join(parts) if parts else body
        if not int(size, 16):
            return b"".join(parts)
        at = end + 2 + int(size, 16)
        parts.append(body[end + 2:at])
        at += 2
    return b"".join(parts) if parts else body


def decoded_body(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body without transfer and content encoding; None for an encoding that is not known.

    Of a compressed body that breaks off, the part before is kept.  Crawlers
    often store bodies decoded but leave the headers, so a body that does not
    look encoded is taken as it is.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for encoding in reversed(headers.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if encoding in ("gzip", "x-gzip", "deflate"):
            if encoding == "deflate" or body[:2] == b"\x1f\x8b":
                body = _inflated(body)
        elif encoding not in ("", "identity"):
            return None
    return body


def _inflated(body: bytes) -> bytes:
    for window in (47, -15):  # gzip or zlib by their headers, then deflate without one
        parts, inflater = [], zlib.decompressobj(window)
        try:
            for start in range(0, len(body), 1 << 16):
                parts.append(inflater.decompress(body[start:start + (1 << 16)]))
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def _one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def page_fields(url: str, status: str, headers: list[tuple[str, str]], body: bytes, page: str) -> list[tuple[str, str]]:
    """What the metadata record says of a response, in order: all its headers, and what its page names."""
    fields = [("http-status", status), *((f"http-{name}", value) for name, value in headers)]
    seen = _without_hidden(page)
    if title := _TITLE.search(seen):
        fields.append(("title", _one_line(title[1])))
    if lang := _LANG.search(seen):
        fields.append(("language", lang[1]))
    fields.append(("payload-digest", digest(body)))
    for m in _LINK.finditer(seen):
        target = _one_line(next(filter(None, m.groups()), ""))
        try:
            fields.append(("outlink", urljoin(url, target)))
        except ValueError:  # not an address at all
            fields.append(("outlink", target))
    return fields


def _decoded(body: bytes, content_type: str) -> str:
    """The text of a body in the character set that its header or its first bytes name."""
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:  # no such character set
        return body.decode("utf-8", "replace")


def record(kind: str, response_id: str, url: str, date: str, content_type: str, source_digest: str,
           block: bytes) -> tuple[str, str]:
    """Id and header of a record that refers to a response."""
    own_id = derived_id(response_id, kind)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", response_id),
              ("WARC-Target-URI", url), ("WARC-Date", date), ("WARC-Block-Digest", digest(block)),
              ("WARC-Source-Payload-Digest", source_digest), ("Content-Type", content_type),
              ("Content-Length", str(len(block)))]
    return own_id, CRLF.join(["WARC/1.1", *(f"{k}: {' '.join(v.split())}" for k, v in fields if v)])


_RECORDS = pa.schema([(c, pa.string()) for c in (
    "record_id", "record_type", "refers_to", "target_uri", "date", "block_digest", "source_digest", "header", "block")])


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record for each row of ``responses``, and a conversion record if it is text.

    ``responses`` has ``record_id, target_uri, date`` (strings) and ``block``
    (binary, the HTTP response).  The result has ``record_id, record_type,
    refers_to, target_uri, date, block_digest, source_digest, header, block``.

    A null block counts as empty and gives an empty text; a null address or
    date is left out of the header.  Responses without ``record_id`` have
    nothing to refer to and are left out.  Repeated responses give repeated
    records.  Bytes that are not valid in the page's character set are replaced.
    Chunked and compressed bodies are decoded first; digests are those of the
    body as it came.  HTML gives its readable text, other text types their text as
    it is; images and the like, and bodies in an unknown encoding, have no
    conversion record.  Without a content type a response counts as HTML.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for response_id, url, date, block in zip(*(c.to_pylist() for c in batch.columns)):
                status, headers, body = split_response(block or b"")
                last = dict(headers)
                kind_of = last.get("content-type", "").partition(";")[0].strip().lower()
                readable = decoded_body(last, body) if kind_of in HTML_TYPES or kind_of.startswith("text/") else None
                page = _decoded(readable or b"", last.get("content-type", ""))
                is_html = kind_of in HTML_TYPES
                fields = page_fields(url or "", status, headers, body, page if is_html else "")
                derived = [("metadata", "application/warc-fields", "".join(f"{k}: {v}{CRLF}" for k, v in fields))]
                if readable is not None:
                    derived.append(("conversion", "text/plain; charset=utf-8", plain_text(page) if is_html else page))
                for kind, content_type, text in derived:
                    data = text.encode("utf-8", "replace")
                    own_id, header = record(kind, response_id, url or "", date or "", content_type, digest(body), data)
                    rows.append((own_id, kind, response_id, url, date, digest(data), digest(body), header, data.decode()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*rows)], schema=_RECORDS)

    return (responses.where("record_id is not null")
            .select(*[F.col(c).cast("string") for c in ("record_id", "target_uri", "date")], F.col("block").cast("binary"))
            .mapInArrow(derive, ", ".join(f"{name} string" for name in _RECORDS.names)))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one per partition, gzip-compressed.

    Every record ends with two line breaks, which the text writer sets.
    """
    (records.select(F.concat("header", F.lit(2 * CRLF), "block").alias("value"))
     .write.option("lineSep", 2 * CRLF).option("compression", "gzip").text(path))
