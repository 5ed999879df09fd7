"""Derived WARC records: metadata and plain text for captured web responses.

Each HTTP response record gives a ``metadata`` record, which keeps the source's
headers and the digests of the captured bytes, and a ``conversion`` record with the page's plain text. Both
refer to the response by its record id and share its target address and date.
Record ids are computed from the response's id, so a rerun writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = "record_id string, refers_to string, warc_type string, target_uri string, warc_date string, " \
         "content_type string, block_digest string, source_digest string, block binary, record binary"

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_LINE_TAG = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|article|section|header|footer|nav|main|pre|"
                       r"blockquote|form|hr|dl|dt|dd)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_CUT_CHUNK_SIZE = re.compile(rb"\r?\n?[0-9a-fA-F]*[ \t]*(?:;[^\r\n]*)?\r?")
_PIECE = 4096


def digest(data: bytes) -> str:
    """The labelled digest that WARC headers carry."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id}')}>"


def _without(tags: re.Pattern, put: str, page: str) -> str:
    """The page with ``put`` for each tag. No tag ends behind the last ``>``, so tags that never close aren't followed to the end."""
    end = page.rfind(">") + 1
    return tags.sub(put, page[:end]) + page[end:]


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block element."""
    text = _without(_TAG, "", _without(_LINE_TAG, "\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and payload of an HTTP response; a block without headers is all payload."""
    head, found, payload = block.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], block
    lines = head.decode("latin-1").split("\r\n")
    return lines[0], [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines[1:])], payload


def join_chunks(body: bytes) -> bytes:
    """The data of a chunked body, also of one that was cut off; a body that is not chunked stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        if not (length := int(size[1], 16)):
            return b"".join(parts)
        at = min(size.end() + length, len(body))
        parts.append(body[size.end():at])
    return b"".join(parts) + (b"" if parts and _CUT_CHUNK_SIZE.fullmatch(body, at) else body[at:])


def _inflated(data: bytes, wbits: int) -> bytes:
    """What zlib can decompress of ``data``, which may hold several members or be cut off or damaged."""
    out, stream = [], zlib.decompressobj(wbits)
    try:
        for start in range(0, len(data), _PIECE):
            piece = data[start:start + _PIECE]
            while piece:
                out.append(stream.decompress(piece))
                piece = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(wbits)
    except zlib.error:
        pass
    return b"".join(out)


def _streamed(data: bytes, codec: str) -> bytes:
    """What Arrow can decompress of ``data``."""
    out = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(data), codec) as stream:
            while piece := stream.read(_PIECE):
                out.append(piece)
    except OSError:
        pass
    return b"".join(out)


def undo_codings(payload: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The payload before the content and transfer codings that its headers name.

    Undoes chunked, gzip, deflate, br and zstd. A payload that does not have a named coding stays
    as it is, since captures may hold decoded pages under their old headers.
    """
    named = [coding.strip().lower() for header in ("content-encoding", "transfer-encoding")
             for k, v in headers if k.lower() == header for coding in v.split(",")]
    for coding in reversed(named):
        if coding == "chunked":
            payload = join_chunks(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            # Some servers send deflate without the zlib header.
            payload = _inflated(payload, 47) or (coding == "deflate" and _inflated(payload, -15)) or payload
        elif coding in ("br", "zstd"):
            payload = _streamed(payload, {"br": "brotli"}.get(coding, coding)) or payload
    return payload


def decode_payload(payload: bytes, headers: list[tuple[str, str]]) -> str:
    declared = _CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), ""))
    try:
        return payload.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def serialize(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC/1.1 record; records written one after another make a WARC file."""
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in headers if v)
    return b"WARC/1.1\r\n" + head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _derive(source_id: str, uri: str, date: str, block: bytes) -> Iterator[tuple]:
    status, headers, payload = split_response(block)
    source_digest = digest(payload)
    fields = [("http-status", status), *[(f"http-header-{k.lower()}", v) for k, v in headers],
              ("source-block-digest", digest(block)), ("source-payload-digest", source_digest),
              ("source-payload-length", str(len(payload)))]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields if v).encode()
    text = page_text(decode_payload(undo_codings(payload, headers), headers)).encode("utf-8", "replace")
    for kind, content_type, body in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
        own_id, own_digest = derived_id(source_id, kind), digest(body)
        yield (own_id, source_id, kind, uri, date, content_type, own_digest, source_digest, body, serialize(
            [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", source_id), ("WARC-Target-URI", uri),
             ("WARC-Date", date), ("WARC-Block-Digest", own_digest), ("Content-Type", content_type)], body))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response record, in the columns of ``RECORD``.

    ``responses`` has record_id, target_uri, warc_date (strings) and block (the HTTP
    response as captured). A null block counts as empty and gives empty text; a missing
    address or date is left out of the headers. Rows that repeat a response repeat its records.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORD.split(", ")]
        for batch in batches:
            yield pd.DataFrame([r for row in batch.itertuples(index=False) for r in _derive(*row)], columns=columns)

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return responses.select(text("record_id"), text("target_uri"), text("warc_date"),
                            F.coalesce(F.col("block"), F.lit(b"")).alias("block")).mapInPandas(derive, RECORD)
