"""Derives WARC metadata and conversion records from response records.

Each response yields a ``metadata`` record with its HTTP headers and page title and
a ``conversion`` record with the page's plain text. Both refer to the response, keep
its target, date and payload digest, and carry a digest of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "record_id string, target_uri string, date string, payload_digest string, block binary"
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "source_payload_digest string, block_digest string, content_type string, block string"
)

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>", re.I)
_TAGS = re.compile(r"</?[a-z!?][^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|\Z)", re.S | re.I)
_CHARSET = re.compile(rb"charset=[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """A WARC labelled digest."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def plain_text(page: str) -> str:
    """Visible text of a page: one line per block element, entities decoded, spaces collapsed."""
    text = _TAGS.sub("", _BREAKS.sub("\n", _HIDDEN.sub("", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def decode(body: bytes, headers: bytes) -> str:
    """The body as text, by the charset that its headers or first kilobyte name, else UTF-8."""
    named = _CHARSET.search(headers) or _CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _records(row) -> Iterator[tuple]:
    raw = bytes(row.block) if row.block is not None else b""
    headers, _, body = raw.partition(b"\r\n\r\n")
    page = decode(body, headers)
    title = _TITLE.search(page)
    source_digest = row.payload_digest or digest(body)
    fields = [f"source-{line}" for line in headers.decode("latin-1").split("\r\n")[1:] if ":" in line]
    if title:
        fields.insert(0, f"title: {' '.join(html.unescape(title[1]).split())}")
    for kind, mime, block in (
        ("metadata", "application/warc-fields", "".join(f"{f}\r\n" for f in fields)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    ):
        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{row.record_id} {kind} {row.target_uri} {source_digest}")
        yield f"<urn:uuid:{own}>", kind, row.record_id, row.target_uri, row.date, source_digest, digest(block.encode()), mime, block


def derive_records(responses: DataFrame) -> DataFrame:
    """One metadata and one conversion record for every response record.

    Record ids follow from the response, so a repeated task writes the same ones.
    A null or empty block gives empty derivatives that still refer to their
    source; a missing payload digest is computed from the body. Other columns are
    ignored.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield pd.DataFrame([r for row in batch.iloc[at : at + 256].itertuples() for r in _records(row)], columns=names, dtype=object)

    wanted = [f.split()[0] for f in RESPONSE_SCHEMA.split(", ")]
    return responses.select(*wanted).mapInPandas(convert, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.1 files, one per partition."""

    def field(name: str, column: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), column, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Target-URI", F.col("target_uri")), field("WARC-Date", F.col("date")),
        field("WARC-Source-Payload-Digest", F.col("source_payload_digest")), field("WARC-Block-Digest", F.col("block_digest")),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length("block").cast("string")),
    )
    # Two line ends close a WARC record, so they serve as the line separator.
    records.select(F.concat(header, F.lit("\r\n"), "block").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
