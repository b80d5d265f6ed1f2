"""Derive metadata and plain-text records from archived web responses.

Every response yields a ``metadata`` and a ``conversion`` record in WARC 1.1
form. Both name the response in WARC-Refers-To; the metadata record lists the
response's headers and digest, and the record that holds its text.
"""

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

RECORDS = (
    "page_id long, record_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, block_digest string, content string, record binary"
)
_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|li|"
                    r"main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
_TAG = re.compile(r"""<[A-Za-z/!?](?:[^<>"']|"[^"<]*"|'[^'<]*')*+>""")


def page_text(markup: str) -> str:
    """The visible text of a page, one line for each block."""
    text = _TAG.sub("", _BLOCK.sub("\n", _UNSEEN.sub(" ", markup)))
    lines = (" ".join(x.split()) for x in html.unescape(text).split("\n"))
    return "\n".join(x for x in lines if x)


def digest(content: bytes) -> str:
    """SHA-1 in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response_id(page_id: int | None, url: str | None) -> str:
    """The identifier of a response that was stored without one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def warc_record(headers: list[tuple[str, str | None]], content: bytes) -> bytes:
    """A whole record; headers without a value are left out."""
    head = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in headers if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def derive(page_id: int | None, url: str | None, markup: str | None, refers_to: str | None,
           headers: str | None, date: str) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    payload = (markup or "").encode()
    source, refers_to = digest(payload), refers_to or response_id(page_id, url)
    made = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {k}')}>" for k in ("metadata", "conversion")}
    title = _TITLE.search(markup or "")
    fields = [
        ("source-digest", source),
        ("source-length", str(len(payload))),
        *((f"source-header-{k.strip().lower()}", v) for k, _, v in (
            line.partition(":") for line in (headers or "").splitlines()) if v),
        ("title", html.unescape(title[1]) if title else None),
        ("plain-text", made["conversion"]),
    ]
    contents = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v is not None)),
        "conversion": ("text/plain; charset=utf-8", page_text(markup or "")),
    }
    rows = []
    for kind, (media, content) in contents.items():
        block = content.encode()
        record = warc_record([
            ("WARC-Type", kind), ("WARC-Record-ID", made[kind]), ("WARC-Date", date), ("WARC-Target-URI", url),
            ("WARC-Refers-To", refers_to), ("WARC-Block-Digest", digest(block)), ("Content-Type", media),
        ], block)
        rows.append((page_id, kind, made[kind], refers_to, url, source, digest(block), content, record))
    return rows


def derivatives(responses: DataFrame, date: str) -> DataFrame:
    """Two records for every response (page_id, url, html).

    If there are string columns ``record_id`` and ``headers`` (lines of
    ``name: value``), they are used; otherwise the identifier follows from
    page_id and url. ``date`` is the records' WARC-Date. A null page is an
    empty one; a null url leaves out the target. Repeated rows repeat.
    """
    own = [(F.col(c) if c in responses.columns else F.lit(None)).cast("string").alias(c) for c in ("record_id", "headers")]
    types = [pa.int64(), *[pa.string()] * 7, pa.binary()]
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [r for row in zip(*(c.to_pylist() for c in part.columns)) for r in derive(*row, date)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return responses.select(F.col("page_id").cast("long"), "url", "html", *own).mapInArrow(convert, RECORDS)
