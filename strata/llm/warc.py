"""Derivatives of web-archive responses: linked metadata and plain-text records.

Every response gives a ``metadata`` record (status and HTTP header, digest, title, links) and
a ``conversion`` record (its text). Both name the response in ``WARC-Refers-To`` and carry
over its address, date and payload digest. Records are read and written as WARC files with
Spark's text source, whose line separator is set to the records' boundaries.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import add_columns
from strata.session import read_table

VERSION = "WARC/1.0"
#: What cuts files into pieces, and how the first piece of a record goes on (or begins a file).
CUT = "\nWARC/1."
FIRST = re.compile(rb"(?:WARC/1\.)?[01]\r\n")
END = re.compile(rb"\r\n\r\n?\Z")
CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.I)
META = re.compile(rb"""<meta\b[^>]*?charset\s*=\s*["']?\s*([\w.:-]+)""", re.I)
#: Byte order marks and what they stand for.
MARKS = [(b"\xef\xbb\xbf", "utf-8"), (b"\xff\xfe", "utf-16-le"), (b"\xfe\xff", "utf-16-be")]
#: Pages that name these charsets are read in the wider one, as browsers do.
WIDER = {"iso-8859-1": "cp1252", "latin1": "cp1252", "latin-1": "cp1252", "us-ascii": "cp1252", "ascii": "cp1252",
         "gb2312": "gb18030", "gbk": "gb18030", "shift_jis": "cp932", "euc-kr": "cp949", "iso-8859-9": "cp1254"}
UNSEEN = re.compile(r"<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.I | re.S)
BREAK = re.compile(r"\s*</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|"
                   r"title|blockquote|pre|hr|body|head|html)\b[^>]*>\s*", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
STATUS = re.compile(r"HTTP/\S+ +(\d{3})\b")
SPACE = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\n\s*")


def page_text(html: str) -> str:
    """The visible text, a line for each block; scripts, styles and comments are left out."""
    text = TAG.sub("", BREAK.sub("\n", SPACE.sub(" ", UNSEEN.sub(" ", html).replace("\n", " "))))
    return LINES.sub("\n", unescape(text)).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _metadata(html: str, payload: str, header: str) -> str:
    title = TITLE.search(html)
    links = ["".join(x) for x in LINK.findall(UNSEEN.sub(" ", html))]
    status = STATUS.match(header)
    fields = [("status", status[1])] if status else []
    fields += [("http-header", line) for line in header.splitlines() if line]
    fields += [("payload-digest", payload), ("payload-length", str(len(html.encode())))]
    if title:
        fields.append(("title", " ".join(unescape(title[1]).split())))
    fields += [("outlink", " ".join(unescape(x).split())) for x in links]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def _derive(values: pa.Array, headers: pa.Array, digests: pa.Array) -> list[pa.Array]:
    payloads, made = [], []
    for html, header, known in zip(values.to_pylist(), headers.to_pylist(), digests.to_pylist()):
        html = html or ""
        payloads.append(known or digest(html.encode()))
        made.append([{"type": kind, "content_type": mime, "content": block,
                      "block_digest": digest(block.encode()), "length": len(block.encode())}
                     for kind, mime, block in (
                         ("metadata", "application/warc-fields", _metadata(html, payloads[-1], header or "")),
                         ("conversion", "text/plain; charset=utf-8", page_text(html)))])
    return [pa.array(payloads, pa.string()), pa.array(made, pa.list_(pa.struct([
        ("type", pa.string()), ("content_type", pa.string()), ("content", pa.string()),
        ("block_digest", pa.string()), ("length", pa.int64())])))]


def record_id(*parts: Column) -> Column:
    """A ``urn:uuid`` that follows from the parts, so a rerun names its records alike."""
    name = F.md5(F.to_json(F.array(*[p.cast("string") for p in parts])))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def derive_records(responses: DataFrame, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for every response.

    Columns: key, record_type, record_id, refers_to, target_uri, date, content_type,
    payload_digest (of the response), block_digest, content_length and content. If the
    responses have ``record_id``, ``date`` or ``payload_digest``, these are carried over; else
    the response's id follows from its key, address and content, the date is null and the
    digest is that of the page as UTF-8. The lines of ``http_header``, if there is one, go into
    the metadata. A null page is empty and gives an empty text; a null address stays null.
    """
    def carried(name: str) -> Column:
        return (F.col(name) if name in responses.columns else F.lit(None)).cast("string")

    source = responses.select(
        F.col(key).alias("key"), F.col(url).alias("target_uri"), F.col(html).alias("html"),
        carried("date").alias("date"), carried("record_id").alias("given"),
        carried("http_header").alias("header"), carried("payload_digest").alias("digest"))
    made = add_columns(
        source, "html", "payload_digest string, made array<struct<type:string,content_type:string,"
        "content:string,block_digest:string,length:long>>", lambda: _derive,
        ["key", "target_uri", "date", "given"], beside=("header", "digest"))
    refers = F.coalesce("given", record_id(F.col("key"), F.col("target_uri"), F.col("payload_digest")))
    return made.select("key", "target_uri", "date", "payload_digest", refers.alias("refers_to"),
                       F.explode("made").alias("r")).select(
        F.col("key").alias(key), F.col("r.type").alias("record_type"),
        record_id(F.col("refers_to"), F.col("r.type")).alias("record_id"), "refers_to",
        "target_uri", "date", "r.content_type", "payload_digest", "r.block_digest",
        F.col("r.length").alias("content_length"), "r.content")


def write_records(records: DataFrame, path: str, created: str) -> None:
    """Write derived records as gzipped WARC files. ``created`` (like
    ``2024-01-31T12:00:00Z``) dates the records; the response's date stays in its own field."""
    fields = [("WARC-Type", F.col("record_type")), ("WARC-Record-ID", F.col("record_id")),
              ("WARC-Date", F.lit(created)), ("WARC-Refers-To", F.col("refers_to")),
              ("WARC-Refers-To-Date", F.col("date")), ("WARC-Target-URI", F.col("target_uri")),
              ("WARC-Payload-Digest", F.col("payload_digest")),
              ("WARC-Block-Digest", F.col("block_digest")), ("Content-Type", F.col("content_type")),
              ("Content-Length", F.col("content_length").cast("string"))]
    head = F.concat_ws("\r\n", F.lit(VERSION), *[F.concat(F.lit(f"{n}: "), v) for n, v in fields])
    records.select(F.concat(head, F.lit("\r\n\r\n"), "content").alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _unchunked(body: bytes) -> bytes:
    """The body without the lengths of its chunks; unchanged if it is not in chunks, as some
    crawlers keep the header but store the joined body."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes, coding: str) -> bytes:
    """The body without gzip or deflate; as far as it can be read, if it is cut short."""
    for bits in {"gzip": [47], "x-gzip": [47], "deflate": [47, -15]}.get(coding, []):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(bits)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def decode_body(header: str, body: bytes) -> str:
    """The page of an HTTP response as text.

    Chunks are joined and gzip or deflate is undone, where the header names them. The charset is
    that of a byte order mark, the header or a ``meta`` tag, in this order; without a known one it
    is UTF-8, or Windows-1252 if the page is not valid UTF-8.
    """
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in header.splitlines()[1:])}
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    for coding in reversed(fields.get("content-encoding", "").lower().split(",")):
        body = _inflated(body, coding.strip())
    for mark, charset in MARKS:
        if body.startswith(mark):
            return body[len(mark):].decode(charset, "replace")
    named = CHARSET.search(fields.get("content-type", "").encode()) or META.search(body[:4096])
    charset = named[1].decode().lower() if named else ""
    try:
        return body.decode(WIDER.get(charset, charset) or "utf-8", "replace" if charset else "strict")
    except (LookupError, UnicodeDecodeError):  # an unknown name, or no name and no UTF-8
        try:
            return body.decode()
        except UnicodeDecodeError:
            return body.decode("cp1252", "replace")


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put records together again that were cut at a line like ``WARC/1.1 is a format``, and part
    their headers from their blocks."""
    def parted(records: list[list[bytes]]) -> pa.RecordBatch:
        halves = [CUT.encode().join(pieces).partition(b"\r\n\r\n") for pieces in records]
        return pa.RecordBatch.from_arrays(
            [pa.array([head.decode("utf-8", "replace") for head, _, _ in halves], pa.string()),
             pa.array([END.sub(b"", block) for _, _, block in halves], pa.binary())], names=["head", "block"])

    held: list[bytes] = []
    for batch in batches:
        whole = []
        for piece in batch.column(0).to_pylist():
            if held and FIRST.match(piece):
                whole.append(held)
                held = []
            held.append(piece)
        yield parted(whole)
    if held:
        yield parted([held])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(headers, content, block)`` of the records in WARC files of version 1.0 or 1.1, gzipped or
    plain: a map of the header fields by lower-case name, and the block as UTF-8 text and as it is
    stored. A block may not hold the line that begins a record."""
    lines = F.filter(F.split("head", "\r\n"), lambda x: F.contains(x, F.lit(":")))
    headers = F.map_from_entries(F.transform(lines, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)), F.trim(F.regexp_replace(x, "^[^:]*:", "")))))
    pieces = spark.read.option("lineSep", CUT).text(path).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(_join_pieces, "head string, block binary") \
        .select(headers.alias("headers"), F.col("block").cast("string").alias("content"), "block")


def _decode_responses(blocks: pa.Array) -> list[pa.Array]:
    headers, pages = [], []
    for block in blocks.to_pylist():
        header, _, body = block.partition(b"\r\n\r\n")
        headers.append(header.decode("utf-8", "replace"))
        pages.append(decode_body(headers[-1], body))
    return [pa.array(headers, pa.string()), pa.array(pages, pa.string())]


def responses(records: DataFrame) -> DataFrame:
    """The response records of ``read_records`` as ``(record_id, url, date, payload_digest,
    http_header, html)``: the digest that the archive gives, and the page by ``decode_body``."""
    field = records["headers"]
    found = records.where(field["warc-type"] == "response").select(
        field["warc-record-id"].alias("record_id"), field["warc-target-uri"].alias("url"),
        field["warc-date"].alias("date"), field["warc-payload-digest"].alias("payload_digest"), "block")
    return add_columns(found, "block", "http_header string, html string", lambda: _decode_responses,
                       ["record_id", "url", "date", "payload_digest"])


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and text records for all stored pages."""
    return derive_records(read_table(spark, data_dir, "pages"))
