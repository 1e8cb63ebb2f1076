from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest

from strata.llm.warc import decode_body, derive_records, page_text, read_records, responses, write_records

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style>
<script>var t="</p><a href='/no'>";</script></head><body><!-- <p>gone</p> --><h1>Head</h1>
<p>One <b>bo</b>ld &lt;line&gt;<br>two</p><a href="/x">l</a> 1 < 2 <a class=c href='/y?a&amp;b'>m</a></body>"""


def sha1(text: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_page_text():
    assert page_text(PAGE) == "A & B\nHead\nOne bold <line>\ntwo\nl 1 < 2 m"
    assert page_text("") == "" and page_text("plain") == "plain"
    assert page_text("<p>" * 50_000 + "end <script>never closed") == "end"


def test_records_refer_to_their_response(spark):
    rows = [(1, "http://a/", PAGE, 7), (2, None, PAGE, 7), (3, "http://c/", None, 7), (3, "http://c/", None, 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, content int")
    found = derive_records(pages).collect()
    assert len(found) == 8
    first = {r.record_type: r for r in found if r.page_id == 1}
    assert first["metadata"].refers_to == first["conversion"].refers_to
    assert len({first["metadata"].refers_to, *(r.record_id for r in first.values())}) == 3
    assert first["conversion"].content == page_text(PAGE)
    assert "title: A & B\r\noutlink: /x\r\noutlink: /y?a&b\r\n" in first["metadata"].content
    for r in found:
        html = {1: PAGE, 2: PAGE, 3: ""}[r.page_id]
        assert r.payload_digest == sha1(html) and r.block_digest == sha1(r.content)
        assert r.content_length == len(r.content.encode())
    assert derive_records(pages.limit(0)).count() == 0


def test_files_come_back_as_written(spark, tmp_out):
    # A made-up crawl of one page.
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + PAGE
    record = ("WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
              "WARC-Target-URI: http://a/\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n")
    with open(tmp_out + "/crawl.warc.gz", "wb") as f:
        for kind, block in (("warcinfo", "software: none\r\n"), ("response", body)):
            f.write(gzip.compress(record.format(kind, len(block.encode()), block).encode()))
    crawled = responses(read_records(spark, tmp_out + "/crawl.warc.gz"))
    assert [tuple(r) for r in crawled.collect()] == [
        ("<urn:uuid:1>", "http://a/", "2024-01-02T03:04:05Z", None, "HTTP/1.1 200 OK\r\nContent-Type: text/html", PAGE)]
    made = derive_records(crawled, key="url")
    write_records(made, tmp_out + "/derived", "2024-02-01T00:00:00Z")
    back = {r.headers["warc-type"]: r for r in read_records(spark, tmp_out + "/derived").collect()}
    assert set(back) == {"metadata", "conversion"}
    for r in made.collect():
        headers = back[r.record_type].headers
        assert back[r.record_type].content == r.content
        assert headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-record-id"] == r.record_id
        assert headers["warc-refers-to-date"] == "2024-01-02T03:04:05Z"
        assert headers["warc-payload-digest"] == sha1(PAGE) and headers["warc-target-uri"] == "http://a/"


def test_headers_and_digest_of_the_archive_are_kept(spark, tmp_out):
    # A made-up response in Latin-1, whose digest cannot be told from the decoded text.
    page = "<p>caf\u00e9</p>".encode("latin-1")
    known = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    block = b"HTTP/1.1 404 Not Found\r\nServer: none\r\nX-Note: a: b\r\n\r\n" + page
    with open(tmp_out + "/crawl.warc", "wb") as f:
        f.write((f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: {known}\r\n"
                 f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n")
    made = derive_records(responses(read_records(spark, tmp_out + "/crawl.warc")), key="record_id").collect()
    assert [r.payload_digest for r in made] == [known, known]
    content = next(r.content for r in made if r.record_type == "metadata")
    assert content.startswith("status: 404\r\nhttp-header: HTTP/1.1 404 Not Found\r\nhttp-header: Server: none\r\n"
                              f"http-header: X-Note: a: b\r\npayload-digest: {known}\r\n")


def test_both_versions_are_read(spark, tmp_out):
    # Made-up records; one block has lines that look like the beginning of a record.
    blocks = ["first", "a\r\n\r\nWARC/1.1 is a format\nWARC/1.", "", "HTTP/1.1 204 No Content\r\n\r\n", "last\r\n"]
    for version in ("1.0", "1.1"):
        with open(f"{tmp_out}/{version}.warc.gz", "wb") as f:
            for i, block in enumerate(blocks):
                f.write(gzip.compress((f"WARC/{version}\r\nWARC-Type: resource\r\nWARC-Record-ID: {version}-{i}\r\n"
                                       f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n").encode()))
    found = {r.headers["warc-record-id"]: r.content for r in read_records(spark, tmp_out).collect()}
    assert found == {f"{v}-{i}": block for v in ("1.0", "1.1") for i, block in enumerate(blocks)}


TEXT = "<p>caf\u00e9 cr\u00e8me</p>"
CHUNKS = b"5\r\n<p>ca\r\n00B;x=y\r\nf\xc3\xa9 cr\xc3\xa8me<\r\n3\r\n/p>\r\n0\r\n\r\n"


@pytest.mark.parametrize("fields, body, text", [
    ("", TEXT.encode(), TEXT),
    ("", TEXT.encode("latin-1"), TEXT),
    ("Content-Type: text/html; Charset=ISO-8859-1", TEXT.encode("latin-1"), TEXT),
    ("Content-Type: text/html; charset=no-such", TEXT.encode(), TEXT),
    ("content-type: text/html; charset=latin1", b"\xef\xbb\xbf" + TEXT.encode(), TEXT),
    ("", b"\xff\xfe" + TEXT.encode("utf-16-le"), TEXT),
    ("", b'<meta charset="shift_jis">' + "\u6771\u4eac".encode("shift_jis"), '<meta charset="shift_jis">\u6771\u4eac'),
    ("Transfer-Encoding: chunked", CHUNKS, TEXT),
    ("Transfer-Encoding: chunked", TEXT.encode(), TEXT),  # joined by the crawler
    ("Transfer-Encoding: chunked", b"ad\r\nthe first words", "the first words"),  # cut short
    ("Content-Encoding: gzip", gzip.compress(TEXT.encode()), TEXT),
    ("Content-Encoding: gzip", gzip.compress(b"<p>") + gzip.compress(TEXT.encode()), "<p>" + TEXT),
    ("Content-Encoding: deflate", zlib.compress(TEXT.encode())[2:-4], TEXT),
    ("Content-Encoding: gzip", TEXT.encode(), TEXT),  # unpacked by the crawler
    ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked",
     b"%x\r\n%b\r\n0\r\n\r\n" % (len(gzip.compress(CHUNKS)), gzip.compress(CHUNKS)), CHUNKS.decode()),
    ("", b"", ""),
])
def test_pages_are_decoded(fields, body, text):
    assert decode_body("HTTP/1.1 200 OK\r\n" + fields, body) == text


def test_stored_bytes_reach_the_decoder(spark, tmp_out):
    # A made-up crawl: one page in Latin-1, one packed and in chunks.
    packed = gzip.compress(TEXT.encode())
    blocks = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + TEXT.encode("latin-1"),
              b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
              + b"%x\r\n%b\r\n0\r\n\r\n" % (len(packed), packed)]
    with open(tmp_out + "/crawl.warc.gz", "wb") as f:
        for i, block in enumerate(blocks):
            f.write(gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: %d\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
                                  % (i, len(block), block)))
    crawled = responses(read_records(spark, tmp_out))
    assert dict(crawled.select("record_id", "html").collect()) == {"0": TEXT, "1": TEXT}
    made = derive_records(crawled, key="record_id").where("record_type = 'conversion'")
    assert {r.content for r in made.collect()} == {"caf\u00e9 cr\u00e8me"}
