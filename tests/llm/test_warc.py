"""Derived records keep what they must of their response. The pages are made up."""

from __future__ import annotations

import time

import pytest

from shiftplan.llm import warc

PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><script>var t="</p>";</script>
<h1>Head</h1><p>One <b>two</b><br>three &lt;3 &eacute;</p><a href="/x?a=1&amp;b=2">link</a> <a class=c href='http://[bad'>bad</a><a href="/x?a=1&amp;b=2">again</a></body></html>"""


def read(record):
    """Headers and block of one WARC record."""
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and rest[int(headers["Content-Length"]):] == b"\r\n\r\n"
    return headers, rest[:-4]


def test_records_refer_to_their_response(spark):
    rows = [(1, "http://example.com/a b", PAGE, "x"), (2, None, None, "x"),
            (None, "http://example.com/", "plain text < 5", "x"), (1, "http://example.com/a b", PAGE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record string")
    responses = warc.archived_pages(pages, "2024-01-01T00:00:00Z")
    source = {r.page_id: r for r in responses.collect()}
    got = warc.derivatives(responses, "page_id").collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        headers, block = read(r.record)
        assert headers["WARC-Refers-To"] == r.refers_to == source[r.page_id].record_id
        assert headers["WARC-Block-Digest"] == warc.digest(block) and r.source_digest == warc.digest((source[r.page_id].payload or "").encode())
        assert headers["WARC-Record-ID"] == r.record_id != r.refers_to and headers["WARC-Type"] == r.warc_type
    blocks = {(r.page_id, r.warc_type): read(r.record)[1].decode() for r in got}
    assert blocks[1, "conversion"] == "Head\nOne two\nthree <3 é\nlink badagain"
    fields = blocks[1, "metadata"].split("\r\n")
    assert "title: A & B" in fields and fields.count("outlink: http://example.com/x?a=1&b=2") == 1
    assert "source-header: Content-Type: text/html; charset=utf-8" in fields
    assert blocks[None, "conversion"] == "plain text < 5" and blocks[2, "conversion"] == ""
    assert warc.derivatives(responses.limit(0), "page_id").count() == 0


@pytest.mark.parametrize("piece", ["<script ", "<script>", "<title>x ", "<!-- ", "<a href=", "<noscript>a", "< <p", "</p", "<p>a <b>c ", "<a href='x' >y"])
def test_time_grows_with_the_length_of_a_broken_page(piece):
    start = time.monotonic()
    warc.read_page(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 3


def test_pages_with_open_elements():
    assert warc.read_page("<head><title>T</title><p>one<noscript>two") == ("T", "onetwo", [])
    assert warc.read_page("one<script>var two;") == ("", "one", [])
    assert warc.read_page("one <two <b>three</b> 4 > 3 <") == ("", "one three 4 > 3 <", [])


def test_archived_bytes_keep_their_digest_and_character_set(spark):
    page = "<p>déjà vu</p>".encode("latin-1")
    rows = [(1, "<urn:1>", "http://example.com/", None, "Content-Type: text/html; charset=ISO-8859-1", page, None),
            (2, "<urn:2>", "http://example.com/", None, None, page, "sha1:AS-ARCHIVED")]
    responses = spark.createDataFrame(rows, "page_id int, record_id string, target_uri string, date string, http_headers string, "
                                            "payload binary, payload_digest string")
    got = {(r.page_id, r.warc_type): r for r in warc.derivatives(responses, "page_id").collect()}
    assert read(got[1, "conversion"].record)[1].decode() == "déjà vu"
    assert got[1, "metadata"].source_digest == warc.digest(page) and got[2, "metadata"].source_digest == "sha1:AS-ARCHIVED"
