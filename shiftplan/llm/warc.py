"""Derived WARC records: metadata and plain text of archived web responses.

Each response leads to two records that name it in ``WARC-Refers-To`` and keep its target and date. The
``metadata`` record has the response's status and headers, its payload digest, the page's title and its
links. The ``conversion`` record has the page's text. Records follow WARC/1.1 and can be written to a file
one after another.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .staging import read_table

FIELDS = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
TAG = re.compile(r"<!--|</?([a-z][a-z0-9]*)[^>]*>|<[!?][^>]*>", re.I)
#: Elements whose content is not text of the page; without an end tag, only the first two hide all that follows.
HIDDEN = ("script", "style", "noscript", "template", "title")
END = {name: re.compile(rf"</{name}\s*>", re.I) for name in HIDDEN} | {"<!--": re.compile("-->")}
ENDLESS = ("script", "style", "<!--")
#: Elements that start a new line.
BLOCK = set("address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li main "
            "nav ol p pre section table td th tr ul".split())
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CHARSET = re.compile(r"^content-type:.*charset=[\"']?([\w.:-]+)", re.I | re.M)
ROWS_AT_ONCE = 500


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest, as WARC headers have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _spaced(text: str) -> str:
    return " ".join(html.unescape(text).split())


def read_page(page: str) -> tuple[str, str, list[str]]:
    """Title, visible text and link targets of a page, in one pass from tag to tag.

    The text has one line for each block that has any; the links are in their order, each once. What is left open
    is looked for once only, so the time grows with the page's length, however broken it is.
    """
    title, pieces, links = "", [], {}
    at, last, endless = 0, page.rfind(">") + 1, set()
    while tag := TAG.search(page, at, last):
        pieces.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[1] or tag[0]).lower()
        if name in BLOCK:
            pieces.append("\n")
        elif name == "a" and (href := HREF.search(tag[0])):
            links[html.unescape(href[1] or href[2] or href[3] or "").strip()] = None
        elif name in END and not tag[0].startswith("</") and name not in endless:
            end = END[name].search(page, at)
            if end:
                title = title or (_spaced(page[at:end.start()]) if name == "title" else "")
                pieces.append(" ")
                at = end.end()
            elif name in ENDLESS:
                return title, _lines(pieces), list(links)
            else:
                endless.add(name)
    pieces.append(page[at:])
    return title, _lines(pieces), list(links)


def _lines(pieces: list[str]) -> str:
    return "\n".join(filter(None, map(_spaced, "".join(pieces).split("\n"))))


def resolved(target: str, base: str) -> str:
    """The address that a link on the page ``base`` leads to."""
    try:
        return " ".join(urljoin(base, target).split())
    except ValueError:  # a target that is no address, such as one with half a bracket
        return " ".join(target.split())


def decoded(payload: bytes | str, http_headers: str) -> str:
    """A payload as text. Bytes are read in the character set that the headers name, or else as UTF-8."""
    if isinstance(payload, str):
        return payload
    charset = CHARSET.search(http_headers)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived_id(source_id: str, kind: str) -> str:
    """A record id that is the same each time the same response is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"


def record(kind: str, source: dict, content_type: str, block: bytes) -> tuple[str, bytes]:
    """Id and bytes of a record that refers to ``source``."""
    own_id = derived_id(source["record_id"], kind)
    headers = {"WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Refers-To": source["record_id"],
               "WARC-Target-URI": source["target_uri"],
               "WARC-Date": source["date"], "WARC-Block-Digest": digest(block), "Content-Type": content_type,
               "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in headers.items())
    return own_id, f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def derive(source: dict) -> Iterator[tuple[str, str, str, bytes]]:
    """Kind, id, payload digest of the response, and bytes, for both records of a response."""
    source = {name: value or "" for name, value in source.items()}
    payload = source["payload"]
    page = decoded(payload, source["http_headers"])
    payload_digest = source["payload_digest"] or digest(payload if isinstance(payload, bytes) else payload.encode("utf-8", "replace"))
    title, text, links = read_page(page)
    fields = [("source-payload-digest", payload_digest), ("title", title)]
    fields += [("source-header", line) for line in source["http_headers"].splitlines() if line.strip()]
    fields += [("outlink", link) for link in dict.fromkeys(resolved(link, source["target_uri"]) for link in links)]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")
    for kind, content_type, block in (("metadata", "application/warc-fields", metadata),
                                      ("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))):
        own_id, data = record(kind, source, content_type, block)
        yield kind, own_id, payload_digest, data


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """Two records for every row of ``responses``.

    Reads the columns of ``FIELDS`` and the column ``key``, which stays; others are ignored. ``payload`` is text or,
    as archived, binary. ``payload_digest`` may be missing or null: then the digest of the payload is computed. Returns
    ``key``, ``warc_type``, ``record_id``, ``refers_to``, ``source_digest`` and the record's bytes in ``record``. Nulls are
    empty: an empty page has a conversion record without text. Repeated responses give repeated records.
    """
    names = [key, "warc_type", "record_id", "refers_to", "source_digest", "record"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE)):
                rows = [(k, kind, own_id, source["record_id"], source_digest, data)
                        for k, *values in zip(*(c.to_pylist() for c in part.columns))
                        for source in [dict(zip(FIELDS, values))]
                        for kind, own_id, source_digest, data in derive(source)]
                kinds = [part.schema.field(0).type, *[pa.string()] * 4, pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    kind = responses.schema[key].dataType.simpleString()
    if "payload_digest" not in responses.columns:
        responses = responses.withColumn("payload_digest", F.lit(None).cast("string"))
    return responses.select(key, *FIELDS).mapInArrow(run, f"`{key}` {kind}, {', '.join(f'{n} string' for n in names[1:-1])}, record binary")


def archived_pages(pages: DataFrame, date: str) -> DataFrame:
    """Crawled pages as responses of ``date``, with the headers that a server sends with them."""
    size = F.octet_length(F.coalesce("html", F.lit(""))).cast("string")
    name = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    groups = [F.substr(name, F.lit(at), F.lit(n)) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return pages.select(
        "page_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"), F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size).alias("http_headers"),
        F.col("html").alias("payload"))


def page_derivatives(spark: SparkSession, data_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Metadata and text records of all crawled pages."""
    return derivatives(archived_pages(read_table(spark, data_dir, "pages"), date), "page_id")
