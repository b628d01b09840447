"""Derived archive records: metadata and plain text of archived web responses.

Each response gives two records that point back at it: a metadata record with its
title, outgoing links and the headers it came with, and a conversion record with its
text.  Record ids follow from the response's id, so a second run gives the same ones.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What opens a part of a page that is not shown, and what closes it.
_UNSEEN = re.compile(r"<!--|<!doctype|<(?:script|style|noscript|template)\b", re.IGNORECASE)
_UNSEEN_END = {"<!--": re.compile("-->"), "<!doctype": re.compile(">")} | {
    f"<{name}": re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "noscript", "template")}
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.IGNORECASE | re.DOTALL)
_TITLE_END = re.compile(r"</title\s*>", re.IGNORECASE)
_ANCHOR = re.compile(r"<a\b", re.IGNORECASE)
_TARGET = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|nav|header|footer|blockquote|pre|hr)\b[^>]*>",
                    re.IGNORECASE)
_TAG = re.compile(r"</?[a-zA-Z][^>]*>")
_BLANKS, _LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n[\s]*")

PAGE = pa.struct([("title", pa.string()), ("text", pa.string()), ("links", pa.list_(pa.string()))])


def _shown(page: str) -> str:
    """The page with a space for each comment, script, style, template and declaration.

    An open script or style hides the rest; whatever else is never closed stays.
    """
    kept, place, open_ = [], 0, set()
    for start in _UNSEEN.finditer(page):
        kind = start[0].lower()
        if start.start() < place or kind in open_:
            continue
        end = _UNSEEN_END[kind].search(page, start.end())
        if end or kind in ("<script", "<style"):
            kept += [page[place:start.start()], " "]
            place = end.end() if end else len(page)
        else:
            open_.add(kind)
    return "".join(kept) + page[place:]


def _links(body: str) -> list[str]:
    """Targets of the anchors: the first one in each tag, closed or not."""
    found, place, target = [], 0, None
    while anchor := _ANCHOR.search(body, place):
        place = anchor.end()
        if target is None or target.start() < place:
            target = _TARGET.search(body, place)
            if not target:
                break
        if body.find(">", place, target.start()) < 0:
            found.append(html.unescape(next(filter(None, target.groups()), "")))
            place = target.end()
    return found


def _without(pattern: re.Pattern, text: str, replacement: str, end: int) -> str:
    """``text`` with the pattern replaced before ``end``, behind which nothing closes it."""
    return pattern.sub(replacement, text[:end]) + text[end:]


def read_page(page: str | None) -> dict:
    """Title, visible text (a line per block) and link targets of an HTML page.

    Time grows with the page's length, however many tags are left open.
    """
    page = page or ""
    titles = [0, *(end.end() for end in _TITLE_END.finditer(page))]
    title = _TITLE.search(page, 0, titles[-1])
    body = _shown(page)
    ends = [0, *(end.end() for end in _TITLE_END.finditer(body))]
    text = _without(_TITLE, body, " ", ends[-1])
    for pattern, replacement in ((_BREAK, "\n"), (_TAG, "")):
        text = _without(pattern, text, replacement, text.rfind(">") + 1)
    text = html.unescape(text)
    return {"title": html.unescape(title[1]).strip() if title else "",
            "text": _LINES.sub("\n", _BLANKS.sub(" ", text)).strip(), "links": _links(body)}


def read_pages(pages: pa.Array) -> pa.Array:
    return pa.array([read_page(p) for p in pages.to_pylist()], PAGE)


def derived_id(record_id: str, kind: str) -> Column:
    """A record id of its own for what is derived from a record: a digest set as a UUID."""
    digest = F.sha2(F.concat_ws(" ", F.lit(kind), F.col(record_id)).cast("binary"), 256)
    parts = [F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-8"), parts[2], F.lit("-8"),
                    parts[3], F.lit("-"), parts[4])


def derivatives(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two records per response: its metadata and its text.

    ``responses`` has record_id, target_uri, date, http_headers, payload and
    payload_digest; ``keep`` names further columns to carry along.  Returns those and
    record_id, record_type, refers_to, target_uri, date, content_type, source_headers,
    source_digest, block_digest and block.  A null payload is an empty page; a null
    record_id gives records that refer to nothing.
    """
    parts = F.arrow_udf(read_pages, "struct<title: string, text: string, links: array<string>>")
    page = responses.withColumn("_page", parts("payload"))
    fields = F.concat_ws("\r\n", F.concat(F.lit("title: "), F.regexp_replace("_page.title", r"\s+", " ")),
                         F.transform("_page.links", lambda link: F.concat(F.lit("outlink: "), link)))
    kinds = [("metadata", "application/warc-fields", fields), ("conversion", "text/plain; charset=utf-8", F.col("_page.text"))]
    records = F.array(*[F.struct(
        derived_id("record_id", kind).alias("record_id"), F.lit(kind).alias("record_type"),
        F.lit(content).alias("content_type"), block.alias("block")) for kind, content, block in kinds])
    made = page.select(*(keep or []), F.col("record_id").alias("refers_to"), "target_uri", "date",
                       F.col("http_headers").alias("source_headers"),
                       F.col("payload_digest").alias("source_digest"), F.explode(records).alias("made"))
    digest = F.concat(F.lit("sha256:"), F.sha2(F.col("made.block").cast("binary"), 256))
    return made.select(*(keep or []), "made.record_id", "made.record_type", "refers_to", "target_uri", "date",
                       "made.content_type", "source_headers", "source_digest", digest.alias("block_digest"), "made.block")


def record_bytes() -> Column:
    """The records of ``derivatives`` in archive file format, one binary value each."""
    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    def bracketed(column: str) -> Column:
        return F.concat(F.lit("<"), F.col(column), F.lit(">"))

    head = F.concat(F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")),
                    line("WARC-Record-ID", bracketed("record_id")), line("WARC-Refers-To", bracketed("refers_to")),
                    line("WARC-Target-URI", F.col("target_uri")),
                    line("WARC-Date", F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
                    line("WARC-Block-Digest", F.col("block_digest")), line("Content-Type", F.col("content_type")),
                    line("Content-Length", F.octet_length("block")))
    return F.concat(head, F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n")).cast("binary")
