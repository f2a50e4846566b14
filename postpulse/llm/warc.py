"""Derive linked WARC records from captured pages.

Each captured response gives two more records that refer to it:

``metadata``    fields found in the page: title, language and outgoing links;
``conversion``  the page's plain text.

Both carry ``WARC-Refers-To`` with the response's record id, its target URI and
date, and its payload digest, and have digests of their own. The response's
HTTP headers, if given, go into the metadata record line by line.

A null page counts as an empty one and still gives both records; a null URL
leaves out the target URI. Repeated rows give repeated records, and a rerun
gives the same ones: both records have the date of the capture, or
:data:`UNKNOWN_DATE`. A page is read in one pass, so broken markup takes no
longer than any other; what is not a tag is text. An empty table has no records.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import quote, urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A quote opens a value only after an equals sign; elsewhere it is a stray one.
VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
TAG = re.compile(rf"</?([a-zA-Z][^\s/>]*+)(?:[^>=]++|{VALUE}|=)*+>")
#: A tag whose quotes do not count.
PLAIN_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*+)[^>]*+>")
LANGUAGE = re.compile(r"\slang\s*+=\s*+[\"']?([^\s\"'>]+)", re.I)
LINK = re.compile(r"\shref\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is not shown; the name is followed by white space, a slash or the end of the tag, unlike in <style-guide>.
HIDDEN = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I) for name in ("script", "style", "template", "noscript")}
#: Elements that stand on lines of their own.
BLOCKS = set("address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul".split())
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
#: Characters that a URL in a header line must not have as they are.
UNSAFE = re.compile(r"[\x00-\x20\x7f-\xa0]|\s")
#: WARC-Date where nobody says when a page was captured.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def split_markup(page: str) -> Iterator[tuple[str, str, str]]:
    """Text and tags of a page in order, in one pass: ``(text, tag, name)`` with the text before each tag.

    Comments and hidden elements stand as tags without a name. If a
    quoted value would swallow the rest of the page, quotes do not count from there on.
    """
    start = at = 0
    last, tags = page.rfind(">"), TAG
    while 0 <= (at := page.find("<", at)) < last:
        name, follows = "", page[at + 1 : at + 2]
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif follows in ("!", "?"):
            name, end = follows, page.find(">", at) + 1
        elif follows == "/" or (follows.isascii() and follows.isalpha()):
            tag = tags.match(page, at)
            if not tag and PLAIN_TAG.match(page, at):
                tags = PLAIN_TAG
                tag = tags.match(page, at)
            if not tag:
                at += 1
                continue
            name, end = tag[1].lower(), tag.end()
            if name in HIDDEN and follows != "/":
                closed = HIDDEN[name].search(page, end)
                name, end = "", closed.end() if closed else len(page)
        else:
            at += 1
            continue
        yield page[start:at], page[at:end], name
        start = at = end
    # An unclosed comment hides the rest even where no tag follows.
    rest = page[start:]
    yield rest.partition("<!--")[0], "", ""


def clean_text(parts: list[str]) -> str:
    """Pieces of text as one, with entities resolved and one line for each block."""
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape("".join(parts)))).strip()


def safe_url(url: str) -> str:
    """A URL that fits a header line: control characters and white space percent-encoded."""
    return UNSAFE.sub(lambda found: quote(found[0]), url)


def read_page(url: str, page: str) -> tuple[str, str]:
    """The metadata fields of a page, one on each line, and its plain text."""
    body, titles, language, links = [], [], None, []
    into = body
    for text, tag, name in split_markup(page):
        into.append(text.replace("\n", " "))
        if name == "title":
            if tag[1] != "/":
                titles.append([])
            into = body if tag[1] == "/" else titles[-1]
        elif name in BLOCKS:
            into.append("\n")
        if not name or name == "title":
            body.append(" ")
        elif name == "html" and language is None:
            language = LANGUAGE.search(tag)
        elif name == "a" and tag[1] != "/" and (link := LINK.search(tag)):
            links.append(html.unescape(link[1] or link[2] or link[3] or "").strip())
    fields = [("title", clean_text(titles[0]).replace("\n", " "))] if titles else []
    fields += [("language", language[1])] if language else []
    for target in links:
        try:
            fields.append(("outlink", safe_url(urljoin(url, target))))
        except ValueError:  # not a URL
            fields.append(("outlink", safe_url(target)))
    return "".join(f"{name}: {value}\r\n" for name, value in fields), clean_text(body)


def utc_date(time: Column) -> Column:
    """A timestamp in the form of WARC-Date, whatever time zone the session has."""
    seconds = F.unix_seconds(time)
    day, rest = F.floor(seconds / 86400).cast("int"), F.pmod(seconds, F.lit(86400))
    clock = [F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60]
    return F.when(time.isNotNull(), F.format_string("%sT%02d:%02d:%02dZ", F.date_from_unix_date(day).cast("string"), *clock))


def record_urn(*parts: Column) -> Column:
    """A record id that depends on ``parts`` alone, in the form of a UUID."""
    text = F.md5(F.concat_ws("\n", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def labelled_digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content.cast("binary"), 256))


def derive_records(pages: DataFrame) -> DataFrame:
    """Two records for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``, and may have ``record_id``
    (of the response), ``captured_at`` (timestamp) and ``http_headers`` (text).
    Returns ``page_id``, ``warc_type``, ``record_id``, ``refers_to``,
    ``source_digest``, ``block_digest``, ``header`` (the WARC header lines) and
    ``block`` (the content); header, block and two line ends make a record.
    """
    given = set(pages.columns)
    source = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        (F.col("record_id") if "record_id" in given else record_urn(F.lit("response"), F.col("page_id"), F.col("url"))).alias("response_id"),
        (utc_date(F.col("captured_at")) if "captured_at" in given else F.lit(None).cast("string")).alias("date"),
        (F.col("http_headers") if "http_headers" in given else F.lit(None).cast("string")).alias("http_headers"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [read_page(url or "", page) for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True)]
            batch = batch.set_column(batch.schema.get_field_index("url"), "url", pa.array([url and safe_url(url) for url in batch.column("url").to_pylist()], pa.string()))
            columns = [*batch.columns, pa.array([x[0] for x in made], pa.string()), pa.array([x[1] for x in made], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "fields", "plain"]).drop_columns(["html"])

    read = source.withColumn("source_digest", labelled_digest(F.col("html"))).mapInArrow(
        run, "page_id long, url string, response_id string, date string, http_headers string, source_digest string, fields string, plain string"
    )
    source_lines = F.coalesce(F.regexp_replace(F.trim("http_headers"), r"([^\r\n]+)[\r\n]*", "http-header: $1\r\n"), F.lit(""))
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("kind"), F.concat(source_lines, "fields").alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("kind"), F.col("plain").alias("block")),
    )
    records = (
        read.select("page_id", "url", "response_id", "date", "source_digest", F.inline(kinds))
        .withColumn("record_id", record_urn(F.col("warc_type"), F.col("response_id")))
        .withColumn("block_digest", labelled_digest(F.col("block")))
    )

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("warc_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("response_id")),
        line("WARC-Refers-To-Target-URI", F.col("url")),
        line("WARC-Refers-To-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.coalesce("date", F.lit(UNKNOWN_DATE))),
        line("WARC-Payload-Digest", F.col("source_digest")),
        line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("kind")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    return records.select("page_id", "warc_type", "record_id", F.col("response_id").alias("refers_to"), "source_digest", "block_digest", header.alias("header"), "block")
