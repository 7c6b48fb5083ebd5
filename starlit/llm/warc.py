"""Web pages as WARC archives: writing them, and reading captures back.

A capture is three records: the request, the response (or a revisit, if the
same payload is in the archive already) and metadata.  The request and the
metadata name the response in ``WARC-Concurrent-To``.

HTML is text and so are the headers, so archives are written by Spark's text
writer, into any store that Spark reaches.  Reading goes by each record's
``Content-Length`` and takes any bytes.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlit.llm.rows import told_apart
from starlit.session import shared_dir

#: Records in one archive file; a file is read as a whole.
FILE_RECORDS = 6_000
#: With so many repeated payloads at most, they are looked up without moving the pages.
SENT_PAYLOADS = 200_000
#: Shorter payloads are stored each time.
SHORTEST_REVISITED = 100


def _record_id(role: str, page: Column, digest: Column) -> Column:
    """An id for a part of a capture; ``page`` holds ``page_id`` and ``nth``."""
    name = F.md5(F.concat_ws(":", F.lit(role), page["page_id"].cast("string"), page["nth"].cast("string"), digest))
    return F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """A record but for its last newline, which the text writer adds."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers, ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string"))]
    # A null header is left out.
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in lines], F.lit("\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as archives into the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` (nulls last) is stored; the others become revisits of
    it.  A null ``html`` is an empty payload; line ends in a URL are
    percent-encoded and a null URL is left out.  Rows that repeat a ``page_id``
    are captures of their own.  Other columns are ignored.
    """
    shared_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = told_apart(pages.select("page_id", "url", "html"), "page_id")
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "nth")
    page = pages.select(place.alias("page"), F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    # Only payloads that come again are looked up.
    again = (
        pages.where(F.octet_length("html") >= SHORTEST_REVISITED)
        .groupBy(F.sha2("html", 256).alias("of_digest"))
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
        .checkpoint()
    )
    if again.count() <= SENT_PAYLOADS:
        again = F.broadcast(again)
    found = page.join(again, F.col("digest") == F.col("of_digest"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    response = _record_id("response", F.col("page"), F.col("digest"))
    shared = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    answer = _record(
        F.when(revisit, "revisit").otherwise("response"),
        response,
        [
            *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first"), F.col("digest")))),
        ],
        "application/http;msgtype=response",
        F.when(revisit, http).otherwise(F.concat(http, "html")),
    )
    beside = [*shared, ("WARC-Concurrent-To", response)]
    asked = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    request = _record(F.lit("request"), _record_id("request", F.col("page"), F.col("digest")), beside, "application/http;msgtype=request", asked)
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    fields = F.concat(line("page", F.col("page.page_id")), line("first-page", F.when(revisit, F.col("first.page_id"))))
    metadata = _record(F.lit("metadata"), _record_id("metadata", F.col("page"), F.col("digest")), beside, "application/warc-fields", fields)
    found.select(F.explode(F.array(request, answer, metadata))).write.option("maxRecordsPerFile", FILE_RECORDS).option("lineSep", "\n").option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, compressed or not."""
    archive = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (start := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", start)
        lines = archive[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers.get("content-length", 0))
        yield headers, archive[end + 4 : at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``."""
    names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [(*map(headers.get, names), block) for headers, block in parse_records(content)]
                yield pd.DataFrame(rows, columns=["type", "record_id", "concurrent_to", "refers_to", "url", "digest", "block"])

    schema = "type string, record_id string, concurrent_to string, refers_to string, url string, digest string, block binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parsed, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``url, request, response, metadata``.

    Requests and metadata are joined to the response they are concurrent to;
    all three meet in one shuffle on its id.  Parts that are missing are null.
    ``response`` holds ``type, record_id, refers_to, digest`` (as declared),
    ``http`` (the header) and ``payload``.
    """
    text = F.col("block").cast("string")
    split = F.when(F.col("type").isin("response", "revisit"), F.locate("\r\n\r\n", text))
    # Everything before the blank line is ASCII, so characters are bytes there.
    answer = F.struct(
        "type", "record_id", "refers_to", "digest", F.substring("block", F.lit(1), split).cast("string").alias("http"), F.substring("block", split + 4, F.length("block")).alias("payload")
    )
    part = lambda kind, value: F.first(F.when(F.col("type").isin(*kind), value), ignorenulls=True)
    return (
        records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture"))
        .agg(
            F.first("url", ignorenulls=True).alias("url"),
            part(["request"], text).alias("request"),
            part(["response", "revisit"], answer).alias("response"),
            part(["metadata"], text).alias("metadata"),
        )
        .drop("capture")
    )


def capture_summary(captures: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of captures of this module's archives.

    A revisit's size and digest are those of the full payload, which its
    headers keep; a response's are taken from the payload itself.
    """
    full = F.col("response.type") == "response"
    field = lambda name: F.regexp_extract("metadata", rf"(?:^|\n){name}: (-?\d+)", 1)
    number = lambda name: F.when(field(name) != "", field(name)).cast("long")
    return captures.select(
        number("page").alias("page_id"),
        F.when(full, F.length("response.payload")).otherwise(F.regexp_extract("response.http", r"Content-Length: (\d+)", 1).cast("int")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("response.payload", 256)).otherwise(F.substring_index("response.digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number("first-page").alias("refers_to"),
    )
