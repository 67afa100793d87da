"""WARC archives: written from captured pages, read back, and put together per capture.

Each capture is three records: the request, the response (or a revisit of an
earlier response with the same payload) and its metadata. The request and the
metadata name the response in ``WARC-Concurrent-To``; reading joins the records
through that identifier into one nested row. Spark's text source does the file
work on both sides, as a record ends in an empty line; so archives can lie in
any store that Spark reaches. They are gzip files, each read by one task.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.large_groups import join_groups
from orderstar.llm.row_keys import ROW, keyed_rows
from orderstar.session import fresh_dir
from orderstar.sources.tables import read_table

BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
UNDATED = "1970-01-01T00:00:00Z"
BATCH_BYTES = 4_000_000
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def _record_id(kind: str, row: Column) -> Column:
    parts = F.regexp_replace(F.md5(F.concat(F.lit(f"{kind}:"), row.cast("string"))),
                             "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.concat(F.lit("<urn:uuid:"), parts, F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing empty line, which the writer adds; headers with null values are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), block)


def archive_records(pages: DataFrame, captured_at: str = UNDATED) -> DataFrame:
    """The records (column ``value``) of all pages, three for each.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest ``page_id`` is the response that the others revisit. Null html is
    an empty payload; null URLs are left out of the headers. Each row is a
    capture of its own, also where ``page_id`` is null or repeated; record ids
    are new in every call.
    """
    pages = keyed_rows(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")))
    archive = uuid.uuid4().hex
    record_id = lambda kind, row: _record_id(f"{archive}:{kind}", row)
    pages = pages.withColumns({"size": F.octet_length("html"), "digest": F.sha2("html", 256)})
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", ROW))
    repeated = (pages.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(first.alias("first"), F.count("*").alias("n"))
                .filter("n > 1").select("digest", F.col("first.page_id").alias("first_id"), F.col(f"first.{ROW}").alias("first_row"), "n"))
    groups = fresh_dir(pages.sparkSession, "repeated-payloads")
    repeated.write.parquet(groups)
    repeated = pages.sparkSession.read.schema(repeated.schema).parquet(groups)
    pages = join_groups(pages, repeated, "digest", "n", "left")
    revisits = F.col("first_row") != F.col(ROW)
    uri = F.regexp_replace("url", r"\s", "%20")
    date = ("WARC-Date", F.lit(captured_at))
    response_id = record_id("response", F.col(ROW))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(BREAK))
    response = _record(
        F.when(revisits, "revisit").otherwise("response"), response_id,
        [date, ("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
         ("WARC-Profile", F.when(revisits, F.lit(REVISIT_PROFILE))), ("WARC-Refers-To", record_id("response", F.when(revisits, F.col("first_row")))),
         ("Content-Type", F.lit("application/http;msgtype=response"))],
        F.when(revisits, http).otherwise(F.concat(http, "html")))
    concurrent = ("WARC-Concurrent-To", response_id)
    host = F.coalesce(F.regexp_extract(uri, "://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract(uri, "://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record("request", record_id("request", F.col(ROW)),
                      [date, ("WARC-Target-URI", uri), concurrent, ("Content-Type", F.lit("application/http;msgtype=request"))],
                      F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(BREAK)))
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
                         F.concat(F.lit("revisits-page-id: "), F.when(revisits, F.col("first_id")).cast("string")), F.lit(""))
    metadata = _record("metadata", record_id("metadata", F.col(ROW)),
                       [date, concurrent, ("Content-Type", F.lit("application/warc-fields"))], fields)
    return pages.select(F.explode(F.array(request, response, metadata)).alias("value"))


def write_archives(pages: DataFrame, path: str, captured_at: str = UNDATED) -> None:
    """Write the pages' records as gzip WARC files under ``path``."""
    archive_records(pages, captured_at).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in text.decode("utf-8", "replace").split("\r\n"))
    return {name.lower(): value for name, colon, value in pairs if colon}


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from an archive cut at its empty lines; lengths tell blocks from breaks."""
    mark, rest, headers, length = BREAK.encode(), bytearray(), None, 0
    for piece in pieces:
        rest += piece
        rest += mark
        while True:
            if headers is None:
                while rest[:1] in (b"\r", b"\n"):  # what a file's last break can leave over
                    del rest[:1]
                at = rest.find(mark)
                if at < 0:
                    break
                headers = _headers(bytes(rest[:at]))
                length = int(headers["content-length"])
                del rest[:at + 4]
            if len(rest) < length + 4:
                break
            yield headers, bytes(rest[:length])
            del rest[:length + 4]
            headers = None


def _read_record(headers: dict[str, str], block: bytes) -> dict:
    kind = headers["warc-type"]
    row = {"record_type": kind, "record_id": headers["warc-record-id"], "target_uri": headers.get("warc-target-uri"),
           "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to")}
    if kind == "metadata":
        return row | {"fields": _headers(block)}
    http, _, payload = block.partition(BREAK.encode())
    if kind == "response":
        return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    if kind == "revisit":
        return row | {"payload_bytes": int(_headers(http)["content-length"]),
                      "payload_digest": headers["warc-payload-digest"].removeprefix("sha256:")}
    return row


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; a revisit has the digest and size of the payload it stands for."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, t) for n, t in (
            ("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
            ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()))])
        rows, size = [], 0
        for headers, block in split_records(v.as_py() for b in batches for v in b.column(0)):
            rows.append(_read_record(headers, block))
            size += len(block) + 500
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", BREAK).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id`` and the structs ``response``, ``request`` and ``metadata``.

    A part that the archive lacks is null; records that nothing joins stand alone.
    """
    part = lambda kinds, *fields: F.first(F.when(F.col("record_type").isin(*kinds), F.struct(*fields)), ignorenulls=True)
    kept = [c for c in ("record_type", "record_id", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload")
            if c in records.columns]
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part(["response", "revisit"], *kept).alias("response"),
        part(["request"], "record_id", "target_uri").alias("request"),
        part(["metadata"], "record_id", "fields").alias("metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of a corpus folder, read the archives back, and describe each capture."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    captures = assemble_captures(read_records(spark, path).drop("payload"))
    field = lambda name: F.col("metadata.fields")[name].cast("long")
    return captures.select(field("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
                           "response.record_type", field("revisits-page-id").alias("refers_to"))
