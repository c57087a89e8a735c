"""Write web pages as WARC 1.1 with payload deduplication, and extract pages from WARC records.

Spark builds the records and tasks write them to a staging directory. Only files from successful
attempts are moved to the output directory, so a lost executor leaves no partial or duplicate files.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

from farelake.llm.batches import ColumnBatch, iter_rows, map_batches
from farelake.llm.columns import sanitize_text
from farelake.llm.warc_records import RECORD_END
from farelake.relational.joins import join_lookup
from farelake.session import materialize
from farelake.sources.store import Store
from farelake.sources.task_files import exists, resolve_file_system

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1024**3

# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_LEVEL = 3


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    gzip: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Append one record per (`page_id`, `url`, `html`) to `folder` and return each new `archive`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` gets a response
    record and the others get revisit records. Duplicate rows produce identical records. A null
    `page_id` sorts last, a null `html` is treated as empty, and a null `url` becomes `about:blank`.
    Line breaks in URLs are percent-encoded. Pages are never split across records. Empty input
    writes no archive, and other columns are ignored.
    """
    payload = sanitize_text("html").cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    duplicates = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_originals = join_lookup(
        payloads, materialize(duplicates.drop("copies")), ["digest"], "left"
    )
    records = with_originals.select(
        _record(captured_at or datetime.now(UTC)).alias("record")
    )

    store = Store(pages.sparkSession, folder)
    folder = store.qualify(folder)
    with store.work_folder(folder) as staging_dir:
        write = partial(_write_archives, staging_dir, gzip, archive_bytes)
        staged = materialize(map_batches(records, write, "archive string"))
        return materialize(
            map_batches(
                staged, partial(_publish, staging_dir, folder), "archive string"
            )
        )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the response and revisit records returned by `read_warc`.

    Returns `page_id`, `url`, `record_type`, `refers_to` (the original page), `payload`,
    `payload_bytes` and `payload_digest`. A response's size and digest are computed from its stored
    bytes. A revisit has no payload, so the original's size and digest come from its headers. Page
    IDs are null for records written by other tools.
    """
    headers, block = col("headers"), col("block")
    record_type = headers["warc-type"]
    is_response = record_type == "response"
    # Latin-1 has one character per byte, so the string length equals the byte length.
    http_headers = substring_index(decode(block, "ISO-8859-1"), "\r\n\r\n", 1)
    payload = when(
        is_response, substring(block, length(http_headers) + 5, length(block))
    )
    declared_bytes = regexp_extract(
        http_headers, r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = regexp_replace(headers["warc-payload-digest"], "^sha256:", "")
    return (
        records.filter(record_type.isin("response", "revisit"))
        .withColumn("payload", payload)
        .select(
            _extract_page_id(headers["warc-record-id"]).alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            record_type.alias("record_type"),
            _extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
            "payload",
            coalesce(length("payload"), declared_bytes).alias("payload_bytes"),
            coalesce(sha2("payload", 256), declared_digest).alias("payload_digest"),
        )
    )


def _build_record_id(page_id_col: str) -> Column:
    page_id_sql = f"coalesce(string({page_id_col}), 'none')"
    return expr(f"'<urn:page:' || {page_id_sql} || ':' || left(digest, 16) || '>'")


def _extract_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_headers = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload").cast("string"), lit("\r\n\r\n")
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    escaped_url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escaped_url,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_headers) + length(body)).cast("string"),
    }
    header_lines = [
        concat(lit(f"{name}: "), value) for name, value in warc_headers.items()
    ]
    headers = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body, lit(RECORD_END))


def _write_archives(
    work: str, gzip: bool, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    fs, work = resolve_file_system(work)
    records = chain.from_iterable(batch["record"].to_pylist() for batch in batches)
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc{'.gz' if gzip else ''}"
        with fs.open_output_stream(
            f"{work}/{file_name}", None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(
                    zlib.compress(record, _GZIP_LEVEL, wbits=31) if gzip else record
                )
                if archive.tell() >= archive_bytes:
                    break
        yield {"archive": [file_name]}


def _publish(
    work: str, folder: str, written: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    (fs, work), (_, folder) = resolve_file_system(work), resolve_file_system(folder)
    for row in iter_rows(written):
        file_name = row["archive"]
        # A previous attempt of this task may have already moved the file.
        if not exists(fs, f"{folder}/{file_name}"):
            fs.move(f"{work}/{file_name}", f"{folder}/{file_name}")
        yield {"archive": [file_name]}
