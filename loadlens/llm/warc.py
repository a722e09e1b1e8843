"""Read and write web pages as WARC archives with payload deduplication.

Each task attempt writes its own files. The Parquet ``manifest`` is written last and lists only
files from committed attempts, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    decode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    sha2,
    struct,
    substr,
    when,
)

from loadlens.execution import with_costly_column
from loadlens.llm.warc_chains import SPLIT_BYTES, read_records
from loadlens.llm.warc_records import format_record
from loadlens.operators.joins import look_up
from loadlens.storage import Location, open_task_file_system

# The WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_MANIFEST_SCHEMA = "file string, size bigint"


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    compress: bool = True,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ``page_id`` becomes a response record and the rest become revisit records. Rows that tie for
    that id are all responses, as are rows with a null id unless a duplicate has a non-null id.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. Files roll over once they reach ``file_bytes``, without
    splitting a record. Other columns are ignored, and empty input produces no archives. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    target = Location(pages.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds archives")
    target.make_folder()
    qualified_path = target.qualified()
    suffix = ".warc.gz" if compress else ".warc"
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            format_record(*_build_page_record(**row, date=date), compress)
            for row in rows
        )
        fs, root = open_task_file_system(qualified_path)
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}{suffix}"
            with fs.open_output_stream(f"{root}/{name}", None, 2**20) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    if (size := archive.tell()) >= file_bytes:
                        break
            yield pa.record_batch({"file": [name], "size": [size]})

    marked_pages = _mark_duplicate_payloads(pages, min_revisit_bytes)
    marked_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        (target / "manifest").path
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` and ``size`` from the manifest, or else by listing files."""
    root = Location(spark, folder)
    if (root / "manifest").exists():
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((root / "manifest").path)
        return manifest.select(
            concat(lit(f"{root.qualified()}/"), "file").alias("path"), "size"
        )
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder, "binaryFile").select("path", col("length").alias("size"))


def read_pages(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read the response and revisit records from a folder's archives.

    Returns ``page_id``, ``url``, ``record_type``, the ``payload`` of a response, the page that a
    revisit ``refers_to``, and the ``payload_bytes`` and ``payload_digest`` of the full payload.
    The last two are computed for a response and read from the headers for a revisit.
    """
    fields = col("fields")
    block = col("block")
    payload = col("payload")
    records = read_records(list_archives(spark, folder), split_bytes, salvage)
    records = records.filter(fields["warc-type"].isin("response", "revisit"))
    # Latin-1 has one byte per character, so the header length is also the payload's byte offset.
    http_header = regexp_extract(
        decode(block, "ISO-8859-1"), r"(?s)\AHTTP/.*?\r\n\r\n", 0
    )
    records = with_costly_column(records, "head", http_header).withColumn(
        "payload",
        when(fields["warc-type"] == "response", substr(block, length("head") + 1)),
    )
    declared_bytes = _try_cast_bigint(
        regexp_extract("head", r"(?im)^Content-Length: *(\d+)", 1)
    )
    declared_digest = regexp_substr(
        fields["warc-payload-digest"], lit("(?<=^sha256:).+")
    )
    return records.select(
        _try_cast_bigint(fields["page-id"]).alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        payload,
        _try_cast_bigint(fields["refers-to-page-id"]).alias("refers_to"),
        coalesce(length(payload).cast("bigint"), declared_bytes).alias("payload_bytes"),
        coalesce(sha2(payload, 256), declared_digest).alias("payload_digest"),
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest and size, plus the ``original`` page for duplicates."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    candidate = when(isnotnull("page_id"), struct("page_id", "url"))
    originals = (
        hashed_pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(candidate).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    return look_up(hashed_pages, originals, ["digest"], "left")


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: str,
    original: dict | None,
    date: str,
) -> tuple[dict[str, object], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    # Derive the response id from the payload digest so that revisit records can reference it.
    response_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{date} {digest}")
    is_original = original == {"page_id": page_id, "url": url}
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{(response_id if is_original else uuid.uuid4()).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(size).encode()
    if original is None or original["page_id"] == page_id:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{response_id.urn}>",
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else "about:blank"


def _try_cast_bigint(text: Column) -> Column:
    return text.try_cast("bigint")
