"""Read and write web archives (WARC 1.1), storing duplicate payloads as revisit records.

Each record is a separate gzip member, as the standard recommends. I/O goes through Spark's built-in
data sources, so any file system is supported and task retries leave no orphaned files.
"""

import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from io import BufferedReader
from itertools import takewhile
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from formbook.folders import Folder, VersionedFolder
from formbook.llm.text import batch_by_size
from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable

# The standard profile for revisit records that omit a payload stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Printable ASCII characters that need no percent-encoding in a target URI.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

# Maps column names to WARC header fields. Page-ID is an extension field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_captured_at": "WARC-Refers-To-Date",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_MEGABYTE = 1 << 20

# Archives are renamed concurrently because renames are I/O-bound on remote file systems.
_MAX_CONCURRENT_RENAMES = 32


def page_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages to HTTP responses using only ``page_id``, ``url`` and ``html``. Null HTML is treated as empty."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        concat(lit(header_prefix), F.length(payload).cast("string"))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: Folder,
    min_bytes: int = 100,
    archive_megabytes: int = 32,
) -> Folder:
    """Write deduplicated ``.warc.gz`` files as a new version in ``folder`` and return that version's folder.

    ``captures`` come from ``page_captures`` or ``resolve_revisits``. Among captures that share a payload of at
    least ``min_bytes``, the one with the lowest ``page_id`` (nulls last, ties broken by record ID) becomes a
    response and the rest become revisits. Smaller payloads cost less than a reference and are always stored.

    All headers are regenerated. Record IDs are derived from content, so duplicate rows produce a single
    record. A null URL becomes ``about:blank``, and characters that are invalid in a URI are percent-encoded.
    Payloads are never truncated, and an empty input produces a version with no records.
    """
    content_hash_sql = (
        "sha2(to_json(struct(page_id, url, captured_at, payload_digest)), 256)"
    )
    # Format the hash as a version 8 UUID, whose bits are implementation-defined.
    uuid_sql = f"regexp_replace({content_hash_sql}, '^(.{{8}})(.{{4}})(...)(...)(.{{12}}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>')"
    records = captures.selectExpr(
        "page_id",
        "coalesce(url, 'about:blank') as url",
        "captured_at",
        "http_head",
        "coalesce(payload, raise_error('a revisit without its response cannot be archived again')) as payload",
        "'sha256:' || sha2(payload, 256) as payload_digest",
    ).withColumn("record_id", expr(uuid_sql))

    versions = VersionedFolder(folder)
    version_number = versions.next_number()
    with (
        ScratchTable(
            records.where(F.length("payload") >= min_bytes).drop("http_head", "payload")
        ) as headers,
        versions.publishing(version_number) as staging_folder,
    ):
        records_with_refs = records.dropDuplicates(["record_id"]).join(
            _find_revisits(headers), "record_id", "left"
        )
        _write_members(
            records_with_refs.mapInArrow(_serialize, "members binary"),
            staging_folder,
            archive_megabytes,
        )
    return versions[version_number]


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to its original. Only headers are shuffled by digest."""
    original_sql = "min(struct(page_id is null as unnumbered, page_id, record_id, url, captured_at)) as original"
    originals = (
        headers.groupBy("payload_digest")
        .agg(expr(original_sql), expr("count(1) as copies"))
        .where("copies > 1")
    )
    reference_exprs = (
        f"original.{name} as original_{name}"
        for name in ("record_id", "url", "captured_at")
    )
    return (
        lookup_join(
            headers.select("record_id", "payload_digest").distinct(),
            originals,
            ["payload_digest"],
            "inner",
        )
        .where("record_id != original.record_id")
        .selectExpr("record_id", *reference_exprs)
    )


def _serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record and concatenate the members into rows of about 1 MB."""
    slices = (
        batch.slice(start, 64).to_pylist()
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    members = (
        zlib.compress(_format_record(record), wbits=_GZIP_WBITS)
        for records in slices
        for record in records
    )
    for chunk in batch_by_size(members, len, _MEGABYTE):
        yield pa.record_batch({"members": [b"".join(chunk)]})


def _format_record(record: dict) -> bytes:
    is_revisit = record["original_record_id"] is not None
    values = record | {"record_type": "revisit" if is_revisit else "response"}
    for name in ("url", "original_url"):
        values[name] = values[name] and quote(values[name], _URI_CHARACTERS)
    block = (
        record["http_head"] + _BLANK_LINE + (b"" if is_revisit else record["payload"])
    )
    fields = {field: values[name] for name, field in _HEADER_FIELDS.items()} | {
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{field}: {value}" for field, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_members(members_df: DataFrame, folder: Folder, rows_per_file: int) -> None:
    """Write gzip members as contiguous bytes using the text sink.

    The sink appends a line separator to each row. A gzip member ends with the most significant byte of its
    uncompressed size, which is zero below 16 MB, so that byte is stripped and restored by a NUL separator.
    A row that ends in a larger record is padded with an empty member so that it also ends in zero.
    """
    padded_sql = f"if(substr(members, -1) = X'00', members, members || X'{zlib.compress(b'', wbits=_GZIP_WBITS).hex()}')"
    lines = members_df.selectExpr(f"{padded_sql} as members").selectExpr(
        "string(substr(members, 1, length(members) - 1))"
    )
    lines.write.option("maxRecordsPerFile", rows_per_file).text(
        folder.path, compression="none", lineSep="\0"
    )
    _rename_to_warc(folder)


def _rename_to_warc(folder: Folder) -> None:
    """Replace the text sink's fixed ``.txt`` extension. If any rename fails, the version is not published."""

    def rename_files(names: Sequence[str]) -> None:
        for name in names:
            (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")

    filenames = folder.names()
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        futures = [
            pool.submit(rename_files, filenames[i::_MAX_CONCURRENT_RENAMES])
            for i in range(_MAX_CONCURRENT_RENAMES)
        ]
    for future in futures:
        future.result()


def read_archives(folder: Folder) -> DataFrame:
    """Read the response and revisit records from the ``.warc`` and ``.warc.gz`` files in a folder.

    Each row has the WARC header fields as columns, plus ``http_head`` and ``payload`` (null for revisits).
    A task holds one archive in memory at a time. A truncated archive raises an error.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            content.as_buffer() for batch in batches for content in batch["content"]
        )
        records = (record for content in buffers for record in _parse_archive(content))
        for chunk in batch_by_size(
            records, lambda record: 1024 + len(record["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    archives = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder.path)
    )
    records = archives.select("content").mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def _parse_archive(content: pa.Buffer) -> Iterator[dict]:
    compression = "gzip" if content[:2] == b"\x1f\x8b" else None
    stream = BufferedReader(pa.input_stream(content, compression))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, but found {line[:40]!r}"
            )
        header_lines = (
            field.decode(errors="replace").partition(":")
            for field in takewhile(bytes.strip, stream)
        )
        fields = {name.lower(): value.strip() for name, _, value in header_lines}
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        record = {
            name: fields.get(field.lower()) for name, field in _HEADER_FIELDS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            http_head, _, payload = block.partition(_BLANK_LINE)
            yield record | {
                "http_head": http_head,
                "payload": payload if record["record_type"] == "response" else None,
            }


def resolve_revisits(
    records: DataFrame, restore_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``restore_cols`` from the response with the same payload digest.

    ``refers_to`` is that response's ``page_id`` (the lowest if several match) and is null for responses.
    Unmatched revisits get nulls. ``records`` is scanned three times, so callers that don't need
    payloads should materialize the other columns first.
    """
    records = records.drop("refers_to")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    original_sql = f"struct(page_id as refers_to, {', '.join(restore_cols)})"
    originals = responses.groupBy("payload_digest").agg(
        expr(
            f"min_by({original_sql}, struct(page_id is null, page_id, record_id)) as original"
        )
    )
    resolved = lookup_join(
        revisits.drop(*restore_cols),
        originals.select("payload_digest", "original.*"),
        ["payload_digest"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
