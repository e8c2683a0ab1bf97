"""Read and write pages as WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be indexed by offset. Tasks stream files to and
from any filesystem that PyArrow supports, including those behind a mount table. Every task attempt
uses unique file names, and a file is committed only once it is listed in the manifest, so failed
or retried tasks never produce duplicate or partial records.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.llm.rows import materialize
from placemill.operators.joins import bloom_split
from placemill.session import register_pickle_by_value
from placemill.sources.filesystem import Location

register_pickle_by_value(__name__)

RECORD_SCHEMA = """page_id BIGINT, url STRING, captured_at TIMESTAMP, record_type STRING,
    payload_bytes BIGINT, payload_digest STRING, refers_to BIGINT,
    file STRING, offset BIGINT, length BIGINT, payload BINARY"""

# Placeholders for pages with no URL or capture time.
UNKNOWN_URL = "urn:page:unknown"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST_SCHEMA = "file STRING, records BIGINT, bytes BIGINT"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGE_ID = re.compile(r"<urn:page:(-?\d+):")
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (page_id, url, html) row, dated by `captured_at` if present.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest page_id (nulls last) gets the response record
    and the others get revisit records. Duplicate rows each get a record of the same type.

    Spaces and control characters in URLs are percent-encoded. Other columns are ignored, and empty
    input produces an empty manifest. Large pages are never split across records. `archive_dir`
    must not already contain archives.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captured_at = (
        F.col("captured_at") if "captured_at" in pages.columns else F.lit(None)
    )
    timestamp = F.coalesce(
        captured_at.try_cast("timestamp"), F.lit(UNKNOWN_TIME)
    ).alias("captured_at")
    capture = F.struct(
        F.isnull("page_id").alias("nameless"), "page_id", timestamp, "url"
    )
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    first_captures = by_digest.agg(
        F.min("capture").alias("first"), F.count("*").alias("copies")
    )
    duplicates = materialize(first_captures.where("copies > 1").drop("copies"))
    # Pages that the Bloom filter rules out as duplicates are written without a shuffle.
    candidates, unique = bloom_split(captures, duplicates, ["digest"])
    records = candidates.join(duplicates, "digest", "left").unionByName(
        unique, allowMissingColumns=True
    )
    location = Location(spark, archive_dir)
    location.make_folder()
    write_partition = partial(
        _write_files, *location.resolved().for_tasks(), file_bytes
    )
    records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{archive_dir}/manifest"
    )


def read_archives(
    spark: SparkSession, archive_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read the archives in `archive_dir` into a DataFrame with `RECORD_SCHEMA`.

    Fails on a truncated file or a corrupt payload. Revisit records have a null `payload`, but carry
    the size and digest of the original. `offset` and `length` locate a record's gzip member in its
    `file`.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")
    store, path = Location(spark, archive_dir).resolved().for_tasks()
    read_partition = partial(
        _read_files, store, path, to_arrow_schema(schema), with_payload
    )
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, schema
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return (page_id, url, captured_at, html) per record, resolving revisits to their payloads."""
    responses = records.where("record_type = 'response'")
    payloads = materialize(
        responses.groupBy("payload_digest").agg(F.first("payload").alias("html"))
    )
    restored = records.join(payloads, "payload_digest", "left")
    return restored.select(
        "page_id", "url", "captured_at", F.col("html").cast("string")
    )


def _write_files(
    store: FileSystem, path: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for first_row in rows:
        store.create_dir(path)
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with store.open_output_stream(
            f"{path}/{file_name}", None, _BATCH_BYTES
        ) as archive:
            for row in chain([first_row], rows):
                archive.write(
                    gzip.compress(_serialize_record(**row), compresslevel=4, mtime=0)
                )
                record_count += 1
                if (size := archive.tell()) >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "bytes": [size]}
        )


def _serialize_record(
    digest: str, capture: dict, payload: bytes, first: dict | None
) -> bytes:
    def format_capture(metadata: dict) -> tuple[str, str, str]:
        url = UNKNOWN_URL if metadata["url"] is None else metadata["url"]
        return (
            f"<urn:page:{'unknown' if metadata['nameless'] else metadata['page_id']}:{digest[:16]}>",
            _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url),
            metadata["captured_at"].astimezone(UTC).isoformat().replace("+00:00", "Z"),
        )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    fields = {"WARC-Type": "response", "WARC-Payload-Digest": f"sha256:{digest}"}
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"), format_capture(capture)
    )
    if first and first["page_id"] != capture["page_id"]:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Type": "revisit", "WARC-Profile": profile}
        fields |= zip(refers_to_fields, format_capture(first))
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _read_files(
    store: FileSystem,
    path: str,
    schema: pa.Schema,
    with_payload: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes, count = [], 0, 0
        with store.open_input_stream(
            f"{path}/{entry['file']}", None, _BATCH_BYTES
        ) as archive:
            for count, (offset, length, record) in enumerate(
                _iter_gzip_members(archive), 1
            ):
                location = {"file": entry["file"], "offset": offset, "length": length}
                rows.append(_parse_record(record, with_payload) | location)
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {count} of its {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield (offset, length, content) for each complete gzip member in a stream."""
    offset, unused_data = 0, b""
    while True:
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (chunk := unused_data or archive.read(1 << 14)):
                return
            parts.append(decompressor.decompress(chunk))
            unused_data = decompressor.unused_data
            length += len(chunk) - len(unused_data)
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(record: bytes, with_payload: bool) -> dict:
    def parse_page_id(field_name: str) -> int | None:
        return (
            int(match[1])
            if (match := _PAGE_ID.match(fields.get(field_name, "")))
            else None
        )

    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), hashlib.sha256(payload).hexdigest()) != (
        size,
        digest,
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return {
        "page_id": parse_page_id("WARC-Record-ID"),
        "url": (
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        "captured_at": datetime.fromisoformat(fields["WARC-Date"]),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": parse_page_id("WARC-Refers-To"),
        "payload": payload if is_response and with_payload else None,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
