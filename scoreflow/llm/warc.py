"""Write pages to WARC archives and read them back.

Executors access the files directly through Arrow's file systems, so the folder can be on a shared
mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scoreflow.llm.capture_index import build_sorted_run, url_key
from scoreflow.llm.frames import ScratchSpace
from scoreflow.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    RESPONSE,
    REVISIT,
    Record,
    format_header,
    read_records,
    split_header,
)
from scoreflow.storage import checkpoint_to_shared_folder

_ARCHIVES_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_PAYLOADS_SCHEMA = pa.schema({"source": pa.string(), "payload": pa.binary()})
_CAPTURES_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_DIGEST_PREFIX = "sha256:"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write a record for each row (page_id, url, html) to new `.warc.gz` files in `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisits that refer to it and omit the payload. Null
    html becomes an empty payload, a null URL becomes about:blank, and a missing or null
    `captured_at` becomes the Unix epoch. Spaces and control characters in URLs are percent-encoded.
    A page with a null id is always a response, duplicate rows each get a record, and other columns
    are ignored.

    Returns one (archive, records, bytes) row per file, or none for empty input. Files become
    visible only when complete and are named by partition and content hash, so task retries are
    idempotent.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    capture_time = F.lit(None) if captured_at is None else captured_at
    hashed_pages = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("id"),
            F.coalesce(F.make_valid_utf8("url"), F.lit(_PLACEHOLDER_URL)).alias("url"),
            F.coalesce(capture_time.cast("timestamp"), F.lit(_EPOCH)).alias("time"),
        ).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    can_deduplicate = (F.length("payload") >= min_revisit_bytes) & F.col(
        "page.id"
    ).isNotNull()
    originals = (
        hashed_pages.where(can_deduplicate)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(**row).compressed(compression_level) for row in _rows(batches)
        )
        for file_index, first_record in enumerate(records):
            prefix = f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}"
            file_info = _write_file(
                folder, prefix, chain([first_record], records), max_archive_bytes
            )
            yield pa.RecordBatch.from_pylist([file_info], _ARCHIVES_SCHEMA)

    with ScratchSpace(pages.sparkSession) as scratch:
        is_revisit = F.col("page.id") > F.col("original.id")
        records = hashed_pages.join(scratch.keep(originals), "digest", "left").select(
            "page",
            "digest",
            F.when(is_revisit, F.col("original")).alias("original"),
            F.length("payload").alias("size"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
        sorted_records = records.sortWithinPartitions("digest", "page")
        return checkpoint_to_shared_folder(
            sorted_records.mapInArrow(
                write_partition, from_arrow_schema(_ARCHIVES_SCHEMA)
            )
        )


def read_capture_runs(archives: DataFrame, run_captures: int = 50_000) -> DataFrame:
    """Read the metadata of each response and revisit in the files listed in the `archive` column.

    For responses, `payload_digest` (hex SHA-256) and `payload_bytes` are computed from the payload;
    for revisits, they come from the headers. A mismatch between the computed and declared digests
    raises an error. `archive`, `offset` and `length` give the record's location.

    Each file's captures are returned in sorted runs of up to `run_captures`, for `merge_runs`.
    """
    paths = archives.select("archive").dropna().distinct()

    def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for batch in _to_record_batches(
                _read_captures(row["archive"]), _CAPTURES_SCHEMA, run_captures
            ):
                yield build_sorted_run(batch, f"{row['archive']}#{batch['offset'][0]}")

    schema = build_sorted_run(
        pa.RecordBatch.from_pylist([], _CAPTURES_SCHEMA), ""
    ).schema
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        scan_archives, from_arrow_schema(schema)
    )


def read_payloads(captures: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Return (page_id, url, captured_at, payload) for `captures`, reading only the needed records.

    A revisit gets the payload of its response, which is looked up in `index` (default: `captures`),
    or null if there is no match. Each response is read once for all of its revisits.
    """
    requested = captures.select(
        "page_id",
        "url",
        "captured_at",
        F.coalesce("refers_to_record", "record_id").alias("source"),
    )
    responses = (captures if index is None else index).where(
        F.col("record_type") == RESPONSE
    )
    locations = (
        responses.select(
            F.col("record_id").alias("source"), "archive", "offset", "length"
        )
        .join(requested.select("source").distinct(), "source")
        .dropDuplicates(["source"])
        .repartition("archive")
        .sortWithinPartitions("archive", "offset")
    )

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive, rows in groupby(_rows(batches), lambda row: row["archive"]):
            filesystem, path = _locate(archive)
            with filesystem.open_input_file(path) as file:
                for row in rows:
                    record = Record.parse(
                        gzip.decompress(file.read_at(row["length"], row["offset"]))
                    )
                    yield {
                        "source": row["source"],
                        "payload": split_header(record.block)[1],
                    }

    payloads = locations.mapInArrow(
        lambda batches: _to_record_batches(fetch_payloads(batches), _PAYLOADS_SCHEMA),
        from_arrow_schema(_PAYLOADS_SCHEMA),
    )
    return requested.join(payloads, "source", "left").drop("source")


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, batch_size: int = 256
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _locate(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style location (not percent-encoded) to a file system and path."""
    if not re.match("[a-z0-9]+:/", location):
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", location), safe=":/@")
    )


def _identity(page: dict, digest: str) -> tuple[str, str, str]:
    """Return the record id, target URI and date of a capture."""
    url = _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"])
    date = page["time"].astimezone(timezone.utc).isoformat().replace("+00:00", "Z")
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {digest} {page['id']}")
    return f"<{record_uuid.urn}>", url, date


def _build_record(
    page: dict, digest: str, original: dict | None, size: int, payload: bytes
) -> Record:
    record_id, url, date = _identity(page, digest)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = page["id"]
    if original:
        record_id, url, date = _identity(original, digest)
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    return Record(fields, format_header("HTTP/1.1 200 OK", http_headers) + payload)


def _write_file(
    folder: str, prefix: str, records: Iterator[bytes], max_bytes: int
) -> dict:
    """Write compressed records to one archive until they run out or it reaches `max_bytes`."""
    filesystem, path = _locate(folder.rstrip("/"))
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    content_hash = hashlib.sha256()
    num_records = 0
    num_bytes = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            stream.write(record)
            content_hash.update(record)
            num_records, num_bytes = num_records + 1, num_bytes + len(record)
            if num_bytes >= max_bytes:
                break
    filename = f"{prefix}-{content_hash.hexdigest()[:32]}.warc.gz"
    filesystem.move(temp_path, f"{path}/{filename}")
    return {
        "archive": f"{folder.rstrip('/')}/{filename}",
        "records": num_records,
        "bytes": num_bytes,
    }


def _read_captures(archive: str) -> Iterator[dict]:
    filesystem, path = _locate(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        for offset, length, record in read_records(stream):
            if record.fields.get("warc-type") in (RESPONSE, REVISIT):
                yield _extract_capture_metadata(record) | {
                    "archive": archive,
                    "offset": offset,
                    "length": length,
                }


def _extract_capture_metadata(record: Record) -> dict:
    fields, (http_headers, payload) = record.fields, split_header(record.block)
    declared_digest = fields.get("warc-payload-digest", "")
    digest = (
        declared_digest[-64:]
        if re.fullmatch(_DIGEST_PREFIX + "[0-9a-f]{64}", declared_digest)
        else None
    )
    size = _try_parse_int(http_headers.get("content-length"))
    if fields["warc-type"] == RESPONSE:
        computed_digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
        if digest not in (None, computed_digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} differs from its digest"
            )
        digest = computed_digest
    return {
        "url_key": url_key(fields["warc-target-uri"]),
        "captured_at": datetime.fromisoformat(
            fields["warc-date"].replace("Z", "+00:00")
        ),
        "record_id": fields["warc-record-id"],
        "url": fields["warc-target-uri"],
        "page_id": _try_parse_int(fields.get("page-id")),
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": _try_parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _try_parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]{1,19}", text) else None
