"""Read and write WARC archives of web pages, deduplicating payloads with revisit records."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from platetrace.folders import Folder
from platetrace.llm.columns import text_or_empty
from platetrace.llm.http_bodies import decode_body
from platetrace.llm.task_files import commit_files, open_file, stage_file
from platetrace.llm.warc_records import (
    WarcRecord,
    build_header_block,
    format_digest,
    pack_record,
    parse_digest,
    read_records,
)
from platetrace.scale.parallelism import shuffle_partitions
from platetrace.scale.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1000
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "content_type": pa.string(),
        "codings": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to archives in ``<folder>/files``.

    Returns ``file, n_records, n_bytes`` for each archive. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    record and the others as revisit records that refer to it.

    Null html is written as an empty payload and a null url as ``about:blank``. Spaces and control
    characters in urls are percent-encoded. Pages with a null id are always written as responses,
    and duplicate rows produce duplicate records. Other columns are ignored. Empty input produces
    no archives.

    Args:
        folder: a new output directory on storage shared by all executors.
        captured_at: the capture time of all records. Defaults to the current time.
        archive_bytes: roll over to a new archive once the current one reaches this size.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    digests = pages.where(F.octet_length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    digests = materialize(digests, "payload-digests")
    originals = digests.groupBy("content").agg(F.max("page_id").alias("refers_to"))
    revisits = digests.join(originals, "content").where(
        F.col("page_id") < F.col("refers_to")
    )
    # Include page_id in the join key so that duplicates of one payload do not skew the write tasks.
    records = pages.join(
        materialize(revisits.distinct(), "revisits"), ["page_id", "content"], "left"
    )

    target = Folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archives, target.qualified, date, archive_bytes)
    manifest = records.mapInArrow(
        write_partition, "file string, n_records bigint, n_bytes bigint"
    )
    return commit_files(manifest, target)


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or under ``path``, returning one row per record.

    Archives are distributed across tasks and each is streamed sequentially. ``payload`` is the
    record block without its HTTP headers, still encoded as listed in ``codings``, and
    ``payload_digest`` is its hex SHA-1. A revisit record has a null payload and reports the length
    and digest it declares for the original. ``page_id`` and ``refers_to`` are null for archives
    not written by :func:`write_warc`.

    Args:
        strict: fail on a corrupt record. If false, emit a row with an ``error`` and no payload.
        max_record_bytes: treat larger records as corrupt, to guard against gzip bombs.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    read_partition = partial(_read_archives, strict, max_record_bytes)
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_archived_pages(
    records: DataFrame, max_page_bytes: int = 1 << 28
) -> DataFrame:
    """Return ``page_id, url, content_type, html`` for each response and revisit record.

    ``records`` is the output of :func:`read_warc`. A revisit takes its html from a response with
    the same SHA-1 payload digest. The html is null if no response matches, if the record is
    corrupt, or if :func:`~platetrace.llm.http_bodies.decode_body` cannot decode the body within
    ``max_page_bytes``. Duplicate records produce duplicate rows.
    """

    @F.arrow_udf("string")
    def decode_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Yield one page at a time, since a small batch can be huge once decompressed.
        for payload, *headers in (
            body.as_py().values() for batch in batches for body in batch
        ):
            html = (
                None
                if payload is None
                else decode_body(payload, *headers, max_page_bytes)
            )
            yield pa.array([html], pa.string())

    page_cols = ("page_id", "url", "content_type")
    salt = F.pmod(
        F.xxhash64("archive", "offset"), shuffle_partitions(records.sparkSession)
    )
    pages = records.where(F.col("record_type").isin("response", "revisit")).select(
        *page_cols,
        "record_type",
        "payload_digest",
        salt.alias("salt"),
        decode_html(F.struct("payload", "codings", "content_type")).alias("html"),
    )
    pages = materialize(pages, "archived-pages")
    responses = pages.where(F.col("record_type") == "response")
    revisits = pages.where(F.col("record_type") == "revisit").drop("html")

    # Salt the join to avoid skew, replicating each original once per salt used by its revisits.
    join_keys = ["payload_digest", "salt"]
    revisit_keys = revisits.select(join_keys).distinct()
    originals = (
        responses.join(revisit_keys, "payload_digest", "left_semi")
        .groupBy("payload_digest")
        .agg(F.min("html").alias("html"))
        .join(revisit_keys, "payload_digest")
    )
    resolved_revisits = revisits.join(originals, join_keys, "left")
    return responses.select(*page_cols, "html").union(
        resolved_revisits.select(*page_cols, "html")
    )


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _build_gzip_member(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    for file_index, first_member in enumerate(members):
        file_name, stream = stage_file(folder, file_index, ".warc.gz")
        manifest_entry = {"file": file_name, "n_records": 0, "n_bytes": 0}
        with stream:
            for member in chain([first_member], members):
                manifest_entry["n_records"] += 1
                manifest_entry["n_bytes"] += stream.write(member)
                if manifest_entry["n_bytes"] >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    refers_to: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        """Build a deterministic id, so a revisit can refer to a record written by another task."""
        name = f"{date}/{content.hex()}/{url if record_page_id is None else record_page_id}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": format_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header_block = build_header_block("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        return pack_record(headers, http_header_block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(refers_to),
        "WARC-Refers-To-Page-ID": refers_to,
    }
    return pack_record(headers | revisit_headers, http_header_block)


def _read_archives(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as stream:
            for record in read_records(stream, max_record_bytes):
                if strict and record.error:
                    raise ValueError(f"{path} at byte {record.offset}: {record.error}")
                rows.append(_record_to_row(path, record))
                buffered_bytes += _ROW_BYTES + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(archive_path: str, record: WarcRecord) -> dict:
    headers = record.headers
    length = None
    digest = None
    if record.payload is not None:
        length = len(record.payload)
        digest = hashlib.sha1(record.payload).hexdigest()
    elif not record.error and "warc-payload-digest" in headers:
        length = _try_parse_int(record.http_headers.get("content-length"))
        digest = parse_digest(headers["warc-payload-digest"])[1].hex()
    codings = map(record.http_headers.get, ("content-encoding", "transfer-encoding"))
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "date": headers.get("warc-date"),
        "page_id": _try_parse_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to": _try_parse_int(headers.get("warc-refers-to-page-id")),
        "content_type": record.http_headers.get(
            "content-type", headers.get("content-type")
        ),
        "codings": ", ".join(filter(None, codings)) or None,
        "payload": record.payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "error": record.error,
    }


def _try_parse_int(text: str | None) -> int | None:
    if (
        text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    ):
        return int(text)
    return None
