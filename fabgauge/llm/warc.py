"""Read and write indexed web archives (WARC 1.1) with random access to records.

An archive is a directory containing `records/*.warc.gz`, where each record is a separate gzip
member, and a Parquet `index` with the file, offset, length, URL and payload digest of each record.
Readers filter the index with Spark and fetch only the referenced byte ranges. Use
`fabgauge.llm.warc_scan` to index files written by other tools.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from fabgauge.execution import materialize, spread
from fabgauge.filesystem import Folder
from fabgauge.llm.corpus import deduplicate_by_key
from fabgauge.llm.id_lists import attach_values
from fabgauge.operators.reduce import join_group_summary
from fabgauge.session import qualify_path

TARGET_FILE_BYTES = 2**30
# Nearby records are coalesced into one range request, subject to these gap and size limits.
MAX_GAP_BYTES = 2**16
MAX_REQUEST_BYTES = 2**21

_TASK_SPAN_BYTES = 2**22
_ROWS_AT_ONCE = 256
_GZIP_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_LINE = re.compile(rb"\n\r?\n")
_SHA1_LABEL = re.compile("sha1:([A-Z2-7]{32})")

_COMMON_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_COMMON_FIELDS,
        ("file_name", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [*_COMMON_FIELDS, ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from batch.slice(start, _ROWS_AT_ONCE).to_pylist()


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a standalone gzip member."""
    headers = headers | {
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: fabgauge\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build a page's index entry and record. Revisit records have HTTP headers but no payload."""
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = _sha1_base32(payload)
    record_type = "response" if original_id is None else "revisit"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original_id is None:
        block += payload
    else:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(date, original_id, digest)
        headers["WARC-Refers-To-Date"] = date
        headers["WARC-Refers-To-Page-ID"] = original_id
    entry = {key: page[key] for key in ("page_id", "url", "refers_to")}
    return entry | {
        "record_type": record_type,
        "payload_digest": digest,
    }, _build_gzip_member(headers, block)


def _write_files(path: str, date: str, file_bytes: int, batches: Iterator) -> Iterator:
    """Write a partition's pages and yield index entries. File names are unique per task attempt."""
    folder = Folder(f"{path}/records")
    pages = _rows(batches)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        with folder.writer(file_name) as writer:
            offset = writer.write(_build_warcinfo_record(file_name, date))
            for page in chain([first_page], pages):
                entry, member = _build_page_record(page, date)
                entries.append(
                    entry
                    | {"file_name": file_name, "offset": offset, "length": len(member)}
                )
                offset += writer.write(member)
                if len(entries) == _ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                    entries = []
                if offset >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate a lower ID's payload. Uses SHA-256, as SHA-1 can be forged."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return (
        join_group_summary(digests, originals, ["digest"])
        .where("page_id > refers_to")
        .drop("digest")
    )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new archive and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as
    a response and the others as revisits of it. Null `html` is written as an empty payload. In the
    record, a null or empty URL becomes `about:blank`, and whitespace and non-ASCII characters are
    percent-encoded; the index keeps the original URL. Rows with a null ID are dropped, the rest are
    deduplicated by ID, and other columns are ignored. `captured_at` must be in UTC. Only files
    listed in the index are part of the archive. Pages are never split across records, and empty
    input produces an empty index.
    """
    spark = pages.sparkSession
    path = qualify_path(spark, path)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("long"), "url", payload)
    pages = spread(deduplicate_by_key(pages, "page_id", "payload", "url"))
    revisits = materialize(_find_duplicate_payloads(pages, min_revisit_bytes))
    pages = attach_values(pages, revisits, "refers_to", "page_id")
    write_partition = partial(_write_files, path, date, file_bytes)
    pages.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index, which has one row per record."""
    return spark.read.parquet(f"{path}/index")


def coalesce_ranges(
    entries: Iterable[dict],
    gap_bytes: int = MAX_GAP_BYTES,
    request_bytes: int = MAX_REQUEST_BYTES,
) -> Iterator[list[dict]]:
    """Group index entries into range requests. Entries must be sorted by file and offset."""
    request = []
    for entry in entries:
        if request and (
            entry["file_name"] != request[0]["file_name"]
            or entry["offset"] - request[-1]["offset"] - request[-1]["length"]
            > gap_bytes
            or entry["offset"] + entry["length"] - request[0]["offset"] > request_bytes
        ):
            yield request
            request = []
        request.append(entry)
    if request:
        yield request


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, *body = _EMPTY_LINE.split(message, 1)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(body)


def _resolve_page_id(
    headers: dict[str, str], page_id_header: str, record_id_header: str
) -> int | None:
    """Return the page ID stored by `write_archive`, or else a hash of the standard record ID."""
    if page_id_header in headers:
        return int(headers[page_id_header])
    return (
        xxhash.xxh3_64_intdigest(headers[record_id_header].encode()) >> 1
        if record_id_header in headers
        else None
    )


def parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record; return None for others. Raise `ValueError` if corrupt."""
    headers, body = _split_headers(record)
    page_id = _resolve_page_id(headers, "warc-page-id", "warc-record-id")
    record_type = headers.get("warc-type")
    block_length = int(headers.get("content-length", -1))
    if page_id is None or record_type is None or not 0 <= block_length <= len(body):
        raise ValueError("not a complete WARC record")
    if record_type not in ("response", "revisit"):
        return None
    block = body[:block_length]
    http_headers, payload = (
        _split_headers(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    declared_digest = _SHA1_LABEL.fullmatch(headers.get("warc-payload-digest", ""))
    page = {
        "page_id": page_id,
        "url": headers.get("warc-target-uri"),
        "record_type": record_type,
    }
    if record_type == "revisit":
        content_length = http_headers.get("content-length", "")
        return page | {
            "refers_to": _resolve_page_id(
                headers, "warc-refers-to-page-id", "warc-refers-to"
            ),
            "payload_digest": declared_digest and declared_digest[1],
            "payload_bytes": (
                int(content_length)
                if re.fullmatch("[0-9]{1,18}", content_length)
                else None
            ),
        }
    digest = _sha1_base32(payload)
    # Skip validation for chunked bodies: writers disagree on whether the digest covers the framing.
    if (
        declared_digest
        and declared_digest[1] != digest
        and "transfer-encoding" not in http_headers
    ):
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return page | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _fetch_records(
    files_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(files_dir)
    for request in coalesce_ranges(_rows(batches)):
        start, last_entry = request[0]["offset"], request[-1]
        with folder.open(last_entry["file_name"]) as reader:
            data = reader.read_at(
                last_entry["offset"] + last_entry["length"] - start, start
            )
        ranges = ((entry["offset"] - start, entry["length"]) for entry in request)
        records = [
            parse_record(gzip.decompress(data[offset : offset + length]))
            for offset, length in ranges
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def read_records(
    index_rows: DataFrame, path: str, files_dir: str | None = None
) -> DataFrame:
    """Read the records referenced by the given index rows. Corrupt records raise an error.

    Returns the parsed `page_id`, `url`, `record_type` and `refers_to`, the `payload_digest` and
    `payload_bytes` of the full payload, and, for responses, the `payload`.
    Set `files_dir` if the WARC files are stored outside the archive directory.
    """
    fetch_partition = partial(
        _fetch_records,
        qualify_path(index_rows.sparkSession, files_dir or f"{path}/records"),
    )
    entries = index_rows.select("file_name", "offset", "length")
    # Index rows are tiny, so derive the partition count from the bytes they reference.
    num_spans = (entries.agg(F.sum("length")).first()[0] or 0) // _TASK_SPAN_BYTES
    num_partitions = max(
        index_rows.sparkSession.sparkContext.defaultParallelism, num_spans // 16
    )
    return (
        entries.repartition(
            num_partitions, "file_name", expr(f"offset div {_TASK_SPAN_BYTES}")
        )
        .sortWithinPartitions("file_name", "offset")
        .mapInArrow(fetch_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def read_pages(
    index_rows: DataFrame, path: str, files_dir: str | None = None
) -> DataFrame:
    """Return `page_id`, `url` and `html` for the given index rows, resolving revisits.

    Each payload is read once, even if several selected pages share it. Invalid UTF-8 bytes are
    replaced with U+FFFD. A revisit whose response is missing from the index has a null `html`.
    """
    pages = index_rows.select(
        "page_id", "url", coalesce("refers_to", "page_id").alias("holder")
    )
    response_ids = pages.select(col("holder").alias("page_id")).distinct()
    responses = read_index(index_rows.sparkSession, path).join(
        response_ids, "page_id", "left_semi"
    )
    payloads = read_records(responses, path, files_dir).selectExpr(
        "page_id AS holder", "make_valid_utf8(string(payload)) AS html"
    )
    # Force a sort-merge join: the planner sees only the size of the index, not of the payloads.
    return pages.join(payloads.hint("merge"), "holder", "left").drop("holder")
