import base64
import gzip
import hashlib
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from fabgauge.llm.warc import coalesce_ranges, read_pages, read_records, write_archive
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, words
from tests.support import assert_same_rows, create_df

CAPTURE_TIME = datetime(2025, 1, 2, 3, 4, 5)
# Synthetic page whose URL and body attempt WARC header injection.
HEADER_INJECTION_PAGE = (
    90,
    "http://a.test/é \r\nWARC-Type: x",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rng = random.Random(18)
    path = tmp_path_factory.mktemp("archive")
    bodies = [*EDGE_CASE_TEXTS, *(" ".join(words(rng, 80)) for _ in range(13))]
    rows = [
        (n, f"http://a.test/{n}" if n % 9 else None, bodies[n % 20]) for n in range(50)
    ]
    pages_df = pages(
        spark, [*rows, HEADER_INJECTION_PAGE, rows[3], (None, "http://a.test/", "lost")]
    )
    return (
        [*rows, HEADER_INJECTION_PAGE],
        path,
        write_archive(pages_df, str(path), CAPTURE_TIME, 2, file_bytes=1500),
    )


def test_round_trip_stores_duplicate_payloads_as_revisits(archive):
    rows, path, index = archive
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 2
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                *type_and_ref,
                digest,
                len(payload),
                None if type_and_ref[1] else payload,
            )
        )
    assert_same_rows(read_records(index, str(path)).drop("url"), expected)


def test_filtered_index_resolves_revisits_to_response_html(archive):
    rows, path, index = archive
    selected_df = read_pages(index.filter("page_id >= 35"), str(path))
    assert_same_rows(
        selected_df, [(n, url, html or "") for n, url, html in rows if n >= 35]
    )


def test_files_can_be_read_sequentially_without_index(archive):
    rows, path, _ = archive
    record_types = []
    record_ids = set()
    referenced_ids = set()
    for file in (path / "records").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header_block, _, remaining = remaining.partition(b"\r\n\r\n")
            headers = dict(
                re.findall(r"\r\n([\w-]+): ([^\r\n]*)", header_block.decode("ascii"))
            )
            content_length = int(headers["Content-Length"])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            assert headers["WARC-Date"] == "2025-01-02T03:04:05Z"
            remaining = remaining[content_length + 4 :]
            record_types.append(headers["WARC-Type"])
            record_ids.add(headers["WARC-Record-ID"])
            referenced_ids.add(headers.get("WARC-Refers-To"))
    assert record_types.count("response") + record_types.count("revisit") == len(rows)
    assert len(record_ids) == len(record_types) and referenced_ids - record_ids == {
        None
    }


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 95),
        ("b", 136, 1),
    ]
    entries = [
        dict(zip(("file_name", "offset", "length"), byte_range))
        for byte_range in byte_ranges
    ]
    requests = coalesce_ranges(entries, gap_bytes=5, request_bytes=100)
    assert [[e["offset"] for e in request] for request in requests] == [
        [0, 15],
        [31],
        [41],
        [136],
    ]


def test_corrupt_record_raises(spark, tmp_path):
    index = write_archive(
        pages(spark, [(1, "http://a.test/", "text")]), str(tmp_path), CAPTURE_TIME
    )
    (file,) = (tmp_path / "records").iterdir()
    file.write_bytes(file.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PySparkException, match="CRC"):
        read_records(index, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    index = write_archive(pages(spark, []), str(tmp_path), CAPTURE_TIME)
    assert read_records(index, str(tmp_path)).isEmpty()
