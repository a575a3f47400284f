"""Tests for WARC indexing, using a synthetic crawl with some intentionally corrupt files."""

import base64
import gzip
import hashlib
import random
from datetime import datetime

from fabgauge.llm.warc import read_pages, read_records, write_archive
from fabgauge.llm.warc_scan import index_warc_files
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, create_df


def record(
    record_type: str, name: str, body: bytes = b"", *extra_headers: str
) -> bytes:
    block = b"HTTP/1.1 200 OK\nServer:caf\xe9\nno colon\n\n" + body
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:test:{name}>",
        f"WARC-Target-URI: http://a.test/{name}",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_records(*records: bytes) -> bytes:
    return b"".join(map(gzip.compress, records))


def payload_digest_header(body: bytes) -> str:
    return f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"


def index_crawl(spark, tmp_path, files: dict[str, bytes]):
    (tmp_path / "crawl" / "later").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "crawl" / name).write_bytes(content)
    dirs = str(tmp_path / "archive"), str(tmp_path / "crawl")
    return index_warc_files(spark, dirs[1], dirs[0]), dirs


def test_scanned_index_matches_written_index(spark, tmp_path):
    rows = [
        (n - 3, f"http://a.test/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    pages_df = create_df(spark, "page_id long, url string, html string", rows)
    written_index = write_archive(
        pages_df, str(tmp_path / "a"), datetime(2025, 1, 2), file_bytes=900
    )
    scanned_index = index_warc_files(
        spark, str(tmp_path / "a" / "records"), str(tmp_path / "b")
    )
    assert sorted(scanned_index.collect()) == sorted(written_index.collect())


def test_reads_third_party_warc_files_via_index(spark, tmp_path):
    long_html = random.Random(21).randbytes(200_000).hex()
    first_warc = gzip_records(
        record("warcinfo", "info"),
        record("request", "asked"),
        record("response", "long", long_html.encode()),
        record("response", "latin", b"caf\xe9\r\n\r\nmore"),
    )
    second_warc = gzip_records(
        record("response", "empty"),
        record("revisit", "by-id", b"", "WARC-Refers-To: <urn:test:latin>"),
        record("revisit", "by-digest", b"", payload_digest_header(long_html.encode())),
        record("revisit", "orphan", b"", "WARC-Refers-To: <urn:test:elsewhere>"),
        record("revisit", "unknown"),
    )
    files = {
        "1.warc.gz": first_warc,
        "copy.warc.gz": first_warc,
        "later/2.warc.gz": second_warc,
    }
    index, dirs = index_crawl(
        spark, tmp_path, files | {"0.warc.gz": b"", "notes.txt": b"x"}
    )
    latin_html = "caf�\r\n\r\nmore"
    expected = {
        "long": long_html,
        "latin": latin_html,
        "empty": "",
        "by-id": latin_html,
        "by-digest": long_html,
    }
    expected |= {"orphan": None, "unknown": None}
    assert_same_rows(
        read_pages(index, *dirs).select("url", "html"),
        [(f"http://a.test/{name}", html) for name, html in expected.items()],
    )
    assert (
        read_pages(index.filter("url LIKE '%by-id'"), *dirs).first().html == latin_html
    )
    assert spark.read.parquet(f"{dirs[0]}/damage").isEmpty()


def test_reports_corrupt_ranges_without_failing_scan(spark, tmp_path):
    a, b, c, d, e = (
        gzip_records(record("response", name, name.encode())) for name in "abcde"
    )
    bad_digest = gzip_records(
        record("response", "forged", b"this", payload_digest_header(b"that"))
    )
    non_warc = gzip_records(b"junk")
    single_member = gzip.compress(record("response", "x") + record("response", "y"))
    files = {
        "cut.warc.gz": a + b[:-9],
        "mixed.warc.gz": non_warc + bad_digest + c,
        "rotten.warc.gz": d + b"rot" + e,
        "whole.warc.gz": single_member,
    }
    index, dirs = index_crawl(spark, tmp_path, files)
    assert_same_rows(
        read_records(index, *dirs).select("payload"), [(b"a",), (b"c",), (b"d",)]
    )
    assert_same_rows(
        spark.read.parquet(f"{dirs[0]}/damage").drop("problem"),
        [
            ("cut.warc.gz", len(a), len(b) - 9),
            ("mixed.warc.gz", 0, len(non_warc)),
            ("mixed.warc.gz", len(non_warc), len(bad_digest)),
            ("rotten.warc.gz", len(d), 3 + len(e)),
            ("whole.warc.gz", 0, len(single_member)),
        ],
    )


def test_empty_crawl_yields_empty_index(spark, tmp_path):
    index, dirs = index_crawl(spark, tmp_path, {})
    assert read_pages(index, *dirs).isEmpty()
