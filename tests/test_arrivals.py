"""Tests for the streaming source: file discovery, ordering and recovery after a restart."""

import os
from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from fabgauge.operators.catalog import FileSearch
from fabgauge.sinks.outputs import ManifestConfig
from fabgauge.streaming.arrivals import ArrivalLog
from fabgauge.streaming.drops import stream_workbook_ingest
from fabgauge.streaming.feeds import StreamInput, ShareWatcher
from fabgauge.streaming.runner import Pace, start_stream
from tests.support import (
    assert_same_rows,
    at,
    read_csv_lines,
    save,
    stopping,
    write_tables,
)
from tests.xlsx import workbook


def test_micro_batches_preserve_order_and_rows_despite_mtimes_and_restarts(
    spark, tmp_path
):
    log = ArrivalLog(spark, str(tmp_path))
    attempts = []
    log.add(spark.range(60), ["id"], steps=3, tasks=2)
    log.add(spark.range(0), ["id"], steps=3, tasks=1)
    log.add(spark.range(60, 100), ["id"], steps=2, tasks=1)
    for age, path in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        os.utime(path, (2e9 - age * 1e6,) * 2)

    def record_batch(batch_df, batch_tag):
        attempts.append((batch_tag, sorted(row.id for row in batch_df.collect())))
        if len(attempts) == 2:
            raise InterruptedError

    stream_input = StreamInput(log.stream("id long"), Pace(), look=lambda: None)
    with pytest.raises(StreamingQueryException):
        stream_input.follow(start_stream, str(tmp_path), record_batch)
    for _ in range(2):
        stream_input.follow(start_stream, str(tmp_path), record_batch)
    assert attempts.pop(1) == attempts[1] and len(attempts) == 5
    assert [row_id for _, row_ids in attempts for row_id in row_ids] == list(range(100))


def test_ingests_empty_and_hidden_workbooks_across_restart(spark, tmp_path):
    workbook_bytes = workbook({"4inchEML": {"B21": at("03-30"), "E21": "A"}})
    files = {
        "ok": workbook_bytes,
        "_x": workbook_bytes,
        "_old/.y": workbook_bytes,
        "empty": b"",
        "~$": workbook_bytes,
    }
    for prefix, content in files.items():
        save(tmp_path / f"share/{prefix}_facet_thk.xlsx", content)
    data_dir = write_tables(tmp_path / "data", lots=[("A", "P", "L")])

    def ingest():
        options = {"share": f"{tmp_path}/share", "pace": Pace(batches=2)}
        return stream_workbook_ingest(spark, data_dir, f"{tmp_path}/out", **options)

    with stopping(ManifestConfig, "write"), pytest.raises(StreamingQueryException):
        ingest()
    status_df = ingest().select("file_state", "rows_published")
    assert_same_rows(status_df, [("ok", 1)] * 3 + [("unreadable", 0)])
    assert len(read_csv_lines(tmp_path / "out")) == 3


def test_running_stream_reads_each_file_version_once_without_modifying_share(
    spark, tmp_path
):
    share_dir = tmp_path / "share"
    job_dir = f"{tmp_path}/job"
    batch_queue = Queue()
    query_queue = Queue()

    def record_batch(batch_df, batch_tag):
        batch_queue.put(
            {row.file_name: bytes(row.file_bytes) for row in batch_df.collect()}
        )

    def start_query(files_df, pace):
        query = start_stream(files_df, job_dir, record_batch, pace=pace)
        query_queue.put(query)
        return query

    def replace_log(content, modified_at):
        save(tmp_path / "draft", content, modified_at)
        os.replace(tmp_path / "draft", share_dir / "a.log")

    for name in ("a.log", "b.log", "unwanted.txt"):
        save(share_dir / name, b"one", at("03-02"))
    original_stat = (share_dir / "b.log").stat()
    batch_config = Pace(
        batches=1, trigger={"processingTime": "200 milliseconds"}, look_seconds=0.2
    )
    stream_input = ShareWatcher([FileSearch("*.log")]).share(
        spark, str(share_dir), job_dir, batch_config
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_input.follow, start_query)
        query = query_queue.get(timeout=120)
        try:
            assert batch_queue.get(timeout=120) == {"a.log": b"one", "b.log": b"one"}
            replace_log(b"old", at("03-01"))
            assert batch_queue.get(timeout=120) == {"a.log": b"old"}
            replace_log(b"old and more", at("03-01"))
            assert batch_queue.get(timeout=120) == {"a.log": b"old and more"}
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result() is query and batch_queue.empty()
    assert (share_dir / "b.log").stat().st_ctime_ns == original_stat.st_ctime_ns
    with pytest.raises(ValueError, match="follows"):
        ShareWatcher().share(spark, str(tmp_path), job_dir, batch_config)
