"""Tests that restarted jobs and streams produce the same output as an uninterrupted run."""

import os
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from fabgauge.plans import daily
from fabgauge.plans.logs import incremental, publish
from fabgauge.plans.logs.sql import (
    MEASUREMENT_UPSERT_SQL,
    ROW_CURSOR_RESUME_SQL,
    TIME_CURSOR_RESUME_SQL,
)
from fabgauge.plans.particles.publish import particle_late_merge
from fabgauge.plans.particles.sql import PARTICLE_LATE_MERGE_SQL
from fabgauge.settings import AS_OF
from fabgauge.sinks.cursors import RowCursors, TimeCursors
from fabgauge.sinks.outputs import XmlDocumentSink, ManifestConfig
from fabgauge.sinks.tables import KeyedTable, VersionedTable
from fabgauge.sources.tables import read_table, get_table_path
from fabgauge.streaming import closed_windows, drops, measurements, particles
from fabgauge.streaming.runner import Pace
from fabgauge.streaming.sql import CLOSED_WINDOW_PEAKS_SQL, LOG_PROGRESS_SQL
from tests.support import (
    assert_same_rows,
    at,
    read_csv_lines,
    read_files,
    create_df,
    published,
    run_sql,
    stopping,
    table_rows,
    write_tables,
)

ONE = Pace(batches=1, state_stores=2)
TWO = Pace(batches=2, state_stores=2)


def test_daily_run_isolates_failures_and_resumes(spark, small_dir, tmp_path):
    def run(out_dir, jobs=daily.DAILY_JOBS):
        return daily.run_jobs(
            spark, small_dir, str(tmp_path / out_dir), AS_OF, jobs
        ).collect()

    baseline = run("unbroken")
    assert [entry.state for entry in baseline] == [daily.FINISHED] * len(
        daily.DAILY_JOBS
    )
    with (
        stopping(XmlDocumentSink, "deliver", after=True),
        stopping(ManifestConfig, "write"),
        stopping(TimeCursors, "advance"),
        stopping(RowCursors, "store"),
    ):
        failed_jobs = {entry.job_name for entry in run("broken") if entry.error}
    assert len(failed_jobs) == 4

    def fail_if_rerun(*args):
        raise AssertionError("a finished job ran again")

    retry_jobs = daily.DAILY_JOBS | dict.fromkeys(
        daily.DAILY_JOBS.keys() - failed_jobs, fail_if_rerun
    )
    assert_same_rows(run("broken", retry_jobs), baseline)
    assert published(tmp_path / "broken") == published(tmp_path / "unbroken")


def test_next_run_does_not_republish_or_requarantine(spark, small_dir, tmp_path):
    def list_quarantine_files():
        return {path for path in read_files(tmp_path) if "/status=quarantined/" in path}

    daily.run_jobs(spark, small_dir, str(tmp_path), AS_OF)
    before = published(tmp_path), list_quarantine_files()
    next_run = daily.run_jobs(
        spark, small_dir, str(tmp_path), at("03-31 18:00")
    ).collect()
    assert {(entry.state, entry.rows_published) for entry in next_run} == {
        (daily.FINISHED, 0)
    }
    assert all(before) and (published(tmp_path), list_quarantine_files()) == before


def test_daily_summary_aggregates_output_per_job(spark, tmp_path):
    rows = [(1, at("03-01")), (1, at("03-03")), (2, at("03-02"))]
    jobs = {
        "busy": lambda *_: create_df(
            spark, "drop_id bigint, start_time timestamp_ntz", rows
        ),
        "idle": lambda *_: create_df(
            spark, "file_id bigint, start_time timestamp_ntz", []
        ),
        "crashed": daily.DAILY_JOBS["facet_thickness_job"],
    }
    assert_same_rows(
        daily.daily_run_all_jobs(spark, str(tmp_path), jobs=jobs),
        [
            ("busy", 3, 2, at("03-01"), at("03-03")),
            ("idle", 0, 0, None, None),
            ("crashed", None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "job, sql, stop",
    [
        (
            incremental.time_cursor_resume,
            TIME_CURSOR_RESUME_SQL,
            (TimeCursors, "advance", 1),
        ),
        (
            incremental.time_cursor_resume,
            TIME_CURSOR_RESUME_SQL,
            (TimeCursors, "advance", 2),
        ),
        (incremental.row_cursor_resume, ROW_CURSOR_RESUME_SQL, (RowCursors, "store")),
        (
            incremental.measurement_upsert,
            MEASUREMENT_UPSERT_SQL,
            (KeyedTable, "upsert", 1, True),
        ),
        (particle_late_merge, PARTICLE_LATE_MERGE_SQL, (KeyedTable, "merge", 2, True)),
    ],
    ids=[
        "first_time_cursor",
        "second_time_cursor",
        "row_cursor",
        "upsert",
        "late_merge",
    ],
)
def test_incremental_jobs_resume_without_loss_or_duplicates(
    spark, small_dir, tmp_path, job, sql, stop
):
    with stopping(*stop), pytest.raises(InterruptedError):
        job(spark, small_dir, str(tmp_path))
    assert_same_rows(job(spark, small_dir, str(tmp_path)), run_sql(small_dir, sql)[1])


def test_merge_ignores_stale_updates(spark, tmp_path):
    def make_version(day, verdict):
        row = {"file_id": 1, "row_no": 5, "operation_name": "Etch", "verdict": verdict}
        return create_df(spark, "measurement_rows", [row | {"saved_at": at(day)}])

    table = incremental.MeasurementTable(spark, str(tmp_path))
    table.load(make_version("03-01", "first"))
    table.merge(make_version("03-03", None))
    table.merge(make_version("03-02", "late"))
    assert_same_rows(
        table.read().select("verdict", "merge_action"), [(None, "updated")]
    )


@pytest.mark.parametrize("split", [("file_id", "row_no"), ("saved_at",)], ids="-".join)
def test_incremental_daily_batches_are_byte_identical_to_full_run(
    spark, plant_dir, tmp_path, split
):
    rows = table_rows(plant_dir, "measurement_rows")
    lots = table_rows(plant_dir, "lots")
    median_key = sorted(map(itemgetter(*split), rows))[len(rows) // 2]
    early_rows = [row for row in rows if itemgetter(*split)(row) < median_key]
    early_dir = write_tables(tmp_path / "early", measurement_rows=early_rows, lots=lots)
    incremental_dir = tmp_path / "grown"
    full_dir = tmp_path / "single"

    publish.manifest_publish(spark, early_dir, str(incremental_dir))
    with stopping(ManifestConfig, "write"), pytest.raises(InterruptedError):
        publish.manifest_publish(spark, plant_dir, str(incremental_dir))
    assert_same_rows(
        publish.manifest_publish(spark, plant_dir, str(incremental_dir)).drop(
            "manifest_xml"
        ),
        publish.manifest_publish(spark, plant_dir, str(full_dir)).drop("manifest_xml"),
    )
    assert published(incremental_dir).items() >= published(full_dir).items()
    # A day emptied by corrections keeps its files, but they contain no records.
    assert read_csv_lines(incremental_dir) == read_csv_lines(full_dir)


def test_corrected_row_moves_batch_without_rewriting_other_days(spark, tmp_path):
    def run(*versions):
        base_row = {
            "file_id": 1,
            "operation_name": "Etch",
            "serial_no": "A",
            "result_text": "1",
        }
        rows = [
            base_row
            | {
                "row_no": row_no,
                "saved_at": at(saved_at),
                "start_text": f"2025-3-{day}",
            }
            for row_no, saved_at, day in versions
        ]
        data_dir = write_tables(
            tmp_path / "data", measurement_rows=rows, lots=[("A", "P", "L")]
        )
        return publish.csv_batch_publish(spark, data_dir, str(tmp_path))

    versions = [(1, "03-10", 1), (2, "03-10", 2)]
    folder = tmp_path / "daily_batches/batches"
    run(*versions)
    original_mtime = (folder / "Etch_2025-03-01.csv").stat().st_mtime_ns
    for _ in range(2):
        batches_df = run(*versions, (2, "03-11", 3)).selectExpr(
            "day(batch_day)", "record_count"
        )
        assert_same_rows(batches_df, [(1, 1), (3, 1)])
    assert (folder / "Etch_2025-03-01.csv").stat().st_mtime_ns == original_mtime
    assert len((folder / "Etch_2025-03-02.csv").read_text().splitlines()) == 1


@pytest.mark.parametrize(
    "job, stop",
    [
        (measurements.stream_measurement_publish, (ManifestConfig, "write", 2)),
        (measurements.stream_log_progress, (KeyedTable, "upsert", 2, True)),
        (particles.stream_particle_peak, (KeyedTable, "upsert", 2, True)),
        (drops.stream_scribe_checks, (KeyedTable, "upsert", 2, True)),
        (drops.stream_workbook_ingest, (ManifestConfig, "write", 1)),
        (
            closed_windows.stream_particle_closed_windows,
            (ManifestConfig, "write", 2, True),
        ),
    ],
    ids=[
        "measurements",
        "progress",
        "peaks",
        "scribe_checks",
        "workbooks",
        "closed_windows",
    ],
)
def test_stream_output_is_independent_of_batching_and_restarts(
    spark, small_dir, tmp_path, job, stop
):
    restarted_dir = tmp_path / "broken"
    baseline_dir = tmp_path / "whole"
    with stopping(*stop), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        job(spark, small_dir, str(restarted_dir))
    resumed_df = job(spark, small_dir, str(restarted_dir))
    assert_same_rows(resumed_df, job(spark, small_dir, str(baseline_dir), pace=TWO))
    assert read_csv_lines(restarted_dir) == read_csv_lines(baseline_dir)
    extensions = [path.rsplit(".")[-1] for path in published(restarted_dir)]
    assert extensions.count("csv") == extensions.count("xml")


def test_stream_deduplicates_reformatted_rows_and_publishes_corrections(
    spark, tmp_path
):
    versions = [
        ("2025-03-01", "0"),
        (" 2025/3/1 0:00", "-0.00"),
        ("2025-03-01", "2"),
        ("junk", "2"),
    ]
    row = {"file_id": 1, "row_no": 5, "operation_name": "Etch", "serial_no": "A"}
    rows = [
        row | {"saved_at": at(f"03-1{n}"), "start_text": start, "result_text": result}
        for n, (start, result) in enumerate(versions)
    ]
    data_dir = write_tables(
        tmp_path / "data", measurement_rows=rows * 2, lots=[("A", "P", "L")]
    )
    result_df = measurements.stream_measurement_publish(
        spark, data_dir, str(tmp_path), pace=TWO
    )
    assert sorted(row.result_value for row in result_df.collect()) == [0.0, 2.0]
    outbox = measurements.create_measurement_outbox(
        spark, f"{tmp_path}/measurement_stream"
    )
    assert_same_rows(outbox.quarantined().select("reasons"), [(["start_invalid"],)])


def test_directory_source_is_streamed_in_place(spark, small_dir, tmp_path):
    rows_df = read_table(spark, small_dir, "measurement_rows")
    source_dir = str(tmp_path / "data")
    for condition, num_files, mtime in (
        ("row_no % 2 = 0", 1, 2e9),
        ("row_no % 2 = 1", 4, 1e9),
    ):
        batch_df = rows_df.filter(condition).repartition(num_files)
        batch_df.write.mode("append").parquet(
            get_table_path(source_dir, "measurement_rows")
        )
        # The second batch simulates copied files that preserve their old modification times.
        for path in tmp_path.glob("data/*/part-*"):
            os.utime(path, (mtime, mtime))
        progress_df = measurements.stream_log_progress(
            spark, source_dir, str(tmp_path), pace=TWO
        )
    assert_same_rows(progress_df, run_sql(small_dir, LOG_PROGRESS_SQL)[1])
    assert not (tmp_path / "log_progress/arrivals").exists()
    with pytest.raises(ValueError, match="follows"):
        measurements.stream_log_progress(spark, small_dir, str(tmp_path))


def test_single_file_source_ingests_new_rows_and_rejects_deletions(
    spark, small_dir, tmp_path
):
    def run(rows):
        data_dir = write_tables(tmp_path / "data", measurement_rows=rows)
        return measurements.stream_log_progress(
            spark, data_dir, str(tmp_path), pace=ONE
        )

    rows = table_rows(small_dir, "measurement_rows")
    run(rows[::2])
    assert_same_rows(run(rows), run_sql(small_dir, LOG_PROGRESS_SQL)[1])
    with pytest.raises(ValueError, match="changed or removed"):
        run(rows[1:])


def test_backfill_merges_late_readings(spark, small_dir):
    peaks_df = particles.stream_particle_peak(spark, small_dir, pace=TWO, backfill=True)
    expected = run_sql(small_dir, PARTICLE_LATE_MERGE_SQL)[1]
    assert {row[-1] for row in expected} != {"unchanged"}
    columns = [
        "pt_name",
        "window_start",
        "peak_time",
        "peak_count",
        "file_id",
        "row_no",
    ]
    assert_same_rows(peaks_df.select(columns), [row[:-1] for row in expected])


def test_closed_window_is_immutable_once_published(spark, tmp_path):
    mtimes = {1: "03-01 12:00", 2: "03-03 10:00", 3: "03-01 13:00", 4: "03-09 00:00"}
    files = [
        (file_id, "particle", "day.xls", at(mtime), 1)
        for file_id, mtime in mtimes.items()
    ]
    samples = [
        (1, "3-1 9:00", 5),
        (1, "3-1 10:00", 6),
        (1, "3-9 0:00", 7),
        (2, "3-1 9:30", 8),
    ]
    samples += [
        (2, "3-3 10:00", 1),
        (3, "3-1 8:00", 9),
        (3, "3-1 11:00", 9),
        (4, "3-9 0:00", 1),
    ]
    readings = [
        {
            "file_id": f,
            "row_no": n,
            "pt_name": "p",
            "res_time": f"2025-{t}",
            "ch1_count": str(c),
        }
        for n, (f, t, c) in enumerate(samples)
    ]

    def run(limit):
        data_dir = write_tables(
            tmp_path / "in", share_files=files, particle_readings=readings[:limit]
        )
        return closed_windows.stream_particle_closed_windows(
            spark, data_dir, str(tmp_path), pace=ONE
        )

    run(5)
    assert_same_rows(
        run(7), [("p", at("03-01 08:00"), 1, 5.0, at("03-01 09:00"), 1, 0)]
    )
    assert read_csv_lines(tmp_path) == [
        b"PM250301,DUMMY,2025-03-01 09:00:00,PARTICLE_MONITOR,PARTICLE_MONITOR,350,p,5.0,"
        b"2025-03-01 08:00:00,1"
    ]
    excluded_df = VersionedTable(spark, f"{tmp_path}/particle_windows/set_aside").read()
    reasons = [(2, "after_its_file"), (3, "late"), (5, "window_closed")]
    assert_same_rows(excluded_df.select("row_no", "reason"), reasons)
    assert_same_rows(run(8).select("row_no", "reading_count"), [(0, 1), (6, 2), (4, 1)])


def test_closed_windows_match_sql_for_unordered_directory_source(
    spark, small_dir, tmp_path
):
    for name in ("share_files", "particle_readings"):
        read_table(spark, small_dir, name).repartition(4).write.parquet(
            get_table_path(tmp_path, name)
        )
    peaks_df = closed_windows.stream_particle_closed_windows(spark, str(tmp_path))
    assert_same_rows(peaks_df, run_sql(small_dir, CLOSED_WINDOW_PEAKS_SQL)[1])
