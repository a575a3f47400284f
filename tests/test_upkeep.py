"""Tests for incremental daily batch updates after new saves and lot changes, on synthetic logs."""

import hashlib
import re
from random import Random

import pytest

from fabgauge.plans.logs.batches import DailyBatches
from fabgauge.plans.logs.publish import (
    STATION,
    published_batch_audit,
    published_batch_upkeep,
)
from fabgauge.plans.logs.sql import (
    BATCH_CHANGES_SQL,
    DAILY_CSV_CHECKSUMS_SQL,
    INTACT_BATCHES_SQL,
)
from fabgauge.settings import Destination
from fabgauge.sinks.outputs import ManifestConfig
from fabgauge.sinks.tables import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    read_files,
    create_df,
    run_sql,
    stopping,
    write_tables,
)

LOTS = {"A": "PA", "B": "PB"}


def make_log_row(row_no, saved, day, serial="A", result="1"):
    row = {
        "file_id": 1,
        "row_no": row_no,
        "saved_at": at(f"03-{saved}"),
        "operation_name": "Etch",
    }
    return row | {
        "start_text": f"2025-3-{day}",
        "serial_no": serial,
        "result_text": result,
    }


@pytest.fixture
def update(spark, tmp_path):
    """Provide a function that updates the batches and returns each changed day's action and counts."""

    def run_update(*rows, lots=LOTS):
        batches = DailyBatches(
            spark, str(tmp_path), STATION, Destination(), append_in_place=True
        )
        measurements_df = create_df(spark, "measurement_rows", rows)
        lots_df = create_df(spark, "lots", lots.items())
        return {
            row.batch_day.day: (
                row.upkeep_action,
                (row.added_count, row.corrected_count, row.withdrawn_count),
            )
            for row in batches.update(measurements_df, lots_df)
            .filter("upkeep_action != 'untouched'")
            .collect()
        }

    return run_update


@pytest.fixture
def days_read(monkeypatch):
    """Track which daily partitions are read, by day of the month."""
    days = set()
    read_partitions = VersionedTable.read_partitions

    def read_partitions_spy(*args):
        df = read_partitions(*args)
        for path in df.inputFiles() if df else ():
            days.add(int(re.search(r"batch_day=2025-03-(\d+)", path)[1]))
        return df

    monkeypatch.setattr(VersionedTable, "read_partitions", read_partitions_spy)
    return days


def compute_checksums(folder):
    contents = [
        content
        for content in read_files(folder / "batches").values()
        if content.count(b"\r\n") > 1
    ]
    return sorted(hashlib.sha256(content).hexdigest() for content in contents)


def expected_full_run_checksums(folder, rows, lots):
    data_dir = write_tables(folder / "all", measurement_rows=rows, lots=lots.items())
    return sorted(row[-1] for row in run_sql(data_dir, DAILY_CSV_CHECKSUMS_SQL)[1])


def test_update_reads_only_affected_partitions_and_writes_only_changed_files(
    tmp_path, update, days_read
):
    initial_rows = [make_log_row(10 * day, 10, day) for day in range(1, 9)]
    update(*initial_rows)
    stats_before = {
        path.name[-6:-4]: path.stat() for path in (tmp_path / "batches").iterdir()
    }
    new_rows = [
        make_log_row(11, 11, 1, result="2"),
        make_log_row(19, 11, 2, result="2"),
        make_log_row(30, 11, 3, result="junk"),
        make_log_row(40, 11, 9),
        make_log_row(41, 11, 4),
        make_log_row(50, 11, 5, result="2"),
        make_log_row(60, "09", 6, result="an older save"),
        make_log_row(69, 11, 7),
    ]
    assert update(*new_rows, *new_rows) == {
        1: ("appended", (1, 0, 0)),
        2: ("rewritten", (1, 0, 0)),
        3: ("emptied", (0, 0, 1)),
        5: ("rewritten", (0, 1, 0)),
        7: ("appended", (1, 0, 0)),
        9: ("created", (1, 0, 0)),
    }
    assert days_read == {1, 2, 3, 4, 5, 7}
    assert compute_checksums(tmp_path) == expected_full_run_checksums(
        tmp_path, initial_rows + new_rows, LOTS
    )
    stats_after = {
        day: (tmp_path / f"batches/Etch_2025-03-{day}.csv").stat()
        for day in stats_before
    }
    unmodified_days = {
        day
        for day in stats_before
        if stats_after[day].st_mtime_ns == stats_before[day].st_mtime_ns
    }
    assert unmodified_days == {"04", "06", "08"}
    assert all(
        stats_after[day].st_ino == stats_before[day].st_ino for day in ("01", "07")
    )
    days_read.clear()
    assert update(*initial_rows, *new_rows) == {} and not days_read


def test_lot_change_updates_only_batches_containing_its_serial(
    tmp_path, update, days_read
):
    rows = [
        make_log_row(day, 10, day, serial)
        for day, serial in enumerate("ABCDA", start=1)
    ]
    update(*rows, lots={"A": "PA", "B": "PB", "D": "PD"})
    updated_lots = {"A": "changed", "C": "new", "D": "PD", "E": "unused"}
    assert update(lots=updated_lots) == {
        1: ("rewritten", (0, 1, 0)),
        2: ("emptied", (0, 0, 1)),
        3: ("created", (1, 0, 0)),
        5: ("rewritten", (0, 1, 0)),
    }
    assert days_read == {1, 2, 3, 5}
    assert compute_checksums(tmp_path) == expected_full_run_checksums(
        tmp_path, rows, updated_lots
    )


def test_manually_edited_file_is_rewritten_instead_of_appended_to(tmp_path, update):
    rows = [make_log_row(1, 10, 1), make_log_row(2, 11, 1)]
    update(rows[0])
    (tmp_path / "batches/Etch_2025-03-01.csv").write_text("edited")
    assert update(rows[1]) == {1: ("rewritten", (1, 0, 0))}
    assert compute_checksums(tmp_path) == expected_full_run_checksums(
        tmp_path, rows, LOTS
    )


def test_out_of_order_saves_with_lot_changes_and_interruptions_match_full_run(
    tmp_path, update
):
    rng, all_rows = Random(4), []
    for saved, is_interrupted in ((12, False), (14, True), (11, False), (15, False)):
        lots = {serial: rng.choice(["P", "Q", None]) for serial in "ABCDEF"}
        rows = [
            make_log_row(
                row_no,
                saved,
                rng.randint(1, 9),
                rng.choice("ABCDEFG"),
                rng.choice("112x"),
            )
            for row_no in rng.sample(range(60), 25)
        ]
        all_rows += rows
        if is_interrupted:
            with stopping(ManifestConfig, "write"), pytest.raises(InterruptedError):
                update(*rows, lots=lots)
        else:
            update(*rows, lots=lots)
            assert compute_checksums(tmp_path) == expected_full_run_checksums(
                tmp_path, all_rows, lots
            )


def test_resumed_update_reports_same_changes_as_uninterrupted_run(
    spark, small_dir, tmp_path
):
    with stopping(ManifestConfig, "write", 2), pytest.raises(InterruptedError):
        published_batch_upkeep(spark, small_dir, str(tmp_path))
    expected = run_sql(small_dir, BATCH_CHANGES_SQL)[1]
    assert_same_rows(published_batch_upkeep(spark, small_dir, str(tmp_path)), expected)
    assert compute_checksums(tmp_path / "daily_batches") == sorted(
        filter(None, (r[-1] for r in expected))
    )
    assert len(read_files(tmp_path / "daily_batches/manifests")) == len(expected)


def test_audit_completes_interrupted_run_and_verifies_checksums(
    spark, small_dir, tmp_path
):
    audit_kwargs = {"out_dir": str(tmp_path), "destination": Destination(subfolders=3)}
    with stopping(ManifestConfig, "write"), pytest.raises(InterruptedError):
        published_batch_audit(spark, small_dir, **audit_kwargs)
    expected = run_sql(small_dir, INTACT_BATCHES_SQL)[1]
    assert_same_rows(
        published_batch_audit(spark, small_dir, restore=True, **audit_kwargs), expected
    )


def test_audit_reports_and_restores_only_corrupted_files(
    spark, tmp_path, update, days_read
):
    def run_audit(restore):
        rows = (
            DailyBatches(spark, str(tmp_path), STATION, Destination())
            .audit(restore)
            .collect()
        )
        state_by_day = {
            r.batch_day.day: (r.csv_state, r.manifest_state, r.restored) for r in rows
        }
        return {
            day: state
            for day, state in state_by_day.items()
            if state != ("intact", "intact", False)
        }

    def read_contents():
        return {path: path.read_bytes() for path in paths if path.is_file()}

    with pytest.raises(ValueError, match="nothing has been published"):
        run_audit(restore=False)
    update(*(make_log_row(day, 10, day) for day in range(1, 8)), make_log_row(8, 10, 2))
    update(
        make_log_row(8, 11, 1),
        make_log_row(9, 11, 1, serial="no lot"),
        make_log_row(7, 11, 7, result="junk"),
    )
    csvs = dict(enumerate(sorted((tmp_path / "batches").iterdir()), start=1))
    manifests = dict(enumerate(sorted((tmp_path / "manifests").iterdir()), start=1))
    paths = [*csvs.values(), *manifests.values()]
    original_contents = read_contents()
    intact_paths = [csvs[3], csvs[4], manifests[5], csvs[6], manifests[6], csvs[7]]
    original_mtimes = [path.stat().st_mtime_ns for path in intact_paths]

    # Simulate corruption. The edit to day 2 preserves the file size.
    for path in (csvs[1], manifests[3], csvs[5]):
        path.unlink()
    csvs[2].write_bytes(original_contents[csvs[2]].replace(b"PA", b"PX"))
    manifests[4].write_bytes(b"")
    csvs[5].mkdir()
    expected_states = {
        1: ("missing", "intact"),
        2: ("altered", "intact"),
        3: ("intact", "missing"),
        4: ("intact", "altered"),
        5: ("unreadable", "intact"),
    }
    corrupted_contents = read_contents()
    days_read.clear()
    assert run_audit(restore=False) == {
        day: (*states, False) for day, states in expected_states.items()
    }
    assert read_contents() == corrupted_contents and not days_read

    assert run_audit(restore=True) == {
        day: (*states, day != 5) for day, states in expected_states.items()
    }
    assert days_read == {1, 2, 5} and original_mtimes == [
        path.stat().st_mtime_ns for path in intact_paths
    ]

    csvs[5].rmdir()
    csvs[5].write_bytes(original_contents[csvs[5]])
    manifests[5].unlink()
    assert run_audit(restore=True) == {5: ("intact", "missing", True)}
    assert read_contents() == original_contents
