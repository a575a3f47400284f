"""Tests for reconciling deliveries with log sheets, using synthetic measurements and errors."""

import json

import pytest

from fabgauge import cli
from fabgauge.plans.logs.publish import manifest_publish
from fabgauge.plans.reconciliation import (
    DISCREPANCY_COLUMNS,
    reconcile_deliveries,
    reconcile_inbox,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_join_input_columns,
    write_tables,
)

ITEM_SCHEMA = (
    "origin string, operation_name string, serial_no string, part_number string,"
    " start_time timestamp_ntz, item_name string, num_value double"
)
LOTS = [("A", "PA"), ("B", "PB")]


def make_log_row(row_no, result, saved=2, serial="A", operation="Etch"):
    row = {
        "file_id": 1,
        "row_no": row_no,
        "saved_at": at(f"03-0{saved}"),
        "serial_no": serial,
    }
    return row | {
        "operation_name": operation,
        "start_text": "2025-3-1",
        "result_text": result,
    }


def item(result, serial="A", part="PA", operation="Etch", origin="csv", name="Result"):
    return (origin, operation, serial, part, at("03-01"), name, result)


def run_reconciliation(spark, items, log_rows, origin="csv"):
    tables = create_df(spark, "measurement_rows", log_rows), create_df(
        spark, "lots", LOTS
    )
    return reconcile_deliveries(create_df(spark, ITEM_SCHEMA, items), *tables, origin)


def test_discrepancies_are_classified_by_cause(spark):
    cases = {
        "agrees": (
            [
                make_log_row(1, "1"),
                make_log_row(1, "1"),
                make_log_row(1, " 1.0", saved=3),
            ],
            [item(1.0)],
        ),
        "one of two equal rows lost": (
            [make_log_row(2, "2"), make_log_row(3, "2")],
            [item(2.0)],
        ),
        "sent thrice": ([make_log_row(4, "3")], [item(3.0)] * 3),
        "corrected": (
            [make_log_row(5, "4"), make_log_row(5, "5", saved=3)],
            [item(4.0)],
        ),
        "lot edited": ([make_log_row(6, "6", serial="B")], [item(6.0, "B", "old")]),
        "withdrawn, sent twice": (
            [make_log_row(7, "7"), make_log_row(7, None, saved=3)],
            [item(7.0)] * 2,
        ),
        "never logged": ([], [item(8.0), item(None)]),
        "not publishable": (
            [make_log_row(8, "9", serial=None), make_log_row(9, "junk")],
            [],
        ),
        "not ours": ([], [item(1.0, operation="Coat"), item(1.0, name="Operator")]),
        "other origin": ([], [item(1.0, origin="document")]),
    }
    log_rows, items = (sum(side, []) for side in zip(*cases.values()))
    assert_same_rows(
        run_reconciliation(spark, items, log_rows).select(
            "result_value", "part_number", "row_no", *DISCREPANCY_COLUMNS
        ),
        [
            (2.0, "PA", 2, 1, 0, 0, 0),
            (3.0, "PA", 4, 0, 0, 2, 0),
            (4.0, "PA", 5, 0, 1, 0, 0),
            (5.0, "PA", 5, 1, 0, 0, 0),
            (6.0, "old", 6, 0, 1, 0, 0),
            (6.0, "PB", 6, 1, 0, 0, 0),
            (7.0, "PA", 7, 0, 1, 1, 0),
            (8.0, "PA", None, 0, 0, 0, 1),
            (None, "PA", None, 0, 0, 0, 1),
        ],
    )


def test_xml_normalization_is_not_a_discrepancy(spark):
    log_rows = [
        make_log_row(1, "1", operation="Et\x01ch"),
        make_log_row(2, "2", operation=""),
    ]
    items = [item(1.0, origin="document"), item(2.0, operation=None, origin="document")]
    assert run_reconciliation(spark, items, log_rows, "document").isEmpty()
    assert run_reconciliation(spark, [], []).isEmpty()
    with pytest.raises(ValueError, match="origin"):
        run_reconciliation(spark, items, log_rows, "xml")


def test_reconcile_command_fails_until_correction_is_delivered(spark, tmp_path, capsys):
    out_dir = str(tmp_path / "out")
    log_rows = [make_log_row(1, "1"), make_log_row(2, "2")]
    before_dir = write_tables(tmp_path / "before", measurement_rows=log_rows, lots=LOTS)
    log_rows.append(make_log_row(2, "3", saved=3))
    after_dir = write_tables(tmp_path / "after", measurement_rows=log_rows, lots=LOTS)
    with pytest.raises(FileNotFoundError):
        reconcile_inbox(spark, after_dir, out_dir)
    for data_dir, exit_code, totals in (
        (before_dir, 1, [1, 1, 0, 0]),
        (after_dir, 0, [0, 0, 0, 0]),
    ):
        manifest_publish(spark, data_dir, out_dir)
        cli.main(
            ["import", f"--inbox={out_dir}/daily_batches/manifests", f"--out={out_dir}"]
        )
        capsys.readouterr()
        assert (
            cli.main(["reconcile", f"--data={after_dir}", f"--out={out_dir}"])
            == exit_code
        )
        assert json.loads(capsys.readouterr().out) == dict(
            zip(DISCREPANCY_COLUMNS, totals)
        )


def test_measurement_history_is_not_broadcast(spark):
    diff_df = run_reconciliation(spark, [item(1.0)], [make_log_row(1, "2")])
    assert not any(
        "saved_count" in side
        for side in get_join_input_columns(diff_df, "BroadcastExchange")
    )
    assert diff_df.count() == 2
