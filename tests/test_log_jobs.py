"""Tests for log jobs with no SQL equivalent: XML, estimates, iterative algorithms and models."""

import re
from datetime import timedelta
from pathlib import Path
from statistics import mean
from xml.etree import ElementTree

import pytest

from fabgauge.plans.logs import process_control, publish, verdicts
from fabgauge.settings import AS_OF
from tests import brute_force as slow
from tests.brute_force import group_by
from tests.support import assert_same_rows, read_files, table_rows

WEEK_BEFORE = AS_OF - timedelta(days=7)


@pytest.fixture(scope="module")
def current(data_dir):
    return slow.read_latest_rows(data_dir)


@pytest.fixture(scope="module")
def with_lots(data_dir, current):
    lots = slow.read_valid_lots(data_dir)
    valid_rows = (
        row for row in current if row["serial_no"] in lots and row["result"] is not None
    )
    return [row | lots[row["serial_no"]] for row in valid_rows]


@pytest.fixture(scope="module")
def records(with_lots):
    return [row for row in with_lots if row["start"]]


def strip_invalid_xml_chars(text):
    return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f]", "", text or "")


def test_manifests_match_batch_metadata(spark, data_dir, records, tmp_path):
    batches = publish.manifest_publish(spark, data_dir, str(tmp_path)).collect()
    expected = []
    for key, rows in group_by(
        records, lambda r: (r["operation_name"], r["start"].date())
    ).items():
        times = [row["start"] for row in rows]
        operator = rows[0]["operator_code"]
        header_fields = (rows[0]["serial_no"], "NA" if operator is None else operator)
        table_item = "tbl_" + key[0].encode().upper().decode()
        expected.append(
            (*key, len(rows), min(times), max(times), *header_fields, table_item)
        )
    assert_same_rows((batch[:-1] for batch in batches), expected)

    for batch in batches:
        (result,) = ElementTree.fromstring(batch.manifest_xml)
        span = {"startDateTime": batch.first_time, "endDateTime": batch.last_time}
        assert result.attrib == {k: t.isoformat() for k, t in span.items()} | {
            "Result": "Passed"
        }
        header, (item,) = result.find("Header").attrib, result.findall("TestStep/Data")
        assert header["Operator"] == strip_invalid_xml_chars(batch.operator_code)
        assert (header["SerialNumber"], header["PartNumber"]) == (
            batch.serial_no,
            "UNKNOWPN",
        )
        assert (item.get("DataType"), item.get("CompOperation")) == ("Table", "LOG")
        assert item.get("Name") == strip_invalid_xml_chars(batch.table_item)
        assert Path(item.get("Value")).is_file()
    written = read_files(tmp_path / "daily_batches/manifests").values()
    assert sorted(written) == sorted(batch.manifest_xml.encode() for batch in batches)


def test_result_documents_round_trip(spark, data_dir, records):
    documents = publish.result_xml_publish(spark, data_dir).collect()
    text_columns = (
        "serial_no",
        "part_number",
        "lot9",
        "operation_name",
        "operator_code",
    )
    expected = [
        (
            row["file_id"],
            row["row_no"],
            *(strip_invalid_xml_chars(row[name]) for name in text_columns),
            row["start"],
            "Passed" if row["verdict"] == "合格" else "Fail",
            row["result"],
            slow.to_excel_day(row["start"]),
        )
        for row in records
    ]
    assert_same_rows((document[:-1] for document in documents), expected)
    for document in documents:
        (result,) = ElementTree.fromstring(document.document_xml)
        assert result.find("Header").get("Operator") == document.operator_code
        steps = [
            (step.get("Name"), step.get("Status"))
            for step in result.findall("TestStep")
        ]
        step_names = (document.operation_name, "SORTED_DATA")
        assert steps == [(name, document.outcome) for name in step_names]
        values = {item.get("Name"): item.get("Value") for item in result.iter("Data")}
        assert float(values.pop("Result")) == document.result_value
        assert values == {
            "STARTTIME_SORTED": str(document.starttime_sorted),
            "SORTNUMBER": str(document.row_no),
            "LotNumber_5": document.serial_no,
            "LotNumber_9": document.lot9,
        }


def test_document_names_are_sanitized_and_unique(spark, data_dir, current):
    def sanitize(text, fallback):
        text = re.sub(r'[<>:"/\\|?*\x00-\x1f]', "_", slow.trim(text or ""))
        return text if slow.trim(text.replace("_", "")) else fallback

    def build_base_name(row):
        return (
            f"Site=350,ProductFamily=FAB,Operation={sanitize(row['operation_name'], 'NA')},"
            f"PartNumber={sanitize(parts.get(row['serial_no']), 'UNKNOWPN')},"
            f"SerialNumber={sanitize(row['serial_no'], 'NA')},Testdate={row['start']:%FT%H.%M.%S}.xml"
        )

    parts = {
        lot["serial_no"]: lot["part_number"] for lot in table_rows(data_dir, "lots")
    }
    groups = group_by((row for row in current if row["start"]), build_base_name).items()
    expected = [
        (r["file_id"], r["row_no"], name, len(rows))
        for name, rows in groups
        for r in rows
    ]
    names = publish.document_names(spark, data_dir).collect()
    assert_same_rows((row[:-1] for row in names), expected)
    assert len({row.file_name for row in names}) == len(names)
    for row in names:
        suffix = "" if row.name_count == 1 else "[A-Za-z0-9_-]+"
        assert re.fullmatch(
            f"{suffix}[.]xml", row.file_name.removeprefix(row.base_name[:-4])
        )


def test_trimmed_control_limits(spark, data_dir, with_lots):
    expected = []
    for key, rows in group_by(
        with_lots, lambda r: (r["operation_name"], r["part_number"])
    ).items():
        if len(rows) > 1:
            *counts, centre, sigma = slow.trimmed_limits(
                [row["result"] for row in rows]
            )
            limits = (centre - 3 * sigma, centre + 3 * sigma)
            expected.append((*key, len(rows), *counts, centre, sigma, *limits))
    assert_same_rows(process_control.trimmed_control_limits(spark, data_dir), expected)


def test_approx_distinct_serials_within_tolerance(spark, data_dir):
    raw_rows = table_rows(data_dir, "measurement_rows")
    rows = [row | {"at": slow.time(row["start_text"])} for row in raw_rows]
    valid_rows = (row for row in rows if row["at"] and row["serial_no"] is not None)
    groups = group_by(valid_rows, lambda row: (row["operation_name"], row["at"].date()))
    estimates = process_control.approx_distinct_serials(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in estimates), [(*key, len(r)) for key, r in groups.items()]
    )
    for operation, day, _, *approx_counts in estimates:
        for days, estimate in zip((1, 30), approx_counts):
            window = (
                groups.get((operation, day - timedelta(days=n)), [])
                for n in range(days)
            )
            exact = len({row["serial_no"] for day_rows in window for row in day_rows})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_verdict_model_ranks_held_out_results(spark, data_dir, current):
    scored = verdicts.verdict_model(spark, data_dir).collect()
    labels = {"合格": False, "不合格": True}
    expected = [
        (
            r["file_id"],
            r["row_no"],
            r["operation_name"],
            r["result"],
            labels.get(r["verdict"]),
        )
        for r in current
        if r["start"] and r["start"] >= WEEK_BEFORE and r["result"] is not None
    ]
    assert_same_rows((row[:-1] for row in scored), expected)
    labelled_scores = [row[-2:] for row in scored if row.actual_fail is not None]
    outcomes, probabilities = zip(*labelled_scores)
    assert all(0 <= row.fail_probability <= 1 for row in scored)
    assert slow.area_under_curve(labelled_scores) >= 0.9
    assert mean(probabilities) == pytest.approx(mean(outcomes), abs=0.06)
