"""Tests for file and table sinks: exact bytes and crash recovery. Edge-case strings are synthetic."""

import csv
import hashlib
import io
import json
from datetime import timedelta
from pathlib import Path
from random import Random
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, explode, lit, sequence

from fabgauge import cli
from fabgauge.filesystem import BulkFolder, Folder
from fabgauge.operators.reshape import Item, logged_item
from fabgauge.session import temporary_settings
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout, write_csv_batch
from fabgauge.sinks.cursors import FileLedger, RowCursors, TimeCursors
from fabgauge.sinks.deliveries import OperationRouter
from fabgauge.sinks.files import FilePartitioning, WritePolicy, write_documents
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, XmlDocumentSink, ManifestConfig
from fabgauge.sinks.tables import KeyedTable, VersionedTable
from fabgauge.sinks.xml import (
    Header,
    Step,
    StepForEach,
    parse_result_xml,
    render_result_xml,
)
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    at,
    index_by_file_name,
    read_files,
    create_df,
)

STATION = Station('Bench "A" & <B>')
RECORD_SCHEMA = (
    "row_no int, serial_no string, reasons array<string>, operation_name string,"
    " part_number string, operator_code string, start_time timestamp_ntz"
)
IDENTITY = RecordIdentity(["row_no"])
NEXT_DAY = AS_OF + timedelta(days=1)
LINE_SCHEMA = "batch string, n int, text string"


def create_validated_df(spark, *rows):
    """Create validated records from (row_no, serial_no, reasons) tuples."""
    return create_df(
        spark,
        RECORD_SCHEMA,
        [(*row, "Etch", "P1", "OP1", at("03-30 08:00")) for row in rows],
    )


def write_lines(spark, rows, folder, *options):
    partitioning = FilePartitioning(["batch"], concat("batch", lit(".csv")), ["n"])
    layout = CsvLayout({"No": "n", 'Text, "raw"': "text"})
    return write_csv_batch(
        create_df(spark, LINE_SCHEMA, rows), partitioning, layout, str(folder), *options
    )


def expected_csv(rows, batch):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("No", 'Text, "raw"'), *(r[1:] for r in rows if r[0] == batch)]
    )
    return buffer.getvalue().encode("utf-8-sig")


def create_batch_outbox(spark, folder, **options):
    layout = CsvLayout({"Row": "row_no", "Serial": "serial_no"}, bom=False)
    return Outbox(
        spark,
        str(folder),
        CsvBatchSink(ManifestConfig(STATION), layout, ["row_no"], **options),
    )


def test_file_writes_are_atomic(tmp_path):
    folder = Folder(str(tmp_path))
    folder.write("a/file", b"old")
    with pytest.raises(InterruptedError), folder.writer("a/file") as writer:
        writer.write(b"half")
        assert folder.read("a/file") == b"old"
        raise InterruptedError
    assert read_files(tmp_path) == {"a/file": b"old"}
    with pytest.raises(ValueError):
        folder.write("../outside", b"")


def test_temp_files_are_staged_outside_destination(tmp_path):
    with Folder(f"{tmp_path}/inbox", f"{tmp_path}/drafts").writer("file") as writer:
        writer.write(b"whole")
        assert read_files(tmp_path / "inbox") == {}
    assert read_files(tmp_path) == {"inbox/file": b"whole"}


def test_bulk_writers_use_separate_staging_dirs_and_clean_up(tmp_path):
    files = {"a": b"1", "空": b"", "sub/b": b"2", "sub/c": b"3"}
    with BulkFolder(str(tmp_path)) as first, BulkFolder(str(tmp_path)) as second:
        for name, content in files.items():
            first.write(name, b"replaced")
            second.write(name, content)
        assert [staging_dir.is_dir() for staging_dir in tmp_path.glob(".*.tmp")] == [
            True,
            True,
        ]
    assert read_files(tmp_path) == files
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "sub", "空"]


def test_bulk_writer_leaves_no_files_after_failed_or_empty_write(tmp_path):
    (tmp_path / "taken").mkdir()
    with BulkFolder(f"{tmp_path}/unused"), BulkFolder(str(tmp_path)) as folder:
        folder.write("first", b"1")
        for name, content in (("taken", b"2"), ("null", None), ("../outside", b"")):
            with pytest.raises((OSError, TypeError, ValueError)):
                folder.write(name, content)
            assert read_files(tmp_path) == {"first": b"1"}
    assert sorted(path.name for path in tmp_path.iterdir()) == ["first", "taken"]


def test_interrupted_append_resumes_in_place(tmp_path):
    (tmp_path / "file").write_bytes(b"first,sec")
    assert Folder(str(tmp_path)).extend("file", 6, [b"sec", b"ond"])
    assert read_files(tmp_path) == {"file": b"first,second"}


def test_overwrites_document_with_same_name(spark, tmp_path):
    for body in ("first and longer", "二番目"):
        documents_df = create_df(spark, "name string, body string", [("a.txt", body)])
        write_documents(documents_df, "name", "body", str(tmp_path))
    assert read_files(tmp_path) == {"a.txt": "二番目".encode()}


def test_subfolder_assignment_is_stable_as_documents_are_added(spark, tmp_path):
    for count in (50, 200):
        documents_df = spark.range(count).selectExpr("id || '.xml' AS name")
        write_documents(documents_df, "name", "name", str(tmp_path), subfolders=4)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0", "1", "2", "3"]
    assert index_by_file_name(read_files(tmp_path)) == {
        f"{n}.xml": f"{n}.xml".encode() for n in range(200)
    }


def test_csv_written_by_multiple_tasks_is_byte_exact(spark, tmp_path):
    rng = Random(1)
    texts = [*EDGE_CASE_STRINGS, None]
    rows = [(rng.choice("aaaab"), n, rng.choice(texts)) for n in range(2000)]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 70,
        "spark.sql.execution.arrow.maxBytesPerBatch": 2000,
    }
    with temporary_settings(spark, small_batch_conf):
        receipts_df = write_lines(spark, rng.sample(rows, len(rows)), tmp_path)
    expected = {f"{batch}.csv": expected_csv(rows, batch) for batch in "ab"}
    assert read_files(tmp_path) == expected
    assert_same_rows(
        receipts_df.select("file_name", "byte_count", "sha256"),
        [
            (name, len(body), hashlib.sha256(body).hexdigest())
            for name, body in expected.items()
        ],
    )


@pytest.mark.parametrize("policy", [WritePolicy(), WritePolicy(append_in_place=True)])
def test_append_is_idempotent_and_detects_external_changes(spark, tmp_path, policy):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("b", 4, "new")]
    initial_receipts_df = write_lines(spark, rows[:2], tmp_path)
    for _ in range(2):
        receipts_df = write_lines(
            spark, rows[2:], tmp_path, initial_receipts_df, policy
        )
        assert read_files(tmp_path) == {
            f"{batch}.csv": expected_csv(rows, batch) for batch in "ab"
        }
    assert_same_rows(
        receipts_df.select("file_name", "line_count"), [("a.csv", 3), ("b.csv", 1)]
    )

    (tmp_path / "a.csv").write_bytes(b"edited by hand" * 9)
    with pytest.raises(PySparkException, match="was changed since"):
        write_lines(spark, rows[2:3], tmp_path, initial_receipts_df, policy)


def test_edge_case_strings_round_trip_through_xml(spark):
    header = Header(STATION, "text", "text", "text", "text", "text", batch="text")
    steps = [
        Step(col("text"), [logged_item(col("text"), "text"), Item("None", lit(None))]),
        StepForEach(
            lit([1e7, -0.5]), lambda value: Step("Each", [Item("N", value, units="um")])
        ),
    ]
    xml_col = render_result_xml(
        header, steps, "Passed", "<", {"Tool": "text"}, notes={"Note": "text"}
    )
    texts = [*EDGE_CASE_STRINGS, "&amp; ]]> '\x85\u2028", "a\uffffb", None]
    df = create_df(
        spark,
        "text string, start_time timestamp_ntz",
        [(text, AS_OF) for text in texts],
    )
    for text, document, parsed in df.select(
        "text", xml_col, parse_result_xml(xml_col)
    ).collect():
        sanitized = (text or "").replace("\x01", "").replace("\uffff", "")
        (result,) = ElementTree.fromstring(document)
        assert (
            result.find("Header").get("Operator")
            == parsed["Header"]["_Operator"]
            == sanitized
        )
        assert result.find("Header").get("BatchNumber") == sanitized
        assert result.findtext("HeaderMisc/Item[@Description='Note']") == sanitized
        assert result.find("Header").get("TestStation") == STATION.name
        assert result.find("TestEquipment/Item").get("DeviceSerialNumber") == sanitized
        assert [step.get("Name") for step in result.findall("TestStep")] == [
            sanitized,
            "Each",
            "Each",
        ]
        values = [(item.get("Name"), item.get("Value")) for item in result.iter("Data")]
        assert values == [
            (sanitized, sanitized),
            ("None", ""),
            ("N", "10000000.0"),
            ("N", "-0.5"),
        ]


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read() is None
    table.append(spark.range(1))
    spark.range(50).write.parquet(f"{tmp_path}/version=2")
    before_append_df = table.read()
    table.append(spark.range(1, 2))
    assert_same_rows(before_append_df, [(0, 1)])
    assert_same_rows(table.read(), [(0, 1), (1, 3)])
    table.replace(spark.range(7, 8))
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(7, 4)])


def test_upserts_are_idempotent_and_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    for n, key in enumerate(["a", None, "a", None]):
        table.upsert(create_df(spark, "key string, n int", [(key, n)]), f"change {n}")
    table.upsert(create_df(spark, "key string, n int", [("a", 0)]), "change 0")
    assert_same_rows(table.read(), [("a", 2), (None, 3)])
    assert len(table.storage.live_versions()) == 1


def test_stored_cursors_are_merged_with_inherited_cursors(spark, tmp_path):
    inherited_df = create_df(
        spark, "job_cursors", [(1, "2025/3/5", 10), (2, "junk", 20)]
    )
    time_cursors = TimeCursors(spark, str(tmp_path))
    row_cursors = RowCursors(spark, str(tmp_path))
    for timestamp in (at("03-04"), at("03-02")):
        published_df = create_df(
            spark, "file_id bigint, t timestamp_ntz", [(1, timestamp), (2, timestamp)]
        )
        time_cursors.advance(published_df, "t")
    assert_same_rows(
        time_cursors.read(inherited_df), [(1, at("03-05")), (2, at("03-04"))]
    )
    row_cursors.store(create_df(spark, "file_id bigint, row_cursor int", [(2, 15)]))
    assert_same_rows(row_cursors.read(inherited_df), [(1, 10), (2, 15)])


def test_file_ledger_records_each_file_version_once(spark, tmp_path):
    files_df = create_df(
        spark, "file_id bigint, mtime timestamp_ntz", [(n, AS_OF) for n in (1, 2, 3)]
    )
    seen_files = [
        {"file_id": 1, "seen_mtime": AS_OF},
        {"file_id": 2, "seen_mtime": at("04-01")},
    ]
    ledger = FileLedger(spark, str(tmp_path))
    changes_df = ledger.record(files_df, create_df(spark, "job_cursors", seen_files))
    assert_same_rows(changes_df.drop("mtime"), [(2, "changed"), (3, "new")])
    assert ledger.record(files_df).isEmpty()
    assert ledger.table.read().count() == 4


def test_only_new_and_corrected_records_are_published(spark, tmp_path):
    outbox = create_batch_outbox(spark, tmp_path)
    first_df = create_validated_df(
        spark, (1, "A", []), (2, "B", []), (3, "?", ["lot_unknown"])
    )
    for _ in range(2):
        assert_same_rows(
            outbox.publish(first_df, AS_OF, IDENTITY).select("row_no"), [(1,), (2,)]
        )
    second_df = create_validated_df(spark, (1, "A", []), (2, "b", []), (3, "C", []))
    outbox.publish(second_df, NEXT_DAY, IDENTITY)
    assert read_files(tmp_path / "batches") == {
        "Etch_20250331120000.csv": b"Row,Serial\r\n1,A\r\n2,B\r\n",
        "Etch_20250401120000.csv": b"Row,Serial\r\n2,b\r\n3,C\r\n",
    }
    assert len(read_files(tmp_path / "manifests")) == 2
    assert_same_rows(
        outbox.quarantined().select("row_no", "reasons"), [(3, ["lot_unknown"])]
    )


def test_metrics_are_collected_during_write_without_extra_jobs(spark, tmp_path, capsys):
    rows = [
        (1, "A", []),
        (2, "B", []),
        (3, "", ["no_time", "no_lot"]),
        (4, "", ["no_time"]),
    ]
    outbox = Outbox(spark, f"{tmp_path}/job", Mock())
    tracker = spark.sparkContext.statusTracker()
    records_df = create_validated_df(spark, *rows, (5, "", ["no_lot"]))
    prior_job_ids = set(tracker.getJobIdsForGroup())
    outbox.stage(records_df, AS_OF, "20250331120000")
    outbox.deliver()
    assert len(set(tracker.getJobIdsForGroup()) - prior_job_ids) <= 1
    outbox.stage(records_df.limit(0), NEXT_DAY, "empty")
    assert outbox.ledger.table.latest().metrics["accepted"] == 0
    assert cli.main(["counts", f"--out={tmp_path}", "--as-of=2025-03-31T12:00"]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "job": "job",
        "run": "20250331120000",
        "accepted": 2,
        "quarantined": 3,
        "dropped_by": {"no_time": 2, "no_lot": 1},
    }


@pytest.mark.parametrize("kind", ["csv", "xml"])
def test_failed_operation_is_isolated_and_retried_on_next_run(spark, tmp_path, kind):
    records_df = create_validated_df(
        spark, *((n, name, []) for n, name in enumerate("ABCD"))
    )
    records_df = records_df.withColumn("operation_name", col("serial_no"))

    def publish(job_name, output_dir):
        destination = Destination(
            f"{tmp_path}/{output_dir}", f"{tmp_path}/{output_dir}"
        )
        sink = create_batch_outbox(spark, tmp_path, destination=destination).output
        folder = f"{tmp_path}/{job_name}"
        Outbox(spark, folder, OperationRouter(spark, folder, sink)).publish(
            records_df, AS_OF, IDENTITY
        )
        return sorted(
            path.name for path in tmp_path.glob(f"{output_dir}/*.xml") if path.is_file()
        )

    manifests = publish("unhindered", "all")
    (tmp_path / "first" / min(tmp_path.glob(f"all/*.{kind}")).name).mkdir(parents=True)
    assert publish("job", "first") == manifests[1:] and len(manifests) == 4
    assert (
        publish("job", "second") == manifests[:1]
        and len(read_files(tmp_path / "second")) == 2
    )


def test_failed_batch_raises_after_other_manifests_are_written(spark, tmp_path):
    (tmp_path / "batches/Etch_A_20250331120000.csv").mkdir(parents=True)
    outbox = create_batch_outbox(spark, tmp_path, per=["serial_no"])
    with pytest.raises(OSError, match="could not be published"):
        outbox.publish(
            create_validated_df(spark, (1, "A", []), (2, "B", [])), AS_OF, IDENTITY
        )
    assert ["Etch_B" in name for name in read_files(tmp_path / "manifests")] == [True]


def test_empty_batch_publishes_nothing(spark, tmp_path):
    rejected_df = create_validated_df(spark, (1, "?", ["lot_unknown"]))
    assert (
        create_batch_outbox(spark, tmp_path)
        .publish(rejected_df, AS_OF, IDENTITY)
        .isEmpty()
    )
    assert not (tmp_path / "batches").exists() and not (tmp_path / "manifests").exists()


def test_rerun_returns_one_row_per_key_and_ignores_lot_changes(spark, tmp_path):
    outbox = create_batch_outbox(spark, tmp_path)
    first_df = create_validated_df(
        spark, (1, "A", []), (2, "B", []), (3, "C", ["lot_unknown"])
    )
    second_df = create_validated_df(
        spark, (1, "A", ["lot_unknown"]), (2, "b", []), (3, "C", [])
    )
    for records_df, expected_serials in (
        (first_df, "AB"),
        (first_df.withColumn("part_number", lit("P2")), "AB"),
        (second_df, "AbC"),
        (first_df, "ABC"),
    ):
        published_df = outbox.publish(records_df, AS_OF, IDENTITY)
        assert_same_rows(
            published_df.select("row_no", "serial_no"),
            enumerate(expected_serials, start=1),
        )
    assert read_files(tmp_path / "batches") == {
        "Etch_20250331120000.csv": b"Row,Serial\r\n1,A\r\n2,B\r\n",
        "Etch_20250331120000-3.csv": b"Row,Serial\r\n2,b\r\n3,C\r\n",
    }


@pytest.mark.parametrize("size, subfolders, pattern", [(1, 4, "*/*"), (60_000, 1, "*")])
def test_output_paths_depend_only_on_destination(
    spark, tmp_path, size, subfolders, pattern
):
    row_numbers = explode(sequence(lit(1), lit(size)))
    records_df = create_validated_df(spark, (0, "A", [])).withColumn(
        "row_no", row_numbers
    )
    destination = Destination(f"{tmp_path}/csv", f"{tmp_path}/xml", subfolders)
    outbox = create_batch_outbox(
        spark, tmp_path / "job", per=["serial_no"], destination=destination
    )
    outbox.publish(records_df, AS_OF, IDENTITY)
    (manifest_path,), (batch_path,) = tmp_path.glob(f"xml/{pattern}"), tmp_path.glob(
        f"csv/{pattern}"
    )
    assert (
        Path(ElementTree.parse(manifest_path).find(".//Data").get("Value"))
        == batch_path
    )
    rows = csv.DictReader(batch_path.read_text().splitlines())
    assert [int(row["Row"]) for row in rows] == list(range(1, size + 1))


def test_documents_with_identical_headers_get_unique_names_across_runs(spark, tmp_path):
    header = Header(STATION)
    outbox = Outbox(
        spark, str(tmp_path), XmlDocumentSink(header, render_result_xml(header, []))
    )
    outbox.publish(
        create_validated_df(spark, (1, "A", []), (2, "B", []), (3, "B", [])),
        AS_OF,
        IDENTITY,
    )
    outbox.publish(
        create_validated_df(spark, (4, "A", []), (5, "C", [])), NEXT_DAY, IDENTITY
    )
    files_by_name = index_by_file_name(read_files(tmp_path / "documents"))
    base_name_template = (
        "Site=350,ProductFamily=FAB,Operation=Etch,PartNumber=P1,SerialNumber={},"
        "Testdate=2025-03-30T08.00.00.xml"
    )
    assert len(files_by_name) == 5
    assert [
        serial for serial in "ABC" if base_name_template.format(serial) in files_by_name
    ] == ["A", "C"]


def test_read_skips_commit_markers_before_latest_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for n in range(3):
        table.append(spark.range(n, n + 1), snapshot=n == 1)
    # Corrupt the oldest commit marker so that reading it would raise.
    min(tmp_path.glob("_*.json")).write_text("not JSON")
    rows = VersionedTable(spark, str(tmp_path)).read().collect()
    assert sorted(row.id for row in rows) == [1, 2]


def test_version_history_loads_without_reading_every_commit_marker(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fabgauge.sinks.tables.SUMMARY_EVERY", 4)
    df = spark.range(1, numPartitions=1)
    versions = [
        VersionedTable(spark, str(tmp_path)).append(df, f"tag{n}") for n in range(9)
    ]
    opened_files, original_read = [], Folder.read
    monkeypatch.setattr(
        Folder,
        "read",
        lambda self, name: opened_files.append(name) or original_read(self, name),
    )
    assert VersionedTable(spark, str(tmp_path)).versions() == versions
    assert len(opened_files) == 3


def test_records_are_published_once_after_ledger_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fabgauge.sinks.outbox.PACK_WRITES", 2)
    rows = [(1, "A", []), (2, "B", ["bad"]), (3, "C", []), (4, "D", [])]
    mock_sink = Mock()
    outbox = Outbox(spark, str(tmp_path), mock_sink)
    for day in (2, 3, 4):
        latest_df = outbox.publish(
            create_validated_df(spark, *rows[:day]),
            AS_OF + timedelta(days=day),
            IDENTITY,
        )
    batches = [call.args[0] for call in mock_sink.deliver.call_args_list]
    assert [batch.size for batch in batches] == [1, 1, 1]
    assert [batch.earlier().count() for batch in batches[1:]] == [1, 2]
    assert_same_rows(latest_df.select("row_no"), [(4,)])
    assert_same_rows(
        outbox.published().select("row_no", "version"), [(1, 1), (3, 2), (4, 3)]
    )
    assert_same_rows(outbox.quarantined().select("row_no"), [(2,)])
    folders = {
        "/".join(file.split("/")[-4:-2]) for file in outbox.published().inputFiles()
    }
    assert folders == {"ledger_packs/version=1", "ledger/version=3"}
