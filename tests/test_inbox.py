"""Test importing an inbox written by external programs, using synthetic valid and corrupt files."""

from unittest.mock import patch

import pytest

from fabgauge import cli
from fabgauge.plans.inbox import import_deliveries, read_inbox_documents
from fabgauge.sinks.tables import VersionedTable
from tests.support import (
    assert_same_rows,
    at,
    read_files,
    create_df,
    get_join_input_columns,
    save,
)

HEADER_XML = "<Header SerialNumber='S1' PartNumber='' Operation=' Op ' StartTime='2025-3-1T8:00:00'/>"
EXPECTED_HEADER_FIELDS = (" Op ", "S1", None, at("03-01 08:00"))
BATCH_CSV = (
    'Note,Operation,Serial_Number,Thk\r\n"two\nlines",Etch,S2, 1.5\r\n,Etch,José\r\n'
)
EXPECTED_CSV_ITEMS = [
    ("csv", "Etch", "S2", None, None, "Step", "Note", None, "two\nlines"),
    ("csv", "Etch", "S2", None, None, "Step", "Thk", 1.5, " 1.5"),
    ("csv", "Etch", "José", None, None, "Step", "Note", None, None),
    ("csv", "Etch", "José", None, None, "Step", "Thk", None, None),
]


def document(*items, between=""):
    data_elements = (
        '<Data Value="{2}" Name="{1}" DataType="{0}"/>'.format(*item) for item in items
    )
    parts = [
        "<Results>",
        "<Result>",
        "<TestStep Name='Empty'/>",
        HEADER_XML,
        "<TestStep Name='Step'>",
    ]
    return between.join(
        [
            *parts,
            *data_elements,
            "</TestStep>",
            "<ErrorData/>",
            "</Result>",
            "</Results>",
        ]
    )


def test_import_loads_valid_deliveries_once_and_reports_invalid_ones(spark, tmp_path):
    inbox, values = tmp_path / "delivered", [
        ("Numeric", "N", "1e3"),
        ("String", "T", " a&#10;b"),
    ]
    valid_xml = document(*values, ("Numeric", "Blank", ""))
    files = {
        "a/_plain.xml": valid_xml.encode(),
        "a/spaced.XML": document(*values, between="\r\n  ").encode("utf-8-sig"),
        "relative.xml": document(("Table", "tbl", "csv/batch.csv")).encode(),
        "absolute.xml": document(("Table", "tbl", inbox / "csv/batch.csv")).encode(),
        "csv/batch.csv": BATCH_CSV.encode("latin-1"),
        "csv/unannounced.csv": BATCH_CSV.encode(),
        "lost.xml": document(("Table", "tbl", "/nowhere/batch.csv")).encode(),
        "empty.xml": b"",
        "torn.xml": valid_xml.encode()[:-4],
        "crossed.xml": valid_xml.replace("</TestStep><Err", "<Err").encode(),
        "binary.xml": b"\xff\xfe<",
    }
    for name, content in files.items():
        save(inbox / name, content)
    assert cli.main(["import", f"--inbox={inbox}", f"--out={tmp_path}"]) == 0
    items_df = import_deliveries(read_inbox_documents(spark, str(inbox)), str(tmp_path))
    xml_items = [("N", 1000.0, None), ("T", None, " a\nb")] * 2 + [
        ("Blank", None, None)
    ]
    assert_same_rows(
        items_df,
        [
            *(
                ("document", *EXPECTED_HEADER_FIELDS, "Step", *item)
                for item in xml_items
            ),
            *EXPECTED_CSV_ITEMS * 2,
        ],
    )
    problems_df = VersionedTable(spark, f"{tmp_path}/inbox/problems").read()
    malformed = [(f"{name}.xml", "malformed") for name in ("torn", "crossed", "binary")]
    assert_same_rows(
        problems_df.selectExpr("substring_index(name, '/', -1)", "problem"),
        [("lost.xml", "csv_missing"), ("empty.xml", "empty"), *malformed],
    )
    assert read_files(inbox) == files


def test_manifests_from_dataframe_resolve_relocated_csv_batches(spark, tmp_path):
    save(tmp_path / "batch.csv", BATCH_CSV.encode("utf-8-sig"))
    rows = [
        ("m.xml", document(("Table", "tbl", r"D:\old\batch.csv"))),
        ("null.xml", None),
    ]
    documents_df = create_df(spark, "name string, body string", rows)
    assert_same_rows(
        import_deliveries(documents_df, csv_dir=str(tmp_path)), EXPECTED_CSV_ITEMS
    )
    assert import_deliveries(documents_df.limit(0)).isEmpty()


def build_items_df(spark, inbox):
    """Return the DataFrame that an import would write to its item table, without writing it."""
    with patch.object(VersionedTable, "replace", lambda _, items_df: items_df):
        return import_deliveries(read_inbox_documents(spark, str(inbox)))


@pytest.mark.parametrize("long_header", [False, True])
def test_csv_records_are_never_broadcast(spark, tmp_path, monkeypatch, long_header):
    column_name = "Note" * (1000 if long_header else 1)
    monkeypatch.setattr("fabgauge.execution.BROADCAST_TEXT_BYTES", 2000)
    save(tmp_path / "batch.csv", BATCH_CSV.replace("Note", column_name).encode())
    save(tmp_path / "manifest.xml", document(("Table", "tbl", "batch.csv")).encode())
    items_df = build_items_df(spark, tmp_path)
    broadcast_columns = set().union(
        *get_join_input_columns(items_df, "BroadcastExchange")
    )
    assert "fields" not in broadcast_columns
    assert ("header" in broadcast_columns) != long_header
    assert_same_rows(items_df.replace(column_name, "Note"), EXPECTED_CSV_ITEMS)


def test_timestamp_is_parsed_before_items_are_exploded(spark, tmp_path):
    save(
        tmp_path / "batch.csv",
        b"A,Start_Date_Time,A,Start_Date_Time\n1,2025/3/2,x,no,surplus\n",
    )
    save(
        tmp_path / "both.xml",
        document(("Table", "t", "batch.csv"), ("Numeric", "N", 2)).encode(),
    )
    items_df = build_items_df(spark, tmp_path)
    for origin in ("document", "csv"):
        origin_df = items_df.filter(items_df.origin == origin)
        plan = origin_df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Generate") < plan.index("as timestamp_ntz")
    common_fields = ("csv", None, None, None, at("03-02"), "Step", "A")
    expected = [(*common_fields, 1.0, "1"), (*common_fields, None, "x")]
    assert_same_rows(
        items_df,
        [*expected, ("document", *EXPECTED_HEADER_FIELDS, "Step", "N", 2.0, None)],
    )
