"""Check each job's published files and stored state against hand-written expected values."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from xml.etree import ElementTree

import pytest

from fabgauge.plans.drops.scribe import scribe_documents_job, scribe_table_job
from fabgauge.plans.particles.publish import particle_backfill_job, particle_peak_job
from fabgauge.plans.workbooks.afm import afm_step_height_job
from fabgauge.plans.workbooks.coating import (
    coating_documents_job,
    coating_reflectivity_job,
)
from fabgauge.plans.workbooks.configured import configured_measurement_job
from fabgauge.plans.workbooks.cvd import cvd_thickness_job
from fabgauge.plans.workbooks.delivery import DeliveryConfig, operation_delivery_job
from fabgauge.plans.workbooks.growth import growth_documents_job
from fabgauge.plans.workbooks.photoluminescence import photoluminescence_job
from fabgauge.plans.workbooks.probe import iv_probe_by_serial_job, iv_probe_job
from fabgauge.plans.workbooks.step_height import step_height_job
from fabgauge.settings import Destination
from fabgauge.sinks.cursors import TimeCursors
from fabgauge.sinks.outbox import QUARANTINED, RecordLedger
from fabgauge.sinks.tables import VersionedTable
from tests.small_plant import (
    LOTS,
    RULES,
    JOB_SPECS,
    START,
    coating_run_cells,
    write_plant_tables,
)
from tests.support import assert_same_rows, at, index_by_file_name, read_files

BOM = "\N{BYTE ORDER MARK}"
JOBS = [
    step_height_job,
    afm_step_height_job,
    iv_probe_job,
    iv_probe_by_serial_job,
    coating_reflectivity_job,
    coating_documents_job,
    photoluminescence_job,
    cvd_thickness_job,
    scribe_documents_job,
    scribe_table_job,
    particle_backfill_job,
]


@pytest.fixture(scope="module")
def plant(tmp_path_factory) -> str:
    return write_plant_tables(tmp_path_factory.mktemp("plant"))


@pytest.fixture(scope="module")
def out(spark, plant, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("out")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: job(spark, plant, str(folder)), JOBS))
    return folder


def results(folder: Path) -> dict[str, ElementTree.Element]:
    """Return the `Result` element of each XML file under `folder`, sorted by file name."""
    files = sorted(index_by_file_name(read_files(folder)).items())
    return {name: ElementTree.fromstring(body)[0] for name, body in files}


def items(result: ElementTree.Element) -> list[str]:
    """Format each test step as `name: item=value item=value`."""
    return [
        " ".join(
            [
                f"{step.get('Name')}:",
                *(f"{d.get('Name')}={d.get('Value')}" for d in step),
            ]
        )
        for step in result.iter("TestStep")
    ]


def equipment(result: ElementTree.Element) -> list[tuple]:
    return [
        tuple(item.attrib.values()) for item in result.iterfind("TestEquipment/Item")
    ]


def read_manifest_entries(folder: Path) -> list[tuple[str, str, list[str]]]:
    """Return each manifest's table item name, with the name and lines of the CSV it references."""
    refs = [
        result.find("TestStep/Data")
        for result in results(folder / "manifests").values()
    ]
    paths = [Path(ref.get("Value")) for ref in refs]
    assert sorted(paths) == sorted((folder / "batches").iterdir())
    contents = [
        path.read_bytes().decode().removesuffix("\r\n").split("\r\n") for path in paths
    ]
    return [
        (ref.get("Name"), path.name, lines)
        for ref, path, lines in zip(refs, paths, contents)
    ]


def read_quarantine(spark, folder: Path, *columns: str):
    return (
        RecordLedger(spark, str(folder)).read(QUARANTINED).select(*columns, "reasons")
    )


def test_step_height(spark, out):
    documents = results(out / "step_height/documents")
    assert list(documents) == [
        f"Site=350,ProductFamily=FAB,Operation={operation},PartNumber=PN-2,SerialNumber=ZZ002,"
        "Testdate=2025-03-30T08.15.00.xml"
        for operation in ("EA_WG_Step_Height", "LD_WG_Step Height")
    ]
    sort_step = "SORTED_DATA: STARTTIME_SORTED=45746 SORTNUMBER=3 LotNumber_5=ZZ002 LotNumber_9="
    assert [items(result) for result in documents.values()] == [
        ["EA_WG_Step_Height: Aa=1.0 Ah=3.0 Dh=5.0 V_Max=7.0", sort_step],
        ["LD_WG_Step Height: Aa=2.0 Ah=4.0 Dh=6.0 V_Max=8.0", sort_step],
    ]
    for result in documents.values():
        assert result.get("Result") == result.find("TestStep").get("Status") == "Fail"
    assert_same_rows(
        read_quarantine(spark, out / "step_height", "col_no"),
        [(4, ["aa_ea_invalid"])] * 2,
    )


def test_afm(spark, out):
    folder = out / "afm_step_height"
    (result,) = results(folder / "documents").values()
    assert items(result) == [
        "AFM_Step_Height: Ah_L1=1.0 Ah_L2=2.0 Ah_R1=3.0 Ah_R2=4.0 Da_L1=5.0 Da_L2=6.0 Da_R1=7.0"
        " Da_R2=8.0 Dh_L1=9.0 Dh_L2=10.0 Dh_R1=11.0 Dh_R2=12.0",
        "SORTED_DATA: STARTTIME_SORTED=45746 SORTNUMBER=100 LotNumber_5=ZZ001"
        " LotNumber_9=25A1ZZ001",
    ]
    assert result.find("Header").get("Operation") == "AFM_Step_Height"
    assert (result.get("Result"), equipment(result)) == ("Passed", [("MOCVD", "AFM-2")])
    rejected = [(102, ["ah_l1_invalid"]), (103, ["lot_unknown"])]
    assert_same_rows(read_quarantine(spark, folder, "row_no"), rejected)
    assert_same_rows(TimeCursors(spark, str(folder)).read(), [(2, at("03-30 08:15"))])


def test_probe(spark, out):
    a1_step = "IV_Probe: Banchi_ID=A1 Current=3.0 Voltage=-4.0 A1=3.0"
    b2_step = "IV_Probe: Banchi_ID=B2 Current=6.0 Voltage=-2.0 B2=6.0"
    sort_step = (
        "SORTED_DATA: STARTTIME_SORTED=45746 LotNumber_5=ZZ001 LotNumber_9=25A1ZZ001"
    )
    by_address = results(out / "iv_probe/documents").values()
    (by_wafer,) = results(out / "iv_probe_by_serial/documents").values()
    assert sorted(map(items, by_address)) == [
        [a1_step, sort_step],
        [b2_step, sort_step],
    ]
    assert items(by_wafer) == [a1_step, b2_step, sort_step]
    assert all(
        equipment(result) == [("MOCVD", "T7")] for result in (*by_address, by_wafer)
    )
    rejected = [(3, ["voltage_invalid"]), (4, ["no_sheet"])]
    assert_same_rows(read_quarantine(spark, out / "iv_probe", "file_id"), rejected)
    ledger_df = (
        VersionedTable(spark, f"{out}/iv_probe/file_ledger").read().drop("version")
    )
    assert_same_rows(
        ledger_df.drop("shard"), [(3, at("03-30 10:00")), (4, at("03-30 10:00"))]
    )


def test_coating(spark, out):
    template = "2025/03/30 08:15:00,2025/03/30 09:00:00,OP1,OP2,{},n-GaAs,AR,0.5,1000,BAR,CHIP,COB,#1"
    header = (
        f"{BOM}Start_Date_Time,End_Date_Time,Operator,key_Operator2,Serial_Number,Material_Type,"
        "Coating_Type,Reflectivity,SORTNUMBER,Part_Number,Chip_Part_Number,COB_Part_Number,CVD_Tool"
    )
    lines = [header, template.format("150-ZZ001"), template.format("200-ZZ002")]
    assert read_manifest_entries(out / "coating_reflectivity") == [
        ("tbl_FACET_COATING", "Facet_Coating_5_20250331120000.csv", lines)
    ]
    folder = out / "coating_documents"
    (result,) = results(folder / "documents").values()
    assert items(result) == [
        "Facet_Coating: AR=0.5",
        "SORTED_DATA: STARTTIME_SORTED=45746 SORTNUMBER=1000 Chip_Part_Number=CHIP"
        " COB_Part_Number=COB",
    ]
    assert equipment(result) == [("CVD", "#1")]
    assert_same_rows(
        read_quarantine(spark, folder, "row_no"), [(1002, ["product_unknown"])]
    )
    assert_same_rows(TimeCursors(spark, str(folder)).read(), [(5, at("03-30 09:00"))])


def test_photoluminescence(spark, out):
    lines = [
        f"{BOM}Start_Date_Time,Operator,batch_id,Part_Number,MQW,Strain,SORTNUMBER,Serial_Number,"
        "Location,AssignRate,PL_Tool",
        "2025/03/30 08:15:00,OP1,B&1,XQJ-12345,1310.0,-0.5,7,ZZ001,A,1.0,#8",
        "2025/03/30 08:15:00,OP1,B&1,XQJ-12345,1310.0,-0.5,7,ZZ999,C,3.0,#8",
    ]
    assert read_manifest_entries(out / "photoluminescence") == [
        ("tbl_PLX", "PLX_6_20250331120000.csv", lines)
    ]
    dropped_df = VersionedTable(spark, f"{out}/photoluminescence/dropped_rows").read()
    assert_same_rows(
        dropped_df.select("file_id", "no_part_code", "bad_numbers"), [(6, 1, 1)]
    )


def test_film_thickness(spark, out):
    header = f"{BOM}start_date_time,part_number,serial_number,banchi_id,thickness,"
    header_suffix = "operator,ProductFamily,Operation"
    deposit_lines = [
        f"{header}refractive_index,{header_suffix}",
        f'{START},PN-1,ZZ001,A1,2.5,1.45,"OP,2",FAB,CVD_DEP',
    ]
    mesa_lines = [
        header + header_suffix,
        f"{START},XQJ-70410-1,ZZ001,A1,1.5,OP1,FAB,CVD_MESA",
    ]
    assert read_manifest_entries(out / "cvd_thickness") == [
        ("tbl_CURRENT_CONSTRICTION", "CVD_DEP_7_20250331120000.csv", deposit_lines),
        ("tbl_BH_MESA", "CVD_MESA_7_20250331120000.csv", mesa_lines),
    ]
    rejected = [(8, "CVD_DEP", ["no_sheet"]), (8, "CVD_MESA", ["too_short"])]
    quarantined_df = read_quarantine(
        spark, out / "cvd_thickness", "file_id", "operation_name"
    )
    assert_same_rows(quarantined_df, rejected)


def test_scribe_checks(spark, out):
    lines = [
        "date_time,operator,scriber,cleaving,Lot,Needle_maker,Needle_No,scribe_length,"
        "scribe_force,unseparate,peeling",
        "2025/03/30 09:00:00,José,8.0,2.0,25A1ZZ001,Acme,3.0,1.5,20.0,0.0,1.0",
        "2025/03/30 08:15:00,Kim,8.0,2.0,25A1ZZ999,Acme,,1.5,20.0,0.0,1.0",
    ]
    name = "BE_Scriber_Cleaving_20250330100000_{}_20250331120000.csv"
    expected = [
        ("tbl_BE_SCRIBER_CLEAVING", name.format(drop_id), lines) for drop_id in (1, 2)
    ]
    assert read_manifest_entries(out / "scribe_table") == expected
    for manifest in results(out / "scribe_table/manifests").values():
        assert manifest.get("startDateTime") == "2025-03-30T08:15:00"
        assert manifest.get("endDateTime") == "2025-03-30T09:00:00"
        assert manifest.find("Header").get("Operator") == "José"
    cursors_df = TimeCursors(spark, f"{out}/scribe_documents", "drop_id").read()
    assert_same_rows(cursors_df, [(1, at("03-30 09:00")), (2, at("03-30 09:00"))])


def test_particle_backfill(out):
    ((table, name, (header, *lines)),) = read_manifest_entries(
        out / "particle_backfill"
    )
    assert (table, name) == (
        "tbl_PARTICLE_MONITOR",
        "PARTICLE_MONITOR_20250331120000.csv",
    )
    prefix = f"{BOM}Serial_Number,Part_Number,Start_Date_Time,Operation,TestStation,Site,No,tNo,"
    assert header.startswith(prefix) and header.endswith(
        "Ch6KeisokuData,DeviceSerialNumber,Shift"
    )
    assert lines == [
        f"PM250331,DUMMY,2025-{time}:00,PARTICLE_MONITOR,PARTICLE_MONITOR,350,{row_no},0,1,PC,2,A1,"
        f"3,Load,{f'0,{count},' * 6}PARTICLE_COUNTER,NA"
        for row_no, time, count in ((2, "03-30 08:10", 5.0), (4, "03-31 00:00", 4.0))
    ]


def test_particle_peak_today_only_excludes_earlier_readings(spark, plant):
    assert_same_rows(
        particle_peak_job(spark, plant, today_only=True).select("row_no"), [(4,)]
    )


def test_growth_documents_are_written_to_destination(spark, plant, tmp_path):
    wafers_df = growth_documents_job(
        spark, plant, destination=Destination(xml_dir=str(tmp_path))
    )
    assert_same_rows(
        wafers_df.select(
            "row_no", "batch_code", "recipe_name", "recipe_folder", "wavelength"
        ),
        [
            (7, "B&1", " R_QJ-12345 ]]>\r\n", " epi <8>", 1310.0),
            (8, "B&1", " ", " epi <8>", 1310.0),
            (9, "B&1", "R_QJ-12345", " epi <8>", None),
        ],
    )
    xml_by_row = dict(wafers_df.select("row_no", "document_xml").collect())
    assert {path.read_bytes().decode() for path in tmp_path.iterdir()} == set(
        xml_by_row.values()
    )
    (result,) = ElementTree.fromstring(xml_by_row[9])
    assert [child.tag for child in result] == [
        "Header",
        "HeaderMisc",
        "TestStep",
        "TestStep",
    ]
    assert result.find("Header").get("Quantity") == ""
    assert (
        result.findtext("HeaderMisc/Item[@Description='RecipeName-Program']")
        == "R_QJ-12345"
    )
    assert items(result)[0] == "Epi_Growth: PL_Wavelength= Xray_Strain=-0.5"


def test_delivery_applies_per_operation_config_and_isolates_failures(
    spark, plant, tmp_path
):
    (tmp_path / "blocked").write_text("a file where a folder should be")
    defaults = DeliveryConfig(
        destination=Destination(f"{tmp_path}/batches", f"{tmp_path}/manifests")
    )
    rate_config = {
        "under": ["lab"],
        "station": {"site": "360"},
        "default_tool": "RIE #1",
    }
    rate_config |= {
        "address_field": "Spot",
        "manifest_result": "Done",
        "step_status": "Logged",
    }

    def run(**overrides):
        settings = {
            "defaults": defaults,
            "operations": {"Rate": rate_config | overrides},
        }
        return operation_delivery_job(spark, plant, f"{tmp_path}/out", **settings)

    width_row = (
        "Width",
        "SEM #2",
        1,
        1,
        "ZZ002",
        "350",
        "FAB",
        "GENERAL",
        "Passed",
        "Passed",
    )
    rate_fields = ("Rate", "RIE #1", 1, 1, "ZZ001_B2")
    failed_run_df = run(destination={"csv_dir": f"{tmp_path}/blocked"})
    assert_same_rows(failed_run_df, [width_row, (*rate_fields, *[None] * 5)])
    original_mtime = (tmp_path / "batches/Width_20250331120000.csv").stat().st_mtime_ns
    assert_same_rows(
        run(), [width_row, (*rate_fields, "360", "FAB", "GENERAL", "Done", "Logged")]
    )
    assert (
        tmp_path / "batches/Width_20250331120000.csv"
    ).stat().st_mtime_ns == original_mtime
    assert [
        (table, lines[1:]) for table, _, lines in read_manifest_entries(tmp_path)
    ] == [
        ("tbl_WIDTH", [f"ZZ002,PN-2,{START},Width,GENERAL,350,SEM #2,A1,1.25"]),
        ("tbl_RATE", [f"ZZ001_B2,PN-1,{START},Rate,GENERAL,360,RIE #1,B2,7"]),
    ]


@pytest.mark.parametrize(
    "job, serials",
    [
        (step_height_job, ["ZZ002", "ZZ002"]),
        (afm_step_height_job, ["ZZ001", "ZZ999"]),
        (growth_documents_job, ["ZZ001", "ZZ002", "ZZ002", "ZZ999"]),
    ],
    ids=["step_height", "afm", "growth"],
)
def test_edited_lot_is_not_republished_and_new_lot_rows_are_published(
    spark, plant, tmp_path, job, serials
):
    lots = [(serial, "EDITED", f"25A1{serial}") for serial, *_ in (*LOTS, ("ZZ999",))]
    destination = Destination(xml_dir=f"{tmp_path}/xml")
    for data_dir in (plant, write_plant_tables(tmp_path / "later", lots=lots)):
        published_df = job(spark, data_dir, f"{tmp_path}/out", destination=destination)
    assert sorted(row.serial_no for row in published_df.collect()) == serials
    assert len(read_files(tmp_path / "xml")) == len(serials)


def test_coating_run_overlapping_a_published_run_is_published(spark, tmp_path):
    mistyped = coating_run_cells(1003, START, "2026-03-30", "150-ZZ004")
    overlapping = coating_run_cells(
        1004, "2025-03-30 08:30", "2025-03-30 09:30", "115-ZZ005"
    )
    for cells in (mistyped, mistyped + overlapping):
        runs_df = coating_documents_job(
            spark, write_plant_tables(tmp_path / "data", cells), str(tmp_path)
        )
    assert_same_rows(runs_df.select("row_no"), [(1001,), (1003,), (1004,)])
    assert len(read_files(tmp_path / "coating_documents/documents")) == 3


def test_configured_job_handles_thousands_of_specs_and_rules(spark, tmp_path):
    specs = [
        (f"Op{n}", f"*op{n}_*.xlsx", f"Sheet{n}", *JOB_SPECS[0][3:])
        for n in range(2500)
    ]
    rules = [(-n, "tool", f"tool{n}", "unused") for n in range(2500)]
    data_dir = write_plant_tables(
        tmp_path, job_specs=specs + JOB_SPECS, match_rules=rules + RULES
    )
    published_df = configured_measurement_job(spark, data_dir).select(
        "operation_name", "tool_name"
    )
    assert_same_rows(published_df, [("Width", "SEM #2"), ("Rate", "UNKNOWN")])
