"""Crystal growth job. Publishes a document per wafer tracing it to its furnace batch and recipe."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xpath_string

from fabgauge.execution import spread, with_columns_no_pushdown
from fabgauge.operators.catalog import FileSearch, filter_scan_by_files, search_catalog
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.records import Field, build_adjacent_fields, validate_fields
from fabgauge.operators.reshape import Item, unpivot_slots
from fabgauge.operators.sheets import read_rows
from fabgauge.plans.workbooks.photoluminescence import FIRST_ROW, FURNACES, SHEET
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import XmlDocumentSink
from fabgauge.sinks.xml import (
    Header,
    Step,
    parse_result_xml,
    render_result_xml,
    build_sorting_step,
)
from fabgauge.sources.tables import read_tables

OPERATION = "Epi_Growth"
STATION = Station("Growth")
WORKBOOK_SEARCHES = [FileSearch(glob) for glob, _ in FURNACES.values()]
IDENTITY = RecordIdentity(
    ["file_id", "row_no", "slot"], ["part_number", "lot9", "folder"]
)

SLOT_COLUMNS = {slot: (f"serial_{slot.lower()}",) for slot in "ABC"}
FIELDS = [
    Field("start_time", "A", "datetime"),
    Field("batch_code", "B"),
    Field("recipe", "C"),
    Field("operator_code", "K"),
    Field("wavelength", "O", "float", required=False),
    Field("strain", "P", "float", required=False),
    *build_adjacent_fields("Q", [serial for (serial,) in SLOT_COLUMNS.values()]),
]

# Names the downstream loader expects for batch measurements and the notes identifying the recipe.
DATA_ITEMS = [Item("PL_Wavelength", "wavelength"), Item("Xray_Strain", "strain")]
NOTE_COLUMNS = {"RecipeName-Program": "recipe", "RecipeName-Folder": "folder"}


def build_growth_records(
    cells: DataFrame, files: DataFrame, lots: DataFrame
) -> DataFrame:
    """Build one validated record per wafer and batch, plus one per batch without a start time."""
    workbooks = search_catalog(files, WORKBOOK_SEARCHES).select("file_id", "folder")
    rows = read_rows(filter_scan_by_files(cells, workbooks), SHEET, FIRST_ROW, FIELDS)
    batches = validate_fields(rows.join(workbooks, "file_id"), FIELDS)
    return validate_lots(unpivot_slots(batches, SLOT_COLUMNS), lots, LotPolicy.HAS_PART)


def _extract_result_columns(result: Column) -> list[Column]:
    header = result["Header"]
    measurements = result["TestStep"][0]["Data"]

    def extract_note(index: int) -> Column:
        # Fall back to XPath because the faster parser returns null for whitespace-only elements.
        xpath_text = xpath_string(
            "document_xml", lit(f"//HeaderMisc/Item[{index + 1}]")
        )
        return coalesce(result["HeaderMisc"]["Item"][index]["_VALUE"], xpath_text)

    return [
        header["_SerialNumber"].alias("serial_no"),
        header["_PartNumber"].alias("part_number"),
        result["_startDateTime"].cast("timestamp_ntz").alias("start_time"),
        header["_BatchNumber"].alias("batch_code"),
        extract_note(0).alias("recipe_name"),
        extract_note(1).alias("recipe_folder"),
        measurements[0]["_Value"].try_cast("double").alias("wavelength"),
        measurements[1]["_Value"].try_cast("double").alias("strain"),
    ]


def growth_documents_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish an XML document per grown wafer and return the parsed document contents.

    The documents exist for traceability, so no retention filter applies and missing measurements
    are published as empty values. A wafer is quarantined until its lot has a part number.
    """
    records = build_growth_records(
        *read_tables(spark, data_dir, "sheet_cells", "share_files", "lots")
    )
    header = Header(
        station, operation=lit(OPERATION), batch="batch_code", quantity=lit("")
    )
    body = render_result_xml(
        header,
        [Step(OPERATION, DATA_ITEMS), build_sorting_step("row_no")],
        notes=NOTE_COLUMNS,
    )
    sink = XmlDocumentSink(header, body, destination)
    outbox = Outbox(spark, resolve_job_folder(spark, out_dir, "growth_documents"), sink)
    published = spread(outbox.publish(records, as_of, IDENTITY))
    documents = published.select(*IDENTITY.key, body.alias("document_xml"))
    parsed = with_columns_no_pushdown(
        documents, result=parse_result_xml("document_xml")
    )
    return parsed.select(
        *IDENTITY.key, *_extract_result_columns(col("result")), "document_xml"
    )
