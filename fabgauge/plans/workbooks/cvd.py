"""CVD film thickness job. Each work log has two transposed, versioned sheets."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit, when

from fabgauge.execution import broadcast_if_small, materialize
from fabgauge.functions.codes import prefix_when
from fabgauge.functions.columns import any_of, first_match
from fabgauge.functions.numbers import number_text
from fabgauge.functions.times import parse_time
from fabgauge.operators.catalog import FileSearch, find_files
from fabgauge.operators.records import (
    Field,
    accepted,
    validate_fields,
    is_accepted,
    add_rejection_reasons,
    filter_recent,
)
from fabgauge.operators.reduce import join_group_summary, union_batches
from fabgauge.operators.reshape import explode_variants
from fabgauge.operators.sheets import (
    SHEET_KEY,
    get_latest_sheets,
    list_sheets,
    select_cells,
    transpose_block,
    validate_shape,
)
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station
from fabgauge.sinks.csv import CsvLayout
from fabgauge.sinks.outbox import RecordIdentity, Outbox
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig
from fabgauge.sources.tables import read_tables

STATION = Station("CVD")
WORK_LOG_SEARCH = FileSearch("worklog-*.xlsx")
PREFIXED_PART_FAMILY = "QJ-70410"
FOLDER, DAYS = "cvd_thickness", 30
# The key excludes the sheet name: a new sheet version repeats the old columns under a new name.
IDENTITY = RecordIdentity(
    ["file_id", "operation_name", "col_no"], looked_up=["sheet_name"]
)


@dataclass(frozen=True)
class FilmSpec:
    """Spec for one type of film sheet. `measures` start at row 24, followed by the operator row."""

    base_name: str
    operation: str
    table: str
    measures: tuple[str, ...]

    @property
    def operator_row(self) -> int:
        return 24 + len(self.measures)


FILM_SPECS = (
    FilmSpec("BHメサ", "CVD_MESA", "BH_MESA", ("thickness",)),
    FilmSpec(
        "電流狭窄用",
        "CVD_DEP",
        "CURRENT_CONSTRICTION",
        ("thickness", "refractive_index"),
    ),
)
FIELDS = [
    Field("start_time", 20, "datetime"),
    Field("part_number", 21),
    Field("serial_no", 22),
    Field("address_code", 23),
    Field("thickness", 24, "float"),
]
FILM_ROW_FIELDS = [Field("row_25", 25), Field("row_26", 26)]


def _map_by_film(value: Callable[[FilmSpec], object]) -> Column:
    return first_match(
        (col("operation_name") == film.operation, value(film)) for film in FILM_SPECS
    )


def select_latest_film_sheets(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest sheet per work log and film, marked as rejected if missing or truncated."""
    film_variants = {
        film.operation: {"base_name": lit(film.base_name)} for film in FILM_SPECS
    }
    expected_sheets = explode_variants(
        find_files(files, WORK_LOG_SEARCH).select("file_id"),
        "operation_name",
        film_variants,
    )
    latest_sheets = get_latest_sheets(
        list_sheets(cells), [film.base_name for film in FILM_SPECS]
    )
    joined = expected_sheets.join(latest_sheets, ["file_id", "base_name"], "left")
    validated = validate_shape(
        joined, needed_row=_map_by_film(lambda film: film.operator_row)
    )
    validated = add_rejection_reasons(validated, no_sheet=isnull("sheet_name"))
    return validated.select(*SHEET_KEY, "operation_name", "reasons")


def read_cvd_records(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int = DAYS
) -> DataFrame:
    """Read and validate recent records from the latest film sheets.

    Returns one record per recent sheet column, plus one per rejected sheet.
    """
    cells, files = read_tables(spark, data_dir, "sheet_cells", "share_files")
    cells = cells.filter(
        any_of(col("sheet_name").contains(film.base_name) for film in FILM_SPECS)
    )
    sheets = materialize(select_latest_film_sheets(cells, files))
    has_refractive_index = _map_by_film(
        lambda film: "refractive_index" in film.measures
    )
    derived_columns = {
        "refractive_index": when(has_refractive_index, col("row_25")),
        "operator_code": _map_by_film(lambda film: col(f"row_{film.operator_row}")),
        "part_number": prefix_when("part_number", PREFIXED_PART_FAMILY, "X"),
    }
    valid_sheets = broadcast_if_small(accepted(sheets))
    block = select_cells(cells, area="G20:").join(
        valid_sheets, list(SHEET_KEY), "left_semi"
    )
    transposed = transpose_block(block, [*FIELDS, *FILM_ROW_FIELDS])
    recent = filter_recent(
        transposed, [parse_time("start_time")], as_of, days, keep_unreadable=True
    )
    enriched = join_group_summary(recent, valid_sheets, SHEET_KEY).withColumns(
        derived_columns
    )
    validated = validate_fields(
        enriched.drop(*(field.name for field in FILM_ROW_FIELDS)),
        [*FIELDS, Field("refractive_index", dtype="float", required=False)],
    )
    records = add_rejection_reasons(
        validated,
        refractive_index_invalid=has_refractive_index & isnull("refractive_index"),
    )
    return union_batches([records, sheets.filter(~is_accepted())])


def _build_csv_sink(station: Station, destination: Destination) -> CsvBatchSink:
    leading_columns = {
        "start_date_time": "start_time",
        "part_number": "part_number",
        "serial_number": "serial_no",
        "banchi_id": "address_code",
    }
    trailing_columns = {
        "operator": "operator_code",
        "ProductFamily": lit(station.product_family),
        "Operation": "operation_name",
    }
    measures = _map_by_film(lambda film: array(*map(number_text, film.measures)))
    header = _map_by_film(
        lambda film: lit([*leading_columns, *film.measures, *trailing_columns])
    )
    return CsvBatchSink(
        ManifestConfig(station, table=_map_by_film(lambda film: film.table)),
        CsvLayout(
            {**leading_columns, "measures": measures, **trailing_columns}, header
        ),
        order=["col_no"],
        per=["file_id"],
        destination=destination,
    )


def cvd_thickness_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = DAYS,
    station: Station = STATION,
    destination: Destination = Destination(),
) -> DataFrame:
    """Publish a CSV of recent thickness records for each work log and film.

    If a sheet has numbered versions, only the highest is read. Missing and truncated sheets are
    quarantined, as are sheet columns with unparseable measurements.
    """
    outbox = Outbox(
        spark,
        resolve_job_folder(spark, out_dir, FOLDER),
        _build_csv_sink(station, destination),
    )
    return outbox.publish(
        read_cvd_records(spark, data_dir, as_of, days), as_of, IDENTITY
    ).select(
        *IDENTITY.key,
        "sheet_name",
        "start_time",
        "part_number",
        "serial_no",
        "address_code",
        "thickness",
        "refractive_index",
        "operator_code",
    )
