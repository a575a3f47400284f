"""Combine the measures of all lot jobs into one long-format table for plant-wide lot tracing."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
    zip_with,
)

from fabgauge.execution import materialize
from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.numbers import parse_number
from fabgauge.operators.correlations import (
    compute_lower_medians,
    compute_pairwise_correlations,
)
from fabgauge.operators.records import accepted
from fabgauge.operators.reduce import union_batches
from fabgauge.plans.drops import facet, scribe
from fabgauge.plans.workbooks import (
    afm,
    bar_thickness,
    coating,
    configured,
    cvd,
    photoluminescence,
    probe,
    step_height,
)
from fabgauge.plans.workbooks.specs import match_files_to_specs
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_tables

FOLDER = "plant_measurements"


def _measure_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("measure_name"), value.alias("measure_value"))


def _declared_measures() -> Column:
    """Build the configured job's measures from the numeric fields in each record's own row."""

    def to_measure(field: Column, raw_value: Column) -> Column:
        is_measure = field["dtype"].isin("float", "int") & field["side_row"].isNull()
        return _measure_struct(
            field["field_name"], when(is_measure, parse_number(raw_value))
        )

    return zip_with(configured.parse_record_fields(), "field_values", to_measure)


def _to_common_schema(
    job_name: str,
    validated: DataFrame,
    measures: Iterable[str] | Column,
    operation: str | None = None,
    lot_serial: ColumnOrName = "serial_no",
) -> DataFrame:
    """Project a job's accepted records onto the common schema, with `measures` as an array."""
    if not isinstance(measures, Column):
        measures = array(*(_measure_struct(lit(name), col(name)) for name in measures))
    return accepted(validated).select(
        lit(job_name).alias("job_name"),
        col("drop_id" if "drop_id" in validated.columns else "file_id").alias(
            "source_id"
        ),
        to_column(operation or lit(None)).cast("string").alias("operation_name"),
        to_column(lot_serial).alias("lot_serial"),
        "start_time",
        measures.alias("measures"),
    )


def _load_workbook_measures(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> list[DataFrame]:
    source_args = (spark, data_dir)
    empty_state_dir = resolve_job_folder(spark, None, "no_state")
    bar_records = bar_thickness.read_bar_thickness_records(
        *source_args, empty_state_dir, as_of
    )
    step_records = step_height.read_step_height_records(*source_args, as_of)
    cvd_records = cvd.read_cvd_records(*source_args, as_of)
    pl_records = photoluminescence.read_photoluminescence_records(*source_args, as_of)
    coating_records = coating.read_reflectivity_records(*source_args, as_of)
    serial_without_series = regexp_replace("serial_no", r"\A[^-]*-", "")
    return [
        _to_common_schema(
            "bar_thickness_job",
            bar_records,
            [*bar_thickness.THICKNESS_COLUMNS, "avg_thk"],
        ),
        _to_common_schema(
            "step_height_job", step_records, step_height.MEASURES, "operation_name"
        ),
        _to_common_schema(
            "afm_step_height_job",
            afm.read_afm_records(*source_args, empty_state_dir, as_of),
            afm.MEASURES,
        ),
        _to_common_schema(
            "iv_probe_job",
            probe.read_iv_probe_records(*source_args, as_of),
            ["voltage", "current_ua"],
        ),
        _to_common_schema(
            "coating_reflectivity_job",
            coating_records,
            ["reflectivity"],
            lot_serial=serial_without_series,
        ),
        _to_common_schema(
            "photoluminescence_job", pl_records, ["mqw", "strain", "assign_rate"]
        ),
        _to_common_schema(
            "cvd_thickness_job",
            cvd_records,
            ["thickness", "refractive_index"],
            "operation_name",
        ),
    ]


def plant_measurement_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write one row per measure that the ten lot jobs would publish on a first run, with its lot.

    Coating series prefixes and wafer address suffixes are stripped from the lot serial so that it
    matches across jobs. Each run overwrites the table. Nothing is published to the loader, and no
    cursor is advanced.
    """
    cells, files, drops, lots, specs = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "file_drops", "lots", "job_specs"
    )
    facet_records = facet.build_facet_records(
        facet.read_facet_rows(facet.get_latest_facet_workbooks(drops)), lots, as_of
    )
    scribe_records = scribe.load_scribe_records(
        spark, data_dir, resolve_job_folder(spark, None, "no_state"), as_of
    )
    workbooks = configured.select_latest_workbooks(match_files_to_specs(files, specs))
    configured_rows = configured.extract_configured_rows(cells, workbooks, specs)
    configured_records = configured.build_configured_records(
        configured_rows, lots, as_of
    )
    serial_without_address = substring_index("serial_no", "_", 1)
    records = union_batches(
        [
            *_load_workbook_measures(spark, data_dir, as_of),
            _to_common_schema(
                "facet_thickness_job",
                facet_records,
                ["result_value"],
                lot_serial=serial_without_address,
            ),
            _to_common_schema("scribe_documents_job", scribe_records, scribe.MEASURES),
            _to_common_schema(
                "configured_measurement_job",
                configured_records,
                _declared_measures(),
                "operation_name",
            ),
        ]
    )
    lot_parts = lots.selectExpr("serial_no AS lot_serial", "part_number AS lot_part")
    record_cols = [
        "job_name",
        "source_id",
        "operation_name",
        "lot_serial",
        "lot_part",
        "start_time",
    ]
    measures = (
        records.join(lot_parts, "lot_serial", "left")
        .select(*record_cols, inline("measures"))
        .filter("measure_value IS NOT NULL")
    )
    return VersionedTable(spark, resolve_job_folder(spark, out_dir, FOLDER)).replace(
        measures
    )


def plant_measure_correlations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stored_in: str | None = None,
    min_lots: int = 3,
) -> DataFrame:
    """Compute pairwise correlations between plant measures over the lots that have both.

    A measure is identified by job, operation and column. Each known lot contributes one value, its
    lower median, however often it was measured. Ranks are computed within each pair's shared lots.
    Set `stored_in` to the `out_dir` of an earlier `plant_measurement_table` run to avoid rereading
    the inputs.
    """
    if stored_in is None:
        measurements = plant_measurement_table(spark, data_dir, as_of=as_of)
    elif (
        measurements := VersionedTable(
            spark, resolve_job_folder(spark, stored_in, FOLDER)
        ).read()
    ) is None:
        raise FileNotFoundError(f"no plant measurements are stored in {stored_in}")
    values = measurements.filter("lot_part IS NOT NULL").selectExpr(
        "lot_serial",
        "concat_ws('/', job_name, coalesce(operation_name, ''), measure_name) AS measure",
        "measure_value + 0D AS value",
    )
    medians = materialize(
        compute_lower_medians(values, ["lot_serial", "measure"], "value")
    )
    correlations = compute_pairwise_correlations(medians, "lot_serial", min_lots)
    return correlations.withColumnRenamed("subjects", "lot_count")
