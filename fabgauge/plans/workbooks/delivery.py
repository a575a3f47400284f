"""Variant of the spec-driven job with per-operation station, tool and folder configuration."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    lit,
    regexp_extract,
)

from fabgauge.execution import materialize
from fabgauge.functions.codes import composite_serial
from fabgauge.functions.columns import any_of, first_match
from fabgauge.operators.cursors import compute_next_row_cursors
from fabgauge.operators.enrich import UNKNOWN_TOOL, with_tool_from_filename
from fabgauge.operators.reduce import keep_first_per_group
from fabgauge.plans.workbooks.configured import (
    IDENTITY,
    build_configured_records,
    extract_configured_rows,
    select_latest_workbooks,
    build_operation_csv_sink,
    parse_record_fields,
)
from fabgauge.plans.workbooks.specs import match_files_to_specs
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF, Destination, Station, apply_overrides
from fabgauge.sinks.cursors import RowCursors
from fabgauge.sinks.deliveries import OperationRouter
from fabgauge.sinks.outbox import Outbox, format_run_tag
from fabgauge.sinks.outputs import CsvBatchSink, ManifestConfig
from fabgauge.sinks.xml import parse_result_xml
from fabgauge.sources.files import read_file_content
from fabgauge.sources.tables import read_rules, read_tables


@dataclass(frozen=True)
class DeliveryConfig:
    """Input and delivery settings for one operation.

    `fixed_tool` overrides the tool rules, and `default_tool` is the fallback when no rule matches.
    The value of the first field named `address_field` is appended to the serial number.
    """

    under: Sequence[str] = ("etch/",)
    station: Station = Station("GENERAL")
    fixed_tool: str | None = None
    default_tool: str = UNKNOWN_TOOL
    address_field: str | None = None
    manifest_result: str = "Passed"
    step_status: str = "Passed"
    destination: Destination = Destination()

    def serial(self) -> Column:
        """Return the expression for a record's output serial number."""
        field_name = lit(self.address_field).cast("string")
        position = array_position(parse_record_fields()["field_name"], field_name).cast(
            "int"
        )
        return composite_serial("serial_no", get("field_values", position - 1))

    def batches(self) -> CsvBatchSink:
        """Build the sink that writes the operation's CSV and manifest."""
        status_options = {
            "result": self.manifest_result,
            "step_status": self.step_status,
        }
        columns = {"Serial_Number": self.serial(), "Tool": "tool_name"}
        return build_operation_csv_sink(
            ManifestConfig(self.station, **status_options), self.destination, **columns
        )


# Per-operation overrides of the default delivery config.
OPERATION_OVERRIDES = {
    "Etch_Rate": {"station": {"name": "ETCH"}, "default_tool": "RIE #1"},
    "Mesa_Width": {"station": {"site": "360", "product_family": "PILOT"}},
    "Resin_Thk": {"manifest_result": "Done", "fixed_tool": "THK_Measurement"},
    "Grating_Duty": {"step_status": "Logged", "address_field": "Shots"},
}


def _read_latest_manifests(receipts: DataFrame) -> DataFrame:
    """Read and parse the latest successfully delivered manifest for each operation."""
    latest_receipts = keep_first_per_group(
        receipts.filter("error IS NULL"), ["operation_name"], [desc("version")]
    )
    manifests = latest_receipts.withColumn(
        "manifest", read_file_content("manifest_path").cast("string")
    )
    family_pattern = r",ProductFamily=([^/]*?),Operation=[^/]*\z"
    return manifests.withColumn("result", parse_result_xml("manifest")).select(
        "operation_name",
        col("result.Header._Site").alias("site"),
        regexp_extract("manifest_path", family_pattern, 1).alias("product_family"),
        col("result.Header._TestStation").alias("test_station"),
        col("result._Result").alias("manifest_result"),
        col("result.TestStep")[0]["_Status"].alias("step_status"),
    )


def operation_delivery_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    defaults: DeliveryConfig = DeliveryConfig(),
    operations: Mapping[str, Mapping[str, object]] = OPERATION_OVERRIDES,
) -> DataFrame:
    """Deliver the spec-driven job's records using per-operation settings, and return a summary.

    `operations` maps each operation name to its overrides of `defaults`. The result has one row per
    operation and tool. A failed operation has null manifest columns, does not block the others,
    and is retried on the next run.
    """
    cells, files, lots, specs = read_tables(
        spark, data_dir, "sheet_cells", "share_files", "lots", "job_specs"
    )
    job_folder = resolve_job_folder(spark, out_dir, "operation_delivery")
    configs = {
        name: apply_overrides(defaults, overrides)
        for name, overrides in operations.items()
    }
    operation_sinks = {name: config.batches() for name, config in configs.items()}
    router = OperationRouter(spark, job_folder, defaults.batches(), operation_sinks)

    def resolve_setting(getter: Callable[[DeliveryConfig], object]) -> Column:
        cases = (
            (col("operation_name") == name, getter(config))
            for name, config in configs.items()
        )
        return first_match(cases, getter(defaults))

    in_input_folder = resolve_setting(
        lambda config: any_of(map(col("folder").startswith, config.under))
    )
    latest_workbooks = select_latest_workbooks(
        match_files_to_specs(files, specs).filter(in_input_folder)
    )
    tool_rules = read_rules(spark, data_dir, "tool")
    fixed_tool = resolve_setting(lambda config: config.fixed_tool)
    workbooks = with_tool_from_filename(
        latest_workbooks,
        tool_rules,
        resolve_setting(lambda config: config.default_tool),
    )
    workbooks = workbooks.withColumn("tool_name", coalesce(fixed_tool, "tool_name"))
    rows = materialize(extract_configured_rows(cells, workbooks, specs, "tool_name"))

    records = build_configured_records(rows, lots, as_of)
    published = Outbox(spark, job_folder, router).publish(records, as_of, IDENTITY)
    RowCursors(spark, job_folder).store(compute_next_row_cursors(rows))

    serial = resolve_setting(DeliveryConfig.serial)
    totals = published.groupBy("operation_name", "tool_name").agg(
        count("*").alias("record_count"),
        count_distinct(serial).alias("serial_count"),
        F.min(serial).alias("first_serial"),
    )
    receipts = router.receipts().filter(col("label").startswith(format_run_tag(as_of)))
    return totals.join(_read_latest_manifests(receipts), "operation_name", "left")
