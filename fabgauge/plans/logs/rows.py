"""Views of `measurement_rows` shared by the log jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnull

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.functions.numbers import parse_number
from fabgauge.functions.text import is_blank
from fabgauge.functions.times import parse_time
from fabgauge.operators.records import add_rejection_reasons
from fabgauge.operators.reduce import keep_first_per_group
from fabgauge.sources.tables import read_table

ROW_KEY = ("file_id", "row_no")
TEXT_FIELDS = (
    "start_text",
    "operator_code",
    "location_code",
    "serial_no",
    "address_code",
    "result_text",
    "verdict",
)


def current_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on `ROW_KEY`, keeping the latest saved version of each sheet row."""
    return keep_first_per_group(rows, ROW_KEY, [desc("saved_at")])


def with_typed_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add the parsed `start_time` and `result_value` columns, limited to `names` if given."""
    typed_columns = {
        "start_time": parse_time("start_text"),
        "result_value": parse_number("result_text"),
    }
    selected_columns = {
        name: column
        for name, column in typed_columns.items()
        if name in names or not names
    }
    return with_columns_no_pushdown(rows, **selected_columns)


def read_current_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the current rows and select `ROW_KEY` and `columns`, which may include typed columns."""
    current_df = current_rows(read_table(spark, data_dir, "measurement_rows"))
    return with_typed_columns(current_df, *columns).select(*ROW_KEY, *columns)


def validate_measurements(rows: DataFrame) -> DataFrame:
    """Add the typed columns and all rejection reasons for the start time, serial and result."""
    is_start_blank = is_blank("start_text")
    is_result_blank = is_blank("result_text")
    return add_rejection_reasons(
        with_typed_columns(rows),
        start_missing=is_start_blank,
        start_invalid=isnull("start_time") & ~is_start_blank,
        serial_missing=is_blank("serial_no"),
        result_missing=is_result_blank,
        result_invalid=isnull("result_value") & ~is_result_blank,
    )
