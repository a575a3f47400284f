"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fabgauge.operators.ranges import CellRange
from fabgauge.sources.tables import SCHEMAS, get_table_path

PUBLISHED_DIRS = ("/documents/", "/batches/", "/manifests/")
# Lower the thresholds so that Spark treats a few thousand rows as a large, skewed table.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_join_input_columns(df: DataFrame, operator: str) -> list[set[str]]:
    """Return the output columns of each `operator` node (e.g. sort, broadcast) feeding a join."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(n) for n in range(scala_seq.size())]

    def walk_plan(node) -> Iterable[set[str]]:
        for child in to_list(node.children()):
            if "Join" in node.nodeName() and child.nodeName() == operator:
                yield {column.name() for column in to_list(child.output())}
            yield from walk_plan(child)

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk_plan(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    relation = connection.sql(query)
    return list(relation.columns), relation.fetchall()


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def _to_arrow_table(layout: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(layout, layout)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, layout: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame. `layout` is a DDL schema or input table name; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(layout, rows), SCHEMAS.get(layout, layout)
    )


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            get_table_path(str(folder), name),
        )
    return str(folder)


def apply_column_function(
    spark: SparkSession, function: Callable, inputs: Iterable, dtype: str = "string"
) -> dict:
    """Apply a column function to each input and return a mapping from input to result."""
    inputs = list(inputs)
    results = (
        create_df(spark, f"value {dtype}", zip(inputs))
        .select(function("value"))
        .collect()
    )
    return {
        value: _normalize_value(result) for value, (result,) in zip(inputs, results)
    }


def at(text: str) -> datetime:
    """Parse a string such as `03-30 08:15` as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def sheet(
    file_id: int, sheet_name: str, cell_values: dict[str, object], sheet_idx: int = 1
) -> list[tuple]:
    """Build `sheet_cells` rows from a mapping of cell address to value."""
    cells = (
        (CellRange.parse(address), str(value)) for address, value in cell_values.items()
    )
    return [
        (file_id, sheet_name, sheet_idx, cell.first_row, cell.first_col, "text", text)
        for cell, text in cells
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def rows_of(result: DataFrame | Iterable) -> list[tuple]:
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def index_by_file_name(files: dict[str, bytes]) -> dict[str, bytes]:
    """Key file contents by base name, which must be unique across directories."""
    by_name = {Path(path).name: content for path, content in files.items()}
    assert len(by_name) == len(files)
    return by_name


def read_files(folder: Path) -> dict[str, bytes]:
    """Recursively read all files under `folder`, keyed by relative path."""
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def save(path: Path, content: bytes, modified_at: datetime | None = None) -> None:
    """Write a file, creating parent directories and optionally setting its mtime (in UTC)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    if modified_at:
        os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)


@contextmanager
def materialized_counts(spark: SparkSession):
    """Yield a list that records the row count of each DataFrame checkpointed in this context."""
    df_class, counts = type(spark.range(0)), []
    original = df_class.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original(df)
        counts.append(checkpointed_df.count())
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_count):
        yield counts


@contextmanager
def stopping(owner, method, call=1, after=False):
    """Inject a failure into call number `call` of a method, before or `after` it runs."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with patch.object(owner, method, inject_failure):
        yield


def published(out_dir):
    """Return the files visible to the loader, with the `out_dir` path removed from their content."""
    files = read_files(out_dir).items()
    visible = {
        path: body
        for path, body in files
        if any(subdir in path for subdir in PUBLISHED_DIRS)
    }
    return {path: body.replace(bytes(out_dir), b"") for path, body in visible.items()}


def read_csv_lines(out_dir):
    batches = (
        body for path, body in published(out_dir).items() if path.endswith(".csv")
    )
    return sorted(line for body in batches for line in body.split(b"\r\n")[1:-1])
