"""Execution helpers that control partitioning, joins and recomputation without changing results."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from fabgauge.session import get_shared_folder

# Below this many bytes per core, a table has too few splits or row groups to use all cores.
MIN_CORE_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 100_000
BROADCAST_TEXT_BYTES = 2**25
INLINED_ROWS = 32

_SIZE_EXPR_BY_TYPE = {
    "string": "zeroifnull(octet_length(`{}`))",
    "binary": "zeroifnull(octet_length(`{}`))",
    "array<bigint>": "8L * zeroifnull(array_size(`{}`))",
    "array<string>": "zeroifnull(8L * array_size(`{0}`) + octet_length(array_join(`{0}`, '')))",
}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run(df: DataFrame) -> None:
    """Evaluate every row of `df` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation whose metrics the next action collects in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *metric_cols), observation


def run_concurrently[T](
    spark: SparkSession, *actions: Callable[[], T], at_once: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect `df`, or return None if it exceeds `max_rows`. Fetches at most one extra row."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def inline_if_small(df: DataFrame) -> Column | None:
    """Return `df` as an array literal to avoid a join, or None if it exceeds `INLINED_ROWS`."""
    rows = collect_if_small(df.select(to_json(struct("*"))), INLINED_ROWS)
    if rows is None:
        return None
    return from_json(
        lit(f"[{','.join(row_json for (row_json,) in rows)}]"), ArrayType(df.schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one from `createDataFrame`."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like `withColumns`, but block predicate pushdown on them.

    Catalyst pushes a filter through a projection by inlining the projected expression, so a
    parsed value would be parsed again for every reference. It cannot push the filter through
    a generator, hence the single-element array.
    """
    if not columns:
        return df
    projected_df = df.withColumns(columns)
    column_names = projected_df.columns
    barrier_expr = "inline(array(struct({})))".format(
        ", ".join(f"`{name}`" for name in columns)
    )
    passthrough_cols = [f"`{name}`" for name in column_names if name not in columns]
    return projected_df.selectExpr(*passthrough_cols, barrier_expr).selectExpr(
        *(f"`{name}`" for name in column_names)
    )


def get_table_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the first source table in the query plan."""
    return (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether the source table is large enough for its scan to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return not df.isStreaming and get_table_bytes(df) >= cores * MIN_CORE_BYTES


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan or a stream across all cores before expensive per-row work.

    Rows are hash-partitioned by the first column, the table's key. Large scans are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if saturates_cluster(df) else df.repartition(cores, df.columns[0])


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `df`. A broadcast hint on the other side takes precedence.

    Spark estimates a plan's size from its source table, even across `materialize`. Data read
    from a list of files is therefore estimated as tiny, regardless of the files' actual size.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if a materialized DataFrame has few rows and little variable-length data.

    Adaptive query execution would also detect this, but only after shuffling the other side.
    """
    size_exprs = (
        _SIZE_EXPR_BY_TYPE[dtype].format(name)
        for name, dtype in df.dtypes
        if dtype in _SIZE_EXPR_BY_TYPE
    )
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"sum({' + '.join(['0L', *size_exprs])})"
    ).first()
    is_small = row_count <= max_rows and (size_bytes or 0) <= BROADCAST_TEXT_BYTES
    return broadcast(df) if is_small else df
