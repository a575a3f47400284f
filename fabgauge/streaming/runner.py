"""Helpers for starting checkpointed streaming queries that are safe to restart."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fabgauge.execution import create_empty_df, run
from fabgauge.session import temporary_settings
from fabgauge.sinks.tables import KeyedTable
from fabgauge.streaming.arrivals import PROGRESS_DIR

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one watermark for both late-row filtering and state eviction, as `Watermark` expects.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
_START_LOCK = Lock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MIN_STATE_STORES = 8


@dataclass(frozen=True)
class Pace:
    """Batch size, state partitioning and trigger settings for a stream.

    A micro-batch reads at most about `batch_bytes`; smaller inputs are still split into about
    `batches` micro-batches. `state_stores` cannot change after a stream's first start. It defaults
    to the session's shuffle partitions if set, and otherwise to its core count, because each
    store has a fixed cost per batch. By default a stream processes the available input and stops.
    With another `trigger` it keeps running and polls the share or table file every `look_seconds`.
    """

    batch_bytes: int = 2**33
    batches: int = 3
    state_stores: int | None = None
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    look_seconds: float = 60


def start_stream(
    rows: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handle` with a tag that is stable on replay.

    Offsets and state are checkpointed under `folder`.
    """
    spark = rows.sparkSession
    # AQE is disabled in a stateful stream's own session. A union with this empty DataFrame moves
    # each batch into the caller's session, where AQE can handle skewed joins.
    empty_df = create_empty_df(spark, rows.schema)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle(empty_df.union(batch_df), f"batch{batch_id:06d}")

    writer = (
        rows.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/{PROGRESS_DIR}")
        .trigger(**pace.trigger)
    )
    default_partitions = max(spark.sparkContext.defaultParallelism, MIN_STATE_STORES)
    # A query copies the session config on startup, so start queries one at a time.
    with _START_LOCK:
        state_partitions = (
            pace.state_stores
            or spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or default_partitions
        )
        with temporary_settings(
            spark, STATE_SETTINGS | {_SHUFFLE_PARTITIONS_KEY: state_partitions}
        ):
            return writer.start()


def start_upserts(
    aggregated_df: DataFrame, table: KeyedTable, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into `table`."""

    def upsert_batch(updates_df: DataFrame, batch_tag: str) -> None:
        if table.has(batch_tag):
            # The batch is already written, but Spark only commits state if it is evaluated.
            run(updates_df)
        else:
            table.upsert(updates_df, batch_tag)

    return start_stream(
        aggregated_df, table.storage.location, upsert_batch, "update", pace
    )
