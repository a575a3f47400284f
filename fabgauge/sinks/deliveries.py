"""CSV batch delivery with per-operation failure isolation and retries."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from fabgauge.execution import create_empty_df, run_concurrently
from fabgauge.operators.reduce import union_batches
from fabgauge.sinks.outbox import PartialDeliveryError, PublishBatch
from fabgauge.sinks.outputs import CsvBatchSink
from fabgauge.sinks.tables import VersionedTable

logger = logging.getLogger(__name__)

_RECEIPT_SCHEMA = "operation_name string, manifest_path string, error string, label string, version long"


class OperationRouter:
    """Routes each operation in a batch to its sink in `overrides`, or to the `default` sink.

    Each attempt stores a receipt with the operation's manifest path or error. Only operations
    without a manifest are retried, so files the loader has already consumed are not recreated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        default: CsvBatchSink,
        overrides: Mapping[str, CsvBatchSink] | None = None,
    ):
        self.spark = spark
        self.default = default
        self.own = overrides or {}
        self.table = VersionedTable(spark, f"{folder}/receipts")

    def receipts(self) -> DataFrame:
        """Return one row per delivery attempt for each batch and operation."""
        return self.table.read() or create_empty_df(self.spark, _RECEIPT_SCHEMA)

    def deliver(self, batch: PublishBatch) -> None:
        if not batch.size:
            return
        pending_df, operation_col = batch.records, col("operation_name")
        if attempts_df := self.table.read(self.table.tagged(batch.label)):
            pending_df = pending_df.join(
                attempts_df.filter("error IS NULL"), "operation_name", "left_anti"
            )
        routing_key = when(operation_col.isin(list(self.own)), operation_col)

        def deliver_route(operation: str | None) -> DataFrame:
            sub_batch = replace(
                batch, records=pending_df.filter(routing_key.eqNullSafe(operation))
            )
            return self._attempt(sub_batch, self.own.get(operation, self.default))

        routes = pending_df.select(routing_key).distinct().collect()
        if not routes:
            return
        receipt_dfs = run_concurrently(
            self.spark, *(partial(deliver_route, operation) for (operation,) in routes)
        )
        receipts_df = union_batches(receipt_dfs).withColumn("label", lit(batch.label))
        version = self.table.append(
            receipts_df, batch.label, metrics={"failed": count("error")}
        )
        if failed_count := version.metrics["failed"]:
            raise PartialDeliveryError(
                f"{failed_count} operations failed; see {self.table.location}"
            )

    def _attempt(self, batch: PublishBatch, sink: CsvBatchSink) -> DataFrame:
        try:
            receipts_df = sink.write(batch)
        except Exception as exc:
            logger.exception("a delivery of %s failed", batch.label)
            error_cols = {
                "manifest_path": lit(None).cast("string"),
                "error": lit(str(exc)),
            }
            receipts_df = (
                batch.records.select("operation_name")
                .distinct()
                .withColumns(error_cols)
            )
        return receipts_df.select("operation_name", "manifest_path", "error")
