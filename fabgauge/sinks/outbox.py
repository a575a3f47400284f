"""Exactly-once publishing across job reruns and failures, using the outbox pattern.

A run commits its new records to a ledger before writing any files. Output files are a pure
function of the ledger, so the next run completes an interrupted one with identical file names
and contents.
"""

import logging
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    isnull,
    lit,
    map_from_entries,
    when,
)

from fabgauge.execution import materialize
from fabgauge.filesystem import Folder
from fabgauge.functions.columns import fingerprint
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.enrich import LotPolicy
from fabgauge.operators.records import is_accepted
from fabgauge.operators.reduce import keep_first_per_group, union_batches
from fabgauge.sinks.tables import TableVersion, VersionedTable

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
PACK_WRITES = 64
# Rejection reasons are defined in code, a few per field, so counts stay exact under this limit.
MAX_REASONS = 1000


def format_run_tag(as_of: datetime) -> str:
    """Return the tag that identifies runs for `as_of` in ledgers, logs and file names."""
    return f"{as_of:%Y%m%d%H%M%S}"


def write_validated_records(
    table: VersionedTable,
    validated_df: DataFrame,
    tag: str = "",
    snapshot: bool = False,
) -> TableVersion:
    """Write accepted and quarantined records in one pass, partitioned by `status`.

    The same pass collects the version's metrics: a row count per status, and `dropped_by`, which
    counts quarantined records by their first rejection reason.
    """
    first_reason = (
        get("reasons", 0)
        if "reasons" in validated_df.columns
        else lit(None).cast("string")
    )
    status_df = validated_df.withColumn(
        "status", when(first_reason.isNull(), ACCEPTED).otherwise(QUARANTINED)
    )
    status_counts = {
        status: count_if(col("status") == status) for status in (ACCEPTED, QUARANTINED)
    }
    reason_counts = call_function(
        "approx_top_k", coalesce(first_reason, "status"), lit(MAX_REASONS)
    )
    dropped_by = map_from_entries(
        F.filter(reason_counts, lambda entry: entry["item"] != ACCEPTED)
    )
    return table.append(
        status_df, tag, snapshot, ["status"], status_counts | {"dropped_by": dropped_by}
    )


@dataclass(frozen=True)
class PublishBatch:
    """The accepted `records` of one ledger version, with their row count in `size`.

    `earlier` reads the accepted records of all previous versions, or returns None if none exist.
    """

    folder: str
    label: str
    records: DataFrame
    size: int
    earlier: Callable[[], DataFrame | None]


class PartialDeliveryError(Exception):
    """Part of a batch could not be delivered and will be retried on the next run."""


class OutputSink(Protocol):
    """Interface for sinks that write records to files."""

    def deliver(self, batch: PublishBatch) -> None:
        """Write the batch's files. Implementations must be idempotent."""


@dataclass(frozen=True)
class RecordIdentity:
    """Identifies a record across runs by its `key` and its source values.

    Source values are all columns except the `looked_up` enrichment columns, so correcting a source
    value republishes the record but editing its lot does not. `time` names a source column.
    """

    key: Sequence[str]
    looked_up: Sequence[str] = ("part_number", "lot9")
    time: str = "start_time"

    def record_id(self, df: DataFrame) -> Column:
        """Return a hash of the source columns for use as the deduplication key."""
        excluded_cols = {*self.looked_up, "reasons", "raw_text"}
        return fingerprint(*sorted(set(df.columns) - excluded_cols))


class RecordLedger:
    """Append-only log of a job's published and quarantined records.

    Each run or micro-batch appends a small version. Older versions are compacted into pack files,
    so a full history scan reads a few large files instead of many small ones.
    """

    def __init__(self, spark: SparkSession, job_folder: str):
        self.table = VersionedTable(spark, f"{job_folder}/ledger")
        self._packs = VersionedTable(spark, f"{job_folder}/ledger_packs")

    def _layout(
        self, before: float = math.inf
    ) -> tuple[list[TableVersion], list[TableVersion]]:
        """Return packs (tagged with their last version) and uncompacted versions below `before`."""
        packs = [pack for pack in self._packs.versions() if int(pack.tag) < before]
        last_compacted = int(packs[-1].tag) if packs else 0
        return packs, [
            version
            for version in self.table.versions()
            if last_compacted < version.number < before
        ]

    def _history(self, before: float = math.inf) -> DataFrame | None:
        packs, uncompacted = self._layout(before)
        if not packs:
            return self.table.read(uncompacted)
        compacted_df = (
            self._packs.read(packs)
            .drop("version")
            .withColumnRenamed("_write", "version")
        )
        return (
            union_batches([self.table.read(uncompacted), compacted_df])
            if uncompacted
            else compacted_df
        )

    def compact(self) -> None:
        """Compact recent versions once `PACK_WRITES` have accumulated, retaining the originals."""
        _, uncompacted = self._layout()
        if len(uncompacted) >= PACK_WRITES:
            pack_df = (
                self.table.read(uncompacted)
                .withColumnRenamed("version", "_write")
                .hint("rebalance")
            )
            self._packs.append(
                pack_df, str(uncompacted[-1].number), partition_by=["status"]
            )

    def has(self, tag: str) -> bool:
        """Return whether records were staged under this tag."""
        return self.table.has(tag)

    def unseen(self, df: DataFrame, time_col: str) -> DataFrame:
        """Drop records whose `record_id` was already published or quarantined for the same reasons.

        History older than the earliest input record is pruned from the scan.
        """
        history_df = self._history()
        if history_df is None:
            return df
        (min_time,) = df.agg(F.min(time_col)).first()
        is_recent = isnull(time_col) | (
            col(time_col) >= timestamp_ntz_literal(min_time or datetime.max)
        )
        reasons_expr = "reasons" if "reasons" in df.columns else "array()"
        history_df = history_df.filter(is_recent).selectExpr(
            "record_id AS _id", f"{reasons_expr} AS _reasons"
        )
        is_duplicate = expr(
            f"record_id = _id AND (size(_reasons) = 0 OR _reasons = {reasons_expr})"
        )
        return df.join(history_df, is_duplicate, "left_anti")

    def read(
        self,
        status: str,
        versions: Sequence[TableVersion] | None = None,
        before: float = math.inf,
    ) -> DataFrame | None:
        """Read records by `status` from `versions` or all below `before`; None if no version matches."""
        df = self._history(before) if versions is None else self.table.read(versions)
        return df and df.filter(col("status") == status).drop("status")

    def released(self, lots_df: DataFrame, policy: LotPolicy) -> DataFrame | None:
        """Return unpublished records quarantined only for a lot that now satisfies `policy`."""
        quarantined_df = self.read(QUARANTINED)
        return quarantined_df and (
            quarantined_df.filter(
                "size(reasons) = 1 AND startswith(get(reasons, 0), 'lot_')"
            )
            .join(lots_df.filter(policy.is_met()), "serial_no", "left_semi")
            .join(self.read(ACCEPTED), "record_id", "left_anti")
        )


class Outbox:
    """Manages a job's record ledger and the files published from it."""

    def __init__(self, spark: SparkSession, folder: str, sink: OutputSink):
        self.folder = folder
        self.output = sink
        self.ledger = RecordLedger(spark, folder)
        self._receipts = Folder(f"{folder}/_delivered")

    def publish(
        self, validated_df: DataFrame, as_of: datetime, identity: RecordIdentity
    ) -> DataFrame:
        """Publish or quarantine the records that are not yet in the ledger.

        Returns the records published for `as_of` by this run or a previous attempt, with one row
        per key: the record's current version if it was published, otherwise the last one that was.
        """
        records_df = validated_df.withColumn(
            "record_id", identity.record_id(validated_df)
        )
        tag = format_run_tag(as_of)
        is_rerun = self.ledger.has(tag)
        if self.ledger.table.versions():
            records_df = materialize(records_df)
        self.stage(self.ledger.unseen(records_df, identity.time), as_of, tag)
        self.deliver()
        published_df = self.published(tag)
        if not is_rerun:
            return published_df
        current_ids_df = records_df.selectExpr("record_id", "true AS _present")
        candidates_df = published_df.join(current_ids_df, "record_id", "left")
        order_by = [desc("_present"), desc("version")]
        return keep_first_per_group(candidates_df, identity.key, order_by).drop(
            "_present"
        )

    def stage(self, validated_df: DataFrame, as_of: datetime, tag: str) -> None:
        """Commit already deduplicated records to the ledger for `deliver` to publish."""
        timestamped_df = validated_df.withColumn("as_of", timestamp_ntz_literal(as_of))
        metrics = write_validated_records(
            self.ledger.table, timestamped_df, tag
        ).metrics
        logger.info("staged %s in %s: %s", tag, self.folder, metrics)

    def deliver(self) -> None:
        """Write the files for every ledger version that has not been fully delivered."""
        delivered_labels = set(self._receipts.names())
        versions = self.ledger.table.versions()
        tag_counts = Counter()
        for version in versions:
            tag_counts[version.tag] += 1
            label = (
                version.tag
                if tag_counts[version.tag] == 1
                else f"{version.tag}-{tag_counts[version.tag]}"
            )
            if label in delivered_labels:
                continue
            records_df = self.ledger.read(ACCEPTED, [version])
            read_previous = partial(self.ledger.read, ACCEPTED, before=version.number)
            batch = PublishBatch(
                self.folder, label, records_df, version.metrics[ACCEPTED], read_previous
            )
            try:
                self.output.deliver(batch)
            except PartialDeliveryError as exc:
                logger.error("%s in %s is incomplete: %s", label, self.folder, exc)
            else:
                self._receipts.write(label, b"")
                logger.info(
                    "published %d records as %s in %s", batch.size, label, self.folder
                )
        self.ledger.compact()

    def published(self, tag: str | None = None) -> DataFrame | None:
        """Return accepted records, optionally filtered by `tag`; None before the first run."""
        if tag is None:
            return self.ledger.read(ACCEPTED)
        return self.ledger.read(ACCEPTED, self.ledger.table.tagged(tag))

    def quarantined(self) -> DataFrame | None:
        """Return all quarantined records with their `reasons`; None before the first run."""
        return self.ledger.read(QUARANTINED)
