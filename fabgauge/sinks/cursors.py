"""Per-file state for incremental reads. Jobs persist it only after their output is complete."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least

from fabgauge.execution import create_empty_df
from fabgauge.functions.columns import ColumnOrName
from fabgauge.functions.times import parse_time, timestamp_ntz_literal
from fabgauge.operators.cursors import file_ledger
from fabgauge.operators.enrich import LotPolicy
from fabgauge.operators.reduce import union_batches
from fabgauge.sinks.outbox import RecordLedger
from fabgauge.sinks.shards import NUM_SHARDS, ShardedTable
from fabgauge.sinks.tables import KeyedTable


class TimeCursors:
    """Per-file high-water mark: the latest published timestamp, which never decreases."""

    def __init__(self, spark: SparkSession, job_folder: str, key: str = "file_id"):
        self.spark, self.key = spark, key
        self.table = KeyedTable(
            spark, f"{job_folder}/time_cursors", [key], self._latest
        )

    def _latest(self, df: DataFrame, time: str = "time_cursor") -> DataFrame:
        return df.groupBy(self.key).agg(F.max(time).alias("time_cursor"))

    def read(self, inherited_df: DataFrame | None = None) -> DataFrame:
        """Return the stored cursors merged with those inherited from `job_cursors`."""
        stored_df = self.table.read()
        if inherited_df is not None:
            inherited_df = inherited_df.select(
                self.key, parse_time("time_cursor").alias("time_cursor")
            )
            return (
                inherited_df
                if stored_df is None
                else self._latest(stored_df.union(inherited_df))
            )
        if stored_df is None:
            return create_empty_df(
                self.spark, f"{self.key} bigint, time_cursor timestamp_ntz"
            )
        return stored_df

    def advance(self, df: DataFrame, time: str) -> None:
        """Advance each file's cursor to the maximum `time` among its rows."""
        self.table.upsert(self._latest(df, time))


def get_resume_cursors(
    spark: SparkSession,
    job_folder: str,
    lots_df: DataFrame,
    policy: LotPolicy,
    since: datetime,
    inherited_df: DataFrame | None = None,
    key: str = "file_id",
    time: ColumnOrName = "start_time",
) -> DataFrame:
    """Return a job's time cursors, rewound for this run to retry records with late-arriving lots.

    The ledger deduplicates any already published records that are reread as a result.
    """
    cursors_df = TimeCursors(spark, job_folder, key).read(inherited_df)
    released_df = RecordLedger(spark, job_folder).released(lots_df, policy)
    if released_df is None:
        return cursors_df
    earliest_df = released_df.groupBy(key).agg(F.min(time).alias("earliest"))
    resume_time = least(
        coalesce("time_cursor", timestamp_ntz_literal(since)), "earliest"
    )
    return cursors_df.join(earliest_df, key, "full").select(
        key, resume_time.alias("time_cursor")
    )


class RowCursors:
    """Per-file offset of the next row to read."""

    def __init__(self, spark: SparkSession, job_folder: str, key: str = "file_id"):
        self.key = key
        self.table = KeyedTable(spark, f"{job_folder}/row_cursors", [key])

    def read(self, inherited_df: DataFrame) -> DataFrame:
        """Return the stored cursors, falling back to those inherited from `job_cursors`."""
        stored_df = self.table.read()
        inherited_df = inherited_df.select(self.key, "row_cursor")
        if stored_df is None:
            return inherited_df
        return stored_df.union(inherited_df.join(stored_df, self.key, "left_anti"))

    def store(self, cursors_df: DataFrame) -> None:
        """Upsert `row_cursor` for the given files, leaving other files unchanged."""
        self.table.upsert(cursors_df.select(self.key, "row_cursor"))


class FileLedger:
    """Log of processed file versions, identified by `file_id` and `seen_mtime`."""

    def __init__(self, spark: SparkSession, job_folder: str, shards: int = NUM_SHARDS):
        self.table = ShardedTable(spark, f"{job_folder}/file_ledger", "file_id", shards)

    def record(
        self, files_df: DataFrame, inherited_df: DataFrame | None = None
    ) -> DataFrame:
        """Append the file versions that are not yet in the ledger, and return only those.

        Only the shards that can contain these files are read. The first write also seeds the
        ledger with the entries inherited from `job_cursors`.
        """
        ledger_df = self.table.about(files_df)
        entry_dfs = []
        if ledger_df is None and inherited_df is None:
            ledger_df = create_empty_df(
                files_df.sparkSession, "file_id bigint, seen_mtime timestamp_ntz"
            )
        elif ledger_df is None:
            ledger_df = inherited_df.select("file_id", "seen_mtime")
            entry_dfs.append(ledger_df)
        new_files_df = file_ledger(files_df, ledger_df)
        entry_dfs.append(new_files_df.selectExpr("file_id", "mtime AS seen_mtime"))
        self.table.add(union_batches(entry_dfs))
        return new_files_df
