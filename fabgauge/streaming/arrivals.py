"""A streaming source that reads an append-only arrival log, one step per micro-batch.

Spark's file source lists a folder on one machine, orders files by modification time, skips empty
and hidden files, and never reprocesses a path. Here, the caller discovers input with its own Spark
job and appends it to a log, partitioned into numbered steps. The source's offset is the number of
steps consumed. Each micro-batch is one step, so its rows and its position in the stream are fixed
before it starts, and replay is deterministic after a restart.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fabgauge.filesystem import Folder
from fabgauge.functions.columns import ColumnOrName
from fabgauge.sinks.tables import TableVersion, VersionedTable
from fabgauge.sources.files import with_file_bytes

PROGRESS_DIR = "_progress"
_PLANNED_STEPS_NAME = "planned_steps"
_BATCH_BYTES = 2**23


@dataclass
class _LogFile(InputPartition):
    folder: str
    name: str


class _ArrivalStreamReader(DataSourceStreamReader):
    """Stream reader that advances the offset at most one step beyond what Spark has planned.

    Spark does not pass its current offset to `latestOffset`, so the number of planned steps is
    persisted alongside Spark's own checkpoint.
    """

    def __init__(self, folder: str, share: str | None, schema: StructType):
        self.folder = folder
        self.share = share
        self.layout = to_arrow_schema(schema)
        self.progress = Folder(f"{folder}/{PROGRESS_DIR}")
        is_resumed = _PLANNED_STEPS_NAME in self.progress.names()
        self.planned = int(self.progress.read(_PLANNED_STEPS_NAME)) if is_resumed else 0

    def initialOffset(self) -> dict:
        return {"steps": 0}

    def latestOffset(self) -> dict:
        return {"steps": min(self.planned + 1, ArrivalLog(None, self.folder).steps())}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        if end["steps"] > self.planned:
            self.progress.write(_PLANNED_STEPS_NAME, b"%d" % end["steps"])
            self.planned = end["steps"]
        step_dirs = map(
            ArrivalLog(None, self.folder).step_folder,
            range(start["steps"], end["steps"]),
        )
        files = (
            _LogFile(path, name) for path in step_dirs for name in Folder(path).names()
        )
        return [file for file in files if file.name.endswith(".parquet")]

    def read(self, partition: _LogFile) -> Iterator[pa.RecordBatch]:
        with Folder(partition.folder).open(partition.name) as source:
            parquet_file = pq.ParquetFile(source)
            rows_per_batch = (
                parquet_file.metadata.num_rows * _BATCH_BYTES // source.size()
            )
            batches = parquet_file.iter_batches(
                min(max(rows_per_batch, 1), 2**15), use_threads=False
            )
            for batch in (
                with_file_bytes(self.share, batches) if self.share else batches
            ):
                yield batch.select(self.layout.names).cast(self.layout)


class ArrivalSource(DataSource):
    """Data source for the arrival log in the job folder given by the `path` option.

    If the `share` option is set, each row refers to a file under that root, whose content is
    loaded into `file_bytes`.
    """

    @classmethod
    def name(cls) -> str:
        return "fabgauge_arrivals"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ArrivalStreamReader(
            self.options["path"], self.options.get("share"), schema
        )


class ArrivalLog:
    """Append-only input log for the single stream that checkpoints to `folder`."""

    def __init__(self, spark: SparkSession | None, folder: str):
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/arrivals")

    def steps(self) -> int:
        """Return the number of logged steps."""
        latest = self.table.latest()
        return latest.metrics["end_step"] if latest else 0

    def step_folder(self, step: int) -> str:
        """Return the partition directory that holds the rows of `step`."""
        versions = self.table.newest_first()
        version = next(
            version for version in versions if version.metrics["first_step"] <= step
        )
        return f"{self.table.path(version)}/step={step}"

    def add(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        steps: int,
        tasks: int,
        tag: str = "",
    ) -> TableVersion:
        """Append a materialized DataFrame, range-partitioned by `order_by`.

        The rows are split into at most `steps` steps of `tasks` partitions each.
        """
        first_step = self.steps()
        step = expr(f"{first_step} + spark_partition_id() div {tasks}")
        partitioned_df = df.repartitionByRange(steps * tasks, *order_by).withColumn(
            "step", step
        )
        step_range = {
            "first_step": first_step,
            "end_step": coalesce(F.max("step") + 1, lit(first_step)),
        }
        return self.table.append(
            partitioned_df, tag, partition_by=["step"], metrics=step_range
        )

    def stream(self, schema: StructType | str, share: str | None = None) -> DataFrame:
        """Return the logged rows as a streaming DataFrame, one step per micro-batch."""
        spark = self.table.spark
        spark.dataSource.register(ArrivalSource)
        reader = spark.readStream.format(ArrivalSource.name()).schema(schema)
        return reader.load(self.folder, **({"share": share} if share else {}))
