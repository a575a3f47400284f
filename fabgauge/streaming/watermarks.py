"""Watermarked stateful operators that expire state without dropping late rows.

Spark silently drops rows that are behind the watermark. To recover them, the stream is forked: one
branch goes through the stateful operator and the other bypasses it. Each micro-batch then filters
the bypass branch down to the rows that the operator missed.
"""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unhex,
)

from fabgauge.execution import materialize, observe_metrics
from fabgauge.filesystem import Folder
from fabgauge.functions.columns import fingerprint
from fabgauge.functions.times import to_epoch_seconds
from fabgauge.operators.reduce import union_batches
from fabgauge.sinks.shards import ShardedTable
from fabgauge.streaming.arrivals import PROGRESS_DIR

_WATERMARK_FILE = "watermark.json"


class Watermark:
    """Tracks the watermark (max event time minus `delay`) of the stream in `folder`."""

    def __init__(self, folder: str, delay: timedelta):
        self._progress = Folder(f"{folder}/{PROGRESS_DIR}")
        self._delay = int(delay.total_seconds())

    def fork(
        self,
        df: DataFrame,
        stateful_op: Callable[[DataFrame], DataFrame],
        time: Column,
        expiry: Column | None = None,
    ) -> DataFrame:
        """Union the output of `stateful_op` with a bypass copy of the input, for use with `split`.

        `stateful_op` receives the rows with a non-null `time`, exposed as `event_time`. A row is
        late once the watermark reaches its `expiry`: the end of its window, or `time` by default.
        """
        # Watermarks need an instant, so read plant-local time as UTC in any session time zone.
        event_time_df = df.withColumn(
            "event_time", timestamp_seconds(to_epoch_seconds(time))
        )
        watermarked_df = event_time_df.filter(time.isNotNull()).withWatermark(
            "event_time", f"{self._delay} seconds"
        )
        bypass_df = df.select(
            struct("*").alias("row"),
            to_epoch_seconds(time).alias("seconds"),
            to_epoch_seconds(time if expiry is None else expiry).alias("expiry"),
        )
        return union_batches(
            [stateful_op(watermarked_df).select(struct("*").alias("result")), bypass_df]
        )

    def split(
        self, batch_df: DataFrame, batch_tag: str
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split a micro-batch into stateful results and rows that are late or have no event time.

        Returns None if both are empty. Call this once per batch attempt, including retries,
        because Spark only commits state if the batch is evaluated.
        """
        has_checkpoint = _WATERMARK_FILE in self._progress.names()
        checkpoint = (
            json.loads(self._progress.read(_WATERMARK_FILE))
            if has_checkpoint
            else {"tag": None, "after": 0}
        )
        current_watermark = checkpoint[
            "during" if checkpoint["tag"] == batch_tag else "after"
        ]
        should_keep = isnull("seconds") | (col("expiry") <= current_watermark)
        batch_df, metrics = observe_metrics(
            batch_df, latest=F.max("seconds"), kept=count_if(should_keep)
        )
        filtered_df = materialize(batch_df.filter(should_keep))
        next_watermark = max(
            current_watermark, (metrics.get["latest"] or 0) - self._delay
        )
        checkpoint = {
            "tag": batch_tag,
            "during": current_watermark,
            "after": next_watermark,
        }
        self._progress.write(_WATERMARK_FILE, json.dumps(checkpoint).encode())
        if not metrics.get["kept"]:
            return None
        results_df = filtered_df.filter("result IS NOT NULL").select("result.*")
        return results_df, filtered_df.filter("result IS NULL").select("row.*")


class StreamDeduplicator:
    """Deduplicates a stream over its full history while retaining state only for `horizon`.

    Sheets are repeatedly reread in full, so most rows are recent duplicates that the state store
    drops. The remaining rows, including all late ones, are looked up by `key` in a persistent
    ledger of digests. The horizon therefore affects only the cost, never the result.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, horizon: timedelta):
        self.watermark = Watermark(folder, horizon)
        self.ledger = ShardedTable(spark, f"{folder}/seen_rows", key)

    def thinned(self, df: DataFrame) -> DataFrame:
        """Drop recent duplicates on all columns but `arrival`; return a stream for `new_rows`."""

        def drop_recent_duplicates(watermarked_df: DataFrame) -> DataFrame:
            return watermarked_df.dropDuplicatesWithinWatermark(["digest"]).drop(
                "event_time"
            )

        hashed_df = df.withColumn(
            "digest", unhex(fingerprint(*df.drop("arrival").columns))
        )
        return self.watermark.fork(hashed_df, drop_recent_duplicates, col("arrival"))

    def new_rows(self, batch_df: DataFrame, batch_tag: str) -> DataFrame | None:
        """Materialize and return the rows not seen in earlier batches; None for an idle batch."""
        branches = self.watermark.split(batch_df, batch_tag)
        if branches is None:
            return None
        new_df = union_batches(branches).drop("arrival").distinct()
        if seen_df := self.ledger.about(new_df):
            new_df = new_df.join(
                seen_df.filter(col("batch") != batch_tag), "digest", "left_anti"
            )
        new_df = materialize(new_df)
        self.ledger.add(
            new_df.select(self.ledger.key, "digest", lit(batch_tag).alias("batch")),
            batch_tag,
        )
        return new_df.drop("digest")
