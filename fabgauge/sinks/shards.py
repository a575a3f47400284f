"""Hash-partitioned storage for large history tables that are queried a few keys at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fabgauge.operators.key_filters import filter_by_keys
from fabgauge.sinks.tables import VersionedTable

NUM_SHARDS = 16
MAX_WRITES = 64


class ShardedTable:
    """Parquet table hash-partitioned by `key`, with a Bloom filter on that column.

    Lookups prune partitions by key hash and skip row groups using the Bloom filter. The number of
    `shards` is fixed by the first write. Once `MAX_WRITES` versions have accumulated, they are
    compacted into a single snapshot using `combine`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        shards: int = NUM_SHARDS,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.storage = VersionedTable(spark, location)
        self.key = key
        self.combine = combine
        latest_version = self.storage.latest()
        self.shards = latest_version.metrics["shards"] if latest_version else shards

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", pmod(xxhash64(self.key), lit(self.shards)))

    def read(self) -> DataFrame | None:
        """Return all rows, or None before the first write."""
        stored_df = self.storage.read()
        return stored_df and stored_df.drop("shard", "version")

    def about(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the rows whose key appears in `batch_df`, or None before the first write."""
        stored_df = self.storage.read()
        if stored_df is None:
            return None
        keys_df = self._sharded(
            batch_df.select(col(self.key).cast(stored_df.schema[self.key].dataType))
        )
        return filter_by_keys(stored_df, keys_df, self.key, "shard").drop(
            "shard", "version"
        )

    def add(self, df: DataFrame, tag: str = "") -> None:
        """Append rows, skipping the write if `tag` has already been committed."""
        if tag and self.storage.has(tag):
            return
        needs_compaction = len(self.storage.live_versions()) >= MAX_WRITES
        if needs_compaction:
            df = self.combine(self.read().unionByName(df))
        sharded_df = self._sharded(df).hint("rebalance", "shard")
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{self.key}": True,
            # Size the filter to each row group's keys; otherwise even the smallest file takes 1 MB.
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{self.key}": 10,
        }
        self.storage.append(
            sharded_df.sortWithinPartitions("shard", self.key),
            tag,
            snapshot=needs_compaction,
            partition_by=["shard"],
            metrics={"shards": self.shards},
            options=bloom_filter_options,
        )
