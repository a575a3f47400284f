"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Every write goes to a new numbered directory and is committed only once its marker file exists.
Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from fabgauge.execution import observe_metrics
from fabgauge.filesystem import Folder
from fabgauge.operators.reduce import keep_first_per_group

# Every Nth commit marker embeds the preceding ones, so loading a long history takes few reads.
SUMMARY_EVERY = 64


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed write. A snapshot supersedes all earlier versions."""

    number: int
    tag: str
    snapshot: bool
    schema: dict
    metrics: dict = field(default_factory=dict)

    def layout(self) -> StructType:
        """Return the read schema: the stored columns plus `version`."""
        return StructType.fromJson(self.schema).add("version", "long")


def _marker_name(number: int) -> str:
    return f"_{number:010d}.json"


class VersionedTable:
    """An append-only table with atomic writes. Each row carries the `version` that wrote it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._folder = Folder(location)
        self._known: dict[str, TableVersion] = {}

    def newest_first(self) -> Iterator[TableVersion]:
        """Yield the committed versions, newest first. Markers are read lazily and cached."""
        markers = [
            name for name in self._folder.names() if re.fullmatch(r"_\d+\.json", name)
        ]
        for name in reversed(markers):
            if name not in self._known:
                marker = json.loads(self._folder.read(name))
                for fields in (*marker.pop("earlier", ()), marker):
                    self._known[_marker_name(fields["number"])] = TableVersion(**fields)
            yield self._known[name]

    def versions(self) -> list[TableVersion]:
        """Return the committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    def tagged(self, tag: str) -> list[TableVersion]:
        """Return the committed versions with this tag, oldest first."""
        return [version for version in self.versions() if version.tag == tag]

    def live_versions(self) -> list[TableVersion]:
        """Return the latest snapshot and all later versions. Older directories may be expired."""
        live = []
        for version in self.newest_first():
            live.append(version)
            if version.snapshot:
                break
        return live[::-1]

    def has(self, tag: str) -> bool:
        """Return whether a version with this tag has been committed."""
        return any(version.tag == tag for version in self.newest_first())

    def path(self, version: TableVersion) -> str:
        """Return the data directory of a version."""
        return f"{self.location}/version={version.number}"

    def glob(self) -> str:
        """Return a glob pattern matching the directories of the live versions."""
        numbers = ",".join(str(version.number) for version in self.live_versions())
        return f"{self.location}/version={{{numbers}}}"

    def append(
        self,
        df: DataFrame,
        tag: str = "",
        snapshot: bool = False,
        partition_by: Sequence[str] = (),
        metrics: Mapping[str, object] | None = None,
        options: Mapping[str, object] | None = None,
    ) -> TableVersion:
        """Write `df` as the next version, skipping version numbers used by uncommitted writes.

        `metrics` are committed with the data. They are constants, or aggregates observed during
        the write itself, so they describe exactly what was stored.
        """
        matches = (
            re.fullmatch(r"version=(\d+)", name) for name in self._folder.names()
        )
        number = 1 + max((int(match[1]) for match in matches if match), default=0)
        version = TableVersion(
            number, tag, snapshot, df.schema.jsonValue(), dict(metrics or {})
        )
        aggregates = {
            name: m for name, m in version.metrics.items() if isinstance(m, Column)
        }
        output_df, observation = (
            observe_metrics(df, **aggregates) if aggregates else (df, None)
        )
        output_df.write.options(**options or {}).partitionBy(*partition_by).parquet(
            self.path(version)
        )
        if observation:
            version.metrics.update(observation.get)
        history = islice(
            self.newest_first(), 0 if number % SUMMARY_EVERY else SUMMARY_EVERY - 1
        )
        marker = vars(version) | {"earlier": list(map(vars, history))}
        self._folder.write(_marker_name(number), json.dumps(marker).encode())
        return version

    def replace(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Replace the table's contents with a snapshot of `df` and return the stored data."""
        return self.read([self.append(df, snapshot=True, options=options)]).drop(
            "version"
        )

    def read(self, versions: Sequence[TableVersion] | None = None) -> DataFrame | None:
        """Read the given versions (by default the live ones), or return None if there are none.

        The result is pinned to those versions, so later writes do not affect it.
        """
        versions = self.live_versions() if versions is None else versions
        return (
            self._read_paths(list(map(self.path, versions)), versions[-1])
            if versions
            else None
        )

    def read_partitions(
        self, column: str, partitions: Iterable[tuple[int, str]]
    ) -> DataFrame | None:
        """Read the given (version number, partition value) pairs without listing other partitions."""
        paths = [
            f"{self.location}/version={number}/{column}={value}"
            for number, value in partitions
        ]
        return self._read_paths(paths, self.latest()) if paths else None

    def _read_paths(self, paths: list[str], schema_version: TableVersion) -> DataFrame:
        reader = self.spark.read.schema(schema_version.layout()).option(
            "basePath", self.location
        )
        return reader.parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, which supports upserts without a full rewrite.

    `combine` reduces each key's stored rows and changes to one row; it must accept its own
    output as input. By default the latest write wins. Reads apply it to the changes since the
    last snapshot, and the table is compacted into a new snapshot once `max_changes` accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_changes: int = 16,
    ):
        self.storage = VersionedTable(spark, location)
        self.combine = combine or (
            lambda df: keep_first_per_group(df, keys, [desc("version")])
        )
        self.max_changes = max_changes

    def has(self, tag: str) -> bool:
        """Return whether changes with this tag were applied. Always False for an empty tag."""
        return bool(tag) and self.storage.has(tag)

    def read(self) -> DataFrame | None:
        """Return one row per key, or None before the first write."""
        live_versions = self.storage.live_versions()
        df = self.storage.read(live_versions)
        if df is None:
            return None
        return (self.combine(df) if len(live_versions) > 1 else df).drop("version")

    def upsert(self, changes: DataFrame, tag: str = "") -> None:
        """Upsert `changes`, which must have one row per key. No-op if `tag` was already applied."""
        if len(self.storage.live_versions()) > self.max_changes:
            self.merge(changes, tag)
        elif not self.has(tag):
            self.storage.append(changes, tag)

    def merge(self, changes: DataFrame, tag: str = "") -> None:
        """Upsert `changes` and compact the table into a snapshot, so that reads are plain scans."""
        if self.has(tag):
            return
        live_versions = self.storage.live_versions()
        if live_versions:
            versioned_df = changes.withColumn(
                "version", lit(live_versions[-1].number + 1)
            )
            changes = self.combine(
                self.storage.read(live_versions).unionByName(versioned_df)
            ).drop("version")
        self.storage.append(changes, tag, snapshot=True)
