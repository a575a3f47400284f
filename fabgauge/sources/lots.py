"""Read the lot dimension from a Parquet table or directly from a SQL database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from fabgauge.execution import materialize
from fabgauge.sources.tables import SCHEMAS


@dataclass(frozen=True)
class LotDatabase:
    """A JDBC table or subquery with the columns `serial_no`, `part_number` and `lot9`.

    `split_at` holds the `serial_no` boundaries of the range partitions, which are fetched in
    parallel. Its values must be in ascending order under the database's collation.
    """

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_at: Sequence[str] = ("5", "A", "F", "K", "P", "U")

    def predicates(self) -> list[str]:
        """Return JDBC partition predicates that together select every lot exactly once."""
        if not self.split_at:
            return ["serial_no IS NOT NULL"]
        bounds = ["'" + bound.replace("'", "''") + "'" for bound in self.split_at]
        inner_ranges = [
            f"serial_no >= {low} AND serial_no < {high}"
            for low, high in pairwise(bounds)
        ]
        return [f"serial_no < {bounds[0]}", *inner_ranges, f"serial_no >= {bounds[-1]}"]


def scan_lots(spark: SparkSession, source: str | LotDatabase) -> DataFrame:
    """Read the lots from a Parquet path or a database.

    A database source is materialized once to shared storage, so that downstream joins and task
    retries see the same snapshot and put no further load on the database.
    """
    if not isinstance(source, LotDatabase):
        return spark.read.schema(SCHEMAS["lots"]).parquet(source)
    lots = spark.read.jdbc(
        source.url,
        source.table,
        predicates=source.predicates(),
        properties=dict(source.properties),
    )
    return materialize(lots.select("serial_no", "part_number", "lot9"))
