"""Prune a large stored table to the join keys of a batch before joining the two.

Spark cannot estimate how many keys a micro-batch has, and would otherwise shuffle the whole table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fabgauge.execution import broadcast_if_small, collect_if_small, materialize
from fabgauge.functions.columns import all_of
from fabgauge.operators.reduce import get_distinct_keys

MAX_PUSHDOWN_KEYS = 256
MAX_BROADCAST_KEYS = 2_000_000


def filter_by_keys(
    table: DataFrame, batch: DataFrame, key: str, *derived_cols: str
) -> DataFrame:
    """Return the rows of `table` whose `key` appears in `batch`, which should be cheap to read twice.

    Small key sets are pushed down as scan predicates so Parquet can skip row groups, along with
    the values of any `derived_cols` computed from the key, such as a partition column. Larger key
    sets are broadcast. The table is shuffled only when the batch has millions of keys.
    """
    keys = get_distinct_keys(batch, [key, *derived_cols])
    if (key_rows := collect_if_small(keys, MAX_PUSHDOWN_KEYS)) is not None:
        predicates = (
            col(name).isin(sorted({row[name] for row in key_rows}))
            for name in keys.columns
        )
        return table.filter(all_of(predicates))
    keys = broadcast_if_small(materialize(keys.select(key)), MAX_BROADCAST_KEYS)
    return table.join(keys, key, "left_semi").select(table.columns)
