"""Order-dependent operators for groups too large for one task.

A window partitioned by lot, point or file sends each group to a single task. These operators
split a group into consecutive blocks, process the blocks in parallel, and propagate only one
summary row per block across the group.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    to_date,
    when,
    zeroifnull,
)

from fabgauge.execution import materialize
from fabgauge.functions.columns import ColumnOrName
from fabgauge.functions.times import to_epoch_seconds
from fabgauge.operators.reduce import (
    join_group_summary,
    keep_first_per_group,
    union_batches,
)

BLOCK_ROWS = 2**13


def position_block(position_col: str) -> Column:
    """Return the block index of a row or line number, with at most `BLOCK_ROWS` per block."""
    return expr(f"`{position_col}` div {BLOCK_ROWS}")


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    values: Mapping[str, ColumnOrName],
    include_current: bool = True,
    number_as: str | None = None,
) -> DataFrame:
    """Add a column per entry in `values` with its last non-null value so far in the group.

    If `include_current` is false, only preceding rows are considered, as with `lag`. `number_as`
    names an optional 1-based row number column. `block` must be non-decreasing in `order_by`
    order and should bound the rows per block, as the date of a unique timestamp does. `df` is
    read twice, so materialize it if it is expensive to compute.
    """
    blocked_df = df.withColumn("_block", struct(*keys, block.alias("_number")))
    sort_key = struct(*order_by)
    block_summaries = blocked_df.groupBy("_block").agg(
        count("*").alias("_rows"),
        *(
            max_by(value, when(isnotnull(value), sort_key)).alias(name)
            for name, value in values.items()
        ),
    )
    preceding_blocks = (
        Window.partitionBy(*(f"_block.`{key}`" for key in keys))
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = block_summaries.select(
        "_block",
        zeroifnull(F.sum("_rows").over(preceding_blocks)).alias("_rows_before"),
        *(
            last(name, True).over(preceding_blocks).alias(f"_in_{name}")
            for name in values
        ),
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    fill_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    output_cols = {
        name: coalesce(last(value, True).over(fill_window), f"_in_{name}")
        for name, value in values.items()
    }
    if number_as:
        output_cols[number_as] = col("_rows_before") + row_number().over(block_window)
    return (
        blocked_df.join(carryover_df, "_block")
        .withColumns(output_cols)
        .drop(*carryover_df.columns)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`, and `group_size`.

    Range partitioning produces evenly sized blocks regardless of skew. Its boundaries are
    sampled, so the sorted rows are materialized before anything depends on them.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        sorted_df.groupBy(*keys, "_part")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            *keys,
            "_part",
            (
                F.sum("_rows").over(group_window.orderBy("_part")) - col("_last_id")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        join_group_summary(sorted_df, offsets, [*keys, "_part"])
        .withColumn(output_col, col("_id") + col("_offset"))
        .drop("_part", "_id", "_offset")
    )


def _bitmask_word_indexes(position_cols: Iterable[str]) -> dict[str, Column]:
    return {
        f"_word_{position_col}": shiftright(position_col, 6)
        for position_col in position_cols
    }


def build_position_bitmasks(
    df: DataFrame, keys: Sequence[str], *position_cols: str
) -> DataFrame:
    """Encode the integer positions present in each group as bitmasks of 64 bits per word.

    With multiple `position_cols`, return one row per tile (e.g. 64 rows by 64 columns), with
    one mask per position column.
    """
    word_indexes = _bitmask_word_indexes(position_cols)
    mask_exprs = (
        f"bit_or(shiftleft(1L, `{name}` & 63)) AS `_mask_{name}`"
        for name in position_cols
    )
    return (
        df.withColumns(word_indexes)
        .groupBy(*keys, *word_indexes)
        .agg(*map(expr, mask_exprs))
    )


def with_bitmask_ranks(
    df: DataFrame, masks: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add dense ranks within each group, using `masks` from `build_position_bitmasks`.

    `rank_cols` maps position columns to output columns. A rank is the number of set bits up to
    and including the row's own, so windows only run over the masks: 16,384 of them for a sheet
    of a million rows and up to 64 columns. The rows are shuffled once and streamed through a
    hash join with the masks, so no task buffers them. Rows without a mask are dropped, and any
    extra columns in `masks` are included in the output.
    """
    word_indexes = _bitmask_word_indexes(rank_cols)
    ranks = {}
    temp_cols = ["_is_first"]
    for word_col, (position_col, rank_col) in zip(word_indexes, rank_cols.items()):
        mask_col = f"_mask_{position_col}"
        offset_col = f"_before_{position_col}"
        window = Window.partitionBy(*keys).orderBy(word_col)
        bit_count = F.bit_count(mask_col)
        merged_mask = bit_or(mask_col).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        is_first = row_number().over(window) == rank().over(window)
        running_count = F.sum(when(col("_is_first"), bit_count)).over(window)
        masks = masks.withColumns({mask_col: merged_mask, "_is_first": is_first})
        masks = masks.withColumn(offset_col, running_count - bit_count)
        rank_in_word = (
            f"bit_count(shiftleft(`{mask_col}`, 63 - (`{position_col}` & 63)))"
        )
        ranks[rank_col] = expr(f"int(`{offset_col}` + {rank_in_word})")
        temp_cols += [word_col, mask_col, offset_col]
    joined_df = join_group_summary(
        df.withColumns(word_indexes), masks.hint("shuffle_hash"), [*keys, *word_indexes]
    )
    return joined_df.withColumns(ranks).drop(*temp_cols)


def with_dense_rank(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the 1-based dense rank of an integer position within its group.

    Ranks are relative to the positions in `among` (`df` by default), which are aggregated into
    bitmasks before the shuffle.
    """
    masks = build_position_bitmasks(df if among is None else among, keys, position_col)
    return with_bitmask_ranks(df, masks, keys, {position_col: output_col})


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    tiebreakers: Sequence[ColumnOrName],
) -> DataFrame:
    """Left join each row to the latest event for its key at or before the row's timestamp.

    Events with the same timestamp are deduplicated to the first by `tiebreakers`. Distinct row
    timestamps and events are unioned into one timeline, so a row never matches multiple events.
    """
    df = materialize(df)
    payload_cols = [name for name in events.columns if name not in keys]
    valid_events = events.dropna(subset=[*keys, event_time_col])
    deduplicated_events = keep_first_per_group(
        valid_events, [*keys, event_time_col], tiebreakers
    ).select(
        *keys,
        col(event_time_col).alias(row_time_col),
        lit(False).alias("_asks"),
        struct(*payload_cols).alias("_event"),
    )
    lookup_times = (
        df.select(*keys, row_time_col).distinct().withColumn("_asks", lit(True))
    )
    timeline = forward_fill(
        materialize(union_batches([deduplicated_events, lookup_times])),
        keys,
        [row_time_col, "_asks"],
        to_date(row_time_col),
        {"_latest": "_event"},
    )
    latest_events = timeline.filter("_asks").select(*keys, row_time_col, "_latest.*")
    return join_group_summary(df, latest_events, [*keys, row_time_col], "left")


def _merge_adjacent_spans(
    spans: DataFrame, window: WindowSpec, group_cols: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge adjacent spans that are both inactive, or both active and within `max_gap`."""
    is_active = col("active")
    gap_seconds = to_epoch_seconds("first_time") - to_epoch_seconds(
        lag("last_time").over(window)
    )
    continues_run = (lag(is_active).over(window) == is_active) & (
        ~is_active | (gap_seconds <= max_gap.total_seconds())
    )
    return (
        spans.withColumn("_starts", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(window))
        .groupBy(*group_cols, "_run", "active")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("moment_count").alias("moment_count"),
            F.max("peak").alias("peak"),
        )
    )


def find_episodes(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    active_col: str,
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Sessionize consecutive active rows at most `max_gap` apart into maximal runs (episodes).

    `df` must have one row per key and timestamp. Each episode has `first_time`, `last_time`,
    `moment_count` and the `peak` of `value_col`. Runs are computed per day first; only a day's
    first and last runs can cross a day boundary, so only those are merged in a single task.
    """
    spans = df.select(
        *keys,
        to_date(time_col).alias("_day"),
        col(active_col).alias("active"),
        col(time_col).alias("first_time"),
        col(time_col).alias("last_time"),
        lit(1).alias("moment_count"),
        col(value_col).alias("peak"),
    )
    day_window = Window.partitionBy(*keys, "_day")
    daily_runs = _merge_adjacent_spans(
        spans, day_window.orderBy("first_time"), [*keys, "_day"], max_gap
    )
    is_interior_run = col("_run").between(2, F.max("_run").over(day_window) - 1)
    runs = daily_runs.withColumn("_alone", when(is_interior_run, col("first_time")))
    boundary_window = Window.partitionBy(*keys, "_alone").orderBy("first_time")
    merged_runs = _merge_adjacent_spans(
        runs.filter("active OR _alone IS NULL"),
        boundary_window,
        [*keys, "_alone"],
        max_gap,
    )
    return merged_runs.filter("active").select(
        *keys, "first_time", "last_time", "moment_count", "peak"
    )
