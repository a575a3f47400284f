"""Resample a corpus to target source weights using only built-in DataFrame functions.

Tokens are summed per source, and the token budget is allocated across sources by weight. A source's
sampling rate is its target divided by its size: each document is emitted floor(rate) times, plus
once more if the hash of its id is below the fractional part of the rate. Sampling uses no random
state, so task retries and reruns select the same documents.

Sources are kept in a DataFrame to support high cardinality, such as one source per crawled host.
Documents are pre-aggregated before any shuffle, and the rates are broadcast only after a size check.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fabgauge.execution import broadcast_if_small, materialize, spread
from fabgauge.llm.corpus import deduplicate_by_key, flatten_row_struct
from fabgauge.llm.words import WHITESPACE_TOKEN_PATTERN
from fabgauge.operators.ordered import with_row_number
from fabgauge.operators.reduce import join_group_summary

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings: a budget of `share` times the corpus, and `max_repeats` copies at most.

    A single draw can be far off target for a source with a few long documents, so `draws` seeds
    are evaluated in one pass and each source uses the one closest to its target.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    draws: int = 16

    def __post_init__(self) -> None:
        if self.share < 0 or min(self.max_repeats, self.draws) < 1:
            raise ValueError(
                "share cannot be negative, and max_repeats and draws start at 1"
            )

    def copies(self, draw: Column) -> Column:
        """Return the number of copies to emit for a `doc_id`, given its source's `rate`."""
        base_copies = floor("rate")
        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), draw, "doc_id"), 11) / 2**53
        )
        return base_copies + (uniform < col("rate") - base_copies).cast("long")


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in `pattern` round-robin to sources in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", isnull("source"))
        pattern_index = ((col("position") - 1) % len(pattern)).cast("int")
        weight = get(lit([float(weight) for weight in pattern]), pattern_index).alias(
            "weight"
        )
        return with_row_number(flagged, [], ["is_null", "source"]).select(
            *sources.columns, weight
        )

    return assign_weights


def weights_from_table(weights: DataFrame) -> Weighting:
    """Look up weights in a DataFrame of `source` and `weight`.

    Duplicate sources get their maximum weight. Unlisted sources are excluded from the mix.
    """
    max_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    return lambda sources: join_group_summary(sources, max_weights, ["source"], "left")


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return `doc_id`, `source` and `size`, by default the count of ASCII-whitespace-split words.

    A null size or text counts as 0, and long texts are not truncated. Rows with a null `doc_id` are
    dropped, ids are deduplicated, and other columns are ignored. The result is materialized.
    """
    size = regexp_count("text", lit(WHITESPACE_TOKEN_PATTERN)) if size is None else size
    size = greatest(size, lit(0)).cast("long").alias("size")
    unique_docs = spread(deduplicate_by_key(docs, "doc_id", "text"))
    return materialize(unique_docs.select(col("doc_id").cast("long"), "source", size))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap.

    Each iteration raises the targets of uncapped sources, so capped sources stay capped and the
    loop terminates.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    is_capped = lit(False)
    capped_count = None
    target = lit(0.0)
    while True:
        totals = sources.agg(
            count_if(is_capped).alias("full_count"),
            F.sum("source_size").alias("total"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("taken"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if not totals.open_weight or (
            capped_count is not None and totals.full_count <= capped_count
        ):
            return sources.withColumn("target", least(target, cap))
        target = (
            weight * (config.share * totals.total - totals.taken) / totals.open_weight
        )
        is_capped = target > cap
        capped_count = totals.full_count


def plan_mix(
    sizes: DataFrame, weighting: Weighting, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute `source_size`, `target`, `rate` and the best `draw` for each `source`.

    `sizes` is the output of `compute_document_sizes`. Null is treated as a regular source. A source
    with no tokens, or whose weight is not positive and finite, has a target and rate of 0. If all
    other sources reach their cap, the mix stays under budget. Ties go to the first draw. Empty
    input returns no rows.
    """
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    valid_weight = expr("if(weight > 0 AND weight < double('inf'), weight, 0D)")
    targets = _allocate_targets(
        materialize(weighting(sources).withColumn("weight", valid_weight)), config
    )
    rates = targets.withColumn("rate", zeroifnull(try_divide("target", "source_size")))

    def compute_error(draw: int) -> Column:
        sampled_size = F.sum(col("size") * config.copies(lit(draw)))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(draw).alias("draw")
        )

    best_draw = array_min(array(*map(compute_error, range(config.draws))))[
        "draw"
    ].alias("draw")
    with_rates = join_group_summary(sizes, broadcast_if_small(rates), ["source"])
    return materialize(
        with_rates.groupBy("source", "source_size", "target", "rate").agg(best_draw)
    )


def resample_documents(
    docs: DataFrame, plan: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit the planned number of copies of each row, with a zero-based `copy` index."""
    nested = docs.select(struct("*").alias("row"), col("doc_id").cast("long"), "source")
    with_rates = join_group_summary(nested, broadcast_if_small(plan), ["source"])
    copies = array_repeat(lit(True), config.copies(col("draw")).cast("int"))
    return flatten_row_struct(
        with_rates.select("row", posexplode(copies).alias("copy", "taken")), "copy"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return the mixed corpus: one row per sampled copy, with all input columns plus `copy`.

    `size` can reference precomputed token counts. Null and empty texts have size 0 but are still
    sampled at their source's rate, and long texts are never truncated. Rows with a null `doc_id`
    are dropped, ids are deduplicated, and an existing `copy` column is overwritten. Empty input
    returns no rows.
    """
    plan = plan_mix(compute_document_sizes(docs, size), weighting, config)
    return resample_documents(deduplicate_by_key(docs, "doc_id", "text"), plan, config)
