"""Enrich records with lots by equi-join, and with products and tools by ordered substring rules.

The lot table grows with the plant, so the full table never gets a broadcast hint. Spark broadcasts
it while its runtime size allows, and otherwise splits partitions skewed by a hot lot. Streaming
jobs first prune it to the lots in the current micro-batch.
"""

from collections.abc import Mapping
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    expr,
    isnotnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from fabgauge.execution import (
    broadcast_if_small,
    inline_if_small,
    materialize,
    with_columns_no_pushdown,
)
from fabgauge.functions.text import ascii_upper, is_empty
from fabgauge.operators.key_filters import MAX_BROADCAST_KEYS, filter_by_keys
from fabgauge.operators.patterns import join_on_substring
from fabgauge.operators.records import add_rejection_reasons
from fabgauge.operators.reduce import join_group_summary
from fabgauge.settings import PLACEHOLDER_PART

PRODUCT_COLUMNS = ("part_number", "chip_part", "cob_part")
UNKNOWN_TOOL = "UNKNOWN"


class LotPolicy(Enum):
    """Requirement that a lot must meet before a job publishes its records."""

    HAS_PART = auto()
    REAL_PART = auto()
    COMPLETE = auto()

    def is_met(self) -> Column:
        """Return the policy as a predicate on `part_number` and `lot9` that is never null."""
        if self is LotPolicy.COMPLETE:
            return ~is_empty("part_number") & ~is_empty("lot9")
        if self is LotPolicy.REAL_PART:
            return isnotnull("part_number") & (F.col("part_number") != PLACEHOLDER_PART)
        return isnotnull("part_number")


def prune_lots_to_batch(batch: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the lots referenced by a materialized batch, to join in place of the full table.

    The lot table is filtered at the scan, and the result is broadcast if it is small.
    """
    return broadcast_if_small(
        materialize(filter_by_keys(lots, batch, "serial_no")), MAX_BROADCAST_KEYS
    )


def enrich_lots(df: DataFrame, lots: DataFrame, policy: LotPolicy) -> DataFrame:
    """Add `part_number` and `lot9`, dropping rows without a lot that meets `policy`."""
    return df.join(lots.filter(policy.is_met()), "serial_no")


def lookup_lots(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Add `part_number`, `lot9` and `lookup_state`, keeping every row.

    The states, in order of precedence, are `unknown`, `placeholder`, `incomplete` and `found`.
    """
    state = (
        when(F.col("part_number") == PLACEHOLDER_PART, "placeholder")
        .when(LotPolicy.COMPLETE.is_met(), "found")
        .otherwise("incomplete")
    )
    joined = df.join(lots.withColumn("lookup_state", state), "serial_no", "left")
    return joined.withColumn("lookup_state", expr("coalesce(lookup_state, 'unknown')"))


def validate_lots(df: DataFrame, lots: DataFrame, policy: LotPolicy) -> DataFrame:
    """Like `enrich_lots`, but keep failing rows and add a rejection reason such as `lot_unknown`."""
    rejection_reason = when(~policy.is_met(), expr("'lot_' || lookup_state"))
    return add_rejection_reasons(lookup_lots(df, lots), rejection_reason).drop(
        "lookup_state"
    )


def filter_unmatched_lots(df: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the rows whose `serial_no` is not in the lot table."""
    return df.join(lots, "serial_no", "left_anti")


def _normalize_for_match(text: Column, match_type: str) -> Column:
    """Normalize text for a `contains`, `equals` or `any_case` (case-insensitive) match."""
    if match_type not in ("contains", "equals", "any_case"):
        raise ValueError(f"unknown kind of match {match_type!r}")
    return ascii_upper(text) if match_type == "any_case" else text


def _join_matching_rules(
    texts: DataFrame, rules: DataFrame, match_type: str = "contains"
) -> DataFrame:
    """Join each `text` to every rule that it matches."""
    text, pattern = (
        _normalize_for_match(F.col(name), match_type) for name in ("text", "match_text")
    )
    if match_type == "equals":
        return texts.join(rules, text == pattern)
    return join_on_substring(texts, text, rules, pattern)


def _with_first_matching_rule(
    df: DataFrame,
    col: str,
    rules: DataFrame,
    match_type: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Add the columns of the matching rule with the lowest `rule_id`.

    Small rule sets are inlined and evaluated per row. Larger ones are joined to the distinct texts.
    """
    pattern = _normalize_for_match(F.col("match_text"), match_type).alias("part")
    if (
        inlined_rules := inline_if_small(
            rules.select("rule_id", pattern, *output_cols.values())
        )
    ) is not None:
        text = _normalize_for_match(F.col(col), match_type)
        match_fn = text.eqNullSafe if match_type == "equals" else text.contains
        first_rule = array_min(
            F.filter(inlined_rules, lambda rule: match_fn(rule["part"]))
        )
        output_exprs = {
            name: F.col("_rule")[source] for name, source in output_cols.items()
        }
        return (
            with_columns_no_pushdown(df, _rule=first_rule)
            .withColumns(output_exprs)
            .drop("_rule")
        )
    matches = _join_matching_rules(
        df.select(F.col(col).alias("text")).distinct(), rules, match_type
    )
    first_matches = matches.groupBy(F.col("text").alias(col)).agg(
        *(min_by(source, "rule_id").alias(name) for name, source in output_cols.items())
    )
    return join_group_summary(df, first_matches, [col], "left")


def classify_by_rules(
    df: DataFrame, col: str, rules: DataFrame, match_type: str = "contains"
) -> DataFrame:
    """Add the `PRODUCT_COLUMNS` from the first matching rule, or nulls if no rule matches."""
    output_cols = dict(zip(PRODUCT_COLUMNS, ("outcome", "chip_part", "cob_part")))
    return _with_first_matching_rule(df, col, rules, match_type, output_cols)


def with_tool_from_filename(
    df: DataFrame, rules: DataFrame, default: Column | str = UNKNOWN_TOOL
) -> DataFrame:
    """Add `tool_name` from the first rule whose keyword appears in `file_name`, ignoring case."""
    enriched = _with_first_matching_rule(
        df, "file_name", rules, "any_case", {"tool_name": "outcome"}
    )
    return enriched.withColumn("tool_name", coalesce("tool_name", lit(default)))


def compute_rule_coverage(df: DataFrame, col: str, rules: DataFrame) -> DataFrame:
    """Count each rule's total matches, first matches and matches shadowed by an earlier rule."""
    text_counts = materialize(df.groupBy(F.col(col).alias("text")).count())
    matches = _join_matching_rules(text_counts, rules).withColumn(
        "wins", F.col("rule_id") == F.min("rule_id").over(Window.partitionBy("text"))
    )
    rule_counts = materialize(
        matches.groupBy("rule_id").agg(
            F.sum("count").alias("match_count"),
            expr("sum(if(wins, count, 0)) AS win_count"),
        )
    )
    signed_counts = text_counts.select("count").union(
        rule_counts.select(-F.col("win_count"))
    )
    (unmatched_total,) = signed_counts.agg(zeroifnull(F.sum("count"))).first()
    return (
        rules.select("rule_id", "match_text")
        .join(rule_counts, "rule_id", "left")
        .fillna(0)
        .withColumn("hidden_count", F.col("match_count") - F.col("win_count"))
        .withColumn("unmatched_total", lit(unmatched_total).cast("bigint"))
    )
