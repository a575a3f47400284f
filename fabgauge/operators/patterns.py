"""Substring and glob joins that avoid a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_union,
    contains,
    explode,
    inline,
    length,
    like,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from fabgauge.execution import inline_if_small
from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.operators.reduce import join_group_summary

NGRAM_LENGTH = 4


def _extract_ngrams(text_col: ColumnOrName) -> Column:
    return regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))"), 1)


def _select_rarest_ngrams(substrings: DataFrame) -> DataFrame:
    """Return each distinct `_part` with its `_gram`, the n-gram shared by the fewest substrings.

    Substrings shorter than `NGRAM_LENGTH` fall back to single characters, or the empty string.
    """
    characters = regexp_extract_all("_part", lit(r"(?s).|\A\z"), 0)
    ngrams = when(length("_part") >= NGRAM_LENGTH, _extract_ngrams("_part")).otherwise(
        characters
    )
    distinct_substrings = substrings.select("_part").distinct()
    postings = distinct_substrings.withColumn("_gram", explode(array_distinct(ngrams)))
    frequencies = join_group_summary(
        postings, postings.groupBy("_gram").count(), ["_gram"]
    )
    return frequencies.groupBy("_part").agg(
        F.min(struct("count", "_gram"))["_gram"].alias("_gram")
    )


def find_ngram_candidates(
    df: DataFrame, text_col: ColumnOrName, substrings: DataFrame
) -> DataFrame:
    """Return candidate row pairs where `text_col` contains the rarest n-gram of `_part`.

    Using the rarest n-gram avoids joining on text that many substrings share, such as a prefix.
    """
    # This pattern ends with an empty match, which is the join key for an empty substring.
    characters = regexp_extract_all(text_col, lit("(?s).?"), 0)
    exploded_df = df.withColumn(
        "_gram", explode(array_union(_extract_ngrams(text_col), characters))
    )
    return exploded_df.join(
        substrings.join(_select_rarest_ngrams(substrings), "_part"), "_gram"
    ).drop("_gram")


def join_on_substring(
    df: DataFrame,
    text_col: ColumnOrName,
    substrings: DataFrame,
    substring_col: ColumnOrName,
) -> DataFrame:
    """Join rows where `text_col` contains `substring_col`. Both sides can be of any size.

    A small `substrings` table is inlined and checked against each row without a shuffle.
    """
    substrings = substrings.withColumn("_part", to_column(substring_col))
    if (inlined_rows := inline_if_small(substrings)) is not None:
        matches = F.filter(inlined_rows, lambda row: contains(text_col, row["_part"]))
        return df.select("*", inline(matches)).drop("_part")
    return (
        find_ngram_candidates(df, text_col, substrings)
        .filter(contains(text_col, "_part"))
        .drop("_part")
    )


def _longest_literal(glob: ColumnOrName) -> Column:
    """Return a glob's longest literal segment, ignoring the extension, which many names share."""
    segments = split(regexp_replace(glob, r"\.\w+\z", ""), r"\*")
    with_lengths = transform(
        segments, lambda segment: struct(length(segment), segment.alias("piece"))
    )
    return array_max(with_lengths)["piece"]


def join_on_glob(
    df: DataFrame, name_col: ColumnOrName, globs: DataFrame, glob: ColumnOrName
) -> DataFrame:
    """Join rows where `name_col` fully matches `glob`; `*` is the only wildcard."""
    like_pattern = replace(
        regexp_replace(glob, r"([%_\\])", r"\\$1"), lit("*"), lit("%")
    )
    candidates = join_on_substring(df, name_col, globs, _longest_literal(glob))
    return candidates.filter(like(to_column(name_col), like_pattern))
