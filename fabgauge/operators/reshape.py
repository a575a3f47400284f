"""Wide-to-long reshaping of records in a single pass, without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from fabgauge.functions.columns import ColumnOrName, to_column
from fabgauge.functions.text import (
    NON_SPACE_PATTERN,
    SPACE_PATTERN,
    before_delimiter,
    regex_literal,
    trim,
)
from fabgauge.operators.records import is_accepted


@dataclass(frozen=True)
class Item:
    """A named value in a result document. The name may be a constant or a column."""

    name: str | Column
    value: ColumnOrName
    data_type: str = "Numeric"
    units: str | None = ""
    comparison: str | None = None
    decimals: int = 1

    @property
    def is_numeric(self) -> bool:
        return self.data_type == "Numeric"


def text_item(name: str | Column, value: ColumnOrName) -> Item:
    """Create a string item that can be used as a chart dimension."""
    return Item(name, value, "String")


def logged_item(
    name: str | Column, value: ColumnOrName, data_type: str = "String"
) -> Item:
    """Create an item (a string by default) that the loader only logs."""
    return Item(name, value, data_type, units=None, comparison="LOG")


def explode_variants(
    df: DataFrame, label_col: str, variants: Mapping[object, Mapping[str, ColumnOrName]]
) -> DataFrame:
    """Return one row per record and variant, with the variant's columns and key (`label_col`)."""
    variant_structs = [
        struct(
            lit(variant).alias(label_col),
            *(to_column(source).alias(name) for name, source in sources.items()),
        )
        for variant, sources in variants.items()
    ]
    return df.select("*", inline(array(*variant_structs)))


def explode_operations(
    df: DataFrame, variants: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per record and `operation_name`, with that operation's measurements."""
    source_cols = {
        source for sources in variants.values() for source in sources.values()
    }
    return explode_variants(df, "operation_name", variants).drop(*source_cols)


def unpivot_slots(df: DataFrame, slots: Mapping[str, Sequence[str]]) -> DataFrame:
    """Unpivot serial and optional rate columns into one row per occupied wafer `slot`.

    Any parenthesized note is stripped from `serial_no`; a slot whose serial is then blank is
    unoccupied. A rejected record remains a single row so that the quarantine counts it once.
    """
    variants = {
        slot: dict(
            zip(
                ("serial_no", "assign_rate"),
                (trim(before_delimiter(serial_col, "(")), *rate_cols),
            )
        )
        for slot, (serial_col, *rate_cols) in slots.items()
    }
    source_cols = [name for slot_cols in slots.values() for name in slot_cols]
    keep_condition = F.col("serial_no") != ""
    if "reasons" in df.columns:
        keep_condition = when(is_accepted(), keep_condition).otherwise(
            F.col("slot") == next(iter(slots))
        )
    return (
        explode_variants(df, "slot", variants).filter(keep_condition).drop(*source_cols)
    )


def explode_items(
    df: DataFrame, keys: Sequence[str], steps: Mapping[str, Sequence[Item]]
) -> DataFrame:
    """Return one row per record and item, with `item_no` numbered sequentially across steps.

    Numeric items store their value in `num_value`; all others use `text_value`.
    """
    item_columns = [
        {
            "step_name": lit(step_name),
            "item_name": lit(item.name),
            "data_type": lit(item.data_type),
            "units": lit(item.units),
            "text_value": (
                lit(None) if item.is_numeric else to_column(item.value)
            ).cast("string"),
            "num_value": (to_column(item.value) if item.is_numeric else lit(None)).cast(
                "double"
            ),
        }
        for step_name, items in steps.items()
        for item in items
    ]
    exploded_df = explode_variants(
        df, "item_no", dict(enumerate(item_columns, start=1))
    )
    return exploded_df.select(*keys, "item_no", *item_columns[0])


def split_serials(col: ColumnOrName, separator: str = "/") -> Column:
    """Split a delimited list of serials into the first word of each entry (empty if blank)."""
    sep_pattern = regex_literal(separator)
    first_word_pattern = rf"{sep_pattern}(?:(?!{sep_pattern}){SPACE_PATTERN})*+((?:(?!{sep_pattern}){NON_SPACE_PATTERN})*+)"
    return regexp_extract_all(concat(lit(separator), col), lit(first_word_pattern), 1)


def explode_serials(df: DataFrame, col: str, separator: str = "/") -> DataFrame:
    """Explode a delimited list into one row per `serial_no`.

    `piece_no` is the 1-based position in the list, counting blank entries.
    """
    exploded_serials = posexplode(split_serials(col, separator)).alias(
        "piece_no", "serial_no"
    )
    return (
        df.select("*", exploded_serials)
        .filter("serial_no <> ''")
        .withColumn("piece_no", F.col("piece_no") + 1)
        .drop(col)
    )
