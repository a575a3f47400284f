"""Helpers for arguments that may be columns, column names or literals."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, md5, struct, to_json, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, returning an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else lit(True)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs, falling back to `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def fingerprint(*cols: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the column names and values. Null and "" hash differently."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return md5(to_json(struct(*cols), json_options))
