"""Strict parsing of stored JSON payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit

from fabgauge.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(col: ColumnOrName) -> Column:
    """Return whether the string is exactly one complete JSON value. Never returns null.

    `from_json` alone would partially parse a truncated payload and ignore trailing characters.
    Appending a sentinel forces the parser to consume the whole payload to reach it.
    """
    wrapped = concat(lit("["), col, lit(',"\\u0000"]'))
    values = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return get(values, 1).eqNullSafe("\0")
