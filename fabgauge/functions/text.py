"""Text cleaning. Whitespace follows Unicode; case conversion only affects ASCII letters."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    translate,
)

from fabgauge.functions.columns import ColumnOrName, to_column

# The Unicode White_Space characters, as a string and as Java regex character classes.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
NON_SPACE_PATTERN = r"\P{IsWhite_Space}"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Full-width forms U+FF02 to U+FF5E and their ASCII equivalents.
FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF02, 0xFF5F)))
HALF_WIDTH_CHARS = "".join(map(chr, range(0x22, 0x7F)))

# Regex for the characters removed by each `clean_text` mode.
UNWANTED_CHARACTERS = {
    "letters": "[^A-Za-z]+",
    "alphanumeric": "[^A-Za-z0-9]+",
    "single_line": r"[\r\n]+",
    "no_space": f"{SPACE_PATTERN}+",
}


def regex_literal(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def trim(col: ColumnOrName) -> Column:
    """Trim whitespace from both ends, including the tabs and full-width spaces `F.trim` keeps."""
    return btrim(col, lit(WHITE_SPACE))


def is_blank(col: ColumnOrName) -> Column:
    """Return whether the string is null, empty or only whitespace. Never returns null."""
    col = to_column(col)
    return col.isNull() | ~col.rlike(NON_SPACE_PATTERN)


def is_empty(col: ColumnOrName) -> Column:
    """Return whether the string is null or empty. Never returns null."""
    col = to_column(col)
    return col.isNull() | (col == "")


def empty_to_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(col, lit(""))


def ascii_upper(col: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(col, string.ascii_lowercase, string.ascii_uppercase)


def to_half_width(col: ColumnOrName) -> Column:
    """Map full-width letters, digits and symbols to ASCII, keeping kana and full-width spaces."""
    return translate(col, FULL_WIDTH_CHARS, HALF_WIDTH_CHARS)


def clean_text(col: ColumnOrName, mode: str) -> Column:
    """Remove the characters matched by `UNWANTED_CHARACTERS[mode]`."""
    return regexp_replace(col, UNWANTED_CHARACTERS[mode], "")


def matches_glob(col: ColumnOrName, glob: str) -> Column:
    """Return whether the whole string matches `glob` case-sensitively. Only `*` is a wildcard."""
    return to_column(col).like(re.sub(r"([%_\\])", r"\\\1", glob).replace("*", "%"))


def before_delimiter(
    col: ColumnOrName, delimiter: str, default: str | None = None
) -> Column:
    """Return the text before the first `delimiter` (all of it if absent), or `default` for null."""
    head = substring_index(col, delimiter, 1)
    return head if default is None else coalesce(head, lit(default))


def split_fields(
    col: ColumnOrName, separator: str, names: Sequence[str]
) -> dict[str, Column]:
    """Map `names` to a delimited string's first fields for `withColumns`; missing ones are null."""
    fields = split(col, regex_literal(separator))
    return {name: get(fields, index) for index, name in enumerate(names)}


def extract_url(col: ColumnOrName) -> Column:
    """Extract the first HTTP or HTTPS URL, up to the next whitespace, or null if there is none."""
    return regexp_substr(col, lit(f"https?://{NON_SPACE_PATTERN}+"))


def strip_fences(col: ColumnOrName) -> Column:
    """Remove Markdown code fences, starting with those tagged `html`, and trim the result."""
    return trim(replace(replace(col, lit("```html")), lit("```")))
