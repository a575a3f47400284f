"""DuckDB fragments for the `sql` modules, which restate the jobs' results as plain queries.

The restatements share no code with the jobs. The tests compare the two.
"""

AS_OF = "TIMESTAMP '2025-03-31 12:00:00'"
WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
REAL_PART = "part_number <> 'LDアレイ_'"
COMPLETE_LOT_FILTER = "part_number <> '' AND lot9 <> ''"


def trimmed(text: str) -> str:
    """Text without Unicode white space at its ends."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def blank(text: str) -> str:
    """Whether text is null or only white space."""
    return f"(coalesce({trimmed(text)}, '') = '')"


def ascii_upper(text: str) -> str:
    """Text with its ASCII letters in upper case."""
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def number(text: str) -> str:
    """Text read as a finite number."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({trimmed(text)} AS DOUBLE)"
    readable = f"regexp_full_match({trimmed(text)}, '{pattern}') AND isfinite({value})"
    return f"(CASE WHEN {readable} THEN {value} END)"


def time(text: str) -> str:
    """Text read as a date with an optional time of day."""
    dates = ("%Y-%m-%d", "%Y/%m/%d")
    clocks = ("", " %H:%M", " %H:%M:%S", "T%H:%M:%S", "T%H.%M.%S")
    formats = [date + clock for date in dates for clock in clocks]
    shape = r"\d{4}[-/]\d\d?[-/]\d\d?([ T]([01]?\d|2[0-3])([:.][0-5]\d){1,2})?"
    value = f"try_strptime({trimmed(text)}, {formats})"
    return f"(CASE WHEN regexp_full_match({trimmed(text)}, '{shape}') THEN {value} END)"


def day_number(moment: str) -> str:
    """Days since the spreadsheet epoch."""
    return f"CAST(CAST({moment} AS DATE) - DATE '1899-12-30' AS INTEGER)"


def days_back(days: int | str) -> str:
    """The moment some days before `AS_OF`."""
    return f"({AS_OF} - to_days({days}))"
