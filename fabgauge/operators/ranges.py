"""Spreadsheet (A1) notation for columns and cell ranges."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNBOUNDED = 2**31 - 1


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index: A is 1 and AA is 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


@dataclass(frozen=True)
class CellRange:
    """A rectangular range of cells with inclusive bounds."""

    first_col: int = 1
    last_col: int = UNBOUNDED
    first_row: int = 1
    last_row: int = UNBOUNDED

    @classmethod
    def parse(cls, notation: str) -> "CellRange":
        """Parse a range such as `E4`, `B:Q`, `B21:Q` or `G20:25`; omitted parts are unbounded."""
        match = re.fullmatch(
            r"([A-Z]*)([0-9]*)(?::([A-Z]*)([0-9]*))?", notation.upper()
        )
        if not notation or not match:
            raise ValueError(f"{notation!r} is not a cell range")
        left, top, right, bottom = match.groups()
        if right is None:
            right, bottom = left, top
        cell_range = cls(
            column_number(left) or 1,
            column_number(right) or UNBOUNDED,
            int(top or 1),
            int(bottom or UNBOUNDED),
        )
        if (
            cell_range.first_col > cell_range.last_col
            or cell_range.first_row > cell_range.last_row
        ):
            raise ValueError(f"the range {notation!r} ends before it starts")
        return cell_range

    def holds(self, row_no: int, col_no: int) -> bool:
        """Return whether the range contains the given cell position."""
        return (
            self.first_row <= row_no <= self.last_row
            and self.first_col <= col_no <= self.last_col
        )

    def condition(self) -> Column:
        """Return a predicate on `row_no` and `col_no` that Spark can push down to the scan."""
        return expr(
            f"row_no BETWEEN {self.first_row} AND {self.last_row}"
            f" AND col_no BETWEEN {self.first_col} AND {self.last_col}"
        )
