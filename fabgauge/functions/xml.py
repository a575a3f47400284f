"""XML text out of constants and columns.

A document becomes one concatenation of constant markup and escaped values. That stays inside
generated code, whereas `to_xml` sets up a writer for every row.
"""

from collections.abc import Mapping
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, replace

from fabgauge.functions.columns import ColumnOrName, to_column

Markup = list[str | Column]

# The characters that XML 1.0 cannot hold, not even escaped.
INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# What an attribute value has to escape to read back unchanged. The ampersand goes first.
ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def escape(col: ColumnOrName) -> Column:
    """Text made fit for an attribute value. Characters that XML forbids are dropped."""
    text = regexp_replace(to_column(col).cast("string"), INVALID_XML_CHARS, "")
    for character, entity in ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def _build_start_tag(
    depth: int, tag: str, attributes: Mapping[str, str | Column | None]
) -> Markup:
    opening: Markup = [f"{'  ' * depth}<{tag}"]
    for name, value in attributes.items():
        if isinstance(value, str):
            value = value.translate(str.maketrans(ENTITIES))
        if value is not None:
            opening += [f' {name}="', value, '"']
    return opening


def element(
    depth: int,
    tag: str,
    attributes: Mapping[str, str | Column | None],
    *children: Markup,
) -> Markup:
    """One element, on lines of its own that are indented by `depth`.

    A string is a constant and is escaped here; a column has to be escaped already. An
    attribute whose value is None is left out.
    """
    opening = _build_start_tag(depth, tag, attributes)
    if not children:
        return [*opening, "/>\n"]
    return [
        *opening,
        ">\n",
        *chain.from_iterable(children),
        f"{'  ' * depth}</{tag}>\n",
    ]


def text_element(
    depth: int, tag: str, attributes: Mapping[str, str], text: ColumnOrName
) -> Markup:
    """An element that holds exactly `text`, which is escaped here."""
    content = replace(escape(text), lit(">"), lit("&gt;"))
    return [*_build_start_tag(depth, tag, attributes), ">", content, f"</{tag}>\n"]


def render(markup: Markup) -> Column:
    """The markup as one text, in which a null value is written as nothing."""
    pieces = []
    for is_constant, run in groupby(markup, lambda piece: isinstance(piece, str)):
        pieces += [lit("".join(run))] if is_constant else run
    return concat_ws("", *pieces)
