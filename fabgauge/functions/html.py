"""Paragraphs, titles and meta tags of raw, often malformed web pages.

Markup is found by regular expressions inside the JVM. Only the extracted text that holds an
ampersand goes to a worker, whose standard library knows the HTML5 character entities.
"""

import re
from html import entities, unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from fabgauge.functions.columns import ColumnOrName, to_column

# Possessive quantifiers keep matching linear and off the stack on pages of any length.
_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+(?:>|\z)"""
_COMMENT = r"!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"
_RAW_TEXT = "|".join(
    rf"{name}{_TAG_NAME_END}{_TAG_REST}(?:[^<]++|<(?!/{name}{_TAG_NAME_END}))*+"
    for name in ("script", "style")
)
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)

# Stands in for removed markup. It is itself a tag, so it cannot occur in a page's text.
_MARKUP_PLACEHOLDER = "<x>"


def _build_markup_pattern(wanted: str) -> str:
    """A pattern for any one piece of markup; group 1 is the start of a tag that is `wanted`."""
    tag = rf"(?:({wanted})|/?[a-z]){_TAG_REST}"
    return rf"(?i)<(?:{_COMMENT}|{_RAW_TEXT}|{tag}|[!?/][^>]*+>?)"


def extract_element_texts(html: ColumnOrName, name: str) -> Column:
    """The undecoded text of every `name` element, in page order, for `decode_entities`.

    An element runs to the next start or end tag of the same name, or to the end of the page.
    Other tags add nothing; comments, scripts and styles hold neither text nor tags.
    """
    marked = regexp_replace(
        html, _build_markup_pattern(f"/?{name}{_TAG_NAME_END}"), "<x$1>"
    )
    element = rf"(?i)<x{name}>((?:[^<]++|<(?!x/?{name}>))*+)"
    return regexp_extract_all(marked, lit(element), 1)


def extract_meta_tags(html: ColumnOrName) -> Column:
    """The source of every meta tag outside comments and scripts, in page order."""
    pattern = _build_markup_pattern(f"meta{_TAG_NAME_END}(?:{_ATTRIBUTE})*+")
    return array_remove(regexp_extract_all(html, lit(pattern), 1), "")


def extract_attribute(tag: ColumnOrName, name: str) -> Column:
    """The undecoded value of a tag's first attribute called `name`; empty without one."""
    wanted = rf"[\s/]*+{name}(?![^\s/>=])"
    value = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return regexp_extract(
        tag, rf"(?i)\A[a-z]++(?:(?!{wanted}){_ATTRIBUTE})*+{wanted}{value}", 1
    )


def _unescape_text(text: str) -> str:
    return "".join(map(unescape, text.split(_MARKUP_PLACEHOLDER)))


def _unescape_attribute(text: str) -> str:
    """In an attribute, a name without `;` stays as it is before `=`, a letter or a digit."""

    def decoded(entity: re.Match) -> str:
        name = entity["name"]
        return (
            unescape(entity[0]) if name is None or name in entities.html5 else entity[0]
        )

    return re.sub(r"&#[xX]?[0-9A-Fa-f]+;?|&(?P<name>[0-9A-Za-z]+[;=]?)", decoded, text)


def decode_entities(texts: ColumnOrName, in_attribute: bool = False) -> Column:
    """Decode the character entities in an array of extracted texts or values, as HTML5 does."""
    decode = _unescape_attribute if in_attribute else _unescape_text

    @arrow_udf(ArrayType(StringType()))
    def decode_lists(lists: pa.Array) -> pa.Array:
        decoded = [
            each and [text and decode(text) for text in each]
            for each in lists.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.string()))

    def merged(text: Column, decoded: Column) -> Column:
        return coalesce(
            decoded, text if in_attribute else replace(text, lit(_MARKUP_PLACEHOLDER))
        )

    escaped = transform(texts, lambda text: when(text.contains("&"), text))
    return zip_with(to_column(texts), decode_lists(escaped), merged)
