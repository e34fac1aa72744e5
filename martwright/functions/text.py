"""Cleaning, splitting and key generation for manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    startswith,
    substring,
    transform,
    trim,
    upper,
    when,
)

from martwright.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property; Spark's built-in trim removes only the ASCII space.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace from both ends."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def blank_to_null(text: ColumnOrName, placeholders: Sequence[str] = ()) -> Column:
    """Replace empty strings and the given missing-value placeholders, such as a single dash, with null."""
    text = as_column(text)
    return when(~text.isin("", *placeholders), text)


def clean_text(text: ColumnOrName) -> Column:
    """Normalise whitespace and return null if the result is empty."""
    return blank_to_null(normalize_whitespace(text))


def sentence_case(text: ColumnOrName) -> Column:
    """Lowercase the text and capitalise only its first character; ``initcap`` would capitalise every word."""
    lowered = lower(text)
    return overlay(lowered, upper(substring(lowered, 1, 1)), 1, 1)


def split_part(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split on the ``separator`` regex and return the element at the 0-based ``index``; null if out of range."""
    return get(split(text, separator), index)


def split_distinct(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string into its distinct, trimmed, non-empty values."""
    return array_remove(
        array_distinct(transform(split(text, separator), lambda item: strip(item))), ""
    )


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern`` in order of appearance."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group of the first match of ``pattern``; null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by Unicode whitespace."""
    return regexp_count(text, lit(r"(?U)\S+"))


def match_key(text: ColumnOrName) -> Column:
    """Build a join key that matches spelling variants.

    Lowercases the text and keeps only Hangul syllables, ASCII letters and digits; returns null if none remain.
    """
    return blank_to_null(regexp_replace(lower(text), "[^가-힣a-z0-9]+", ""))


def surrogate_key(prefix: str, *fields: ColumnOrName, digits: int = 12) -> Column:
    """Return ``prefix`` plus the leading SHA-256 hex digits of the pipe-delimited fields, treating nulls as empty."""
    joined = array_join(array(*fields), "|", null_replacement="")
    return concat(lit(prefix), substring(sha2(joined, 256), 1, digits))


def complete_address(
    address: ColumnOrName, district: ColumnOrName, city: ColumnOrName
) -> Column:
    """Prepend the city and district to the address, unless it already starts with them."""
    return (
        when(startswith(address, city), as_column(address))
        .when(startswith(address, district), concat_ws(" ", city, address))
        .otherwise(concat_ws(" ", city, district, address))
    )
