"""Helpers for cleaning string columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat_ws,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    split,
    translate,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, column

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null, without trimming."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim a string, returning null if the result is empty."""
    return empty_to_null(trim(text))


def clean_text(text: ColumnOrName) -> Column:
    """Trim a string for feed output. A stored ``''`` becomes null, while a whitespace-only string becomes ``''``."""
    return trim(empty_to_null(text))


def id_to_string(number: ColumnOrName) -> Column:
    """Cast a numeric id to a string. The ERP stores 0 for a missing id, which becomes null."""
    return nullif(number, lit(0)).cast("string")


def external_id(*parts: ColumnOrName) -> Column:
    """Build a record's id in an external system by joining its key parts with semicolons."""
    return concat_ws(";", *parts)


def join_non_blank(*parts: ColumnOrName) -> Column:
    """Join the non-blank parts with a space and trim only the result; return null if all parts are blank."""
    return trim_to_null(
        concat_ws(" ", *[when(trim(part) != "", column(part)) for part in parts])
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def single_line(text: ColumnOrName) -> Column:
    """Replace tabs and line breaks with spaces, since they would corrupt a tab-delimited record."""
    return regexp_replace(text, r"[\t\r\n]", " ")


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad a non-empty string with zeros to at least ``width`` characters. Longer strings are not truncated."""
    return when(length(text).between(1, width), lpad(text, width, "0")).otherwise(text)


def words(text: ColumnOrName) -> Column:
    """Split a string on Unicode whitespace, dropping empty tokens."""
    return array_remove(split(text, f"[{WHITE_SPACE}]+"), "")
