"""Date and timestamp helpers. ERP timestamps are timezone-naive UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    lit,
    overlay,
    regexp_replace,
    replace,
    substring,
    trunc,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, column
from ledgerloom.parameters import Moment, parse_timestamp

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Sentinel values that source systems send for a missing date.
ZERO_DATES = ("00000000", "0000-00-00")


def timestamp_literal(value: Moment) -> Column:
    """Convert a date or time parameter to a literal that matches stored timestamps and allows predicate pushdown."""
    return lit(parse_timestamp(value).isoformat()).cast("timestamp_ntz")


def iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a stored timestamp as an ISO 8601 string, e.g. ``2024-03-15T09:30:00.000Z``."""
    # date_format would convert through the session time zone and shift timestamps that fall in a DST gap.
    padded = overlay(
        lit("0000-00-00 00:00:00.000"), column(timestamp).cast("string"), 1
    )
    return concat(replace(substring(padded, 1, 23), lit(" "), lit("T")), lit("Z"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(column(end).cast("date"), column(start).cast("date"))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return trunc(column(timestamp).cast("date"), "month")


def format_month_day_year(trimmed: Column) -> Column:
    """Reformat a date string as ``MM/DD/YYYY`` without validating the date; return null for unsupported formats.

    Supported formats are ``YYYY-MM-DD`` and eight digits, which are parsed as ``MMDDYYYY`` if the first two could
    be a month and as ``YYYYMMDD`` otherwise.
    """
    rules = [
        (r"\A(0[0-9]|1[0-2])([0-9]{2})([0-9]{4})\z", "$1/$2/$3"),
        (r"\A([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z", "$3/$4/$1"),
    ]
    return coalesce(
        *[
            when(trimmed.rlike(regex), regexp_replace(trimmed, regex, repl))
            for regex, repl in rules
        ]
    )
