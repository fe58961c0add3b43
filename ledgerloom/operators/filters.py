"""Optional filters. A filter whose value is ``None`` is omitted from the plan; the rest are pushed down to the scan."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from ledgerloom.functions.dates import timestamp_literal
from ledgerloom.parameters import Moment, parse_integer, parse_timestamp


def filter_equal(df: DataFrame, **values: int | str | None) -> DataFrame:
    """Keep rows whose columns equal the given values. A value for an integer column must be an integer."""
    for col_name, value in values.items():
        if value is not None:
            is_integral = isinstance(df.schema[col_name].dataType, IntegralType)
            df = df.filter(
                col(col_name)
                == (parse_integer(value, col_name) if is_integral else str(value))
            )
    return df


def filter_date_range(
    df: DataFrame, col_name: str, start: Moment | None = None, end: Moment | None = None
) -> DataFrame:
    """Keep rows whose timestamp is in an inclusive range. A date without a time means 00:00, even for ``end``."""
    if start is not None:
        df = df.filter(col(col_name) >= timestamp_literal(start))
    if end is not None:
        df = df.filter(col(col_name) <= timestamp_literal(end))
    return df


def changed_since(df: DataFrame, since: Moment | None, *col_names: str) -> DataFrame:
    """Keep the rows on which any named time, by default ``date_last_modified``, is at or after ``since``."""
    if since is None:
        return df
    return df.filter(
        reduce(
            or_,
            [
                col(name) >= timestamp_literal(since)
                for name in col_names or ["date_last_modified"]
            ],
        )
    )


def filter_on_day(df: DataFrame, col_name: str, day: Moment | None) -> DataFrame:
    """Keep rows whose timestamp falls on the given calendar day."""
    if day is None:
        return df
    day_start = parse_timestamp(day).date()
    return df.filter(
        (col(col_name) >= timestamp_literal(day_start))
        & (col(col_name) < timestamp_literal(day_start + timedelta(days=1)))
    )
