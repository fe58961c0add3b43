"""Key sets stored as interval tables, for keys that are mostly sequential.

A key is a ``number`` within a ``scope``. A run of consecutive numbers is stored as a single row, and a skipped number
stays out of the set until it is added, however late it arrives. No interval crosses a multiple of ``BUCKET_SIZE``,
so the membership test is an equi-join and no group covers more than one bucket of numbers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    shiftright,
    when,
)

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.functions.numbers import or_zero

INTERVAL_SCHEMA = "scope string, first bigint, last bigint"
_BUCKET_BITS = 10
BUCKET_SIZE = 2**_BUCKET_BITS

_LAST_NUMBER_PATTERN = r"([0-9]{1,18})([^0-9]*)\z"


class IntervalKey(NamedTuple):
    """Column expressions that compute a row's key. Both must be non-null."""

    scope: Column
    number: Column


def parse_interval_key(text: ColumnOrName) -> IntervalKey:
    """Parse a name like ``order-0041.json`` into its last number and a scope (the name with those digits zeroed).

    Distinct names produce distinct keys, including ``7`` and ``007``.
    """
    digits, suffix = (
        regexp_extract(text, _LAST_NUMBER_PATTERN, group) for group in (1, 2)
    )
    scope = concat(
        regexp_replace(text, _LAST_NUMBER_PATTERN, ""),
        repeat(lit("0"), length(digits)),
        suffix,
    )
    return IntervalKey(scope, or_zero(digits.try_cast("bigint")))


def to_intervals(df: DataFrame, key: IntervalKey) -> DataFrame:
    """Return the keys of ``df`` as an interval table."""
    return merge_intervals(
        df.select(
            key.scope.alias("scope"),
            key.number.alias("first"),
            key.number.alias("last"),
        )
    )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent, overlapping and duplicate intervals into as few rows as possible, using a single shuffle."""
    bucket_window = Window.partitionBy("scope", "span").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("first") - prev_max_end > 1, lit(True))
    return (
        intervals.withColumn("span", _interval_bucket(col("first")))
        .withColumn("opening", when(is_run_start, col("first")))
        .withColumn("run", F.max("opening").over(bucket_window))
        .groupBy("scope", "span", "run")
        .agg(F.max("last").alias("last"))
        .select("scope", col("run").alias("first"), "last")
    )


def anti_join_intervals(
    df: DataFrame, key: IntervalKey, intervals: DataFrame
) -> DataFrame:
    """Return the rows whose key is not covered by any interval."""
    return _join_intervals(df, key, intervals, "left_anti")


def semi_join_intervals(
    df: DataFrame, key: IntervalKey, intervals: DataFrame
) -> DataFrame:
    """Return the rows whose key is covered by an interval."""
    return _join_intervals(df, key, intervals, "left_semi")


def _interval_bucket(number: Column) -> Column:
    return shiftright(number, _BUCKET_BITS)


def _join_intervals(
    df: DataFrame, key: IntervalKey, intervals: DataFrame, how: str
) -> DataFrame:
    scope, first, last = map(col, col_names := ["_scope", "_first", "_last"])
    join_condition = [
        key.scope == scope,
        _interval_bucket(key.number) == _interval_bucket(first),
        key.number.between(first, last),
    ]
    return df.join(intervals.toDF(*col_names), join_condition, how)
