"""Select rows by position in a sort order without a full sort, based on Floyd and Rivest (1975).

A sample of the sort keys gives lower and upper bounds for the target positions, and an exact count verifies them. Each
pass reads only the keys, shuffles none of them, and leaves about 1/25 of them for the next pass. The result is a
predicate of simple comparisons, which Spark pushes down through joins and aggregates towards the scan.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import asc, col, count_if, lit

from ledgerloom.runtime import pin

SAMPLED_KEYS = 10_000
# Safety margin between the target positions and each bound, in standard deviations of a sampled key's position.
MARGIN = 4

# Maps columns of primitive types to ``F.asc`` or ``F.desc``. Null is the lowest value in both directions.
type KeyOrder = Mapping[str, Callable[[str], Column]]


class KeyRange(NamedTuple):
    """A contiguous range of sorted rows: its filter condition, the number of preceding rows, and its row count."""

    condition: Column
    skipped: int
    size: int


def sort_columns(order: KeyOrder) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [direction(name) for name, direction in order.items()]


def find_enclosing_range(
    df: DataFrame, order: KeyOrder, first: int, last: int
) -> KeyRange:
    """Return a narrow key range that contains every row from position ``first`` to ``last`` (1-based).

    Sampling affects only the size of the range. Rows that tie on all keys are included or excluded together.
    """
    keys_df = pin(df.select(*order))
    key_range = KeyRange(lit(True), 0, keys_df.count())
    target_size = max(SAMPLED_KEYS, 2 * (last - first))
    if first > key_range.size:
        return KeyRange(lit(False), key_range.size, 0)
    should_narrow = key_range.size > target_size
    while should_narrow:
        subrange = _narrow_range(
            keys_df,
            order,
            key_range.size,
            first - key_range.skipped,
            last - key_range.skipped,
        )
        should_narrow = target_size < subrange.size < key_range.size * 3 / 4
        key_range = KeyRange(
            key_range.condition & subrange.condition,
            key_range.skipped + subrange.skipped,
            subrange.size,
        )
        if should_narrow:
            keys_df = pin(keys_df.filter(subrange.condition))
    return key_range


def _narrow_range(
    keys_df: DataFrame, order: KeyOrder, size: int, first: int, last: int
) -> KeyRange:
    """Run one narrowing pass over ``size`` keys, discarding any bound that would exclude a target row."""
    sample_df = (
        keys_df.sample(SAMPLED_KEYS / size, seed=0)
        .orderBy(*sort_columns(order))
        .limit(2 * SAMPLED_KEYS)
    )
    # Collect keys as strings so they round-trip unchanged, regardless of their type and the driver's time zone.
    sample = sample_df.select(*[col(name).cast("string") for name in order]).collect()
    margin = math.ceil(MARGIN * math.sqrt(len(sample)) / 2)

    def build_bound(position: int, offset: int, forwards: bool) -> Column:
        index = position * len(sample) // size + offset
        return (
            _keyset_predicate(keys_df, order, sample[index], forwards)
            if 0 <= index < len(sample)
            else lit(True)
        )

    lower = build_bound(first, -margin, forwards=True)
    upper = build_bound(last, margin, forwards=False)
    skipped, end = keys_df.agg(size - count_if(lower), count_if(upper)).first()
    if skipped >= first:
        lower, skipped = lit(True), 0
    if end < min(last, size):
        upper, end = lit(True), size
    return KeyRange(lower & upper, skipped, end - skipped)


def _keyset_predicate(
    keys_df: DataFrame, order: KeyOrder, key: Row, forwards: bool
) -> Column:
    """Build a predicate that matches rows at or after ``key`` if ``forwards`` is true, otherwise at or before it."""
    predicate = lit(True)
    for name, direction in reversed(list(order.items())):
        column = col(name)
        value = lit(key[name]).cast(keys_df.schema[name].dataType)
        if key[name] is None:
            is_less = lit(False)
            is_equal = column.isNull()
            is_greater = column.isNotNull()
        else:
            is_less = (column < value) | column.isNull()
            is_equal = column == value
            is_greater = column > value
        predicate = (is_greater if (direction is asc) == forwards else is_less) | (
            is_equal & predicate
        )
    return predicate
