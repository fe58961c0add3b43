"""Nest child rows into sorted arrays. Each collected group is limited to a single document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, min_by, sort_array, struct, when

from ledgerloom.functions.columns import (
    ColumnOrName,
    column,
    null_to_empty_array,
    record,
)


def _with_sort_keys(entry: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    return record(
        **{f"key_{index}": key for index, key in enumerate(order)}, entry=entry
    )


def collect_sorted(
    entry: ColumnOrName, order: Sequence[ColumnOrName] = (), where: Column | None = None
) -> Column:
    """Aggregate entries into an array sorted by ``order`` (nulls first), then by the entries' own fields.

    Spark evaluates this aggregate's argument without codegen, so project a wide entry to a column first.
    """
    keyed_entry = _with_sort_keys(entry, order)
    return sort_array(
        collect_list(keyed_entry if where is None else when(where, keyed_entry))
    )["entry"]


def first_in_order(col_names: Sequence[str], order: Sequence[str]) -> Column:
    """Aggregate a group to a struct of the given columns from its first row by ``order`` (nulls first)."""
    return min_by(struct(*col_names), struct(*order))


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    output_col: str,
    entry: ColumnOrName,
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add a sorted array of child entries to each parent row. Parents without children get ``[]``."""
    entries_df = children.withColumn("_entry", column(entry))
    nested_df = entries_df.groupBy(*keys).agg(
        collect_sorted("_entry", order).alias(output_col)
    )
    return parents.join(nested_df, list(keys), "left").withColumn(
        output_col, null_to_empty_array(output_col)
    )
