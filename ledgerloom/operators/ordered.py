"""Row numbers, running totals and as-of joins over data too large to sort in one task.

A regular window sorts an entire group, or the entire table, in a single task. These operators instead split the sort
order into contiguous partitions with ``repartitionByRange``, which samples the boundaries. Each partition is processed
independently and then adjusted by the carry-over from earlier partitions, which takes one small row per partition.

The sample can differ between evaluations, so range-partitioned rows are checkpointed before they are read twice.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.functions.numbers import or_zero
from ledgerloom.operators.joins import join_group_aggregates, union_all
from ledgerloom.runtime import pin

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its total row count."""

    rows: DataFrame
    total: int


def range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName], copies: bool = False
) -> DataFrame:
    """Range-partition and sort the rows so that reading the partitions in sequence yields them in ``order``.

    Tied rows must be interchangeable. Set ``copies`` if a row can have many duplicates: each duplicate then gets a
    unique tiebreaker, so they can be spread across partitions.
    """
    if not copies:
        return df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Sort first so that a retried task assigns the same IDs regardless of input order.
    tagged_df = df.sortWithinPartitions(*order).withColumn(
        "_copy", monotonically_increasing_id()
    )
    return range_partition_and_sort(tagged_df, [*order, "_copy"]).drop("_copy")


def number_checkpointed_rows(df: DataFrame) -> NumberedRows:
    """Number the rows of checkpointed range partitions, or a filtered subset of them, from 1 in physical order."""
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    start_positions = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    # Parse a single literal, because one JVM call per partition is slow with thousands of partitions.
    partition_start = from_json(lit(str(list(start_positions))), "array<bigint>")[
        spark_partition_id()
    ]
    position = partition_start + monotonically_increasing_id().bitwiseAND(
        _PARTITION_ROW_MASK
    )
    return NumberedRows(
        df.withColumn("position", position), sum(partition_sizes.values())
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], copies: bool = False
) -> NumberedRows:
    """Assign consecutive row numbers starting at 1, using a single shuffle."""
    return number_checkpointed_rows(pin(range_partition_and_sort(df, order, copies)))


def add_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    copies: bool = False,
) -> DataFrame:
    """Add a running column for each entry of ``sums`` and ``previous``, computed per group in ``order``.

    ``sums`` are running totals of a non-null value, including the current row; summing 1 gives the row number.
    ``previous`` columns hold the last non-null value from an earlier row of the group. Null is a valid group key.
    """
    sums, previous = sums or {}, previous or {}
    partitioned_df = range_partition_and_sort(df, [*keys, *order], copies).withColumns(
        {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    # The window requires an exchange. Partitioning by ID moves each range intact to its own task; hashes would collide.
    partitioned_df = partitioned_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_slice"
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy("_row")
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    local_df = pin(
        partitioned_df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
            | {
                name: last(value, ignorenulls=True).over(preceding_window)
                for name, value in previous.items()
            }
            | {"_ends_group": lead("_row").over(local_window).isNull()}
        )
    )
    with_carry_df = join_group_aggregates(
        local_df,
        broadcast(_compute_partition_carry(local_df, keys, sums, previous)),
        ["_slice", *keys],
        "left",
    )
    return with_carry_df.select(
        *df.columns,
        *[(col(name) + or_zero(f"_carried_{name}")).alias(name) for name in sums],
        *[coalesce(name, f"_carried_{name}").alias(name) for name in previous],
    )


def _compute_partition_carry(
    local_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the carry-over into each partition: one row each, as only a partition's last group can continue.

    Range boundaries are sampled rows, so no partition before the last is empty and the next one is ``_slice + 1``.
    """
    state = struct(
        *keys,
        *sums,
        *[coalesce(value, name).alias(name) for name, value in previous.items()],
    )
    final_states_df = (
        local_df.filter("_ends_group")
        .groupBy("_slice")
        .agg(max_by(state, "_row").alias("state"))
    )
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    return final_states_df.select("_slice", "state.*").select(
        *keys,
        *[F.sum(name).over(carry_window).alias(f"_carried_{name}") for name in sums],
        *[
            last(name, ignorenulls=True).over(carry_window).alias(f"_carried_{name}")
            for name in previous
        ],
        (col("_slice") + 1).alias("_slice"),
    )


def join_as_of(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Attach the latest event with the same key at or before each row's time, without a range join.

    Both sides must have the ``keys`` and ``time_col`` columns; ``events_df`` holds its payload in ``value_col``. Ties
    on time are resolved by taking the greatest payload. Null keys and times never match.
    """
    valid_events_df = events_df.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, col(value_col).alias("_event")
    )
    other_cols = [
        col_name for col_name in df.columns if col_name not in {*keys, time_col}
    ]
    order = [time_col, col("_event").isNull(), "_event", *other_cols]
    merged_df = add_running_columns(
        union_all([df, valid_events_df]),
        keys,
        order,
        previous={value_col: col("_event")},
    )
    return merged_df.filter(col("_event").isNull()).drop("_event")
