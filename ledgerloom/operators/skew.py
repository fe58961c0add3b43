"""Skewed key detection and joins that salt only the skewed keys.

Adaptive query execution detects skew by compressed size, and only above 256 MB. Rows that share a key compress very
well, so it can leave a third of a table in one task. This module detects skewed keys by row count instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.operators.joins import fits_auto_broadcast, join_group_aggregates

# Salts are hash-partitioned, so some collide. Using several salts per task's share of rows evens out the load.
SALTS_PER_TASK = 4


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Return the keys with more rows than the per-task average, with their ``row_count`` and number of ``salts``.

    Null counts as a key. There are fewer skewed keys than ``num_tasks`` (default: the shuffle partition count), so they
    can always be broadcast. Counts are partially aggregated before the shuffle, so a hot key does not skew it.
    """
    num_tasks = num_tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = rows.groupBy(*keys).agg(count("*").alias("row_count"))
    key_counts = key_counts.withColumn(
        "table_rows", key_counts.agg(F.sum("row_count")).scalar()
    )
    scaled_count = col("row_count") * num_tasks
    table_rows = col("table_rows")
    num_salts = call_function(
        "div", SALTS_PER_TASK * scaled_count + table_rows - 1, table_rows
    )
    return key_counts.filter(scaled_count > table_rows).withColumn("salts", num_salts)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Inner or left join ``rows`` to ``other`` on ``keys``, spreading each skewed key of ``rows`` over several tasks.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries. Matching rows in
    ``other`` are replicated once per salt, and keys without skew are joined normally. If ``rows`` is expensive to
    compute, pass the source table of its keys as ``counted``. Skew detection is skipped if ``other`` is broadcast.
    Set ``shuffled`` to force a shuffle join when Spark underestimates the size of ``other``.
    """
    salted, replicated, keys = _salt_join_inputs(
        rows, other, keys, spread_by, rows if counted is None else counted, shuffled
    )
    return salted.join(
        replicated.hint("merge") if shuffled else replicated, keys, how
    ).drop("_salt")


def salted_group_facts(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Apply ``join_group_aggregates``, salting skewed groups as in ``salted_join``. Null counts as a key."""
    return join_group_aggregates(
        *_salt_join_inputs(rows, facts, keys, spread_by, rows), how
    ).drop("_salt")


def _salt_join_inputs(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    counted: DataFrame,
    shuffled: bool = False,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding a ``_salt`` key if any key needs salting."""
    salt_counts = find_skewed_keys(counted, keys).select(
        *keys, col("salts").alias("_salt")
    )
    if (not shuffled and fits_auto_broadcast(other)) or not len(
        arrow_table := salt_counts.toArrow()
    ):
        return rows, other, list(keys)
    # Has fewer rows than there are tasks. Unlike a checkpoint, a local table does not inflate size estimates in a loop.
    skewed_keys = broadcast(
        rows.sparkSession.createDataFrame(arrow_table, salt_counts.schema)
    )
    num_salts = coalesce("_salt", lit(1))
    salted, replicated = (
        join_group_aggregates(side, skewed_keys, keys, "left").withColumn("_salt", salt)
        for side, salt in [
            (rows, pmod(xxhash64(*spread_by), num_salts)),
            (other, explode(sequence(lit(0), num_salts - 1))),
        ]
    )
    return salted, replicated, [*keys, "_salt"]
