"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.runtime import pin

LARGEST_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_HASHED_ROW = 64


def broadcast_if_small(
    keys_df: DataFrame, row_bytes: Column | None = None
) -> DataFrame:
    """Materialize a table of keys and add a broadcast hint if it is small enough. Otherwise joins shuffle it.

    Adaptive query execution (AQE) would also detect this, but only after it has started shuffling the other, wide
    side. Row size is estimated from the row's string length unless ``row_bytes`` is given.
    """
    keys_df = pin(keys_df)
    row_bytes = (
        octet_length(concat_ws("", *keys_df.columns))
        if row_bytes is None
        else row_bytes
    )
    return broadcast(keys_df) if is_broadcastable(keys_df, row_bytes) else keys_df


def is_broadcastable(df: DataFrame, row_bytes: Column) -> bool:
    """Return whether a hash table of ``df``, at ``row_bytes`` per row, is small enough to broadcast. Scans ``df``."""
    total_bytes = df.agg(F.sum(row_bytes + _BYTES_PER_HASHED_ROW)).first()[0]
    return (total_bytes or 0) <= LARGEST_BROADCAST_BYTES


def fits_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df``, based on its size statistics and the session's threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def semi_join_parents(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the child rows that have a matching row in ``parents``."""
    return children.join(parents.select(*keys), list(keys), "left_semi")


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join one row of per-group values, such as aggregates, to every row of the group. The join is null-safe.

    This replaces a window over the whole group, which would send a hot key to a single task. The null-safe
    comparison gives each side its own shuffle, which is the plan shape AQE needs in order to split a skewed
    partition.
    """
    renamed_df = aggregates_df.withColumnsRenamed(
        {key: f"_group_{key}" for key in keys}
    )
    join_condition = [col(key).eqNullSafe(col(f"_group_{key}")) for key in keys]
    return df.join(renamed_df, join_condition, how).drop(
        *[f"_group_{key}" for key in keys]
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, keys, order, 1).drop("place")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
