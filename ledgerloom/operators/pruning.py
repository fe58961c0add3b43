"""Scan pruning: read only the rows that match a set of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.operators.joins import broadcast_if_small, semi_join_parents

LONGEST_KEY_LIST = 10_000


class KeyFilter:
    """Filters other tables by the integer or string keys in a single-column DataFrame.

    Up to ``LONGEST_KEY_LIST`` keys are pushed down to the scan as an ``IN`` list. Parquet then skips row groups whose
    min/max statistics, dictionaries or Bloom filters exclude every key, and Spark prunes buckets. Larger key sets fall
    back to a semi-join. Both strategies return the same rows.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        self._keys = keys_df.toDF("_wanted").dropna()
        collected_keys = self._keys.limit(LONGEST_KEY_LIST + 1).toArrow()["_wanted"]
        self._listed = (
            collected_keys.unique().to_pylist()
            if len(collected_keys) <= LONGEST_KEY_LIST
            else None
        )

    def apply(self, df: DataFrame, name: str) -> DataFrame:
        """Return the rows whose column ``name`` matches one of the keys."""
        if self._listed is None:
            return df.join(self._keys, col(name) == col("_wanted"), "left_semi")
        # Parse a single SQL expression, because one JVM call per key is slow with thousands of keys.
        return df.filter(
            f"`{name}` IN ({', '.join(map(_to_sql_literal, self._listed)) or 'NULL'})"
        )


def filter_by_keys(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``wanted``, which is computed once. The first key prunes the scan if possible."""
    wanted = broadcast_if_small(wanted.select(*keys).distinct())
    pruned_df = KeyFilter(wanted.select(keys[0])).apply(df, keys[0])
    return pruned_df if len(keys) == 1 else semi_join_parents(pruned_df, wanted, keys)


def _to_sql_literal(key: int | str) -> str:
    return (
        f"CAST(X'{key.encode().hex()}' AS STRING)"
        if isinstance(key, str)
        else f"{key:d}L"
    )


def bloom_filter_options(*col_names: str, rows_per_group: int) -> dict[str, str]:
    """Return Parquet writer options that set the row group size and enable Bloom filters on the given columns.

    A row group is read if any listed key might match, so the false positive rate is far lower than one key would need.
    """
    options = {"parquet.block.row.count.limit": str(rows_per_group)}
    for name in col_names:
        options[f"parquet.bloom.filter.enabled#{name}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = str(rows_per_group)
        options[f"parquet.bloom.filter.fpp#{name}"] = str(0.001 / LONGEST_KEY_LIST)
    return options
