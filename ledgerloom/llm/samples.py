"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, broadcast, col, lit, row_number

from ledgerloom.functions.columns import decode
from ledgerloom.llm.corpus import deterministic_uniform
from ledgerloom.parameters import ParameterError


def sample_keys(df: DataFrame, key_col: str, max_keys: int) -> DataFrame:
    """Sample up to ``max_keys`` distinct non-null values of ``key_col`` by hash. The result has a broadcast hint."""
    keys_df = df.select(key_col).dropna()
    key_count = keys_df.agg(approx_count_distinct(key_col)).first()[0]
    candidates_df = keys_df.filter(
        _is_sample_candidate(key_col, lit(key_count), max_keys)
    ).distinct()
    return broadcast(
        candidates_df.orderBy(deterministic_uniform(key_col), key_col).limit(max_keys)
    )


def sample_keys_by_class(
    df: DataFrame, key_col: str, label_col: str, max_keys: int, max_classes: int
) -> DataFrame:
    """Sample up to ``max_keys`` keys per non-null label, with a 1-based rank in ``place`` and a broadcast hint."""
    keys_df = df.select(key_col, label_col).dropna()
    class_counts = dict(
        keys_df.groupBy(label_col)
        .agg(approx_count_distinct(key_col))
        .take(max_classes + 1)
    )
    if len(class_counts) > max_classes:
        raise ParameterError(
            f"{label_col} has more than the {max_classes} values that the model has room for"
        )
    candidates_df = (
        keys_df.filter(
            _is_sample_candidate(key_col, decode(label_col, class_counts), max_keys)
        ).distinct()
        if class_counts
        else keys_df
    )
    rank = row_number().over(
        Window.partitionBy(label_col).orderBy(deterministic_uniform(key_col), key_col)
    )
    return broadcast(
        candidates_df.withColumn("place", rank).filter(col("place") <= max_keys)
    )


def _is_sample_candidate(key_col: str, key_count: Column, max_keys: int) -> Column:
    """Prefilter keys with a generous oversampling margin, so that ranking stays cheap regardless of input size."""
    return deterministic_uniform(key_col) * key_count <= 1.5 * max_keys + 100
