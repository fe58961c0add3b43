"""Shared helpers for top-k search over all rows: splitting queries into blocks and merging per-task results."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ledgerloom.llm.scratch import Save
from ledgerloom.operators.joins import top_n_per_key

FAN_IN = 16


def iter_query_blocks(
    queries: DataFrame, key: str, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect materialized queries one block of about ``block_bytes`` at a time, for broadcasting.

    Rows are hash-partitioned by ``key``, so equal keys share a block. Always yields at least one block, possibly empty.
    """
    num_blocks = math.ceil(
        (queries.agg(F.sum(row_bytes)).first()[0] or 1) / block_bytes
    )
    for block_id in range(num_blocks):
        yield queries.filter(pmod(xxhash64(key), lit(num_blocks)) == block_id).toArrow()


def merge_top_k_lists(
    candidates: DataFrame, query_col: str, match_col: str, k: int, save: Save
) -> DataFrame:
    """Merge per-task top-k lists into one per query, with columns ``query_col``, ``rank``, ``match_col`` and ``score``.

    Uses a tree reduction that merges ``FAN_IN`` lists per query at each level, so group size does not grow with the
    number of tasks. Ties are broken by ascending ``match_col``. The input is materialized first, so losing an executor
    during the merge does not rerun the search.
    """
    candidates = save(candidates.withColumn("branch", spark_partition_id()))
    max_branch_id = candidates.agg(F.max("branch")).first()[0] or 1
    while max_branch_id:
        max_branch_id //= FAN_IN
        regrouped = candidates.withColumn("branch", floor(col("branch") / FAN_IN))
        candidates = top_n_per_key(
            regrouped, [query_col, "branch"], [desc("score"), match_col], k
        )
    return save(
        candidates.select(query_col, col("place").alias("rank"), match_col, "score")
    )
