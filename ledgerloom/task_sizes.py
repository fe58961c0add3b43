"""Partition sizing for tasks that build or move documents.

Spark splits files and coalesces shuffle partitions by compressed size. Lines that are sorted, collected into arrays
and serialized as JSON use many times more memory, so default-sized tasks would hold gigabytes.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from ledgerloom.runtime import pin, session_settings

COMPRESSED_TASK_BYTES = 8 * 2**20
# Approximate ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_GROWTH_FACTOR = 4

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# The second setting only applies when it is set and AQE partition coalescing is enabled.
_PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_UNKNOWN_SIZE = 2**63 - 1


def scale_document_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager for computing ``df`` in which larger inputs produce more tasks, not larger ones.

    The initial shuffle partition count is sized for the largest source table. Session settings that already specify
    smaller tasks or more partitions take precedence.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        name: parse_bytes(spark.conf.get(name, str(COMPRESSED_TASK_BYTES)))
        for name in _TASK_SIZE_SETTINGS
    }
    settings = {
        name: str(min(size, COMPRESSED_TASK_BYTES)) for name, size in sizes.items()
    }
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    min_partitions = (
        _largest_table_bytes(df) * _SHUFFLE_GROWTH_FACTOR // COMPRESSED_TASK_BYTES
    )
    settings |= {
        name: str(max(int(spark.conf.get(name, default_partitions)), min_partitions))
        for name in _PARTITION_COUNT_SETTINGS
    }
    return session_settings(spark, settings)


def materialize_documents(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``pin``, using partitions sized for rows that hold whole documents."""
    with scale_document_partitions(df):
        return pin(df)


def _largest_table_bytes(df: DataFrame) -> int:
    """Return the largest stored input table's size. Pinned DataFrames only have estimates; databases report none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return max(
        (
            size
            for table in tables
            if (size := table.relation().sizeInBytes()) < _UNKNOWN_SIZE
        ),
        default=0,
    )
