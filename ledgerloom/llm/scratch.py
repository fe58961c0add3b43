"""Temporary tables in the shared folder that survive executor loss and are deleted when their job ends."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.runtime import session_settings, get_shared_folder
from ledgerloom.sinks.folders import Folder

type Save = Callable[[DataFrame], DataFrame]

# For jobs that read or write arrays many times larger than the text. Spark's default batch sizes would exhaust memory.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# A written table no longer depends on its upstream shuffles, so their files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    Call ``pin`` on any result that must outlive the ``with`` block. Unlike a checkpoint, a Parquet table supports
    partial reads and gives the planner accurate size statistics.
    """
    table_ids = count()
    with Folder(spark, get_shared_folder(spark)).draft() as folder:

        def save(df: DataFrame) -> DataFrame:
            path = f"{folder.uri}/table-{next(table_ids)}"
            with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield save
