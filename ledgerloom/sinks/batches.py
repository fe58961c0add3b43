"""Append-only logs of numbered batches. Each batch is published atomically and is never modified or deleted.

Read all batches for an append-only table, or only the latest for a table that each run replaces. Superseded batches
are retained until an operator removes them, so in-progress reads are never interrupted.
"""

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sinks.folders import Folder


class BatchLog:
    """The subfolders ``batch-00000001``, ``batch-00000002`` and so on of one folder, with one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def numbers(self) -> list[int]:
        """Return the published batch numbers in ascending order."""
        matches = (
            re.fullmatch(r"batch-([0-9]+)", name) for name in self.folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def next_number(self) -> int:
        """Return the highest published batch number plus one."""
        return max(self.numbers(), default=0) + 1

    def batch(self, number: int) -> Folder:
        """Return the folder for a batch, whether or not it has been published."""
        return self.folder / f"batch-{number:08d}"

    def latest(self) -> Folder:
        """Return the folder of the highest-numbered published batch."""
        numbers = self.numbers()
        if not numbers:
            raise FileNotFoundError(f"Nothing has been published in {self.folder.uri}")
        return self.batch(numbers[-1])

    def publish(self, number: int | None = None) -> AbstractContextManager[Folder]:
        """Open a batch for writing, by default the next one. It is committed atomically if the block succeeds."""
        return self.batch(self.next_number() if number is None else number).publish()

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Publish ``df`` as a Parquet batch and return a DataFrame that reads it back."""
        number = self.next_number() if number is None else number
        with self.publish(number) as batch:
            df.write.parquet(batch.uri)
        return self.spark.read.schema(df.schema).parquet(self.batch(number).uri)

    def read(
        self,
        schema: str | StructType,
        part: str = "",
        numbers: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the given Parquet batches, by default all of them. ``part`` selects a subfolder within each batch."""
        numbers = self.numbers() if numbers is None else numbers
        return read_parquet(
            self.spark,
            schema,
            [f"{self.folder.uri}/batch-{number:08d}/{part}" for number in numbers],
        )


def read_parquet(
    spark: SparkSession, schema: str | StructType, paths: Sequence[str]
) -> DataFrame:
    """Read the given Parquet paths, or return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)
