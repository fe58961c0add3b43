"""A merge-on-read Parquet table that supports upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import semi_join_parents, first_per_key
from ledgerloom.sinks.batches import BatchLog

_FULL_SNAPSHOT_MARKER = "_whole_table"


class KeyedTable:
    """A table with one row per non-null key. Each upsert is a single batch, so it is atomic for readers.

    An upsert writes only the changed rows, which readers merge into the latest full snapshot. After
    ``most_changes`` delta batches, the next upsert compacts the table into a new snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        most_changes: int = 32,
    ) -> None:
        self._log = BatchLog(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._most_changes = most_changes

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys``. The filter is applied before merging."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else semi_join_parents(df, keys, self._keys)

        batch_numbers = self._current_batches()
        snapshot = filter_by_keys(
            self._log.read(self._schema, numbers=batch_numbers[:1])
        )
        if len(batch_numbers) <= 1:
            return snapshot
        changes = self._log.read(self._schema, numbers=batch_numbers[1:])
        changes = filter_by_keys(
            changes.withColumn("_file", col("_metadata.file_path"))
        )
        if len(batch_numbers) > 2:
            changes = first_per_key(changes, self._keys, [desc("_file")])
        return self._overlay(snapshot, changes.drop("_file"))

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Insert or update one row per key. Does nothing if batch ``number`` has already been applied."""
        if number is not None and self._log.batch(number).exists():
            return
        df = df.to(StructType.fromDDL(self._schema))
        batch_numbers = self._current_batches()
        should_compact = len(batch_numbers) > self._most_changes
        with self._log.publish(number) as batch:
            (self._overlay(self.read(), df) if should_compact else df).write.parquet(
                batch.uri
            )
            if should_compact or not batch_numbers:
                batch.write_note(_FULL_SNAPSHOT_MARKER, "")

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return changes.unionByName(base.join(changes, self._keys, "left_anti"))

    def _current_batches(self) -> list[int]:
        """Return the batch numbers of the latest full snapshot and all subsequent deltas."""
        numbers = self._log.numbers()
        start = next(
            (
                n
                for n in reversed(numbers)
                if (self._log.batch(n) / _FULL_SNAPSHOT_MARKER).exists()
            ),
            0,
        )
        return [number for number in numbers if number >= start]
