"""Access to the ERP source tables that every job reads."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom.parameters import Moment
from ledgerloom.sinks.folders import Folder
from ledgerloom.sources.periods import prune_partitions
from ledgerloom.sources.schemas import SCHEMAS, SETUP_COLUMNS

# Alias for the table of billed amounts per receipt line: SEPARATE_BILLING if the source has it, else apinv_line.
BILLING = "billing"
SEPARATE_BILLING = "vendor_invoice_line"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class ErpTables:
    """Lazily loaded ERP tables, looked up by name, as in ``tables["po_hdr"]``.

    ``load_by_period`` returns a time-partitioned table with its partition columns, or ``None`` for any other table.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        has_separate_billing: Callable[[], bool] = lambda: False,
        load_by_period: Callable[[str], DataFrame | None] = lambda name: None,
    ) -> None:
        self._load = cache(load)
        self._load_by_period = cache(load_by_period)
        self.has_separate_billing = cache(has_separate_billing)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        name_overrides: Mapping[str, str] | None = None,
        infer_schema: bool = False,
    ) -> Self:
        """Load Parquet extracts named ``<table>.parquet``. ``name_overrides`` maps tables to other extract names.

        Unless ``infer_schema`` is set, tables are read with their declared schemas, which avoids a Spark job.
        """

        def resolve_path(name: str) -> str:
            return table_path(folder, (name_overrides or {}).get(name, name))

        def load(name: str) -> DataFrame:
            return (
                spark.read if infer_schema else spark.read.schema(SCHEMAS[name])
            ).parquet(resolve_path(name))

        return cls(load, lambda: Folder(spark, resolve_path(SEPARATE_BILLING)).exists())

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, name_overrides: Mapping[str, str] | None = None
    ) -> Self:
        """Load catalog tables or views. ``name_overrides`` maps tables to their catalog names where these differ."""

        def load(name: str) -> DataFrame:
            df = check_schema(name, spark.table((name_overrides or {}).get(name, name)))
            return df.select(*StructType.fromDDL(SCHEMAS[name]).names)

        return cls(
            load,
            lambda: spark.catalog.tableExists(
                (name_overrides or {}).get(SEPARATE_BILLING, SEPARATE_BILLING)
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.around(name)

    def around(self, name: str, **time_filters: Moment | None) -> DataFrame:
        """Return a table, applying ``prune_partitions`` with ``time_filters`` if it is partitioned by time.

        Pruning only reduces I/O. The caller must still filter the remaining rows.
        """
        name = self._resolved(name)
        partitioned_df = self._load_by_period(name)
        return (
            self._load(name)
            if partitioned_df is None
            else prune_partitions(partitioned_df, **time_filters)
        )

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named tables replaced by the given DataFrames."""
        overrides = {self._resolved(name): df for name, df in overrides.items()}
        return type(self)(
            lambda name: overrides[name] if name in overrides else self._load(name),
            self.has_separate_billing,
            lambda name: None if name in overrides else self._load_by_period(name),
        )

    def with_billing(self, names: Sequence[str]) -> list[str]:
        """Return the table names to copy, adding the separate billing table, if any, when ``apinv_line`` is listed."""
        return (
            [*names, SEPARATE_BILLING]
            if "apinv_line" in names and self.has_separate_billing()
            else list(names)
        )

    def setup(self, kind: str) -> DataFrame:
        """Return a small lookup table from ``erp_setup``, such as ``terms`` or ``account``."""
        return (
            self["erp_setup"]
            .filter(col("kind") == kind)
            .select("setup_uid", *SETUP_COLUMNS[kind])
        )

    def _resolved(self, name: str) -> str:
        if name != BILLING:
            return name
        return SEPARATE_BILLING if self.has_separate_billing() else "apinv_line"


type Source = str | ErpTables


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return ``df`` if it has every declared column with the right type, otherwise raise ``SchemaError``."""
    actual_types = dict(df.dtypes)
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual != expected:
            raise SchemaError(
                f"Column {field.name} of table {name} should be {expected} but is {actual}"
            )
    return df


def table_fingerprint(df: DataFrame) -> str | None:
    """Hash a table's file metadata to detect changes without reading data. Return ``None`` unless it is a plain scan.

    The hash covers the file names, their total size and the modification time of the last file by name.
    """
    plan = df._jdf.queryExecution().analyzed()
    files = sorted(df.inputFiles())
    if not files or not plan.children().isEmpty():
        return None
    metadata = (
        files,
        str(plan.stats().sizeInBytes()),
        Folder(df.sparkSession, unquote(files[-1])).modified(),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def table_path(folder: str, name: str) -> str:
    """Return the path of a table's Parquet extract in ``folder``."""
    return f"{folder}/{name}.parquet"


def open_tables(spark: SparkSession, source: Source) -> ErpTables:
    """Return the tables for a job's ``source``, either a folder of Parquet extracts or an existing ``ErpTables``."""
    return (
        source
        if isinstance(source, ErpTables)
        else ErpTables.from_folder(spark, source)
    )
