"""Time-partitioned transaction tables, which let changed-since runs and date-range queries prune partitions.

Documents are partitioned by last-modified month and then by the year of the document date. Lines are partitioned by
their header's last-modified month, because feeds publish lines when the header changes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from ledgerloom.operators.skew import salted_join
from ledgerloom.parameters import Moment, parse_timestamp
from ledgerloom.sinks.folders import Folder

# The column in each table that the feeds' date-range filters apply to.
DOCUMENT_DATES = {
    "po_hdr": "order_date",
    "receipt_line": "date_created",
    "apinv_hdr": "date_created",
    "payment_detail": "check_date",
}
# Maps each line table to its header table and join keys.
LINE_HEADERS = {
    "po_line": ("po_hdr", ["po_no", "company_no"]),
    "apinv_line": ("apinv_hdr", ["voucher_no"]),
}

CHANGED_MONTH = "changed_month"
DATED_YEAR = "dated_year"

_LAYOUT_FILE = "_periods"


def with_partition_columns(
    name: str, tables: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Add partition columns to a table. Return ``None`` if it isn't time-partitioned or its header table is missing."""
    if name in DOCUMENT_DATES:
        return tables[name].withColumns(
            {CHANGED_MONTH: _changed_month(), DATED_YEAR: year(DOCUMENT_DATES[name])}
        )
    header, keys = LINE_HEADERS.get(name, (None, []))
    if header not in tables:
        return None
    lines = tables[name]
    months = (
        tables[header].groupBy(*keys).agg(F.max(_changed_month()).alias(CHANGED_MONTH))
    )
    return salted_join(lines, months, keys, lines.columns, "left")


def write_partitioned(df: DataFrame, name: str, folder: Folder) -> None:
    """Write the output of ``with_partition_columns`` to a new folder, splitting large months across tasks and files."""
    partition_columns = [
        column for column in (CHANGED_MONTH, DATED_YEAR) if column in df.columns
    ]
    sort_columns = (
        [DOCUMENT_DATES[name]] if name in DOCUMENT_DATES else LINE_HEADERS[name][1]
    )
    sorted_df = df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *sort_columns
    )
    sorted_df.write.parquet(folder.uri, partitionBy=partition_columns)
    folder.write_note(
        _LAYOUT_FILE, ", ".join(f"{column} int" for column in partition_columns)
    )


def read_partitioned(folder: Folder, schema: str) -> DataFrame | None:
    """Read a table with its partition columns, or return ``None`` if it was not written by ``write_partitioned``."""
    if not folder.holds(_LAYOUT_FILE):
        return None
    return folder.spark.read.schema(
        f"{schema}, {folder.read_note(_LAYOUT_FILE)}"
    ).parquet(folder.uri)


def prune_partitions(
    df: DataFrame,
    changed_from: Moment | None = None,
    dated_from: Moment | None = None,
    dated_to: Moment | None = None,
) -> DataFrame:
    """Filter the output of ``read_partitioned`` to partitions in the given range and drop the partition columns."""
    if changed_from is not None:
        since = parse_timestamp(changed_from)
        df = df.filter(col(CHANGED_MONTH) >= 100 * since.year + since.month)
    if dated_from is not None:
        df = df.filter(col(DATED_YEAR) >= parse_timestamp(dated_from).year)
    if dated_to is not None:
        df = df.filter(col(DATED_YEAR) <= parse_timestamp(dated_to).year)
    return df.drop(CHANGED_MONTH, DATED_YEAR)


def _changed_month() -> Column:
    return 100 * year("date_last_modified") + month("date_last_modified")
