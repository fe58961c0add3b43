"""Read-back validation of exported order files, to verify that the ERP can import them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_size, get, size, transform, when

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.functions.numbers import sum_decimal_array
from ledgerloom.orders.export import export_cycle, open_export, set_number_in
from ledgerloom.orders.layouts import HEADER_LAYOUT, LINE, Layout
from ledgerloom.orders.records import read_field, split_records
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.named_files import file_content
from ledgerloom.sources.tables import Source


def with_file_records(file_pairs: DataFrame, folder: Folder) -> DataFrame:
    """Read each row's ``header_file`` and ``line_file`` into ``headers`` and ``lines``, as arrays of field arrays."""
    return file_pairs.withColumns(
        {
            "headers": split_records(file_content(folder, "header_file")),
            "lines": split_records(file_content(folder, "line_file")),
        }
    )


def common_field_count(records: ColumnOrName) -> Column:
    """Return the field count shared by all records, or null if the counts differ."""
    distinct_counts = array_distinct(transform(records, size))
    return when(size(distinct_counts) == 1, get(distinct_counts, 0))


def add_file_counts(file_pairs: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``header_fields``, ``line_fields`` and ``line_records`` counts from each row's header and line files."""
    return with_file_records(file_pairs, folder).select(
        *file_pairs.columns,
        common_field_count("headers").alias("header_fields"),
        common_field_count("lines").alias("line_fields"),
        array_size("lines").cast("bigint").alias("line_records"),
    )


def _malformed_count(records: ColumnOrName, layout: Layout) -> Column:
    return array_size(F.filter(records, lambda fields: size(fields) != len(layout)))


def compute_control_totals(file_pairs: DataFrame, folder: Folder) -> DataFrame:
    """Compute control totals from each ``header_file`` and ``line_file`` alone. A missing file yields nulls."""
    header = get("headers", 0)
    quantities = transform(
        "lines", lambda line: read_field(line, LINE, "unit_quantity")
    )
    return with_file_records(file_pairs, folder).select(
        set_number_in("header_file").alias("import_set_no"),
        read_field(header, HEADER_LAYOUT, "customer_id").alias("customer_id"),
        read_field(header, HEADER_LAYOUT, "job_name").alias("job_name"),
        array_size("lines").cast("bigint").alias("line_count"),
        sum_decimal_array(quantities, scale=2).alias("total_quantity"),
        (_malformed_count("headers", HEADER_LAYOUT) + _malformed_count("lines", LINE))
        .cast("bigint")
        .alias("bad_records"),
    )


def order_file_readback(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    staging: str | None = None
) -> DataFrame:
    """Run one export cycle, parse its output files using their layouts, and return control totals per set."""
    staging_area, folder = open_export(spark, source, output, staging)
    return compute_control_totals(
        export_cycle(staging_area, folder).select("header_file", "line_file"), folder
    )
