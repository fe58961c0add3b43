"""Template export: a header file and a line file per order, with column titles, linked by a hexadecimal set id."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    format_string,
    lit,
    lpad,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from ledgerloom.operators.joins import union_all
from ledgerloom.orders.export import export_folder
from ledgerloom.orders.layouts import HEADER_LAYOUT, LINE, Layout
from ledgerloom.orders.readback import add_file_counts
from ledgerloom.orders.records import delimited, file_text
from ledgerloom.orders.staging import (
    open_staging,
    repartition_sets,
    filter_sets_with_lines,
)
from ledgerloom.runtime import pin
from ledgerloom.sinks.folders import Folder
from ledgerloom.sinks.named_files import named_file, require_written, write_bundles
from ledgerloom.sources.tables import Source, open_tables

# The 41 column titles of the header template, in file order.
HEADER_TITLES = (
    "Import Set Number",
    "Order No",
    "Customer ID",
    "Order Date",
    "Ship To Name",
    "Ship To Address1",
    "Ship To Address2",
    "Ship To City",
    "Ship To State",
    "Ship To Zip",
    "Ship To Country",
    "PO No",
    "Job Price Header UID",
    "Delete Flag",
    "Completed",
    "Company ID",
    "Date Created",
    "Currency",
    "Exchange Rate",
    "Terms",
    "Freight Amount",
    "Tax Amount",
    "Total Amount",
    "Discount Amount",
    "Payment Method",
    "Credit Card Number",
    "Credit Card Expiration",
    "Billing Address",
    "Billing City",
    "Billing State",
    "Billing Zip",
    "Billing Country",
    "Sales Rep",
    "Notes",
    "Custom Field 1",
    "Custom Field 2",
    "Custom Field 3",
    "Custom Field 4",
    "Custom Field 5",
    "Web Order",
    "Web Customer ID",
)

# The 47 column titles of the line template, in file order.
LINE_TITLES = (
    "Import Set Number",
    "Line No",
    "Item ID",
    "Unit Quantity",
    "Unit of Measure",
    "Unit Price",
    "Extended Description",
    "Source Location ID",
    "Ship Location ID",
    "Product Group ID",
    "Supplier ID",
    "Supplier Name",
    "Required Date",
    "Expedite Date",
    "Will Call",
    "Tax Item",
    "OK to Interchange",
    "Pricing Unit",
    "Commission Cost",
    "Other Cost",
    "PO Cost",
    "Disposition",
    "Scheduled",
    "Manual Price Override",
    "Commission Cost Edited",
    "Other Cost Edited",
    "Capture Usage",
    "Tag and Hold Class ID",
    "Contract Bin ID",
    "Contract No.",
    "Allocation Qty",
    "Promise Date",
    "Revision Level",
    "Resolve Item Contract",
    "Sample",
    "Quote Line No.",
    "Quote Complete",
    "Item Description",
    "Invoice No.",
    "Line No.1",
    "Line Custom Field 1",
    "Line Custom Field 2",
    "Line Custom Field 3",
    "Line Custom Field 4",
    "Line Custom Field 5",
    "Line Web Order Ref",
    "Line Web Customer Ref",
)

# Plain integer set numbers fall below this range and are used directly as ids.
HASHED_ID_RANGE = range(10**8, 16**8)


def with_set_ids(sets: DataFrame, hashed_ids: range = HASHED_ID_RANGE) -> DataFrame:
    """Add ``set_id``, an eight-digit hexadecimal id that is unique per order and stable across reruns.

    Hashing every order into 32 bits would likely collide within a hundred thousand orders, so only the few set
    numbers that are not plain integers are hashed.
    """
    is_plain_integer = col("import_set_no").rlike(r"\A[1-9][0-9]{0,7}\z")
    sets_to_hash = sets.filter(~is_plain_integer)
    sets_with_ids = union_all(
        [
            sets.filter(is_plain_integer).withColumn(
                "set_id", col("import_set_no").try_cast("bigint")
            ),
            sets_to_hash.join(
                _assign_unique_hashes(sets_to_hash.select("import_set_no"), hashed_ids),
                "import_set_no",
            ),
        ]
    )
    return sets_with_ids.withColumn("set_id", lpad(F.hex("set_id"), 8, "0"))


def _assign_unique_hashes(set_numbers: DataFrame, id_range: range) -> DataFrame:
    """Hash set numbers into ``id_range``. On collision, the first keeps the id and the rest rehash with a new salt."""
    salted = set_numbers.withColumn("draw", lit(0))
    hashed_id = (
        pmod(xxhash64("import_set_no", "draw"), lit(len(id_range))) + id_range.start
    )
    is_collision = (
        row_number().over(Window.partitionBy("set_id").orderBy("draw", "import_set_no"))
        > 1
    )
    while True:
        salted = pin(
            salted.withColumn("set_id", hashed_id).withColumn("collides", is_collision)
        )
        if salted.filter("collides").isEmpty():
            return salted.select("import_set_no", "set_id")
        salted = salted.withColumn("draw", col("draw") + col("collides").cast("int"))


def _normalize_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def _build_template_record(
    titles: Sequence[str],
    layout: Layout,
    get_field: Callable[[str], Column],
    overrides: Mapping[str, Column],
) -> Column:
    """Build a delimited record from each title's override, or else the unformatted staged field of the same name."""
    field_names = {_normalize_name(field.name): field.name for field in layout}

    def get_staged_value(title: str) -> Column:
        name = field_names.get(_normalize_name(title))
        return lit(None) if name is None else get_field(name)

    return delimited(
        [
            (overrides[title] if title in overrides else get_staged_value(title)).cast(
                "string"
            )
            for title in titles
        ]
    )


def write_template_files(sets: DataFrame, folder: Folder) -> DataFrame:
    """Write the two template files of each set that has lines, and return their names with the set id."""
    overrides = {"Import Set Number": col("set_id"), "Order No": col("import_set_no")}
    header = array(_build_template_record(HEADER_TITLES, HEADER_LAYOUT, col, overrides))
    lines = transform(
        "order_lines",
        lambda line: _build_template_record(
            LINE_TITLES, LINE, line.getField, overrides
        ),
    )
    sets_with_file_names = repartition_sets(
        with_set_ids(filter_sets_with_lines(sets))
    ).withColumns(
        {
            "header_file": format_string("order_%s_header.txt", "import_set_no"),
            "line_file": format_string("order_%s_lines.txt", "import_set_no"),
        }
    )
    files = array(
        named_file(
            "line_file", file_text(array_prepend(lines, "\t".join(LINE_TITLES)))
        ),
        named_file(
            "header_file", file_text(array_prepend(header, "\t".join(HEADER_TITLES)))
        ),
    )
    bundles = sets_with_file_names.select(
        "import_set_no", "header_file", "line_file", "set_id", files.alias("files")
    )
    return require_written(write_bundles(bundles, folder))


def order_template_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    staging: str | None = None
) -> DataFrame:
    """Write template files for each pending order and return a manifest with counts read back from the files.

    The orders are not marked as exported.
    """
    folder = export_folder(spark, output)
    written = write_template_files(
        open_staging(spark, open_tables(spark, source), staging).pending(), folder
    )
    return add_file_counts(written, folder).select(
        col("import_set_no").alias("order_id"),
        "header_file",
        col("line_file").alias("lines_file"),
        "header_fields",
        "line_fields",
        (col("line_records") - 1).alias("line_records"),
        "set_id",
    )
