"""Detection of skewed join keys that have enough rows to overload a task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators.joins import union_all
from ledgerloom.operators.skew import find_skewed_keys
from ledgerloom.parameters import ParameterError, parse_integer
from ledgerloom.runtime import pin, run_concurrently
from ledgerloom.sources.tables import Source, open_tables

# Join and grouping keys of the large tables.
JOIN_KEYS = {
    "po_hdr": ("vendor_id",),
    "po_line": ("po_no", "inv_mast_uid"),
    "receipt_line": ("receipt_number", "po_number", "inv_mast_uid"),
    "apinv_hdr": ("vendor_id", "po_no"),
    "apinv_line": ("voucher_no", "receipt_number"),
    "payment_detail": ("voucher_no",),
    "oe_order_line": ("order_no", "customer_id", "inv_mast_uid"),
}


def heavy_join_keys(
    spark: SparkSession, source: Source, *, tasks: int = 200
) -> DataFrame:
    """Return the key values with more than ``1 / tasks`` of their table's rows, and the number of salts each needs.

    Skewed order, voucher or receipt keys are worth investigating, because each document must fit in a single task.
    """
    tables, tasks = open_tables(spark, source), parse_integer(tasks, "tasks")
    if tasks < 1:
        raise ParameterError(f"tasks must be at least 1, got {tasks}")

    def profile_key_skew(table: str, key: str) -> DataFrame:
        # Materialize first so that only the few skewed keys are unioned. Spark may run a union of lazy aggregations
        # in a single stage, where every task builds the hash tables for all the columns.
        return pin(find_skewed_keys(tables[table], [key], tasks)).select(
            lit(table).alias("table_name"),
            lit(key).alias("column_name"),
            col(key).alias("value"),
            "row_count",
            (col("row_count") / col("table_rows")).alias("share"),
            "salts",
        )

    table_keys = [(table, key) for table, keys in JOIN_KEYS.items() for key in keys]
    return union_all(
        run_concurrently(
            spark, lambda table_key: profile_key_skew(*table_key), table_keys
        )
    )
