"""Test data helpers: build tables from hand-written rows and create dirty copies of the sample tables."""

import gzip
import json
import random
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import ErpTables
from ledgerloom.catalog import jobs
from ledgerloom.sources.schemas import SCHEMAS

# Disable broadcast joins and partition coalescing so that small inputs get the same query plans as large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}

# Job parameter values that the SQL statements assume.
STATEMENT_PARAMETERS = {
    "fiscal_period_feed": {"year": 2024},
    "incremental_feed_run": {"initial_mark": "2024-07-01"},
    "payables_feed_page": {
        "feeds": [
            "purchase_orders",
            "vouchers",
            "payments",
            "suppliers",
            "payment_terms",
        ],
        "requests": [(1, 0), (3, 100), (2, 5000)],
    },
    "payment_terms_changed_since": {"company": "C2", "since": "2024-07-01"},
    "payments_on_day": {"day": "2024-06-14"},
    "purchase_order_missed_changes": {"since": "2024-07-01"},
    "purchase_order_page": {"page": 2, "limit": 100},
    "purchase_order_search": {
        "company": "C1",
        "order_date_from": "2019-10-01",
        "order_date_to": "2024-06-28",
        "updated_since": "2020-03-01",
    },
    "suppliers_changed_since": {"company": "C1", "since": "2024-07-01"},
}

# These columns are never null in the extracts, so they are excluded from corruption.
_PROTECTED_COLUMNS = {
    "po_hdr": {"po_no", "company_no"},
    "po_line": {"po_no", "company_no", "line_no"},
    "receipt_line": {"receipt_number", "po_line_number"},
    "apinv_hdr": {"voucher_no"},
    "apinv_line": {"voucher_no"},
    "payment_detail": {"voucher_no", "check_no", "bank_no", "company_no"},
    "vendor_master": {"vendor_id", "company_id"},
    "inv_mast": {"inv_mast_uid"},
    "oe_order_line": {"order_no", "line_no"},
    "staged_orders": {"import_set_no", "approved", "company_id"},
    "orders_received": {"id", "payload", "processed", "created_at"},
    "erp_setup": {"setup_uid", "kind", "account_no"},
}
# About a third of the rows get the same value in these columns, to simulate data skew.
_HOT_KEY_COLUMNS = {
    "po_hdr": ["vendor_id", "currency_id"],
    "po_line": ["inv_mast_uid"],
    "receipt_line": ["inv_mast_uid"],
    "apinv_hdr": ["vendor_id", "company_no", "currency_id"],
    "payment_detail": ["check_no", "bank_no", "company_no"],
    "vendor_master": ["address"],
    "inv_mast": ["item_desc"],
    "oe_order_line": ["inv_mast_uid", "job_name"],
    "orders_received": ["payload"],
}
_TABLES_ALLOWING_DUPLICATES = {"po_line", "apinv_line", "payment_detail"}


def get_bound_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job by name, bound to the parameters of its SQL statement."""
    return {
        name: partial(job, **STATEMENT_PARAMETERS.get(name, {}))
        for name, job in jobs().items()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _coerce_value(value, arrow_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(arrow_type):
        return {
            name: _coerce_value(field_value, arrow_type.field(name).type)
            for name, field_value in value.items()
        }
    if pa.types.is_list(arrow_type):
        return [_coerce_value(element, arrow_type.value_type) for element in value]
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    return (
        datetime.fromisoformat(str(value))
        if pa.types.is_timestamp(arrow_type)
        else value
    )


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. Omitted columns are null; pass timestamps as ISO strings and decimals as numbers."""
    schema = StructType.fromDDL(SCHEMAS[table])
    arrow_schema = to_arrow_schema(schema)
    typed_rows = [_coerce_value(row, pa.struct(arrow_schema)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(typed_rows, arrow_schema), schema)


def make_tables(spark: SparkSession, **rows_by_table: list[dict]) -> ErpTables:
    """Build ERP tables from dicts. Omitted tables are empty."""
    return ErpTables(lambda name: make_df(spark, name, rows_by_table.get(name, [])))


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dicts, optionally sorted by the given columns."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by all columns with nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def read_table(folder: str, name: str) -> list[dict]:
    """Read a sample table as dicts, without Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_json_lines(folder: Path) -> list[dict]:
    """Read the documents from a folder of JSON Lines files, in file name order."""
    return [
        json.loads(line)
        for path in sorted(folder.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def read_gzipped_json_lines(folder: Path) -> list[dict]:
    """Read the documents from a folder of gzipped JSON Lines files, in file name order."""
    contents = (
        gzip.decompress(path.read_bytes()) for path in sorted(folder.glob("*.json.gz"))
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def _corrupt_value(value, rng: random.Random):
    draw = rng.random()
    if value is None or draw < 0.04:
        return None
    if isinstance(value, dict):
        return {
            name: _corrupt_value(field_value, rng)
            for name, field_value in value.items()
        }
    if isinstance(value, list):
        return [_corrupt_value(element, rng) for element in value]
    if isinstance(value, str) and draw < 0.1:
        return rng.choice(
            [
                "",
                " ",
                value.lower(),
                f"\t{value} ",
                f"\N{NO-BREAK SPACE}{value}\N{IDEOGRAPHIC SPACE}\n",
            ]
        )
    if isinstance(value, Decimal) and draw < 0.08:
        return rng.choice([0 * value, -value])
    return value


def write_dirty_copy(source: str, target: Path, seed: int = 7) -> str:
    """Copy the tables, injecting nulls at every nesting level, padded strings, hot keys and duplicate rows."""
    rng = random.Random(seed)
    for name in _PROTECTED_COLUMNS:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        if name == "po_line":
            # Lines sharing a key are always exact duplicates, so deduplicate first to avoid corrupting them differently.
            rows = list(
                {
                    (row["po_no"], row["company_no"], row["line_no"]): row
                    for row in rows
                }.values()
            )
        hot_values = {
            column: rows[len(rows) // 2][column]
            for column in _HOT_KEY_COLUMNS.get(name, [])
        }
        rows = [row | hot_values if rng.random() < 1 / 3 else row for row in rows]
        rows = [
            {
                column: (
                    value
                    if column in _PROTECTED_COLUMNS[name]
                    else _corrupt_value(value, rng)
                )
                for column, value in row.items()
            }
            for row in rows
        ]
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20) + rng.choices(rows, k=3) * (
                len(rows) // 6
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    """Write empty tables with the same schemas as the source tables."""
    for name in _PROTECTED_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)
