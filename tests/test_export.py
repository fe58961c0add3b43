"""Tests for order export: exact file contents, the ledger, and failure handling."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from ledgerloom.orders import templates
from ledgerloom.orders.staging import StagingArea
from ledgerloom.sql_statements import load_statement
from tests.comparison import assert_matches_sql
from tests.sample_data import make_df, make_tables, collect_sorted_tuples
from tests.sample_orders import order, requests, make_staged_set


def make_staging_area(spark, tmp_path, *staged_sets):
    return StagingArea(
        spark, f"{tmp_path}/staging", make_df(spark, "staged_orders", list(staged_sets))
    )


def list_file_names(path):
    return sorted(entry.name for entry in path.iterdir())


def collect_set_numbers(sets_df):
    return [
        number for (number,) in collect_sorted_tuples(sets_df.select("import_set_no"))
    ]


def stop(*_):
    raise KeyboardInterrupt


def test_template_manifest(spark, folder):
    manifest_df = templates.order_template_export(spark, folder)
    assert_matches_sql(
        manifest_df.drop("set_id"), load_statement("_template_manifest"), folder
    )
    id_pairs = collect_sorted_tuples(
        manifest_df.select("set_id", "order_id").filter(
            col("set_id").rlike("^[0-9A-F]{8}$")
        )
    )
    assert len(dict(id_pairs)) == manifest_df.count()
    assert (
        collect_sorted_tuples(
            templates.order_template_export(spark, folder).select("set_id", "order_id")
        )
        == id_pairs
    )


def test_template_files_contain_raw_values_under_column_headers(spark, tmp_path):
    lines = [{"line_no": 1, "unit_price": "1.50000", "contract_no": "K\t1"}]
    staged_set = make_staged_set(
        "26", order_date="20240315", ship_to_address_1=" Dock 2", order_lines=lines
    )
    templates.order_template_export(
        spark, make_tables(spark, staged_orders=[staged_set]), output=str(tmp_path)
    )

    def read_non_empty_fields(file_name):
        headers, values = (
            line.split("\t") for line in (tmp_path / file_name).read_text().splitlines()
        )
        return {
            header: value
            for header, value in zip(headers, values, strict=True)
            if value
        }

    assert read_non_empty_fields("order_26_header.txt") == {
        "Import Set Number": "0000001A",
        "Order No": "26",
        "Order Date": "20240315",
        "Ship To Address1": " Dock 2",
        "Company ID": "C1",
    }
    assert read_non_empty_fields("order_26_lines.txt") == {
        "Import Set Number": "0000001A",
        "Line No": "1.00",
        "Unit Price": "1.50000",
        "Contract No.": "K 1",
    }


def test_template_ids_are_regenerated_on_collision(spark):
    sets_df = spark.createDataFrame(
        [(f"M{number}",) for number in range(20)] + [("7",), ("007",)],
        "import_set_no string",
    )
    set_ids = dict(
        templates.with_set_ids(sets_df, hashed_ids=range(0x100, 0x130)).collect()
    )
    assert len(set(set_ids.values())) == 22
    assert set_ids["7"] == "00000007"
