"""Tests for stateful runs: restarts, watermarks, page files, merges and table loading."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from ledgerloom import ErpTables, open_tables
from ledgerloom.feeds.payables_feeds import PAYABLES_FEEDS
from ledgerloom.feeds.payments import PAYMENTS
from ledgerloom.parameters import ParameterError
from ledgerloom.plans import incremental, merges
from ledgerloom.plans.feed_run import payables_feed_run
from ledgerloom.plans.page_files import publish_pages
from ledgerloom.sinks.batches import BatchLog
from ledgerloom.sinks.documents import write_documents
from ledgerloom.sql_statements import load_statement
from tests.comparison import assert_matches_sql
from tests.sample_data import make_tables, read_json_lines, collect_sorted_tuples


def fail(*_):
    raise OSError("made-up failure")


def test_restarted_feed_run_writes_only_missing_feeds(
    spark, tiny_folder, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            PAYABLES_FEEDS,
            "vouchers",
            replace(PAYABLES_FEEDS["vouchers"], assemble=fail),
        )
        payables_feed_run(spark, tiny_folder, output=str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(PAYABLES_FEEDS) - {
        "vouchers"
    }
    existing_files = set(tmp_path.glob("*/*.json.gz"))
    assert_matches_sql(
        payables_feed_run(spark, tiny_folder, output=str(tmp_path)),
        load_statement("payables_feed_run"),
        tiny_folder,
    )
    assert {
        path.parent.name for path in set(tmp_path.glob("*/*.json.gz")) ^ existing_files
    } == {"vouchers"}


@pytest.mark.parametrize(
    "options",
    [
        {"feeds": ["suppliers", "invoices"]},
        {"feeds": []},
        {"source_id": " "},
        {"compression": "rar"},
    ],
)
def test_feed_run_rejects_invalid_parameters_before_writing(
    spark, tiny_folder, tmp_path, options
):
    with pytest.raises(ParameterError):
        payables_feed_run(spark, tiny_folder, output=str(tmp_path), **options)
    assert list(tmp_path.iterdir()) == []


def test_watermark_advances_only_when_changes_are_published(
    spark, tmp_path, monkeypatch
):
    def run_incremental(*modified_times):
        rows = [
            {
                "voucher_no": voucher_no,
                "date_created": "2024-01-01",
                "date_last_modified": modified_at,
            }
            for voucher_no, modified_at in enumerate(modified_times, 1)
        ]
        tables = make_tables(spark, apinv_hdr=rows)
        published_df = incremental.incremental_feed_run(
            spark, tables, output=str(tmp_path), initial_mark="2024-07-01"
        )
        return [
            row[0] for row in collect_sorted_tuples(published_df.select("document_id"))
        ]

    def get_watermark(feed):
        return incremental.read_watermark(
            BatchLog(spark, f"{tmp_path}/{feed}"), "2024-07-01"
        )

    history = ["2024-06-30", "2024-07-01", "2024-08-01T10:00:00.123", None]
    assert run_incremental(*history) == ["2", "3"]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(incremental, "write_documents", fail)
        run_incremental(*history, "2024-09-01")
    assert (get_watermark("vouchers"), get_watermark("receipts")) == (
        datetime(2024, 8, 1, 10, 0, 0, 123000),
        datetime(2024, 7, 1),
    )
    assert run_incremental(*history, "2024-09-01") == ["3", "5"]
    documents = read_json_lines(tmp_path / "vouchers" / "batch-00000002")
    assert {document["header"]["voucherNumber"] for document in documents} == {"3", "5"}


@pytest.mark.parametrize("name", PAYABLES_FEEDS)
def test_page_files_contain_full_feed_in_sort_order(
    spark, tiny_folder, tmp_path, many_partitions, name
):
    feed = PAYABLES_FEEDS[name]
    tables = open_tables(spark, tiny_folder)
    output = BatchLog(spark, f"{tmp_path}/pages")
    write_documents(
        feed.documents(feed.build(tables).orderBy(*feed.sort_order())),
        f"{tmp_path}/whole",
    )
    all_documents = read_json_lines(tmp_path / "whole")
    publish_pages(tables, feed, output, limit=2)
    page_count = publish_pages(tables, feed, output, limit=7).count()
    pages = [
        json.loads(path.read_text())
        for path in sorted((tmp_path / "pages" / "batch-00000002").iterdir())
    ]
    assert (tmp_path / "pages" / "current.txt").read_text() == "batch-00000002"
    assert pages == [
        {
            "data": all_documents[7 * (page - 1) : 7 * page],
            "page": page,
            "pageSize": 7,
            "total": len(all_documents),
            "totalPages": page_count,
            "lastPage": page == page_count,
        }
        for page in range(1, -(-len(all_documents) // 7) + 1)
    ]


def test_voucher_upsert_is_idempotent(spark, tmp_path):
    def make_extract(*rows):
        vouchers = [
            {
                "voucher_no": voucher_no,
                "amount_paid": amount_paid,
                "date_created": "2024-01-01",
                "date_last_modified": "2024-08-01",
            }
            for voucher_no, amount_paid in rows
        ]
        return merges.extract_changed_vouchers(
            make_tables(spark, apinv_hdr=vouchers), "2024-07-01"
        )

    table = merges.open_voucher_table(spark, str(tmp_path))
    table.upsert(make_extract((1, 5), (2, 5), (3, 5)).withColumn("action", lit("kept")))
    for _ in range(2):
        merges.upsert_vouchers(table, make_extract((2, None), (3, 5), (4, None)))
        assert collect_sorted_tuples(
            table.read().select("voucher_no", "amount_paid", "action")
        ) == [
            (1, 5, "kept"),
            (2, None, "updated"),
            (3, 5, "updated"),
            (4, None, "inserted"),
        ]
    merges.upsert_vouchers(table, make_extract((4, 1)))
    assert table.read().filter("voucher_no = 4").first().action == "updated"


def test_payment_merge_retains_existing_checks(spark, tmp_path):
    def make_documents(*rows):
        payments = [
            {
                "voucher_no": voucher_no,
                "check_no": "7",
                "bank_no": bank_no,
                "company_no": "C1",
                "check_date": "2024-01-01",
                "amount_paid": amount_paid,
            }
            for voucher_no, bank_no, amount_paid in rows
        ]
        return PAYMENTS.build(
            make_tables(
                spark,
                payment_detail=payments,
                apinv_hdr=[{"voucher_no": n} for n in (1, 2, 3)],
            )
        )

    table = merges.open_payment_table(spark, str(tmp_path))
    merges.merge_payments(
        table, make_documents((1, 1, 10), (1, 2, 20), (1, 2, 20), (2, 2, 5))
    )
    updates_df = make_documents((1, 2, 25), (3, 1, None))
    assert collect_sorted_tuples(merges.merge_payments(table, updates_df)) == [
        (1, 1, 2, 1, 35),
        (2, 1, 0, 0, 5),
        (3, 0, 0, 1, 0),
    ]
    merged_rows = collect_sorted_tuples(table.read())
    merges.merge_payments(table, updates_df)
    assert collect_sorted_tuples(table.read()) == merged_rows


def test_loads_tables_from_catalog(spark, tiny_folder):
    original_df = open_tables(spark, tiny_folder)["inv_mast"]
    original_df.withColumn("extra", lit(1)).createOrReplaceTempView("item_master")
    assert collect_sorted_tuples(
        ErpTables.from_catalog(spark, {"inv_mast": "item_master"})["inv_mast"]
    ) == collect_sorted_tuples(original_df)
