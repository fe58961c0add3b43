"""Tests that the document store returns the same results as the feeds while scanning only a fraction of its data."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, split, xxhash64

from ledgerloom import open_tables
from ledgerloom.feeds.purchase_orders import PURCHASE_ORDERS, lookup_order_documents
from ledgerloom.feeds.sales_orders import lookup_sales_order_documents
from ledgerloom.operators.paging import LARGEST_PAYABLES_PAGE, Page
from ledgerloom.runtime import pin, run_concurrently
from ledgerloom.serving import requests
from ledgerloom.serving.collections import COLLECTIONS
from ledgerloom.serving.store import (
    DOCUMENTS_PER_GROUP,
    DocumentStore,
    _write_folders,
    store_documents,
)
from ledgerloom.sinks.documents import document_to_json
from ledgerloom.sinks.folders import Folder
from tests.reading import scanned_rows
from tests.sample_data import make_tables, collect_sorted_tuples


def stored(spark, tables, name, folder, **options):
    store_documents(tables, name, Folder(spark, str(folder)), **options)
    return DocumentStore(spark, str(folder), name)


def collect_response_documents(response_df):
    return [row.document for row in response_df.orderBy("position").collect()]


def collect_feed_documents(feed, tables, *page, **filters):
    df = feed.build(tables, *page, **filters).orderBy(*feed.sort_order())
    return [
        document
        for (document,) in df.select(document_to_json(feed.document("ERP"))).collect()
    ]


def make_order_tables(spark, *orders):
    headers = [
        {"po_no": po_no, "company_no": company, "order_date": date}
        for po_no, company, date in orders
    ]
    return make_tables(spark, po_hdr=headers)


@pytest.fixture(scope="module")
def orders(spark, large_folder, tmp_path_factory):
    return stored(
        spark,
        open_tables(spark, large_folder),
        "purchase_orders",
        tmp_path_factory.mktemp("store"),
    )


def test_stored_page_matches_feed_page(spark, rough_folder, tmp_path):
    tables = open_tables(spark, rough_folder)
    page = Page(3, 45)

    def check_collection(name):
        documents = collect_response_documents(
            stored(spark, tables, name, tmp_path, part_rows=120).page(page)
        )
        assert (
            documents == collect_feed_documents(COLLECTIONS[name].feed, tables, page)
            and len(documents) == page.size
        )

    run_concurrently(spark, check_collection, COLLECTIONS)


def test_page_scan_is_bounded_regardless_of_offset(spark, large_folder, orders):
    last_page = orders.last_page(500)
    page_sizes = []
    scan_counts = []
    for page_number in (
        1,
        last_page.number - 1,
        last_page.number,
        last_page.number + 1,
    ):
        with scanned_rows(spark, "documents") as scanned:
            page_sizes.append(len(orders.page(Page(page_number, 500)).collect()))
        scan_counts.append(scanned["documents"])
    assert (
        page_sizes == [500, 500, orders.total - last_page.offset, 0]
        and max(scan_counts) <= LARGEST_PAYABLES_PAGE
    )
    plan = orders.page(last_page)._jdf.queryExecution().executedPlan().toString()
    assert (
        f"GreaterThanOrEqual(position,{last_page.offset + 1})" in plan
        and "Exchange" not in plan
    )
    assert (
        len(orders.page(last_page).inputFiles()) == 1
        and orders.page(last_page).first().last_page
    )
    assert collect_response_documents(orders.page(last_page)) == collect_feed_documents(
        PURCHASE_ORDERS, open_tables(spark, large_folder), last_page
    )


@pytest.mark.parametrize("count", [5, 25])
def test_lookup_scans_only_matching_row_groups(spark, large_folder, orders, count):
    tables = open_tables(spark, large_folder)
    known_df = tables["po_hdr"].selectExpr(
        "po_no", "nullif(company_no, 'C1') AS company_no"
    )
    unknown_df = spark.createDataFrame(
        [(-1, None), (None, "C1"), (known_df.first().po_no, "")], known_df.schema
    )
    requests_df = pin(
        known_df.orderBy(xxhash64("po_no"))
        .limit(count)
        .union(unknown_df)
        .union(unknown_df)
    )
    with scanned_rows(spark, "documents") as scanned:
        responses = (
            orders.lookup(requests_df)
            .select("po_no", "company_no", "found", "document")
            .collect()
        )
    assert sorted(map(repr, map(tuple, responses))) == sorted(
        map(repr, collect_sorted_tuples(lookup_order_documents(tables, requests_df)))
    )
    assert 0 < scanned["documents"] <= count * DOCUMENTS_PER_GROUP < orders.total / 5


def test_unknown_key_lookup_scans_no_rows(spark, orders):
    po_numbers_df = orders.page(Page(1, 30)).select(
        split("document_id", ";")[0].cast("bigint").alias("po_no")
    )
    requests_df = pin(po_numbers_df.withColumn("company_no", lit("C9")))
    with scanned_rows(spark, "keys", "documents") as scanned:
        assert not any(row.found for row in orders.lookup(requests_df).collect())
    assert scanned.total() == 0


def test_changed_since_skips_unchanged_documents(spark, large_folder, orders):
    with scanned_rows(spark, "documents") as scanned:
        changed_rows = sorted(orders.changed_since("2024-12-01").collect())
    expected = collect_feed_documents(
        PURCHASE_ORDERS, open_tables(spark, large_folder), updated_since="2024-12-01"
    )
    assert [row.document for row in changed_rows] == expected != []
    assert scanned["documents"] < len(changed_rows) + orders.total / 15
    assert orders.changed_since("2999-01-01").inputFiles() == []


def test_cursor_pagination_has_no_gaps_or_duplicates_after_store_rebuild(
    spark, tmp_path
):
    timestamp = "2024-03-01T10:00:00.000123"
    initial_orders = [
        (3, "C1", timestamp),
        (3, "C2", timestamp),
        (2, "C1", timestamp),
        (1, "C1", timestamp),
        (9, "C1", "2021-01-01"),
    ]
    first_row = max(
        stored(
            spark,
            make_order_tables(spark, *initial_orders),
            "purchase_orders",
            tmp_path,
        )
        .page(Page(1, 1))
        .collect()
    )
    updated_tables = make_order_tables(
        spark, (7, "C1", "2024-05-01"), (4, "C1", timestamp), *initial_orders[1:]
    )
    store = stored(spark, updated_tables, "purchase_orders", tmp_path, part_rows=3)
    pages = []
    cursor = first_row.cursor
    while rows := sorted(store.page_after(cursor, 3).collect()):
        pages.append([row.document_id for row in rows])
        cursor = rows[-1].cursor
    assert (first_row.document_id, pages) == (
        "3;C1",
        [["3;C2", "2;C1", "1;C1"], ["9;C1"]],
    )


def test_reference_resolution_matches_direct_lookup(spark, tmp_path):
    job_names = {
        -1: "early",
        0: "placeholder",
        5: "7",
        7: "twice",
        8: "twice",
        9: "placeholder",
        10: "0",
        11: "12",
    }
    tables = make_tables(
        spark,
        oe_order_line=[
            {"order_no": order_no, "job_name": name}
            for order_no, name in job_names.items()
        ],
    )
    requests_df = spark.createDataFrame(
        zip([*job_names.values(), " +005 ", "-1", "404", "", None]), "reference string"
    )
    responses_df = stored(spark, tables, "sales_orders", tmp_path).lookup(requests_df)
    assert collect_sorted_tuples(
        responses_df.filter("found").select("reference", "document_id")
    ) == [
        (" +005 ", "5"),
        ("-1", "-1"),
        ("12", "11"),
        ("7", "7"),
        ("early", "-1"),
        ("twice", "7"),
    ]
    expected_df = lookup_sales_order_documents(tables, requests_df)
    assert collect_sorted_tuples(
        responses_df.select(expected_df.columns)
    ) == collect_sorted_tuples(expected_df)


def test_published_responses_include_full_documents_and_null_fields(spark, tmp_path):
    store = stored(
        spark,
        make_order_tables(spark, (3, "C1", "2024-03-01")),
        "purchase_orders",
        tmp_path,
    )
    responses = {
        "order": requests.build_lookup_responses(
            store, spark.range(3, 5).toDF("po_no")
        ),
        "page": requests.build_page_response(store, 2),
    }
    assert collect_sorted_tuples(
        requests.publish_responses(responses, f"{tmp_path}/answers")
    ) == [
        ("order", "3", 1, "3;C1", 0),
        ("order", "4", 0, None, None),
        ("page", "2", 0, None, None),
    ]
    lines = [
        line
        for path in tmp_path.glob("answers/*/kind=order/part-*")
        for line in path.read_text().splitlines()
    ]
    found, not_found = map(json.loads, sorted(lines))
    assert (
        found["document"]
        == json.loads(collect_response_documents(store.page(Page(1, 1)))[0])
        and found["document"]["dueDate"] is None
    )
    assert not_found == {"request": "4", "position": 0, "document": None}


def test_partition_size_stays_bounded_as_store_grows(
    spark, tiny_folder, small_folder, tmp_path, monkeypatch, small_document_tasks
):
    max_partition_sizes = []

    def spy_write_folders(df, target, by, *layout):
        if by == "part":
            max_partition_sizes.append(
                pin(df)
                .groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
        _write_folders(df, target, by, *layout)

    monkeypatch.setattr("ledgerloom.serving.store._write_folders", spy_write_folders)
    smaller_store, larger_store = (
        stored(spark, open_tables(spark, folder), "purchase_orders", tmp_path)
        for folder in (tiny_folder, small_folder)
    )
    assert (
        larger_store.total > 9 * smaller_store.total
        and max_partition_sizes[1] < 3 * max_partition_sizes[0]
    )
