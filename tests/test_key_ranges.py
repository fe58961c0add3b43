"""Tests that deep pagination by key range returns the same pages as sorting and numbering all rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, xxhash64

from ledgerloom import open_tables
from ledgerloom.feeds.payments import PAYMENTS
from ledgerloom.feeds.purchase_orders import PURCHASE_ORDERS
from ledgerloom.feeds.receipts import RECEIPTS
from ledgerloom.operators import key_ranges, paging
from ledgerloom.operators.key_ranges import find_enclosing_range, sort_columns
from ledgerloom.operators.paging import Page, take_page
from ledgerloom.runtime import run_concurrently
from tests.reading import scanned_rows
from tests.sample_data import collect_sorted_tuples


@pytest.fixture
def small_samples(monkeypatch):
    monkeypatch.setattr(key_ranges, "SAMPLED_KEYS", 400)
    monkeypatch.setattr(paging, "DEEPEST_TOP_K", 0)


def make_edge_case_keys_df(spark):
    """Build a DataFrame of edge case sort keys.

    A third of the timestamps are null and the rest are microseconds apart. Names include many ties, nulls and blanks.
    """
    return spark.range(0, 6_000, numPartitions=3).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, timestampadd(MICROSECOND, id % 7, TIMESTAMP_NTZ '2024-03-10 02:30:00')) AS at",
        "array(NULL, '', ' ', 'é', 'Z')[id % 5] AS name",
    )


def assert_pages_are_slices(df, sort_order, page_numbers):
    sorted_rows = [
        (*row, position)
        for position, row in enumerate(
            df.orderBy(*sort_columns(sort_order)).collect(), 1
        )
    ]

    def check_page(page):
        page_rows = sorted(
            map(tuple, take_page(df, sort_order, page).collect()),
            key=lambda row: row[-1],
        )
        assert page_rows == sorted_rows[page.offset : page.offset + page.size]

    run_concurrently(
        df.sparkSession,
        check_page,
        [Page(page_number, 70) for page_number in page_numbers],
    )


@pytest.mark.parametrize(
    ("outer", "inner"), [(asc, desc), (desc, asc)], ids=["rising", "falling"]
)
def test_page_matches_slice_of_sorted_rows(spark, small_samples, outer, inner):
    assert_pages_are_slices(
        make_edge_case_keys_df(spark),
        {"at": outer, "name": inner, "id": outer},
        [1, 29, 58, 86, 87],
    )


def test_inaccurate_sample_bounds_do_not_drop_rows(spark, small_samples, monkeypatch):
    monkeypatch.setattr(key_ranges, "MARGIN", -4)
    assert_pages_are_slices(make_edge_case_keys_df(spark), {"id": desc}, [1, 40, 86])


def test_range_search_terminates_on_duplicate_keys_and_empty_input(
    spark, small_samples
):
    duplicates_df = spark.range(3_000).select((col("id") % 2).alias("key"))
    assert_pages_are_slices(duplicates_df, {"key": asc}, [22, 30])
    assert find_enclosing_range(duplicates_df.limit(0), {"key": asc}, 1, 10)[1:] == (
        0,
        0,
    )


def test_deep_page_predicate_is_pushed_down_to_scan(spark, tmp_path):
    df = spark.range(0, 200_000, numPartitions=2).withColumn("text", F.hex("id"))
    df.write.option("parquet.block.row.count.limit", 1_000).parquet(
        f"{tmp_path}/vouchers"
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/vouchers")
    key_range = find_enclosing_range(parquet_df, {"id": asc}, 150_001, 150_500)
    with scanned_rows(spark, "vouchers") as scan_counts:
        ids = sorted(row.id for row in parquet_df.filter(key_range.condition).collect())
    assert (
        ids == list(range(key_range.skipped, key_range.skipped + key_range.size))
        and ids[0] <= 150_000 < 150_499 <= ids[-1]
    )
    assert (
        key_range.size <= key_ranges.SAMPLED_KEYS
        and scan_counts["vouchers"] <= key_range.size + 2_000
    )


def test_key_range_and_top_k_pagination_return_same_feed_pages(
    spark, small_folder, request
):
    tables = open_tables(spark, small_folder)
    page = Page(16, 50)
    feeds = [PURCHASE_ORDERS, PAYMENTS, RECEIPTS]

    def collect_digests(feed):
        return collect_sorted_tuples(
            feed.documents(feed.build(tables, page)).select(
                xxhash64("*").alias("digest")
            )
        )

    top_k_digests = run_concurrently(spark, collect_digests, feeds)
    request.getfixturevalue("small_samples")
    assert run_concurrently(spark, collect_digests, feeds) == top_k_digests and {
        len(digests) for digests in top_k_digests
    } == {page.size}
