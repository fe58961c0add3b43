"""Tests for record linkage, the dropped-row quarantine, and the accuracy of approximate aggregates."""

import json
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.functions.text import WHITE_SPACE
from ledgerloom.reports import estimates, links
from ledgerloom.reports.feed_quality import feed_dropped_rows
from tests.comparison import fetch_statement_rows
from tests.plain_graphs import reference_connected_components
from tests.sample_data import make_tables, read_table, collect_sorted_tuples


def test_settlement_groups(spark, folder):
    rows = [
        row
        for row in read_table(folder, "payment_detail")
        if row["check_date"] and row["void"] != "Y"
    ]
    edges = [
        (row["voucher_no"], (row["check_no"], row["bank_no"], row["company_no"]))
        for row in rows
    ]
    components = reference_connected_components(edges)
    sizes = Counter(components.values())
    checks = defaultdict(set)
    paid = Counter()
    for row, (voucher, check) in zip(rows, edges, strict=True):
        checks[components[voucher]].add(check)
        paid[components[voucher]] += row["amount_paid"] or 0
    expected = [
        (voucher, root, sizes[root], len(checks[root]), paid[root])
        for voucher, root in components.items()
    ]
    assert collect_sorted_tuples(links.settlement_groups(spark, folder)) == sorted(
        expected
    )


def test_supplier_clusters(spark, folder):
    edges = []
    for row in read_table(folder, "vendor_master"):
        vendor, address = row["vendor_id"], row["address"] or {}
        phone = re.sub("[^0-9]", "", address.get("central_phone_number") or "")
        email = (address.get("email_address") or "").strip(WHITE_SPACE).lower()
        edges.append((vendor, ("phone", phone) if phone.strip("0") else vendor))
        edges.append((vendor, ("mailbox", email) if email else vendor))
    components = reference_connected_components(edges)
    sizes = Counter(components.values())
    expected = [(vendor, root, sizes[root]) for vendor, root in components.items()]
    assert collect_sorted_tuples(
        links.supplier_duplicate_clusters(spark, folder)
    ) == sorted(expected)


def test_similar_item_groups(spark, folder):
    components = reference_connected_components(
        pair[:2] for pair in fetch_statement_rows(folder, "similar_items")
    )
    sizes = Counter(components.values())
    assert collect_sorted_tuples(links.similar_item_groups(spark, folder)) == sorted(
        (uid, root, sizes[root]) for uid, root in components.items()
    )


def test_dropped_rows_are_quarantined_in_full_per_failed_rule(spark, tmp_path):
    tables = make_tables(
        spark, receipt_line=[{"receipt_number": 5, "po_number": 404, "qty_received": 2}]
    )
    feed_dropped_rows(spark, tables, output=str(tmp_path))
    quarantined = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/batch-00000001")
    )
    assert [rule for rule, _ in quarantined] == ["receipt_item", "receipt_order"]
    for _, row_json in quarantined:
        assert (
            json.loads(row_json).items()
            >= {"receipt_number": 5, "inv_mast_uid": None, "qty_received": 2}.items()
        )


@pytest.fixture(params=["large_folder", "rough_folder"])
def estimated_folder(request):
    return request.getfixturevalue(request.param)


def test_purchasing_breadth_is_within_five_percent(spark, estimated_folder):
    approx_rows = collect_sorted_tuples(
        estimates.approx_purchasing_breadth(spark, estimated_folder)
    )
    for estimate, exact in zip(
        approx_rows,
        fetch_statement_rows(estimated_folder, "_exact_purchasing_breadth"),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_purchasing_breadth_is_unaffected_by_duplicates_and_row_order(spark):
    tables = make_tables(
        spark, po_hdr=[{"po_no": 1, "company_no": "C1", "order_date": "2024-01-01"}]
    )
    lines_df = spark.range(200_000).selectExpr(
        "1L AS po_no", "'C1' AS company_no", "id AS inv_mast_uid"
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(
            estimates.approx_purchasing_breadth(spark, tables.replace(po_line=df)).drop(
                "line_count"
            )
        )
        for df in (lines_df, lines_df.union(lines_df).repartition(3))
    )
    assert baseline == with_duplicates
    assert baseline[0][2:] == (pytest.approx(200_000, rel=0.05), 0, 1)


def test_days_to_pay_rank_error_is_within_half_a_percent(spark, estimated_folder):
    approx_rows = collect_sorted_tuples(
        estimates.approx_days_to_pay(spark, estimated_folder)
    )
    for estimate, (*group_key, days) in zip(
        approx_rows, fetch_statement_rows(estimated_folder, "_days_to_pay"), strict=True
    ):
        assert estimate[:3] == (*group_key, len(days))
        for value, quantile in zip(estimate[3:], (0.5, 0.9, 0.99), strict=True):
            assert value in days
            assert sum(day < value for day in days) / len(days) <= quantile + 0.005
            assert sum(day <= value for day in days) / len(days) >= quantile - 0.005


def assert_frequent_items(result_df, counts):
    total = counts.total()
    reported = {uid: estimate for uid, estimate, _ in collect_sorted_tuples(result_df)}
    assert {row.total_lines for row in result_df.collect()} == {total}
    assert {uid for uid, count in counts.items() if count * 200 >= total} <= set(
        reported
    )
    assert all(
        counts[uid] * 250 >= total and abs(estimate - counts[uid]) <= total / 1000
        for uid, estimate in reported.items()
    )


def test_frequent_items(spark, estimated_folder):
    counts = Counter(
        row["inv_mast_uid"]
        for row in read_table(estimated_folder, "po_line")
        if row["inv_mast_uid"] is not None
    )
    assert_frequent_items(
        estimates.frequent_purchase_items(spark, estimated_folder), counts
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS inv_mast_uid"
    lines_df = spark.range(400_000).selectExpr(item_expr)
    result_df = estimates.frequent_purchase_items(
        spark, make_tables(spark).replace(po_line=lines_df)
    )
    assert_frequent_items(result_df, Counter(lines_df.toArrow()[0].to_pylist()))
