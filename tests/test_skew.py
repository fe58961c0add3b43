"""Heavy keys are found by their row counts and spread over tasks, with Spark's own thresholds for skew untouched."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from ledgerloom import open_tables
from ledgerloom.feeds import purchase_orders, receipts, sales_orders
from ledgerloom.models import expense_accounts
from ledgerloom.operators import graphs, similarity
from ledgerloom.operators.joins import join_group_aggregates
from ledgerloom.operators.skew import find_skewed_keys, salted_group_facts, salted_join
from ledgerloom.orders import audits
from ledgerloom.reports import key_skew, links, payables, voucher_controls
from ledgerloom.runtime import pin, run_concurrently
from ledgerloom.sql_statements import load_statement
from tests.comparison import assert_matches_sql
from tests.sample_data import (
    MANY_PARTITIONS_CONF,
    make_tables,
    settings,
    collect_sorted_tuples,
)
from tests.sample_orders import make_staged_set

NUM_TASKS = 16


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(
        spark, MANY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": str(NUM_TASKS)}
    ):
        yield


def largest_share(rows):
    sizes = [
        count for _, count in pin(rows).groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """A third of the rows have the key 7, a sixth have none, and the others have a key of their own."""
    number = col("id")
    return spark.range(6_000).withColumn(
        "key", when(number % 3 == 0, 7).when(number % 6 != 1, number)
    )


def test_only_keys_beyond_a_fair_share_are_heavy(spark):
    assert collect_sorted_tuples(
        find_skewed_keys(make_skewed_df(spark), ["key"], 12)
    ) == [(None, 1_000, 6_000, 8), (7, 2_000, 6_000, 16)]
    assert collect_sorted_tuples(
        find_skewed_keys(make_skewed_df(spark), ["key"], 6).select("key")
    ) == [(7,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_salted_join_equals_the_plain_one_and_overloads_no_task(spark, how):
    rows = make_skewed_df(spark)
    other = (
        spark.range(4_000)
        .union(spark.range(7, 9))
        .selectExpr("nullif(id, 0) AS key", "-id AS fact")
    )
    plain = rows.join(other, "key", how)
    salted = salted_join(rows, other, ["key"], ["id"], how)
    assert salted.columns == plain.columns and collect_sorted_tuples(
        salted
    ) == collect_sorted_tuples(plain)
    assert largest_share(plain) > 1 / 3 and largest_share(salted) < 1 / 6


def test_salted_group_facts_reach_the_null_group_too(spark):
    rows = make_skewed_df(spark)
    facts = rows.groupBy("key").count()
    plain = join_group_aggregates(rows, facts, ["key"])
    salted = salted_group_facts(rows, facts, ["key"], ["id"])
    assert salted.columns == plain.columns and collect_sorted_tuples(
        salted
    ) == collect_sorted_tuples(plain)
    assert largest_share(plain) > 1 / 3 and largest_share(salted) < 1 / 6


def inject_skew(path, **values):
    """Give every third row of a stored table the same values."""
    table = pq.read_table(path)
    for name, value in values.items():
        column = pc.if_else(
            np.arange(len(table)) % 3 == 0,
            pa.scalar(value, table[name].type),
            table[name],
        )
        table = table.set_column(table.column_names.index(name), name, column)
    pq.write_table(table, path)


def test_the_reports_spread_an_invoice_or_check_with_a_third_of_the_rows(
    spark, small_folder, tmp_path, monkeypatch
):
    folder = shutil.copytree(
        small_folder, f"{tmp_path}/tables", copy_function=shutil.copyfile
    )
    joined = []
    invoice = {
        "invoice_no": "A-1",
        "voucher_ref_inv_no": "A-1",
        "invoice_amount": 5,
        "currency_id": 1,
    }
    vendor = open_tables(spark, small_folder)["vendor_master"].first()
    inject_skew(
        f"{folder}/apinv_hdr.parquet",
        vendor_id=vendor.vendor_id,
        company_no=vendor.company_id,
        **invoice,
    )
    inject_skew(
        f"{folder}/payment_detail.parquet", check_no="1", bank_no=1, company_no="C1"
    )

    def watched(rows, facts, keys, spread_by, how="inner"):
        joined.append(salted_group_facts(rows, facts, keys, spread_by, "left"))
        return salted_group_facts(rows, facts, keys, spread_by, how)

    for module in (graphs, links, payables, voucher_controls):
        monkeypatch.setattr(module, "salted_group_facts", watched)
    jobs = [
        links.settlement_groups,
        links.voucher_reference_chains,
        payables.payables_aging,
    ]
    jobs += [payables.cash_discount_capture, voucher_controls.duplicate_invoices]
    jobs += [voucher_controls.invoice_amount_outliers]
    run_concurrently(
        spark,
        lambda job: assert_matches_sql(
            job(spark, folder), load_statement(job.__name__), folder
        ),
        jobs,
    )
    assert (
        len(joined) == 8 and max(run_concurrently(spark, largest_share, joined)) < 1 / 4
    )


def spy_on_join(monkeypatch, module, join):
    """The results of a module's calls to a join, as they are made."""
    joined = []
    monkeypatch.setattr(
        module,
        join.__name__,
        lambda *arguments: joined.append(join(*arguments)) or joined[-1],
    )
    return joined


def test_the_precheck_spreads_an_item_with_a_third_of_the_lines(spark, monkeypatch):
    sets = [
        make_staged_set(
            str(n), order_lines=[{"line_no": 1, "item_id": f"I{n % 3 and n}"}]
        )
        for n in range(600)
    ]
    items = [
        {"inv_mast_uid": n, "item_id": f"I{n}", "inactive": "N" if n else "Y"}
        for n in range(600)
    ]
    joined = spy_on_join(monkeypatch, audits, salted_group_facts)
    audits.staged_order_precheck(
        spark, make_tables(spark, staged_orders=sets, inv_mast=items)
    )
    assert collect_sorted_tuples(joined[0].groupBy("in_use").count()) == [
        (False, 200),
        (True, 400),
    ]
    assert largest_share(joined[0]) < 1 / 6


def test_a_word_in_every_description_is_ranked_in_several_tasks(spark, monkeypatch):
    sets = spark.range(2_000).selectExpr("id", "array('bolt', string(id)) AS words")
    joined = spy_on_join(monkeypatch, similarity, salted_group_facts)
    assert (
        similarity._sort_words_by_frequency(sets)
        .filter("words = array(string(id), 'bolt')")
        .count()
        == 2_000
    )
    assert largest_share(joined[0]) < 1 / 6


def test_a_large_component_is_lifted_in_several_tasks(spark, monkeypatch):
    star = spark.range(2, 3_000).selectExpr("id AS node", "1L AS parent")
    edges = star.union(spark.createDataFrame([(2_999, 0)], star.schema)).repartition(
        NUM_TASKS
    )
    joined = spy_on_join(monkeypatch, graphs, salted_join)
    assert collect_sorted_tuples(
        graphs.connected_components(edges).groupBy("parent").count()
    ) == [(0, 2_999)]
    assert joined and all(largest_share(rows) < 1 / 4 for rows in joined)


def test_suggested_accounts_are_the_same_with_and_without_salts(
    spark, tiny_folder, monkeypatch
):
    def unsalted(rows, facts, keys, spread_by, how="inner"):
        return join_group_aggregates(rows, facts, keys, how)

    joined = spy_on_join(monkeypatch, expense_accounts, salted_group_facts)
    salted = collect_sorted_tuples(
        expense_accounts.expense_account_model(spark, tiny_folder)
    )
    assert any(
        "_salt" in rows._jdf.queryExecution().analyzed().toString() for rows in joined
    )
    monkeypatch.setattr(expense_accounts, "salted_group_facts", unsalted)
    assert (
        collect_sorted_tuples(
            expense_accounts.expense_account_model(spark, tiny_folder)
        )
        == salted
    )


def test_without_a_heavy_key_the_join_is_left_alone(spark):
    joined = salted_join(spark.range(1_000), spark.range(500), ["id"], ["id"])
    assert "_salt" not in joined._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    ("module", "feed", "joins"),
    [
        (receipts, receipts.RECEIPTS, 2),
        (sales_orders, sales_orders.SALES_ORDERS, 1),
        (purchase_orders, purchase_orders.PURCHASE_ORDERS, 1),
    ],
)
def test_the_feeds_spread_an_item_or_order_with_a_third_of_the_lines(
    spark, rough_folder, monkeypatch, module, feed, joins
):
    tables = open_tables(spark, rough_folder)
    joined = []
    hot_order = when(
        col("receipt_number") % 3 == 0, tables["po_hdr"].first().po_no
    ).otherwise(col("po_number"))
    tables = tables.replace(
        receipt_line=tables["receipt_line"].withColumn("po_number", hot_order)
    )

    def watched(*arguments, **options):
        joined.append(salted_join(*arguments, **options))
        return joined[-1]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        unsalted = collect_sorted_tuples(
            feed.documents(feed.build(tables)).select(xxhash64("*").alias("digest"))
        )
    monkeypatch.setattr(module, "salted_join", watched)
    assert (
        collect_sorted_tuples(
            feed.documents(feed.build(tables)).select(xxhash64("*").alias("digest"))
        )
        == unsalted
    )
    assert len(joined) == joins and all(largest_share(rows) < 1 / 6 for rows in joined)


def test_a_receipt_with_a_third_of_the_lines_is_matched_in_all_tasks(
    spark, small_folder
):
    tables = open_tables(spark, small_folder)
    hot = col("receipt_number") % 3 == 0
    own_line = (col("receipt_number") % 10_000 * 1_000 + col("po_line_number")).cast(
        "int"
    )
    lines = tables["receipt_line"].withColumns(
        {
            "receipt_number": when(hot, 3).otherwise(col("receipt_number")),
            "po_line_number": when(hot, own_line).otherwise(col("po_line_number")),
        }
    )
    assert largest_share(receipts.match_invoices(lines, tables)) < 2 / NUM_TASKS


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_an_account_is_the_same_whether_or_not_the_items_are_broadcast(
    spark, broadcast_threshold
):
    def item(uid, *accounts):
        return {
            "inv_mast_uid": uid,
            "locations": [
                {"location_id": at, "gl_account_no": no} for at, no in accounts
            ],
        }

    key = {"po_no": 1, "company_no": "C1"}
    tables = make_tables(
        spark,
        po_hdr=[key | {"location_id": 5, "order_date": "2024-01-01"}],
        po_line=[
            key | {"line_no": line, "inv_mast_uid": uid}
            for line, uid in enumerate([1, 1, 2, 3, 404, None])
        ],
        inv_mast=[
            item(1, (4, "other"), (5, "first"), (5, "second")),
            item(2, (5, None), (5, "late")),
            item(3),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        lines = purchase_orders.purchase_order_lines(spark, tables).select(
            "external_system_id", "gl_account_no"
        )
        assert [account for _, account in collect_sorted_tuples(lines)] == [
            "first",
            "first",
            None,
            None,
            None,
            None,
        ]


def test_the_counts_of_different_join_keys_share_no_task(spark, tiny_folder):
    report = key_skew.heavy_join_keys(spark, tiny_folder)
    assert "Aggregate" not in report._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(report, load_statement("heavy_join_keys"), tiny_folder)
