"""Tests for the query plan properties needed to scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerloom import open_tables
from ledgerloom.feeds.payables_feeds import PAYABLES_FEEDS
from ledgerloom.feeds.purchase_orders import assemble_orders
from ledgerloom.operators import joins
from ledgerloom.operators.ordered import range_partition_and_sort
from ledgerloom.runtime import run_concurrently
from ledgerloom.serving import store
from tests.sample_data import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    make_tables,
    settings,
    get_bound_jobs,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

JOBS = get_bound_jobs()


def get_executed_plan(df) -> str:
    with settings(
        df.sparkSession,
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "999",
        },
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_avoid_cross_joins_unpartitioned_windows_and_python_udfs(
    spark, tiny_folder, monkeypatch
):
    unpartitioned_window = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
    forbidden = re.compile(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{unpartitioned_window}"
    )

    def check_plan(df):
        assert not forbidden.search(df._jdf.queryExecution().executedPlan().toString())
        return df

    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(check_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: get_writer(check_plan(df)))
    )
    run_concurrently(
        spark, lambda job: check_plan(job(spark, tiny_folder)), JOBS.values()
    )
    with pytest.raises(AssertionError):
        check_plan(spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)"))


def test_predicate_pushdown_and_column_pruning(spark, tiny_folder):
    plan = get_executed_plan(JOBS["purchase_order_search"](spark, tiny_folder))
    for predicate in (
        "EqualTo(company_no,C1)",
        "LessThanOrEqual(order_date,",
        "GreaterThanOrEqual(date_last_modified,",
    ):
        assert predicate in plan
    assert "ReadSchema: struct<po_no:bigint,company_no:string,line_no:int>" in plan
    assert "notes:array<struct<note_id:bigint>>" in plan


@pytest.mark.parametrize(
    "name", ["item_lookup", "staged_value_audit", "exported_order_tracking"]
)
def test_unused_staged_line_fields_are_pruned(spark, tiny_folder, name):
    assert "extended_description" not in get_executed_plan(
        JOBS[name](spark, tiny_folder)
    )


def test_payment_aggregation_reuses_join_partitioning(spark, tiny_folder):
    assert (
        get_executed_plan(
            PAYABLES_FEEDS["payments"].build(open_tables(spark, tiny_folder))
        ).count("Exchange ")
        == 2
    )


def count_shuffles_with_column(df, column: str) -> int:
    """Count the shuffle exchanges whose schema includes the column."""

    def count_shuffles(node) -> int:
        is_match = (
            node.nodeName() == "Exchange" and column in node.schema().catalogString()
        )
        return is_match + sum(
            count_shuffles(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan())


@pytest.mark.parametrize(
    ("feed", "column", "shuffles"),
    [("purchase_orders", "mfg_part_no", 1), ("receipts", "unit_cost", 3)],
)
def test_wide_line_rows_avoid_unnecessary_shuffles(
    spark, tiny_folder, feed, column, shuffles
):
    assert (
        count_shuffles_with_column(
            PAYABLES_FEEDS[feed].build(open_tables(spark, tiny_folder)), column
        )
        == shuffles
    )


def test_write_only_feed_is_not_checkpointed(spark, tiny_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    PAYABLES_FEEDS["suppliers"].write(open_tables(spark, tiny_folder), str(tmp_path))
    assert list(tmp_path.glob("batch-00000001/*.json"))


def test_duplicates_get_ids_after_sort_for_deterministic_retries(spark):
    plan = get_executed_plan(
        range_partition_and_sort(
            spark.range(9).select((col("id") % 2).alias("value")),
            ["value"],
            copies=True,
        )
    )
    assert re.search(r"monotonically_increasing_id.*\n.*Sort ", plan)


def test_first_per_key_reduces_rows_before_shuffle(spark):
    assert ", Partial" in get_executed_plan(
        joins.first_per_key(
            spark.range(9).withColumn("key", col("id") % 2), ["key"], ["id"]
        )
    )


def test_group_aggregate_join_splits_skewed_partition(spark):
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    aggregates_df = df.groupBy("key").agg(F.max("id").alias("highest"))
    regrouped_df = (
        joins.join_group_aggregates(df, aggregates_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("highest") - col("id")))
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert len(regrouped_df.collect()) == 20_001
    assert "skew=true" in get_executed_plan(regrouped_df)


@pytest.mark.parametrize(("keys", "broadcast"), [(0, True), (10, True), (100, False)])
def test_keys_are_broadcast_only_below_size_threshold(
    spark, monkeypatch, keys, broadcast
):
    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", 1000)
    children_df = joins.semi_join_parents(
        spark.range(500), joins.broadcast_if_small(spark.range(keys)), ["id"]
    )
    assert (
        children_df.count(),
        "BroadcastHashJoin" in get_executed_plan(children_df),
    ) == (keys, broadcast)


def get_broadcast_row_counts(node) -> list[int]:
    """Return the row count of each broadcast exchange in a plan that has finished executing."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_broadcast_row_counts(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_broadcast_row_counts(node.plan())
    node_counts = (
        [node.metrics().apply("numOutputRows").value()]
        if node_type == "BroadcastExchangeExec"
        else []
    )
    children = [
        nodes.apply(index)
        for nodes in (node.children(), node.subqueries())
        for index in range(nodes.size())
    ]
    return node_counts + [
        count for child in children for count in get_broadcast_row_counts(child)
    ]


@pytest.mark.parametrize("feed", ["purchase_orders", "payments"])
def test_page_query_does_not_broadcast_full_item_or_payment_tables(
    spark, small_folder, tmp_path, monkeypatch, feed
):
    dataframe_cls = type(spark.range(0))
    executions = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: executions.append(df._jdf.queryExecution()) or checkpoint(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        page_df = JOBS["payables_feed_page"](
            spark, small_folder, feeds=[feed], requests=[(2, 3)], output=str(tmp_path)
        )
    max_broadcast_rows = max(
        (
            count
            for execution in executions
            for count in get_broadcast_row_counts(execution.executedPlan())
        ),
        default=0,
    )
    assert len(page_df.first().document_ids) == 3
    assert (
        max_broadcast_rows <= open_tables(spark, small_folder).setup("contact").count()
    )


@pytest.mark.parametrize(("locations", "broadcast"), [(1, True), (40, False)])
def test_items_with_large_location_arrays_are_not_broadcast_despite_compression(
    spark, tmp_path, monkeypatch, locations, broadcast
):
    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", 100_000)
    item_locations = [
        {"location_id": location_id, "gl_account_no": f"A{location_id}"}
        for location_id in range(1, locations + 1)
    ]
    orders = [{"po_no": po_no, "company_no": "C1"} for po_no in range(60)]
    tables = make_tables(
        spark,
        inv_mast=[
            {"inv_mast_uid": uid, "locations": item_locations} for uid in range(300)
        ],
        po_hdr=[order | {"location_id": locations} for order in orders],
        po_line=[
            order | {"line_no": n, "inv_mast_uid": uid}
            for order in orders
            for n, uid in enumerate([7, 404])
        ],
    )
    tables["inv_mast"].coalesce(1).write.parquet(f"{tmp_path}/items")
    tables = tables.replace(inv_mast=spark.read.parquet(f"{tmp_path}/items"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        accounts_df = assemble_orders(tables, tables["po_hdr"]).select("lines.account")
        assert [row.account for row in accounts_df.collect()] == [
            [f"A{locations}", None]
        ] * 60
    assert (
        max(
            get_broadcast_row_counts(accounts_df._jdf.queryExecution().executedPlan()),
            default=0,
        )
        >= 300
    ) == broadcast
    assert ("_salt" in get_executed_plan(accounts_df)) != broadcast


def test_stores_with_line_items_use_more_tasks_than_shuffle_partitions(
    spark, small_folder, monkeypatch, small_document_tasks
):
    original_write = store._write_folders
    task_counts = []

    def spy_write_folders(df, target, by, *layout):
        if by == "part":
            task_counts.append(df.rdd.getNumPartitions())
        original_write(df, target, by, *layout)

    monkeypatch.setattr(store, "_write_folders", spy_write_folders)
    names = ["vouchers", "payments", "receipts", "sales_orders"]
    JOBS["document_store_build"](spark, small_folder, collections=names)
    assert len(task_counts) == len(names) and min(task_counts) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
