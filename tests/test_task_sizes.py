"""Tests that partition sizes for document assembly stay bounded as the input tables grow."""

from pyspark.sql.functions import spark_partition_id

from ledgerloom import open_tables
from ledgerloom.feeds.purchase_orders import PURCHASE_ORDERS, purchase_order_feed
from ledgerloom.task_sizes import COMPRESSED_TASK_BYTES, scale_document_partitions
from tests.sample_data import make_tables, settings


def test_partition_size_stays_bounded_with_10x_orders(
    spark, tiny_folder, small_folder, small_document_tasks
):
    baseline_sizes, scaled_sizes = (
        [
            count
            for _, count in purchase_order_feed(spark, folder)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        for folder in (tiny_folder, small_folder)
    )
    assert sum(scaled_sizes) > 9 * sum(baseline_sizes) and max(scaled_sizes) < 3 * max(
        baseline_sizes
    )


def test_order_lines_are_aggregated_after_shuffle_even_with_small_header_table(
    spark, tiny_folder
):
    plan = (
        PURCHASE_ORDERS.build(open_tables(spark, tiny_folder))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Exchange hashpartitioning(po_no" in plan.partition("partial_collect_list")[2]
    )


def test_scaling_keeps_smaller_session_partition_sizes_and_restores_config(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    config_keys = [
        max_bytes_key,
        advisory_size_key,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ]
    with settings(
        spark,
        {
            max_bytes_key: "1k",
            advisory_size_key: "1g",
            "spark.sql.shuffle.partitions": "77",
        },
    ):
        with scale_document_partitions(make_tables(spark)["po_line"]):
            assert [int(spark.conf.get(key)) for key in config_keys] == [
                1024,
                COMPRESSED_TASK_BYTES,
                77,
            ]
        assert [spark.conf.get(key, None) for key in config_keys] == ["1k", "1g", None]
