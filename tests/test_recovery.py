"""Tests that jobs that depend on row order recover from repeated shuffle output loss, simulating executor failures."""

import threading

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.sql_statements import load_statement
from tests.comparison import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
NUM_INJECTED_FAILURES = 3


@pytest.fixture
def vanishing_shuffles(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    host = spark_env.blockManager().blockManagerId().host()

    def remove_shuffle_outputs():
        for _ in range(NUM_INJECTED_FAILURES):
            if not stop_event.wait(0.25):
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "name",
    ["payment_row_pages", "supplier_statement", "sales_line_last_cost", "order_intake"],
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, rough_folder, many_partitions, vanishing_shuffles, name
):
    assert_matches_sql(
        jobs()[name](spark, rough_folder), load_statement(name), rough_folder
    )
