"""Test that multi-stage reports return the same results when shuffle output is lost, as on executor failure."""

import threading

import pytest

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.runtime import run_concurrently
from tests.sample_data import collect_sorted_tuples

REPORTS = [
    corpus_pipeline.run,
    queries.source_mix,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.token_alignment,
    queries.highest_inner_products,
    queries.benchmark_search,
]
# Inject at most three failures, because Spark aborts a stage after four consecutive failed attempts.
FAILURE_DELAYS_SECONDS = (2, 3, 5)


def up_to_rounding(row):
    return tuple(
        pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
        for value in row
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny_folder):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def run_reports():
        return run_concurrently(
            spark,
            lambda report: collect_sorted_tuples(report(spark, tiny_folder)),
            REPORTS,
        )

    def drop_shuffle_outputs():
        for delay in FAILURE_DELAYS_SECONDS:
            if not finished.wait(delay):
                spark_env.mapOutputTracker().removeOutputsOnHost(
                    spark_env.blockManager().blockManagerId().host()
                )

    baseline = run_reports()
    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        assert run_reports() == [list(map(up_to_rounding, rows)) for rows in baseline]
    finally:
        finished.set()
        thread.join()
