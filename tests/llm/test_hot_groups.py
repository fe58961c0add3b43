"""Test skew handling: a text shared by a third of the rows is processed once and its rows are split across tasks."""

import pytest
from pyspark.sql.functions import col, format_string, when

from ledgerloom.llm.secret_scan import LEDGER_SCHEMA, scan_secrets
from ledgerloom.llm.token_counts import CACHE_SCHEMA, count_tokens, get_tokenizer_path
from ledgerloom.operators import joins
from ledgerloom.sinks.batches import BatchLog
from tests.llm.corpora import get_executed_plan
from tests.sample_data import AGGRESSIVE_SKEW_JOIN_CONF, settings

NUM_ROWS = 6_000
NUM_DISTINCT_TEXTS = 4_001


@pytest.fixture
def documents(spark, many_partitions):
    # The passwords are fake.
    suffix = when(col("id") % 3 > 0, col("id")).otherwise(0)
    text = format_string("password=sesame%04d", suffix)
    return spark.range(NUM_ROWS, numPartitions=8).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def collect_and_assert_skew_join(df):
    with settings(df.sparkSession, AGGRESSIVE_SKEW_JOIN_CONF):
        rows = df.collect()
    assert "skew=true" in get_executed_plan(df)
    return rows


def test_token_counts_use_skew_join_for_duplicate_texts(spark, documents, tmp_path):
    rows = collect_and_assert_skew_join(
        count_tokens(
            documents, get_tokenizer_path("piece_bpe_32k.model"), str(tmp_path)
        )
    )
    assert [row.n_bytes for row in rows] == [19] * NUM_ROWS
    assert (
        BatchLog(spark, str(tmp_path)).read(CACHE_SCHEMA).count() == NUM_DISTINCT_TEXTS
    )


def test_secret_scan_uses_skew_join_when_findings_exceed_broadcast_threshold(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "LARGEST_BROADCAST_BYTES", 1_000)
    rows = collect_and_assert_skew_join(scan_secrets(documents, str(tmp_path)))
    assert [row.secrets for row in rows] == [[(0, 19, "assign")]] * NUM_ROWS
    assert (
        BatchLog(spark, str(tmp_path)).read(LEDGER_SCHEMA).count() == NUM_DISTINCT_TEXTS
    )
