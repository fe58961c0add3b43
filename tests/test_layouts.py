"""Tests that data laid out by time or by key returns the same results while scanning only a fraction of its files."""

import pytest
from ledgerloom.feeds.purchase_orders import lookup_order_documents, lookup_orders
from ledgerloom.operators import pruning
from tests.sample_data import get_bound_jobs, collect_sorted_tuples

JOBS = get_bound_jobs()
PARTITION_GLOBS_BEFORE_JULY_2024 = (
    "changed_month=2019*",
    "changed_month=202[0-3]*",
    "changed_month=20240[1-6]",
)


@pytest.mark.parametrize("longest_list", [0, 100])
def test_key_filter_selects_same_rows_with_in_list_and_join(
    spark, monkeypatch, longest_list
):
    monkeypatch.setattr(pruning, "LONGEST_KEY_LIST", longest_list)
    for key_type, matching_keys, non_matching_keys in [
        ("string", ["", "it's", "a\\b", "${x}", "é\0"], ["its", "É", None]),
        ("bigint", [-(2**63), -1, 2**63 - 1], [0, 1, None]),
        ("bigint", [], [0, None]),
    ]:
        df, keys_df = (
            spark.createDataFrame(zip(values), f"key {key_type}")
            for values in (matching_keys + non_matching_keys, matching_keys + [None])
        )
        assert collect_sorted_tuples(
            pruning.KeyFilter(keys_df).apply(df, "key")
        ) == sorted(zip(matching_keys))
