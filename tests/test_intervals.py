"""Tests for interval set operations, using Python sets as the reference."""

import random

from pyspark.sql.functions import col, format_string, lit

from ledgerloom.operators.intervals import (
    BUCKET_SIZE,
    IntervalKey,
    semi_join_intervals,
    merge_intervals,
    anti_join_intervals,
    parse_interval_key,
    to_intervals,
)
from tests.sample_data import collect_sorted_tuples


def test_merged_intervals_match_set_union(spark, many_partitions):
    rng = random.Random(1)
    key = IntervalKey(col("scope"), col("number"))
    numbers = [
        *range(-BUCKET_SIZE - 40, -BUCKET_SIZE + 40),
        *range(-40, 40),
        *range(-(2**63), 9 - 2**63),
        *range(2**63 - 9, 2**63),
    ]
    all_keys = [(scope, number) for scope in ("", "b") for number in numbers]
    samples = [rng.choices(all_keys, k=150) for _ in range(3)]
    df1, df2, df3, all_keys_df = (
        spark.createDataFrame(rows, "scope string, number long")
        for rows in [*samples, all_keys]
    )
    merged_df = merge_intervals(
        to_intervals(df1, key)
        .union(to_intervals(df2, key))
        .union(to_intervals(df3, key))
    )
    members = set().union(*samples)
    assert collect_sorted_tuples(
        semi_join_intervals(all_keys_df, key, merged_df)
    ) == sorted(members)
    assert collect_sorted_tuples(
        anti_join_intervals(all_keys_df, key, merged_df)
    ) == sorted(set(all_keys) - members)
    assert merged_df.count() == sum(
        number % BUCKET_SIZE == 0 or (scope, number - 1) not in members
        for scope, number in members
    )


def test_contiguous_range_produces_one_interval_per_bucket(spark):
    assert (
        to_intervals(
            spark.range(100 * BUCKET_SIZE), IntervalKey(lit(""), col("id"))
        ).count()
        == 100
    )


def test_distinct_names_have_unique_keys_and_sequential_names_form_intervals(spark):
    edge_case_names = [
        "",
        "0",
        "00",
        "7",
        "007",
        " 7",
        "7 ",
        "7\n",
        "-7",
        "1.7",
        "7.1",
        "M",
        "M0",
        "9" * 30,
        "8" + "9" * 29,
        "٧",
    ]
    names_df = spark.createDataFrame(
        [(name,) for name in edge_case_names], "name string"
    )
    assert names_df.select(
        *parse_interval_key("name")
    ).dropna().distinct().count() == len(edge_case_names)
    sequential_names_df = spark.range(5, 900).select(
        format_string("order-%04d.json", "id").alias("name")
    )
    assert collect_sorted_tuples(
        to_intervals(sequential_names_df, parse_interval_key("name"))
    ) == [("order-0000.json", 5, 899)]
