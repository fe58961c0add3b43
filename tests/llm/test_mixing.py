"""Test source mixing: hand-computed targets, exponentially tilted sampling rates and rounding error."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import plan_mix, explode_copies
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
)
from tests.sample_data import read_table

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def group_by_source(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: str(row.source)), lambda row: row.source
        )
    ]


def assert_near_target(source_rows):
    sampled_size = sum(row.copies * (row.size or 0) for row in source_rows)
    assert (
        abs(sampled_size - source_rows[0].target)
        <= max(row.size or 0 for row in source_rows) / 2 + 0.02
    )


def rates_by_bisection(source_rows, base_rate, max_copies):
    def compute_rates(tilt):
        return [
            min(base_rate * math.exp(min(tilt * row.size, 50)), max_copies)
            for row in source_rows
        ]

    low, high = -1.0, 1.0
    for _ in range(80):
        mid = (low + high) / 2
        below_target = (
            math.sumprod(compute_rates(mid), [row.size for row in source_rows])
            < source_rows[0].target
        )
        low, high = (mid, high) if below_target else (low, mid)
    return compute_rates(low)


def test_report_counts_words_in_edge_cases_and_never_samples_empty_texts(
    spark, tmp_path
):
    make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", lit("a")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        row.taken in (0, row.size, 2 * row.size) and (row.size or not row.copies)
        for row in rows
    )
    assert_near_target(rows)


def test_report_allocates_one_and_a_half_times_the_corpus_size(spark, small_folder):
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table(small_folder, "documents")
    }
    rows = queries.source_mix(spark, small_folder).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(
        source_rows[0].target for source_rows in group_by_source(rows)
    ) == pytest.approx(1.5 * sum(sizes.values()))
    for source_rows in group_by_source(rows):
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert_near_target(source_rows)


def test_redistributes_excess_from_capped_sources(spark):
    # A budget of 3,000 is split by weights 3, 1, 2, 3 and 1. "B" and "é" hit their caps first;
    # "b" only hits its cap after their excess is redistributed.
    sizes = {"B": 100, "a": 1_000, "b": 400, "é": 0, None: 500}
    rows = [(i, source, sizes[source] // 10) for i, source in enumerate([*sizes] * 10)]
    plan_rows = queries.plan_default_mix(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    ).collect()
    assert {row.source: row.target for row in plan_rows} == {
        "B": 200,
        "a": 1_000,
        "b": 800,
        "é": 0,
        None: 1_000,
    }


def test_rates_are_tilted_by_size_and_rounded_deterministically(spark, many_partitions):
    rng = random.Random(5)
    sources = ["down", "down", "up", "out", None]
    rows = [(i, rng.choice(sources), int(rng.lognormvariate(4, 1))) for i in range(900)]
    rows += [
        (901, "up", None),
        (902, "up", 0),
        (903, "down", 20_000),
        (None, "up", 7),
        (904, "up", 5),
        (904, "up", 5),
    ]
    sized_df = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    weights = spark.createDataFrame(
        [("down", 1), ("up", 1), (None, 1), ("absent", 9)], "source string, weight int"
    )
    plan_df = plan_mix(sized_df, weights, volume=1.0, max_copies=3)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and not any(
        row.copies for row in plan_rows if row.source == "out" or not row.size
    )
    for source_rows in group_by_source(
        row for row in plan_rows if row.source != "out" and row.size
    ):
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        assert [row.rate for row in source_rows] == pytest.approx(
            rates_by_bisection(source_rows, 1.0, 3), rel=1e-4
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 3
        ]
        assert min(tilts) == pytest.approx(max(tilts), rel=1e-6) and tilts[0] != 0
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 3
            for row in source_rows
        )
        assert_near_target(source_rows)
    assert_extra_columns_preserved(plan_rows)
    assert explode_copies(plan_df).count() == sum(row.copies for row in plan_rows)
    repartitioned_rows = plan_mix(
        sized_df.repartition(3), weights, volume=1.0, max_copies=3
    ).collect()
    assert {row.doc_id: row.copies for row in repartitioned_rows} == {
        row.doc_id: row.copies for row in plan_rows
    }
