"""Test approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm import neighbours, queries
from ledgerloom.llm.neighbours import build_index, calibrate, find_neighbours, search
from ledgerloom.parameters import ParameterError
from tests.sample_data import read_table


def cosine_similarity(left, right):
    return math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)


def brute_force_neighbours(vectors, query_id, top_k):
    candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
    return sorted(
        candidate_ids,
        key=lambda vec_id: (
            -cosine_similarity(vectors[query_id], vectors[vec_id]),
            vec_id,
        ),
    )[:top_k]


def collect_neighbours(df):
    results = {}
    for row in sorted(df.collect()):
        results.setdefault(row.query_id, []).append(row)
    return results


def compute_recall(results, vectors):
    ground_truth = {
        query_id: brute_force_neighbours(vectors, query_id, 5) for query_id in results
    }
    return np.mean(
        [
            row.vec_id in ground_truth[row.query_id]
            for rows in results.values()
            for row in rows
        ]
    )


def make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    )
    return vectors_df.withColumns(
        {name: lit(name) for name in ("leaf", "shard", "score", "query_id", "length")}
    )


def test_report_meets_recall_target_with_exact_scores(spark, large_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table(large_folder, "embeddings")
    }
    results = collect_neighbours(queries.nearest_neighbours(spark, large_folder))
    assert sorted(results) == sorted(vec_id for vec_id in vectors if vec_id % 50 == 0)
    for query_id, rows in results.items():
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5] and rows == sorted(
            rows, key=lambda row: -row.score
        )
        exact_scores = [
            cosine_similarity(vectors[query_id], vectors[row.vec_id]) for row in rows
        ]
        assert [row.score for row in rows] == pytest.approx(exact_scores, abs=1e-14)
    assert compute_recall(results, vectors) >= 0.9


def test_clustered_vectors_need_few_probes_and_oversized_leaf_is_fully_searched(
    spark, many_partitions
):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3_000)] + 0.2 * rng.normal(
        size=(3_000, 16)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, sample_rows=1_000, branching=4, leaf_rows=40)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    calibration = calibrate(index, queries_df, 5, sample_queries=100)
    assert index.leaf_bounds[-1] == len(vectors) and calibration.recall >= 0.95
    assert calibration.visits < np.count_nonzero(np.diff(index.leaf_bounds)) / 5
    results = collect_neighbours(
        search(
            index, queries_df, 5, calibration.visits, shard_rows=200, block_queries=60
        )
    )
    assert len(results) == 150 and compute_recall(results, vectors) >= 0.9
    assert [row.vec_id for row in results[60]] == [0, 3, 6, 9, 12]


def test_leaf_size_is_bounded_when_table_is_much_larger_than_sample(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(12_000, 4)).tolist())
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, sample_rows=100, branching=4, leaf_rows=20)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    assert (
        index.leaf_bounds[-1] == len(vectors) and np.diff(index.leaf_bounds).max() <= 80
    )
    num_probes = calibrate(index, queries_df, 5).visits
    assert (
        num_probes < 20
        and compute_recall(
            collect_neighbours(search(index, queries_df, 5, num_probes)), vectors
        )
        >= 0.9
    )

    capped_index = build_index(
        vectors_df, sample_rows=100, branching=4, leaf_rows=20, tree_bytes=20_000
    )
    assert (
        capped_index.leaf_bounds[-1] == len(vectors)
        and sum(array.nbytes for array in capped_index.tree) <= 20_000
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1e-200]),
        (2, [0.0, 1e200]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]], 4
    )
    vectors_df = make_vectors_df(spark, [*rows, (None, [1.0, 0.0])])
    results = collect_neighbours(search(build_index(vectors_df), vectors_df, 5, 1))
    assert sorted(results) == [0, 1, 2, 3]
    assert [tuple(row) for row in results[0]] == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -1.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_df = make_vectors_df(
        spark,
        enumerate(
            [[1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 1.0, 1.0]]
        ),
    )
    results = collect_neighbours(find_neighbours(vectors_df, vectors_df, 5))
    assert [[row.vec_id for row in rows] for rows in results.values()] == [
        [1, 2],
        [0, 2],
        [1, 0],
        [4],
        [3],
    ]
    with pytest.raises(ParameterError):
        build_index(vectors_df)


def test_index_is_not_replicated_per_query_block(spark, monkeypatch):
    rng = np.random.default_rng(4)
    search_shard = neighbours._search_shard
    shard_row_count = spark.sparkContext.accumulator(0)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=3_000)] + 0.1 * rng.normal(
        size=(3_000, 16)
    )
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))

    def spy_search_shard(shard_queries, shard, top_k):
        shard_row_count.add(len(shard))
        return search_shard(shard_queries, shard, top_k)

    monkeypatch.setattr(neighbours, "_search_shard", spy_search_shard)
    result_df = search(
        build_index(vectors_df, leaf_rows=60),
        vectors_df.filter("vec_id % 3 = 0"),
        5,
        1,
        shard_rows=60,
        block_queries=50,
    )
    assert len(result_df.collect()) == 5_000 and 0 < shard_row_count.value < 2 * len(
        points
    )
