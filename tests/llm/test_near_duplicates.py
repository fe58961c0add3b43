"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerloom.llm import near_duplicates
from ledgerloom.llm.components import find_connected_components
from ledgerloom.llm.contested_shingles import find_cross_component_candidates
from ledgerloom.llm.minhash import MinHash
from ledgerloom.llm.near_duplicates import (
    LEAST_WEIGHT,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ledgerloom.llm.scratch import scratch_tables
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_words,
)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_duplicate_groups(rows, threshold_percent):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    labels = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def make_adversarial_corpus(rng):
    """Build near-threshold variants, a chain of overlapping texts, and similar pairs among texts sharing a passage."""

    def mutate(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            random_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    original = random_words(rng, 120)
    passage = random_words(rng, 80)
    chain = random_words(rng, 400)
    texts = [mutate(original, rng.randrange(4)) for _ in range(120)] + [
        chain[i : i + 100] for i in range(0, 300, 6)
    ]
    for _ in range(60):
        text = passage + random_words(rng, rng.randrange(5, 40))
        texts += [text, mutate(text, 1)][: rng.randrange(1, 3)]
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(("percent", "members_per_slice"), [(85, 256), (80, 4)])
def test_groups_match_brute_force_regardless_of_slice_size(
    spark, percent, members_per_slice
):
    rows = make_adversarial_corpus(random.Random(percent))
    groups = near_duplicate_groups(
        make_documents_df(spark, rows),
        percent,
        slice_weight=members_per_slice * LEAST_WEIGHT,
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_duplicate_groups(
        rows, percent
    )


def test_finds_pairs_that_only_collide_under_a_dissimilar_hub(spark):
    # The documents in a pair share only the passage. The document with the lowest ID contains it too,
    # but is not a near-duplicate of either.
    rng = random.Random(6)
    rows = []
    for group_id in range(12):
        passage = random_words(rng, 44)
        rows += [
            (3 * group_id + i, " ".join(passage + random_words(rng, extra)))
            for i, extra in enumerate([6, 5, 5])
        ]
    groups = near_duplicate_groups(
        make_documents_df(spark, rows), 80, hashes=12, slice_weight=1
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_duplicate_groups(
        rows, 80
    )


def test_handles_edge_case_rows_and_exact_threshold(spark, many_partitions):
    words = [f"t{i}" for i in range(24)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:21]).upper()),
        (3, " ".join(words[4:])),
        (4, "one"),
        (5, None),
    ]
    rows += [(6, f"{LONG_TEXT} more"), (7, "the same row"), *EDGE_CASE_ROWS]
    documents = make_documents_df(spark, rows)
    actual = [tuple(row) for row in near_duplicate_groups(documents, 85).collect()]
    actual.remove((None, 1, None, True))
    assert sorted(actual) == brute_force_duplicate_groups(
        [row for row in rows if row[0]], 85
    )
    deduplicated = drop_near_duplicates(documents, percent=85).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        1,
        3,
        4,
        5,
        6,
        7,
        9001,
        9002,
        9003,
        9005,
        9006,
    ]
    assert_extra_columns_preserved(deduplicated)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "one text", {"seen": 2}), (1, "one text", {"seen": 1})]
    rows += [(2, "another", {"seen": 1}), (2, "another", {"seen": 2})]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, notes map<string, int>"
    ).coalesce(1)
    assert [row.notes for row in drop_near_duplicates(documents).collect()] == [
        {"seen": 1}
    ] * 2


def test_only_cross_component_shingles_make_a_text_a_candidate(spark):
    rows = [
        (1, 1, "a b c d x"),
        (2, 2, "a b y z"),
        (3, 2, "c d y z"),
        (4, 1, "a b c x w"),
        (5, 5, "z"),
    ]
    texts = spark.createDataFrame(rows, "node bigint, component bigint, text string")
    with scratch_tables(spark) as save:
        candidates = find_cross_component_candidates(
            texts, MinHash(80, 1, 160), save
        ).collect()
    assert sorted(candidates) == [(1, 1, True), (5, 5, False)]


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    template = random_words(random.Random(1), 200)
    assignment_counts = []
    link_blocks = near_duplicates._link_blocks

    def fill_template(variant, slots):
        return " ".join(
            f"own{variant}" if position in slots else word
            for position, word in enumerate(template)
        )

    rows = [
        (doc_id, fill_template(doc_id, range(20, 200, 40))) for doc_id in range(300)
    ]
    rows += [
        (300, fill_template(300, range(20, 200, 40)) + " more"),
        (301, fill_template(300, range(20, 200, 40))),
    ]

    def spy_link_blocks(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return link_blocks(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_blocks", spy_link_blocks)
    groups = near_duplicate_groups(
        make_documents_df(spark, rows), 85, slice_weight=10 * LEAST_WEIGHT
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_duplicate_groups(
        rows, 85
    )
    assert assignment_counts[0] > 0 and assignment_counts[1] == 0


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(80, 1, 640)
    words = [f"w{i}" for i in range(3_000)]
    left, right = minhash.signatures(
        minhash.shingle_sets(pa.array([" ".join(words[:2_000]), " ".join(words[500:])]))
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.06)


def test_connected_components_of_long_path_hub_and_random_edges(spark):
    rng = random.Random(7)
    path = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(999, node) for node in range(600, 900)] * 2,
    ]
    edges += [(rng.randrange(500), rng.randrange(500)) for _ in range(300)]
    edges = [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as save:
        components = find_connected_components(
            spark.createDataFrame(edges, "node bigint, parent bigint"), save
        ).collect()
    assert sorted(map(tuple, components)) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )
