"""Test FP-tree search against brute-force BM25 scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.fp_tree import (
    MAX_FAN_OUT,
    TermVectors,
    TopKDocuments,
    build_tree,
    search_tree,
)
from ledgerloom.llm.lexical_search import Bm25, rank_documents
from ledgerloom.llm.words import sizes_to_offsets
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df

ITEMS_SCHEMA = "item_id string, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(rows, items, top_k, k1, b):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    for item_id in dict(items):
        query_tf = sum(
            (count_terms(text) for query_id, text in set(items) if query_id == item_id),
            Counter(),
        )
        scores = []
        for doc_id, tf in docs:
            norm = 100 - b + b * tf.total() * len(docs) // total_terms
            score = sum(
                query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in query_tf.keys() & tf
            )
            scores += [(-score, doc_id)] * (score > 0 and doc_id is not None)
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scores)[:top_k], 1)
        )


def random_skewed_text(rng, num_words):
    return ", ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(num_words))


def build_tree_from_paths(paths):
    terms = np.concatenate(paths)
    vectors = TermVectors(
        sizes_to_offsets([len(path) for path in paths]), terms, np.ones_like(terms)
    )
    return build_tree(vectors, np.full(len(paths), 100), np.arange(len(paths)))


@pytest.mark.parametrize(
    ("scoring", "sizes"),
    [
        (Bm25(), {}),
        (Bm25(12, 100), {"block_bytes": 40_000, "tree_terms": 900}),
        (Bm25(0, 0), {}),
    ],
)
def test_top_k_documents_match_brute_force(spark, scoring, sizes):
    rng = random.Random(13)
    duplicate_text = random_skewed_text(rng, 30)
    rows = [
        (
            i,
            (
                duplicate_text
                if i % 3 == 0
                else random_skewed_text(rng, rng.randrange(60))
            ),
        )
        for i in range(-50, 1_200)
    ]
    rng.shuffle(rows)
    rows += EDGE_CASE_ROWS
    items = [(f"q{i}", random_skewed_text(rng, 1 + i % 12)) for i in range(40)]
    items += [
        items[0],
        ("q1", "w2 w2"),
        ("copy", duplicate_text),
        ("long", LONG_TEXT[:60_000]),
        (None, "same ROW été"),
    ]
    items += [("null", None), ("empty", ""), ("unknown", "nowhere")]
    documents = make_documents_df(spark, rows).withColumns(
        {name: lit(1) for name in ("length", "terms", "score")}
    )
    ranked_df = rank_documents(
        documents.coalesce(3),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        7,
        scoring,
        **sizes,
    )
    assert Counter(map(tuple, ranked_df.collect())) == Counter(
        brute_force_bm25(rows, items, 7, scoring.k1, scoring.b)
    )


def test_returns_no_results_for_empty_inputs_or_zero_idf(spark):
    documents = make_documents_df(spark, enumerate(["all"] * 600))
    items = spark.createDataFrame([("q", "all")], ITEMS_SCHEMA)
    for inputs in [
        (documents, items),
        (documents.limit(0), items),
        (documents, items.limit(0)),
    ]:
        assert rank_documents(*inputs).collect() == []


def test_documents_with_same_frequent_terms_share_a_branch():
    root = build_tree_from_paths([[0, 1 + i % 2, 3 + i] for i in range(40)])[0]
    assert root.highest_frequencies[:, :3].tolist() == [[1, 1, 0], [1, 0, 1]]


@pytest.mark.parametrize(("term", "best"), [(1_700, [1_690]), (0, [0, 1, 2])])
def test_prunes_most_nodes_for_rare_terms_and_tied_scores(term, best):
    tree = build_tree_from_paths([[0, 1 + i % 5, 10 + i] for i in range(3_000)])
    top_k = TopKDocuments(1, 3)
    visited_fan_outs = []

    def spy_gain(frequencies, norms):
        visited_fan_outs.append(len(norms))
        return Bm25().gain(frequencies, norms)

    search_tree(
        tree,
        TermVectors(np.array([0, 1]), np.array([term]), np.array([5])),
        np.arange(1),
        spy_gain,
        top_k,
    )
    assert sorted(top_k.entries()[:, 1]) == best
    assert (
        len(visited_fan_outs) < len(tree) / 5 and max(visited_fan_outs) <= MAX_FAN_OUT
    )
