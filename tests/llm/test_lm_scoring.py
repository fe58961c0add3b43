"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import lm_scoring, ngram_blocks
from ledgerloom.llm.lm_scoring import stupid_backoff_scores
from ledgerloom.llm.packing import pack, unpack
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words


def words_of(text):
    return tuple((text or "").encode().lower().split())


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts.update(
            words[i : i + n]
            for n in range(order + 1)
            for i in range(len(words))
            if i + n <= len(words)
        )
    return counts


def reference_score(text, counts, doc_counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] - doc_counts[()] + 1)
        other_count = counts[ngram] - doc_counts[ngram]
        return (
            other_count / (counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            if other_count
            else 0.4 * score(ngram[1:])
        )

    words = words_of(text)
    return sum(
        math.log10(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def corpus(seed):
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(random_words(rng, rng.randrange(40), 12)))
        for doc_id in range(150)
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, many_partitions, order):
    rows = corpus(8) + EDGE_CASE_ROWS
    counts = count_ngrams([text for _, text in rows], order)
    scored = stupid_backoff_scores(
        make_documents_df(spark, rows), order=order, block_bytes=900, shard_words=9_000
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        assert row.log10_score == pytest.approx(
            reference_score(text, counts, count_ngrams([text], order), order)
        )
        assert row.n_words == len(words_of(text)) and (row.perplexity is None) == (
            row.n_words == 0
        )


def test_scores_against_separate_training_corpus(spark):
    training_df = spark.createDataFrame(
        [("a b c",), ("a b d",), (None,)], "text string"
    )
    (row,) = stupid_backoff_scores(
        make_documents_df(spark, [(1, "A b c b x")]), training_df
    ).collect()
    probability = 2 / 6 * 2 / 2 * 1 / 2 * (0.4**2 * 2 / 6) * (0.4**3 / 7)
    assert tuple(row) == pytest.approx(
        (1, 5, 1, 5, math.log10(probability), probability**-0.2)
    )


def test_prunes_ngrams_with_unseen_prefix_or_suffix_without_changing_scores(
    spark, monkeypatch
):
    rng = random.Random(5)
    own_counts = lm_scoring._own_counts
    shuffled_counts = []
    texts = [" ".join(f"w{rng.randrange(150)}" for _ in range(30)) for _ in range(100)]
    texts += [f"{texts[0][:60]} {texts[1][60:]}", "only here " * 4, texts[2]]

    def spy_own_counts(ngrams_df):
        shuffled_counts.append(ngrams_df.groupBy().sum("uses").first()[0])
        return own_counts(ngrams_df)

    monkeypatch.setattr(lm_scoring, "_own_counts", spy_own_counts)
    scored = stupid_backoff_scores(
        make_documents_df(spark, list(enumerate(texts))), block_bytes=900, sweeps=1
    ).collect()
    counts = count_ngrams(texts, 3)
    trigrams = {ngram: count for ngram, count in counts.items() if len(ngram) == 3}
    candidate_count = sum(
        count
        for ngram, count in trigrams.items()
        if min(counts[ngram[:-1]], counts[ngram[1:]]) > 1
    )
    assert shuffled_counts[2] == candidate_count < sum(trigrams.values()) / 5
    expected = {
        doc_id: reference_score(text, counts, count_ngrams([text], 3), 3)
        for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.log10_score for row in scored} == pytest.approx(expected)


def test_aggregation_and_join_reuse_one_shuffle(spark, monkeypatch):
    own_counts, plans = lm_scoring._own_counts, []

    def spy_own_counts(ngrams_df):
        joined_df = own_counts(ngrams_df)
        assert joined_df.collect()
        plans.append(
            joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
        )
        return joined_df

    monkeypatch.setattr(lm_scoring, "_own_counts", spy_own_counts)
    stupid_backoff_scores(make_documents_df(spark, corpus(3)), order=2)
    assert len(plans) == 3 and all(
        "ShuffledHashJoin" in plan and "ReusedExchange" in plan for plan in plans
    )


@pytest.mark.parametrize("size", [0, 1, 4_096])
def test_hashes_differing_only_in_low_bits_are_grouped_separately(size):
    high_bits, low_bits = np.random.default_rng(1).integers(0, 40, (2, size), np.uint64)
    hashes = high_bits << np.uint64(58) | low_bits
    order, is_group_start = ngram_blocks._group_equal_ngrams(hashes)
    assert order.tolist() == np.argsort(
        hashes, kind="stable"
    ).tolist() and is_group_start.sum() == len(set(hashes))


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**64 - 1, 3]])
def test_packing_is_lossless(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values
