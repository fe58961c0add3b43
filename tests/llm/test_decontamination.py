"""Test suffix-array matching against a brute-force comparison at every offset."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import decontamination
from ledgerloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    search_shard,
)
from ledgerloom.llm.suffix_array import build_suffix_array
from ledgerloom.llm.words import PUNCTUATION_DELIMITERS, tokenize_texts
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    get_executed_plan,
    random_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(text, items, window):
    words = dict(enumerate(tokenize(text)))
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in set(items)):
        for offset in range(-len(item), len(words)):
            match_mask = "".join(
                "=" if words.get(offset + i) == word else " "
                for i, word in enumerate(item)
            )
            for run in re.finditer("=+", match_mask):
                if len(run[0]) >= min(window, len(item)):
                    yield offset + run.start(), len(run[0]), str(item_id), run.start()


def maximal_matches(matches):
    """Return the sorted matches not contained in a longer match, keeping the first item for each span."""
    first_by_span = {
        (start, start + length): (start, length, *item)
        for start, length, *item in reversed(matches)
    }
    enclosing_counts = {
        span: sum(start <= span[0] and span[1] <= end for start, end in first_by_span)
        for span in first_by_span
    }
    return [
        first_by_span[span]
        for span in sorted(first_by_span)
        if enclosing_counts[span] == 1
    ]


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    symbols = [*np.random.default_rng(alphabet).integers(alphabet, size=300), alphabet]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(301), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 250])
def test_finds_all_maximal_matches_with_offsets(spark, block_bytes):
    rng = random.Random(10)
    items = [
        (item_id, " ".join(random_words(rng, length, 3)))
        for item_id, length in enumerate([2, 3, 5, 9, 20, 30, 0], 7)
    ]
    items += [items[2], (30, None), (31, "w0 " * 8)]
    rows = [
        (doc_id, ", ".join(random_words(rng, rng.randrange(50), 3)).upper())
        for doc_id in range(120)
    ]
    rows += [rows[0], (200, "w0 " * 30), *EDGE_CASE_ROWS[:-1]]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    results = find_contamination(
        make_documents_df(spark, rows), benchmark, 4, block_bytes=block_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        expected = sorted(reference_matches(row.text, items, 4))
        matched_positions = {
            start + i for start, length, _, _ in expected for i in range(length)
        }
        actual = [tuple(match) for match in row.matches]
        assert maximal_matches(actual) == maximal_matches(expected) and set(
            actual
        ) <= set(expected)
        assert block_bytes < 2**20 or actual == maximal_matches(expected)
        assert (row.n_words, row.n_hit) == (
            len(tokenize(row.text)),
            len(matched_positions),
        )
        assert row["items"] == sorted({item_id for _, _, item_id, _ in expected})
    assert_extra_columns_preserved(results)


def test_indexes_each_text_once_regardless_of_benchmark_block_count(spark, monkeypatch):
    indexed_count = spark.sparkContext.accumulator(0)
    index_shards = decontamination._index_shards
    items = [(item_id, f"item {item_id} of many") for item_id in range(8)]
    documents = make_documents_df(spark, items + EDGE_CASE_ROWS)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    def spy_index_shards(batches):
        for shard in index_shards(batches):
            indexed_count.add(len(shard["digests"].flatten()))
            yield shard

    monkeypatch.setattr(decontamination, "_index_shards", spy_index_shards)
    multi_block_rows = find_contamination(
        documents, benchmark, block_bytes=70
    ).collect()
    assert sorted(map(repr, multi_block_rows)) == sorted(
        map(repr, find_contamination(documents, benchmark).collect())
    )
    assert indexed_count.value == len(multi_block_rows)
    assert find_contamination(documents.limit(0), benchmark, block_bytes=150).isEmpty()


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    item = " ".join(f"q{i}" for i in range(13))
    rows = [
        (1, item + " x" * 247),
        (2, item + " x" * 248),
        (3, item[3:]),
        (4, item[:20]),
        (5, item[20:]),
        *EDGE_CASE_ROWS,
    ]
    documents = make_documents_df(spark, rows)
    clean_df = drop_contaminated(
        documents,
        spark.createDataFrame([(1, item), (None, LONG_TEXT[-50_000:])], ITEMS_SCHEMA),
    )
    assert clean_df.columns == documents.columns
    assert get_executed_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(clean_df)
    assert [row.doc_id for row in clean_df.collect()] == [
        doc_id for doc_id, _ in rows if doc_id not in (1, 9007)
    ]


def test_memory_is_bounded_when_many_items_and_documents_share_a_passage():
    preamble = " ".join(f"p{i}" for i in range(16))
    items = tokenize_texts(
        pa.array([f"{preamble} q{i}" for i in range(5_000)]), PUNCTUATION_DELIMITERS
    )
    texts = pa.array([f"{preamble} q{i} d" for i in range(2_000)])
    item_ids = pa.array(map(str, range(5_000)))
    tracemalloc.start()
    results = [
        (row["matches"].as_py(), len(row["items"]))
        for chunk in search_shard(texts, item_ids, items, 13, list_items=True)
        for row in chunk
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert results == [
        ([{"start": 0, "length": 17, "item_id": str(i), "item_start": 0}], 5_000)
        for i in range(2_000)
    ]
    assert peak_bytes < 64 * 2**20
