"""Tests for token counts, checked against the tokenizer libraries, and for the token count cache."""

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit, lower

from ledgerloom.llm import queries
from ledgerloom.llm.token_counts import CACHE_SCHEMA, count_tokens, get_tokenizer_path
from ledgerloom.parameters import ParameterError
from ledgerloom.sinks.batches import BatchLog
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
)
from tests.sample_data import read_table

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def make_encoder(name):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_report_matches_tokenizer_library(spark, small_folder):
    encode = make_encoder(PIECES)
    documents = read_table(small_folder, "documents")
    counts = [
        (row["doc_id"], len(row["text"].encode()), len(encode(row["text"])))
        for row in documents
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert sorted(
        map(tuple, queries.token_counts(spark, small_folder).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_counts_edge_case_texts_without_truncation(spark, name):
    rows = [*EDGE_CASE_ROWS, (1, "<s> special </s> <|endoftext|>")]
    encode = make_encoder(name)
    documents_df = make_documents_df(spark, rows).withColumn("n_tokens", lit("stale"))
    result_rows = count_tokens(documents_df, get_tokenizer_path(name)).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            len(encode(row.text or "")),
        )
    assert_extra_columns_preserved(result_rows)


def test_encodes_only_distinct_cache_misses(spark, tmp_path):
    cache = BatchLog(spark, str(tmp_path))

    def run_and_get_cache_size(texts, name, **options):
        counts_df = count_tokens(
            make_documents_df(spark, enumerate(texts)),
            get_tokenizer_path(name),
            str(tmp_path),
            **options
        )
        assert counts_df.filter("n_tokens IS NOT NULL").count() == len(texts)
        return cache.read(CACHE_SCHEMA).count()

    assert run_and_get_cache_size(["a", "a", "", None], PIECES) == 2
    assert run_and_get_cache_size(["a", "b"], PIECES) == 3
    assert run_and_get_cache_size(["A", "B"], PIECES, normalise=lower) == 3
    assert run_and_get_cache_size(["a"], BYTES) == 4
    assert cache.numbers() == [1, 2, 3]
    # Simulate a run concurrent with the first one that wrote duplicate cache entries.
    cache.append(cache.read(CACHE_SCHEMA, numbers=[1]))
    assert run_and_get_cache_size(["a", ""], PIECES) == 6


def test_rejects_unknown_tokenizer_format(spark):
    with pytest.raises(ParameterError):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")
