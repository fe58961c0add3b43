"""Test the built-in reports against reference SQL and on empty tables, and the pipeline on injected cases."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from ledgerloom.llm import queries, statements
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import run_concurrently
from ledgerloom.sinks.batches import BatchLog
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    random_words,
)


@pytest.mark.parametrize(
    "name", ["near_duplicates", "language_model_scores", "benchmark_contamination"]
)
def test_report_matches_reference_sql(spark, tiny_folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tiny_folder),
        getattr(statements, name.upper()),
        tiny_folder,
    )


@pytest.mark.parametrize("name", ["highest_inner_products", "benchmark_search"])
def test_search_matches_reference_sql(spark, large_folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, large_folder),
        getattr(statements, name.upper()),
        large_folder,
    )


def test_empty_tables_return_empty_results(spark, tiny_folder, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{tiny_folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    reports = [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.token_counts,
        queries.secret_findings,
        queries.source_mix,
        queries.language_predictions,
        queries.near_duplicates,
        queries.language_model_scores,
        queries.nearest_neighbours,
        queries.personal_data_findings,
        queries.benchmark_contamination,
        queries.token_alignment,
        queries.highest_inner_products,
        queries.benchmark_search,
    ]
    assert not any(
        run_concurrently(
            spark, lambda report: report(spark, str(tmp_path)).collect(), reports
        )
    )


def test_each_pipeline_stage_removes_its_injected_cases(spark, tmp_path):
    # The toxic term, the benchmark question and the password are synthetic.
    rng = random.Random(11)
    texts = {doc_id: " ".join(random_words(rng, 80, 300)) for doc_id in range(200)}
    question = " ".join(f"q{i}" for i in range(20))
    toxic_ids = set(range(0, 200, 8))
    texts |= {doc_id: f"{texts[doc_id]} grub grub grub" for doc_id in toxic_ids}
    texts |= {
        201: texts[1],
        202: f"{texts[2]} more",
        3: f"{texts[3]} {question}",
        4: f"{texts[4]} password=opensesame",
    }
    columns = {
        "source": lit(["a", "b", None])[col("doc_id") % 3],
        "n_chars": length("text").cast("bigint"),
    }
    documents = make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS]).withColumns(
        columns
    )
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame(
            [(i, int(i in toxic_ids)) for i in range(200)], "doc_id bigint, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, question)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    ledger = BatchLog(spark, f"{tmp_path}/ledger")
    mixed_rows = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/out", ledger.folder.uri
    ).collect()
    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "out").iterdir())[:-1]
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs)
    ids = [{row.doc_id for row in df.collect()} for df in [documents, *stage_dfs]]
    assert [before - after for before, after in zip(ids, ids[1:], strict=False)] == [
        toxic_ids,
        {201, 202},
        {3},
        set(),
    ]
    (redacted,) = stage_dfs[3].exceptAll(stage_dfs[2]).collect()
    assert (redacted.doc_id, redacted.text[-11:], redacted.n_chars) == (
        4,
        " [REDACTED]",
        len(redacted.text),
    )
    assert {row.doc_id for row in mixed_rows} <= ids[-1] - {9001, 9002, 9003} and {
        row["copy"] for row in mixed_rows
    } == {1, 2}
    assert_extra_columns_preserved(mixed_rows)
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        mixed_rows
    )

    conflicting_columns = {
        name: lit(name) for name in ("copy", "size", "secrets", "matches", "items")
    }
    conflicting_df = stage_dfs[2].drop("n_chars").withColumns(conflicting_columns)
    redact = partial(corpus_pipeline.redact_secrets, ledger=ledger.folder.uri)
    for stage in (
        corpus_pipeline.remove_contaminated,
        redact,
        corpus_pipeline.mix_sources,
    ):
        result_df = stage(spark, conflicting_df, str(tmp_path))
        assert [
            name for name in result_df.columns if name != "_copy"
        ] == conflicting_df.columns
        assert result_df.select(*conflicting_columns).distinct().collect() == [
            tuple(conflicting_columns)
        ]
    assert ledger.numbers() == [1]

    documents.limit(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ParameterError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
