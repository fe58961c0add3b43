"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

LONG_TEXT = " ".join(f"w{i * i % 50_021}" for i in range(120_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "One"),
    (9005, "ÉTÉ été \U0001f600 中文\x00nul\N{NO-BREAK SPACE}joined"),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (None, "a row without an id"),
    (9007, LONG_TEXT),
]
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "result",
    "facts",
    "digest",
    "row",
    "place",
    "node",
    "more",
    "whole_text",
    "tilt",
    "dropped",
    "a.b",
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows and add the ``CONFLICTING_COLUMNS``."""
    documents = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return documents.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_fragment_texts(
    rng: random.Random, fragments: list[str], num_texts: int
) -> list[str]:
    """Generate texts by concatenating randomly chosen fragments without separators."""
    return [
        "".join(rng.choices(fragments, k=rng.randrange(1, 14)))
        for _ in range(num_texts)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
