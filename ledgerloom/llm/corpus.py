"""Column expressions and joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.sources.tables import table_path

NUM_FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table (``documents``, ``labels``, ``benchmark`` or ``embeddings``) without transforming it."""
    return spark.read.parquet(table_path(folder, name))


def whole_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace only."""
    return regexp_count(whole_text(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def is_held_out() -> Column:
    """Check whether the document is in the 20% holdout set, which is excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def content_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of a string."""
    return unhex(sha2(text, 256))


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any existing columns with the same names."""
    name = temp_column_name(df, "result")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def attach_texts(digests: DataFrame, documents: DataFrame, text: Column) -> DataFrame:
    """Join the matching ``text`` onto each row of a materialized table of distinct ``digest`` values.

    Texts are deduplicated before the shuffle. When ``digests`` is small enough to broadcast, Spark pushes the
    semi-join below the aggregation, so a run with few new texts shuffles only those.
    """
    texts = documents.select(text.alias("text")).withColumn(
        "digest", content_digest("text")
    )
    distinct_texts = texts.groupBy("digest").agg(any_value("text").alias("text"))
    return distinct_texts.join(digests, "digest", "left_semi").join(digests, "digest")


def join_by_digest(documents: DataFrame, text: Column, lookup: DataFrame) -> DataFrame:
    """Left-join the non-key columns of ``lookup`` (one row per ``digest``) to the documents by digest of ``text``."""
    name = temp_column_name(documents, "facts")
    key = temp_column_name(documents, "key")
    # Compute the join key as a separate column before the shuffle, so Spark can prune the text if it is not needed.
    keyed = documents.withColumn(key, content_digest(text))
    joined = keyed.join(
        lookup.select(struct("*").alias(name)), col(key) == col(name)["digest"], "left"
    )
    return with_struct_fields(joined, col(name).dropFields("digest")).drop(name, key)
