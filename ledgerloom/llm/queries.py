"""Predefined reports, each of which applies one corpus operator to the full tables in a folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, size, when

from ledgerloom.llm.corpus import is_held_out, read_table, word_count
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.exact_search import quantize, top_inner_products
from ledgerloom.llm.language_id import fit_language_model, identify_languages
from ledgerloom.llm.lexical_search import rank_documents
from ledgerloom.llm.lm_scoring import stupid_backoff_scores
from ledgerloom.llm.mixing import plan_mix, assign_cyclic_weights
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.neighbours import find_neighbours
from ledgerloom.llm.personal_data import RECOGNIZERS, find_personal_data
from ledgerloom.llm.scratch import SMALL_BATCH_CONF, scratch_tables
from ledgerloom.llm.secret_scan import GENERIC_RULES, scan_secrets
from ledgerloom.llm.spans import format_spans
from ledgerloom.llm.token_alignment import align_tokens, score_links
from ledgerloom.llm.token_counts import count_tokens, get_tokenizer_path
from ledgerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from ledgerloom.runtime import pin, session_settings

TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4_096
SOURCE_WEIGHTS = (3, 1, 2)


def fit_default_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, excluding held-out documents."""
    return fit_toxicity_model(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~is_held_out()),
    )


def plan_default_mix(sizes_df: DataFrame) -> DataFrame:
    """Plan a data mix of 1.5x the corpus size, weighted by ``SOURCE_WEIGHTS``, with at most two copies per document."""
    return plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        volume=1.5,
        max_copies=2,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    documents = read_table(spark, folder, "documents")
    scored_df = score_toxicity(documents, fit_default_toxicity_model(documents, folder))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(TOKENIZER), cache
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the generic rules' findings."""
    scanned_df = scan_secrets(read_table(spark, folder, "documents"), ledger)
    return _build_span_report(
        scanned_df, "secrets", [rule.kind for rule in GENERIC_RULES]
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    sizes_df = pin(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_default_mix(sizes_df).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read_table(spark, folder, "documents")
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a similarity threshold of 85%."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return stupid_backoff_scores(read_table(spark, folder, "documents"))


def nearest_neighbours(
    spark: SparkSession, folder: str, count: int = 5, every: int = 50
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each one whose id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return find_neighbours(vectors, vectors.filter(col("vec_id") % every == 0), count)


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the kinds that are always reported."""
    scanned_df = find_personal_data(read_table(spark, folder, "documents"))
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain]
    return _build_span_report(
        scanned_df,
        "personal_data",
        base_kinds,
        array_join("personal_data.score", ",").alias("scores"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    documents = read_table(spark, folder, "documents")
    aligned_df = align_tokens(
        documents, get_tokenizer_path(BYTE_TOKENIZER), get_tokenizer_path(TOKENIZER)
    )
    count_cols = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_cuts",
        "n_links": "links",
    }
    sizes = [
        size(array_col).cast("bigint").alias(name)
        for name, array_col in count_cols.items()
    ]
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    with session_settings(spark, SMALL_BATCH_CONF), scratch_tables(spark) as save:
        materialized_df = save(
            aligned_df.select("doc_id", *sizes, "links", digest.alias("groups_sha256"))
        )
        return pin(
            score_links(materialized_df).select(
                "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
            )
        )


def highest_inner_products(
    spark: SparkSession, folder: str, count: int = 20, every: int = 20
) -> DataFrame:
    """Return the exact top-k inner products for each embedding whose id is divisible by ``every``.

    Embeddings are first quantized to steps of 1/64.
    """
    vectors = quantize(read_table(spark, folder, "embeddings"), 64)
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % every == 0), count
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def _build_span_report(
    found: DataFrame, spans_col: str, kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    return found.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
        *extra_cols,
    )
