"""Top-k BM25 retrieval for a set of query texts (items), using integer arithmetic and FP-tree indexes.

The first pass restricts each document to the query vocabulary and materializes the resulting term vectors. Corpus
statistics are computed over all of these vectors. In the second pass, each task builds trees over its partition and
searches them for every query. Only per-term counts and per-task top-k lists are shuffled, never texts or postings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    size,
)
from pyspark.sql.types import DataType, StructType

from ledgerloom.llm.corpus import whole_text, with_struct_fields
from ledgerloom.llm.fp_tree import (
    GainFunction,
    TermVectors,
    TopKDocuments,
    build_tree,
    search_tree,
)
from ledgerloom.llm.scratch import Save, scratch_tables
from ledgerloom.llm.top_lists import merge_top_k_lists, iter_query_blocks
from ledgerloom.llm.words import (
    PUNCTUATION_DELIMITERS,
    sizes_to_offsets,
    apply_in_chunks,
    offsets_to_row_indices,
    slice_by_size,
    tokenize_texts,
)
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import pin

_ITEM_TERM_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Only the logarithm uses doubles, and divisions round down.

    Given N non-empty documents with L terms in total, and a document with n terms, each query term contributes
    ``w * (10**9 * tf // (1000 * tf + k1 * m))``, where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` is the
    term's IDF weight and ``m = 100 - b + b * n * N // L`` is the document's length norm.
    """

    k1: int = 8
    b: int = 75

    def weight(self, doc_frequency: Column, documents: int) -> Column:
        """Return the IDF weight of a term that occurs in ``doc_frequency`` documents."""
        return floor(1000 * ln((2 * documents + 2) / (2 * doc_frequency + 1)))

    def length_norm(self, length: Column, documents: int, total_length: int) -> Column:
        """Return the length norm of a document with ``length`` terms, which is 100 at the average length."""
        return (
            100
            - self.b
            + call_function("div", length * (self.b * documents), lit(total_length))
        )

    def gain(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, which is the score contribution per unit of term weight."""
        scaled = frequencies * np.int64(1000)
        return scaled * 10**6 // np.maximum(scaled + self.k1 * norms, 1)


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    count: int = 10,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 4 * 2**20,
    tree_terms: int = 2**19,
) -> DataFrame:
    """Return the top ``count`` documents with a positive score for each item, as item_id, rank, doc_id and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters in the full text, with A-Z lowercased; a null or
    empty text has no terms. The lower ``doc_id`` wins ties, and all other columns are dropped.

    ``documents`` is not deduplicated, so duplicate rows are counted and returned once per occurrence. Documents with a
    null id contribute to the statistics but are not returned. The distinct texts of an ``item_id``, including a null
    id, form a single query. The result is empty if either input is empty. Items are sized and broadcast in blocks of
    about ``block_bytes``, each requiring its own two passes, and each tree holds about ``tree_terms`` entries. Neither
    setting affects the results.
    """
    if count < 1 or scoring.k1 < 0 or not 0 <= scoring.b <= 100:
        raise ParameterError(
            f"Expected a positive count, k1 from 0 and b from 0 to 100, got {count} and {scoring}"
        )
    corpus_df = documents.select(
        col("doc_id").cast("bigint"), whole_text().alias("text")
    )
    with scratch_tables(documents.sparkSession) as save:
        distinct_items_df = save(
            items.select("item_id", whole_text().alias("text")).distinct()
        )
        row_bytes = (
            octet_length(concat_ws(" ", "item_id", "text")).cast("bigint") + 16 * count
        )
        id_type = distinct_items_df.schema["item_id"].dataType
        ranked_dfs = [
            _rank_block(corpus_df, block, id_type, count, scoring, tree_terms, save)
            for block in iter_query_blocks(
                distinct_items_df, "item_id", row_bytes, block_bytes
            )
        ]
        return pin(union_all(ranked_dfs))


def _rank_block(
    corpus_df: DataFrame,
    block: pa.Table,
    id_type: DataType,
    count: int,
    scoring: Bm25,
    tree_terms: int,
    save: Save,
) -> DataFrame:
    spark = corpus_df.sparkSession
    tokens = tokenize_texts(block["text"].combine_chunks(), PUNCTUATION_DELIMITERS)
    vocabulary_broadcast = spark.sparkContext.broadcast(tokens.vocabulary)
    with scratch_tables(spark) as save_for_block:
        vectors_df = save_for_block(
            _build_term_vectors(corpus_df, vocabulary_broadcast)
        )
        num_documents, total_length = vectors_df.agg(
            F.count("*"), F.sum("length")
        ).first()
        term_ranks, weights = _term_statistics(
            vectors_df, len(tokens.vocabulary), num_documents, scoring
        )

        has_weight = weights[tokens.codes] > 0
        item_ids = (
            block["item_id"]
            .combine_chunks()
            .take(offsets_to_row_indices(tokens.bounds)[has_weight])
            .dictionary_encode("encode")
        )
        term_counts = _count_terms(
            item_ids.indices.to_numpy(),
            tokens.codes[has_weight],
            len(item_ids.dictionary),
        )
        queries = TermVectors(
            term_counts.bounds,
            term_ranks[term_counts.terms],
            term_counts.values * weights[term_counts.terms],
        )
        queries_broadcast = spark.sparkContext.broadcast(
            (item_ids.dictionary, tuple(queries), term_ranks)
        )

        norm = scoring.length_norm(col("length"), num_documents, total_length or 1)
        candidates_df = vectors_df.filter(
            col("doc_id").isNotNull() & (size("terms") > 0)
        ).withColumn("norm", norm)
        partial_top_k_df = candidates_df.mapInArrow(
            lambda batches: _search_partition(
                batches, *queries_broadcast.value, count, scoring.gain, tree_terms
            ),
            StructType()
            .add("item_id", id_type)
            .add("doc_id", "long")
            .add("score", "long"),
        )
        ranked_df = merge_top_k_lists(
            partial_top_k_df, "item_id", "doc_id", count, save
        )
    vocabulary_broadcast.destroy()
    queries_broadcast.destroy()
    return ranked_df


def _count_terms(
    row_indices: np.ndarray, terms: np.ndarray, num_rows: int
) -> TermVectors:
    """Compute term frequencies per row, given the row index and term of every occurrence."""
    packed_keys, counts = np.unique(
        row_indices.astype(np.int64) << 32 | terms, return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(num_rows + 1))
    return TermVectors(
        offsets.astype(np.int32), packed_keys.astype(np.int32), counts.astype(np.int32)
    )


def _build_term_vectors(corpus_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return the non-empty documents with their total ``length`` and in-vocabulary ``terms`` and ``frequencies``."""

    def vectorize_chunk(texts: pa.Array) -> pa.Array:
        tokens = tokenize_texts(texts, PUNCTUATION_DELIMITERS)
        terms = (
            pc.index_in(tokens.vocabulary, value_set=vocabulary.value)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        offsets, *flat_arrays = _count_terms(
            offsets_to_row_indices(tokens.bounds)[terms >= 0],
            terms[terms >= 0],
            len(texts),
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(
            [np.diff(tokens.bounds), *list_arrays], ["length", "terms", "frequencies"]
        )

    @arrow_udf("length bigint, terms array<int>, frequencies array<int>")
    def term_vector(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(vectorize_chunk, texts)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it a second time for the filter.
    return (
        with_struct_fields(corpus_df, term_vector.asNondeterministic()("text"))
        .drop("text")
        .filter(col("length") > 0)
    )


def _term_statistics(
    vectors_df: DataFrame, num_terms: int, documents: int, scoring: Bm25
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank by descending document frequency and the IDF weight of each term in a query block."""
    counts_df = (
        vectors_df.select(explode("terms").alias("term")).groupBy("term").count()
    )
    stats = counts_df.withColumn(
        "weight", scoring.weight(col("count"), documents)
    ).toArrow()
    doc_frequencies, weights = np.zeros((2, num_terms), np.int64)
    doc_frequencies[stats["term"]], weights[stats["term"]] = (
        stats["count"],
        stats["weight"],
    )
    return (
        np.argsort(np.argsort(-doc_frequencies, stable=True)).astype(np.int32),
        weights,
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    item_ids: pa.Array,
    weighted_terms: tuple,
    term_ranks: np.ndarray,
    count: int,
    gain: GainFunction,
    tree_terms: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k lists for one partition. They are shared across trees so that later trees are pruned more."""
    queries = TermVectors(*weighted_terms)
    top_k = TopKDocuments(len(item_ids), count)
    query_batches = [
        np.arange(span.start, span.stop)
        for span in slice_by_size(np.diff(queries.bounds), _ITEM_TERM_BATCH_SIZE)
    ]
    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).to_numpy()
        for row_slice in slice_by_size(sizes, tree_terms):
            shard = batch[row_slice]
            offsets = sizes_to_offsets(sizes[row_slice])
            terms = term_ranks[shard["terms"].flatten().to_numpy()]
            sort_order = np.argsort(
                offsets_to_row_indices(offsets).astype(np.int64) << 32 | terms
            )
            doc_vectors = TermVectors(
                offsets,
                terms[sort_order],
                shard["frequencies"].flatten().to_numpy()[sort_order],
            )
            tree = build_tree(
                doc_vectors, shard["norm"].to_numpy(), shard["doc_id"].to_numpy()
            )
            for query_batch in query_batches:
                search_tree(tree, queries, query_batch, gain, top_k)
    query_indices, doc_ids, scores = top_k.entries().T
    yield pa.record_batch(
        {"item_id": item_ids.take(query_indices), "doc_id": doc_ids, "score": scores}
    )
