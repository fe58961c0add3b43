"""Stupid Backoff scoring (Brants et al., 2007), computed with joins instead of an in-memory language model.

For each n-gram length, documents are exploded into n-gram rows, which are aggregated into a hash-partitioned count
table and then joined back to it. The joined counts are used to sum a score per document. N-grams are pre-aggregated
within each block of documents, so even the most frequent one shuffles only one row per block. Lengths are processed in
increasing order, so n-grams that contain an unknown shorter n-gram are pruned before the shuffle (Berberich and
Bedathur, 2013).
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    try_divide,
    when,
)

from ledgerloom.llm.corpus import whole_text
from ledgerloom.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    NGRAM_LIST_SCHEMA,
    KNOWN_SLOT_SCHEMA,
    MARKED_BLOCK_SCHEMA,
    MIN_PRUNED_NGRAM_LENGTH,
    WORD_LIST_SCHEMA,
    bundle_by_block,
    encode_blocks,
    list_ngrams,
    find_longest_known_ngrams,
    mark_known_ngrams,
)
from ledgerloom.llm.scratch import scratch_tables
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import pin


def stupid_backoff_scores(
    documents: DataFrame,
    model_corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 6 * 2**20,
    shard_words: int = 1_000_000,
    sweeps: int = 2,
) -> DataFrame:
    """Score each input row: ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, ``log10_score``, ``perplexity``.

    A word's score is the relative frequency of the longest known n-gram of up to ``order`` words that ends in it,
    multiplied by ``backoff`` for each context word dropped. An unknown word backs off once more, to ``1 / (N + 1)``,
    where N is the number of words counted. Text is split on ASCII whitespace, with A-Z lowercased.

    Counts come from all of ``model_corpus``. If it is omitted, each row is scored against all other rows
    (leave-one-out), since a model trained on the text itself would know all of its n-grams; duplicate rows still
    contribute to each other's counts. A null or empty text scores 0 and has a null perplexity. All other columns are
    dropped.

    Each partition holds the n-grams of about ``shard_words`` words. N-grams of two or more words are counted and
    joined in ``sweeps`` sequential hash ranges to reduce peak shuffle disk usage. Neither setting affects the scores.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ParameterError(
            f"Expected an order of at least 1 and a backoff in (0, 1], got {order} and {backoff}"
        )
    if sweeps < 1:
        raise ParameterError(f"sweeps must be at least 1, got {sweeps}")
    spark = documents.sparkSession
    leave_one_out = model_corpus is None
    with scratch_tables(spark) as save:
        doc_blocks = model_blocks = save(_build_blocks(documents, block_bytes))
        if model_corpus is not None:
            model_blocks = save(
                _build_blocks(model_corpus.withColumn("doc_id", lit(None)), block_bytes)
            )
        total_words = _count_words(model_blocks)
        max_words = (
            total_words if leave_one_out else max(total_words, _count_words(doc_blocks))
        )
        shards = max(
            math.ceil(max_words / sweeps / shard_words),
            spark.sparkContext.defaultParallelism,
        )

        def find_known_slots(
            blocks: DataFrame, length: int, sweep: int, num_sweeps: int
        ) -> DataFrame:
            explode = partial(
                _explode_ngrams,
                length=length,
                sweep=sweep,
                sweeps=num_sweeps,
                shards=shards,
            )
            joined_df = (
                _own_counts(explode(blocks))
                if leave_one_out
                else _join_model_counts(explode(blocks), explode(model_blocks))
            )
            return save(
                joined_df.mapInArrow(bundle_by_block, KNOWN_SLOT_SCHEMA).withColumn(
                    "length", lit(length)
                )
            )

        slots_by_length = {1: find_known_slots(doc_blocks, 1, 0, 1)}
        for length in range(2, order + 1):
            with scratch_tables(spark) as save_for_length:
                blocks = (
                    doc_blocks
                    if length < MIN_PRUNED_NGRAM_LENGTH
                    else save_for_length(
                        _mark_known_ngrams(doc_blocks, slots_by_length, length - 1)
                    )
                )
                slots_by_length[length] = union_all(
                    [
                        find_known_slots(blocks, length, sweep, sweeps)
                        for sweep in range(sweeps)
                    ]
                )
        cogrouped = doc_blocks.groupBy("block").cogroup(
            union_all(slots_by_length.values()).groupBy("block")
        )
        word_lists_df = cogrouped.applyInArrow(
            lambda block, known_slots: find_longest_known_ngrams(
                block, known_slots, order, total_words, leave_one_out
            ),
            WORD_LIST_SCHEMA,
        )
        scores_df = pin(_aggregate_scores(word_lists_df, order, backoff))
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _build_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Encode the documents as blocks with unique ids. The ids are stable only once the blocks are materialized."""
    texts_df = documents.select(
        col("doc_id").cast("bigint"), whole_text().alias("text")
    )
    blocks = texts_df.mapInArrow(
        lambda batches: encode_blocks(batches, block_bytes), BLOCK_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _mark_known_ngrams(
    blocks: DataFrame, slots_by_length: dict[int, DataFrame], length: int
) -> DataFrame:
    """Mark where known n-grams of ``length`` words start in each block, given the known slots for each length."""
    slots_df = union_all(
        slots_by_length[n] for n in range(MIN_PRUNED_NGRAM_LENGTH - 1, length + 1)
    )
    cogrouped = (
        blocks.drop("doc_ids").groupBy("block").cogroup(slots_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, known_slots: mark_known_ngrams(block, known_slots, length),
        MARKED_BLOCK_SCHEMA,
    )


def _explode_ngrams(
    blocks: DataFrame, length: int, sweep: int, sweeps: int, shards: int
) -> DataFrame:
    """Return one row per ``gram`` per block, with its ``slot`` and in-block count ``uses``, partitioned by n-gram."""
    ngram_lists_df = blocks.drop("doc_ids").mapInArrow(
        lambda batches: list_ngrams(batches, length, sweep, sweeps), NGRAM_LIST_SCHEMA
    )
    exploded_df = ngram_lists_df.select("*", posexplode("grams").alias("entry", "gram"))
    position = col("entry")
    slot = (col("first_slot") + position).alias("slot")
    uses = col("uses")[position].alias("uses")
    return exploded_df.select("gram", "block", slot, uses).repartition(shards, "gram")


def _join_model_counts(grams: DataFrame, model_grams: DataFrame) -> DataFrame:
    """Join the model's ``count`` to each known slot. Both sides are co-partitioned, so no further shuffle is needed."""
    counts_df = model_grams.groupBy("gram").agg(F.sum("uses").alias("count"))
    return grams.join(counts_df.hint("shuffle_hash"), "gram").select(
        "block", "slot", "count"
    )


def _own_counts(grams: DataFrame) -> DataFrame:
    """Self-join variant of ``_join_model_counts``. Drops n-grams that occur once, since no other row contains them.

    Spark reuses a shuffle exchange only between consumers of the same columns, so both sides reference all four.
    """
    counts_df = grams.groupBy("gram").agg(
        F.sum("uses").alias("count"), expr("count(block, slot)").alias("slots")
    )
    repeated_df = counts_df.filter(greatest("slots", "count") > 1)
    joined_df = grams.join(repeated_df.hint("shuffle_hash"), "gram")
    return joined_df.select("block", "slot", greatest("uses", "count").alias("count"))


def _aggregate_scores(
    word_lists_df: DataFrame, order: int, backoff: float
) -> DataFrame:
    words_df = word_lists_df.select(
        "*", posexplode_outer("counts").alias("position", "count")
    )
    position = col("position")
    count = col("count")
    context_count = col("contexts")[position]
    num_backoffs = least(position + 1, lit(order)) - col("matched")[position]
    frequency = when(count > 0, count / context_count).otherwise(
        1 / (context_count + 1)
    )
    totals_df = words_df.groupBy("block", "row", "doc_id").agg(
        F.count(count).alias("n_words"),
        count_if(count == 0).alias("n_unknown"),
        F.sum(num_backoffs).alias("n_backoffs"),
        F.sum(log10(frequency) + num_backoffs * math.log10(backoff)).alias(
            "log10_score"
        ),
    )
    return totals_df.drop("block", "row").fillna(0, ["n_backoffs", "log10_score"])
