"""An exact Jaccard similarity join on word sets that avoids an all-pairs comparison.

Based on prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each set is
sorted by ascending word frequency. If at most d of a set's words can be missing from a similar set, then the k rarest
words that the two share are among its first d + k. Sets are therefore joined only on these k-word signatures.
Multi-word signatures stay selective even when every individual word is common.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import record
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.nesting import collect_sorted
from ledgerloom.operators.skew import salted_group_facts
from ledgerloom.runtime import pin

# Maps the maximum number of missing words to the signature length. This caps a set at about 230 signatures; larger
# sets use single-word signatures.
KEY_WORDS = {4: 4, 7: 3, 20: 2}

MEMBERS_PER_BLOCK = 1000


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs (``id_a``, ``id_b``, ``similarity``) whose Jaccard similarity is at least ``threshold``.

    ``sets`` must have an ``id`` and a non-empty array of distinct ``words``, and must not contain duplicate sets.
    """
    sorted_sets_df = pin(_sort_words_by_frequency(sets))
    size = col("size")
    # The smaller set of a pair must share a greater fraction of its words than the larger one.
    index_signatures = _keys(
        _max_missing_words(size, 2 * threshold / (1 + threshold)),
        _signature_length(size, threshold),
    )
    candidate_sizes = sequence(size - _max_missing_words(size, threshold), size)
    signature_lengths = array_distinct(
        transform(
            candidate_sizes,
            lambda smaller_size: _signature_length(smaller_size, threshold),
        )
    )
    probe_signatures = flatten(
        transform(
            signature_lengths,
            lambda length: _keys(_max_missing_words(size, threshold), length),
        )
    )

    smaller_sets_df = sorted_sets_df.select(
        explode(index_signatures).alias("key"), struct("size", "id").alias("a")
    )
    larger_sets_df = sorted_sets_df.select(
        explode(probe_signatures).alias("key"), struct("size", "id").alias("b")
    )
    candidates_df = (
        _join_in_blocks(smaller_sets_df, larger_sets_df)
        .filter(
            (col("a") < col("b"))
            & _meets_threshold(col("a.size"), col("b.size"), threshold)
        )
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )
    words_df = sorted_sets_df.select("id", "words")
    intersection_size = F.size(array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return (
        candidates_df.join(words_df.toDF("id_a", "words_a"), "id_a")
        .join(words_df.toDF("id_b", "words_b"), "id_b")
        .filter(_meets_threshold(intersection_size, union_size, threshold))
        .select("id_a", "id_b", (intersection_size / union_size).alias("similarity"))
    )


def _join_in_blocks(smaller_sets_df: DataFrame, larger_sets_df: DataFrame) -> DataFrame:
    """Join on ``key``. For hot keys, salt the smaller sets into blocks and replicate the larger sets to each block."""
    num_blocks = col("blocks")
    block_counts_df = smaller_sets_df.groupBy("key").agg(
        ceil(count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    )
    hot_keys_df = broadcast_if_small(block_counts_df.filter(num_blocks > 1))
    if hot_keys_df.isEmpty():
        return smaller_sets_df.join(larger_sets_df, "key")
    # Set the partition count explicitly, because AQE sees only the small input and would coalesce the partitions.
    num_partitions = int(
        smaller_sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def partition_by_block(sets: DataFrame, block: Column) -> DataFrame:
        with_counts_df = sets.join(hot_keys_df, "key", "left").fillna({"blocks": 1})
        return (
            with_counts_df.withColumn("block", block)
            .drop("blocks")
            .repartition(num_partitions, "key", "block")
        )

    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    return partition_by_block(smaller_sets_df, pmod(xxhash64("a.id"), num_blocks)).join(
        partition_by_block(larger_sets_df, all_blocks), ["key", "block"]
    )


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    words_df = sets.select("id", explode("words").alias("word"))
    with_counts_df = salted_group_facts(
        words_df, words_df.groupBy("word").count(), ["word"], ["id"]
    )
    return (
        with_counts_df.groupBy("id")
        .agg(collect_sorted("word", ["count"]).alias("words"))
        .withColumn("size", F.size("words"))
    )


def _meets_threshold(numerator: Column, denominator: Column, share: Fraction) -> Column:
    return (
        numerator.cast("bigint") * share.denominator
        >= denominator.cast("bigint") * share.numerator
    )


def _floor_multiply(size: Column, factor: Fraction) -> Column:
    return floor(size.cast("bigint") * factor.numerator / factor.denominator).cast(
        "int"
    )


def _max_missing_words(size: Column, min_overlap_ratio: Fraction) -> Column:
    return _floor_multiply(size, 1 - min_overlap_ratio)


def _signature_length(smaller_size: Column, threshold: Fraction) -> Column:
    """Return the number of words in a pair's signature. Both sides derive it from the smaller size, so they agree."""
    min_overlap = smaller_size - _max_missing_words(
        smaller_size, 2 * threshold / (1 + threshold)
    )
    max_missing = _max_missing_words(
        _floor_multiply(smaller_size, 1 / threshold), threshold
    )
    max_length = coalesce(
        *[
            when(max_missing <= limit, num_words)
            for limit, num_words in KEY_WORDS.items()
        ],
        lit(1)
    )
    return least(min_overlap, max_length)


def _keys(max_missing: Column, length: Column) -> Column:
    """Return the signatures: hashes of all ``length``-word combinations of the first ``max_missing + length`` words."""
    prefix = F.slice("words", 1, max_missing + length)

    def extend_combinations(acc: Column, word: Column) -> Column:
        incomplete = F.filter(acc, lambda combo: combo["wanted"] > 0)
        extended = transform(
            incomplete,
            lambda combo: record(
                wanted=combo["wanted"] - 1, key=xxhash64(combo["key"], word)
            ),
        )
        return concat(acc, extended)

    combinations = aggregate(
        prefix,
        array(record(wanted=length, key=lit(0).cast("bigint"))),
        extend_combinations,
    )
    signatures = F.filter(combinations, lambda combo: combo["wanted"] == 0)["key"]
    return when(length == 1, transform(prefix, lambda word: xxhash64(word))).otherwise(
        signatures
    )


def expand_member_pairs(links: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand links between groups (``id_a``, ``id_b``) into (``low``, ``high``) pairs of their members.

    ``members_df`` has the group's ``id``, its ``group_size`` and a ``member``. A group may be linked to itself. Large
    groups are split into blocks, and each block pair is expanded independently to spread the work across the cluster.
    """
    block = pmod(xxhash64("member"), ceil(col("group_size") / MEMBERS_PER_BLOCK))
    blocks_df = members_df.groupBy("id", block.alias("block")).agg(
        collect_list("member")
    )
    # Set the partition count explicitly, because AQE sees only the small input and would coalesce the partitions.
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_pairs_df = (
        links.join(blocks_df.toDF("id_a", "block_a", "members_a"), "id_a")
        .join(blocks_df.toDF("id_b", "block_b", "members_b"), "id_b")
        .repartition(num_partitions, "id_a", "block_a", "id_b", "block_b")
    )
    return (
        block_pairs_df.withColumn("a", explode("members_a"))
        .withColumn("b", explode("members_b"))
        .filter((col("id_a") != col("id_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("low"),
            greatest("a", "b").alias("high"),
            *links.drop("id_a", "id_b").columns
        )
    )
