"""Cluster near-duplicate documents with MinHash LSH, without materializing the candidate pairs of a bucket.

1. Documents with identical shingle sets are deduplicated to their lowest id.
2. The lowest id in an LSH bucket is its *hub*, and the members of all of a hub's buckets form its *neighbourhood*. Two
   texts that share a bucket share a neighbourhood, and each text is shuffled once per hub instead of once per band.
3. Neighbourhoods are partitioned into bounded slices. A task verifies the candidates in one slice plus its hub, and
   returns at most one edge per text. Nearly all neighbourhoods fit in one slice and need no further work.
4. If a larger neighbourhood is still disconnected, the texts that could match another component are compared across
   pairs of slices. Few such texts remain for a large cluster of near duplicates, for texts that only share a passage,
   or for texts that fill in the same template with different words.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.numbers import total
from ledgerloom.llm.components import find_connected_components
from ledgerloom.llm.contested_shingles import find_cross_component_candidates
from ledgerloom.llm.corpus import temp_column_name, whole_text, with_struct_fields
from ledgerloom.llm.minhash import MinHash
from ledgerloom.llm.scratch import SMALL_BATCH_CONF, Save, scratch_tables
from ledgerloom.llm.words import apply_in_chunks
from ledgerloom.operators.joins import broadcast_if_small, join_group_aggregates
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import pin, session_settings

# Minimum weight of a member, in shingles. This also bounds the number of members per slice when texts are short.
LEAST_WEIGHT = 1_024
_SPLITS_PER_ID_FILE = 16


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    hashes: int = 160,
    slice_weight: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row, dropping other columns.

    Documents match when the exact Jaccard similarity of their shingle sets is at least ``percent``. ``component_id`` is
    the lowest id in the connected component, and that document is the one kept. A text with fewer than
    ``shingle_words`` words is one shingle; a null or blank text has none and matches nothing. Rows that share an id are
    one document, which can match through any of its texts. A row with a null id matches nothing and is kept.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ParameterError(
            f"Expected 1 to 100 percent and at least one word, got {percent} and {shingle_words}"
        )
    minhash = MinHash(percent, shingle_words, hashes)

    @arrow_udf("struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        return apply_in_chunks(minhash.sketch, batch)

    corpus = documents.select(
        col("doc_id").cast("bigint").alias("node"), whole_text().alias("text")
    )
    spark = documents.sparkSession
    with session_settings(spark, SMALL_BATCH_CONF), scratch_tables(spark) as save:
        sketches = save(with_struct_fields(corpus, compute_sketch("text")).drop("text"))
        # Shuffle partitions are sized for text. Writing one file per partition for id-only tables is mostly overhead.
        num_id_files = max(
            len(sketches.inputFiles()) // _SPLITS_PER_ID_FILE,
            spark.sparkContext.defaultParallelism,
        )

        def save_ids(df: DataFrame) -> DataFrame:
            return save(df.repartition(num_id_files))

        valid_sketches = sketches.filter(
            col("node").isNotNull() & (col("n_shingles") > 0)
        )
        sets = save(_deduplicate_shingle_sets(valid_sketches))
        exact_edges = join_group_aggregates(
            valid_sketches,
            sets.select("digest", col("node").alias("parent")),
            ["digest"],
        )
        exact_edges = save_ids(
            exact_edges.select("node", "parent").filter(col("node") != col("parent"))
        )

        assignments = save_ids(
            _assign_slices(save_ids(_build_neighbourhoods(sets)), slice_weight)
        )
        texts = save(corpus.join(assignments, "node", "left_semi").distinct())
        edges = save_ids(
            _link_blocks(
                assignments.withColumn("component", col("node")),
                ["hub", "slice"],
                texts,
                minhash,
            )
        )
        components = find_connected_components(exact_edges.unionByName(edges), save_ids)

        multi_slice_members = assignments.filter(
            (col("slices") > 1) & (col("node") != col("hub"))
        )
        if not multi_slice_members.isEmpty():
            slice_pairs = _assign_slice_pairs(
                save_ids(
                    _find_unresolved_members(
                        multi_slice_members, components, texts, minhash, save
                    )
                ),
                slice_weight,
            )
            edges = save_ids(
                _link_blocks(slice_pairs, ["hub", "first", "second"], texts, minhash)
            )
            components = (
                components
                if edges.isEmpty()
                else _merge_components(
                    components, find_connected_components(edges, save_ids)
                )
            )
        groups = sketches.join(components, "node", "left").select(
            col("node").alias("doc_id"),
            "n_shingles",
            coalesce("parent", "node").alias("component_id"),
            col("parent").isNull().alias("kept"),
        )
        return pin(groups.repartition(num_id_files))


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep one row, with its original columns, per group that ``near_duplicate_groups`` finds with ``options``.

    The lowest id is kept and, if that id is repeated, the row whose text sorts first. Ties are broken by the remaining
    columns cast to string, so a retried task keeps the same row. All rows with a null id are kept.
    """
    id_col = temp_column_name(documents, "listed")
    rank_col = temp_column_name(documents, "place")
    groups = near_duplicate_groups(documents, **options).dropna(subset="doc_id")
    id_counts = groups.groupBy(col("doc_id").alias(id_col), "kept").count()
    # Only dropped or repeated ids need handling. If they are few enough to broadcast, the other texts are not shuffled.
    duplicate_ids = pin(id_counts.filter(~col("kept") | (col("count") > 1)))
    rows_with_id = documents.filter(col("doc_id").isNotNull())
    join_condition = col("doc_id") == col(id_col)
    unique_rows = rows_with_id.join(
        broadcast_if_small(duplicate_ids.select(id_col)), join_condition, "left_anti"
    )
    repeated_rows = rows_with_id.join(
        broadcast_if_small(duplicate_ids.filter("kept").select(id_col)),
        join_condition,
        "left_semi",
    )
    repeated_rows = repeated_rows.withColumn(
        rank_col, struct("*").dropFields("text").cast("string")
    )
    ranked = repeated_rows.withColumn(
        rank_col,
        row_number().over(Window.partitionBy("doc_id").orderBy("text", rank_col)),
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return unique_rows.union(deduplicated).union(
        documents.filter(col("doc_id").isNull())
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        greatest(any_value("n_shingles"), lit(LEAST_WEIGHT)).alias("weight"),
        any_value("buckets").alias("buckets"),
    )


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return (``hub``, ``node``, ``weight``) for the members of non-singleton buckets, including the hub itself."""
    entries = sets.select("node", "weight", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared_buckets = buckets.filter(col("hub") != col("last")).drop("last")
    return (
        join_group_aggregates(entries, shared_buckets, ["bucket"])
        .groupBy("hub", "node")
        .agg(F.max("weight").alias("weight"))
    )


def _slice_count(weight: Column, num_members: Column, slice_weight: int) -> Column:
    return least(ceil(weight / slice_weight), num_members)


def _slice_id(num_slices: Column) -> Column:
    return pmod(xxhash64("hub", "node"), num_slices)


def _assign_slices(members: DataFrame, slice_weight: int) -> DataFrame:
    """Hash each member to one ``slice`` of its neighbourhood's ``slices``, and replicate the hub to all of them."""
    is_hub = col("node") == col("hub")
    num_slices = col("slices")
    required_slices = _slice_count(F.sum("weight"), count("*"), slice_weight).alias(
        "slices"
    )
    slice_ids = when(is_hub, sequence(lit(0), num_slices - 1)).otherwise(
        array(_slice_id(num_slices))
    )
    with_slice_counts = join_group_aggregates(
        members, members.filter(~is_hub).groupBy("hub").agg(required_slices), ["hub"]
    )
    return with_slice_counts.withColumn("slice", explode(slice_ids))


def _link_blocks(
    seats: DataFrame, block: list[str], texts: DataFrame, minhash: MinHash
) -> DataFrame:
    block_texts = seats.join(texts, "node").select(*block, "component", "text")
    return block_texts.groupBy(*block).applyInArrow(
        lambda table: minhash.link(table), "node bigint, parent bigint"
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    save: Save,
) -> DataFrame:
    """Return the members, with their ``component``, that may have a match the per-slice pass missed."""
    member_texts = texts.join(members, "node", "left_semi").join(
        components, "node", "left"
    )
    labelled = member_texts.select(
        "node", coalesce("parent", "node").alias("component"), "text"
    )
    candidates = find_cross_component_candidates(labelled, minhash, save)
    return members.join(candidates, "node").select(
        "hub", "node", "weight", "component", "marginal"
    )


def _assign_slice_pairs(members: DataFrame, slice_weight: int) -> DataFrame:
    """Replicate members so that each pair of slices (``first``, ``second``) in a split neighbourhood is compared.

    The ``camp`` column labels a group of members with no new matches among themselves: either a component or, when
    null, the marginal members. The group with the largest weight gets its own slices, numbered last, which do not need
    to be compared with each other.
    """
    group_labels = when(col("marginal"), array("component", lit(None))).otherwise(
        array("component")
    )
    group_sizes = members.withColumn("camp", explode(group_labels)).groupBy(
        "hub", "camp"
    )
    group_sizes = group_sizes.agg(
        F.sum("weight").alias("weight"), count("*").alias("members")
    )
    main_group = F.max(struct("weight", "members", "camp"))
    other_totals = [
        total(measure, col("camp").isNotNull()) - main_group[measure]
        for measure in ("weight", "members")
    ]
    slice_counts = group_sizes.groupBy("hub").agg(
        main_group["camp"].alias("main"),
        _slice_count(main_group["weight"], main_group["members"], slice_weight).alias(
            "main_slices"
        ),
        _slice_count(*other_totals, slice_weight).alias("other_slices"),
    )
    in_main_group = coalesce(col("component") == col("main"), "marginal")
    main_slices = col("main_slices")
    other_slices = col("other_slices")
    slice_id = when(in_main_group, other_slices + _slice_id(main_slices)).otherwise(
        _slice_id(other_slices)
    )
    paired_slice_ids = sequence(
        lit(0), other_slices + when(in_main_group, 0).otherwise(main_slices) - 1
    )
    assignments = join_group_aggregates(
        members, slice_counts.filter(other_slices > 0), ["hub"]
    ).withColumn("partner", explode(paired_slice_ids))
    return assignments.withColumns(
        {"first": least(slice_id, "partner"), "second": greatest(slice_id, "partner")}
    )


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update the node-to-root mapping ``components`` with ``merges``, which maps old roots to new roots."""
    remapped = join_group_aggregates(
        components, merges.toDF("parent", "new_parent"), ["parent"], "left"
    )
    return remapped.select(
        "node", coalesce("new_parent", "parent").alias("parent")
    ).unionByName(merges)
