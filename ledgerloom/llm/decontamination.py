"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds suffix arrays over shards of whole documents and searches them for every suffix of every benchmark
item, so the search shuffles no text. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Words are compared by value rather than by hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from ledgerloom.functions.columns import record
from ledgerloom.llm.corpus import (
    content_digest,
    whole_text,
    join_by_digest,
    with_struct_fields,
)
from ledgerloom.llm.packing import pack, unpack
from ledgerloom.llm.scratch import SMALL_BATCH_CONF, scratch_tables
from ledgerloom.llm.suffix_array import (
    END_OF_TEXT,
    Matches,
    find_longest_matches,
    build_suffix_array,
)
from ledgerloom.llm.words import (
    PUNCTUATION_DELIMITERS,
    TokenizedTexts,
    iter_chunk_slices,
    slice_by_size,
    run_start_mask,
    expand_ranges,
    tokenize_texts,
)
from ledgerloom.operators.joins import union_all
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import pin, session_settings

SHARD_BYTES = 4 * 2**20
_ITEMS_AT_ONCE = 2**19
_LISTS = ("matches", "items")
_MATCH = "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>"
_FINDS = f"n_words bigint, matches array<{_MATCH}>, items array<string>"
_SHARDS = "digests array<binary>, vocabulary array<binary>, codes binary, bounds binary, order binary"
# Each stored shard is one multi-megabyte row, and by default Parquet only checks the row group size every 100 rows.
_SHARD_ROWS = SMALL_BATCH_CONF | {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 * SHARD_BYTES),
}


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: float = 5,
    block_bytes: int = 16 * 2**20,
    list_items: bool = True,
) -> DataFrame:
    """Add columns describing each document's verbatim overlap with the benchmark items (``item_id``, ``text``).

    - ``matches``: the maximal matching spans (``start``, ``length``, ``item_id``, ``item_start``), measured in words
      with zero-based offsets. A span must have at least ``window`` words or cover a whole item. A span shared by
      several items is listed once, with the first of them.
    - ``n_words``; ``n_hit``, the number of words covered by any span; ``longest_match``.
    - ``items``: the ids of all matching items, sorted lexicographically. Empty if ``list_items`` is false.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Null and empty texts never match on either side. Duplicate items count once, and an item with a null id produces
    hits but is omitted from ``items``. The benchmark is broadcast in blocks of about ``block_bytes``, each of which
    contributes its own matches. Suffix arrays are built once, and materialized if there are several blocks.
    """
    if window < 1:
        raise ParameterError(f"window must be at least 1, got {window}")
    items = benchmark.select(col("item_id").cast("string"), whole_text().alias("text"))
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 16)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    blocks = [items.filter(block_id == block).distinct() for block in range(num_blocks)]
    if num_blocks == 1:
        result = with_struct_fields(
            documents,
            _build_search_column(_broadcast_block(blocks[0]), window, list_items),
        )
    else:
        result = join_by_digest(
            documents,
            whole_text(),
            _find_matches_by_digest(documents, blocks, window, list_items),
        )
    result = result.withColumn("matches", sort_array("matches")).withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
            "items": sort_array(array_distinct(array_compact("items"))),
        }
    )
    meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    return result.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags with the given options, preserving the input schema."""
    nested = documents.select("text", struct("*").alias("row"))
    flagged = find_contamination(nested, benchmark, list_items=False, **options)
    return flagged.filter(~col("contaminated")).select("row.*")


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the matching spans, which must be sorted by start offset."""

    def merge_span(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return record(
            words=acc["words"] + end - greatest(acc["end"], match["start"]), end=end
        )

    zero = lit(0).cast("bigint")
    return aggregate(matches, record(words=zero, end=zero), merge_span)["words"]


def _broadcast_block(block: DataFrame) -> Broadcast:
    items = block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    words = tokenize_texts(items["text"].combine_chunks(), PUNCTUATION_DELIMITERS)
    return block.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), tuple(words))
    )


def _build_search_column(block: Broadcast, window: int, list_items: bool) -> Column:
    @arrow_udf(_FINDS)
    def search_suffix_arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, words = block.value
        for texts in batches:
            for shard in iter_chunk_slices(texts, SHARD_BYTES):
                yield from search_shard(
                    texts[shard], item_ids, TokenizedTexts(*words), window, list_items
                )

    return search_suffix_arrays(whole_text())


def _find_matches_by_digest(
    documents: DataFrame, blocks: list[DataFrame], window: int, list_items: bool
) -> DataFrame:
    """Return the word count, matches and item ids of each distinct text. Executors hold only one block at a time."""
    spark = documents.sparkSession
    texts = documents.select(whole_text().alias("text")).withColumn(
        "digest", content_digest("text")
    )
    with session_settings(spark, _SHARD_ROWS), scratch_tables(spark) as save:
        shards = save(texts.mapInArrow(_index_shards, _SHARDS))
        results = []
        for block in map(_broadcast_block, blocks):
            block_result = _search_stored_shards(shards, block, window, list_items)
            # Keep unmatched texts for the first block only, so that every text gets a word count.
            filtered = (
                block_result.filter(size("matches") > 0) if results else block_result
            )
            results.append(save(filtered.dropDuplicates(["digest"])))
            block.destroy()
        array_aggs = [flatten(collect_list(name)).alias(name) for name in _LISTS]
        return pin(
            union_all(results)
            .groupBy("digest")
            .agg(F.max("n_words").alias("n_words"), *array_aggs)
        )


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[shard]
        for batch in batches
        for shard in iter_chunk_slices(batch["text"], SHARD_BYTES)
    ):
        words = tokenize_texts(rows["text"], PUNCTUATION_DELIMITERS)
        list_columns = {
            "digests": rows["digest"],
            "vocabulary": words.vocabulary.cast(pa.binary()),
        }
        int_arrays = {
            "codes": words.codes,
            "bounds": words.bounds,
            "order": build_suffix_array(_encode_symbols(words)),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {name: [pack(values)] for name, values in int_arrays.items()}
        )


def _search_stored_shards(
    shards: DataFrame, block: Broadcast, window: int, list_items: bool
) -> DataFrame:
    def search_suffix_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_ids, items = block.value
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            codes, bounds, order = (
                unpack(column[0].as_py()).view(np.int64) for column in shard.columns[2:]
            )
            words = TokenizedTexts(
                codes, shard["vocabulary"].flatten().cast(pa.large_binary()), bounds
            )
            digests = shard["digests"].flatten()
            for chunk in _search_suffix_array(
                words, order, item_ids, TokenizedTexts(*items), window, list_items
            ):
                yield pa.RecordBatch.from_struct_array(chunk).add_column(
                    0, "digest", digests[: len(chunk)]
                )
                digests = digests[len(chunk) :]

    return shards.mapInArrow(search_suffix_arrays, f"digest binary, {_FINDS}")


def search_shard(
    texts: pa.Array,
    item_ids: pa.Array,
    items: TokenizedTexts,
    window: int,
    list_items: bool,
) -> Iterator[pa.Array]:
    """Yield the word count, matches and item ids of each text in a shard, in chunks with a bounded number of items."""
    words = tokenize_texts(texts, PUNCTUATION_DELIMITERS)
    return _search_suffix_array(
        words,
        build_suffix_array(_encode_symbols(words)),
        item_ids,
        items,
        window,
        list_items,
    )


def _encode_symbols(words: TokenizedTexts) -> np.ndarray:
    """Append a unique sentinel to each document's word codes so that matches cannot cross document boundaries."""
    return np.insert(
        words.codes,
        words.bounds[1:],
        len(words.vocabulary) + np.arange(len(words.bounds) - 1),
    )


def _search_suffix_array(
    words: TokenizedTexts,
    order: np.ndarray,
    item_ids: pa.Array,
    items: TokenizedTexts,
    window: int,
    list_items: bool,
) -> Iterator[pa.Array]:
    shard_codes = (
        pc.index_in(items.vocabulary, value_set=words.vocabulary)
        .fill_null(END_OF_TEXT)
        .to_numpy()
    )
    query = np.insert(shard_codes[items.codes], items.bounds[1:], END_OF_TEXT)
    item_sizes = np.diff(items.bounds)
    found = find_longest_matches(
        _encode_symbols(words),
        order,
        query,
        np.repeat(np.minimum(item_sizes, window), item_sizes + 1),
    )

    starts, lengths, query_starts = found.runs.T
    text_idx, start = _locate_positions(starts, words.bounds)
    item_idx, item_start = _locate_positions(query_starts, items.bounds)
    spans = pa.StructArray.from_arrays(
        [start, lengths, item_ids.take(item_idx), item_start],
        ["start", "length", "item_id", "item_start"],
    )
    matches = _to_list_array(text_idx, len(words.bounds) - 1, spans)
    n_words = np.diff(words.bounds)
    matches_to_list = found if list_items else found._replace(windows=found.windows[:0])
    for chunk, text_idx, item_idx in _items_by_text(
        matches_to_list, words.bounds, items.bounds
    ):
        matched_items = _to_list_array(
            text_idx - chunk.start, chunk.stop - chunk.start, item_ids.take(item_idx)
        )
        yield pa.StructArray.from_arrays(
            [n_words[chunk], matches[chunk], matched_items], ["n_words", *_LISTS]
        )


def _items_by_text(
    found: Matches, text_bounds: np.ndarray, item_bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield consecutive slices of texts, each with its matching (text, item) index pairs.

    Texts and items are first mapped to the distinct passages they share, so the cross product for a passage that is
    common to many texts and items is expanded for only a few texts at a time.
    """
    ranges, passages = np.unique(found.windows[:, 1:], axis=0, return_inverse=True)
    passages, items = _deduplicate_pairs(
        passages, _locate_positions(found.windows[:, 0], item_bounds)[0]
    )
    offsets = np.searchsorted(passages, np.arange(len(ranges) + 1))
    passages, suffix_ranks = expand_ranges(*ranges.T)
    texts, passages = _deduplicate_pairs(
        _locate_positions(found.order[suffix_ranks], text_bounds)[0], passages
    )
    for chunk in slice_by_size(
        np.bincount(texts, np.diff(offsets)[passages], len(text_bounds) - 1),
        _ITEMS_AT_ONCE,
    ):
        pair_slice = slice(*np.searchsorted(texts, [chunk.start, chunk.stop]))
        pair_idx, item_positions = expand_ranges(
            offsets[passages[pair_slice]], offsets[passages[pair_slice] + 1]
        )
        yield chunk, *_deduplicate_pairs(
            texts[pair_slice][pair_idx], items[item_positions]
        )


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    return np.divmod(pairs[run_start_mask(pairs)], 2**32)


def _to_list_array(
    row_indices: np.ndarray, num_rows: int, entries: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), entries
    )


def _locate_positions(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert global positions, which include one sentinel after each text, to text indices and word offsets."""
    starts = bounds + np.arange(len(bounds))
    text_idx = np.searchsorted(starts, positions, side="right") - 1
    return text_idx, positions - starts[text_idx]
