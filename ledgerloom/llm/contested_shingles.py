"""Exact pruning of texts that cannot match another component. Cost scales with the number of texts, not pairs.

A shingle is *contested* if it occurs in at least two components. A text can match another component only if its
fraction of contested shingles reaches the similarity threshold. Each block of texts looks up each of its distinct
shingles once, batched into one row per hash range, so a very common shingle does not become a hot key.

The uncontested shingles of both texts in a pair count toward their union. In any matching pair, the text with fewer
uncontested shingles would therefore still pass the filter with twice as many. A text that would fail is *marginal*,
and two marginal texts never match. Texts that fill in the same template with unique words are a typical example.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from ledgerloom.llm.minhash import MinHash
from ledgerloom.llm.scratch import Save
from ledgerloom.llm.words import (
    sizes_to_offsets,
    offsets_to_row_indices,
    iter_chunk_slices,
)

_SHINGLES_PER_SHARD = 2_000_000
_BLOCK_SCHEMA = "nodes array<bigint>, components array<bigint>, sizes array<bigint>, shingles array<bigint>, total bigint"
_SHARD_REQUEST_SCHEMA = "block bigint, shard bigint, shingles array<bigint>, lowest array<bigint>, highest array<bigint>"
_SHARD_RESPONSE_SCHEMA = "block bigint, shard bigint, contested array<boolean>"


def find_cross_component_candidates(
    texts: DataFrame, minhash: MinHash, save: Save
) -> DataFrame:
    """Return ``node``, ``component`` and ``marginal`` for rows whose ``text`` may match another input component."""
    blocks = texts.mapInArrow(
        lambda batches: _build_shingle_blocks(batches, minhash), _BLOCK_SCHEMA
    )
    blocks = save(blocks.withColumn("block", monotonically_increasing_id()))
    shards = math.ceil(
        (blocks.agg(F.sum("total")).first()[0] or 1) / _SHINGLES_PER_SHARD
    )
    shards = max(shards, texts.sparkSession.sparkContext.defaultParallelism)
    requests = blocks.mapInArrow(
        lambda batches: _build_shard_requests(batches, shards), _SHARD_REQUEST_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _flag_contested_shingles, _SHARD_RESPONSE_SCHEMA
    )
    by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return by_block.applyInArrow(
        lambda block, block_responses: _filter_by_contested_share(
            block, block_responses, minhash.percent
        ),
        "node bigint, component bigint, marginal boolean",
    )


def _flatten_list_columns(
    table: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    return [
        pc.list_flatten(table[name]).to_numpy(zero_copy_only=False) for name in names
    ]


def _shingle_component_ranges(
    shingles: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles, the inverse indices, and the min and max component id of each distinct shingle."""
    distinct, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    group_min = min_ids[first_indices]
    group_max = max_ids[first_indices]
    np.minimum.at(group_min, inverse, min_ids)
    np.maximum.at(group_max, inverse, max_ids)
    return distinct, inverse, group_min, group_max


def _build_shingle_blocks(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        shingle_sets = minhash.shingle_sets(rows["text"])
        sizes = [len(shingle_set) for shingle_set in shingle_sets]
        yield pa.record_batch(
            {
                "nodes": [rows["node"].to_numpy()],
                "components": [rows["component"].to_numpy()],
                "sizes": [sizes],
                "shingles": [np.concatenate(shingle_sets).view(np.int64)],
                "total": [sum(sizes)],
            }
        )


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    shard_starts = np.array(
        [shard * 2**64 // shards - 2**63 for shard in range(shards)]
    )
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        shingles, components, sizes = _flatten_list_columns(
            block, "shingles", "components", "sizes"
        )
        component_ids = np.repeat(components, sizes)
        distinct, _, min_ids, max_ids = _shingle_component_ranges(
            shingles, component_ids, component_ids
        )
        offsets = np.append(
            np.searchsorted(distinct, shard_starts), len(distinct)
        ).astype(np.int32)
        list_columns = {"shingles": distinct, "lowest": min_ids, "highest": max_ids}
        yield pa.record_batch(
            {"block": pa.repeat(block["block"][0], shards), "shard": np.arange(shards)}
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in list_columns.items()
            }
        ).filter(np.diff(offsets) > 0)


def _flag_contested_shingles(shard: pa.Table) -> pa.Table:
    _, inverse, min_ids, max_ids = _shingle_component_ranges(
        *_flatten_list_columns(shard, "shingles", "lowest", "highest")
    )
    offsets = sizes_to_offsets(
        pc.list_value_length(shard["shingles"]).to_numpy()
    ).astype(np.int32)
    contested = pa.ListArray.from_arrays(offsets, (min_ids != max_ids)[inverse])
    return shard.select(["block", "shard"]).append_column("contested", contested)


def _filter_by_contested_share(
    block: pa.Table, responses: pa.Table, threshold_percent: int
) -> pa.Table:
    nodes, components, sizes, shingles = _flatten_list_columns(
        block, "nodes", "components", "sizes", "shingles"
    )
    (contested,) = _flatten_list_columns(responses.sort_by("shard"), "contested")
    text_idx = offsets_to_row_indices(sizes_to_offsets(sizes))[
        contested[np.unique(shingles, return_inverse=True)[1]]
    ]
    contested_counts = np.bincount(text_idx, minlength=len(sizes))
    marginal = 100 * contested_counts < threshold_percent * (
        2 * sizes - contested_counts
    )
    texts = pa.table({"node": nodes, "component": components, "marginal": marginal})
    return texts.filter(100 * contested_counts >= threshold_percent * sizes)
