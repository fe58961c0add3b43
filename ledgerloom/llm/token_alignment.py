"""Align two tokenizations of the same texts, to transfer labels, logits or embeddings between tokenizers.

Byte offsets where an A token and a B token both end split a text into *groups*, and those two tokens form a *link*.
Texts are aligned within their partitions; only the counts of linked id pairs are shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, shiftright

from ledgerloom.llm.corpus import whole_text, with_struct_fields
from ledgerloom.llm.merge_path import find_overlaps
from ledgerloom.llm.vocabularies import LOADERS, Vocabulary
from ledgerloom.llm.words import sizes_to_offsets, iter_chunk_slices, slice_by_size
from ledgerloom.parameters import ParameterError

# A link is packed into one integer: (a_id << ID_BITS) | b_id.
ID_BITS = 32

_ALIGNMENT_SCHEMA = "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>, groups string, links array<bigint>"
_OVERLAPS_SCHEMA = "overlaps array<struct<a: int, b: int, bytes: int>>"
_ENCODE_BATCH_SIZE = 2**20
_LINK_BATCH_SIZE = 2**18


def align_tokens(
    documents: DataFrame, tokenizer_a: str, tokenizer_b: str, overlaps: bool = False
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers and add the alignment columns.

    - ``a_ids``, ``b_ids``: token ids. No special tokens are emitted; their strings are encoded as plain text.
    - ``a_cuts``, ``b_cuts``: the cumulative token count at the end of each group.
    - ``groups``: the token ids of each group as a string, e.g. ``7,8|3;9|4,5``.
    - ``links``: the id pair that ends each group, packed into one integer (see ``ID_BITS``).
    - ``overlaps``, if requested: the 0-based positions of each overlapping token pair and the overlap size in bytes.

    A tokenizer is a byte-level ``.json`` file or a SentencePiece ``.model`` file, which adds the prefix space itself.
    A text that is null, empty or does not round-trip through both tokenizers gets empty arrays, and its ``groups`` is
    ``''``. All rows are preserved, including duplicates and rows without an id, and other columns pass through unless
    their names collide with an output column. Each text is held in full in a single task, regardless of its length.
    """
    paths = [Path(tokenizer_a), Path(tokenizer_b)]
    if unsupported := [path.name for path in paths if path.suffix not in LOADERS]:
        raise ParameterError(
            f"Expected tokenizer files ending in {' or '.join(LOADERS)}, got {', '.join(unsupported)}"
        )
    broadcast_files = documents.sparkSession.sparkContext.broadcast(
        [(path.suffix, path.read_bytes()) for path in paths]
    )

    @arrow_udf(
        f"{_ALIGNMENT_SCHEMA}, {_OVERLAPS_SCHEMA}" if overlaps else _ALIGNMENT_SCHEMA
    )
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = [LOADERS[suffix](model) for suffix, model in broadcast_files.value]
        for texts in batches:
            for chunk in iter_chunk_slices(texts, _ENCODE_BATCH_SIZE):
                yield _align(texts[chunk], tokenizers, overlaps)

    return with_struct_fields(documents, align_batches(whole_text()))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per linked id pair, with ``link``, ``a_id``, ``b_id``, ``count`` and ``is_best``.

    All occurrences are counted, including those in duplicate rows. ``is_best`` marks the most frequent pair for each B
    id, including ties. In any link one token is a suffix of the other, so the row count is bounded by the total bytes
    of the two vocabularies, regardless of corpus size.
    """
    counts_df = (
        aligned_df.select(explode("links").alias("link")).groupBy("link").count()
    )
    pairs_df = counts_df.select(
        "link",
        shiftright("link", ID_BITS).alias("a_id"),
        (col("link") % 2**ID_BITS).alias("b_id"),
        "count",
    )
    return pairs_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Add ``n_best``, the number of a row's ``links`` marked ``is_best``, and ``count_sum``, the sum of link counts.

    Counts come from ``count_links`` over all rows, so ``aligned_df`` is read twice and should be materialized first.
    Rows without links get zeros.
    """
    link_counts = (
        count_links(aligned_df)
        .select("link", "is_best", "count")
        .toArrow()
        .sort_by("link")
    )
    broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in link_counts.columns]
    )

    @arrow_udf("n_best bigint, count_sum bigint")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sorted_links, *metrics = broadcast_counts.value
        for links in batches:
            sizes = pc.list_value_length(links).fill_null(0).to_numpy()
            for chunk in slice_by_size(sizes, _LINK_BATCH_SIZE):
                indices = np.searchsorted(
                    sorted_links, links[chunk].flatten().to_numpy()
                )
                sums = [
                    np.diff(
                        sizes_to_offsets(metric[indices])[
                            sizes_to_offsets(sizes[chunk])
                        ]
                    )
                    for metric in metrics
                ]
                yield pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return with_struct_fields(aligned_df, score_batches("links"))


def _encode_lossless(
    texts: pa.Array, tokenizers: list[Vocabulary]
) -> list[pa.ListArray]:
    """Return each tokenizer's ids, with empty lists for texts that do not round-trip through both tokenizers."""
    expected = pa.array(
        [f" {text}" if text else None for text in texts.to_pylist()], pa.binary()
    )
    encoded = [tokenizer.encode(texts) for tokenizer in tokenizers]
    is_lossless = pc.and_(
        *(
            pc.equal(tokenizer.decode(ids), expected)
            for tokenizer, ids in zip(tokenizers, encoded, strict=True)
        )
    )
    return [
        pc.if_else(is_lossless.fill_null(False), ids, pa.scalar([], ids.type))
        for ids in encoded
    ]


def _align(
    texts: pa.Array, tokenizers: list[Vocabulary], with_overlaps: bool
) -> pa.Array:
    """Align a batch as one concatenated sequence, which is safe because every text ends on a shared token boundary."""
    a_ids, b_ids = encoded = _encode_lossless(texts, tokenizers)
    a_ends, b_ends = (
        bounds[1:] for bounds in map(Vocabulary.byte_bounds, tokenizers, encoded)
    )
    overlaps = find_overlaps(a_ends, b_ends)
    group_ends = np.flatnonzero(np.diff(overlaps.group, append=-1))
    last_a = overlaps.a[group_ends]
    last_b = overlaps.b[group_ends]
    text_offsets = np.searchsorted(last_a, a_ids.offsets)
    group_strings = pc.binary_join_element_wise(
        _format_token_groups(a_ids, last_a), _format_token_groups(b_ids, last_b), "|"
    )
    links = (
        a_ids.values.to_numpy()[last_a].astype(np.int64) << ID_BITS
        | b_ids.values.to_numpy()[last_b]
    )
    fields = {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "a_cuts": _to_list_array(
            text_offsets, _to_local_positions(last_a, a_ids, text_offsets) + 1
        ),
        "b_cuts": _to_list_array(
            text_offsets, _to_local_positions(last_b, b_ids, text_offsets) + 1
        ),
        "groups": pc.binary_join(_to_list_array(text_offsets, group_strings), ";"),
        "links": _to_list_array(text_offsets, links),
    }
    if with_overlaps:
        text_offsets = np.searchsorted(overlaps.a, a_ids.offsets)
        positions = _to_local_positions(
            overlaps.a, a_ids, text_offsets
        ), _to_local_positions(overlaps.b, b_ids, text_offsets)
        sizes = np.diff(
            np.minimum(a_ends[overlaps.a], b_ends[overlaps.b]), prepend=0
        ).astype(np.int32)
        fields["overlaps"] = _to_list_array(
            text_offsets,
            pa.StructArray.from_arrays([*positions, sizes], ["a", "b", "bytes"]),
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _format_token_groups(ids: pa.ListArray, last_token_indices: np.ndarray) -> pa.Array:
    return pc.binary_join(
        _to_list_array(
            np.append(0, last_token_indices + 1), ids.values.cast(pa.string())
        ),
        ",",
    )


def _to_local_positions(
    positions: np.ndarray, ids: pa.ListArray, text_offsets: np.ndarray
) -> np.ndarray:
    return positions - np.repeat(ids.offsets.to_numpy()[:-1], np.diff(text_offsets))
