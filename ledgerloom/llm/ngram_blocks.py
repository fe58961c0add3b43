"""Task-level helpers that extract n-grams from texts and map n-gram counts back to word positions.

A *block* is a few megabytes of whole documents. It lists its distinct n-grams as 64-bit hashes, and an n-gram's index
in that list is its *slot*. An n-gram can only be known if both of its (n-1)-grams are, so when a block is scored, other
n-grams of ``MIN_PRUNED_NGRAM_LENGTH`` or more words are pruned from the list.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.packing import pack, unpack
from ledgerloom.llm.words import (
    WHITESPACE_DELIMITERS,
    sizes_to_offsets,
    hash_ngrams,
    offsets_to_row_indices,
    iter_chunk_slices,
    run_start_mask,
    tokenize_texts,
)

BLOCK_SCHEMA = "doc_ids array<bigint>, n_words bigint, lengths binary, vocabulary binary, codes binary"
MARKED_BLOCK_SCHEMA = (
    "block bigint, lengths binary, vocabulary binary, codes binary, known_at binary"
)
NGRAM_LIST_SCHEMA = "block bigint, first_slot int, grams array<bigint>, uses array<int>"
KNOWN_SLOT_SCHEMA = "block bigint, slots binary, counts binary"
WORD_LIST_SCHEMA = "block bigint, row int, doc_id bigint, counts array<bigint>, contexts array<bigint>, matched array<int>"

# Nearly every word is known, so checking unigrams first would prune few bigrams.
MIN_PRUNED_NGRAM_LENGTH = 3


class _Occurrences(NamedTuple):
    """A block's candidate n-grams of one length in slot order, plus a per-word mask of where known n-grams start."""

    starts: np.ndarray
    opens_slot: np.ndarray
    counts: np.ndarray
    known_at: np.ndarray


def _unpack_all(packed_arrays: Iterable[pa.BinaryScalar]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *(unpack(packed.as_py()) for packed in packed_arrays)]
    )


def _decode_block_words(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and document offsets of a single block."""
    vocabulary, codes, lengths = (
        _unpack_all(block[name]) for name in ("vocabulary", "codes", "lengths")
    )
    return vocabulary[codes], sizes_to_offsets(lengths)


def encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and encode rows (``doc_id``, ``text``) as ``BLOCK_SCHEMA`` rows."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], block_bytes):
            words = tokenize_texts(batch["text"][chunk], WHITESPACE_DELIMITERS)
            ids = batch["doc_id"][chunk]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                    "n_words": [len(words.codes)],
                    "lengths": [pack(np.diff(words.bounds))],
                    "vocabulary": [pack(words.vocabulary_hashes())],
                    "codes": [pack(words.codes)],
                }
            )


def mark_known_ngrams(block: pa.Table, known_slots: pa.Table, length: int) -> pa.Table:
    """Return the block as a ``MARKED_BLOCK_SCHEMA`` row, with a bitmap of where known n-grams of ``length`` start."""
    hashes, offsets = _decode_block_words(block)
    *_, longest = _iter_occurrences(
        hashes,
        offsets_to_row_indices(offsets),
        known_slots,
        range(MIN_PRUNED_NGRAM_LENGTH - 1, length + 1),
    )
    bitmap = pa.array([np.packbits(longest.known_at).tobytes()])
    return block.select(["block", "lengths", "vocabulary", "codes"]).append_column(
        "known_at", bitmap
    )


def list_ngrams(
    batches: Iterator[pa.RecordBatch], length: int, sweep: int, sweeps: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts in one of ``sweeps`` hash ranges, as ``NGRAM_LIST_SCHEMA``.

    If a block has a ``known_at`` bitmap for the previous length, it is used to prune n-grams that cannot be known.
    """
    range_starts = np.arange(sweeps, dtype=np.uint64) * np.uint64((2**64 - 1) // sweeps)
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        (hashes, offsets), known_at = _decode_block_words(block), None
        if "known_at" in block.column_names:
            known_at = np.unpackbits(
                np.frombuffer(block["known_at"][0].as_py(), np.uint8)
            ).view(bool)
        ngrams, counts = np.unique(
            _candidate_ngrams(
                hashes, offsets_to_row_indices(offsets), length, known_at
            )[0],
            return_counts=True,
        )
        start, end = np.append(np.searchsorted(ngrams, range_starts), len(ngrams))[
            sweep : sweep + 2
        ]
        yield pa.record_batch(
            {
                "block": block["block"],
                "first_slot": pa.array([start], pa.int32()),
                "grams": pa.ListArray.from_arrays(
                    [0, end - start], ngrams[start:end].view(np.int64)
                ),
                "uses": pa.ListArray.from_arrays(
                    [0, end - start], counts[start:end].astype(np.int32)
                ),
            }
        )


def _candidate_ngrams(
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    length: int,
    shorter_known_at: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, starts = hash_ngrams(hashes, doc_indices, range(length))
    if length < MIN_PRUNED_NGRAM_LENGTH or shorter_known_at is None:
        return ngrams, starts
    candidates = np.flatnonzero(shorter_known_at[starts] & shorter_known_at[starts + 1])
    return ngrams[candidates], starts[candidates]


def _iter_occurrences(
    hashes: np.ndarray, doc_indices: np.ndarray, known_slots: pa.Table, lengths: range
) -> Iterator[_Occurrences]:
    """For each length, map the counts in a block's ``KNOWN_SLOT_SCHEMA`` rows to the positions of their n-grams."""
    known_at = None
    for length in lengths:
        ngrams, starts = _candidate_ngrams(hashes, doc_indices, length, known_at)
        sort_order, is_slot_start = _group_equal_ngrams(ngrams)
        starts = starts[sort_order]
        slots_for_length = known_slots.filter(
            known_slots["length"].to_numpy() == length
        )
        counts_by_slot = np.zeros(len(ngrams), np.int64)
        known_at = np.zeros(len(hashes), bool)
        counts_by_slot[_unpack_all(slots_for_length["slots"])] = _unpack_all(
            slots_for_length["counts"]
        )
        counts = counts_by_slot[np.cumsum(is_slot_start) - 1]
        known_at[starts] = counts > 0
        yield _Occurrences(starts, is_slot_start, counts, known_at)


def bundle_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition of rows (``block``, ``slot``, ``count``) into ``KNOWN_SLOT_SCHEMA`` rows to cut shuffle size."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    blocks, slots, counts = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    sort_order = np.argsort(blocks, kind="stable")
    rows_by_block = np.split(
        sort_order, np.flatnonzero(run_start_mask(blocks[sort_order]))[1:]
    )
    yield pa.record_batch(
        {
            "block": [blocks[rows[0]] for rows in rows_by_block],
            "slots": [pack(slots[rows]) for rows in rows_by_block],
            "counts": [pack(counts[rows]) for rows in rows_by_block],
        }
    )


def find_longest_known_ngrams(
    block: pa.Table,
    known_slots: pa.Table,
    order: int,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Build ``WORD_LIST_SCHEMA`` rows from a block and its ``KNOWN_SLOT_SCHEMA`` rows of every ``length``.

    For each word, the result holds the length of the longest known n-gram ending at that word, the count of that
    n-gram, and the count of its context. An unknown word gets 0, 0 and the total number of words counted.
    """
    hashes, offsets = _decode_block_words(block)
    doc_indices = offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    context_counts = prefix_counts = (total_words - lengths * leave_one_out)[
        doc_indices
    ]
    counts = np.zeros(len(hashes), np.int64)
    match_lengths = np.zeros(len(hashes), np.int32)
    occurrences_by_length = _iter_occurrences(
        hashes, doc_indices, known_slots, range(1, order + 1)
    )
    for length, (starts, is_slot_start, ngram_counts, _) in enumerate(
        occurrences_by_length, 1
    ):
        if leave_one_out:
            doc_ngram_ids = np.cumsum(
                is_slot_start | run_start_mask(doc_indices[starts])
            )
            ngram_counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        counts_by_word = np.zeros(len(hashes), np.int64)
        counts_by_word[starts + length - 1] = ngram_counts
        is_known = counts_by_word > 0
        counts = np.where(is_known, counts_by_word, counts)
        context_counts = np.where(is_known, prefix_counts, context_counts)
        match_lengths[is_known], prefix_counts = length, np.roll(counts_by_word, 1)
    list_columns = {
        "counts": counts,
        "contexts": context_counts,
        "matched": match_lengths,
    }
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(lengths)),
            "row": np.arange(len(lengths), dtype=np.int32),
            "doc_id": block["doc_ids"][0].values,
            **{
                name: pa.ListArray.from_arrays(offsets.astype(np.int32), values)
                for name, values in list_columns.items()
            },
        }
    )


def _group_equal_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the n-grams and a mask of where each run of equal n-grams starts.

    Sorting values is much faster than an argsort, so the indices are packed into the low bits of the hashes. A stable
    argsort then only has to correct the few positions whose order depends on the overwritten bits.
    """
    index_mask = np.uint64(2 ** len(ngrams).bit_length() - 1)
    approx_order = (
        np.sort(ngrams & ~index_mask | np.arange(len(ngrams), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    values = ngrams[approx_order]
    correction = np.argsort(values, kind="stable")
    return approx_order[correction], run_start_mask(values[correction])
