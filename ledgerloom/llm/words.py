"""Vectorized word tokenization and n-gram hashing for batches of text within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 2**20
_SPACE = ord(" ")


def _build_translation_table(delimiters: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the delimiters to spaces."""
    return bytes(_SPACE if byte in delimiters else byte for byte in range(256)).lower()


# Translation tables that split words on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_DELIMITERS = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_DELIMITERS = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across tasks."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in order."""
        return self.vocabulary_hashes()[self.codes]


def tokenize_texts(texts: pa.Array, delimiters: bytes) -> TokenizedTexts:
    """Split non-null texts into words on ``WHITESPACE_DELIMITERS`` or ``PUNCTUATION_DELIMITERS``, lowercasing A-Z."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    joined = b" ".join([b"", *encoded, b""]).translate(delimiters)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.append(np.flatnonzero(in_word[1:] != in_word[:-1]) + 1, len(joined))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    )
    words = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in encoded])
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        np.searchsorted(boundaries[:-1:2], text_starts),
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flattened list array, given its offsets."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ``[start, end)`` ranges into (range index, position) arrays with one entry per position."""
    offsets = sizes_to_offsets(ends - starts)
    range_indices = offsets_to_row_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element. The multiplier is 2**64 over the golden ratio."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += next_hashes
    return mixed


def hash_ngrams(
    hashes: np.ndarray, row_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of every n-gram that does not cross a text boundary.

    ``offsets`` are ascending relative word positions starting at 0: (0, 1) is a bigram, and (0, 2) skips one word.
    """
    num_ngrams = max(len(hashes) - offsets[-1], 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in offsets[1:]:
        ngram_hashes = extend_hashes(
            ngram_hashes + np.uint64(offset), hashes[offset : offset + num_ngrams]
        )
    positions = np.flatnonzero(row_indices[:num_ngrams] == row_indices[offsets[-1] :])
    return ngram_hashes[positions], positions


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices whose ``sizes`` sum to about ``target_size``."""
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return (slice(*bounds) for bounds in pairwise([0, *split_points, len(sizes)]))


def iter_chunk_slices(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Split a batch into slices of whole texts of about ``piece_bytes``, counting ``row_bytes`` of overhead per row."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + row_bytes, piece_bytes)


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, **sizes: int
) -> pa.Array:
    """Apply ``func`` chunk by chunk, so its peak memory scales with the longest text rather than the batch size."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_chunk_slices(texts, **sizes)]
    )
