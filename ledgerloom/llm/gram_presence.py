"""Character n-gram presence features, stored as a sparse matrix that does not saturate on long texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerloom.llm.words import (
    sizes_to_offsets,
    extend_hashes,
    offsets_to_row_indices,
    run_start_mask,
    expand_ranges,
)

MAX_NGRAM_LENGTH = 4
MAX_TEXTS = 2**16

_SPACE = ord(" ")
# Each entry is packed into one sort key: the text index in these bits, and the n-gram hash in the upper 48.
_TEXT_INDEX_MASK = np.uint64(MAX_TEXTS - 1)
_NGRAM_BATCH_SIZE = 2**12


class NgramPresence(NamedTuple):
    """Inverted index over sorted n-gram hashes: ``grams[i]`` occurs in the texts ``holders[bounds[i]:bounds[i + 1]]``.

    ``scales`` holds the factor that L2-normalizes each text's presence vector.
    """

    grams: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    scales: np.ndarray

    def rows(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one row per selected n-gram and one column per text."""
        row_indices, entry_indices = expand_ranges(
            self.bounds[ngram_indices], self.bounds[ngram_indices + 1]
        )
        dense = np.zeros((len(ngram_indices), len(self.scales)), np.float32)
        text_indices = self.holders[entry_indices]
        dense[row_indices, text_indices] = self.scales[text_indices]
        return dense

    def times(
        self, ngrams: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the presence vectors, in batches, by a matrix with one row for each of the sorted ``ngrams``."""
        positions = np.searchsorted(ngrams, self.grams).clip(max=len(ngrams) - 1)
        matched = np.flatnonzero(ngrams[positions] == self.grams)
        return sum(
            (self.rows(batch).T @ get_rows(positions[batch])).astype(np.float64)
            for batch in iter_bands(matched)
        )


def iter_bands(indices: np.ndarray) -> Iterator[np.ndarray]:
    """Split the indices into batches that keep dense matrices small. Empty input yields one empty batch."""
    return (
        indices[start : start + _NGRAM_BATCH_SIZE]
        for start in range(0, len(indices) or 1, _NGRAM_BATCH_SIZE)
    )


def build_ngram_presence(texts: pa.Array) -> NgramPresence:
    """Build the n-gram presence matrix for at most ``MAX_TEXTS`` texts.

    Texts are lowercased, and each run of ASCII non-letters is collapsed to one space. Every text contains at least
    the single-space n-gram.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets([len(text) for text in padded])
    is_separator = (code_points < 128) & (
        (code_points < ord("a")) | (code_points > ord("z"))
    )
    keep_mask = ~(is_separator & np.roll(is_separator, 1))
    keep_mask[offsets[:-1]] = True
    code_points = np.where(is_separator, np.uint32(_SPACE), code_points)[keep_mask]
    text_indices = offsets_to_row_indices(offsets)[keep_mask].astype(np.uint16)

    hashes = np.zeros(len(code_points), np.uint64)
    entries = []
    for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        num_windows = len(code_points) - shift
        hashes = extend_hashes(hashes[:num_windows] + code_points[shift:], np.uint64(0))
        entries.append(
            (hashes & ~_TEXT_INDEX_MASK | text_indices[:num_windows])[
                text_indices[:num_windows] == text_indices[shift:]
            ]
        )
    entries = np.concatenate(entries)
    entries.sort()
    entries = entries[run_start_mask(entries)]
    ngrams = entries & ~_TEXT_INDEX_MASK
    postings = entries.astype(np.uint16)
    run_starts = np.flatnonzero(run_start_mask(ngrams))
    return NgramPresence(
        ngrams[run_starts],
        np.append(run_starts, len(ngrams)),
        postings,
        np.bincount(postings) ** np.float32(-0.5),
    )
