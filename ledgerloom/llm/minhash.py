"""Shingle sets, their MinHash signatures, and near-duplicate matching within one bounded block of texts."""

import math
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ledgerloom.llm.words import (
    WHITESPACE_DELIMITERS,
    sizes_to_offsets,
    extend_hashes,
    hash_ngrams,
    offsets_to_row_indices,
    iter_chunk_slices,
    run_start_mask,
    tokenize_texts,
)

# Maximum probability that LSH banding rejects a pair exactly at the threshold. Also applies to the signature filter.
FALSE_NEGATIVE_RATE = 1e-8
_SHINGLE_BATCH_SIZE = 512


class MinHash:
    """Finds texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace and A-Z is lowercased. Shingles are identified by 64-bit hashes. LSH bands are
    as wide, and the signature filter as strict, as ``FALSE_NEGATIVE_RATE`` allows for the number of hash functions.
    """

    def __init__(self, percent: int, shingle_words: int, hashes: int) -> None:
        self.percent = percent
        self.shingle_words = shingle_words
        # Multiply-add-shift with random odd multipliers is a universal family (Dietzfelbinger et al., 1997).
        multipliers, self._addends = np.random.default_rng(0).integers(
            2**64, size=(2, hashes, 1), dtype=np.uint64
        )
        self._multipliers = multipliers | np.uint64(1)
        threshold = percent / 100
        widths = [
            width
            for width in range(1, hashes + 1)
            if (1 - threshold**width) ** (hashes // width) <= FALSE_NEGATIVE_RATE
        ]
        if not widths:
            raise ValueError(
                f"{hashes} hashes are too few to find every link at {percent} percent"
            )
        self.band_width = max(widths)
        self.bands = hashes // self.band_width
        binomial_pmf = (
            math.comb(hashes, k) * threshold**k * (1 - threshold) ** (hashes - k)
            for k in range(hashes)
        )
        self.least_agreement = sum(
            cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle counts as one shingle."""
        sets = []
        for chunk in iter_chunk_slices(texts):
            words = tokenize_texts(texts[chunk], WHITESPACE_DELIMITERS)
            hashes = words.hashes()
            text_indices = offsets_to_row_indices(words.bounds)
            ngrams, positions = hash_ngrams(
                hashes, text_indices, range(self.shingle_words)
            )
            ngrams_by_text = np.split(
                ngrams, np.searchsorted(positions, words.bounds[1:-1])
            )
            for shingles, (start, end) in zip(
                ngrams_by_text, pairwise(words.bounds), strict=False
            ):
                if 0 < end - start < self.shingle_words:
                    shingles = hash_ngrams(
                        hashes[start:end], text_indices[start:end], range(end - start)
                    )[0]
                shingles.sort()
                sets.append(shingles[run_start_mask(shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set: the minimum of each hash function over its shingles."""
        minima = np.full((len(sets), len(self._multipliers)), 2**64 - 1, np.uint64)
        for row_minima, shingles in zip(minima, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                values = (
                    self._multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                values += self._addends
                np.minimum(row_minima, values.min(axis=1), out=row_minima)
        return (minima >> np.uint64(32)).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys of each signature, one hash per band."""
        banded = signatures[:, : self.bands * self.band_width]
        band_ids = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64), (len(signatures), 1)
        )
        return reduce(extend_hashes, np.hsplit(banded, self.band_width), band_ids).view(
            np.int64
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with ``n_shingles``, a ``digest`` of its shingle set, and its LSH ``buckets``."""
        sets = self.shingle_sets(texts)
        fields = {
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            "buckets": pa.array(
                list(self.buckets(self.signatures(sets))), pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def link(self, block: pa.Table) -> pa.Table:
        """Return edges (``node``, ``parent``) that merge the ``component`` labels of matching texts.

        There is at most one edge per text. Two texts that are not yet connected match if they share an LSH bucket,
        pass the signature filter, and reach the Jaccard threshold on their full shingle sets.
        """
        initial_labels = block["component"].to_numpy()
        labels = initial_labels.copy()
        sets = self.shingle_sets(block["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = self.signatures(sets)
        bitsets = _shared_shingle_bitsets(sets)
        buckets = self.buckets(signatures)
        for row in np.flatnonzero(sizes):
            candidates = np.flatnonzero(labels[:row] != labels[row])
            candidates = candidates[(buckets[candidates] == buckets[row]).any(axis=1)]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1)
                >= self.least_agreement
            ]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlap
                >= self.percent * (sizes[candidates] + sizes[row] - overlap)
            ]
            if len(matches):
                labels_to_merge = labels[[*matches, row]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed = labels != initial_labels
        return pa.table({"node": initial_labels[changed], "parent": labels[changed]})


def _shared_shingle_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset over the shingles found in multiple sets; only those can be in an intersection."""
    _, shingle_ids, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    shared_mask = is_shared[shingle_ids]
    rows = offsets_to_row_indices(
        sizes_to_offsets([len(shingles) for shingles in sets])
    )[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits.reshape(-1),
        rows * bits.shape[1] + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return bits
