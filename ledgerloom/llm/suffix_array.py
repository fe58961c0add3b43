"""Build a word-level suffix array for one shard of training data and search it for test set suffixes."""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.words import run_start_mask, expand_ranges

END_OF_TEXT = -1


class Matches(NamedTuple):
    """Matches between a shard and the test texts. Memory scales with input size, not the number of occurrence pairs.

    Attributes:
        runs: One (start, length, first start in the query) row per match not contained in a longer one, sorted by
            start.
        windows: One (start in the query, low, high) row per minimum-length match, which occurs at ``order[low:high]``.
            Together they identify every test text that matches at a given shard position.
        order: The suffix array.
    """

    runs: np.ndarray
    windows: np.ndarray
    order: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. Symbols must be non-negative and the last one unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        starts = suffix_array[tied]
        keys = rank[starts] << 32 | rank[np.minimum(starts + prefix_length, size - 1)]
        sort_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        rank[starts] = tied[is_group_start][np.cumsum(is_group_start) - 1]
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffix_array


def find_longest_matches(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> Matches:
    """Search the suffix array of ``symbols`` for every suffix of ``query``.

    Each test text in ``query`` ends with ``END_OF_TEXT``, and a match starting at query position i must be at least
    ``min_lengths[i]`` words long. The search is vectorized over all query suffixes: for each word, two binary searches
    narrow the matching range of the suffix array, and entries that leave the range match up to exactly that depth.
    Query suffixes with the same matched prefix share a range, which is visited only once.
    """
    prev_symbols = symbols[suffix_array - 1]
    prev_run_ids = np.cumsum(run_start_mask(prev_symbols))
    windows, (lengths, query_starts) = [np.empty((0, 3), np.int64)], np.zeros(
        (2, len(suffix_array)), np.int64
    )
    positions = np.flatnonzero(query != END_OF_TEXT)
    low = np.zeros_like(positions)
    high = np.full_like(positions, len(suffix_array))
    depth = 0
    while len(positions):
        word = query[positions + depth]
        new_low = _lower_bound(symbols[depth:], suffix_array, low, high, word)
        new_high = _lower_bound(symbols[depth:], suffix_array, new_low, high, word + 1)
        windows.append(
            np.column_stack([positions, low, high])[depth == min_lengths[positions]]
        )
        narrowed = np.flatnonzero(
            (depth >= min_lengths[positions]) & (new_high - new_low < high - low)
        )
        narrowed = narrowed[np.unique(low[narrowed], return_index=True)[1]]
        range_ids, indices = expand_ranges(low[narrowed], high[narrowed])
        lengths[suffix_array[indices]], query_starts[suffix_array[indices]] = (
            depth,
            positions[narrowed[range_ids]],
        )
        has_match = new_low < new_high
        positions = positions[has_match]
        low = new_low[has_match]
        high = new_high[has_match]
        depth = depth + 1
        # Prune a suffix if every occurrence is preceded by the previous query word: the longer suffix finds them all.
        is_left_maximal = (prev_run_ids[low] != prev_run_ids[high - 1]) | (
            prev_symbols[low] != query[positions - 1]
        )
        positions = positions[is_left_maximal]
        low = low[is_left_maximal]
        high = high[is_left_maximal]
    starts = np.flatnonzero(lengths)
    starts = starts[run_start_mask(np.maximum.accumulate(starts + lengths[starts]))]
    return Matches(
        np.column_stack([starts, lengths[starts], query_starts[starts]]),
        np.concatenate(windows),
        suffix_array,
    )


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range of ``suffix_array`` for the first index whose symbol is at least the target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low
