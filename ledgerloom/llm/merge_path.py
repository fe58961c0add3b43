"""Merge the token end offsets of two tokenizations within a task using merge-path partitioning (Odeh et al., 2012).

A merge is a path through the grid of A and B tokens that reaches the d-th diagonal after d steps. Binary search finds
that point without performing the merge, so the path can be split into chunks with the same number of steps. The chunks
are independent and are merged in vectorized lockstep, whether they come from one long text or many short ones.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.words import sizes_to_offsets

MERGE_STEPS_PER_CHUNK = 64


class Overlaps(NamedTuple):
    """The indices of each pair of A and B tokens that share a byte, in text order, with the pair's group id."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the d smallest end offsets come from A. On ties, A comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        a_precedes_b = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[a_precedes_b]] = mid[a_precedes_b] + 1
        high[active[~a_precedes_b]] = mid[~a_precedes_b]
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_chunk: int = MERGE_STEPS_PER_CHUNK
) -> Overlaps:
    """Find the overlapping tokens of two tokenizations of the same bytes, given strictly increasing end offsets."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), steps_per_chunk)
    a = split_diagonals(a_ends, b_ends, diagonals)
    b = diagonals - a
    # Pad with empty tokens so that the last chunk can take as many steps as the others.
    a_offsets, b_offsets = (
        np.pad(np.append(0, ends), (0, steps_per_chunk), "edge")
        for ends in (a_ends, b_ends)
    )
    start = np.maximum(a_offsets[a], b_offsets[b])
    completed_groups = np.zeros_like(a)
    path = np.empty((3, steps_per_chunk, len(diagonals)), np.int32)
    has_overlap = np.empty(path.shape[1:], bool)
    for step in range(steps_per_chunk):
        a_end, b_end = a_offsets[a + 1], b_offsets[b + 1]
        end = np.minimum(a_end, b_end)
        path[:, step], has_overlap[step] = (a, b, completed_groups), start < end
        completed_groups += has_overlap[step] & (a_end == b_end)
        a = a + (a_end <= b_end)
        b = b + (a_end > b_end)
        start = end
    # Convert chunk-local group ids to global ids. A chunk's first group continues any group left open before it.
    path[2] += sizes_to_offsets(completed_groups)[:-1]
    return Overlaps(*(component.T[has_overlap.T] for component in path))
