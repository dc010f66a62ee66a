"""Suffix array, longest common prefix (LCP) and longest previous factor (LPF) construction within a single task."""

import numpy as np


def sort_suffixes(
    text: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by at least their first ``depth`` bytes, using prefix doubling.

    Returns the sorted positions and the LCP array: the bytes each suffix shares with its predecessor, up to ``depth``.
    """
    # ranks[k][i] is the sort key of the 2**k bytes starting at position i; the end-of-text sentinel has rank 0.
    ranks = [np.append(text.astype(np.int64) + 1, 0)]
    rank_bound = 257
    while (width := 1 << len(ranks) - 1) < depth:
        if rank_bound >= 1 << 31:
            unique_ranks, ranks[-1] = np.unique(ranks[-1], return_inverse=True)
            rank_bound = len(unique_ranks)
        next_ranks = ranks[-1] * rank_bound
        next_ranks[:-width] += ranks[-1][width:]
        ranks.append(next_ranks)
        rank_bound *= rank_bound
    suffixes = positions[np.argsort(ranks[-1][positions])]
    lcp = np.zeros(len(suffixes), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (
            rank[suffixes[:-1] + lcp[1:]] == rank[suffixes[1:] + lcp[1:]]
        ) << level
    return suffixes, np.minimum(lcp, depth)


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier prefix match for each sorted suffix.

    The LCP never increases with distance in the suffix array, so the best earlier match is the previous or next
    smaller position in that array. The position is undefined where the length is 0.
    """
    prev_length, prev_source = _previous_smaller(suffixes, lcp)
    next_length, next_source = map(
        np.flip, _previous_smaller(suffixes[::-1], np.roll(lcp[::-1], 1))
    )
    return np.maximum(prev_length, next_length), np.where(
        prev_length >= next_length, prev_source, next_source
    )


def _previous_smaller(
    suffixes: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the previous smaller position in the suffix array, and that position."""
    # Sparse table: level k holds the minima of the 2**k entries ending at each index. No match spans an LCP of 0.
    sparse_table = [(suffixes, lcp)]
    while sparse_table[-1][1].any():
        step = 1 << len(sparse_table) - 1
        sparse_table.append(
            tuple(
                np.append(mins[:step], np.minimum(mins[step:], mins[:-step]))
                for mins in sparse_table[-1]
            )
        )
    candidates = np.maximum(np.arange(len(suffixes)) - 1, 0)
    lengths = lcp.copy()
    for level, (min_position, min_lcp) in reversed(list(enumerate(sparse_table))):
        active = np.flatnonzero(min_position[candidates] > suffixes)
        lengths[active] = np.minimum(lengths[active], min_lcp[candidates[active]])
        candidates[active] = np.maximum(candidates[active] - (1 << level), 0)
    return lengths, suffixes[candidates]
