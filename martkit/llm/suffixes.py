"""Sort the suffixes of a text block by block with a difference cover, to find equal strings in it.

Every seventh, and of every seven the second and fourth, suffix is ranked first. For any two places there is
then a shift below seven that takes both to ranked ones. So the other suffixes need no long comparisons: they
are sorted by their first eight bytes, one block of leading bytes at a time, and where these tie the ranks a
few bytes on decide. Memory is bounded by the ranks and one block, however long the repeats are.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 7, (0, 1, 3)
BLOCK_SUFFIXES = 1 << 20
_SHIFT = [[next(d for d in range(PERIOD) if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(COVER)) for b in range(PERIOD)]
          for a in range(PERIOD)]


def _lead(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as a number that sorts like them."""
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[at].view(">u8").ravel().astype(np.uint64)


def _cover_ranks(padded: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix of the cover by its first ``length`` bytes or more; 0 elsewhere and past the end."""
    size = len(padded) - 8
    at = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
    ranks = np.zeros(size + 2 * length + PERIOD, np.int64)
    ranks[at] = np.unique(_lead(padded, at), return_inverse=True)[1] + 1
    depth, step = 8, PERIOD
    while depth < length:
        ranks[at] = np.unique(ranks[at] * (size + 1) + ranks[at + step], return_inverse=True)[1] + 1
        depth, step = depth + step, 2 * step
    return ranks


def _places(group: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How many of the suffixes ``at`` sort before each, by group and then by the ranks that both can reach."""
    before = np.zeros(len(at), np.int64)
    base = int(ranks.max()) + 1
    members = [np.flatnonzero(at % PERIOD == r) for r in range(PERIOD)]
    for a, mine in enumerate(members):
        for b, others in enumerate(members):
            mine_at, others_at = (group[m] * base + ranks[at[m] + _SHIFT[a][b]] for m in (mine, others))
            before[mine] += np.searchsorted(np.sort(others_at), mine_at)
    return before


def equal_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each string of ``length`` (8 or more) bytes at ``starts``: equal strings have equal numbers."""
    number = np.arange(len(starts))
    padded = np.append(data, np.zeros(8, np.uint8))
    ranks, lead = _cover_ranks(padded, length), _lead(padded, starts)
    edges = np.unique(np.sort(lead[::64])[BLOCK_SUFFIXES // 64::max(1, BLOCK_SUFFIXES // 64)])
    block = np.searchsorted(edges, lead, "right")
    for b in range(len(edges) + 1):
        order = np.flatnonzero(block == b)
        order = order[np.argsort(lead[order], kind="stable")]
        group = np.cumsum(np.append(0, np.diff(lead[order]) != 0))[:len(order)]
        tied = np.bincount(group)[group] > 1 if len(order) else np.zeros(0, bool)
        order, group = order[tied], group[tied]
        if len(order):
            order = order[np.argsort(_places(group, starts[order], ranks), kind="stable")]
            new = np.zeros(len(order) - 1, bool)
            for k in (*range(0, length - 8, 8), length - 8):
                new |= np.diff(_lead(padded, starts[order] + k)) != 0
            head = np.flatnonzero(np.append(True, new))
            number[order] = np.repeat(order[head], np.diff(np.append(head, len(order))))
    return number
