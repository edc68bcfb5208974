"""Repeated strings in a text from its Burrows-Wheeler transform, by breadth-first backward extension.

Suffixes that share a prefix of length d lie side by side in suffix order.  The
places where neighbours differ early are found first: a place where neighbours
share exactly d letters, put behind one more letter, is a place where they
share d + 1.  Each round thus derives the common prefixes of the next length
from the last, and the search stops at the length that is asked for; what no
round has parted by then shares at least that much.
"""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and each position's rank; suffixes must differ before the text's end."""
    n = len(codes)
    padded = np.concatenate([codes.astype(np.uint64), np.zeros(8, np.uint64)])
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(7):
        keys = (keys << np.uint64(9)) | padded[i:i + n]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    depth = 7
    while not fresh.all():
        tied = np.flatnonzero(~fresh | np.concatenate([~fresh[1:], [False]]))  # places that share their rank
        at = order[tied]
        after = np.where(at + depth < n, rank[np.minimum(at + depth, n - 1)] + 1, 0)
        keys = rank[at] * (n + 1) + after
        again = np.argsort(keys, kind="stable")
        order[tied], keys = at[again], keys[again]
        parted = np.concatenate([[True], keys[1:] != keys[:-1]])
        fresh[tied] = parted
        rank[order[tied]] = tied[np.flatnonzero(parted)[np.cumsum(parted) - 1]]
        depth *= 2
    return order, rank


def repeat_groups(codes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a number that it shares with all others where the same ``length`` codes start.

    ``codes`` are below 512; the last one must occur nowhere else.
    """
    order, rank = suffix_order(codes)
    n = len(codes)
    first = codes[order]
    parted = np.concatenate([[True], first[1:] != first[:-1]])  # neighbours with no letter in common
    before = codes[order - 1]  # the transform
    by_letter = np.argsort(before, kind="stable")
    same = np.concatenate([[False], before[by_letter][1:] == before[by_letter][:-1]])
    place = by_letter[same]
    previous = by_letter[np.flatnonzero(same) - 1]
    behind = rank[order[place] - 1]
    open_ = ~parted[behind]
    place, previous, behind = place[open_], previous[open_], behind[open_]
    for _ in range(length - 1):
        if not len(place):
            break
        seen = np.cumsum(parted, dtype=np.int32)
        reached = seen[place] != seen[previous]
        if not reached.any():
            break
        parted[behind[reached]] = True
        place, previous, behind = place[~reached], previous[~reached], behind[~reached]
    groups = np.empty(n, dtype=np.int64)
    groups[order] = np.cumsum(parted)
    return groups
