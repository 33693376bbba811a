"""Suffix arrays by linear grouping construction.

The first phase sorts the suffixes into groups by their longest Lyndon prefix.
Groups are taken from the highest to the lowest; each suffix of a group points to
its previous smaller suffix, whose known prefix then grows by the group's own, so
that it moves to a new group just above its old one.  The second phase reads the
array from its start and lets every placed suffix emit, along those pointers, the
suffixes that follow it within their groups.  No ranks are computed anew.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(text: list[int]) -> tuple[list[list[int]], list[int], list[int]]:
    """Final groups from the highest to the lowest, each suffix's group and its pointer."""
    members: list[list[int]] = [[] for _ in range(max(text) + 1)]
    for at, symbol in enumerate(text):
        members[symbol].append(at)
    group = list(text)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1] = -1
    # nearest[i + 1] leads to the nearest suffix at or left of i that is still to be grouped.
    nearest = list(range(len(text) + 1))
    pointer = [-1] * len(text)
    done, current = [], len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            nearest[i + 1] = i
        counts: dict[int, int] = {}
        for i in own:
            at = i
            while nearest[at] != at:
                nearest[at] = at = nearest[nearest[at]]
            pointer[i] = at - 1
            if at:
                counts[at - 1] = counts.get(at - 1, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in counts.items():
            moves.setdefault((-count, group[j]), []).append(j)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            new = len(members)
            members.append(moved)
            for j in moved:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        done.append(own)
        current = below[current]
    return done, group, pointer


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of integers >= 0, in ascending order."""
    text = [*(np.asarray(symbols, dtype=np.int64) + 1).tolist(), 0]  # a least symbol ends the text
    groups, group, pointer = _lyndon_groups(text)
    free, start = {}, 0
    for own in reversed(groups):
        if own:
            free[group[own[0]]] = start
            start += len(own)
    order, placed = [0] * len(text), bytearray(len(text))
    order[0] = len(text) - 1
    placed[-1] = 1
    for rank in range(len(text)):
        at = order[rank] - 1
        while at >= 0 and not placed[at]:
            place = free[group[at]]
            order[place] = at
            free[group[at]] = place + 1
            placed[at] = 1
            at = pointer[at]
    return np.array(order[1:], dtype=np.int64)
