"""Suffix arrays in linear time, by grouping suffixes on their Lyndon prefixes.

Suffixes start in groups by first symbol. Groups are taken in descending order.
Each suffix of a group points to the nearest earlier suffix whose group has not
been taken yet, and that is smaller than itself. Suffixes that are pointed to
have their common prefix extended by that of the group, so they move to a new
group right above their old one. Once all groups are taken, one pass over the
order itself emits the suffixes of every group in their final order.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of small integers, in sorted order."""
    n = len(symbols)
    group, smaller = lyndon_groups(symbols)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    sizes = np.bincount(group)
    free = (np.cumsum(sizes) - sizes).tolist()
    group = group.tolist()
    order, waiting = [0] * n, bytearray(b"\1") * n
    suffix = n - 1
    for place in range(n):
        while suffix >= 0 and waiting[suffix]:
            waiting[suffix] = 0
            g = group[suffix]
            order[free[g]] = suffix
            free[g] += 1
            suffix = smaller[suffix]
        suffix = order[place] - 1
    while suffix >= 0 and waiting[suffix]:
        waiting[suffix] = 0
        order[free[group[suffix]]] = suffix
        suffix = smaller[suffix]
    return np.array(order)


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Rank of every suffix's Lyndon prefix, and the nearest earlier smaller suffix (-1: none)."""
    n = len(symbols)
    kinds, first = np.unique(symbols, return_inverse=True)
    group = first.tolist()
    by_kind, ends = np.argsort(first, kind="stable").tolist(), np.cumsum(np.bincount(first, minlength=len(kinds))).tolist()
    members = [by_kind[a:b] for a, b in zip([0, *ends], ends)]
    size = [len(m) for m in members]
    below, above = list(range(-1, len(kinds) - 1)), list(range(1, len(kinds) + 1))
    if kinds.size:
        above[-1] = -1
    smaller, taken = [-1] * n, bytearray(n)
    current, ranked = len(kinds) - 1, []
    while current >= 0:
        if size[current] == 1 and len(members[current]) == 1:
            suffix = members[current][0]
            to = suffix - 1
            while to >= 0 and taken[to]:
                to = smaller[to]
            smaller[suffix] = to
            taken[suffix] = 1
            if to >= 0 and size[old := group[to]] > 1:
                new = len(members)
                group[to] = new
                members.append([to])
                size.append(1)
                size[old] -= 1
                below.append(old)
                above.append(up := above[old])
                above[old] = below[up] = new
        elif size[current]:
            pointed = {}
            for suffix in members[current]:
                if group[suffix] != current:
                    continue
                to = suffix - 1
                while to >= 0 and taken[to]:
                    to = smaller[to]
                smaller[suffix] = to
                taken[suffix] = 1
                if to in pointed:
                    pointed[to] += 1
                elif to >= 0:
                    pointed[to] = 1
            moving = {}
            for to, times in pointed.items():
                if size[old := group[to]] > 1:
                    if (key := (times, old)) in moving:
                        moving[key].append(to)
                    else:
                        moving[key] = [to]
            for times, old in sorted(moving, reverse=True) if len(moving) > 1 else moving:
                moved = moving[times, old]
                if len(moved) == size[old]:
                    continue
                new = len(members)
                for to in moved:
                    group[to] = new
                members.append(moved)
                size.append(len(moved))
                size[old] -= len(moved)
                below.append(old)
                above.append(up := above[old])
                above[old] = below[up] = new
        ranked.append(current)
        current = below[current]
    rank = np.zeros(len(members), dtype=np.int64)
    rank[ranked[::-1]] = np.arange(len(ranked))
    return rank[np.array(group, dtype=np.int64)] if n else np.zeros(0, dtype=np.int64), smaller
