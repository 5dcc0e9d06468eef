"""The cutting-stock problem by column generation.

Items of a few hundred sizes are to fill as few containers as possible. A pattern
says how many items of each size one container takes. A linear program finds how
often to use each of the patterns known so far; its dual prices say what an item
of each size is worth, and a knapsack filled for the greatest worth gives the next
pattern. Only the histogram of sizes matters, so the work doesn't grow with the
number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# The program ends when it is this close to the best possible number of containers.
GAP = 1e-3
# Inverted afresh after this many steps, to keep rounding errors small.
REFRESH = 200

Pattern = tuple[int, ...]


def fullest_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """How many items of each size (ascending) give a container the greatest total
    worth, by dynamic programming over the room that is used."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        best[room] = best[room - 1]
        if n:
            totals = best[room - sizes[:n]] + worth[:n]
            i = totals.argmax()
            if totals[i] > best[room]:
                best[room], last[room] = totals[i], i
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern, best[capacity]


def fractional_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, a column for each, and how often to use them to place ``counts``
    items of every size in the fewest containers, fractions allowed."""
    columns = np.diag(capacity // sizes).astype(np.float64)
    inverse, used = np.linalg.inv(columns), counts / np.diag(columns)
    for step in range(1, 100 * len(sizes)):
        worth = inverse.sum(axis=0)
        pattern, total = fullest_pattern(sizes, worth, capacity)
        # No solution needs fewer containers than the present ones divided by this worth.
        if total <= 1 + GAP:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.full(len(sizes), np.inf)
        ratios[rising] = used[rising] / change[rising]
        leaves = ratios.argmin()
        amount = ratios[leaves]
        columns[:, leaves] = pattern
        if step % REFRESH:
            row = inverse[leaves] / change[leaves]
            inverse -= np.outer(change, row)
            inverse[leaves] = row
            used = used - amount * change
            used[leaves] = amount
        else:
            inverse = np.linalg.inv(columns)
            used = inverse @ counts
        used = np.maximum(used, 0)
    return columns.astype(np.int64), used


def patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> dict[Pattern, int]:
    """Whole numbers of containers for each pattern that together take exactly
    ``counts`` items of the distinct ``sizes``, in ascending order.

    The linear program's numbers are rounded down. What is then left over, less than
    a container for each size, is placed largest first.
    """
    if not len(sizes):
        return {}
    columns, used = fractional_patterns(sizes, counts, capacity)
    whole = np.floor(used + 1e-6).astype(np.int64)
    found: Counter[Pattern] = Counter()
    left = counts.astype(np.int64).copy()
    for column, n in zip(columns.T, whole):
        # Never more than there are, whatever the rounding errors.
        n = min([int(n), *(left[column > 0] // column[column > 0]).tolist()])
        if n > 0:
            found[tuple(column.tolist())] += n
            left -= n * column
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes), np.int64)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        found[tuple(pattern.tolist())] += n
        left -= n * pattern
    return dict(found)
