"""BagMinHash signatures: the share of equal components estimates the weighted Jaccard similarity.

The weight range of every element is cut into blocks [0,1), [1,2), [2,4), [4,8) and so on.
Each block has its own Poisson process of points in time, whose rate is the block's
width; a point has a random weight level and a random component of the signature. An
element of weight w takes part in the points below level w. A component of the signature
is the earliest point that falls to it, so two bags agree there as often as their weights
overlap. Points are only drawn up to the time by which all components have one.
"""

from __future__ import annotations

import numpy as np

_STEP, _MIX1, _MIX2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _random(seed: np.ndarray) -> np.ndarray:
    """64 random bits for each seed."""
    x = seed + _STEP
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def _unit(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from random bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(bag: np.ndarray, element: np.ndarray, weight: np.ndarray, n_bags: int, size: int,
               patience: float = 3.0) -> np.ndarray:
    """A row of ``size`` components per bag; each bag must have an element.

    ``bag``, ``element`` and ``weight`` (whole numbers from 1) have an entry for each
    distinct element of each bag.
    """
    blocks = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    row = np.repeat(np.arange(weight.size), blocks)
    block = np.arange(row.size) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    width = np.where(block == 0, 1, 2.0 ** (block - 1))
    low = np.where(block == 0, 0, width)
    bags, top = bag[row], weight[row]
    state = _random(element[row] ^ _random(block.astype(np.uint64)))
    limit = (size * (np.log(size) + patience) / np.bincount(bag, weight, n_bags))[bags]

    time = np.zeros(row.size)
    first, points = np.full(n_bags * size, np.inf), []
    while row.size:
        state = _random(state)
        time = time - np.log(_unit(state)) / width
        live = time <= limit
        bags, top, width, low, limit, state, time = (x[live] for x in (bags, top, width, low, limit, state, time))
        row = bags
        if not row.size:
            break
        place = _random(state ^ _MIX2)
        counts = low + width * _unit(_random(place)) <= top
        slot = bags[counts] * size + (place[counts] % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time[counts])
        points.append((slot, time[counts], place[counts]))
    drawn = np.zeros(n_bags * size, np.uint64)
    for slot, at, place in points:
        won = at == first[slot]
        drawn[slot[won]] = place[won]
    drawn = drawn.reshape(n_bags, size)

    open_bags = np.flatnonzero(np.isinf(first).reshape(n_bags, size).any(axis=1))
    if open_bags.size:
        mine = np.isin(bag, open_bags)
        drawn[open_bags] = signatures(np.searchsorted(open_bags, bag[mine]), element[mine], weight[mine],
                                      open_bags.size, size, patience * 2)
    return drawn


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two bags, each given as its sorted distinct elements and their counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / (a[1].sum() + b[1].sum() - both))
