"""Cover trees over small blocks of integer points, for Lloyd's algorithm.

A tree's centres are picked farthest first, so the centres picked before the distance
falls below ``radius / 2**level`` are a net of that level: every point lies within that
distance of one, and no two are closer. Points are stored in depth-first order, which
makes each subtree a range of rows and its sum the difference of two cumulative sums.

All distances are squared, of integers below 2**20 and thus exact in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CENTRES = 128


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    out = points @ (-2.0 * entries.T)
    out += np.einsum("ij,ij->i", points, points)[:, None]
    out += np.einsum("ij,ij->i", entries, entries)
    return out


def _net(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres picked farthest first, their distance when picked, and each point's nearest centre."""
    norms = np.einsum("ij,ij->i", points, points)
    centres, reach = [0], [np.inf]
    nearest = np.zeros(len(points), dtype=np.int64)
    gap = norms - 2.0 * (points @ points[0]) + norms[0]
    while len(centres) < CENTRES:
        far = int(gap.argmax())
        if gap[far] == 0:
            break
        reach.append(float(np.sqrt(gap[far])))
        other = norms - 2.0 * (points @ points[far]) + norms[far]
        closer = other < gap
        nearest[closer] = len(centres)
        np.minimum(gap, other, out=gap)
        centres.append(far)
    return np.array(centres), np.array(reach), nearest


def plant(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Depth-first order of the points, and the ancestor centre of each on every level.

    The second result has a row for each level, from the root down, and holds positions in
    the new order.
    """
    centres, reach, nearest = _net(points)
    at = nearest
    levels = [at]
    scale = reach[1] if len(reach) > 1 else 0.0
    steps = int(np.ceil(np.log2(scale / reach[-1]))) if scale else 0
    for step in range(steps - 1, -1, -1):
        size = int(np.searchsorted(-reach, -scale / 2.0**step, side="right"))
        parents = squared_distances(points[centres], points[centres[:size]]).argmin(axis=1)
        at = parents[at]
        levels.append(at)
    levels.append(np.zeros_like(at))
    order = np.lexsort(levels)
    place = np.empty(len(points), dtype=np.int64)
    place[order] = np.arange(len(points))
    return order, np.stack([place[centres[level[order]]] for level in reversed(levels)])


@dataclass
class CoverTree:
    """Points in depth-first order with the nodes of every level."""

    points: np.ndarray
    ancestors: np.ndarray

    def __post_init__(self):
        self.points = self.points.astype(np.float64)
        self.sums = np.zeros((len(self.points) + 1, self.points.shape[1]))
        np.cumsum(self.points, axis=0, out=self.sums[1:])
        self.levels = []
        split = np.zeros(len(self.points), dtype=bool)
        split[:1] = True
        for ancestor in self.ancestors:
            split[1:] |= ancestor[1:] != ancestor[:-1]
            starts = np.flatnonzero(split)
            gaps = self.points - self.points[ancestor]
            radii = np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", gaps, gaps), starts))
            self.levels.append((starts, ancestor[starts], radii))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of each point (the lower one of equals), and each entry's count and sum.

        A node goes to one entry as a whole if its second-nearest entry is farther from its
        centre by more than the node's diameter; otherwise its children are looked at, and
        below the last level its points.
        """
        size = len(self.points)
        chosen = np.zeros(size, dtype=np.int64)
        counts = np.zeros(len(entries), dtype=np.int64)
        sums = np.zeros(entries.shape)
        unsure = np.ones(size, dtype=bool)
        for starts, centres, radii in self.levels:
            ends = np.append(starts[1:], size)
            nodes = np.flatnonzero(unsure[starts])
            gaps = squared_distances(self.points[centres[nodes]], entries)
            best = gaps.argmin(axis=1)
            if len(entries) > 1:
                near = np.sqrt(np.partition(gaps, 1, axis=1)[:, :2])
                margin = near[:, 1] - near[:, 0]
            else:
                margin = np.full(len(nodes), np.inf)
            whole = (margin > 2 * radii[nodes] + 1e-6) | (radii[nodes] == 0)
            nodes, best = nodes[whole], best[whole]
            low, high = starts[nodes], ends[nodes]
            np.add.at(counts, best, high - low)
            np.add.at(sums, best, self.sums[high] - self.sums[low])
            inside = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            chosen[inside] = np.repeat(best, high - low)
            unsure[inside] = False
            if not unsure.any():
                return chosen, counts, sums
        left = np.flatnonzero(unsure)
        found = squared_distances(self.points[left], entries).argmin(axis=1)
        chosen[left] = found
        order = np.argsort(found, kind="stable")
        used, firsts = np.unique(found[order], return_index=True)
        counts += np.bincount(found, minlength=len(entries))
        sums[used] += np.add.reduceat(self.points[left[order]], firsts, axis=0)
        return chosen, counts, sums
