"""All pairs of unit vectors within a distance, by walking two cover trees at once.

A tree holds vectors in nested levels: every node's centre is one of its vectors
and also the centre of its first child, and the radius that a centre covers is
halved from level to level.  Two nodes that are further apart than their
covering radii allow are left out with all they hold; two nodes that are so
close that all of their vectors must be linked are counted without a look inside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Levels below the first one, whose radius is the distance of a link.
HALVINGS = 4
# Nodes with so few vectors are not divided.
SMALL_NODE = 8
# Numbers in one block of centres compared, and pairs of nodes that are gathered one by one.
BLOCK = 1 << 20
PAIRS = 1 << 15
# Bounds that decide for whole nodes leave room for rounding.
SLACK = 1e-6


def cover(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Number of the centre of each vector; a vector that no earlier centre covers becomes one."""
    least = 1 - radius**2 / 2
    centres = np.empty_like(vectors)
    of, many = np.empty(len(vectors), np.int64), 0
    for start in range(0, len(vectors), 256):
        batch = vectors[start : start + 256]
        own = np.full(len(batch), -1)
        if many:
            near = batch @ centres[:many].T
            own = np.where(near.max(axis=1) >= least, near.argmax(axis=1), -1)
        rest = np.flatnonzero(own < 0)
        close = batch[rest] @ batch[rest].T >= least
        for k, at in enumerate(rest.tolist()):
            if own[at] < 0:
                centres[many] = batch[at]
                own[rest[close[k] & (own[rest] < 0)]] = many
                own[at] = many
                many += 1
        of[start : start + 256] = own
    return of


@dataclass
class Level:
    """Nodes in order; each holds the vectors from its start to the next one's."""

    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray  # first child in the next level, with one more entry for the end


class CoverTree:
    """Unit ``vectors`` with their ``weights``; ``order`` is the place of each vector of the tree in what was given."""

    def __init__(self, vectors: np.ndarray, weights: np.ndarray, radius: float):
        order, starts, levels = np.arange(len(vectors)), np.zeros(1, np.int64), []
        for halving in range(HALVINGS + 1):
            ends = np.append(starts[1:], len(vectors))
            inner = []
            for node in np.flatnonzero(ends - starts > (SMALL_NODE if halving else 1)).tolist():
                here = slice(starts[node], ends[node])
                of = cover(vectors[order[here]], radius / 2**halving)
                order[here] = order[here][np.argsort(of, kind="stable")]
                inner.append(starts[node] + np.cumsum(np.bincount(of))[:-1])
            starts = np.sort(np.concatenate([starts, *inner]))
            levels.append(starts)
        levels.append(np.arange(len(vectors)))
        self.order, self.vectors = order, vectors[order]
        self.sums = np.append(0, np.cumsum(weights[order]))
        self.levels = []
        for starts, below in zip(levels, [*levels[1:], levels[-1]], strict=True):
            ends = np.append(starts[1:], len(vectors))
            cosines = np.einsum("ij,ij->i", self.vectors, self.vectors[np.repeat(starts, ends - starts)])
            radii = np.where(ends - starts > 1, np.sqrt(np.maximum(2 - 2 * np.minimum.reduceat(cosines, starts), 0)), 0.0)
            self.levels.append(Level(starts, ends, radii, np.searchsorted(below, np.append(starts, len(vectors)))))


class Groups:
    """Numbers joined into groups; ``root`` is the smallest number of each one's group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


class Links:
    """Links between the vectors of two trees, or within one that is given twice."""

    def __init__(self, one: CoverTree, other: CoverTree, similarity: float, groups: Groups, places: tuple[np.ndarray, np.ndarray]):
        self.trees, self.same = (one, other), one is other
        self.similarity, self.reach = similarity, np.sqrt(2 - 2 * similarity)
        self.groups, self.places = groups, [place[tree.order] for place, tree in zip(places, self.trees, strict=True)]
        self.changes = [np.zeros(len(tree.order) + 1, np.int64) for tree in self.trees]
        self.whole: list[set[tuple[int, int]]] = [set(), set()]
        self.open: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.compare(0, (0, len(one.levels[0].starts)), (0, len(other.levels[0].starts)))
        while self.open:
            self.descend(*self.open.pop())

    def counts(self) -> list[np.ndarray]:
        """Summed weights that each vector is linked with, as the vectors were given; a vector within one tree is not linked with itself."""
        out = []
        for tree, change in zip(self.trees, self.changes, strict=True):
            found = np.empty(len(tree.order), np.int64)
            found[tree.order] = np.cumsum(change[:-1]) - (np.diff(tree.sums) if self.same else 0)
            out.append(found)
        return out[:1] if self.same else out

    def compare(self, level: int, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Compare two ranges of nodes, a block of rows at a time."""
        one, other = (tree.levels[level] for tree in self.trees)
        right = self.trees[1].vectors[other.starts[slice(*b)]]
        furthest = other.radii[slice(*b)].max()
        step = max(1, BLOCK // len(right))
        for start in range(a[0], a[1], step):
            rows = slice(start, min(start + step, a[1]))
            cosines = self.trees[0].vectors[one.starts[rows]] @ right.T
            least = 1 - np.minimum(self.reach + one.radii[rows] + furthest + SLACK, 2) ** 2 / 2
            x, y = np.nonzero(cosines >= least[:, None])
            self.sift(level, x + start, y + b[0], cosines[x, y])

    def descend(self, level: int, x: np.ndarray, y: np.ndarray) -> None:
        """Compare the children of pairs of nodes."""
        one, other = (tree.levels[level].children for tree in self.trees)
        wide = other[y + 1] - other[y]
        sizes = (one[x + 1] - one[x]) * wide
        for k in np.flatnonzero(sizes > PAIRS).tolist():
            self.compare(level + 1, (one[x[k]], one[x[k] + 1]), (other[y[k]], other[y[k] + 1]))
        few = np.flatnonzero(sizes <= PAIRS)
        part = np.cumsum(sizes[few]) // PAIRS
        for rows in np.split(few, np.flatnonzero(np.diff(part)) + 1):
            pair = np.repeat(rows, sizes[rows])
            place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
            a, b = one[x[pair]] + place // wide[pair], other[y[pair]] + place % wide[pair]
            left, right = (tree.vectors[tree.levels[level + 1].starts[at]] for tree, at in zip(self.trees, (a, b), strict=True))
            self.sift(level + 1, a, b, np.einsum("ij,ij->i", left, right))

    def sift(self, level: int, x: np.ndarray, y: np.ndarray, cosines: np.ndarray) -> None:
        """Leave out pairs of nodes that are too far apart, count those that are near throughout, and keep the rest open."""
        if self.same:
            once = x <= y
            x, y, cosines = x[once], y[once], cosines[once]
        one, other = (tree.levels[level] for tree in self.trees)
        single = (one.ends[x] - one.starts[x] == 1) & (other.ends[y] - other.starts[y] == 1)
        apart = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        spread = one.radii[x] + other.radii[y]
        near = np.where(single, cosines >= self.similarity, apart + spread < self.reach - SLACK)
        self.count(level, x[near], y[near])
        unsure = ~single & ~near & (apart - spread <= self.reach + SLACK)
        if unsure.any():
            self.open.append((level, x[unsure], y[unsure]))

    def count(self, level: int, x: np.ndarray, y: np.ndarray) -> None:
        """Every vector of node x is linked with every vector of node y."""
        nodes = [(tree.levels[level].starts[at], tree.levels[level].ends[at]) for tree, at in zip(self.trees, (x, y), strict=True)]
        weights = [tree.sums[ends] - tree.sums[starts] for tree, (starts, ends) in zip(self.trees, nodes, strict=True)]
        twice = x != y if self.same else np.ones(len(x), bool)
        for side, some in ((0, np.ones(len(x), bool)), (1, twice)):
            starts, ends = nodes[side]
            change = self.changes[0 if self.same else side]
            np.add.at(change, starts[some], weights[1 - side][some])
            np.subtract.at(change, ends[some], weights[1 - side][some])
            for start, end in np.unique(np.stack([starts, ends], axis=1)[ends - starts > 1], axis=0).tolist():
                if (start, end) not in self.whole[side]:
                    self.whole[side].add((start, end))
                    members = self.places[side][start:end]
                    self.groups.join(members, np.full(len(members), members[0]))
        self.groups.join(self.places[0][nodes[0][0]], self.places[1][nodes[1][0]])
