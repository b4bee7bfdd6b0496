"""A hierarchical navigable small-world graph over unit vectors.

Many queries walk the graph at once: each step works on arrays over all of them.
"""

from __future__ import annotations

import numpy as np

# Links of a node, and how many times smaller each layer is than the one below.
LINKS, SHRINK = 24, 16
# Nodes of the beam that one step expands.
STEP = 4


class SmallWorld:
    """``vectors`` are unit rows in random order.  Layer k holds the first n / SHRINK**k of them;
    ``layers[k][i]`` lists the neighbours of i there, closest first, filled up with -1."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        if layers is None:
            sizes = [len(vectors)]
            while sizes[-1] > SHRINK:
                sizes.append(sizes[-1] // SHRINK)
            layers = []
            self.layers = layers
            for size in reversed(sizes):  # the layer above leads into the one that is being built
                layers.insert(0, np.full((size, LINKS), -1, np.int32))
                self._fill(layers[0])
        self.layers = layers

    def _fill(self, links: np.ndarray) -> None:
        """Inserts nodes in batches that at most double the layer."""
        start = 0
        while start < len(links):
            end = min(len(links), max(2 * start, 64), start + 1024)
            new = np.arange(start, end)
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -2)
            nearest = np.argsort(-among, 1)[:, :LINKS]
            ids, close = new[nearest], np.take_along_axis(among, nearest, 1)
            if start:
                found, near = self.search(self.vectors[new], 2 * LINKS, inserted=start)
                ids, close = np.concatenate([ids, found], 1), np.concatenate([close, near], 1)
            links[new] = self._varied(ids, close)
            self._link_back(links, new)
            start = end

    def _varied(self, ids: np.ndarray, close: np.ndarray) -> np.ndarray:
        """Of each row's candidates, closest first, those that are closer to the row's node than
        to any taken before; places left over go to the closest others."""
        order = np.argsort(-close, 1, kind="stable")
        ids, close = np.take_along_axis(ids, order, 1), np.take_along_axis(close, order, 1)
        there = (ids >= 0) & (close > -2)
        candidates = self.vectors[np.where(there, ids, 0)]
        between = candidates @ candidates.transpose(0, 2, 1)
        taken = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            covered = np.where(taken, between[:, k], -2).max(1) > close[:, k]
            taken[:, k] = there[:, k] & ~covered & (taken.sum(1) < LINKS)
        rank = np.argsort(np.where(taken, 0, np.where(there, 1, 2)), 1, kind="stable")[:, :LINKS]
        chosen = np.where(np.take_along_axis(there, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        full = np.full((len(ids), LINKS), -1, np.int32)
        full[:, :chosen.shape[1]] = chosen
        return full

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        source, target = np.repeat(new, LINKS), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        close = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-close, target))
        source, target = source[order], target[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        incoming = np.full((len(nodes), LINKS), -1, np.int32)
        fits = place < LINKS
        incoming[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
        incoming[(incoming[:, :, None] == links[nodes][:, None]).any(2)] = -1
        ids = np.concatenate([links[nodes], incoming], 1)
        near = np.einsum("ijk,ik->ij", self.vectors[np.maximum(ids, 0)], self.vectors[nodes])
        links[nodes] = self._varied(ids, np.where(ids >= 0, near, -2))

    def search(self, queries: np.ndarray, beam: int, inserted: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids, cosines) of the ``beam`` nearest nodes met, closest first; -1 where there are fewer."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            entry = self._walk(queries, links, entry, 4)[0][:, :4]
        ids, close = self._walk(queries, self.layers[0], entry, beam)
        if inserted is not None:
            close[ids >= inserted] = -2
        return ids, close

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for no node
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        ids[:, :entry.shape[1]] = entry[:, :beam]
        close = np.where(ids >= 0, np.einsum("ijk,ik->ij", self.vectors[ids], queries), -2).astype(np.float32)
        seen[rows, ids] = True
        open_ = ids >= 0
        active = np.arange(len(queries))
        while len(active):
            at, score = ids[active], np.where(open_[active], close[active], -3)
            best = np.argpartition(-score, min(STEP, beam) - 1, 1)[:, :STEP]
            usable = np.take_along_axis(score, best, 1) > -3
            open_[active[:, None], best] = False
            following = np.where(usable[:, :, None], links[np.where(usable, np.take_along_axis(at, best, 1), 0)], -1).reshape(len(active), -1)
            following = np.sort(following, 1)
            following[:, 1:][following[:, 1:] == following[:, :-1]] = -1
            following[seen[active[:, None], following]] = -1
            seen[active[:, None], following] = True
            near = np.einsum("ijk,ik->ij", self.vectors[following], queries[active], optimize=True)
            near[following < 0] = -2
            every = np.concatenate([close[active], near], 1)
            keep = np.argpartition(-every, beam - 1, 1)[:, :beam]
            close[active] = np.take_along_axis(every, keep, 1)
            ids[active] = np.take_along_axis(np.concatenate([at, following], 1), keep, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], following >= 0], 1), keep, 1)
            active = active[open_[active].any(1)]
        order = np.argsort(-close, 1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(close, order, 1)
