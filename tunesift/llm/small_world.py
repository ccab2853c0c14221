"""A hierarchical navigable small-world graph on arrays, built and searched for many vectors at once."""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 16
RATIO = 16
TOP = 512


def select_diverse(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of candidates sorted by nearness: those nearer to the vector than to any one already taken, then the nearest.

    ``found`` holds their numbers, -1 for none, ``near`` their cosines with the vector.
    """
    rows = np.arange(len(found))
    kept, count = np.full((len(found), most), -1), np.zeros(len(found), np.int64)
    taken = np.zeros(found.shape, bool)
    for j in range(found.shape[1]):
        own = found[:, j]
        between = np.einsum("rmd,rd->rm", vectors[kept], vectors[own])
        between[kept < 0] = -2
        good = (own >= 0) & (count < most) & (between.max(axis=1) < near[:, j])
        kept[rows[good], count[good]] = own[good]
        taken[good, j] = True
        count += good
    rest = ~taken & (found >= 0)
    place = count[:, None] + np.cumsum(rest, axis=1) - 1
    row, column = np.nonzero(rest & (place < most))
    kept[row, place[row, column]] = found[row, column]
    return kept


class SmallWorld:
    """Layers hold the first n, n / 16, ... vectors; the top one is small enough to be compared whole."""

    def __init__(self, vectors: np.ndarray, width: int = 24):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(-(-sizes[-1] // RATIO))
        self.top, self.layers = sizes[-1], []
        for size in reversed(sizes[:-1]):
            links = np.full((size, 2 * NEIGHBOURS), -1)
            self.layers.append(links)
            done = 0
            while done < size:
                # the first vectors see all before them; later ones come in growing groups
                new = np.arange(done, min(size, max(TOP, done + done // 3)))
                if done < TOP:
                    near = vectors[new] @ vectors[new].T
                    near[new, new] = -2
                    found = np.argsort(-near, axis=1)[:, :width]
                    near = np.take_along_axis(near, found, axis=1)
                    found = np.where(near > -2, found, -1)
                else:
                    found, near = self.search(vectors[new], width, done)
                self._link(links, new, found, near)
                done = int(new[-1]) + 1

    def _link(self, links: np.ndarray, new: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        for i in range(0, len(new), 2048):
            part = slice(i, i + 2048)
            links[new[part], :NEIGHBOURS] = select_diverse(self.vectors, found[part], near[part], NEIGHBOURS)
        to, own = links[new, :NEIGHBOURS].ravel(), np.repeat(new, NEIGHBOURS)
        own, to = own[to >= 0], to[to >= 0]
        near = np.einsum("nd,nd->n", self.vectors[own], self.vectors[to])
        order = np.lexsort((-near, to))
        to, own = to[order], own[order]
        node, first, count = np.unique(to, return_index=True, return_counts=True)
        rank = np.arange(len(to)) - np.repeat(first, count)
        wide = links.shape[1]
        more = np.full((len(node), wide), -1)
        row = np.repeat(np.arange(len(node)), count)
        more[row[rank < wide], rank[rank < wide]] = own[rank < wide]
        for i in range(0, len(node), 2048):
            at = node[i:i + 2048]
            both = np.concatenate([links[at], more[i:i + 2048]], axis=1)
            both.sort(axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            near = np.einsum("rcd,rd->rc", self.vectors[both], self.vectors[at])
            near[both < 0] = -2
            order = np.argsort(-near, axis=1)
            both, near = np.take_along_axis(both, order, axis=1), np.take_along_axis(near, order, axis=1)
            full = both[:, wide] >= 0
            kept = both[:, :wide].copy()
            if full.any():
                kept[full] = select_diverse(self.vectors, both[full], near[full], wide)
            links[at] = kept

    def search(self, queries: np.ndarray, width: int, below: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest vectors found for each query, nearest first, and their cosines.

        -1 stands where fewer are found. With ``below``, only vectors before that number are seen.
        """
        out = []
        step = max(16, (1 << 15) // width)
        for i in range(0, len(queries), step):
            own = queries[i:i + step]
            seen = min(self.top, below or self.top)
            near = own @ self.vectors[:seen].T
            most = min(width, seen)
            found = np.argpartition(-near, most - 1, axis=1)[:, :most]
            near = np.take_along_axis(near, found, axis=1)
            for links in self.layers:
                found, near = self._walk(links, own, found, near, width)
            order = np.argsort(-near, axis=1)
            out.append((np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)))
        pad = [(np.pad(f, ((0, 0), (0, width - f.shape[1])), constant_values=-1),
                np.pad(n, ((0, 0), (0, width - n.shape[1])), constant_values=-2)) for f, n in out]
        return np.concatenate([f for f, _ in pad]), np.concatenate([n for _, n in pad])

    def _walk(self, links: np.ndarray, queries: np.ndarray, found: np.ndarray, near: np.ndarray,
              width: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of the best vectors not yet followed until the beam holds none."""
        rows = len(queries)
        beam = np.full((rows, width), -1)
        score = np.full((rows, width), -2, np.float32)
        beam[:, :found.shape[1]], score[:, :found.shape[1]] = found, near
        followed = beam < 0
        active = np.arange(rows)
        at_once = min(at_once, width)
        while len(active):
            own, value, past = beam[active], score[active], followed[active]
            open_value = np.where(past, -2, value)
            pick = np.argpartition(-open_value, at_once - 1, axis=1)[:, :at_once]
            chosen = np.where(np.take_along_axis(open_value, pick, axis=1) > -2,
                              np.take_along_axis(own, pick, axis=1), -1)
            going = (chosen >= 0).any(axis=1)
            if not going.all():
                active, own, value, past = active[going], own[going], value[going], past[going]
                pick, chosen = pick[going], chosen[going]
                if not len(active):
                    break
            np.put_along_axis(past, pick, True, axis=1)
            new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            for column in range(width):
                new[new == own[:, column, None]] = -1
            fresh = np.einsum("rcd,rd->rc", self.vectors[new], queries[active])
            fresh[new < 0] = -2
            own = np.concatenate([own, new], axis=1)
            value = np.concatenate([value, fresh], axis=1)
            past = np.concatenate([past, new < 0], axis=1)
            best = np.argpartition(-value, width - 1, axis=1)[:, :width]
            beam[active] = np.take_along_axis(own, best, axis=1)
            score[active] = np.take_along_axis(value, best, axis=1)
            followed[active] = np.take_along_axis(past, best, axis=1)
        return beam, score
