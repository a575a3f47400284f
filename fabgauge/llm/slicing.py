"""Nearest-neighbour search in an integer codebook by slicing (Nene and Nayar, 1997).

Entries are sorted along each dimension, and each sorted position stores a prefix bitmask of the
preceding entries. The entries within a radius of a point in one dimension form a range, whose mask
is the difference of two prefix masks. Intersecting the masks of all dimensions gives the entries
in a hypercube around the point, which contains every entry within that Euclidean distance.
"""

import numpy as np

from fabgauge.llm.arrays import find_run_offsets

_MAX_DISTANCE = np.iinfo(np.int64).max


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", differences, differences)


class SlicedCodebook:
    """A codebook of integer row vectors that supports batched nearest-neighbour search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        num_entries, num_dims = entries.shape
        order = np.argsort(entries.T, axis=1)
        self._coordinates = np.take_along_axis(entries.T, order, axis=1)
        one_hot = np.eye(num_entries, -(-num_entries // 64) * 64, dtype=bool)
        entry_masks = np.packbits(one_hot, axis=1, bitorder="little").view(np.uint64)
        self._prefixes = np.zeros(
            (num_dims, num_entries + 1, entry_masks.shape[1]), np.uint64
        )
        np.bitwise_or.accumulate(entry_masks[order], axis=1, out=self._prefixes[:, 1:])
        # The median nearest-neighbour Chebyshev distance gives small but rarely empty hypercubes.
        distances = np.sort([np.abs(entries - entry).max(axis=1) for entry in entries])
        self.initial_radius = int(np.median(distances[:, min(1, num_entries - 1)]))

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius in every dimension."""
        masks = np.tile(self._prefixes[0, -1], (len(points), 1))
        for values, coordinates, prefixes in zip(
            points.T, self._coordinates, self._prefixes
        ):
            start = coordinates.searchsorted(values - radii, "left")
            end = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[end] ^ prefixes[start]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index and squared distance. Ties go to the lower index.

        A point's search ends once its radius covers the distance to its best candidate. Otherwise
        the radius grows to that distance, or doubles if the hypercube was empty, and only the newly
        included entries are evaluated.
        """
        best_idx = np.zeros(len(points), np.int64)
        best_dist = np.full(len(points), _MAX_DISTANCE)
        rows = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        visited = np.uint64(0)
        while len(rows):
            masks = self.within(points[rows], radii)
            matched, entry_idx, sq_dist = self._best_candidates(
                points, rows, masks & ~visited
            )
            is_better = (sq_dist < best_dist[matched]) | (
                sq_dist == best_dist[matched]
            ) & (entry_idx < best_idx[matched])
            best_idx[matched[is_better]], best_dist[matched[is_better]] = (
                entry_idx[is_better],
                sq_dist[is_better],
            )
            best_radii = np.ceil(np.sqrt(best_dist[rows])).astype(np.int64)
            next_radii = np.where(
                best_dist[rows] == _MAX_DISTANCE, 2 * radii + 1, best_radii
            )
            is_active = next_radii > radii
            rows = rows[is_active]
            radii = next_radii[is_active]
            visited = masks[is_active]
        return best_idx, best_dist

    def _best_candidates(
        self, points: np.ndarray, rows: np.ndarray, masks: np.ndarray
    ) -> tuple:
        """Return the `rows` with non-empty masks, their nearest candidates and squared distances."""
        mask_idx, entry_idx = np.nonzero(
            np.unpackbits(
                masks.view(np.uint8), axis=1, count=len(self.entries), bitorder="little"
            )
        )
        sq_dist = _squared_norms(points[rows[mask_idx]] - self.entries[entry_idx])
        offsets = find_run_offsets(mask_idx)
        min_dist = np.minimum.reduceat(sq_dist, offsets[:-1]).repeat(np.diff(offsets))
        tied_idx = np.flatnonzero(sq_dist == min_dist)
        best_idx = tied_idx[find_run_offsets(mask_idx[tied_idx])[:-1]]
        return rows[mask_idx[best_idx]], entry_idx[best_idx], sq_dist[best_idx]
