"""Learned binary codes, and exact search for all codes within a Hamming radius.

Codes are learned by iterative quantization (Gong and Lazebnik, 2011). Search uses multi-index
hashing (Norouzi, Punjani and Fleet, 2012).
"""

from dataclasses import dataclass

import numpy as np

from fabgauge.llm.arrays import sizes_to_offsets, concat_ranges, sorted_unique

CODE_BITS = 64
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantizer:
    """Encodes a unit vector as the signs of its rotated principal components."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, seed: int = 0) -> "Quantizer":
        """Learn the rotation that minimizes the sign quantization error of the unit vectors."""
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        reduced = centred @ components
        # With fewer dimensions than bits, the rotation maps into a higher-dimensional space.
        rotation = np.random.default_rng(seed).normal(
            size=(reduced.shape[1], CODE_BITS)
        )
        for _ in range(_ROTATION_STEPS):
            signs = np.where(reduced @ rotation > 0, 1.0, -1.0)
            u, _, vh = np.linalg.svd(reduced.T @ signs, full_matrices=False)
            rotation = u @ vh
        return cls(centre, components @ rotation)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector, packed into a uint64."""
        bits = (unit_vectors - self.centre) @ self.projection > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _extract_substrings(codes: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (codes >> shift & 2**width - 1).astype(np.intp)


class _SubstringTable:
    """Lookup table of row indices (`rows`), sorted by a `width`-bit substring of their codes."""

    def __init__(self, codes: np.ndarray, rows: np.ndarray, shift: int, width: int):
        self._rows = rows
        self._shift = shift
        self._mask = 2**width - 1
        keys = _extract_substrings(codes, shift, width)
        self._sizes = np.bincount(keys, minlength=2**width)
        self._starts = sizes_to_offsets(self._sizes)
        hamming_weights = np.bitwise_count(np.arange(2**width))
        self._flips = np.argsort(hamming_weights, kind="stable")
        self._flips_within = np.cumsum(
            np.bincount(hamming_weights, minlength=CODE_BITS + 1)
        )

    def probe(self, code: int, radius: int) -> np.ndarray:
        keys = (code >> self._shift & self._mask) ^ self._flips[
            : self._flips_within[radius]
        ]
        return self._rows[concat_ranges(self._starts[keys], self._sizes[keys])]


class MultiIndex:
    """Multi-index hash with one table per code substring of about log2(len(codes)) bits.

    The tables' sort `orders` can be persisted and passed back in to skip sorting.
    """

    def __init__(self, codes: np.ndarray, orders: np.ndarray | None = None):
        num_tables = -(-CODE_BITS // max(len(codes).bit_length() - 1, 8))
        bit_offsets = [CODE_BITS * i // num_tables for i in range(num_tables + 1)]
        spans = [
            (start, end - start) for start, end in zip(bit_offsets, bit_offsets[1:])
        ]
        if orders is None:
            orders = np.argsort(
                [_extract_substrings(codes, *span) for span in spans]
            ).astype(np.int32)
        self._codes, self.orders = codes, orders
        self._tables = [
            _SubstringTable(codes, rows, *span) for rows, span in zip(orders, spans)
        ]

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance `radius` of `code`.

        Splits `radius + 1` into per-substring thresholds. By the pigeonhole principle, every match
        is below the threshold in some substring, so probing each at `threshold - 1` finds it.
        """
        base, remainder = divmod(radius + 1, len(self._tables))
        thresholds = (base + (i < remainder) for i in range(len(self._tables)))
        rows = np.concatenate(
            [
                table.probe(code, threshold - 1)
                for table, threshold in zip(self._tables, thresholds)
                if threshold
            ]
        )
        return sorted_unique(
            rows[np.bitwise_count(self._codes[rows] ^ np.uint64(code)) <= radius]
        )
