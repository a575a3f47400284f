"""Static range asymmetric numeral systems (rANS) entropy coding with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013) and Giesen, "Interleaved entropy coders" (2014).
Symbol `i` of a block belongs to lane `i % LANES`. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words. An encoded block is the lane states followed by that stream, so
it depends only on the frequency table. Coding is vectorized across blocks of equal length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fabgauge.llm.arrays import sizes_to_offsets

LANES = 64
_STATE_BYTES = 8 * LANES
_STATE_LOWER_BOUND = np.uint64(2**31)


@dataclass(frozen=True)
class FrequencyTable:
    """Sorted symbols with frequencies of at least 1 that sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "FrequencyTable":
        """Build a normalized frequency table from `values`, which must not be empty."""
        counts = np.bincount(values)
        symbols = np.flatnonzero(counts)
        total = 2 ** max(16, len(symbols).bit_length() + 4)
        frequencies = 1 + counts[symbols] * (total - len(symbols)) // len(values)
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(symbols.astype("<u4"), frequencies.astype("<u4"))

    def _ranges(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Return log2 of the total frequency, and each symbol's cumulative and own frequency."""
        cum_freqs = sizes_to_offsets(self.frequencies).astype(np.uint64)
        return int(cum_freqs[-1]).bit_length() - 1, cum_freqs[:-1], np.diff(cum_freqs)

    def encode(self, blocks: np.ndarray) -> list[bytes]:
        """Encode each row of a symbol matrix as an independent block."""
        scale_bits, cum_freqs, freqs = self._ranges()
        symbol_to_index = np.zeros(self.symbols[-1] + 1, np.int32)
        symbol_to_index[self.symbols] = np.arange(len(self.symbols))
        indices = np.pad(
            symbol_to_index[blocks], [(0, 0), (0, -blocks.shape[1] % LANES)]
        )
        indices = indices.reshape(len(blocks), -1, LANES)
        states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND)
        words = np.empty(indices.shape, "<u4")
        emitted = np.empty(indices.shape, bool)
        for step in reversed(range(indices.shape[1])):
            symbol_idx = indices[:, step].astype(np.intp)
            freq = freqs[symbol_idx]
            needs_renorm = states >= freq << (63 - scale_bits)
            words[:, step], emitted[:, step] = states, needs_renorm
            quotient, remainder = np.divmod(
                states >> (needs_renorm * np.uint64(32)), freq
            )
            states = (quotient << scale_bits) + remainder + cum_freqs[symbol_idx]
        return [
            state.astype("<u8").tobytes() + stream[mask].tobytes()
            for state, stream, mask in zip(states, words, emitted)
        ]

    def decode(self, blocks: Sequence[bytes], length: int) -> np.ndarray:
        """Decode blocks of `length` symbols each into a matrix with one row per block."""
        scale_bits, cum_freqs, freqs = self._ranges()
        slot_to_index = np.repeat(
            np.arange(len(freqs), dtype=np.int32), self.frequencies
        )
        states = np.concatenate(
            [np.frombuffer(block, "<u8", LANES) for block in blocks]
        )
        streams = [np.frombuffer(block, "<u4", offset=_STATE_BYTES) for block in blocks]
        stream = np.concatenate(streams)
        offsets = sizes_to_offsets([len(part) for part in streams])
        cursors = offsets[:-1].copy()
        symbols = np.empty((len(blocks), -(-length // LANES), LANES), "<u4")
        for step in range(symbols.shape[1]):
            slots = states & np.uint64(2**scale_bits - 1)
            symbol_idx = slot_to_index[slots.view(np.int64)].astype(np.intp)
            symbols[:, step] = self.symbols[symbol_idx].reshape(-1, LANES)
            states = (
                freqs[symbol_idx] * (states >> scale_bits)
                + slots
                - cum_freqs[symbol_idx]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            read_counts = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
            cursors += read_counts
            positions = np.repeat(
                cursors - read_counts.cumsum(), read_counts
            ) + np.arange(len(renorm_lanes))
            states[renorm_lanes] = (states[renorm_lanes] << 32) | stream[positions]
        if (states != _STATE_LOWER_BOUND).any() or (cursors != offsets[1:]).any():
            raise ValueError("a block does not belong to this frequency table")
        return symbols.reshape(len(blocks), -1)[:, :length]
