"""The words of many texts at once, and 64-bit fingerprints of words and runs of words."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fabgauge.llm.arrays import (
    slice_by_total_size,
    sizes_to_offsets,
    from_binary_array,
    concat_ranges,
    to_string_array,
)

# A word is whatever stands between ASCII white space, or, in lower-cased text, between ASCII
# characters other than letters and digits.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CHUNK_BYTES = 2**20
_MAX_VECTORIZED_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds `limit` bytes of `text` or a single row."""
    for batch in batches:
        for rows in slice_by_total_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[rows]
    # The worker lives on, and Arrow's pool would keep what this task has freed.
    pa.default_memory_pool().release_unused()


def match_byte_class(data: np.ndarray, pattern: str) -> np.ndarray:
    """For each byte, whether it matches a character class."""
    matcher = re.compile(pattern.encode())
    table = bytes(bool(matcher.fullmatch(bytes([value]))) for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def doubling_lengths(length: int) -> list[int]:
    """1, 2, 4 and so on, ending with `length`."""
    return [2**power for power in range((length - 1).bit_length())] + [length]


def compute_ngram_hashes(words: np.ndarray, length: int) -> list[np.ndarray]:
    """For each of `doubling_lengths`, a fingerprint of the run that long at every place."""
    levels = [words]
    lengths = doubling_lengths(length)
    for shorter, longer in zip(lengths, lengths[1:]):
        step, runs = longer - shorter, levels[-1]
        levels.append(
            mix64(runs[:-step] * _GOLDEN_GAMMA + runs[step:] + np.uint64(longer))
        )
    return levels


def find_ngram_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of `length` words start that stay within one row, and how many each row has."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts


@dataclass(frozen=True)
class TokenizedTexts:
    """Words as byte ranges of `data`; text `i` has words `bounds[i]` up to `bounds[i + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.StringArray:
        """The words themselves."""
        return to_string_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def fingerprints(self) -> np.ndarray:
        """A fingerprint of each word; short ones are taken together, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        result = sizes.astype(np.uint64) * _GOLDEN_GAMMA
        for done in range(0, _MAX_VECTORIZED_WORD_BYTES, 8):
            longer = np.flatnonzero(sizes > done) if done else slice(None)
            surplus_bits = (8 * np.maximum(done + 8 - sizes[longer], 0)).astype(
                np.uint64
            )
            taken = eight_bytes_at[self.starts[longer] + done] << surplus_bits
            result[longer] = mix64(mix64(taken) + result[longer])
        for word in np.flatnonzero(sizes > _MAX_VECTORIZED_WORD_BYTES):
            result[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return result


def tokenize_words(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Find `SPACED_WORD` or `PLAIN_WORD` in texts without nulls."""
    data, text_bounds = from_binary_array(texts)
    in_word = match_byte_class(data, pattern)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[text_bounds] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    ends = np.flatnonzero(in_word & ~joined[1:]) + 1
    return TokenizedTexts(
        data, in_word, starts, ends, np.searchsorted(starts, text_bounds)
    )
