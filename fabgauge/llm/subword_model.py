"""A fastText-style bag-of-subwords text classifier (Joulin et al., 2016; Bojanowski et al., 2017).

A word's subwords are its character n-grams, with `<` and `>` as boundary markers, plus the whole
word. Each is hashed to a row of a fixed-size embedding table. A text is represented by the mean of
its subword embeddings, which a linear softmax layer maps to class probabilities. An unseen
misspelling still shares n-grams, and therefore embeddings, with the correctly spelled word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fabgauge.llm.arrays import (
    slice_by_total_size,
    sizes_to_offsets,
    from_binary_array,
    concat_ranges,
    row_numbers,
    row_sums,
    find_run_offsets,
)
from fabgauge.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    compute_ngram_hashes,
    tokenize_words,
    find_ngram_starts,
)

NUM_CLASSES = 2
NGRAM_LENGTHS = (3, 4, 5)

# Adam's decay rates for the first and second moments (beta1 and beta2).
_MOMENTUM, _SPREAD_DECAY = 0.9, 0.99
# These chunk sizes keep working arrays in the CPU cache.
_ENTRIES_AT_ONCE = 2**16
_ROWS_AT_ONCE = 2**12


def _split_into_blocks(table: np.ndarray) -> list[np.ndarray]:
    return [
        table[start : start + _ROWS_AT_ONCE]
        for start in range(0, len(table), _ROWS_AT_ONCE)
    ]


@dataclass(frozen=True)
class Counts:
    """A sparse count matrix in CSR format.

    Row `i` starts at offset `bounds[i]` in `columns`. `repeats` holds the count for each entry,
    or is None if every count is 1.
    """

    columns: np.ndarray
    bounds: np.ndarray
    repeats: np.ndarray | None = None

    def _portions(
        self,
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray | int]]:
        for rows in slice_by_total_size(np.diff(self.bounds), _ENTRIES_AT_ONCE):
            offsets = self.bounds[rows.start : rows.stop + 1]
            entries = slice(offsets[0], offsets[-1])
            counts = 1 if self.repeats is None else self.repeats[entries]
            yield rows, offsets - offsets[0], self.columns[entries], counts

    def compacted(self) -> tuple[np.ndarray, "Counts"]:
        """Return the indices of the non-empty columns and the matrix reindexed to those columns."""
        column_map = np.zeros(self.columns.max(initial=-1) + 1, np.int32)
        column_map[self.columns] = 1
        used_columns = np.flatnonzero(column_map)
        column_map[used_columns] = np.arange(len(used_columns))
        return used_columns, replace(self, columns=column_map[self.columns])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        sums = np.zeros(len(self.bounds) - 1)
        for rows, offsets, columns, counts in self._portions():
            sums[rows] = row_sums(vector.take(columns) * counts, offsets)
        return sums

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix, which has `width` rows, by a vector."""
        sums = np.zeros(width)
        for rows, offsets, columns, counts in self._portions():
            np.add.at(sums, columns, vector[rows].repeat(np.diff(offsets)) * counts)
        return sums


def count_words(texts: pa.Array) -> tuple[pa.Array, Counts]:
    """Return the lowercased vocabulary of `texts` and their document-term count matrix."""
    words = tokenize_words(pc.utf8_lower(texts), ALPHANUMERIC_TOKEN_PATTERN)
    encoded = words.strings().dictionary_encode()
    pairs = np.sort(
        row_numbers(np.diff(words.bounds)) << 32 | encoded.indices.to_numpy()
    )
    run_offsets = find_run_offsets(pairs)
    columns = pairs[run_offsets[:-1]].astype(np.int32)
    counts = np.diff(run_offsets)
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return encoded.dictionary, Counts(
        columns, run_offsets.searchsorted(words.bounds), counts
    )


def hash_subwords(words: pa.Array, num_buckets: int) -> Counts:
    """Hash each word's subwords to buckets, which index the rows of the embedding table."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = sizes_to_offsets(
        1 + sum(np.maximum(lengths - n + 1, 0) for n in NGRAM_LENGTHS)
    )
    buckets = np.empty(offsets[-1], np.int32)
    for chunk in slice_by_total_size(np.diff(offsets), _ENTRIES_AT_ONCE):
        delimited = from_binary_array(
            pc.binary_join_element_wise("<", words[chunk], ">", "")
        )[0]
        code_points = np.frombuffer(
            delimited.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        cursors = offsets[chunk]
        buckets[cursors] = (
            tokenize_words(words[chunk], ALPHANUMERIC_TOKEN_PATTERN).fingerprints()
            % num_buckets
        )
        for length in NGRAM_LENGTHS:
            positions, counts = find_ngram_starts(
                sizes_to_offsets(lengths[chunk]), length
            )
            ngram_hashes = compute_ngram_hashes(code_points.astype(np.uint64), length)[
                -1
            ][positions]
            buckets[concat_ranges(cursors + 1, counts)] = ngram_hashes % num_buckets
            cursors = cursors + counts
    return Counts(buckets, offsets)


class SubwordBags:
    """Bag-of-subwords features, factored so that each word's subwords are computed only once.

    `words` is the text-by-word matrix and `subwords` is the word-by-bucket matrix.
    """

    def __init__(self, words: Counts, subwords: Counts):
        self.words, self.subwords = words, subwords
        self._sizes = np.maximum(words.times(np.diff(subwords.bounds)), 1)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over the subwords of each text."""
        return self.words.times(self.subwords.times(bucket_values)) / self._sizes

    def row_gradient(self, text_grads: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate per-text gradients through `means` to the bucket values."""
        return self._per_row(self.words, text_grads / self._sizes, num_buckets)

    def occurrences(self, text_mask: np.ndarray, num_buckets: int) -> np.ndarray:
        """Count each bucket's occurrences among the distinct words of each selected text."""
        return self._per_row(
            replace(self.words, repeats=None), text_mask * 1.0, num_buckets
        )

    def _per_row(
        self, words: Counts, text_values: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        word_values = words.transposed_times(text_values, len(self.subwords.bounds) - 1)
        return self.subwords.transposed_times(word_values, num_buckets)


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier with an embedding table and a linear output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def folded(self) -> "SubwordModel":
        """Fold the output layer into the embeddings to get a smaller model with the same scores."""
        margin_only = np.array([[0, 1]], self.output.dtype)
        return SubwordModel(
            self.embeddings @ np.diff(self.output), margin_only, self.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict class probabilities, with one row per text."""
        vocabulary, word_counts = count_words(texts)
        used_buckets, subwords = hash_subwords(
            vocabulary, len(self.embeddings)
        ).compacted()
        compact_model = replace(self, embeddings=self.embeddings[used_buckets])
        positive_probs = compact_model._forward(SubwordBags(word_counts, subwords))
        return np.column_stack([1 - positive_probs, positive_probs])

    def _forward(self, bags: SubwordBags) -> np.ndarray:
        # A two-class softmax depends only on the logit difference. Both that and mean pooling are
        # linear in the embeddings, so take the difference first, which is cheaper.
        margins = bags.means(self.embeddings @ np.diff(self.output).ravel()) + np.diff(
            self.bias
        )
        return (1 + np.tanh(margins / 2)) / 2

    def gradients(self, bags: SubwordBags, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Return cross-entropy gradients for each embedding block, the output weights and the bias.

        The loss is averaged within each class first, so the minority class has equal weight. Block
        gradients are computed lazily, but all reflect the parameters at the time of the call.
        """
        errors = (self._forward(bags) - labels) / (
            NUM_CLASSES * np.bincount(labels)[labels]
        )
        signs = np.array([-1, 1])
        row_grads = bags.row_gradient(errors, len(self.embeddings)).astype(
            self.embeddings.dtype
        )
        output_grad = np.outer(row_grads @ self.embeddings, signs)
        margin_weights = np.diff(self.output)
        block_grads = (
            np.outer(block, margin_weights) for block in _split_into_blocks(row_grads)
        )
        return chain(block_grads, [output_grad, errors.sum() * signs])

    def fit(
        self,
        bags: SubwordBags,
        labels: np.ndarray,
        row_lr_scales: np.ndarray,
        learning_rate: float,
        weight_decay: float,
        epochs: int,
    ) -> None:
        """Jointly train the embeddings and output layer with full-batch Adam on cross-entropy loss.

        `row_lr_scales` scales the learning rate of each embedding. `weight_decay` is applied to
        all embeddings once per epoch.
        """
        parameters = (*_split_into_blocks(self.embeddings), self.output, self.bias)
        row_lrs = (learning_rate * row_lr_scales[:, np.newaxis]).astype(
            self.embeddings.dtype
        )
        param_lrs = (*_split_into_blocks(row_lrs), learning_rate, learning_rate)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for epoch in range(1, epochs + 1):
            gradients = self.gradients(bags, labels)
            self.embeddings[:] *= 1 - weight_decay
            for param, gradient, first_moment, second_moment, lr in zip(
                parameters, gradients, first_moments, second_moments, param_lrs
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                # Reuse the gradient's buffer to compute the update in place.
                buffer = np.square(gradient, out=gradient)
                buffer -= second_moment
                second_moment += np.multiply(buffer, 1 - _SPREAD_DECAY, out=buffer)
                np.sqrt(
                    np.divide(second_moment, 1 - _SPREAD_DECAY**epoch, out=buffer),
                    out=buffer,
                )
                np.divide(first_moment, np.add(buffer, 1e-12, out=buffer), out=buffer)
                param -= np.multiply(buffer, lr / (1 - _MOMENTUM**epoch), out=buffer)
