"""Brute-force reference implementations of the LLM operators."""

import math
import re
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import batched, combinations
from os.path import commonprefix

from tokenizers import Tokenizer

from fabgauge.llm.tokens import get_default_vocabulary


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str | None = None) -> list[int]:
    return (
        _tokenizer(path or get_default_vocabulary())
        .encode(text, add_special_tokens=False)
        .ids
    )


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text)


def split_normalized_words(text: str) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_duplicate_groups(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    """Return (doc ID, shingle count, smallest ID in its group) by all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(ascii_lower(text))
        shingles[doc_id] = (
            set(windows(words, min(shingle_size, len(words)))) if words else set()
        )
    group_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in group_ids.items()
            }
    return [(doc_id, len(shingles[doc_id]), group_ids[doc_id]) for doc_id in texts]


def find_repeated_windows(texts: dict[int, str], window_size: int) -> set[tuple]:
    """Return (doc ID, start, first doc ID) for each window that also occurs under a smaller ID."""
    first_doc_ids, duplicates = {}, set()
    for doc_id in sorted(texts):
        for start, window in enumerate(
            windows(split_on_whitespace(texts[doc_id]), window_size)
        ):
            if first_doc_ids.setdefault(window, doc_id) < doc_id:
                duplicates.add((doc_id, start, first_doc_ids[window]))
    return duplicates


def window_matches(
    texts: dict[int, str], items: list[tuple], window_size: int
) -> set[tuple]:
    """Return (doc ID, item ID, start, length) for each occurrence of a benchmark item's window."""
    items_by_window = defaultdict(set)
    for item_id, text in items:
        if words := split_normalized_words(text or ""):
            for window in windows(words, min(window_size, len(words))):
                items_by_window[window].add(None if item_id is None else str(item_id))
    return {
        (doc_id, item_id, start, length)
        for doc_id, text in texts.items()
        for length in set(map(len, items_by_window))
        for start, window in enumerate(windows(split_normalized_words(text), length))
        for item_id in items_by_window.get(window, ())
    }


def cosine_similarity(a: list[float], b: list[float]) -> float:
    return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))


def nearest(vectors: dict[int, list[float]], query_id: int, k: int) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (
            -cosine_similarity(vectors[query_id], vectors[vec_id]),
            vec_id,
        ),
    )[:k]


def compute_mix_targets(
    sizes: dict, weights: dict, budget_fraction: float = 1, max_repeats: int = 3
) -> dict:
    """Compute each source's target size, iteratively redistributing any excess over its cap."""
    targets, remaining = dict.fromkeys(sizes, Fraction(0)), Fraction(
        budget_fraction
    ) * sum(sizes.values())
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while remaining and active_weights:
        for source, weight in active_weights.items():
            targets[source] += remaining * weight / sum(active_weights.values())
        remaining = sum(
            max(targets[source] - max_repeats * sizes[source], 0)
            for source in active_weights
        )
        targets = {
            source: min(targets[source], max_repeats * sizes[source])
            for source in sizes
        }
        active_weights = {
            s: weight
            for s, weight in active_weights.items()
            if targets[s] < max_repeats * sizes[s]
        }
    return {source: float(target) for source, target in targets.items()}


def product_quantize(
    vectors: dict, num_subspaces: int, num_centroids: int, num_iterations: int
) -> tuple[list, dict]:
    """Return fixed-point codebooks (scale 4096) and each vector's code and squared error."""
    subvectors_by_id = {
        vec_id: list(
            batched(
                (math.floor(4096 * x) for x in vector), len(vector) // num_subspaces
            )
        )
        for vec_id, vector in sorted(vectors.items())
    }
    codebooks = [
        list(subvectors[:num_centroids])
        for subvectors in zip(*subvectors_by_id.values())
    ]

    def find_nearest_centroid(codebook: list, subvector: tuple) -> tuple[int, int]:
        squared_distances = (
            sum((a - b) ** 2 for a, b in zip(centroid, subvector))
            for centroid in codebook
        )
        return min(
            (distance, index) for index, distance in enumerate(squared_distances)
        )

    for codebook, subvectors in zip(codebooks, zip(*subvectors_by_id.values())):
        for _ in range(num_iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(codebook, subvector)[1]].append(
                    subvector
                )
            for index, members in clusters.items():
                codebook[index] = tuple(
                    sum(values) // len(members) for values in zip(*members)
                )
    assignments = {
        vec_id: list(zip(*map(find_nearest_centroid, codebooks, subvectors)))
        for vec_id, subvectors in subvectors_by_id.items()
    }
    return codebooks, {
        vec_id: (bytes(code), sum(errors))
        for vec_id, (errors, code) in assignments.items()
    }


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted([a, b], key=len)
    prefix_len = len(commonprefix([a, b]))
    return a != b and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def find_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Return (word, correction, root, count, neighbour count, correction count) from all pairs."""
    neighbours = {word: [] for word in counts}
    corrections = {}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        if counts[most_frequent] >= 5 * counts[word]:
            corrections[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]
