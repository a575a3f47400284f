"""Compacted suffix tree over the suffixes assigned to one task.

The suffixes are sorted, and each LCP (longest common prefix) interval becomes an internal node
(Kasai et al., 2001; Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from fabgauge.llm.arrays import sizes_to_offsets, concat_ranges, to_binary_array

ROOT_NODE = 0
_NO_DOCUMENT = np.iinfo(np.int64).max


def _compute_lcp_array(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in words, of each pair of adjacent suffixes."""
    min_sizes = np.minimum(sizes[:-1], sizes[1:])
    is_mismatch = (
        words[concat_ranges(starts[:-1], min_sizes)]
        != words[concat_ranges(starts[1:], min_sizes)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    offsets = sizes_to_offsets(min_sizes)[:-1]
    return np.minimum(mismatches[mismatches.searchsorted(offsets)] - offsets, min_sizes)


@dataclass(frozen=True)
class Subtree:
    """A suffix subtree storing each internal node's depth in words, parent and minimum document id.

    Suffix `i` belongs to document `doc_ids[i]` and is a child of node `leaf_parents[i]`.
    """

    depths: np.ndarray
    parents: np.ndarray
    first_docs: np.ndarray
    doc_ids: np.ndarray
    leaf_parents: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> "Subtree":
        """Build the tree from the suffixes in `words`, delimited by `offsets`."""
        order = (
            pc.sort_indices(to_binary_array(words, offsets)).to_numpy().astype(np.int64)
        )
        lcp_array = _compute_lcp_array(
            words, offsets[order], np.diff(offsets)[order]
        ).tolist()
        depths = []
        parents = []
        first_docs = []
        stack = []

        def get_or_create_node(depth: int) -> int:
            if not stack or depths[stack[-1]] < depth:
                stack.append(len(depths))
                depths.append(depth)
                parents.append(ROOT_NODE)
                first_docs.append(_NO_DOCUMENT)
            return stack[-1]

        get_or_create_node(0)
        leaf_parents = np.empty(len(order), np.int64)
        for leaf, doc_id, next_lcp in zip(
            order.tolist(), doc_ids[order].tolist(), [*lcp_array, 0]
        ):
            leaf_parents[leaf] = node = get_or_create_node(next_lcp)
            first_docs[node] = min(first_docs[node], doc_id)
            while depths[stack[-1]] > next_lcp:
                child = stack.pop()
                parents[child] = node = get_or_create_node(next_lcp)
                first_docs[node] = min(first_docs[node], first_docs[child])
        return cls(*map(np.array, (depths, parents, first_docs)), doc_ids, leaf_parents)

    def earlier_nodes(self) -> np.ndarray:
        """Return each suffix's deepest ancestor with a leaf in an earlier document, or the root."""
        nodes = self.leaf_parents.copy()
        pending = np.arange(len(self.doc_ids))
        while len(pending):
            current_nodes = nodes[pending]
            is_first_doc = self.first_docs[current_nodes] == self.doc_ids[pending]
            pending = pending[is_first_doc & (current_nodes != ROOT_NODE)]
            nodes[pending] = self.parents[nodes[pending]]
        return nodes
