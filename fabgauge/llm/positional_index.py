"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a table of segments, as in a document-partitioned search engine. A segment holds
whole documents: their ids and word counts, their distinct terms, and a sorted posting list per
term. Frequent terms are therefore spread across all segments, indexing needs no shuffle, and each
segment is searched independently. Terms are `ALPHANUMERIC_TOKEN_PATTERN` matches after ASCII
lowercasing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, octet_length

from fabgauge.execution import materialize
from fabgauge.llm.arrays import (
    slice_by_total_size,
    sizes_to_offsets,
    concat_ranges,
    row_numbers,
    find_run_offsets,
    to_list_array,
)
from fabgauge.llm.corpus import select_doc_texts
from fabgauge.llm.query_blocks import QueryBlocks, write_query_blocks
from fabgauge.llm.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    tokenize_words,
    chunk_text_batches,
)

SEGMENT_BYTES = 2**21
# Approximate size of the query text matched against a segment at a time.
QUERY_BLOCK_BYTES = 2**22

_SEGMENTS_SCHEMA = (
    "doc_ids array<long>, doc_words array<long>, terms array<string>, term_counts array<int>,"
    " positions binary"
)
_MATCHES_SCHEMA = "doc_id long, item_id string, start long, length long"
_CANDIDATE_BATCH_SIZE = 2**19
_NO_TERM = -1


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term id of each word, and the word offsets of each text."""
    words = tokenize_words(pc.ascii_lower(texts), ALPHANUMERIC_TOKEN_PATTERN)
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.bounds


def _build_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, segment_bytes):
        terms, term_ids, doc_offsets = _dictionary_encode_words(chunk["text"])
        postings = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
        arrays = {
            "doc_ids": chunk["doc_id"],
            "doc_words": np.diff(doc_offsets),
            "terms": terms,
            "term_counts": np.bincount(term_ids).astype(np.int32),
        }
        columns = {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        yield pa.record_batch(
            columns | {"positions": [postings.astype("<u4").tobytes()]}
        )


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a positional index of the `text` column and return the persisted segments.

    If `path` is given, the segments are written there as a new Parquet table for later searches;
    otherwise they are checkpointed. Null or empty text has no words, and a very long text gets its
    own segment. Rows with a null `doc_id` are dropped, ids are deduplicated, and other columns are
    ignored. Empty input produces no segments.
    """
    segments = select_doc_texts(docs).mapInArrow(
        partial(_build_segments, segment_bytes), _SEGMENTS_SCHEMA
    )
    if path is None:
        return materialize(segments)
    # Rows are megabytes in size, so the writer must check the page size after every row.
    segments.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return docs.sparkSession.read.parquet(path)


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return the `doc_id` and `n_words` of each indexed document."""
    return index.select(
        inline(arrays_zip("doc_ids", "doc_words")).alias("doc_id", "n_words")
    )


@dataclass(frozen=True)
class _Phrases:
    """The distinct windows of each item, as rows of indices into `terms` padded with `_NO_TERM`."""

    terms: pa.Array
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def stored(cls, block: pa.Table, window_words: int) -> "_Phrases":
        terms, *numeric_columns, item_ids = (
            column.combine_chunks().flatten() for column in block.columns
        )
        windows, lengths, items = (column.to_numpy() for column in numeric_columns)
        return cls(terms, windows.reshape(-1, window_words), lengths, items, item_ids)


def _build_phrase_block(window_words: int, items: pa.Table) -> pa.Table:
    """Build a single-row table with one list column per `_Phrases` field."""
    terms, term_ids, item_offsets = _dictionary_encode_words(
        items["text"].combine_chunks()
    )
    word_counts = np.diff(item_offsets)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    item_idx = row_numbers(window_counts)
    starts = concat_ranges(item_offsets[:-1], window_counts)
    lengths = np.minimum(word_counts, window_words)[item_idx]
    windows = np.full((len(item_idx), window_words), _NO_TERM, np.int32)
    for offset in range(window_words):
        windows[lengths > offset, offset] = term_ids[starts[lengths > offset] + offset]
    _, unique_idx = np.unique(
        np.column_stack([item_idx, windows]), axis=0, return_index=True
    )
    item_ids = items["item_id"].combine_chunks()
    fields = vars(
        _Phrases(
            terms,
            windows[unique_idx].ravel(),
            lengths[unique_idx],
            item_idx[unique_idx],
            item_ids,
        )
    )
    return pa.table(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in fields.items()
        }
    )


class _Postings:
    """A segment's posting lists for the query terms, in query term order."""

    def __init__(self, segment: pa.RecordBatch, terms: pa.Array):
        query_term_ids = (
            pc.index_in(segment["terms"].flatten(), terms)
            .fill_null(_NO_TERM)
            .to_numpy()
        )
        matched = np.flatnonzero(query_term_ids != _NO_TERM)
        matched = matched[np.argsort(query_term_ids[matched])]
        counts = segment["term_counts"].flatten().to_numpy()
        positions = np.frombuffer(segment["positions"][0].as_buffer(), "<u4")
        self.counts = np.zeros(len(terms), np.int32)
        self.counts[query_term_ids[matched]] = counts[matched]
        self.bounds = sizes_to_offsets(self.counts)
        self.positions = positions[
            concat_ranges(sizes_to_offsets(counts)[matched], counts[matched])
        ].astype(int)
        self.doc_bounds = sizes_to_offsets(segment["doc_words"].flatten().to_numpy())
        keys = row_numbers(self.counts) << 32 | self.positions
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def occurs(
        self, terms: np.ndarray, min_pos: np.ndarray, max_pos: np.ndarray
    ) -> np.ndarray:
        """Return whether each term occurs between its `min_pos` and `max_pos`, inclusive."""
        term_keys = terms.astype(np.int64) << 32
        return (
            self._keys[self._keys.searchsorted(term_keys + min_pos)]
            <= term_keys + max_pos
        )


def _iter_occurrences(
    postings: _Postings, phrases: _Phrases, slop: int
) -> Iterator[tuple]:
    """Yield the window index, document index and start of a segment's matches, in bounded batches.

    Candidate starts are the positions of a window's rarest term minus its offset in the window.
    They are intersected with the other terms' posting lists in order of increasing frequency.
    """
    counts = np.append(postings.counts, np.int32(np.iinfo(np.int32).max))[
        phrases.windows
    ]
    candidates = np.flatnonzero(counts.min(axis=1) > 0)
    rarity_order = np.argsort(counts[candidates], axis=1)
    rarest_terms = phrases.windows[candidates, rarity_order[:, 0]]
    for batch_slice in slice_by_total_size(
        postings.counts[rarest_terms], _CANDIDATE_BATCH_SIZE
    ):
        sizes = postings.counts[rarest_terms[batch_slice]]
        rows = batch_slice.start + row_numbers(sizes)
        anchors = postings.positions[
            concat_ranges(postings.bounds[rarest_terms[batch_slice]], sizes)
        ]
        doc_idx = postings.doc_bounds.searchsorted(anchors, "right") - 1
        starts = anchors - rarity_order[rows, 0]
        if slop:
            shifted = [
                [rows, doc_idx, starts + shift] for shift in range(-slop, slop + 1)
            ]
            rows, doc_idx, starts = np.unique(np.concatenate(shifted, axis=1), axis=1)
        for offsets in rarity_order.T[0 if slop else 1 :]:
            terms = phrases.windows[candidates[rows], offsets[rows]]
            expected_pos = starts + offsets[rows]
            tolerance = slop * (offsets[rows] > 0)
            min_pos = np.maximum(expected_pos - tolerance, postings.doc_bounds[doc_idx])
            max_pos = np.minimum(
                expected_pos + tolerance, postings.doc_bounds[doc_idx + 1] - 1
            )
            is_match = (terms == _NO_TERM) | postings.occurs(terms, min_pos, max_pos)
            rows, doc_idx, starts = rows[is_match], doc_idx[is_match], starts[is_match]
        yield candidates[rows], doc_idx, starts


def _merge_overlapping_matches(
    items: np.ndarray, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge each item's overlapping matches. They have equal length, so start order is end order."""
    order = np.lexsort((starts, items))
    items, docs, starts, ends = (
        column[order] for column in (items, docs, starts, ends)
    )
    runs = find_run_offsets(items, np.cumsum(starts >= np.roll(ends, 1)))
    return items[runs[:-1]], docs[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]


def _search_segments(
    blocks: QueryBlocks, window_words: int, slop: int, merge: bool, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    segments = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    query_blocks = list(blocks) if len(blocks.numbers) == 1 else blocks
    for segment, block in (
        (segment, block) for segment in segments for block in query_blocks
    ):
        phrases = _Phrases.stored(block, window_words)
        postings = _Postings(segment, phrases.terms)
        for window_idx, doc_idx, starts in _iter_occurrences(postings, phrases, slop):
            item_idx = phrases.items[window_idx]
            ends = np.minimum(
                starts + phrases.lengths[window_idx], postings.doc_bounds[doc_idx + 1]
            )
            if merge:
                item_idx, doc_idx, starts, ends = _merge_overlapping_matches(
                    item_idx, doc_idx, starts, ends
                )
            columns = {
                "doc_id": segment["doc_ids"].flatten().take(doc_idx),
                "item_id": phrases.item_ids.take(item_idx),
                "start": starts - postings.doc_bounds[doc_idx],
                "length": ends - starts,
            }
            yield pa.record_batch(columns)


def find_window_matches(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
    merge: bool = False,
) -> DataFrame:
    """Find all occurrences of `window_words` consecutive words of an item (`item_id`, `text`).

    Returns `doc_id`, `item_id` as a string, and `start` and `length` in words. An item shorter than
    `window_words` forms a single window, and an item without words has none. Items are
    deduplicated. A nonzero `slop` enables proximity search: a match starts at the window's first
    word, and every other word may be up to `slop` positions from its expected position. The span
    has the same length as the window.

    With `merge`, overlapping matches of an item are merged during the scan. The spans cover the
    same words, but a quoted passage produces roughly one row instead of one per word. The index is
    scanned once, regardless of the number of items.
    """
    texts = (
        items.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    blocks = write_query_blocks(
        texts,
        total_bytes // block_bytes + 1,
        partial(_build_phrase_block, window_words),
    )
    search = partial(_search_segments, blocks, window_words, slop, merge)
    return materialize(index.mapInArrow(search, _MATCHES_SCHEMA))
