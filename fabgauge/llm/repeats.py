"""Find and remove passages that already occur in an earlier document.

Words are delimited by ASCII whitespace and compared without normalization. A window is `min_words`
consecutive words of a document. It is a repeat if it also occurs in a document with a smaller id,
so a passage is retained in the first document that contains it.

Repeats are found by `fabgauge.llm.suffix_trees`. Most suffixes branch off near the root, so they
are filtered out before the shuffle using minimizers: a window's minimizer is the smallest hash of
its shorter n-grams. Equal windows have equal minimizers, so a window whose minimizer occurs in no
other document cannot be under a deep node. Adjacent windows usually share a minimizer, which keeps
this filter cheap.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    length,
    posexplode,
    sort_array,
    struct,
    when,
)

from fabgauge.execution import materialize
from fabgauge.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    concat_ranges,
    row_numbers,
    find_run_offsets,
    to_list_array,
    to_string_array,
)
from fabgauge.llm.corpus import (
    deduplicate_by_key,
    select_doc_texts,
    get_unique_column_name,
)
from fabgauge.llm.id_lists import attach_values
from fabgauge.llm.suffix_trees import SUFFIXES_PER_GROUP, find_maximal_repeats
from fabgauge.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    doubling_lengths,
    compute_ngram_hashes,
    tokenize_words,
    chunk_text_batches,
    find_ngram_starts,
)
from fabgauge.operators.reduce import join_group_summary

MIN_REPEAT_WORDS = 50


@dataclass(frozen=True)
class _MinimizerRuns:
    """Runs of consecutive windows with the same minimizer. Text `i` starts at run `bounds[i]`."""

    words: np.ndarray
    word_bounds: np.ndarray
    marks: np.ndarray
    first_words: np.ndarray
    windows: np.ndarray
    bounds: np.ndarray


def _compute_minimizer_runs(texts: pa.Array, min_words: int) -> _MinimizerRuns:
    words = tokenize_words(texts, WHITESPACE_TOKEN_PATTERN)
    fingerprints = words.fingerprints()
    ngram_size = max(min_words // 3, 1)
    min_hashes = compute_ngram_hashes(fingerprints, ngram_size)[-1]
    for step in np.diff(doubling_lengths(min_words - ngram_size + 1)):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    window_starts, window_counts = find_ngram_starts(words.bounds, min_words)
    minimizers = min_hashes[window_starts]
    runs = find_run_offsets(minimizers, row_numbers(window_counts))
    run_starts = runs[:-1]
    run_lengths = np.diff(runs)
    text_offsets = runs.searchsorted(sizes_to_offsets(window_counts))
    return _MinimizerRuns(
        fingerprints,
        words.bounds,
        minimizers[run_starts],
        window_starts[run_starts],
        run_lengths,
        text_offsets,
    )


def _extract_minimizers(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        runs = _compute_minimizer_runs(chunk["text"], min_words)
        minimizers = to_list_array(runs.marks.view(np.int64), runs.bounds)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "marks": minimizers})


def _extract_shared_spans(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs listed in `shared` into spans and yield their word fingerprints."""
    for chunk in chunk_text_batches(batches):
        runs = _compute_minimizer_runs(chunk["text"], min_words)
        run_indices, offsets = from_list_array(chunk["shared"])
        rows = row_numbers(np.diff(offsets))
        shared_runs = runs.bounds[rows] + run_indices
        span_offsets = find_run_offsets(shared_runs - np.arange(len(shared_runs)), rows)
        rows = rows[span_offsets[:-1]]
        span_starts = runs.first_words[shared_runs[span_offsets[:-1]]]
        span_lengths = (
            np.add.reduceat(runs.windows[shared_runs], span_offsets[:-1])
            + min_words
            - 1
        )
        fingerprints = runs.words[concat_ranges(span_starts, span_lengths)].view(
            np.int64
        )
        columns = {
            "doc_id": chunk["doc_id"].take(rows),
            "start": span_starts - runs.word_bounds[rows],
            "words": to_list_array(fingerprints, sizes_to_offsets(span_lengths)),
        }
        yield pa.record_batch(columns)


def _find_shared_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each document's indices of runs whose minimizer occurs in another document, if any."""
    minimizers = texts.mapInArrow(
        partial(_extract_minimizers, min_words), "doc_id long, marks array<long>"
    )
    runs = materialize(minimizers).select(
        "doc_id", posexplode("marks").alias("number", "mark")
    )
    shared_flags = runs.groupBy("mark").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    return (
        join_group_summary(runs, shared_flags.filter("is_shared"), ["mark"])
        .groupBy("doc_id")
        .agg(sort_array(collect_list("number")).alias("shared"))
    )


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return repeated passages: `doc_id`, `start` and `length` in words, and earliest `source_id`.

    Passages from different sources may overlap. Repetition within a single document is not
    reported. Null, empty and short texts have no repeats, and long texts are not truncated. Rows
    with a null `doc_id` are dropped, ids are deduplicated, and other columns are ignored. Empty
    input produces no rows.
    """
    texts = select_doc_texts(docs)
    shared_runs = materialize(_find_shared_runs(texts, min_words))
    candidates = attach_values(texts, shared_runs, "shared").filter(
        "shared IS NOT NULL"
    )
    schema = "doc_id long, start long, words array<long>"
    spans = materialize(
        candidates.mapInArrow(partial(_extract_shared_spans, min_words), schema)
    )
    return find_maximal_repeats(spans, min_words, suffixes_per_group)


def _remove_spans_from_chunk(chunk: pa.RecordBatch) -> pa.Array:
    """Remove word spans along with their trailing whitespace."""
    words, (data, offsets) = tokenize_words(
        chunk["text"], WHITESPACE_TOKEN_PATTERN
    ), from_binary_array(chunk["text"])
    rows = row_numbers(chunk["spans"].value_lengths().fill_null(0).to_numpy())
    starts, lengths = (field.to_numpy() for field in chunk["spans"].flatten().flatten())
    first_words = words.bounds[rows] + starts
    word_starts = np.append(words.starts, len(data))
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, word_starts[first_words], 1)
    np.add.at(
        coverage_deltas,
        np.minimum(word_starts[first_words + lengths], offsets[rows + 1]),
        -1,
    )
    keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
    return to_string_array(data[keep_mask], sizes_to_offsets(keep_mask)[offsets])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = chunk_text_batches(
        [pa.record_batch({"text": texts.fill_null(""), "spans": spans})]
    )
    return pa.chunked_array(
        list(map(_remove_spans_from_chunk, chunks)), pa.string()
    ).combine_chunks()


def remove_repeats(
    docs: DataFrame, repeats: DataFrame, drop_emptied: bool = False
) -> DataFrame:
    """Deduplicate the documents by id and remove the `repeats` spans from their `text`.

    An `n_chars` column, if present, is recomputed for the shortened text. Other columns, the
    spacing of the remaining text, and texts without repeats (including nulls) are unchanged. A text
    made up entirely of repeats is left without words, or its row is dropped with `drop_emptied`.
    """
    spans_col = get_unique_column_name(docs, "spans")
    cleaned_col = get_unique_column_name(docs, "rest")
    spans_by_doc = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias(spans_col)
    )
    joined = attach_values(
        deduplicate_by_key(docs, "doc_id", "text"), materialize(spans_by_doc), spans_col
    )
    has_repeats = col(spans_col).isNotNull()
    # Mark as nondeterministic so the optimizer doesn't inline it in the filter and run it twice.
    remove_spans_udf = arrow_udf(_remove_spans, "string").asNondeterministic()
    joined = joined.withColumn(
        cleaned_col, remove_spans_udf(when(has_repeats, col("text")), spans_col)
    )
    if drop_emptied:
        joined = joined.filter(
            ~has_repeats | col(cleaned_col).rlike(WHITESPACE_TOKEN_PATTERN)
        )
    for name, value in (("text", col(cleaned_col)), ("n_chars", length(cleaned_col))):
        if name in docs.columns:
            value = value.cast(docs.schema[name].dataType)
            joined = joined.withColumn(
                name, when(has_repeats, value).otherwise(col(name))
            )
    return joined.drop(spans_col, cleaned_col)
