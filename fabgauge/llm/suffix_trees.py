"""Find repeated spans across documents with a prefix-partitioned suffix tree.

The full suffix tree does not fit on one machine, so it is partitioned by prefix (Hunt et al., 2001;
Tata et al., 2004; Mansour et al., 2011). Prefixes are counted, and hot prefixes (those with too
many suffixes) are extended until their suffixes fit in one task.

Tasks have no random access to the corpus, and shuffling every suffix with its words would
replicate the corpus many times over. The subtrees are therefore built in two steps:

1. Each suffix is shuffled as a fingerprint of its first `depth` words (its window), plus the word
   on either side. Suffixes with the same window form one subtree. Most only continue a repeat that
   began a word earlier and are pruned, leaving the *repeat starts*.
2. The repeat starts and the first leaf of each subtree are joined to their words, from which a task
   builds the compacted subtrees (`fabgauge.llm.subtrees`). A repeat is the deepest internal node
   that a repeat start shares with an earlier document, and its length is that node's depth.

A repeat start needs its words only up to the window of the next one, so the second step shuffles
each word a bounded number of times. Words and windows are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lag,
    lead,
    least,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fabgauge.execution import broadcast_if_small, materialize
from fabgauge.llm.arrays import (
    slice_by_total_size,
    sizes_to_offsets,
    find_sorted,
    from_binary_array,
    from_list_array,
    concat_ranges,
    find_run_offsets,
    sorted_unique,
    to_binary_array,
)
from fabgauge.llm.subtrees import Subtree
from fabgauge.llm.words import (
    doubling_lengths,
    mix64,
    compute_ngram_hashes,
    find_ngram_starts,
)
from fabgauge.operators.reduce import join_group_summary

SUFFIXES_PER_GROUP = 2**19
# Limit each prefix to 1/N of a group so that hash partitioning produces evenly sized groups.
_PREFIXES_PER_GROUP = 8
# Hot prefixes are sent to every task, so cap their number at each depth.
_MAX_HOT_PREFIXES = 2**21
_CHUNK_WORDS = 2**18

# Shuffle record for one suffix; `end` is the end position of its text segment.
_LEAF_DTYPE = np.dtype(
    [
        ("window", "<u8"),
        ("before", "<u8"),
        ("after", "<u8"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("doc_id", "<i8"),
    ]
)
_WORDS_PER_LEAF = _LEAF_DTYPE.itemsize // 8
_SPAN_COLUMNS = ("doc_id", "start", "end")
_REPEAT_STARTS_SCHEMA = (
    "doc_id long, start int, end int, first struct<doc_id: long, start: int, end: int>"
)


@dataclass(frozen=True)
class _Suffixes:
    """A chunk of suffixes, keyed by document and start, with prefix fingerprints at each depth.

    `places` holds their start indices in `words`, and `counts` the number of suffixes per segment.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    prefixes: list[np.ndarray]
    words: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @cached_property
    def salts(self) -> np.ndarray:
        """A salt for each suffix, distinct from other salts and from word fingerprints."""
        return mix64(mix64(self.doc_ids.view(np.uint64)) + self.starts.view(np.uint64))

    def leaves(self, depth: int) -> np.ndarray:
        """Convert the suffixes to leaf records, using unique sentinels at segment boundaries."""
        leaves = np.empty(len(self.starts), _LEAF_DTYPE)
        offsets = sizes_to_offsets(self.counts)
        first, last = offsets[:-1], offsets[1:] - 1
        leaves["doc_id"], leaves["start"] = self.doc_ids, self.starts
        leaves["end"] = np.repeat(self.starts[last] + depth, self.counts)
        leaves["window"] = self.prefixes[-1]
        leaves["before"] = self.words.take(self.places - 1, mode="clip")
        leaves["after"] = self.words.take(self.places + depth, mode="clip")
        leaves["before"][first], leaves["after"][last] = (
            self.salts[first],
            self.salts[last],
        )
        return leaves


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions suffixes into `groups` groups by prefixes of up to `depth` words.

    `crowded` holds, for each depth, the sorted hot prefixes that had to be extended. A prefix that
    is still hot at full depth has a skewed subtree. Its leaves are salted across all groups, and
    `first_leaves` gives every group the earliest leaf of each such subtree.
    """

    depth: int
    groups: int
    crowded: tuple[np.ndarray, ...] = ()
    first_leaves: np.ndarray | None = None

    def suffixes(self, stretches: Iterator[pa.RecordBatch]) -> Iterator[_Suffixes]:
        """Yield bounded chunks of the suffixes with at least `depth` words in their segment."""
        for batch in stretches:
            for rows in slice_by_total_size(
                batch["words"].value_lengths().to_numpy(), _CHUNK_WORDS
            ):
                words, offsets = from_list_array(batch["words"][rows])
                words, (positions, counts) = words.view(np.uint64), find_ngram_starts(
                    offsets, self.depth
                )
                doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), counts)
                starts = concat_ranges(batch["start"][rows].to_numpy(), counts)
                prefixes = [
                    hashes[positions]
                    for hashes in compute_ngram_hashes(words, self.depth)
                ]
                yield _Suffixes(doc_ids, starts, prefixes, words, positions, counts)

    def descend(self, suffixes: _Suffixes) -> list[np.ndarray]:
        """Return the indices of all suffixes, then of those still hot at each successive depth."""
        rows = [np.arange(len(suffixes.starts))]
        for hot_prefixes, prefixes in zip(self.crowded, suffixes.prefixes):
            rows.append(rows[-1][find_sorted(hot_prefixes, prefixes[rows[-1]]) >= 0])
        return rows

    def group_of(self, suffixes: _Suffixes) -> np.ndarray:
        """Assign each suffix a group by its shortest non-hot prefix, or by salt if all are hot."""
        partition_keys = np.empty_like(suffixes.salts)
        for rows, keys in zip(
            self.descend(suffixes), [*suffixes.prefixes, suffixes.salts]
        ):
            partition_keys[rows] = keys[rows]
        return (partition_keys % np.uint64(self.groups)).view(np.int64)


def _sort_leaves(leaves: np.ndarray) -> np.ndarray:
    return leaves.take(
        np.lexsort((leaves["start"], leaves["doc_id"], leaves["window"]))
    )


def _get_run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its run of equal values."""
    offsets = find_run_offsets(*columns)
    return np.repeat(offsets[:-1], np.diff(offsets))


def _count_next_prefixes(
    plan: PrefixPartitioner, stretches: Iterator[pa.RecordBatch]
) -> Iterator:
    for suffixes in plan.suffixes(stretches):
        prefixes = suffixes.prefixes[len(plan.crowded)][plan.descend(suffixes)[-1]]
        prefixes, counts = np.unique(prefixes.view(np.int64), return_counts=True)
        yield pa.record_batch({"prefix": prefixes, "suffixes": counts})


def _find_local_first_leaves(
    plan: PrefixPartitioner, stretches: Iterator[pa.RecordBatch]
) -> Iterator:
    for suffixes in plan.suffixes(stretches):
        leaves = _sort_leaves(suffixes.leaves(plan.depth)[plan.descend(suffixes)[-1]])
        leaves = leaves[find_run_offsets(leaves["window"])[:-1]]
        packed = to_binary_array(
            leaves.view(np.uint8), np.arange(len(leaves) + 1) * _LEAF_DTYPE.itemsize
        )
        keys = {
            name: leaves[name].astype(np.int64)
            for name in ("window", "doc_id", "start")
        }
        yield pa.record_batch(keys | {"leaf": packed})


def _collect_first_leaves(plan: PrefixPartitioner, stretches: DataFrame) -> np.ndarray:
    """Collect the earliest leaf of each salted subtree to the driver."""
    schema = "window long, doc_id long, start long, leaf binary"
    first_leaves = (
        stretches.mapInArrow(partial(_find_local_first_leaves, plan), schema)
        .groupBy("window")
        .agg(min_by("leaf", struct("doc_id", "start")).alias("leaf"))
        .toArrow()
    )
    return _sort_leaves(
        from_binary_array(first_leaves["leaf"].combine_chunks())[0].view(_LEAF_DTYPE)
    )


def build_prefix_partitioner(
    stretches: DataFrame, depth: int, suffixes_per_group: int
) -> PrefixPartitioner:
    """Build a partitioner by counting prefixes and repeatedly doubling the length of hot ones."""
    num_suffixes = stretches.agg(F.sum(size("words") - depth + 1)).first()[0] or 0
    parallelism = stretches.sparkSession.sparkContext.defaultParallelism
    plan = PrefixPartitioner(
        depth, max(-(-num_suffixes // suffixes_per_group), 4 * parallelism)
    )
    hot_threshold = max(
        suffixes_per_group // _PREFIXES_PER_GROUP, num_suffixes // _MAX_HOT_PREFIXES, 1
    )
    for _ in doubling_lengths(depth):
        hot_prefixes = (
            stretches.mapInArrow(
                partial(_count_next_prefixes, plan), "prefix long, suffixes long"
            )
            .groupBy("prefix")
            .agg(F.sum("suffixes").alias("suffixes"))
            .filter(col("suffixes") > hot_threshold)
            .toArrow()
        )
        if not len(hot_prefixes):
            return plan
        prefixes = np.sort(hot_prefixes["prefix"].to_numpy().view(np.uint64))
        plan = replace(plan, crowded=(*plan.crowded, prefixes))
    return replace(plan, first_leaves=_collect_first_leaves(plan, stretches))


def _partition_suffixes(
    plan: PrefixPartitioner, stretches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the suffixes of each chunk into one binary value per group.

    No group sees all the branches of a salted subtree. When a leaf diverges from the first leaf of
    such a subtree, the next suffix gets a sentinel as its preceding word. It is then evaluated in
    its own subtree instead of being pruned as a continuation.
    """
    for suffixes in plan.suffixes(stretches):
        leaves = suffixes.leaves(plan.depth)
        if plan.first_leaves is not None:
            hot_indices = find_sorted(plan.crowded[-1], leaves["window"])
            diverges = (hot_indices >= 0) & (
                leaves["after"] != plan.first_leaves["after"][hot_indices]
            )
            next_rows = np.flatnonzero(diverges[:-1]) + 1
            leaves["before"][next_rows] = suffixes.salts[next_rows]
        group_ids = plan.group_of(suffixes)
        order = np.argsort(group_ids, kind="stable")
        offsets = find_run_offsets(group_ids[order])
        packed = to_binary_array(
            leaves.take(order).view(np.uint8), offsets * _LEAF_DTYPE.itemsize
        )
        yield pa.record_batch(
            {"group": group_ids[order[offsets[:-1]]], "leaves": packed}
        )


def _prune_to_repeat_starts(plan: PrefixPartitioner, group: pa.Table) -> pa.Table:
    """Return the repeat starts among a group's suffixes, each with its subtree's `first` leaf.

    A suffix starts a repeat if the first leaf is in an earlier document and has a different
    preceding word. If a suffix diverges from the first leaf right after the window but still
    matches another leaf from an earlier document, a repeat of that leaf starts one word later.
    """
    leaves, hot_first_leaves = from_binary_array(group["leaves"].combine_chunks())[
        0
    ].view(_LEAF_DTYPE), np.empty(0, _LEAF_DTYPE)
    if plan.first_leaves is not None:
        hot_indices = find_sorted(plan.crowded[-1], leaves["window"])
        hot_first_leaves = plan.first_leaves[
            sorted_unique(hot_indices[hot_indices >= 0])
        ]
    leaves = _sort_leaves(np.concatenate([hot_first_leaves, leaves]))
    doc_ids, windows, before, after = (
        leaves[n] for n in ("doc_id", "window", "before", "after")
    )
    first_rows = _get_run_start_indices(windows)
    start_rows = np.flatnonzero(
        (doc_ids > doc_ids[first_rows]) & (before != before[first_rows])
    )

    branch_rows = np.flatnonzero(after != after[first_rows])
    branch_rows = branch_rows[
        find_sorted(hot_first_leaves["window"], windows[branch_rows]) < 0
    ]
    branch_rows = branch_rows[np.lexsort((after[branch_rows], windows[branch_rows]))]
    branch_first_rows = branch_rows[
        _get_run_start_indices(windows[branch_rows], after[branch_rows])
    ]
    has_earlier_match = doc_ids[branch_rows] > doc_ids[branch_first_rows]

    def build_span_columns(
        rows: np.ndarray, shifted_rows: np.ndarray
    ) -> list[pa.Array]:
        selected = leaves[np.concatenate([rows, shifted_rows])]
        selected["start"][len(rows) :] += 1
        return [pa.array(selected[name].copy()) for name in _SPAN_COLUMNS]

    first = pa.StructArray.from_arrays(
        build_span_columns(
            first_rows[start_rows], branch_first_rows[has_earlier_match]
        ),
        _SPAN_COLUMNS,
    )
    return pa.table(
        [*build_span_columns(start_rows, branch_rows[has_earlier_match]), first],
        [*_SPAN_COLUMNS, "first"],
    )


def find_repeat_starts(stretches: DataFrame, plan: PrefixPartitioner) -> DataFrame:
    """Return the suffixes that start a repeat, each with its subtree's `first` leaf.

    `length` is the number of words to fetch: enough to cover every window before the next start.
    """

    def prune_group(group: pa.Table) -> pa.Table:
        return _prune_to_repeat_starts(plan, group)

    next_start = lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    return (
        stretches.mapInArrow(
            partial(_partition_suffixes, plan), "group long, leaves binary"
        )
        .repartition(plan.groups, "group")
        .groupBy("group")
        .applyInArrow(prune_group, _REPEAT_STARTS_SCHEMA)
        .repartition("doc_id")
        .groupBy(*_SPAN_COLUMNS)
        .agg(F.min("first").alias("first"))
        .withColumn("length", least("end", next_start + plan.depth - 1) - col("start"))
    )


def _fetch_words(
    stretches: DataFrame, repeat_starts_df: DataFrame, group_words: int
) -> DataFrame:
    """Join repeat starts and first leaves to their `words`, colocating each subtree in a `group`.

    A subtree with too many words is split by salting, and its first leaf is copied to every split.
    """
    (total_words,) = repeat_starts_df.agg(zeroifnull(F.sum("length"))).first()
    parallelism = stretches.sparkSession.sparkContext.defaultParallelism
    num_groups = max(-(-2 * total_words // group_words), 2 * parallelism)
    num_splits = ceil(F.sum("length") * _PREFIXES_PER_GROUP / group_words).alias(
        "parts"
    )
    skewed_df = materialize(
        repeat_starts_df.groupBy("first").agg(num_splits).filter("parts > 1")
    )
    salt = pmod(xxhash64("doc_id", "start"), "parts")
    assigned_df = join_group_summary(
        repeat_starts_df, broadcast_if_small(skewed_df), ["first"], "left"
    ).withColumn("group", pmod(xxhash64("first", salt), lit(num_groups)))
    first_leaves_df = assigned_df.groupBy("first", "group").agg(
        F.max("length").alias("length")
    )
    spans_df = assigned_df.select(*_SPAN_COLUMNS, "group", "length").union(
        first_leaves_df.select("first.*", "group", "length")
    )
    segments_df = stretches.selectExpr(
        "doc_id", "int(start + size(words)) AS end", "int(start) AS offset", "words"
    )
    return (
        spans_df.join(segments_df.hint("merge"), ["doc_id", "end"])
        .selectExpr(
            "group",
            "doc_id",
            "start",
            "slice(words, start - offset + 1, length) AS words",
        )
        .repartition(num_groups, "group")
    )


def _find_group_repeats(depth: int, group: pa.Table) -> pa.Table:
    """Build a group's subtrees and return the repeat, if any, that starts at each suffix."""
    tree = Subtree.build(
        *from_list_array(group["words"].combine_chunks()), group["doc_id"].to_numpy()
    )
    nodes = tree.earlier_nodes()
    repeats = {
        "length": tree.depths[nodes].astype(np.int32),
        "source_id": tree.first_docs[nodes],
    }
    positions = {name: group[name] for name in ("doc_id", "start")}
    return pa.table(positions | repeats).filter(tree.depths[nodes] >= depth)


def _merge_same_source_repeats(repeats_df: DataFrame, depth: int) -> DataFrame:
    """Merge consecutive repeats that match different positions in the same source document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    expected_next = struct(
        (col("start") + col("length") - depth + 1).alias("start"), "source_id"
    )
    is_continuation = (
        lag(expected_next).over(doc_window).eqNullSafe(struct("start", "source_id"))
    )
    return (
        repeats_df.withColumn("opened", when(~is_continuation, col("start")))
        .withColumn("opened", F.max("opened").over(doc_window))
        .groupBy("doc_id", "opened", "source_id")
        .agg(F.max(col("start") + col("length")).alias("end"))
        .selectExpr("doc_id", "opened AS start", "end - opened AS length", "source_id")
    )


def find_maximal_repeats(
    stretches: DataFrame, depth: int, suffixes_per_group: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Find maximal spans whose `depth`-word windows all first occur in the same earlier document.

    `stretches` is a materialized DataFrame of text segments with `doc_id`, `start` and `words`, an
    array of at least `depth` word fingerprints. Returns `doc_id`, `start`, `length` and the earlier
    document as `source_id`.
    """
    plan = build_prefix_partitioner(stretches, depth, suffixes_per_group)
    repeat_starts_df = materialize(find_repeat_starts(stretches, plan))

    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_group_repeats(depth, group)

    repeats_df = (
        _fetch_words(stretches, repeat_starts_df, suffixes_per_group * _WORDS_PER_LEAF)
        .groupBy("group")
        .applyInArrow(
            find_repeats, "doc_id long, start int, length int, source_id long"
        )
    )
    return _merge_same_source_repeats(repeats_df, depth)
