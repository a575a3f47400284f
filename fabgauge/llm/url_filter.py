"""Allow or block URLs by host and path rules, stored as memory-mapped sorted digests.

A rule such as `example.org/es/` matches that host and its subdomains when the URL path starts with
the rule's path. The rule text is its lookup key. An index is a directory of shard files, each with
this little-endian layout:

    count (i64), the sorted XXH64 digests of its keys (i64), the byte offsets of the keys (i64),
    a one-byte block flag per key, and the UTF-8 encoded keys

Spark generates all candidate keys for a URL, along with their digests. Tasks binary search the
digests and then compare the stored keys, so hash collisions cannot cause false matches. The files
are memory-mapped rather than loaded, so all workers on a machine share the same pages, and the
URLs are not shuffled. Only when a remote index is too large to copy are the candidate keys
shuffled by shard instead.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    left,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract,
    replace,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fabgauge.execution import materialize, with_columns_no_pushdown
from fabgauge.filesystem import Folder, resolve_filesystem
from fabgauge.llm.arrays import (
    from_binary_array,
    concat_ranges,
    row_numbers,
    find_run_offsets,
)
from fabgauge.llm.corpus import lower_ascii, flatten_row_struct
from fabgauge.operators.reduce import join_group_summary
from fabgauge.session import qualify_path

RULES_PER_SHARD = 2**20
# Maximum size of a remote index that is copied to each executor's local disk.
MAX_COPIED_BYTES = 2**34

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_MANIFEST_SCHEMA = "shard long, shards long, file_name string, n_bytes long"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://`, up to `/`, `?` or `#`; else empty."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def encode_shard(rules: pa.Table) -> bytes:
    """Serialize rules (`digest`, `key`, `blocks`) to the shard file format."""
    rules = rules.sort_by([("digest", "ascending"), ("key", "ascending")])
    keys, offsets = from_binary_array(rules["key"].combine_chunks())
    header = np.concatenate([[len(rules)], rules["digest"].to_numpy(), offsets]).astype(
        "<i8"
    )
    return header.tobytes() + rules["blocks"].to_numpy().tobytes() + keys.tobytes()


def probe_shard(
    shard_data: np.ndarray, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, ...]:
    """Look up keys in a serialized shard and return the matching key indices and block flags."""
    count = int(shard_data[:8].view("<i8")[0])
    sections = np.split(shard_data[8:], np.cumsum([8 * count, 8 * count + 8, count]))
    stored_digests, offsets, block_flags, key_data = sections
    stored_keys = pa.LargeStringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(key_data)
    )
    starts = stored_digests.view("<i8").searchsorted(digests, "left")
    match_counts = stored_digests.view("<i8").searchsorted(digests, "right") - starts
    query_idx = row_numbers(match_counts)
    stored_idx = concat_ranges(starts, match_counts)
    is_match = pc.equal(keys.take(query_idx), stored_keys.take(stored_idx)).to_numpy(
        zero_copy_only=False
    )
    return query_idx[is_match], np.asarray(block_flags[stored_idx[is_match]], bool)


@dataclass(frozen=True)
class RuleIndex:
    """An open rule index: its shard files and the host label counts and path lengths of its rules.

    If `folder` is None, shards are read from the executors' local copies.
    """

    folder: str | None
    files: dict[int, str]
    shards: int
    host_labels: list[int]
    path_lengths: list[int]
    is_routed: bool

    def candidates(self, host: Column, path: Column) -> Column:
        """Build a URL's candidate keys and digests for each indexed label count and path length."""
        depths = _filter_at_most(self.host_labels, _count_host_labels(host))
        prefixes = transform(
            _filter_at_most(self.path_lengths, length(path)), lambda n: left(path, n)
        )

        def build_keys_at_depth(depth: Column) -> Column:
            domain = call_function("substring_index", host, lit("."), -depth)
            return transform(prefixes, lambda prefix: concat(domain, prefix))

        keys = flatten(transform(depths, build_keys_at_depth))
        return transform(keys, lambda key: struct(key.alias("key"), xxhash64(key)))

    def longest_rule(self, candidates: pa.Array) -> pa.Array:
        """Return the longest matching `rule` and its `blocks` flag for each candidate list."""
        keys, digests = candidates.flatten().flatten()
        found = np.zeros(len(keys), bool)
        block_flags = np.zeros(len(keys), bool)
        for match_idx, match_flags in self._probe(digests.to_numpy(), keys):
            found[match_idx], block_flags[match_idx] = True, match_flags
        row_ids = row_numbers(candidates.value_lengths().to_numpy())
        hits = np.flatnonzero(found)
        hits = hits[
            np.lexsort(
                (
                    block_flags[hits],
                    pc.utf8_length(keys).to_numpy()[hits],
                    row_ids[hits],
                )
            )
        ]
        best_hits = hits[find_run_offsets(row_ids[hits])[1:] - 1]
        best_idx = np.full(len(candidates), -1)
        best_idx[row_ids[best_hits]] = best_hits
        best_idx = pa.array(best_idx, mask=best_idx < 0)
        fields = [keys.take(best_idx), pa.array(block_flags).take(best_idx)]
        return pa.StructArray.from_arrays(fields, ["rule", "blocks"])

    def _probe(self, digests: np.ndarray, keys: pa.Array) -> Iterator[tuple]:
        order = np.lexsort((digests, digests % self.shards))
        offsets = (digests[order] % self.shards).searchsorted(
            np.arange(self.shards + 1)
        )
        for shard, name in self.files.items():
            query_idx = order[offsets[shard] : offsets[shard + 1]]
            local_path = (
                resolve_filesystem(f"{self.folder}/{name}")[1]
                if self.folder
                else SparkFiles.get(name)
            )
            shard_data = np.memmap(local_path, np.uint8, "r")
            match_idx, block_flags = probe_shard(
                shard_data, digests[query_idx], keys.take(query_idx)
            )
            yield query_idx[match_idx], block_flags

    def stored_keys(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rules matching keys that are sorted by `shard`, fetching one shard at a time."""
        fetch_shard = lru_cache(1)(Folder(self.folder).read)
        for batch in batches:
            for start, stop in pairwise(find_run_offsets(batch["shard"].to_numpy())):
                queries = batch[start:stop]
                if name := self.files.get(queries["shard"][0].as_py()):
                    shard_data = np.frombuffer(fetch_shard(name), np.uint8)
                    match_idx, block_flags = probe_shard(
                        shard_data, queries["digest"].to_numpy(), queries["key"]
                    )
                    yield pa.record_batch(
                        {"key": queries["key"].take(match_idx), "blocks": block_flags}
                    )


def _filter_at_most(values: list[int], max_value: Column) -> Column:
    return F.filter(lit(values).cast("array<int>"), lambda value: value <= max_value)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def write_rule_index(
    rules: DataFrame, path: str, shard_rules: int = RULES_PER_SHARD
) -> None:
    """Write a new index of rules (`host`, `path`, `verdict`) to `path`.

    A null rule path matches every path. Rules are dropped if they have no host, a non-empty path
    that does not start with `/`, or a verdict other than `allow` or `block`. Rules are deduplicated
    by host and path, and `block` wins on conflict.
    """
    path = qualify_path(rules.sparkSession, path)
    valid_rules = materialize(
        rules.select(
            lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .filter(
            "host != '' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
        )
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
    )
    num_shards = valid_rules.count() // shard_rules + 1
    version = uuid.uuid4().hex

    def write_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        content = encode_shard(shard)
        name = f"rules-{version}-{shard_id}.bin"
        Folder(f"{path}/shards").write(name, content)
        manifest_row = {
            "shard": shard_id,
            "shards": num_shards,
            "file_name": name,
            "n_bytes": len(content),
        }
        return pa.Table.from_pylist([manifest_row])

    key_shapes = valid_rules.select(
        _count_host_labels(col("host")), length("path")
    ).toDF("labels", "length")
    key_shapes.distinct().write.parquet(f"{path}/shapes")
    keyed = valid_rules.selectExpr(
        "host || path AS key", "xxhash64(key) AS digest", "blocks"
    )
    keyed = keyed.withColumn("shard", pmod("digest", lit(num_shards)))
    keyed.groupBy("shard").applyInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def open_rule_index(spark: SparkSession, path: str, copy: bool = False) -> RuleIndex:
    """Open an index, copying it to the executors if it is remote or `copy` is set.

    An index larger than `MAX_COPIED_BYTES` is not copied; tasks fetch only the shards they probe.
    """
    path = qualify_path(spark, path)
    manifest = spark.read.parquet(f"{path}/manifest").collect()
    key_shapes = spark.read.parquet(f"{path}/shapes")
    label_counts, path_lengths = key_shapes.agg(
        collect_set("labels"), collect_set("length")
    ).first()
    map_in_place = path.startswith("file:") and not copy
    is_routed = (
        not map_in_place and sum(shard.n_bytes for shard in manifest) > MAX_COPIED_BYTES
    )
    folder = f"{path}/shards" if map_in_place or is_routed else None
    if folder is None:
        for shard in manifest:
            spark.sparkContext.addFile(f"{path}/shards/{shard.file_name}")
    files = {shard.shard: shard.file_name for shard in manifest}
    num_shards = manifest[0].shards if manifest else 1
    return RuleIndex(
        folder, files, num_shards, sorted(label_counts), sorted(path_lengths), is_routed
    )


def _match_rules_by_shard(parsed_urls: DataFrame, index: RuleIndex) -> DataFrame:
    """Add a `match` column. Keys are deduplicated so that a hot key is looked up only once."""
    keys = parsed_urls.select(
        "host", "path", inline("candidates").alias("key", "digest")
    ).distinct()
    matched_rules = (
        keys.select("key", "digest", pmod("digest", lit(index.shards)).alias("shard"))
        .distinct()
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "digest")
        .mapInArrow(index.stored_keys, "key string, blocks boolean")
    )
    precedence = struct(length("key"), "blocks", length(substring_index("key", "/", 1)))
    match = max_by(struct(col("key").alias("rule"), "blocks"), precedence).alias(
        "match"
    )
    best_matches = keys.join(matched_rules, "key").groupBy("host", "path").agg(match)
    return join_group_summary(
        parsed_urls.drop("candidates"), best_matches, ["host", "path"], "left"
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and a `verdict`.

    The longest rule wins; ties go to a blocking rule, then to the longer host. If no rule matches,
    as for a null or empty URL, `rule` is null and `verdict` is `default`. Duplicate rows are
    preserved, and long URLs are not truncated. Existing columns with any of the four output names
    are overwritten. Empty input returns an empty DataFrame.
    """
    rows = pages.select("url", struct("*").alias("row"))
    parsed_urls = with_columns_no_pushdown(
        rows, host=url_host(col("url")), path=url_path(col("url"))
    )
    parsed_urls = with_columns_no_pushdown(
        parsed_urls, candidates=index.candidates(col("host"), col("path"))
    )

    @arrow_udf("rule string, blocks boolean")
    def longest_rule_udf(candidates: pa.Array) -> pa.Array:
        return index.longest_rule(candidates)

    if index.is_routed:
        matched = _match_rules_by_shard(parsed_urls, index)
    else:
        matched = parsed_urls.withColumn("match", longest_rule_udf("candidates"))
    verdict = (
        when(col("blocks"), "block").when(~col("blocks"), "allow").otherwise(default)
    )
    with_verdict = matched.select("*", "match.*").withColumn("verdict", verdict)
    return flatten_row_struct(with_verdict, "host", "path", "rule", "verdict")
