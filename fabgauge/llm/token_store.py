"""Store a corpus as entropy-coded token ids, in shard files ordered by `doc_id`.

A store is a directory with `shards/*.rans` and a Parquet `manifest` that lists the valid shards and
the global token offset of each. All numbers in a shard are little-endian:

    header       magic, tokens per block, and the counts of symbols, documents and blocks
    table        the symbols (u32) and their frequencies (u32), shared by all blocks in the shard
    documents    each doc_id (i64), then the documents' token offsets (i64)
    block index  the byte offsets of the blocks (i64), then each block's CRC-32 (u32)
    checksum     the CRC-32 of all of the above (u32)
    blocks       see `fabgauge.llm.rans`

A reader can seek to any block, so several tasks can decode one shard, each fetching only the blocks
that contain its documents.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from fabgauge.execution import materialize
from fabgauge.filesystem import Folder
from fabgauge.llm.arrays import slice_by_total_size, sizes_to_offsets, to_binary_array
from fabgauge.llm.corpus import select_doc_texts
from fabgauge.llm.rans import FrequencyTable
from fabgauge.llm.tokens import Vocabulary
from fabgauge.session import qualify_path

TOKENS_PER_SHARD = 2**22
TOKENS_PER_BLOCK = 2**15

_MAGIC = b"RANSIDS1"
_HEADER_FORMAT = "<8s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WRITTEN_SHARDS_SCHEMA = (
    "shard string, first_doc long, last_doc long, n_tokens long, n_bytes long, task long,"
    " start_in_task long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_READS_PER_TASK = 8


def _encode_shard(
    doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray, tokens_per_block: int
) -> bytes:
    table = FrequencyTable.of(ids)
    full_block_ids, remainder = np.split(ids, [len(ids) - len(ids) % tokens_per_block])
    matrices = [full_block_ids.reshape(-1, tokens_per_block), remainder[np.newaxis]]
    blocks = [
        block for matrix in matrices if matrix.size for block in table.encode(matrix)
    ]
    sections = [
        table.symbols,
        table.frequencies,
        doc_ids.astype("<i8"),
        sizes_to_offsets(sizes).astype("<i8"),
        sizes_to_offsets([len(block) for block in blocks]).astype("<i8"),
        np.array([zlib.crc32(block) for block in blocks], "<u4"),
    ]
    metadata = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        tokens_per_block,
        len(table.symbols),
        len(doc_ids),
        len(blocks),
    )
    metadata += b"".join(section.tobytes() for section in sections)
    return b"".join([metadata, struct.pack("<I", zlib.crc32(metadata)), *blocks])


class ShardReader:
    """Random-access reader for an open shard file. Raises `ValueError` on corrupt data."""

    def __init__(self, source: pa.NativeFile):
        header = source.read_at(_HEADER_BYTES, 0).ljust(_HEADER_BYTES)
        magic, self._block_ids, num_symbols, num_docs, num_blocks = struct.unpack(
            _HEADER_FORMAT, header
        )
        if (
            magic != _MAGIC
            or 8 * num_symbols + 16 * num_docs + 12 * num_blocks > source.size()
        ):
            raise ValueError("not a token shard")
        metadata_dtype = np.dtype(
            [
                ("symbols", "<u4", (num_symbols,)),
                ("frequencies", "<u4", (num_symbols,)),
                ("doc_ids", "<i8", (num_docs,)),
                ("doc_bounds", "<i8", (num_docs + 1,)),
                ("block_bounds", "<i8", (num_blocks + 1,)),
                ("block_checksums", "<u4", (num_blocks,)),
            ]
        )
        metadata_bytes = source.read_at(metadata_dtype.itemsize + 4, _HEADER_BYTES)
        if (
            struct.pack("<I", zlib.crc32(header + metadata_bytes[:-4]))
            != metadata_bytes[-4:]
        ):
            raise ValueError("the head of a token shard fails its checksum")
        metadata = np.frombuffer(metadata_bytes, metadata_dtype, 1)[0]
        self.doc_ids = metadata["doc_ids"].copy()
        self.doc_bounds = metadata["doc_bounds"].copy()
        self._source = source
        self._table = FrequencyTable(
            metadata["symbols"].copy(), metadata["frequencies"].copy()
        )
        self._block_bounds = (
            metadata["block_bounds"] + len(header) + len(metadata_bytes)
        )
        self._block_checksums = metadata["block_checksums"]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decoding only the blocks that contain them."""
        first_block = start // self._block_ids
        end_block = -(-stop // self._block_ids)
        offsets = self._block_bounds[first_block : end_block + 1]
        data = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        blocks = [
            data[a:b] for a, b in zip(offsets - offsets[0], offsets[1:] - offsets[0])
        ]
        if [zlib.crc32(block) for block in blocks] != self._block_checksums[
            first_block:end_block
        ].tolist():
            raise ValueError("a block of a token shard fails its checksum")
        num_full_blocks, remainder = divmod(int(self.doc_bounds[-1]), self._block_ids)
        block_groups = [
            (blocks[: num_full_blocks - first_block], self._block_ids),
            (blocks[num_full_blocks - first_block :], remainder),
        ]
        decoded = [
            self._table.decode(group, length).ravel()
            for group, length in block_groups
            if group
        ]
        base_offset = first_block * self._block_ids
        return np.concatenate(decoded)[start - base_offset : stop - base_offset]


def _batch_into_shards(
    chunks: Iterable[tuple], tokens_per_shard: int
) -> Iterator[list[np.ndarray]]:
    """Batch tokenized documents into shards of at most `tokens_per_shard` tokens.

    A document that exceeds the limit gets its own shard.
    """
    pending = None
    for doc_ids, ids, offsets in chunks:
        incoming = [doc_ids, np.diff(offsets), ids]
        doc_ids, sizes, ids = (
            map(np.concatenate, zip(pending, incoming)) if pending else incoming
        )
        offsets = sizes_to_offsets(sizes)
        *full_shards, pending = (
            [doc_ids[rows], sizes[rows], ids[offsets[rows.start] : offsets[rows.stop]]]
            for rows in slice_by_total_size(sizes, tokens_per_shard)
        )
        yield from full_shards
    if pending:
        yield pending


def write_token_store(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Tokenize every `text`, append `end_id`, write a new store at `path` and return its manifest.

    A null or empty text is stored as just `end_id`, and an oversized text gets its own shard. Rows
    with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other columns are
    ignored. Empty input produces an empty manifest. Shard names are derived from their content and
    shards become visible only once the manifest is committed, so task retries are idempotent.
    """
    spark = docs_df.sparkSession
    path = qualify_path(spark, path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(f"{path}/shards")
        tokens_written = 0
        for doc_ids, sizes, ids in _batch_into_shards(
            vocabulary.encode(batches, end_id), tokens_per_shard
        ):
            content = _encode_shard(doc_ids, sizes, ids, tokens_per_block)
            name = f"{doc_ids[0]:020d}-{len(doc_ids)}-{zlib.crc32(content):08x}.rans"
            folder.write(name, content)
            entry = {
                "shard": name,
                "first_doc": doc_ids[0],
                "last_doc": doc_ids[-1],
                "n_tokens": len(ids),
                "n_bytes": len(content),
                "task": TaskContext.get().partitionId(),
                "start_in_task": tokens_written,
            }
            yield pa.RecordBatch.from_pylist([entry])
            tokens_written += len(ids)

    sorted_df = (
        select_doc_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards_df = materialize(sorted_df.mapInArrow(write_shards, _WRITTEN_SHARDS_SCHEMA))
    # The unpartitioned window is safe because it has only one row per write task.
    task_tokens = F.sum("n_tokens")
    task_offsets_df = shards_df.groupBy("task").agg(
        (F.sum(task_tokens).over(Window.orderBy("task")) - task_tokens).alias(
            "task_start"
        )
    )
    manifest_df = (
        shards_df.join(task_offsets_df, "task")
        .withColumn("start", col("task_start") + col("start_in_task"))
        .drop("task", "task_start", "start_in_task")
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def _read_documents(
    path: str, read_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode the documents that start within each split (a token range of one shard)."""
    folder = Folder(f"{path}/shards")
    for split in (row for batch in batches for row in batch.to_pylist()):
        with folder.open(split["shard"]) as source:
            reader = ShardReader(source)
            token_range = [split["place"], split["place"] + read_ids]
            first_doc, end_doc = reader.doc_bounds[:-1].searchsorted(token_range)
            if first_doc == end_doc:
                continue
            offsets = reader.doc_bounds[first_doc : end_doc + 1]
            ids = to_binary_array(
                reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )
        columns = [
            reader.doc_ids[first_doc:end_doc],
            split["start"] + offsets[:-1],
            np.diff(offsets),
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_store(
    spark: SparkSession, path: str, read_ids: int = TOKENS_PER_SHARD
) -> DataFrame:
    """Read each stored `doc_id` with its token `ids`, `n_tokens` and global token offset `start`.

    Shards are decoded in independent splits of `read_ids` tokens.
    """
    path = qualify_path(spark, path)
    split_offsets = sequence(lit(0), col("n_tokens") - 1, lit(read_ids))
    manifest_df = spark.read.parquet(f"{path}/manifest")
    splits_df = manifest_df.select(
        "shard", "start", explode(split_offsets).alias("place")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, splits_df.count() // _READS_PER_TASK
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        partial(_read_documents, path, read_ids), _DOCUMENTS_SCHEMA
    )
