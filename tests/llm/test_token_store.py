import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fabgauge.llm.rans import FrequencyTable
from fabgauge.llm.token_store import ShardReader, read_token_store, write_token_store
from fabgauge.llm.tokens import Vocabulary
from tests.llm.corpora import documents, with_edge_case_rows, words
from tests.llm.plain import token_ids
from tests.support import assert_same_rows

# Text fragments that exercise pre-tokenization edge cases.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'<a1éàíж漢🙂 \u0085 　\x1c\x00",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, name):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(6000)
    ] + ["", ""]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    encoded = Vocabulary(spark, path).encode(table.to_batches(1000), end_id=7)
    actual = [
        tokens.tolist()
        for _, ids, offsets in encoded
        for tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == [[*token_ids(text, path), 7] for text in texts]


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=200), st.integers(1, 3))
def test_rans_round_trips_arbitrary_symbols(symbols, num_blocks):
    matrix = np.array(
        [np.roll(symbols * 9, block) for block in range(num_blocks)], np.uint32
    )
    table = FrequencyTable.of(matrix.ravel())
    assert np.array_equal(table.decode(table.encode(matrix), matrix.shape[1]), matrix)


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).geometric(0.02, (4, 2**15)).astype(np.uint32)
    counts = np.unique(symbols, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / symbols.size)).sum() / 8
    encoded_bytes = sum(map(len, FrequencyTable.of(symbols.ravel()).encode(symbols)))
    assert entropy_bytes <= encoded_bytes < 1.02 * entropy_bytes


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rng = random.Random(2)
    path = tmp_path_factory.mktemp("store")
    rows, texts = with_edge_case_rows(
        " ".join(words(rng, rng.randrange(400))) for _ in range(60)
    )
    write_token_store(
        documents(spark, rows), str(path), Vocabulary(spark), 0, 3000, 500
    )
    return path, {doc_id: [*token_ids(texts[doc_id]), 0] for doc_id in sorted(texts)}


@pytest.mark.parametrize("read_ids", [700, 10**6])
def test_store_round_trips_all_documents_in_order(spark, store, read_ids):
    path, tokens_by_doc = store
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert_same_rows(read_token_store(spark, str(path), read_ids), expected)


def test_detects_corruption_and_still_reads_intact_blocks(store):
    content = max(
        (file.read_bytes() for file in (store[0] / "shards").iterdir()), key=len
    )
    intact = ShardReader(pa.BufferReader(content))
    corrupted = ShardReader(pa.BufferReader(content[:-1] + bytes([content[-1] ^ 1])))
    assert np.array_equal(corrupted.ids(510, 990), intact.ids(0, 1000)[510:990])
    with pytest.raises(ValueError, match="block"):
        corrupted.ids(0, corrupted.doc_bounds[-1])
    with pytest.raises(ValueError, match="head"):
        ShardReader(
            pa.BufferReader(content[:30] + bytes([content[30] ^ 1]) + content[31:])
        )
    with pytest.raises(ValueError, match="not a token shard"):
        ShardReader(pa.BufferReader(b"junk"))


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert write_token_store(
        documents(spark, []), str(tmp_path), Vocabulary(spark), 0
    ).isEmpty()
    assert read_token_store(spark, str(tmp_path)).isEmpty()
