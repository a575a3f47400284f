"""Compare the full-table queries with SQL or brute-force reference implementations."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import accumulate, cycle

import numpy as np
import pytest

from fabgauge.llm import queries, sql
from tests.llm import plain
from tests.support import assert_same_rows, run_sql, table_rows


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in table_rows(small_dir, "documents")
        )
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.url_verdicts, sql.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.repeated_passages, sql.REPEATED_PASSAGES_SQL, id="repeats"
        ),
        pytest.param(
            queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL, id="benchmark"
        ),
    ],
)
def test_query_matches_reference_sql(spark, plant_dir, query, statement):
    result, (columns, expected) = query(spark, plant_dir), run_sql(plant_dir, statement)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_token_shards(spark, small_dir, texts):
    ids = [[*plain.token_ids(text), 0] for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(crc32, ids)
    )
    assert_same_rows(queries.token_shards(spark, small_dir), expected)


def test_packed_pieces(spark, small_dir, texts):
    ids = {doc_id: [*plain.token_ids(text), 2] for doc_id, text in texts.items()}
    sequence_lengths = Counter()
    total_tokens = sum(map(len, ids.values()))
    for piece in queries.packed_pieces(spark, small_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total() == total_tokens
        and max(sequence_lengths.values()) == 1024
    )
    assert len(sequence_lengths) <= 1.02 * total_tokens / 1024


def test_license_scan(spark, small_dir, texts):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = queries.license_scan(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = plain.split_normalized_words(texts[row.doc_id])
        matches = {
            start: phrases[" ".join(window)]
            for size in (2, 3)
            for start, window in enumerate(plain.windows(words, size))
            if " ".join(window) in phrases
        }
        match_bounds = (min(matches, default=None), max(matches, default=None))
        assert row[1:6] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
        assert ("mit" in row.labels.split(",")) == ("MIT License" in texts[row.doc_id])
        assert (row.score >= 0.9) == bool(row.labels)


def test_near_duplicates(spark, small_dir, texts):
    expected = [
        (*row, row[0] == row[2]) for row in plain.find_duplicate_groups(texts, 4)
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


def test_toxicity_scores_on_held_out_labels(spark, plant_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(plant_dir, "labels")}
    rows = queries.toxicity_scores(spark, plant_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0] + 1
        and confusion[0, 0] >= 30 * confusion[0, 1] + 1
    )


def test_nearest_neighbours(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(small_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    expected = {
        (query, neighbour)
        for query in query_ids
        for neighbour in plain.nearest(vectors, query, 5)
    }
    actual = {
        row[:3:2] for row in queries.nearest_neighbours(spark, small_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_warc_round_trip(spark, plant_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        table_rows(plant_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        page_id = page["page_id"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(queries.warc_round_trip(spark, plant_dir), expected)


def test_source_mix(spark, plant_dir):
    docs = {row["doc_id"]: row for row in table_rows(plant_dir, "documents")}
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs.values():
        doc["size"] = len(plain.split_on_whitespace(doc["text"]))
        sizes[doc["source"]] += doc["size"]
    targets = plain.compute_mix_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1])))
    )
    rows = queries.source_mix(spark, plant_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert row[1:4] == (
            docs[row.doc_id]["size"],
            sizes[source],
            pytest.approx(targets[source]),
        )
        full_copies = targets[source] // sizes[source]
        assert row.taken in (full_copies * row.size, min(full_copies + 1, 3) * row.size)
        sampled_sizes[source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.15)


def test_vector_codes(spark, small_dir):
    rows = table_rows(small_dir, "embeddings")
    codebooks, encoded = plain.product_quantize(
        {row["vec_id"]: row["embedding"] for row in rows}, 8, 16, 6
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    labels = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, (_, error) in encoded.items():
        error_by_label[labels[vec_id]] += error
    assert_same_rows(
        queries.vector_codes(spark, small_dir),
        [
            (n, code.hex(), error, error_by_label[labels[n]], digest)
            for n, (code, error) in encoded.items()
        ],
    )
