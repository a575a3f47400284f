"""Tests for applying id and span lists that are too large to broadcast."""

from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, lit, struct

from fabgauge.execution import materialize
from fabgauge.llm import id_lists
from fabgauge.llm.contamination import drop_contaminated
from fabgauge.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from fabgauge.llm.repeats import remove_repeats, find_repeats
from fabgauge.llm.warc import write_archive
from fabgauge.session import temporary_settings
from tests.llm.corpora import documents
from tests.support import assert_same_rows, create_df

ROWS = [(1, "a b c"), (2, "x a b c y"), (3, "a b c"), (4, None), (5, "p q r")]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(id_lists, "BROADCAST_IDS", 0)
    monkeypatch.setattr(id_lists, "BLOCK_ROWS", 7)
    monkeypatch.setattr("fabgauge.execution.MIN_CORE_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def stored(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/docs")
    return docs.sparkSession.read.parquet(f"{tmp_path}/docs")


@pytest.fixture(params=["computed", "stored"])
def docs(request, spark, tmp_path):
    df = documents(spark, ROWS)
    return stored(df, tmp_path) if request.param == "stored" else df


def assert_retained_docs(docs, retained_df, expected, capsys):
    retained_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and ("Exchange" in plan) == (not docs.inputFiles())
    assert retained_df.columns == docs.columns
    assert_same_rows(retained_df.select("doc_id", "text"), expected)


def test_removes_repeats(docs, capsys):
    retained_df = remove_repeats(docs, find_repeats(docs, 3), drop_emptied=True)
    assert_retained_docs(docs, retained_df, [ROWS[0], (2, "x y"), *ROWS[3:]], capsys)


def test_drops_contaminated_documents(spark, docs, capsys):
    benchmark = create_df(spark, "item_id long, text string", [(1, "A b c")])
    assert_retained_docs(docs, drop_contaminated(docs, benchmark), ROWS[3:], capsys)


def test_drops_near_duplicates(spark, tmp_path, capsys):
    docs = stored(documents(spark, ROWS), tmp_path)
    retained_df = drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=1, threshold=0.6)
    )
    assert_retained_docs(docs, retained_df, [ROWS[0], *ROWS[3:]], capsys)


def test_revisit_records_refer_to_original_response(spark, tmp_path):
    pages = create_df(spark, "page_id long, html string", ROWS).withColumn(
        "url", lit("about:blank")
    )
    index = write_archive(
        stored(pages, tmp_path), f"{tmp_path}/archive", datetime(2025, 1, 2)
    )
    assert_same_rows(index.select("page_id", "refers_to").dropna(), [(3, 1)])


def test_sidecar_lookup_matches_left_join_regardless_of_scan_splits(spark, tmp_path):
    rows = [(n % 150 if n % 11 else None, f"text {n}") for n in range(200)]
    docs = stored(
        create_df(spark, "doc_id int, text string", rows).repartition(3), tmp_path
    )
    docs = docs.filter("text != 'text 3'")
    ids = spark.range(-9, 60, 3).toDF("doc_id")
    lookup_df = materialize(ids.withColumn("spans", array(struct("doc_id"))))
    result = id_lists.attach_values(docs, lookup_df, "spans")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    }
    with temporary_settings(spark, small_split_conf):
        assert_same_rows(result, docs.join(lookup_df, "doc_id", "left").collect())


def test_missing_sidecar_file_raises_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_lists, "run", lambda writes: None)
    docs = stored(documents(spark, ROWS), tmp_path)
    with pytest.raises(PythonException, match="FileNotFoundError"):
        id_lists.exclude_ids(docs, spark.range(2).toDF("doc_id")).collect()
