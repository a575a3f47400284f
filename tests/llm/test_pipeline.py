import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, words
from tests.llm.plain import token_ids
from tests.support import create_df

# Synthetic placeholder for a toxic term.
TOXIC_WORD = "grobnarkle"


def write_input_tables(spark, folder, doc_rows, label_rows, benchmark_rows) -> str:
    documents(spark, doc_rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", label_rows).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_applies_every_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(19)

    def random_text(num_words: int) -> str:
        return " ".join(words(rng, num_words))

    passage = random_text(60)
    benchmark_text = random_text(20)
    unique_text = random_text(100)
    clean = {n: random_text(100) for n in range(40)} | {
        40: f"{random_text(99)} {passage}",
        41: None,
        42: "",
    }
    toxic = {
        n: f"{random_text(40)} {TOXIC_WORD} {random_text(40)}" for n in range(50, 65)
    }
    injected = {
        70: clean[3],
        71: f"{clean[4]} more",
        72: f"{passage} {unique_text}",
        73: passage,
    }
    injected[74] = f"{random_text(100)} {benchmark_text}"
    rows = [*(clean | toxic | injected).items(), (5, clean[5]), (None, random_text(9))]
    labels = [(n, 0) for n in range(30)] + [(n, 1) for n in range(50, 60)]
    input_dir = write_input_tables(
        spark, tmp_path / "data", rows, labels, [(1, benchmark_text)]
    )
    pieces = corpus_pipeline.run(spark, input_dir, str(tmp_path)).collect()
    packed = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert packed == {
        n: [*token_ids(text or ""), 2]
        for n, text in (clean | {72: unique_text}).items()
    }
    assert len(pieces) == len(packed)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/corpus_pipeline/{name}")
        assert stage_df.columns == documents(spark, []).columns
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("packing", pytest.fail)])
    assert corpus_pipeline.run(spark, input_dir, str(tmp_path)).count() == len(pieces)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_resumes_after_stage_fails_during_write(spark, tmp_path, monkeypatch):
    input_dir = write_input_tables(
        spark, tmp_path / "data", [(1, "one"), (2, "two")], [], []
    )

    def run_stages(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, input_dir, str(tmp_path))

    def passthrough_stage(spark, docs, data_dir):
        return docs

    def failing_stage(spark, docs, data_dir):
        return docs.filter("assert_true(doc_id = 1, 'stopped') IS NULL")

    for first_stage in (passthrough_stage, pytest.fail):
        with pytest.raises(Exception, match="stopped"):
            run_stages(first_stage, failing_stage)
    assert sorted(
        row.doc_id for row in run_stages(pytest.fail, passthrough_stage).collect()
    ) == [1, 2]
    assert run_stages(pytest.fail, pytest.fail).count() == 2
    documents(spark, [(3, "three")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="follows"):
        run_stages(pytest.fail, pytest.fail)


def test_deduplicates_very_long_texts_and_packs_lowest_id_in_full(spark, tmp_path):
    text = " ".join(words(random.Random(23), 100_000))
    input_dir = write_input_tables(
        spark, tmp_path, [(7, text), (5, text), (5, text)], [], []
    )
    pieces = sorted(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "piece", "ids").collect()
    )
    assert {piece.doc_id for piece in pieces} == {5}
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert ids.tolist() == [*token_ids(text), 2]
