import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fabgauge.llm import subword_model
from fabgauge.llm.subword_model import (
    SubwordBags,
    SubwordModel,
    count_words,
    hash_subwords,
)
from fabgauge.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    toxicity_score,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_edge_case_rows, words
from tests.llm.plain import split_normalized_words
from tests.support import create_df

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ("grobnarkle", "snivelplug")
LABELS_SCHEMA = "doc_id long, label int"


def remark(rng: random.Random, inserted_words: list[str]) -> str:
    return " ".join(words(rng, 20, 50) + inserted_words + words(rng, 20, 50))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows, texts = with_edge_case_rows(
        remark(rng, rng.sample(TOXIC_WORDS, n % 4 == 0)) for n in range(200)
    )
    labels = [
        (n, int(any(word in text for word in TOXIC_WORDS))) for n, text in texts.items()
    ]
    labels += [
        labels[0],
        (labels[1][0], None),
        (None, 1),
        (labels[2][0], 7),
        (10**6, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )


def random_model(num_buckets: int) -> SubwordModel:
    rng = np.random.default_rng(27)
    return SubwordModel(
        rng.normal(size=(num_buckets, 3)), rng.normal(size=(3, 2)), rng.normal(size=2)
    )


def test_probabilities_are_softmax_of_mean_subword_embedding():
    model, bucket_by_subword = random_model(2**16), {}
    for text in ["", "a", "Banana bandana, banana!", "naïve 漢字 bandanas"]:
        vectors = []
        for word in split_normalized_words(text):
            padded = f"<{word}>"
            ngrams = [
                padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1)
            ]
            buckets = hash_subwords(pa.array([word]), 2**16).columns
            for subword, bucket in zip([(word,), *ngrams], buckets, strict=True):
                vectors.append(
                    model.embeddings[bucket_by_subword.setdefault(subword, bucket)]
                )
        exp_logits = np.exp(
            np.mean(vectors or [np.zeros(3)], axis=0) @ model.output + model.bias
        )
        for variant in (model, model.folded()):
            _, probabilities = variant.probabilities(pa.array(["another text", text]))
            assert np.allclose(probabilities, exp_logits / exp_logits.sum())
    assert len(set(bucket_by_subword.values())) == len(bucket_by_subword)


def test_gradients_match_finite_differences():
    model = random_model(20)
    texts = pa.array(["ab abc ab", "", "abd x"])
    labels = [1, 0, 0]
    vocabulary, counts = count_words(texts)
    gradients = model.gradients(
        SubwordBags(counts, hash_subwords(vocabulary, 20)), np.array(labels)
    )
    for params, gradient in zip(vars(model).values(), gradients):
        for index in np.ndindex(params.shape):
            losses = []
            for step in (1e-5, -2e-5, 1e-5):
                params[index] += step
                cross_entropies = -np.log(model.probabilities(texts)[range(3), labels])
                losses.append(cross_entropies @ [0.5, 0.25, 0.25])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-7
            )


def test_chunked_fit_matches_unchunked_fit(monkeypatch):
    def fit_params():
        vocabulary, counts = count_words(
            pa.array(["ab abc ab", "", "abd x", "xyz abcd"])
        )
        model = random_model(20)
        bags = SubwordBags(counts, hash_subwords(vocabulary, 20))
        model.fit(
            bags, np.array([1, 0, 0, 1]), np.linspace(0.1, 1, 20), 0.5, 0.01, epochs=5
        )
        return vars(model).values()

    unchunked_params = fit_params()
    monkeypatch.setattr(subword_model, "_ROWS_AT_ONCE", 3)
    monkeypatch.setattr(subword_model, "_ENTRIES_AT_ONCE", 2)
    assert all(map(np.array_equal, unchunked_params, fit_params()))


def test_all_training_subwords_have_nonzero_embeddings(model):
    training_words = pa.array([*TOXIC_WORDS, "test", *(f"w{n}" for n in range(50))])
    assert model.embeddings[
        hash_subwords(training_words, len(model.embeddings)).columns
    ].all()


def test_detects_unseen_misspellings_via_shared_ngrams(model):
    rng = random.Random(13)
    texts = [
        remark(rng, inserted_words)
        for inserted_words in (["GROBNARKLES"], ["snivellplug"], ["pleasant"])
    ]
    assert (model.probabilities(pa.array(texts))[:, 1] > 0.5).tolist() == [
        True,
        True,
        False,
    ]


def test_long_text_is_not_truncated(model):
    clean_text = " ".join(words(random.Random(14), 200_000, 50))
    scores = model.probabilities(
        pa.array([clean_text, clean_text + f" {TOXIC_WORDS[0]}" * 6000])
    )[:, 1]
    assert scores[0] < 0.5 < scores[1]


def test_scores_edge_case_rows_and_keeps_non_toxic_rows(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (1, "")]
    docs = documents(spark, [*clean_rows, (50, TOXIC_WORDS[0]), (None, TOXIC_WORDS[1])])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(
        clean_rows
    )
    scores = dict(docs.select("text", toxicity_score(model, col("text"))).collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_labels_drops_nothing(spark, labels):
    docs = documents(spark, [(1, "some words")])
    model = train_toxicity_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), TrainingConfig(max_documents=1)
    )
    assert drop_toxic(docs, model).count() == 1


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model_path = str(tmp_path / "toxicity.npz")
    texts = pa.array([*TOXIC_WORDS, "pleasant", ""])
    save_toxicity_model(spark, model, model_path)
    scores = load_toxicity_model(spark, model_path).probabilities(texts)
    assert scores.tolist() == model.probabilities(texts).tolist()
