"""Train a subword classifier on labelled documents, and score or filter a corpus with it."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from fabgauge.execution import materialize, spread
from fabgauge.llm.arrays import sizes_to_offsets
from fabgauge.llm.corpus import limit_arrow_batch_size, select_doc_texts
from fabgauge.llm.model_files import read_arrays, write_arrays
from fabgauge.llm.subword_model import (
    NUM_CLASSES,
    Counts,
    SubwordBags,
    SubwordModel,
    count_words,
    hash_subwords,
)
from fabgauge.llm.words import chunk_text_batches

TOXICITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Training uses a bounded sample of labelled documents in a deterministic pseudo-random order:
    at most `max_documents` documents and `max_bytes` of text. Documents larger than
    `max_bytes // 16` are skipped.

    Each subword hashes to one of `table_rows` embedding rows, all of which are trainable. A few
    discriminative words must outweigh thousands of others in the mean embedding, but unregularized
    embeddings overfit to rare words instead. To prevent this, `decay` applies weight decay to all
    rows, and each row's learning rate multiplier grows from `slowest_step` with the skew of its
    class distribution, smoothed by `prior_count` uninformative pseudo-counts.
    """

    max_documents: int = 20_000
    max_bytes: int = 2**26
    table_rows: int = 2**21
    dimensions: int = 8
    epochs: int = 60
    learning_rate: float = 0.5
    decay: float = 0.015
    slowest_step: float = 1e-4
    prior_count: float = 25.0
    seed: int = 0


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    sort_keys = (xxhash64("doc_id", lit(config.seed)), "doc_id")
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(config.max_documents)
    )
    text_bytes = octet_length("text")
    texts = select_doc_texts(docs).join(broadcast(sampled_labels), "doc_id")
    texts = materialize(texts.filter(text_bytes <= config.max_bytes // 16))
    running_totals = texts.select(
        "doc_id", F.sum(text_bytes).over(Window.orderBy(*sort_keys)).alias("bytes")
    )
    within_budget = running_totals.filter(col("bytes") <= config.max_bytes)
    return texts.join(broadcast(materialize(within_budget)), "doc_id", "left_semi")


def _count_words_by_chunk(sample: DataFrame) -> list[tuple[pa.Array, Counts]]:
    chunks = chunk_text_batches(sample.orderBy("doc_id").toArrow().to_batches())
    return [count_words(chunk["text"]) for chunk in chunks] or [
        count_words(pa.array([], "string"))
    ]


def _count_sample_words(sample: DataFrame) -> tuple[pa.Array, Counts]:
    """Return the sample's vocabulary and per-document word counts, ordered by `doc_id`."""
    vocabularies, chunk_counts = zip(*_count_words_by_chunk(sample))
    merged_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
    id_maps = np.split(
        merged_vocab.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
    )
    counts = Counts(
        np.concatenate(
            [id_map[chunk.columns] for id_map, chunk in zip(id_maps, chunk_counts)]
        ),
        sizes_to_offsets(
            np.concatenate([np.diff(chunk.bounds) for chunk in chunk_counts])
        ),
        np.concatenate([chunk.repeats for chunk in chunk_counts]),
    )
    return merged_vocab.dictionary, counts


def _compute_learning_rate_scales(
    bags: SubwordBags, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute each embedding row's learning rate multiplier from its G-statistic per occurrence."""
    num_rows = bags.subwords.columns.max() + 1
    counts = np.array(
        [bags.occurrences(labels == label, num_rows) for label in range(NUM_CLASSES)]
    )
    totals = counts.sum(axis=0)
    expected = np.outer(counts.sum(axis=1) / max(totals.sum(), 1), totals)
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    relevance = (counts * np.log(ratios)).sum(axis=0) / (totals + config.prior_count)
    return config.slowest_step + (relevance / max(relevance.max(), 1e-9)) ** 2


def _fit_compact_model(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, SubwordModel]:
    """Return the embedding row indices used by the sample and a model fitted on only those rows."""
    labels = (
        sample.select("doc_id", "label").toArrow().sort_by("doc_id")["label"].to_numpy()
    )
    vocabulary, counts = _count_sample_words(sample)
    pa.default_memory_pool().release_unused()
    # Rows that the sample never uses have no gradient, so they need no optimizer state either.
    active_rows, subwords = hash_subwords(vocabulary, config.table_rows).compacted()
    embeddings = np.zeros((len(active_rows), config.dimensions), np.float32)
    output_weights = np.random.default_rng(config.seed).normal(
        size=(config.dimensions, NUM_CLASSES)
    )
    bias = np.log(np.bincount(labels, minlength=NUM_CLASSES) + [2, 1])
    model = SubwordModel(embeddings, output_weights.astype(np.float32), bias)
    if labels.any() and len(active_rows):
        bags = SubwordBags(counts, subwords)
        lr_scales = _compute_learning_rate_scales(bags, labels, config)
        model.fit(
            bags, labels, lr_scales, config.learning_rate, config.decay, config.epochs
        )
    return active_rows, model


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a classifier on documents labelled 1 (toxic) or 0 in `labels` (`doc_id`, `label`).

    Rows with a null `doc_id` or any other label, including null, are ignored. Labels are
    deduplicated by `doc_id`, and the toxic label wins on conflict. If there are no toxic examples,
    the model classifies every text as non-toxic.
    """
    sample = _sample_training_docs(docs, labels, config).withColumn(
        "text", make_valid_utf8("text")
    )
    active_rows, model = _fit_compact_model(sample, config)
    embedding_table = np.zeros((config.table_rows, config.dimensions), np.float32)
    embedding_table[active_rows] = model.embeddings
    return replace(model, embeddings=embedding_table)


def save_toxicity_model(spark: SparkSession, model: SubwordModel, path: str) -> None:
    """Save a model so that later corpora can be scored consistently and without labels."""
    write_arrays(spark, path, vars(model))


def load_toxicity_model(spark: SparkSession, path: str) -> SubwordModel:
    """Load a model written by `save_toxicity_model`."""
    return SubwordModel(**read_arrays(spark, path))


def toxicity_score(model: SubwordModel, text: Column) -> Column:
    """Return the probability that a text is toxic, without truncating long texts.

    Null texts and texts without words are scored by the bias alone.
    """
    model = model.folded()

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})])
        scores = (model.probabilities(chunk["text"])[:, 1] for chunk in chunks)
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score_udf(make_valid_utf8(coalesce(text, lit(""))))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`, preserving all columns and duplicate rows.

    A score equal to the threshold counts as toxic. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return spread(docs).filter(toxicity_score(model, col("text")) < threshold)
