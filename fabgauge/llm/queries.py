"""Queries that run each operator on a full table in a data directory and report a row per input."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from fabgauge.execution import broadcast_if_small, materialize, with_columns_no_pushdown
from fabgauge.llm.contamination import measure_contamination
from fabgauge.llm.corpus import (
    create_literal_df,
    read_corpus,
    select_doc_texts,
    with_new_word_count,
)
from fabgauge.llm.licenses import scan_licenses
from fabgauge.llm.mixing import (
    compute_document_sizes,
    plan_mix,
    resample_documents,
    round_robin_weights,
)
from fabgauge.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from fabgauge.llm.neighbours import build_vector_index, find_neighbours
from fabgauge.llm.packing import tokenize_and_split, pack_pieces
from fabgauge.llm.positional_index import build_index
from fabgauge.llm.repeats import remove_repeats, find_repeats
from fabgauge.llm.subword_model import SubwordModel
from fabgauge.llm.token_store import read_token_store, write_token_store
from fabgauge.llm.tokens import Vocabulary
from fabgauge.llm.toxicity import (
    TOXICITY_THRESHOLD,
    toxicity_score,
    train_toxicity_model,
)
from fabgauge.llm.url_filter import apply_url_rules, open_rule_index, write_rule_index
from fabgauge.llm.vector_codes import encode_vectors, train_codebooks
from fabgauge.llm.warc import read_records, write_archive
from fabgauge.llm.words import WHITESPACE_TOKEN_PATTERN
from fabgauge.operators.reduce import join_group_summary
from fabgauge.session import resolve_job_folder
from fabgauge.settings import AS_OF

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
STORE_END_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)

# Host, path and verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def token_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as entropy-coded token ids, then read them back and report checksums."""
    path = resolve_job_folder(spark, out_dir, "token_store")
    docs = read_corpus(spark, data_dir, "documents")
    write_token_store(docs, path, Vocabulary(spark), STORE_END_ID)
    return (
        read_token_store(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    path = resolve_job_folder(spark, out_dir, "url_rules")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    write_rule_index(rules, path)
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, open_rule_index(spark, path)).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and report the position of each piece."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, Vocabulary(spark), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and score it by its highest template containment."""
    starts = col("phrases.start")
    phrase_labels = col("phrases.label")
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(starts).cast("long").alias("n_base"),
        array_min(starts).cast("long").alias("first_word"),
        array_max(starts).cast("long").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(concat(phrase_labels, "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets are at least 80% similar."""
    docs = read_corpus(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SimilarityConfig(shingle_words=4))
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and summarize the remaining text."""
    docs = read_corpus(spark, data_dir, "documents")
    repeats = materialize(find_repeats(docs))
    words = regexp_extract_all("text", lit(WHITESPACE_TOKEN_PATTERN), 0)
    deduplicated = with_columns_no_pushdown(
        remove_repeats(select_doc_texts(docs), repeats), words=words
    ).select(
        "doc_id",
        size("words").alias("n_kept"),
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )
    removed_counts = (
        with_new_word_count(repeats)
        .groupBy("doc_id")
        .agg(F.sum("new_words").alias("n_removed"))
    )
    n_removed = zeroifnull("n_removed")
    return deduplicated.join(removed_counts, "doc_id", "left").select(
        "doc_id",
        (col("n_kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        "kept_sha256",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity classifier, holding out 20% of the labels for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    return train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), labels.filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    score = toxicity_score(toxicity_model(spark, data_dir), col("text"))
    return (
        select_doc_texts(read_corpus(spark, data_dir, "documents"))
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_neighbours(
        build_vector_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read the records back."""
    path = resolve_job_folder(spark, out_dir, "web_archive")
    index = write_archive(read_corpus(spark, data_dir, "pages"), path, as_of)
    return read_records(index, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the benchmark contamination of each document."""
    index = build_index(read_corpus(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights and report the words sampled per document."""
    sizes = compute_document_sizes(read_corpus(spark, data_dir, "documents"))
    plan = plan_mix(sizes, round_robin_weights(SOURCE_WEIGHTS))
    sampled_sizes = (
        resample_documents(sizes, plan)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        join_group_summary(sizes, broadcast_if_small(plan), ["source"])
        .join(sampled_sizes, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight codebook indices and report error per vector and label."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    encoded = materialize(encode_vectors(vectors, codebooks))
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_group_summary(
        encoded, broadcast_if_small(label_errors), ["label"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
