"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage. Outputs are written to Parquet and read back, so
a rerun with the same output folder resumes after the last completed stage.

Null and empty texts pass every filter and become a single end-of-sequence token. Very long texts
are evaluated whole and only split during packing. Among identical texts, the smallest id is kept.
The near-duplicate stage drops rows without a `doc_id` and deduplicates rows that share one, keeping
the maximum by text and then by the remaining columns. Extra columns are preserved until packing,
and empty input produces empty output.
"""

import argparse
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, crc32, xxhash64

from fabgauge.filesystem import Folder, is_file, bind_folder_to_source
from fabgauge.llm.contamination import drop_contaminated
from fabgauge.llm.corpus import read_corpus
from fabgauge.llm.near_duplicates import drop_near_duplicates
from fabgauge.llm.packing import tokenize_and_split, pack_pieces
from fabgauge.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, toxicity_model
from fabgauge.llm.repeats import remove_repeats, find_repeats
from fabgauge.llm.tokens import Vocabulary
from fabgauge.llm.toxicity import drop_toxic
from fabgauge.operators.reduce import union_batches
from fabgauge.session import build_session, resolve_job_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and drop documents left empty."""
    return remove_repeats(docs, find_repeats(docs), drop_emptied=True)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the content."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token `ids`, a position in a sequence."""
    pieces = tokenize_and_split(
        docs, Vocabulary(spark), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def _resolve_stage_dir(folder: str, name: str) -> str:
    """Return a stage's completed or next unused output path, skipping incomplete attempts."""
    existing_names = Folder(folder).names()
    for attempt in chain([name], (f"{name}-{number}" for number in count(2))):
        if attempt not in existing_names or is_file(f"{folder}/{attempt}/_SUCCESS"):
            return f"{folder}/{attempt}"


def _get_input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a version string based on each input file's path, size and modification time."""
    tables = (
        read_corpus(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    files_df = union_batches(
        table.select(table.metadataColumn("_metadata").alias("file")).select(
            "file.file_path", "file.file_size", "file.file_modification_time"
        )
        for table in tables
    )
    (checksum,) = files_df.distinct().agg(bit_xor(xxhash64(*files_df.columns))).first()
    return f"{sf_dir} with checksum {checksum}"


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    `out_dir` is bound to one input version and is rejected if the input changes. If it is omitted,
    the run starts from scratch in the shared folder.
    A stage interrupted while writing is rerun into `NAME-2`, then `NAME-3` and so on.
    """
    folder = resolve_job_folder(spark, out_dir, "corpus_pipeline")
    if out_dir:
        bind_folder_to_source(folder, _get_input_version(spark, sf_dir))
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_dir(folder, name)
        if not is_file(f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="folder for the result of every stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out)


if __name__ == "__main__":
    main()
