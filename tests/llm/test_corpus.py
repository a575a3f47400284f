import pyarrow as pa
from pyspark.sql import functions as F

from fabgauge.llm.corpus import ARROW_BATCH_BYTES, deduplicate_by_key, select_doc_texts
from tests.llm.corpora import documents
from tests.support import assert_same_rows, create_df


def test_deduplicates_by_id_keeping_max_text(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
    assert_same_rows(select_doc_texts(documents(spark, rows)), [(1, "b"), (2, "")])


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    for langs in ("abc", "cba"):
        docs_df = create_df(
            spark, "doc_id long, text string, lang string", [(1, "", x) for x in langs]
        )
        assert_same_rows(deduplicate_by_key(docs_df, "doc_id", "text"), [(1, "", "c")])


def test_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = (
        select_doc_texts(docs_df).coalesce(1).mapInArrow(get_batch_sizes, "size long")
    )
    assert sizes_df.agg(F.max("size")).first()[0] < 1.1 * ARROW_BATCH_BYTES
