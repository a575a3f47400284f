"""Find and drop training documents that contain passages of a benchmark."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    zeroifnull,
)

from fabgauge.execution import materialize
from fabgauge.llm.corpus import deduplicate_by_key, with_new_word_count
from fabgauge.llm.id_lists import exclude_ids
from fabgauge.llm.positional_index import (
    build_index,
    get_document_lengths,
    find_window_matches,
)


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least `percent`% of its words."""

    window_words: int = 13
    percent: int = 5
    slop: int = 0


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `n_words`, `n_hit`, sorted `item_ids` and `contaminated` for each indexed `doc_id`.

    `n_hit` counts the words covered by any matching window. A document with no words is never
    contaminated. Benchmark items with a null id count toward `n_hit` but are omitted from
    `item_ids`, and duplicate ids are listed once. An empty benchmark produces no hits.
    """
    matches = find_window_matches(
        index, benchmark, rule.window_words, rule.slop, merge=True
    )
    hits = (
        with_new_word_count(matches)
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("item_id").alias("item_ids")
        )
    )
    n_hit = zeroifnull("n_hit")
    return (
        get_document_lengths(index)
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= rule.percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated documents, deduplicated by `doc_id`, with all their columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    metrics = measure_contamination(build_index(docs), benchmark, rule)
    return exclude_ids(
        docs, materialize(metrics.filter("contaminated").select("doc_id"))
    )
