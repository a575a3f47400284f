"""Group spelling variants in a corpus under frequent forms at edit distance 1.

Every word is inserted into a trie and into a trie of reversed words. A split of a word is then a
pair of integers: the node ids of its prefix and its suffix (Brodal and Gąsieniec, 1996).
A split either skips one letter or falls between two, at a possible insertion point. Words that
skip a letter at the same pair differ by a substitution, and a word that skips none at that pair
differs from each of them by a deletion. Matches are exact, so no verification step is needed.

A pair is shared by at most one word per letter of the alphabet, plus one, so there are no hot
keys. The words sharing a pair are counted and ranked as a group, without pairwise comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    struct,
    when,
    zeroifnull,
)

from fabgauge.execution import materialize
from fabgauge.llm.corpus import lower_ascii, select_doc_texts
from fabgauge.llm.tries import WORDS_PER_BLOCK, ROOT_NODE, find_shared_prefix_paths

# ASCII letters and the upper quarter of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingConfig:
    """Vocabulary thresholds, and the frequency ratio a neighbour needs to become a word's form."""

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError("dominance must be above 1, and min_length at least 1")


def explode_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each `pattern` match in the full, ASCII-lowercased text.

    Null and empty texts produce no rows. Rows with a null `doc_id` are dropped, ids are
    deduplicated, and other columns are ignored.
    """
    words = regexp_extract_all(lower_ascii(col("text")), lit(pattern), 0)
    return select_doc_texts(docs).select("doc_id", explode(words).alias("word"))


def _build_vocabulary(occurrences: DataFrame, config: SpellingConfig) -> DataFrame:
    """Return each eligible `word` with its count `n` and a `word_id` in code-point order."""
    counts = (
        occurrences.filter(length("word") >= config.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= config.min_count)
    )
    sorted_counts = materialize(counts).orderBy("word")
    return materialize(
        sorted_counts.withColumn("word_id", monotonically_increasing_id())
    )


def _find_shared_splits(words: DataFrame, words_per_block: int) -> DataFrame:
    """Return the `prefix` and `suffix` nodes of splits where both are shared with other words."""

    def find_trie_paths(df: DataFrame, alias: str) -> DataFrame:
        path_from_root = array_prepend("nodes", lit(ROOT_NODE).cast("long")).alias(
            alias
        )
        return find_shared_prefix_paths(df, words_per_block).select(
            "word_id", path_from_root
        )

    def build_splits_sql(num_skipped: int) -> str:
        # Deleting any letter in a run of identical letters gives the same word, so count the first.
        return f"""transform(forward, (prefix, at) -> struct(
            prefix,
            get(backward, size(letters) - at - {num_skipped}) AS suffix,
            {num_skipped} = 1 AS skips,
            {num_skipped} = 1 AND NOT get(letters, at) <=> get(letters, at - 1) AS starts_run))"""

    return (
        words.join(find_trie_paths(words, "forward"), "word_id")
        .join(
            find_trie_paths(words.withColumn("word", reverse("word")), "backward"),
            "word_id",
        )
        .filter("size(forward) + size(backward) > length(word)")
        .withColumn("letters", regexp_extract_all("word", lit("(?s)."), 0))
        .selectExpr(
            "word_id", "n", f"inline({build_splits_sql(1)} || {build_splits_sql(0)})"
        )
        .filter("suffix IS NOT NULL")
    )


def _aggregate_neighbours(splits: DataFrame) -> DataFrame:
    """Return the neighbour count `n_near` and most frequent variant `best` for each word.

    `best` may be the word itself. Words without neighbours are omitted.
    """
    split_window = Window.partitionBy("prefix", "suffix")
    split_stats = splits.withColumns(
        {
            "skipping": count_if("skips").over(split_window),
            "longer": count_if("starts_run").over(split_window),
            "shorter": count_if(~col("skips")).over(split_window),
            "best": F.min(struct((-col("n")).alias("rank"), "word_id")).over(
                split_window
            ),
        }
    )
    neighbour_count = expr(
        "if(skips, skipping - 1 + if(starts_run, shorter, 0), longer)"
    )
    return (
        split_stats.filter("skipping + shorter > 1")
        .groupBy("word_id")
        .agg(F.sum(neighbour_count).alias("n_near"), F.min("best").alias("best"))
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve `form_id` chains by pointer jumping. Counts rise along a chain, so it cannot cycle."""
    roots = forms.selectExpr("word_id", "form_id AS root_id")
    while True:
        joined = materialize(
            roots.join(roots.toDF("root_id", "further"), "root_id", "left")
        )
        roots = joined.select(
            "word_id", coalesce("further", "root_id").alias("root_id")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame,
    config: SpellingConfig = SpellingConfig(),
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return `form`, `root` and counts for each distinct `word` meeting the `config` thresholds.

    `n` is the word's row count, including duplicates, and `n_near` is the number of words that
    differ from it by one inserted, deleted or substituted code point. `form` is the most frequent
    of those, with ties broken by code-point order, and `form_n` is its count; both are null unless
    `form_n` is at least `config.dominance` times `n`. `root` is the last word in the chain of forms.
    Null and empty words are dropped, there is no maximum word length, and other columns are
    ignored. Empty input produces no rows.
    """
    words = _build_vocabulary(occurrences, config)
    is_dominant = -col("best.rank") >= col("n") * config.dominance
    word_stats = materialize(
        words.join(
            _aggregate_neighbours(_find_shared_splits(words, words_per_block)),
            "word_id",
            "left",
        ).select(
            *words.columns,
            zeroifnull("n_near").alias("n_near"),
            when(is_dominant, col("best.word_id")).alias("form_id"),
        )
    )
    forms = word_stats.filter("form_id IS NOT NULL").select("word_id", "form_id")
    resolved_forms = (
        forms.join(_resolve_roots(forms), "word_id")
        .join(words.toDF("form", "form_n", "form_id"), "form_id")
        .join(words.toDF("root", "root_n", "root_id"), "root_id")
    )
    grouped = word_stats.join(resolved_forms, "word_id", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return grouped.select("word", "form", "root", "n", "n_near", "form_n")
