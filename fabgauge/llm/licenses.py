"""Detect license notices with an exact set-containment join, using only DataFrame functions.

A template matches a text span that is at most 25% longer than the template and contains at least
`threshold` of its distinct words, in any order. Texts are split into overlapping blocks so that
each such span is fully contained in one. Blocks and templates are joined as in PPJoin (Xiao et al.,
2008). Words are ordered by corpus frequency, rarest first, and a pair that requires an overlap of
`n` words must pass three filters before the block's spans are verified:

    length    the block has at least n words that occur in any template
    prefix    the two share a word in their prefixes (all but the last n - 1 words of each)
    position  starting from their rarest shared word, both have at least n words remaining

The filters produce no false negatives. The template table can be of any size. Texts are scanned
once, and only the positions of their template words are passed downstream.
"""

import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fabgauge.execution import broadcast_if_small, materialize, with_columns_no_pushdown
from fabgauge.functions.columns import all_of
from fabgauge.llm.corpus import create_literal_df, lower_ascii, select_doc_texts
from fabgauge.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from fabgauge.llm.words import ALPHANUMERIC_TOKEN_PATTERN

CONTAINMENT_THRESHOLD = 0.9
MAX_SPAN_RATIO = 1.25

LabeledTexts = Sequence[tuple[str, str]]


def _extract_words() -> Column:
    return regexp_extract_all(
        lower_ascii(col("text")), lit(ALPHANUMERIC_TOKEN_PATTERN), 0
    )


def _find_phrase_positions(words: Column, label: str, phrase: list[str]) -> Column:
    def match_at(word: Column, position: Column) -> Column:
        next_words_match = (
            get(words, position + n) == phrase[n] for n in range(1, len(phrase))
        )
        is_match = all_of([word == phrase[0], *next_words_match])
        return when(
            is_match, struct(position.alias("start"), lit(label).alias("label"))
        )

    has_all_words = all_of(array_contains(words, word) for word in phrase)
    return when(has_all_words, array_compact(transform(words, match_at))).otherwise(
        array()
    )


def _find_phrases(words: Column, phrases: LabeledTexts) -> Column:
    lowercased = ((label, text.encode().lower().decode()) for label, text in phrases)
    tokenized = (
        (label, re.findall(ALPHANUMERIC_TOKEN_PATTERN, text))
        for label, text in lowercased
    )
    positions = (
        _find_phrase_positions(words, label, phrase)
        for label, phrase in tokenized
        if phrase
    )
    return sort_array(
        concat(array().cast("array<struct<start:int,label:string>>"), *positions)
    )


def _extract_doc_features(
    docs: DataFrame, phrases: LabeledTexts, vocabulary: DataFrame
) -> DataFrame:
    """Return per-document `n_words`, matched `phrases`, and template word `places` and `codes`."""
    summary = struct(
        size("words").cast("long").alias("n_words"),
        _find_phrases(col("words"), phrases).alias("phrases"),
    )
    tokenized = with_columns_no_pushdown(
        with_columns_no_pushdown(select_doc_texts(docs), words=_extract_words()),
        summary=summary,
    )
    hit = when(isnotnull("code"), struct("place", "code"))
    return (
        tokenized.selectExpr(
            "doc_id", "summary", "posexplode_outer(words) AS (place, word)"
        )
        .withColumn("summary", expr("if(place > 0, NULL, summary)"))
        .join(broadcast_if_small(vocabulary), "word", "left")
        .filter("code IS NOT NULL OR summary IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            any_value("summary", True).alias("summary"), collect_list(hit).alias("hits")
        )
        .selectExpr("doc_id", "summary.*", "hits.place AS places", "hits.code AS codes")
    )


def _rank_by_frequency(vocabulary: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a `rank` to each template word, in ascending order of corpus frequency."""
    word_counts = vocabulary.join(hits.groupBy("code").count(), "code", "left")
    sorted_words = materialize(word_counts).orderBy("count", "word").drop("count")
    return materialize(sorted_words.withColumn("rank", monotonically_increasing_id()))


def _build_hit_blocks(hits: DataFrame, stride: int) -> DataFrame:
    """Group `hits` into overlapping blocks of two strides, with their sorted distinct `ranks`."""
    block = expr(
        f"explode(sequence(greatest(place div {stride} - 1, 0), place div {stride}))"
    )
    hits = (
        hits.withColumn("block", block)
        .groupBy("doc_id", "block")
        .agg(collect_list(struct("place", "rank")).alias("hits"))
    )
    return with_columns_no_pushdown(hits, ranks=sort_array(array_distinct("hits.rank")))


def _find_candidates(
    blocks: DataFrame, templates: DataFrame, min_overlap: int
) -> DataFrame:
    """Return the (block, template) pairs that pass the length, prefix and position filters."""
    template_prefix_expr = (
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)"
    )
    template_prefixes = templates.selectExpr(
        "template", "needed", "size(wanted) AS n_wanted", template_prefix_expr
    )
    block_prefix_expr = f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (found_at, rank)"
    return (
        blocks.filter(size("ranks") >= min_overlap)
        .selectExpr("*", block_prefix_expr)
        .join(broadcast_if_small(template_prefixes), "rank")
        .filter("least(size(ranks) - found_at, n_wanted - wanted_at) >= needed")
        .select("doc_id", "block", "template", "hits", "ranks")
        .dropDuplicates(["doc_id", "block", "template"])
        .join(broadcast_if_small(templates), "template")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return spans that start at a template word and whose overlap (`shared`) is large enough."""
    template_hits_expr = (
        "sort_array(filter(hits, hit -> array_contains(wanted, hit.rank)))"
    )
    span_expr = (
        "filter(slice(own, at + 1, width), hit -> hit.place < first.place + width)"
    )
    end_expr = "element_at(stretch.place, int(array_position(stretch.rank, element_at(found, -1)))) + 1"
    span_starts = (
        candidates.filter("size(array_intersect(ranks, wanted)) >= needed")
        .withColumn("own", expr(template_hits_expr))
        .selectExpr("*", "posexplode(own) AS (at, first)")
    )
    return (
        with_columns_no_pushdown(span_starts, stretch=expr(span_expr))
        .withColumn("found", array_distinct("stretch.rank"))
        .filter("size(found) >= needed")
        .groupBy("doc_id", col("first.place").alias("start"), "template", "label")
        .agg(
            F.max(expr(end_expr)).alias("end"),
            F.max(size("found")).alias("shared"),
            F.max(size("found") / size("wanted")).alias("containment"),
        )
    )


def _keep_most_specific(matches: DataFrame, max_width: int) -> DataFrame:
    """Drop matches more than half covered by a match with a higher (`shared`, `containment`)."""
    window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rangeBetween(-max_width, max_width)
    )
    nearby_matches = collect_list(struct("start", "end", "shared", "containment")).over(
        window
    )
    return matches.withColumn("rivals", nearby_matches).filter(
        """NOT exists(rivals, rival ->
            (rival.shared, rival.containment) > (shared, containment)
            AND 2 * (least(rival.end, end) - greatest(rival.start, start)) > end - start)"""
    )


def _explode_template_words(templates: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `template` and distinct `word`, with `needed` overlap and span `width`."""
    ratio = Fraction(threshold).limit_denominator()
    distinct_words = array_distinct("words")
    required_overlap = ceil(
        size(distinct_words).cast("long") * ratio.numerator / ratio.denominator
    )
    tokenized = materialize(
        templates.select("label", _extract_words().alias("words")).dropna().distinct()
    )
    return tokenized.withColumn("template", monotonically_increasing_id()).select(
        "template",
        "label",
        required_overlap.cast("int").alias("needed"),
        ceil(size("words") * MAX_SPAN_RATIO).cast("int").alias("width"),
        explode(distinct_words).alias("word"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | LabeledTexts = LICENSE_TEMPLATES,
    phrases: LabeledTexts = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
    most_specific: bool = True,
) -> DataFrame:
    """Return `n_words`, the matched `phrases` and the template `matches` for each `doc_id`.

    Text is tokenized with `ALPHANUMERIC_TOKEN_PATTERN` after lowercasing A-Z. Templates are
    (`label`, `text`) pairs. Each phrase has a `start` (zero-based word offset) and a `label`; each
    match also has an `end` and a `containment`. With `most_specific`, only the most specific of
    overlapping matches are kept, including ties, so a no-derivatives notice is not also reported
    as plain attribution.

    Null or empty text yields zero words and empty arrays, and long text is not truncated. Rows
    with a null `doc_id` are dropped, repeated ids are deduplicated, other columns are ignored, and
    empty input yields an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not isinstance(templates, DataFrame):
        templates = create_literal_df(
            docs.sparkSession, templates, "label string, text string"
        )
    template_words = materialize(_explode_template_words(templates, threshold))
    min_overlap, max_width = (
        bound or 1
        for bound in template_words.agg(F.min("needed"), F.max("width")).first()
    )
    vocabulary = materialize(template_words.select("word").distinct())
    vocabulary = vocabulary.withColumn("code", monotonically_increasing_id())

    doc_features = materialize(_extract_doc_features(docs, phrases, vocabulary))
    hits = doc_features.select(
        "doc_id", inline(arrays_zip("places", "codes")).alias("place", "code")
    )
    word_ranks = broadcast_if_small(_rank_by_frequency(vocabulary, hits))
    sorted_ranks = sort_array(collect_list("rank")).alias("wanted")
    ranked_templates = materialize(
        template_words.join(word_ranks, "word")
        .groupBy(template_words.drop("word").columns)
        .agg(sorted_ranks)
    )
    matches = _verify_candidates(
        _find_candidates(
            _build_hit_blocks(hits.join(word_ranks, "code"), max_width),
            ranked_templates,
            min_overlap,
        )
    )
    if most_specific:
        matches = _keep_most_specific(matches, max_width)
    sorted_matches = sort_array(
        collect_set(struct("start", "end", "label", "containment"))
    )
    matches_by_doc = matches.groupBy("doc_id").agg(sorted_matches.alias("found"))
    return doc_features.join(matches_by_doc, "doc_id", "left").select(
        "doc_id", "n_words", "phrases", coalesce("found", array()).alias("matches")
    )
