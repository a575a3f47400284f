"""Extract articles, citations and reports from stored pages, API responses and tagged lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    from_json,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from fabgauge.execution import with_columns_no_pushdown
from fabgauge.functions.columns import any_of
from fabgauge.functions.html import (
    extract_attribute,
    decode_entities,
    extract_element_texts,
    extract_meta_tags,
)
from fabgauge.functions.json import is_valid_json
from fabgauge.functions.text import empty_to_null, extract_url, is_blank, is_empty, trim
from fabgauge.operators.ordered import forward_fill, position_block
from fabgauge.operators.records import add_rejection_reasons

# Meta tags that can contain a page's publication date, in order of precedence.
DATE_META_KEYS = ("article:published_time", "pubdate", "publish-date")

# User-facing placeholders for missing values.
UNTITLED_PAGE = "無標題"
UNTITLED_ARTICLE = "无标题"
UNKNOWN_DATE = "不明"
UNKNOWN_AUTHOR = "Unknown Author"

# Template for one article in a digest: title, date, source and content.
DIGEST_ENTRY_TEMPLATE = "## %s\n日期: %s\n来源: %s\n内容:\n%s"

SEARCH_RESULT_SCHEMA = "title string, url string, content string, published_date string"
COMPLETION_SCHEMA = (
    "choices array<struct<message:struct<content:string>>>,"
    " candidates array<struct<content:struct<parts:array<struct<text:string>>>>>"
)


def is_usable_page() -> Column:
    """Return a null-safe predicate for stored pages that were fetched successfully."""
    return expr("http_status <=> 200 AND page_html IS NOT NULL")


def with_article_text(
    pages_df: DataFrame, html_col: str = "page_html", min_chars: int = 50
) -> DataFrame:
    """Add `article_text` and `paragraph_count` from paragraphs longer than `min_chars`."""
    trimmed_paragraphs = transform(
        decode_entities("paragraphs"), lambda text: trim(text)
    )
    return (
        pages_df.withColumn("paragraphs", extract_element_texts(html_col, "p"))
        .withColumn(
            "paragraphs",
            F.filter(trimmed_paragraphs, lambda text: length(text) > min_chars),
        )
        .withColumn("paragraph_count", coalesce(array_size("paragraphs"), lit(0)))
        .withColumn("article_text", concat_ws("\n", "paragraphs"))
        .drop("paragraphs")
    )


def with_metadata(pages_df: DataFrame, html_col: str = "page_html") -> DataFrame:
    """Add `title`, `author`, `description` and `publish_date`.

    Only the first meta tag for each key is used, even if it is empty. For dates, a `property`
    tag takes precedence over a `name` tag with the same key.
    """

    def get_attribute_values(attribute: str) -> Column:
        return transform("_tags", lambda tag: extract_attribute(tag, attribute))

    def get_meta_content(keys_col: str, key: str) -> Column:
        return get("_contents", array_position(keys_col, key).cast("int") - 1)

    raw_cols = {
        "_titles": F.slice(extract_element_texts(html_col, "title"), 1, 1),
        "_names": get_attribute_values("name"),
        "_properties": get_attribute_values("property"),
        "_contents": get_attribute_values("content"),
    }
    date_candidates = [
        coalesce(get_meta_content("_properties", key), get_meta_content("_names", key))
        for key in DATE_META_KEYS
    ]
    metadata_cols = {
        "title": coalesce(trim(get("_titles", 0)), lit(UNTITLED_PAGE)),
        "author": empty_to_null(trim(get_meta_content("_names", "author"))),
        "description": empty_to_null(trim(get_meta_content("_names", "description"))),
        "publish_date": coalesce(*map(empty_to_null, date_candidates), lit("")),
    }
    return (
        pages_df.withColumn("_tags", extract_meta_tags(html_col))
        .withColumns(raw_cols)
        .withColumns(
            {
                name: decode_entities(name, in_attribute=name != "_titles")
                for name in raw_cols
            }
        )
        .withColumns(metadata_cols)
        .drop("_tags", *raw_cols)
    )


def parse_search_results(responses_df: DataFrame) -> DataFrame:
    """Explode successful search responses into validated articles, numbered by `result_no`.

    A body that is not valid JSON produces one rejected row, as does each result without a URL.
    """
    searches_df = responses_df.filter("call_kind = 'search' AND http_status = 200")
    # Parse each result separately so that a malformed one does not invalidate the others.
    raw_results = from_json("body_json", "results array<string>")["results"]
    results_or_placeholder = when(col("is_json"), raw_results).otherwise(
        array(lit(None))
    )
    exploded_df = searches_df.withColumn("is_json", is_valid_json("body_json")).select(
        "response_id",
        "query_text",
        "is_json",
        posexplode(results_or_placeholder).alias("position", "result"),
    )
    articles_df = with_columns_no_pushdown(
        exploded_df, result=from_json("result", SEARCH_RESULT_SCHEMA)
    ).select(
        "response_id",
        (col("position") + 1).alias("result_no"),
        "query_text",
        col("result.url").alias("page_url"),
        coalesce("result.title", lit(UNTITLED_ARTICLE)).alias("title"),
        coalesce("result.content", lit("")).alias("snippet"),
        coalesce("result.published_date", lit(UNKNOWN_DATE)).alias("published_date"),
        "is_json",
    )
    rejection_reason = when(~col("is_json"), "body_invalid").when(
        is_empty("page_url"), "url_missing"
    )
    return add_rejection_reasons(articles_df, rejection_reason).drop("is_json")


def enrich_articles(articles_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Enrich articles with the stored page's text as `content` and its date, if available.

    An article without a usable page falls back to its snippet and is flagged with `page_error`.
    """
    parsed_pages_df = with_metadata(
        with_article_text(pages_df.filter(is_usable_page()))
    )
    enriched_cols = {
        "content": coalesce("article_text", "snippet"),
        "published_date": coalesce(empty_to_null("publish_date"), "published_date"),
        "page_error": isnull("article_text"),
    }
    return (
        articles_df.join(
            parsed_pages_df.select("page_url", "article_text", "publish_date"),
            "page_url",
            "left",
        )
        .withColumns(enriched_cols)
        .drop("article_text", "publish_date", "snippet")
    )


def build_article_digests(articles_df: DataFrame) -> DataFrame:
    """Build one digest per search response. Its size is bounded by the response's result list."""
    entry = format_string(
        DIGEST_ENTRY_TEMPLATE, "title", "published_date", "page_url", "content"
    )
    sorted_entries = sort_array(
        collect_list(struct("result_no", entry.alias("block")))
    )["block"]
    return articles_df.groupBy("response_id", "query_text").agg(
        count("*").cast("int").alias("article_count"),
        count_if("page_error").cast("int").alias("page_errors"),
        array_join(sorted_entries, "\n\n").alias("digest"),
    )


def parse_completions(responses_df: DataFrame) -> DataFrame:
    """Return report completion attempts with their `text`, which is null for failed attempts."""
    attempts_df = responses_df.filter("call_kind = 'completion'")
    is_successful = (col("http_status") == 200) & is_valid_json("body_json")
    body = when(is_successful, from_json("body_json", COMPLETION_SCHEMA))
    text = expr(
        "coalesce(get(body.choices, 0).message.content,"
        " get(get(body.candidates, 0).content.parts, 0).text)"
    )
    return (
        attempts_df.withColumn("body", body)
        .withColumn("text", text)
        .drop("body", "body_json")
    )


def select_first_valid_response(
    attempts_df: DataFrame, valid_pattern: str = "(?i)<html>"
) -> DataFrame:
    """Select each request's first attempt with valid `text`, or else its last successful attempt.

    `response_id` and `text` are null if every attempt failed or the selected text is empty.
    """
    text = col("text")
    attempt = struct("attempt_no", "response_id", "text")
    selected_attempt = coalesce(
        F.min(when(text.rlike(valid_pattern), attempt)),
        F.max(when(text.isNotNull(), attempt)),
    )
    return (
        attempts_df.groupBy("request_id")
        .agg(
            count("*").cast("int").alias("attempt_count"),
            selected_attempt.alias("chosen"),
        )
        .withColumn("chosen", expr("if(chosen.text <> '', chosen, NULL)"))
        .select("request_id", "attempt_count", "chosen.response_id", "chosen.text")
    )


def extract_cited_url(non_citation_tags: Sequence[str]) -> Column:
    """Extract a line's first URL, or null if the line starts with one of `non_citation_tags`."""
    line = col("line_text")
    return when(
        ~any_of(line.startswith(tag) for tag in non_citation_tags), extract_url(line)
    )


def parse_tagged_records(
    lines_df: DataFrame, tags: Mapping[str, str], non_citation_tags: Sequence[str] = ()
) -> DataFrame:
    """Return one record per line that cites a `page_url`, with the latest value of each tag.

    `tags` maps column names to line prefixes. Values are forward-filled until the tag recurs.
    """
    line = col("line_text")
    tag_cols = {
        name: when(line.startswith(tag), trim(substr(line, lit(len(tag) + 1))))
        for name, tag in tags.items()
    }
    parsed_df = lines_df.withColumns(
        {"page_url": extract_cited_url(non_citation_tags), **tag_cols}
    ).drop("line_text")
    filled_df = forward_fill(
        parsed_df,
        ["drop_id"],
        ["line_no"],
        position_block("line_no"),
        {name: name for name in tags},
    )
    return filled_df.filter("page_url IS NOT NULL")


def enrich_citations(citations_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Prefer the stored page's title, author and description; set `page_error` if it is missing."""
    metadata_df = with_metadata(pages_df.filter(is_usable_page())).selectExpr(
        "page_url", "title AS page_title", "author AS page_author", "description"
    )
    is_page_missing = isnull("page_title")
    author = coalesce("page_author", "author")
    enriched_cols = {
        "title": coalesce("page_title", "title"),
        "author": when(~is_page_missing & is_blank(author), UNKNOWN_AUTHOR).otherwise(
            author
        ),
        "abstract": coalesce("description", "abstract"),
        "page_error": is_page_missing,
    }
    joined_df = citations_df.join(metadata_df, "page_url", "left")
    return joined_df.withColumns(enriched_cols).drop(
        "page_title", "page_author", "description"
    )
