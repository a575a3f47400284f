"""Extract text and metadata from stored web pages, and identify missing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from fabgauge.execution import spread
from fabgauge.operators.records import accepted
from fabgauge.operators.web import (
    extract_cited_url,
    is_usable_page,
    parse_search_results,
    with_article_text,
    with_metadata,
)
from fabgauge.plans.web.bibliography import NON_CITING_TAGS, read_citation_lines
from fabgauge.sources.tables import read_table, read_tables


def article_text(spark: SparkSession, data_dir: str, min_chars: int = 50) -> DataFrame:
    """Extract each raw page's text, keeping paragraphs longer than `min_chars` characters."""
    articles = with_article_text(
        spread(read_table(spark, data_dir, "pages")), "html", min_chars
    )
    return articles.select("page_id", "paragraph_count", "article_text")


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, author, description and publication date of each usable stored page."""
    pages = spread(read_table(spark, data_dir, "stored_pages").filter(is_usable_page()))
    return with_metadata(pages).select(
        "page_url", "title", "author", "description", "publish_date"
    )


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search result and citation URLs without a usable stored page, for the next crawl."""
    responses, drops, pages = read_tables(
        spark, data_dir, "api_responses", "file_drops", "stored_pages"
    )
    search_urls = accepted(parse_search_results(responses)).select(
        "page_url", lit(True).alias("by_search")
    )
    cited_urls = read_citation_lines(drops).select(
        extract_cited_url(NON_CITING_TAGS), lit(False)
    )
    mention_counts = (
        search_urls.union(cited_urls)
        .filter("page_url IS NOT NULL")
        .groupBy("page_url")
        .agg(
            count_if("by_search").alias("search_mentions"),
            count_if(~col("by_search")).alias("citation_mentions"),
        )
    )
    page_status = pages.select(
        "page_url", "http_status", is_usable_page().alias("usable")
    )
    return (
        mention_counts.join(page_status, "page_url", "left")
        .filter("usable IS NOT TRUE")
        .selectExpr(
            "page_url",
            "search_mentions",
            "citation_mentions",
            "if(usable IS NULL, 'never_fetched', 'fetch_failed') AS reason",
            "http_status",
        )
    )
