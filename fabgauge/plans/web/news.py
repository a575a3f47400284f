"""Build digests from news search results and HTML reports from completion responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, isnull, lit

from fabgauge.execution import materialize, spread
from fabgauge.functions.text import strip_fences
from fabgauge.operators.records import accepted
from fabgauge.operators.web import (
    build_article_digests,
    parse_completions,
    enrich_articles,
    select_first_valid_response,
    parse_search_results,
)
from fabgauge.session import resolve_job_folder
from fabgauge.sinks.files import write_documents
from fabgauge.sinks.outbox import ACCEPTED, write_validated_records
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_table, read_tables

PREAMBLE = "# News digest"
NUM_SUBFOLDERS = 64


def search_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the articles from all searches, quarantining invalid responses and results."""
    table = VersionedTable(spark, resolve_job_folder(spark, out_dir, "search_articles"))
    articles = parse_search_results(read_table(spark, data_dir, "api_responses"))
    write_validated_records(table, articles, snapshot=True)
    return (
        table.read()
        .filter(col("status") == ACCEPTED)
        .drop("reasons", "status", "version")
    )


def news_digest_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preamble: str = PREAMBLE,
    subfolders: int = NUM_SUBFOLDERS,
) -> DataFrame:
    """Write one digest per search, replacing snippets with the text of the stored pages.

    The digests are the input for report writing. An article whose page was not fetched falls back
    to its snippet and is counted in `page_errors`, so a dead link does not fail the whole digest.
    """
    responses, pages = read_tables(spark, data_dir, "api_responses", "stored_pages")
    articles = enrich_articles(accepted(parse_search_results(responses)), spread(pages))
    digests = materialize(build_article_digests(articles))
    file_name = format_string("digest_%d.md", "response_id")
    body = concat(lit(f"{preamble}\n\n"), "digest")
    write_documents(
        digests,
        file_name,
        body,
        resolve_job_folder(spark, out_dir, "news_digests"),
        subfolders,
    )
    return digests


def news_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    subfolders: int = NUM_SUBFOLDERS,
) -> DataFrame:
    """Write one response per request as an HTML file, with code fences stripped.

    Selects the first response containing an HTML document, falling back to the last successful one.
    A request with no usable response is marked `failed`, and no file is written for it.
    """
    attempts = parse_completions(read_table(spark, data_dir, "api_responses"))
    reports = materialize(
        select_first_valid_response(attempts).select(
            "request_id",
            "attempt_count",
            isnull("text").alias("failed"),
            "response_id",
            strip_fences("text").alias("report_html"),
        )
    )
    file_name = format_string("report_%d.html", "request_id")
    folder = resolve_job_folder(spark, out_dir, "news_reports")
    write_documents(
        reports.filter("NOT failed"), file_name, "report_html", folder, subfolders
    )
    return reports
