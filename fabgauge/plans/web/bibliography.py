"""Parse tagged citation lists into records and enrich them from the stored pages they cite."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from fabgauge.execution import materialize, spread
from fabgauge.functions.names import safe_path
from fabgauge.functions.text import empty_to_null, extract_url
from fabgauge.operators.catalog import FileSearch, find_files
from fabgauge.operators.web import enrich_citations, parse_tagged_records
from fabgauge.session import resolve_job_folder
from fabgauge.sinks.files import FilePartitioning, write_documents, write_ordered_files
from fabgauge.sinks.tables import VersionedTable
from fabgauge.sources.tables import read_table, read_tables
from fabgauge.sources.text import UNREADABLE, scan_text_lines

CITATION_LISTS = FileSearch("*.txt")

# Maps each column to the line tag that sets it in a citation list.
TAGS = {
    "title": "論文標題:",
    "author": "作者:",
    "abstract": "摘要:",
    "journal": "期刊:",
    "publish_year": "發表年份:",
}
NON_CITING_TAGS = [tag for name, tag in TAGS.items() if name != "title"]

# Maps each column to its label in a detail report, in output order.
REPORT_LABELS = {
    "page_url": "URL",
    "title": "Title",
    "author": "Author",
    "abstract": "Abstract",
    "journal": "Journal",
    "publish_year": "Publish_Year",
}


def read_citation_lines(drops: DataFrame) -> DataFrame:
    """Return the trimmed lines of all citation lists."""
    citation_files = find_files(drops, CITATION_LISTS).select("drop_id", "file_bytes")
    return scan_text_lines(spread(citation_files))


def text_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of every UTF-8 or GBK text file, with the first URL on the line."""
    lines = read_citation_lines(read_table(spark, data_dir, "file_drops"))
    return lines.withColumn("first_url", extract_url("line_text"))


def extract_citations(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one enriched citation per line that cites a URL."""
    enriched = enrich_citations(
        parse_tagged_records(lines, TAGS, NON_CITING_TAGS), spread(pages)
    )
    return enriched.select("drop_id", "line_no", *REPORT_LABELS, "page_error")


def format_citation_block() -> Column:
    """Format a citation as a text block for the detail report."""
    lines = [
        concat_ws("", lit(f"{label}: "), name) for name, label in REPORT_LABELS.items()
    ]
    error_line = when(col("page_error"), "Error: no usable page")
    return concat_ws("\n", *lines, error_line, lit("=" * 80 + "\n"))


def _build_report_names(drops: DataFrame) -> DataFrame:
    """Derive each citation list's `report_name` and a `report_path` that preserves its folder."""
    name = regexp_replace("file_name", r"\.txt\z", "_Detail.txt")
    path = safe_path(concat_ws("/", empty_to_null("folder"), name))
    citation_files = find_files(drops, CITATION_LISTS)
    return citation_files.select(
        "drop_id", name.alias("report_name"), path.alias("report_path")
    )


def bibliography_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a detail report per citation list, record unreadable lists and return the citations.

    Every line with a URL is a citation, with tag values forward-filled within its list. A stored
    page's title, author and description take precedence over the tag values.
    """
    drops, pages = read_tables(spark, data_dir, "file_drops", "stored_pages")
    folder = resolve_job_folder(spark, out_dir, "bibliography")
    lines = materialize(read_citation_lines(drops))
    citations = materialize(extract_citations(lines, pages))
    report_rows = citations.join(_build_report_names(drops), "drop_id")
    partitioning = FilePartitioning(["report_path"], "report_path", ["line_no"])
    write_ordered_files(
        report_rows, partitioning, format_citation_block(), f"{folder}/reports"
    )
    failures = lines.filter(col("file_encoding") == UNREADABLE)
    unreadable_files = drops.drop("file_bytes").join(failures, "drop_id", "left_semi")
    VersionedTable(spark, f"{folder}/unreadable").replace(unreadable_files)
    return citations


def citation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the detail reports and return each report's text as a single value.

    A report's size scales with its citation list, which is already read as a single value.
    `bibliography_job` writes the same files without holding a whole report in memory.
    """
    drops, pages = read_tables(spark, data_dir, "file_drops", "stored_pages")
    blocks = sort_array(
        collect_list(struct("line_no", format_citation_block().alias("block")))
    )
    report_texts = (
        extract_citations(materialize(read_citation_lines(drops)), pages)
        .groupBy("drop_id")
        .agg(
            count("*").cast("int").alias("citation_count"),
            array_join(blocks["block"], "").alias("report_text"),
        )
    )
    reports = materialize(_build_report_names(drops).join(report_texts, "drop_id"))
    folder = resolve_job_folder(spark, out_dir, "bibliography")
    write_documents(reports, "report_path", "report_text", f"{folder}/reports")
    return reports.drop("report_path")
