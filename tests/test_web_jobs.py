"""Tests comparing the web text jobs with the standard library's HTML and JSON parsers."""

from collections import Counter

import pytest

from fabgauge.plans.web import bibliography, news
from fabgauge.plans.web.pages import article_text, missing_pages, page_metadata
from fabgauge.sinks.tables import VersionedTable
from tests import brute_force as slow
from tests.support import assert_same_rows, index_by_file_name, read_files, table_rows


@pytest.fixture(scope="module")
def pages(data_dir):
    return slow.read_valid_pages(data_dir)


@pytest.fixture(scope="module")
def lists(data_dir):
    return slow.read_matching_drops(data_dir, "*.txt")


def expected_enriched_citations(drop, pages):
    for line_no, url, title, author, abstract, journal, year in slow.parse_citations(
        drop["file_bytes"]
    ):
        if page := pages.get(url):
            title = page.title()
            author = page.named("author") or author or "Unknown Author"
            abstract = page.named("description") or abstract
        yield drop[
            "drop_id"
        ], line_no, url, title, author, abstract, journal, year, page is None


def expected_detail_report(drop, pages):
    labels = ("URL", "Title", "Author", "Abstract", "Journal", "Publish_Year")
    text = ""
    for _, _, *values, is_page_missing in expected_enriched_citations(drop, pages):
        text += "".join(
            f"{label}: {value or ''}\n" for label, value in zip(labels, values)
        )
        text += "Error: no usable page\n" * is_page_missing + "=" * 80 + "\n"
    return drop["file_name"][:-4] + "_Detail.txt", text


def expected_report_files(citation_lists, pages):
    reports = (
        (drop["folder"], *expected_detail_report(drop, pages))
        for drop in citation_lists
    )
    return {f"{folder}/{name}": text.encode() for folder, name, text in reports if text}


def test_article_text(spark, data_dir):
    paragraphs_by_page = {
        p["page_id"]: slow.ParsedPage(p["html"]).paragraphs()
        for p in table_rows(data_dir, "pages")
    }
    expected = [
        (page_id, len(paragraphs), "\n".join(paragraphs))
        for page_id, paragraphs in paragraphs_by_page.items()
    ]
    assert_same_rows(article_text(spark, data_dir), expected)


def test_page_metadata(spark, data_dir, pages):
    expected = [
        (
            url,
            page.title(),
            page.named("author"),
            page.named("description"),
            page.date(),
        )
        for url, page in pages.items()
    ]
    assert_same_rows(page_metadata(spark, data_dir), expected)


def test_text_line_scan(spark, data_dir, lists):
    expected = []
    for drop in lists:
        encoding, lines = slow.decode_text_lines(drop["file_bytes"])
        if encoding == "unreadable":
            expected.append((drop["drop_id"], 0, encoding, None, None))
        for line_no, line in enumerate(lines, start=1):
            expected.append(
                (drop["drop_id"], line_no, encoding, line, slow.first_url(line))
            )
    assert_same_rows(bibliography.text_line_scan(spark, data_dir), expected)


def test_bibliography_job(spark, data_dir, lists, pages, tmp_path):
    result_df = bibliography.bibliography_job(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        [row for drop in lists for row in expected_enriched_citations(drop, pages)],
    )
    assert read_files(tmp_path / "bibliography/reports") == expected_report_files(
        lists, pages
    )
    unreadable_drops = [
        d for d in lists if slow.decode_text_lines(d["file_bytes"])[0] == "unreadable"
    ]
    unreadable_df = (
        VersionedTable(spark, f"{tmp_path}/bibliography/unreadable")
        .read()
        .select("drop_id")
    )
    assert_same_rows(unreadable_df, [(drop["drop_id"],) for drop in unreadable_drops])


def test_citation_report(spark, data_dir, lists, pages, tmp_path):
    expected = []
    for drop in lists:
        name, text = expected_detail_report(drop, pages)
        if text:
            expected.append(
                (
                    drop["drop_id"],
                    name,
                    len(slow.parse_citations(drop["file_bytes"])),
                    text,
                )
            )
    assert_same_rows(
        bibliography.citation_report(spark, data_dir, str(tmp_path)), expected
    )
    assert read_files(tmp_path / "bibliography/reports") == expected_report_files(
        lists, pages
    )


def test_news_digest_job(spark, data_dir, pages, tmp_path):
    def format_article(result):
        fields = {key: value for key, value in result.items() if value is not None}
        content = fields.get("content", "")
        date = fields.get("published_date", "不明")
        if page := pages.get(fields["url"]):
            content = "\n".join(page.paragraphs())
            date = page.date() or date
        title = fields.get("title", "无标题")
        return f"## {title}\n日期: {date}\n来源: {fields['url']}\n内容:\n{content}"

    expected = [
        (
            response["response_id"],
            response["query_text"],
            len(results),
            sum(result["url"] not in pages for result in results),
            "\n\n".join(map(format_article, results)),
        )
        for response, results in slow.searches(data_dir)
        if results
    ]
    assert_same_rows(
        news.news_digest_job(spark, data_dir, str(tmp_path), "Today"), expected
    )
    expected_files = {
        f"digest_{row[0]}.md": f"Today\n\n{row[-1]}".encode() for row in expected
    }
    assert index_by_file_name(read_files(tmp_path / "news_digests")) == expected_files


def test_writes_report_files_only_for_successful_requests(spark, small_dir, tmp_path):
    reports = (
        news.news_report_job(spark, small_dir, str(tmp_path))
        .filter("NOT failed")
        .collect()
    )
    expected = {
        f"report_{row.request_id}.html": row.report_html.encode() for row in reports
    }
    assert index_by_file_name(read_files(tmp_path / "news_reports")) == expected


def test_missing_pages(spark, data_dir, lists, pages):
    search_counts = Counter(
        result["url"] for _, results in slow.searches(data_dir) for result in results
    )
    citation_counts = Counter(
        citation[1]
        for drop in lists
        for citation in slow.parse_citations(drop["file_bytes"])
    )
    status_by_url = {
        p["page_url"]: p["http_status"] for p in table_rows(data_dir, "stored_pages")
    }
    reasons = {True: "fetch_failed", False: "never_fetched"}
    expected = [
        (
            url,
            search_counts[url],
            citation_counts[url],
            reasons[url in status_by_url],
            status_by_url.get(url),
        )
        for url in search_counts + citation_counts
        if url not in pages
    ]
    assert_same_rows(missing_pages(spark, data_dir), expected)
