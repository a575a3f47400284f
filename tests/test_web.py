"""Tests for extracting text and metadata from synthetic, malformed pages and API responses."""

import json
from random import Random

from fabgauge.operators import web
from fabgauge.plans.web.bibliography import NON_CITING_TAGS, TAGS
from tests import brute_force as slow
from tests.support import assert_same_rows, create_df

HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<P class='a>b' >",
    "</P >",
    "<pre>",
    "<br/>",
    "<b>",
    "word ",
    "\u3000",
    "a < b ",
    "&amp;",
    "&amp ",
    "&lt;p&gt;",
    "&#x1F600;",
    "&unknown; ",
    "<!DOCTYPE html>",
    "<!-- <p>hidden<meta name=author content=hidden> -->",
    "<script>'</p><title>hidden</title>'</script>",
    "<STYLE>p > b {}</STYLE>",
    "<title> A &amp; B </title>",
    "<title></title>",
    "<meta name=author content=' first '>",
    '<META CONTENT="second &gt;" NAME="author"/>',
    "<meta name=author>",
    "<meta name=Author content=other>",
    "<meta data-name=description name=description content='name=author'>",
    "<meta property=pubdate content=''>",
    "<meta name=pubdate content=' 2025 '>",
    "<meta property=publish-date content=2024>",
]


def create_pages_df(spark, *pages):
    return create_df(spark, "n int, page_html string", enumerate(pages))


def make_chat_response(text):
    return json.dumps({"choices": [{"message": {"content": text}}]})


def test_html_parsing_matches_standard_library(spark):
    rng = Random(1)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25))) for _ in range(1500)
    ]
    expected = []
    for n, page in enumerate(map(slow.ParsedPage, pages)):
        paragraphs = page.paragraphs(min_chars=3)
        metadata = (
            page.title(),
            page.named("author"),
            page.named("description"),
            page.date(),
        )
        expected.append((n, len(paragraphs), "\n".join(paragraphs), *metadata))
    parsed_df = web.with_metadata(
        web.with_article_text(create_pages_df(spark, *pages), min_chars=3)
    )
    assert_same_rows(parsed_df.drop("page_html"), expected)


def test_large_pages_and_unclosed_tags_are_fully_parsed(spark):
    long_text = "x" * 51
    pages = [
        f"<p>{long_text}" * 20_000,
        "<p>" + "<b>ab</b>" * 100_000,
        f"<p>{long_text}<!-- never closed <p>{long_text}",
        f"<p>{long_text}<script>never closed <p>{long_text}",
        "<p>" + "x" * 50,
        None,
    ]
    parsed_df = web.with_article_text(create_pages_df(spark, *pages))
    sizes = (
        parsed_df.orderBy("n")
        .selectExpr("paragraph_count", "length(article_text)")
        .collect()
    )
    assert sizes == [
        (20_000, 52 * 20_000 - 1),
        (1, 200_000),
        (1, 51),
        (1, 51),
        (0, 0),
        (0, 0),
    ]


def test_malformed_search_responses_and_results_are_quarantined(spark):
    results = [
        {"url": "u", "title": ""},
        {"title": "no link"},
        None,
        {"url": "v", "more": [1]},
    ]
    valid_body = json.dumps({"results": results})
    responses = [(200, valid_body), (200, valid_body[:-1]), (500, valid_body)]
    rows = [
        (n, 1, "search", 1, "q", None, *response)
        for n, response in enumerate(responses)
    ]
    articles_df = web.parse_search_results(create_df(spark, "api_responses", rows))
    assert_same_rows(
        articles_df.select("response_id", "result_no", "page_url", "title", "reasons"),
        [
            (0, 1, "u", "", []),
            (0, 2, None, "no link", ["url_missing"]),
            (0, 3, None, "无标题", ["url_missing"]),
            (0, 4, "v", "无标题", []),
            (1, 1, None, "无标题", ["body_invalid"]),
        ],
    )


def test_selects_first_html_report_or_falls_back_to_last_response(spark):
    requests = [
        [
            make_chat_response("text"),
            make_chat_response("<HTML>a"),
            make_chat_response("<html>b"),
        ],
        [
            make_chat_response("early"),
            make_chat_response("late"),
            make_chat_response("<html>")[:-1],
        ],
        [make_chat_response("early"), make_chat_response("")],
        [None, make_chat_response(None)],
    ]
    rows = [
        (-attempt_no, request_id, "completion", attempt_no, None, None, 200, body)
        for request_id, bodies in enumerate(requests)
        for attempt_no, body in enumerate(bodies, start=1)
    ]
    selected_df = web.select_first_valid_response(
        web.parse_completions(create_df(spark, "api_responses", rows))
    )
    expected = [
        (0, 3, -2, "<HTML>a"),
        (1, 3, -2, "late"),
        (2, 2, None, None),
        (3, 2, None, None),
    ]
    assert_same_rows(selected_df, expected)


def test_tag_values_are_forward_filled_within_each_citation_list(spark):
    lines = [
        (1, 1, "期刊: Optics"),
        (1, 2, "作者: see http://not.cited"),
        (1, 3, "出版網址: http://a"),
        (1, 200_000, "作者:"),
        (1, 200_001, "論文標題: http://b"),
        (2, 1, "http://c"),
    ]
    lines_df = create_df(spark, "drop_id bigint, line_no int, line_text string", lines)
    assert_same_rows(
        web.parse_tagged_records(lines_df, TAGS, NON_CITING_TAGS).select(
            "page_url", "title", "author", "journal"
        ),
        [
            ("http://a", None, "see http://not.cited", "Optics"),
            ("http://b", "http://b", "", "Optics"),
            ("http://c", None, None, None),
        ],
    )


def test_attribute_values_preserve_text_resembling_html_entities(spark):
    content = "/x?a=1&region=eu&copy=2 &copy 3 &amp;lt; &#65;b &notit; <x>"
    page = f'<title>&copy=2</title><meta name="description" content="{content}">'
    metadata = web.with_metadata(
        create_df(spark, "page_html string", [(page,)])
    ).first()
    assert metadata.title == "©=2"
    assert metadata.description == "/x?a=1&region=eu&copy=2 © 3 &lt; Ab &notit; <x>"
