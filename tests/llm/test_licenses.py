import math
import random

import pytest

from fabgauge.llm.licenses import scan_licenses
from tests.llm.corpora import documents, with_edge_case_rows, words
from tests.llm.plain import split_normalized_words, windows
from tests.support import assert_same_rows, create_df


def find_template_spans(
    doc_words: list[str], label: str, template: list[str], min_percent: int
):
    """Yield spans that start at a template word and cover at least `min_percent` of its words."""
    for start in (
        position for position, word in enumerate(doc_words) if word in template
    ):
        window = doc_words[start : start + math.ceil(1.25 * len(template))]
        overlap = set(window) & set(template)
        if 100 * len(overlap) >= min_percent * len(set(template)):
            end = start + max(map(window.index, overlap)) + 1
            yield start, end, label, len(overlap) / len(set(template))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_keep_all_matches_that_meet_the_threshold(spark, percent):
    rng = random.Random(11)

    def generate_text(max_words: int, vocab_size: int) -> str:
        return " ".join(words(rng, rng.randint(1, max_words), vocab_size))

    templates = [(f"t{n % 7}", generate_text(12, 16)) for n in range(12)]
    phrases = [("twice", "la la"), ("pair", "W1, w2")]
    rows, texts = with_edge_case_rows(
        ".\n".join(generate_text(20, 24) for _ in range(4)) for _ in range(40)
    )
    expected = []
    for doc_id, text in texts.items():
        phrase_matches = [
            (start, label)
            for start, window in enumerate(windows(split_normalized_words(text), 2))
            for label, phrase in phrases
            if list(window) == split_normalized_words(phrase)
        ]
        template_matches = {
            match
            for label, template in templates
            for match in find_template_spans(
                split_normalized_words(text), label, template.split(), percent
            )
        }
        expected.append(
            (
                doc_id,
                len(split_normalized_words(text)),
                phrase_matches,
                sorted(template_matches),
            )
        )
    result_df = scan_licenses(
        documents(spark, rows), templates, phrases, percent / 100, False
    )
    assert_same_rows(result_df, expected)


def test_detects_wrapped_and_reworded_notices_without_false_positives(spark):
    expected = {
        "Intro.\nPermission is granted, free of\ncharge, to any person obtaining a copy\nof this"
        " software and associated documentation files.": {"mit"},
        "Under the Apache License (version 2.0) this is LICENSED": {"apache-2.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "Released under the BSD License.": set(),
        "That is all.\nSeats are reserved.\n\nKnow your rights": set(),
        "We all met at noon. The talk was on civil rights. A table was reserved for us.": set(),
        "Er kam mit dem Zug, wie immer. Licensed under the Apache License, Version 2.0.": {
            "apache-2.0"
        },
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": {
            "mit",
            "apache-2.0",
        },
        "under the terms of the GNU Lesser General Public License": {"lgpl"},
    }
    cc_variants = {"": "", "-NoDerivatives": "-nd", "-NonCommercial": "-nc"}
    cc_variants |= {
        "-NonCommercial-ShareAlike": "-nc-sa",
        "-NonCommercial-NoDerivs": "-nc-nd",
    }
    expected |= {
        f"Licensed under a Creative Commons Attribution{name} 4.0 License.": {
            f"cc-by{suffix}"
        }
        for name, suffix in cc_variants.items()
    }
    rows = sorted(scan_licenses(documents(spark, enumerate(expected))).collect())
    assert [{match.label for match in row.matches} for row in rows] == list(
        expected.values()
    )


def test_supports_template_table_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("fabgauge.execution.BROADCAST_TEXT_BYTES", 0)
    rows = [(f"t{n}", f"used under terms a{n} b{n}") for n in range(5000)]
    rows += [*rows, ("no text", None), (None, "used")]
    templates_df = create_df(spark, "label string, text string", rows)
    result_df = scan_licenses(
        documents(spark, [(1, "It is used under the terms A7, B7.")]), templates_df
    )
    assert_same_rows(result_df.select("matches"), [([(2, 8, "t7", 1.0)],)])


def test_empty_inputs(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert_same_rows(
        scan_licenses(documents(spark, [(1, "a b")]), [], []), [(1, 2, [], [])]
    )
