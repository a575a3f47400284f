"""Test the column functions with hand-written cases and fuzzed input."""

from datetime import date, datetime
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import array, lit

from fabgauge.functions import codes, names, numbers, text, times
from fabgauge.functions.columns import fingerprint
from fabgauge.functions.json import is_valid_json
from fabgauge.settings import AS_OF, Station
from tests import brute_force as slow
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import apply_column_function, at, create_df

TEXT_CASES = {
    "parse_integer": (
        numbers.parse_integer,
        {
            "1.9": 1,
            "-1.9": -1,
            " 2e3 ": 2000,
            "9007199254740993": 2**53 + 1,
            "1e19": None,
        },
    ),
    "parse_flag": (
        numbers.parse_flag,
        {"FALSE": False, "0.0": False, "no": True, "TRUE": True, None: None},
    ),
    "larger_reading": (
        lambda col: numbers.larger_reading(col, lit("-2")),
        {"-5": -2.0, "3": 3.0, "nan": -2.0, None: -2.0},
    ),
    "parse_time_with_formats": (
        partial(times.parse_time, formats=["d.M.yyyy H:mm"]),
        {
            "9.3.2025 2:30": at("03-09 02:30"),
            "2025/3/1": at("03-01"),
            "31.2.2025 0:00": None,
        },
    ),
    "combine_date_time": (
        lambda col: times.combine_date_time(lit("2025/3/1"), col),
        {"8:05": at("03-01 08:05"), "25:00": None, None: None},
    ),
    "leading_date": (
        times.leading_date,
        {
            "20240105a.xls": date(2024, 1, 5),
            "20241399": None,
            "x20240105": None,
            "2024": None,
        },
    ),
    "trim": (
        text.trim,
        {"\u3000\ta b\xa0\n": "a b", "\x1f": "\x1f", "": "", None: None},
    ),
    "is_blank": (text.is_blank, {"\u3000": True, "": True, None: True, " 0": False}),
    "ascii_upper": (text.ascii_upper, {"aßéｚz": "AßéｚZ"}),
    "to_half_width": (
        text.to_half_width,
        {"Ａ－１２室": "A-12室", "！\u3000カ": "！\u3000カ"},
    ),
    "clean_text": (
        partial(text.clean_text, mode="alphanumeric"),
        {"A-12室": "A12", "室": ""},
    ),
    "matches_glob": (
        partial(text.matches_glob, glob="a_%?*.xls"),
        {"a_%?.xls": True, "a_%?\n.xls": True, "ab%?.xls": False, "a_%?.XLS": False},
    ),
    "before_delimiter": (
        partial(text.before_delimiter, delimiter="-", default="none"),
        {"T1-a-b": "T1", "T1": "T1", "-a": "", None: "none"},
    ),
    "split_fields": (
        lambda col: array(*text.split_fields(col, "|", ["a", "b"]).values()),
        {"1|2|3": ("1", "2"), "1": ("1", None)},
    ),
    "extract_url": (
        text.extract_url,
        {
            "see https://a/b\u3000http://c": "https://a/b",
            "HTTP://a": None,
            "http:// a": None,
        },
    ),
    "strip_fences": (text.strip_fences, {"```html\n<p>```a</p>\n```\n": "<p>a</p>"}),
    "extract_part_code": (
        codes.extract_part_code,
        {
            "lot QJ-12345-B": "XQJ-12345",
            "QJ\n12345 QJ-5432\r": "XQJ-5432\r",
            "none": None,
        },
    ),
    "machine_number": (
        codes.machine_number,
        {"Scriber No.8": 8.0, "a. 1 .03.4": 3.0, "8": None},
    ),
    "prefix_when": (
        partial(codes.prefix_when, starts="QJ-7", prefix="X"),
        {"QJ-70": "XQJ-70", " QJ-70": " QJ-70", None: None},
    ),
    "short_lot": (codes.short_lot, {"25A1ZZ001Aa01": "ZZ001", "25A1Z": "Z", "25": ""}),
    "parse_device_label": (
        codes.parse_device_label,
        {
            "ZZ001_B3-2": ("ZZ001", "B3", "2"),
            "REF": ("REF", "", ""),
            "a_b_c-d": ("a_b_c-d", "", ""),
            "ZZ001_B3": None,
            "ZZ001_B-3-2": None,
            None: None,
        },
    ),
    "composite_serial": (
        lambda col: codes.composite_serial(lit("ZZ001"), col),
        {"B3": "ZZ001_B3", None: "ZZ001"},
    ),
    "recode_verdict": (
        codes.recode_verdict,
        {"合格": "Passed", "不合格": "Fail", None: "Fail"},
    ),
    "safe_name": (
        names.safe_name,
        {" a/b:c\n": "a_b_c", "??": "NA", "_ _": "NA", None: "NA"},
    ),
    "with_suffix": (
        lambda col: names.with_suffix(col, lit("7")),
        {"a.1.xml": "a.1_7.xml"},
    ),
    "stem": (names.stem, {"a.1.csv": "a.1", "7/a.csv": "a"}),
    "is_valid_json": (
        is_valid_json,
        {
            '{"a": [1]}': True,
            '{"a": [1]': False,
            "{} x": False,
            "{'a': 1}": False,
            None: False,
        },
    ),
}

TIME_CASES = {
    "file_name": (partial(times.format_time, style="file_name"), "2025-03-09T02.30.05"),
    "xml": (partial(times.format_time, style="xml"), "2025-03-09T02:30:05"),
    "slashed": (partial(times.format_time, style="slashed"), "2025/03/09 02:30:05"),
    "digits": (partial(times.format_time, style="digits"), "20250309023005"),
    "excel_day": (times.excel_day, 45725),
    "sort_key": (lambda col: times.sort_key(col, lit(7250)), 45725.00725),
    "time_bucket": (partial(times.time_bucket, hours=2), at("03-09 02:00")),
    "dated_serial": (lambda col: codes.dated_serial(" PM ", col, AS_OF), "PM250309"),
    "document_name": (
        lambda col: names.document_name(
            Station("S"), lit("a/b"), lit(""), lit("Z"), col
        ),
        "Site=350,ProductFamily=FAB,Operation=a_b,PartNumber=UNKNOWPN,SerialNumber=Z,"
        "Testdate=2025-03-09T02.30.05.xml",
    ),
}


@pytest.mark.parametrize("case", TEXT_CASES)
def test_text_function(spark, case):
    function, expected = TEXT_CASES[case]
    assert apply_column_function(spark, function, expected) == expected


@pytest.mark.parametrize("case", TIME_CASES)
def test_time_function_handles_timestamp_in_dst_gap(spark, case):
    function, expected = TIME_CASES[case]
    timestamp = at("03-09 02:30:05.25")
    assert apply_column_function(spark, function, [timestamp], "timestamp_ntz") == {
        timestamp: expected
    }


def generate_typos(valid_texts: list[str], alphabet: str) -> set[str]:
    """Return the edge-case strings plus variants of `valid_texts` with up to two character edits."""
    rng, texts = Random(7), set(EDGE_CASE_STRINGS)
    for _ in range(5000):
        variant = rng.choice(valid_texts)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos]
                + rng.choice(["", *alphabet])
                + variant[pos + rng.randrange(2) :]
            )
        texts.add(variant)
    return texts


def test_parse_number_is_strict(spark):
    texts = generate_typos(
        ["0", "-12.50", "+.5e-3", "1E308", "4.9e-324"], "019.+-eEdfx, \t\u3000"
    )
    assert apply_column_function(spark, numbers.parse_number, texts) == {
        t: slow.number(t) for t in texts
    }


def test_parse_time_is_strict(spark):
    valid_texts = [
        "2024-2-29",
        "2025/03/09 2:30",
        "1999-12-31T23:59:59",
        "2025/1/1T0.00.00",
    ]
    texts = generate_typos(valid_texts, "01369-/:. TZ\xa0")
    assert apply_column_function(spark, times.parse_time, texts) == {
        t: slow.time(t) for t in texts
    }


def test_number_text_round_trips_without_scientific_notation(spark):
    values = [0.0, -1.5, 1e7, 12345678.25, 0.0005, 1e15]
    assert apply_column_function(spark, numbers.number_text, values, "double") == {
        v: repr(v) for v in values
    }
    rng = Random(3)
    extremes = [
        5e-324,
        *(rng.uniform(-1, 1) * 10.0**exponent for exponent in range(-308, 309)),
    ]
    for value, formatted in apply_column_function(
        spark, numbers.number_text, extremes, "double"
    ).items():
        assert "E" not in formatted and float(formatted) == value


def test_time_buckets_align_with_epoch(spark):
    expected = {
        datetime(2024, 1, 1, 1): datetime(2024, 1, 1, 0, 15),
        datetime(1969, 12, 31, 23): datetime(1969, 12, 31, 22, 15),
    }
    bucket_fn = partial(times.time_bucket, hours=1.75)
    assert (
        apply_column_function(spark, bucket_fn, expected, "timestamp_ntz") == expected
    )
    with pytest.raises(ValueError):
        times.time_bucket("value", 0)


def test_names_stay_unique_when_sanitized_or_truncated(spark):
    prefixes = ["a/b", "a:b", "a_b", "x" * 99, "x" * 100]
    assert len(
        set(apply_column_function(spark, names.batch_name, prefixes).values())
    ) == len(prefixes)
    long_names = ["😀" * 90 + middle + "😀" * 20 + ".xml" for middle in "ab"]
    truncated_names = set(
        apply_column_function(spark, names.fit_name, long_names).values()
    )
    assert len(truncated_names) == 2
    assert all(
        len(name.encode()) <= 255 and name.endswith(".xml") for name in truncated_names
    )


def test_names_are_truncated_only_as_needed_to_fit_byte_limit(spark):
    within_limit, over_limit = apply_column_function(
        spark, names.batch_name, ["x" * 251, "é" * 126]
    ).values()
    assert within_limit == "x" * 251 + ".csv"
    assert over_limit.startswith("é" * 117 + "~") and len(over_limit.encode()) == 255
    prefix = "Site=350,Operation="
    suffix = ",PartNumber=P,SerialNumber=S,Testdate=2025.xml"
    (truncated,) = apply_column_function(
        spark, names.fit_name, [prefix + "o" * 300 + suffix]
    ).values()
    assert (
        truncated.startswith(prefix + "o" * 150)
        and truncated.endswith(suffix)
        and len(truncated) == 255
    )


def test_safe_path_prevents_path_traversal(spark):
    paths = apply_column_function(
        spark, names.safe_path, ["a/b.txt", "../b", "/b", "a/./b", "a\\..\\b"]
    )
    assert paths["a/b.txt"] == "a/b.txt"
    for path in paths.values():
        assert "\\" not in path and not {"", ".", ".."} & set(path.split("/"))


def test_fingerprint_distinguishes_nulls_and_column_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), (None, None)]
    digests_df = create_df(spark, "x string, y string", rows).select(
        fingerprint("x", "y")
    )
    assert len(set(digests_df.collect())) == len(rows)
