import random

import numpy as np
import pyarrow as pa
import pytest

from fabgauge.llm.url_filter import (
    encode_shard,
    apply_url_rules,
    open_rule_index,
    probe_shard,
    write_rule_index,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df

RULE_SCHEMA = "host string, path string, verdict string"


def classify_urls(spark, folder, rules, urls, copy=False):
    write_rule_index(create_df(spark, RULE_SCHEMA, rules), str(folder), shard_rules=16)
    pages_df = with_conflicting_columns(create_df(spark, "url string", zip(urls)))
    return apply_url_rules(
        pages_df, open_rule_index(spark, str(folder), copy), default="review"
    )


def test_handles_edge_case_urls_and_rules(spark, tmp_path):
    rules = [("ORG", "/", "allow"), ("a.org", "/x", "allow"), ("a.org", "/x", "block")]
    rules += [("org", "/yy", "block"), ("b.org", "/", "allow"), ("net", None, "block")]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("co", "m/", "block"),
    ]
    expected = [
        (None, "", "", None, "review"),
        ("a.org/x", "", "", None, "review"),
        ("http://a.org?q=/x", "a.org", "", None, "review"),
        ("HTTP://É.A.Org/xY#z", "É.a.org", "/xY", "a.org/x", "block"),
        ("http://na.org/x", "na.org", "/x", "org/", "allow"),
        ("http://na.org/x", "na.org", "/x", "org/", "allow"),
        ("http://b.org/yy", "b.org", "/yy", "org/yy", "block"),
        ("ftp://.net", ".net", "", "net", "block"),
        ("http://com/" + "a" * 50_000, "com", "/" + "a" * 50_000, None, "review"),
    ]
    result = classify_urls(spark, tmp_path, rules, [row[0] for row in expected])
    assert result.columns.count("host") == 1 and "row" in result.columns
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)


@pytest.mark.parametrize("copy, room", [(False, 0), (True, 2**30), (True, 0)])
def test_sharded_lookup_matches_brute_force(spark, tmp_path, monkeypatch, copy, room):
    monkeypatch.setattr("fabgauge.llm.url_filter.MAX_COPIED_BYTES", room)
    rng = random.Random(10)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(120)}
    expected = []
    for host, path in (random_host_and_path() for _ in range(400)):
        matching_rules = [
            (len(domain + prefix), verdict, len(domain), domain + prefix)
            for (domain, prefix), verdict in rules.items()
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "review", 0, None))
        expected.append((f"https://{host}{path}", rule, verdict))
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    result = classify_urls(
        spark, tmp_path, rule_rows, [row[0] for row in expected], copy
    )
    assert_same_rows(result.select("url", "rule", "verdict"), expected)


def test_resolves_hash_collisions_by_comparing_keys(tmp_path):
    rules = {
        "digest": [5, 5, -9],
        "key": ["b/", "a/", "c/"],
        "blocks": [True, False, True],
    }
    (tmp_path / "shard").write_bytes(encode_shard(pa.table(rules)))
    lookup_keys = pa.array(["a/", "other/", "b/", "c/"])
    match_indices, is_blocked = probe_shard(
        np.memmap(tmp_path / "shard"), np.array([5, 5, 5, 6]), lookup_keys
    )
    assert match_indices.tolist() == [0, 2] and is_blocked.tolist() == [False, True]


def test_handles_empty_inputs(spark, tmp_path):
    assert (
        classify_urls(spark, tmp_path / "a", [], ["http://a.org/"]).first().verdict
        == "review"
    )
    assert classify_urls(spark, tmp_path / "b", [("org", "/", "block")], []).isEmpty()
