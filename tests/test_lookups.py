"""Tests that lookup cost scales with the requested keys rather than the table size."""

from random import Random

import pytest
from pyspark.sql.functions import col

from fabgauge.execution import materialize
from fabgauge.functions.times import timestamp_ntz_literal
from fabgauge.operators.enrich import (
    LotPolicy,
    validate_lots,
    classify_by_rules,
    prune_lots_to_batch,
    with_tool_from_filename,
)
from fabgauge.operators.key_filters import filter_by_keys
from fabgauge.operators.patterns import find_ngram_candidates, join_on_substring
from fabgauge.session import temporary_settings
from fabgauge.settings import AS_OF
from fabgauge.sinks.cursors import FileLedger
from fabgauge.sinks.shards import ShardedTable
from fabgauge.sources.tables import read_table
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
)


def get_scan_metrics(spark, df):
    """Execute a single-scan plan and return the number of files and rows it reads."""
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        df.collect()
        metrics = (
            df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
        )
    return [metrics.apply(name).value() for name in ("numFiles", "numOutputRows")]


def test_ledger_lookup_prunes_files_and_rows(spark, tmp_path):
    def make_versions(*bounds):
        return (
            spark.range(*bounds)
            .toDF("file_id")
            .withColumn("mtime", timestamp_ntz_literal(AS_OF))
        )

    for remainder in range(3):
        FileLedger(spark, str(tmp_path)).record(make_versions(remainder, 40_000, 4))
    ledger = FileLedger(spark, str(tmp_path), shards=5)
    assert get_scan_metrics(spark, ledger.table.read()) == [48, 30_000]
    assert get_scan_metrics(
        spark, ledger.table.about(make_versions(20_003, 20_008, 4))
    ) == [6, 0]
    num_files, num_rows = get_scan_metrics(
        spark, ledger.table.about(make_versions(20_000, 20_001))
    )
    assert num_files == 3 and 0 < num_rows < 1000
    new_files_df = ledger.record(make_versions(20_000, 20_008)).select(
        "file_id", "reason"
    )
    assert_same_rows(new_files_df, [(20_003, "new"), (20_007, "new")])


def test_writes_are_compacted_and_idempotent_per_tag(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fabgauge.sinks.shards.MAX_WRITES", 2)
    table = ShardedTable(spark, str(tmp_path), "id", shards=2)
    for write_id in (0, 1, 1, 2):
        table.add(spark.range(write_id, write_id + 1), f"write {write_id}")
    assert len(table.storage.live_versions()) == 1
    assert_same_rows(
        table.about(spark.range(9).selectExpr("int(id) AS id")), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize("serials", [5, 600])
def test_lot_join_does_not_shuffle_lot_table(spark, plant_dir, serials):
    lots_df = read_table(spark, plant_dir, "lots")
    rows = [(None,), ("unknown",), *lots_df.select("serial_no").take(serials)] * 2
    batch_df = materialize(create_df(spark, "serial_no string", rows))
    with temporary_settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(filter_by_keys(lots_df, batch_df, "serial_no"))
        plan_above_scan, scan = plan.split("FileScan")[:2]
        assert "Exchange" not in plan_above_scan
        assert ("PushedFilters: [In(serial_no" in scan) == (serials == 5)
        validated_df = validate_lots(
            batch_df, prune_lots_to_batch(batch_df, lots_df), LotPolicy.REAL_PART
        )
        assert "hashpartitioning" not in get_executed_plan(validated_df)
    assert_same_rows(
        validated_df, validate_lots(batch_df, lots_df, LotPolicy.REAL_PART)
    )


def test_common_rule_prefix_does_not_inflate_ngram_candidates(spark):
    rules_df = spark.range(10_000).selectExpr(
        "id", "format_string('tool-%04d', id) AS part"
    )
    names_df = spark.range(3000).selectExpr(
        "format_string('log_tool-%04d.xlsx', id * 3) AS name"
    )
    names_df = names_df.union(spark.range(3000).selectExpr("'log_tool-unknown.xlsx'"))
    assert join_on_substring(names_df, "name", rules_df, "part").count() == 3000
    assert (
        find_ngram_candidates(
            names_df, "name", rules_df.withColumn("_part", col("part"))
        ).count()
        == 3000
    )


@pytest.mark.parametrize("inlined_rows", [0, 100])
def test_inlined_and_joined_rules_give_same_matches(spark, monkeypatch, inlined_rows):
    monkeypatch.setattr("fabgauge.execution.INLINED_ROWS", inlined_rows)
    rng = Random(5)

    def random_text(max_length):
        return "".join(rng.choices("aA\n🙂", k=rng.randint(2, max_length)))

    patterns = [*(random_text(6) for _ in range(30)), "a", ""]
    texts = ["", *(random_text(9) for _ in range(200))]
    rules_df = create_df(
        spark, "match_rules", [(n, "any", p, str(n)) for n, p in enumerate(patterns)]
    )
    files_df = create_df(spark, "file_name string", zip([*texts, None]))
    pairs_df = join_on_substring(files_df, "file_name", rules_df, "match_text")[
        "file_name", "match_text"
    ]
    assert_same_rows(
        pairs_df, [(text, p) for text in texts for p in patterns if p in text]
    )

    def get_first_matches(predicate, default=None):
        matches = (
            (str(n) for n, p in enumerate(patterns) if predicate(text, p))
            for text in texts
        )
        return [
            (None, default),
            *zip(texts, (next(rule_ids, default) for rule_ids in matches)),
        ]

    exact_df = classify_by_rules(files_df, "file_name", rules_df, "equals")[
        "file_name", "part_number"
    ]
    assert_same_rows(exact_df, get_first_matches(str.__eq__))
    expected_tools = get_first_matches(
        lambda text, p: p.upper() in text.upper(), "UNKNOWN"
    )
    assert_same_rows(with_tool_from_filename(files_df, rules_df), expected_tools)
