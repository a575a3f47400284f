"""Tests for unique document name assignment and the number of shuffles it requires."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from fabgauge.plans.workbooks.growth import growth_documents_job
from fabgauge.session import temporary_settings
from fabgauge.sinks.outputs import assign_unique_file_names
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    create_df,
)


@pytest.mark.parametrize("most_files", [None, 10])
def test_only_duplicate_names_get_a_suffix(spark, monkeypatch, most_files):
    monkeypatch.setattr("fabgauge.sinks.outputs.CROWDED_NAME_ROWS", 2)
    names = [
        "lone.xml",
        "old.xml",
        *["pair.xml", None] * 2,
        *["crowd.xml"] * 3,
        "crowd_6.xml",
    ]
    existing_names = ["old.xml", "old.xml", "crowd.xml", "gone.xml", "gone.xml"]
    rows = [(str(n), name) for n, name in enumerate(names)]
    rows.append(rows[2])
    name_counts = Counter([*(name for _, name in rows), *existing_names])
    expected = [
        (
            n,
            name,
            name_counts[name],
            name and name.replace(".", f"_{n}." if name_counts[name] > 1 else "."),
        )
        for n, name in rows
    ]
    records_df = create_df(spark, "id string, base_name string", rows)
    existing_df = create_df(
        spark, "base_name string", [(name,) for name in existing_names]
    )
    assert_same_rows(
        assign_unique_file_names(records_df, "id", existing_df, most_files), expected
    )
    assert assign_unique_file_names(
        records_df.limit(0), "id", existing_df, most_files
    ).isEmpty()


def test_skewed_name_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("fabgauge.sinks.outputs.FILES_PER_TASK", 1000)
    name_expr = "if(id % 3 = 0, 'hot', string(id)) || '.xml' AS base_name"
    files_df = assign_unique_file_names(
        spark.range(9000).selectExpr("id", name_expr), "id", most_files=9000
    )
    rows = files_df.select(spark_partition_id(), "file_name").collect()
    assert len({file_name for _, file_name in rows}) == 9000
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 1500


def test_records_are_shuffled_once_between_ledger_and_documents(spark, small_dir):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        with patch("fabgauge.sinks.outputs.write_documents") as mock_write:
            growth_documents_job(spark, small_dir)
        plan = get_executed_plan(mock_write.call_args.args[0]).split(
            "== Initial Plan =="
        )[0]
    assert plan.count("Exchange hashpartitioning") == 1
