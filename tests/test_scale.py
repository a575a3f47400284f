"""Scalability tests that inspect query plans and results on small inputs."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, lit

from fabgauge.cli import available_jobs
from fabgauge.execution import broadcast_if_small
from fabgauge.operators.catalog import prune_file_listing, filter_scan_by_files
from fabgauge.operators.enrich import LotPolicy, validate_lots
from fabgauge.operators.reduce import keep_first_per_group, with_latest_time
from fabgauge.plans.drops.facet import get_latest_facet_workbooks
from fabgauge.plans.logs import process_control, quality
from fabgauge.plans.particles import exports
from fabgauge.plans.workbooks import (
    bar_thickness,
    coating_reports,
    grids,
    probe,
    spec_reports,
)
from fabgauge.plans.workbooks.configured import configured_measurement_job
from fabgauge.plans.workbooks.step_height import read_step_height_records
from fabgauge.session import resolve_job_folder, get_shared_folder, temporary_settings
from fabgauge.settings import AS_OF
from fabgauge.sinks.cursors import RowCursors
from fabgauge.sources.tables import read_tables
from fabgauge.streaming.particles import stream_particle_peak
from fabgauge.streaming.runner import Pace, start_stream
from fabgauge.streaming.sql import ON_TIME_PEAKS_SQL
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    run_sql,
    write_tables,
)


def create_skewed_df(spark):
    """Create a skewed DataFrame in which a third of the rows share one serial number."""
    serial_expr = "if(id % 3 = 0, 'hot', string(id)) AS serial_no"
    return spark.range(0, 9000, 1, 8).selectExpr(
        "id", serial_expr, "md5(string(id)) AS payload"
    )


def create_large_lots_df(spark):
    serials_df = spark.range(9000).selectExpr("string(id) AS serial_no")
    return serials_df.withColumns({"part_number": lit("P"), "lot9": lit("L")})


def test_sheet_and_range_filters_are_pushed_down(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(bar_thickness.bar_average_check(spark, small_dir))
    scan, *_ = (line for line in plan.splitlines() if "sheet_cells" in line)
    pushed_filters, read_schema = re.search(
        "PushedFilters: (.*) ReadSchema: (.*)", scan
    ).groups()
    for condition in (
        "EqualTo(sheet_name,EML)",
        "GreaterThanOrEqual(row_no,101)",
        "In(col_no",
    ):
        assert condition in pushed_filters
    assert "cell_kind" not in read_schema and "sheet_idx" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        coating_reports.coating_run_trace,
        spec_reports.typed_field_cast,
        grids.compact_sheet_grid,
        probe.wafer_address_map,
        process_control.control_chart_signals,
        process_control.lot_history,
        quality.stage_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_large_table_plan_has_no_bottlenecks_and_returns_same_rows(
    spark, small_dir, job
):
    expected = job(spark, small_dir).collect()
    with temporary_settings(spark, LARGE_TABLE_CONF):
        result_df = job(spark, small_dir)
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python", get_executed_plan(result_df)
        )
        assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        bar_thickness.bar_average_check,
        exports.particle_sheet_import,
        probe.wafer_address_map,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_when_scan_saturates_cluster(
    spark, small_dir, monkeypatch, job
):
    expected = job(spark, small_dir).collect()
    monkeypatch.setattr("fabgauge.execution.MIN_CORE_BYTES", 0)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(job(spark, small_dir), expected)


def test_large_table_is_shuffled_only_when_file_ids_exceed_broadcast_limit(
    spark, small_dir, monkeypatch
):
    cells_df, files_df = read_tables(spark, small_dir, "sheet_cells", "share_files")
    monkeypatch.setattr("fabgauge.execution.MIN_CORE_BYTES", 0)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        assert "hashpartitioning" not in get_executed_plan(
            filter_scan_by_files(cells_df, files_df)
        )
        monkeypatch.setattr("fabgauge.operators.catalog.BROADCAST_FILE_IDS", 3)
        assert "Broadcast" not in get_executed_plan(
            filter_scan_by_files(cells_df, files_df)
        )


def test_latest_workbook_selection_prunes_file_bytes(spark, small_dir):
    plan = get_executed_plan(
        get_latest_facet_workbooks(*read_tables(spark, small_dir, "file_drops"))
    )
    window_subplan = plan.split("== Initial Plan ==")[0].partition("Window")[2]
    assert "FileScan" in window_subplan and "file_bytes" not in window_subplan


def test_storing_row_cursors_does_not_rescan_input(spark, small_dir):
    with patch.object(RowCursors, "store") as mock_store:
        configured_measurement_job(spark, small_dir)
    assert "FileScan" not in get_executed_plan(*mock_store.call_args.args)


def test_grid_compaction_scans_cells_once_after_building_bitmap(spark, small_dir):
    grid_df = grids.compact_sheet_grid(spark, small_dir)
    for result_df in (grid_df, read_step_height_records(spark, small_dir, AS_OF)):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"FileScan.*col_no", plan)) == 1


def test_large_listing_is_pruned_to_batch_file_ids(spark, small_dir, monkeypatch):
    (files_df,) = read_tables(spark, small_dir, "share_files")
    first, _, third = files_df.orderBy("file_id").take(3)
    batch_df = files_df.filter(
        col("file_id").isin(first.file_id, third.file_id)
    ).select("file_id")
    monkeypatch.setattr("fabgauge.execution.MIN_CORE_BYTES", 0)
    with temporary_settings(spark, LARGE_TABLE_CONF):
        listing_df = prune_file_listing(batch_df.union(batch_df), files_df)
        assert_same_rows(listing_df, [first, third])
        assert "hashpartitioning" not in get_executed_plan(
            batch_df.join(listing_df, "file_id")
        )
        assert prune_file_listing(batch_df.limit(0), files_df).isEmpty()
        peaks_df = stream_particle_peak(spark, small_dir, pace=Pace(batches=2))
    assert_same_rows(peaks_df, run_sql(small_dir, ON_TIME_PEAKS_SQL)[1])


def test_keep_first_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        keep_first_per_group(create_skewed_df(spark), ["serial_no"], ["payload"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lot_and_aggregate_joins_split_skewed_partitions(spark):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        validated_df = validate_lots(
            create_skewed_df(spark), create_large_lots_df(spark), LotPolicy.COMPLETE
        )
        assert "skew=true" in get_executed_plan(validated_df)
        assert "skew=true" in get_executed_plan(
            with_latest_time(create_skewed_df(spark), ["serial_no"], "id")
        )


def test_lot_join_splits_skewed_partitions_in_stateful_stream(spark, tmp_path):
    skewed_df, plans = create_skewed_df(spark), []
    skewed_df.write.parquet(f"{tmp_path}/in")
    stream_df = (
        spark.readStream.schema(skewed_df.schema)
        .parquet(f"{tmp_path}/in")
        .dropDuplicates(["id"])
    )

    def capture_join_plan(batch_df, tag):
        plans.append(
            get_executed_plan(
                validate_lots(batch_df, create_large_lots_df(spark), LotPolicy.COMPLETE)
            )
        )

    with temporary_settings(spark, LARGE_TABLE_CONF):
        start_stream(
            stream_df, str(tmp_path), capture_join_plan, pace=Pace(state_stores=5)
        ).awaitTermination()
    assert "skew=true" in plans[0]
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == 5


@pytest.mark.parametrize("adaptive", [True, False])
def test_particle_stream_joins_listing_too_large_to_broadcast(
    spark, small_dir, adaptive
):
    with temporary_settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": adaptive}
    ):
        peaks_df = stream_particle_peak(spark, small_dir, pace=Pace(batches=2))
    assert_same_rows(peaks_df, run_sql(small_dir, ON_TIME_PEAKS_SQL)[1])


def test_broadcast_hint_applies_only_within_row_limit(spark):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        for row_count, is_small in ((10, True), (11, False)):
            joined_df = spark.range(99).join(
                broadcast_if_small(spark.range(row_count), max_rows=10), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined_df)) == is_small


def test_shared_folder_uses_checkpoint_dir_and_job_folders_are_unique(spark):
    def mock_cluster_session(conf):
        return Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
    assert resolve_job_folder(spark, None, "job") != resolve_job_folder(
        spark, None, "job"
    )


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = available_jobs()
    del jobs["daily_run_all_jobs"]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: job(spark, data_dir).collect(), jobs.values())
    assert [name for name, rows in zip(jobs, results) if rows] == []
