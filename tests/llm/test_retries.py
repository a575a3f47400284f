"""Operators whose tasks write files give the same result when those tasks are lost and rerun."""

import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql.classic.dataframe import DataFrame

from fabgauge.llm.queries import token_shards, url_verdicts, warc_round_trip
from fabgauge.session import build_session


def run_with_task_failures(job, spark, data_dir: str, losses: Path) -> list:
    """Run a job in which every task's first attempt fails after it has done all its work."""
    map_in_arrow = DataFrame.mapInArrow
    apply_in_arrow = GroupedData.applyInArrow

    def lose_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            (losses / f"{job.__name__}-{uuid.uuid4().hex}").touch()
            raise OSError("a made-up loss")

    def losing_map(df, function, schema):
        def attempt(batches):
            yield from function(batches)
            lose_first_attempt()

        return map_in_arrow(df, attempt, schema)

    def losing_apply(groups, function, schema):
        def attempt(group):
            result = function(group)
            lose_first_attempt()
            return result

        return apply_in_arrow(groups, attempt, schema)

    with (
        patch.object(DataFrame, "mapInArrow", losing_map),
        patch.object(GroupedData, "applyInArrow", losing_apply),
        patch("fabgauge.llm.id_lists.BROADCAST_IDS", -1),
        patch("fabgauge.execution.MIN_CORE_BYTES", 0),
    ):
        return job(spark, data_dir).collect()


def compare_runs(data_dir: str, losses: Path) -> None:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[2,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        for job in (token_shards, url_verdicts, warc_round_trip):
            expected = sorted(job(spark, data_dir).collect())
            assert (
                expected
                and sorted(run_with_task_failures(job, spark, data_dir, losses))
                == expected
            )
            assert any(losses.glob(f"{job.__name__}-*"))


def test_lost_tasks_change_no_result(small_dir, tmp_path):
    # The shared session allows a task only one attempt, hence a process with a session of its own.
    with ProcessPoolExecutor(1, get_context("spawn")) as process:
        process.submit(compare_runs, small_dir, tmp_path).result()
