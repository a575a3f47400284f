"""Reconcile reports that reimplement publishing logic against the output of the jobs themselves."""

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from statistics import correlation, median_low

import pytest

from fabgauge.plans.daily import DAILY_JOBS
from fabgauge.plans.warehouse import plant_measure_correlations, plant_measurement_table
from fabgauge.plans.workbooks.dry_run import rejection_summary
from fabgauge.plans.workbooks.growth import growth_documents_job
from fabgauge.plans.workbooks.sql import GROWN_WAFERS_SQL
from tests import brute_force as slow
from tests.support import assert_same_rows, read_files, run_sql, table_rows


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="module")
def published(spark, small_dir, out_dir):
    """Run each lot job and return its output rows as dicts, keyed by job name."""
    jobs = {
        name: job for name, job in DAILY_JOBS.items() if name != "particle_peak_job"
    }
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, small_dir, out_dir).collect(), jobs.values()
        )
    return {name: [row.asDict() for row in rows] for name, rows in zip(jobs, results)}


def test_dry_run_counts_match_published_rows(spark, small_dir, out_dir, published):
    accepted = (
        rejection_summary(spark, small_dir).filter("reason = 'accepted'").collect()
    )
    assert len(accepted) == 6
    assert all(row.record_count == len(published[row.job_name]) for row in accepted)
    assert rejection_summary(spark, small_dir, out_dir).isEmpty()


def test_plant_table_contains_each_published_measure_exactly_once(
    spark, small_dir, tmp_path, published
):
    part_by_serial = {
        lot["serial_no"]: lot["part_number"] for lot in table_rows(small_dir, "lots")
    }
    specs = {
        spec["operation_name"]: spec for spec in table_rows(small_dir, "job_specs")
    }
    expected = []
    for job, row in ((job, row) for job, rows in published.items() for row in rows):
        serial, operation = row["serial_no"], row.get("operation_name")
        measures = [
            (name, value) for name, value in row.items() if isinstance(value, float)
        ]
        if job == "coating_reflectivity_job":
            serial = serial.split("-", 1)[-1]
        elif job == "facet_thickness_job":
            serial = serial.split("_")[0]
        elif job == "configured_measurement_job":
            measures = [
                (field["field_name"], slow.number(text))
                for field, text in zip(
                    specs[operation]["field_list"], row["field_values"]
                )
                if field["dtype"] in ("float", "int") and field["side_row"] is None
            ]
        source_id = row.get("file_id", row.get("drop_id"))
        record = (
            job,
            source_id,
            operation,
            serial,
            part_by_serial.get(serial),
            row["start_time"],
        )
        expected += [
            (*record, name, value) for name, value in measures if value is not None
        ]
    plant_measurement_table(spark, small_dir, str(tmp_path))
    assert_same_rows(plant_measurement_table(spark, small_dir, str(tmp_path)), expected)
    assert all(path.startswith("plant_measurements/") for path in read_files(tmp_path))


def test_growth_documents_match_reference_sql(spark, plant_dir):
    wafers_df = growth_documents_job(spark, plant_dir).drop("document_xml")
    columns, expected = run_sql(plant_dir, GROWN_WAFERS_SQL)
    assert wafers_df.columns == columns and expected
    assert_same_rows(wafers_df, expected)


def test_correlations_match_standard_library(spark, small_dir, tmp_path):
    measurements_df = plant_measurement_table(spark, small_dir, str(tmp_path)).filter(
        "lot_part IS NOT NULL"
    )
    rows_by_measure = slow.group_by(
        measurements_df.collect(), lambda row: f"{row[0]}/{row[2] or ''}/{row[6]}"
    )
    medians = {
        measure: {
            lot: median_low(row.measure_value for row in lot_rows)
            for lot, lot_rows in slow.group_by(
                measure_rows, lambda row: row.lot_serial
            ).items()
        }
        for measure, measure_rows in rows_by_measure.items()
    }
    expected = []
    for a, b in combinations(sorted(medians), 2):
        if len(common_lots := medians[a].keys() & medians[b].keys()) >= 3:
            x, y = (
                [medians[measure][lot] for lot in common_lots] for measure in (a, b)
            )
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            coefficients = (
                correlation(x, y, method=m) if has_variance else None
                for m in ("linear", "ranked")
            )
            expected.append((a, b, len(common_lots), *coefficients))
    assert len(expected) > 100
    assert_same_rows(
        plant_measure_correlations(spark, "unused", stored_in=str(tmp_path)), expected
    )
