"""Test the per-group operators against reference implementations on skewed random data.

One hot key holds about half of the rows.
"""

import statistics
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor

from fabgauge.operators import components, correlations, ordered, reduce
from fabgauge.operators.learning import fit_failure_probability
from fabgauge.operators.statistics import (
    with_median_values,
    with_run_length,
    compute_trimmed_limits,
)
from fabgauge.session import temporary_settings
from tests import brute_force as slow
from tests.brute_force import group_by
from tests.support import assert_same_rows, at, create_df, materialized_counts

SCHEMA = "key string, n int, time timestamp_ntz, value double"


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks even on small data."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


def generate_random_rows(seed, count=600):
    """Generate rows spanning about a week, with `n` and time ascending within each key."""
    rng = Random(seed)
    rows = []
    timestamp = at("03-05")
    for n in sorted(rng.sample(range(-100, 5000), count)):
        timestamp += timedelta(minutes=rng.choice([5, 10, 15, 30]))
        key = rng.choice(["hot", "hot", "hot", "b", "", None])
        value = rng.choice([None, 0.0, 1.0, round(rng.gauss(1, 2), 2)])
        rows.append((key, n, timestamp, value))
    return [*rows, ("single", 1, timestamp, 2.0)]


def group_by_key(rows):
    return group_by(rows, lambda row: row[0]).items()


def create_shuffled_df(spark, rows):
    return create_df(spark, SCHEMA, Random(0).sample(rows, len(rows)))


def test_selects_peak_latest_and_earliest_row_per_bucket(spark):
    counts = {
        "00:10": 5.0,
        "00:50": 9.0,
        "01:30": 9.0,
        "02:00": 1.0,
        "04:00": None,
        "04:05": None,
    }
    rows = [
        ("p", n, at(f"03-01 {time_of_day}"), counts[time_of_day])
        for n, time_of_day in enumerate(counts)
    ]
    readings_df = create_shuffled_df(
        spark, [*rows, (None, 8, at("03-01"), 99.0), ("p", 9, None, 99.0)]
    )
    peaks_df = reduce.get_peak_per_bucket(
        readings_df, ["key"], "time", 2, "value", ["n"]
    )
    assert_same_rows(peaks_df.select("n"), zip([1, 3, 4]))
    latest_df = reduce.get_peak_per_bucket(readings_df, ["key"], "time", 2, None, ["n"])
    assert_same_rows(latest_df.select("n"), zip([2, 3, 5]))
    earliest_df = reduce.get_earliest_per_bucket(readings_df, ["key"], "time", 2, ["n"])
    assert_same_rows(earliest_df.select("n"), zip([0, 3, 4]))


def test_aggregations_treat_null_as_a_group_key(spark):
    rows = generate_random_rows(1)
    expected_latest = [
        (*row, group[-1][2]) for _, group in group_by_key(rows) for row in group
    ]
    assert_same_rows(
        reduce.with_latest_time(create_shuffled_df(spark, rows), ["key"], "time"),
        expected_latest,
    )
    summary_df = reduce.summarize_batches(
        create_shuffled_df(spark, rows), ["key"], "time", ["n"], {"v": "value"}
    )
    expected = [
        (key, len(g), g[0][2], g[-1][2], g[0][3]) for key, g in group_by_key(rows)
    ]
    assert_same_rows(summary_df, expected)


@pytest.mark.parametrize("include_current", [True, False])
def test_forward_fill_crosses_block_boundaries(spark, include_current):
    rows, expected = generate_random_rows(2), []
    for _, group in group_by_key(rows):
        for row_number, row in enumerate(group, start=1):
            window_rows = group[: row_number if include_current else row_number - 1]
            latest = [
                None,
                *(other[3] for other in window_rows if other[3] is not None),
            ][-1]
            expected.append((*row, latest, row_number))
    block = floor(col("n") / 20)
    fill_columns = {"latest": "value"}
    filled_df = ordered.forward_fill(
        create_shuffled_df(spark, rows),
        ["key"],
        ["n"],
        block,
        fill_columns,
        include_current,
        "number",
    )
    assert_same_rows(filled_df, expected)


def test_row_number_and_dense_rank_without_full_group_window(spark):
    rows = generate_random_rows(3)
    expected = [
        (*row, len(group), row_number)
        for _, group in group_by_key(rows)
        for row_number, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        ordered.with_row_number(create_shuffled_df(spark, rows), ["key"], ["time"]),
        expected,
    )
    ranked_df = ordered.with_dense_rank(
        create_shuffled_df(spark, rows * 2), ["key"], "n", "rank"
    )
    assert_same_rows(ranked_df, [(*row[:4], row[5]) for row in expected] * 2)


def test_exact_median(spark):
    rows = generate_random_rows(4)
    median_values_df = with_median_values(
        create_shuffled_df(spark, rows), ["key"], "value", ["n"]
    )
    expected = [
        (key, statistics.median(row[3] for row in group if row[3] is not None))
        for key, group in group_by_key(rows)
    ]
    assert_same_rows(median_values_df.groupBy("key").avg("middle"), expected)


def test_run_lengths(spark):
    rows = [row for row in generate_random_rows(5) if row[3] is not None]
    expected = []
    for _, group in group_by_key(rows):
        for sign, run in groupby(group, lambda row: (row[3] > 0) - (row[3] < 0)):
            expected += [(*row, abs(sign) * n) for n, row in enumerate(run, start=1)]
    assert_same_rows(
        with_run_length(create_shuffled_df(spark, rows), ["key"], ["n"], "value"),
        expected,
    )


def test_as_of_join_matches_at_most_one_event_per_row(spark):
    rows = [*generate_random_rows(6, 200), ("hot", 0, None, None)] * 2
    events = generate_random_rows(7, 400)[20::7]
    events += [(key, n + 1, time, value) for key, n, time, value in events[::3]]
    expected = []
    for row in rows:
        candidates = [
            e[2:0:-1] for e in events if row[2] and e[0] == row[0] and e[2] <= row[2]
        ]
        latest_event = (
            max(candidates) if candidates and row[0] is not None else (None, None)
        )
        expected.append((*row, *latest_event))
    events_df = create_shuffled_df(spark, events).selectExpr(
        "key", "time AS happened", "n AS event"
    )
    joined_df = ordered.as_of_join(
        create_shuffled_df(spark, rows),
        events_df,
        ["key"],
        "time",
        "happened",
        [desc("event")],
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("quiet_every, minutes", [(4, 30), (5000, 600)])
def test_episodes_span_day_boundaries(spark, quiet_every, minutes):
    rows = generate_random_rows(8)
    max_gap = timedelta(minutes=minutes)
    expected = []
    for key, group in group_by_key(rows):
        runs = [[]]
        for previous, row in pairwise([group[0], *group]):
            if row[1] % quiet_every == 0 or row[2] - previous[2] > max_gap:
                runs.append([])
            if row[1] % quiet_every:
                runs[-1].append(row)
        for run in filter(None, runs):
            peak = max((row[3] for row in run if row[3] is not None), default=None)
            expected.append((key, run[0][2], run[-1][2], len(run), peak))
    flagged_df = create_shuffled_df(spark, rows).withColumn(
        "on", col("n") % quiet_every != 0
    )
    assert_same_rows(
        ordered.find_episodes(flagged_df, ["key"], "time", "on", "value", max_gap),
        expected,
    )


@pytest.mark.parametrize("max_task_values", [0, 100, 10_000])
def test_trimmed_limits_are_independent_of_single_task_threshold(
    spark, max_task_values
):
    outliers = [("hot", 0, None, value) for value in (1e12, -1e6, 500.0)]
    rows = [*generate_random_rows(9)[:-1], *outliers, *[("equal", 0, None, 0.1)] * 150]
    expected = []
    for key, group in group_by_key(rows):
        values = [row[3] for row in group if row[3] is not None]
        expected.append((key, len(values), *slow.trimmed_limits(values)))
    limits_df = compute_trimmed_limits(
        create_shuffled_df(spark, rows), ["key"], "value", 3, max_task_values
    )
    assert_same_rows(limits_df, expected)


def test_connected_components_handles_long_chains(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 400)
    rng = Random(10)
    nodes = [f"{n:04d}" for n in rng.sample(range(10_000), 1500)]
    chain = nodes[:1000]
    star = nodes[1000:1498]
    pair = nodes[1498:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        tuple(pair),
        ("self", "self"),
    ]
    edges_df = create_df(spark, "a string, b string", rng.sample(edges, len(edges)) * 2)
    expected = [
        (node, min(group), len(group))
        for group in (chain, star, pair)
        for node in group
    ]
    components_df = components.connected_components(edges_df, "a", "b")
    assert_same_rows(
        components_df.select("node", "component", "component_size"), expected
    )


@pytest.mark.parametrize("outcomes, expected", [([], 0.5), ([False] * 8, 0.1)])
def test_model_falls_back_to_smoothed_rate_on_empty_or_single_class_data(
    spark, outcomes, expected
):
    training_df = create_df(
        spark, "failed boolean, x double", [(failed, 1.0) for failed in outcomes]
    )
    probability = fit_failure_probability(training_df, [col("x")], "failed")
    assert (
        create_df(spark, "x double", [(3.0,)]).select(probability).first()[0]
        == expected
    )


def test_median_uses_distributed_sort_only_for_large_groups(spark):
    rng = Random(11)
    hot_key_count = ordered.BLOCK_ROWS + 2
    keys = [None] * hot_key_count + [str(rng.randrange(300)) for _ in range(900)]
    rows = [(key, rng.random()) for key in keys]
    with materialized_counts(spark) as counts:
        values_df = create_df(spark, "key string, value double", rows)
        medians_df = correlations.compute_lower_medians(values_df, ["key"], "value")
    groups = group_by(rows, lambda row: row[0]).items()
    expected = [
        (key, statistics.median_low(value for _, value in group))
        for key, group in groups
    ]
    assert_same_rows(medians_df, expected)
    assert max(counts) == hot_key_count


def test_correlations_rank_within_shared_subjects_without_materializing_pairs(spark):
    rng = Random(12)
    cardinalities = [1, 2, 3, 3, 4, 5, 6, 7, 10**9]
    measures = {
        f"m{n}": {
            lot: float(rng.randrange(cardinality))
            for lot in range(300)
            if rng.random() < 0.7
        }
        for n, cardinality in enumerate(cardinalities)
    }
    measures["m1"][-1] = 0.5
    expected = []
    for a, b in combinations(measures, 2):
        shared_lots = measures[a].keys() & measures[b].keys()
        x, y = ([measures[measure][lot] for lot in shared_lots] for measure in (a, b))
        coefficients = (
            statistics.correlation(x, y, method=method)
            for method in ("linear", "ranked")
        )
        expected.append(
            (a, b, len(shared_lots), *((None, None) if a == "m0" else coefficients))
        )
    rows = [
        (lot, name, value)
        for name, lot_values in measures.items()
        for lot, value in lot_values.items()
    ]
    with materialized_counts(spark) as counts:
        values_df = create_df(spark, "lot int, measure string, value double", rows)
        assert_same_rows(
            correlations.compute_pairwise_correlations(values_df, "lot", 3), expected
        )
    assert max(counts) < sum(pair[2] for pair in expected) / 2
