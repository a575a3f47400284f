"""Tests for watermark-based state eviction and late data handling."""

from datetime import timedelta

from fabgauge.settings import AS_OF
from fabgauge.sinks.tables import VersionedTable
from fabgauge.streaming.arrivals import ArrivalLog
from fabgauge.streaming.closed_windows import create_peak_outbox, start_closed_windows
from fabgauge.streaming.feeds import StreamInput
from fabgauge.streaming.measurements import stream_measurement_publish
from fabgauge.streaming.runner import Pace, start_stream
from fabgauge.streaming.watermarks import StreamDeduplicator
from tests.support import assert_same_rows, at, read_csv_lines, create_df, write_tables

PACE = Pace(batches=1, state_stores=2)


def create_feed(spark, folder, layout, batches):
    arrival_log = ArrivalLog(spark, folder)
    for rows in batches:
        arrival_log.add(create_df(spark, layout, rows), ["arrival"], steps=1, tasks=1)
    return StreamInput(arrival_log.stream(layout), PACE, look=lambda: None)


def get_state_row_counts(query):
    return [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]


def test_window_is_emitted_once_and_evicted_from_state(spark, tmp_path):
    def make_readings(hours):
        timestamps = (at("03-08") + timedelta(hours=hour) for hour in hours)
        return [
            (1, hour, "p", str(ts), str(hour), ts)
            for hour, ts in zip(hours, timestamps)
        ]

    schema = (
        "file_id long, row_no int, pt_name string, res_time string, ch1_count string"
    )
    batches = [
        make_readings(range(40)),
        make_readings([70]),
        make_readings([200, 21, 22]),
    ]
    feed = create_feed(
        spark, str(tmp_path), f"{schema}, arrival timestamp_ntz", batches
    )
    query = feed.follow(start_closed_windows, str(tmp_path), AS_OF)
    assert get_state_row_counts(query)[:4] == [20, 21, 11, 1]
    expected = [(hour, 2 + (hour == 22), hour + 1.0) for hour in range(0, 40, 2)] + [
        (70, 1, 70.0)
    ]
    published_df = create_peak_outbox(spark, str(tmp_path)).published()
    assert_same_rows(
        published_df.select("window_start", "reading_count", "peak_count"),
        [
            (at("03-08") + timedelta(hours=hour), *aggregates)
            for hour, *aggregates in expected
        ],
    )
    quarantined_df = VersionedTable(spark, f"{tmp_path}/set_aside").read()
    assert_same_rows(quarantined_df.select("row_no", "reason"), [(21, "window_closed")])


def test_deduplication_keeps_state_bounded_and_emits_each_row_once_even_if_late(
    spark, tmp_path
):
    def make_rows(day, row_ids):
        return [(n % 3, n, day and at("03-01") + timedelta(days=day)) for n in row_ids]

    batches = [
        make_rows(day, range(10 * day - 10, 10 * day + 10)) for day in range(1, 8)
    ]
    late_rows = make_rows(1, [0, 100, 100])
    null_time_rows = make_rows(None, [1, 101])
    evicted_rows = make_rows(7, [2])
    batches.append(late_rows + null_time_rows + evicted_rows)
    feed = create_feed(
        spark, str(tmp_path), "key int, n int, arrival timestamp_ntz", batches
    )
    deduplicator = StreamDeduplicator(spark, str(tmp_path), "key", timedelta(days=1))
    emitted_ids = []

    def collect_new_rows(batch_df, batch_tag):
        if new_df := deduplicator.new_rows(batch_df, batch_tag):
            emitted_ids.extend(row.n for row in new_df.collect())

    def start_query(stream_df, pace):
        return start_stream(
            deduplicator.thinned(stream_df), str(tmp_path), collect_new_rows, pace=pace
        )

    assert get_state_row_counts(feed.follow(start_query))[3:7] == [30] * 4
    assert sorted(emitted_ids) == [*range(80), 100, 101]


def test_late_new_measurement_is_published_and_late_duplicate_is_dropped(
    spark, tmp_path
):
    base_row = {
        "file_id": 1,
        "operation_name": "Etch",
        "serial_no": "A",
        "start_text": "2025-1-1",
    }
    saves = [("01-02", 1), ("03-30", 2), ("01-03", 1), ("01-03", 3)]
    rows = [
        base_row | {"saved_at": at(day), "row_no": n, "result_text": str(n)}
        for day, n in saves
    ]
    for row_count in (2, 4):
        data_dir = write_tables(
            tmp_path / "in", measurement_rows=rows[:row_count], lots=[("A", "P")]
        )
        published_df = stream_measurement_publish(
            spark, data_dir, str(tmp_path), pace=PACE
        )
    assert sorted(row.row_no for row in published_df.collect()) == [1, 2, 3]
    assert len(read_csv_lines(tmp_path)) == 3
