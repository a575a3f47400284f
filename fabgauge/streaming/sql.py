"""DuckDB batch queries equivalent to the final results of the streaming jobs."""

from fabgauge.plans.logs.sql import TYPED_COLUMNS
from fabgauge.plans.particles.sql import LISTED_READINGS
from fabgauge.plans.sql import REAL_PART, blank

PUBLISHED_MEASUREMENTS_SQL = f"""
SELECT DISTINCT file_id, row_no, operation_name, serial_no, {TYPED_COLUMNS}, part_number, lot9
FROM measurement_rows JOIN lots USING (serial_no)
WHERE start_time IS NOT NULL AND result_value IS NOT NULL AND {REAL_PART}
"""

LOG_PROGRESS_SQL = f"""
SELECT file_id, count(*) AS rows_seen,
    count(*) FILTER (start_time IS NULL OR result_value IS NULL OR {blank("serial_no")})
        AS bad_rows,
    max(saved_at) AS last_saved_at, max(row_no) + 1 AS next_row,
    max(start_time) FILTER (start_time <= saved_at) AS time_cursor
FROM (SELECT *, {TYPED_COLUMNS} FROM measurement_rows) GROUP BY file_id
"""

ON_TIME_PEAKS_SQL = f"""
SELECT pt_name, bucket_start AS window_start, count(*) OVER bucket AS reading_count,
    ch1_count AS peak_count, start_time AS peak_time, file_id, row_no
FROM {LISTED_READINGS} WHERE NOT is_late WINDOW bucket AS (PARTITION BY pt_name, bucket_start)
QUALIFY row_number() OVER (bucket ORDER BY ch1_count DESC, start_time, file_id, row_no) = 1
"""

CLOSED_WINDOW_PEAKS_SQL = f"""
SELECT pt_name, bucket_start AS window_start, count(*) OVER bucket AS reading_count,
    ch1_count AS peak_count, start_time AS peak_time, file_id, row_no
FROM {LISTED_READINGS} WHERE NOT is_late AND start_time <= mtime
WINDOW bucket AS (PARTITION BY pt_name, bucket_start)
QUALIFY row_number() OVER (bucket ORDER BY ch1_count DESC, start_time, file_id, row_no) = 1
    AND bucket_start + INTERVAL 2 HOUR <= max(start_time) OVER () - INTERVAL 48 HOUR
"""
