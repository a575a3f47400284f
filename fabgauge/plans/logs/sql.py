"""DuckDB SQL reference queries that reproduce the results of the log jobs."""

from fabgauge.plans.sql import (
    AS_OF,
    REAL_PART,
    ascii_upper,
    blank,
    days_back,
    number,
    time,
    trimmed,
)

TYPED_COLUMNS = (
    f"{time('start_text')} AS start_time, {number('result_text')} AS result_value"
)


def _latest_saves_sql(condition: str = "true") -> str:
    return f"""(
        SELECT *, {TYPED_COLUMNS} FROM measurement_rows WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY saved_at DESC) = 1
    )"""


def _escape_csv_field(text: str) -> str:
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return (
        rf"""coalesce(if(regexp_matches({text}, '[",\r\n]'), {quoted}, {text}), '')"""
    )


CURRENT_ROWS = _latest_saves_sql()
WEEK_OLD_ROWS = _latest_saves_sql(f"saved_at <= {days_back(7)}")
TEXT_FIELDS = "start_text operator_code location_code serial_no address_code result_text verdict".split()

MEASUREMENT_VALIDATION_SQL = f"""
SELECT file_id, row_no, start_time, result_value, len(reasons) = 0 AS is_valid, reasons
FROM (
    SELECT *, if({blank("start_text")}, ['start_missing'], [])
        || if(NOT {blank("start_text")} AND start_time IS NULL, ['start_invalid'], [])
        || if({blank("serial_no")}, ['serial_missing'], [])
        || if({blank("result_text")}, ['result_missing'], [])
        || if(NOT {blank("result_text")} AND result_value IS NULL, ['result_invalid'], [])
        AS reasons
    FROM {CURRENT_ROWS}
)
"""

STAGE_COUNTS_SQL = f"""
WITH staged AS (
    SELECT file_id, CASE
        WHEN start_time IS NULL THEN 1 WHEN start_time < {days_back(30)} THEN 2
        WHEN serial_no IS NULL THEN 3 WHEN part_number IS NULL THEN 4
        WHEN NOT {REAL_PART} THEN 5 ELSE 6 END AS stage
    FROM {CURRENT_ROWS} LEFT JOIN lots USING (serial_no)
), reads AS (SELECT file_id, count(*) AS rows_read FROM measurement_rows GROUP BY file_id)
SELECT file_id, rows_read, rows_read - count(*) AS superseded,
    count(*) FILTER (stage = 1) AS bad_time, count(*) FILTER (stage = 2) AS too_old,
    count(*) FILTER (stage = 3) AS no_serial, count(*) FILTER (stage = 4) AS no_part,
    count(*) FILTER (stage = 5) AS placeholder, count(*) FILTER (stage = 6) AS kept
FROM staged JOIN reads USING (file_id) GROUP BY file_id, rows_read
"""

LOT_LOOKUP_SQL = """
SELECT m.serial_no, part_number, lot9, CASE
    WHEN l.serial_no IS NULL THEN 'unknown' WHEN part_number = 'LDアレイ_' THEN 'placeholder'
    WHEN part_number <> '' AND lot9 <> '' THEN 'found' ELSE 'incomplete' END AS lookup_state
FROM (SELECT DISTINCT serial_no FROM measurement_rows WHERE serial_no IS NOT NULL) m
LEFT JOIN lots l ON m.serial_no = l.serial_no
"""

UNMATCHED_LOTS_SQL = f"""
SELECT m.serial_no, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
    min(start_time) AS first_time, max(start_time) AS last_time, l.serial_no AS likely_serial
FROM {CURRENT_ROWS} m LEFT JOIN lots l ON l.serial_no = {ascii_upper(trimmed("m.serial_no"))}
WHERE NOT {blank("m.serial_no")} AND m.serial_no NOT IN (SELECT serial_no FROM lots)
GROUP BY m.serial_no, l.serial_no
"""

SHEET_REVISION_CHANGES_SQL = f"""
SELECT file_id, row_no, saved_at, field_name, lag(saved_at) OVER saves AS previous_saved_at,
    lag(new_text) OVER saves AS old_text, new_text
FROM (
    SELECT file_id, row_no, saved_at, unnest({TEXT_FIELDS}) AS field_name,
        unnest([{", ".join(TEXT_FIELDS)}]) AS new_text
    FROM (SELECT DISTINCT * FROM measurement_rows)
)
WINDOW saves AS (PARTITION BY file_id, row_no, field_name ORDER BY saved_at)
QUALIFY previous_saved_at IS NOT NULL AND old_text IS DISTINCT FROM new_text
"""

TIME_CURSOR_RESUME_SQL = f"""
WITH first_cursors AS (
    SELECT file_id, coalesce({time("time_cursor")}, {days_back(37)}) AS cursor_used
    FROM (SELECT DISTINCT file_id FROM measurement_rows) LEFT JOIN job_cursors USING (file_id)
), first_run AS (
    SELECT file_id, row_no, 1 AS run_no, start_time, serial_no, cursor_used
    FROM {WEEK_OLD_ROWS} JOIN first_cursors USING (file_id) WHERE start_time >= cursor_used
), second_cursors AS (
    SELECT file_id, coalesce(max(start_time), min(c.cursor_used)) AS cursor_used
    FROM first_cursors c LEFT JOIN first_run USING (file_id) GROUP BY file_id
)
SELECT * FROM first_run
UNION ALL
SELECT file_id, row_no, 2, start_time, serial_no, cursor_used
FROM {CURRENT_ROWS} JOIN second_cursors USING (file_id) ANTI JOIN first_run USING (file_id, row_no)
WHERE start_time >= cursor_used
"""

ROW_CURSOR_RESUME_SQL = f"""
SELECT file_id, row_no, serial_no, start_time, result_value,
    coalesce(row_no < row_cursor, false) AS in_overlap,
    max(row_no) OVER (PARTITION BY file_id) + 1 AS next_cursor
FROM {CURRENT_ROWS} LEFT JOIN job_cursors USING (file_id)
WHERE row_no > 4 AND row_no > coalesce(row_cursor, 0) - 5
"""

MEASUREMENT_UPSERT_SQL = f"""
SELECT file_id, row_no, b.saved_at, b.operation_name, b.serial_no, b.start_time, b.result_value,
    b.verdict, CASE
        WHEN a.saved_at IS NULL THEN 'inserted'
        WHEN a.operation_name <> b.operation_name
            OR {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in TEXT_FIELDS)}
        THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM {CURRENT_ROWS} b LEFT JOIN {WEEK_OLD_ROWS} a USING (file_id, row_no)
"""


def _csv_lines_sql(rows: str) -> str:
    return f"""(
    SELECT operation_name, CAST(start_time AS DATE) AS batch_day, file_id, row_no, concat_ws(
        ',', {_escape_csv_field("serial_no")}, {_escape_csv_field("part_number")},
        strftime(start_time, '%Y-%m-%d %H:%M:%S'), {_escape_csv_field("operation_name")},
        {_escape_csv_field("operator_code")}, {trimmed("result_text")}, {_escape_csv_field("verdict")}
    ) || chr(13) || chr(10) AS line
    FROM {rows} JOIN lots USING (serial_no)
    WHERE start_time IS NOT NULL AND result_value IS NOT NULL AND {REAL_PART})"""


def _csv_body_sql(line: str) -> str:
    header = (
        "Serial_Number,Part_Number,Start_Date_Time,Operation,Operator,Result,Judgement"
    )
    lines = f"string_agg({line}, '' ORDER BY file_id, row_no)"
    return f"chr(65279) || '{header}' || chr(13) || chr(10) || {lines}"


DAILY_CSV_CHECKSUMS_SQL = f"""
WITH files AS (
    SELECT operation_name, batch_day, count(*) AS record_count, {_csv_body_sql("line")} AS body
    FROM {_csv_lines_sql(CURRENT_ROWS)} GROUP BY operation_name, batch_day
)
SELECT * EXCLUDE (body), strlen(body) AS byte_count, sha256(body) AS sha256 FROM files
"""

INTACT_BATCHES_SQL = f"""
SELECT * EXCLUDE (sha256), byte_count AS found_bytes, sha256 AS found_sha256,
    'intact' AS csv_state, 'intact' AS manifest_state, false AS restored
FROM ({DAILY_CSV_CHECKSUMS_SQL})
"""

BATCH_CHANGES_SQL = f"""
WITH files AS (
    SELECT operation_name, batch_day,
        count(*) FILTER (a.line IS NULL) AS added_count,
        count(*) FILTER (a.line <> b.line) AS corrected_count,
        count(*) FILTER (b.line IS NULL) AS withdrawn_count, count(b.line) AS record_count,
        {_csv_body_sql("a.line")} AS earlier, {_csv_body_sql("b.line")} AS body
    FROM {_csv_lines_sql(WEEK_OLD_ROWS)} a
    FULL JOIN {_csv_lines_sql(CURRENT_ROWS)} b USING (operation_name, batch_day, file_id, row_no)
    GROUP BY operation_name, batch_day
)
SELECT operation_name, batch_day, CASE
        WHEN earlier IS NULL THEN 'created' WHEN body IS NULL THEN 'emptied'
        WHEN body = earlier THEN 'untouched' WHEN starts_with(body, earlier) THEN 'appended'
        ELSE 'rewritten' END AS upkeep_action,
    added_count, corrected_count, withdrawn_count, record_count, sha256(body) AS sha256
FROM files
"""

LOT_HISTORY_SQL = f"""
SELECT serial_no, CAST(row_number() OVER route AS INTEGER) AS visit_no, part_number,
    operation_name, start_time, count(*) AS row_count,
    count(*) FILTER (verdict IS DISTINCT FROM '合格') AS failed_count,
    avg(result_value) AS mean_result,
    date_diff('second', lag(start_time) OVER route, start_time) AS wait_seconds,
    row_number() OVER (PARTITION BY serial_no, operation_name ORDER BY start_time) > 1 AS is_repeat
FROM {CURRENT_ROWS} JOIN lots USING (serial_no) WHERE start_time IS NOT NULL
GROUP BY serial_no, part_number, operation_name, start_time
WINDOW route AS (PARTITION BY serial_no ORDER BY start_time, operation_name)
"""

DAILY_YIELD_SQL = f"""
SELECT operation_name, part AS part_number, start_day, count(*) AS row_count,
    count(*) FILTER (passed) AS passed_count, count(*) FILTER (passed) / count(*) AS pass_rate,
    count(DISTINCT serial_no) AS serial_count,
    count(DISTINCT serial_no) FILTER (NOT passed) AS failed_serials
FROM (
    SELECT operation_name, serial_no, if({blank("part_number")}, 'UNKNOWPN', part_number) AS part,
        CAST(start_time AS DATE) AS start_day, verdict IS NOT DISTINCT FROM '合格' AS passed
    FROM {CURRENT_ROWS} LEFT JOIN lots USING (serial_no) WHERE start_time >= {days_back(30)}
)
WHERE part <> 'LDアレイ_' GROUP BY operation_name, part, start_day
"""

CONTROL_CHART_SIGNALS_SQL = f"""
WITH results AS (SELECT * FROM {CURRENT_ROWS} WHERE result_value IS NOT NULL),
limits AS (
    SELECT operation_name, avg(result_value) AS centre_line, stddev_samp(result_value) AS sigma
    FROM results WHERE start_time < {days_back(14)} GROUP BY operation_name HAVING count(*) > 1
), chart AS (
    SELECT *, sign(result_value - centre_line) AS side,
        row_number() OVER (PARTITION BY operation_name ORDER BY start_time, file_id, row_no) AS n
    FROM results JOIN limits USING (operation_name) WHERE start_time >= {days_back(14)}
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY operation_name, side ORDER BY n) AS run FROM chart
)
SELECT file_id, row_no, operation_name, start_time, result_value, centre_line, sigma,
    abs(result_value - centre_line) > 3 * sigma AS beyond_limits,
    abs(side) * row_number() OVER (PARTITION BY operation_name, side, run ORDER BY n) AS run_length
FROM runs QUALIFY beyond_limits OR run_length >= 9
"""

MEASUREMENT_DRIFT_FIT_SQL = f"""
SELECT file_id, operation_name, count(*) AS row_count, regr_slope(result_value, x) AS slope_per_day,
    regr_intercept(result_value, x) AS value_at_as_of
FROM (SELECT *, date_diff('second', {AS_OF}, start_time) / 86400 AS x FROM {CURRENT_ROWS})
WHERE x <= 0 AND result_value IS NOT NULL
GROUP BY file_id, operation_name HAVING count(DISTINCT start_time) > 1
"""

CURSOR_AUDIT_SQL = f"""
WITH sheets AS (
    SELECT file_id, row_cursor, time_cursor AS stored, {time("time_cursor")} AS moment,
        max(row_no) AS last_row, list(row_no) AS row_numbers,
        count(*) FILTER (row_no >= row_cursor AND start_time < {time("time_cursor")}) AS hidden_rows
    FROM {CURRENT_ROWS} LEFT JOIN job_cursors USING (file_id) GROUP BY file_id, row_cursor, time_cursor
)
SELECT file_id, row_cursor, moment AS time_cursor, last_row,
    len([n FOR n IN row_numbers IF n >= coalesce(row_cursor, n)]) AS unread_rows, hidden_rows,
    CASE WHEN {blank("stored")} THEN 'missing' WHEN moment IS NULL THEN 'unreadable'
        WHEN moment > {AS_OF} THEN 'ahead' ELSE 'ok' END AS time_state,
    CASE WHEN row_cursor IS NULL THEN 'missing'
        WHEN row_cursor > last_row + 1 THEN 'ahead' ELSE 'ok' END AS row_state
FROM sheets
"""

STALE_LOG_SHEETS_SQL = """
SELECT *, CAST(date_diff('day', last_saved_at, operation_saved_at) AS INTEGER) AS days_behind
FROM (
    SELECT operation_name, file_id, max(saved_at) AS last_saved_at,
        max(max(saved_at)) OVER (PARTITION BY operation_name) AS operation_saved_at
    FROM measurement_rows GROUP BY operation_name, file_id
) WHERE days_behind >= 7
"""
