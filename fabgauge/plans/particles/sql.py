"""DuckDB SQL reference queries that reproduce the results of the particle jobs."""

import string

from fabgauge.plans.sql import (
    WHITESPACE_CHARS,
    ascii_upper,
    blank,
    number,
    time,
    trimmed,
)

CHANNELS = range(1, 7)
ALPHANUMERIC = string.digits + string.ascii_letters
FULLWIDTH_ALPHANUMERIC = "".join(
    chr(ord(character) + 0xFEE0) for character in ALPHANUMERIC
)


def _clean_name_sql(column: str, allowed_chars: str) -> str:
    half_width = f"translate({column}, '{FULLWIDTH_ALPHANUMERIC}', '{ALPHANUMERIC}')"
    return f"regexp_replace({half_width}, '[^{allowed_chars}]', '', 'g')"


CLEAN_POINT_NAME = _clean_name_sql("pt_name", "A-Za-z0-9")
COMPLETE = " AND ".join(f"ch{n}_count IS NOT NULL" for n in CHANNELS)
COUNTER_FILE_FILTER = "folder LIKE 'particle/%' AND file_name GLOB '*.xls'"

READINGS = f"""(
    SELECT * REPLACE ({", ".join(f"{number(f'ch{n}_count')} AS ch{n}_count" for n in CHANNELS)}),
        {time("res_time")} AS start_time, time_bucket(INTERVAL 2 HOUR, start_time) AS bucket_start
    FROM particle_readings WHERE pt_name IS NOT NULL AND start_time IS NOT NULL
)"""

LISTED_READINGS = f"""(
    SELECT *, mtime > start_time + INTERVAL 48 HOUR AS is_late
    FROM {READINGS} JOIN share_files USING (file_id) WHERE ch1_count IS NOT NULL
)"""


def _downsample_sql(file_ids_query: str, order_by: str, serial_expr: str) -> str:
    return f"""
    SELECT file_id, row_no, {serial_expr} AS serial_no, 'DUMMY' AS part_number, start_time, rec_no, t_no,
        sen_id, {_clean_name_sql("sen_name", "A-Za-z")} AS sen_name, pt_no, {CLEAN_POINT_NAME} AS pt_name, grp_no,
        {_clean_name_sql("grp_name", "A-Za-z")} AS grp_name,
        {", ".join(f"ch{n}_alarm, ch{n}_count" for n in CHANNELS)}
    FROM (
        SELECT * FROM {READINGS} WHERE file_id IN ({file_ids_query})
        QUALIFY row_number() OVER (
            PARTITION BY pt_name, bucket_start ORDER BY {order_by}, file_id, row_no
        ) = 1
    ) WHERE {COMPLETE}
    """


LATEST_FILES = f"""
    SELECT file_id FROM (
        SELECT file_id, try_strptime(regexp_extract(file_name, '^[0-9]{{8}}'), '%Y%m%d') AS dated
        FROM share_files WHERE {COUNTER_FILE_FILTER}
    ) WHERE dated IS NOT NULL QUALIFY dense_rank() OVER (ORDER BY dated DESC) <= 2
"""

PARTICLE_PEAKS_SQL = _downsample_sql(
    LATEST_FILES,
    "ch1_count DESC NULLS LAST, start_time",
    "strftime(start_time, 'PM%y%m%d')",
)

PARTICLE_BACKFILL_SQL = _downsample_sql(
    f"SELECT file_id FROM share_files WHERE {COUNTER_FILE_FILTER}",
    "start_time",
    "'PM250331'",
)

PARTICLE_TODAY_READINGS_SQL = f"""
SELECT file_id, row_no, 'PM250331' AS serial_no, 'DUMMY' AS part_number,
    strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_text, 'PARTICLE_MONITOR' AS operation_name,
    '350' AS site, {CLEAN_POINT_NAME} AS pt_name, {", ".join(f"ch{n}_count" for n in CHANNELS)}
FROM {READINGS} WHERE CAST(start_time AS DATE) = DATE '2025-03-31' AND {COMPLETE}
"""

PARTICLE_LATE_MERGE_SQL = f"""
SELECT pt_name, bucket_start, start_time AS peak_time, ch1_count AS peak_count, file_id, row_no,
    CASE WHEN bool_and(is_late) OVER bucket THEN 'inserted' WHEN is_late THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM {LISTED_READINGS} WINDOW bucket AS (PARTITION BY pt_name, bucket_start)
QUALIFY row_number() OVER (bucket ORDER BY ch1_count DESC, start_time, file_id, row_no) = 1
"""

TIME_PARSE_PROFILE_SQL = f"""
WITH texts AS (
    SELECT file_id, res_time, {time("res_time")} AS parsed, {blank("res_time")} AS is_blank,
        count(*) OVER (PARTITION BY file_id, res_time) AS uses
    FROM particle_readings
)
SELECT file_id, count(parsed) AS parsed_count, count(*) FILTER (is_blank) AS blank_count,
    count(*) FILTER (parsed IS NULL AND NOT is_blank) AS unparsed_count,
    min(parsed) AS first_time, max(parsed) AS last_time,
    first(res_time ORDER BY uses DESC, res_time) FILTER (parsed IS NULL AND NOT is_blank)
        AS top_unparsed
FROM texts GROUP BY file_id
"""

POINT_NAME_COLLISIONS_SQL = f"""
SELECT {CLEAN_POINT_NAME} AS clean_name, list(pt_name ORDER BY pt_name) AS spellings,
    CAST(sum(uses) AS BIGINT) AS reading_count,
    first(pt_name ORDER BY uses DESC, pt_name) AS main_spelling
FROM (SELECT pt_name, count(*) AS uses FROM particle_readings GROUP BY pt_name)
GROUP BY clean_name HAVING count(pt_name) > 1
"""

POINT_SAMPLE_PREVIEW_SQL = f"""
SELECT bucket_start, CAST(row_number() OVER (ORDER BY bucket_start) AS INTEGER) AS sample_no,
    start_time AS reading_time, pt_name, ch1_count, file_id, row_no
FROM (
    SELECT * FROM {READINGS} WHERE regexp_matches(pt_name, '[Aa]12')
    QUALIFY row_number() OVER (PARTITION BY bucket_start ORDER BY start_time, file_id, row_no) = 1
)
"""

PARTICLE_ALARM_EPISODES_SQL = f"""
WITH moments AS (
    SELECT pt_name, start_time, max(ch1_count) AS peak, coalesce(bool_or(
        {" OR ".join(f"{number(f'ch{n}_alarm')} > 0" for n in CHANNELS)}
    ), false) AS alarm
    FROM {READINGS} GROUP BY pt_name, start_time
), linked AS (
    SELECT *, lag(alarm) OVER point
        AND start_time <= lag(start_time) OVER point + INTERVAL 30 MINUTE
        AS continues
    FROM moments WINDOW point AS (PARTITION BY pt_name ORDER BY start_time)
)
SELECT pt_name, min(start_time) AS first_time, max(start_time) AS last_time,
    count(*) AS moment_count, max(peak) AS peak_count
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY pt_name ORDER BY start_time) AS episode
    FROM linked WHERE alarm
) GROUP BY pt_name, episode
"""

PARTICLE_COVERAGE_GAPS_SQL = f"""
SELECT *, date_diff('hour', gap_start, gap_end) // 2 AS missing_buckets FROM (
    SELECT clean_name, bucket_start + INTERVAL 2 HOUR AS gap_start,
        lead(bucket_start) OVER (PARTITION BY clean_name ORDER BY bucket_start) AS gap_end
    FROM (
        SELECT DISTINCT upper({CLEAN_POINT_NAME}) AS clean_name, bucket_start FROM {READINGS} WHERE {COMPLETE}
    )
) WHERE clean_name <> '' AND gap_start < gap_end
"""

HEADERS = [
    *"NO TNO RESTIME SENID SENNAME PTNO PTNAME GRPNO GRPNAME".split(),
    *(f"CH{n}{name}" for n in CHANNELS for name in ("ALARMNO", "KEISOKUDATA")),
]

EXPORT_SHEETS = f"""
WITH sheets AS (
    SELECT file_id, sheet_name, min(sheet_idx) AS tab,
        {ascii_upper(f"regexp_replace(sheet_name, '[{WHITESPACE_CHARS}]', '', 'g')")} AS plain,
        CASE WHEN sheet_name = 'KeisokuDataTable' THEN 1 WHEN plain = 'KEISOKUDATATABLE' THEN 2
            WHEN contains(plain, 'KEISOKUDATATABLE') THEN 3 ELSE 4 END AS fit
    FROM sheet_cells JOIN share_files USING (file_id)
    WHERE starts_with(folder, 'counter_export/') AND file_name GLOB '*.xls'
    GROUP BY file_id, sheet_name
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY fit, tab, sheet_name) = 1
), cells AS (
    SELECT *, {ascii_upper(trimmed("cell_text"))} AS header
    FROM sheet_cells JOIN sheets USING (file_id, sheet_name)
), filled AS (
    SELECT file_id, row_no, count(*) FILTER (list_contains({HEADERS}, header)) AS hits
    FROM cells GROUP BY file_id, row_no
), headers AS (
    SELECT file_id, min(row_no) FILTER (hits >= 12 AND row_no <= 30) AS found,
        coalesce(found, 1) AS header_row
    FROM filled GROUP BY file_id
)
"""

PARTICLE_HEADER_DETECTION_SQL = f"""{EXPORT_SHEETS}
SELECT file_id, sheet_name, ['exact', 'normalized', 'contains', 'first'][fit] AS sheet_match,
    header_row, found IS NOT NULL AS detected,
    CAST(sum(if(row_no = header_row, hits, 0)) AS INTEGER) AS header_hits,
    count(*) FILTER (row_no > header_row) AS data_rows
FROM sheets JOIN headers USING (file_id) JOIN filled USING (file_id) GROUP BY ALL
"""


def _cell_by_header_sql(header: str) -> str:
    return f"max(cell_text) FILTER (title = '{header}')"


PARTICLE_SHEET_IMPORT_SQL = f"""{EXPORT_SHEETS}, titles AS (
    SELECT file_id, header AS title, min(col_no) AS col_no
    FROM cells JOIN headers USING (file_id) WHERE row_no = header_row GROUP BY file_id, header
)
SELECT file_id, row_no, {time(_cell_by_header_sql("RESTIME"))} AS res_time, {_cell_by_header_sql("PTNAME")} AS pt_name,
    {_cell_by_header_sql("SENNAME")} AS sen_name,
    {", ".join(f"{number(_cell_by_header_sql(f'CH{n}KEISOKUDATA'))} AS ch{n}_count" for n in CHANNELS)}
FROM cells JOIN headers USING (file_id) LEFT JOIN titles USING (file_id, col_no)
WHERE row_no > header_row AND col_no <= 21 GROUP BY file_id, row_no
"""
