"""DuckDB SQL reference queries for the results of the workbook jobs."""

from collections.abc import Sequence

from fabgauge.plans.logs.sql import CURRENT_ROWS
from fabgauge.plans.sql import (
    AS_OF,
    COMPLETE_LOT_FILTER,
    REAL_PART,
    WHITESPACE_CHARS,
    ascii_upper,
    day_number,
    days_back,
    number,
    time,
    trimmed,
)

NO_DOLLAR_FILTER = "NOT contains(file_name, '$')"
NO_LOCK_FILE_FILTER = "NOT starts_with(file_name, '~$')"


def _rows(file_filter: str, sheet: str, first_row: int) -> str:
    """Build a subquery with one row per sheet row and a map `c` of column number to cell text."""
    return f"""(
        SELECT file_id, file_name, row_no, map(list(col_no), list(cell_text)) AS c
        FROM sheet_cells JOIN share_files USING (file_id)
        WHERE {file_filter} AND sheet_name = '{sheet}' AND row_no >= {first_row}
        GROUP BY file_id, file_name, row_no
    )"""


def _numeric_columns_sql(start_index: int, names: Sequence[str]) -> str:
    return ", ".join(
        f"{number(f'c[{n}]')} AS {name}" for n, name in enumerate(names, start_index)
    )


def _all_not_null_sql(names: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in names)


BAR_ROWS = _rows(f"file_name GLOB '*bar_thk*.xlsx' AND {NO_DOLLAR_FILTER}", "EML", 101)
BAR_MEASURES = "tr_thk tl_thk bl_thk ce_thk br_thk avg_thk".split()

BAR_THICKNESS_SQL = f"""
SELECT * FROM (
    SELECT file_id, row_no, serial_no, part_number, lot9, {time("c[2]")} AS start_time,
        c[3] AS operator_code, c[6] AS address_1, c[7] AS address_2, c[8] AS address_3,
        c[9] AS address_4, c[10] AS address_5, {_numeric_columns_sql(11, BAR_MEASURES)},
        row_no - 1 AS sort_number, {day_number("start_time")} AS starttime_sorted
    FROM {BAR_ROWS} LEFT JOIN job_cursors USING (file_id) JOIN lots ON serial_no = c[5]
    WHERE start_time >= coalesce({time("time_cursor")}, {days_back(30)})
) WHERE {_all_not_null_sql(["part_number", *BAR_MEASURES])}
"""

BAR_AVERAGE_CHECK_SQL = f"""
SELECT file_id, row_no, serial_no, avg_thk AS sheet_average,
    (tr_thk + tl_thk + bl_thk + ce_thk + br_thk) / 5 AS computed_average
FROM (SELECT file_id, row_no, c[5] AS serial_no, {_numeric_columns_sql(11, BAR_MEASURES)} FROM {BAR_ROWS})
WHERE abs(sheet_average - computed_average) > 0.025
"""

MEASUREMENT_ITEMS_SQL = f"""
SELECT file_id, row_no, item_no, if(item_no <= 11, 'THK_DEP', 'SORTED_DATA') AS step_name,
    if(item_no <= 5, 'Banchi_ID' || item_no, ['TR_THK', 'TL_THK', 'BL_THK', 'CE_THK', 'BR_THK',
        'Banchi_THK_AVG', 'STARTTIME_SORTED', 'SORTNUMBER', 'LotNumber_5'][item_no - 5]
    ) AS item_name,
    if(item_no BETWEEN 6 AND 13, 'Numeric', 'String') AS data_type,
    if(item_no BETWEEN 6 AND 10, 'um', '') AS units,
    CASE WHEN item_no <= 5 THEN c[item_no + 5] WHEN item_no = 14 THEN c[5] END AS text_value,
    CASE WHEN item_no BETWEEN 6 AND 11 THEN {number("c[item_no + 5]")}
        WHEN item_no = 12 THEN {day_number("start_time")}
        WHEN item_no = 13 THEN row_no - 1 END AS num_value
FROM (
    SELECT *, {time("c[2]")} AS start_time, CAST(unnest(range(1, 15)) AS INTEGER) AS item_no
    FROM {BAR_ROWS}
) WHERE start_time IS NOT NULL
"""

STEP_MEASURES = "aa_ea aa_ld ah_ea ah_ld dh_ea dh_ld".split()

STEP_HEIGHT_SQL = f"""
WITH block AS (
    SELECT file_id, row_no, col_no, cell_text FROM sheet_cells JOIN share_files USING (file_id)
    WHERE file_name GLOB '*wg_step*.xlsx' AND {NO_DOLLAR_FILTER} AND sheet_name = '段差推移図'
    QUALIFY row_no >= 2
        AND col_no BETWEEN 3 AND max(col_no) FILTER (row_no = 2) OVER (PARTITION BY file_id)
), records AS (
    SELECT file_id, col_no, map(list(place), list(cell_text)) AS c FROM (
        SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY row_no) - 1 AS place FROM block
    ) GROUP BY file_id, col_no
), typed AS (
    SELECT file_id, col_no, {time("string_split(c[0], chr(10))[1]")} AS start_time,
        string_split(c[0], chr(10))[2] AS serial_no, {_numeric_columns_sql(10, STEP_MEASURES)},
        c[16] AS verdict, {_numeric_columns_sql(17, ["v_ea", "v_ld"])}
    FROM records
)
SELECT file_id, col_no, unnest(['EA_WG_Step_Height', 'LD_WG_Step Height']) AS operation_name,
    serial_no, part_number, lot9, start_time, unnest([aa_ea, aa_ld]) AS aa,
    unnest([ah_ea, ah_ld]) AS ah, unnest([dh_ea, dh_ld]) AS dh, unnest([v_ea, v_ld]) AS v_max,
    if(verdict = '合格', 'Passed', 'Fail') AS outcome, {day_number("start_time")} AS starttime_sorted
FROM typed JOIN lots USING (serial_no)
WHERE start_time >= {days_back(31)}
    AND {_all_not_null_sql(["part_number", "v_ea", "v_ld", *STEP_MEASURES])}
"""

AFM_MEASURES = (
    "ah_l1 ah_l2 ah_r1 ah_r2 da_l1 da_l2 da_r1 da_r2 dh_l1 dh_l2 dh_r1 dh_r2".split()
)

AFM_STEP_HEIGHT_SQL = f"""
SELECT * EXCLUDE (cutoff) FROM (
    SELECT file_id, row_no, serial_no, part_number, lot9, {time("c[5]")} AS start_time,
        {time("c[4]")} AS scan_time, c[3] AS operator_code, c[8] AS equipment,
        {_numeric_columns_sql(10, AFM_MEASURES)}, row_no - 1 AS sort_number,
        {day_number("start_time")} AS starttime_sorted,
        coalesce({time("time_cursor")}, {days_back(10)}) AS cutoff
    FROM {_rows(f"file_name GLOB '*afm_shape*.xlsx' AND {NO_DOLLAR_FILTER}", "形状測定", 101)}
    LEFT JOIN job_cursors USING (file_id) JOIN lots ON serial_no = c[2] AND {COMPLETE_LOT_FILTER}
) WHERE start_time >= cutoff AND scan_time >= cutoff AND {_all_not_null_sql(AFM_MEASURES)}
"""

RECENT_PROBE_FILES_FILTER = f"""
    file_name GLOB '*.xlsx' AND starts_with(folder, 'probe/') AND NOT starts_with(file_name, '$')
    AND NOT regexp_matches(folder, '/[0-9]') AND mtime > {days_back(11)}
"""

IV_PROBE_SQL = f"""
WITH probe_columns AS (
    SELECT file_id, max(cell_text) FILTER (row_no = 11) AS label,
        max(cell_text) FILTER (row_no = 214) AS reading,
        row_number() OVER (PARTITION BY file_id ORDER BY col_no) - 1 AS place
    FROM sheet_cells WHERE sheet_name = 'macro' AND col_no BETWEEN 3 AND 139 AND row_no IN (11, 214)
    GROUP BY file_id, col_no
), groups AS (
    SELECT file_id, place // 4 AS device, list(label ORDER BY place)[1] AS label,
        list({number("reading")} ORDER BY place) AS v
    FROM probe_columns GROUP BY file_id, device HAVING count(*) = 4
), devices AS (
    SELECT file_id, device, regexp_full_match(label, '[^_]*_[^_]*') AS addressed,
        if(addressed, split_part(label, '_', 1), label) AS serial_no,
        if(addressed, regexp_extract(label, '_([^-]*)', 1), '') AS address_code,
        v[1] AS voltage, greatest(v[2], v[4]) AS current_ua
    FROM groups WHERE NOT addressed OR regexp_matches(label, '_[^-]*-[^-]*$')
), tools AS (
    SELECT file_id, split_part(cell_text, '-', 1) AS tool FROM sheet_cells
    WHERE sheet_name = 'macro' AND row_no = 4 AND col_no = 5 AND cell_kind = 'text'
)
SELECT file_id, serial_no, address_code, part_number, lot9, mtime AS start_time, voltage,
    current_ua, coalesce(tool, 'No_Tool_data') AS tool_id
FROM devices JOIN share_files USING (file_id) JOIN lots USING (serial_no)
LEFT JOIN tools USING (file_id)
WHERE {RECENT_PROBE_FILES_FILTER} AND {COMPLETE_LOT_FILTER} AND voltage IS NOT NULL AND current_ua IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY file_id, serial_no, address_code ORDER BY current_ua DESC, device
) = 1
"""

IV_PROBE_BY_SERIAL_SQL = f"""
SELECT file_id, serial_no, part_number, lot9, start_time, tool_id,
    {day_number("start_time")} AS starttime_sorted, CAST(count(*) AS INTEGER) AS address_count,
    list(struct_pack(address_code, voltage, current_ua) ORDER BY address_code) AS readings
FROM ({IV_PROBE_SQL}) GROUP BY ALL
"""

WAFER_ADDRESS_MAP_SQL = f"""
SELECT part_number, address_code, count(*) AS wafer_count,
    count(*) FILTER (probings > 1) AS retested_count, median(leakage) AS median_current,
    max(leakage) AS max_current, first(serial_no ORDER BY leakage DESC, serial_no) AS worst_serial
FROM (
    SELECT *, abs(current_ua) AS leakage, count(*) OVER spot AS probings
    FROM ({IV_PROBE_SQL}) WHERE address_code <> ''
    WINDOW spot AS (PARTITION BY serial_no, address_code)
    QUALIFY row_number() OVER (spot ORDER BY start_time DESC, file_id DESC) = 1
) GROUP BY part_number, address_code
"""

COATING_SERIALS_SUBQUERY = f"""(
    SELECT *, regexp_extract(piece, '[^{WHITESPACE_CHARS}]+') AS serial_no FROM (
        SELECT *, {time("c[3]")} AS start_time, unnest(string_split(c[18], '/')) AS piece,
            CAST(generate_subscripts(string_split(c[18], '/'), 1) AS INTEGER) AS piece_no
        FROM {_rows(f"file_name GLOB 'coater*.xlsm' AND {NO_DOLLAR_FILTER}", "作業記録", 1001)}
    ) WHERE serial_no <> ''
)"""

COATING_PRODUCTS_SUBQUERY = f"""(
    SELECT *, outcome AS part_number, '#' || file_name[7] AS tool_id,
        if(file_name[7] = '1', c[33], c[38]) AS reflectivity_text
    FROM {COATING_SERIALS_SUBQUERY} JOIN match_rules ON rule_set = 'material' AND contains(c[17], match_text)
    WHERE file_name GLOB 'coater[12]_*' AND start_time >= {days_back(30)}
    QUALIFY rule_id = min(rule_id) OVER (PARTITION BY file_id, row_no)
        AND chip_part IS NOT NULL AND cob_part IS NOT NULL
)"""

COATING_REFLECTIVITY_SQL = f"""
SELECT file_id, row_no, piece_no, start_time, {time("c[7]")} AS end_time, c[4] AS operator_code,
    c[9] AS second_operator, serial_no, translate(c[17], chr(10) || chr(13), '') AS material,
    c[13] AS coating_type, {number("reflectivity_text")} AS reflectivity, row_no - 1 AS sort_number,
    part_number, chip_part, cob_part, tool_id
FROM {COATING_PRODUCTS_SUBQUERY} WHERE {_all_not_null_sql(["c[4]", "c[7]", "c[9]", "c[13]", "reflectivity_text"])}
"""

COATING_DOCUMENTS_SQL = f"""
SELECT file_id, row_no, piece_no, serial_no, part_number, chip_part, cob_part, start_time,
    c[4] AS operator_code, c[13] AS item_name, {number("reflectivity_text")} AS reflectivity,
    tool_id, {day_number("start_time")} AS starttime_sorted
FROM {COATING_PRODUCTS_SUBQUERY} WHERE reflectivity IS NOT NULL AND left(serial_no, 3) IN ('150', '115')
"""

MATERIAL_RULE_COVERAGE_SQL = """
WITH materials AS (
    SELECT file_id, row_no, cell_text FROM sheet_cells JOIN share_files USING (file_id)
    WHERE file_name GLOB 'coater*.xlsm' AND sheet_name = '作業記録' AND row_no > 1000 AND col_no = 17
), rules AS (SELECT rule_id, match_text FROM match_rules WHERE rule_set = 'material'),
hits AS (
    SELECT rule_id, rule_id = min(rule_id) OVER (PARTITION BY file_id, row_no) AS wins
    FROM materials JOIN rules ON contains(cell_text, match_text)
)
SELECT rule_id, match_text, count(wins) AS match_count, count(*) FILTER (wins) AS win_count,
    count(*) FILTER (NOT wins) AS hidden_count,
    (SELECT count(*) FROM materials) - (SELECT count(*) FROM hits WHERE wins) AS unmatched_total
FROM rules LEFT JOIN hits USING (rule_id) GROUP BY rule_id, match_text
"""

COATING_LOT_GROUPS_SQL = f"""
WITH RECURSIVE named AS (SELECT DISTINCT file_id, row_no, serial_no FROM {COATING_SERIALS_SUBQUERY}),
links AS (
    SELECT DISTINCT a.serial_no, b.serial_no AS other
    FROM named a JOIN named b USING (file_id, row_no)
), reached(serial_no, origin) AS (
    SELECT serial_no, min(other) FROM links GROUP BY serial_no HAVING min(other) = serial_no
    UNION
    SELECT other, origin FROM reached JOIN links USING (serial_no) WHERE other > origin
)
SELECT serial_no, group_serial, count(*) OVER (PARTITION BY group_serial) AS group_size, run_count
FROM (SELECT serial_no, min(origin) AS group_serial FROM reached GROUP BY serial_no)
JOIN (SELECT serial_no, count(*) AS run_count FROM named GROUP BY serial_no) USING (serial_no)
"""

COATING_RUN_TRACE_SQL = f"""
SELECT m.file_id, m.row_no, m.serial_no, m.start_time, r.file_id AS coating_file_id,
    r.row_no AS coating_row_no, r.start_time AS coating_time, r.coating_type
FROM {CURRENT_ROWS} m
LEFT JOIN (
    SELECT file_id, row_no, start_time, c[13] AS coating_type, right(serial_no, 5) AS lot
    FROM {COATING_SERIALS_SUBQUERY}
) r ON r.lot = m.serial_no AND r.start_time <= m.start_time
WHERE m.serial_no IS NOT NULL AND m.start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY m.file_id, m.row_no ORDER BY r.start_time DESC, r.file_id DESC, r.row_no DESC
) = 1
"""

PHOTOLUMINESCENCE_SQL = rf"""
SELECT * REPLACE ({trimmed("split_part(serial_no, '(', 1)")} AS serial_no) FROM (
    SELECT file_id, row_no, unnest(['A', 'B', 'C']) AS slot, start_time, c[11] AS operator_code,
        c[2] AS batch_code, 'X' || code AS part_number, mqw, strain,
        unnest([c[17], c[18], c[19]]) AS serial_no, unnest([ra, rb, rc]) AS assign_rate,
        '#' || file_name[8] AS tool_id
    FROM (
        SELECT *, {time("c[1]")} AS start_time, regexp_extract(c[3], 'QJ[^\n]{{6}}') AS code,
            {_numeric_columns_sql(15, ["mqw", "strain"])}, {_numeric_columns_sql(20, ["ra", "rb", "rc"])}
        FROM {_rows("file_name GLOB 'furnace[89]_*.xlsx'", "Sheet1", 7)}
    )
    WHERE code <> '' AND {_all_not_null_sql(["mqw", "strain", "ra", "rb", "rc"])}
        AND CAST(start_time AS DATE) >= DATE '2025-03-31' - if(file_name[8] = '8', 60, 10)
) WHERE {trimmed("split_part(serial_no, '(', 1)")} <> ''
"""

FILM_SHEET_PATTERN = rf"'^(BHメサ|電流狭窄用)([{WHITESPACE_CHARS}]*\(([0-9]+)\))?$'"

CVD_THICKNESS_SQL = f"""
WITH sheets AS (
    SELECT file_id, sheet_name, min(sheet_idx) AS tab, max(row_no) AS last_row,
        regexp_extract({trimmed("sheet_name")}, {FILM_SHEET_PATTERN}, 1) AS base,
        CAST('0' || regexp_extract({trimmed("sheet_name")}, {FILM_SHEET_PATTERN}, 3) AS HUGEINT) AS version
    FROM sheet_cells JOIN share_files USING (file_id)
    WHERE file_name GLOB 'worklog-*.xlsx' GROUP BY file_id, sheet_name
), newest AS (
    SELECT *, base = 'BHメサ' AS mesa FROM sheets WHERE base <> ''
    QUALIFY row_number() OVER (
        PARTITION BY file_id, base ORDER BY version DESC, tab DESC, sheet_name DESC
    ) = 1
), records AS (
    SELECT file_id, sheet_name, mesa, col_no, map(list(row_no), list(cell_text)) AS c
    FROM sheet_cells JOIN newest USING (file_id, sheet_name)
    WHERE col_no >= 7 AND last_row >= if(mesa, 25, 26) GROUP BY ALL
)
SELECT file_id, if(mesa, 'CVD_MESA', 'CVD_DEP') AS operation_name, col_no, sheet_name,
    {time("c[20]")} AS start_time, if(c[21] LIKE 'QJ-70410%', 'X', '') || c[21] AS part_number,
    c[22] AS serial_no, c[23] AS address_code, {number("c[24]")} AS thickness,
    if(mesa, NULL, {number("c[25]")}) AS refractive_index, if(mesa, c[25], c[26]) AS operator_code
FROM records
WHERE start_time >= {days_back(30)} AND thickness IS NOT NULL
    AND (mesa OR refractive_index IS NOT NULL)
"""

SPEC_FILES_SUBQUERY = f"""(
    SELECT * FROM job_specs JOIN share_files
    ON file_name LIKE replace(regexp_replace(file_glob, '([%_^])', '^\\1', 'g'), '*', '%')
        ESCAPE '^'
    WHERE {NO_LOCK_FILE_FILTER}
)"""

SPEC_FIELDS_SUBQUERY = f"""(
    SELECT f.*, cell_kind, cell_text FROM (
        SELECT *, unnest(field_list) AS field,
            CAST(generate_subscripts(field_list, 1) AS INTEGER) AS field_no
        FROM {SPEC_FILES_SUBQUERY}
        JOIN (SELECT DISTINCT file_id, sheet_name, row_no FROM sheet_cells)
        USING (file_id, sheet_name) WHERE row_no >= first_row
    ) f LEFT JOIN sheet_cells s ON s.file_id = f.file_id AND s.col_no = field.col_no
        AND s.sheet_name = if(field.side_row IS NULL, f.sheet_name, side_sheet)
        AND s.row_no = coalesce(field.side_row, f.row_no)
)"""


def _configured_measurements_sql(folder_prefix: str) -> str:
    return f"""
WITH newest AS (
    SELECT *, coalesce((
        SELECT arg_min(outcome, rule_id) FROM match_rules
        WHERE rule_set = 'tool'
            AND contains({ascii_upper("file_name")}, {ascii_upper("match_text")})
    ), 'UNKNOWN') AS tool_name
    FROM {SPEC_FILES_SUBQUERY} WHERE starts_with(folder, '{folder_prefix}') QUALIFY row_number() OVER (
        PARTITION BY operation_name, folder ORDER BY mtime DESC, file_id DESC
    ) = 1
), records AS (
    SELECT operation_name, file_id, row_no, keep_days, tool_name,
        max({time("cell_text")}) FILTER (col_no = start_col) AS start_time,
        max(cell_text) FILTER (col_no = serial_col) AS serial_no
    FROM newest JOIN sheet_cells USING (file_id, sheet_name) WHERE row_no >= first_row GROUP BY ALL
), fields AS (
    SELECT operation_name, file_id, row_no, list(cell_text ORDER BY field_no) AS texts
    FROM {SPEC_FIELDS_SUBQUERY} GROUP BY ALL
)
SELECT operation_name, file_id, row_no, serial_no, part_number, lot9, start_time,
    {day_number("start_time")} + row_no / 1e6 AS starttime_sorted, tool_name,
    coalesce(texts, []) AS field_values
FROM records JOIN lots USING (serial_no) LEFT JOIN fields USING (operation_name, file_id, row_no)
WHERE start_time >= {days_back("keep_days")} AND {REAL_PART}
"""


CONFIGURED_MEASUREMENTS_SQL = _configured_measurements_sql("")

OPERATION_DELIVERIES_SQL = f"""
WITH records AS (
    SELECT operation_name AS op,
        CASE WHEN op = 'Resin_Thk' THEN 'THK_Measurement'
            WHEN op = 'Etch_Rate' AND tool_name = 'UNKNOWN' THEN 'RIE #1'
            ELSE tool_name END AS tool,
        list_position([field.field_name FOR field IN field_list], 'Shots') AS shots,
        concat_ws('_', serial_no, if(op = 'Grating_Duty', field_values[shots], NULL)) AS serial
    FROM ({_configured_measurements_sql("etch/")}) JOIN job_specs USING (operation_name)
)
SELECT op AS operation_name, tool AS tool_name, count(*) AS record_count,
    count(DISTINCT serial) AS serial_count, min(serial) AS first_serial,
    if(op = 'Mesa_Width', '360', '350') AS site,
    if(op = 'Mesa_Width', 'PILOT', 'FAB') AS product_family,
    if(op = 'Etch_Rate', 'ETCH', 'GENERAL') AS test_station,
    if(op = 'Resin_Thk', 'Done', 'Passed') AS manifest_result,
    if(op = 'Grating_Duty', 'Logged', 'Passed') AS step_status
FROM records GROUP BY op, tool
"""

GROWN_WAFERS_SQL = f"""
SELECT file_id, row_no, slot, serial_no, part_number, start_time, coalesce(c[2], '') AS batch_code,
    coalesce(c[3], '') AS recipe_name, folder AS recipe_folder,
    {_numeric_columns_sql(15, ["wavelength", "strain"])}
FROM (
    SELECT *, {time("c[1]")} AS start_time, unnest(['A', 'B', 'C']) AS slot,
        unnest([c[17], c[18], c[19]]) AS noted
    FROM {_rows("file_name GLOB 'furnace[89]_*.xlsx'", "Sheet1", 7)}
) JOIN share_files USING (file_id) JOIN lots ON serial_no = {trimmed("split_part(noted, '(', 1)")}
WHERE start_time IS NOT NULL AND part_number IS NOT NULL
"""

STRANDED_RECORDS_SQL = f"""
WITH workbooks AS (
    SELECT *, first(file_id) OVER (
        PARTITION BY operation_name, folder ORDER BY mtime DESC, file_id DESC
    ) AS newest_file_id
    FROM {SPEC_FILES_SUBQUERY}
), records AS (
    SELECT operation_name, newest_file_id, max(cell_text) FILTER (col_no = serial_col) AS serial_no,
        max({time("cell_text")}) FILTER (col_no = start_col) AS start_time, file_id, row_no,
        keep_days
    FROM workbooks JOIN sheet_cells USING (file_id, sheet_name) WHERE row_no >= first_row
    GROUP BY ALL
)
SELECT records.* EXCLUDE (keep_days) FROM records JOIN lots USING (serial_no)
WHERE start_time >= {days_back("keep_days")} AND {REAL_PART}
QUALIFY NOT bool_or(file_id = newest_file_id) OVER (
    PARTITION BY operation_name, newest_file_id, serial_no, start_time
)
"""

TYPED_FIELD_CAST_SQL = f"""
SELECT *, text_value IS NULL AND float_value IS NULL AND int_value IS NULL AND time_value IS NULL
    AND bool_value IS NULL AS failed
FROM (
    SELECT operation_name, file_id, row_no, field_no, field.field_name, field.dtype,
        if(field.dtype = 'str', cell_text, NULL) AS text_value,
        if(field.dtype = 'float', {number("cell_text")}, NULL) AS float_value,
        if(field.dtype = 'int', TRY_CAST(trunc({number("cell_text")}) AS BIGINT), NULL)
            AS int_value,
        if(field.dtype = 'datetime', {time("cell_text")}, NULL) AS time_value,
        CASE WHEN field.dtype IS DISTINCT FROM 'bool' THEN NULL
            WHEN cell_kind = 'bool' AND cell_text = 'FALSE' THEN false
            WHEN cell_kind = 'number' AND {number("cell_text")} = 0 THEN false
            ELSE true END AS bool_value
    FROM {SPEC_FIELDS_SUBQUERY} WHERE cell_text IS NOT NULL
)
"""

SHEET_SHAPE_CHECK_SQL = f"""
WITH needs AS (
    SELECT operation_name, max(field.col_no) FILTER (field.side_row IS NULL) AS field_col
    FROM (SELECT operation_name, unnest(field_list) AS field FROM job_specs) GROUP BY ALL
), extents AS (
    SELECT operation_name, file_id, side_sheet,
        greatest(start_col, serial_col, field_col) AS needed_col,
        coalesce(max(col_no) FILTER (s.sheet_name = f.sheet_name AND row_no >= first_row), 0)
            AS last_col,
        count(DISTINCT row_no) FILTER (s.sheet_name = f.sheet_name AND row_no >= first_row)
            AS record_count,
        count(*) FILTER (s.sheet_name = f.sheet_name) AS main_cells,
        count(*) FILTER (s.sheet_name = side_sheet) AS side_cells
    FROM {SPEC_FILES_SUBQUERY} f LEFT JOIN needs USING (operation_name)
    LEFT JOIN sheet_cells s USING (file_id)
    GROUP BY ALL
)
SELECT operation_name, file_id, needed_col, last_col, record_count, CASE
    WHEN main_cells = 0 THEN 'no_sheet' WHEN record_count = 0 THEN 'no_records'
    WHEN last_col < needed_col THEN 'too_narrow'
    WHEN side_sheet IS NOT NULL AND side_cells = 0 THEN 'no_side_sheet' ELSE 'ok' END AS shape_state
FROM extents
"""

FILE_CATALOG_SQL = f"""
SELECT file_id, folder || '/' || file_name AS file_path, mtime, size_bytes,
    (file_name GLOB '*.xlsx' AND folder LIKE 'sputter/%')::INTEGER
    + (file_name GLOB '*.xlsx' AND folder LIKE 'probe/%')::INTEGER
    + (file_name GLOB '*.xls' AND folder LIKE 'particle/%')::INTEGER
    + (file_name GLOB '*.xls*')::INTEGER + (file_name GLOB '*bar_thk*')::INTEGER AS search_hits
FROM share_files WHERE search_hits > 0 AND {NO_LOCK_FILE_FILTER}
"""

CLOSEST_DATED_FILE_SQL = """
SELECT folder, file_id, file_name, file_date,
    CAST(abs(file_date - DATE '2025-03-30') AS INTEGER) AS distance_days
FROM (
    SELECT *,
        CAST(try_strptime(regexp_extract(file_name, '^[0-9]{8}'), '%Y%m%d') AS DATE) AS file_date
    FROM share_files WHERE folder LIKE 'particle/%' AND file_name GLOB '*.xls'
) WHERE file_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY distance_days, mtime DESC, file_id DESC) = 1
"""

UNSEEN_FILE_VERSIONS_SQL = f"""
SELECT file_id, folder || '/' || file_name AS file_path, mtime,
    CAST(floor((epoch({AS_OF}) - epoch(mtime)) / 86400) AS INTEGER) AS age_days,
    if(seen_mtime IS NULL, 'new', 'changed') AS reason
FROM share_files LEFT JOIN job_cursors USING (file_id)
WHERE {RECENT_PROBE_FILES_FILTER} AND {NO_LOCK_FILE_FILTER} AND seen_mtime IS DISTINCT FROM mtime
    AND NOT list_contains(string_split(folder, '/'), 'archive')
"""

FOLDER_TOTALS_SQL = f"""
WITH files AS (
    SELECT *, string_split(folder, '/') AS names,
        NOT regexp_matches(folder || '/', '(^|/)([0-9]|archive/)') AS is_reached,
        file_name LIKE '%.xlsx' AND file_name NOT LIKE '$%' AND {NO_LOCK_FILE_FILTER} AS is_match
    FROM share_files WHERE folder <> ''
), below AS (
    SELECT *, array_to_string(names[:depth], '/') AS folder_path, CASE
        WHEN regexp_matches(names[depth], '^[0-9]') THEN 'digit_led'
        WHEN names[depth] = 'archive' THEN 'excluded' ELSE 'entered' END AS walk_state
    FROM (SELECT *, generate_subscripts(names, 1) AS depth FROM files)
    WHERE NOT regexp_matches(folder_path, '(^|/)([0-9][^/]*|archive)/')
), weighed AS (SELECT *, if(walk_state = 'entered', is_reached::INT, NULL) AS weight FROM below)
SELECT folder_path, walk_state, sum(weight)::BIGINT AS file_count,
    sum(weight * size_bytes)::BIGINT AS total_bytes, max(mtime) FILTER (is_reached) AS last_mtime,
    sum(weight * is_match::INT)::BIGINT AS match_count,
    sum(weight * (is_match AND mtime > {days_back(11)})::INT)::BIGINT AS recent_count
FROM weighed GROUP BY folder_path, walk_state
"""

SHEET_RANGE_TABLE_SQL = f"""
SELECT file_id, sheet_name, row_no,
    CAST(row_number() OVER (PARTITION BY file_id, sheet_name ORDER BY row_no) AS INTEGER)
        AS record_no,
    CAST(count(*) AS INTEGER) AS filled_count,
    [{", ".join(f"max(cell_text) FILTER (col_no = {n})" for n in range(2, 18))}] AS cell_values
FROM sheet_cells WHERE row_no >= 21 AND col_no BETWEEN 2 AND 17 GROUP BY file_id, sheet_name, row_no
"""

COMPACT_SHEET_GRID_SQL = """
SELECT file_id, sheet_name, row_no, col_no,
    dense_rank() OVER (PARTITION BY file_id, sheet_name ORDER BY row_no)::INTEGER AS new_row,
    dense_rank() OVER (PARTITION BY file_id, sheet_name ORDER BY col_no)::INTEGER AS new_col,
    cell_text
FROM (
    SELECT * FROM sheet_cells
    QUALIFY col_no <= coalesce(
        max(col_no) FILTER (row_no = 2) OVER (PARTITION BY file_id, sheet_name), col_no
    )
)
"""
