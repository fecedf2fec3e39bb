"""DuckDB SQL fragments shared by the queries of several plans."""


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_number(text: str) -> str:
    is_numeric = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_numeric} THEN {finite(f'TRY_CAST({text} AS DOUBLE)')} END"


def normalized(value: str) -> str:
    tag_min, tag_max = (
        f"{agg}({value}) OVER (PARTITION BY tag)" for agg in ("min", "max")
    )
    return f"({value} - {tag_min}) / nullif({tag_max} - {tag_min}, 0)"


def normalize_text(text: str) -> str:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(trim({text}, ' '), '{letters}', '{letters.lower()}')"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def stamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y%m%d%H%M%S')"


def parse_stamp(text: str) -> str:
    return rf"try_strptime(regexp_extract({text}, '^\d{{14}}$'), '%Y%m%d%H%M%S')"


def end_stamped_file_name(end: str) -> str:
    return f"'ExportData_' || {stamp(end)} || '.csv'"


def range_stamped_file_name(start: str, end: str) -> str:
    return f"'ExportData_' || {stamp(start)} || '_' || {stamp(end)} || '.csv'"


def window_no(minutes: int) -> str:
    """Return SQL for the index of the window containing ``ts``, counted from the week's start."""
    return (
        f"(epoch_us(ts) - epoch_us(TIMESTAMP '2024-06-03')) // {minutes * 60_000_000}"
    )


def windows(start: str, end: str, step: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY t) - 1 AS window_no, t AS window_start,
           least(t + INTERVAL {step}, TIMESTAMP '{end}') AS window_end
    FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL {step}) r(t)"""


def window_changes(windows_query: str) -> str:
    """Return SQL for the value changes of allow-listed tags within each window.

    ``windows_query`` must provide ``window_start`` and ``window_end``.
    """
    return f"""
    SELECT * FROM ({windows_query}) JOIN tag_history ON ts >= window_start AND ts < window_end
    WHERE {IS_LISTED}
    QUALIFY {is_change("tag, window_start, window_end")}"""


def is_change(partition_by: str) -> str:
    prev_value = (
        f"lag([raw_value]) OVER (PARTITION BY {partition_by} ORDER BY {HISTORY_ORDER})"
    )
    return f"{prev_value} IS DISTINCT FROM [raw_value]"


def chunked_rows(query: str, order_by: str, prefix: str, *text_columns: str) -> str:
    """Return SQL for the rows as read back from CSV chunks of 5,000 rows.

    Empty strings in ``text_columns`` become null.
    """
    nullif_exprs = ", ".join(
        f"nullif({column}, '') AS {column}" for column in text_columns
    )
    return f"""
    SELECT '{prefix}' || (place // 5000 + 1) || '.csv' AS file_name,
           place - place // 5000 * 5000 + 1 AS row_no, * EXCLUDE (place) REPLACE ({nullif_exprs})
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) - 1 AS place FROM ({query}))"""


def cell(column_name: str) -> str:
    return f"nullif(cells[list_position(header, '{column_name}')], '')"


HISTORY_ORDER = "ts, stored_at, raw_value NULLS FIRST"
NEWEST_FIRST = "ts DESC, stored_at DESC, raw_value DESC NULLS LAST"
IS_LISTED = "tag IN (SELECT tag FROM export_tags)"
IS_FLAGGED = "tag IN (SELECT tag FROM tag_dictionary WHERE for_export = 1)"
IN_WEEK = "ts >= '2024-06-03' AND ts < '2024-06-10'"
IN_CHART_RANGE = "BETWEEN TIMESTAMP '2024-06-06' AND TIMESTAMP '2024-06-09'"
FORMULA_LENGTH = "length(rtrim(formula, ' '))"
LONG_NAME = (
    rf"replace(substring(formula, 9, greatest({FORMULA_LENGTH} - 10, 0)), '/', '\')"
)

PENDING_HOURS = f"""
SELECT * FROM ({windows("2024-06-03", "2024-06-09 23:30:00", "1 HOUR")})
WHERE NOT EXISTS (FROM export_log WHERE export_type = 'csv'
                  AND start_time <= window_start AND end_time >= window_end)"""

LOGGED_WINDOWS = """
SELECT DISTINCT start_time AS window_start, end_time AS window_end
FROM export_log WHERE export_type = 'csv' AND start_time < end_time"""

BACKFILL_END = """
SELECT coalesce(min(start_time), TIMESTAMP '2024-06-10')
FROM export_log WHERE export_type = 'csv'"""

INTERVAL_RECORDS = f"""
SELECT {window_no(10)} AS window_no, ts = time_bucket(INTERVAL 10 MINUTE, ts) AS on_boundary,
       nullif({LONG_NAME}, '') AS long_name, ts, {finite("num_value")} AS num_value
FROM process_values JOIN tag_dictionary USING (tag)
WHERE for_export = 1 AND (formula IS NULL OR {FORMULA_LENGTH} >= 10) AND {IN_WEEK}"""

READINGS = """
SELECT tag, ts, max(num_value) AS num_value
FROM process_values WHERE isfinite(num_value) GROUP BY tag, ts"""

LAST_STAMP = parse_stamp("split_part(string_split(file_name, '_')[-1], '.', 1)")

ARCHIVE_LINES = rf"""
SELECT *, {parse_number("raw_value")} AS num_value,
       CASE WHEN line_text = '' THEN 'empty' WHEN len(fields) <> 3 THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time' WHEN tag = '' THEN 'no_tag' ELSE 'ok' END AS verdict
FROM (SELECT *, string_split(line_text, ',') AS fields, fields[2] AS raw_value, fields[3] AS tag,
             TRY_CAST(regexp_extract(fields[1],
                 '^\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?$') AS TIMESTAMP) AS ts
      FROM archive_lines)"""

VALID_LINES = f"SELECT * FROM ({ARCHIVE_LINES}) WHERE verdict = 'ok' AND suffix(file_name, '.csv')"

FILE_WINDOWS = rf"""
SELECT file_name,
       CASE WHEN single IS NOT NULL THEN 'end'
            WHEN opening IS NOT NULL AND closing IS NOT NULL THEN 'range'
            ELSE 'other' END AS layout,
       CASE layout WHEN 'end' THEN single - INTERVAL 1 HOUR WHEN 'range' THEN opening END
           AS window_start,
       CASE layout WHEN 'end' THEN single WHEN 'range' THEN closing END AS window_end
FROM (SELECT DISTINCT file_name, regexp_extract(file_name, '^ExportData_(.*)\.csv$', 1) AS stamps,
             {parse_stamp("stamps")} AS single,
             {parse_stamp("split_part(stamps, '_', 1)")} AS opening,
             {parse_stamp("stamps[16:]")} AS closing
      FROM archive_lines)"""

DEPARTMENT_SAMPLES = """
SELECT * FROM lab_samples WHERE department = 'Cell Materials' AND sample_id LIKE 'S%'"""

DEPARTMENT_ITEMS = (
    f"SELECT * FROM lab_items SEMI JOIN ({DEPARTMENT_SAMPLES}) USING (sample_id)"
)

DEPARTMENT_CHILDREN = f"""
SELECT lab_children.*, created FROM lab_children JOIN ({DEPARTMENT_SAMPLES}) USING (sample_id)"""

SHEET_HEADERS = """
SELECT workbook, sheet, arg_min(cells, row_no) AS header, min(row_no) AS header_no,
       count(*) - 1 AS rows_in,
       list_contains(header, 'Use flag') AND list_contains(header, 'Block type') AS accepted
FROM sheet_rows GROUP BY workbook, sheet"""

SHEET_DATA = f"""
SELECT * FROM sheet_rows JOIN ({SHEET_HEADERS}) USING (workbook, sheet) WHERE row_no > header_no"""

FLAGGED_BLOCKS = rf"""
SELECT *, {cell("Block type")} AS block_type FROM ({SHEET_DATA})
WHERE accepted AND regexp_full_match({cell("Use flag")}, '1(\.0+)?')"""

BLOCK_PAIRS = f"""
SELECT b.*, t.row_no AS lookup_no, type_key, signal_name, unit
FROM ({FLAGGED_BLOCKS}) b
JOIN block_types t ON block_type IS NOT DISTINCT FROM nullif(type_key, '')"""

MERGED_HEADER = """
[CASE WHEN own IN ('Type:', 'Name', 'Unit') THEN own || '_x' ELSE own END FOR own IN header] ||
[CASE WHEN list_contains(header, other) THEN other || '_y' ELSE other END
 FOR other IN ['Type:', 'Name', 'Unit']]"""
