"""DDL schemas for the plant's tables. Timestamps are timezone-naive and are read as UTC."""

TAG_HISTORY = "tag string, ts timestamp, raw_value string, stored_at timestamp"
EXPORT_TAGS = "tag string"
EXPORT_LOG = "export_type string, start_time timestamp, end_time timestamp"
ARCHIVE_LINES = "file_name string, line_no bigint, line_text string"
PROCESS_VALUES = "tag string, ts timestamp, num_value double"
TAG_DICTIONARY = "tag string, formula string, for_export int"
LAB_REQUESTS = (
    "request_id bigint, department string, created timestamp, request_status string, "
    "urgency int, note string"
)
LAB_SAMPLES = (
    "sample_id string, request_id bigint, department string, created timestamp, "
    "material string, source_tag string, note string"
)
LAB_ITEMS = (
    "item_id bigint, sample_id string, created timestamp, param string, num_value double, "
    "unit string, remark string"
)
LAB_CHILDREN = (
    "link_id bigint, sample_id string, child_sample_id string, grams decimal(10,2)"
)
SHEET_ROWS = "workbook string, sheet string, row_no bigint, cells array<string>"
BLOCK_TYPES = "row_no bigint, type_key string, signal_name string, unit string"

TABLES = {
    "tag_history": TAG_HISTORY,
    "export_tags": EXPORT_TAGS,
    "export_log": EXPORT_LOG,
    "archive_lines": ARCHIVE_LINES,
    "process_values": PROCESS_VALUES,
    "tag_dictionary": TAG_DICTIONARY,
    "lab_requests": LAB_REQUESTS,
    "lab_samples": LAB_SAMPLES,
    "lab_items": LAB_ITEMS,
    "lab_children": LAB_CHILDREN,
    "sheet_rows": SHEET_ROWS,
    "block_types": BLOCK_TYPES,
}
