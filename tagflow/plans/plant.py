"""Plant configuration shared by the plans."""

from datetime import date, datetime

from tagflow.functions.times import DAY, HOUR, TEN_MINUTES
from tagflow.jobs.chunked_extract import Department
from tagflow.operators.windows import WindowGrid

# The week of readings, and its ten-minute, hourly and daily windows.
WEEK_START = datetime(2024, 6, 3)
WEEK_END = datetime(2024, 6, 10)
INTERVALS = WindowGrid(WEEK_START, WEEK_END, TEN_MINUTES)
HOURS = WindowGrid(WEEK_START, WEEK_END, HOUR)
DAYS = WindowGrid(WEEK_START, WEEK_END, DAY)

# Export log key and cutoff time for the hourly file export.
EXPORT_TYPE = "csv"
EXPORT_END = datetime(2024, 6, 9, 23, 30)
DUE_HOURS = WindowGrid(WEEK_START, EXPORT_END, HOUR)

# Chart time range; both bounds are inclusive.
CHART_START = datetime(2024, 6, 6)
CHART_END = datetime(2024, 6, 9)

# Lab extract settings.
DEPARTMENT = Department("Cell Materials", sample_prefix="S")
RUN_DATE = date(2024, 6, 12)

# Engineering workbook headers, and lookup sheet headers mapped to lookup table columns.
BLOCK_COLUMN = "Name"
FLAG_COLUMN = "Use flag"
TYPE_COLUMN = "Block type"
LOOKUP_KEY = "Type:"
LOOKUP_SIGNAL = "Name"
LOOKUP_UNIT = "Unit"
LOOKUP_COLUMNS = {
    LOOKUP_KEY: "type_key",
    LOOKUP_SIGNAL: "signal_name",
    LOOKUP_UNIT: "unit",
}
