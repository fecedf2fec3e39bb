"""Writers for tables, CSV files with exact file names, and workbooks."""
