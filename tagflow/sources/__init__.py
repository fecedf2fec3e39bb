"""Readers for Parquet tables, databases, CSV exports and workbooks."""
